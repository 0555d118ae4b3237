"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one BPE encoding, hence one last
token. Storing that token for each prefix is enough: the encoding is read
back from the end, appending bytes only adds entries, and after an edit only
the entries near it change.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

# How text is split before encoding; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces, and judged token pairs, that a Python worker remembers before it starts afresh.
MEMO_PIECES = 400_000
MEMO_PAIRS = 1_000_000
# Characters of text that are split at once, or one text if it is longer.
GROUP_CHARS = 1_000_000


class PrefixBpe:
    """Encoder and decoder for a table of token bytes and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Lengths of the tokens with these last bytes (up to three), longest first. Few others need to be tried.
        lengths: dict[bytes, set[int]] = defaultdict(set)
        for token in ranks:
            for size in {min(size, len(token)) for size in (1, 2, 3)}:
                lengths[token[-size:]].add(len(token))
        self._lengths = {tail: tuple(sorted(found | set(range(1, len(tail))), reverse=True)) for tail, found in lengths.items()}
        self._fits: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int] | None] = {}

    def merge(self, data: bytes, below: int | None = None) -> list[int]:
        """The encoding by its definition: join the neighbours of lowest rank until none can be joined.

        With ``below``, only joins of a lower rank than that count.
        """
        parts, never = [data[i:i + 1] for i in range(len(data))], len(self.ranks) ** 2 + 256
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == never or below is not None and rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose joining makes this one; None for a single byte."""
        if token not in self._halves:
            data = self.token_bytes[token]
            self._halves[token] = None if len(data) == 1 else tuple(self.merge(data, below=token))
        return self._halves[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their joined bytes are encoded.

        Looks at the pairs that met at the border while the tokens formed, the
        latest first: none may have joined before one of its sides was used up.
        """
        known = self._fits.get((left, right))
        if known is not None:
            return known
        if len(self._fits) > MEMO_PAIRS:
            self._fits.clear()
        a, b, a_used, b_used, known = left, right, 1 << 62, 1 << 62, True
        while True:
            joined = self.ranks.get(self.token_bytes[a] + self.token_bytes[b])
            if joined is not None and joined < a_used and joined <= b_used:  # of equal ranks the left one joins first
                known = False
                break
            of_a, of_b = self.halves(a), self.halves(b)
            if of_a and (not of_b or a > b):
                a_used, a = a, of_a[1]
            elif of_b:
                b_used, b = b, of_b[0]
            else:
                break
        self._fits[left, right] = known
        return known

    def whole(self, token: int) -> bool:
        """Whether encoding the token's own bytes gives that token."""
        if token not in self._whole:
            self._whole[token] = self.merge(self.token_bytes[token]) == [token]
        return self._whole[token]

    def extend(self, data: bytes, last: list[int], stop: int | None = None) -> None:
        """Add the last token of each further prefix of ``data`` to ``last`` (entry i: the first i+1 bytes)."""
        ranks, lengths = self.ranks, self._lengths
        for end in range(len(last) + 1, (len(data) if stop is None else stop) + 1):
            for length in lengths.get(data[max(0, end - 3):end], (2, 1)):
                start = end - length
                token = ranks.get(data[start:end]) if start >= 0 else None
                if token is not None and (self.fits(last[start - 1], token) if start else self.whole(token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {end}: the vocabulary lacks single bytes")

    def tokens(self, last: list[int]) -> list[int]:
        """Read the encoding back from the last tokens of all prefixes."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.token_bytes[found[-1]])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token itself is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        last: list[int] = []
        self.extend(data, last)
        return self.tokens(last)

    def decode(self, tokens: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, tokens))


class EditableEncoding:
    """The encoding of one piece of bytes that follows appends and edits.

    ``tokens()`` always equals merging the current bytes from scratch.
    """

    def __init__(self, bpe: PrefixBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the entries of all earlier prefixes stay."""
        self.data += more
        self.bpe.extend(self.data, self.last)

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of bytes start..end; returns how many entries were computed anew.

        An entry depends on the bytes and entries of one longest token before
        it, so once that many entries in a row agree with the old ones, all
        later entries do, too.
        """
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start]
        same, edited = 0, start + len(new)
        while len(self.last) < len(self.data):
            self.bpe.extend(self.data, self.last, len(self.last) + 1)
            at = len(self.last) - 1
            same = same + 1 if at >= edited and old[at - shift] == self.last[at] else 0
            if same >= self.bpe.longest:
                computed = at + 1 - start
                self.last += old[at + 1 - shift:]
                return computed
        return len(self.last) - start

    def tokens(self) -> list[int]:
        return self.bpe.tokens(self.last)


def parse_ranks(table: bytes) -> dict[bytes, int]:
    """Read lines of base64 token bytes and their rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines()) if token}


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that finds all matches of a pattern with Unicode classes such as ``\\p{L}``.

    Python's own ``re`` is twice as fast as ``regex`` but lacks these classes, so they are spelled out for it, up to
    U+FFFF. Texts with characters beyond that go to ``regex``.
    """
    import regex

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    escaped = lambda ends: "-".join(f"\\u{ord(c):04x}" for c in ends)

    @functools.cache
    def members(name: str) -> str:
        ranges = []
        for match in regex.finditer(name, every):
            if ranges and ord(match[0]) == ord(ranges[-1][1]) + 1:
                ranges[-1][1] = match[0]
            else:
                ranges.append([match[0], match[0]])
        return "".join(map(escaped, ranges))

    spelled, inside = [], False
    for part in re.findall(r"\\p\{\w+\}|\\.|.", pattern, re.DOTALL):
        inside = part == "[" or inside and part != "]"
        if part == r"\S" and not inside:
            part = f"[^{members(r'\s')}]"
        elif part == r"\s" or part.startswith(r"\p"):
            part = members(part) if inside else f"[{members(part)}]"
        spelled.append(part)
    fast, general = re.compile("".join(spelled)).findall, regex.compile(pattern).findall
    return lambda text: (fast if len(text.encode("utf-16-le")) == 2 * len(text) else general)(text)


class TextCodec:
    """Splits texts by a pattern and encodes each distinct piece once."""

    def __init__(self, table: bytes, pattern: str):
        self.bpe = PrefixBpe(parse_ranks(table))
        self.split = splitter(pattern)
        self.pieces: dict[str, tuple[int, ...]] = {}

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces in order, so that each only adds entries to those of the prefix it shares with the last one."""
        before, last = b"", []
        for piece in sorted(pieces):
            data = piece.encode("utf-8")
            if data in self.bpe.ranks:
                self.pieces[piece] = (self.bpe.ranks[data],)
                continue
            shared = min(len(before), len(data))
            while before[:shared] != data[:shared]:
                shared -= 1
            del last[shared:]
            self.bpe.extend(data, last)
            self.pieces[piece] = tuple(self.bpe.tokens(last))
            before = data

    def encode(self, texts: Sequence[str | None]) -> Iterator[list[int]]:
        """The token ids of each text; null counts as empty. Several whole texts are split before their new pieces are encoded."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < GROUP_CHARS:
                size += len(texts[end] or "")
                end += 1
            found = [self.split(text or "") for text in texts[start:end]]
            if len(self.pieces) > MEMO_PIECES:
                self.pieces.clear()
            self._learn(set(chain.from_iterable(found)).difference(self.pieces))
            for pieces in found:
                yield list(chain.from_iterable(map(self.pieces.__getitem__, pieces)))
            start = end


@functools.lru_cache(maxsize=2)
def text_codec(table: bytes, pattern: str) -> TextCodec:
    """One codec per Python worker and rank table."""
    return TextCodec(table, pattern)


def encode_texts(docs: DataFrame, table: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``tokens array<int>``.

    Runs where the rows are, without a shuffle. Null texts count as empty and
    give an empty array; rows with equal or null ids are kept as they are.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(table, pattern)
        for batch in rows:
            tokens = list(codec.encode(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.list_(pa.int32()))], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, tokens array<int>")


def round_trip_digests(docs: DataFrame, table: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` (of the decoded bytes) and ``exact``, whether
    the decoded bytes are those of the text. Null texts count as empty.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(table, pattern)
        names = {token: str(token) for token in codec.bpe.token_bytes}
        for batch in rows:
            out = []
            texts = batch.column("text").to_pylist()
            for text, tokens in zip(texts, codec.encode(texts)):
                decoded = codec.bpe.decode(tokens)
                out.append((len(tokens), hashlib.sha256(",".join(map(names.__getitem__, tokens)).encode()).hexdigest(),
                            hashlib.sha256(decoded).hexdigest(), decoded == (text or "").encode("utf-8")))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.bool_())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "exact"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean")
