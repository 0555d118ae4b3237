"""Greedy longest-match word-piece counts in one pass over the characters of a word.

A trie of the vocabulary has, at each node, a failure link: where matching
goes on once the longest pieces of the text read so far are taken off, and how
many pieces those are. No piece is ever built and no character is read twice.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from vigilkit.llm.prefix_bpe import parse_ranks

# Node keys are node * _WIDTH + character.
_WIDTH = 1 << 21
_NONE = -1
# Words that a Python worker remembers before it starts afresh.
MEMO_WORDS = 500_000


class PieceCounter:
    """Counts the pieces of words.

    ``starts`` are the pieces that can open a word, ``inner`` those that can
    follow. A word that cannot be covered counts as one unknown token.
    """

    def __init__(self, starts: Iterable[str], inner: Iterable[str]):
        self.go: dict[int, int] = {}
        self.fail, self.popped = [_NONE, _NONE], [0, 0]  # nodes 0 and 1: a word's start, and its rest
        ends, parent = set(), {}
        for root, pieces in ((0, starts), (1, inner)):
            for piece in pieces:
                node = root
                for char in piece:
                    key = node * _WIDTH + ord(char)
                    if key not in self.go:
                        self.go[key] = len(self.fail)
                        parent[len(self.fail)] = (node, ord(char))
                        self.fail.append(_NONE)
                        self.popped.append(0)
                    node = self.go[key]
                if node > 1:
                    ends.add(node)
        self._link(ends, parent)

    def _link(self, ends: set[int], parent: dict[int, tuple[int, int]]) -> None:
        """Set the links of shorter strings first: a node's link uses only those."""
        below: dict[int, list[int]] = {}
        for node, (above, _) in parent.items():
            below.setdefault(above, []).append(node)
        queue = deque([*below.get(0, []), *below.get(1, [])])
        while queue:
            node = queue.popleft()
            queue.extend(below.get(node, []))
            if node in ends:
                self.fail[node], self.popped[node] = 1, 1
                continue
            above, char = parent[node]
            state, count = self.fail[above], self.popped[above]
            while state != _NONE and state * _WIDTH + char not in self.go:
                count += self.popped[state]
                state = self.fail[state]
            if state != _NONE:
                self.fail[node], self.popped[node] = self.go[state * _WIDTH + char], count

    def count(self, word: str) -> int | None:
        """The number of pieces, or None if the word cannot be covered."""
        go, fail, popped, node, total = self.go, self.fail, self.popped, 0, 0
        for char in map(ord, word):
            while (following := go.get(node * _WIDTH + char)) is None:
                total += popped[node]
                node = fail[node]
                if node == _NONE:
                    return None
            node = following
        while node > 1:
            total += popped[node]
            node = fail[node]
        return None if node == _NONE else total


@functools.lru_cache(maxsize=2)
def counter_of_ranks(table: bytes) -> PieceCounter:
    """A counter over UTF-8 bytes (one character each) for a byte-level vocabulary.

    Tokens with a leading space open words, the others continue them. Any
    single byte can open a word, so no word is unknown.
    """
    tokens = [token.decode("latin-1") for token in parse_ranks(table)]
    return PieceCounter([*(t[1:] for t in tokens if t[0] == " " and len(t) > 1), *map(chr, range(256))],
                        (t for t in tokens if t[0] != " "))


def count_tokens(docs: DataFrame, table: bytes) -> DataFrame:
    """Word and token counts of every text: ``doc_id``, ``n_words``, ``n_tokens``, ``n_unknown``, ``longest_word``.

    Words are separated by white space. ``longest_word`` is the largest number
    of tokens in one word. Null and empty texts give zeros. Runs where the rows
    are, without a shuffle; equal or null ids are kept as they are.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, memo = counter_of_ranks(table), {}
        for batch in rows:
            out = []
            for text in batch.column("text").to_pylist():
                words = (text or "").split()
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                for word in set(words).difference(memo):
                    memo[word] = counter.count(word.encode("utf-8").decode("latin-1")) or 0
                counts = [memo[word] for word in words]
                unknown = counts.count(0)
                out.append((len(words), sum(counts) + unknown, unknown, max(counts, default=0)))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "n_words", "n_tokens", "n_unknown", "longest_word"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, n_words long, n_tokens long, n_unknown long, longest_word long")
