"""Token ids of whole texts inside Arrow batches, each distinct chunk of text encoded once."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Sequence
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# One chunk of text: white space and the word after it, without the punctuation that follows; or any other
# run of characters, with the white space before it. Pre-tokenizers never join text across such a place, so chunks
# can be encoded apart. Python counts the separators 1C to 1F as white space, tokenizers don't. Normalizers turn
# the dotted capital I, and some letters from U+0900 on, into a letter and a mark, which punctuation does join.
_SPACE, _MARKS, _LETTER = r"[^\S\x1c-\x1f]", r"!-/:-@\[-`{-~", r"[^\W_\u0130\u0900-\U0010ffff]"
_chunks = re.compile(rf"{_SPACE}*{_LETTER}++(?![^{_MARKS}\s])|{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+").findall
# Encoded chunks that a Python worker remembers before it starts afresh, about 200 bytes each.
MEMO_CHUNKS = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    """A vocabulary file, read on the driver and sent along with the tasks (a few MB at most)."""
    with open(path, "rb") as file:
        return file.read()


# Latin letters that no normalizer joins with their neighbours, and words of nothing else.
_LATIN = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_latin_word = re.compile(rf"([ \n]?)([{_LATIN}]+)").fullmatch
_PROBE = "letters"


class _Words(dict[str, bytes]):
    """The ids of each chunk, worked out when it is first asked for.

    A word of Latin letters goes straight to the tokenizer's model, which takes a third of the time. What the
    model has to see of each letter, and of the white space before a word, is learned from the tokenizer itself.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        seen = {letter: self._pieces(_PROBE + letter + _PROBE) for letter in map(chr, range(256)) if _latin_word(letter)}
        self.letters = {ord(letter): pieces[0].removeprefix(_PROBE).removesuffix(_PROBE) for letter, pieces in seen.items()
                        if len(pieces) == 1 and pieces[0].startswith(_PROBE) and pieces[0].endswith(_PROBE)}
        self.before: dict[str, tuple[bytes, str]] = {}  # white space: ids of what is split off, and what stays with the word
        for space in ("", " ", "\n") if len(self.letters) == len(seen) else ():
            *apart, word = self._pieces(space + _PROBE) or [""]
            if word.endswith(_PROBE):
                self.before[space] = b"".join(map(self._model_ids, apart)), word.removesuffix(_PROBE)

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text that the model gets to see, each on its own."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else []

    def _model_ids(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        word = _latin_word(chunk)
        if word and word[1] in self.before:
            apart, start = self.before[word[1]]
            ids = apart + self._model_ids(start + word[2].translate(self.letters))
        else:
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        self[chunk] = ids
        return ids


class ChunkEncoder:
    """Encodes texts with a ``tokenizers`` file without special tokens.

    The ids of a text are those of its chunks one after the other. Natural text
    repeats its words, so remembering chunks saves most of the encoding.
    Strings that spell a special token count as ordinary text.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has the cores busy already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True
        self.words = _Words(self.tokenizer)

    def encode(self, texts: Sequence[str | None]) -> Iterable[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        for text in texts:
            if len(self.words) > MEMO_CHUNKS:
                self.forget()
            yield b"".join(map(self.words.__getitem__, _chunks(text or "")))

    def forget(self) -> None:
        """Free the memory that remembered chunks take."""
        self.words.clear()


@functools.lru_cache(maxsize=2)
def chunk_encoder(definition: bytes) -> ChunkEncoder:
    """One encoder per Python worker and tokenizer file."""
    return ChunkEncoder(definition)
