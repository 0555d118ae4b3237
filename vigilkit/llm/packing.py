"""Packing documents into training windows, in order, with cuts where they hurt least.

The texts of a partition form one stream of tokens. Windows are cut from it at
the ends of documents or sentences so that padding plus the penalties of the
cuts is smallest. The best last cut before a position is the minimum of a
sliding range, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import functools
import json
import struct
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vigilkit.llm.tokens import chunk_encoder

# What a cut costs, in tokens of padding: at a sentence end, and within a sentence.
SENTENCE_CUT, OTHER_CUT = 8, 64
# Windows that are laid out together; this bounds the memory of a task.
WINDOWS_AT_ONCE = 256


def choose_cuts(positions: list[int], penalties: list[int], window: int) -> list[int]:
    """The cheapest cuts of a stream, as positions, its end included.

    ``positions`` ascend from 0 to the stream's end with gaps of at most
    ``window``; cutting at ``positions[i]`` costs ``penalties[i]``.
    """
    cost, before = [0] * len(positions), [0] * len(positions)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, index), both ascending
    for j in range(1, len(positions)):
        end = positions[j]
        while positions[queue[0][1]] < end - window:
            queue.popleft()
        key, before[j] = queue[0]
        cost[j] = key + window - end + penalties[j]
        while queue and queue[-1][0] >= cost[j] + end:
            queue.pop()
        queue.append((cost[j] + end, j))
    cuts, j = [], len(positions) - 1
    while j:
        cuts.append(positions[j])
        j = before[j]
    return cuts[::-1]


@functools.lru_cache(maxsize=2)
def sentence_ends(tokenizer: bytes) -> np.ndarray:
    """For each id, whether the token ends a sentence: punctuation only, with a full stop, ! or ? in it."""
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, number in vocabulary.items():
        text = token.removesuffix("</w>")
        ends[number] = not any(map(str.isalnum, text)) and any(mark in text for mark in ".!?")
    return ends


def _cut_places(ids: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which a document may be cut, and their penalties."""
    places = np.flatnonzero(ends[np.minimum(ids, len(ends) - 1)]) + 1
    places = np.append(places[places < len(ids)], len(ids))
    step, gaps = max(1, window // 8), np.diff(places, prepend=0)
    extra = [np.arange(places[i] - gaps[i] + step, places[i], step) for i in np.flatnonzero(gaps > step)]
    at = np.concatenate([places, *extra])
    cost = np.concatenate([np.full(len(places), SENTENCE_CUT), np.full(len(at) - len(places), OTHER_CUT)])
    cost[len(places) - 1] = 0
    order = np.argsort(at, kind="stable")
    return at[order], cost[order]


def pack(docs: DataFrame, tokenizer: bytes, end_id: int, window: int = 4096, keep_words: bool = True) -> DataFrame:
    """Lay all documents out in sequences of at most ``window`` tokens.

    ``tokenizer`` is the content of a ``tokenizers`` file; ``end_id`` follows
    each document. Returns one row per piece of a document: ``doc_id``,
    ``start`` (the document's ids before the piece), ``length``, ``tokens``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Pieces of a sequence follow each other
    without gaps.

    Each partition is packed on its own in the order of its rows, without a
    shuffle, so only its last sequence can be short of a good cut. Null and
    empty texts take up one token, the end id. Equal or null ids are packed as
    separate documents.

    A Python worker remembers the ids of words from task to task, up to about 200 MB
    of them. Without ``keep_words`` it forgets them after each task, which leaves the
    memory to whatever the session does next.
    """
    end = struct.pack("<I", end_id)

    def pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = chunk_encoder(tokenizer), sentence_ends(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, ids, start of what is left, cut places, penalties)
        size = 0

        def lay_out(last: bool) -> pa.RecordBatch:
            """Emit all sequences, but for the last one while more documents come."""
            nonlocal waiting, size, sequence
            base, places, costs = 0, [np.zeros(1, int)], [np.zeros(1, int)]
            for _, ids, start, at, cost in waiting:
                ahead = at > start
                places.append(at[ahead] - start + base)
                costs.append(cost[ahead])
                base += len(ids) - start
            cuts = choose_cuts(np.concatenate(places).tolist(), np.concatenate(costs).tolist(), window)
            cuts = cuts if last else cuts[:-1]
            out, i, position, offset, begun = [], 0, 0, 0, waiting[0][2]
            for cut in cuts:
                while position < cut:
                    doc_id, ids, *_ = waiting[i]
                    length = min(len(ids) - begun, cut - position)
                    out.append((doc_id, begun, length, ids[begun:begun + length].tobytes(), len(ids), sequence, offset))
                    position, offset, begun = position + length, offset + length, begun + length
                    if begun == len(ids):
                        i, begun = i + 1, waiting[i + 1][2] if i + 1 < len(waiting) else 0
                sequence, offset = sequence + 1, 0
            waiting = [(d, ids, begun if k == 0 else s, at, c) for k, (d, ids, s, at, c) in enumerate(waiting[i:])]
            size -= position
            columns = list(zip(*out)) or [[]] * 7
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [
                "doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        for batch in rows:
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids = np.frombuffer(data + end, "<u4")
                waiting.append((doc_id, ids, 0, *_cut_places(ids, ends, window)))
                size += len(ids)
                if size >= WINDOWS_AT_ONCE * window:
                    yield lay_out(last=False)
        if not keep_words:
            encoder.forget()
        if waiting:
            yield lay_out(last=True)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
