"""Stretches of text that repeat the same words again and again, found in a grammar of the text.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new one, until
no pair occurs twice. Every repetition then crosses the middle of some symbol, and
those of a symbol are the same wherever it stands. So each symbol is searched once; what
is found is carried to all its places, and stretches that overlap there are joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shorter runs are no defect of a text: "very very", "ha ha ha".
MIN_WORDS = 12
# A run has two equal stretches of at least half its words, so each of its words lies in a window of this size that recurs.
_WINDOW = MIN_WORDS // 2
# Text taken up at once, and places compared at once; both bound the memory of a task. A text is never split.
_GROUP_BYTES, _BLOCK = 2_000_000, 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def recurring(words: np.ndarray, document: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of all stretches that may hold a run, given a hash and the document of each word.

    Windows are compared by hash. Chance matches would only make a stretch longer.
    """
    size = len(words) - _WINDOW + 1
    if size <= _WINDOW:
        return []
    window = document[:size].astype(np.uint64)
    for i in range(_WINDOW):
        window = (window ^ window >> np.uint64(29)) * _FACTOR + words[i:size + i]
    window *= _FACTOR
    bucket = (window >> np.uint64(64 - (4 * size).bit_length())).astype(np.int64)
    again = (np.bincount(bucket) > 1)[bucket] & (document[:size] == document[_WINDOW - 1:])
    _, which, count = np.unique(window[again], return_inverse=True, return_counts=True)  # few are left to sort
    again[again] = count[which] > 1
    # A word is covered by the windows that begin at it or at one of the words before it.
    begins = np.concatenate([[0], np.cumsum(again), np.full(_WINDOW - 1, again.sum())])
    covered = begins[1:] > np.concatenate([np.zeros(_WINDOW - 1, np.int64), begins[:size]])
    inside = np.concatenate([[False], covered, [False]])
    joined = np.concatenate([[False], covered[1:] & covered[:-1] & (document[1:] == document[:-1]), [False]])
    starts, ends = np.flatnonzero(inside[1:-1] & ~joined[:-1]), np.flatnonzero(inside[1:-1] & ~joined[1:]) + 1
    return [(s, e) for s, e in zip(starts.tolist(), ends.tolist()) if e - s >= MIN_WORDS]


@dataclass
class Grammar:
    """Symbols that stand for two others each. ``nodes`` holds one place of every symbol: start, middle and end in the text.

    ``left`` and ``right`` name the parts of a symbol by their number, -1 for a single word.
    """

    nodes: list[tuple[int, int, int]] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)

    def add(self, left: int, right: int, start: int, middle: int, end: int) -> int:
        self.nodes.append((start, middle, end))
        self.left.append(left)
        self.right.append(right)
        return len(self.nodes) - 1


def re_pair(words: Sequence[int], offset: int, grammar: Grammar) -> int:
    """Add a grammar of ``words`` to ``grammar``, as lying at ``offset``; the last symbol stands for all of them.

    Words are numbers from 0. What is left when no pair occurs twice is joined in a balanced tree.
    """
    end = len(words)
    symbols = [-1 - word for word in words]  # words are negative, symbols their number in the grammar
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for place, pair in enumerate(zip(symbols, symbols[1:])):
        places[pair].add(place)
    ranked: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for pair, found in places.items():
        ranked[len(found)].append(pair)
    for often in range(max(ranked, default=0), 1, -1):  # a new pair is never more frequent than the last one
        pairs = ranked.pop(often, [])
        for pair in pairs:  # new pairs join the end of the queue, which keeps the grammar shallow
            one, other = pair
            found = sorted(places[pair])
            if one == other:  # of three equal symbols in a row, only two make a pair
                apart = []
                for place in found:
                    if not apart or after[apart[-1]] != place:
                        apart.append(place)
                found = apart
            if len(found) < often:
                ranked[len(found)].append(pair)
                continue
            del places[pair]
            middle = after[found[0]]
            last = after[middle]
            new = grammar.add(max(one, -1), max(other, -1), found[0] + offset, middle + offset, last + offset)
            created = set()
            for place in found:
                second = after[place]
                following, previous = after[second], before[place]
                if previous >= 0:
                    old = (symbols[previous], one)
                    if old != pair:
                        places[old].discard(previous)
                    places[symbols[previous], new].add(previous)
                    created.add((symbols[previous], new))
                if following < end:
                    old = (other, symbols[following])
                    if old != pair:
                        places[old].discard(second)
                    places[new, symbols[following]].add(place)
                    created.add((new, symbols[following]))
                    before[following] = place
                symbols[place] = new
                after[place] = following
            for pair in created:
                count = len(places[pair])
                if count > 1:
                    (pairs if count == often else ranked[count]).append(pair)
    row, place = [], 0
    while place < end:
        row.append((max(symbols[place], -1), place + offset))
        place = after[place]
    row.append((-1, end + offset))
    while len(row) > 2:
        joined = [(grammar.add(row[i][0], row[i + 1][0], row[i][1], row[i + 1][1], row[i + 2][1]), row[i][1])
                  for i in range(0, len(row) - 2, 2)]
        row = joined + row[len(joined) * 2:]
    return row[0][0]


class Matches:
    """How far a text of numbers agrees at two places, for many pairs of places at once.

    ``ranks[k][i]`` numbers the stretch of 2^k words from i, so equal numbers mean equal words.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self.ranks = [words.astype(np.int64)]
        while 2 << len(self.ranks) - 1 <= longest:
            half, last = 1 << len(self.ranks) - 1, self.ranks[-1]
            both = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.ranks.append(np.unique(both, return_inverse=True)[1].astype(np.int32))

    def length(self, one: np.ndarray, other: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """The number of equal words from two places on, or before them, up to a limit."""
        found = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank, step = self.ranks[level], 1 << level
            at = np.flatnonzero(found + step <= limit)
            move = -found[at] - step if back else found[at]
            found[at] += step * (rank[one[at] + move] == rank[other[at] + move])
        return found


def crossing_runs(words: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Rows of node, start, end and period: what repeats across the middle of each node, within the node.

    A repetition of period q has q words or more that equal those q places on. Next to
    the middle, or q words before it, such a stretch is met from both sides.
    """
    start, middle, end = nodes.T
    matches = Matches(words, int((end - start).max()))
    found = []
    sizes = end - start
    block = np.cumsum(sizes) // _BLOCK
    for part in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(block)) + 1):
        node = np.repeat(part, sizes[part])
        place = np.arange(len(node)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part]) + start[node] + 1
        # Places up to the middle are compared with it from the left, the others from the right.
        period = np.where(place <= middle[node], middle[node] - place + 1, place - middle[node])
        first = np.where(place <= middle[node], middle[node] - period, middle[node])
        second = first + period
        near = np.zeros(len(node), bool)
        for shift in (0, -3):  # one side agrees in three words or more
            same = (first + shift >= start[node]) & (second + shift + 3 <= end[node])
            for i in range(3):
                same[same] = words[(first + shift + i)[same]] == words[(second + shift + i)[same]]
            near |= same
        node, period, first, second = node[near], period[near], first[near], second[near]
        right = matches.length(first, second, end[node] - second)
        left = matches.length(first, second, first - start[node], back=True)
        runs = np.stack([node, first - left, second + right, period], 1)
        runs = runs[(left + right >= np.maximum(period, MIN_WORDS - period)) & (runs[:, 1] < middle[node]) & (runs[:, 2] > middle[node])]
        # Twice a period is one too: the smallest counts.
        runs = runs[np.lexsort(runs.T[::-1])]
        found.append(runs[np.concatenate([[True], (np.diff(runs[:, :3], axis=0) != 0).any(1)])[:len(runs)]])
    return np.concatenate(found)


def _everywhere(grammar: Grammar, roots: list[int], runs: np.ndarray) -> list[tuple[int, int, int]]:
    """Period, start and end of the runs of every symbol, at all its places."""
    own = defaultdict(list)
    for node, start, end, period in runs.tolist():
        own[node].append((start - grammar.nodes[node][0], end - grammar.nodes[node][0], period))
    holds = [False] * len(grammar.nodes)  # runs of its own or in its parts; parts come before the whole
    for node in range(len(holds)):
        left, right = grammar.left[node], grammar.right[node]
        holds[node] = node in own or left >= 0 and holds[left] or right >= 0 and holds[right]
    places, found = defaultdict(list), []
    for root in roots:
        places[root].append(grammar.nodes[root][0])
    for node in reversed(range(len(holds))):
        if not holds[node]:
            continue
        start, middle, _ = grammar.nodes[node]
        for part, shift in ((grammar.left[node], 0), (grammar.right[node], middle - start)):
            if part >= 0 and holds[part]:
                places[part].extend(place + shift for place in places[node])
        found.extend((period, place + start, place + end) for start, end, period in own.get(node, ()) for place in places[node])
        del places[node]
    return found


def _joined(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of the longest runs: stretches that share a whole period are one."""
    runs: dict[tuple[int, int], int] = {}
    last = (0, 0, 0)
    for period, start, end in [*sorted(found), (0, 0, 0)]:
        if period == last[0] and start + period <= last[2]:
            last = (period, last[1], max(end, last[2]))
            continue
        if last[0]:
            runs[last[1:]] = min(last[0], runs.get(last[1:], last[0]))
        last = (period, start, end)
    return sorted((start, end, period) for (start, end), period in runs.items())


def find_runs(texts: Sequence[Sequence[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, end and period of the runs of each text, given as words."""
    counts = np.array([len(words) for words in texts], np.int64)
    first = np.cumsum(counts) - counts
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    hashes = np.fromiter((hash(word) for words in texts for word in words), np.int64, counts.sum()).astype(np.uint64)
    document = np.repeat(np.arange(len(texts)), counts)
    numbers: dict[bytes, int] = {}
    grammar, roots, row, origin = Grammar(), [], [], []
    for start, end in recurring(hashes, document):
        text = int(document[start])
        part = [numbers.setdefault(word, len(numbers)) for word in texts[text][start - first[text]:end - first[text]]]
        roots.append(re_pair(part, len(row), grammar))
        origin.append((len(row), text, start - int(first[text])))
        row.extend(part)
    nodes = np.array(grammar.nodes, np.int64).reshape(-1, 3)
    long = np.flatnonzero(nodes[:, 2] - nodes[:, 0] >= MIN_WORDS)
    if not len(long):
        return found
    runs = crossing_runs(np.array(row), nodes[long])
    runs[:, 0] = long[runs[:, 0]]
    offsets = [offset for offset, _, _ in origin]
    for start, end, period in _joined(_everywhere(grammar, roots, runs)):
        offset, text, shift = origin[np.searchsorted(offsets, start, "right") - 1]
        found[text].append((start - offset + shift, end - offset + shift, period))
    return found


def _without(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words with only the first period of every run."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, end, period in runs:
        dropped[start + period] += 1
        dropped[end] -= 1
    return b" ".join(word for word, gone in zip(words, np.cumsum(dropped).tolist()) if not gone)


def _groups(texts: pa.Array) -> Iterator[list[bytes | None]]:
    group, size = [], 0
    for text in texts:
        group.append(text.as_buffer().to_pybytes() if text.is_valid else None)
        size += len(group[-1] or b"")
        if size > _GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the repetitions of each text: ``runs`` and ``collapsed``.

    Words are separated by ASCII white space. A run is a stretch of at least 12 words and two periods
    in which every word equals the one a period later, with the smallest such period, as long as it goes. ``runs`` has
    start (word number from 0), length and period of each, by start, then period. ``collapsed`` is the text with only the
    first period of each run, its words joined by single spaces.

    Null texts have no runs and stay null; texts without words become empty. Each text is searched as a whole, in memory
    of about 300 bytes for each of its repeated words. Repeated rows have equal results. Columns named
    ``runs`` or ``collapsed`` are replaced, all others kept.
    """
    kept = docs.drop("runs", "collapsed")
    place = kept.columns.index("text")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, short = [], []
            for group in _groups(batch.column(place)):
                texts = [(text or b"").split() for text in group]
                for text, words, runs in zip(group, texts, find_runs(texts)):
                    done.append([{"start": start, "length": end - start, "period": period} for start, end, period in runs])
                    short.append(None if text is None else _without(words, runs) if runs else b" ".join(words))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            columns = [*batch.columns, pa.array(done, kind), pa.array(short, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "runs", "collapsed"])

    numbered = kept.toDF(*[f"c{i}" for i in range(len(kept.columns))])  # Arrow functions take no names with dots
    schema = numbered.select("*", F.lit(None).cast(RUNS).alias("runs"), F.lit(None).cast("string").alias("collapsed")).schema
    return numbered.mapInArrow(collapse, schema).toDF(*kept.columns, "runs", "collapsed")


def describe_runs(docs: DataFrame) -> DataFrame:
    """How many runs each document has, its longest one (the first, if tied), and digests of all runs and of the collapsed text.

    ``exponent_milli`` is how often the longest run repeats its period, in thousandths. The
    four columns of the longest run are null where there is none.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", longest.cast("struct<length:bigint,start:bigint,period:bigint>"))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
