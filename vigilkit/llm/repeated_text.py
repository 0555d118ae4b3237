"""Removing text that occurred before: every byte in a stretch of 100 bytes with an earlier occurrence.

Comparing every stretch with every other is out of reach, so stretches are
compared by anchors. The anchor of a stretch is the place in it whose next
24 bytes hash lowest. Equal stretches have equal anchors at equal distance, and neighbouring
stretches mostly share theirs: such a run of stretches is one row.

1. Rows are shuffled by anchor. Anchors that occur once are done.
2. Of runs with the same bytes all but the first are repeats as a whole.
3. What is left are runs that agree around an anchor but differ further out. Their
   suffixes to the right of the anchor and, reversed, to the left are sorted. The
   shared lengths of neighbours tell for every stretch which runs hold the same bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.llm.storage import quoted, stored
from vigilkit.llm.suffixes import HashedBytes, mixed, sort_suffixes

# Length of a repeat, and of an anchor, in bytes.
STRETCH, ANCHOR = 100, 24
# Stretches of one text that are looked at together; this bounds the memory a long text takes.
STRETCHES_AT_ONCE = 1 << 19
# Runs that are sorted in one call, and runs around one anchor beyond which they are dealt out to several calls.
RUNS_AT_ONCE, RUNS_OF_ANCHOR = 40_000, 10_000
_NO_ID = -(1 << 63)


def _text_tag(text: bytes) -> int:
    """20 bits that tell apart different texts with the same id."""
    return int.from_bytes(hashlib.md5(text).digest()[:4], "little") >> 12


def find_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of stretches, distance of the anchor, hash of the anchor and hash of the bytes of every run."""
    text, grams = HashedBytes(data), np.arange(len(data) - ANCHOR + 1)
    hashed = mixed(text.hashes(grams, grams + ANCHOR))
    # The lowest hash of every stretch, with its place in the lower half; of equal ones the first.
    lowest = (hashed & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    width, step = STRETCH - ANCHOR + 1, 1
    while 2 * step <= width:
        lowest, step = np.minimum(lowest[:-step], lowest[step:]), 2 * step
    if step < width:
        lowest = np.minimum(lowest[:step - width], lowest[width - step:])
    anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(starts, append=len(anchors))
    ahead = anchors[starts] - starts
    whole = text.hashes(starts, starts + counts - 1 + STRETCH)
    return starts, counts, ahead, hashed[anchors[starts]], mixed(whole + ahead.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))


def _runs(docs: DataFrame) -> DataFrame:
    """Every run: ``anchor``, ``bytes`` (hashes), ``doc`` and ``place`` (start, number of stretches and tag of the text)."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                text = (text or "").encode("utf-8")
                data, tag = np.frombuffer(text, np.uint8), _text_tag(text)
                for i in range(0, len(data) - STRETCH + 1, STRETCHES_AT_ONCE):
                    starts, counts, _, anchor, whole = find_runs(data[i:i + STRETCHES_AT_ONCE + STRETCH - 1])
                    found.append((anchor, whole, np.full(len(starts), doc), (starts + i) << 27 | counts << 20 | tag))
            columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["anchor", "bytes", "doc", "place"])

    return docs.select("doc", "text").mapInArrow(batches, "anchor long, bytes long, doc long, place long")


def _contexts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the bytes of each run as ``text``."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "wanted"))):
                text = text.encode("utf-8")
                tag = _text_tag(text)
                for run in wanted:
                    start, count = run["place"] >> 27, run["place"] >> 20 & 127
                    if run["place"] & 0xFFFFF == tag:
                        out.append((run["anchor"], run["pieces"], run["piece"], doc, run["place"], text[start:start + count - 1 + STRETCH]))
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["anchor", "pieces", "piece", "doc", "place", "text"])

    wanted = runs.groupBy("doc").agg(F.collect_list(F.struct("anchor", "pieces", "piece", "place")).alias("wanted"))
    return docs.where("text IS NOT NULL").join(wanted, "doc").mapInArrow(
        batches, "anchor long, pieces int, piece int, doc long, place long, text binary")


def repeats_among(table: pa.Table) -> pa.Table:
    """Which stretches of some runs occur earlier in others of them.

    Returns byte ranges ``doc``, ``tag``, ``start``, ``end`` that are repeats. Where the runs of an
    anchor are dealt out to several calls, the stretches without an earlier equal here follow
    with two hashes ``one`` and ``two``, to be compared between the calls.
    """
    order = np.lexsort([table["place"].to_numpy(), table["doc"].to_numpy()])
    table = table.take(order)  # earlier runs first
    anchor, pieces, doc, place = (table[c].to_numpy() for c in ("anchor", "pieces", "doc", "place"))
    start, count, tag = place >> 27, place >> 20 & 127, place & 0xFFFFF
    parts = table["text"].to_pylist()
    ends = np.cumsum([len(p) for p in parts])
    begins, data = ends - [len(p) for p in parts], np.frombuffer(b"".join(parts), np.uint8)
    ahead = np.concatenate([find_runs(np.frombuffer(p, np.uint8))[2][:1] for p in parts])
    by_anchor = np.argsort(anchor, kind="stable")
    text, back = HashedBytes(data), HashedBytes(data[::-1].copy())
    at = (begins + ahead)[by_anchor]
    right = sort_suffixes(text, at, np.minimum(ends[by_anchor] - at, STRETCH), anchor[by_anchor])
    left = sort_suffixes(back, len(data) - at, ahead[by_anchor], anchor[by_anchor])

    def classes(sorted_: tuple[np.ndarray, np.ndarray], least: int) -> np.ndarray:
        """A number for each run; those that agree in ``least`` bytes have the same."""
        numbers = np.empty(len(at), np.int64)
        numbers[by_anchor[sorted_[0]]] = np.cumsum((sorted_[1] < least) | (sorted_[1] < 0))
        return numbers

    repeated = np.zeros((len(at), STRETCH), bool)  # by run and number of the stretch in it
    for distance in range(STRETCH - ANCHOR + 1):
        number = ahead - distance
        have = np.flatnonzero((number >= 0) & (number < count))
        same = classes(right, STRETCH - distance)[have] * (len(at) + 1) + classes(left, distance)[have]
        later = np.ones(len(have), bool)
        later[np.unique(same, return_index=True)[1]] = False
        repeated[have[later], number[have[later]]] = True
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (run, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    out = [doc[run], tag[run], start[run] + first, start[run] + last - 1 + STRETCH, np.zeros((2, len(run)), np.int64)]
    run, number = np.nonzero((pieces > 1)[:, None] & ~repeated & (np.arange(STRETCH) < count[:, None]))
    where = begins[run] + number
    half = text.hashes(where, where + STRETCH // 2), text.hashes(where + STRETCH // 2, where + STRETCH)
    more = [doc[run], tag[run], start[run] + number, start[run] + number + STRETCH, np.stack([mixed(h).view(np.int64) for h in half])]
    columns = [np.concatenate([a, b], axis=-1) for a, b in zip(out, more)]
    return pa.table(dict(zip(["doc", "tag", "start", "end", "one", "two"], [*columns[:4], *columns[4]])))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Byte ranges that occurred before: ``doc``, ``tag``, ``start``, ``end``. ``docs`` has ``doc`` and ``text``."""
    together = Window.partitionBy("anchor")
    shared = _runs(docs).withColumn("n", F.count(F.lit(1)).over(together)).where("n > 1").drop("n")
    shared = stored(shared, "anchors")
    firsts = shared.groupBy("anchor", "bytes").agg(F.min(F.struct("doc", "place")).alias("first"))
    firsts = stored(firsts.select("anchor", "bytes", "first.doc", "first.place"), "runs")
    whole = shared.join(firsts.withColumnsRenamed({"doc": "_doc", "place": "_place"}), ["anchor", "bytes"])
    start, length = F.shiftright("place", 27), F.shiftright("place", 20).bitwiseAND(F.lit(127).cast("long")) + (STRETCH - 1)
    tag = F.col("place").bitwiseAND(F.lit(0xFFFFF).cast("long")).alias("tag")
    whole = whole.where("doc <> _doc OR place <> _place").select("doc", tag, start.alias("start"), (start + length).alias("end"))
    several = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / RUNS_OF_ANCHOR).cast("int")
    open_ = firsts.join(several, "anchor").select("anchor", "doc", "place", pieces.alias("pieces"),
                                                  F.pmod(F.xxhash64("doc", "place"), pieces).cast("int").alias("piece"))
    texts = stored(_contexts(docs, open_), "contexts")
    calls = texts.count() // RUNS_AT_ONCE + 1
    found = texts.withColumn("call", F.pmod(F.xxhash64("anchor", "piece"), F.lit(calls))).groupBy("call").applyInArrow(
        lambda table: repeats_among(table), "doc long, tag long, start long, end long, one long, two long")
    found = stored(found, "repeats")
    again = Window.partitionBy("one", "two").orderBy("doc", "start")
    late = found.where("one <> 0 OR two <> 0").withColumn("_n", F.row_number().over(again)).where("_n > 1")
    return whole.unionByName(found.where("one = 0 AND two = 0").drop("one", "two")).unionByName(late.drop("one", "two", "_n"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that are left), ``n_bytes``, ``n_removed`` and ``removed``, the spans taken out.

    A byte goes if it lies in a stretch of 100 bytes of UTF-8 that also starts
    earlier: in a document with a smaller ``doc_id``, or earlier in the same
    one. Repeats are judged on the input and may overlap. Null texts count as
    empty. Null ids come before all others. Rows that agree in id and text count as
    one document and get the same result. Columns of ``docs`` with the names of new ones are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "removed")
    columns = docs.columns
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    found = find_repeats(docs.select(own.alias("doc"), "text"))
    spans = found.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("tag", "start", "end")).alias("_spans"))
    joined = docs.select(F.struct(*quoted(docs)).alias("row"), F.col("text").alias("_text"), own.alias("_doc")).join(spans, "_doc", "left")
    joined = joined.select("row", F.col("_text").alias("text"), F.col("_spans").alias("spans"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text, merged = (text or "").encode("utf-8"), []
                tag = _text_tag(text) if spans else 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or () if s["tag"] == tag):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(edge for span in merged for edge in span.values()), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((kept, len(text), len(text) - len(kept), merged))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["row", "kept", "n_bytes", "n_removed", "removed"])

    kinds = joined.select("row", *[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("kept", "binary"), ("n_bytes", "long"), ("n_removed", "long"), ("removed", "array<struct<start:long,end:long>>"))]).schema
    done = joined.mapInArrow(batches, kinds)
    return done.select("row.*", "kept", "n_bytes", "n_removed", "removed")
