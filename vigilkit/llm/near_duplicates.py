"""Near-duplicate documents by b-bit MinHash, confirmed on their full sets of word shingles.

1. Texts with equal sets of shingles form a class; from here on only classes count.
2. Minima of hashed sets, five to a band, put similar classes into common
   buckets. The number of bands is such that fewer than one in a million
   pairs at the threshold shares no bucket.
3. Of each minimum two bits are kept. Counting equal ones estimates the
   similarity of two classes, corrected for chance. In each bucket, the tree of the most similar
   pairs is confirmed first; it ties most copies together.
4. Then all pairs of a bucket that are still in different components and may
   reach the threshold by their estimate are compared where they are, and only links
   that join components leave the task. So no link between components is
   missed, and copies are never expanded into all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.llm.components import connected
from vigilkit.llm.storage import quoted, stored

ROWS_PER_BAND = 5
# Share of pairs at the threshold that may meet in no bucket.
MISSED = 1e-6
# Standard deviations that an estimate may lie below the threshold.
MARGIN = 5
# Buckets with more classes or shingles than this are compared in blocks of twice as many, each in a call of its own.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 21
MEMO_WORDS = 500_000


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** ROWS_PER_BAND))


@lru_cache(maxsize=4)
def _factors(count: int) -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Hashed sets of word shingles; words are split at ASCII white space and A-Z are lower-cased."""

    def __init__(self, size: int):
        self.size, self.memo = size, {}

    def __call__(self, text: str | None) -> np.ndarray:
        import xxhash

        words = (text or "").encode("utf-8").lower().split()
        if len(words) < self.size:
            return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        for word in set(words).difference(self.memo):
            self.memo[word] = xxhash.xxh64_intdigest(word)
        hashed = np.fromiter(map(self.memo.__getitem__, words), np.uint64, len(words))
        count, mixed = len(words) - self.size + 1, np.uint64(0)
        for i, factor in enumerate(_factors(self.size)):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * factor + hashed[i:i + count]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _factors(self.size + 1)[-1]
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a set under each of ``count`` hash functions."""
    lowest = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        lowest = np.minimum(lowest, (shingles[i:i + 2048, None] * _factors(count)).min(axis=0))
    return lowest


def low_bits(lowest: np.ndarray) -> bytes:
    """Two well mixed bits of each minimum, 32 to an unsigned long."""
    two = (lowest * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(62)
    padded = np.zeros(-(-len(two) // 32) * 32, np.uint64)
    padded[:len(two)] = two
    return np.bitwise_or.reduce(padded.reshape(-1, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=1).tobytes()


def estimates(one: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Estimated similarity of a signature to others: the share of equal pairs of bits, less those equal by chance."""
    unlike = one ^ others
    unlike = (unlike | (unlike >> np.uint64(1))) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(unlike).sum(axis=-1, dtype=np.int64) / count
    return (equal - 0.25) / 0.75


def sketch(docs: DataFrame, size: int, count: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, ``bands`` and ``signature`` of every text."""
    import hashlib

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        mixers = _factors(ROWS_PER_BAND)
        for batch in rows:
            out = []
            for text in batch.column("text").to_pylist():
                shingles = shingler(text)
                lowest = minima(shingles, count)
                bands = ((lowest ^ (lowest >> np.uint64(32))).reshape(-1, ROWS_PER_BAND) * mixers).sum(axis=1, dtype=np.uint64)
                bands = (bands + np.arange(len(bands), dtype=np.uint64)) * mixers[0]  # the same minima in another band differ
                out.append((len(shingles), hashlib.md5(shingles.tobytes()).digest(), bands.view(np.int64), low_bits(lowest)))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *map(pa.array, columns, kinds)],
                                             ["doc_id", "text_hash", "n_shingles", "digest", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        batches, "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>, signature binary")


def _buckets(classes: DataFrame) -> DataFrame:
    """The members of every bucket with several classes; of buckets with the same members one is kept."""
    own = Window.partitionBy("key")
    members = classes.select("node", F.explode("bands").alias("key"))
    members = members.select("key", "node", F.count(F.lit(1)).over(own).alias("n"),
                             F.bit_xor(F.xxhash64("node")).over(own).alias("who")).where("n > 1")
    members = stored(members, "buckets")
    first = members.groupBy("n", "who").agg(F.min("key").alias("key")).select("key")
    return members.join(first, "key", "left_semi").select("key", "node", "n")


def _least_estimate(count: int, percent: int) -> float:
    """The lowest estimate from ``count`` pairs of bits that a pair at the threshold may have."""
    at = percent / 100 * 0.75 + 0.25
    return percent / 100 - MARGIN * math.sqrt(at * (1 - at) / count) / 0.75


def _dealt(members: DataFrame, cells: Column) -> DataFrame:
    """Each bucket in blocks ``low``, ``high`` of two of its ``cells``, so that any two members meet in one."""
    cell = F.pmod(F.xxhash64("node"), cells).cast("int")
    dealt = members.select("*", cell.alias("cell"), F.explode(F.sequence(F.lit(0), cells - 1)).alias("other"))
    return dealt.select("*", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"))


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(table.num_rows, -1)


def _likely_links(members: DataFrame, count: int, percent: int) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of classes: the most similar ones that hold each bucket together.

    ``members`` has ``key``, ``node``, ``n`` and ``signature``.
    """
    least = _least_estimate(count, percent)
    dealt = _dealt(members, F.ceil(F.col("n") / BLOCK).cast("int")).select("key", "low", "high", "node", "signature")

    def tree(table: pa.Table) -> pa.Table:
        order = np.argsort(nodes := table["node"].to_numpy())
        nodes, signatures, a, b = nodes[order], _signatures(table)[order], [], []
        near, via, open_ = estimates(signatures[0], signatures, count), np.zeros(len(nodes), int), np.ones(len(nodes), bool)
        open_[0] = False
        for _ in range(len(nodes) - 1):
            i = int(np.where(open_, near, -9).argmax())
            if near[i] >= least:
                a.append(nodes[via[i]])
                b.append(nodes[i])
            open_[i] = False
            new = estimates(signatures[i], signatures, count)
            closer = new > near
            near[closer], via[closer] = new[closer], i
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    found = dealt.groupBy("key", "low", "high").applyInArrow(tree, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _missing_links(members: DataFrame, sets: DataFrame, count: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes of a bucket whose ``root`` differs, as many as it takes to join them.

    ``members`` has ``key``, ``node``, ``n``, ``size`` (of the set), ``signature`` and ``root``.
    """
    least, own = _least_estimate(count, percent), Window.partitionBy("key")
    split = members.select("*", (F.min("root").over(own) != F.max("root").over(own)).alias("apart"),
                           F.sum("size").over(own).alias("volume")).where("apart")
    dealt = _dealt(split, F.ceil(F.greatest(F.col("n") / BLOCK, F.col("volume") / BLOCK_SHINGLES)).cast("int"))
    dealt = dealt.select("key", "low", "high", "cell", "node", "root", "signature").join(sets, "node")

    def links(table: pa.Table) -> pa.Table:
        nodes, cell, signatures = table["node"].to_numpy(), table["cell"].to_numpy(), _signatures(table)
        one_cell = table["low"][0].as_py() == table["high"][0].as_py()
        root = np.unique(table["root"].to_numpy(), return_inverse=True)[1]
        sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        kinds, shingles = np.unique(pc.list_flatten(table["shingles"]).to_numpy(), return_inverse=True)
        mine, a, b = np.zeros(len(kinds), bool), [], []
        for i in range(len(nodes) - 1):
            small, large = np.minimum(sizes[i + 1:], sizes[i]), np.maximum(sizes[i + 1:], sizes[i])
            fit = (root[i + 1:] != root[i]) & (one_cell | (cell[i + 1:] != cell[i])) & (100 * small >= percent * large)
            later = np.flatnonzero(fit) + i + 1
            later = later[estimates(signatures[i], signatures[later], count) >= least]
            if not len(later):
                continue
            ends = np.cumsum(sizes[later])
            firsts = ends - sizes[later]
            mine[shingles[begins[i]:begins[i] + sizes[i]]] = True
            shared = mine[shingles[np.repeat(begins[later] - firsts, sizes[later]) + np.arange(ends[-1])]]
            mine[shingles[begins[i]:begins[i] + sizes[i]]] = False
            common = np.add.reduceat(shared, firsts, dtype=np.int64)
            for j in later[100 * common >= percent * (sizes[i] + sizes[later] - common)]:
                if root[j] != root[i]:
                    a.append(nodes[i])
                    b.append(nodes[j])
                    root[root == root[j]] = root[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("key", "low", "high").applyInArrow(links, "a long, b long").distinct()


def _shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node`` and its full set, from the text of one document of each wanted class."""
    import hashlib

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in rows:
            sets = [shingler(text) for text in batch.column("text").to_pylist()]
            fits = [hashlib.md5(s.tobytes()).digest() == d for s, d in zip(sets, batch.column("digest").to_pylist())]
            nodes = [node for node, fit in zip(batch.column("node").to_pylist(), fits) if fit]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([s.view(np.int64) for s, fit in zip(sets, fits) if fit], pa.list_(pa.int64()))],
                ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["first_id"])).select("node", "digest", "text")
    return texts.mapInArrow(batches, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one, other = (sets.select(F.col("node").alias(side), F.col("shingles").alias(f"_{side}")) for side in "ab")
    common = F.size(F.array_intersect("_a", "_b")).cast("long")
    both = pairs.join(one, "a").join(other, "b").withColumn("_common", common)
    return both.where(100 * F.col("_common") >= percent * (F.size("_a") + F.size("_b") - F.col("_common"))).select("a", "b")


def components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. Returns ``doc_id``,
    ``n_shingles``, ``component_id``, the smallest ``doc_id`` it is linked
    with over any number of links, and ``text_hash``. Texts with fewer words have their whole sequence
    as their set. Null texts and texts without words are linked with nothing.
    Rows with equal ids are documents of their own; null ids come last in a group.
    """
    count = ROWS_PER_BAND * band_count(percent)
    sketches = stored(sketch(docs, size, count), "sketches")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "n_shingles", "bands", "signature"))
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(best.alias("best"))
    classes = stored(classes.select("digest", F.col("best.doc_id").alias("first_id"), F.col("best.n_shingles").alias("size"), "best.bands", "best.signature",
                                    F.monotonically_increasing_id().alias("node")), "classes")
    members = stored(_buckets(classes).join(classes.select("node", "size", "signature"), "node"), "members")
    sets = stored(_shingle_sets(docs, classes.join(members, "node", "left_semi").select("node", "digest", "first_id"), size)
                  .dropDuplicates(["node"]), "sets")
    links = stored(_confirmed(_likely_links(members, count, percent), sets, percent), "links")
    roots = connected(links)
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    more = _missing_links(rooted, sets, count, percent)
    roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    grouped = classes.select("digest", "node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("digest", "component_id")
    return sketches.select("doc_id", "text_hash", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash")


def deduplicate(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``.

    Of several rows with that id the one with the smallest text hash stays, once. Documents
    without words are in no group and all stay.
    """
    found = components(docs, size, percent)
    first = F.expr("doc_id <=> component_id")
    chosen = found.where(first & (F.col("n_shingles") > 0)).groupBy("component_id").agg(
        F.min("text_hash").alias("text_hash"), F.count(F.lit(1)).alias("rows"))
    chosen = chosen.select(F.col("component_id").alias("_id"), F.col("text_hash").alias("_hash"), "rows")
    blank = found.where("n_shingles = 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                                                 F.lit(1).cast("long").alias("rows")).distinct()
    marked = docs.select(F.struct(*quoted(docs)).alias("_row"), F.col("doc_id").cast("long").alias("doc_id"),
                         F.xxhash64("text").alias("text_hash"))
    chosen = chosen.unionByName(blank)
    kept = marked.join(chosen, marked["doc_id"].eqNullSafe(chosen["_id"]) & (marked["text_hash"] == chosen["_hash"]))
    repeated = kept.where("rows > 1").dropDuplicates(["doc_id", "text_hash"])
    return kept.where("rows = 1").select("_row.*").unionByName(repeated.select("_row.*"))
