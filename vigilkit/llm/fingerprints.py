"""SimHash fingerprints of texts, and a search for near ones, in DataFrame functions only.

Every word votes on 64 bits with its hash, with its length as its weight. Texts that share
most of their words agree in most bits. Equal texts have equal fingerprints;
texts without words have the fingerprint 0.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
# Two counters of 32 bits in one long: bit j of a hash counts in the lower half, bit j + 32 in the upper.
_LANES = (1 << 32) | 1


def words(text: Column) -> Column:
    """The lower-case words of a text; empty strings among them have no weight."""
    return F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\r\f\v", "     "), " ")


def simhash(rows: DataFrame, keys: list[str], word: str) -> DataFrame:
    """One 64-bit ``fingerprint`` for each group of rows with a word each.

    Votes are sums, so they are added up before any shuffle.
    """
    weight, value = F.char_length(word).cast("long"), F.xxhash64(word)
    votes = [F.sum(weight * F.shiftrightunsigned(value, j).bitwiseAND(F.lit(_LANES))).alias(f"_v{j}")
             for j in range(BITS // 2)]
    counted = rows.groupBy(*keys).agg(F.sum(weight).alias("_all"), *votes)
    half = F.lit((1 << 32) - 1)
    bits = [F.when(2 * (F.col(f"_v{j}").bitwiseAND(half) if not upper else F.shiftrightunsigned(F.col(f"_v{j}"), 32))
                   > F.col("_all"), F.shiftleft(F.lit(1).cast("long"), j + 32 * upper)).otherwise(F.lit(0).cast("long"))
            for upper in (0, 1) for j in range(BITS // 2)]
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Every document with the text of the next one in ascending ``doc_id`` order; the first follows the last.

    Adds ``bucket`` and ``place`` (the row's range of ids and its rank in it)
    and ``next_text``. Texts are shuffled once, into ranges of ids with equally
    many rows. Null ids come first; rows with equal ids are ordered by a hash
    of their text. A single row is its own next one.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0]
    bounds = sorted(set(bounds or []))
    # Found in two steps, among every 64th bound and then among the 64 behind it.
    coarse, fine = bounds[::64], [bounds[i:i + 64] for i in range(0, len(bounds), 64)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound < F.col("doc_id")))

    bucket = F.lit(0)
    if bounds:
        longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
        step = below(longs(coarse))
        bucket = F.when(F.col("doc_id").isNull() | (step == 0), 0).otherwise(
            (step - 1) * 64 + below(F.element_at(F.array(*map(longs, fine)), F.greatest(step, F.lit(1)))))
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("bucket", bucket)
    order = Window.partitionBy("bucket").orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    placed = dealt.select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("_lead"))
    # One row per bucket: its first text belongs after the last row of the bucket before.
    firsts = placed.where("place = 1").select(F.col("bucket").alias("_of"), F.col("text").alias("_first"))
    across = Window.orderBy("_of")
    last = F.max("_of").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select(F.coalesce(F.lag("_of").over(across), last).alias("bucket"), "_first")
    return (placed.join(firsts, "bucket", "left")
            .select("bucket", "place", "doc_id", "text", F.coalesce("_lead", "_first").alias("next_text")))


def compare_edited(docs: DataFrame) -> DataFrame:
    """How far the fingerprint of each text moves when its second half is replaced.

    The last half of the characters gives way to the beginning of the next
    document. Returns ``doc_id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness of the first fingerprint to the
    edited text's (``near_edited``) and to the next document's (``near_next``).
    Null texts count as empty.
    """
    near = with_next_text(docs)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    near = near.select("bucket", "place", "doc_id", F.char_length("text").cast("long").alias("n_chars"), "text",
                       "next_text", edited.alias("edited_text"))
    near = near.withColumn("edited_sha256", F.sha2("edited_text", 256))
    keys = ["bucket", "place", "doc_id", "n_chars", "edited_sha256"]
    each = near.select(*keys, F.posexplode(F.array("text", "edited_text", "next_text")).alias("version", "_text"))
    each = each.select(*keys, "version", F.explode(words(F.col("_text"))).alias("word"))
    prints = simhash(each, [*keys, "version"], "word")
    versions = [F.max(F.when(F.col("version") == i, F.col("fingerprint"))).alias(f"_f{i}") for i in range(3)]
    return prints.groupBy(*keys).agg(*versions).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("_f0")).alias("fingerprint"),
        as_text(F.col("_f1")).alias("edited_fingerprint"), likeness(F.col("_f0"), F.col("_f1")).alias("near_edited"),
        likeness(F.col("_f0"), F.col("_f2")).alias("near_next"))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart: ``query``, ``found``, ``distance``.

    Both tables have a long column ``fingerprint``; repeated ones count once. The bits are cut into ``radius + 2``
    blocks. Two near fingerprints agree in at least two whole blocks, so a
    table for each pair of blocks, keyed by their bits, finds every one.
    """
    blocks = [range(BITS * i // (radius + 2), BITS * (i + 1) // (radius + 2)) for i in range(radius + 2)]
    masks = [sum(1 << bit for block in pair for bit in block) for pair in combinations(blocks, 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("i"), F.col(name).bitwiseAND(F.lit(mask)).alias("bits"))
                for i, mask in enumerate(signed)]
        return rows.select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(F.array(*keys)).alias("key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return (tables(queries, "query").join(tables(fingerprints, "found"), "key").select("query", "found", distance.alias("distance"))
            .where((F.col("distance") <= radius) & (F.col("distance") > 0)).distinct())
