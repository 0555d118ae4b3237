"""Removal of lines that several documents share, in DataFrame functions only.

Lines are compared by a key: white space at both ends is dropped and A-Z become
lower case. Each key is hashed to 128 bits, so that a line costs a few bytes in
the shuffles, however long it is.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilkit.llm.storage import stored

# A key on more than this share of all lines is joined by broadcast: there are at most 1000 of them.
COMMON_SHARE = 1 / 1000


def lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What lines are compared by. Only A-Z lose their case; for plain ASCII that is what ``lower`` does, faster."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _without(found: Column, dropped: Column) -> Column:
    """The text of the lines ``found`` without those at the sorted positions ``dropped``."""
    kept = F.zip_with(F.concat(F.array(F.lit(-1)), dropped), F.concat(dropped, F.array(F.size(found))),
                      lambda last, following: F.slice(found, last + 2, following - last - 1))
    return F.array_join(F.flatten(kept), "\n")


def remove_shared_lines(docs: DataFrame, at_least: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with the lines taken out of ``text`` that ``at_least`` documents share.

    The document with the smallest doc_id among them keeps the line, as often as
    it has it. Keys under ``min_chars`` code points always stay. Adds ``n_lines``,
    counted before, and ``n_dropped``; columns of these names are replaced.

    Null and empty texts have one empty line and stay as they are. Rows with the same doc_id
    are one document, so lines that only they share stay. Null ids are one document after all others. A text of
    any length is handled line by line; only the positions of its dropped lines meet in one row.
    """
    kept_columns = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    whole = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"),
                        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept_columns]).alias("document"))
    key = ["key", "key_too"]
    found = whole.select("doc_id", "text_hash", F.posexplode(lines(F.col("text"))).alias("position", "line"))
    found = found.select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("line")).where(F.char_length("line") >= min_chars)
    # A second hash with another seed makes chance matches out of the question.
    hashed = stored(found.select("doc_id", "text_hash", "position", F.xxhash64("line").alias("key"),
                                 F.xxhash64(F.lit(1), "line").alias("key_too")), "lines")

    holders = hashed if at_least <= 2 else hashed.dropDuplicates([*key, "doc_id"])
    first = F.min("doc_id")
    counted = holders.groupBy(*key).agg(first.alias("owner"), F.count(F.lit(1)).alias("n"),
                                        ((first < F.max("doc_id")) | (F.count("doc_id") < F.count(F.lit(1)))).alias("shared"))
    shared = stored(counted.where((F.col("n") >= at_least) & F.col("shared") & F.col("owner").isNotNull()), "shared-lines")

    # Lines with very common keys find their owner without a shuffle, so that no task gets all of them.
    is_common = F.col("n") > hashed.count() * COMMON_SHARE
    common = F.broadcast(shared.where(is_common).select(*key, "owner"))
    rest = hashed.join(common, key, "left_anti").join(shared.where(~is_common).select(*key, "owner"), key)
    owned = hashed.join(common, key).unionByName(rest)
    dropped = (owned.where(~F.col("doc_id").eqNullSafe(F.col("owner"))).groupBy("doc_id", "text_hash")
               .agg(F.sort_array(F.collect_set("position")).alias("dropped")))

    dropped = dropped.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"), "dropped")
    matched = whole.join(dropped, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left")
    split = matched.select("doc_id", "text", "document", "dropped", lines(F.col("text")).alias("found"))
    left = {"doc_id": F.col("doc_id"), "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("found"), F.col("dropped")))}
    columns = [left.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return split.select(*columns, F.size("found").cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
