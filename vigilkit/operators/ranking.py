"""Ranking helpers: global top-k and exact, skew-safe top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets of the first top-k stage when none are given: the session's shuffle
# partition count, so that a hot group is spread as widely as a shuffle is.
DEFAULT_SALT_BUCKETS = None


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition keeps
    its own k best rows and only those reach the final merge, so no full sort
    runs. The rank is then numbered over the k rows alone.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_of: Column | None = None,
                    salt_buckets: int | None = DEFAULT_SALT_BUCKETS, limit_col: str | None = None) -> DataFrame:
    """The ``k`` best rows of every group, ranked 1..k, exact and skew-safe.

    A plain window over the group would sort all rows of a hot group in one
    task. Instead, stage one ranks within (group, salt) and keeps k rows per
    bucket, which splits a hot group across ``salt_buckets`` tasks; stage two
    ranks the at most ``salt_buckets * k`` survivors of each group. The global
    top k of a group is always among its buckets' top k, so the result is exact.
    ``order`` must be a total order (end it with a unique column) for ties to
    be stable. ``limit_col`` optionally cuts each group to a smaller per-row limit.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    if salt_buckets is None:
        salt_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if salt_of is None:
        salt_of = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(salt_buckets)))
    stage1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    kept = (salted.withColumn("_r1", F.row_number().over(stage1))
            .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    stage2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = kept.withColumn(rank_col, F.row_number().over(stage2).cast("int"))
    # A literal bound lets Spark cut each group to k rows before the shuffle, too.
    ranked = ranked.where(F.col(rank_col) <= F.lit(k))
    if limit_col is not None:
        ranked = ranked.where(F.col(rank_col) <= F.col(limit_col))
    return ranked


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None, rank_type: str = "int") -> DataFrame:
    """Number all rows 1..n by ``order`` without funnelling them through one task.

    Rows are range-partitioned on the order and sorted within each partition;
    ``monotonically_increasing_id`` then gives each row its position inside
    its partition, and a prefix sum over the per-partition row counts (one
    row per partition, a bounded table) turns positions into global ranks.
    The sorted partitions are checkpointed to the shared checkpoint folder
    first: range bounds come from a sample, so the counts and the positions
    must be read from one fixed copy, which also cuts the lineage.
    ``order`` must be a total order for the ranks to be stable.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    from vigilkit.session import work_root
    work_root(df.sparkSession)
    sorted_df = df.repartitionByRange(int(n), *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (sorted_df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), on="_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast(rank_type)).drop(
        "_pid", "_pos", "_offset")
