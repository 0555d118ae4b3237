"""Spreading narrow inputs before heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition ``df`` when it has fewer partitions than the cluster can run at once.

    A small file with a single row group is read by one task, so heavy per-row
    work after it (regex matching, text spans, tree training, model scoring)
    would run on one core. Large inputs already have many partitions and are
    returned unchanged, so this costs a shuffle only where it pays for itself.
    Call it on a file scan and narrow steps after it; a shuffle's output is
    already as wide as the shuffle, and asking an adaptive plan for its
    partition count would run its stages early.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


# Largest row count a join side may have to be broadcast. Its rows are short: numbers and single words.
BROADCAST_MAX_ROWS = 100_000


def broadcast_within(df: DataFrame, bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a proven upper bound on its rows is small enough."""
    from pyspark.sql import functions as F
    return F.broadcast(df) if bound <= max_rows else df
