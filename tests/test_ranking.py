"""Distributed ranking helpers against plain window and sort results, on skewed input."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vigilkit.operators import ranking


def _skewed(spark, n=20000, seed=7):
    """Made-up rows for the test: one group holds a third of them, scores have ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rnd.randrange(200)}"
        rows.append((i, g, rnd.randrange(50) if i % 11 else None))
    return spark.createDataFrame(rows, "id long, grp string, score int")


def test_top_k_per_group_equals_window(spark):
    df = _skewed(spark)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = ranking.top_k_per_group(df, ["grp"], order, 7, salt_of=F.col("id"), salt_buckets=5)
    w = Window.partitionBy("grp").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 7")
    cols = ["grp", "rank", "id", "score"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_top_k_per_group_with_row_limits(spark):
    df = _skewed(spark).withColumn("cap", F.when(F.col("grp") == "hot", 3).otherwise(1))
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = ranking.top_k_per_group(df, ["grp"], order, 5, salt_of=F.col("id"), salt_buckets=4, limit_col="cap")
    counts = {r[0]: r[1] for r in got.groupBy("grp").count().collect()}
    assert counts["hot"] == 3 and all(v == 1 for k, v in counts.items() if k != "hot")


def test_global_rank_equals_row_number(spark):
    df = _skewed(spark).repartition(6)
    order = [F.col("score").desc_nulls_last(), F.col("grp").asc(), F.col("id").asc()]
    got = ranking.global_rank(df, order, partitions=5)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.select("id", "rank").collect()) == sorted(want.select("id", "rank").collect())


def test_top_k_is_ordered_and_numbered(spark):
    df = _skewed(spark)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = [tuple(r) for r in ranking.top_k(df, order, 25).select("rank", "id").orderBy("rank").collect()]
    want = [(i + 1, r[0]) for i, r in enumerate(df.orderBy(*order).limit(25).select("id").collect())]
    assert got == want
