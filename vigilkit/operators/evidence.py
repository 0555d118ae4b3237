"""What the stored reports said about a drug-event pair at the moment a case arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.functions import severity, stats
from vigilkit.session import work_root
from vigilkit.sources.tables import PAIR

# What reports are counted by: the pair, its drug, its event, and all reports together.
KEY = ["scope", *PAIR]


def _by_scope(df: DataFrame, *values: str) -> DataFrame:
    """Each row once for its pair, its drug and its event, as far as it has them."""
    drug, event = map(F.col, PAIR)
    scopes = [("pair", drug, event), ("drug", drug, F.lit("")), ("event", F.lit(""), event)]
    keys = F.array(*[F.struct(F.lit(name).alias("scope"), d.alias(PAIR[0]), e.alias(PAIR[1])) for name, d, e in scopes])
    return (df.select(F.explode(keys).alias("key"), *values).select("key.*", *values)
            .where(" AND ".join(f"{c} IS NOT NULL" for c in PAIR)))


def _in_total(df: DataFrame, *values: str) -> DataFrame:
    return df.select(F.lit("all").alias("scope"), *[F.lit("").alias(c) for c in PAIR], *values)


def counts_before(reports: DataFrame, cases: DataFrame) -> DataFrame:
    """For each case and scope the reports received before it: ``n``, ``serious`` and ``last``, the newest arrival.

    Reports and cases are sorted together by scope and time over all partitions, so a pair, or the whole table,
    may spread over many tasks. Running counts are taken within a partition; what the partitions before
    hold of the same key is added from a table with one row per key and partition. The sorted rows are
    checkpointed, because both steps must see the same partitions.
    """
    spark = reports.sparkSession
    asked = _by_scope(cases, "received_at", "case_id")
    known = reports.select(*PAIR, "received_at", severity.is_serious("outcome").cast("long").alias("serious"))
    relevant = _by_scope(known, "received_at", "serious").join(asked.select(*KEY).distinct(), on=KEY, how="left_semi")
    is_report = F.col("case_id").isNull().cast("int")
    rows = (relevant.unionByName(_in_total(known, "received_at", "serious"))
            .unionByName(asked.unionByName(_in_total(cases, "received_at", "case_id")), allowMissingColumns=True)
            .withColumn("report", is_report))
    order = [*KEY, "received_at", "report"]  # a case comes before the reports of the same moment
    work_root(spark)
    placed = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .withColumn("part", F.spark_partition_id()).checkpoint())

    arrival = F.when(F.col("report") == 1, F.col("received_at"))
    totals = {"n": F.sum("report"), "serious": F.sum("serious"), "last": F.max(arrival)}
    so_far = Window.partitionBy("part", *KEY).orderBy("received_at", "report").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("part", *KEY, "case_id", *[total.over(so_far).alias(name) for name, total in totals.items()])
    parts = placed.groupBy("part", *KEY).agg(*[total.alias(name) for name, total in totals.items()])
    earlier = Window.partitionBy(*KEY).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", *KEY, F.sum("n").over(earlier).alias("n0"), F.sum("serious").over(earlier).alias("serious0"),
                          F.max("last").over(earlier).alias("last0")).where("n0 > 0")
    plus = lambda name: (F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}0", F.lit(0))).alias(name)
    return (running.where("case_id IS NOT NULL").join(before, on=["part", *KEY], how="left")
            .select("case_id", "scope", plus("n"), plus("serious"), F.greatest("last", "last0").alias("last")))


def watches(cases: DataFrame, watched: DataFrame) -> DataFrame:
    """``watch_ids`` of each case whose pair was under watch when it arrived; upper and lower case are alike."""
    folded = [F.lower(c).alias(f"_{c}") for c in PAIR]
    return (cases.select("case_id", "received_at", *folded)
            .join(watched.select("watch_id", "added_on", *folded), on=[f"_{c}" for c in PAIR])
            .where("added_on <= received_at").groupBy("case_id").agg(F.sort_array(F.collect_set("watch_id")).alias("watch_ids")))


def case_evidence(cases: DataFrame, reports: DataFrame, watched: DataFrame) -> DataFrame:
    """One row per case: its pair's 2x2 counts and PRR among the reports known by then, and who watched the pair.

    Cases delivered repeatedly count once. All but ``watch_ids`` is null for a case without drug or event.
    """
    cases = cases.select("case_id", "received_at", *PAIR).dropDuplicates(["case_id"])
    whole = cases.where(" AND ".join(f"{c} IS NOT NULL" for c in PAIR))
    of = lambda scope, value: F.max(F.when(F.col("scope") == scope, F.col(value)))
    counts = counts_before(reports, whole).groupBy("case_id").agg(
        of("pair", "n").alias("a"), of("drug", "n").alias("of_drug"), of("event", "n").alias("of_event"), of("all", "n").alias("n"),
        of("pair", "serious").alias("serious"), of("pair", "last").alias("last_received"))
    table = counts.select("case_id", "a", (F.col("of_drug") - F.col("a")).alias("b"), (F.col("of_event") - F.col("a")).alias("c"),
                          (F.col("n") - F.col("of_drug") - F.col("of_event") + F.col("a")).alias("d"), "serious", "last_received")
    return (cases.select("case_id").join(table.withColumn("prr", stats.prr()), on="case_id", how="left").join(watches(cases, watched), on="case_id", how="left")
            .select("case_id", "a", "b", "c", "d", "prr", "serious", "last_received",
                    F.coalesce("watch_ids", F.array().cast("array<bigint>")).alias("watch_ids")))
