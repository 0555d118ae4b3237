"""Report scoring: anchor, pair counts, severities and the signal score.

The anchor ("now") is the newest ``date_reported`` of the rows in scope, not
the clock. It is attached as a scalar subquery, which Spark evaluates once
before the main job and inlines as a value, so no join is needed for it.

Pair counts are a partial (map-side combined) aggregate joined back to the
rows on the exact pair. Adaptive execution broadcasts the count table when its
runtime size is small and otherwise sort-merges, splitting skewed partitions
of a hot pair; a window count would instead send a hot pair to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilkit.functions import scores, severity
from vigilkit.sources.tables import PAIR


def anchor_of(df: DataFrame, date_col: str = "date_reported") -> Column:
    """The newest date of ``df`` as a scalar-subquery column."""
    return df.select(F.max(date_col)).scalar()


def with_anchor(df: DataFrame, date_col: str = "date_reported", name: str = "anchor") -> DataFrame:
    """Add the anchor of ``df`` itself as a column."""
    return df.withColumn(name, anchor_of(df, date_col))


def pair_counts(df: DataFrame, name: str = "pair_count") -> DataFrame:
    """Rows per exact (drug_name, adverse_event); pairs with a null key are left out."""
    return (df.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias(name)))


def with_pair_count(df: DataFrame, name: str = "pair_count") -> DataFrame:
    """Attach each row's pair count; null when either key is null."""
    return df.join(pair_counts(df, name), on=PAIR, how="left")


def score_reports(df: DataFrame, keep_parts: bool = False) -> DataFrame:
    """Score every row of ``df`` within ``df`` itself.

    Adds ``severity`` (case severity), ``pair_count``, ``anchor`` and
    ``signal_score``; with ``keep_parts`` also ``rarity`` and ``recency``.
    Scores depend on the scope: filter first, then score.
    """
    out = (with_pair_count(df)
           .withColumn("anchor", anchor_of(df))
           .withColumn("severity", severity.case_severity())
           .withColumn("signal_score", scores.signal_score("severity", "pair_count",
                                                           "date_reported", "anchor")))
    if keep_parts:
        out = (out.withColumn("rarity", scores.rarity("pair_count"))
               .withColumn("recency", scores.recency("date_reported", "anchor")))
    return out


def pair_risk(df: DataFrame) -> DataFrame:
    """Report count, dated count and mean signal score of every observed pair.

    Rarity is constant within a pair, so the mean score over the ``m`` dated
    rows of a pair with ``n`` rows is
    ``2*sum(severity)/m + 3/(1+n) + 2*(1 - sum(days)/(365*m))`` over dated rows.
    One partial aggregate computes it; no per-row pair count is joined back.
    The sums are integers, so the result does not depend on partitioning.
    """
    anchor = anchor_of(df)
    dated = F.col("date_reported").isNotNull()
    sev = severity.case_severity()
    days = scores.clipped_days("date_reported", anchor)
    agg = (df.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
           .groupBy(*PAIR)
           .agg(F.count(F.lit(1)).alias("count"),
                F.count_if(dated).alias("dated"),
                F.sum(F.when(dated, sev)).alias("_sev"),
                F.sum(days).alias("_days")))
    m = F.col("dated").cast("double")
    avg_risk = (F.lit(scores.SEVERITY_WEIGHT) * F.col("_sev") / m
                + F.lit(scores.RARITY_WEIGHT) / (F.lit(1.0) + F.col("count").cast("double"))
                + F.lit(scores.RECENCY_WEIGHT)
                * (F.lit(1.0) - F.col("_days") / (F.lit(float(scores.RECENCY_DAYS)) * m)))
    return (agg.withColumn("avg_risk", F.when(F.col("dated") > 0, avg_risk))
            .drop("_sev", "_days"))
