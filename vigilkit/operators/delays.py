"""Monthly trends of observed pairs, corrected for reports that are still to arrive.

Reports reach the table late, so its last months look emptier than they are. How
late is learned from all reports: F(t) is the share of reports that arrive within t days. Only reports old
enough to have shown a delay of s days tell how frequent that delay is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.functions import scores
from vigilkit.operators import scoring, trends
from vigilkit.sources.tables import PAIR


def _with_days(reports: DataFrame) -> DataFrame:
    """Dated reports with ``delay``, from report to arrival, and ``age``, from report to the newest arrival, in whole days."""
    newest = reports.select(F.max("received_at")).scalar()
    return (reports.where(F.col("date_reported").isNotNull()).withColumn("newest", newest)
            .withColumn("delay", F.greatest(scores.whole_days("date_reported", "received_at"), F.lit(0)))
            .withColumn("age_days", F.greatest(scores.whole_days("date_reported", "newest"), F.lit(0))))


def arrived_shares(reports: DataFrame) -> DataFrame:
    """``arrived``, the share of reports that arrive within ``age_days``, for every age that occurs.

    One row per distinct number of days, so the windows below run over a few thousand rows whatever the size of the table.
    """
    dated = _with_days(reports)
    both = F.array(F.struct(F.col("delay").alias("day"), F.lit(1).alias("late"), F.lit(0).alias("old")),
                   F.struct(F.col("age_days").alias("day"), F.lit(0).alias("late"), F.lit(1).alias("old")))
    days = dated.select(F.explode(both).alias("_")).groupBy("_.day").agg(F.sum("_.late").alias("late"), F.sum("_.old").alias("old"))
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    younger = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # A delay never exceeds the age, so those younger than s days are among those with a delay up to s.
    at_risk = F.sum("late").over(up_to) - F.coalesce(F.sum("old").over(younger), F.lit(0))
    kept = days.withColumn("kept", F.when(F.col("late") > 0, 1 - F.col("late") / at_risk).otherwise(1.0))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return kept.select(F.col("day").alias("age_days"), F.coalesce(F.product("kept").over(later), F.lit(1.0)).alias("arrived"), "old").where("old > 0").drop("old")


def observed_trends(reports: DataFrame) -> DataFrame:
    """Twelve monthly counts and their slope for every pair with a dated report, as found and as expected in the end.

    No other pair is built. Each report counts for 1 / F(its age) expected ones. Where F is 0 for one of them, nothing
    is known of its late arrivals, and ``expected`` and ``adjusted_slope`` are null.
    """
    dated = _with_days(reports).dropna(subset=PAIR)
    x = trends.month_index("date_reported", scoring.anchor_of(reports))
    weighted = (dated.select(*PAIR, x.alias("x"), "age_days").join(F.broadcast(arrived_shares(reports)), "age_days", "left")
                .withColumn("weight", F.when(F.col("arrived") > 0, 1 / F.col("arrived"))))
    months = range(trends.WINDOW_MONTHS)
    sums = weighted.groupBy(*PAIR).agg(
        F.array(*[F.count_if(F.col("x") == i) for i in months]).alias("counts"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("x") == i, F.col("weight"))), F.lit(0.0)) for i in months]).alias("expected"),
        F.count_if(F.col("x").isNotNull() & F.col("weight").isNull()).alias("unknown"))
    slope_of = lambda name: sum((2 * i - 11) * F.col(name)[i] for i in months) / trends.SLOPE_DENOMINATOR
    known = F.col("unknown") == 0
    return sums.select(*PAIR, "counts", slope_of("counts").alias("slope"), F.when(known, F.col("expected")).alias("expected"),
                       F.when(known, F.round(slope_of("expected"), 6)).alias("adjusted_slope"))
