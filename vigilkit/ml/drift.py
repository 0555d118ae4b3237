"""How far new cases have moved from the reports that the triage model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilkit.ml.triage import AGE, CATEGORICAL, NULL_CATEGORY


def _values(df: DataFrame, *keys: Column) -> DataFrame:
    """One row for every feature of every row: ``feature``, its ``value`` as text and whether it is ``missing``."""
    texts = [F.struct(F.lit(c).alias("feature"), F.coalesce(c, F.lit(NULL_CATEGORY)).alias("value"), F.col(c).isNull().alias("missing"))
             for c in CATEGORICAL]
    years = F.struct(F.lit(AGE).alias("feature"), F.coalesce(F.floor(AGE).cast("string"), F.lit("")).alias("value"), F.col(AGE).isNull().alias("missing"))
    return df.select(*keys, F.explode(F.array(*texts, years)).alias("_")).select("*", "_.*").drop("_")


def weekly_drift(reports: DataFrame, cases: DataFrame) -> DataFrame:
    """The Jensen-Shannon divergence between the values of each week's cases and those of all reports, by feature.

    It is 0 for equal shares and 1 if no value is common. Values that a week lacks add half their
    share among the reports, so a week is compared only with its own values, never with the whole vocabulary.
    ``unseen`` counts cases that the model has no code for; ages have no codes.
    """
    monday = F.date_sub(F.to_date("received_at"), F.weekday("received_at")).alias("week")
    known = _values(reports).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("known"))
    found = (_values(cases.dropDuplicates(["case_id"]), monday).groupBy("week", "feature", "value")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("missing")))
    totals = found.groupBy("week", "feature").agg(F.sum("n").alias("cases"))
    # Every case has every feature, so that all reports count for each.
    shares = (found.join(known, ["feature", "value"], "left").join(totals, ["week", "feature"])
              .withColumn("p", F.col("n") / F.col("cases"))
              .withColumn("q", F.coalesce("known", F.lit(0)) / reports.select(F.count(F.lit(1))).scalar()))
    p, q, both = F.col("p"), F.col("q"), F.col("p") + F.col("q")
    common = (p * F.log2(2 * p / both) + F.when(q > 0, q * F.log2(2 * q / both)).otherwise(0.0)) / 2
    unseen = F.when(F.col("known").isNull(), F.col("n")).otherwise(F.col("missing"))
    compared = shares.groupBy("feature", "week", "cases").agg(F.sum(common).alias("common"), F.sum("q").alias("covered"), F.sum(unseen).alias("unseen"))
    divergence = F.least(F.greatest(F.col("common") + (1 - F.col("covered")) / 2, F.lit(0.0)), F.lit(1.0))
    return compared.select("feature", "week", "cases", divergence.alias("divergence"), F.when(F.col("feature") != AGE, F.col("unseen")).alias("unseen"))
