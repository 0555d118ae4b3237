"""Joining two report systems into one table in which no report counts twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilkit.sources.tables import PAIR, REPORT_COLUMNS

# What both systems record alike, besides the date and the age.
SHARED_TEXTS = ("sex", *PAIR, "indication", "outcome")


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Reports equal in all but position and arrival as one, with the first ``report_seq`` and the number of ``copies``."""
    content = [c for c in REPORT_COLUMNS if c != "report_seq"]
    return reports.groupBy(*content).agg(F.min("report_seq").alias("report_seq"), F.count(F.lit(1)).alias("copies"))


def pool_reports(reports: DataFrame, other: DataFrame) -> DataFrame:
    """The distinct ``reports`` and those of ``other``, conformed with its own ids as ``legacy_id``, that they don't hold.

    A report of the other system is known if one of the same day agrees with it in all texts and the age in whole years.
    Null agrees with null, except for dates: an undated report can't be recognised, so it stays.
    Reports of the other system are never compared with each other.
    """
    ours = distinct_reports(reports)
    day, years = F.to_date("date_reported"), F.floor("age")
    known = ours.where(F.col("date_reported").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in SHARED_TEXTS], years.alias("_age"), day.alias("_day"))

    def agrees(column: str | Column, with_column: str) -> Column:
        return (F.col(column) if isinstance(column, str) else column).eqNullSafe(F.col(with_column))

    same = reduce(Column.__and__, [agrees(c, f"_{c}") for c in SHARED_TEXTS], (day == F.col("_day")) & agrees(years, "_age"))
    values = [c for c in REPORT_COLUMNS if c != "report_seq"]
    new = other.join(known, same, "left_anti").select(
        F.lit("legacy").alias("source"), F.col("legacy_id").alias("source_id"), *values, F.lit(1).cast("long").alias("copies"))
    return ours.select(F.lit("stored").alias("source"), F.col("report_seq").alias("source_id"), *values, "copies").unionByName(new)
