"""Tables that a safety team draws up every month: the review queue and the periodic safety report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.functions import severity
from vigilkit.operators import disproportionality as dp
from vigilkit.operators import ebgm, scoring, trends
from vigilkit.sources.tables import PAIR, read_reports


def signal_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that meet the screening criterion for the first time in the newest month.

    Each comes with its counts at that month's end, its twelve-month slope and
    its shrunk observed-to-expected ratio. Undated reports are left out.
    """
    dated = read_reports(spark, data_dir).where(F.col("date_reported").isNotNull())
    newest = F.trunc(scoring.anchor_of(dated).cast("date"), "month")
    new = dp.first_signals(dated).where(F.col("first_month") == newest)
    pairs = ebgm.with_expected(dp.contingency(dated))
    shrunk = ebgm.shrink(pairs, ebgm.fit_prior(pairs)).select(*PAIR, "ebgm")
    out = new.join(shrunk, on=PAIR).join(trends.sparse_slopes(dated), on=PAIR, how="left")
    out = out.withColumn("n_value", F.coalesce(F.col("n_value"), F.lit(0).cast("bigint")))
    return out.select(F.col("first_month").alias("month"), *PAIR, "a", "b", "c", "d", "prr", "chi_squared", "n_value",
                      trends.slope().alias("slope"), "ebgm")


def safety_update_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serious and other reports per drug and event, in the last twelve months and in total, and per drug.

    Reports that agree in all but their position and arrival count once. Counts
    are added up per patient first, so that a hot drug reaches no task whole.
    """
    reports = read_reports(spark, data_dir)
    start = F.add_months(F.trunc(scoring.anchor_of(reports).cast("date"), "month"), 1 - trends.WINDOW_MONTHS)
    recent, serious = F.coalesce(F.col("date_reported") >= start, F.lit(False)), severity.is_serious()
    counts = {"serious_interval": serious & recent, "other_interval": ~serious & recent,
              "serious_total": serious, "other_total": ~serious, "_earlier": F.col("date_reported") < start}
    once = reports.drop("report_seq", "received_at").where(F.col("drug_name").isNotNull()).distinct()
    per_patient = once.groupBy(*PAIR, "patient_id").agg(*[F.count_if(rows).alias(name) for name, rows in counts.items()])
    levels = F.array(F.struct(F.lit("event").alias("level"), F.col("adverse_event")),
                     F.struct(F.lit("drug").alias("level"), F.lit("All events").alias("adverse_event")))
    rows = per_patient.select("drug_name", "patient_id", *counts, F.inline(levels)).where(F.col("adverse_event").isNotNull())
    out = rows.groupBy("level", *PAIR).agg(*[F.sum(name).alias(name) for name in counts],
                                           F.count_distinct("patient_id").alias("patients"))
    is_new = (F.col("serious_interval") + F.col("other_interval") > 0) & (F.col("_earlier") == 0)
    return out.select("level", *PAIR, "serious_interval", "other_interval", "serious_total", "other_total", "patients",
                      is_new.alias("is_new"))


SAFETY_UPDATE_TABLES_SQL = """
WITH r AS (SELECT DISTINCT patient_id, sex, age, drug_name, indication, adverse_event, outcome, date_reported
           FROM case_reports WHERE drug_name IS NOT NULL),
m AS (SELECT date_trunc('month', max(date_reported)) - INTERVAL 11 MONTH AS start FROM case_reports),
x AS (SELECT drug_name, adverse_event, patient_id, coalesce(lower(outcome) IN ('fatal', 'hospitalized'), false) AS serious,
        coalesce(date_reported >= start, false) AS recent, coalesce(date_reported < start, false) AS earlier FROM r, m),
l AS (SELECT 'event' AS level, * FROM x WHERE adverse_event IS NOT NULL
      UNION ALL SELECT 'drug', * REPLACE ('All events' AS adverse_event) FROM x)
SELECT level, drug_name, adverse_event, count_if(serious AND recent)::BIGINT AS serious_interval,
  count_if(NOT serious AND recent)::BIGINT AS other_interval, count_if(serious)::BIGINT AS serious_total,
  count_if(NOT serious)::BIGINT AS other_total, count(DISTINCT patient_id) AS patients,
  count_if(recent) > 0 AND count_if(earlier) = 0 AS is_new
FROM l GROUP BY ALL
"""
