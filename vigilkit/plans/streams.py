"""Streaming jobs run to completion over a data folder's tables.

Each function streams one stored table as it would arrive (a file source),
runs the job until the source is drained, and returns the job's output table.
Every call works in a fresh run folder below the shared work folder: its
checkpoint and outputs. Calling the library jobs again with the same folder
resumes from the checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.plans import triage as triage_plans
from vigilkit.session import new_run_folder
from vigilkit.sources.tables import read_table, table_path
from vigilkit.streaming import jobs


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return jobs.read_stream(spark, table_path(data_dir, name), schema)


def report_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of all and flagged reports over the report stream."""
    run = new_run_folder(spark, "report_totals_stream")
    src = _source(spark, data_dir, "case_reports")
    jobs.run(lambda: jobs.start_report_totals(src, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def report_pair_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per pair over the report stream."""
    run = new_run_folder(spark, "report_pair_counts_stream")
    src = _source(spark, data_dir, "case_reports")
    jobs.run(lambda: jobs.start_pair_counts(src, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def monthly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per pair and month kept up to date as reports stream in."""
    run = new_run_folder(spark, "monthly_counts_stream")
    src = _source(spark, data_dir, "case_reports")
    jobs.run(lambda: jobs.start_monthly_counts(src, f"{run}/table", f"{run}/checkpoint"))
    out = jobs.read_versioned(spark, f"{run}/table")
    if out is None:
        return spark.createDataFrame([], "drug_name string, adverse_event string, month date, count bigint")
    return out


def serious_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reports and serious outcomes, late or undated rows set aside."""
    run = new_run_folder(spark, "serious_volume_stream")
    src = _source(spark, data_dir, "case_reports")
    jobs.run(lambda: jobs.start_serious_volume(src, f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_serious_volume(spark, f"{run}/out")


def triaged_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean stand-in probability of signal cases per pair."""
    run = new_run_folder(spark, "triaged_pairs_stream")
    src = _source(spark, data_dir, "triage_cases")
    jobs.run(lambda: jobs.start_triaged_pairs(src, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def triage_stream_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean model probability of signal cases per pair."""
    model = triage_plans.saved_model(spark, data_dir)
    run = new_run_folder(spark, "triage_stream_with_model")
    src = _source(spark, data_dir, "triage_cases")
    jobs.run(lambda: jobs.start_triage_with_model(src, model, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def ingest_upload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed lines of accepted files, appended as upload lines stream in."""
    run = new_run_folder(spark, "ingest_upload_stream")
    files = read_table(spark, data_dir, "upload_files")
    src = _source(spark, data_dir, "upload_lines")
    jobs.run(lambda: jobs.start_upload_ingest(src, files, f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_upload_reports(spark, f"{run}/out", files).select(
        "upload_id", F.col("line_no").cast("int").alias("line_no"), "patient_id", "sex", "age", "drug_name",
        "indication", "adverse_event", "outcome", "date_reported")


REPORT_TOTALS_STREAM_SQL = """
SELECT count(*) AS total_reports,
  count_if(coalesce(lower(outcome) IN ('fatal', 'hospitalized'), false)
           OR coalesce(lower(adverse_event) IN ('seizure', 'liver toxicity'), false)) AS flagged_events
FROM case_reports
"""

REPORT_PAIR_COUNTS_STREAM_SQL = """
SELECT drug_name, adverse_event, count(*) AS count FROM case_reports
WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_COUNTS_STREAM_SQL = """
SELECT drug_name, adverse_event, date_trunc('month', date_reported)::DATE AS month, count(*) AS count
FROM case_reports WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL AND date_reported IS NOT NULL
GROUP BY 1, 2, 3
"""

SERIOUS_VOLUME_STREAM_SQL = """
WITH t AS (SELECT *, date_reported IS NULL OR received_at > date_reported + INTERVAL 90 DAY AS late
           FROM case_reports)
SELECT date_reported::DATE AS day, count(*) AS reports,
  count_if(coalesce(lower(outcome) IN ('fatal', 'hospitalized'), false)) AS serious,
  (SELECT count_if(late) FROM t) AS quarantined
FROM t WHERE NOT late GROUP BY 1
"""

TRIAGED_PAIRS_STREAM_SQL = """
WITH t AS (SELECT *, ((case_id * 37) % 64)::DOUBLE / 64 AS p FROM triage_cases)
SELECT drug_name, adverse_event, count(*) AS count, avg(p) AS avg_prob FROM t
WHERE p > 0.5 AND drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY 1, 2
"""
