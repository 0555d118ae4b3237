"""Summary jobs over the stored reports: KPIs, heatmap, drill-downs, profiles, checks.

Each public function takes ``(spark, data_dir)``; SQL constants state the
deterministic ones in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.operators import ranking, summaries
from vigilkit.sources.tables import read_reports

# The event pattern of the standing drill-down.
DRILL_DOWN_EVENT = "seizure"


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the report table."""
    return summaries.kpis(read_reports(spark, data_dir))


def heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed drug-event cells with count and intensity."""
    return summaries.heatmap(read_reports(spark, data_dir)).select("drug_name", "adverse_event", "count",
                                                                    "intensity")


def event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-down for the event pattern 'seizure'."""
    return summaries.event_stats(read_reports(spark, data_dir), DRILL_DOWN_EVENT)


def event_stats_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-down of every distinct event value."""
    return summaries.event_stats_all(read_reports(spark, data_dir))


def drug_severity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug ranked by mean KPI severity (ties by name)."""
    per_drug = summaries.drug_severity(read_reports(spark, data_dir))
    ranked = ranking.global_rank(per_drug, [F.col("score").desc(), F.col("drug_name").asc()])
    return ranked.select("drug_name", "reports", "score", "rank")


def drug_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-drug profile."""
    return summaries.drug_summary(read_reports(spark, data_dir))


def monthly_drug_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and serious outcomes per drug and month."""
    return summaries.monthly_drug_volume(read_reports(spark, data_dir))


def report_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and padded cells per column of the report table."""
    return summaries.quality_counts(read_reports(spark, data_dir))


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of reports repeating each other in every content field."""
    return summaries.duplicate_groups(read_reports(spark, data_dir))


def repeat_patient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs reported more than once by the same patient, with patient and extra-report counts."""
    return summaries.repeat_patient_pairs(read_reports(spark, data_dir))


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most reported pairs."""
    return summaries.top_pairs(read_reports(spark, data_dir), 20)


def approx_distinct_patients_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and approximate distinct patients per drug."""
    return summaries.distinct_patients_by_drug(read_reports(spark, data_dir))


def approx_age_quantiles_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per event."""
    return summaries.age_quantiles_by_event(read_reports(spark, data_dir))


_KPI_SEV = """(CASE lower(outcome) WHEN 'fatal' THEN 3 WHEN 'hospitalized' THEN 2 ELSE 0 END
   + CASE lower(adverse_event) WHEN 'liver toxicity' THEN 3 WHEN 'seizure' THEN 2 ELSE 0 END)"""
_SERIOUS = "coalesce(lower(outcome) IN ('fatal', 'hospitalized'), false)"
_FLAGGED = _SERIOUS + " OR coalesce(lower(adverse_event) IN ('seizure', 'liver toxicity'), false)"

KPIS_SQL = f"""
WITH g AS (SELECT count(DISTINCT drug_name) * count(DISTINCT adverse_event) AS cells FROM case_reports
           WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL AND date_reported IS NOT NULL),
d AS (SELECT drug_name, avg({_KPI_SEV}) AS score FROM case_reports WHERE drug_name IS NOT NULL GROUP BY 1),
t AS (SELECT drug_name, score FROM d ORDER BY score DESC, drug_name LIMIT 5)
SELECT count(*)::BIGINT AS total_reports, count_if({_FLAGGED})::BIGINT AS flagged_events,
  (SELECT least(coalesce(max(cells), 0), 5)::INT FROM g) AS new_signals_detected,
  coalesce((SELECT list({{'drug_name': drug_name, 'score': score}} ORDER BY score DESC, drug_name) FROM t), [])
    AS top_risk_drugs
FROM case_reports
"""

HEATMAP_SQL = """
WITH c AS (SELECT drug_name, adverse_event, count(*) AS count FROM case_reports
           WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY 1, 2)
SELECT drug_name, adverse_event, count, count::DOUBLE / (SELECT max(count) FROM c) AS intensity FROM c
"""

EVENT_STATS_SQL = """
WITH m AS (SELECT * FROM case_reports WHERE regexp_matches(adverse_event, 'seizure', 'i')),
a AS (SELECT max(date_reported) AS anchor FROM m),
bd AS (SELECT drug_name, count(*) AS count FROM m WHERE drug_name IS NOT NULL GROUP BY 1
       ORDER BY count DESC, drug_name LIMIT 10),
cs AS (SELECT patient_id, drug_name, date_reported, report_seq FROM m
       ORDER BY date_reported DESC NULLS LAST, report_seq LIMIT 10)
SELECT 'seizure' AS event, count(*)::BIGINT AS total,
  count_if(date_reported >= (SELECT anchor FROM a) - INTERVAL 30 DAY)::BIGINT AS recent_30d,
  coalesce((SELECT list({'drug_name': drug_name, 'count': count} ORDER BY count DESC, drug_name) FROM bd), [])
    AS by_drug,
  coalesce((SELECT list({'patient_id': patient_id, 'drug_name': drug_name, 'date_reported': date_reported}
            ORDER BY date_reported DESC NULLS LAST, report_seq) FROM cs), []) AS cases
FROM m
"""

EVENT_STATS_ALL_EVENTS_SQL = """
WITH r AS (SELECT * FROM case_reports WHERE adverse_event IS NOT NULL),
a AS (SELECT adverse_event, max(date_reported) AS anchor FROM r GROUP BY 1),
t AS (SELECT r.adverse_event, count(*)::BIGINT AS total,
        coalesce(count_if(r.date_reported >= a.anchor - INTERVAL 30 DAY), 0)::BIGINT AS recent_30d
      FROM r JOIN a USING (adverse_event) GROUP BY 1),
bd AS (SELECT adverse_event, drug_name, count, row_number() OVER (PARTITION BY adverse_event
         ORDER BY count DESC, drug_name) AS rk
       FROM (SELECT adverse_event, drug_name, count(*) AS count FROM r WHERE drug_name IS NOT NULL GROUP BY 1, 2)),
cs AS (SELECT adverse_event, patient_id, drug_name, date_reported, row_number() OVER (PARTITION BY adverse_event
         ORDER BY date_reported DESC NULLS LAST, report_seq) AS rk FROM r)
SELECT t.adverse_event, t.total, t.recent_30d,
  coalesce((SELECT list({'drug_name': drug_name, 'count': count} ORDER BY rk) FROM bd
            WHERE bd.adverse_event = t.adverse_event AND rk <= 10), []) AS by_drug,
  (SELECT list({'patient_id': patient_id, 'drug_name': drug_name, 'date_reported': date_reported} ORDER BY rk)
   FROM cs WHERE cs.adverse_event = t.adverse_event AND rk <= 10) AS cases
FROM t
"""

DRUG_SEVERITY_RANKING_SQL = f"""
SELECT drug_name, reports, score, (row_number() OVER (ORDER BY score DESC, drug_name))::INT AS rank FROM (
  SELECT drug_name, count(*) AS reports, avg({_KPI_SEV}) AS score FROM case_reports
  WHERE drug_name IS NOT NULL GROUP BY 1)
"""

DRUG_SUMMARY_SQL = f"""
SELECT drug_name, count(*) AS reports, count_if({_FLAGGED}) AS flagged, count_if({_SERIOUS}) AS serious,
  count(DISTINCT adverse_event) AS events,
  coalesce(count_if(date_reported >= (SELECT max(date_reported) FROM case_reports) - INTERVAL 30 DAY), 0)
    AS recent_30d,
  min(date_reported) AS first_date, max(date_reported) AS last_date
FROM case_reports WHERE drug_name IS NOT NULL GROUP BY 1
"""

MONTHLY_DRUG_VOLUME_SQL = f"""
SELECT drug_name, date_trunc('month', date_reported)::DATE AS month, count(*) AS reports,
  count_if({_SERIOUS}) AS serious
FROM case_reports WHERE drug_name IS NOT NULL AND date_reported IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_REPORT_GROUPS_SQL = """
SELECT min(report_seq) AS first_seq, count(*) AS copies, list(report_seq ORDER BY report_seq) AS seqs,
  min(received_at) AS first_received
FROM case_reports
GROUP BY patient_id, sex, age, drug_name, indication, adverse_event, outcome, date_reported
HAVING count(*) >= 2
"""

REPORT_QUALITY_COUNTS_SQL = """
WITH cols AS (
  SELECT 'report_seq' AS column_name, NULL::VARCHAR AS v, report_seq IS NULL AS is_null, false AS txt
    FROM case_reports
  UNION ALL SELECT 'patient_id', NULL, patient_id IS NULL, false FROM case_reports
  UNION ALL SELECT 'sex', sex, sex IS NULL, true FROM case_reports
  UNION ALL SELECT 'age', NULL, age IS NULL, false FROM case_reports
  UNION ALL SELECT 'drug_name', drug_name, drug_name IS NULL, true FROM case_reports
  UNION ALL SELECT 'indication', indication, indication IS NULL, true FROM case_reports
  UNION ALL SELECT 'adverse_event', adverse_event, adverse_event IS NULL, true FROM case_reports
  UNION ALL SELECT 'outcome', outcome, outcome IS NULL, true FROM case_reports
  UNION ALL SELECT 'date_reported', NULL, date_reported IS NULL, false FROM case_reports
  UNION ALL SELECT 'received_at', NULL, received_at IS NULL, false FROM case_reports)
SELECT column_name, count(*) AS "rows", count_if(is_null) AS nulls,
  count_if(txt AND v IS NOT NULL AND (regexp_matches(v, '^\\s*$') OR lower(v) = 'nan'))
    AS blanks,
  count_if(txt AND v IS NOT NULL AND regexp_matches(v, '^\\s|\\s$')) AS padded
FROM cols GROUP BY column_name
"""

REPEAT_PATIENT_PAIRS_SQL = """
WITH p AS (SELECT patient_id, drug_name, adverse_event, count(*) AS n FROM case_reports
           WHERE patient_id IS NOT NULL AND drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY 1, 2, 3)
SELECT drug_name, adverse_event, count(*) AS patients, count_if(n >= 2) AS repeat_patients,
  sum(n - 1)::BIGINT AS repeat_reports
FROM p GROUP BY 1, 2
"""

APPROX_TOP_PAIRS_SQL = """
SELECT (row_number() OVER (ORDER BY approx_count DESC, drug_name, adverse_event))::INT AS rank,
  drug_name, adverse_event, approx_count FROM (
  SELECT drug_name, adverse_event, count(*) AS approx_count FROM case_reports
  WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 20
"""
