"""Jobs for reviewers of single cases and for the order of events in patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilkit.operators import cascades, evidence
from vigilkit.sources.tables import read_reports, read_table


def case_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stored reports said about each incoming case's pair when it arrived."""
    return evidence.case_evidence(read_table(spark, data_dir, "triage_cases"), read_reports(spark, data_dir),
                                  read_table(spark, data_dir, "watch_pairs"))


def prescribing_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs that patients start in order to treat another drug's adverse event."""
    return cascades.prescribing_cascades(read_reports(spark, data_dir))


CASE_EVIDENCE_SQL = """
WITH cases AS (SELECT DISTINCT ON (case_id) case_id, received_at, drug_name, adverse_event FROM triage_cases),
known AS (
  SELECT k.case_id, count_if(r.drug_name = k.drug_name AND r.adverse_event = k.adverse_event) AS a,
    count_if(r.drug_name = k.drug_name) AS of_drug, count_if(r.adverse_event = k.adverse_event) AS of_event, count(r.report_seq) AS n,
    count_if(r.drug_name = k.drug_name AND r.adverse_event = k.adverse_event AND lower(r.outcome) IN ('fatal', 'hospitalized')) AS serious,
    max(r.received_at) FILTER (r.drug_name = k.drug_name AND r.adverse_event = k.adverse_event) AS last_received
  FROM cases k LEFT JOIN case_reports r ON r.received_at < k.received_at
  WHERE k.drug_name IS NOT NULL AND k.adverse_event IS NOT NULL GROUP BY k.case_id),
cells AS (SELECT case_id, a, of_drug - a AS b, of_event - a AS c, n - of_drug - of_event + a AS d, serious, last_received FROM known),
watched AS (
  SELECT case_id, list(watch_id ORDER BY watch_id) AS ids FROM cases k JOIN watch_pairs w
    ON lower(w.drug_name) = lower(k.drug_name) AND lower(w.adverse_event) = lower(k.adverse_event) AND w.added_on <= k.received_at
  GROUP BY case_id)
SELECT case_id, a::BIGINT AS a, b::BIGINT AS b, c::BIGINT AS c, d::BIGINT AS d,
  CASE WHEN a + b > 0 AND c > 0 THEN (a::DOUBLE / (a + b)) / (c::DOUBLE / (c + d)) END AS prr,
  serious::BIGINT AS serious, last_received, coalesce(ids, []) AS watch_ids
FROM cases LEFT JOIN cells USING (case_id) LEFT JOIN watched USING (case_id)
"""

PRESCRIBING_CASCADES_SQL = """
WITH r AS (
  SELECT patient_id, date_reported::DATE AS day, CASE WHEN drug_name NOT IN ('', 'nan') THEN drug_name END AS drug,
    CASE WHEN adverse_event NOT IN ('', 'nan') THEN adverse_event END AS event,
    CASE WHEN indication NOT IN ('', 'nan') THEN indication END AS indication
  FROM case_reports WHERE patient_id IS NOT NULL AND date_reported IS NOT NULL),
reactions AS (SELECT patient_id, drug, event, min(day) AS day FROM r WHERE drug IS NOT NULL AND event IS NOT NULL GROUP BY ALL),
treatments AS (SELECT patient_id, drug, indication, min(day) AS day FROM r WHERE drug IS NOT NULL AND indication IS NOT NULL GROUP BY ALL),
c AS (
  SELECT x.drug AS drug_name, x.event AS adverse_event, y.drug AS treatment_drug, count_if(y.day > x.day)::BIGINT AS patients_after,
    count_if(y.day < x.day)::BIGINT AS patients_before
  FROM reactions x JOIN treatments y ON x.patient_id = y.patient_id AND x.event = y.indication AND x.drug <> y.drug AND x.day <> y.day
  GROUP BY ALL),
s AS (SELECT *, sum(patients_after) OVER e AS sum_after, sum(patients_before) OVER e AS sum_before FROM c WINDOW e AS (PARTITION BY adverse_event))
SELECT drug_name, adverse_event, treatment_drug, patients_after, patients_before,
  patients_after::DOUBLE / nullif(patients_before, 0) AS ratio,
  patients_after::DOUBLE / nullif(patients_before, 0) / nullif(sum_after::DOUBLE / nullif(sum_before, 0), 0) AS relative
FROM s
"""
