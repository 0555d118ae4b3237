"""Case narratives: a templated note per report with highlighted key terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.functions import severity, text
from vigilkit.operators.parallel import spread
from vigilkit.sources.tables import read_reports


def narrate(df: DataFrame) -> DataFrame:
    """Note, outcome severity and term spans of every row of ``df`` (a narrow, per-row transform)."""
    with_note = spread(df).withColumn("note", text.note())
    return with_note.select(
        "report_seq", "patient_id",
        F.date_format("date_reported", "yyyy-MM-dd").alias("date_reported"),
        severity.outcome_severity().alias("severity_score"),
        "note",
        text.term_spans(F.col("note"), text.key_terms()).alias("spans"))


def case_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """A case note for every stored report."""
    return narrate(read_reports(spark, data_dir))


CASE_NARRATIVES_SQL = """
WITH n AS (
  SELECT report_seq, patient_id, strftime(date_reported, '%Y-%m-%d') AS date_reported,
    CASE lower(outcome) WHEN 'fatal' THEN 1.0 WHEN 'hospitalized' THEN 0.7 WHEN 'not recovered' THEN 0.5
      WHEN 'recovered' THEN 0.2 ELSE 0.3 END::DOUBLE AS severity_score,
    concat_ws('. ',
      CASE WHEN adverse_event = '' THEN NULL ELSE 'Adverse event: ' || coalesce(adverse_event, 'nan') END,
      CASE WHEN drug_name = '' THEN NULL ELSE 'Drug: ' || coalesce(drug_name, 'nan') END,
      CASE WHEN indication = '' THEN NULL ELSE 'Indication: ' || coalesce(indication, 'nan') END,
      CASE WHEN outcome = '' THEN NULL ELSE 'Outcome: ' || coalesce(outcome, 'nan') END) || '.' AS note,
    list_filter([adverse_event, drug_name, indication], lambda t: t IS NOT NULL AND t <> '' AND t <> 'nan') AS terms
  FROM case_reports),
s AS (
  SELECT n.report_seq, t.idx, t.term, p.i AS start
  FROM n, unnest(n.terms) WITH ORDINALITY AS t(term, idx),
       range(0, greatest(length(n.note) - length(t.term) + 1, 0)) AS p(i)
  WHERE substr(lower(n.note), p.i + 1, length(t.term)) = lower(t.term))
SELECT n.report_seq, n.patient_id, n.date_reported, n.severity_score, n.note,
  coalesce((SELECT list({'start': start::INT, 'end': (start + length(term))::INT, 'term': term}
                        ORDER BY start, idx) FROM s WHERE s.report_seq = n.report_seq), []) AS spans
FROM n
"""
