"""Per-report jobs: severities, flags, labels, scores, searches and recent rows.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame
over the stored report table ``case_reports`` in ``data_dir``. The SQL
constants state the same results in plain SQL (DuckDB dialect, tables as views
under their own names); the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.functions import scores, severity
from vigilkit.operators import ranking, scoring, search
from vigilkit.sources.tables import read_reports, read_table

# Parameters of the standing search job.
SEARCH_PARAMS = dict(drug="velantrex", sex="f", min_age=18, max_age=65, start_date="2025-09-14")
SEARCH_LIMIT = 2000
# Rows kept per drug by the per-drug report ranking.
REPORTS_PER_DRUG = 10
# Quantiles of the signal score reported for review thresholds, and the sketch accuracy.
SCORE_QUANTILES = (0.1, 0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def report_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI, case and outcome severity of every report."""
    return read_reports(spark, data_dir).select(
        "report_seq",
        severity.kpi_severity().alias("kpi_severity"),
        severity.case_severity().alias("case_severity"),
        severity.outcome_severity().alias("outcome_severity"))


def flag_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serious and flagged-for-review markers of every report."""
    return read_reports(spark, data_dir).select(
        "report_seq", severity.is_serious().alias("serious"), severity.is_flagged().alias("flagged"))


def label_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case severity and the triage training label of every report."""
    return read_reports(spark, data_dir).select(
        "report_seq", severity.case_severity().alias("severity_score"),
        severity.triage_label().alias("is_signal"))


def report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair count, rarity, recency and signal score of every report, over the whole table."""
    scored = scoring.score_reports(read_reports(spark, data_dir), keep_parts=True)
    return scored.select("report_seq", "pair_count", "rarity", "recency", "signal_score")


def pair_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, dated count and mean signal score of every observed pair."""
    return scoring.pair_risk(read_reports(spark, data_dir)).select(
        "drug_name", "adverse_event", "count", "dated", "avg_risk")


def top_pairs_by_risk(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """The ``top_n`` pairs with the highest mean signal score."""
    risk = scoring.pair_risk(read_reports(spark, data_dir))
    order = [F.col("avg_risk").desc_nulls_last(), F.col("drug_name").asc(), F.col("adverse_event").asc()]
    return ranking.top_k(risk, order, top_n).select("rank", "drug_name", "adverse_event", "count", "avg_risk")


def top_reports_per_drug(spark: SparkSession, data_dir: str, k: int = REPORTS_PER_DRUG) -> DataFrame:
    """Each drug's ``k`` highest-scoring reports, scored over the whole table."""
    scored = scoring.score_reports(read_reports(spark, data_dir)).where(F.col("drug_name").isNotNull())
    order = [F.col("signal_score").desc_nulls_last(), F.col("report_seq").asc()]
    best = ranking.top_k_per_group(scored, ["drug_name"], order, k, salt_of=F.col("report_seq"))
    return best.select("drug_name", "rank", "report_seq", "signal_score")


def search_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing search: female patients 18..65 on velantrex since 2025-09-14, top 2000."""
    return search.search_reports(read_reports(spark, data_dir), limit=SEARCH_LIMIT, **SEARCH_PARAMS)


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored search run at once over the report table."""
    return search.run_saved_searches(read_reports(spark, data_dir), read_table(spark, data_dir, "saved_searches"))


def recent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports dated within 30 days up to the newest report date, both ends included."""
    reports = read_reports(spark, data_dir)
    anchor = scoring.anchor_of(reports)
    d = F.col("date_reported")
    return (reports.where((d >= anchor - F.expr(f"INTERVAL {scores.RECENT_DAYS} DAYS")) & (d <= anchor))
            .select("report_seq", "date_reported"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the signal score, with the exact count of scores.

    ``percentile_approx`` merges fixed-size sketches partition by partition, so
    memory stays bounded whatever the table size.
    """
    scored = scoring.score_reports(read_reports(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in SCORE_QUANTILES])
    agg = scored.agg(F.count("signal_score").alias("scores"),
                     F.percentile_approx("signal_score", qs, QUANTILE_ACCURACY).alias("values"))
    return (agg.select("scores", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))))
            .select(F.col("col.q").alias("q"), "scores", F.col("col.value").alias("value")))


# Shared SQL text: reports with case severity, pair count, anchor and clipped days.
SCORED_REPORTS_SQL = """
WITH anc AS (SELECT max(date_reported) AS anchor FROM case_reports),
pc AS (SELECT drug_name, adverse_event, count(*) AS pair_count FROM case_reports
       WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY drug_name, adverse_event),
base AS (
  SELECT r.*, pc.pair_count, anc.anchor,
    (CASE lower(r.outcome) WHEN 'fatal' THEN 3 WHEN 'hospitalized' THEN 2 WHEN 'not recovered' THEN 1 ELSE 0 END
     + CASE lower(r.adverse_event) WHEN 'liver toxicity' THEN 3 WHEN 'anaphylaxis' THEN 3
       WHEN 'seizure' THEN 2 ELSE 0 END) AS severity,
    CASE WHEN r.date_reported IS NOT NULL THEN
      least(greatest((epoch_us(anc.anchor) - epoch_us(r.date_reported)) // 86400000000, 0), 365) END AS days
  FROM case_reports r
  LEFT JOIN pc ON r.drug_name = pc.drug_name AND r.adverse_event = pc.adverse_event
  CROSS JOIN anc),
scored AS (
  SELECT *, 2.0::DOUBLE * severity + 3.0::DOUBLE / (1 + pair_count) + 2.0::DOUBLE * (1 - days / 365.0::DOUBLE)
         AS signal_score
  FROM base)
"""

REPORT_SEVERITY_SQL = """
SELECT report_seq,
  (CASE lower(outcome) WHEN 'fatal' THEN 3 WHEN 'hospitalized' THEN 2 ELSE 0 END
   + CASE lower(adverse_event) WHEN 'liver toxicity' THEN 3 WHEN 'seizure' THEN 2 ELSE 0 END)::INT AS kpi_severity,
  (CASE lower(outcome) WHEN 'fatal' THEN 3 WHEN 'hospitalized' THEN 2 WHEN 'not recovered' THEN 1 ELSE 0 END
   + CASE lower(adverse_event) WHEN 'liver toxicity' THEN 3 WHEN 'anaphylaxis' THEN 3 WHEN 'seizure' THEN 2
     ELSE 0 END)::INT AS case_severity,
  CASE lower(outcome) WHEN 'fatal' THEN 1.0 WHEN 'hospitalized' THEN 0.7 WHEN 'not recovered' THEN 0.5
    WHEN 'recovered' THEN 0.2 ELSE 0.3 END::DOUBLE AS outcome_severity
FROM case_reports
"""

FLAG_REPORTS_SQL = """
SELECT report_seq,
  coalesce(lower(outcome) IN ('fatal', 'hospitalized'), false) AS serious,
  coalesce(lower(outcome) IN ('fatal', 'hospitalized'), false)
    OR coalesce(lower(adverse_event) IN ('seizure', 'liver toxicity'), false) AS flagged
FROM case_reports
"""

LABEL_REPORTS_SQL = """
SELECT report_seq, severity::INT AS severity_score, (severity > 1)::INT AS is_signal FROM (
  SELECT report_seq,
    CASE lower(outcome) WHEN 'fatal' THEN 3 WHEN 'hospitalized' THEN 2 WHEN 'not recovered' THEN 1 ELSE 0 END
    + CASE lower(adverse_event) WHEN 'liver toxicity' THEN 3 WHEN 'anaphylaxis' THEN 3 WHEN 'seizure' THEN 2
      ELSE 0 END AS severity
  FROM case_reports)
"""

REPORT_SCORES_SQL = SCORED_REPORTS_SQL + """
SELECT report_seq, pair_count, 1.0::DOUBLE / (1 + pair_count) AS rarity,
       1 - days / 365.0::DOUBLE AS recency, signal_score
FROM scored
"""

PAIR_RISK_SQL = SCORED_REPORTS_SQL + """
SELECT drug_name, adverse_event, count(*) AS count, count(date_reported) AS dated,
       avg(signal_score) AS avg_risk
FROM scored WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL
GROUP BY drug_name, adverse_event
"""

TOP_PAIRS_BY_RISK_SQL = """
SELECT (row_number() OVER (ORDER BY avg_risk DESC NULLS LAST, drug_name, adverse_event))::INT AS rank,
       drug_name, adverse_event, count, avg_risk
FROM (""" + PAIR_RISK_SQL + """)
ORDER BY rank LIMIT 5
"""

TOP_REPORTS_PER_DRUG_SQL = SCORED_REPORTS_SQL + """
SELECT drug_name, rank, report_seq, signal_score FROM (
  SELECT drug_name, report_seq, signal_score,
    (row_number() OVER (PARTITION BY drug_name ORDER BY signal_score DESC NULLS LAST, report_seq))::INT AS rank
  FROM scored WHERE drug_name IS NOT NULL)
WHERE rank <= 10
"""

SEARCH_REPORTS_SQL = SCORED_REPORTS_SQL.replace(
    "FROM case_reports", "FROM filtered").replace(
    "WITH anc AS", """WITH filtered AS (
  SELECT * FROM case_reports
  WHERE regexp_matches(drug_name, 'velantrex', 'i') AND upper(sex) = 'F'
    AND age >= 18 AND age <= 65 AND date_reported >= TIMESTAMP '2025-09-14 00:00:00'),
anc AS""") + """
SELECT (row_number() OVER (ORDER BY signal_score DESC NULLS LAST, report_seq))::INT AS rank,
  report_seq, patient_id, sex, age, drug_name, indication, adverse_event, outcome,
  strftime(date_reported, '%Y-%m-%d') AS date_reported, signal_score
FROM scored ORDER BY rank LIMIT 2000
"""

RECENT_REPORTS_SQL = """
SELECT report_seq, date_reported FROM case_reports
WHERE date_reported >= (SELECT max(date_reported) FROM case_reports) - INTERVAL 30 DAY
  AND date_reported <= (SELECT max(date_reported) FROM case_reports)
"""

SAVED_SEARCH_RESULTS_SQL = """
WITH s AS (
  SELECT search_id, nullif(drug, '') AS dp, nullif(event, '') AS ep, nullif(sex, '') AS sx,
    min_age, max_age, max_rows,
    try_strptime(nullif(start_date, ''), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y', '%d %b %Y'])
      AS st,
    try_strptime(nullif(end_date, ''), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y', '%d %b %Y'])
      AS en
  FROM saved_searches),
kept AS (
  SELECT s.search_id, s.max_rows, r.*
  FROM s JOIN case_reports r ON
    (s.dp IS NULL OR coalesce(regexp_matches(r.drug_name, s.dp, 'i'), false))
    AND (s.ep IS NULL OR coalesce(regexp_matches(r.adverse_event, s.ep, 'i'), false))
    AND (s.sx IS NULL OR upper(r.sex) = upper(s.sx))
    AND (s.min_age IS NULL OR r.age >= s.min_age) AND (s.max_age IS NULL OR r.age <= s.max_age)
    AND (s.st IS NULL OR r.date_reported >= s.st) AND (s.en IS NULL OR r.date_reported <= s.en)),
pc AS (SELECT search_id, drug_name, adverse_event, count(*) AS pair_count FROM kept
       WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY ALL),
anc AS (SELECT search_id, max(date_reported) AS anchor FROM kept GROUP BY search_id),
scored AS (
  SELECT k.search_id, k.max_rows, k.report_seq,
    2.0::DOUBLE * (CASE lower(k.outcome) WHEN 'fatal' THEN 3 WHEN 'hospitalized' THEN 2
                   WHEN 'not recovered' THEN 1 ELSE 0 END
       + CASE lower(k.adverse_event) WHEN 'liver toxicity' THEN 3 WHEN 'anaphylaxis' THEN 3
         WHEN 'seizure' THEN 2 ELSE 0 END)
    + 3.0::DOUBLE / (1 + pc.pair_count)
    + 2.0::DOUBLE * (1 - (CASE WHEN k.date_reported IS NOT NULL THEN
        least(greatest((epoch_us(anc.anchor) - epoch_us(k.date_reported)) // 86400000000, 0), 365) END)
        / 365.0::DOUBLE) AS signal_score
  FROM kept k
  LEFT JOIN pc ON k.search_id = pc.search_id AND k.drug_name = pc.drug_name AND k.adverse_event = pc.adverse_event
  JOIN anc ON k.search_id = anc.search_id)
SELECT search_id, rank, report_seq, signal_score FROM (
  SELECT search_id, max_rows, report_seq, signal_score,
    (row_number() OVER (PARTITION BY search_id ORDER BY signal_score DESC NULLS LAST, report_seq))::INT AS rank
  FROM scored)
WHERE rank <= max_rows
"""
