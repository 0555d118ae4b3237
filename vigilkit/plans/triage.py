"""Triage jobs: codes, scaling, split, training, evaluation and prediction.

Jobs that need a model load the bundle saved for the data folder, or train
and save one when none exists. Bundles live below the shared work folder
(``spark.checkpoint.dir``), one per data folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.functions import scores
from vigilkit.ml import drift, triage
from vigilkit.operators import disproportionality as dp
from vigilkit.session import default_model_path
from vigilkit.sources.tables import PAIR, read_reports, read_table


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the bundle trained on ``data_dir`` is kept."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{default_model_path(spark)}/{digest}"


def saved_model(spark: SparkSession, data_dir: str):
    """The bundle saved for ``data_dir``, trained on its reports and saved first if none exists."""
    return triage.load_or_train(spark, read_reports(spark, data_dir), model_path(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of every categorical feature value of the stored reports."""
    return triage.category_codes(read_reports(spark, data_dir))


def age_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of the stored ages."""
    return triage.age_stats(read_reports(spark, data_dir))


def split_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test side of every stored report."""
    return read_reports(spark, data_dir).select("report_seq", triage.split_column().alias("split"))


def encode_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming cases as model features, with codes and scaling fitted on the stored reports."""
    encoder = triage.fit_encoder(read_reports(spark, data_dir))
    cases = read_table(spark, data_dir, "triage_cases").dropDuplicates(["case_id"])
    return encoder.encode(cases).select("case_id", *triage.feature_columns())


def train_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest; return the held-out classification report."""
    model, test_rows = triage.train(read_reports(spark, data_dir))
    path = model_path(spark, data_dir)
    triage.save(model, path)
    scored = triage.predict(triage.load(path), test_rows)
    return triage.classification_report(scored.withColumn("prediction", F.col("is_signal").cast("int")))


def evaluate_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classification report of the rule label against a stand-in prediction."""
    reports = read_reports(spark, data_dir)
    stand_in = (scores.stand_in_probability("report_seq") > 0.5).cast("int")
    return triage.classification_report(reports.select(triage.label_column().alias("label"),
                                                       stand_in.alias("prediction")))


def predict_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored report scored by the saved model."""
    return triage.predict(saved_model(spark, data_dir), read_reports(spark, data_dir)).select("report_seq", "is_signal", "probability")


def predict_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct incoming case scored by the saved model."""
    model = saved_model(spark, data_dir)
    cases = read_table(spark, data_dir, "triage_cases").dropDuplicates(["case_id"])
    return triage.predict(model, cases).select("case_id", "is_signal", "probability")


def triage_cases_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every delivery, keep signals, aggregate per pair, PRR over the output pairs."""
    model = saved_model(spark, data_dir)
    kept = triage.predict(model, read_table(spark, data_dir, "triage_cases")).where("is_signal")
    per_pair = (kept.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
                .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("count"), F.avg("probability").alias("avg_prob"))
                .checkpoint())  # the steps below read it several times, and would score every case again each time
    ct = dp.with_prr(dp.distinct_pair_contingency(per_pair))
    return per_pair.join(ct.select(*PAIR, "prr"), on=PAIR)


def triage_case_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """By feature and week, how far incoming cases are from the reports that the model was fitted on."""
    return drift.weekly_drift(read_reports(spark, data_dir), read_table(spark, data_dir, "triage_cases"))


CATEGORY_CODES_SQL = """
WITH v AS (
  SELECT DISTINCT 'sex' AS feature, coalesce(sex, 'nan') AS value FROM case_reports
  UNION SELECT DISTINCT 'drug_name', coalesce(drug_name, 'nan') FROM case_reports
  UNION SELECT DISTINCT 'indication', coalesce(indication, 'nan') FROM case_reports
  UNION SELECT DISTINCT 'adverse_event', coalesce(adverse_event, 'nan') FROM case_reports)
SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS code FROM v
"""

AGE_STANDARDIZATION_SQL = """
SELECT count(age) AS ages, avg(age) AS age_mean, stddev_pop(age) AS age_sd,
  CASE WHEN stddev_pop(age) = 0 THEN 1.0 ELSE stddev_pop(age) END AS age_scale
FROM case_reports WHERE age IS NOT NULL
"""

SPLIT_REPORTS_SQL = """
SELECT report_seq, CASE WHEN substr(md5('42:' || report_seq::VARCHAR), 1, 8) < '33333333' THEN 'test'
  ELSE 'train' END AS split
FROM case_reports
"""

ENCODE_CASES_SQL = """
WITH v AS (
  SELECT DISTINCT 'sex' AS feature, coalesce(sex, 'nan') AS value FROM case_reports
  UNION SELECT DISTINCT 'drug_name', coalesce(drug_name, 'nan') FROM case_reports
  UNION SELECT DISTINCT 'indication', coalesce(indication, 'nan') FROM case_reports
  UNION SELECT DISTINCT 'adverse_event', coalesce(adverse_event, 'nan') FROM case_reports),
codes AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code FROM v),
a AS (SELECT avg(age) AS m, CASE WHEN stddev_pop(age) = 0 THEN 1.0 ELSE stddev_pop(age) END AS s
      FROM case_reports WHERE age IS NOT NULL),
c AS (SELECT DISTINCT ON (case_id) * FROM triage_cases)
SELECT case_id,
  coalesce((SELECT code FROM codes WHERE feature = 'sex' AND value = c.sex), -1)::INT AS sex_code,
  coalesce((SELECT code FROM codes WHERE feature = 'drug_name' AND value = c.drug_name), -1)::INT AS drug_code,
  coalesce((SELECT code FROM codes WHERE feature = 'indication' AND value = c.indication), -1)::INT
    AS indication_code,
  coalesce((SELECT code FROM codes WHERE feature = 'adverse_event' AND value = c.adverse_event), -1)::INT
    AS event_code,
  coalesce((c.age - (SELECT m FROM a)) / (SELECT s FROM a), 0.0)::DOUBLE AS age_scaled
FROM c
"""

EVALUATE_TRIAGE_MODEL_SQL = """
WITH r AS (
  SELECT (CASE lower(outcome) WHEN 'fatal' THEN 3 WHEN 'hospitalized' THEN 2 WHEN 'not recovered' THEN 1 ELSE 0 END
          + CASE lower(adverse_event) WHEN 'liver toxicity' THEN 3 WHEN 'anaphylaxis' THEN 3
            WHEN 'seizure' THEN 2 ELSE 0 END > 1)::INT AS y,
         (((report_seq * 37) % 64)::DOUBLE / 64 > 0.5)::INT AS p
  FROM case_reports),
m AS (SELECT count_if(y = 1 AND p = 1) AS tp1, count_if(y = 0 AND p = 0) AS tp0, count_if(p = 1) AS pr1,
        count_if(p = 0) AS pr0, count_if(y = 1) AS s1, count_if(y = 0) AS s0 FROM r),
k AS (SELECT *, CASE WHEN pr0 > 0 THEN tp0 / pr0 ELSE 0 END AS p0, CASE WHEN s0 > 0 THEN tp0 / s0 ELSE 0 END AS r0,
        CASE WHEN pr1 > 0 THEN tp1 / pr1 ELSE 0 END AS p1, CASE WHEN s1 > 0 THEN tp1 / s1 ELSE 0 END AS r1 FROM m),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
        CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1, s0 + s1 AS n FROM k)
SELECT '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp0 + tp1) / n, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (s0 * p0 + s1 * p1) / n, (s0 * r0 + s1 * r1) / n, (s0 * f0 + s1 * f1) / n, n FROM f
"""

TRIAGE_CASE_DRIFT_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) * FROM triage_cases),
cv AS (
  SELECT date_trunc('week', received_at)::DATE AS week, unnest([
    {'f': 'sex', 'v': coalesce(sex, 'nan'), 'm': sex IS NULL}, {'f': 'drug_name', 'v': coalesce(drug_name, 'nan'), 'm': drug_name IS NULL},
    {'f': 'indication', 'v': coalesce(indication, 'nan'), 'm': indication IS NULL},
    {'f': 'adverse_event', 'v': coalesce(adverse_event, 'nan'), 'm': adverse_event IS NULL},
    {'f': 'age', 'v': coalesce(floor(age)::BIGINT::VARCHAR, 'none'), 'm': false}]) AS x FROM c),
rv AS (
  SELECT unnest([{'f': 'sex', 'v': coalesce(sex, 'nan')}, {'f': 'drug_name', 'v': coalesce(drug_name, 'nan')},
    {'f': 'indication', 'v': coalesce(indication, 'nan')}, {'f': 'adverse_event', 'v': coalesce(adverse_event, 'nan')},
    {'f': 'age', 'v': coalesce(floor(age)::BIGINT::VARCHAR, 'none')}]) AS x FROM case_reports),
q AS (SELECT x.f AS f, x.v AS v, count(*) / (SELECT count(*) FROM case_reports) AS q FROM rv GROUP BY ALL),
weeks AS (SELECT week, x.f AS f, count(*) AS cases, count_if(x.m OR x.v NOT IN (SELECT v FROM q WHERE q.f = x.f)) AS unseen FROM cv GROUP BY ALL),
p AS (SELECT week, x.f AS f, x.v AS v, count(*) AS n FROM cv GROUP BY ALL),
grid AS (
  SELECT w.f, w.week, coalesce(p.n, 0) / w.cases AS p, coalesce(q.q, 0) AS q
  FROM weeks w JOIN (SELECT DISTINCT f, v FROM q UNION SELECT DISTINCT f, v FROM p) a ON a.f = w.f
    LEFT JOIN p ON p.week = w.week AND p.f = a.f AND p.v = a.v LEFT JOIN q ON q.f = a.f AND q.v = a.v)
SELECT f AS feature, week, cases,
  sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) / 2 ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) / 2 ELSE 0 END)::DOUBLE AS divergence,
  CASE WHEN f <> 'age' THEN unseen END AS unseen
FROM grid JOIN weeks USING (f, week) GROUP BY ALL
"""
