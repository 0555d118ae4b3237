"""Jobs whose results no SQL statement gives, held to what must be true of them."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vigilkit.functions import severity
from vigilkit.ml import triage as model
from vigilkit.operators import scoring
from vigilkit.plans import ingest, reports, signals, streams, triage
from vigilkit.sources.tables import PAIR, read_reports, read_table

IS_WEIGHTED = "lower(adverse_event) IN ('seizure', 'liver toxicity', 'anaphylaxis')"


@pytest.fixture(scope="module")
def data_dir(spark, data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def held_out_report(spark, data_dir):
    return {r.label: r for r in triage.train_triage_model(spark, data_dir).collect()}


def _assert_prediction_laws(scored, features):
    assert scored.where("probability NOT BETWEEN 0 AND 1 OR is_signal <> (probability > 0.5)").isEmpty()
    assert scored.groupBy(*features).agg(F.count_distinct("probability").alias("n")).where("n > 1").isEmpty()
    assert scored.where(IS_WEIGHTED).agg(F.avg(F.col("is_signal").cast("int"))).first()[0] >= 0.9


def test_training_reports_held_out_quality(spark, data_dir, held_out_report):
    test_rows = triage.split_reports(spark, data_dir).where("split = 'test'").count()
    zeros, ones, accuracy = (held_out_report[label] for label in ("0", "1", "accuracy"))
    assert zeros.support + ones.support == test_rows == accuracy.support
    assert accuracy.f1 >= max(zeros.support, ones.support) / test_rows and accuracy.precision is None


def test_predicted_reports(spark, data_dir, held_out_report):
    stored = read_reports(spark, data_dir)
    scored = triage.predict_reports(spark, data_dir).join(stored, "report_seq")
    assert scored.count() == stored.count()
    _assert_prediction_laws(scored, [*model.CATEGORICAL, "age"])
    test_rows = scored.join(triage.split_reports(spark, data_dir).where("split = 'test'"), "report_seq")
    label = severity.triage_label()
    right, ones = test_rows.agg(F.avg((F.col("is_signal").cast("int") == label).cast("int")), F.avg(label)).first()
    assert right >= max(ones, 1 - ones)
    recall = test_rows.where(IS_WEIGHTED).where(label == 1).agg(F.avg(F.col("is_signal").cast("int"))).first()[0]
    assert recall >= 0.9


def test_predicted_cases_and_their_pairs(spark, data_dir, held_out_report):
    cases = read_table(spark, data_dir, "triage_cases")
    predicted = triage.predict_cases(spark, data_dir)
    assert predicted.count() == cases.select("case_id").distinct().count()
    _assert_prediction_laws(predicted.join(cases.dropDuplicates(["case_id"]), "case_id"), [*model.CATEGORICAL, "age"])

    pairs = {(r.drug_name, r.adverse_event): r for r in triage.triage_cases_run(spark, data_dir).collect()}
    kept = cases.join(predicted.where("is_signal"), "case_id").dropna(subset=PAIR)
    want = {(r.drug_name, r.adverse_event): r for r in kept.groupBy(*PAIR).agg(F.count("*").alias("n"), F.avg("probability").alias("p")).collect()}
    assert pairs.keys() == want.keys()
    for (drug, event), row in pairs.items():
        assert row["count"] == want[drug, event].n and math.isclose(row.avg_prob, want[drug, event].p) and row.avg_prob > 0.5
        a_b, a_c = sum(d == drug for d, _ in pairs), sum(e == event for _, e in pairs)
        c, rest = a_c - 1, len(pairs) - a_b
        assert row.prr is None if c == 0 else math.isclose(row.prr, (1 / a_b) / (c / rest))

    streamed = {(r.drug_name, r.adverse_event): r for r in streams.triage_stream_with_model(spark, data_dir).collect()}
    assert streamed.keys() == pairs.keys()
    assert all(r["count"] == pairs[k]["count"] and math.isclose(r.avg_prob, pairs[k].avg_prob) for k, r in streamed.items())


def test_score_quantiles_are_near_exact_ranks(spark, data_dir):
    scores = sorted(r[0] for r in scoring.score_reports(read_reports(spark, data_dir)).select("signal_score").dropna().collect())
    found = reports.approx_score_quantiles(spark, data_dir).collect()
    assert [r.q for r in found] == [0.1, 0.5, 0.9, 0.99]
    for row in found:
        rank = math.ceil(row.q * len(scores))
        ranks = [i for i, score in enumerate(scores, 1) if score == row.value]
        assert row.scores == len(scores) and min(abs(i - rank) for i in ranks) <= 0.005 * len(scores) + 1


def test_shrunk_ratios_cover_all_pairs(spark, data_dir):
    found = signals.ebgm_scores(spark, data_dir)
    assert found.count() == read_reports(spark, data_dir).dropna(subset=PAIR).select(*PAIR).distinct().count()
    assert found.where("ebgm <= 0 OR eb05 > ebgm OR eb95 < ebgm").isEmpty()


def test_streamed_uploads_are_those_of_accepted_files(spark, data_dir):
    got = streams.ingest_upload_stream(spark, data_dir)
    accepted = ingest.upload_receipts(spark, data_dir).where("accepted").select("upload_id")
    want = read_table(spark, data_dir, "upload_lines").join(accepted, "upload_id").select("upload_id", "line_no")
    assert got.count() == want.count() and got.select("upload_id", "line_no").exceptAll(want).isEmpty()
    assert got.where("date_reported IS NOT NULL").count() > 0
