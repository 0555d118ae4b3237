"""Hand-computed expectations on an eight-row report table with nulls, case and time edges."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vigilkit.functions import severity, stats, text
from vigilkit.operators import disproportionality as dp
from vigilkit.operators import scoring, search, summaries, trends
from vigilkit.sources.tables import REPORT_SCHEMA

D = dt.datetime
# Made-up reports for the test: invented drugs, edge dates, nulls and case variants.
ROWS = [
    (1, 101, "M", 45.0, "Alpha", "Pain", "Seizure", "Fatal", D(2024, 12, 31)),
    (2, 102, "f", 62.0, "Alpha", "Pain", "Seizure", "Recovered", D(2024, 12, 1)),
    (3, 103, "F", 33.0, "Alpha", "Rash", "Rash", "Not Recovered", D(2024, 11, 30, 12)),
    (4, 104, "M", 70.0, "Beta", None, "Seizure", "HOSPITALIZED", D(2024, 10, 19)),
    (5, 105, "Unknown", 0.0, "Beta", "Pain", "Anaphylaxis", "Recovered", D(2024, 1, 1)),
    (6, 106, "F", None, "Beta", "Pain", "Rash", None, D(2023, 6, 15)),
    (7, 107, "M", 51.0, None, "Pain", "Rash", "Hospitalized", D(2024, 12, 15)),
    (8, 108, "F", 29.0, "Gamma", "Pain", "Liver toxicity", "Recovering", None),
]


@pytest.fixture(scope="module")
def eight(spark):
    return spark.createDataFrame(ROWS, REPORT_SCHEMA).withColumn("received_at", F.col("date_reported"))


def _by_seq(df, col):
    return [r[col] for r in df.orderBy("report_seq").collect()]


def test_severity_scales(eight):
    out = eight.select("report_seq", severity.kpi_severity().alias("k"), severity.case_severity().alias("c"),
                       severity.outcome_severity().alias("o"))
    assert _by_seq(out, "k") == [5, 2, 0, 4, 0, 0, 2, 3]
    assert _by_seq(out, "c") == [5, 2, 1, 4, 3, 0, 2, 3]
    assert _by_seq(out, "o") == [1.0, 0.2, 0.5, 0.7, 0.2, 0.3, 0.7, 0.3]


def test_signal_score(eight):
    got = _by_seq(scoring.score_reports(eight), "signal_score")
    want = [13.0, 6.835616, 5.335616, 11.1, 7.5, 1.5, None, None]
    for g, w in zip(got, want):
        assert (g is None and w is None) or math.isclose(g, w, abs_tol=1e-6)


def test_filter_then_score_moves_the_anchor(eight):
    out = search.search_reports(eight, limit=10, drug="beta")
    row4 = [r for r in out.collect() if r["report_seq"] == 4][0]
    assert math.isclose(row4["signal_score"], 11.5, abs_tol=1e-9)


def test_totals_and_drug_ranking(eight):
    k = summaries.kpis(eight).first()
    assert (k["total_reports"], k["flagged_events"], k["new_signals_detected"]) == (8, 5, 5)
    top = [(d["drug_name"], round(d["score"], 6)) for d in k["top_risk_drugs"]]
    assert top == [("Gamma", 3.0), ("Alpha", 2.333333), ("Beta", 1.333333)]


def test_recent_window_includes_its_edge(eight):
    anchor = scoring.anchor_of(eight)
    recent = eight.where(F.col("date_reported") >= anchor - F.expr("INTERVAL 30 DAYS"))
    assert sorted(r[0] for r in recent.select("report_seq").collect()) == [1, 2, 7]


def test_heatmap_intensity(eight):
    rows = {(r[0], r[1]): r[3] for r in summaries.heatmap(eight).collect()}
    assert len(rows) == 6 and rows[("Alpha", "Seizure")] == 1.0
    assert all(v == 0.5 for k, v in rows.items() if k != ("Alpha", "Seizure"))


def test_grid_and_slopes(eight):
    assert trends.dense_grid(eight).count() == 2 * 3 * 12
    n = {(r[0], r[1]): r[2] for r in trends.grid_slopes(eight).select("drug_name", "adverse_event", "n_value")
         .collect()}
    assert n == {("Alpha", "Seizure"): 22, ("Alpha", "Rash"): 9, ("Beta", "Seizure"): 7,
                 ("Alpha", "Anaphylaxis"): 0, ("Beta", "Rash"): 0, ("Beta", "Anaphylaxis"): -11}


def test_event_drill_down(eight):
    row = summaries.event_stats(eight, "rash").first()
    assert (row["total"], row["recent_30d"]) == (3, 2)


def test_prr_cases(eight):
    ct = {(r[0], r[1]): r for r in dp.with_prr(dp.contingency(eight)).collect()}
    a = ct[("Alpha", "Seizure")]
    assert (a["a"], a["b"], a["c"], a["d"]) == (2, 1, 1, 4) and math.isclose(a["prr"], 10 / 3)
    b = ct[("Beta", "Anaphylaxis")]
    assert (b["a"], b["b"], b["c"], b["d"]) == (1, 2, 0, 5) and b["prr"] is None
    distinct = {(r[0], r[1]): r for r in dp.with_prr(dp.distinct_pair_contingency(eight)).collect()}
    d = distinct[("Alpha", "Seizure")]
    assert (d["a"], d["b"], d["c"], d["d"]) == (1, 1, 1, 3) and math.isclose(d["prr"], 2.0)


def test_prr_of_unreported_pair(spark, eight):
    req = spark.createDataFrame([(1, "Gamma", "Seizure"), (2, None, "Rash")], "watch_id long, drug_name string, "
                                "adverse_event string")
    got = {r[0]: r for r in dp.with_prr(dp.requested_contingency(eight, req)).collect()}
    assert (got[1]["a"], got[1]["b"], got[1]["c"], got[1]["d"], got[1]["prr"]) == (0, 1, 3, 4, 0.0)
    assert got[2]["a"] == 0 and got[2]["b"] == 0


def test_note_and_spans(eight):
    out = eight.withColumn("note", text.note()).withColumn("spans", text.term_spans(F.col("note"), text.key_terms()))
    r3 = out.where("report_seq = 3").first()
    assert r3["note"] == "Adverse event: Rash. Drug: Alpha. Indication: Rash. Outcome: Not Recovered."
    assert [(s["start"], s["end"], s["term"]) for s in r3["spans"]] == [
        (15, 19, "Rash"), (15, 19, "Rash"), (27, 32, "Alpha"), (46, 50, "Rash"), (46, 50, "Rash")]
    assert "Indication: nan" in out.where("report_seq = 4").first()["note"]


def test_overlapping_spans(spark):
    df = spark.createDataFrame([("aaaa", "aa")], "t string, term string")
    got = df.select(text.term_spans(F.col("t"), F.array(F.col("term"))).alias("s")).first()["s"]
    assert [s["start"] for s in got] == [0, 1, 2]


def test_stats_expressions(spark):
    df = spark.createDataFrame([(5, 10, 3, 100)], "a long, b long, c long, d long")
    r = df.select(stats.ror().alias("ror"), *[x.alias(n) for x, n in zip(stats.ror_bounds(), ["lo", "hi"])],
                  stats.yates_chi_squared().alias("chi")).first()
    assert math.isclose(r["ror"], 5 * 100 / (10 * 3))
    s = math.sqrt(1 / 5 + 1 / 10 + 1 / 3 + 1 / 100)
    assert math.isclose(r["lo"], math.exp(math.log(r["ror"]) - 1.96 * s))
    n = 118
    assert math.isclose(r["chi"], n * max(abs(5 * 100 - 10 * 3) - n / 2, 0) ** 2 / (15 * 103 * 8 * 110))


def test_empty_table_keeps_schema(spark):
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    k = summaries.kpis(empty).first()
    assert (k["total_reports"], k["flagged_events"], k["new_signals_detected"], k["top_risk_drugs"]) == (0, 0, 0, [])
    e = summaries.event_stats(empty, "rash").first()
    assert (e["total"], e["recent_30d"], e["by_drug"], e["cases"]) == (0, 0, [], [])


def test_rising_only_option(eight):
    all_signs = [r["n_value"] for r in trends.top_slopes(eight, 5).orderBy("rank").collect()]
    rising = [r["n_value"] for r in trends.top_slopes(eight, 5, positive_only=True).orderBy("rank").collect()]
    assert all_signs == [22, 9, 7, 0, 0] and rising == [22, 9, 7]


def test_alert_list(spark, eight, tmp_path):
    from vigilkit.plans import signals
    folder = tmp_path / "eight"
    eight.write.parquet(str(folder / "case_reports.parquet"))
    got = [(r["position"], r["message"], r["severity"]) for r in
           signals.alerts(spark, str(folder)).orderBy("position").collect()]
    assert got == [(1, "Emerging signal: Alpha — Seizure (slope 0.08)", "low"),
                   (2, "Emerging signal: Alpha — Rash (slope 0.03)", "low"),
                   (3, "Emerging signal: Beta — Seizure (slope 0.02)", "low")]
    # Made-up table for the test: twelve recent fatal reports of one pair, one grid pair only.
    rows = [(i, 200 + i, "F", 50.0, "Delta", "Pain", "Rash", "Fatal", D(2025, 3, 1 + i)) for i in range(12)]
    one = spark.createDataFrame(rows, REPORT_SCHEMA).withColumn("received_at", F.col("date_reported"))
    folder2 = tmp_path / "one"
    one.write.parquet(str(folder2 / "case_reports.parquet"))
    got2 = [(r["position"], r["message"], r["severity"]) for r in
            signals.alerts(spark, str(folder2)).orderBy("position").collect()]
    assert got2 == [(1, "Emerging signal: Delta — Rash (slope 0.46)", "medium"),
                    (2, "High severity volume: 12 serious outcomes in 30 days", "high")]


def test_ingredients_of_drug_texts(spark):
    from vigilkit.operators.ingredients import ingredients
    # Made-up drug texts for the test.
    texts = {"A 40 mg / B 2.5 mg, film-coated tablets": ["A", "B"], "B12 / B12 5 mg": ["B12"], "A/B": ["A/B"],
             "A /  / C": ["A", "C"], ", tablets": [], "Zinc 5mg": ["Zinc"], None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "drug_name string").select("drug_name", ingredients()).collect()
    assert {r[0]: r[1] for r in rows} == texts


def test_level_pairs_fill_the_steepest_trends(eight):
    got = [(r["drug_name"], r["adverse_event"], r["n_value"]) for r in trends.top_slopes(eight, 9).orderBy("rank").collect()]
    assert got == [("Alpha", "Seizure", 22), ("Alpha", "Rash", 9), ("Beta", "Seizure", 7), ("Alpha", "Anaphylaxis", 0),
                   ("Beta", "Rash", 0), ("Beta", "Anaphylaxis", -11)]


def test_review_queue_holds_the_newest_first_signals(spark, sf001):
    from vigilkit.plans import periodic, signals
    queue = periodic.signal_review_queue(spark, sf001).collect()
    firsts = signals.signal_first_detected(spark, sf001).collect()
    newest = spark.read.parquet(f"{sf001}/case_reports.parquet").agg(F.max("date_reported")).first()[0]
    want = {(r["drug_name"], r["adverse_event"], r["a"]) for r in firsts if r["first_month"] == newest.date().replace(day=1)}
    assert {(r["drug_name"], r["adverse_event"], r["a"]) for r in queue} == want and all(r["ebgm"] > 0 for r in queue)
