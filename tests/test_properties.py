"""Properties that hold for any input: cell sums, grid shape, dense and sparse slopes, spans, repartitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from vigilkit.functions import text
from vigilkit.operators import disproportionality as dp
from vigilkit.operators import scoring, summaries, trends
from vigilkit.plans import signals


@pytest.fixture(scope="module")
def odd_reports(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/case_reports.parquet")


def test_cells_sum_to_population(odd_reports):
    n = odd_reports.count()
    sums = dp.contingency(odd_reports).select((F.col("a") + F.col("b") + F.col("c") + F.col("d")).alias("s"))
    assert {r["s"] for r in sums.distinct().collect()} == {n}


def test_grid_shape_and_slopes_agree(odd_reports):
    rows = trends.grid_rows(odd_reports)
    drugs = rows.select("drug_name").distinct().count()
    events = rows.select("adverse_event").distinct().count()
    grid = trends.dense_grid(odd_reports)
    assert grid.count() == drugs * events * 12
    dense = {(r[0], r[1]): r[2] for r in grid.groupBy("drug_name", "adverse_event")
             .agg(F.sum((2 * F.col("x") - 11) * F.col("count"))).collect()}
    sparse = {(r[0], r[1]): r[2] for r in trends.grid_slopes(odd_reports)
              .select("drug_name", "adverse_event", "n_value").collect()}
    assert dense == sparse


def test_spans_slice_to_their_terms(odd_reports):
    notes = (odd_reports.withColumn("note", text.note())
             .select("note", text.term_spans(F.col("note"), text.key_terms()).alias("spans")))
    for r in notes.collect():
        low = r["note"].lower()
        for s in r["spans"]:
            assert low[s["start"]:s["end"]] == s["term"].lower()


def test_results_survive_repartitioning(odd_reports):
    shuffled = odd_reports.repartition(7, "patient_id")

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(scoring.pair_risk(odd_reports)) == rows(scoring.pair_risk(shuffled))
    assert rows(summaries.event_stats_all(odd_reports).select("adverse_event", "total", "recent_30d")) == \
        rows(summaries.event_stats_all(shuffled).select("adverse_event", "total", "recent_30d"))
    assert rows(dp.contingency(odd_reports)) == rows(dp.contingency(shuffled))


def test_pair_statistics_read_the_report_columns_once(spark, odd_reports, tmp_path):
    odd_reports.write.parquet(str(tmp_path / "case_reports.parquet"))
    for job in (signals.contingency_tables, signals.prr_all_pairs, signals.pair_signal_summary):
        plan = job(spark, str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
        scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
        assert sum("drug_name" in columns for columns in scans) == 1, job.__name__
