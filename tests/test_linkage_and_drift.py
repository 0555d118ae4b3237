"""Pooled reports, drift of cases and late reports, on small tables made up here."""

from __future__ import annotations

import datetime as dt
import math

from vigilkit.ml import drift
from vigilkit.operators import delays, linkage
from vigilkit.plans import ingest

DAY = dt.datetime(2024, 3, 5)
REPORTS = ("report_seq long, patient_id long, sex string, age double, drug_name string, indication string, adverse_event string, "
           "outcome string, date_reported timestamp_ntz, received_at timestamp_ntz")
LEGACY = "id long, sex string, age int, drug_name string, indication string, adverse_event string, outcome string, date_reported string"


def test_a_report_in_both_systems_counts_once(spark):
    stored = spark.createDataFrame([
        (1, 7, "F", 40.9, "X", None, "Rash", "Fatal", DAY + dt.timedelta(hours=5), DAY),
        (2, 7, "F", 40.9, "X", None, "Rash", "Fatal", DAY + dt.timedelta(hours=5), DAY + dt.timedelta(days=9)),
        (3, 8, None, None, "Y", "Pain", "Rash", None, None, DAY)], REPORTS)
    legacy = spark.createDataFrame([
        (50, "F", 40, "X", None, "Rash", "Fatal", "2024-03-05"),       # the first one again
        (30, "F", 41, "X", None, "Rash", "Fatal", "2024-03-05"),       # another age
        (40, "F", 40, "X", "", "Rash", "Fatal", "2024-03-05"),         # empty text isn't null
        (60, None, None, "Y", "Pain", "Rash", None, "unknown"),        # without a date nothing is known again
        (70, None, None, "Y", "Pain", "Rash", None, "unknown")], LEGACY)
    pooled = linkage.pool_reports(stored, ingest.conform_legacy(legacy)).collect()
    assert sorted((r.source, r.source_id, r.patient_id, r.copies) for r in pooled) == [
        ("legacy", 30, 1, 1), ("legacy", 40, 2, 1), ("legacy", 60, 4, 1), ("legacy", 70, 5, 1), ("stored", 1, 7, 2), ("stored", 3, 8, 1)]


def test_drift_shows_in_the_feature_that_moved(spark):
    schema = "case_id long, received_at timestamp_ntz, sex string, age double, indication string, drug_name string, adverse_event string"
    reports = spark.createDataFrame([(i, DAY, "MF"[i % 2], 30.5 + i % 2, None, "X", "Rash") for i in range(10)], schema)
    later = DAY + dt.timedelta(days=7)
    cases = [(i, DAY, "FM"[i % 2], 30.0 + i % 2, "nan", "X", "Rash") for i in range(4)]
    cases += [(i, later, "FM"[i % 2], 30.0, None, "Z", "Rash") for i in range(10, 14)] * 2  # delivered twice
    found = {(r.feature, r.week.isoformat()): r for r in drift.weekly_drift(reports, spark.createDataFrame(cases, schema)).collect()}
    first, second = "2024-03-04", "2024-03-11"
    assert len(found) == 10 and {r.cases for r in found.values()} == {4}
    assert all(found[f, first].divergence < 1e-12 for f in ("sex", "drug_name", "indication", "adverse_event", "age"))
    assert found["drug_name", second].divergence == 1 and found["sex", second].divergence < 1e-12
    half = (math.log2(2 / 1.5) + 0.5 * math.log2(1 / 1.5) + 0.5) / 2  # one of two ages is left
    assert math.isclose(found["age", second].divergence, half)
    unseen = {key: found[key].unseen for key in found}
    assert unseen["drug_name", second] == 4 and unseen["indication", second] == 4 and unseen["indication", first] == 0
    assert unseen["sex", second] == 0 and unseen["age", second] is None


def test_recent_months_are_scaled_up_by_what_is_still_to_come(spark):
    """Half of all reports arrive 40 days late, so those of the last month stand for two each."""
    rows = []
    for month in (1, 2, 3, 4):
        day = dt.datetime(2024, month, 1)
        rows += [(day, day)] * 2 + ([(day, day + dt.timedelta(days=40))] * 2 if month < 4 else [])
    rows = [(i, "X", "Rash", reported, received) for i, (reported, received) in enumerate(rows)] + [(99, "Y", "Rash", None, DAY)]
    reports = spark.createDataFrame(rows, "report_seq long, drug_name string, adverse_event string, date_reported timestamp_ntz, received_at timestamp_ntz")
    (found,) = delays.observed_trends(reports).collect()
    assert found.counts == [0] * 8 + [4, 4, 4, 2] and found.drug_name == "X"
    assert found.expected == [0.0] * 8 + [4.0, 4.0, 4.0, 4.0] and found.adjusted_slope > found.slope
