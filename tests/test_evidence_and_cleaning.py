"""Small cases of cleaning, case evidence, cascades and upload changes, made up here."""

from __future__ import annotations

from datetime import datetime, timedelta

from vigilkit.operators import cascades, cleaning, evidence, upload_changes
from vigilkit.plans.ingest import write_analysis_reports
from vigilkit.sources.tables import REPORT_SCHEMA

START = datetime(2024, 1, 1)
SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT_SCHEMA) + ", received_at timestamp_ntz"


def _report(seq, drug="Velan", event="Rash", patient=1, sex="F", age=40.0, indication="Pain", outcome="Fatal", day=0, hour=0):
    return seq, patient, sex, age, drug, indication, event, outcome, START + timedelta(days=day), START + timedelta(hours=hour)


def test_cleaned_reports_stay_as_they_are(spark, tmp_path):
    rows = [_report(1, drug=" velan", sex=" male ", age=0.0), _report(2, sex="M", age=130.0), _report(3, sex="m", age=float("nan")),
            _report(4, drug="NaN"), _report(5, event=" \t"), _report(6, drug="VELAN", sex=None, age=120.0)]
    cleaned, set_aside = write_analysis_reports(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    once = spark.read.parquet(cleaned)
    assert sorted((r.report_seq, r.drug_name, r.sex, r.age, r.copies) for r in once.collect()) == [
        (1, "Velan", "M", None, 3), (6, "Velan", "Unknown", 120.0, 1)]
    assert sorted(r.report_seq for r in spark.read.parquet(set_aside).collect()) == [4, 5]
    again = cleaning.clean_reports(once.drop("copies"))
    assert sorted(again.drop("copies").collect()) == sorted(once.drop("copies").collect())


def test_evidence_of_a_pair_that_fills_many_partitions(spark):
    reports = [_report(i, event="Rash" if i % 3 else None, outcome="Fatal" if i % 2 else "Recovered", hour=i // 2) for i in range(3000)]
    cases = [(hour, START + timedelta(hours=hour), "Velan", "Rash") for hour in range(0, 1600, 7)]
    cases += [cases[0], (9001, START, None, "Rash"), (9002, START + timedelta(hours=9), "Other", "Rash")]
    watched = spark.createDataFrame([(8, "VELAN", "rash", START + timedelta(hours=7)), (3, "Velan", "Rash", START)],
                                    "watch_id long, drug_name string, adverse_event string, added_on timestamp_ntz")
    out = {r.case_id: r for r in evidence.case_evidence(
        spark.createDataFrame(cases, "case_id long, received_at timestamp_ntz, drug_name string, adverse_event string"),
        spark.createDataFrame(reports, SCHEMA), watched).collect()}
    assert len(out) == len(cases) - 1
    for hour in range(0, 1600, 7):
        known = [r for r in reports if r[-1] < START + timedelta(hours=hour)]
        pair = [r for r in known if r[6]]
        row = out[hour]
        assert (row.a, row.b, row.c, row.d) == (len(pair), len(known) - len(pair), 0, 0)
        assert row.serious == sum(r[7] == "Fatal" for r in pair) and row.last_received == max((r[-1] for r in pair), default=None)
        assert row.watch_ids == ([3, 8] if hour >= 7 else [3])
    assert out[9001].a is None and out[9001].watch_ids == []
    assert (out[9002].a, out[9002].b, out[9002].c, out[9002].d) == (0, 0, 12, 6) and out[9002].last_received is None


def test_cascades_compare_first_days(spark):
    rows = []
    for patient in range(5):  # three start Calmex after the rash, one before it, one on the same day
        treated = (5, 6, 7, 1, 3)[patient]
        rows += [_report(0, patient=patient, day=3), _report(0, patient=patient, day=9),
                 _report(0, "Calmex", "nan", patient, indication="Rash", day=treated)]
    rows += [_report(0, "Calmex", None, None, indication="Rash"), _report(0, "nan", None, 0, indication="Rash", day=8)]
    found = cascades.prescribing_cascades(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("Velan", "Rash", "Calmex", 3, 1, 3.0, 1.0)]


def test_each_line_of_an_upload_matches_one_line_of_the_last(spark):
    header = "drug_name,adverse_event,outcome,date_reported"
    files = [(i, START + timedelta(days=i), text) for i, text in enumerate([header, "drug_name", f"age,{header}", header])]
    texts = {0: ["A,x,Fatal,1", "A,x,Fatal,1", "B,,NA,2", '"C, D",y,,3'], 1: ["A"], 2: ["5,A,x,Fatal,1", "6,B,nan,,2", "7,E,x,Fatal,1"]}
    lines = [(i, n, line) for i, own in texts.items() for n, line in enumerate(own, 1)]
    out = upload_changes.upload_changes(spark.createDataFrame(files, "upload_id long, uploaded_at timestamp_ntz, header string"),
                                        spark.createDataFrame(lines, "upload_id long, line_no long, line string"))
    assert sorted(map(tuple, out.collect())) == [(0, None, 4, 0, 0, 0), (2, 0, 3, 4, 2, 1), (3, 2, 0, 3, 0, 2)]
