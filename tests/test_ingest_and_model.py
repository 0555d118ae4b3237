"""Upload ingest against a plain-Python CSV reading, the triage model's laws, and the sketches' error bounds."""

from __future__ import annotations

import csv
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vigilkit.ml import triage
from vigilkit.operators import summaries as operators
from vigilkit.plans import ingest, summaries
from vigilkit.plans import triage as triage_plans
from vigilkit.sources import uploads
from vigilkit.sources.store import MissingColumnsError, ReportStore, check_columns

NULLS = {"", "NA", "N/A", "null", "None", "nan"}


def _py_date(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y", "%d %b %Y"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def _py_number(text, kind):
    if text is None:
        return None
    try:
        return kind(text)
    except ValueError:
        return None


def test_ingest_matches_plain_python(spark, sf001):
    files = {r["upload_id"]: r for r in spark.read.parquet(f"{sf001}/upload_files.parquet").collect()}
    lines = spark.read.parquet(f"{sf001}/upload_lines.parquet").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["upload_id"], []).append(r)
    accepted = []
    for uid, f in files.items():
        names = f["header"].split(",")
        rows = sorted(by_file.get(uid, []), key=lambda r: r["line_no"])
        parsed = [(r["line_no"], next(csv.reader([r["line"]]))) for r in rows]
        ok = all(c in names for c in ("drug_name", "adverse_event", "outcome", "date_reported"))
        ok = ok and all(len(cells) <= len(names) for _, cells in parsed)
        if ok:
            accepted.append((f["uploaded_at"], uid, names, parsed))
    _, uid, names, parsed = max(accepted, key=lambda t: (t[0], t[1]))
    want = {}
    for line_no, cells in parsed:
        cell = {n: (cells[i] if i < len(cells) else None) for i, n in enumerate(names)}
        cell = {k: (None if v in NULLS else v) for k, v in cell.items()}
        want[line_no] = (
            _py_number(cell.get("patient_id"), int) if "patient_id" in names else line_no,
            cell.get("sex") if "sex" in names else "Unknown",
            _py_number(cell.get("age"), float) if "age" in names else 0.0,
            cell["drug_name"], cell.get("indication") if "indication" in names else "Unknown",
            cell["adverse_event"], cell["outcome"], _py_date(cell["date_reported"]))
    got = {r["report_seq"]: tuple(r)[1:] for r in ingest.ingest_reports(spark, sf001).collect()}
    assert got == want


def test_receipts_name_missing_columns(spark):
    # Made-up upload headers and lines for the test.
    files = spark.createDataFrame(
        [(1, "a.csv", dt.datetime(2024, 1, 1), "drug_name,outcome"),
         (2, "b.csv", dt.datetime(2024, 1, 2), "Drug_Name,adverse_event,outcome,date_reported"),
         (3, "c.csv", dt.datetime(2024, 1, 3), "drug_name,adverse_event,outcome,date_reported"),
         (4, "d.csv", dt.datetime(2024, 1, 4), "drug_name,adverse_event,outcome,date_reported")],
        "upload_id long, file_name string, uploaded_at timestamp_ntz, header string")
    lines = spark.createDataFrame(
        [(3, 1, 'X,"fever, ""high""",Fatal,2024-02-30'), (4, 1, "X,Rash,Fatal,2024-01-01,extra")],
        "upload_id long, line_no int, line string")
    got = {r["upload_id"]: r for r in uploads.receipts(files, lines).collect()}
    assert got[1]["missing_columns"] == ["adverse_event", "date_reported"] and not got[1]["accepted"]
    assert got[2]["missing_columns"] == ["drug_name"]
    assert got[3]["accepted"] and got[3]["rows"] == 1
    assert got[3]["columns"] == ["drug_name", "adverse_event", "outcome", "date_reported", "patient_id", "sex",
                                 "age", "indication"]
    assert got[4]["parse_error"] and not got[4]["accepted"]
    row = uploads.conform_lines(lines.where("upload_id = 3"), files, 4).first()
    assert row["adverse_event"] == 'fever, "high"' and row["date_reported"] is None
    assert (row["patient_id"], row["sex"], row["age"], row["indication"]) == (1, "Unknown", 0.0, "Unknown")


def test_store_refuses_missing_columns(spark, tmp_path):
    df = spark.createDataFrame([("X", "Fatal")], "drug_name string, outcome string")
    with pytest.raises(MissingColumnsError) as err:
        check_columns(df)
    assert err.value.missing == ["adverse_event", "date_reported"]
    store = ReportStore(spark, str(tmp_path / "store"))
    with pytest.raises(MissingColumnsError):
        store.replace(df)
    assert not store.exists()


def test_codes_and_scaling(spark):
    train_rows = spark.createDataFrame([("b", 45.0), ("B", 62.0), ("a", 33.0), (None, 70.0)], "sex string, age double")
    for c in ("drug_name", "indication", "adverse_event"):
        train_rows = train_rows.withColumn(c, F.lit("x"))
    enc = triage.fit_encoder(train_rows)
    assert {r.value: r.code for r in triage.fit_encoder(train_rows.withColumn("indication", F.when(F.col("sex") == "b", "\U0001f48a").otherwise("\uff21")))
            .codes.where("feature = 'indication'").collect()} == {"\uff21": 0, "\U0001f48a": 1}  # by code point, not by UTF-16 unit
    cases = spark.createDataFrame([("B", 1), ("a", 2), ("b", 3), ("z", 4), (None, 5), ("nan", 6)],
                                  "sex string, k int").withColumn("age", F.lit(None).cast("double"))
    for c in ("drug_name", "indication", "adverse_event"):
        cases = cases.withColumn(c, F.lit("x"))
    codes = [r["sex_code"] for r in enc.encode(cases).orderBy("k").collect()]
    assert codes == [0, 1, 2, -1, -1, 3]
    stats = triage.age_stats(train_rows).first()
    assert math.isclose(stats["age_mean"], 52.5) and math.isclose(stats["age_sd"], 14.430869689661812)


@pytest.fixture(scope="module")
def small_model(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    reports = spark.read.parquet(f"{data_dir}/case_reports.parquet")
    model, test_rows = triage.train(reports, num_trees=20)
    return data_dir, reports, model, test_rows


def test_model_laws(spark, small_model, tmp_path):
    data_dir, reports, model, test_rows = small_model
    scored = triage.predict(model, reports)
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | (F.col("is_signal") != (F.col("probability") > 0.5)))
    assert bad.count() == 0
    weighted = scored.where(F.lower("adverse_event").isin("seizure", "liver toxicity", "anaphylaxis"))
    assert weighted.agg(F.avg(F.col("is_signal").cast("int"))).first()[0] >= 0.9
    path = str(tmp_path / "model")
    triage.save(model, path)
    again = triage.predict(triage.load(path), reports)
    a = {r[0]: r[1] for r in scored.select("report_seq", "probability").collect()}
    b = {r[0]: r[1] for r in again.select("report_seq", "probability").collect()}
    assert a == b
    test_scored = triage.predict(model, test_rows).withColumn("prediction", F.col("is_signal").cast("int"))
    report = {r["label"]: r for r in triage.classification_report(test_scored).collect()}
    majority = max(report["0"]["support"], report["1"]["support"]) / report["accuracy"]["support"]
    assert report["accuracy"]["f1"] >= majority


def test_every_delivered_case_is_scored_once(spark, tmp_path, monkeypatch):
    """However many steps read the signals after that."""
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def probability(case_id):
        scored.add(1)
        return 0.75 if case_id % 3 else 0.25

    def predict(model, cases):
        with_probability = cases.withColumn("probability", probability.asNondeterministic()("case_id"))
        return with_probability.withColumn("is_signal", F.col("probability") > 0.5)

    monkeypatch.setattr(triage_plans, "saved_model", lambda spark, data_dir: None)
    monkeypatch.setattr(triage, "predict", predict)
    spark.range(300).selectExpr("id AS case_id", "concat('drug ', id % 4) AS drug_name", "concat('event ', id % 5) AS adverse_event").write.parquet(
        str(tmp_path / "triage_cases.parquet"))
    rows = triage_plans.triage_cases_run(spark, str(tmp_path)).collect()
    assert len(rows) == 20 and sum(r["count"] for r in rows) == 200 and {r.avg_prob for r in rows} == {0.75}
    assert scored.value == 300


def test_missing_model_load_fails(spark, tmp_path):
    with pytest.raises(Exception):
        triage.load(str(tmp_path / "absent"))


def test_split_is_stable_and_near_share(spark, sf001):
    one = triage_plans.split_reports(spark, sf001)
    share = one.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01
    two = triage_plans.split_reports(spark, sf001).repartition(7)
    assert one.exceptAll(two).count() == 0


def test_sketches_within_bounds(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/case_reports.parquet")
    exact = {r[0]: r[1] for r in reports.where("drug_name IS NOT NULL").groupBy("drug_name")
             .agg(F.count_distinct("patient_id")).collect()}
    for r in summaries.approx_distinct_patients_by_drug(spark, sf001).collect():
        assert abs(r["approx_patients"] - exact[r["drug_name"]]) <= max(0.05 * exact[r["drug_name"]], 2)
    ages = {r[0]: sorted(r[1]) for r in reports.where("adverse_event IS NOT NULL AND age IS NOT NULL")
            .groupBy("adverse_event").agg(F.collect_list("age")).collect()}
    for r in summaries.approx_age_quantiles_by_event(spark, sf001).collect():
        vals = ages[r["adverse_event"]]
        n = len(vals)
        for q, v in ((0.5, r["age_p50"]), (0.9, r["age_p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_csv_file_keeps_order_across_splits(spark, tmp_path):
    """A CSV read in many splits gets patient ids 1..n in file order and round-trips by name."""
    from vigilkit.sources import csv_reports
    path = tmp_path / "upload.csv"
    n = 20000
    # Made-up upload rows: invented drugs, quoted commas and quotes, an impossible date.
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["outcome", "drug_name", "date_reported", "adverse_event", "lot_number"])
        for i in range(n):
            w.writerow(["Fatal" if i % 7 == 0 else "N/A", f"Drug {i % 13}, 5 mg", "2024-02-30" if i % 11 == 0
                        else "03/05/2024", f'say "x{i}"', f"L{i}"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = csv_reports.read_csv_text(spark, str(path))
        assert raw.rdd.getNumPartitions() > 4
        out = csv_reports.conform_csv(raw).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(out) == n
    for r in out:
        i = r["patient_id"] - 1
        assert r["report_seq"] == r["patient_id"] and r["lot_number"] == f"L{i}"
        assert r["adverse_event"] == f'say "x{i}"' and r["sex"] == "Unknown" and r["age"] == 0.0
        assert r["outcome"] == ("Fatal" if i % 7 == 0 else None)
        assert (r["date_reported"] is None) == (i % 11 == 0)


def test_store_versions_and_rejection(spark, tmp_path):
    """A replacement switches versions; a rejected input leaves the current table readable."""
    schema = "drug_name string, adverse_event string, outcome string, date_reported string"
    store = ReportStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame([("A", "Rash", "Fatal", "2024-01-01")], schema)
    second = spark.createDataFrame([("B", "Rash", "Fatal", "2024-01-02"), ("C", "Rash", None, None)], schema)
    store.replace(first)
    assert [r["drug_name"] for r in store.read().collect()] == ["A"]
    store.replace(second)
    assert sorted(r["drug_name"] for r in store.read().collect()) == ["B", "C"]
    with pytest.raises(MissingColumnsError):
        store.replace(second.drop("outcome"))
    assert store.read().count() == 2
    store.append(first)
    assert store.read().count() == 3


def test_csv_ingest_receipt_and_rejection(spark, tmp_path):
    """Made-up CSV uploads: an accepted one replaces the table, a rejected one leaves it."""
    from vigilkit.sources import csv_reports
    good = tmp_path / "good.csv"
    good.write_text("drug_name,adverse_event,outcome,date_reported,age\n"
                    "Alpha,Rash,Fatal,2024-01-05,45\nBeta,\"Rash, mild\",NA,junk,unknown\n")
    bad = tmp_path / "bad.csv"
    bad.write_text("Drug_Name,adverse_event,outcome\nAlpha,Rash,Fatal\n")
    store = ReportStore(spark, str(tmp_path / "store"))
    receipt = csv_reports.ingest_csv(spark, str(good), store)
    assert receipt["rows"] == 2 and receipt["columns"][:9] == [
        "report_seq", "patient_id", "sex", "age", "drug_name", "indication", "adverse_event", "outcome",
        "date_reported"]
    with pytest.raises(MissingColumnsError) as err:
        csv_reports.ingest_csv(spark, str(bad), store)
    assert err.value.missing == ["drug_name", "date_reported"]
    rows = sorted(store.read().collect(), key=lambda r: r["report_seq"])
    assert [(r["patient_id"], r["drug_name"], r["adverse_event"], r["outcome"], r["age"]) for r in rows] == [
        (1, "Alpha", "Rash", "Fatal", 45.0), (2, "Beta", "Rash, mild", None, None)]
    assert rows[0]["date_reported"] == dt.datetime(2024, 1, 5) and rows[1]["date_reported"] is None


def test_every_accepted_upload_becomes_a_version_in_order(spark, tmp_path):
    """Made-up uploads: a very long quoted field, a header that differs from a report column in case, a rejected file."""
    head = "drug_name,adverse_event,outcome,date_reported"
    long_field = '"' + "a,b" * 33_000 + '""x"'
    files = spark.createDataFrame(
        [(1, "2024-01-02 00:00:00", head), (2, "2024-01-01 00:00:00", head + ",Sex,note"), (3, "2024-01-03 00:00:00", "drug_name")],
        "upload_id bigint, uploaded_at string, header string")
    lines = spark.createDataFrame(
        [(1, 1, f"X,{long_field},Fatal,2024-01-01"), (2, 1, "Y,Rash,Recovered,2024-01-01,F,n"), (3, 1, "Z")],
        "upload_id bigint, line_no bigint, line string")
    written = []

    class Recorder(ReportStore):
        def replace(self, df):
            super().replace(df)
            written.append(self.read().collect())

    store = Recorder(spark, str(tmp_path / "store"))
    receipts = {r.upload_id: r.accepted for r in ingest.ingest_uploads(spark, files, lines, store).collect()}
    assert receipts == {1: True, 2: True, 3: False}
    assert [[r.drug_name for r in rows] for rows in written] == [["Y"], ["X"]]
    assert (written[0][0].sex, written[0][0]["Sex_"], written[0][0].note) == ("Unknown", "F", "n")
    assert len(written[1][0].adverse_event) == 99_002


def test_pairs_without_repeats_have_zeros(spark):
    rows = spark.createDataFrame([(1, "X", "Rash"), (1, "X", "Rash"), (2, "X", "Rash"), (1, "Y", "Rash"), (None, "Z", "Rash")],
                                 "patient_id bigint, drug_name string, adverse_event string")
    got = {tuple(r) for r in operators.repeat_patient_pairs(rows).collect()}
    assert got == {("X", "Rash", 2, 1, 1), ("Y", "Rash", 1, 0, 0)}


def test_many_uploads_take_no_more_jobs_than_few(spark, tmp_path):
    """Made-up uploads: one without lines, extra columns in two orders, one of them named like the column that numbers the tables."""
    head = "drug_name,adverse_event,outcome,date_reported"

    def ingested(n):
        heads = [head + ",table_no,note", "note,table_no," + head]
        files = spark.createDataFrame([(i, f"2024-01-01 00:00:{i:02}", heads[i % 2]) for i in range(n)],
                                      "upload_id bigint, uploaded_at string, header string")
        lines = spark.createDataFrame(
            [(i, 1, (f"X{i},Rash,Fatal,2024-01-01,t{i},n{i}", f"n{i},t{i},X{i},Rash,Fatal,2024-01-01")[i % 2]) for i in range(1, n)],
            "upload_id bigint, line_no bigint, line string")
        store, seen = ReportStore(spark, str(tmp_path / f"store{n}")), []
        replace = store.replace
        store.replace = lambda table: (replace(table), seen.append(store.current_version()))
        spark.sparkContext.setJobGroup(f"ingest{n}", "ingest")
        ingest.ingest_uploads(spark, files, lines, store)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"ingest{n}"))
        spark.sparkContext.setJobGroup("other", "other")
        assert seen == sorted(set(seen)) and spark.read.parquet(seen[0]).count() == 0
        for i in range(1, n):
            assert [(r.drug_name, r.table_no, r.note) for r in spark.read.parquet(seen[i]).collect()] == [(f"X{i}", f"t{i}", f"n{i}")]
        return jobs

    assert ingested(16) <= ingested(3) + 6


def test_duplicate_reports_are_found_without_moving_their_texts(spark):
    """Made-up reports that differ only in where a null or a border between texts stands are no copies."""
    at = dt.datetime(2024, 1, 1)
    fields = [(1, "M", 0.0, "A", "B", None, "x", at), (1, "M", -0.0, "A", "B", None, "x", at), (1, "M", 0.0, "A", None, "B", "x", at),
              (1, "M", 0.0, "AB", "", None, "x", at), (1, "M", 0.0, "A", "B", None, "x", at.replace(microsecond=1))]
    rows = spark.createDataFrame([(9 - i, at.replace(hour=i), *f) for i, f in enumerate(fields)], """report_seq bigint, received_at timestamp_ntz,
        patient_id bigint, sex string, age double, drug_name string, indication string, adverse_event string, outcome string, date_reported timestamp_ntz""")
    found = operators.duplicate_groups(rows)
    assert [tuple(r) for r in found.collect()] == [(8, 2, [8, 9], at)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
