"""Streaming jobs: several micro-batches and a restart from the checkpoint equal the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from vigilkit.operators import scoring
from vigilkit.streaming import jobs


def _split_into_files(spark, data_dir, name, order_col, parts=4):
    """Write a table as several ordered files, as it would arrive over time."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    df.repartitionByRange(parts, order_col).write.mode("overwrite").parquet(f"{folder}/src")
    return df, f"{folder}/src", folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pair_counts_survive_restart(spark, sf001):
    """Half the rows arrive, the job stops; the rest arrive and the job resumes from its checkpoint."""
    batch = spark.read.parquet(f"{sf001}/case_reports.parquet")
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    src, out, cp = f"{folder}/src", f"{folder}/out", f"{folder}/cp"
    cut = batch.approxQuantile("report_seq", [0.5], 0.0)[0]
    batch.where(F.col("report_seq") <= cut).repartition(3).write.parquet(src)

    def start():
        return jobs.start_pair_counts(jobs.read_stream(spark, src, batch.schema, files_per_batch=1), out, cp)

    jobs.run(start)
    batch.where(F.col("report_seq") > cut).repartition(3).write.mode("append").parquet(src)
    jobs.run(start)
    jobs.run(start)
    assert _rows(spark.read.parquet(out)) == _rows(scoring.pair_counts(batch, "count"))


def test_monthly_counts_merge_over_batches(spark, sf001):
    batch, src, folder = _split_into_files(spark, sf001, "case_reports", "report_seq")
    table, cp = f"{folder}/table", f"{folder}/cp"
    jobs.run(lambda: jobs.start_monthly_counts(jobs.read_stream(spark, src, batch.schema, files_per_batch=1),
                                               table, cp))
    got = jobs.read_versioned(spark, table)
    from vigilkit.operators import trends
    assert _rows(got) == _rows(trends.monthly_counts(batch))


def test_serious_volume_restart_does_not_double_count(spark, sf001):
    batch, src, folder = _split_into_files(spark, sf001, "case_reports", "report_seq")
    out, cp = f"{folder}/out", f"{folder}/cp"
    for _ in range(2):
        jobs.run(lambda: jobs.start_serious_volume(jobs.read_stream(spark, src, batch.schema, files_per_batch=2),
                                                   out, cp))
    got = jobs.read_serious_volume(spark, out)
    late = batch.where(jobs.is_late())
    assert got.select("quarantined").distinct().first()[0] == late.count()
    assert got.agg(F.sum("reports")).first()[0] == batch.count() - late.count()


def test_triaged_pairs_stream_equals_batch(spark, sf001):
    batch, src, folder = _split_into_files(spark, sf001, "triage_cases", "received_at")
    out, cp = f"{folder}/out", f"{folder}/cp"
    jobs.run(lambda: jobs.start_triaged_pairs(jobs.read_stream(spark, src, batch.schema, files_per_batch=1), out, cp))
    from vigilkit.plans.signals import triaged_pair_stats
    from vigilkit.functions.scores import stand_in_probability
    want = triaged_pair_stats(batch.withColumn("probability", stand_in_probability("case_id"))
                              .where("probability > 0.5")).select("drug_name", "adverse_event", "count", "avg_prob")
    assert _rows(spark.read.parquet(out)) == _rows(want)


def test_upload_stream_appends_accepted_files_across_restarts(spark, sf001):
    """Lines arrive in two parts; the appended table equals the conformed lines of accepted files."""
    from vigilkit.sources import uploads
    files = spark.read.parquet(f"{sf001}/upload_files.parquet")
    lines = spark.read.parquet(f"{sf001}/upload_lines.parquet")
    folder = tempfile.mkdtemp(prefix="stream-uploads-")
    src, out, cp = f"{folder}/src", f"{folder}/out", f"{folder}/cp"
    lines.where(F.col("line_no") % 2 == 0).repartition(2).write.parquet(src)

    def start(known=files):
        return jobs.start_upload_ingest(jobs.read_stream(spark, src, lines.schema, files_per_batch=1), known, out, cp)

    # At first every third file has lines, but no header yet.
    jobs.run(lambda: start(files.where("upload_id % 3 <> 0")))
    lines.where(F.col("line_no") % 2 == 1).repartition(2).write.mode("append").parquet(src)
    jobs.run(start)
    jobs.run(start)
    accepted = uploads.receipts(files, lines).where("accepted").select("upload_id")
    width = uploads.max_header_width(files)
    want = uploads.conform_lines(lines.join(accepted, on="upload_id"), files, width)
    got = jobs.read_upload_reports(spark, out, files).select(*want.columns)
    assert _rows(got) == _rows(want)
    rejected_lines = lines.join(accepted, on="upload_id", how="left_anti").count()
    assert jobs.read_upload_quarantine(spark, out, files).count() == rejected_lines


def test_model_stream_equals_batch(spark, data_root):
    """Cases scored on a stream by one loaded model give the batch aggregate of that model."""
    from vigilkit.ml import triage
    data_dir = f"{data_root}/sf0.001"
    reports = spark.read.parquet(f"{data_dir}/case_reports.parquet")
    model, _ = triage.train(reports, num_trees=10)
    batch, src, folder = _split_into_files(spark, data_dir, "triage_cases", "received_at")
    out, cp = f"{folder}/out", f"{folder}/cp"
    jobs.run(lambda: jobs.start_triage_with_model(jobs.read_stream(spark, src, batch.schema, files_per_batch=1),
                                                  model, out, cp))
    want = jobs.triaged_pair_totals(triage.predict(model, batch)).select(
        "drug_name", "adverse_event", "count", (F.col("prob_sum") / F.col("count")).alias("avg_prob"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(out).collect()}
    exp = {(r[0], r[1]): (r[2], r[3]) for r in want.collect()}
    assert got.keys() == exp.keys()
    for k, (c, p) in exp.items():
        assert got[k][0] == c and abs(got[k][1] - p) < 1e-9 and 0.5 < got[k][1] <= 1.0


def test_cases_of_one_file_are_scored_by_several_tasks(spark, tmp_path):
    """A stream's file is read by one task if it has one row group, but scoring is shared out."""
    import numpy as np

    from vigilkit.ml import forest, triage
    codes = spark.createDataFrame([("sex", "F", 0)], "feature string, value string, code int")
    one_leaf = forest.Forest.empty([np.array([])] * 5, 1, 1)
    one_leaf.share[0, 0] = 0.75
    model = triage.TriageModel(triage.Encoder.of(codes, 0.0, 1.0), one_leaf)
    cases = spark.range(400).selectExpr("id AS case_id", "'F' AS sex", "'a' AS drug_name", "'b' AS indication", "'c' AS adverse_event", "30.0D AS age")
    cases.coalesce(1).write.parquet(str(tmp_path / "cases"))
    tasks = []

    def note_tasks(batch, batch_id):
        tasks.extend(batch.where("probability = 0.75").groupBy(F.spark_partition_id()).count().collect())

    scored = triage.predict(model, jobs.read_stream(spark, str(tmp_path / "cases"), cases.schema))
    jobs.run(lambda: scored.writeStream.foreachBatch(note_tasks).option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start())
    assert [r["count"] for r in tasks] == [100] * 4
