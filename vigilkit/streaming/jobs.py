"""Structured Streaming jobs over arriving reports, cases and upload lines.

Every job reads a file source (a folder of Parquet files, or one file), keeps
its progress in a checkpoint folder and writes its output idempotently per
micro-batch, so a stop and restart from the same checkpoint neither loses nor
double-counts a row:

- running aggregates keep their state in the checkpoint's state store and
  write the complete table after each batch (overwriting it);
- per-month counts are merged into a versioned table, only changed rows
  being rewritten into the new version;
- stateless splits (quarantine, staging) write one folder per batch id, so a
  replayed batch overwrites its own output.

By default a job drains what is present now (``availableNow``, in bounded
micro-batches) and ``run`` returns when the source is drained; pass
``every='1 minute'`` to a ``start_*`` function to keep it running on a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilkit.functions import scores, severity
from vigilkit.ml import triage
from vigilkit.operators import trends
from vigilkit.sources import uploads
from vigilkit.sources.tables import PAIR

# Rows arriving more than this many days after their report date are set aside.
LATE_DAYS = 90


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def stream_path(spark: SparkSession, path: str) -> str:
    """A file source needs a folder or a glob: a single file becomes a one-file glob."""
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def run(query_start: Callable[[], object], timeout_s: float | None = None) -> None:
    """Start a streaming query and wait until it has drained its source."""
    q = query_start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def _write_complete(out_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)
    return write


def _start(df: DataFrame, mode: str, writer, checkpoint: str, every: str | None = None):
    """Start the query: drain what is there now, or with ``every`` (e.g. '1 minute') keep running."""
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    return w.trigger(processingTime=every).start() if every else w.trigger(availableNow=True).start()


# ---- running totals and counts -----------------------------------------------

def report_totals(stream: DataFrame) -> DataFrame:
    return stream.agg(F.count(F.lit(1)).alias("total_reports"),
                      F.count_if(severity.is_flagged()).alias("flagged_events"))


def pair_counts(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("count")))


def start_report_totals(stream: DataFrame, out_path: str, checkpoint: str, every: str | None = None):
    """Running totals of all and flagged reports; the one-row table is rewritten each batch."""
    return _start(report_totals(stream), "complete", _write_complete(out_path), checkpoint, every)


def start_pair_counts(stream: DataFrame, out_path: str, checkpoint: str, every: str | None = None):
    """Running count per pair; the full count table is rewritten after each batch."""
    return _start(pair_counts(stream), "complete", _write_complete(out_path), checkpoint, every)


# ---- monthly counts merged in place ------------------------------------------

def monthly_pair_counts(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull()
                        & F.col("date_reported").isNotNull())
    return rows.groupBy(*PAIR, trends.month_of().alias("month")).agg(F.count(F.lit(1)).alias("count"))


def _latest_version(spark: SparkSession, table_path: str, before: int) -> str | None:
    if not path_exists(spark, table_path):
        return None
    p, fs = _fs(spark, table_path)
    versions = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and st.isDirectory():
            v = int(name[2:])
            if v < before and fs.exists(st.getPath().suffix("/_SUCCESS")):
                versions.append(v)
    return f"{table_path}/v={max(versions)}" if versions else None


def read_versioned(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest complete version of a merged table, or None before the first batch."""
    latest = _latest_version(spark, table_path, 1 << 62)
    return spark.read.parquet(latest) if latest else None


def _merge_into(table_path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """Upsert the batch's changed rows into a new version of the table.

    Version ``v=<batch_id>`` is built from the newest version before it, so a
    replayed batch rebuilds the same version; rows whose keys did not change
    are carried over, changed ones are replaced.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _latest_version(spark, table_path, batch_id)
        if prev is None:
            merged = batch
        else:
            old = spark.read.parquet(prev)
            merged = old.join(batch.select(*keys), on=keys, how="left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{table_path}/v={batch_id}")
    return merge


def start_monthly_counts(stream: DataFrame, table_path: str, checkpoint: str, every: str | None = None):
    """Counts per pair and month; changed month rows are updated in place each batch.

    Late rows count in their own month, so no watermark applies and state
    holds one row per pair and month.
    """
    merge = _merge_into(table_path, [*PAIR, "month"])
    return _start(monthly_pair_counts(stream), "update", merge, checkpoint, every)


# ---- daily serious volume with a quarantine ------------------------------------

def is_late(days: int = LATE_DAYS) -> F.Column:
    """Undated, or received more than ``days`` days after the report date."""
    d = F.col("date_reported")
    return d.isNull() | (F.col("received_at") > d + F.expr(f"INTERVAL {int(days)} DAYS"))


def _split_daily(out_path: str, days: int) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_late", is_late(days))
        (batch.where("_late").drop("_late")
         .write.mode("overwrite").parquet(f"{out_path}/quarantine/batch={batch_id}"))
        counted = batch.where(~F.col("_late"))
        (counted.groupBy(F.col("date_reported").cast("date").alias("day"))
         .agg(F.count(F.lit(1)).alias("reports"), F.count_if(severity.is_serious()).alias("serious"))
         .write.mode("overwrite").parquet(f"{out_path}/daily/batch={batch_id}"))
    return write


def start_serious_volume(stream: DataFrame, out_path: str, checkpoint: str, every: str | None = None,
                         late_days: int = LATE_DAYS):
    """Per-batch daily counts and a quarantine of late or undated rows, both idempotent per batch."""
    return _start(stream, "append", _split_daily(out_path, late_days), checkpoint, every)


def read_serious_volume(spark: SparkSession, out_path: str) -> DataFrame:
    """Daily reports and serious counts summed over batches, with the quarantine size."""
    daily = spark.read.parquet(f"{out_path}/daily")
    quarantined = spark.read.parquet(f"{out_path}/quarantine").select(F.count(F.lit(1))).scalar()
    return (daily.groupBy("day").agg(F.sum("reports").alias("reports"), F.sum("serious").alias("serious"))
            .withColumn("quarantined", quarantined))


# ---- triaged pairs -----------------------------------------------------------------

def triaged_pair_totals(scored: DataFrame) -> DataFrame:
    """Running count and probability sum of signal cases per pair."""
    signals = scored.where(F.col("probability") > 0.5)
    return (signals.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("count"), F.sum("probability").alias("prob_sum")))


def _write_pair_means(out_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*PAIR, "count", (F.col("prob_sum") / F.col("count")).alias("avg_prob"))
         .write.mode("overwrite").parquet(out_path))
    return write


def start_triaged_pairs(stream: DataFrame, out_path: str, checkpoint: str, every: str | None = None):
    """Cases scored with the stand-in probability; running count and mean per signal pair."""
    scored = stream.withColumn("probability", scores.stand_in_probability("case_id"))
    return _start(triaged_pair_totals(scored), "complete", _write_pair_means(out_path), checkpoint, every)


def start_triage_with_model(stream: DataFrame, model: triage.TriageModel, out_path: str, checkpoint: str,
                            every: str | None = None):
    """Cases scored by one loaded model bundle; running count and mean probability per signal pair."""
    scored = triage.predict(model, stream)
    return _start(triaged_pair_totals(scored), "complete", _write_pair_means(out_path), checkpoint, every)


# ---- upload lines ----------------------------------------------------------------

def _with_header(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with ``_fits``, whether their file's header is known and complete, and its ``_width``."""
    names = uploads.header_names()
    missing = F.filter(F.array(*[F.lit(c) for c in uploads.REQUIRED_COLUMNS]),
                       lambda c: ~F.array_contains(names, c))
    heads = files.select("upload_id", (F.size(missing) == 0).alias("_fits"), F.size(names).alias("_width"))
    joined = lines.select("upload_id", "line_no", "line").join(heads, on="upload_id", how="left")
    return joined.withColumn("_fits", F.coalesce("_fits", F.lit(False)))


def _conformed(lines: DataFrame, files: DataFrame, width: int) -> DataFrame:
    """The fitting lines in the report layout, with ``_too_long`` for those with more fields than their header."""
    good = lines.where("_fits").withColumn("_too_long", uploads.field_count() > F.col("_width"))
    return uploads.conform_lines(good, files, width, carry=["_too_long"])


def _stage_lines(files: DataFrame, width: int, out_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = _with_header(batch, files)
        (tagged.where("NOT _fits").select("upload_id", "line_no", "line")
         .write.mode("overwrite").parquet(f"{out_path}/quarantine/batch={batch_id}"))
        (_conformed(tagged, files, width)
         .write.mode("overwrite").parquet(f"{out_path}/staged/batch={batch_id}"))
    return write


def start_upload_ingest(stream: DataFrame, files: DataFrame, out_path: str, checkpoint: str,
                        every: str | None = None):
    """Stage conformed lines per batch; lines without a complete header go to quarantine.

    Lines that arrive before their file's header wait there until the readers below know it.
    """
    width = uploads.max_header_width(files)
    return _start(stream, "append", _stage_lines(files, width, out_path), checkpoint, every)


def _staged_lines(spark: SparkSession, out_path: str, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All conformed lines, those included whose header came after them, and the lines still in quarantine."""
    waiting = _with_header(spark.read.parquet(f"{out_path}/quarantine"), files)
    late = _conformed(waiting, files, uploads.max_header_width(files))
    return spark.read.parquet(f"{out_path}/staged").drop("batch").unionByName(late), waiting.where("NOT _fits")


def read_upload_reports(spark: SparkSession, out_path: str, files: DataFrame) -> DataFrame:
    """The appended report table: conformed lines of files with no overlong line. ``files`` has the headers known now."""
    staged, _ = _staged_lines(spark, out_path, files)
    rejected = staged.where("_too_long").select("upload_id").distinct()
    return staged.join(rejected, on="upload_id", how="left_anti").drop("_too_long")


def read_upload_quarantine(spark: SparkSession, out_path: str, files: DataFrame) -> DataFrame:
    """Lines left out: no or a bad header so far, and every line of a file with an overlong line."""
    staged, waiting = _staged_lines(spark, out_path, files)
    rejected = staged.where("_too_long").select("upload_id").distinct()
    overlong = staged.join(rejected, on="upload_id").select("upload_id", "line_no")
    return waiting.select("upload_id", "line_no").unionByName(overlong)
