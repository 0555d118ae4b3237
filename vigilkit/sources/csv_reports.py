"""Reading report CSV files directly, with file order kept.

A CSV upload is read as text columns by its header names (an explicit schema
would bind by position), then conformed by name exactly as uploaded lines
are. When the file has no ``patient_id`` column, rows are numbered 1..n in
file order: every row gets (file, split start, position within its split)
and a distributed global rank turns that key into consecutive numbers, so no
single task ever sees the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.functions import dates
from vigilkit.operators import ranking
from vigilkit.sources.store import ReportStore, check_columns
from vigilkit.sources.tables import REPORT_COLUMNS
from vigilkit.sources.uploads import NULL_TOKENS, free_names, null_tokens_to_null


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """All cells as text, bound by header name; doubled quotes unescaped; null tokens to null.

    ``multiline`` allows quoted line breaks at the cost of reading each file
    in one split.
    """
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", multiline).option("inferSchema", False).option("mode", "PERMISSIVE")
          .csv(path))
    return df.select(*[null_tokens_to_null(F.col(f"`{c}`"), NULL_TOKENS).alias(c) for c in df.columns])


def with_file_order(df: DataFrame, name: str = "file_row") -> DataFrame:
    """Number rows 1..n in file order (files by path, then split start, then position)."""
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_pos"))
    ranked = ranking.global_rank(tagged, [F.col("_file").asc(), F.col("_block").asc(), F.col("_pos").asc()],
                                 rank_col=name, rank_type="bigint")
    return ranked.drop("_file", "_block", "_pos")


def conform_csv(df: DataFrame) -> DataFrame:
    """Text columns of a validated CSV in the report layout plus its extra columns.

    Absent sex and indication become 'Unknown', absent age 0, absent
    patient_id the file-order row number; unparseable numbers and dates become
    null and the row is kept.
    """
    check_columns(df)
    cols = df.columns
    out = with_file_order(df, "report_seq")
    seq = F.col("report_seq").cast("bigint")
    pid = F.col("patient_id").try_cast("bigint") if "patient_id" in cols else seq
    sex = F.col("sex") if "sex" in cols else F.lit("Unknown")
    age = F.col("age").try_cast("double") if "age" in cols else F.lit(0.0)
    indication = F.col("indication") if "indication" in cols else F.lit("Unknown")
    extras = [c for c in cols if c not in REPORT_COLUMNS]
    return out.select(seq.alias("report_seq"), pid.alias("patient_id"), sex.alias("sex"), age.alias("age"),
                      "drug_name", indication.alias("indication"), "adverse_event", "outcome",
                      dates.parse_report_date("date_reported").alias("date_reported"),
                      *[F.col(f"`{c}`").alias(free) for c, free in zip(extras, free_names(extras, REPORT_COLUMNS))])


def ingest_csv(spark: SparkSession, path: str, store: ReportStore) -> dict:
    """Validate a CSV upload, replace the stored table with it, and return a receipt.

    A file missing required columns raises before anything is written, so the
    stored table stays as it was. Rows are counted while the table is written.
    """
    raw = read_csv_text(spark, path)
    check_columns(raw)
    conformed = conform_csv(raw)
    from pyspark.sql import Observation
    obs = Observation("ingest")
    store.replace(conformed.observe(obs, F.count(F.lit(1)).alias("rows")))
    return {"message": "Upload successful", "rows": obs.get["rows"], "columns": conformed.columns}
