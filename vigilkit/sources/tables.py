"""Readers for the stored tables and the report layout.

Every table is one Parquet dataset named ``<data_dir>/<name>.parquet``. The
reader returns a lazy DataFrame, so filters and column choices made later are
pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The conformed report layout, in column order.
REPORT_SCHEMA = T.StructType([
    T.StructField("report_seq", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("drug_name", T.StringType()),
    T.StructField("indication", T.StringType()),
    T.StructField("adverse_event", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("date_reported", T.TimestampNTZType()),
])
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# Columns an upload must have (exact, case-sensitive names), in this order.
REQUIRED_COLUMNS = ("drug_name", "adverse_event", "outcome", "date_reported")
# Optional columns added with a default when an upload lacks them, in this order.
OPTIONAL_DEFAULTS = (("patient_id", None), ("sex", "Unknown"), ("age", 0.0), ("indication", "Unknown"))

# A drug-event pair.
PAIR = ["drug_name", "adverse_event"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report table."""
    return read_table(spark, data_dir, "case_reports")
