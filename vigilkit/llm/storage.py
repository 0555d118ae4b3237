"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.session import work_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for one new table below the session's ``spark.checkpoint.dir``; Spark makes it on writing."""
    return f"{work_root(spark)}/vigilkit-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever characters their names hold."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]
