"""The stored report table: validated replacement and append, as Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vigilkit.sources.tables import REQUIRED_COLUMNS
from vigilkit.sources.versions import latest_version, mark_complete, move_folder, new_version


class MissingColumnsError(ValueError):
    """An input lacks required report columns; nothing was written."""

    def __init__(self, missing: list[str]):
        super().__init__("missing required columns: " + ", ".join(missing))
        self.missing = missing


def check_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Raise, naming every missing column, before any job runs (names are case-sensitive)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


@dataclass(frozen=True)
class StagedTable:
    """A table that ``ReportStore.stage`` has written, but that isn't in use yet."""

    folder: str


class ReportStore:
    """A report table kept as versioned Parquet folders below ``path``.

    ``replace`` validates first and then writes the new table into a fresh
    version folder; readers take the newest complete version, so a rejected
    input or a job that dies mid-write leaves the previous table readable.
    ``append`` adds files to the current version. Many tables are written at
    once with ``stage``, and then put in use one after the other with ``replace``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> str | None:
        """Folder of the current table, or None before the first write."""
        return latest_version(self.spark, self.path)

    def exists(self) -> bool:
        """True once a table has been written."""
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no stored table at {self.path}")
        return self.spark.read.parquet(version)

    def stage(self, tables: DataFrame, key: str, values: Iterable[int]) -> dict[int, StagedTable]:
        """Write a table for each of the ``values`` that column ``key`` holds, in one job, without putting any in use.

        The tables don't have that column.
        """
        check_columns(tables)
        folder = f"{self.path}/staged-{uuid.uuid4().hex}"
        tables.hint("rebalance", key).write.partitionBy(key).parquet(folder)
        return {value: StagedTable(f"{folder}/{key}={value}") for value in values}

    def replace(self, df: DataFrame | StagedTable) -> None:
        """Put a table in use, which is written first unless it is a staged one."""
        if isinstance(df, StagedTable):
            version = new_version(self.path)
            move_folder(self.spark, df.folder, version)
            mark_complete(self.spark, version, "_SUCCESS")
            return
        check_columns(df)
        df.write.mode("errorifexists").parquet(new_version(self.path))

    def append(self, df: DataFrame) -> None:
        check_columns(df)
        version = self.current_version()
        if version is None:
            self.replace(df)
            return
        df.write.mode("append").parquet(version)
