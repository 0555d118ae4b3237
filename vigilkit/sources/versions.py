"""Versioned folders: write a new version, read the newest complete one.

A writer puts each new copy of a table or model into a fresh ``v=<time>-<id>``
folder below a base path; a copy counts once its completion marker exists.
Readers take the newest complete version, so a writer that dies half-way
never hides the previous copy, and nothing is ever deleted to switch versions.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

PREFIX = "v="
_last_time = 0


def new_version(base: str) -> str:
    """Path of a fresh version folder below ``base`` (names sort by creation time, also within a millisecond)."""
    global _last_time
    _last_time = max(int(time.time() * 1000), _last_time + 1)
    return f"{base.rstrip('/')}/{PREFIX}{_last_time:015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The newest version folder below ``base`` holding ``marker``, or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(root)
                    if st.isDirectory() and st.getPath().getName().startswith(PREFIX)), reverse=True)
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}/{marker}")):
            return f"{base.rstrip('/')}/{name}"
    return None


def mark_complete(spark: SparkSession, version: str, marker: str = "_COMPLETE") -> None:
    """Write the completion marker of a version whose writer has finished."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{version.rstrip('/')}/{marker}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, False).close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder a new path in the same file system."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot move {source} to {target}")
