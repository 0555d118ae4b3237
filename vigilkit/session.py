"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vigilkit", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    Timestamps are zone-less (``TIMESTAMP_NTZ``); the session zone is pinned to
    UTC so that text parsing never shifts wall-clock times. Adaptive execution
    is on so that joins pick broadcast or sort-merge from runtime sizes, skewed
    join partitions are split, and shuffle partitions are coalesced. Static
    broadcast planning from file-size estimates is off: a join side is
    broadcast only when its measured runtime size is under the adaptive
    threshold, or when a job has counted it first. Per-group top-k windows
    with a limit up to 4096 rows get a map-side partial limit before their
    shuffle (the saved searches return up to 2000 rows each).
    On a cluster, raise ``shuffle_partitions`` to a few times the core count.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "10MB")
        .config("spark.sql.optimizer.windowGroupLimitThreshold", "4096")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for models, stream checkpoints and stream outputs.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark
    runs in local mode, a folder under the system temporary directory is made
    and registered; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        import tempfile
        root = tempfile.mkdtemp(prefix="vigilkit-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    path = f"{work_root(spark)}/vigilkit/{purpose}/{uuid.uuid4().hex}"
    local = _strip_scheme(path)
    if local.startswith("/"):
        os.makedirs(local, exist_ok=True)
    return path


def default_model_path(spark: SparkSession) -> str:
    """Where the triage model is saved unless a path is given."""
    return f"{work_root(spark)}/vigilkit/triage_forest"
