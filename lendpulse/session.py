"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "lendpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    The time zone is pinned to UTC because stored write times are UTC and
    all other timestamps are zone-less wall-clock values read as
    ``timestamp_ntz``. AQE stays on so joins of small lookup tables turn
    into broadcasts at run time and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_local_folders: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and stored intermediates.

    On a cluster this is the folder the cluster names in
    ``spark.checkpoint.dir``, or else one below the warehouse. A local
    session without that setting gets one private folder. The session's
    settings are only read, never changed.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if (spark.sparkContext.master or "").startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _local_folders:
            _local_folders[app] = tempfile.mkdtemp(prefix="lendpulse-")
        return _local_folders[app]
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lendpulse_runs"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


__all__ = ["build_session", "run_dir", "shared_dir"]
