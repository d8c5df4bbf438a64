"""Session helpers: a configured SparkSession and the shared checkpoint root."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "flowstats",
                  shuffle_partitions: int = 8, driver_memory: str | None = None,
                  **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings every flowstats job expects.

    Time zone is pinned to UTC because ticks, hours and wire timestamps are
    defined in UTC. Adaptive execution stays on so that small per-tick
    aggregates are broadcast only after their real size is known.
    ``driver_memory`` sizes the JVM when the session starts it (in local
    mode the driver's heap is also every task's heap).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (hours and formatted times are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Raises when neither is set: on a cluster a machine-local default would be
    lost with the executor, so the caller must configure one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's state."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")
