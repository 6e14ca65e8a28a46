"""Spark session settings and the shared folder that written tables go to.

Jobs that write tables (merged dimensions, scorecards, streaming results,
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so a lost executor
never takes written data with it.  Only a local-mode session without that
setting gets a fresh private folder, which is what tests and single-machine
runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app_name: str = "tillroll",
    checkpoint_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> SparkSession:
    """A local-mode session configured like a small cluster.

    Adaptive execution is on so shuffle partitions are coalesced and skewed
    join partitions are split at run time; the UI server is off; timestamps
    are interpreted in UTC.  Streaming state stays in Spark's default
    in-memory store, which is faster for single-machine key counts; clusters
    with large state should set the RocksDB provider (see the README).
    """
    parts = shuffle_partitions or cores
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_KEY, checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder of its own,
    registered as its checkpoint directory.  On a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and read back from a new folder under the shared folder."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
