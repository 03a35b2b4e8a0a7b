"""Session helpers: a configured SparkSession, table loading and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Heap of a local-mode session that this module starts.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str | None = None, shuffle_partitions: int = 8, app: str = "geotwin") -> SparkSession:
    """A SparkSession with the settings the jobs are written for.

    ANSI mode stays on (integer overflow and bad casts raise), adaptive
    execution re-plans joins and splits skewed partitions at run time, time
    is UTC and the web UI is off.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    if master and master.startswith("local"):
        # In local mode the driver JVM runs every task; Spark's 1 GB default
        # heap is too small for the group pair kernels' output.  This only
        # takes effect when this call starts the JVM.
        b = b.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    return (
        b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``name`` as a file stream, be it one file or a folder of part files.

    Files that land in the folder later are read by later micro-batches.
    """
    reader = spark.readStream.schema(spark.read.parquet(os.path.join(source_dir, f"{name}.parquet")).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams take a single file only where the path is a pattern.
    return reader.parquet(os.path.join(source_dir, f"{name}.parque[t]"))


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables and checkpoints that every executor can reach.

    It lies under the cluster's ``spark.checkpoint.dir``.  Only when that is
    unset (a local session) is a fresh temporary folder created and set as
    the checkpoint folder; on a cluster that would be a different folder on
    every machine, so an unset one raises an error there.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="geotwin-"))
        base = sc.getCheckpointDir()
    return os.path.join(base, *parts) if parts else base


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a new table in the work folder, so that reading it twice doesn't compute it twice."""
    path = work_dir(df.sparkSession, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
