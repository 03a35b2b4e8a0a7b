"""A current-state table of reported cells, merged batch by batch.

Each merged batch is written once, as its own partition ``batch_id=<id>``
of ``<table>/batches``, holding the latest report of every cell in that
batch.  The current state is the latest report of every cell over all
batches.  This makes a merge:

* order-free: the winner of a cell does not depend on batch order;
* idempotent: replaying a batch overwrites its own partition with the same
  rows;
* safe to resume: a write that stops half-way leaves only a hidden staging
  folder, which readers skip, and the batch is simply written again.

:func:`compact` folds all batches into one snapshot partition when the log
grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.plans.account_panel import CELL

# Batch ids start at 0; a snapshot has a number that no batch can take.
SNAPSHOT = -1

STATE_COLUMNS = [*CELL, "value", "report_id", "reported_at"]


def latest_per_cell(rows: DataFrame) -> DataFrame:
    """The latest report of each cell (later ``reported_at``, then larger ``report_id``)."""
    best = F.max_by(F.struct("value", "report_id", "reported_at"), F.struct("reported_at", "report_id"))
    return rows.groupBy(*CELL).agg(best.alias("_w")).select(*CELL, "_w.value", "_w.report_id", "_w.reported_at")


def merge_batch(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge one batch of reports (rows without a geography are skipped)."""
    if batch_id < 0:
        raise ValueError("batch ids start at 0")
    _write_part(batch, table_path, batch_id)


def _write_part(batch: DataFrame, table_path: str, batch_id: int) -> None:
    rows = batch.where(F.col("geography").isNotNull()).select(*STATE_COLUMNS)
    (
        latest_per_cell(rows)
        .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{table_path}/batches")
    )


def current_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's current state: one row per cell, its latest report."""
    return latest_per_cell(spark.read.parquet(f"{table_path}/batches").select(*STATE_COLUMNS))


def compact(spark: SparkSession, table_path: str, snapshot_id: int) -> None:
    """Write the current state as the snapshot of a new table folder.

    The new folder is ``<table_path>-<snapshot_id>``; the caller switches
    to it once the write has finished.  Nothing is deleted, and a batch that
    is replayed into the new folder leaves the snapshot as it is.
    """
    _write_part(current_state(spark, table_path), f"{table_path}-{snapshot_id}", SNAPSHOT)
