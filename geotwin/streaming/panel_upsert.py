"""Streaming merge of reported cells into the current-state panel table.

Reports are read as a file stream; every micro-batch is merged into the
cell store under its own batch id (see :mod:`geotwin.plans.cell_store`), so
a batch replayed after a restart from the checkpoint overwrites its own
partition and changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geotwin.plans import cell_store
from geotwin.session import stream_table, work_dir


def start_panel_upsert(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream of the table ``<table_name>.parquet`` under ``source_dir``; returns the query."""
    writer = (
        stream_table(spark, source_dir, table_name, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: cell_store.merge_batch(batch, table_path, batch_id))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_panel_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all reported cells into a new current-state table and return its state."""
    run = work_dir(spark, "streams", f"panel_upsert_{uuid.uuid4().hex}")
    q = start_panel_upsert(spark, source_dir, "account_weeks", f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return cell_store.current_state(spark, f"{run}/table").drop("reported_at")
