"""Streaming weekly leads per market, each event counted once across the stream.

Every micro-batch of lead events is handled in ``foreachBatch``:

1. each event id's earliest arrival in the batch is kept;
2. ids already seen in earlier batches are removed (an anti-join with the
   ``seen`` table);
3. the new ids go to ``seen/batch_id=<id>`` and their per (market, week)
   sums to ``deltas/batch_id=<id>``.

Both writes overwrite the batch's own partition, so a batch replayed after
a restart from the checkpoint changes nothing, and late events, however
late, land in their own event week.  The result table is the sum of all
deltas.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from geotwin.plans.events import event_facts
from geotwin.session import stream_table, work_dir


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _seen_before(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame | None:
    """Event ids counted by earlier batches, or None before the first batch is written."""
    try:
        seen = spark.read.parquet(f"{table_path}/seen")
    except AnalysisException:
        return None
    return seen.where(F.col("batch_id") < F.lit(int(batch_id))).select("event_id")


def apply_event_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Count the events of one micro-batch that no earlier batch has counted."""
    spark = batch.sparkSession
    firsts = event_facts(batch).select("event_id", "market_id", "week", "lead_count")
    seen = _seen_before(spark, table_path, batch_id)
    new = firsts if seen is None else firsts.join(seen, "event_id", "left_anti")
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    _write_partition(new.select("event_id"), f"{table_path}/seen", batch_id)
    deltas = (
        new.where(F.col("market_id").isNotNull())
        .groupBy("market_id", "week")
        .agg(
            F.coalesce(F.sum("lead_count"), F.lit(0)).cast("long").alias("leads"),
            F.count(F.lit(1)).alias("n_events"),
        )
    )
    _write_partition(deltas, f"{table_path}/deltas", batch_id)
    new.unpersist()


def start_market_week_leads(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream of the table ``<table_name>.parquet`` under ``source_dir``; returns the query.

    Files that land in a folder-shaped table are picked up by later micro-batches.
    """
    writer = (
        stream_table(spark, source_dir, table_name, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: apply_event_batch(batch, batch_id, table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def market_week_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The result table: leads and distinct events per (market, week) so far."""
    deltas = spark.read.parquet(f"{table_path}/deltas")
    return deltas.groupBy("market_id", F.col("week").cast("int").alias("week")).agg(
        F.sum("leads").cast("long").alias("leads"), F.sum("n_events").cast("long").alias("n_events")
    )


def streaming_market_week_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all lead events into a new result table and return it."""
    run = work_dir(spark, "streams", f"market_week_{uuid.uuid4().hex}")
    q = start_market_week_leads(spark, source_dir, "lead_events", f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return market_week_state(spark, f"{run}/table")
