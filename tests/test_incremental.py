"""Upserts and streams: batch order, replays and restarts change nothing."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from geotwin.plans import cell_store
from geotwin.plans.account_panel import latest_cells
from geotwin.plans.events import market_week_leads
from geotwin.plans.upserts import panel_upsert as panel_upsert_job
from geotwin.streaming import market_week, panel_upsert


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


CELL = ["account_id", "week", "geography", "metric"]


def test_merge_is_order_free_and_replay_safe(spark, sf001):
    reports = spark.read.parquet(os.path.join(sf001, "account_weeks.parquet"))
    cut = reports.select(F.expr("percentile_approx(unix_micros(reported_at), array(0.33, 0.66))").alias("q")).first()["q"]
    ts = F.unix_micros("reported_at")
    batches = [reports.where(ts <= cut[0]), reports.where((ts > cut[0]) & (ts <= cut[1])), reports.where(ts > cut[1])]
    table = tempfile.mkdtemp(prefix="cells-", dir="/tmp")
    for i in (2, 0, 1):
        cell_store.merge_batch(batches[i], table, i)
    cell_store.merge_batch(batches[0], table, 0)
    got = _rows(cell_store.current_state(spark, table), CELL)
    want = _rows(latest_cells(reports), CELL)
    assert got == want


def _stage(spark, source, name, order_col, parts):
    """Copy a table into a folder of several part files sorted by arrival; returns the folder above it."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartitionByRange(parts, order_col).write.parquet(
        os.path.join(landing, f"{name}.parquet")
    )
    return landing


def test_market_week_stream_in_batches_with_restart(spark, sf001):
    files = _stage(spark, sf001, "lead_events", "ingest_ts", 4)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    q = market_week.start_market_week_leads(spark, files, "lead_events", f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    q.awaitTermination()
    first = _rows(market_week.market_week_state(spark, f"{run}/t"), ["market_id", "week"])
    q2 = market_week.start_market_week_leads(spark, files, "lead_events", f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    q2.awaitTermination()
    again = _rows(market_week.market_week_state(spark, f"{run}/t"), ["market_id", "week"])
    assert again == first
    events = spark.read.parquet(os.path.join(sf001, "lead_events.parquet"))
    markets = spark.read.parquet(os.path.join(sf001, "markets.parquet"))
    batch = market_week_leads(events, markets).where("n_events > 0").drop("market_name")
    want = _rows(batch, ["market_id", "week"])
    assert {k: v for k, v in first.items() if k in want} == want


def test_market_week_replayed_batch_changes_nothing(spark, sf001):
    files = _stage(spark, sf001, "lead_events", "ingest_ts", 3)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    q = market_week.start_market_week_leads(spark, files, "lead_events", f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    q.awaitTermination()
    before = _rows(market_week.market_week_state(spark, f"{run}/t"), ["market_id", "week"])
    files = os.path.join(files, "lead_events.parquet")
    last = sorted(p for p in os.listdir(files) if p.startswith("part-"))[-1]
    market_week.apply_event_batch(spark.read.parquet(os.path.join(files, last)), 2, f"{run}/t")
    assert _rows(market_week.market_week_state(spark, f"{run}/t"), ["market_id", "week"]) == before


def test_panel_upsert_stream_matches_latest_cells(spark, sf001):
    files = _stage(spark, sf001, "account_weeks", "reported_at", 3)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    q = panel_upsert.start_panel_upsert(spark, files, "account_weeks", f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    q.awaitTermination()
    got = _rows(cell_store.current_state(spark, f"{run}/t"), CELL)
    want = _rows(latest_cells(spark.read.parquet(os.path.join(sf001, "account_weeks.parquet"))), CELL)
    assert got == want


CELLS = "account_id long, week int, geography string, metric string, value long, report_id long, reported_at timestamp"


def _deliveries(spark, tmp_path):
    """Two invented deliveries: the second revises one cell and adds another."""
    at = [datetime(2025, 1, day) for day in (1, 2)]
    rows = [[(1, 1, "Vale", "leads", 5, 1, at[0]), (1, 2, "Vale", "leads", 6, 2, at[0])], [(1, 2, "Vale", "leads", 7, 3, at[1]), (1, 3, "Vale", "leads", 8, 4, at[1])]]
    for i, part in enumerate(rows):
        spark.createDataFrame(part, CELLS).write.parquet(str(tmp_path / str(i) / "account_weeks.parquet"))
    return str(tmp_path / "0"), str(tmp_path / "1"), str(tmp_path / "table")


def _values(df):
    return {r["week"]: r["value"] for r in df.collect()}


def test_deliveries_add_up_and_snapshots_survive_replays(spark, tmp_path):
    first, second, table = _deliveries(spark, tmp_path)
    with pytest.raises(ValueError, match="batch_id"):
        panel_upsert_job(spark, first, table)
    panel_upsert_job(spark, first, table, 0)
    assert _values(panel_upsert_job(spark, second, table, 1)) == {1: 5, 2: 7, 3: 8}
    cell_store.compact(spark, table, 1)
    assert _values(panel_upsert_job(spark, second, f"{table}-1", 1)) == {1: 5, 2: 7, 3: 8}
