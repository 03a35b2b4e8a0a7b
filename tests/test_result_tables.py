"""Result tables: reruns replace whole parts, and stopped writes change nothing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from geotwin.plans.accounts import write_account_scores
from geotwin.plans.events import write_clean_events, write_market_panel
from geotwin.sources.result_table import ResultTable


def contents(table):
    return sorted(map(tuple, table.read().collect()))


def test_parts_are_replaced_and_dropped(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "t"), "k")

    def rows(*pairs):
        return spark.createDataFrame([(x, k) for k, x in pairs], "x string, k long")

    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "a"), (1, "b"), (2, "c")))
    assert table.read().columns == ["x", "k"]
    pinned = table.read()
    table.replace(rows((3, "d")), covered=rows((2, "")))
    assert contents(table) == [("a", 1), ("b", 1), ("d", 3)] and len(table.runs()) == 2
    assert sorted(map(tuple, pinned.collect())) == [("a", 1), ("b", 1), ("c", 2)]
    # A write that stops half-way leaves the table as it was.
    broken = rows((1, "e"), (4, "f")).withColumn("x", F.when(F.col("k") == 4, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("x")))
    with pytest.raises(Exception, match="stopped for the test"):
        table.replace(broken)
    assert contents(table) == [("a", 1), ("b", 1), ("d", 3)]
    table.replace(rows((5, "g")).limit(0))
    assert contents(table) == [] and table.runs() == []


def test_an_account_that_lost_its_data_has_no_scores_left(spark, tmp_path):
    at = datetime(2025, 1, 1)
    # Invented reports; in the second delivery account 2 no longer says which geography they are of.
    for run in (1, 2):
        rows = [
            (100 * a + 10 * g + w, a, w, None if run == a == 2 else f"G{g}", "leads", a * g * w % 5 + run, at) for a in (1, 2) for g in range(3) for w in range(1, 6)
        ]
        schema = "report_id long, account_id long, week int, geography string, metric string, value long, reported_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / str(run) / "account_weeks.parquet"))
    out = str(tmp_path / "out")
    scores, rejected = (ResultTable(spark, f"{out}/{name}", "account_id") for name in ("account_scores", "rejected_reports"))
    write_account_scores(spark, str(tmp_path / "1"), out)
    assert {(r["account_id"], r["count"]) for r in scores.read().groupBy("account_id").count().collect()} == {(1, 3), (2, 3)}
    assert rejected.read().count() == 0
    for _ in range(2):
        write_account_scores(spark, str(tmp_path / "2"), out)
        assert {(r["account_id"], r["count"]) for r in scores.read().groupBy("account_id").count().collect()} == {(1, 3)}
        assert {(r["account_id"], r["reason"]) for r in rejected.read().collect()} == {(2, "null_geography")}


def test_written_events_and_market_panel(spark, tmp_path):
    day = [datetime(2025, 1, d) for d in range(1, 29)]
    # Invented events: 1 arrives twice, 2 has no market, 3 names an unknown area.
    events = [(1, day[7], day[8], 5, 50, " Search", 2, None), (1, day[7], day[9], 5, 50, "search", 9, None), (2, day[7], day[8], None, None, "tv", 1, 1.0), (3, day[15], day[16], 5, 99, "tv", 1, 1.0)]
    schema = "event_id long, event_ts timestamp, ingest_ts timestamp, market_id long, area_id long, channel string, lead_count int, revenue double"
    spark.createDataFrame(events, schema).write.parquet(str(tmp_path / "in" / "lead_events.parquet"))
    spark.createDataFrame([(50, 5)], "area_id long, market_id long").write.parquet(str(tmp_path / "in" / "postal_areas.parquet"))
    spark.createDataFrame([(5, "Vale")], "market_id long, market_name string").write.parquet(str(tmp_path / "in" / "markets.parquet"))
    out = str(tmp_path / "out")
    for _ in range(2):
        write_clean_events(spark, str(tmp_path / "in"), out)
        write_market_panel(spark, str(tmp_path / "in"), out)
    clean = ResultTable(spark, f"{out}/clean_events", "week").read()
    assert sorted((r["event_id"], r["week"], r["channel"], r["lead_count"]) for r in clean.collect()) == [(1, 1, "search", 2), (2, 1, "tv", 1), (3, 2, "tv", 1)]
    assert contents(ResultTable(spark, f"{out}/event_quarantine", "reason")) == [(2, "null_market"), (3, "orphan_area")]
    panel = ResultTable(spark, f"{out}/market_weeks", "market_id").read()
    assert {r["week"]: r["leads"] for r in panel.where("leads > 0").collect()} == {1: 2, 2: 1} and panel.count() == 104
