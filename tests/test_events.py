"""Lead events: the earliest arrival counts, and only what a job needs is shuffled."""

from datetime import datetime

import pytest

from geotwin.plans import events
from geotwin.streaming import market_week


@pytest.fixture
def lead_events(spark):
    """Events made up for these tests: copies, redeliveries with other facts, and missing values."""
    first, second, later = datetime(2025, 1, 7), datetime(2025, 1, 14), datetime(2025, 1, 21)
    rows = [
        (1, first, first, 10, 100, 3),
        (1, first, first, 10, 100, 3),
        (2, second, later, 10, 100, 9),
        (2, first, second, 10, 101, 4),
        (3, None, first, 10, 100, 5),
        (3, first, second, 10, 100, 5),
        (4, second, first, None, None, None),
        (5, first, None, 10, 100, 6),
        (None, second, second, 10, 100, 7),
    ]
    schema = "event_id long, event_ts timestamp, ingest_ts timestamp, market_id long, area_id long, lead_count int"
    return spark.createDataFrame(rows, schema)


def test_facts_are_those_of_the_earliest_arrival(lead_events):
    found = {r.event_id: (r.week, r.market_id, r.area_id, r.lead_count) for r in events.event_facts(lead_events).collect()}
    assert found == {
        1: (1, 10, 100, 3),
        2: (1, 10, 101, 4),
        3: (None, 10, 100, 5),
        4: (2, None, None, None),
        5: (None, None, None, None),
        None: (2, 10, 100, 7),
    }


def _first_arrivals(df) -> str:
    """The aggregate that de-duplicates events, as it stands in the plan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return next(line for line in plan if "Aggregate [event_id" in line)


def test_weekly_panels_shuffle_weeks_instead_of_event_times(spark, lead_events):
    areas = spark.createDataFrame([(100, 10), (101, 10)], "area_id long, market_id long")
    markets = spark.createDataFrame([(10, "Vale")], "market_id long, market_name string")
    for panel in (events.area_week_leads(lead_events, areas), events.market_week_leads(lead_events, markets)):
        assert "min_by(week" in _first_arrivals(panel) and "min_by(event_ts" not in _first_arrivals(panel)


def test_late_share_shuffles_event_times_only(spark, lead_events, tmp_path):
    lead_events.write.parquet(str(tmp_path / "lead_events.parquet"))
    late = events.late_event_share(spark, str(tmp_path))
    assert "min_by(event_ts" in _first_arrivals(late) and "min_by(week" not in _first_arrivals(late)
    assert {(r.week, r.n_events, r.n_late) for r in late.collect()} == {(None, 2, 0), (1, 2, 1), (2, 2, 0)}


def test_stream_batch_counts_earliest_arrivals(spark, lead_events, tmp_path):
    market_week.apply_event_batch(lead_events, 0, str(tmp_path))
    state = market_week.market_week_state(spark, str(tmp_path))
    assert {(r.week, r.leads, r.n_events) for r in state.collect()} == {(None, 5, 1), (1, 7, 2), (2, 7, 1)}
