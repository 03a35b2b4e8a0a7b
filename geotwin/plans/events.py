"""Lead events: de-duplication, cleaning, quarantine and weekly panels.

``lead_events`` arrives at least once per event: exact copies (same
``event_id`` and ``ingest_ts``) and redeliveries (a later ``ingest_ts``).
The row with the earliest ``ingest_ts`` is the one that counts.  A third of
the events may belong to one market, so every per-market step is a
map-side-reduced aggregate, never a window over a market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotwin.functions.expressions import calendar_week, clean_text
from geotwin.session import read_table
from geotwin.sources.result_table import ResultTable

N_WEEKS = 104
DAY_MICROS = 24 * 3600 * 1_000_000

EVENT_COLUMNS = ["event_id", "event_ts", "ingest_ts", "market_id", "area_id", "channel", "lead_count", "revenue"]


def first_arrivals(events: DataFrame) -> DataFrame:
    """One full row per event_id: its earliest arrival (a window per event id)."""
    w = Window.partitionBy("event_id").orderBy("ingest_ts")
    return events.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def event_facts(events: DataFrame) -> DataFrame:
    """The numeric facts of each event's earliest arrival, as one hash aggregate.

    Returns ``event_id, event_ts, ingest_ts, market_id, area_id, lead_count,
    week``.  Every column is a fixed-width ``min_by`` on ``ingest_ts``, so
    copies collapse map-side before the shuffle.  The week is one of them:
    jobs that only need weeks then shuffle no event times.
    """
    first = [F.min_by(c, "ingest_ts").alias(c) for c in ["event_ts", "market_id", "area_id", "lead_count", "week"]]
    facts = events.withColumn("week", calendar_week("event_ts")).groupBy("event_id").agg(F.min("ingest_ts").alias("ingest_ts"), *first)
    return facts.select("event_id", "event_ts", "ingest_ts", "market_id", "area_id", "lead_count", "week")


def weeks_grid(dim: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """Every row of a dimension table once per calendar week 1..n_weeks."""
    return dim.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(n_weeks))))


def _weekly(facts: DataFrame, by: list[str]) -> DataFrame:
    return facts.groupBy(*by, "week").agg(
        F.coalesce(F.sum("lead_count"), F.lit(0)).cast("long").alias("leads"),
        F.count(F.lit(1)).alias("n_events"),
    )


def market_week_leads(lead_events: DataFrame, markets: DataFrame) -> DataFrame:
    """The complete weekly leads panel of every market of ``markets``.

    Events are summed per (market, week) before they meet the grid of
    markets x weeks, which fills the weeks without events with 0.
    """
    facts = event_facts(lead_events).where(F.col("market_id").isNotNull())
    weekly = _weekly(facts, ["market_id"])
    grid = weeks_grid(markets.select("market_id", "market_name"))
    return grid.join(weekly, ["market_id", "week"], "left").select(
        "market_id",
        "market_name",
        F.col("week").cast("int").alias("week"),
        F.coalesce("leads", F.lit(0)).cast("long").alias("leads"),
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
    )


def area_week_leads(lead_events: DataFrame, postal_areas: DataFrame, *more: str) -> DataFrame:
    """The complete weekly leads panel of every postal area (orphans left out), with ``more`` columns of the areas."""
    weekly = _weekly(event_facts(lead_events).where(F.col("area_id").isNotNull()), ["area_id"])
    grid = weeks_grid(postal_areas.select("area_id", "market_id", *more))
    return grid.join(weekly, ["area_id", "week"], "left").select(
        "area_id",
        "market_id",
        *more,
        F.col("week").cast("int").alias("week"),
        F.coalesce("leads", F.lit(0)).cast("long").alias("leads"),
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
    )


def clean_events(lead_events: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """First arrivals with the channel trimmed and lower-cased and orphan areas flagged."""
    known = postal_areas.select(F.col("area_id").alias("_known")).distinct()
    first = first_arrivals(lead_events)
    joined = first.join(known, first["area_id"] == known["_known"], "left")
    return joined.select(
        *[clean_text("channel").alias("channel") if c == "channel" else F.col(c) for c in EVENT_COLUMNS],
        (F.col("area_id").isNotNull() & F.col("_known").isNull()).alias("orphan_area"),
    )


def event_quarantine(clean: DataFrame) -> DataFrame:
    """Events that cannot be placed: no market, or an area missing from the areas table."""
    reason = F.when(F.col("market_id").isNull(), F.lit("null_market")).when(F.col("orphan_area"), F.lit("orphan_area"))
    return clean.select("event_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# Jobs over a folder of tables.


def event_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """De-duplicated events with a normalised channel and an orphan-area flag."""
    return clean_events(read_table(spark, source_dir, "lead_events"), read_table(spark, source_dir, "postal_areas"))


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of de-duplicated events with no market or an unknown area."""
    return event_quarantine(event_cleaning(spark, source_dir))


def write_clean_events(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Write the clean events by calendar week and their quarantine by reason, as result tables; a rerun replaces both."""
    clean = ResultTable(spark, f"{out_dir}/clean_events", "week")
    clean.replace(event_cleaning(spark, source_dir).withColumn("week", calendar_week("event_ts")))
    ResultTable(spark, f"{out_dir}/event_quarantine", "reason").replace(event_quarantine(clean.read()))


def market_week_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly leads and event counts of every market, weeks 1..104."""
    return market_week_leads(read_table(spark, source_dir, "lead_events"), read_table(spark, source_dir, "markets"))


def area_week_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly leads and event counts of every postal area, weeks 1..104."""
    return area_week_leads(read_table(spark, source_dir, "lead_events"), read_table(spark, source_dir, "postal_areas"))


def market_channel_week_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly leads per market and normalised channel (missing channel: 'unknown')."""
    first = first_arrivals(read_table(spark, source_dir, "lead_events")).where(F.col("market_id").isNotNull())
    facts = first.select(
        "market_id",
        F.coalesce(clean_text("channel"), F.lit("unknown")).alias("channel"),
        calendar_week("event_ts").alias("week"),
        "lead_count",
    )
    return _weekly(facts, ["market_id", "channel"]).select(
        "market_id", "channel", F.col("week").cast("int").alias("week"), "leads", "n_events"
    )


def late_event_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar week, the share of events that arrived more than a day late."""
    # Event times are needed here anyway, so weeks come from them.
    facts = event_facts(read_table(spark, source_dir, "lead_events")).withColumn("week", calendar_week("event_ts"))
    lag = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    agg = facts.groupBy("week").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(lag > F.lit(DAY_MICROS), F.lit(1))).alias("n_late"),
    )
    return agg.select(
        F.col("week").cast("int").alias("week"),
        "n_events",
        "n_late",
        F.try_divide(F.col("n_late").cast("double"), F.col("n_events").cast("double")).alias("late_share"),
    )


def write_market_panel(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Write the weekly panel of all markets as a result table by market; a rerun replaces it."""
    ResultTable(spark, f"{out_dir}/market_weeks", "market_id").replace(market_week_panel(spark, source_dir))
