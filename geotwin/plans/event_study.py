"""Event study over all geo tests: leads of postal areas around the first treatment of their market.

Tests start at different times, and an area that is already treated makes a
poor control.  So each treated area is compared with those that are not
treated yet.  All areas of a market start together, which leaves one sum per
market and week to look at, and for the controls one per starting week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.plans.events import N_WEEKS
from geotwin.plans.experiments import arm_markets
from geotwin.plans.fixed_effects import area_sums
from geotwin.session import read_table, written_once

#: Starting week of markets that no test treats: after all others.
NEVER = 2**31 - 1


def first_treated(geo_tests: DataFrame) -> DataFrame:
    """The week in which any test first treats each ``market``; markets in both arms of a test don't count for it."""
    starts = geo_tests.groupBy("test_id").agg(F.min("start_week").alias("_start"))
    return arm_markets(geo_tests).where("sign = 1").join(starts, "test_id").groupBy(F.col("market_id").alias("market")).agg(F.min("_start").alias("first"))


def staggered_effects(geo_tests: DataFrame, lead_events: DataFrame, postal_areas: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """The mean effect on an area's leads by ``event_week``, the weeks since its market was first treated.

    An area's gap is its change since the week before treatment, minus the mean
    change of all areas that are treated neither at its start nor in the week
    looked at.  Weeks before treatment show whether both moved alike.  Errors
    are clustered by market, and NULL where one market has all gaps.  Weeks
    without any control have no gap; a market treated from the first week on
    has none at all.
    """
    cells = area_sums(lead_events, postal_areas, n_weeks).join(first_treated(geo_tests), "market", "left")
    cells = written_once(cells.withColumn("first", F.coalesce("first", F.lit(NEVER))), "market-weeks")

    starts = cells.where(F.col("first").between(2, n_weeks)).select(F.col("first").alias("start")).distinct()
    cohorts = cells.groupBy("first", "week").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    before = cohorts.join(starts, F.col("week") == F.col("start") - 1).select("first", "start", F.col("y").alias("y0"))
    waiting = cohorts.join(before, "first").where(F.col("first") > F.greatest("start", "week"))
    controls = waiting.groupBy(F.col("start").alias("first"), "week").agg((F.sum(F.col("y") - F.col("y0")) / F.sum("n")).alias("change"))

    base = cells.where(F.col("week") == F.col("first") - 1).select("market", F.col("y").alias("y0"))
    gap = F.col("y") - F.col("y0") - F.col("n") * F.col("change")
    gaps = cells.join(base, "market").join(controls, ["first", "week"]).select((F.col("week") - F.col("first")).cast("int").alias("event_week"), "n", gap.alias("gap"))
    means = gaps.groupBy("event_week").agg(F.sum("n").alias("n_areas"), (F.sum("gap") / F.sum("n")).alias("effect"))
    spread = F.sqrt(F.sum((F.col("gap") - F.col("n") * F.col("effect")) ** 2)) / F.col("n_areas")
    return gaps.join(means, "event_week").groupBy("event_week", "n_areas", "effect").agg(F.when(F.count("*") > 1, spread).alias("std_error"))


def staggered_did(spark: SparkSession, source_dir: str) -> DataFrame:
    """How leads of postal areas move around the first treatment of their market."""
    return staggered_effects(*[read_table(spark, source_dir, name) for name in ("geo_tests", "lead_events", "postal_areas")])
