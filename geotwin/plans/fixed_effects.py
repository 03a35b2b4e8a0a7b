"""Pooled effect of all geo tests on postal areas, with area and week fixed effects.

Treatment is the same for all areas of a market, and the panel is complete.  So
the least-squares fit with one constant per area and per week only needs the
markets' weekly sums and their numbers of areas: the panel of areas and weeks
is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotwin.plans.events import N_WEEKS, event_facts, weeks_grid
from geotwin.plans.experiments import arm_markets
from geotwin.session import read_table

#: Treatment that differs by less than this from its area and week means, squared and summed, is fully explained by them.
NO_VARIATION = 1e-9


def treated_weeks(geo_tests: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """Each ``market_id`` and ``week`` in which any test treats the market."""
    spans = geo_tests.groupBy("test_id").agg(F.min("start_week").alias("_start"), F.coalesce(F.max("end_week"), F.lit(n_weeks)).alias("_end"))
    treated = arm_markets(geo_tests).where("sign = 1").join(spans, "test_id").where(F.col("_start") <= F.col("_end"))
    return treated.select("market_id", F.explode(F.sequence("_start", "_end")).alias("week")).distinct()


def area_sums(lead_events: DataFrame, postal_areas: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """``market, week, n, y`` for every market and week: its number of areas and the sum of their leads."""
    areas = postal_areas.select("area_id", F.col("market_id").alias("market"))
    by_area = event_facts(lead_events).where("area_id is not null").groupBy("area_id", "week").agg(F.sum("lead_count").alias("leads"))
    sums = by_area.join(areas, "area_id").groupBy("market", "week").agg(F.sum("leads").alias("y"))
    markets = areas.groupBy("market").agg(F.count("*").alias("n"))
    cells = weeks_grid(markets, n_weeks).join(sums, ["market", "week"], "left")
    return cells.select("market", "week", "n", F.coalesce("y", F.lit(0)).cast("double").alias("y"))


def pooled_effect(geo_tests: DataFrame, lead_events: DataFrame, postal_areas: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """One row: the effect of treatment on an area's weekly leads, with its error clustered by market.

    Equals the coefficient of a fit of leads on treatment, one constant per
    area and one per week, over all areas and weeks.  The last three columns
    are NULL when treatment doesn't vary beyond those constants.
    """
    treated = treated_weeks(geo_tests, n_weeks).select(F.col("market_id").alias("market"), "week", F.lit(1.0).alias("d"))
    cells = area_sums(lead_events, postal_areas, n_weeks).join(treated, ["market", "week"], "left")
    cells = cells.select("market", "week", "n", "y", F.coalesce("d", F.lit(0.0)).alias("d"))

    # All sums below are over areas: a market's row stands for its n areas.  One row per market and week is left here.
    market, week, panel = Window.partitionBy("market"), Window.partitionBy("week"), Window.partitionBy()
    treated_areas = F.col("n") * F.col("d")
    n_areas = F.sum("n").over(week)
    d = F.col("d") - F.avg("d").over(market) - F.sum(treated_areas).over(week) / n_areas + F.sum(treated_areas).over(panel) / F.sum("n").over(panel)
    y = F.col("y") - F.avg("y").over(market) - F.col("n") * (F.sum("y").over(week) / n_areas - F.sum("y").over(panel) / F.sum("n").over(panel))
    residuals = cells.select("market", "n", "d", d.alias("r"), y.alias("y"), n_areas.alias("n_areas"))

    per_market = residuals.groupBy("market").agg(
        F.max("n_areas").alias("n_areas"), F.sum(treated_areas).alias("treated"), F.sum(F.col("r") * F.col("y")).alias("ry"), F.sum(F.col("n") * F.col("r") ** 2).alias("rr")
    )
    total = per_market.agg(F.sum("ry").alias("ry"), F.sum("rr").alias("rr"))
    effect = F.when(F.col("t.rr") > NO_VARIATION, F.try_divide("t.ry", "t.rr"))
    scores = per_market.alias("m").crossJoin(F.broadcast(total).alias("t")).select("n_areas", "treated", effect.alias("effect"), "t.rr", (F.col("m.ry") - effect * F.col("m.rr")).alias("score"))
    found = scores.agg(
        F.coalesce(F.max("n_areas"), F.lit(0)).alias("n_areas"),
        F.coalesce(F.sum("treated"), F.lit(0)).cast("long").alias("n_treated"),
        F.max("effect").alias("effect"),
        F.try_divide(F.sqrt(F.sum(F.col("score") ** 2)), F.max("rr")).alias("std_error"),
    )
    return found.withColumn("t_value", F.try_divide("effect", "std_error"))


def fixed_effects_did(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled effect of all geo tests on the weekly leads of postal areas."""
    return pooled_effect(*[read_table(spark, source_dir, name) for name in ("geo_tests", "lead_events", "postal_areas")])
