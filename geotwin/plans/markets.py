"""Market and area jobs: pair scores, best controls and geo-test estimates.

The market panel is the complete weekly leads series of every market
(weeks 1..104, zero-filled); the area panel is the same per postal area,
and areas are only ever compared within their own market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotwin.operators.arrays import difference_points
from geotwin.operators.blocked import TILE, blocked_trend_top_k
from geotwin.operators.panel import bind_panel
from geotwin.operators.ranking import top_k_by
from geotwin.operators.rolling import rolling_pair_scores
from geotwin.operators.scores import pair_scores
from geotwin.plans.accounts import SCORE_DIGITS
from geotwin.plans.events import N_WEEKS, area_week_leads, market_week_leads
from geotwin.session import read_table

MARKET_CONTROLS = 5
AREA_CONTROLS = 10


def _market_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_week_leads(read_table(spark, source_dir, "lead_events"), read_table(spark, source_dir, "markets"))


def market_pair_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every pair of markets (by name) on level closeness and parallel trends."""
    panel = bind_panel(_market_panel(spark, source_dir), "week", "market_name", "leads")
    return pair_scores(panel, digits=SCORE_DIGITS)


# Weeks of pre-period that the rolling pair scores look back over.
PRE_PERIOD_WEEKS = 26


def pair_scores_by_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market pair scores over the 26 weeks before every candidate start week.

    A test starting in week s is judged on how its markets moved in weeks
    s-26 .. s-1, so each candidate start week gets its own standardised
    pair scores.  Start weeks run from 27 (the first full window) to the
    last week of the span.
    """
    panel = bind_panel(_market_panel(spark, source_dir), "week", "market_name", "leads")
    out = rolling_pair_scores(panel, [], PRE_PERIOD_WEEKS, digits=SCORE_DIGITS)
    return out.where(F.col("start_time") <= N_WEEKS).select(
        F.col("start_time").cast("int").alias("start_week"),
        "geography_a",
        "geography_b",
        "level_distance",
        "trend_distance",
        "vol_diff_metric",
        "parallelism_metric",
    )


def best_controls(panel: DataFrame, entity: str, keys: list[str], k: int, partner: str, tile: int = TILE) -> DataFrame:
    """The k partners of each entity with the smallest trend distance.

    ``panel`` has ``*keys, week, <entity>, leads`` with a bigint entity id;
    partners come from the same ``keys`` group, and ties go to the smaller
    partner id.  Pairs without a common week after the panel's first come
    last, with a NULL distance.  Tiles of entities keep k candidates each, so
    a large market costs ``entities x blocks`` shuffled rows.
    """
    p = bind_panel(panel, "week", entity, "leads", keys=keys)
    vectors = difference_points(p, keys).select(*keys, F.col("geography").cast("long").alias("sid"), "n", "idx", "d")
    d = blocked_trend_top_k(vectors, keys, k, tile).select(
        *keys, F.col("sid_a").alias(entity), F.col("sid_b").alias(partner), "trend_distance"
    )
    top = top_k_by(d, [*keys, entity], [F.col("trend_distance").asc_nulls_last(), F.col(partner)], k)
    return top.select(entity, F.col("rank").cast("int").alias("rank"), partner, *keys, "trend_distance")


def best_controls_per_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each market, the five markets whose weekly leads move most in parallel with it."""
    panel = _market_panel(spark, source_dir).select("market_id", "week", "leads")
    return best_controls(panel, "market_id", [], MARKET_CONTROLS, "control_market_id")


def best_area_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each postal area, the ten areas of its market that move most in parallel with it."""
    panel = area_week_leads(read_table(spark, source_dir, "lead_events"), read_table(spark, source_dir, "postal_areas"))
    out = best_controls(panel.select("market_id", "week", "area_id", "leads"), "area_id", ["market_id"], AREA_CONTROLS, "control_area_id")
    return out.select("area_id", "rank", "control_area_id", "market_id", "trend_distance")


def area_pair_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every pair of postal areas of the same market (by area code).

    The full pair table behind the area shortlists: level closeness and
    parallel trends of the weekly leads, standardised over the pairs of
    each market.
    """
    panel = area_week_leads(read_table(spark, source_dir, "lead_events"), read_table(spark, source_dir, "postal_areas"), "area_code")
    bound = bind_panel(panel, "week", "area_code", "leads", keys=["market_id"])
    return pair_scores(bound, ["market_id"], digits=SCORE_DIGITS)


def arm_conflicts(geo_tests: DataFrame) -> DataFrame:
    """Markets that a test lists in both its test and its control arm."""
    return (
        geo_tests.groupBy("test_id", "market_id")
        .agg(F.count_distinct("arm").alias("_arms"))
        .where(F.col("_arms") > 1)
        .select("test_id", "market_id")
    )


def _arm_series(geo_tests: DataFrame, market_panel: DataFrame, n_weeks: int):
    """Per test: its span, its market counts, and each arm's weekly series.

    Markets listed in both arms are dropped from both.  An arm's series is
    the weekly sum of its markets' leads; ``end_week`` is the last week
    while a test runs.  Returns ``(spans, counts, weekly)`` with ``weekly``
    holding ``test_id, arm, week, v, start_week, end_week``.
    """
    tests = geo_tests.select("test_id", "market_id", "arm", "start_week", "end_week").distinct()
    conflicts = arm_conflicts(tests)
    assigned = tests.join(conflicts, ["test_id", "market_id"], "left_anti")
    spans = tests.groupBy("test_id").agg(
        F.min("start_week").alias("start_week"), F.min(F.coalesce("end_week", F.lit(n_weeks))).alias("end_week")
    )
    counts = assigned.groupBy("test_id").agg(
        F.count_distinct(F.when(F.col("arm") == "test", F.col("market_id"))).cast("int").alias("n_test_markets"),
        F.count_distinct(F.when(F.col("arm") == "control", F.col("market_id"))).cast("int").alias("n_control_markets"),
    )
    weekly = (
        assigned.select("test_id", "market_id", "arm")
        .distinct()
        .join(market_panel.select("market_id", "week", "leads"), "market_id")
        .groupBy("test_id", "arm", "week")
        .agg(F.sum("leads").cast("double").alias("v"))
        .join(spans, "test_id")
    )
    return spans, counts, weekly


def difference_in_differences(geo_tests: DataFrame, market_panel: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """Difference-in-differences of each test: (test post - pre) - (control post - pre).

    Markets listed in both arms are dropped from both.  Each arm's series is
    the weekly sum over its markets; pre weeks run from 1 to start_week - 1
    and post weeks from start_week to end_week (the last week while a test
    runs).  ``did`` is NULL when an arm has no market.
    """
    spans, counts, weekly = _arm_series(geo_tests, market_panel, n_weeks)
    pre = F.col("week") < F.col("start_week")
    post = (F.col("week") >= F.col("start_week")) & (F.col("week") <= F.col("end_week"))
    means = weekly.groupBy("test_id").agg(
        F.avg(F.when((F.col("arm") == "test") & pre, F.col("v"))).alias("test_pre"),
        F.avg(F.when((F.col("arm") == "test") & post, F.col("v"))).alias("test_post"),
        F.avg(F.when((F.col("arm") == "control") & pre, F.col("v"))).alias("control_pre"),
        F.avg(F.when((F.col("arm") == "control") & post, F.col("v"))).alias("control_post"),
    )
    out = spans.select("test_id").join(counts, "test_id", "left").join(means, "test_id", "left")
    did = (F.col("test_post") - F.col("test_pre")) - (F.col("control_post") - F.col("control_pre"))
    return out.select(
        "test_id",
        F.coalesce("n_test_markets", F.lit(0)).alias("n_test_markets"),
        F.coalesce("n_control_markets", F.lit(0)).alias("n_control_markets"),
        "test_pre",
        "test_post",
        "control_pre",
        "control_post",
        did.alias("did"),
    )


def placebo_differences(geo_tests: DataFrame, market_panel: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """Difference-in-differences of each test at every fake start week of its pre-period.

    Before treatment the two arms should move in parallel, so an estimate
    that treats a pre-period week ``s`` as the start (pre weeks 1..s-1,
    post weeks s..start_week-1) should be near zero.  Fake starts run from
    2 to start_week - 1, so each side has at least one week.  Running sums
    over a test's weeks give every fake start in one pass: the work is one
    row per test and week, whatever the number of fake starts.  Returns
    ``test_id, placebo_start_week, n_pre_weeks, n_post_weeks, test_pre,
    test_post, control_pre, control_post, did``; ``did`` is NULL when an arm
    has no market.
    """
    _, _, weekly = _arm_series(geo_tests, market_panel, n_weeks)
    wide = (
        weekly.where(F.col("week") < F.col("start_week"))
        .groupBy("test_id", "start_week", "week")
        .agg(
            F.sum(F.when(F.col("arm") == "test", F.col("v"))).alias("t"),
            F.sum(F.when(F.col("arm") == "control", F.col("v"))).alias("c"),
        )
    )
    upto = Window.partitionBy("test_id").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("test_id")
    sums = wide.select(
        "test_id",
        "start_week",
        (F.col("week") + 1).alias("placebo_start_week"),
        F.count(F.lit(1)).over(upto).alias("_k"),
        F.count(F.lit(1)).over(whole).alias("_k_all"),
        *[agg(x).over(w).alias(f"_{name}{x}{part}") for x in ("t", "c") for name, agg in (("s", F.sum), ("n", F.count)) for w, part in ((upto, "pre"), (whole, "all"))],
    ).where(F.col("placebo_start_week") < F.col("start_week"))

    def means(x):
        pre = F.try_divide(F.col(f"_s{x}pre"), F.col(f"_n{x}pre"))
        post = F.try_divide(F.col(f"_s{x}all") - F.col(f"_s{x}pre"), F.col(f"_n{x}all") - F.col(f"_n{x}pre"))
        return pre, post

    test_pre, test_post = means("t")
    control_pre, control_post = means("c")
    out = sums.select(
        "test_id",
        F.col("placebo_start_week").cast("int").alias("placebo_start_week"),
        F.col("_k").cast("int").alias("n_pre_weeks"),
        (F.col("_k_all") - F.col("_k")).cast("int").alias("n_post_weeks"),
        test_pre.alias("test_pre"),
        test_post.alias("test_post"),
        control_pre.alias("control_pre"),
        control_post.alias("control_post"),
    )
    did = (F.col("test_post") - F.col("test_pre")) - (F.col("control_post") - F.col("control_pre"))
    return out.withColumn("did", did)


def placebo_summary(geo_tests: DataFrame, market_panel: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """Each test's estimate set against its placebo estimates.

    ``share_as_large`` is the share of fake starts whose estimate is at
    least as large in absolute value as the real one: a small share says
    the real effect stands out from the pre-period noise, a large one that
    it does not.  NULL when the test has no placebo estimate.
    """
    real = difference_in_differences(geo_tests, market_panel, n_weeks).select("test_id", "did")
    fake = placebo_differences(geo_tests, market_panel, n_weeks).select("test_id", F.col("did").alias("_p"))
    joined = real.join(fake, "test_id", "left")
    stats = joined.groupBy("test_id", "did").agg(
        F.count("_p").cast("int").alias("n_placebos"),
        F.avg("_p").alias("placebo_mean"),
        F.stddev_samp("_p").alias("placebo_sd"),
        F.max(F.abs("_p")).alias("placebo_max_abs"),
        F.try_divide(F.count(F.when(F.abs("_p") >= F.abs("did"), 1)), F.count("_p")).alias("share_as_large"),
    )
    return stats.select("test_id", "did", "n_placebos", "placebo_mean", "placebo_sd", "placebo_max_abs", "share_as_large")


def geo_test_did(spark: SparkSession, source_dir: str) -> DataFrame:
    """Difference-in-differences estimate of every geo test on weekly leads."""
    return difference_in_differences(read_table(spark, source_dir, "geo_tests"), _market_panel(spark, source_dir))


def geo_test_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report of tests that list a market in both arms."""
    return arm_conflicts(read_table(spark, source_dir, "geo_tests"))


def placebo_did(spark: SparkSession, source_dir: str) -> DataFrame:
    """Difference-in-differences of every geo test at each fake start week of its pre-period."""
    return placebo_differences(read_table(spark, source_dir, "geo_tests"), _market_panel(spark, source_dir))


def placebo_did_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every geo test's estimate against the spread of its placebo estimates."""
    return placebo_summary(read_table(spark, source_dir, "geo_tests"), _market_panel(spark, source_dir))
