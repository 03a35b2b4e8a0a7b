"""All control groups of a geo test's size, ranked by how parallel they ran to its test arm.

The groups of k out of n markets are numbered in order of their ids.  Tasks
take ranges of these numbers and turn them into groups, so nothing but the
ranges is shuffled.  A group's distance comes from the products of the markets'
weekly changes: ``(a - g1 - ... - gk)^2`` summed over the weeks needs no series.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.functions.expressions import RELATIVE_SD_FLOOR
from geotwin.operators.ranking import sum_before
from geotwin.plans.experiments import _tables, arm_markets
from geotwin.session import written_once

#: Groups that a task forms at a time.
GROUPS_AT_ONCE = 50_000


def numbered_groups(numbers: np.ndarray, n: int, k: int) -> np.ndarray:
    """The groups of k of the places 0 to n - 1 with these numbers, counted from 0 in lexicographic order."""
    left = comb(n, k) - 1 - numbers
    places = np.empty((len(numbers), k), np.int64)
    for i in range(k):
        # Counted from the last group, the next place is the largest one that leaves room for the rest.
        room = np.array([comb(m, k - i) for m in range(n + 1)], np.int64)
        largest = np.searchsorted(room, left, side="right") - 1
        places[:, i] = n - 1 - largest
        left = left - room[largest]
    return places


def _score_range(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One frame for each range of numbers of a test."""
    for frame in frames:
        for test in frame.itertuples():
            changes, arm = np.array(test.changes.tolist(), np.int64), np.asarray(test.arm, np.int64)
            products, with_arm = changes @ changes.T, changes @ arm
            groups = numbered_groups(np.arange(test.first, test.last + 1), len(test.markets), test.k)
            distance = np.full(len(groups), arm @ arm) - 2 * with_arm[groups].sum(axis=1)
            for i in range(test.k):
                for j in range(test.k):
                    distance += products[groups[:, i], groups[:, j]]
            ids = np.asarray(test.markets)[groups].astype(str)
            names = ids[:, 0].astype(object)
            for i in range(1, test.k):
                names = names + "|" + ids[:, i].astype(object)
            yield pd.DataFrame({"test_id": test.test_id, "control_group": names, "trend_distance": distance.astype(float), "number": np.arange(test.first, test.last + 1)})


def arm_control_groups(geo_tests: DataFrame, market_panel: DataFrame) -> DataFrame:
    """Every possible control group of each test's arm, best first.

    A group has as many markets as the test arm, none of them listed as a test
    market.  ``trend_distance`` is the sum over the weeks before the start of
    the squared gap between the weekly changes of the arm and of the group,
    ``score`` its distance from the mean of all groups in SDs (NULL if all are
    alike), and ``rank`` counts from 1, ties in order of the markets' ids.
    Tests without a test arm or with fewer than two weeks before the start
    have no rows.  Leads are whole numbers, so distances are exact.
    """
    starts = geo_tests.groupBy("test_id").agg(F.min("start_week").alias("_start"))
    series = market_panel.groupBy("market_id").agg(F.sort_array(F.collect_list(F.struct("week", "leads")))["leads"].alias("x"))
    steps = F.zip_with(F.slice("x", 2, F.size("x")), F.slice("x", 1, F.size("x") - 1), lambda now, last: now - last)
    series = series.select("market_id", steps.alias("steps"))
    # Weeks 2 to the one before the start; a market is one row, so a test gathers a short array for each.
    before = F.slice("steps", F.lit(1), F.greatest(F.col("_start") - 2, F.lit(0)))

    arms = arm_markets(geo_tests).where("sign = 1").join(series, "market_id").join(starts, "test_id")
    places = arms.select("test_id", "market_id", F.posexplode(before).alias("week", "step")).groupBy("test_id", "week").agg(F.sum("step").alias("step"))
    arm = places.groupBy("test_id").agg(F.sort_array(F.collect_list(F.struct("week", "step")))["step"].alias("arm"))
    sizes = arms.groupBy("test_id").agg(F.count("*").alias("k"))

    taken = geo_tests.where("arm = 'test'").select("test_id", "market_id").distinct()
    free = starts.crossJoin(F.broadcast(series)).join(taken, ["test_id", "market_id"], "left_anti")
    free = free.groupBy("test_id").agg(F.sort_array(F.collect_list(F.struct("market_id", before.alias("steps")))).alias("f"))
    tests = arm.join(sizes, "test_id").join(free, "test_id").select("test_id", "k", "arm", F.col("f.market_id").alias("markets"), F.col("f.steps").alias("changes"))

    # n over k, multiplied up so that every step is a whole number.
    n_groups = F.aggregate(F.sequence(F.lit(1), F.col("k")), F.lit(1).cast("long"), lambda c, i: F.call_function("div", c * (F.size("markets") - F.col("k") + i), i))
    sized = tests.where(F.size("markets") >= F.col("k")).withColumn("_groups", n_groups)
    ranges = sized.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups") - 1, F.lit(GROUPS_AT_ONCE).cast("long"))))
    ranges = ranges.withColumn("last", F.least(F.col("first") + GROUPS_AT_ONCE, "_groups") - 1).drop("_groups")
    n_tasks = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = ranges.repartition(n_tasks, "test_id", "first").mapInPandas(_score_range, "test_id long, control_group string, trend_distance double, number long")
    scored = written_once(scored, "arm-controls")

    stats = scored.groupBy("test_id").agg(F.avg("trend_distance").alias("_mean"), F.stddev_samp("trend_distance").alias("_sd"))
    ranked = sum_before(scored, ["test_id"], ["trend_distance", "number"], F.lit(1), "_before").join(stats, "test_id")
    usable = F.col("_sd") > F.abs("_mean") * RELATIVE_SD_FLOOR
    return ranked.select(
        "test_id",
        "control_group",
        "trend_distance",
        F.when(usable, (F.col("_mean") - F.col("trend_distance")) / F.col("_sd")).alias("score"),
        (F.col("_before") + 1).cast("int").alias("rank"),
    )


def test_arm_control_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """All control groups of every geo test's arm, ranked."""
    return arm_control_groups(*_tables(spark, source_dir))
