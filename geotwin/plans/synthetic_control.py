"""Synthetic controls: each geo test against the weighted mix of its control markets that best follows it.

The mix is fitted on the weeks before the start.  Spark sums up the products
of the series there, so the fit itself only sees one small matrix per test,
however long the series are.  It is a least-squares problem with weights of at
least 0 that sum to 1, solved exactly by growing the set of markets in use.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.plans.events import N_WEEKS
from geotwin.plans.experiments import _tables, arm_markets

#: Of equally good weights the most even ones are taken: their squares count by this share of the series' mean square.
EVENNESS = 1e-9


def simplex_weights(products: np.ndarray, with_target: np.ndarray) -> np.ndarray:
    """The weights w >= 0 with sum 1 that minimise ``w'Pw - 2 w't``; among equal minima the most even ones.

    ``products`` holds the products of every two series and ``with_target``
    those with the target.  Starts from the best single series, then adds the
    one that lowers the sum most, and drops those whose weight falls to 0.
    """
    n = len(with_target)
    scale = np.trace(products) / n
    p = products + np.eye(n) * (scale * EVENNESS if scale > 0 else 1.0)
    used = [int(np.argmin(np.diag(p) - 2 * with_target))]
    w = np.zeros(n)
    w[used] = 1.0
    while True:
        m = len(used)
        system = np.block([[p[np.ix_(used, used)], np.ones((m, 1))], [np.ones((1, m)), np.zeros((1, 1))]])
        best = np.linalg.solve(system, np.append(with_target[used], 1.0))[:m]
        if (best > 0).all():
            w[:] = 0.0
            w[used] = best
            slope = p @ w - with_target
            others = np.setdiff1d(np.arange(n), used)
            if not len(others) or slope[others].min() >= slope[used].mean() - 1e-13 * max(scale, 1.0):
                return w / w.sum()  # the solution adds up to 1 but for rounding
            used.append(int(others[np.argmin(slope[others])]))
            continue
        # Go as far towards the best weights as all stay at 0 or above; whoever gets there first is dropped.
        now = w[used]
        falling = best <= 0
        step = np.min(now[falling] / (now[falling] - best[falling]))
        w[used] = np.maximum(now + step * (best - now), 0.0)
        gone = {used[i] for i in np.flatnonzero(falling) if w[used[i]] <= 1e-15}
        used = [i for i in used if i not in gone]
        w[list(gone)] = 0.0


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Weights of one test from the products of its series; the target has no market."""
    ids = np.sort(rows["a"].dropna().unique())
    place = {m: i for i, m in enumerate(ids)}
    products, with_target = np.zeros((len(ids), len(ids))), np.zeros(len(ids))
    for a, b, product in zip(rows["a"], rows["b"], rows["product"]):
        if pd.isna(b):
            with_target[place[a]] = product
        else:
            products[place[a], place[b]] = products[place[b], place[a]] = product
    out = pd.DataFrame({"market_id": ids.astype("int64"), "weight": simplex_weights(products, with_target)})
    out.insert(0, "test_id", int(rows["test_id"].iloc[0]))
    return out


def synthetic_controls(geo_tests: DataFrame, market_panel: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """Each test's effect against its synthetic control; one row per test.

    ``weights`` lists every control market by ascending id.  ``pre_rmse`` is
    the root of the mean squared gap before the start, once the constant
    between the two series is taken off, and ``effect`` the mean gap from the
    start to the end (the last week while a test runs).  All three are NULL
    when an arm is empty or no week comes before the start, the effect also
    when no week of the panel lies between start and end.
    """
    arms = arm_markets(geo_tests)
    spans = geo_tests.groupBy("test_id").agg(F.min("start_week").alias("_start"), F.coalesce(F.max("end_week"), F.lit(n_weeks)).alias("_end"))
    weekly = arms.join(market_panel, "market_id").join(spans, "test_id")
    target = weekly.where("sign = 1").groupBy("test_id", "week", "_start", "_end").agg(F.avg("leads").alias("_y"))
    controls = weekly.where("sign = -1").select("test_id", "week", "_start", "market_id", F.col("leads").cast("double").alias("_x"))

    before = F.col("week") < F.col("_start")
    series = controls.where(before).select("test_id", "week", F.col("market_id").alias("a"), "_x")
    others = series.select("test_id", "week", F.col("a").alias("b"), F.col("_x").alias("_z"))
    goals = target.where(before).select("test_id", "week", F.lit(None).cast("long").alias("b"), F.col("_y").alias("_z"))
    pairs = series.join(others.unionByName(goals), ["test_id", "week"]).where("b is null or a <= b")
    # Covariances, because a constant between the series doesn't count.
    products = pairs.groupBy("test_id", "a", "b").agg(F.covar_pop("_x", "_z").alias("product"))
    fitted = products.join(target.select("test_id").distinct(), "test_id", "left_semi")
    weights = fitted.groupBy("test_id").applyInPandas(_fit, "test_id long, market_id long, weight double")

    mixed = controls.join(weights, ["test_id", "market_id"]).groupBy("test_id", "week").agg(F.sum(F.col("_x") * F.col("weight")).alias("_mix"))
    gap = F.col("_y") - F.col("_mix")
    results = target.join(mixed, ["test_id", "week"]).groupBy("test_id").agg(
        F.stddev_pop(F.when(before, gap)).alias("pre_rmse"),
        (F.avg(F.when(F.col("week").between(F.col("_start"), F.col("_end")), gap)) - F.avg(F.when(before, gap))).alias("effect"),
    )
    listed = weights.groupBy("test_id").agg(F.sort_array(F.collect_list(F.struct("market_id", "weight"))).alias("weights"))
    sizes = arms.groupBy("test_id").agg(*[F.count(F.when(F.col("sign") == s, 1)).alias(n) for n, s in (("_t", 1), ("_c", -1))])
    return spans.join(sizes, "test_id", "left").join(results, "test_id", "left").join(listed, "test_id", "left").select(
        "test_id",
        F.coalesce("_t", F.lit(0)).cast("int").alias("n_test_markets"),
        F.coalesce("_c", F.lit(0)).cast("int").alias("n_control_markets"),
        "pre_rmse",
        "effect",
        "weights",
    )


def synthetic_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of every geo test on weekly leads against its synthetic control."""
    return synthetic_controls(*_tables(spark, source_dir))
