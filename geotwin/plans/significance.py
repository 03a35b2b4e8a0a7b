"""Whether a geo test's lift could be chance: the same markets, with others of them treated."""

from __future__ import annotations

import math
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.plans.events import N_WEEKS
from geotwin.plans.experiments import _tables, arm_markets

#: Up to so many choices of treated markets are all looked at; of more, so many are drawn, for an error well below 0.01.
CHOICES = 100_000
#: Ratios of growth that differ by less are equal.
EQUAL = 1e-9
#: Larger numbers of choices are given as this one.
LARGEST = 2**63 - 1


def _treated(n: int, k: int, seed: int) -> np.ndarray:
    """Choices of ``k`` among ``n`` markets, one row each with 1 for the treated ones."""
    number = math.comb(n, k)
    if number <= CHOICES:
        chosen = np.fromiter(chain.from_iterable(combinations(range(n), k)), np.int64, number * k).reshape(number, k)
    else:
        chosen = np.random.default_rng(seed).random((CHOICES, n)).argsort(axis=1)[:, :k]
    treated = np.zeros((len(chosen), n))
    np.put_along_axis(treated, chosen, 1.0, axis=1)
    return treated


def growth_ratios(treated: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """Growth of the treated markets over that of the others; NaN unless all four sums are above 0.

    ``leads`` has a row per market: its leads before the start and during the test.
    """
    test = treated @ leads
    control = leads.sum(axis=0) - test
    known = (test > 0).all(axis=1) & (control > 0).all(axis=1)
    ratios = np.full(len(treated), np.nan)
    ratios[known] = test[known, 1] / test[known, 0] / (control[known, 1] / control[known, 0])
    return ratios


def _significance(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("market_id")
    leads, arm = rows[["before", "during"]].to_numpy(float), (rows["sign"] == 1).to_numpy(float)
    test_id, n, k = int(rows["test_id"].iloc[0]), len(rows), int(arm.sum())
    real = growth_ratios(arm[None], leads)[0]
    lift = p_value = None
    if not np.isnan(real):
        ratios = growth_ratios(_treated(n, k, abs(test_id)), leads)
        ratios = ratios[~np.isnan(ratios)]
        lift, p_value = real - 1, float((np.maximum(ratios, 1 / ratios) >= max(real, 1 / real) - EQUAL).mean())
    return pd.DataFrame({"test_id": [test_id], "lift": pd.array([lift], "Float64"), "n_draws": [min(math.comb(n, k), LARGEST)], "p_value": pd.array([p_value], "Float64")})


def lift_significance(geo_tests: DataFrame, market_panel: DataFrame, n_weeks: int = N_WEEKS) -> DataFrame:
    """One row per test: its lift, and how often another choice of treated markets gives one as extreme.

    The lift is the growth of the test arm, its leads during the test over
    those before, against the growth of the control arm.  ``n_draws`` counts
    the choices of as many treated markets from both arms.  Lift and p-value
    are NULL unless both arms have leads before and during the test.  A task
    only sees two sums for each market of a test.
    """
    spans = geo_tests.groupBy("test_id").agg(F.min("start_week").alias("_start"), F.coalesce(F.max("end_week"), F.lit(n_weeks)).alias("_end"))
    weekly = arm_markets(geo_tests).join(spans, "test_id").join(market_panel, "market_id", "left")
    before, during = F.col("week") < F.col("_start"), F.col("week").between(F.col("_start"), F.col("_end"))
    sums = weekly.groupBy("test_id", "market_id", "sign").agg(*[F.coalesce(F.sum(F.when(w, F.col("leads"))), F.lit(0)).alias(c) for c, w in (("before", before), ("during", during))])
    found = sums.groupBy("test_id").applyInPandas(_significance, "test_id long, lift double, n_draws long, p_value double")
    arms = sums.groupBy("test_id").agg(*[F.count(F.when(F.col("sign") == s, 1)).cast("int").alias(c) for c, s in (("n_test_markets", 1), ("n_control_markets", -1))])
    n_test, n_control = (F.coalesce(c, F.lit(0)) for c in ("n_test_markets", "n_control_markets"))
    rows = spans.select("test_id").join(arms, "test_id", "left").select("test_id", n_test.alias("n_test_markets"), n_control.alias("n_control_markets"))
    return rows.join(found, "test_id", "left").select("test_id", "n_test_markets", "n_control_markets", "lift", F.coalesce("n_draws", F.lit(1)).alias("n_draws"), "p_value")


def geo_test_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the lift of every geo test could be chance."""
    return lift_significance(*_tables(spark, source_dir))
