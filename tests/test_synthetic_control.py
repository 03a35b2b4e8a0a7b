"""Synthetic controls against a search over all weights, on small invented tests."""

import itertools
import math

import numpy as np
import pytest

from geotwin.plans.synthetic_control import simplex_weights, synthetic_controls

# Market 5 is market 2 a constant higher; markets 3 and 4 mirror each other.
LEADS = {1: [12, 18, 11, 19, 14, 30, 33], 2: [10, 20, 10, 20, 10, 12, 14], 3: [5, 6, 9, 4, 8, 7, 7], 4: [9, 8, 5, 10, 6, 7, 7], 5: [60, 70, 60, 70, 60, 62, 64], 6: [3, 3, 3, 3, 3, 3, 3]}


def on_grid(test, controls, start, steps=200):
    """The best weights on a grid, the most even of equal ones first."""
    y, x = (np.array([LEADS[m][: start - 1] for m in ms], float) for ms in ([test], controls))
    y, x = y[0] - y.mean(), x - x.mean(axis=1, keepdims=True)
    grid = [g for g in itertools.product(range(steps + 1), repeat=len(controls) - 1) if sum(g) <= steps]
    w = np.array([(*g, steps - sum(g)) for g in grid]) / steps
    loss = ((y - w @ x) ** 2).sum(axis=1)
    near = np.flatnonzero(loss <= loss.min() + 1e-9)
    return w[near[np.argmin((w[near] ** 2).sum(axis=1))]], math.sqrt(loss.min() / (start - 1))


def test_weights_errors_and_effects(spark):
    panel = spark.createDataFrame([(m, w, x) for m, xs in LEADS.items() for w, x in enumerate(xs, 1)], "market_id long, week int, leads long")
    arms = {1: [2, 3, 4], 2: [2, 5, 3], 3: [6, 3, 4]}
    rows = [(t, m, "control", 6, None) for t, ms in arms.items() for m in ms] + [(t, 1, "test", 6, None) for t in arms]
    # Test 4 has no control market, test 5 starts at once, and test 6 ends before the panel's first week.
    rows += [(4, 1, "test", 6, None), (5, 1, "test", 1, None), (5, 2, "control", 1, None), (6, 1, "test", 9, 8), (6, 2, "control", 9, 8)]
    tests = spark.createDataFrame(rows, "test_id long, market_id long, arm string, start_week int, end_week int")
    got = {r["test_id"]: r for r in synthetic_controls(tests, panel, 7).collect()}
    for t, controls in arms.items():
        controls = sorted(controls)
        weights, rmse = on_grid(1, controls, 6)
        assert [w["market_id"] for w in got[t]["weights"]] == controls
        found = np.array([w["weight"] for w in got[t]["weights"]])
        assert np.abs(found - weights).max() < 0.01 and math.isclose(found.sum(), 1.0)
        assert got[t]["pre_rmse"] <= rmse + 1e-9 and math.isclose(got[t]["pre_rmse"], rmse, rel_tol=0.01)
        gap = np.array(LEADS[1]) - found @ np.array([LEADS[m] for m in controls])
        assert math.isclose(got[t]["effect"], gap[5:].mean() - gap[:5].mean())
    assert (got[4]["n_test_markets"], got[4]["n_control_markets"]) == (1, 0)
    assert all(got[t][c] is None for t in (4, 5) for c in ("pre_rmse", "effect", "weights"))
    assert got[6]["effect"] is None and got[6]["weights"][0]["weight"] == 1.0


@pytest.mark.parametrize("seed", range(20))
def test_no_other_weights_are_better(seed):
    rng = np.random.default_rng(seed)
    n, weeks = rng.integers(1, 40), rng.integers(1, 60)
    x, y = rng.poisson(50, (n, weeks)).astype(float), rng.poisson(50, weeks).astype(float)
    x -= x.mean(axis=1, keepdims=True)
    y -= y.mean()
    w = simplex_weights(x @ x.T / weeks, x @ y / weeks)
    assert (w >= 0).all() and math.isclose(w.sum(), 1.0)
    # At a minimum no series has a smaller slope than those in use.
    slope = x @ (w @ x - y) / weeks
    assert slope.min() >= slope @ w - 1e-4
