"""The pooled effect against a direct least-squares fit with all constants, on invented areas."""

import math
import random
from datetime import datetime, timedelta

import numpy as np

from geotwin.plans.fixed_effects import pooled_effect

WEEKS = 8
START = datetime(2025, 1, 6)


def inputs(spark, tests):
    rng = random.Random(6)
    areas = {10 * m + i: m for m, n in ((1, 3), (2, 1), (3, 4), (4, 2)) for i in range(n)}
    leads = {(a, w): rng.randrange(9) for a in areas for w in range(1, WEEKS + 1) if rng.random() < 0.8}
    events = [(i, START + timedelta(weeks=w - 1), START + timedelta(weeks=w), 99, a, n) for i, ((a, w), n) in enumerate(leads.items())]
    # A redelivery, an event of an unknown area, and one of none.
    events += [(0, events[0][1], events[0][2] + timedelta(days=1), 99, events[0][4], 50), (900, START, START, 1, 777, 50), (901, START, START, 1, None, 50)]
    frames = [
        spark.createDataFrame(tests, "test_id long, market_id long, arm string, start_week int, end_week int"),
        spark.createDataFrame(events, "event_id long, event_ts timestamp, ingest_ts timestamp, market_id long, area_id long, lead_count int"),
        spark.createDataFrame(list(areas.items()), "area_id long, market_id long"),
    ]
    return frames, areas, leads


def test_effect_and_clustered_error(spark):
    # Test 2 lists market 2 in both arms and runs on.
    tests = [(1, 1, "test", 4, 6), (1, 2, "control", 4, 6), (2, 3, "test", 6, None), (2, 2, "test", 6, None), (2, 2, "control", 6, None)]
    frames, areas, leads = inputs(spark, tests)
    got = pooled_effect(*frames, n_weeks=WEEKS).collect()
    treated = {(1, w) for w in (4, 5, 6)} | {(3, w) for w in (6, 7, 8)}
    cells = [(a, w) for a in areas for w in range(1, WEEKS + 1)]
    d = np.array([(areas[a], w) in treated for a, w in cells], float)
    y = np.array([leads.get(c, 0) for c in cells], float)
    constants = np.array([[a == x for x in areas] + [w == x for x in range(1, WEEKS + 1)] for a, w in cells], float)
    r = d - constants @ np.linalg.lstsq(constants, d, rcond=None)[0]
    whole = np.column_stack([d, constants])
    fit = np.linalg.lstsq(whole, y, rcond=None)[0]
    e = y - whole @ fit
    cluster = np.array([areas[a] for a, _ in cells])
    error = math.sqrt(sum((r * e)[cluster == m].sum() ** 2 for m in (1, 2, 3, 4))) / (r @ r)
    assert len(got) == 1 and (got[0]["n_areas"], got[0]["n_treated"]) == (10, int(d.sum()))
    assert np.allclose([got[0]["effect"], got[0]["std_error"], got[0]["t_value"]], [fit[0], error, fit[0] / error])


def test_no_effect_without_variation(spark):
    for tests in ([(1, 9, "test", 2, 3)], [(1, m, "test", 3, 5) for m in (1, 2, 3, 4)]):
        frames, _, _ = inputs(spark, tests)
        row = pooled_effect(*frames, n_weeks=WEEKS).first()
        assert row["effect"] is None and row["std_error"] is None and row["t_value"] is None
    empty = pooled_effect(frames[0], frames[1], frames[2].limit(0), n_weeks=WEEKS).first()
    assert tuple(empty) == (0, 0, None, None, None)
