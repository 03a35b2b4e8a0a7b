"""The event study against a loop over single areas, on invented leads."""

import math
import random
from datetime import datetime, timedelta

from geotwin.plans.event_study import staggered_effects

WEEKS = 9
START = datetime(2025, 1, 6)


def frames(spark, tests, areas, leads):
    events = [(i, START + timedelta(weeks=w - 1), START + timedelta(weeks=w), areas[a], a, n) for i, ((a, w), n) in enumerate(leads.items())]
    return [
        spark.createDataFrame(tests, "test_id long, market_id long, arm string, start_week int, end_week int"),
        spark.createDataFrame(events, "event_id long, event_ts timestamp, ingest_ts timestamp, market_id long, area_id long, lead_count int"),
        spark.createDataFrame(list(areas.items()), "area_id long, market_id long"),
    ]


def test_effects_equal_a_loop_over_areas(spark):
    rng = random.Random(4)
    areas = {10 * m + i: m for m, n in ((1, 3), (2, 1), (3, 4), (4, 2), (5, 2), (6, 1)) for i in range(n)}
    leads = {(a, w): rng.randrange(9) for a in areas for w in range(1, WEEKS + 1) if rng.random() < 0.8}
    # Market 2 is first treated by the later test, 4 stands in both arms, 5 is treated from the first week on.
    tests = [(1, 1, "test", 4, 6), (1, 2, "control", 4, 6), (2, 3, "test", 6, None), (2, 2, "test", 6, None), (2, 1, "test", 6, None)]
    tests += [(3, 4, "test", 2, 3), (3, 4, "control", 2, 3), (4, 5, "test", 1, 2)]
    first = {1: 4, 2: 6, 3: 6, 5: 1}
    gaps = {}
    for a, m in areas.items():
        g = first.get(m, math.inf)
        for t in range(1, WEEKS + 1) if 2 <= g <= WEEKS else ():
            change = {x: leads.get((x, t), 0) - leads.get((x, g - 1), 0) for x in areas}
            others = [change[x] for x in areas if first.get(areas[x], math.inf) > max(g, t)]
            gaps.setdefault(t - g, []).append((m, change[a] - sum(others) / len(others)))
    got = {r["event_week"]: r for r in staggered_effects(*frames(spark, tests, areas, leads), n_weeks=WEEKS).collect()}
    assert got.keys() == gaps.keys() and got[-1]["effect"] == 0
    for week, found in gaps.items():
        effect = sum(x for _, x in found) / len(found)
        markets = {m for m, _ in found}
        assert got[week]["n_areas"] == len(found) and math.isclose(got[week]["effect"], effect, abs_tol=1e-9)
        if len(markets) == 1:
            assert got[week]["std_error"] is None
        else:
            error = math.sqrt(sum(sum(x - effect for k, x in found if k == m) ** 2 for m in markets)) / len(found)
            assert math.isclose(got[week]["std_error"], error, abs_tol=1e-9)


def test_no_gap_without_controls(spark):
    """Once the last market is treated, nothing is left to compare with."""
    areas, leads = {1: 1, 2: 2}, {(1, 1): 3, (2, 5): 4}
    rows = staggered_effects(*frames(spark, [(1, 1, "test", 3, 4), (2, 2, "test", 6, 7)], areas, leads), n_weeks=WEEKS).collect()
    assert {r["event_week"] for r in rows} == {-2, -1, 0, 1, 2} and all(r["std_error"] is None for r in rows)
    assert staggered_effects(*frames(spark, [(1, 1, "control", 3, 4)], areas, leads), n_weeks=WEEKS).isEmpty()
