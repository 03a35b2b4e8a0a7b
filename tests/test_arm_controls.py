"""Control groups of a test arm against all combinations, on eight invented markets."""

import math
import random
import statistics
from itertools import combinations
from math import comb

import numpy as np

from geotwin.plans import arm_controls


def test_numbers_stand_for_all_groups_in_order():
    for n, k in ((1, 1), (6, 1), (7, 3), (9, 9), (12, 5)):
        assert arm_controls.numbered_groups(np.arange(comb(n, k)), n, k).tolist() == [list(c) for c in combinations(range(n), k)]


def test_all_groups_scored_and_ranked(spark, monkeypatch):
    monkeypatch.setattr(arm_controls, "GROUPS_AT_ONCE", 4)
    rng = random.Random(2)
    # Ids of different lengths, since they are ordered as numbers; few different values make ties.
    leads = {m: [rng.randrange(3) for _ in range(9)] for m in (2, 3, 10, 11, 20, 100, 101, 7)}
    panel = spark.createDataFrame([(m, w, x) for m, xs in leads.items() for w, x in enumerate(xs, 1)], "market_id long, week int, leads long")
    listed = {1: ([2, 10], [3], 7), 2: ([7, 11, 100], [11, 2], 9), 3: ([2], [2], 5), 4: ([3], [2], 2), 5: ([2, 3, 7, 10, 11], [20], 8), 6: ([20], [], 3)}
    rows = [(t, m, arm, start, None) for t, (a, b, start) in listed.items() for arm, ms in (("test", a), ("control", b)) for m in ms]
    tests = spark.createDataFrame(rows, "test_id long, market_id long, arm string, start_week int, end_week int")
    got = sorted((r["test_id"], r["rank"], r["control_group"], r["trend_distance"], r["score"]) for r in arm_controls.arm_control_groups(tests, panel).collect())

    def steps(markets, start):
        total = [sum(leads[m][w] for m in markets) for w in range(start - 1)]
        return [b - a for a, b in zip(total, total[1:])]

    want = []
    for t, (test, control, start) in listed.items():
        arm = [m for m in test if m not in control]
        if not arm or start < 3:
            continue
        free = sorted(set(leads) - set(test))
        found = [(sum((x - y) ** 2 for x, y in zip(steps(arm, start), steps(g, start))), g) for g in combinations(free, len(arm))]
        d = [x for x, _ in found]
        sd = statistics.stdev(d) if len(d) > 1 else 0
        want += [(t, i, "|".join(map(str, g)), x, (statistics.fmean(d) - x) / sd if sd else None) for i, (x, g) in enumerate(sorted(found), 1)]
    assert [r[:4] for r in got] == [r[:4] for r in want] and {r[0] for r in got} == {1, 2, 6}
    assert all(a == b or math.isclose(a, b, abs_tol=1e-12) for (*_, a), (*_, b) in zip(got, want))
