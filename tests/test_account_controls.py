"""Control groups and the backtest against plain one-by-one versions, on invented panels."""

import math
import random
import statistics
from datetime import datetime, timedelta
from itertools import combinations

from geotwin.operators.linkage import linked_groups
from geotwin.plans.account_controls import parallel_groups, trend_persistence
from geotwin.plans.named_panel import normalised_panel

PANEL = "account_id long, time long, geography string, value double"


def distances(series):
    """Squared gap and movement of every two series, each a dict from week to value."""
    steps = {}
    for name, s in series.items():
        weeks = sorted(s)
        steps[name] = {w: 0 if i == 0 or None in (s[w], s[weeks[i - 1]]) else s[w] - s[weeks[i - 1]] for i, w in enumerate(weeks)}
    out = {}
    for a, b in combinations(sorted(steps), 2):
        shared = steps[a].keys() & steps[b].keys()
        out[a, b] = (sum((steps[a][w] - steps[b][w]) ** 2 for w in shared), sum(steps[a][w] ** 2 + steps[b][w] ** 2 for w in shared))
    return out


def one_by_one(names, links):
    """Joins the two closest groups until none are below 1."""
    groups = {n: [n] for n in names}
    height = dict.fromkeys(names)
    while True:
        found = []
        for a, b in combinations(sorted(groups), 2):
            far = max(links.get((min(x, y), max(x, y)), math.inf) for x in groups[a] for y in groups[b])
            found.append((far, a, b))
        if not found or min(found)[0] >= 1:
            return {m: (g, len(ms), height[g]) for g, ms in groups.items() for m in ms}
        far, a, b = min(found)
        groups[a] += groups.pop(b)
        height[a] = far


def random_panel(rng, accounts=3, names=12, weeks=9):
    """Series of few distinct steps, so that ties are common; some cells are missing or empty."""
    panel = {}
    for account in range(accounts):
        shapes = [[rng.randrange(-2, 3) for _ in range(weeks)] for _ in range(4)]
        for i in range(names):
            level, shape = rng.randrange(50), rng.choice(shapes)
            values = [level + sum(shape[: w + 1]) + rng.choice([0, 0, 0, 1]) for w in range(weeks)]
            cells = {w: None if rng.random() < 0.03 else v for w, v in enumerate(values) if rng.random() < 0.95}
            panel.setdefault(account, {})[f"g{i}"] = cells
        panel[account]["flat"] = dict.fromkeys(range(weeks), 7)
    return panel


def as_frame(spark, panel):
    return spark.createDataFrame([(a, w, g, None if v is None else float(v)) for a, s in panel.items() for g, c in s.items() for w, v in c.items()], PANEL)


def test_groups_equal_joining_one_by_one(spark):
    panel = random_panel(random.Random(3))
    got = {(r["account_id"], r["geography"]): (r["control_group"], r["n_members"], r["max_distance"]) for r in parallel_groups(as_frame(spark, panel)).collect()}
    want = {}
    for account, series in panel.items():
        links = {pair: gap / moved for pair, (gap, moved) in distances(series).items() if moved}
        want |= {(account, g): found for g, found in one_by_one(series, links).items()}
    assert got == want and len({g for g, _, _ in want.values()}) > 3


def test_equal_distances_and_missing_links(spark):
    rng = random.Random(5)
    names = [f"n{i:02}" for i in range(16)]
    links = {pair: rng.choice([0.1, 0.2, 0.3]) for pair in combinations(names, 2) if rng.random() < 0.8}
    members = spark.createDataFrame([(1, n) for n in names], "k int, name string")
    rows = spark.createDataFrame([(1, a, b, d) for (a, b), d in links.items()], "k int, a string, b string, distance double")
    got = {r["name"]: (r["group"], r["max_distance"]) for r in linked_groups(members, rows, ["k"], "name").collect()}
    assert got == {n: (g, d) for n, (g, _, d) in one_by_one(names, links).items()}
    assert linked_groups(members, rows.limit(0), ["k"], "name").where("group = name and max_distance is null").count() == 16


def mean_ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def test_backtest_by_hand(spark):
    panel = random_panel(random.Random(8)) | {7: {"alone": {1: 2, 2: 5, 3: 1}}, 8: {"x": {1: 1, 2: 2, 3: 3, 4: 5}, "y": {1: 1, 2: 3, 3: 1, 4: 9}}}
    got = {r["account_id"]: r for r in trend_persistence(as_frame(spark, panel)).collect()}
    assert got.keys() == {0, 1, 2, 8}
    assert tuple(got[8]) == (8, 1, None, None)
    for account in (0, 1, 2):
        weeks = sorted({w for s in panel[account].values() for w in s})
        early = set(weeks[: len(weeks) // 2])
        halves = [distances({g: {w: v for w, v in s.items() if (w in early) == first} for g, s in panel[account].items()}) for first in (True, False)]
        pairs = [p for p in halves[0] if halves[0][p][1] and halves[1][p][1]]
        assert got[account]["n_pairs"] == len(pairs)
        for column, measure in (("distance_correlation", lambda h: h[0]), ("relative_correlation", lambda h: h[0] / h[1])):
            ranks = [mean_ranks([measure(h[p]) for p in pairs]) for h in halves]
            assert math.isclose(got[account][column], statistics.correlation(*ranks), abs_tol=1e-9)


def test_spelling_and_revisions(spark):
    day = datetime(2025, 1, 1)
    rows = [
        (1, 1, 1, " Vale  RIDGE", "leads", 4, day),
        (2, 1, 1, "vale ridge", "leads", 5, day),
        (3, 1, 2, "Côte", "leads", 6, day + timedelta(days=1)),
        (4, 1, 2, "côte ", "leads", 9, day),
        (5, 1, 3, "CÔTE", "leads", None, day),
        (6, 1, 3, None, "leads", 1, day),
        (7, 1, 3, "cove", "visits", 1, day),
    ]
    weeks = spark.createDataFrame(rows, "report_id long, account_id long, week int, geography string, metric string, value long, reported_at timestamp")
    got = {(r["time"], r["geography"], r["value"]) for r in normalised_panel(weeks).collect()}
    assert got == {(1, "vale ridge", 5), (2, "côte", 6), (3, "côte", None)}
