"""Scores pooled over accounts, on invented reports with every kind of spelling."""

import math
import random
import statistics
from datetime import datetime, timedelta
from itertools import combinations

from geotwin.plans.reliable_pairs import market_cells, pairs_over_accounts

NAMES = {9: "Côte Verde", 10: "Vale Ridge", 11: "Cove", 12: "Port"}


def reports(spark, respell):
    """Two accounts over six weeks; market 12 is missing from the second, and one cell is revised."""
    rng, rows = random.Random(1), []
    spellings = {9: ["Côte  VERDE ", "côte verde"], 10: [" vale\tridge", "VALE RIDGE"], 11: ["cove", "COVE"], 12: ["Port ", "port"]}
    for account, markets in ((1, (9, 10, 11, 12)), (2, (9, 10, 11))):
        for m in markets:
            for week in range(1, 7):
                name = spellings[m][week % 2] if respell else NAMES[m]
                value = None if (account, m, week) == (1, 11, 4) else rng.randrange(30)
                rows.append((len(rows), account, week, name, "leads", value, datetime(2025, 1, 1)))
    revised = rows[2]
    rows.append((999, *revised[1:3], NAMES[9], "leads", 77, revised[6] + timedelta(days=1)))
    rows += [(1000, 1, 1, "Elsewhere", "leads", 5, revised[6]), (1001, 1, 1, None, "leads", 5, revised[6]), (1002, 1, 1, "Cove", "visits", 5, revised[6])]
    weeks = spark.createDataFrame(rows, "report_id long, account_id long, week int, geography string, metric string, value long, reported_at timestamp")
    return weeks, spark.createDataFrame(list(NAMES.items()), "market_id long, market_name string")


def test_pairs_by_hand_and_in_any_spelling(spark):
    cells = market_cells(*reports(spark, respell=True))
    assert cells.where("account_id = 1 and market_id = 9 and week = 3").first()["value"] == 77
    series = {}
    for r in cells.collect():
        series.setdefault((r["account_id"], r["market_id"]), {})[r["week"]] = r["value"]
    scores = {}
    for account in (1, 2):
        steps = {m: [0 if None in (s[w], s[w - 1]) else s[w] - s[w - 1] for w in range(2, 7)] for (a, m), s in series.items() if a == account}
        gaps = {(a, b): sum((x - y) ** 2 for x, y in zip(steps[a], steps[b])) for a, b in combinations(sorted(steps), 2)}
        both = [*gaps.values()] * 2
        for pair, gap in gaps.items():
            scores.setdefault(pair, []).append((statistics.fmean(both) - gap) / statistics.stdev(both))
    got = {(r["market_a"], r["market_b"]): r for r in pairs_over_accounts(cells).collect()}
    assert got.keys() == scores.keys()
    for pair, found in scores.items():
        assert got[pair]["n_accounts"] == len(found) and math.isclose(got[pair]["mean_score"], statistics.fmean(found), abs_tol=1e-9)
        assert got[pair]["parallel_share"] == sum(x > 0 for x in found) / len(found)
    plain = pairs_over_accounts(market_cells(*reports(spark, respell=False)))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, got.values()))
