"""Pairs taken in rounds equal those taken one by one, on invented areas with many ties."""

import random
from itertools import combinations

from geotwin.plans.matched_pairs import matched_pairs


def one_by_one(leads):
    def distance(a, b):
        gap = [x - y for x, y in zip(leads[a], leads[b])]
        return float(sum((y - x) ** 2 for x, y in zip(gap, gap[1:])))

    order, left, taken = sorted((distance(a, b), a, b) for a, b in combinations(sorted(leads), 2)), set(leads), []
    for d, a, b in order:
        if a in left and b in left:
            left -= {a, b}
            taken.append((a, b, d))
    return taken


def test_rounds_equal_one_by_one(spark):
    rng = random.Random(9)
    # Market 1 has few different series, market 2 a chain of ever closer areas, market 3 one area and market 4 quiet ones.
    markets = {1: {i: [rng.randrange(2) for _ in range(4)] for i in range(1, 24)}, 2: {100 + i: [0, 2**i, 0] for i in range(9)}, 3: {200: [1, 2, 3]}, 4: {300 + i: [0, 0, 0] for i in range(7)}}
    rows = [(m, w, a, x) for m, areas in markets.items() for a, xs in areas.items() for w, x in enumerate(xs, 1)]
    panel = spark.createDataFrame(rows, "market_id long, week int, area_id long, leads long")
    got = sorted(matched_pairs(panel, partners=3, tile=5).collect())
    want = [(m, i, a, b, d) for m, areas in markets.items() for i, (a, b, d) in enumerate(one_by_one(areas), 1)]
    assert [tuple(r)[:5] for r in got] == want
    treated = [r["test_area_id"] == r["area_a"] for r in got]
    assert all(r["test_area_id"] in (r["area_a"], r["area_b"]) for r in got) and 0 < sum(treated) < len(treated)
