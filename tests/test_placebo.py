"""Placebo difference-in-differences against a direct computation on a small built panel."""

import math

from geotwin.plans.markets import placebo_differences, placebo_summary

WEEKS = 8


def _inputs(spark):
    # Made-up weekly leads of four markets.
    leads = {1: [5, 7, 6, 9, 8, 12, 11, 10], 2: [3, 3, 4, 6, 5, 5, 7, 9], 3: [1, 0, 2, 2, 3, 1, 4, 2], 4: [9, 8, 8, 7, 9, 6, 8, 7]}
    panel = spark.createDataFrame(
        [(m, w + 1, v) for m, vs in leads.items() for w, v in enumerate(vs)], "market_id long, week int, leads long"
    )
    tests = spark.createDataFrame(
        [
            (10, 1, "test", 5, None),
            (10, 2, "control", 5, None),
            (10, 3, "control", 5, 7),
            (11, 1, "test", 4, 6),  # no control market: NULL estimates
            (12, 4, "test", 2, 3),  # starts in week 2: no fake start
            (12, 2, "control", 2, 3),
            (13, 1, "test", 6, 8),
            (13, 3, "test", 6, 8),  # market 3 in both arms is dropped from both
            (13, 3, "control", 6, 8),
            (13, 4, "control", 6, 8),
        ],
        "test_id long, market_id long, arm string, start_week int, end_week int",
    )
    return tests, panel, leads


def _arms():
    return {10: ([1], [2, 3], 5), 11: ([1], [], 4), 12: ([4], [2], 2), 13: ([1], [4], 6)}


def _mean(leads, markets, weeks):
    if not markets or not weeks:
        return None
    return sum(sum(leads[m][w - 1] for m in markets) for w in weeks) / len(weeks)


def _expected(leads):
    out = {}
    for t, (test, control, start) in _arms().items():
        for s in range(2, start):
            pre, post = range(1, s), range(s, start)
            tp, tq = _mean(leads, test, pre), _mean(leads, test, post)
            cp, cq = _mean(leads, control, pre), _mean(leads, control, post)
            did = None if None in (tp, tq, cp, cq) else (tq - tp) - (cq - cp)
            out[(t, s)] = (len(pre), len(post), tp, tq, cp, cq, did)
    return out


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def test_placebo_estimates_match_direct_means(spark):
    tests, panel, leads = _inputs(spark)
    got = {(r["test_id"], r["placebo_start_week"]): r for r in placebo_differences(tests, panel, WEEKS).collect()}
    want = _expected(leads)
    assert got.keys() == want.keys()
    for key, (n_pre, n_post, *vals) in want.items():
        r = got[key]
        assert (r["n_pre_weeks"], r["n_post_weeks"]) == (n_pre, n_post)
        cols = ["test_pre", "test_post", "control_pre", "control_post", "did"]
        assert all(_close(r[c], v) for c, v in zip(cols, vals)), key


def test_placebo_summary_counts_large_fakes(spark):
    tests, panel, leads = _inputs(spark)
    got = {r["test_id"]: r for r in placebo_summary(tests, panel, WEEKS).collect()}
    assert set(got) == {10, 11, 12, 13}
    assert got[12]["n_placebos"] == 0 and got[12]["share_as_large"] is None
    assert got[11]["did"] is None and got[11]["n_placebos"] == 0
    fakes = [v[-1] for (t, _), v in _expected(leads).items() if t == 13]
    # Post weeks 6..8 against pre weeks 1..5, market 1 against market 4.
    real = (sum(leads[1][5:8]) / 3 - sum(leads[1][:5]) / 5) - (sum(leads[4][5:8]) / 3 - sum(leads[4][:5]) / 5)
    assert _close(got[13]["did"], real)
    assert got[13]["n_placebos"] == len(fakes) == 4
    assert _close(got[13]["share_as_large"], sum(abs(f) >= abs(real) for f in fakes) / len(fakes))
