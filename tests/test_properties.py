"""Random panels: the Spark distances and scores equal a direct computation."""

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geotwin.operators.distances import pair_distances
from geotwin.operators.scores import pair_scores

cells = st.one_of(st.none(), st.integers(min_value=-50, max_value=200))
panels = st.dictionaries(
    keys=st.sampled_from(["a", "b", "c", "d", "e"]),
    values=st.dictionaries(keys=st.integers(min_value=0, max_value=7), values=cells, min_size=1, max_size=8),
    min_size=2,
    max_size=5,
)


def brute_force(panel):
    """Distances straight from the definitions (both orders)."""
    first = min(t for s in panel.values() for t in s)
    diffs = {}
    for g, s in panel.items():
        prev = None
        diffs[g] = {}
        for t in sorted(s):
            v = s[t]
            diffs[g][t] = 0.0 if prev is None or v is None or s[prev] is None else float(v - s[prev])
            prev = t
    out = {}
    for a in panel:
        for b in panel:
            if a == b:
                continue
            shared = sorted(set(panel[a]) & set(panel[b]))
            if not shared or any(panel[a][t] is None or panel[b][t] is None for t in shared):
                level = None
            else:
                level = float(sum((panel[a][t] - panel[b][t]) ** 2 for t in shared))
            trend_weeks = [t for t in shared if t != first]
            trend = float(sum((diffs[a][t] - diffs[b][t]) ** 2 for t in trend_weeks)) if trend_weeks else None
            out[(a, b)] = (level, len(shared), trend, len(trend_weeks))
    return out


def to_df(spark, panel):
    rows = [(t, g, None if v is None else float(v)) for g, s in panel.items() for t, v in s.items()]
    return spark.createDataFrame(rows, "time bigint, geography string, value double")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(panel=panels)
def test_distances_match_definition(spark, panel):
    got = {
        (r["geography_a"], r["geography_b"]): (r["level_distance"], r["level_periods"], r["trend_distance"], r["trend_periods"])
        for r in pair_distances(to_df(spark, panel), ordered=True).collect()
    }
    assert got == brute_force(panel)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(panel=panels)
def test_scores_match_ordered_z_scores(spark, panel):
    want = brute_force(panel)
    levels = [v[0] for v in want.values() if v[0] is not None]
    trends = [v[2] for v in want.values() if v[2] is not None]

    def z(x, xs):
        if x is None or len(xs) < 2:
            return None
        sd = statistics.stdev(xs)
        return None if sd <= abs(statistics.fmean(xs)) * 1e-12 else (statistics.fmean(xs) - x) / sd

    for r in pair_scores(to_df(spark, panel)).collect():
        lv, _, tr, _ = want[(r["geography_a"], r["geography_b"])]
        for got, exp in ((r["vol_diff_metric"], z(lv, levels)), (r["parallelism_metric"], z(tr, trends))):
            assert (got is None) == (exp is None)
            if got is not None:
                assert math.isclose(got, exp, rel_tol=1e-9, abs_tol=1e-9)
