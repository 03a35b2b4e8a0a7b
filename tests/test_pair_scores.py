"""Pair scores on small invented panels, checked against values worked out by hand."""

import math
import random

import pytest

from geotwin.operators import pairs as P
from geotwin.operators import panel as PN
from geotwin.operators.distances import pair_distances
from geotwin.operators.scores import pair_scores

from tests.fixtures import F2, panel_df

F2_EXPECTED = {
    ("Ash", "Birch"): (70, 0.466667, 1600, 0, 0.502280, 1.023822),
    ("Ash", "Cedar"): (70, 0.700000, 658, 465, 1.207769, 0.915211),
    ("Ash", "West Ash"): (70, 0.500000, 3750, 8025, -1.107912, -0.850590),
    ("Birch", "Cedar"): (100, 1.500000, 1058, 465, 0.908198, 0.915211),
    ("Birch", "West Ash"): (140, 1.071429, 2550, 8025, -0.209200, -0.850590),
    ("Cedar", "West Ash"): (100, 0.714286, 4008, 9320, -1.301135, -1.153065),
}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


def scores_of(df):
    return {(r["geography_a"], r["geography_b"]): r for r in df.collect()}


def test_f2_scores(spark):
    got = scores_of(pair_scores(panel_df(spark, F2)))
    assert set(got) == set(F2_EXPECTED)
    for k, (mn, ratio, _, _, vol, par) in F2_EXPECTED.items():
        r = got[k]
        assert close(r["min_geography_vol"], mn)
        assert close(r["pair_size"], ratio)
        assert close(r["vol_diff_metric"], vol), k
        assert close(r["parallelism_metric"], par), k
        assert r["geography_combo"] == f"{k[0]}-{k[1]}"


def test_f2_distances_are_symmetric(spark):
    d = pair_distances(panel_df(spark, F2), ordered=True).collect()
    by = {(r["geography_a"], r["geography_b"]): r for r in d}
    assert len(by) == 12
    for (a, b), r in by.items():
        assert by[(b, a)]["level_distance"] == r["level_distance"]
        assert by[(b, a)]["trend_distance"] == r["trend_distance"]
    for (a, b), e in F2_EXPECTED.items():
        assert by[(a, b)]["level_distance"] == e[2] and by[(a, b)]["trend_distance"] == e[3]


def test_f2_keyed_panels_score_independently(spark):
    rows = [(k,) + r for k in (1, 2) for r in [(w, g, float(v) * k) for g, vs in F2.items() for w, v in zip((1, 2, 3, 4), vs)]]
    panel = spark.createDataFrame(rows, "account_id bigint, time bigint, geography string, value double")
    got = pair_scores(panel, ["account_id"]).collect()
    assert len(got) == 12
    for r in got:
        e = F2_EXPECTED[(r["geography_a"], r["geography_b"])]
        assert close(r["vol_diff_metric"], e[4]) and close(r["parallelism_metric"], e[5])


def _ash_cedar(spark, series=F2, weeks=(1, 2, 3, 4), drop=(), first_period=None, shuffle=False):
    df = panel_df(spark, series, weeks, drop=drop)
    if shuffle:
        rows = df.collect()
        random.Random(3).shuffle(rows)
        df = spark.createDataFrame(rows, df.schema)
    s = scores_of(pair_scores(df, first_period=first_period))
    d = {(r["geography_a"], r["geography_b"]): r for r in pair_distances(df, first_period=first_period).collect()}
    return s[("Ash", "Cedar")], d[("Ash", "Cedar")]


@pytest.mark.parametrize(
    "change, kwargs, expect",
    [
        ("rows shuffled", dict(shuffle=True), (658, 465, 1.207769, 0.915211)),
        ("cedar week 2 null", dict(series=dict(F2, Cedar=[12, None, 20, 50])), (None, 525, None, 0.911666)),
        ("cedar week 2 absent", dict(drop={(2, "Cedar")}), (654, 569, 1.080176, 0.898567)),
        ("cedar week 1 absent", dict(drop={(1, "Cedar")}), (654, 549, 1.150555, 0.910250)),
        ("weeks from 0", dict(weeks=(0, 1, 2, 3)), (658, 465, 1.207769, 0.915211)),
        ("weeks from 0, literal week 1", dict(weeks=(0, 1, 2, 3), first_period=1), (658, 449, 1.207769, 0.890212)),
    ],
)
def test_f3_variations(spark, change, kwargs, expect):
    s, d = _ash_cedar(spark, **kwargs)
    L, Pd, vol, par = expect
    assert d["level_distance"] == L, change
    assert d["trend_distance"] == Pd, change
    assert close(s["vol_diff_metric"], vol), change
    assert close(s["parallelism_metric"], par), change


def test_f3_null_value_makes_volume_missing(spark):
    s, _ = _ash_cedar(spark, series=dict(F2, Cedar=[12, None, 20, 50]))
    assert s["geography_b_volume"] is None and s["min_geography_vol"] is None and s["pair_size"] is None


def test_f5_no_or_one_geography_gives_empty_table(spark):
    one = pair_scores(panel_df(spark, {"Ash": [1, 2, 3, 4]}))
    assert one.count() == 0
    assert one.columns[:3] == ["geography_combo", "geography_a", "geography_b"]


def test_f5_two_geographies_have_no_scores(spark):
    (r,) = pair_scores(panel_df(spark, {"Ash": [1, 2, 3, 4], "Birch": [2, 2, 5, 1]})).collect()
    assert r["vol_diff_metric"] is None and r["parallelism_metric"] is None


def test_f5_zero_volume_ratio_is_null(spark):
    rows = scores_of(pair_scores(panel_df(spark, dict(F2, Zed=[0, 0, 0, 0]))))
    assert rows[("Cedar", "Zed")]["pair_size"] is None


def test_f5_geography_without_shared_period(spark):
    df = panel_df(spark, F2).union(
        spark.createDataFrame([(9, "Lone", 5.0), (10, "Lone", 6.0)], "time bigint, geography string, value double")
    )
    rows = scores_of(pair_scores(df))
    r = rows[("Ash", "Lone")]
    assert r["geography_b_volume"] == 11.0 and r["vol_diff_metric"] is None and r["parallelism_metric"] is None
    assert rows[("Ash", "Birch")]["parallelism_metric"] is not None


def test_f5_colliding_labels_stay_separate(spark):
    df = panel_df(spark, {"a": [1, 2, 3, 4], "a-b": [2, 3, 5, 4], "b-c": [1, 1, 1, 9], "c": [4, 3, 2, 1]})
    rows = pair_scores(df).collect()
    assert len(rows) == 6
    labels = [r["geography_combo"] for r in rows]
    assert labels.count("a-b-c") == 2


def test_f5_order_column_sets_side_a(spark):
    geos = spark.createDataFrame([("Ash", 2), ("Birch", 1)], "geography string, rank int")
    (r,) = P.geo_pairs(geos, order_col="rank").collect()
    assert (r["geography_a"], r["geography_b"]) == ("Birch", "Ash")


def test_f5_validate_rejects_repeated_and_null_keys(spark):
    df = panel_df(spark, F2)
    PN.validate_panel(df)
    with pytest.raises(ValueError):
        PN.validate_panel(df.union(df.limit(1)))
    nulls = spark.createDataFrame([(1, None, 1.0)], "time bigint, geography string, value double")
    with pytest.raises(ValueError):
        PN.validate_panel(df.union(nulls))


def test_scores_unchanged_by_scaling_and_constant_shift(spark):
    base = scores_of(pair_scores(panel_df(spark, F2)))
    scaled = scores_of(pair_scores(panel_df(spark, {g: [3 * v for v in vs] for g, vs in F2.items()})))
    for k in base:
        assert close(base[k]["vol_diff_metric"], scaled[k]["vol_diff_metric"])
        assert close(base[k]["parallelism_metric"], scaled[k]["parallelism_metric"])
    shifted = dict(F2, Cedar=[v + 100 for v in F2["Cedar"]])
    d0 = {(r["geography_a"], r["geography_b"]): r["trend_distance"] for r in pair_distances(panel_df(spark, F2)).collect()}
    d1 = {(r["geography_a"], r["geography_b"]): r["trend_distance"] for r in pair_distances(panel_df(spark, shifted)).collect()}
    assert d0 == d1


def test_columns_by_name_or_position(spark):
    plain = panel_df(spark, F2)
    named = plain.toDF("week", "state", "leads")
    want = scores_of(pair_scores(plain))
    assert scores_of(pair_scores(named, time="week", geography="state", value="leads")) == want
    assert scores_of(pair_scores(named, time=0, geography=1, value=2)) == want


def test_tile_size_changes_nothing(spark):
    # Gaps, a missing value and a geography that starts late.
    df = panel_df(spark, dict(F2, Dune=[5, None, 4, 11]), drop={(1, "Cedar"), (3, "Ash"), (1, "Birch"), (2, "Birch")})
    tables = [sorted(pair_distances(df, tile=tile).collect(), key=str) for tile in (1, 2, 1024)]
    assert len(tables[0]) == 10 and tables[0] == tables[1] == tables[2]


def test_best_controls_put_pairs_with_only_the_first_week_last(spark):
    from geotwin.plans.markets import best_controls

    series = {1: {1: 5, 2: 7, 3: 6}, 2: {1: 4}, 3: {1: 9, 2: 30, 3: 2}, 4: {2: 8, 3: 7}}
    rows = [(w, m, v) for m, s in series.items() for w, v in s.items()]
    df = spark.createDataFrame(rows, "week int, market_id long, leads long")
    for tile in (1, 2, 1024):
        got = {(r["market_id"], r["rank"]): (r["other"], r["trend_distance"]) for r in best_controls(df, "market_id", [], 3, "other", tile).collect()}
        # Changes from week 2 on: 1 has 2, -1; 3 has 21, -28; 4 has 0, -1.
        assert [got[(1, k)] for k in (1, 2, 3)] == [(4, 4.0), (3, 19.0**2 + 27.0**2), (2, None)]
        assert [got[(2, k)] for k in (1, 2, 3)] == [(1, None), (3, None), (4, None)]
