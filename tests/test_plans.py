"""Plan checks: windows stay within a panel, and tile kernels are spread over all tasks."""

import io
from contextlib import redirect_stdout

from geotwin.operators.distances import pair_distances
from geotwin.operators.scores import pair_scores

from tests.fixtures import F2, panel_df


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_pair_scores_plan_has_no_global_window(spark):
    rows = [(k, w, g, float(v)) for k in (1, 2) for g, vs in F2.items() for w, v in zip((1, 2, 3, 4), vs)]
    panel = spark.createDataFrame(rows, "account_id bigint, time bigint, geography string, value double")
    df = pair_scores(panel, ["account_id"])
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "SortMergeJoin [time" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(account_id" in line, line


def test_keyless_panel_joins_only_single_rows_without_keys(spark):
    distances, scores = _plan(pair_distances(panel_df(spark, F2))), _plan(pair_scores(panel_df(spark, F2)))
    assert "CartesianProduct" not in distances + scores
    # Scores read the written distances, so the kernel doesn't run again for them.
    assert distances.count("FlatMapGroupsInArrow") == 1 and "FlatMapGroupsInArrow" not in scores


def test_pairs_are_not_joined_with_their_members(spark):
    rows = [(k, w, g, float(v)) for k in (1, 2) for g, vs in F2.items() for w, v in zip((1, 2, 3, 4), vs)]
    panel = spark.createDataFrame(rows, "account_id bigint, time bigint, geography string, value double")
    joins = [line for line in _plan(pair_scores(panel, ["account_id"])).splitlines() if "Join" in line]
    assert joins and not any("geography" in line for line in joins), joins
