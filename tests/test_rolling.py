"""Rolling pair scores equal the pair score table of the panel cut to each window."""

import math

import numpy as np
import pytest

from geotwin.operators.rolling import rolling_pair_scores
from geotwin.operators.scores import pair_scores

KEYS = ["account_id"]
WINDOW = 4


def _panel(spark):
    # Made-up complete panels: two accounts, periods 3..12, with one pair a constant apart.
    rng = np.random.default_rng(11)
    rows = []
    for account, n_geo in ((1, 5), (2, 3)):
        series = {f"g{i}": rng.integers(0, 30, 10).astype(float) for i in range(n_geo)}
        series["h"] = series["g0"] + 4.0
        for g, vs in series.items():
            rows += [(account, t + 3, g, float(v)) for t, v in enumerate(vs)]
    return spark.createDataFrame(rows, "account_id long, time long, geography string, value double")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def test_each_window_equals_the_cut_panel(spark):
    panel = _panel(spark)
    got = {}
    for r in rolling_pair_scores(panel, KEYS, WINDOW).collect():
        got[(r["account_id"], r["start_time"], r["geography_a"], r["geography_b"])] = r
    starts = sorted({k[1] for k in got})
    assert starts == list(range(3 + WINDOW, 13 + 1))
    for s in starts:
        cut = panel.where(f"time between {s - WINDOW} and {s - 1}")
        for r in pair_scores(cut, KEYS).collect():
            g = got[(r["account_id"], s, r["geography_a"], r["geography_b"])]
            assert _close(g["vol_diff_metric"], r["vol_diff_metric"]), (s, r)
            assert _close(g["parallelism_metric"], r["parallelism_metric"]), (s, r)
    # A pair a constant apart never diverges in trend.
    assert all(r["trend_distance"] == 0 for k, r in got.items() if k[2:] == ("g0", "h"))


def test_window_must_span_two_periods(spark):
    with pytest.raises(ValueError):
        rolling_pair_scores(_panel(spark), KEYS, 1)
