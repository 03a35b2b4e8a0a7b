"""Best control groups: the ranked disjoint shortlist equals a top-k of the full table."""

import math

import numpy as np
import pyarrow as pa
import pytest

from geotwin.operators import blocked as B

KEYS = ["account_id"]


def _panel(spark, fractional=False):
    """Two accounts of made-up weekly counts with gaps, NULLs and exact ties."""
    rng = np.random.default_rng(7)
    rows = []
    for account, n_geo in ((1, 8), (2, 5)):
        for g in range(n_geo):
            base = rng.integers(0, 50)
            for w in range(1, 9):
                if (g + w) % 7 == 0:
                    continue  # an absent cell
                v = float(base + rng.integers(0, 20))
                if fractional:
                    v += 0.25 * (g % 3)
                if (g * w) % 11 == 5:
                    v = None  # a missing value
                rows.append((account, w, f"G{g}", v))
        # A geography exactly parallel to G0, a constant apart: distances tie.
        rows += [(account, w, "H0", None if v is None else v + 3.0) for a, w, g, v in list(rows) if a == account and g == "G0"]
    return spark.createDataFrame(rows, "account_id long, time int, geography string, value double")


def _expected(full, top):
    by_group = {}
    for r in full:
        if r["trend_distance"] is None:
            continue
        by_group.setdefault((r["account_id"], r["group_a"]), []).append(r)
    out = {}
    for key, rs in by_group.items():
        rs.sort(key=lambda r: (r["trend_distance"], r["group_b"].split("|")))
        out[key] = [(r["group_b"], r["trend_distance"], r["score"]) for r in rs[:top]]
    return out


def _side(values, sid0, side):
    n = len(values)
    return pa.table(
        {
            "sid": pa.array(np.arange(n, dtype=np.int64) + sid0),
            "n": pa.array([len(values[0])] * n, pa.int32()),
            "idx": pa.array([[i for i, v in enumerate(row) if v is not None] for row in values], pa.list_(pa.int32())),
            "d": pa.array([[v for v in row if v is not None] for row in values], pa.list_(pa.float64())),
            "_side": pa.array([side] * n, pa.int32()),
        }
    )


@pytest.mark.parametrize("scale", [1.0, 0.1])
def test_tile_distances_equal_direct_sums(scale):
    rng = np.random.default_rng(3)
    a = [[None if rng.random() < 0.2 else float(x) * scale for x in rng.integers(-40, 40, 9)] for _ in range(6)]
    b = [[None if rng.random() < 0.2 else float(x) * scale for x in rng.integers(-40, 40, 9)] for _ in range(5)]
    dist, valid, has = B._distances(_side(a, 0, 0), _side(b, 100, 1), False)
    for i, ra in enumerate(a):
        for j, rb in enumerate(b):
            pairs = [(x, y) for x, y in zip(ra, rb) if x is not None and y is not None]
            assert has[i, j] == bool(pairs)
            if pairs:
                assert math.isclose(dist[i, j], sum((x - y) ** 2 for x, y in pairs), rel_tol=1e-12, abs_tol=1e-9)


def _tile(values, bi, bj):
    """A tile of one block, or of two blocks with half of the series each."""
    n = len(values)
    half = n if bi == bj else n // 2
    whole = pa.concat_tables([_side(values[:half], 0, 0), *([] if bi == bj else [_side(values[half:], half, 1)])])
    return whole.append_column("_bi", pa.array([bi] * n)).append_column("_bj", pa.array([bj] * n))


@pytest.mark.parametrize("bj", [0, 1])
def test_a_tile_is_held_once_and_compared_in_parts(monkeypatch, bj):
    monkeypatch.setattr(B, "PAIRS_AT_ONCE", 150)
    rng = np.random.default_rng(5)
    values = [[float(x) for x in rng.integers(-9, 9, 6)] for _ in range(140)]
    gaps = {(i, j): sum((x - y) ** 2 for x, y in zip(values[i], values[j])) for i in range(140) for j in range(140) if i != j and (not bj or (i < 70) != (j < 70))}
    got = B._top_k_kernel([], 2)(_tile(values, 0, bj)).to_pylist()
    want = [(i, j, d) for i in range(140) for d, j in sorted((d, j) for (a, j), d in gaps.items() if a == i)[:2]]
    assert sorted((r["sid_a"], r["sid_b"], r["trend_distance"]) for r in got) == sorted(want)
    parts = B._moments_kernel([], False)(_tile(values, 0, bj)).to_pylist()
    assert len(parts) > 1 and sum(p["n"] for p in parts) == len(gaps)
    assert math.isclose(sum(p["n"] * p["mean"] for p in parts), sum(gaps.values()))


def test_row_top_k_breaks_ties_by_partner():
    key = np.array([[3.0, 1.0, 1.0, np.inf, np.nan], [np.nan, np.nan, 2.0, np.nan, np.nan]])
    partner = np.array([10, 30, 20, 5, 1])
    rows, cols = B._row_top_k(key, partner, 3)
    assert list(zip(rows.tolist(), cols.tolist())) == [(0, 2), (0, 1), (0, 0), (1, 2)]


@pytest.mark.parametrize("bj", [0, 1])
def test_a_tile_hands_back_labels_once_for_many_pairs(monkeypatch, bj):
    monkeypatch.setattr(B, "PAIRS_IN_ROW", 40)
    # Made-up changes; the last series shares no period with the first.
    values = [[1.0, None, None], *[[float(i), float(i * i % 7), 2.0] for i in range(18)], [None, 3.0, 5.0]]
    tile = _tile(values, 0, bj)
    n = tile.num_rows
    tile = tile.append_column("label", pa.array([f"g{i}" for i in range(n)])).append_column("_mean", pa.array([2.0] * n)).append_column("_sd", pa.array([1.0] * n))
    rows = B._pairs_kernel([], False)(tile).to_pylist()
    width = len(rows[0]["_others"])
    assert sum(len(r["_labels"]) for r in rows) == n and len(rows) <= n / (40 // width) + 1
    found = {}
    for r in rows:
        found |= dict(zip([(a, b) for a in r["_labels"] for b in r["_others"]], r["_distances"], strict=True))
    for (a, b), distance in found.items():
        gaps = [(x - y) ** 2 for x, y in zip(values[int(a[1:])], values[int(b[1:])]) if x is not None and y is not None]
        assert distance == (B.NO_PAIR if a == b else sum(gaps) if gaps else B.NOTHING_SHARED)
