"""All-pairs distances between the series of a panel.

For two geographies a and b of the same panel:

* level distance ``L(a,b) = sum_t (x[a,t] - x[b,t])^2`` over the periods both
  report; NULL when a term is NULL or no period is shared;
* trend distance ``P(a,b) = sum_t (d[a,t] - d[b,t])^2`` over the shared
  periods except the panel's first, where ``d`` is the first difference;
  NULL when no period is summed.  It is 0 for series a constant apart.

Every series becomes one row of arrays.  The series of a panel are hashed into
blocks, and each tile of two blocks gives both distances of all its pairs (see
:mod:`geotwin.operators.blocked`).  A tile is bounded whatever the size of its
panel, so a panel that holds most of the data is spread over all tasks, and
small and large panels take the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotwin.functions.expressions import strict_sum
from geotwin.operators.blocked import OUT_BATCH, TILE, key_columns, key_schema, split_sides, squared_gaps, tile_groups, tiles
from geotwin.operators.panel import first_periods, join_panel_values

Keys = Sequence[str]

GA, GB = "geography_a", "geography_b"
VOLUMES = ["geography_a_volume", "geography_b_volume"]


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Add the other direction of every unordered pair (swap a and b)."""
    cols = pairs.columns
    swapped = pairs.select(
        *[
            F.col(GB).alias(GA) if c == GA else F.col(GA).alias(GB) if c == GB else F.col(c)
            for c in cols
        ]
    )
    return pairs.unionByName(swapped)


def series_points(panel: DataFrame, keys: Keys = ()) -> DataFrame:
    """One row per series: its periods ``t`` in order, the values ``x`` and changes ``d`` there, and its total ``volume``.

    A change is 0 at the series' first period and next to a missing value.  The
    volume is NULL when a value is missing.
    """
    points = F.array_sort(F.collect_list(F.struct(F.col("time").alias("t"), F.col("value").cast("double").alias("x"))))
    series = panel.groupBy(*keys, "geography").agg(points.alias("_p"), strict_sum(F.col("value").cast("double")).alias("volume"))
    series = series.select(*keys, "geography", "volume", F.col("_p.t").alias("t"), F.col("_p.x").alias("x"))
    before = F.slice(F.concat(F.array(F.lit(None).cast("double")), "x"), 1, F.size("x"))
    return series.withColumn("d", F.zip_with("x", before, lambda now, last: F.coalesce(now - last, F.lit(0.0))))


def _on_shared_axis(*sides: pa.Table) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The periods of all series, and per side its presence, values (NaN where missing) and changes on them."""
    lists = [side.column("t").combine_chunks() for side in sides]
    times = [x.flatten().to_numpy(zero_copy_only=False) for x in lists]
    axis, places = np.unique(np.concatenate(times), return_inverse=True)
    out = []
    for side, found, place in zip(sides, lists, np.split(places, [len(times[0])])):
        rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False))
        present, values, changes = np.zeros((3, len(found), len(axis)))
        present[rows, place] = 1.0
        for matrix, name in ((values, "x"), (changes, "d")):
            matrix[rows, place] = side.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        out.append((present, values, changes))
    return axis, out


def _named_once(tile: pa.Table, left: pa.Table, right: pa.Table, more: str = "") -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Each pair of a tile once: its places on both sides, and both names in binary order, then column ``more`` of both."""
    # Python's strings have that order too.
    names, *rest = (pa.concat_arrays([side.column(c).combine_chunks() for side in (left, right)]) for c in ("geography", more) if c)
    order = np.unique(np.array(names.to_pylist(), dtype=object), return_inverse=True)[1]
    order_a, order_b = order[: len(left)], order[len(left) :]
    once = order_a[:, None] < order_b if tile.column("_bi")[0] == tile.column("_bj")[0] else np.ones((len(left), len(right)), bool)
    a, b = np.nonzero(once)
    swap, b_name = order_a[a] > order_b[b], b + len(left)
    first, second = pa.array(np.where(swap, b_name, a)), pa.array(np.where(swap, a, b_name))
    return a, b, [values.take(places) for values in (names, *rest) for places in (first, second)]


def _distance_kernel(keys: Keys, volumes: bool):
    def kernel(tile: pa.Table) -> pa.Table:
        left, right = split_sides(tile)
        axis, ((fa, xa, da), (fb, xb, db)) = _on_shared_axis(left, right)
        missing_a, missing_b = np.isnan(xa), np.isnan(xb)
        shared = fa @ fb.T
        level = squared_gaps(np.where(missing_a, 0.0, xa), fa, np.where(missing_b, 0.0, xb), fb)
        level_known = (shared > 0) & (missing_a @ fb.T + fa @ missing_b.T == 0)
        later = axis != tile.column("first_time")[0].as_py()
        fa, da, fb, db = fa[:, later], da[:, later], fb[:, later], db[:, later]
        trend, trend_shared = squared_gaps(da, fa, db, fb), fa @ fb.T

        a, b, named = _named_once(tile, left, right, "volume" if volumes else "")
        out = pa.Table.from_arrays(
            [
                *(key_columns(left, keys, len(a)) if len(left) else [tile.column(k).combine_chunks().slice(0, 0) for k in keys]),
                *named,
                pa.array(level[a, b], mask=~level_known[a, b]),
                pa.array(shared[a, b].astype(np.int64)),
                pa.array(trend[a, b], mask=trend_shared[a, b] == 0),
                pa.array(trend_shared[a, b].astype(np.int64)),
            ],
            names=[*keys, GA, GB, *(VOLUMES if volumes else []), "level_distance", "level_periods", "trend_distance", "trend_periods"],
        )
        return pa.Table.from_batches(out.to_batches(max_chunksize=OUT_BATCH), out.schema)

    return kernel


def pair_distances(
    panel: DataFrame, keys: Keys = (), first_period: int | None = None, ordered: bool = False, tile: int = TILE, volumes: bool = False
) -> DataFrame:
    """Level and trend distances of every pair of a panel, in one pass.

    Returns ``(*keys, geography_a, geography_b, level_distance,
    level_periods, trend_distance, trend_periods)`` for every pair of
    different geographies of a panel, with a < b, or both orders when
    ordered.  Pairs that share no period have NULL distances and 0 periods.
    The trend leaves out each panel's own first period, or ``first_period``.
    With ``volumes``, both members' totals follow their names
    (``geography_a_volume, geography_b_volume``), so that no pair has to be
    joined with them; that goes with a < b only.
    """
    if volumes and ordered:
        raise ValueError("volumes come with unordered pairs")
    keys = list(keys)
    series = series_points(panel, keys)
    if first_period is None:
        series = join_panel_values(series, first_periods(panel, keys), keys)
    else:
        series = series.withColumn("first_time", F.lit(first_period).cast("long"))
    halves = tiles(series, keys, tile, "geography").where("_bi <= _bj")
    totals = "".join(f"{c} double, " for c in VOLUMES) if volumes else ""
    ddl = f"{key_schema(series, keys)}{GA} string, {GB} string, {totals}level_distance double, level_periods long, trend_distance double, trend_periods long"
    out = tile_groups(halves, keys).applyInArrow(_distance_kernel(keys, volumes), ddl)
    return mirror_pairs(out) if ordered else out


def level_distance(panel: DataFrame, keys: Keys = (), ordered: bool = True, **kw) -> DataFrame:
    """``L`` for every pair, with ``n_periods`` shared (both orders by default)."""
    d = pair_distances(panel, keys, ordered=ordered, **kw)
    return d.select(*keys, GA, GB, "level_distance", F.col("level_periods").alias("n_periods"))


def trend_distance(panel: DataFrame, keys: Keys = (), ordered: bool = True, first_period=None, **kw) -> DataFrame:
    """``P`` for every pair, with ``n_periods`` summed (both orders by default)."""
    d = pair_distances(panel, keys, first_period=first_period, ordered=ordered, **kw)
    return d.select(*keys, GA, GB, "trend_distance", F.col("trend_periods").alias("n_periods"))


def _movement_kernel(keys: Keys):
    def kernel(tile: pa.Table) -> pa.Table:
        left, right = split_sides(tile)
        _, ((fa, _, da), (fb, _, db)) = _on_shared_axis(left, right)
        gaps, movement = squared_gaps(da, fa, db, fb), da**2 @ fb.T + fa @ (db**2).T
        a, b, (name_a, name_b) = _named_once(tile, left, right)
        named = key_columns(left, keys, len(a)) if len(left) else [tile.column(k).combine_chunks().slice(0, 0) for k in keys]
        out = pa.Table.from_arrays([*named, name_a, name_b, pa.array(gaps[a, b]), pa.array(movement[a, b])], names=[*keys, GA, GB, "trend_distance", "movement"])
        return pa.Table.from_batches(out.to_batches(max_chunksize=OUT_BATCH), out.schema)

    return kernel


def relative_trend_distances(panel: DataFrame, keys: Keys = (), tile: int = TILE) -> DataFrame:
    """How far apart every two series of a panel move, against how much they move at all.

    Returns ``(*keys, geography_a, geography_b, trend_distance, movement,
    relative_distance)`` with a < b.  ``movement`` sums up the squared changes
    of both over the periods they share, the first one included.  The relative
    distance is ``trend_distance / movement``: 0 for parallel series, about 1
    for unrelated ones, up to 2 for opposite ones, whatever their size; NULL
    when neither moves.
    """
    keys = list(keys)
    halves = tiles(series_points(panel, keys), keys, tile, "geography").where("_bi <= _bj")
    ddl = f"{key_schema(halves, keys)}{GA} string, {GB} string, trend_distance double, movement double"
    found = tile_groups(halves, keys).applyInArrow(_movement_kernel(keys), ddl)
    return found.withColumn("relative_distance", F.try_divide("trend_distance", "movement"))
