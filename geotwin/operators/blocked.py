"""All pairs of a panel's series in tiles, and the trend distances of pooled groups.

A join on the period would make one row per pair and period, all of one panel
and period in one task.  Here every series of a panel is one row holding its
values at the periods where it has rows, the series are hashed into blocks,
and each tile of two blocks is one group handled by a small Arrow/NumPy
kernel.  The shuffle carries
``series x blocks`` rows instead of ``pairs x periods``, and a tile's work is
bounded by the tile size whatever the size of the panel.

Scores need the panel's mean and SD of all distances, which
:mod:`geotwin.operators.moments` finds without forming the pairs, so the tiles
run once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotwin.functions.expressions import RELATIVE_SD_FLOOR
from geotwin.operators.panel import join_panel_values

Keys = Sequence[str]

# Series per block: a tile holds at most TILE x TILE pairs.
TILE = 1024
# Pairs of series compared at once inside a tile of groups (bounds kernel memory).
PAIRS_AT_ONCE = 1 << 18
# Pairs of series that a tile of groups hands back to Spark in one row.
PAIRS_IN_ROW = 1 << 14
# In place of a distance: the two series share no period, or they are no pair.
NOTHING_SHARED, NO_PAIR = -1.0, -2.0
# Rows of the left block handled at once inside a tile (bounds kernel memory).
_CHUNK = 48
# Largest Arrow batch a kernel hands back to Spark: a tile's pairs go back in
# pieces of this many rows, so the JVM never holds a whole tile's output.
OUT_BATCH = 65_536


def dense_series(table: pa.Table) -> np.ndarray:
    """The series of a table as rows of a matrix on the period axis, NaN where absent.

    Series arrive compacted as ``n`` (axis length), ``idx`` (positions) and
    ``d`` (values there) and are scattered here in one vectorised step.
    """
    rows = table.num_rows
    if rows == 0:
        return np.zeros((0, 0))
    width = int(pc.max(table.column("n")).as_py())
    idx = table.column("idx").combine_chunks()
    pos = idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    vals = table.column("d").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = pc.list_value_length(idx).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.full((rows, width), np.nan)
    out[np.repeat(np.arange(rows), lengths), pos] = vals
    return out


def _matrix(table: pa.Table, col: str) -> np.ndarray:
    arr = table.column(col).combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(n, -1).astype(np.float64, copy=False)


# float64 holds every integer below 2**53 exactly: when all changes are whole
# numbers and the largest possible sum stays below this, the matrix form of
# the distance is exact, whatever order the products are summed in.
_EXACT_LIMIT = 2.0**53


def _exact_in_matrix_form(a0: np.ndarray, b0: np.ndarray) -> bool:
    if a0.size == 0 or b0.size == 0:
        return True
    big = max(float(np.abs(a0).max()), float(np.abs(b0).max()))
    if 4.0 * big * big * max(a0.shape[1], 1) >= _EXACT_LIMIT:
        return False
    return bool(np.all(a0 == np.rint(a0)) and np.all(b0 == np.rint(b0)))


def squared_gaps(a: np.ndarray, fa: np.ndarray, b: np.ndarray, fb: np.ndarray) -> np.ndarray:
    """Sum of (a - b)^2 over shared periods, for every row of ``a`` with every row of ``b``.

    ``fa`` and ``fb`` are 1 where a series has a value; it is 0 elsewhere.
    For whole numbers (counts) the sum is computed as sum(a^2) + sum(b^2) -
    2 sum(ab) over the shared periods, three matrix products that are exact
    in that case; other values take the direct sum, in chunks of rows.
    """
    if _exact_in_matrix_form(a, b):
        return (a * a) @ fb.T + fa @ (b * b).T - 2.0 * (a @ b.T)
    out = np.empty((len(a), len(b)))
    for s in range(0, len(a), _CHUNK):
        gap = a[s : s + _CHUNK, None, :] - b[None, :, :]
        gap *= gap
        gap *= fa[s : s + _CHUNK, None, :] * fb[None, :, :]
        out[s : s + _CHUNK] = gap.sum(axis=2)
    return out


class _Side:
    """The series of one side of a tile as matrices."""

    def __init__(self, table: pa.Table, disjoint: bool):
        series = dense_series(table)
        present = ~np.isnan(series)
        self.sid = table.column("sid").to_numpy()
        self.values = np.where(present, series, 0.0)
        # Most series have rows at the same periods as many others.
        self.patterns, pattern = np.unique(present, axis=0, return_inverse=True)
        self.pattern = pattern.ravel()
        self.members = _matrix(table, "members").astype(np.int64) if disjoint else None


def _member_bits(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Each group's members as bits of one or more words, in columns."""
    names, places = np.unique(np.concatenate([a.members, b.members]), return_inverse=True)
    places = places.reshape(-1, a.members.shape[1])
    bits = np.zeros((len(places), len(names) // 63 + 1), np.int64)
    for place in places.T:
        bits[np.arange(len(places)), place // 63] |= np.left_shift(1, place % 63)
    return bits[: len(a.members)], bits[len(a.members) :]


def _gaps_by_rows(a: _Side, b: _Side) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows of ``a`` at a time: which, their distances from all of ``b``, which pairs count, and which of these share a period."""
    largest = max(float((side.values**2).sum(axis=1).max()) for side in (a, b))
    whole = all(np.array_equal(side.values, np.rint(side.values)) for side in (a, b))
    # No sum of products is larger than this, so whole numbers stay exact.
    exact = next((kind for kind, limit in ((np.float32, 2.0**24), (np.float64, _EXACT_LIMIT)) if whole and 4 * largest < limit), None)
    shared = a.patterns.astype(np.int64) @ b.patterns.T.astype(np.int64) > 0
    if exact:
        left, right = a.values.astype(exact), b.values.T.astype(exact, order="C")
        squares_a, squares_b = (left * left) @ b.patterns.T.astype(exact), a.patterns.astype(exact) @ (right * right)
        right *= -2
    if a.members is not None:
        bits_a, bits_b = _member_bits(a, b)
    step = max(1, PAIRS_AT_ONCE // len(b.sid))
    for start in range(0, len(a.sid), step):
        rows = slice(start, start + step)
        pattern = a.pattern[rows]
        if exact:
            dist = left[rows] @ right
            dist += squares_a[rows].take(b.pattern, axis=1)
            dist += squares_b[pattern]
        else:
            dist = np.zeros((len(pattern), len(b.sid)))
            for x, y, p, q in zip(a.values[rows].T, b.values.T, a.patterns[pattern].T, b.patterns[b.pattern].T):
                gap = x[:, None] - y
                dist += np.where(p[:, None] & q, gap * gap, 0.0)
        if a.members is None:
            valid = a.sid[rows, None] != b.sid
        else:
            valid = np.ones(dist.shape, bool)
            for x, y in zip(bits_a[rows].T, bits_b.T):
                valid &= (x[:, None] & y) == 0
        yield rows, dist, valid, valid if shared.all() else valid & shared[pattern][:, b.pattern]


def _distances(left: pa.Table, right: pa.Table, disjoint: bool):
    """Trend distances of every left x right pair, which pairs count, and which of these share a period."""
    parts = [part[1:] for part in _gaps_by_rows(_Side(left, disjoint), _Side(right, disjoint))]
    dist, valid, has = (np.concatenate(x) for x in zip(*parts))
    return dist.astype(np.float64), valid, has


def key_columns(left: pa.Table, keys: Keys, n: int) -> list[pa.Array]:
    idx = pa.array(np.zeros(n, dtype=np.int64))
    return [left.column(k).combine_chunks().take(idx) for k in keys]


def split_sides(tile: pa.Table):
    side = tile.column("_side").to_numpy()
    return tile.filter(pa.array(side == 0)), tile.filter(pa.array(side == 1))


def _moments_kernel(keys: Keys, disjoint: bool):
    def kernel(tile: pa.Table) -> pa.Table:
        left, right = split_sides(tile)
        # A tile of two blocks stands for both orders of its pairs.
        alone = tile.column("_bi")[0] == tile.column("_bj")[0]
        right, orders = (left, 1) if alone else (right, 2)
        found = []
        if left.num_rows and right.num_rows:
            for _, dist, _, has in _gaps_by_rows(_Side(left, disjoint), _Side(right, disjoint)):
                vals = dist[has].astype(np.float64)
                if vals.size:
                    mean = vals.mean()
                    found.append((orders * vals.size, mean, orders * ((vals - mean) ** 2).sum()))
        n, mean, m2 = np.array(found, np.float64).reshape(-1, 3).T
        cols = key_columns(tile, keys, len(n)) + [pa.array(n.astype(np.int64)), pa.array(mean), pa.array(m2)]
        return pa.Table.from_arrays(cols, names=[*keys, "n", "mean", "m2"])

    return kernel


def _pairs_kernel(keys: Keys, disjoint: bool):
    """Distances of a tile's pairs, packed: every row has some series, all series of the other block and the distances between them."""

    def kernel(tile: pa.Table) -> pa.Table:
        left, right = split_sides(tile)
        # A tile of one block holds it once; one of two blocks stands for both orders of its pairs.
        alone = tile.column("_bi")[0] == tile.column("_bj")[0]
        right = left if alone else right
        parts = [_packed(tile.slice(0, 0), keys, left, right, np.zeros((0, 0)))]
        if left.num_rows and right.num_rows:
            dist, valid, has = _distances(left, right, disjoint)
            if has is not valid:
                dist[~has] = NOTHING_SHARED
            dist[~valid] = NO_PAIR
            parts.append(_packed(tile, keys, left, right, dist))
            if not alone:
                parts.append(_packed(tile, keys, right, left, dist.T))
        out = pa.concat_tables(parts)
        return pa.Table.from_batches(out.to_batches(max_chunksize=PAIRS_AT_ONCE // PAIRS_IN_ROW), out.schema)

    return kernel


def _packed(tile: pa.Table, keys: Keys, one: pa.Table, other: pa.Table, dist: np.ndarray) -> pa.Table:
    """Distances of some series of ``one`` from all of ``other`` in each row, behind the panel's columns."""
    n, width = dist.shape
    ends = np.append(np.arange(0, n, max(1, PAIRS_IN_ROW // max(width, 1))), n).astype(np.int32)
    rows = len(ends) - 1
    labels, others = (x.column("label").combine_chunks() for x in (one, other))

    def lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    cols = key_columns(tile, [*keys, "_mean", "_sd"], rows)
    cols += [lists(ends, labels), lists(np.arange(rows + 1) * width, others.take(pa.array(np.tile(np.arange(width), rows)))), lists(ends * width, pa.array(dist.ravel()))]
    return pa.Table.from_arrays(cols, names=[*keys, "_mean", "_sd", "_labels", "_others", "_distances"])


def tiles(items: DataFrame, keys: Keys, tile: int, id_col: str = "sid", once: bool = False) -> DataFrame:
    """Replicate every item to the tiles of its block, once as left and once as right side.

    A panel of n items gets ``ceil(n / tile)`` blocks; an item of block b is
    the left side of tiles (b, j) and the right side of tiles (i, b).  With
    ``once``, there is one tile for any two blocks, (i, j) with i <= j, and a
    block paired with itself is there once, as left side.
    """
    counts = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    nblocks = F.greatest(F.ceil(F.col("_n") / F.lit(tile)), F.lit(1)).cast("int")
    sized = join_panel_values(items, counts, keys).withColumn("_b", F.pmod(F.xxhash64(id_col), nblocks).cast("int"))
    others = F.explode(F.sequence(F.lit(0), nblocks - 1))
    if once:
        met = sized.withColumn("_o", others)
        side = (F.col("_b") > F.col("_o")).cast("int").alias("_side")
        return met.select("*", side, F.least("_b", "_o").alias("_bi"), F.greatest("_b", "_o").alias("_bj")).drop("_n", "_b", "_o")
    left = sized.select("*", F.lit(0).alias("_side"), F.col("_b").alias("_bi"), others.alias("_bj"))
    right = sized.select("*", F.lit(1).alias("_side"), others.alias("_bi"), F.col("_b").alias("_bj"))
    return left.unionByName(right).drop("_n", "_b")


def tile_groups(tiled: DataFrame, keys: Keys):
    """The tiles grouped for the kernel, spread over a fixed number of partitions.

    Adaptive execution would merge the tile shuffle into very few partitions,
    since the compressed series are small on disk, and then one task would
    run every kernel.  A repartition to an explicit count is never merged,
    and its hash partitioning already satisfies the grouping, so it adds no
    shuffle of its own.
    """
    return spread_groups(tiled, [*keys, "_bi", "_bj"])


def spread_groups(rows: DataFrame, cols: Sequence[str]):
    """Groups by ``cols`` over a number of partitions that adaptive execution leaves alone."""
    return repartitioned(rows, cols).groupBy(*cols)


def repartitioned(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``rows`` dealt out by ``cols``, over a number of partitions that adaptive execution leaves alone."""
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(n, *cols)


def key_schema(items: DataFrame, keys: Keys) -> str:
    """DDL of the key columns, ending in ", " when there are any."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema.fields if f.name in keys)
    return f"{ddl}, " if ddl else ""


def blocked_trend_stats(items: DataFrame, keys: Keys, disjoint: bool = False, tile: int = TILE) -> DataFrame:
    """Per panel: mean and sample SD of the trend distance over all ordered pairs, pair by pair.

    Every tile emits only counts, means and sums of squared deviations, one
    row for some ``PAIRS_AT_ONCE`` pairs, which are combined exactly here.  Returns ``*keys, _mean, _sd``; ``items`` is as for
    :func:`blocked_trend_scores`.
    """
    keys = list(keys)
    moments = (
        tile_groups(tiles(items, keys, tile, once=True), keys)
        .applyInArrow(_moments_kernel(keys, disjoint), f"{key_schema(items, keys)}n long, mean double, m2 double")
    )
    # Totals over a window rather than a join back, so the kernels run once.
    panel = Window.partitionBy(*keys)
    tot = moments.select(
        *keys,
        "n",
        "mean",
        "m2",
        F.sum("n").over(panel).alias("_n"),
        F.try_divide(F.sum(F.col("n") * F.col("mean")).over(panel), F.sum("n").over(panel)).alias("_mean"),
    )
    return (
        tot.groupBy(*keys, "_n", "_mean")
        .agg(F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2).alias("_m2"))
        .select(*keys, "_mean", F.when(F.col("_n") > 1, F.sqrt(F.col("_m2") / (F.col("_n") - 1))).alias("_sd"))
    )


def blocked_trend_scores(
    items: DataFrame, stats: DataFrame, keys: Keys, disjoint: bool = False, tile: int = TILE
) -> DataFrame:
    """Trend distance and score of every ordered pair of different series per panel.

    ``items`` has ``*keys, sid`` (a bigint unique within a panel),
    ``label`` (string), the differences on the panel's period axis as ``n``
    (axis length), ``idx`` (array<int> of positions) and ``d``
    (array<double> of changes there), and, with ``disjoint``, ``members``
    (array<bigint>): pairs sharing a member are then left out, of the
    scores' statistics too.  ``stats`` has each panel's ``_mean`` and ``_sd``
    of all distances.  Returns ``*keys, label_a, label_b,
    trend_distance, score``; the distance is NULL when no period is shared.
    """
    keys = list(keys)
    cols = [*keys, "sid", "label", "n", "idx", "d"] + (["members"] if disjoint else [])
    mean, sd = F.col("_mean"), F.col("_sd")
    stats = stats.select(*keys, "_mean", F.when(~F.isnan(sd) & (sd > F.abs(mean) * F.lit(RELATIVE_SD_FLOOR)), sd).alias("_sd"))
    tiled = tiles(join_panel_values(items.select(*cols), stats, keys, "left"), keys, tile, once=True)
    packed = tile_groups(tiled, keys).applyInArrow(
        _pairs_kernel(keys, disjoint),
        f"{key_schema(items, keys)}_mean double, _sd double, _labels array<string>, _others array<string>, _distances array<double>",
    )
    panel = [*keys, "_mean", "_sd"]
    rows = packed.select(*panel, "_others", "_distances", F.posexplode("_labels").alias("_row", "label_a"))
    rows = rows.withColumn("_begin", F.col("_row") * F.size("_others"))
    pairs = rows.select(*panel, "_distances", "_begin", "label_a", F.posexplode("_others").alias("_place", "label_b"))
    pairs = pairs.select(*panel, "label_a", "label_b", F.get("_distances", F.col("_begin") + F.col("_place")).alias("_d"))
    distance = F.when(F.col("_d") != NOTHING_SHARED, F.col("_d"))
    return pairs.where(F.col("_d") != NO_PAIR).select(
        *keys, "label_a", "label_b", distance.alias("trend_distance"), ((mean - distance) / sd).alias("score")
    )


def _row_top_k(key: np.ndarray, partner: np.ndarray, k: int):
    """Per row, the columns of the k smallest keys, ties to the smaller partner.

    NaN keys are never taken.  Only entries at or below a bound on the row's
    k-th smallest key are sorted.
    Returns (rows, cols) grouped by row in rank order.
    """
    n_rows, n_cols = key.shape
    if n_rows == 0 or n_cols == 0 or k <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # The k-th smallest of the minima of some slices is no smaller than the row's k-th smallest key.
    slices = n_cols // 64
    low = np.fmin.reduce(key[:, : 64 * slices].reshape(n_rows, 64, slices), axis=1) if slices >= k else key
    last = min(k, low.shape[1]) - 1
    kth = np.partition(low, last, axis=1)[:, last]
    rows, cols = np.divmod(np.flatnonzero(key <= np.where(np.isnan(kth), np.inf, kth)[:, None]), n_cols)
    order = np.lexsort((partner[cols], key[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, np.arange(n_rows))
    pos = np.arange(rows.size) - starts[rows]
    take = pos < k
    return rows[take], cols[take]


def _top_k_kernel(keys: Keys, k: int, disjoint: bool = False):
    def kernel(tile: pa.Table) -> pa.Table:
        left, right = split_sides(tile)
        names = [*keys, "sid_a", "sid_b", "trend_distance"]
        # A tile of one block holds it once; one of two blocks ranks each for the other.
        sides = [(left, left)] if tile.column("_bi")[0] == tile.column("_bj")[0] else [(left, right), (right, left)]
        found = [key_columns(tile, keys, 0) + [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())]]
        for one, other in sides:
            if one.num_rows == 0 or other.num_rows == 0:
                continue
            a, b = _Side(one, disjoint), _Side(other, disjoint)
            for at, dist, valid, has in _gaps_by_rows(a, b):
                # Pairs sharing no period rank after every distance; invalid pairs never.
                key = dist if has is valid else np.where(has, dist, dist.dtype.type(np.inf))
                rows, cols = _row_top_k(np.where(valid, key, key.dtype.type(np.nan)), b.sid, k)
                nearest = pa.array(dist[rows, cols].astype(np.float64), mask=~has[rows, cols])
                found.append(key_columns(one, keys, len(rows)) + [pa.array(a.sid[at][rows]), pa.array(b.sid[cols]), nearest])
        return pa.concat_tables([pa.Table.from_arrays(x, names=names) for x in found])

    return kernel


def blocked_trend_top_k(
    items: DataFrame, keys: Keys, k: int, tile: int = TILE, disjoint: bool = False
) -> DataFrame:
    """Each series' k partners in its panel with the smallest trend distance.

    ``items`` has ``*keys, sid`` (a bigint unique within a panel) and the
    compacted differences ``n``, ``idx``, ``d`` (see :func:`blocked_trend_scores`),
    and, with ``disjoint``, ``members``: partners sharing a member are then
    never candidates.  Every tile keeps the best k partners of each of its
    left-side series (ties to the smaller partner id, pairs sharing no
    period last), and the union over a series' tiles holds its overall best
    k, so the result is exact.  Returns ``*keys, sid_a, sid_b,
    trend_distance`` with up to ``k * blocks`` candidates per series, for a
    final top-k.
    """
    keys = list(keys)
    items = items.select(*keys, "sid", "n", "idx", "d", *(["members"] if disjoint else []))
    return (
        tile_groups(tiles(items, keys, tile, once=True), keys)
        .applyInArrow(_top_k_kernel(keys, k, disjoint), f"{key_schema(items, keys)}sid_a long, sid_b long, trend_distance double")
    )
