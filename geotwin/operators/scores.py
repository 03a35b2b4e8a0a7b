"""Scores: negated z-scores of the pair distances, and the pair score table.

A score is ``(mean - d) / sd`` over all ordered pairs of a panel with a
non-NULL distance ``d``, using the sample standard deviation; higher means a
closer match and the value is unbounded.  It is NULL when ``d`` is NULL or
the standard deviation is 0 or undefined.

Distances are computed once per unordered pair.  The ordered set holds each
value twice, which leaves the mean unchanged; over ``m`` unordered values the
ordered sample SD is ``stddev_pop * sqrt(2m / (2m - 1))``.  Statistics are a
per-panel aggregate (with partial aggregation, so a hot panel is not sent to
one task) joined back on the panel keys.  Since both read the distances, these
are written to the session's work folder first and never computed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotwin.functions.expressions import RELATIVE_SD_FLOOR, round_score
from geotwin.operators.distances import GA, GB, pair_distances
from geotwin.operators.pairs import pair_balance, pair_label
from geotwin.operators.panel import bind_panel
from geotwin.session import written_once

Keys = Sequence[str]


def add_zscores(
    df: DataFrame,
    columns: dict[str, str],
    keys: Keys = (),
    ordered: bool = True,
    digits: int | None = None,
) -> DataFrame:
    """Add a negated z-score column for each ``{source: target}`` in ``columns``.

    ``ordered=True`` means ``df`` already holds both directions of every
    pair; ``ordered=False`` means one row stands for both directions.
    """
    aggs = []
    for i, src in enumerate(columns):
        aggs += [
            F.count(src).alias(f"_n{i}"),
            F.avg(src).alias(f"_m{i}"),
            (F.stddev_samp(src) if ordered else F.stddev_pop(src)).alias(f"_s{i}"),
        ]
    df = written_once(df, "distances")
    stats = df.groupBy(*keys).agg(*aggs)
    joined = df.join(stats, list(keys), "left") if keys else df.crossJoin(F.broadcast(stats))
    new = {}
    for i, (src, dst) in enumerate(columns.items()):
        n, mean, sd = F.col(f"_n{i}"), F.col(f"_m{i}"), F.col(f"_s{i}")
        if not ordered:
            sd = sd * F.sqrt(F.try_divide(2.0 * n, 2.0 * n - 1.0))
        usable = sd > F.abs(mean) * F.lit(RELATIVE_SD_FLOOR)
        z = F.when(usable, F.try_divide(mean - F.col(src), sd))
        new[dst] = round_score(z, digits)
    return joined.withColumns(new).drop(*[c for c in stats.columns if c not in keys])


def standardize(
    df: DataFrame, col: str, keys: Keys = (), ordered: bool = True, out: str | None = None, digits: int | None = None
) -> DataFrame:
    """Negated z-score of ``col`` within each panel (replaces it unless ``out``)."""
    return add_zscores(df, {col: out or col}, keys, ordered, digits)


def pair_scores(
    panel: DataFrame,
    keys: Keys = (),
    first_period=None,
    digits: int | None = None,
    time: str | int = "time",
    geography: str | int = "geography",
    value: str | int = "value",
) -> DataFrame:
    """The pair score table: one row per unordered pair of each panel.

    ``time``, ``geography`` and ``value`` name the columns with those roles,
    or give their positions, so any long table can be scored as it is.
    Columns: ``*keys, geography_combo, geography_a, geography_b,
    geography_a_volume, geography_b_volume, min_geography_vol, pair_size,
    vol_diff_metric, parallelism_metric``.  Pairs with no shared period
    stay, with NULL scores.  Filters applied afterwards do not change the
    scores, which are relative to all pairs of the panel.
    """
    panel = bind_panel(panel, time, geography, value, keys)
    dist = pair_distances(panel, keys, first_period, volumes=True)
    scored = add_zscores(
        dist, {"level_distance": "vol_diff_metric", "trend_distance": "parallelism_metric"}, keys, False, digits
    )
    out = pair_label(pair_balance(scored))
    return out.select(
        *keys,
        "geography_combo",
        GA,
        GB,
        "geography_a_volume",
        "geography_b_volume",
        "min_geography_vol",
        "pair_size",
        "vol_diff_metric",
        "parallelism_metric",
    )


def level_score(panel: DataFrame, keys: Keys = (), digits: int | None = None, **kw) -> DataFrame:
    """``vol_diff_metric`` of every unordered pair."""
    dist = pair_distances(panel, keys, ordered=False, **kw)
    z = add_zscores(dist, {"level_distance": "vol_diff_metric"}, keys, False, digits)
    return z.select(*keys, GA, GB, "vol_diff_metric")


def parallelism_score(
    panel: DataFrame, keys: Keys = (), first_period=None, digits: int | None = None, **kw
) -> DataFrame:
    """``parallelism_metric`` of every unordered pair."""
    dist = pair_distances(panel, keys, first_period=first_period, ordered=False, **kw)
    z = add_zscores(dist, {"trend_distance": "parallelism_metric"}, keys, False, digits)
    return z.select(*keys, GA, GB, "parallelism_metric")
