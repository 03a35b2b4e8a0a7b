"""Pair scores over rolling windows of periods.

Choosing a control before a test starts means judging pairs on the weeks
just before the start, not on the whole history.  Scoring every window as a
separate panel would repeat the self-join once per window.  Here the pair
self-join runs once, giving each pair's squared level and trend gaps per
period, and range windows over each pair's periods sum them for every
window end at once.  A window partition holds one pair's periods, so its
size is bounded by the length of the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotwin.operators.distances import GA, GB
from geotwin.operators.panel import first_difference
from geotwin.operators.scores import add_zscores

Keys = Sequence[str]


def rolling_pair_scores(panel: DataFrame, keys: Keys = (), window: int = 26, digits: int | None = None) -> DataFrame:
    """Pair scores of every window of ``window`` consecutive periods.

    ``panel`` is a bound panel (``*keys, time, geography, value``) that is
    complete: every geography has every period, with no missing value, as
    in a zero-filled weekly panel.  For a window ending at period ``e``, the
    level distance sums ``(a - b)^2`` over periods ``e - window + 1 .. e``
    and the trend distance sums ``(Δa - Δb)^2`` over ``e - window + 2 ..
    e``, which is exactly the pair score table of the panel cut to that
    window (its first period carries no change).  Scores are standardised
    over the pairs of each panel and window.  ``start_time`` is ``e + 1``,
    the first period after the window: the candidate start of a test whose
    pre-period the window is.  Returns ``*keys, start_time, geography_a,
    geography_b, level_distance, trend_distance, vol_diff_metric,
    parallelism_metric``.
    """
    if window < 2:
        raise ValueError("a window needs at least two periods")
    keys = list(keys)
    d = first_difference(panel, keys)
    a = d.select(*keys, "time", F.col("geography").alias(GA), F.col("value").alias("_va"), F.col("diff").alias("_da"))
    b = d.select(*keys, "time", F.col("geography").alias(GB), F.col("value").alias("_vb"), F.col("diff").alias("_db"))
    gaps = (
        a.join(b, [*keys, "time"])
        .where(F.col(GA) < F.col(GB))
        .select(
            *keys,
            "time",
            GA,
            GB,
            ((F.col("_va") - F.col("_vb")) ** 2).alias("_g"),
            ((F.col("_da") - F.col("_db")) ** 2).alias("_h"),
        )
    )
    per_pair = Window.partitionBy(*keys, GA, GB).orderBy("time")
    first = panel.groupBy(*keys).agg(F.min("time").alias("_first"))
    rolled = gaps.select(
        *keys,
        "time",
        GA,
        GB,
        F.sum("_g").over(per_pair.rangeBetween(-(window - 1), 0)).alias("level_distance"),
        F.sum("_h").over(per_pair.rangeBetween(-(window - 2), 0)).alias("trend_distance"),
    )
    rolled = (rolled.join(first, keys) if keys else rolled.crossJoin(F.broadcast(first))).where(
        F.col("time") >= F.col("_first") + (window - 1)
    )
    rolled = rolled.select(*keys, (F.col("time") + 1).alias("start_time"), GA, GB, "level_distance", "trend_distance")
    return add_zscores(
        rolled,
        {"level_distance": "vol_diff_metric", "trend_distance": "parallelism_metric"},
        [*keys, "start_time"],
        ordered=False,
        digits=digits,
    )
