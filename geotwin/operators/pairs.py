"""Pair construction: products of geographies, volumes, ratios and labels.

Pairs are built inside each panel (an equi-join on ``keys``) and never
across panels.  Unordered pairs are generated directly with
``geography_a < geography_b`` (binary string order), which needs no
de-duplication step and halves every later join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotwin.functions.expressions import safe_ratio, strict_least

Keys = Sequence[str]

GA, GB = "geography_a", "geography_b"


def _self_join(left: DataFrame, right: DataFrame, keys: Keys, cond: Column | None) -> DataFrame:
    """Join two sides of the same panel on its keys with a residual condition.

    Without keys the whole table is one panel; the right side (one row per
    geography) is then broadcast into a nested-loop join so that the pair
    product is spread over the left side's partitions.
    """
    if keys:
        on = [left[k] == right[k] for k in keys]
        if cond is not None:
            on.append(cond)
        joined = left.join(right, on, "inner")
        return joined.select(*[left[k] for k in keys], *[c for c in joined.columns if c not in keys])
    joined = left.join(F.broadcast(right), cond, "inner") if cond is not None else left.crossJoin(F.broadcast(right))
    return joined


def _sides(geos: DataFrame, keys: Keys, suffixes=("a", "b")):
    out = []
    for s in suffixes:
        out.append(geos.select(*keys, F.col("geography").alias(f"geography_{s}")))
    return out


def geo_cross(geos: DataFrame, keys: Keys = (), k: int = 2) -> DataFrame:
    """Every ordered k-tuple of geographies of a panel, repeats included (N^k rows)."""
    geos = geos.select(*keys, "geography").distinct()
    names = "abcdefghijklmnopqrstuvwxyz"[:k]
    sides = _sides(geos, keys, names)
    out = sides[0]
    for side in sides[1:]:
        out = _self_join(out, side, keys, None)
    return out


def geo_permutations(geos: DataFrame, keys: Keys = (), k: int = 2) -> DataFrame:
    """Ordered k-tuples whose members all differ: N!/(N-k)! rows per panel."""
    geos = geos.select(*keys, "geography").distinct()
    names = "abcdefghijklmnopqrstuvwxyz"[:k]
    sides = _sides(geos, keys, names)
    out = sides[0]
    for i, side in enumerate(sides[1:], start=1):
        cond = None
        for j in range(i):
            c = out[f"geography_{names[j]}"] != side[f"geography_{names[i]}"]
            cond = c if cond is None else cond & c
        out = _self_join(out, side, keys, cond)
    return out


def geo_pairs(geos: DataFrame, keys: Keys = (), order_col: str | None = None) -> DataFrame:
    """One row per unordered pair of different geographies of each panel.

    Side a is the member that sorts first: binary string order, or the
    smaller ``order_col`` when given (ties broken by name).
    """
    extra = [order_col] if order_col else []
    geos = geos.select(*keys, "geography", *extra).distinct()
    a = geos.select(*keys, F.col("geography").alias(GA), *[F.col(c).alias("_oa") for c in extra])
    b = geos.select(*keys, F.col("geography").alias(GB), *[F.col(c).alias("_ob") for c in extra])
    if order_col:
        cond = (a["_oa"] < b["_ob"]) | ((a["_oa"] == b["_ob"]) & (a[GA] < b[GB]))
    else:
        cond = a[GA] < b[GB]
    out = _self_join(a, b, keys, cond)
    return out.select(*keys, GA, GB)


def pair_volumes(pairs: DataFrame, volumes: DataFrame, keys: Keys = ()) -> DataFrame:
    """Attach each member's total volume to its pair (two left joins)."""
    va = volumes.select(*keys, F.col("geography").alias(GA), F.col("volume").alias("geography_a_volume"))
    vb = volumes.select(*keys, F.col("geography").alias(GB), F.col("volume").alias("geography_b_volume"))
    return pairs.join(va, [*keys, GA], "left").join(vb, [*keys, GB], "left").select(
        *keys, GA, GB, *[c for c in pairs.columns if c not in (*keys, GA, GB)],
        "geography_a_volume", "geography_b_volume",
    )


def pair_balance(pairs: DataFrame) -> DataFrame:
    """Add the smaller volume and the directional ratio volume a / volume b.

    Both are NULL when a volume they need is NULL; the ratio is NULL when
    volume b is 0.
    """
    return pairs.withColumns(
        {
            "min_geography_vol": strict_least("geography_a_volume", "geography_b_volume").cast("double"),
            "pair_size": safe_ratio("geography_a_volume", "geography_b_volume"),
        }
    )


def pair_label(pairs: DataFrame, sep: str = "-", name: str = "geography_combo") -> DataFrame:
    """Put a display label 'a<sep>b' first.  Labels may collide; keys never do."""
    label = F.concat(F.col(GA), F.lit(sep), F.col(GB)).alias(name)
    return pairs.select(label, *pairs.columns)


def align_pairs(panel: DataFrame, keys: Keys = (), value: str = "value") -> DataFrame:
    """Two different geographies side by side in every period both report.

    Both orders are returned with ``sq_gap = (value_a - value_b)^2``, NULL
    when either value is.  Up to N(N-1)T rows per panel.
    """
    a = panel.select(*keys, "time", F.col("geography").alias(GA), F.col(value).alias("value_a"))
    b = panel.select(*keys, "time", F.col("geography").alias(GB), F.col(value).alias("value_b"))
    j = a.join(b, [*keys, "time"], "inner").where(F.col(GA) != F.col(GB))
    gap = F.col("value_a") - F.col("value_b")
    return j.select(*keys, "time", GA, GB, "value_a", "value_b", (gap * gap).alias("sq_gap"))
