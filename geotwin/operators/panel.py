"""Panel operators: roles, totals, geographies and first differences.

A panel is a long table of ``(*keys, time, geography, value)``: one row per
period and geography of each independent panel named by ``keys`` (for
example one panel per account).  Unique, non-NULL ``(*keys, time,
geography)`` is a precondition of every distance; :func:`validate_panel`
checks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotwin.functions.expressions import strict_sum

Keys = Sequence[str]


def bind_panel(
    df: DataFrame,
    time: str = "time",
    geography: str = "geography",
    value: str = "value",
    keys: Keys = (),
    validate: bool = False,
) -> DataFrame:
    """Give three columns the panel roles ``time``, ``geography`` and ``value``.

    ``time`` is cast to bigint, ``geography`` to string and ``value`` to
    double, with NaN read as missing.  Columns may be named or given by
    position (an int, counted from 0).  With ``validate=True`` a job runs
    that raises when a key is NULL or repeated.
    """
    cols = df.columns

    def pick(c):
        return cols[c] if isinstance(c, int) else c

    v = F.col(pick(value)).cast("double")
    out = df.select(
        *[F.col(k) for k in keys],
        F.col(pick(time)).cast("bigint").alias("time"),
        F.col(pick(geography)).cast("string").alias("geography"),
        F.when(~F.isnan(v), v).alias("value"),
    )
    if validate:
        validate_panel(out, keys)
    return out


def join_panel_values(df: DataFrame, per_panel: DataFrame, keys: Keys = (), how: str = "inner") -> DataFrame:
    """Attach one row of values per panel (a single row, broadcast, when there are no keys)."""
    return df.join(per_panel, list(keys), how) if keys else df.crossJoin(F.broadcast(per_panel))


def validate_panel(panel: DataFrame, keys: Keys = ()) -> None:
    """Raise ValueError if a panel key is NULL or a cell appears twice.

    One aggregation job: cells are counted per key (with partial
    aggregation, so a hot key costs no more than any other).
    """
    key_cols = list(keys) + ["time", "geography"]
    null_key = F.lit(False)
    for k in key_cols:
        null_key = null_key | F.col(k).isNull()
    stats = (
        panel.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("n"), F.max(null_key.cast("int")).alias("null_key"))
        .agg(
            F.coalesce(F.sum((F.col("n") > 1).cast("long")), F.lit(0)).alias("repeated"),
            F.coalesce(F.sum("null_key"), F.lit(0)).alias("null_keys"),
        )
        .first()
    )
    if stats["null_keys"]:
        raise ValueError(f"panel has {stats['null_keys']} cells with a NULL key")
    if stats["repeated"]:
        raise ValueError(f"panel has {stats['repeated']} cells reported more than once")


def geo_volume(panel: DataFrame, keys: Keys = ()) -> DataFrame:
    """Total value of each geography; NULL when any of its values is NULL."""
    return panel.groupBy(*keys, "geography").agg(strict_sum("value").alias("volume"))


def distinct_geos(panel: DataFrame, keys: Keys = ()) -> DataFrame:
    """The geographies present in each panel."""
    return panel.select(*keys, "geography").distinct()


def first_difference(panel: DataFrame, keys: Keys = (), value: str = "value") -> DataFrame:
    """Add ``diff``: change from the geography's previous present period.

    Periods are ordered by ``time``; absent periods are stepped over.  The
    first period of a geography, a NULL value and the period after a NULL
    value all give 0.  The window is partitioned by series, so its size is
    bounded by the number of periods.
    """
    w = Window.partitionBy(*keys, "geography").orderBy("time")
    change = F.col(value) - F.lag(value).over(w)
    return panel.withColumn("diff", F.coalesce(change, F.lit(0.0)))


def first_periods(panel: DataFrame, keys: Keys = ()) -> DataFrame:
    """The smallest period of each panel, as ``first_time``."""
    return panel.groupBy(*keys).agg(F.min("time").alias("first_time"))


def with_trend_flag(diffs: DataFrame, keys: Keys = (), first_period=None) -> DataFrame:
    """Flag the rows that enter the trend distance as ``in_trend``.

    The panel's first period carries no change and is left out.  By default
    that is each panel's own smallest period; ``first_period`` gives a
    literal period instead (the rule that only period 1 is dropped).
    """
    if first_period is not None:
        return diffs.withColumn("in_trend", F.col("time") != F.lit(first_period))
    firsts = first_periods(diffs, keys)
    if keys:
        flagged = diffs.join(firsts, list(keys), "inner")
    else:
        flagged = diffs.crossJoin(F.broadcast(firsts))
    return flagged.withColumn("in_trend", F.col("time") != F.col("first_time")).drop("first_time")


def trend_panel(panel: DataFrame, keys: Keys = (), first_period=None) -> DataFrame:
    """First differences without the panel's first period and level column.

    A geography that starts late keeps its own first row, with diff 0.
    """
    flagged = with_trend_flag(first_difference(panel, keys), keys, first_period)
    return flagged.where("in_trend").select(*keys, "time", "geography", "diff")
