"""Building account panels from reported cells.

``account_weeks`` holds one row per reported cell of (account, study week,
geography, metric).  Cells may be revised (reported again later with
another value; the latest report wins, ties to the larger ``report_id``)
or re-sent unchanged, and a few rows lack a geography.  Geographies are
matched exactly as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotwin.operators.panel import bind_panel

CELL = ["account_id", "week", "geography", "metric"]



def _revision():
    """Revision order of the reports of one cell: later report time, then larger id."""
    return F.struct("reported_at", "report_id")


def latest_cells(account_weeks: DataFrame, metric: str | None = None) -> DataFrame:
    """The current state of every cell: its latest report (NULL geographies dropped).

    One aggregation with ``max_by`` on the revision order, so revisions are
    reduced map-side before the shuffle.  ``metric=None`` keeps all metrics.
    """
    rows = account_weeks.where(F.col("geography").isNotNull())
    if metric is not None:
        rows = rows.where(F.col("metric") == F.lit(metric))
    latest = F.max_by(F.struct("value", "report_id", "reported_at"), _revision())
    return rows.groupBy(*CELL).agg(latest.alias("_w")).select(
        *CELL, "_w.value", "_w.report_id", "_w.reported_at"
    )


def account_panel(account_weeks: DataFrame, metric: str = "leads") -> DataFrame:
    """The panels of one metric: ``(account_id, time, geography, value)``."""
    cells = latest_cells(account_weeks, metric)
    return bind_panel(cells, "week", "geography", "value", keys=["account_id"])


def rejected_reports(account_weeks: DataFrame) -> DataFrame:
    """Quarantine: every report the panels do not use, with the reason.

    ``null_geography`` when the geography is missing, otherwise
    ``superseded`` when a later revision of the same cell exists.  The
    window is partitioned by cell, so each group holds one cell's reports.
    """
    w = Window.partitionBy(*CELL).orderBy(F.col("reported_at").desc(), F.col("report_id").desc())
    placed = account_weeks.where(F.col("geography").isNotNull()).withColumn("_rank", F.row_number().over(w))
    superseded = placed.where(F.col("_rank") > 1).select(
        "report_id", "account_id", F.lit("superseded").alias("reason")
    )
    null_geo = account_weeks.where(F.col("geography").isNull()).select(
        "report_id", "account_id", F.lit("null_geography").alias("reason")
    )
    return null_geo.unionByName(superseded)
