"""Account panels in which every spelling of a name means the same geography."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotwin.operators.panel import bind_panel
from geotwin.plans.account_quality import normal_form


def normalised_panel(account_weeks: DataFrame, metric: str = "leads") -> DataFrame:
    """``account_id, time, geography, value`` with the latest report of each cell.

    Names are trimmed, with single spaces, in Unicode's composed form and in
    lower case.  Each distinct spelling is normalised once.  Reports without a
    geography are left out; at equal times the larger ``report_id`` wins.
    """
    rows = account_weeks.where((F.col("metric") == metric) & F.col("geography").isNotNull())
    spellings = rows.select("geography").distinct().withColumn("_name", normal_form("geography"))
    latest = F.max_by(F.struct("value"), F.struct("reported_at", "report_id"))
    cells = rows.join(spellings, "geography").groupBy("account_id", "week", "_name").agg(latest.alias("_w"))
    return bind_panel(cells.select("account_id", "week", "_name", "_w.value"), "week", "_name", "value", keys=["account_id"])
