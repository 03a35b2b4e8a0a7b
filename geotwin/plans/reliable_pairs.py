"""Market pairs that run parallel in account after account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.operators.panel import bind_panel
from geotwin.operators.scores import parallelism_score
from geotwin.plans.account_quality import normal_form
from geotwin.session import read_table


def market_cells(account_weeks: DataFrame, markets: DataFrame, metric: str = "leads") -> DataFrame:
    """The latest value of each account, week and market, however the account spells the market's name.

    Names are compared trimmed, with single spaces, in Unicode's composed form
    and in lower case.  Spellings are few, so each is normalised once and the
    reports are joined with the matches.
    """
    rows = account_weeks.where((F.col("metric") == metric) & F.col("geography").isNotNull())
    spellings = rows.select("geography").distinct().withColumn("_name", normal_form("geography"))
    names = markets.select("market_id", normal_form("market_name").alias("_name"))
    placed = rows.join(spellings.join(names, "_name").select("geography", "market_id"), "geography")
    latest = F.max_by(F.struct("value"), F.struct("reported_at", "report_id"))
    return placed.groupBy("account_id", "week", "market_id").agg(latest.alias("_w")).select("account_id", "week", "market_id", "_w.value")


def pairs_over_accounts(cells: DataFrame) -> DataFrame:
    """How parallel every two markets run over all accounts that report both.

    An account's score of a pair is relative to all its pairs, so accounts of
    any size weigh the same.  ``n_accounts`` have a score for the pair,
    ``mean_score`` is their mean and ``parallel_share`` the share above 0.
    """
    panel = bind_panel(cells, "week", "market_id", "value", keys=["account_id"])
    scores = parallelism_score(panel, ["account_id"]).where("parallelism_metric is not null")
    a, b = F.col("geography_a").cast("long"), F.col("geography_b").cast("long")
    return scores.groupBy(F.least(a, b).alias("market_a"), F.greatest(a, b).alias("market_b")).agg(
        F.count("*").alias("n_accounts"), F.avg("parallelism_metric").alias("mean_score"), F.avg((F.col("parallelism_metric") > 0).cast("double")).alias("parallel_share")
    )


def reliable_market_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of markets that accounts report together, with the scores over those accounts."""
    return pairs_over_accounts(market_cells(read_table(spark, source_dir, "account_weeks"), read_table(spark, source_dir, "markets")))
