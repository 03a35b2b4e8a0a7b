"""Jobs over the account panels: every step of pair scoring, as its own table.

Each job takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` and returns a lazy DataFrame.  All accounts are scored in one
job, each as its own panel keyed by ``account_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.operators import pairs as P
from geotwin.operators import panel as PN
from geotwin.operators.distances import GA, GB, mirror_pairs, pair_distances
from geotwin.operators.scores import add_zscores, pair_scores
from geotwin.plans.account_panel import account_panel, rejected_reports
from geotwin.session import read_table
from geotwin.sources.result_table import ResultTable

KEYS = ["account_id"]

# Scores are reported to this many decimal places.
SCORE_DIGITS = 6


def _panel(spark: SparkSession, source_dir: str, metric: str = "leads") -> DataFrame:
    """The deduplicated panel, read anew by each query, so that a replaced source file counts at once."""
    return account_panel(read_table(spark, source_dir, "account_weeks"), metric)


def _week(df: DataFrame) -> DataFrame:
    return df.withColumn("time", F.col("time").cast("int")).withColumnRenamed("time", "week")


def leads_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leads panels with their roles bound and typed; validated first."""
    panel = _panel(spark, source_dir)
    PN.validate_panel(panel, KEYS)
    return panel


def geography_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total leads of every geography of every account panel."""
    return PN.geo_volume(_panel(spark, source_dir), KEYS)


def panel_geographies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The geographies present in each account panel."""
    return PN.distinct_geos(_panel(spark, source_dir), KEYS)


def geography_cross(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ordered pairs of an account's geographies, each with itself included."""
    return P.geo_cross(PN.distinct_geos(_panel(spark, source_dir), KEYS), KEYS)


def geography_permutations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ordered pairs of two different geographies of an account."""
    return P.geo_permutations(PN.distinct_geos(_panel(spark, source_dir), KEYS), KEYS)


def geography_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unordered pair of an account once, smaller name first."""
    return P.geo_pairs(PN.distinct_geos(_panel(spark, source_dir), KEYS), KEYS)


def _pair_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    panel = _panel(spark, source_dir)
    pairs = P.geo_pairs(PN.distinct_geos(panel, KEYS), KEYS)
    vols = PN.geo_volume(panel, KEYS).withColumn("volume", F.col("volume").cast("double"))
    return P.pair_volumes(pairs, vols, KEYS)


def pair_volume_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unordered pair with both members' total volumes."""
    return _pair_volumes(spark, source_dir)


def pair_balance_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smaller volume and directional ratio a / b of each unordered pair."""
    return P.pair_balance(_pair_volumes(spark, source_dir)).select(*KEYS, GA, GB, "min_geography_vol", "pair_size")


def pair_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display label 'a-b' of each unordered pair; colliding labels stay separate rows."""
    pairs = P.geo_pairs(PN.distinct_geos(_panel(spark, source_dir), KEYS), KEYS)
    return P.pair_label(pairs).select(*KEYS, "geography_combo", GA, GB)


def aligned_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two different geographies side by side in every week both report."""
    return _week(P.align_pairs(_panel(spark, source_dir), KEYS))


def weekly_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-on-week change of every geography's series, 0 where undefined."""
    d = PN.first_difference(_panel(spark, source_dir), KEYS)
    return _week(d).select(*KEYS, "week", "geography", "value", "diff")


def trend_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """First differences without each account's first week."""
    return _week(PN.trend_panel(_panel(spark, source_dir), KEYS)).select(*KEYS, "week", "geography", "diff")


def level_zscores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negated z-score of every ordered pair's level distance within its account."""
    d = pair_distances(_panel(spark, source_dir), KEYS)
    z = add_zscores(d, {"level_distance": "z"}, KEYS, ordered=False, digits=SCORE_DIGITS)
    return mirror_pairs(z.select(*KEYS, GA, GB, "level_distance", "z"))


def level_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level distance of every ordered pair over the weeks both report."""
    d = pair_distances(_panel(spark, source_dir), KEYS, ordered=True)
    return d.select(*KEYS, GA, GB, "level_distance", F.col("level_periods").alias("n_periods"))


def trend_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend distance of every ordered pair, without each account's first week."""
    d = pair_distances(_panel(spark, source_dir), KEYS, ordered=True)
    return d.select(*KEYS, GA, GB, "trend_distance", F.col("trend_periods").alias("n_periods"))


def level_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level-closeness score of each unordered pair."""
    return account_pair_scores(spark, source_dir).select(*KEYS, GA, GB, "vol_diff_metric")


def parallelism_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parallel-trend score of each unordered pair."""
    return account_pair_scores(spark, source_dir).select(*KEYS, GA, GB, "parallelism_metric")


def score_accounts(panel: DataFrame, first_period=None, digits: int | None = SCORE_DIGITS) -> DataFrame:
    """The pair score table of every account panel."""
    return pair_scores(panel, KEYS, first_period=first_period, digits=digits)


def account_pair_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every pair of every account's leads panel."""
    return score_accounts(_panel(spark, source_dir))


def visits_pair_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account pair score table on the visits metric."""
    return score_accounts(_panel(spark, source_dir, "visits"))


def pair_scores_week_one_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair scores that leave only week number 1 out of the trend distance."""
    return score_accounts(_panel(spark, source_dir), first_period=1)


def write_account_scores(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Write the pair scores of all accounts, and the reports they don't use, as result tables by account.

    A rerun replaces both, so an account without usable reports has no scores left.
    """
    rejected = rejected_reports(read_table(spark, source_dir, "account_weeks"))
    ResultTable(spark, f"{out_dir}/rejected_reports", "account_id").replace(rejected)
    ResultTable(spark, f"{out_dir}/account_scores", "account_id").replace(account_pair_scores(spark, source_dir))
