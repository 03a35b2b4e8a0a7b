"""Control groups within each account, and whether parallel pairs stay parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.operators.distances import GA, GB, relative_trend_distances
from geotwin.operators.linkage import linked_groups
from geotwin.operators.ranking import mean_rank_by
from geotwin.plans.named_panel import normalised_panel
from geotwin.session import read_table, written_once

#: Relative distance of unrelated series; members of a group are closer than that.
UNRELATED = 1.0

#: What the backtest compares between early and late weeks.
MEASURES = {"distance_correlation": "trend_distance", "relative_correlation": "relative_distance"}


def parallel_groups(panel: DataFrame, farthest: float = UNRELATED) -> DataFrame:
    """Every geography of every account with its control group: any two members move in parallel.

    A group is named after its smallest member.  Distances are relative to how
    much the series move, so large and small geographies can share a group,
    and no other account has a say in it.
    """
    pairs = relative_trend_distances(panel, ["account_id"]).where(F.col("relative_distance") < farthest)
    links = pairs.select("account_id", F.col(GA).alias("a"), F.col(GB).alias("b"), F.col("relative_distance").alias("distance"))
    groups = linked_groups(panel.select("account_id", "geography").distinct(), links, ["account_id"], "geography")
    sizes = groups.groupBy("account_id", "group").agg(F.count("*").cast("int").alias("n_members"))
    return groups.join(sizes, ["account_id", "group"]).select("account_id", "geography", F.col("group").alias("control_group"), "n_members", "max_distance")


def trend_persistence(panel: DataFrame) -> DataFrame:
    """Per account, how well the pair distances of its early weeks foretell those of its late ones.

    The weeks that an account reports are cut in the middle, and each half is
    scored as a panel of its own.  Both columns are rank correlations over the
    pairs that move in both halves, equal values sharing their mean rank; the
    second one takes distances relative to the size of the movement.  NULL
    where all pairs of a half are equal.  Accounts without such pairs have no
    row.
    """
    weeks = F.array_sort(F.collect_set("time"))
    middle = panel.groupBy("account_id").agg(weeks.alias("_w")).select("account_id", F.expr("_w[size(_w) div 2]").alias("_middle"))
    halves = panel.join(middle, "account_id").select("account_id", (F.col("time") >= F.col("_middle")).cast("int").alias("late"), "time", "geography", "value")
    pairs = relative_trend_distances(halves, ["account_id", "late"]).where("movement > 0")
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(c).alias("value")) for name, c in MEASURES.items()]))
    both = pairs.groupBy("account_id", GA, GB).agg(F.collect_list(F.struct("late", *MEASURES.values())).alias("_h")).where("size(_h) = 2")
    long = both.select("account_id", GA, GB, F.explode("_h").alias("_h")).select("account_id", GA, GB, "_h.*")
    long = written_once(long.select("account_id", GA, GB, "late", values.alias("_v")).select("account_id", GA, GB, "late", "_v.*"), "halves")
    ranked = mean_rank_by(long, ["account_id", "measure", "late"], "value", "rank")
    sides = [F.max(F.when(F.col("late") == k, F.col("rank"))).alias(c) for k, c in enumerate(("early", "late"))]
    matched = ranked.groupBy("account_id", "measure", GA, GB).agg(*sides)
    correlation = F.try_divide(F.covar_pop("early", "late"), F.stddev_pop("early") * F.stddev_pop("late"))
    found = matched.groupBy("account_id", "measure").agg(F.count("*").alias("n_pairs"), correlation.alias("r"))
    by_measure = [F.max(F.when(F.col("measure") == name, F.col("r"))).alias(name) for name in MEASURES]
    return found.groupBy("account_id").agg(F.max("n_pairs").alias("n_pairs"), *by_measure)


def account_control_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control groups of every account's leads panel."""
    return parallel_groups(written_once(normalised_panel(read_table(spark, source_dir, "account_weeks")), "panel"))


def parallelism_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the parallel pairs of each account's leads panel stay parallel."""
    return trend_persistence(written_once(normalised_panel(read_table(spark, source_dir, "account_weeks")), "panel"))
