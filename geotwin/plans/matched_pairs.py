"""Matched pairs of postal areas for a geo test: the most parallel areas of each market, one of each treated.

The rule takes the closest two areas of a market, sets them aside and goes on.
Two areas that are each other's closest would be taken together whatever comes
before them, so all such pairs are taken at once.  Each area keeps a list of
its closest partners; only when a list is used up are distances looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.operators.arrays import difference_points
from geotwin.operators.blocked import TILE, blocked_trend_top_k
from geotwin.operators.panel import bind_panel
from geotwin.operators.ranking import sum_before, top_k_by
from geotwin.plans.events import area_week_leads
from geotwin.session import read_table, written_once

#: Closest partners that an area keeps in mind.
PARTNERS = 10

PAIR = ["market_id", "area_a", "area_b", "trend_distance"]


def _equal_series(vectors: DataFrame) -> DataFrame:
    """Pairs of areas with the same changes, next to each other by id; such areas may be very many."""
    same = vectors.select("market_id", "sid", F.sha2(F.array_join(F.col("d").cast("array<string>"), ","), 256).alias("_same"))
    placed = sum_before(same, ["market_id", "_same"], ["sid"], F.lit(1), "_before")
    twos = placed.groupBy("market_id", "_same", F.expr("_before div 2")).agg(F.min("sid").alias("area_a"), F.max("sid").alias("area_b"), F.count("*").alias("_n"))
    return twos.where("_n = 2").select("market_id", "area_a", "area_b", F.lit(0.0).alias("trend_distance"))


def _without(rows: DataFrame, taken: DataFrame, columns: list[str]) -> DataFrame:
    """Rows none of whose ``columns`` names an area of a taken pair."""
    gone = taken.select(F.explode(F.array("area_a", "area_b")).alias("_gone"))
    for c in columns:
        rows = rows.join(gone, F.col(c) == F.col("_gone"), "left_anti")
    return rows


def matched_pairs(area_panel: DataFrame, partners: int = PARTNERS, tile: int = TILE) -> DataFrame:
    """Pairs of areas of each market, numbered in the order that they are taken in.

    ``area_panel`` has ``market_id, week, area_id, leads`` for every area and
    week.  The distance of two areas sums up the squared gaps between their
    weekly changes; ties go to the smaller ``area_a``, then ``area_b``.  An odd
    number of areas leaves one out.  ``test_area_id`` is the one to treat,
    chosen by a hash of both ids: an even chance, and the same in every run.
    No market is gathered in one task.
    """
    panel = bind_panel(area_panel, "week", "area_id", "leads", keys=["market_id"])
    vectors = difference_points(panel, ["market_id"]).select("market_id", F.col("geography").cast("long").alias("sid"), "n", "idx", "d")
    vectors = written_once(vectors, "areas")
    found = [written_once(_equal_series(vectors), "pairs")]
    left = written_once(_without(vectors, found[0], ["sid"]), "areas")
    while True:
        nearest = blocked_trend_top_k(left, ["market_id"], partners, tile)
        nearest = written_once(top_k_by(nearest, ["market_id", "sid_a"], [F.col("trend_distance"), F.col("sid_b")], partners), "partners")
        if nearest.isEmpty():
            break
        round_pairs = []
        while True:
            # A list that still has an entry has the area's true closest partner first.
            best = nearest.groupBy("market_id", "sid_a").agg(F.min(F.struct("trend_distance", "sid_b")).alias("b"))
            best = best.select("market_id", "sid_a", "b.sid_b", "b.trend_distance")
            back = best.select(F.col("sid_a").alias("sid_b"), F.col("sid_b").alias("sid_a"))
            pairs = best.where("sid_a < sid_b").join(back, ["sid_a", "sid_b"]).select("market_id", F.col("sid_a").alias("area_a"), F.col("sid_b").alias("area_b"), "trend_distance")
            pairs = written_once(pairs, "pairs")
            if pairs.isEmpty():
                break
            round_pairs.append(pairs)
            nearest = written_once(_without(nearest, pairs, ["sid_a", "sid_b"]), "partners")
        found += round_pairs
        left = written_once(_without(left, _together(round_pairs), ["sid"]), "areas")
    numbered = sum_before(_together(found), ["market_id"], ["trend_distance", "area_a", "area_b"], F.lit(1), "_before")
    return numbered.select(
        "market_id",
        (F.col("_before") + 1).cast("int").alias("pair_no"),
        "area_a",
        "area_b",
        "trend_distance",
        F.when(F.xxhash64("area_a", "area_b") % 2 == 0, F.col("area_a")).otherwise(F.col("area_b")).alias("test_area_id"),
    )


def _together(pairs: list[DataFrame]) -> DataFrame:
    rows = pairs[0].select(PAIR)
    for more in pairs[1:]:
        rows = rows.unionByName(more.select(PAIR))
    return rows


def matched_pair_design(spark: SparkSession, source_dir: str) -> DataFrame:
    """A matched-pair geo test over the postal areas of every market."""
    panel = area_week_leads(read_table(spark, source_dir, "lead_events"), read_table(spark, source_dir, "postal_areas"))
    return matched_pairs(panel.select("market_id", "week", "area_id", "leads"))
