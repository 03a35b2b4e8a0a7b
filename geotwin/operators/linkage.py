"""Groups in which every two members are close to each other.

The rule joins the two closest groups, over and over; groups are as far apart
as their two farthest members (complete linkage).  Joining others never brings
a group closer to one of two that are each other's closest.  So all such pairs
are joined at once, and the number of passes grows with the depth of the
groups, not with their number.  Every pass is a join and an aggregate over
links, so no panel is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotwin.session import written_once


def linked_groups(members: DataFrame, links: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """``members`` with ``group``, its smallest member, and ``max_distance`` between any two of the group.

    ``members`` holds ``keys`` and ``member``, each once.  ``links`` has
    ``keys, a, b, distance`` with a < b, once for every two members that may
    share a group; two without a link never do.  Ties go to the smaller ``a``,
    then ``b``.  The distance is NULL for a member that stays alone.
    """
    keys = list(keys)
    groups = members.select(*keys, member, F.col(member).alias("group"), F.lit(None).cast("double").alias("max_distance"))
    links = written_once(links.select(*keys, "a", "b", "distance"), "links")
    while not links.isEmpty():
        ends = links.select(*keys, F.explode(F.array("a", "b")).alias("_end"), F.struct("distance", "a", "b").alias("_link"))
        closest = ends.groupBy(*keys, "_end").agg(F.min("_link").alias("_link"))
        mutual = closest.groupBy(*keys, "_link").agg(F.count("*").alias("_n")).where("_n = 2").select(*keys, "_link.*")
        joined = written_once(mutual.select(*keys, F.explode(F.array("a", "b")).alias("_end"), F.col("a").alias("_to"), F.col("distance").alias("_height")), "joined")

        moved = joined.withColumnRenamed("_end", "group")
        groups = groups.join(moved, [*keys, "group"], "left").select(
            *keys, member, F.coalesce("_to", "group").alias("group"), F.coalesce("_height", "max_distance").alias("max_distance")
        )
        groups = written_once(groups, "groups")

        for end in ("a", "b"):
            links = links.join(joined.select(*keys, F.col("_end").alias(end), F.col("_to").alias(f"_{end}")), [*keys, end], "left")
        # A joined group keeps a link only where both of its halves had one.
        needed = F.when(F.col("_a").isNull(), 1).otherwise(2) * F.when(F.col("_b").isNull(), 1).otherwise(2)
        a, b = F.coalesce("_a", "a"), F.coalesce("_b", "b")
        links = links.where(a != b).groupBy(*keys, F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        links = links.agg(F.max("distance").alias("distance"), F.count("*").alias("_n"), F.max(needed).alias("_needed")).where("_n = _needed")
        links = written_once(links.select(*keys, "a", "b", "distance"), "links")
    return groups
