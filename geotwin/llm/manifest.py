"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are ranked within their tree, and every node carries the interval of leaf
ranks that it covers.  A node's ancestor on the next level is found by joining
on the level's bucket of ranks and on containment; the parts of the ancestor's
interval that lie outside the node's own are its siblings.  The roots of the
trees are the leaves of one more tree, whose root stands for the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotwin.llm.storage import WorkTables

#: Nodes of a run that share a parent.
FAN_OUT = 8


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; ``-`` for null.

    Numbers are written in decimal.  The byte counts keep values apart, so no
    two different rows are hashed from the same text.
    """
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _ranked(leaves: DataFrame, tables: WorkTables) -> DataFrame:
    """``leaves`` with ``__first`` and ``__last``, the rank in its ``__tree`` by ``__order``, and ``__n``, the leaves there."""
    # Written before the sort, since range partitioning reads its input twice.
    parts = tables.store(leaves).repartitionByRange("__tree", "__order", "__digest").withColumn("__part", F.spark_partition_id())
    parts = tables.store(parts)
    sizes = parts.groupBy("__tree", "__part").agg(F.count("*").alias("__size"))
    tree = Window.partitionBy("__tree")
    before = F.sum("__size").over(tree.orderBy("__part")) - F.col("__size")
    offsets = sizes.select(F.col("__tree").alias("__t"), F.col("__part").alias("__p"), before.alias("__before"), F.sum("__size").over(tree).alias("__n"))
    place = F.row_number().over(Window.partitionBy("__tree", "__part").orderBy("__order", "__digest"))
    ranked = parts.withColumn("__place", place).join(offsets, F.col("__tree").eqNullSafe(F.col("__t")) & (F.col("__part") == F.col("__p")))
    rank = F.col("__before") + F.col("__place") - 1
    return ranked.select(*leaves.columns, rank.alias("__first"), rank.alias("__last"), "__n")


def _siblings(children: Column, first: Column, last: Column) -> Column:
    """The digests of a run outside of one node's interval, before it and after it."""
    before = F.filter(children, lambda c: c["__last"] < first)
    after = F.filter(children, lambda c: c["__first"] > last)
    return F.struct(*[F.array_join(side["__digest"], "").alias(name) for name, side in (("before", before), ("after", after))])


def _grow(leaves: DataFrame, tables: WorkTables) -> DataFrame:
    """Trees over ``leaves`` (``__tree``, ``__order``, ``__digest``): each with ``__top``, the root's digest, and ``__path`` up to it."""
    nodes = ranked = tables.store(_ranked(leaves, tables))
    largest = ranked.agg(F.max("__n")).first()[0] or 0
    levels, width = [], 1  # the leaves below a node
    while width < largest:
        run = nodes.where(F.col("__n") > width).groupBy("__tree", F.expr(f"__first div {width * FAN_OUT}").alias("__bucket"))
        children = F.sort_array(F.collect_list(F.struct("__first", "__last", "__digest")))
        parents = run.agg(F.min("__first").alias("__first"), F.max("__last").alias("__last"), F.max("__n").alias("__n"), children.alias("__children"))
        parents = tables.store(parents.withColumn("__digest", F.sha2(F.array_join("__children.__digest", ""), 256)))
        levels.append((width * FAN_OUT, parents))
        nodes, width = parents, width * FAN_OUT

    # From the roots down: every node takes over its parent's path, after its own siblings.
    no_path = F.expr("cast(array() as array<struct<before:string,after:string>>)")
    paths = None
    for i in range(len(levels), -1, -1):
        here = levels[i - 1][1] if i else ranked
        if paths is None:
            paths = here.select("*", F.col("__digest").alias("__top"), no_path.alias("__path"))
            continue
        width = levels[i][0]
        above = paths.select(*[F.col(c).alias(f"{c}_up") for c in ("__tree", "__bucket", "__first", "__last", "__children", "__top", "__path")])
        inside = (F.col("__first") >= F.col("__first_up")) & (F.col("__last") <= F.col("__last_up"))
        same = F.col("__tree").eqNullSafe(F.col("__tree_up")) & (F.expr(f"__first div {width}") == F.col("__bucket_up")) & inside
        own = F.array(_siblings(F.col("__children_up"), F.col("__first"), F.col("__last")))
        # A node without a parent is the root of its tree.
        top = F.coalesce("__top_up", "__digest").alias("__top")
        path = F.when(F.col("__top_up").isNull(), no_path).otherwise(F.concat(own, F.col("__path_up"))).alias("__path")
        paths = here.join(above, same, "left").select(*here.columns, top, path)
        if i:
            paths = tables.store(paths)
    return paths


def add_proofs(rows: DataFrame, digest_col: str, tree_col: str, order_col: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``; columns so named are replaced.

    One tree is grown for each value of ``tree_col``, null included, over its
    rows by ascending ``order_col``, then digest, null first: while more than
    one node remains, every ``FAN_OUT`` consecutive ones become the SHA-256 of
    their digests as hexadecimal text.  ``subroot`` is what remains, and
    ``root`` the same for all subroots by ascending ``tree_col``.  ``path``
    lists the siblings at each level from the row up to the root, as the
    digests ``before`` and ``after`` it.  Digests aren't null.  An empty table
    has no proofs.  No tree is gathered in one task, however many rows it has.
    """
    tables = WorkTables(rows.sparkSession, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    own = F.struct(*[rows[c].alias(f"c{i}") for i, c in enumerate(kept)])
    leaves = rows.select(rows[tree_col].alias("__tree"), rows[order_col].alias("__order"), rows[digest_col].alias("__digest"), own.alias("__row"))
    proofs = _grow(leaves, tables)
    tops = proofs.where("__first = 0").select(F.lit(0).alias("__tree"), F.col("__tree").alias("__order"), F.col("__top").alias("__digest"))
    roots = _grow(tops, tables).select(F.col("__order").alias("__t"), F.col("__top").alias("root"), F.col("__path").alias("__rest"))
    joined = proofs.join(roots, proofs["__tree"].eqNullSafe(roots["__t"]))
    columns = [F.col("__row")[f"c{i}"].alias(c) for i, c in enumerate(kept)]
    return joined.select(*columns, F.col("__top").alias("subroot"), "root", F.concat("__path", "__rest").alias("path"))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to; it differs from the manifest's if the row was changed."""

    def up(below: Column, s: Column) -> Column:
        # A level without siblings hashes its one node alone.
        return F.sha2(F.concat(s["before"], below, s["after"]), 256)

    return F.aggregate(path, digest, up)
