"""Approximate nearest neighbours by largest inner product.

Vectors are turned by fast pseudo-rotations (random signs and a Hadamard
transform, three times) and assigned to the nearest signed axis.  Each table
has a rotation of its own.  A query looks into the buckets of its nearest few
axes in every table, and what it finds there is ranked by the exact product.

Buckets tell directions only, so vectors are first parted into bands of similar
length, each with buckets of its own.  Where a query finds too few in a band's
buckets, it is multiplied with the whole band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geotwin.llm.storage import WorkTables

TABLES = 16
#: Buckets that a query looks into in each table.
PROBES = 6
NEIGHBOURS = 20
#: Most vectors and most queries that one task multiplies at once; larger buckets are split.
PART_VECTORS, PART_QUERIES = 4096, 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths; the width is a power of 2."""
    n, width, step = len(x), x.shape[1], 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        step *= 2
    return x.reshape(n, width) / np.sqrt(width)


def axis_scores(x: np.ndarray, table: int) -> np.ndarray:
    """How near each row is to every signed axis of a table: first the positive ones, then the negative ones."""
    width = 1 << (x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    return np.concatenate([x, -x], axis=1)


def _placer(probes: int, tables: int, stride: int):
    """Rows (bucket, id, vector) for the nearest ``probes`` axes in every table of every band in a row's ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                x = part.column(1).flatten().to_numpy().astype(np.float64).reshape(len(part), -1)
                bands = part.column(2).flatten().to_numpy().reshape(len(part), -1)
                unit = x / np.linalg.norm(x, axis=1)[:, None]
                for table in range(tables):
                    scores = axis_scores(unit, table)
                    nearest = min(probes, scores.shape[1])
                    axes = np.argpartition(-scores, nearest - 1, axis=1)[:, :nearest]
                    rows = pa.array(np.repeat(np.arange(len(part)), nearest))
                    for band in bands.T:
                        buckets = axes + (band[:, None] * tables + table) * stride
                        yield pa.record_batch([pa.array(buckets.ravel(), pa.int64()), part.column(0).take(rows), part.column(1).take(rows)], names=["bucket", "id", "vector"])

    return run


def _ranker(k: int):
    def run(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(left) and len(right):
            queries, vectors = (t.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(t), -1) for t in (left, right))
            query_ids, ids = left.column("id").to_numpy(), right.column("id").to_numpy()
            products = queries @ vectors.T
            products[query_ids[:, None] == ids] = -np.inf
            if len(ids) > k:
                least = np.partition(products, len(ids) - k, axis=1)[:, len(ids) - k]
            else:
                least = np.full(len(queries), -np.finfo(float).max)
            # The fast product may differ in its last digits between equal vectors, so near ties stay in and are summed anew.
            q, v = np.nonzero((products >= (least - 1e-9 * np.abs(least))[:, None]) & np.isfinite(products))
            exact = np.concatenate([(queries[q[i : i + 65536]] * vectors[v[i : i + 65536]]).sum(1) for i in range(0, len(q), 65536)] or [np.zeros(0)])
            order = np.lexsort((ids[v], -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < k
            found = [query_ids[q[keep]], ids[v[keep]], exact[keep]]
        bucket = np.full(len(found[0]), key[0].as_py())
        return pa.table({"bucket": pa.array(bucket, pa.int64()), "query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": found[2]})

    return run


def _search(asked: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest products of each query in each part of its buckets; both tables have rows (bucket, id, vector)."""

    def parts(df: DataFrame, size: int, name: str) -> DataFrame:
        # One row for each bucket: twice the width for every table of a band.
        return F.broadcast(df.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name)))

    vector_parts, query_parts = parts(placed, PART_VECTORS, "v_parts"), parts(asked, PART_QUERIES, "q_parts")

    def tiled(df: DataFrame, own: str, other: str) -> DataFrame:
        df = df.join(vector_parts, "bucket").join(query_parts, "bucket")
        return df.withColumn(own[0], F.pmod(F.xxhash64("id"), F.col(own)).cast("int")).withColumn(other[0], F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("bucket", "v", "q", "id", "vector")

    return (
        tiled(asked, "q_parts", "v_parts").groupBy("bucket", "v", "q")
        .cogroup(tiled(placed, "v_parts", "q_parts").groupBy("bucket", "v", "q"))
        .applyInArrow(_ranker(k), "bucket long, query_id long, vec_id long, score double")
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner product.

    ``queries`` has the columns of ``vectors``; ids are integers.  A query
    never finds the vector of its own id.  Ties go to the smaller id.  Vectors
    that are null, zero, of another length than most queries' first one, or
    hold a null, NaN or infinite component take no part.  Rows that repeat an id
    are vectors of their own.  Only where fewer than ``k`` vectors take part does a
    query have fewer rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.filter(F.col(id_col).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
        return rows.select(F.col(id_col).cast("long").alias("id"), v.alias("vector"))

    vectors, queries = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    widths = vectors.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    most = widths.orderBy(F.desc("n"), "width").first()
    width, longest = (most["width"], most["longest"]) if most else (0, 1.0)
    vectors, queries = (df.filter(F.size("vector") == width) for df in (vectors, queries))
    # Lengths in a band differ by a factor of 2 at most; the margin keeps equally long vectors in one.
    vectors = vectors.withColumn("band", F.floor(F.log2(F.lit(longest * (1 + 1e-6)) / norm)).cast("long"))
    sizes = {r["band"]: r["count"] for r in vectors.groupBy("band").count().collect()}
    # Bands that one task multiplies at once need no buckets.
    hashed = [band for band, n in sizes.items() if n > PART_VECTORS]
    # Signed axes of a table.
    stride = 2 << max(width - 1, 0).bit_length()
    band_of = F.expr(f"bucket div {tables * stride}")

    def nearest_by(found: DataFrame, *keys: str) -> DataFrame:
        # Several tables may find one pair; it then has one dense rank.
        nearest = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.dense_rank().over(nearest)).filter(F.col("rank") <= k)
        return ranked.select(*keys, "rank", "vec_id", "score").distinct()

    whole = vectors.select((F.col("band") * tables * stride).alias("bucket"), "id", "vector")

    def listed(bands: Iterable[int]) -> Column:
        return F.array(*map(F.lit, bands)).cast("array<long>")

    asked = queries.select(F.explode(listed(sizes)).alias("band"), "id", "vector")
    found = None
    if hashed:
        rows = f"bucket long, id long, vector {vectors.schema['vector'].dataType.simpleString()}"
        placed = vectors.filter(F.col("band").isin(*hashed)).select("id", "vector", F.array("band")).mapInArrow(_placer(1, tables, stride), rows)
        probed = queries.select("id", "vector", listed(hashed)).mapInArrow(_placer(probes, tables, stride), rows)
        found = nearest_by(_search(probed, placed, k).withColumn("band", band_of), "query_id", "band")
        found = WorkTables(vectors.sparkSession, "nearest-neighbours").store(found)
        served = found.groupBy(F.col("query_id").alias("id"), "band").agg(F.count("*").alias("n")).filter(F.col("n") >= k)
        asked = asked.join(served, ["id", "band"], "left_anti")
    rest = _search(asked.select((F.col("band") * tables * stride).alias("bucket"), "id", "vector"), whole, k).drop("bucket")
    return nearest_by(rest if found is None else rest.unionByName(found.select(rest.columns)), "query_id")
