"""Joins of rows with what was found out about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys of at least one row in so many are joined without a shuffle; there are at most so many of them.
HOT_KEYS = 1000


def content_key(text: Column) -> Column:
    """With the row's id, names a row by its text; rows equal in both have equal findings."""
    return F.xxhash64(F.coalesce(text, F.lit("")), F.coalesce(F.length(text), F.lit(-1)))


def attach(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join on ``doc_id`` (null matches null) and ``content``; ``findings`` has one row for each pair."""
    found = findings.withColumnRenamed("doc_id", "found_id").withColumnRenamed("content", "found_content")
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["found_id"]) & (rows["content"] == found["found_content"]), "left")
    return joined.drop("found_id", "found_content")


def join_evenly(rows: DataFrame, lookup: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Inner join on ``key`` that no task does for a key with many rows.

    ``lookup`` has one row for each key and in ``n`` the number of ``rows``
    with that key; ``n_rows`` is their sum, or less by a small factor.
    """
    often = F.broadcast(lookup.filter(F.col("n") * HOT_KEYS >= n_rows).drop("n"))
    seldom = lookup.filter(F.col("n") * HOT_KEYS < n_rows).drop("n")
    return rows.join(often, key).unionByName(rows.join(often.select(key), key, "left_anti").join(seldom, key))
