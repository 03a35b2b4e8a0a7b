"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geotwin.session import work_dir


class WorkTables:
    """Writes tables to a new folder under ``spark.checkpoint.dir`` and reads them back.

    Reading back cuts the lineage, so a lost executor costs the running step
    only.  The folder stays, since results are read from it lazily; it can go
    once the caller has stored them.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = work_dir(spark, f"{purpose}-{uuid.uuid4().hex}")
        self.written = 0

    def _next_path(self) -> str:
        self.written += 1
        return f"{self.folder}/{self.written}"

    def store(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write and reread a table, in one folder for each value of ``by`` (few values, whole numbers or text)."""
        path = self._next_path()
        df.write.parquet(path, partitionBy=by)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_sorted(self, df: DataFrame, key: str) -> DataFrame:
        """Write and reread a table in buckets sorted by ``key``, as many as a shuffle has partitions.

        Joins on ``key`` of such tables don't shuffle them.  The catalog entry
        that buckets need is dropped at once; the files stay.
        """
        name = f"work_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(name, format="parquet", path=self._next_path())
        table = self.spark.table(name)
        self.spark.sql(f"drop table {name}")
        return table
