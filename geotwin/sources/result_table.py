"""Result tables in parts that a rerun replaces, and drops where it has no result any more.

Every run writes its rows to a folder of its own.  Which runs' parts are
current stands in a list of versions, and a run counts from the moment that its
version is added there, as one file.  So readers see all of a run or nothing,
a stopped write changes nothing, and a run may be repeated.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: One row for each current part, and one without a part that carries the columns.
VERSIONS = "version long, part string, run string, columns string"


class ResultTable:
    """A table under ``path``, in one part for each value of ``key``, a column without nulls.

    One job at a time may write to it.  Nothing is ever deleted: folders of
    runs that :meth:`runs` doesn't name hold old rows only and can go.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def _versions(self) -> DataFrame:
        try:
            return self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], VERSIONS)

    def _current(self) -> tuple[int, DataFrame]:
        """The newest version, 0 if there is none, and its rows."""
        versions = self._versions()
        newest = versions.agg(F.max("version")).first()[0] or 0
        return newest, versions.where(F.col("version") == newest)

    def replace(self, rows: DataFrame, covered: DataFrame | None = None) -> None:
        """Make ``rows`` the current rows of all parts that this run decides on.

        These are the values of ``key`` in ``covered``, whether they have rows
        or not, and those in ``rows``.  Without ``covered`` it is every part.
        """
        run = f"run-{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/run={run}"
        rows.write.partitionBy(self.key).parquet(folder)
        part = F.col(self.key).cast("string").alias("part")
        found = self.spark.read.schema(rows.schema).parquet(folder).select(part).distinct()
        parts = found.select("part", F.lit(run).alias("run"))
        version, current = self._current()
        if covered is not None:
            decided = covered.select(part).union(found)
            parts = parts.union(current.where("part is not null").join(decided, "part", "left_anti").select("part", "run"))
        columns = self.spark.range(1).select(F.lit(None).cast("string").alias("part"), F.lit(None).cast("string").alias("run"), F.lit(rows.schema.json()).alias("columns"))
        listed = columns.unionByName(parts, allowMissingColumns=True).select(F.lit(version + 1).cast("long").alias("version"), "part", "run", "columns")
        # A single file appears at once; it is what makes the new version the current one.
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def read(self) -> DataFrame:
        """The current rows, as of now; later runs don't change what this DataFrame reads."""
        version, current = self._current()
        if not version:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        schema = StructType.fromJson(json.loads(current.where("part is null").first()["columns"]))
        listed = current.where("part is not null").select(F.col("part").cast(schema[self.key].dataType).alias(self.key), "run")
        rows = self.spark.read.schema(StructType(schema.fields).add("run", StringType())).parquet(f"{self.path}/rows")
        return rows.join(listed, [self.key, "run"], "left_semi").select(schema.names)

    def runs(self) -> list[str]:
        """Folders below ``rows`` that hold current rows."""
        return sorted(f"run={r['run']}" for r in self._current()[1].where("run is not null").select("run").distinct().collect())
