"""Data-quality reports on the reported account cells."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geotwin.plans.account_panel import CELL, latest_cells, rejected_reports
from geotwin.session import read_table


def panel_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per geography of each leads panel: weeks present, NULL values, span and gaps.

    ``n_gaps`` counts the weeks between the account's first and last week
    that the geography lacks.
    """
    cells = latest_cells(read_table(spark, source_dir, "account_weeks"), "leads")
    per_geo = cells.groupBy("account_id", "geography").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_null"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
    span = per_geo.groupBy("account_id").agg(
        F.min("first_week").alias("_lo"), F.max("last_week").alias("_hi")
    )
    return per_geo.join(span, "account_id").select(
        "account_id",
        "geography",
        "n_weeks",
        "n_null",
        "first_week",
        "last_week",
        ((F.col("_hi") - F.col("_lo") + 1).cast("long") - F.col("n_weeks")).alias("n_gaps"),
    )


def duplicate_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells reported more than once, with the number of reports and of distinct values.

    A NULL value counts as a value of its own.
    """
    rows = read_table(spark, source_dir, "account_weeks").where(F.col("geography").isNotNull())
    agg = rows.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_reports"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("long"))).alias("n_values"),
        F.max("reported_at").alias("last_reported_at"),
    )
    return agg.where(F.col("n_reports") >= 2)


def panel_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of the reports the panels do not use, with the reason."""
    return rejected_reports(read_table(spark, source_dir, "account_weeks"))


def _normal_form(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", " ".join(s.split())).lower()


@F.pandas_udf(StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """Trimmed, white space collapsed, Unicode NFC, lower case."""
    return names.map(_normal_form)


def geography_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of geographies that match a market only once normalised.

    The spellings are counted first, so the normal form is computed once
    per distinct spelling, never per row.
    """
    spellings = (
        read_table(spark, source_dir, "account_weeks")
        .where(F.col("geography").isNotNull())
        .groupBy("geography")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    markets = read_table(spark, source_dir, "markets").select("market_id", "market_name")
    variants = spellings.join(markets, spellings["geography"] == markets["market_name"], "left_anti")
    keyed_markets = markets.withColumn("_nf", normal_form("market_name"))
    return (
        variants.withColumn("_nf", normal_form("geography"))
        .join(keyed_markets, "_nf", "inner")
        .select("geography", "market_id", "market_name", "n_rows")
    )
