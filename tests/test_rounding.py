"""Rounded scores are the numbers that decimal rounding gives."""

import math

import numpy as np
from pyspark.sql import functions as F

from geotwin.functions.expressions import round_score


def test_scores_are_rounded_as_decimals(spark):
    rng = np.random.default_rng(5)
    values = [float(x) for x in np.concatenate([rng.normal(0, s, 2000) for s in (1e-6, 1, 1e4, 1e9)])]
    # Ties and their neighbours, and values that no step fits.
    ties = [(k + 0.5) / 1e6 for k in range(-2000, 2000)]
    values += ties + [math.nextafter(x, 1) for x in ties] + [0.0, -1e-9, 1e300, math.inf, -math.inf, math.nan, None]
    df = spark.createDataFrame([(x,) for x in values], "x double")
    for digits in (2, 6):
        rounded = df.select(round_score("x", digits).alias("a"), (F.round("x", digits) + F.lit(0.0)).alias("b"))
        assert rounded.where("not (a <=> b)").count() == 0
        assert "-0.0" not in {str(r["a"]) for r in rounded.collect()}
