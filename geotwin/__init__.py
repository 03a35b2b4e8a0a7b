"""geotwin: find geographies whose time series move in parallel, on Spark.

The library scores every pair (and every pair of pooled groups) of
geographies in a panel on how closely their series track each other, so
that they can serve as test and control in geo experiments and
difference-in-differences studies.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark expressions; a panel
may hold many independent panels side by side (one per account or upload),
named by ``keys``.

Subpackages
-----------
functions   column expressions shared by the operators
sources     readers: wide CSV files and CSV text held in a table column
operators   panel, pair, distance, score, view and group operators
plans       end-to-end jobs over the lead, account and upload tables
streaming   Structured Streaming versions of the incremental jobs
"""

from geotwin import _shipping
from geotwin.operators.panel import (
    bind_panel,
    distinct_geos,
    first_difference,
    geo_volume,
    trend_panel,
    validate_panel,
)
from geotwin.operators.pairs import (
    align_pairs,
    geo_cross,
    geo_pairs,
    geo_permutations,
    pair_balance,
    pair_label,
    pair_volumes,
)
from geotwin.operators.distances import level_distance, pair_distances, trend_distance
from geotwin.operators.scores import level_score, pair_scores, parallelism_score, standardize

__all__ = [
    "_shipping",
    "align_pairs",
    "bind_panel",
    "distinct_geos",
    "first_difference",
    "geo_cross",
    "geo_pairs",
    "geo_permutations",
    "geo_volume",
    "level_distance",
    "level_score",
    "pair_balance",
    "pair_distances",
    "pair_label",
    "pair_scores",
    "pair_volumes",
    "parallelism_score",
    "standardize",
    "trend_distance",
    "trend_panel",
    "validate_panel",
]
