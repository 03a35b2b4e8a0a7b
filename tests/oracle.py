"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is np.ma.masked:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, key, tol: float = 1e-6) -> None:
    """Assert the two results have the same columns, keys and values."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    got_rows = {tuple(r[: len(key)]): r for r in rows_of(got, list(key) + [c for c in cols if c not in key])}
    exp_rows = {tuple(r[: len(key)]): r for r in rows_of(expected, list(key) + [c for c in cols if c not in key])}
    assert len(got_rows) == len(got), "duplicate keys in result"
    assert set(got_rows) == set(exp_rows), (
        f"keys differ: {len(set(got_rows) - set(exp_rows))} extra, {len(set(exp_rows) - set(got_rows))} missing"
    )
    bad = []
    for k, g in got_rows.items():
        e = exp_rows[k]
        for name, a, b in zip(list(key) + [c for c in cols if c not in key], g, e):
            if a is None or b is None:
                if not (a is None and b is None):
                    bad.append((k, name, a, b))
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol):
                    bad.append((k, name, a, b))
            elif isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
                if [_norm(x) for x in list(a)] != [_norm(x) for x in list(b)]:
                    bad.append((k, name, a, b))
            elif a != b:
                bad.append((k, name, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
