"""Compare Spark results with SQL run by DuckDB over the same files."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "bk_ar1", "b5_cov", "b4_cov", "b4_ch1", "bus_us", "b5_time", "b2_kr", "bk_krk",
    "growth_standard", "model_coefficients", "score_requests", "predictions",
    "survey_labels", "tree_nodes",
)


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql_cols, sql_rows, tol: float = 1e-6):
    """Compare a Spark result with SQL rows as multisets, floats within ``tol``."""
    cols = [c for c in spark_df.columns]
    assert [c.lower() for c in sql_cols] == [c.lower() for c in cols], (cols, sql_cols)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            elif isinstance(b, float) and isinstance(a, int):
                assert abs(a - b) <= tol, (g, w)
            else:
                assert a == b, (g, w)
