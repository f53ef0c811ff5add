"""Compare query results with DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("meter_consumption", "address_registry", "dpe_existing", "dpe_new_build",
          "dpe_feed_pages")


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB over the Parquet tables of ``root``, registered by name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples, NaN and NA as None, sorted."""
    rows = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    """Multiset equality of rows, floats compared with a relative tolerance."""
    expected = expected[list(actual.columns)]
    a, b = rows_of(actual), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=rel), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(spark, root: str, query, sql: str, rel: float = 1e-9):
    actual = query(spark, root).toPandas()
    assert_same_rows(actual, duck(root, sql), rel)
    return actual
