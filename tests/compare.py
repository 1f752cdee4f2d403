"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a), str(b)
        n = min(len(sa), len(sb), 19)
        return sa[:n] == sb[:n]
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, key=None, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> int:
    """Row count, column names and values agree (doubles within tolerance)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    sort_cols = key if key else cols

    def rows(frame):
        recs = [tuple(_norm(v) for v in r) for r in frame[cols].itertuples(index=False, name=None)]
        idx = [cols.index(c) for c in sort_cols]
        return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                                 for x in (r[i] for i in idx)))
    for g, w in zip(rows(got), rows(want)):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_tol), (c, a, b, g, w)
    return len(got)
