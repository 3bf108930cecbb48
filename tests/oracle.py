"""Compare a Spark job with its DuckDB reference SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key=None, tol=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    key = key or cols
    g = got.sort_values(key, na_position="last").reset_index(drop=True)
    w = want.sort_values(key, na_position="last").reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
            else:
                ok = a == b
            if not ok:
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches: {bad[:5]}\n{g.head()}\n{w.head()}"
