"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(base: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _is_num(v):
    return isinstance(v, float) and not math.isnan(v)


def _key(row):
    """Sort key: exact values as text, floats coarsely rounded so near-equal rows sort together."""
    out = []
    for v in row:
        if _is_num(v):
            out.append((False, f"{round(v, 3) + 0.0:.3f}"))
        elif isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
            out.append((False, str(list(v))))
        else:
            out.append((v is None, str(v)))
    return tuple(out)


def _same(a, b, tol):
    if _is_num(a) and _is_num(b):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, float) and isinstance(b, float):
        return math.isnan(a) and math.isnan(b)
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, base: str, sql: str, digits: int = 6, ordered: bool = False):
    """Rows of ``spark_df`` equal the SQL result, floats within 10**-digits (absolute or relative)."""
    cols, expect = duck(base, sql)
    got = rows_of(spark_df)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    if not ordered:
        got, expect = sorted(got, key=_key), sorted(expect, key=_key)
    assert len(got) == len(expect), (len(got), len(expect))
    tol = 10.0 ** -digits
    for a, b in zip(got, expect):
        assert len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b)), (a, b)
