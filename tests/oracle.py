"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("filings", "facts", "securities", "prices", "market", "quotes")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET memory_limit='4GB'")
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def assert_same_rows(df, root: str, sql: str, digits: int = 9, ordered: bool = False):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    duck_cols, duck = duck_rows(root, sql)
    spark_cols = df.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in spark_cols], (duck_cols, spark_cols)
    got = [tuple(_norm(v, digits) for v in row) for row in df.collect()]
    want = [tuple(_norm(v, digits) for v in row) for row in duck]
    if ordered:
        assert got == want
        return got
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(got)} vs {len(want)})"
    return got
