"""Compare a Spark query with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view of its own name."""
    con = duckdb.connect(config={"memory_limit": "3GB", "threads": 4, "temp_directory": tempfile.gettempdir()})
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c], 9) for c in columns) for r in df.select(*columns).collect())


def rows_of_duckdb(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(r[i], 9) for i in idx)] += 1
    return out


def diff(spark_rows: Counter, ref_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - ref_rows).items())[:limit]
    missing = list((ref_rows - spark_rows).items())[:limit]
    return f"spark-only {sum((spark_rows - ref_rows).values())}: {extra}\nreference-only {sum((ref_rows - spark_rows).values())}: {missing}"
