"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import functions as F

TABLES = ["sensor_messages", "sensor_downloads", "tweet_messages", "comment_messages", "post_exports",
          "graph_edges", "edge_lines", "members", "movies", "actors", "graph_rels", "monitor_lines",
          "lineitem", "orders", "part", "customer", "supplier"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) for x in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def nan_counts(spark_df) -> dict[str, int]:
    """NaN values per column of doubles, which pandas cannot tell from nulls."""
    doubles = [c for c, t in spark_df.dtypes if t in ("double", "float")]
    return spark_df.agg(*(F.count_if(F.isnan(c)).alias(c) for c in doubles)).first().asDict()


def _key_part(x):
    if x is None:
        return (0, "")
    if isinstance(x, bool):
        return (1, str(x))
    if isinstance(x, (int, float)):
        return (2, f"{float(x):+.6e}" if abs(x) >= 1e-300 else "0")
    if isinstance(x, str):
        return (3, x)
    return (4, repr(x))


def _key(row):
    return tuple(_key_part(x) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]


def assert_same(spark_df, duck_rel_df: pd.DataFrame, tol: float = 1e-9):
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(duck_rel_df.columns), (list(got_pdf.columns), list(duck_rel_df.columns))
    got = sorted(rows_of(got_pdf), key=_key)
    exp = sorted(rows_of(duck_rel_df), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, tol)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
