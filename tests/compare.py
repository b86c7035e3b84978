"""Compare a Spark result with DuckDB expected SQL as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "sellout_raw", "feed_lines", "delivery_files", "load_log", "pending_log",
    "product_dim", "store_dim", "brand_map", "sellout_hist",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    return v


def as_counter(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    g, e = as_counter(got), as_counter(exp)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs expected {len(exp)}\nmissing: {missing}\nextra: {extra}"
        )
    return len(got)
