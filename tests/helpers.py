"""Comparison helpers shared by the tests."""

import math

import duckdb


def duckdb_rows(tables_dir: str, sql: str, tables=("usage_feed",)):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
