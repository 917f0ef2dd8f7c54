"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("vehicle_positions", "feed_messages", "feed_snapshots", "spool_entries", "stops", "routes",
          "trips", "shapes", "transfers", "zones", "sink_outages")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(v[k], digits)) for k in sorted(v))
    if isinstance(v, bool):
        return v
    return v


def rows_of(records, cols, digits=9):
    return Counter(tuple(norm(r[c] if isinstance(r, dict) else r[i], digits) for i, c in enumerate(cols))
                   for r in records)


def compare(spark_df, folder: str, sql: str, digits: int = 9):
    cols, duck_rows = duck(folder, sql)
    got = [row.asDict(recursive=True) for row in spark_df.collect()]
    missing = set(cols) - set(spark_df.columns)
    assert not missing, f"columns missing from Spark result: {missing}"
    a = rows_of(got, cols, digits)
    b = rows_of(duck_rows, cols, digits)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}")
    return len(got)
