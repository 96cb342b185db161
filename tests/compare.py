"""Multiset comparison of a Spark result with a DuckDB result over the same landed tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["synop_readings", "weather_sites", "index_responses", "topic_messages", "pollution_archive"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    return v


def key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def same_multiset(a_rows, b_rows, tol=1e-6):
    """Sorted pairwise comparison; numbers match within ``tol`` relative."""
    if len(a_rows) != len(b_rows):
        return False, f"row counts differ: {len(a_rows)} vs {len(b_rows)}"
    a = sorted(a_rows, key=key)
    b = sorted(b_rows, key=key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
