import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["landing_lines", "file_arrivals", "person_jobs", "table_registry", "region_codes", "country_continents", "line_feed"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def assert_same(df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows(df)
    assert got == expected, (list((got - expected).elements())[:5], list((expected - got).elements())[:5])
