"""Compare a Spark result with a DuckDB statement of it, as row multisets."""

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple, dict)):
        return tuple(v.values() if isinstance(v, dict) else v)
    if isinstance(v, datetime):
        return (v.astimezone(timezone.utc) if v.tzinfo else v).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(tables_dir: str, sql: str, tables=("reviews", "review_lines", "feed_files", "events")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, tables_dir: str, sql: str):
    cols, want = duck(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    diff_a, diff_b = bag(got) - bag(want), bag(want) - bag(got)
    assert not diff_a and not diff_b, f"spark-only {list(diff_a)[:3]} sql-only {list(diff_b)[:3]}"
