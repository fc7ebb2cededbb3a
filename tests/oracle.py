"""Run a query's reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["view_messages", "summary_feed", "catalog_lines", "canonical_lines", "rating_lines", "scoring_lines",
          "view_files", "movies", "people", "acts_in", "directed", "rated"]
SQL_DIR = Path(__file__).resolve().parent.parent / "clickwise" / "plans" / "sql"


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    """True when both sides have the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    if list(spark_df.columns) != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got == want:
        return True, f"{sum(want.values())} rows match"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark {sum(got.values())} rows, sql {sum(want.values())}; extra {extra}; missing {missing}"
