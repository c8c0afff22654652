"""Compares a DataFrame with a DuckDB statement of the same result, run over
one view per Parquet table."""

from __future__ import annotations

import datetime as dt
import decimal
import os

TABLES = ["card_transactions", "athletes", "athlete_events", "music_employees",
          "music_customers", "music_tracks", "music_invoices", "music_invoice_lines", "movies",
          "products", "landing_files", "broker_messages"]


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, data_dir: str, sql: str):
    got = norm_rows([tuple(r) for r in df.collect()])
    want = norm_rows(duckdb_rows(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    assert got == want
