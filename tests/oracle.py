"""Compare a Spark result with independent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["call_logs", "payload_batches", "chat_creates", "chat_patches", "chat_messages",
          "provider_captures", "stream_fragments", "http_requests", "event_envelopes",
          "event_acks", "price_list", "model_catalog"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != SQL {w}"
