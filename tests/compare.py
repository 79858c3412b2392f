"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "card_txns", "flagged_customers", "lost_cards", "site_visits", "sensor_readings", "profit_log",
    "text_feed", "cab_trips", "friend_edges", "staff_roster", "staff_exclusions", "staff_locations",
    "visit_feed", "documents", "embeddings",
]


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_norm, v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def as_bag(df: pd.DataFrame, columns) -> Counter:
    rows = []
    for rec in df[list(columns)].itertuples(index=False):
        rows.append(tuple(_norm(None if (not isinstance(x, (list, tuple, str, np.ndarray)) and pd.isna(x)) else x)
                          for x in rec))
    return Counter(rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    got = spark_df.toPandas()
    want = duckdb_rows(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = as_bag(got, got.columns), as_bag(want, got.columns)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return len(got)
