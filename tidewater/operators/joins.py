"""Equi-joins and watchlist lookups.

A watchlist (alarmed customers, lost cards, excluded employees) is reduced to its
distinct keys before it meets the large side. It is broadcast only after a bounded
count proves it small; above the bound the join stays a shuffle join, where adaptive
execution can still split a skewed key (it handles semi and anti joins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of distinct list keys that is shipped to every task.
BROADCAST_MAX_KEYS = 2_000_000

# Stand-in for "listed from the start" when a list entry has no time.
BEGINNING_OF_TIME = "0001-01-01 00:00:00"


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_KEYS,
                      source: DataFrame | None = None) -> DataFrame:
    """``small`` marked for broadcast when it is proven to have at most ``max_rows`` rows.

    The proof counts the rows of ``source`` (the raw input ``small`` is derived from,
    when ``small`` only removes or merges rows) or of ``small`` itself, reading at most
    ``max_rows + 1`` rows, so it stays cheap on a large side. A side over the bound is
    returned unmarked and joined by shuffle.
    """
    probe = source if source is not None else small
    if small.isStreaming or probe.isStreaming:
        return small
    return F.broadcast(small) if has_at_most(probe, max_rows) else small


def list_keys(lookup: DataFrame, key: str, as_name: str | None = None) -> DataFrame:
    """The distinct non-null keys of a list, optionally renamed."""
    keys = lookup.select(F.col(key).alias(as_name or key)).where(F.col(as_name or key).isNotNull())
    return keys.distinct()


def keep_listed(df: DataFrame, lookup: DataFrame, on: str, lookup_key: str | None = None,
                max_broadcast_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``on`` value equals some key of ``lookup``.

    A left semi join: each row is kept at most once, however often its key is listed.
    """
    keys = bounded_broadcast(list_keys(lookup, lookup_key or on, on), max_broadcast_keys, lookup)
    return df.join(keys, on=on, how="left_semi").select(*df.columns)


def drop_listed(df: DataFrame, lookup: DataFrame, on: str, lookup_key: str | None = None,
                max_broadcast_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``on`` value equals no key of ``lookup`` (left anti join)."""
    keys = bounded_broadcast(list_keys(lookup, lookup_key or on, on), max_broadcast_keys, lookup)
    return df.join(keys, on=on, how="left_anti").select(*df.columns)


def list_effective_from(lookup: DataFrame, key: str, listed_at: Column,
                        as_name: str | None = None) -> DataFrame:
    """Per list key, the earliest time any of its entries takes effect.

    Entries are never withdrawn, so a key applies from its earliest entry on. An entry
    without a time applies from the start.
    """
    since = F.coalesce(listed_at, F.to_timestamp(F.lit(BEGINNING_OF_TIME)))
    name = as_name or key
    return (lookup.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(name))
            .agg(F.min(since).alias("_effective_from")))


def keep_listed_since(df: DataFrame, lookup: DataFrame, on: str, time_col: str,
                      listed_at: Column, lookup_key: str | None = None,
                      max_broadcast_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Rows of ``df`` matched by a list entry that took effect at or before ``time_col``."""
    since = bounded_broadcast(list_effective_from(lookup, lookup_key or on, listed_at, "_k"),
                              max_broadcast_keys, lookup)
    cond = (df[on] == since["_k"]) & (df[time_col] >= since["_effective_from"])
    return df.join(since, on=cond, how="left_semi")


def drop_listed_since(df: DataFrame, lookup: DataFrame, on: str, time_col: str,
                      listed_at: Column, lookup_key: str | None = None,
                      max_broadcast_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Rows of ``df`` that no list entry in effect at ``time_col`` removes."""
    since = bounded_broadcast(list_effective_from(lookup, lookup_key or on, listed_at, "_k"),
                              max_broadcast_keys, lookup)
    cond = (df[on] == since["_k"]) & (df[time_col] >= since["_effective_from"])
    return df.join(since, on=cond, how="left_anti")
