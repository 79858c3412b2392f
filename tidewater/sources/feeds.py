"""The transaction and visit feeds as raw comma-separated text lines.

Lines are read with a fixed schema (no inference, no quoting). Lines that do not fit
go to a quarantine with their raw text, so one bad line never stops the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.text import Field, parse_delimited, read_lines

TXN_LINE = [
    Field("feed_offset", "bigint"), Field("txn_id"), Field("txn_time"), Field("city"),
    Field("customer_id"), Field("account"), Field("card_id"), Field("amount", "int"),
]

VISIT_LINE = [
    Field("user_id"), Field("network"), Field("ip"), Field("country", empty_as_null=True),
    Field("website"), Field("time_spent", "bigint"),
    Field("event_time", "timestamp", fmt="yyyy-MM-dd HH:mm:ss.SSSSSS"),
]


def _parse(spark: SparkSession, lines_dir: str, fields, quarantine_dir: str | None) -> DataFrame:
    rows, quarantine = parse_delimited(read_lines(spark, lines_dir), fields, ",")
    if quarantine_dir:
        quarantine.write.parquet(quarantine_dir)
    return rows


def read_txn_lines(spark: SparkSession, lines_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Transactions from text lines ``feed_offset,txn_id,txn_time,city,customer_id,
    account,card_id,amount``; text fields are kept exactly, spaces and empty strings
    included."""
    return _parse(spark, lines_dir, TXN_LINE, quarantine_dir)


def read_visit_lines(spark: SparkSession, lines_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Visits from text lines ``user_id,network,ip,country,website,time_spent,event_time``
    with the time in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``; an empty country is null."""
    return _parse(spark, lines_dir, VISIT_LINE, quarantine_dir)


# ---------------------------------------------------------------- DuckDB statements of the same results

TXN_LINES_SQL = """
SELECT feed_offset, txn_id, txn_time, city, customer_id, account, card_id, amount
FROM card_txns WHERE amount IS NOT NULL
"""

VISIT_LINES_SQL = """
SELECT user_id, network, ip, CASE WHEN country = '' THEN NULL ELSE country END AS country,
       website, time_spent, event_time
FROM site_visits WHERE time_spent IS NOT NULL
"""
