"""Card-fraud alerts over the transaction feed.

Four rules, each a plain Spark job:

* flagged customer: the transaction's customer is on the alarmed-customer watchlist;
* lost card: the card appears in the lost-card reports;
* velocity: a customer makes more than ten transactions in one ten-second window;
* city change: within one customer's ten-second window, the city has changed twice.

The two list rules are semi joins against the distinct list keys (broadcast once the
key count is proven small); the two window rules group by (customer, window), so the
customer holding a tenth of the feed is spread over all of its windows and the
velocity count is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.scalars import utc_time
from tidewater.operators.joins import (
    BROADCAST_MAX_KEYS,
    has_at_most,
    keep_listed,
    keep_listed_since,
    list_effective_from,
    list_keys,
)
from tidewater.operators.routing import union_all
from tidewater.session import run_folder
from tidewater.sources import schemas
from tidewater.sources.keyed_table import create_keyed_table, upsert
from tidewater.sources.sinks import write_lines
from tidewater.sources.tables import read_table

WINDOW = "10 seconds"
VELOCITY_THRESHOLD = 10
TXN_OUT = ["feed_offset", "txn_id", "txn_time", "customer_id", "card_id", "amount"]
ALERT_COLUMNS = ["rule", "feed_offset", "txn_id", "customer_id", "window_start", "n"]


def read_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns", schema=schemas.CARD_TXNS)


def with_event_time(txns: DataFrame) -> DataFrame:
    """Add ``event_time``: ``txn_time`` read as UTC, null when it is not a valid time."""
    return txns.withColumn("event_time", utc_time("txn_time"))


# ---------------------------------------------------------------- list rules

def flagged_customer_txns(txns: DataFrame, flagged: DataFrame) -> DataFrame:
    """Transactions whose customer is on the watchlist; one row per transaction."""
    return keep_listed(txns.select(*TXN_OUT), flagged, "customer_id")


def lost_card_txns(txns: DataFrame, lost: DataFrame) -> DataFrame:
    """Transactions made with a card that appears in the lost-card reports."""
    return keep_listed(txns.select(*TXN_OUT), lost, "card_id")


def live_list_alerts(txns: DataFrame, flagged: DataFrame, lost: DataFrame,
                     time_col: str = "received_at", max_broadcast_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """List rules where an entry only affects transactions arriving at or after it.

    A flagged customer applies from ``listed_at``; a lost card from ``reported_at``
    read as UTC. Entries without a (valid) time apply from the start. Each list is
    reduced to the earliest effective time per key. When both lists are proven small,
    one scan of the transactions meets both broadcast lists in map-side joins and no
    shuffle is needed; otherwise each rule is a semi join on key and time.
    """
    cols = ["feed_offset", "txn_id", "customer_id", "card_id", time_col]
    base = txns.select(*cols)
    rules = (("flagged_customer", "customer_id", flagged, F.col("listed_at")),
             ("lost_card", "card_id", lost, utc_time("reported_at")))
    if all(has_at_most(lookup, max_broadcast_keys) for _, _, lookup, _ in rules):
        marked = base
        raised = []
        for i, (rule, key, lookup, at) in enumerate(rules):
            since = F.broadcast(list_effective_from(lookup, key, at, f"_k{i}")
                                .withColumnRenamed("_effective_from", f"_since{i}"))
            marked = marked.join(since, marked[key] == since[f"_k{i}"], "left").drop(f"_k{i}")
            hit = F.coalesce(F.col(time_col) >= F.col(f"_since{i}"), F.lit(False))
            raised.append(F.when(hit, F.struct(F.lit(rule).alias("rule"), *[F.col(c).alias(c) for c in cols])))
        alerts = marked.select(F.explode(F.filter(F.array(*raised), lambda a: a.isNotNull())).alias("a"))
        return alerts.select("a.*")
    by_customer = keep_listed_since(base, flagged, "customer_id", time_col, F.col("listed_at"),
                                    max_broadcast_keys=max_broadcast_keys)
    by_card = keep_listed_since(base, lost, "card_id", time_col, utc_time("reported_at"),
                                max_broadcast_keys=max_broadcast_keys)
    return union_all([
        by_customer.select(F.lit("flagged_customer").alias("rule"), *cols),
        by_card.select(F.lit("lost_card").alias("rule"), *cols),
    ])


# ---------------------------------------------------------------- window rules

RULES = ("flagged_customer", "lost_card", "velocity", "city_change")


def velocity_alerts(txns: DataFrame, time_col: str | Column = "event_time", size: str = WINDOW,
                    threshold: int = VELOCITY_THRESHOLD) -> DataFrame:
    """One row per customer and window holding more than ``threshold`` transactions,
    with the window's first transaction (smallest ``feed_offset``)."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    first = F.min(F.struct(F.col("feed_offset").alias("o"), F.col("txn_id").alias("t")))
    g = (txns.where(t.isNotNull())
         .groupBy("customer_id", F.window(t, size).alias("w"))
         .agg(F.count(F.lit(1)).alias("txn_count"), first.alias("_first")))
    return (g.where(F.col("txn_count") > threshold)
            .select("customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "txn_count", F.col("_first.o").alias("first_feed_offset"),
                    F.col("_first.t").alias("first_txn_id")))


def city_change_alerts(txns: DataFrame, time_col: str | Column = "event_time",
                       size: str = WINDOW, min_changes: int = 2) -> DataFrame:
    """Transactions at or after a customer's second city change within one window.

    Walking a customer's window in ``feed_offset`` order, a row counts as a change
    when the previous row's lower-cased city is not empty and differs from its own.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    rows = (txns.where(t.isNotNull())
            .select("feed_offset", "customer_id", "city", "txn_id",
                    F.window(t, size).start.alias("window_start")))
    walk = Window.partitionBy("customer_id", "window_start").orderBy("feed_offset")
    city = F.lower(F.col("city"))
    prev = F.lag(city).over(walk)
    change = F.when(prev.isNotNull() & (prev != F.lit("")) & (city != prev), 1).otherwise(0)
    rows = rows.withColumn("_change", change)
    rows = rows.withColumn("changes", F.sum("_change").over(
        walk.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    return (rows.where(F.col("changes") >= min_changes)
            .select("feed_offset", "customer_id", "window_start", "changes", "city", "txn_id"))


def all_alerts(txns: DataFrame, flagged: DataFrame, lost: DataFrame,
               time_col: str | Column = "event_time", window_seconds: int = 10,
               threshold: int = VELOCITY_THRESHOLD,
               max_broadcast_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """All four rules with the transactions shuffled once.

    The transactions are hash-partitioned once by (customer, window); one ordered pass
    over each (customer, window) yields the city-change count, the window's row count
    and its first row, and every row carries the list of alerts it raises, which is
    exploded. Rows without a valid time take part in the list rules only.

    When both lists are proven small, each transaction is also marked against them by
    map-side joins with the broadcast list keys before that shuffle, so the whole job
    is one scan and one exchange. Larger lists are matched by separate semi joins,
    where Spark's runtime Bloom filter keeps non-matching transactions out of the
    shuffle, instead of shuffling every transaction once more per list.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    size_us = window_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros(t) / size_us).cast("long") * size_us)
    marked = txns.select("feed_offset", "txn_id", "customer_id", "card_id", "city", start.alias("window_start"))
    lists = (("_flagged", "flagged_customer", "customer_id", flagged), ("_lost", "lost_card", "card_id", lost))
    small_lists = all(has_at_most(lookup, max_broadcast_keys) for _, _, _, lookup in lists)
    if small_lists:
        for flag, _, key, lookup in lists:
            keys = F.broadcast(list_keys(lookup, key, f"{flag}_key").withColumn(flag, F.lit(True)))
            marked = marked.join(keys, marked[key] == keys[f"{flag}_key"], "left").drop(f"{flag}_key")
    # No window rule reads rows without a time, so each stands alone instead of in one large group.
    marked = marked.withColumn("_untimed", F.when(F.col("window_start").isNull(), F.col("feed_offset")))
    window = ["customer_id", "window_start", "_untimed"]
    walk = Window.partitionBy(*window).orderBy("feed_offset")
    city = F.lower(F.col("city"))
    prev = F.lag(city).over(walk)
    change = F.when(prev.isNotNull() & (prev != F.lit("")) & (city != prev), 1).otherwise(0)
    rows = (marked.withColumn("_change", change)
            .withColumn("_changes", F.sum("_change").over(walk.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_pos", F.row_number().over(walk))
            .withColumn("_count", F.count(F.lit(1)).over(Window.partitionBy(*window))))
    timed = F.col("window_start").isNotNull()

    def alert(rule: str, when: Column, window_start: Column, n: Column) -> Column:
        return F.when(when, F.struct(F.lit(rule).alias("rule"), F.col("feed_offset").alias("feed_offset"),
                                     F.col("txn_id").alias("txn_id"), F.col("customer_id").alias("customer_id"),
                                     window_start.cast("timestamp").alias("window_start"),
                                     n.cast("long").alias("n")))

    none = F.lit(None)
    raised = [
        alert("velocity", timed & (F.col("_pos") == 1) & (F.col("_count") > threshold),
              F.col("window_start"), F.col("_count")),
        alert("city_change", timed & (F.col("_changes") >= 2), F.col("window_start"), F.col("_changes")),
    ]
    if small_lists:
        raised = [alert(rule, F.coalesce(F.col(flag), F.lit(False)), none, none)
                  for flag, rule, _, _ in lists] + raised
    out = rows.select(F.explode(F.filter(F.array(*raised), lambda a: a.isNotNull())).alias("a")).select("a.*")
    if small_lists:
        return out
    base = txns.select("feed_offset", "txn_id", "customer_id", "card_id")
    listed = [keep_listed(base, lookup, key, max_broadcast_keys=max_broadcast_keys).select(
        F.lit(rule).alias("rule"), "feed_offset", "txn_id", "customer_id",
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("long").alias("n"))
        for _, rule, key, lookup in lists]
    return union_all(listed + [out])


# ---------------------------------------------------------------- jobs

def fraud_alerts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole fraud job: both watchlists and both window rules, unioned.

    The alerts are also written as text, one line each, to ``output_dir`` or a fresh run
    folder.
    """
    txns = with_event_time(read_txns(spark, tables_dir))
    flagged = read_table(spark, tables_dir, "flagged_customers", "customer_id", schema=schemas.FLAGGED_CUSTOMERS)
    lost = read_table(spark, tables_dir, "lost_cards", "card_id", schema=schemas.LOST_CARDS)
    alerts = all_alerts(txns, flagged, lost)
    output_dir = output_dir or run_folder(spark, "fraud_alerts")
    return write_lines(alerts, output_dir)


def fraud_flagged_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_customer_txns(read_txns(spark, tables_dir),
                                 read_table(spark, tables_dir, "flagged_customers", "customer_id"))


def fraud_lost_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_card_txns(read_txns(spark, tables_dir),
                          read_table(spark, tables_dir, "lost_cards", "card_id"))


def fraud_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return velocity_alerts(with_event_time(read_txns(spark, tables_dir)))


def fraud_velocity_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity on the arrival clock: every row takes part, whatever its ``txn_time``."""
    return velocity_alerts(read_txns(spark, tables_dir), "received_at")


def fraud_city_change_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City changes within ten seconds of the arrival clock, whatever the ``txn_time``."""
    rows = city_change_alerts(read_txns(spark, tables_dir), "received_at")
    return rows.select("feed_offset", "customer_id", "window_start", "changes", "city")


def customer_cases(alerts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per customer with alerts: how many of each rule, and the flagged transactions' number,
    amount and span of arrival. A transaction under several alerts counts once."""
    flagged = alerts.groupBy("feed_offset").agg(
        *[F.count_if(F.col("rule") == rule).alias(rule) for rule in RULES])
    cases = txns.select("feed_offset", "customer_id", "amount", "received_at").join(flagged, "feed_offset")
    return cases.groupBy("customer_id").agg(
        *[F.sum(rule).alias(rule) for rule in RULES], F.count("*").alias("transactions"),
        F.sum("amount").cast("long").alias("amount"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def fraud_customer_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case list that investigators work through."""
    return customer_cases(fraud_alerts(spark, tables_dir), read_txns(spark, tables_dir))


def fraud_city_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = city_change_alerts(with_event_time(read_txns(spark, tables_dir)))
    return rows.select("feed_offset", "customer_id", "window_start", "changes", "city")


def fraud_alerts_live_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_list_alerts(read_txns(spark, tables_dir),
                            read_table(spark, tables_dir, "flagged_customers", "customer_id", "listed_at"),
                            read_table(spark, tables_dir, "lost_cards", "card_id", "reported_at"))


# ---------------------------------------------------------------- keyed list state

def latest_flagged_entries(flagged: DataFrame) -> DataFrame:
    """Per customer the entry applied last, and the sum of ``entries``.

    Entries apply in order of ``listed_at`` (missing first), then ``account``; the
    result is the same however often the same entries are applied.
    """
    order = F.struct(F.col("listed_at").isNotNull().alias("timed"), F.col("listed_at").alias("at"),
                     F.col("account").alias("account"))
    g = flagged.groupBy("customer_id").agg(F.max(order).alias("_last"), F.sum("entries").alias("entries"))
    return g.select("customer_id", F.col("_last.account").alias("account"),
                    F.col("_last.at").alias("listed_at"), "entries")


def latest_lost_card_reports(lost: DataFrame) -> DataFrame:
    """Per card the report applied last, and the sum of ``reports``.

    Reports apply in order of ``reported_at`` read as UTC (empty or invalid first),
    then ``status``, then ``holder_name``.
    """
    at = utc_time("reported_at")
    order = F.struct(at.isNotNull().alias("timed"), at.alias("at"), F.col("status").alias("status"),
                     F.col("holder_name").alias("holder_name"), F.col("reported_at").alias("text"))
    g = lost.groupBy("card_id").agg(F.max(order).alias("_last"), F.sum("reports").alias("reports"))
    return g.select("card_id", F.col("_last.holder_name").alias("holder_name"),
                    F.col("_last.status").alias("status"), F.col("_last.text").alias("reported_at"),
                    "reports")


def _into_keyed_table(entries: DataFrame, table_dir: str | None, name: str, merge) -> DataFrame:
    if table_dir is None:
        table_dir = run_folder(entries.sparkSession, name)
        create_keyed_table(entries.sparkSession, table_dir)
    return upsert(entries, table_dir, merge)


def flagged_customer_state(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The watchlist by customer, after its entries went into the keyed table ``table_dir``
    (default: a new one)."""
    entries = read_table(spark, tables_dir, "flagged_customers").withColumn("entries", F.lit(1).cast("long"))
    return _into_keyed_table(entries, table_dir, "flagged_customers", latest_flagged_entries)


def lost_card_state(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The lost-card list by card, kept as ``flagged_customer_state`` keeps the watchlist."""
    reports = read_table(spark, tables_dir, "lost_cards").withColumn("reports", F.lit(1).cast("long"))
    return _into_keyed_table(reports, table_dir, "lost_cards", latest_lost_card_reports)


# ---------------------------------------------------------------- DuckDB statements of the same results

_TXN_TS = "try_strptime(txn_time, '%Y-%m-%d %H:%M:%S')"

FLAGGED_CUSTOMER_TXNS_SQL = """
SELECT feed_offset, txn_id, txn_time, customer_id, card_id, amount
FROM card_txns t
WHERE EXISTS (SELECT 1 FROM flagged_customers f WHERE f.customer_id = t.customer_id)
"""

LOST_CARD_TXNS_SQL = """
SELECT feed_offset, txn_id, txn_time, customer_id, card_id, amount
FROM card_txns t
WHERE EXISTS (SELECT 1 FROM lost_cards l WHERE l.card_id = t.card_id)
"""

VELOCITY_SQL = f"""
WITH t AS (
  SELECT *, epoch_us({_TXN_TS}) AS us FROM card_txns WHERE {_TXN_TS} IS NOT NULL
), w AS (
  SELECT *, CAST(floor(us / 10000000) * 10000000 AS BIGINT) AS ws FROM t
)
SELECT customer_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS txn_count, min(feed_offset) AS first_feed_offset,
       arg_min(txn_id, feed_offset) AS first_txn_id
FROM w GROUP BY customer_id, ws HAVING count(*) > 10
"""

VELOCITY_ARRIVAL_SQL = """
WITH w AS (
  SELECT *, CAST(floor(epoch_us(received_at) / 10000000) * 10000000 AS BIGINT) AS ws FROM card_txns
)
SELECT customer_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS txn_count, min(feed_offset) AS first_feed_offset,
       arg_min(txn_id, feed_offset) AS first_txn_id
FROM w GROUP BY customer_id, ws HAVING count(*) > 10
"""

CITY_CHANGE_SQL = f"""
WITH t AS (
  SELECT feed_offset, customer_id, city, txn_id,
         CAST(floor(epoch_us({_TXN_TS}) / 10000000) * 10000000 AS BIGINT) AS ws
  FROM card_txns WHERE {_TXN_TS} IS NOT NULL
), p AS (
  SELECT *, lower(city) AS c,
         lag(lower(city)) OVER (PARTITION BY customer_id, ws ORDER BY feed_offset) AS prev
  FROM t
), s AS (
  SELECT *, sum(CASE WHEN prev IS NOT NULL AND prev <> '' AND c <> prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id, ws ORDER BY feed_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS changes
  FROM p
)
SELECT feed_offset, customer_id, make_timestamp(ws) AS window_start, CAST(changes AS BIGINT) AS changes, city
FROM s WHERE changes >= 2
"""

FRAUD_ALERTS_SQL = f"""
WITH v AS ({VELOCITY_SQL}), c AS ({CITY_CHANGE_SQL})
SELECT 'flagged_customer' AS rule, feed_offset, txn_id, customer_id,
       CAST(NULL AS TIMESTAMP) AS window_start, CAST(NULL AS BIGINT) AS n
FROM ({FLAGGED_CUSTOMER_TXNS_SQL})
UNION ALL
SELECT 'lost_card', feed_offset, txn_id, customer_id, CAST(NULL AS TIMESTAMP), CAST(NULL AS BIGINT)
FROM ({LOST_CARD_TXNS_SQL})
UNION ALL
SELECT 'velocity', first_feed_offset, first_txn_id, customer_id, window_start, txn_count FROM v
UNION ALL
SELECT 'city_change', c.feed_offset, t.txn_id, c.customer_id, c.window_start, c.changes
FROM c JOIN card_txns t ON t.feed_offset = c.feed_offset
"""

LIVE_LIST_ALERTS_SQL = """
SELECT 'flagged_customer' AS rule, feed_offset, txn_id, customer_id, card_id, received_at
FROM card_txns t
WHERE EXISTS (SELECT 1 FROM flagged_customers f WHERE f.customer_id = t.customer_id
              AND (f.listed_at IS NULL OR f.listed_at <= t.received_at))
UNION ALL
SELECT 'lost_card', feed_offset, txn_id, customer_id, card_id, received_at
FROM card_txns t
WHERE EXISTS (SELECT 1 FROM lost_cards l WHERE l.card_id = t.card_id
              AND (try_strptime(l.reported_at, '%Y-%m-%d %H:%M:%S') IS NULL
                   OR timezone('UTC', try_strptime(l.reported_at, '%Y-%m-%d %H:%M:%S')) <= t.received_at))
"""

FLAGGED_STATE_SQL = """
SELECT customer_id,
       arg_max(account, (coalesce(listed_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), account)) AS account,
       arg_max(listed_at, (coalesce(listed_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), account)) AS listed_at,
       count(*) AS entries
FROM flagged_customers GROUP BY customer_id
"""

LOST_CARD_STATE_SQL = """
WITH r AS (
  SELECT *, coalesce(try_strptime(reported_at, '%Y-%m-%d %H:%M:%S'), TIMESTAMP '0001-01-01') AS rep_at
  FROM lost_cards
)
SELECT card_id,
       arg_max(holder_name, (rep_at, status, holder_name, reported_at)) AS holder_name,
       arg_max(status, (rep_at, status, holder_name, reported_at)) AS status,
       arg_max(reported_at, (rep_at, status, holder_name, reported_at)) AS reported_at,
       count(*) AS reports
FROM r GROUP BY card_id
"""
