"""Watchlists that are themselves feeds.

List entries and transactions arrive as streams. They are tagged and unioned into one
stream, and each micro-batch is handled with ordinary DataFrame joins:

1. the batch's entries are merged into the list kept in the checkpoint folder (list,
   key, earliest effective time; entries are never withdrawn). Only the buckets of the
   list that new entries fall into are read and written;
2. the buckets that the batch's customers and cards fall into are read, and its transactions are semi-joined to that list on key, keeping those whose
   ``received_at`` is at or after the key's effective time.

A transaction is judged by the entries that have arrived by its micro-batch, as a live
list behaves. Both the log and the alerts are written under the batch id; a batch
replayed after a stop writes a newer attempt that supersedes the old one, so nothing
is repeated and nothing is deleted. The list is broadcast once a bounded count proves
it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.functions.scalars import utc_time
from tidewater.operators.joins import BEGINNING_OF_TIME, bounded_broadcast
from tidewater.streaming.keyed_state import KeyedState, buckets_of
from tidewater.streaming.runner import batch_folder, parquet_feed, read_batches, run_available

ALERT_COLUMNS = ["rule", "feed_offset", "txn_id", "customer_id", "card_id", "received_at"]
ALERT_SCHEMA = StructType([StructField("rule", StringType()), StructField("feed_offset", LongType()),
                           StructField("txn_id", StringType()), StructField("customer_id", StringType()),
                           StructField("card_id", StringType()), StructField("received_at", TimestampType())])
ENTRY_SCHEMA = StructType([StructField("rule", StringType()), StructField("key", StringType()),
                           StructField("since", TimestampType())])
_TXN_FIELDS = ["feed_offset", "txn_id", "customer_id", "card_id", "received_at"]


def _tagged_entries(entries: DataFrame, rule: str, key: Column, at: Column) -> DataFrame:
    since = F.coalesce(at, F.to_timestamp(F.lit(BEGINNING_OF_TIME)))
    return entries.select(F.lit(rule).alias("rule"), key.alias("key"), since.alias("since"),
                          *[F.lit(None).alias(c) for c in _TXN_FIELDS])


def _tagged_txns(txns: DataFrame) -> DataFrame:
    return txns.select(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("key"),
                       F.lit(None).cast("timestamp").alias("since"), *_TXN_FIELDS)


def tagged_feed(txns: DataFrame, flagged: DataFrame, lost: DataFrame) -> DataFrame:
    """Transactions and entries of both lists as one stream of one schema."""
    return (_tagged_txns(txns)
            .unionByName(_tagged_entries(flagged, "flagged_customer", F.col("customer_id"), F.col("listed_at")),
                         allowMissingColumns=True)
            .unionByName(_tagged_entries(lost, "lost_card", F.col("card_id"), utc_time("reported_at")),
                         allowMissingColumns=True))


def earliest_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("rule", "key").agg(F.min("since").alias("since"))


def batch_alerts(txns: DataFrame, known: DataFrame) -> DataFrame:
    """Transactions matched by a known entry in effect at their ``received_at``; at most
    one row per transaction and list."""
    lists = bounded_broadcast(known)
    out = []
    for rule, key in (("flagged_customer", "customer_id"), ("lost_card", "card_id")):
        entries = lists.where(F.col("rule") == rule)
        cond = (txns[key] == entries["key"]) & (txns["received_at"] >= entries["since"])
        out.append(txns.join(entries, on=cond, how="left_semi").select(F.lit(rule).alias("rule"), *_TXN_FIELDS))
    return out[0].unionByName(out[1])


def run_live_lists(spark: SparkSession, txns: DataFrame, flagged: DataFrame, lost: DataFrame,
                   output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Run the live-list rules over three streams until the available input is read."""
    lists, key = KeyedState(spark, f"{checkpoint_dir}/lists", ENTRY_SCHEMA), F.col("key")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        entries = batch.where(F.col("rule").isNotNull()).select("rule", "key", "since")
        changed = buckets_of(entries, key)
        lists.replace(batch_id, changed, earliest_entries(lists.before(batch_id, changed).unionByName(entries)), key)
        txns = batch.where(F.col("rule").isNull()).select(*_TXN_FIELDS)
        known = lists.before(batch_id + 1, buckets_of(txns, F.col("customer_id"), F.col("card_id")))
        alerts = batch_alerts(txns, known)
        alerts.write.parquet(batch_folder(output_dir, batch_id))
        batch.unpersist()

    lists.seed()
    writer = tagged_feed(txns, flagged, lost).writeStream.foreachBatch(handle)
    return run_available(writer, checkpoint_dir)


def run_live_lists_from_folders(spark: SparkSession, txn_feed: str, flagged_feed: str, lost_feed: str,
                                output_dir: str, checkpoint_dir: str, txn_schema: StructType,
                                flagged_schema: StructType, lost_schema: StructType) -> StreamingQuery:
    return run_live_lists(spark, parquet_feed(spark, txn_feed, txn_schema),
                          parquet_feed(spark, flagged_feed, flagged_schema),
                          parquet_feed(spark, lost_feed, lost_schema), output_dir, checkpoint_dir)


def live_list_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, ALERT_SCHEMA).select(*ALERT_COLUMNS)
