"""The card-fraud job as a restartable stream.

The two list rules raise their alerts as transactions arrive. The two window rules wait
until a ten-second window of the arrival clock (``received_at``) is over: the transactions
of open windows are carried from one micro-batch to the next as ordinary rows, and those of
closed ones go through the batch rules. So a customer's busy window is never held in one
state row, and what is carried is at most the last ten seconds of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import keep_listed, list_keys
from tidewater.operators.routing import union_all
from tidewater.plans.fraud import ALERT_COLUMNS, city_change_alerts, velocity_alerts
from tidewater.session import ensure_rdd_checkpoint_dir
from tidewater.sources import schemas
from tidewater.streaming.runner import batch_folder, parquet_feed, previous_state, read_batches, run_available, seed_state

WINDOW_US = 10_000_000
ALERTS = schemas.table(rule="string", feed_offset="long", txn_id="string", customer_id="string",
                       window_start="timestamp", n="long")
OPEN_TXNS = schemas.table(feed_offset="long", txn_id="string", customer_id="string", city="string",
                          received_at="timestamp")


def list_alerts(txns: DataFrame, keys: DataFrame, key: str, rule: str) -> DataFrame:
    return keep_listed(txns.select("feed_offset", "txn_id", "customer_id", "card_id"), keys, key).select(
        F.lit(rule).alias("rule"), "feed_offset", "txn_id", "customer_id",
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("long").alias("n"))


def window_alerts(txns: DataFrame) -> DataFrame:
    """Velocity and city-change alerts of whole windows of the arrival clock."""
    velocity = velocity_alerts(txns, "received_at").select(
        F.lit("velocity").alias("rule"), F.col("first_feed_offset").alias("feed_offset"),
        F.col("first_txn_id").alias("txn_id"), "customer_id", "window_start", F.col("txn_count").alias("n"))
    city = city_change_alerts(txns, "received_at").select(
        F.lit("city_change").alias("rule"), "feed_offset", "txn_id", "customer_id", "window_start",
        F.col("changes").alias("n"))
    return velocity.unionByName(city)


def run_fraud_stream(spark: SparkSession, feed_dir: str, flagged: DataFrame, lost: DataFrame, output_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the fraud stream until the available transactions are read.

    A window closes when a transaction arrives at or after its end; a transaction that comes
    later still takes part in the list rules only, as does one without an arrival time. The two
    lists are static for the run: their distinct keys are computed once.
    """
    ensure_rdd_checkpoint_dir(spark)
    flagged_keys = list_keys(flagged, "customer_id").checkpoint()
    lost_keys = list_keys(lost, "card_id").checkpoint()
    open_dir = f"{checkpoint_dir}/open_txns"
    at = F.unix_micros("received_at")
    window_end = at - F.pmod(at, F.lit(WINDOW_US)) + WINDOW_US

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        left_open = previous_state(batch.sparkSession, open_dir, batch_id, OPEN_TXNS)
        # The latest transaction so far is always in an open window.
        seen = left_open.agg(F.max(at)).first()[0]
        timed = batch.select(*OPEN_TXNS.fieldNames()).where("received_at IS NOT NULL")
        if seen is not None:
            timed = timed.where(window_end > seen)
        txns = left_open.unionByName(timed).persist()
        closed = window_end <= F.lit(txns.agg(F.max(at)).first()[0]).cast("long")
        union_all([list_alerts(batch, flagged_keys, "customer_id", "flagged_customer"),
                   list_alerts(batch, lost_keys, "card_id", "lost_card"),
                   window_alerts(txns.where(closed))]).write.parquet(batch_folder(output_dir, batch_id))
        txns.where(~closed).write.parquet(batch_folder(open_dir, batch_id))
        txns.unpersist()
        batch.unpersist()

    seed_state(spark, open_dir, OPEN_TXNS)
    feed = parquet_feed(spark, feed_dir, schemas.CARD_TXNS, max_files_per_trigger)
    return run_available(feed.writeStream.foreachBatch(publish), checkpoint_dir)


def fraud_stream_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, ALERTS).select(*ALERT_COLUMNS)
