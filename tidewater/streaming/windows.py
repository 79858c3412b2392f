"""Event-time window aggregates on streams.

* ``run_window_sums``: value sums per five-second window of readings, without those whose
  window had closed before they came. The rule goes reading by reading: a window closes when
  an earlier reading is ``delay_ms`` past its last millisecond. So the sums are the same
  however the feed is cut into micro-batches. With ``delay_ms=1`` this is the ascending-time
  source.
* ``run_distinct_users``: exact distinct users per website and window. It needs no
  watermark: each micro-batch keeps the users it saw, and they are counted when read, so
  visits count however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.sensors import LATE_DELAY_MS, accepted_window_sums
from tidewater.sources import schemas
from tidewater.streaming.runner import (
    batch_folder, parquet_feed, previous_state, read_batches, run_available, seed_state)


SEEN = schemas.table(latest_ms="long")
WINDOW_SUMS = schemas.table(window_start="timestamp", window_end="timestamp", readings="long", value_sum="long")


def run_window_sums(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                    delay_ms: int = LATE_DELAY_MS, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every micro-batch writes its part of each window's sums and the largest event time so far."""
    seen_dir = f"{checkpoint_dir}/latest_reading"

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest = previous_state(batch.sparkSession, seen_dir, batch_id, SEEN).agg(F.max("latest_ms")).first()[0]
        accepted_window_sums(batch, delay_ms, seen_before=latest).write.parquet(batch_folder(output_dir, batch_id))
        (batch.agg(F.greatest(F.max("epoch_ms"), F.lit(latest).cast("long")).alias("latest_ms"))
         .write.parquet(batch_folder(seen_dir, batch_id)))

    seed_state(spark, seen_dir, SEEN)
    readings = parquet_feed(spark, feed_dir, schemas.SENSOR_READINGS, max_files_per_trigger)
    return run_available(readings.writeStream.foreachBatch(publish), checkpoint_dir)


def window_sums_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return (read_batches(spark, output_dir, WINDOW_SUMS).groupBy("window_start", "window_end")
            .agg(F.sum("readings").alias("readings"), F.sum("value_sum").alias("value_sum")))


def run_distinct_users(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Every micro-batch writes the distinct users it saw per website and window."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select("website", F.window("event_time", "10 seconds").alias("w"), "user_id").distinct()
        (seen.select("website", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id")
         .write.parquet(batch_folder(output_dir, batch_id)))

    visits = parquet_feed(spark, feed_dir, schemas.SITE_VISITS)
    return run_available(visits.writeStream.foreachBatch(publish), checkpoint_dir)


def distinct_users_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Exact distinct users per website and window over all micro-batches so far."""
    return (read_batches(spark, output_dir).groupBy("website", "window_start", "window_end")
            .agg(F.count_distinct("user_id").alias("users")))
