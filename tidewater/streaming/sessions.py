"""Unkeyed activity sessions over the readings stream.

Each micro-batch finds its sessions with the batch operator, together with the session that
the batches before it left open. All sessions are published; the open one is replaced by its
grown form in the next batch, so the latest activity is never missing from the result.

Event time is assumed to ascend: a reading more than one gap before the open session can only
belong to a session that has closed, and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.sensors import SESSION_GAP_MS, joined_moments, session_columns
from tidewater.sources import schemas
from tidewater.streaming.runner import (
    BATCH_COL, batch_folder, parquet_feed, previous_state, read_batches, run_available, seed_state)

SESSIONS = schemas.table(
    first_ms="long", last_ms="long", readings="long", value_sum="long", open="boolean")


def run_session_sums(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                     gap_ms: int = SESSION_GAP_MS) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        left_open = previous_state(session, output_dir, batch_id, SESSIONS).where("open").drop("open")
        moments = batch.groupBy(F.col("epoch_ms").alias("last_ms")).agg(
            F.first("epoch_ms").alias("first_ms"), F.count("*").alias("readings"),
            F.sum("value").cast("long").alias("value_sum"))
        was_open = left_open.first()
        if was_open:
            # Readings inside the open session count at its end, where later ones continue it.
            moments = moments.where(F.col("last_ms") >= was_open.first_ms - gap_ms).withColumn(
                "last_ms", F.greatest("last_ms", F.lit(was_open.last_ms))).unionByName(left_open)
        found = joined_moments(moments, gap_ms).persist()
        newest = found.agg(F.max("last_ms")).first()[0]
        found.withColumn("open", F.col("last_ms") == F.lit(newest)).write.parquet(batch_folder(output_dir, batch_id))
        found.unpersist()

    seed_state(spark, output_dir, SESSIONS)
    readings = parquet_feed(spark, feed_dir, schemas.SENSOR_READINGS)
    return run_available(readings.writeStream.foreachBatch(publish), checkpoint_dir)


def session_result(spark: SparkSession, output_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """All closed sessions and, of the open one, its latest form."""
    found = read_batches(spark, output_dir, SESSIONS)
    newest = found.agg(F.max(BATCH_COL).alias("newest"))
    current = found.join(F.broadcast(newest), ~F.col("open") | (F.col(BATCH_COL) == F.col("newest")), "left_semi")
    return session_columns(current, gap_ms)
