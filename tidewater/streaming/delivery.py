"""Delivery of readings to a sink in groups of a set size.

Rows are held back in the checkpoint folder until a group is full, also across a stop. Every
group is written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.operators.running import running_aggregates, running_count
from tidewater.sources import schemas
from tidewater.streaming.runner import (
    batch_folder, parquet_feed, previous_state, read_batches, run_available, seed_state)

# A delivered or held reading with its group; held ones name the group they wait for.
GROUPED = StructType([StructField("group_no", LongType()), *schemas.SENSOR_READINGS.fields])


def run_group_delivery(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                       threshold: int, end_of_feed: bool = False) -> StreamingQuery:
    """Deliver each ``threshold`` readings, in order of arrival, as one numbered group.

    Fewer than ``threshold`` rows stay held back for a later start. With ``end_of_feed``
    nothing is held back: each micro-batch also delivers its last, shorter group.
    """
    held_dir = f"{checkpoint_dir}/held_back"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        held = previous_state(batch.sparkSession, held_dir, batch_id, GROUPED).persist()
        # The row without a reading keeps the number of groups delivered so far.
        done = held.where("arrival_seq IS NULL").agg(F.coalesce(F.max("group_no"), F.lit(0))).first()[0]
        waiting = held.where("arrival_seq IS NOT NULL").drop("group_no").unionByName(batch)
        numbered = running_aggregates(waiting, [], "arrival_seq", {"_position": running_count()})
        grouped = numbered.select(
            (F.floor((F.col("_position") - 1) / threshold) + 1 + done).cast("long").alias("group_no"),
            *schemas.SENSOR_READINGS.fieldNames()).persist()
        rows = grouped.count()
        full = done + (-(-rows // threshold) if end_of_feed else rows // threshold)
        # All groups but a last one have the same size, so cutting files by rows cuts between groups.
        (grouped.where(F.col("group_no") <= full).repartition("group_no").sortWithinPartitions("group_no", "arrival_seq")
         .write.option("maxRecordsPerFile", threshold).parquet(batch_folder(output_dir, batch_id)))
        marker = batch.sparkSession.createDataFrame([(full, None, None, None, None)], GROUPED)
        (grouped.where(F.col("group_no") > full).unionByName(marker)
         .write.parquet(batch_folder(held_dir, batch_id)))
        grouped.unpersist()
        held.unpersist()

    seed_state(spark, held_dir, GROUPED)
    readings = parquet_feed(spark, feed_dir, schemas.SENSOR_READINGS)
    return run_available(readings.writeStream.foreachBatch(deliver), checkpoint_dir)


def delivered_groups(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, GROUPED).select(*GROUPED.fieldNames())
