"""State across micro-batches: ten-reading count windows per sensor and the lookup of
their unfinished groups.

Count windows run per micro-batch on batch DataFrame operations. The state is one
row per sensor in the checkpoint folder: readings counted so far and the sum of the
unfinished group. A micro-batch reads and writes the state of its own sensors'
buckets only (see ``keyed_state``). Each micro-batch numbers its readings per sensor
with the two-level prefix scan (so the hot sensor is split over many tasks), offsets
the numbers by the sensor's earlier count, sums each group of ``n`` within the
batch, adds the earlier part of a group that began in an earlier batch, and emits
the groups that are complete. Output and state are written under the batch id; a
batch replayed after a stop writes a newer attempt that supersedes the old one, so a
restart continues the unfinished groups with nothing lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.operators.joins import bounded_broadcast
from tidewater.operators.running import running_aggregates, running_count
from tidewater.sources import schemas
from tidewater.streaming.keyed_state import KeyedState, buckets_of
from tidewater.streaming.runner import batch_folder, parquet_feed, read_batches, run_until_caught_up

GROUP_OUTPUT = StructType([StructField("sensor_id", LongType()), StructField("group_no", LongType()),
                           StructField("value_sum", LongType()), StructField("last_arrival_seq", LongType())])
COUNT_STATE = StructType([StructField("sensor_id", LongType()), StructField("counted", LongType()),
                          StructField("pending_sum", LongType())])


def count_state(spark: SparkSession, checkpoint_dir: str) -> KeyedState:
    return KeyedState(spark, f"{checkpoint_dir}/sensor_state", COUNT_STATE)


def batch_groups(readings: DataFrame, prior: DataFrame, n: int) -> DataFrame:
    """The groups of ``n`` that one batch of non-null readings touches, with their rows
    and sums including the part counted in earlier batches."""
    prior = bounded_broadcast(prior.select(F.col("sensor_id").alias("_p_sensor"), F.col("counted").alias("_p_n"),
                                           F.col("pending_sum").alias("_p_sum")))
    local = running_aggregates(readings, ["sensor_id"], "arrival_seq", {"_pos": running_count()})
    numbered = (local.join(prior, local["sensor_id"] == prior["_p_sensor"], "left")
                .withColumn("_before", F.coalesce("_p_n", F.lit(0)))
                .withColumn("group_no", F.floor((F.col("_before") + F.col("_pos") - 1) / n).cast("long") + 1))
    groups = numbered.groupBy("sensor_id", "group_no").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("value").alias("_s"), F.max("arrival_seq").alias("_last"),
        F.first("_before").alias("_before"), F.first(F.coalesce("_p_sum", F.lit(0))).alias("_p_sum"))
    # the part of a group that earlier batches already counted
    carried = F.when(F.col("group_no") == F.floor(F.col("_before") / n) + 1, F.col("_before") % n).otherwise(0)
    return (groups.withColumn("_rows", F.col("_c") + carried)
            .withColumn("_sum", F.col("_s") + F.when(carried > 0, F.col("_p_sum")).otherwise(0)))


def completed_groups(groups: DataFrame, n: int) -> DataFrame:
    return groups.where(F.col("_rows") == n).select(
        "sensor_id", "group_no", F.col("_sum").cast("long").alias("value_sum"),
        F.col("_last").alias("last_arrival_seq"))


def new_state(groups: DataFrame, n: int) -> DataFrame:
    """Each touched sensor's readings counted so far and the sum of its unfinished group."""
    last = groups.groupBy("sensor_id").agg(
        F.max_by(F.struct("_rows", "_sum"), F.col("group_no")).alias("_g"),
        F.sum("_c").alias("_added"), F.first("_before").alias("_before"))
    return last.select(
        "sensor_id", (F.col("_before") + F.col("_added")).alias("counted"),
        F.when(F.col("_g._rows") < n, F.col("_g._sum")).otherwise(0).cast("long").alias("pending_sum"))


def fold_count_windows(readings: DataFrame, prior: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Completed groups of one batch of non-null readings, and each sensor's new state."""
    groups = batch_groups(readings, prior, n)
    return completed_groups(groups, n), new_state(groups, n)


def run_count_windows(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                      n: int = 10, every: str = "1 second") -> StreamingQuery:
    """Run the count windows with a checkpoint commit every ``every`` until the
    available readings are processed, then cancel; the checkpoint and the state log
    are kept, and a later call with the same folders resumes the unfinished groups."""
    state, sensor = count_state(spark, checkpoint_dir), F.col("sensor_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valued = batch.where(F.col("value").isNotNull()).select("sensor_id", "arrival_seq", "value")
        buckets = buckets_of(valued, sensor)
        prior = state.before(batch_id, buckets).persist()
        # both outputs come from the per-group sums, computed once
        groups = batch_groups(valued, prior, n).persist()
        completed_groups(groups, n).write.parquet(batch_folder(output_dir, batch_id))
        touched = new_state(groups, n)
        untouched = prior.join(touched.select("sensor_id"), "sensor_id", "left_anti")
        state.replace(batch_id, buckets, touched.unionByName(untouched), sensor)
        groups.unpersist()
        prior.unpersist()
        batch.unpersist()

    state.seed()
    readings = parquet_feed(spark, feed_dir, schemas.SENSOR_READINGS)
    return run_until_caught_up(readings.writeStream.foreachBatch(handle), checkpoint_dir, every)


def count_window_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, GROUP_OUTPUT).select(*GROUP_OUTPUT.fieldNames())


def pending_state(spark: SparkSession, checkpoint_dir: str, n: int = 10, sensors: DataFrame | None = None) -> DataFrame:
    """The unfinished group per sensor, looked up by key in the count-window job's
    saved state: its row count and value sum. Sensors with nothing pending are absent.
    With ``sensors`` (``sensor_id``), only theirs are read."""
    saved = count_state(spark, checkpoint_dir)
    if sensors is None:
        state = saved.latest()
    else:
        state = saved.latest(buckets_of(sensors, F.col("sensor_id"))).join(sensors, "sensor_id", "left_semi")
    return (state.select("sensor_id", (F.col("counted") % n).alias("pending_count"), "pending_sum")
            .where(F.col("pending_count") > 0))
