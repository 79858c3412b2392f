"""Feeds, runs and sinks shared by the streaming jobs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COL = "_batch_id"
ATTEMPT_COL = "_attempt"


def batch_folder(folder: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id`` under ``folder``.

    A micro-batch replayed after a stop writes a new attempt next to the old one and
    nothing is deleted; ``read_batches`` keeps only the latest attempt of each batch.
    """
    stamp = f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    return f"{folder}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={stamp}"


def read_attempts(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of the latest attempt under one batch's folder."""
    full = StructType(schema.fields + [StructField(ATTEMPT_COL, StringType())])
    written = spark.read.schema(full).parquet(folder)
    latest = F.broadcast(written.agg(F.max(ATTEMPT_COL).alias(ATTEMPT_COL)))
    return written.join(latest, ATTEMPT_COL, "left_semi").drop(ATTEMPT_COL)


def previous_state(spark: SparkSession, folder: str, batch_id: int, schema: StructType) -> DataFrame:
    """The full state table that micro-batch ``batch_id - 1`` wrote with ``batch_folder``.

    Micro-batches of a query without stateful operators are numbered consecutively and
    a replayed batch keeps its number, so the previous batch's folder holds the state
    to continue from; only that folder is read, however long the stream has run.
    Write an empty state as batch -1 before the first run.
    """
    return read_attempts(spark, f"{folder}/{BATCH_COL}={batch_id - 1}", schema)


def seed_state(spark: SparkSession, folder: str, schema: StructType) -> None:
    """An empty state as batch -1, so the first micro-batch has a previous state."""
    spark.createDataFrame([], schema).write.parquet(batch_folder(folder, -1))


def read_batches(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """The rows written under ``folder`` by ``batch_folder``, latest attempt per batch,
    with the batch id as a column. With ``schema`` (the written columns), a folder whose
    batches wrote no rows reads as empty instead of failing."""
    reader = spark.read
    if schema is not None:
        full = StructType(schema.fields + [StructField(BATCH_COL, LongType()), StructField(ATTEMPT_COL, StringType())])
        reader = reader.schema(full)
    written = reader.parquet(folder)
    latest = F.broadcast(written.groupBy(BATCH_COL).agg(F.max(ATTEMPT_COL).alias(ATTEMPT_COL)))
    return written.join(latest, [BATCH_COL, ATTEMPT_COL], "left_semi").drop(ATTEMPT_COL)


def parquet_feed(spark: SparkSession, folder: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, oldest files first.

    A micro-batch takes all new files, or at most ``max_files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def line_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in a folder as a stream of UTF-8 lines (a ``value`` column)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which state variables and timers need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def run_available(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    """Process everything available now in as many micro-batches as the source allows,
    then stop. Progress is in ``checkpoint_dir``; a later call continues from it."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str,
                        every: str = "1 second") -> StreamingQuery:
    """Run with a micro-batch (and checkpoint commit) every ``every``, wait until all
    input available now is processed, then cancel the query.

    The checkpoint stays where it is, so starting again with the same folder resumes
    exactly after the last committed micro-batch.
    """
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(processingTime=every).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def delimited_feed(spark: SparkSession, folder: str, schema: StructType, sep: str = ",",
                   header: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delimited text files arriving in a folder as a typed stream; a malformed line
    fails the query."""
    reader = (spark.readStream.schema(schema).option("sep", sep).option("header", header)
              .option("mode", "FAILFAST"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def upsert_log_writer(updates: DataFrame, output_dir: str) -> DataStreamWriter:
    """Publish each micro-batch's changed rows to its own folder under ``output_dir``.

    A batch replayed after a failure is written again as a newer attempt, which
    supersedes the old one. ``latest_values`` folds the log into the current table.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_folder(output_dir, batch_id))

    return updates.writeStream.outputMode("update").foreachBatch(publish)


def latest_values(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: per key, the row of the latest batch."""
    log = read_batches(spark, output_dir)
    values = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    latest = F.max_by(F.struct(*[F.col(c).alias(c) for c in values]), F.col(BATCH_COL))
    g = log.groupBy(*keys).agg(latest.alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
