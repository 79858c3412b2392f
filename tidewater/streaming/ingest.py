"""Append-only streaming copies: the message log into a per-topic table, and a sales
stream queried as a named table into delimited text.

Both use Spark's file sink, which records every committed file in its own log in the
output folder, so a micro-batch replayed after a stop is never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidewater.sources import schemas
from tidewater.sources.sinks import NULL_FIELD
from tidewater.streaming.runner import parquet_feed, run_available


def kafka_log(spark: SparkSession, bootstrap_servers: str, topics: str,
              starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic list as a streaming message log (needs Spark's Kafka connector on
    the classpath). Offsets are tracked in the query's checkpoint."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load())


def decode_messages(log: DataFrame) -> DataFrame:
    """Messages of a Kafka-shaped log (``value`` as bytes) as UTF-8 text rows."""
    return log.select(F.col("offset").alias("feed_offset"), "topic",
                      F.col("partition").alias("partition_no"),
                      F.col("timestamp").alias("published_at"),
                      F.col("value").cast("string").alias("value"))


def run_topic_ingest(spark: SparkSession, log: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Copy every message of ``log`` (a streaming Kafka-shaped DataFrame, for example
    ``spark.readStream.format("kafka")...load()``) into ``output_dir``, one folder per
    topic."""
    writer = (decode_messages(log).writeStream.format("parquet").outputMode("append")
              .partitionBy("topic").option("path", output_dir))
    return run_available(writer, checkpoint_dir)


def run_topic_ingest_from_folder(spark: SparkSession, log_dir: str, output_dir: str,
                                 checkpoint_dir: str) -> StreamingQuery:
    return run_topic_ingest(spark, parquet_feed(spark, log_dir, schemas.MESSAGE_LOG), output_dir, checkpoint_dir)


def topic_table(spark: SparkSession, output_dir: str) -> DataFrame:
    t = spark.read.schema(schemas.TEXT_FEED).parquet(output_dir)  # a topic of digits stays text
    return t.select("feed_offset", "topic", "partition_no", "published_at", "value")


SALES_VIEW_SCHEMA = StructType([StructField("seq", LongType()), StructField("month", StringType()),
                                StructField("profit", IntegerType())])


def run_sales_view(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                   view: str = "sales_stream") -> StreamingQuery:
    """Register the sales stream as ``view`` with named columns, query it in SQL and
    append the projection to delimited text files."""
    stream = parquet_feed(spark, feed_dir, schemas.PROFIT_LOG)
    stream.toDF(*schemas.PROFIT_LOG.fieldNames()).createOrReplaceTempView(view)
    projected = spark.sql(f"SELECT seq, month, profit FROM {view}")
    writer = (projected.writeStream.format("csv").outputMode("append")
              .option("header", "false").option("sep", ",")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("path", output_dir))
    return run_available(writer, checkpoint_dir)


def sales_view_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return (spark.read.schema(SALES_VIEW_SCHEMA).option("sep", ",").option("mode", "FAILFAST")
            .option("nullValue", NULL_FIELD).csv(output_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results

TOPIC_TABLE_SQL = "SELECT feed_offset, topic, partition_no, published_at, value FROM text_feed"

SALES_VIEW_SQL = "SELECT seq, month, profit FROM profit_log"
