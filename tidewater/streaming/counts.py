"""Streaming keyed counts and totals published as they change.

Each job is a native streaming aggregation in update mode: Spark keeps one state row
per key in the checkpoint, and every micro-batch publishes the keys it changed to an
upsert log (see ``runner.upsert_log_writer``). ``*_result`` folds the log into the
current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.scalars import ascii_words
from tidewater.operators.joins import drop_listed, list_keys
from tidewater.operators.windows import sliding, tumbling
from tidewater.plans.clickstream import clicks
from tidewater.plans.text import topic_word_counts
from tidewater.streaming.ingest import decode_messages
from tidewater.session import ensure_rdd_checkpoint_dir
from tidewater.sources import schemas
from tidewater.streaming.runner import (
    batch_folder, latest_values, line_feed, parquet_feed, read_batches, rocksdb_state, run_available, upsert_log_writer)

CLICK_WINDOW = ["website", "window_start", "window_end"]


def run_site_clicks(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Clicks per website and ten-second window of event time, however late a visit comes.

    Spark's state store holds one count per window on disk, so a micro-batch reads and
    publishes only the windows it touches and none has to be closed or kept in memory.
    """
    with rocksdb_state(spark):
        visits = parquet_feed(spark, feed_dir, schemas.SITE_VISITS)
        return run_available(upsert_log_writer(clicks(visits), output_dir), checkpoint_dir)


def site_clicks_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_values(spark, output_dir, CLICK_WINDOW)


def word_count_updates(lines: DataFrame) -> DataFrame:
    words = lines.where(F.col("value").isNotNull()).select(F.explode(ascii_words("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def run_word_count(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    lines = parquet_feed(spark, feed_dir, schemas.TEXT_FEED)
    return run_available(upsert_log_writer(word_count_updates(lines), output_dir), checkpoint_dir)


def run_line_word_count(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Word counts over the lines of text files that keep arriving in ``feed_dir``."""
    return run_available(upsert_log_writer(word_count_updates(line_feed(spark, feed_dir)), output_dir), checkpoint_dir)


def word_count_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_values(spark, output_dir, ["word"])


def profit_total_updates(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("profit").isNotNull()).groupBy("month")
            .agg(F.sum("profit").cast("long").alias("profit_sum"), F.count(F.lit(1)).alias("records")))


def run_profit_totals(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    sales = parquet_feed(spark, feed_dir, schemas.PROFIT_LOG)
    return run_available(upsert_log_writer(profit_total_updates(sales), output_dir), checkpoint_dir)


def profit_totals_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_values(spark, output_dir, ["month"])


def run_profit_averages(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Profit per month in two-second windows of arrival, tumbling and sliding by one second.

    Every micro-batch writes the sums and counts of its own records; ``profit_averages_result``
    combines them, so a window may spread over batches and needs no watermark.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        sales = batch.where(F.col("profit").isNotNull())
        sums = [F.count(F.lit(1)).alias("records"), F.sum("profit").cast("long").alias("profit_sum")]
        kinds = {"tumbling": tumbling(sales, "arrived_at", "2 seconds", ["month"], sums),
                 "sliding": sliding(sales, "arrived_at", "2 seconds", "1 second", ["month"], sums)}
        parts = [rows.withColumn("window_kind", F.lit(kind)) for kind, rows in kinds.items()]
        parts[0].unionByName(parts[1]).write.parquet(batch_folder(output_dir, batch_id))

    sales = parquet_feed(spark, feed_dir, schemas.PROFIT_LOG)
    return run_available(sales.writeStream.foreachBatch(publish), checkpoint_dir)


def profit_averages_result(spark: SparkSession, output_dir: str) -> DataFrame:
    totals = read_batches(spark, output_dir).groupBy("window_kind", "month", "window_start", "window_end").agg(
        F.sum("records").alias("records"), F.sum("profit_sum").alias("profit_sum"))
    return totals.withColumn("avg_profit", F.col("profit_sum") / F.col("records")).drop("profit_sum")


def headcount_updates(roster: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Headcount per department of the records whose employee is not excluded; the
    exclusion list is a static table joined to every micro-batch."""
    kept = drop_listed(roster, exclusions, "employee_id")
    return kept.groupBy("department").agg(F.count(F.lit(1)).alias("headcount"))


def run_headcount(spark: SparkSession, feed_dir: str, exclusions: DataFrame, output_dir: str,
                  checkpoint_dir: str) -> StreamingQuery:
    """Run the headcount stream until the available records are read; the static
    exclusion list's distinct ids are materialised once to the checkpoint folder."""
    ensure_rdd_checkpoint_dir(spark)
    excluded = list_keys(exclusions, "employee_id").checkpoint()
    roster = parquet_feed(spark, feed_dir, schemas.STAFF_ROSTER)
    return run_available(upsert_log_writer(headcount_updates(roster, excluded), output_dir), checkpoint_dir)


def headcount_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_values(spark, output_dir, ["department"])


def ingestion_time_click_updates(visits: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Clicks per website in windows of the time each record enters the job.

    The clock is read once per micro-batch, so rows of one batch share a window; the
    counts depend on when the job runs, not on the data.
    """
    stamped = visits.withColumn("ingested_at", F.current_timestamp())
    return (stamped.groupBy("website", F.window("ingested_at", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("website", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "clicks"))


def run_ingestion_time_clicks(spark: SparkSession, feed_dir: str, output_dir: str,
                              checkpoint_dir: str) -> StreamingQuery:
    visits = parquet_feed(spark, feed_dir, schemas.SITE_VISITS)
    return run_available(upsert_log_writer(ingestion_time_click_updates(visits), output_dir), checkpoint_dir)


def run_topic_word_count(spark: SparkSession, log: DataFrame, output_dir: str, checkpoint_dir: str,
                         topic: str = "chatter") -> StreamingQuery:
    """Running case-sensitive counts of the space-separated words of one topic of a
    Kafka-shaped message log (``value`` as UTF-8 bytes), published per micro-batch."""
    messages = decode_messages(log)
    return run_available(upsert_log_writer(topic_word_counts(messages, topic), output_dir), checkpoint_dir)


def run_topic_word_count_from_folder(spark: SparkSession, log_dir: str, output_dir: str, checkpoint_dir: str,
                                     topic: str = "chatter") -> StreamingQuery:
    return run_topic_word_count(spark, parquet_feed(spark, log_dir, schemas.MESSAGE_LOG), output_dir,
                                checkpoint_dir, topic)


# ---------------------------------------------------------------- DuckDB statements of the same results

PROFIT_TOTALS_SQL = """
SELECT month, CAST(sum(profit) AS BIGINT) AS profit_sum, count(*) AS records
FROM profit_log WHERE profit IS NOT NULL GROUP BY month
"""
