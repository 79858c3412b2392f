"""The dominant words of each message topic, from a summary that does not grow with the vocabulary.

Every micro-batch is summed up in one frequent-items sketch per topic and merged with the sketches
of the batches before it, which are kept in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.functions.scalars import space_tokens
from tidewater.sources import schemas
from tidewater.streaming.runner import BATCH_COL, batch_folder, parquet_feed, previous_state, read_batches, run_available, seed_state

# With this many words a count is off by at most 0.022 % of the topic's words.
TRACKED_WORDS = 10_000
# Words above 0.1 % are always reported and those below 0.05 % never.
MIN_SHARE = 0.00075
MAX_REPORTED = int(1 / MIN_SHARE) + 1


def summed_up(messages: DataFrame) -> DataFrame:
    """``topic``, ``total`` words and their ``sketch``."""
    words = messages.select("topic", F.explode(space_tokens("value")).alias("word"))
    return words.groupBy("topic").agg(F.count("*").alias("total"), F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch"))


def _summary_schema(spark: SparkSession) -> StructType:
    return summed_up(spark.createDataFrame([], "topic string, value string")).schema


def run_frequent_words(spark: SparkSession, feed_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add the messages that arrived in a folder to the summary in ``checkpoint_dir``."""
    summary_dir, schema = f"{checkpoint_dir}/frequent_words", _summary_schema(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        both = summed_up(batch).unionByName(previous_state(batch.sparkSession, summary_dir, batch_id, schema))
        both.groupBy("topic").agg(F.sum("total").alias("total"), F.expr(f"approx_top_k_combine(sketch, {TRACKED_WORDS})").alias("sketch")).write.parquet(
            batch_folder(summary_dir, batch_id))

    seed_state(spark, summary_dir, schema)
    messages = parquet_feed(spark, feed_dir, schemas.TEXT_FEED, max_files_per_trigger)
    return run_available(messages.writeStream.foreachBatch(merge), checkpoint_dir)


def frequent_words(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """``topic``, ``word``, its approximate number ``n`` and the exact ``total`` of the topic's words."""
    summary_dir, schema = f"{checkpoint_dir}/frequent_words", _summary_schema(spark)
    last = read_batches(spark, summary_dir, schema).agg(F.max(BATCH_COL)).first()[0]
    found = previous_state(spark, summary_dir, last + 1, schema)
    return (found.select("topic", "total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {MAX_REPORTED})")).alias("w"))
            .select("topic", F.col("w.item").alias("word"), F.col("w.count").alias("n"), "total")
            .where(F.col("n") >= MIN_SHARE * F.col("total")))
