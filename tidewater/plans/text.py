"""Word counts over the message log.

Tokenising is a built-in array expression followed by ``explode``; counting is a
grouped count combined map-side, so a very common word only grows per-task partial
counts and a line of thousands of words is one row's array, never a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.scalars import ascii_words, space_tokens
from tidewater.sources.tables import read_table

DEFAULT_TOPIC = "chatter"


def read_feed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_feed", *columns)


def count_words(lines: DataFrame, tokens) -> DataFrame:
    words = lines.where(F.col("value").isNotNull()).select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Case-insensitive counts of the runs of ASCII word characters."""
    return count_words(lines, ascii_words("value"))


def topic_word_counts(feed: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Case-sensitive counts of the space-separated tokens of one topic."""
    return count_words(feed.where(F.col("topic") == topic), space_tokens("value"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(read_feed(spark, tables_dir, "value"))


def topic_word_count(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return topic_word_counts(read_feed(spark, tables_dir, "topic", "value"), topic)


# ---------------------------------------------------------------- DuckDB statements of the same results

WORD_COUNT_SQL = """
SELECT lower(w) AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM text_feed WHERE value IS NOT NULL)
GROUP BY lower(w)
"""

TOPIC_WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_feed WHERE topic = 'chatter' AND value IS NOT NULL)
WHERE w <> '' GROUP BY w
"""
