"""The transaction feed as a stream: parsing its text lines, and dropping redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources import schemas
from tidewater.sources.feeds import TXN_LINE
from tidewater.sources.text import parse_delimited
from tidewater.streaming.runner import batch_folder, line_feed, parquet_feed, read_batches, run_available

# What two deliveries of one transaction have in common.
CONTENT = [c for c in schemas.CARD_TXNS.fieldNames() if c not in ("feed_offset", "received_at")]


def run_txn_parsing(spark: SparkSession, lines_dir: str, output_dir: str, quarantine_dir: str,
                    checkpoint_dir: str) -> StreamingQuery:
    """Typed transactions to ``output_dir``, lines that do not parse to ``quarantine_dir``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = parse_delimited(batch, TXN_LINE)
        rows.write.parquet(batch_folder(output_dir, batch_id))
        rejected.write.parquet(batch_folder(quarantine_dir, batch_id))

    return run_available(line_feed(spark, lines_dir).writeStream.foreachBatch(publish), checkpoint_dir)


def parsed_txns(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir).select(*[f.name for f in TXN_LINE])


def first_deliveries(txns: DataFrame) -> DataFrame:
    """Each streamed transaction once, in the micro-batch of its first delivery.

    Spark keeps one state row per transaction for good, as copies may come at any time. The
    clock stands still within a micro-batch, so a transaction is new while the clock of its
    first and last delivery agree.
    """
    clocked = txns.withColumn("_clock", F.current_timestamp())
    seen = clocked.groupBy(*CONTENT).agg(
        F.min(F.struct("feed_offset", "received_at")).alias("first"),
        F.min("_clock").alias("_first_clock"), F.max("_clock").alias("_last_clock"))
    return seen.where("_first_clock = _last_clock").select("first.*", *CONTENT).select(*txns.columns)


def run_first_deliveries(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each transaction to ``output_dir`` when it first arrives."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_folder(output_dir, batch_id))

    new = first_deliveries(parquet_feed(spark, feed_dir, schemas.CARD_TXNS))
    return run_available(new.writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir)


def delivered_txns(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, schemas.CARD_TXNS).select(*schemas.CARD_TXNS.fieldNames())


# The transactions without redeliveries in DuckDB.
FIRST_DELIVERIES_SQL = f"""
SELECT * FROM card_txns
QUALIFY row_number() OVER (PARTITION BY {", ".join(CONTENT)} ORDER BY feed_offset) = 1
"""
