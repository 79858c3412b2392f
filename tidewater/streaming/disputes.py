"""Reports of lost cards matched with the card's payments, while both keep arriving.

Either side may come first. Spark keeps payments and reports in its join state only as long as
something can still arrive that they match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.scalars import utc_time
from tidewater.sources import schemas
from tidewater.streaming.runner import parquet_feed, run_available

DISPUTES = schemas.table(feed_offset="long", reported_at="timestamp", card_id="string", txn_id="string", received_at="timestamp",
                         amount="int", phase="string")


def run_report_quarantine(spark: SparkSession, reports_dir: str, quarantine_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the reports without a valid time to Parquet files."""
    reports = parquet_feed(spark, reports_dir, schemas.LOST_CARDS)
    return run_available(reports.where(utc_time("reported_at").isNull()).writeStream.format("parquet")
                         .option("path", quarantine_dir), checkpoint_dir)


def run_disputes(spark: SparkSession, txns_dir: str, reports_dir: str, output_dir: str, checkpoint_dir: str,
                 before: str = "7 days", after: str = "30 days", out_of_order: str = "1 hour") -> StreamingQuery:
    """Append each payment that lies between ``before`` and ``after`` a report of its card.

    Each feed must be in order of its own times, give or take ``out_of_order``; one may run far
    ahead of the other. Reports of one card at the same time are one report.
    """
    txns = (parquet_feed(spark, txns_dir, schemas.CARD_TXNS).select("feed_offset", "card_id", "txn_id", "received_at", "amount")
            .withWatermark("received_at", out_of_order))
    reports = (parquet_feed(spark, reports_dir, schemas.LOST_CARDS)
               .select(F.col("card_id").alias("lost_card"), utc_time("reported_at").alias("reported_at")).where("reported_at IS NOT NULL")
               .withWatermark("reported_at", out_of_order).dropDuplicates(["lost_card", "reported_at"]))
    in_range = F.col("received_at").between(F.expr(f"reported_at - INTERVAL {before}"), F.expr(f"reported_at + INTERVAL {after}"))
    phase = F.when(F.col("received_at") < F.col("reported_at"), "before_report").otherwise("after_report")
    matched = txns.join(reports, (F.col("card_id") == F.col("lost_card")) & in_range).withColumn("phase", phase)
    return run_available(matched.select(*DISPUTES.fieldNames()).writeStream.format("parquet").option("path", output_dir), checkpoint_dir)


def disputes(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(DISPUTES).parquet(output_dir)


DISPUTES_SQL = """
WITH r AS (SELECT DISTINCT card_id, try_strptime(reported_at, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS reported_at FROM lost_cards)
SELECT feed_offset, r.reported_at, card_id, txn_id, received_at, amount,
       CASE WHEN received_at < r.reported_at THEN 'before_report' ELSE 'after_report' END AS phase
FROM card_txns JOIN r USING (card_id)
WHERE received_at BETWEEN r.reported_at - INTERVAL 7 DAY AND r.reported_at + INTERVAL 30 DAY
"""
