"""Payments far above what a customer usually pays, and the customers' running profiles.

A profile is the number and total of all payments so far. A micro-batch takes each customer's
saved profile as one payment before its own ones, so one running sum gives what came earlier, and
even a customer with most of the payments is spread over many tasks. Profiles are kept in the
checkpoint folder (see ``keyed_state``), where they can be looked up after a stop, also as they
were after an earlier micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.running import running_aggregates, running_sum
from tidewater.sources import schemas
from tidewater.streaming.keyed_state import BUCKETS, KeyedState, buckets_of
from tidewater.streaming.runner import batch_folder, parquet_feed, read_batches, run_available

UNUSUAL = schemas.table(feed_offset="long", txn_id="string", customer_id="string", amount="int", earlier="long", usual_amount="double")
PROFILE = schemas.table(customer_id="string", payments="long", total="long")
# The place of saved profiles in the feed, before all payments.
BEFORE_ALL = -(1 << 62)


def profile_state(spark: SparkSession, checkpoint_dir: str) -> KeyedState:
    return KeyedState(spark, f"{checkpoint_dir}/profiles", PROFILE)


def after_profiles(paid: DataFrame, profiles: DataFrame) -> DataFrame:
    """``paid`` with the saved profiles of its customers in front, each as one row."""
    saved = profiles.select(F.lit(BEFORE_ALL).cast("long").alias("feed_offset"), "customer_id", "payments", "total")
    return (paid.withColumns({"payments": F.lit(1).cast("long"), "total": F.col("amount").cast("long")})
            .unionByName(saved, allowMissingColumns=True))


def unusual_payments(payments: DataFrame, factor: int, history: int) -> DataFrame:
    """The rows of ``after_profiles`` above ``factor`` times the mean of at least ``history`` earlier payments."""
    seen = running_aggregates(payments, ["customer_id"], "feed_offset",
                              {"earlier": running_sum("payments"), "spent": running_sum("total")}, include_current=False)
    unusual = (F.col("earlier") >= history) & (F.col("total") * F.col("earlier") > factor * F.col("spent"))
    return (seen.where((F.col("feed_offset") > BEFORE_ALL) & unusual)
            .withColumn("usual_amount", F.col("spent") / F.col("earlier")).select(*UNUSUAL.fieldNames()))


def run_unusual_amounts(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str, factor: int = 10,
                        history: int = 10, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write every payment above ``factor`` times the mean of the customer's earlier ones, once
    there are at least ``history`` of them. ``unusual_amounts`` reads them."""
    state, customer = profile_state(spark, checkpoint_dir), F.col("customer_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        buckets = buckets_of(batch, customer)
        payments = after_profiles(batch, state.before(batch_id, buckets))
        unusual_payments(payments, factor, history).write.parquet(batch_folder(output_dir, batch_id))
        profiles = payments.groupBy("customer_id").agg(F.sum("payments").alias("payments"), F.sum("total").alias("total"))
        state.replace(batch_id, buckets, profiles, customer)

    state.seed()
    txns = parquet_feed(spark, feed_dir, schemas.CARD_TXNS, max_files_per_trigger)
    paid = txns.where("amount IS NOT NULL").select("feed_offset", "txn_id", "customer_id", "amount")
    return run_available(paid.writeStream.foreachBatch(handle), checkpoint_dir)


def unusual_amounts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, UNUSUAL).select(*UNUSUAL.fieldNames())


def customer_profiles(spark: SparkSession, checkpoint_dir: str, batch_id: int | None = None) -> DataFrame:
    """Saved profiles of a stopped job, by default after its last micro-batch: ``customer_id``,
    ``payments`` and ``total``."""
    state = profile_state(spark, checkpoint_dir)
    return state.latest() if batch_id is None else state.before(batch_id + 1, list(range(BUCKETS)))


UNUSUAL_AMOUNTS_SQL = """
WITH p AS (
  SELECT feed_offset, txn_id, customer_id, amount, count(*) OVER earlier_ones AS earlier, avg(amount) OVER earlier_ones AS usual_amount,
         sum(amount) OVER earlier_ones AS total
  FROM card_txns WHERE amount IS NOT NULL
  WINDOW earlier_ones AS (PARTITION BY customer_id ORDER BY feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feed_offset, txn_id, customer_id, amount, earlier, usual_amount FROM p WHERE earlier >= 10 AND amount * earlier > 10 * total
"""
