"""Row-by-row rolling aggregates of the sales stream.

A streaming aggregation in update mode publishes only the latest value per key and
micro-batch; the rolling jobs emit one row per record. Each micro-batch is handled
with batch DataFrame operations:

1. the batch's records get their running values within the batch from the two-level
   prefix scan (``operators.running``), so a month holding most of the batch is still
   split over many tasks;
2. the state after the previous batch (one row per month: count, total, minimum and
   maximum with the earliest records holding them, the month's first record) is read
   from the state log in the checkpoint folder and folded in;
3. the records' rows are appended to the output and the full state after this batch
   to the state log, both under the batch id; a replayed batch writes a newer attempt
   that supersedes the old one. Each batch reads only the previous batch's state.

Records must reach the stream in ``seq`` order, as a feed delivers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.operators.joins import bounded_broadcast
from tidewater.operators.running import (
    first_row,
    running_aggregates,
    running_count,
    running_max_by,
    running_min_by,
    running_sum,
)
from tidewater.sources import schemas
from tidewater.streaming.runner import (
    batch_folder,
    parquet_feed,
    previous_state,
    read_batches,
    run_available,
    seed_state,
)

TRACE = StructType([
    StructField("seq", LongType()), StructField("month", StringType()),
    StructField("records", LongType()), StructField("profit_sum", LongType()),
    StructField("avg_profit", DoubleType()),
    StructField("profit_min", LongType()), StructField("min_seq", LongType()),
    StructField("profit_max", LongType()), StructField("max_seq", LongType()),
    StructField("first_seq", LongType()), StructField("sale_date", StringType()),
    StructField("category", StringType()), StructField("product", StringType()),
])

STATE = StructType([
    StructField("month", StringType()), StructField("records", LongType()), StructField("profit_sum", LongType()),
    StructField("profit_min", LongType()), StructField("min_seq", LongType()),
    StructField("profit_max", LongType()), StructField("max_seq", LongType()),
    StructField("first_seq", LongType()), StructField("sale_date", StringType()),
    StructField("category", StringType()), StructField("product", StringType()),
])

CARRIED = ("sale_date", "category", "product")
RUNNING = {"_n": running_count(), "_s": running_sum("profit"), "_mn": running_min_by("profit"),
           "_mx": running_max_by("profit"), "_f": first_row(*CARRIED)}


def _fold(prior: str, n: Column, s: Column, mn: Column, mx: Column, first: Column) -> list[Column]:
    """Running values after folding a month's earlier state (columns ``{prior}_*``,
    null for a new month) into values computed within the batch."""
    def p(c: str) -> Column:
        return F.col(f"{prior}_{c}")

    has = p("records").isNotNull()
    # the earlier record wins ties, and earlier batches hold earlier records
    keep_min = has & (p("profit_min") <= mn.getField("value"))
    keep_max = has & (p("profit_max") >= mx.getField("value"))
    records = F.coalesce(p("records"), F.lit(0)) + n
    total = F.coalesce(p("profit_sum"), F.lit(0)) + s
    return [
        records.alias("records"), total.alias("profit_sum"), (total / records).alias("avg_profit"),
        F.when(keep_min, p("profit_min")).otherwise(mn.getField("value")).cast("long").alias("profit_min"),
        F.when(keep_min, p("min_seq")).otherwise(mn.getField("order")).alias("min_seq"),
        F.when(keep_max, p("profit_max")).otherwise(mx.getField("value")).cast("long").alias("profit_max"),
        F.when(keep_max, p("max_seq")).otherwise(-mx.getField("order")).alias("max_seq"),
        F.when(has, p("first_seq")).otherwise(first.getField("order")).alias("first_seq"),
        *[F.when(has, p(c)).otherwise(first.getField(c)).alias(c) for c in CARRIED],
    ]


def fold_batch(priced: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trace rows of one batch of priced records, and each month's state after it."""
    prior = bounded_broadcast(prior.select(*[F.col(c).alias(f"_p_{c}") for c in STATE.fieldNames()]))
    on_month = F.col("month") == F.col("_p_month")
    local = running_aggregates(priced, ["month"], "seq", RUNNING)
    trace = local.join(prior, on_month, "left").select(
        "seq", "month", *_fold("_p", F.col("_n"), F.col("_s"), F.col("_mn"), F.col("_mx"), F.col("_f")))
    whole = priced.groupBy("month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("profit").alias("_s"),
        F.min(F.struct(F.col("profit").alias("value"), F.col("seq").alias("order"))).alias("_mn"),
        F.max(F.struct(F.col("profit").alias("value"), (-F.col("seq")).alias("order"))).alias("_mx"),
        F.min(F.struct(F.col("seq").alias("order"), *[F.col(c).alias(c) for c in CARRIED])).alias("_f"))
    state = whole.join(prior, on_month, "full").select(
        F.coalesce("month", "_p_month").alias("month"),
        *_fold("_p", F.coalesce("_n", F.lit(0)), F.coalesce("_s", F.lit(0)), F.col("_mn"), F.col("_mx"),
               F.col("_f")))
    return trace.select(*TRACE.fieldNames()), state.select(*STATE.fieldNames())


def _priced(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("profit").isNotNull()).select("seq", "month", "profit", *CARRIED)


def run_rolling_trace(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                      emit=None) -> StreamingQuery:
    """Run the rolling trace until the available records are read. ``emit`` may turn
    the trace rows into the rows to publish (for example the count trigger)."""
    state_log = f"{checkpoint_dir}/month_state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prior = previous_state(spark, state_log, batch_id, STATE).persist()
        trace, state = fold_batch(_priced(batch), prior)
        out = emit(trace) if emit else trace
        out.write.parquet(batch_folder(output_dir, batch_id))
        state.write.parquet(batch_folder(state_log, batch_id))
        prior.unpersist()
        batch.unpersist()

    seed_state(spark, state_log, STATE)
    sales = parquet_feed(spark, feed_dir, schemas.PROFIT_LOG)
    return run_available(sales.writeStream.foreachBatch(handle), checkpoint_dir)


def rolling_trace_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, TRACE).select(*TRACE.fieldNames())


def count_trigger_rows(trace: DataFrame, n: int = 5) -> DataFrame:
    """After every ``n``-th record of a month: the cumulative count and total, with the
    month's first category and product (the totals never reset)."""
    return trace.where(F.col("records") % n == 0).select("month", "records", "seq", "category", "product",
                                                         "profit_sum")


COUNT_TRIGGER = StructType([StructField("month", StringType()), StructField("records", LongType()),
                            StructField("seq", LongType()), StructField("category", StringType()),
                            StructField("product", StringType()), StructField("profit_sum", LongType())])


def run_count_trigger(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                      n: int = 5) -> StreamingQuery:
    return run_rolling_trace(spark, feed_dir, output_dir, checkpoint_dir, lambda t: count_trigger_rows(t, n))


def count_trigger_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, COUNT_TRIGGER).select(*COUNT_TRIGGER.fieldNames())
