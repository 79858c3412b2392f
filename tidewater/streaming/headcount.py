"""Running headcount per department over the employee record feed, where the
exclusion list is itself a feed.

Roster records and exclusion entries arrive as one tagged stream. Each micro-batch:

1. merges its exclusion entries into the exclusion list in the checkpoint folder
   (earliest time per employee), reading and writing only the buckets they fall into;
2. drops the batch's roster records that an entry (this batch or earlier) has
   excluded at or before their ``arrived_at``;
3. adds the batch's per-department counts of kept records to the previous batch's
   totals and writes them to the totals log;
4. numbers the kept records per department in ``seq`` order with the two-level prefix
   scan, adds the department totals of earlier batches (a small table, one row per
   department), and appends one row per kept record to the output.

Of the exclusion list, a batch reads only the buckets its employees fall into.

Everything is written under the batch id; a replayed batch writes a newer attempt
that supersedes the old one, so nothing is counted twice and nothing is deleted. Records must arrive in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.operators.joins import BEGINNING_OF_TIME, bounded_broadcast
from tidewater.operators.running import running_aggregates, running_count
from tidewater.streaming.keyed_state import KeyedState, buckets_of
from tidewater.streaming.runner import (
    batch_folder,
    parquet_feed,
    previous_state,
    read_batches,
    run_available,
    seed_state,
)

OUTPUT_COLUMNS = ["seq", "employee_id", "department", "headcount"]
_ROSTER_FIELDS = ["seq", "employee_id", "department", "arrived_at"]


def tagged_feed(roster: DataFrame, exclusions: DataFrame) -> DataFrame:
    since = F.coalesce(F.col("listed_at"), F.to_timestamp(F.lit(BEGINNING_OF_TIME)))
    records = roster.select(F.lit(False).alias("_entry"), *_ROSTER_FIELDS,
                            F.lit(None).cast("timestamp").alias("since"))
    entries = exclusions.select(F.lit(True).alias("_entry"), F.lit(None).cast("long").alias("seq"),
                                "employee_id", F.lit(None).cast("string").alias("department"),
                                F.lit(None).cast("timestamp").alias("arrived_at"), since.alias("since"))
    return records.unionByName(entries)


EXCLUSION_SCHEMA = StructType([StructField("employee_id", StringType()), StructField("since", TimestampType())])
TOTALS_SCHEMA = StructType([StructField("department", StringType()), StructField("kept", LongType())])
OUTPUT_SCHEMA = StructType([StructField("seq", LongType()), StructField("employee_id", StringType()),
                            StructField("department", StringType()), StructField("headcount", LongType())])


def run_headcount_live(spark: SparkSession, roster: DataFrame, exclusions: DataFrame, output_dir: str,
                       checkpoint_dir: str) -> StreamingQuery:
    excluded, employee = KeyedState(spark, f"{checkpoint_dir}/exclusions", EXCLUSION_SCHEMA), F.col("employee_id")
    totals_log = f"{checkpoint_dir}/department_totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        entries = batch.where(F.col("_entry")).select("employee_id", "since")
        changed = buckets_of(entries, employee)
        merged = excluded.before(batch_id, changed).unionByName(entries).groupBy("employee_id").agg(F.min("since").alias("since"))
        excluded.replace(batch_id, changed, merged, employee)
        records = batch.where(~F.col("_entry")).select(*_ROSTER_FIELDS)
        known = bounded_broadcast(excluded.before(batch_id + 1, buckets_of(records, employee)))
        cond = (records["employee_id"] == known["employee_id"]) & (records["arrived_at"] >= known["since"])
        kept = records.join(known, on=cond, how="left_anti").persist()
        # one row per department: the kept records of all earlier batches
        prior = previous_state(spark, totals_log, batch_id, TOTALS_SCHEMA)
        (prior.unionByName(kept.groupBy("department").agg(F.count(F.lit(1)).alias("kept")))
         .groupBy("department").agg(F.sum("kept").cast("long").alias("kept"))
         .write.parquet(batch_folder(totals_log, batch_id)))
        earlier = bounded_broadcast(prior.select(F.col("department").alias("_dept"), F.col("kept").alias("_prior")))
        numbered = running_aggregates(kept, ["department"], "seq", {"_n": running_count()})
        numbered = numbered.join(earlier, numbered["department"].eqNullSafe(earlier["_dept"]), "left")
        out = numbered.select("seq", "employee_id", "department",
                              (F.col("_n") + F.coalesce("_prior", F.lit(0))).cast("long").alias("headcount"))
        out.write.parquet(batch_folder(output_dir, batch_id))
        kept.unpersist()
        batch.unpersist()

    excluded.seed()
    seed_state(spark, totals_log, TOTALS_SCHEMA)
    writer = tagged_feed(roster, exclusions).writeStream.foreachBatch(handle)
    return run_available(writer, checkpoint_dir)


def run_headcount_live_from_folders(spark: SparkSession, roster_feed: str, exclusion_feed: str, output_dir: str,
                                    checkpoint_dir: str, roster_schema: StructType,
                                    exclusion_schema: StructType) -> StreamingQuery:
    return run_headcount_live(spark, parquet_feed(spark, roster_feed, roster_schema),
                              parquet_feed(spark, exclusion_feed, exclusion_schema), output_dir, checkpoint_dir)


def headcount_live_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, OUTPUT_SCHEMA).select(*OUTPUT_COLUMNS)
