"""One row of state per key for streams that handle each micro-batch with batch joins.

The rows lie in buckets of their key. A micro-batch reads the buckets its keys fall into and
writes anew those it changes; a small index says where each bucket's latest rows are. So the work
of a micro-batch depends on its own keys and not on how many keys the stream has ever seen.

Rows and index are written under the batch id. A micro-batch replayed after a stop starts from
the index of the one before it and writes a newer attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidewater.streaming.runner import BATCH_COL, batch_folder, previous_state, read_batches, seed_state

BUCKETS = 64
INDEX = StructType([StructField("bucket", IntegerType()), StructField("folder", StringType())])


class KeyedState:
    """State with the columns of ``schema`` under ``state_dir``. Keys are never removed."""

    def __init__(self, spark: SparkSession, state_dir: str, schema: StructType):
        self.spark, self.schema = spark, schema
        self.rows_dir, self.index_dir = f"{state_dir}/rows", f"{state_dir}/index"

    def seed(self) -> None:
        """Call before each start of the stream."""
        seed_state(self.spark, self.index_dir, INDEX)

    def before(self, batch_id: int, buckets: list[int]) -> DataFrame:
        """The rows of ``buckets`` as they were before micro-batch ``batch_id``."""
        index = previous_state(self.spark, self.index_dir, batch_id, INDEX)
        folders = [r.folder for r in index.where(F.col("bucket").isin(buckets)).collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, batch_id: int, buckets: list[int], rows: DataFrame, key: Column) -> None:
        """Make ``rows`` all that ``buckets`` hold. Each of them needs a row."""
        folder = batch_folder(self.rows_dir, batch_id)
        if buckets:
            rows.withColumn("_bucket", bucket_of(key)).repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
        others = previous_state(self.spark, self.index_dir, batch_id, INDEX).where(~F.col("bucket").isin(buckets)).collect()
        index = [*others, *[(b, f"{folder}/_bucket={b}") for b in buckets]]
        self.spark.createDataFrame(index, INDEX).coalesce(1).write.parquet(batch_folder(self.index_dir, batch_id))

    def latest(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows after the last micro-batch, of ``buckets`` or all. Finding it reads index entries only."""
        last = read_batches(self.spark, self.index_dir, INDEX).agg(F.max(BATCH_COL)).first()[0]
        return self.before(-1 if last is None else last + 1, list(range(BUCKETS)) if buckets is None else buckets)


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def buckets_of(rows: DataFrame, *keys: Column) -> list[int]:
    """The buckets that any of the ``keys`` of ``rows`` fall into."""
    found = rows.select(F.explode(F.array(*[bucket_of(k) for k in keys])).alias("bucket")).distinct()
    return sorted(r.bucket for r in found.collect())
