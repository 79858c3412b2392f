"""A table with one row per key, kept up to date by upserts, as plain Parquet files.

Every upsert writes the table anew to its own folder and then records it in a small log, so
readers see either the old or the new table. One job may write at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOADS = "version long, content string, folder string"


def create_keyed_table(spark: SparkSession, table_dir: str) -> None:
    spark.createDataFrame([], LOADS).write.parquet(f"{table_dir}/loads")


def keyed_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current rows, or None before the first upsert."""
    last = spark.read.schema(LOADS).parquet(f"{table_dir}/loads").agg(F.max_by("folder", "version")).first()[0]
    return spark.read.parquet(f"{table_dir}/{last}") if last else None


def upsert(entries: DataFrame, table_dir: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``entries`` into the table and return it.

    ``merge`` reduces rows, old and new ones together, to one per key. Entries that were
    merged before, in any order, leave the table unchanged, so a load may be repeated.
    """
    spark = entries.sparkSession
    digest = F.sum(F.xxhash64(*entries.columns).cast("decimal(38,0)"))
    content = entries.agg(F.concat_ws(":", F.count("*"), digest)).first()[0]
    loads = spark.read.schema(LOADS).parquet(f"{table_dir}/loads")
    current = keyed_table(spark, table_dir)
    if current is not None and not loads.where(F.col("content") == content).isEmpty():
        return current
    version = (loads.agg(F.max("version")).first()[0] or 0) + 1
    folder = f"rows-{uuid.uuid4().hex}"
    merge(entries if current is None else current.unionByName(entries)).write.parquet(f"{table_dir}/{folder}")
    spark.createDataFrame([(version, content, folder)], LOADS).write.mode("append").parquet(f"{table_dir}/loads")
    return keyed_table(spark, table_dir)
