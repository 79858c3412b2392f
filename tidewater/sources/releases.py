"""Tables that are replaced as a whole: readers see the old rows until the new ones are complete.

Each release is written to a folder of its own. It counts from the moment Spark commits the
write, which is its last step, so a job that fails midway leaves the old release in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def release(rows: DataFrame, table_dir: str) -> DataFrame:
    """Write ``rows`` as the new content of the table and return them as written."""
    rows.write.parquet(f"{table_dir}/release-{time.time_ns():020d}-{uuid.uuid4().hex}")
    return released(rows.sparkSession, table_dir)


def released(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The rows of the latest complete release, or None before the first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/release-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    folders = [mark.getPath().getParent().toString() for mark in found or []]
    return spark.read.parquet(max(folders)) if folders else None
