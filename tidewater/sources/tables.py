"""Reading the job inputs as Parquet tables.

Every reader selects only the columns a job needs so that Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``name`` from ``tables_dir``; with ``columns``, only those columns.

    With ``schema`` the table is read with that declared schema instead of the one
    stored in its files, so a file with other column types fails the job.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
