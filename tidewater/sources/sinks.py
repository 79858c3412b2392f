"""Sinks: text lines and delimited files.

Writers take the destination folder as an argument and refuse a folder that already
exists, so a job never removes data it did not write; a rerun writes to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import ensure_rdd_checkpoint_dir

# Text layout of timestamps in delimited files, microseconds kept.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# What an empty field without quotes reads as before it becomes null. No text read line by line
# can hold a line feed, so every text, the quoted empty one included, stays what it is.
NULL_FIELD = "\n"


def as_line(columns: Sequence[str | Column], sep: str = ",") -> Column:
    """One text line per row: the columns as text joined by ``sep``, null as empty.

    Timestamps are written in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.
    """
    parts = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.concat_ws(sep, *parts).alias("value")


def _text_columns(df: DataFrame) -> list[Column]:
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            # shift so that rendering in the session time zone shows UTC wall time
            utc_wall = F.to_utc_timestamp(F.col(f.name), F.current_timezone())
            cols.append(F.date_format(utc_wall, TIMESTAMP_TEXT))
        else:
            cols.append(F.col(f.name))
    return cols


def write_lines(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write every row as one UTF-8 line of its columns joined by ``sep``.

    Returns the rows as they were written; they are computed once for both.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    df.select(as_line(_text_columns(df), sep)).write.text(path)
    return df


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write a delimited file set with a header line; timestamps in UTC with microseconds.

    Text keeps its outer spaces; an empty text is written as ``""`` and null as an empty field.
    """
    (df.write
     .option("sep", sep).option("header", header)
     .option("timestampFormat", TIMESTAMP_TEXT).option("timeZone", "UTC")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Read delimited files with a declared schema, failing on any line that does not fit."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_TEXT).option("timeZone", "UTC")
            .option("nullValue", NULL_FIELD)
            .csv(path))
