"""Intermediate tables on the shared checkpoint folder, and stable row identities."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_folder

# A side of a join is broadcast only when its stored row count is at most this.
BROADCAST_MAX_ROWS = 1_000_000
PYTHON_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 8 << 20


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Within, long texts go to Python functions few at a time: a batch is held in memory
    several times over, by Spark and by the function."""
    before = spark.conf.get(PYTHON_BATCH, None)
    spark.conf.set(PYTHON_BATCH, str(PYTHON_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(PYTHON_BATCH, before) if before else spark.conf.unset(PYTHON_BATCH)


def stored(df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and not a re-computation, and
    everything derived from the result sees the same rows.
    """
    folder = run_folder(df.sparkSession, job)
    with small_python_batches(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast when its row count, known from
    the file footers, is within the bound. A larger one stays a shuffled side."""
    return F.broadcast(table) if table.count() <= max_rows else table


def fresh_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``docs`` has that name."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, and that column's name.

    The key is the row's file and its position there, so it is the same in every scan and
    after a lost task, also when ids are null or repeated. A DataFrame that is not a plain
    file scan is stored first.
    """
    name = fresh_name(docs, "row_key")
    try:
        return docs.withColumn(name, _row_position(docs)), name
    except AnalysisException:
        kept = stored(docs, "rows")
        return kept.withColumn(name, _row_position(kept)), name


def _row_position(docs: DataFrame) -> Column:
    place = docs.metadataColumn("_metadata")
    return F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"))


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
