"""Routing a readings stream to odd and even side outputs.

Every reading is tagged; the values of odd and even readings are appended as UTF-8
text lines to their own folders (``tag=odd`` and ``tag=even`` under the output
folder) by one file sink, which records its commits so a replayed micro-batch is not
written twice. Null values go to neither side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.routing import parity_tag
from tidewater.sources import schemas
from tidewater.streaming.runner import batch_folder, parquet_feed, read_batches, run_available

ROUTED = schemas.table(arrival_seq="long", value="int", tag="string")


def side_outputs(readings: DataFrame) -> DataFrame:
    tagged = readings.select(F.col("value").cast("string").alias("value"), parity_tag("value").alias("tag"))
    return tagged.where(F.col("tag").isNotNull())


def run_parity_split(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    readings = parquet_feed(spark, feed_dir, schemas.SENSOR_READINGS)
    writer = (side_outputs(readings).writeStream.format("text").outputMode("append")
              .partitionBy("tag").option("path", output_dir))
    return run_available(writer, checkpoint_dir)


def side_output_lines(spark: SparkSession, output_dir: str, tag: str) -> DataFrame:
    """The lines written to one side output."""
    return spark.read.text(output_dir).where(F.col("tag") == tag).select("value")


def run_three_outputs(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Every reading to ``main``, and its value as a text line to ``odd`` or ``even``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("arrival_seq", "value", parity_tag("value").alias("tag")).persist()
        tagged.write.parquet(batch_folder(f"{output_dir}/main", batch_id))
        for side in ("odd", "even"):
            lines = tagged.where(F.col("tag") == side).select(F.col("value").cast("string"))
            lines.write.text(batch_folder(f"{output_dir}/{side}", batch_id))
        tagged.unpersist()

    readings = parquet_feed(spark, feed_dir, schemas.SENSOR_READINGS)
    return run_available(readings.writeStream.foreachBatch(publish), checkpoint_dir)


def received_by_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per output and reading that it received."""
    outputs = F.array_compact(F.array(F.lit("main"), "tag"))
    return read_batches(spark, f"{output_dir}/main", ROUTED).select(F.explode(outputs).alias("output"), "arrival_seq", "value")


# The same table in DuckDB.
THREE_OUTPUTS_SQL = """
SELECT 'main' AS output, arrival_seq, value FROM sensor_readings
UNION ALL
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END, arrival_seq, value FROM sensor_readings WHERE value IS NOT NULL
"""
