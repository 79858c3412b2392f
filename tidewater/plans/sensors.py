"""Sensor feed analyses: event-time window sums (with and without tolerance for late
rows), activity sessions across all sensors, ten-reading count windows per sensor,
odd/even routing and the increment-until-limit iteration.

Nothing here sorts the whole feed in one task: window sums group by window, the
"latest event time seen so far" of the lateness rules and the per-sensor reading
numbers come from the two-level prefix scan, and sessions from ``gap_sessions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.iterate import iterate
from tidewater.operators.routing import parity_tag
from tidewater.operators.windows import (
    count_windows,
    drop_closed_window_rows,
    gap_sessions,
    pending_count_windows,
)
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

WINDOW_MS = 5_000
LATE_DELAY_MS = 3_500
SESSION_GAP_MS = 5_000
GROUP_SIZE = 10
ITERATION_LIMIT = 10


def read_readings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings", *columns)


def _window_sums(rows: DataFrame, start_ms, size_ms: int) -> DataFrame:
    g = rows.groupBy(start_ms.alias("_ws")).agg(F.count(F.lit(1)).alias("readings"),
                                                 F.sum("value").cast("long").alias("value_sum"))
    return g.select(F.timestamp_millis("_ws").alias("window_start"),
                    F.timestamp_millis(F.col("_ws") + size_ms).alias("window_end"),
                    "readings", "value_sum")


def window_sums(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Readings and value sum per epoch-aligned window of event time, across sensors."""
    start = F.floor(F.col("epoch_ms") / size_ms).cast("long") * size_ms
    return _window_sums(readings, start, size_ms)


def accepted_window_sums(readings: DataFrame, delay_ms: int, size_ms: int = WINDOW_MS,
                         seen_before: int | None = None) -> DataFrame:
    """Window sums over the rows a watermark ``delay_ms`` behind the largest event time
    seen so far (in arrival order) still accepts. ``seen_before`` is the largest event
    time of earlier readings."""
    kept = drop_closed_window_rows(readings, "arrival_seq", "epoch_ms", size_ms, delay_ms, seen_before=seen_before)
    return _window_sums(kept, F.col("window_start_ms"), size_ms)


def joined_moments(moments: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions of moments whose ``last_ms`` lie at most ``gap_ms`` apart."""
    tagged = gap_sessions(moments.withColumn("_t", F.col("last_ms") * 1000), [], "_t", gap_ms * 1000)
    return tagged.groupBy("session_start_us").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        F.sum("readings").alias("readings"), F.sum("value_sum").alias("value_sum")).drop("session_start_us")


def session_columns(sessions: DataFrame, gap_ms: int) -> DataFrame:
    return sessions.select(F.timestamp_millis("first_ms").alias("session_start"),
                           F.timestamp_millis(F.col("last_ms") + gap_ms).alias("session_end"),
                           "readings", "value_sum")


def session_sums(readings: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Readings and value sum per burst of activity across all sensors.

    Readings of one millisecond are summed first, so what is sorted is bounded by time.
    """
    moments = readings.groupBy(F.col("epoch_ms").alias("last_ms")).agg(
        F.first("epoch_ms").alias("first_ms"), F.count("*").alias("readings"),
        F.sum("value").cast("long").alias("value_sum"))
    return session_columns(joined_moments(moments, gap_ms), gap_ms)


def reading_groups(readings: DataFrame, n: int = GROUP_SIZE) -> DataFrame:
    valued = readings.where(F.col("value").isNotNull())
    return count_windows(valued, ["sensor_id"], "arrival_seq", "value", n)


def pending_groups(readings: DataFrame, n: int = GROUP_SIZE) -> DataFrame:
    valued = readings.where(F.col("value").isNotNull())
    return pending_count_windows(valued, ["sensor_id"], "arrival_seq", "value", n)


def tag_parity(readings: DataFrame) -> DataFrame:
    return readings.select("arrival_seq", "value", parity_tag("value").alias("tag"))


def write_parity_outputs(tagged: DataFrame, odd_dir: str, even_dir: str) -> None:
    """Write odd and even values, one text line per value, each to its own folder."""
    for tag, folder in (("odd", odd_dir), ("even", even_dir)):
        (tagged.where(F.col("tag") == tag).select(F.col("value").cast("string").alias("value"))
         .write.text(folder))


def iterate_to_limit(readings: DataFrame, limit: int = ITERATION_LIMIT) -> DataFrame:
    """Feed each value back as value + 1 while below ``limit``; emit it at ``limit``."""
    seeds = readings.where(F.col("value").isNotNull() & (F.col("value") <= limit)).select(
        "arrival_seq", F.col("value").alias("start_value"), F.col("value").alias("v"))
    out = iterate(seeds, "v", step=lambda v: v + 1, feed_back=lambda v: v < limit,
                  emit=lambda v: v == limit)
    return out.select("arrival_seq", "start_value", F.col("rounds").cast("int").alias("rounds"),
                      F.col("v").cast("int").alias("final_value"))


# ---------------------------------------------------------------- jobs

def reading_tumbling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_sums(read_readings(spark, tables_dir, "epoch_ms", "value"))


def reading_ascending_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ascending event time: a row is dropped once an earlier row reached its window's end."""
    return accepted_window_sums(read_readings(spark, tables_dir, "arrival_seq", "epoch_ms", "value"), 1)


def reading_late_tolerant_sum(spark: SparkSession, tables_dir: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    return accepted_window_sums(read_readings(spark, tables_dir, "arrival_seq", "epoch_ms", "value"),
                                delay_ms)


def reading_session_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_sums(read_readings(spark, tables_dir, "epoch_ms", "value"))


def sensor_count_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_groups(read_readings(spark, tables_dir, "sensor_id", "arrival_seq", "value"))


def reading_odd_even_split(spark: SparkSession, tables_dir: str, odd_dir: str | None = None,
                           even_dir: str | None = None) -> DataFrame:
    tagged = tag_parity(read_readings(spark, tables_dir, "arrival_seq", "value"))
    folder = run_folder(spark, "reading_parity")
    write_parity_outputs(tagged, odd_dir or f"{folder}/odd", even_dir or f"{folder}/even")
    return tagged


def reading_iterate_to_limit(spark: SparkSession, tables_dir: str, limit: int = ITERATION_LIMIT) -> DataFrame:
    return iterate_to_limit(read_readings(spark, tables_dir, "arrival_seq", "value"), limit)


# ---------------------------------------------------------------- DuckDB statements of the same results

TUMBLING_SUM_SQL = """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS readings, CAST(sum(value) AS BIGINT) AS value_sum
FROM (SELECT *, CAST(floor(epoch_ms / 5000) * 5000 AS BIGINT) AS ws FROM sensor_readings)
GROUP BY ws
"""


def _accepted_sql(delay_ms: int) -> str:
    return f"""
WITH m AS (
  SELECT *, CAST(floor(epoch_ms / 5000) * 5000 AS BIGINT) AS ws,
         max(epoch_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM sensor_readings
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS readings, CAST(sum(value) AS BIGINT) AS value_sum
FROM m WHERE seen IS NULL OR ws + 5000 - 1 > seen - {delay_ms}
GROUP BY ws
"""


ASCENDING_WINDOW_SUM_SQL = _accepted_sql(1)
LATE_TOLERANT_SUM_SQL = _accepted_sql(LATE_DELAY_MS)

SESSION_SUM_SQL = """
WITH t AS (
  SELECT *, lag(epoch_ms) OVER (ORDER BY epoch_ms) AS prev FROM sensor_readings
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_ms - prev > 5000 THEN 1 ELSE 0 END)
              OVER (ORDER BY epoch_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM t
)
SELECT make_timestamp(min(epoch_ms) * 1000) AS session_start,
       make_timestamp((max(epoch_ms) + 5000) * 1000) AS session_end,
       count(*) AS readings, CAST(sum(value) AS BIGINT) AS value_sum
FROM s GROUP BY sid
"""

COUNT_WINDOW_SUM_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_seq) AS pos
  FROM sensor_readings WHERE value IS NOT NULL
)
SELECT sensor_id, CAST((pos - 1) // 10 + 1 AS BIGINT) AS group_no, CAST(sum(value) AS BIGINT) AS value_sum,
       max(arrival_seq) AS last_arrival_seq
FROM n GROUP BY sensor_id, (pos - 1) // 10 HAVING count(*) = 10
"""

PENDING_STATE_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_seq) AS pos,
         count(*) OVER (PARTITION BY sensor_id) AS total
  FROM sensor_readings WHERE value IS NOT NULL
)
SELECT sensor_id, count(*) AS pending_count, CAST(sum(value) AS BIGINT) AS pending_sum
FROM n WHERE pos > total - total % 10 GROUP BY sensor_id
"""

ODD_EVEN_SQL = """
SELECT arrival_seq, value,
       CASE WHEN value IS NULL THEN NULL WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM sensor_readings
"""

ITERATE_TO_LIMIT_SQL = """
SELECT arrival_seq, value AS start_value, CAST(10 - value AS INT) AS rounds, 10 AS final_value
FROM sensor_readings WHERE value IS NOT NULL AND value <= 10
"""
