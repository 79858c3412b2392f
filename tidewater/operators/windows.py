"""Time windows, count windows and activity sessions.

Tumbling and sliding windows are Spark's epoch-aligned, start-inclusive ``window``
groups, so batch and streaming share one expression. Count windows and sessions are
built on the two-level prefix scan of ``running`` so that a hot key or an unkeyed
stream is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.running import (
    DEFAULT_BUCKET_WIDTH,
    running_aggregates,
    running_count,
    running_max,
)


def window_bounds(window_col: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` out of a ``window`` struct column."""
    return [F.col(f"{window_col}.start").alias("window_start"),
            F.col(f"{window_col}.end").alias("window_end")]


def tumbling(df: DataFrame, time_col: str | Column, size: str, keys: Sequence[str],
             aggs: Sequence[Column]) -> DataFrame:
    """One row per key and epoch-aligned window ``[start, start + size)`` with a row."""
    grouped = df.groupBy(*keys, F.window(time_col, size).alias("window")).agg(*aggs)
    return grouped.select(*keys, *window_bounds(), *[c for c in grouped.columns
                                                      if c not in (*keys, "window")])


def sliding(df: DataFrame, time_col: str | Column, size: str, slide: str,
            keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """As ``tumbling``, for windows of ``size`` starting every ``slide``."""
    grouped = df.groupBy(*keys, F.window(time_col, size, slide).alias("window")).agg(*aggs)
    return grouped.select(*keys, *window_bounds(), *[c for c in grouped.columns
                                                      if c not in (*keys, "window")])


def extremes_per_group(df: DataFrame, group_cols: Sequence[str], name_col: str,
                       value_col: str) -> DataFrame:
    """Per group, the name with the largest and with the smallest value.

    Ties go to the name that sorts first. One aggregation with map-side combining:
    each extreme is the minimum of a ``(value or -value, name)`` struct.
    """
    most = F.min(F.struct((-F.col(value_col)).alias("v"), F.col(name_col).alias("n")))
    least = F.min(F.struct(F.col(value_col).alias("v"), F.col(name_col).alias("n")))
    g = df.groupBy(*group_cols).agg(most.alias("_most"), least.alias("_least"))
    return g.select(*group_cols,
                    F.col("_most.n").alias(f"most_{name_col}"), (-F.col("_most.v")).alias(f"most_{value_col}"),
                    F.col("_least.n").alias(f"least_{name_col}"), F.col("_least.v").alias(f"least_{value_col}"))


def count_windows(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, n: int,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per key, cut the rows (in ``order_col`` order) into consecutive groups of ``n``
    and sum ``value_col`` over each complete group; the sum restarts after each group.

    Returns ``keys``, ``group_no`` (1, 2, ...), ``value_sum``, ``last_<order_col>``;
    a trailing group of fewer than ``n`` rows yields nothing.
    """
    numbered = running_aggregates(df, keys, order_col, {"_pos": running_count()},
                                  bucket_width=bucket_width)
    numbered = numbered.withColumn("group_no", F.floor((F.col("_pos") - 1) / n).cast("long") + 1)
    groups = numbered.groupBy(*keys, "group_no").agg(
        F.sum(value_col).cast("long").alias("value_sum"),
        F.max(order_col).alias(f"last_{order_col}"),
        F.count(F.lit(1)).alias("_rows"))
    return groups.where(F.col("_rows") == n).drop("_rows")


def pending_count_windows(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                          n: int, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per key, the unfinished trailing group of ``count_windows``: its row count
    (1 to n - 1) and value sum. Keys whose rows fill whole groups are absent.

    Rows are numbered, summed per group of ``n`` (a table ``n`` times smaller), and
    the last group of each key is kept when it is short: aggregations only.
    """
    numbered = running_aggregates(df, keys, order_col, {"_pos": running_count()},
                                  bucket_width=bucket_width)
    groups = (numbered.withColumn("_group", F.floor((F.col("_pos") - 1) / n).cast("long"))
              .groupBy(*keys, "_group")
              .agg(F.count(F.lit(1)).alias("pending_count"), F.sum(value_col).cast("long").alias("pending_sum")))
    last = F.max_by(F.struct("pending_count", "pending_sum"), F.col("_group"))
    tails = groups.groupBy(*keys).agg(last.alias("_last"))
    return (tails.select(*keys, "_last.pending_count", "_last.pending_sum")
            .where(F.col("pending_count") < n))


def drop_closed_window_rows(df: DataFrame, arrival_col: str, event_ms_col: str, size_ms: int,
                            delay_ms: int, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                            seen_before: int | None = None) -> DataFrame:
    """Rows that a stream with a bounded-lateness watermark still accepts.

    Taking rows in ``arrival_col`` order, the watermark before a row is the largest
    earlier event time minus ``delay_ms``. A row is dropped when its epoch-aligned
    window of ``size_ms`` has closed, i.e. ``window_end - 1 <= watermark``. With
    ``delay_ms=1`` this is the ascending-time rule: dropped when an earlier row
    reached the window's end. ``seen_before`` is the largest event time of rows before
    ``df``. Adds ``window_start_ms``.
    """
    with_max = running_aggregates(df, [], arrival_col, {"_seen_max": running_max(event_ms_col)},
                                  include_current=False, bucket_width=bucket_width)
    if seen_before is not None:
        with_max = with_max.withColumn("_seen_max", F.greatest("_seen_max", F.lit(seen_before)))
    start = F.floor(F.col(event_ms_col) / size_ms).cast("long") * size_ms
    with_max = with_max.withColumn("window_start_ms", start)
    closed = (start + size_ms - 1) <= (F.col("_seen_max") - delay_ms)
    return with_max.where(F.col("_seen_max").isNull() | ~closed).drop("_seen_max")


def gap_sessions(df: DataFrame, keys: Sequence[str], time_us_col: str, gap_us: int,
                 bucket_us: int = 600 * 1_000_000) -> DataFrame:
    """Tag each row with the start of its activity session.

    Per key, rows ordered by ``time_us_col`` (microseconds) belong to one session while
    each is at most ``gap_us`` after the previous one; rows exactly one gap apart merge.
    Adds ``session_start_us``.

    Time is cut into ranges of ``bucket_us``. Inside a (key, range) a window finds the
    local session starts; a small per-range summary (first time, last time, last local
    start) tells each range whether its first row continues a session from an earlier
    range and which start it continues. No task ever sorts more than one range of one
    key, so unkeyed sessions over a whole feed stay parallel.
    """
    b = "_range"
    key = "_session_key"
    t = F.col(time_us_col)
    # All keys packed in one struct: null key values compare equal inside it, so the
    # join back to the summary uses the same (key, range) hash partitioning as the
    # window and does not shuffle the rows again.
    rows = (df.withColumn(key, F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0))
            .withColumn(b, F.expr(f"`{time_us_col}` div {int(bucket_us)}")))
    in_range = Window.partitionBy(key, b).orderBy(time_us_col)
    rows = rows.withColumn("_prev", F.lag(time_us_col).over(in_range))
    local_start = F.when(F.col("_prev").isNotNull() & (t - F.col("_prev") > gap_us), t)
    rows = rows.withColumn("_local_start", local_start)
    rows = rows.withColumn("_local_session", F.max("_local_start").over(
        in_range.rowsBetween(Window.unboundedPreceding, 0)))

    summary = rows.groupBy(key, b).agg(F.min(time_us_col).alias("_first"),
                                       F.max(time_us_col).alias("_last"),
                                       F.max("_local_start").alias("_last_local_start"))
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev_last", F.max("_last").over(before))
    opens = F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_us)
    summary = summary.withColumn("_opens", opens)
    summary = summary.withColumn(
        "_range_last_start",
        F.coalesce(F.col("_last_local_start"), F.when(F.col("_opens"), F.col("_first"))))
    summary = summary.withColumn("_carried", F.max("_range_last_start").over(before))
    summary = summary.select(key, b, F.when(F.col("_opens"), F.col("_first"))
                             .otherwise(F.col("_carried")).alias("_entry_start"))

    joined = rows.join(summary, on=[key, b], how="left")
    out = joined.withColumn("session_start_us", F.coalesce("_local_session", "_entry_start"))
    return out.drop(key, b, "_prev", "_local_start", "_local_session", "_entry_start")
