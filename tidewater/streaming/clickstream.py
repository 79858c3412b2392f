"""The clickstream job on a stream: its whole report, and clicks behind a watermark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.windows import drop_closed_window_rows, tumbling
from tidewater.plans.clickstream import WINDOW
from tidewater.sources import schemas
from tidewater.streaming.runner import (
    BATCH_COL, batch_folder, parquet_feed, previous_state, read_batches, run_available, seed_state)

USER_VISITS = schemas.table(website="string", user_id="string", window_start="timestamp", clicks="long",
                            time_spent="long", timed="long")
REPORT = schemas.table(window_start="timestamp", name="string", value="double")
REPORT_RESULTS = ["clicks", "most_clicked", "least_clicked", "distinct_users", "avg_time_spent"]


def window_reports(visits: DataFrame) -> dict[str, DataFrame]:
    """The results by name from visits summed per website, user and window."""
    sites = visits.groupBy("window_start", F.col("website").alias("name")).agg(
        F.sum("clicks").alias("clicks"), F.count("*").alias("users"))
    users = visits.groupBy("window_start", F.col("user_id").alias("name")).agg(
        (F.sum("time_spent") / F.nullif(F.sum("timed"), F.lit(0))).alias("value"))

    def extreme(rank) -> DataFrame:
        first = F.min(F.struct(rank.alias("rank"), "name", "clicks"))
        return sites.groupBy("window_start").agg(first.alias("site")).select(
            "window_start", "site.name", F.col("site.clicks").alias("value"))

    results = [sites.select("window_start", "name", F.col("clicks").alias("value")),
               extreme(-F.col("clicks")), extreme(F.col("clicks")),
               sites.select("window_start", "name", F.col("users").alias("value")), users]
    return {name: rows.withColumn("value", F.col("value").cast("double"))
            for name, rows in zip(REPORT_RESULTS, results)}


def run_site_report(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Clicks, the most and least clicked website, distinct users and mean time per user.

    Each micro-batch keeps its sums per website, user and window in the checkpoint folder and
    publishes all results of the windows it touched, each to its own folder, so every visit
    counts however late it comes. Sums are stored by day; only touched days are read again.
    """
    sums_dir = f"{checkpoint_dir}/user_visits"

    def publish(batch: DataFrame, batch_id: int) -> None:
        sums = tumbling(batch, "event_time", WINDOW, ["website", "user_id"], [
            F.count("*").alias("clicks"), F.sum("time_spent").alias("time_spent"), F.count("time_spent").alias("timed")])
        # A few files a day, however many tasks made the sums; a busy day is split.
        (sums.drop("window_end").withColumn("day", F.to_date("window_start")).hint("rebalance", F.col("day"))
         .write.partitionBy("day").parquet(batch_folder(sums_dir, batch_id)))
        stored = read_batches(batch.sparkSession, sums_dir, schemas.table(USER_VISITS, day="date"))
        touched = stored.where(F.col(BATCH_COL) == batch_id).select("day", "window_start").distinct()
        visits = (stored.where(F.col(BATCH_COL) <= batch_id).join(touched, ["day", "window_start"], "left_semi")
                  .groupBy("window_start", "website", "user_id")
                  .agg(*[F.sum(c).alias(c) for c in ("clicks", "time_spent", "timed")]).persist())
        for name, rows in window_reports(visits).items():
            rows.write.parquet(batch_folder(f"{output_dir}/{name}", batch_id))
        visits.unpersist()

    visits = parquet_feed(spark, feed_dir, schemas.SITE_VISITS)
    return run_available(visits.writeStream.foreachBatch(publish), checkpoint_dir)


def site_report_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """All results in one table; a window's rows are those of the last batch that touched it."""
    def current(name: str) -> DataFrame:
        rows = read_batches(spark, f"{output_dir}/{name}", REPORT)
        last = rows.groupBy("window_start").agg(F.max(BATCH_COL).alias(BATCH_COL))
        return rows.join(last, ["window_start", BATCH_COL], "left_semi").select(
            F.lit(name).alias("result"), "window_start", "name", "value")

    return reduce(DataFrame.unionByName, [current(name) for name in REPORT_RESULTS])


WINDOW_US = 10_000_000
DELAY_MS = 3_500
SEEN = schemas.table(latest_us="long")
WINDOW_CLICKS = schemas.table(website="string", window_start="timestamp", window_end="timestamp", clicks="long")


def run_watermarked_clicks(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                           delay_ms: int = DELAY_MS) -> StreamingQuery:
    """Clicks per website and window, without visits whose window closed before they came.

    A window closes when an earlier visit is ``delay_ms`` past its last millisecond. The rule
    goes visit by visit, so the result is the same however the feed is cut into batches.
    """
    seen_dir = f"{checkpoint_dir}/latest_visit"

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest = previous_state(batch.sparkSession, seen_dir, batch_id, SEEN).agg(F.max("latest_us")).first()[0]
        timed = batch.select("feed_offset", "website", F.unix_micros("event_time").alias("at_us"))
        # The operator counts to a window's last microsecond, the rule to its last millisecond.
        kept = drop_closed_window_rows(timed, "feed_offset", "at_us", WINDOW_US, delay_ms * 1000 - 999, seen_before=latest)
        kept.groupBy("website", F.col("window_start_ms").alias("start_us")).agg(F.count("*").alias("clicks")).select(
            "website", F.timestamp_micros("start_us").alias("window_start"),
            F.timestamp_micros(F.col("start_us") + WINDOW_US).alias("window_end"), "clicks",
        ).write.parquet(batch_folder(output_dir, batch_id))
        (timed.agg(F.greatest(F.max("at_us"), F.lit(latest).cast("long")).alias("latest_us"))
         .write.parquet(batch_folder(seen_dir, batch_id)))

    seed_state(spark, seen_dir, SEEN)
    visits = parquet_feed(spark, feed_dir, schemas.VISIT_FEED)
    return run_available(visits.writeStream.foreachBatch(publish), checkpoint_dir)


def watermarked_clicks_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return (read_batches(spark, output_dir, WINDOW_CLICKS).groupBy("website", "window_start", "window_end")
            .agg(F.sum("clicks").alias("clicks")))


HOUR_US = 3_600_000_000
OPEN_WINDOWS = schemas.table(website="string", start_us="long", clicks="long")
PEAKS = schemas.table(website="string", hour_start="timestamp", peak_start="timestamp", peak_clicks="long", clicks="long")


def hourly_peaks(windows: DataFrame) -> DataFrame:
    """Each website's busiest window of every hour, the earliest of equal ones, and all its clicks."""
    hour = F.floor(F.col("start_us") / HOUR_US) * HOUR_US
    return (windows.groupBy("website", hour.alias("hour_us"))
            .agg(F.min(F.struct((-F.col("clicks")).alias("rank"), "start_us")).alias("peak"), F.sum("clicks").alias("clicks"))
            .select("website", F.timestamp_micros("hour_us").alias("hour_start"), F.timestamp_micros("peak.start_us").alias("peak_start"),
                    (-F.col("peak.rank")).alias("peak_clicks"), "clicks"))


def run_peak_load(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str, delay_ms: int = DELAY_MS,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each website's busiest ten seconds of every hour, published once, when the hour closes.

    Visits count as in ``run_watermarked_clicks``. An hour closes with its last window. The clicks
    of open hours are carried from one micro-batch to the next, so only those are read again.
    """
    open_dir, seen_dir = f"{checkpoint_dir}/open_windows", f"{checkpoint_dir}/latest_visit"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        latest = previous_state(session, seen_dir, batch_id, SEEN).agg(F.max("latest_us")).first()[0]
        timed = batch.select("feed_offset", "website", F.unix_micros("event_time").alias("at_us")).persist()
        kept = drop_closed_window_rows(timed, "feed_offset", "at_us", WINDOW_US, delay_ms * 1000 - 999, seen_before=latest)
        clicks = kept.groupBy("website", F.col("window_start_ms").alias("start_us")).agg(F.count("*").alias("clicks"))
        windows = (clicks.unionByName(previous_state(session, open_dir, batch_id, OPEN_WINDOWS))
                   .groupBy("website", "start_us").agg(F.sum("clicks").alias("clicks")).persist())
        seen = timed.agg(F.greatest(F.max("at_us"), F.lit(latest).cast("long")).alias("latest_us")).first()[0]
        closed = F.floor(F.col("start_us") / HOUR_US + 1) * HOUR_US - 1000 <= F.lit(seen).cast("long") - delay_ms * 1000
        hourly_peaks(windows.where(closed)).write.parquet(batch_folder(output_dir, batch_id))
        windows.where(~closed).write.parquet(batch_folder(open_dir, batch_id))
        session.createDataFrame([(seen,)], SEEN).write.parquet(batch_folder(seen_dir, batch_id))
        windows.unpersist()
        timed.unpersist()

    seed_state(spark, seen_dir, SEEN)
    seed_state(spark, open_dir, OPEN_WINDOWS)
    visits = parquet_feed(spark, feed_dir, schemas.VISIT_FEED, max_files_per_trigger)
    return run_available(visits.writeStream.foreachBatch(publish), checkpoint_dir)


def peak_load(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, PEAKS).select(*PEAKS.fieldNames())


# The same result in DuckDB, for the default delay.
WATERMARKED_CLICKS_SQL = f"""
WITH v AS (
  SELECT website, epoch_us(event_time) // {WINDOW_US} * {WINDOW_US} AS start_us,
         max(epoch_us(event_time)) OVER (ORDER BY feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM visit_feed
)
SELECT website, to_timestamp(start_us / 1000000) AS window_start,
       to_timestamp((start_us + {WINDOW_US}) / 1000000) AS window_end, count(*) AS clicks
FROM v WHERE seen IS NULL OR start_us + {WINDOW_US} - 1000 > seen - {DELAY_MS} * 1000
GROUP BY website, start_us
"""

PEAK_LOAD_SQL = f"""
WITH c AS ({WATERMARKED_CLICKS_SQL}), h AS (SELECT *, to_timestamp(epoch_us(window_start) // {HOUR_US} * {HOUR_US} / 1000000) AS hour_start FROM c)
SELECT website, hour_start, arg_min(window_start, (-clicks, window_start)) AS peak_start, max(clicks) AS peak_clicks,
       sum(clicks)::BIGINT AS clicks
FROM h GROUP BY website, hour_start
"""

_VISITS = "(SELECT *, to_timestamp(epoch_us(event_time) // 10000000 * 10) AS window_start FROM site_visits)"

SITE_REPORT_SQL = f"""
WITH c AS (SELECT window_start, website AS name, count(*) AS n, count(DISTINCT user_id) AS users
           FROM {_VISITS} GROUP BY ALL)
SELECT 'clicks' AS result, window_start, name, n::DOUBLE AS value FROM c
UNION ALL
SELECT 'most_clicked', window_start, arg_min(name, (-n, name)), max(n) FROM c GROUP BY window_start
UNION ALL
SELECT 'least_clicked', window_start, arg_min(name, (n, name)), min(n) FROM c GROUP BY window_start
UNION ALL
SELECT 'distinct_users', window_start, name, users FROM c
UNION ALL
SELECT 'avg_time_spent', window_start, user_id, avg(time_spent) FROM {_VISITS} GROUP BY window_start, user_id
"""
