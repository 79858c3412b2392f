"""Clickstream analyses over site visits: clicks, extremes, distinct users and time
spent per ten-second window of event time, plus per-user activity sessions.

Window aggregates group by (key, window); Spark combines them map-side, so the forty
shared peaks and the heavy user only grow per-task partial counts. Distinct users are
counted exactly by Spark's two-phase distinct aggregation, or approximately with a
fixed-size sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.windows import extremes_per_group, gap_sessions, tumbling
from tidewater.session import run_folder
from tidewater.sources import schemas
from tidewater.sources.tables import read_table

WINDOW = "10 seconds"


def read_visits(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_visits", *columns, schema=schemas.SITE_VISITS)


def clicks(visits: DataFrame, size: str = WINDOW) -> DataFrame:
    return tumbling(visits, "event_time", size, ["website"], [F.count(F.lit(1)).alias("clicks")])


def most_least_clicked(click_counts: DataFrame) -> DataFrame:
    """Per window, the most and the least clicked website (ties to the first name)."""
    ext = extremes_per_group(click_counts, ["window_start", "window_end"], "website", "clicks")
    return ext.select("window_start", "window_end", "most_website", "most_clicks",
                      "least_website", "least_clicks")


def distinct_users(visits: DataFrame, size: str = WINDOW) -> DataFrame:
    return tumbling(visits, "event_time", size, ["website"],
                    [F.count_distinct("user_id").alias("users")])


def distinct_users_approx(visits: DataFrame, size: str = WINDOW, sketch_bits: int = 12) -> DataFrame:
    """Distinct users per website and window from a HyperLogLog sketch per group:
    memory per group is fixed however many users a window holds."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(sketch_bits)))
    return tumbling(visits, "event_time", size, ["website"],
                    [F.coalesce(est, F.lit(0)).cast("long").alias("users")])


def avg_time_spent(visits: DataFrame, size: str = WINDOW) -> DataFrame:
    return tumbling(visits, "event_time", size, ["user_id"],
                    [F.count(F.lit(1)).alias("visits"), F.avg("time_spent").alias("avg_time_spent")])


def click_sessions(visits: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """Per user, sessions of clicks no more than ``gap_seconds`` apart."""
    gap_us = gap_seconds * 1_000_000
    tagged = gap_sessions(visits.withColumn("_t", F.unix_micros("event_time")), ["user_id"], "_t", gap_us)
    g = tagged.groupBy("user_id", "session_start_us").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("website").alias("websites"),
        F.sum("time_spent").cast("long").alias("total_time_spent"))
    return g.select("user_id", "session_start",
                    (F.col("_last") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                    "clicks", "websites", "total_time_spent")


def next_clicks(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often, by how many users and how soon a click on one website follows one on another.

    A user's clicks are cut into ranges of the gap's length. The next click within the gap lies
    in the same range or is the first of the following one, so that first click also enters the
    range before its own, and a busy user's clicks are ordered range by range.
    """
    gap_us = gap_seconds * 1_000_000
    clicks = visits.distinct().select("user_id", "website", F.unix_micros("event_time").alias("at"))
    clicks = clicks.withColumn("range", F.floor(F.col("at") / gap_us))
    first = clicks.groupBy("user_id", "range").agg(F.min(F.struct("at", "website")).alias("first"))
    ahead = first.select("user_id", "first.website", "first.at", (F.col("range") - 1).alias("range"), F.lit(True).alias("ahead"))
    walk = Window.partitionBy("user_id", "range").orderBy("at", "website")
    steps = (clicks.withColumn("ahead", F.lit(False)).unionByName(ahead)
             .withColumn("to_website", F.lead("website").over(walk))
             .withColumn("wait", F.lead("at").over(walk) - F.col("at"))
             .where(~F.col("ahead") & (F.col("wait") <= gap_us)))
    per_user = steps.groupBy(F.col("website").alias("from_website"), "to_website", "user_id").agg(
        F.count("*").alias("steps"), F.sum("wait").alias("wait"))
    return per_user.groupBy("from_website", "to_website").agg(
        F.sum("steps").alias("steps"), F.count("*").alias("users"),
        (F.sum("wait") / F.sum("steps") / 1e6).alias("avg_seconds"))


# ---------------------------------------------------------------- jobs

def site_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks(read_visits(spark, tables_dir, "website", "event_time"))


def site_clicks_country(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    """Clicks per website and window for visitors of one country (case-insensitive code)."""
    visits = read_visits(spark, tables_dir, "website", "event_time", "country")
    return clicks(visits.where(F.upper("country") == country.upper()).drop("country"))


def site_most_least_clicked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_least_clicked(site_clicks(spark, tables_dir))


def site_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users(read_visits(spark, tables_dir, "website", "event_time", "user_id"))


def site_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users_approx(read_visits(spark, tables_dir, "website", "event_time", "user_id"))


def user_avg_time_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_time_spent(read_visits(spark, tables_dir, "user_id", "event_time", "time_spent"))


def user_click_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 5) -> DataFrame:
    visits = read_visits(spark, tables_dir, "user_id", "website", "time_spent", "event_time")
    return click_sessions(visits, gap_seconds)


def site_next_clicks(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Where visitors go next; clicks recorded twice count once."""
    return next_clicks(read_visits(spark, tables_dir), gap_seconds)


def site_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole clickstream job. Each of the four results is written to its own folder
    under ``output_dir`` (default: a fresh run folder); returns the clicks."""
    visits = read_visits(spark, tables_dir, "user_id", "website", "time_spent", "event_time")
    counts = clicks(visits)
    output_dir = output_dir or run_folder(spark, "site_report")
    counts.write.parquet(f"{output_dir}/clicks")
    saved = spark.read.parquet(f"{output_dir}/clicks")
    most_least_clicked(saved).write.parquet(f"{output_dir}/most_least_clicked")
    distinct_users(visits).write.parquet(f"{output_dir}/distinct_users")
    avg_time_spent(visits).write.parquet(f"{output_dir}/avg_time_spent")
    return saved


# ---------------------------------------------------------------- DuckDB statements of the same results

_W10 = "CAST(floor(epoch_us(event_time) / 10000000) * 10000000 AS BIGINT)"

SITE_CLICKS_SQL = f"""
SELECT website, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS clicks
FROM (SELECT *, {_W10} AS ws FROM site_visits) GROUP BY website, ws
"""

SITE_CLICKS_COUNTRY_SQL = f"""
SELECT website, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS clicks
FROM (SELECT *, {_W10} AS ws FROM site_visits WHERE upper(country) = 'US') GROUP BY website, ws
"""

MOST_LEAST_CLICKED_SQL = f"""
SELECT window_start, window_end,
       arg_min(website, (-clicks, website)) AS most_website, max(clicks) AS most_clicks,
       arg_min(website, (clicks, website)) AS least_website, min(clicks) AS least_clicks
FROM ({SITE_CLICKS_SQL}) GROUP BY window_start, window_end
"""

DISTINCT_USERS_SQL = f"""
SELECT website, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(DISTINCT user_id) AS users
FROM (SELECT *, {_W10} AS ws FROM site_visits) GROUP BY website, ws
"""

AVG_TIME_SPENT_SQL = f"""
SELECT user_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS visits, avg(time_spent) AS avg_time_spent
FROM (SELECT *, {_W10} AS ws FROM site_visits) GROUP BY user_id, ws
"""

CLICK_SESSIONS_SQL = """
WITH t AS (
  SELECT *, epoch_us(event_time) AS us,
         lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
  FROM site_visits
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR us - prev > 5000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM t
)
SELECT user_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 5000000) AS session_end,
       count(*) AS clicks, count(DISTINCT website) AS websites, CAST(sum(time_spent) AS BIGINT) AS total_time_spent
FROM s GROUP BY user_id, sid
"""

NEXT_CLICKS_SQL = """
WITH n AS (
  SELECT user_id, website, lead(website) OVER w AS to_website,
         lead(epoch_us(event_time)) OVER w - epoch_us(event_time) AS wait
  FROM (SELECT DISTINCT * FROM site_visits) WINDOW w AS (PARTITION BY user_id ORDER BY event_time, website)
)
SELECT website AS from_website, to_website, count(*) AS steps, count(DISTINCT user_id) AS users,
       avg(wait) / 1e6 AS avg_seconds
FROM n WHERE wait <= 1800000000 GROUP BY website, to_website
"""
