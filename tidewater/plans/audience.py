"""How many different people websites reach within a day, a week and a month.

Each load of visits is boiled down to one sketch of its visitors per website and day. Sketches
merge, so any span of days is counted from them and no visit is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import run_folder
from tidewater.sources.tables import read_table

DAY_US = 86_400_000_000
SPANS = (1, 7, 30)
# A count is off by 0.8 % in the typical case; a row 5 % off is six times that.
SKETCH_SIZE = 14
DAYS = "website string, day int, users binary"


def add_visits(visits: DataFrame, sketches_dir: str) -> None:
    """Append the sketches of ``visits``. Visits that were added before change nothing."""
    day = F.floor(F.unix_micros("event_time") / DAY_US).cast("int")
    (visits.groupBy("website", day.alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
     .write.mode("append").parquet(sketches_dir))


def audience(spark: SparkSession, sketches_dir: str) -> DataFrame:
    """Per website and UTC day, the users of that day and of the 7 and 30 days ending with it.

    A website has a row for each day up to the last day of any website on which one of its
    visits is less than 30 days back.
    """
    days = spark.read.schema(DAYS).parquet(sketches_dir).groupBy("website", "day").agg(F.hll_union_agg("users").alias("users"))
    last = F.broadcast(days.agg(F.max("day").alias("last")))
    # Only dates are repeated for the days to come, never the sketches.
    dates = (days.select("website", F.explode(F.sequence("day", F.col("day") + max(SPANS) - 1)).alias("day")).distinct()
             .join(last, F.col("day") <= F.col("last")).drop("last"))
    by_day = Window.partitionBy("website").orderBy("day")
    return dates.join(days, ["website", "day"], "left").select(
        "website", F.date_from_unix_date("day").alias("day"),
        *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users").over(by_day.rangeBetween(1 - n, 0))), F.lit(0)).alias(f"users_{n}d")
          for n in SPANS])


def site_audience(spark: SparkSession, tables_dir: str, sketches_dir: str | None = None) -> DataFrame:
    """The audience report after adding the visits of ``tables_dir`` to ``sketches_dir`` or a
    fresh folder."""
    sketches_dir = sketches_dir or run_folder(spark, "site_audience")
    add_visits(read_table(spark, tables_dir, "site_visits", "website", "user_id", "event_time"), sketches_dir)
    return audience(spark, sketches_dir)
