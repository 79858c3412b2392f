"""Cab assignment analyses over raw text trip records.

Records arrive as text. The marker ``'null'`` (quotes included) means missing; a
passenger count that is neither the marker nor an integer is quarantined with the
whole row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.scalars import NULL_MARKER, is_decimal_int, marker_to_null
from tidewater.operators.routing import union_all
from tidewater.session import ensure_rdd_checkpoint_dir
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

TRIP_COLUMNS = ["cab_id", "plate", "cab_type", "driver", "ongoing", "pickup", "destination", "passengers"]


def _readable(passengers) -> F.Column:
    return (passengers == F.lit(NULL_MARKER)) | is_decimal_int(passengers)


def typed_trips(raw: DataFrame) -> DataFrame:
    """Rows with a readable passenger count, markers turned into nulls."""
    p = F.col("passengers")
    return raw.where(F.coalesce(_readable(p), F.lit(False))).select(
        "cab_id", "plate", "cab_type", "driver", "ongoing",
        marker_to_null("pickup").alias("pickup"), marker_to_null("destination").alias("destination"),
        F.when(p == F.lit(NULL_MARKER), F.lit(None).cast("int")).otherwise(p.try_cast("int"))
        .alias("passengers"))


def quarantined_trips(raw: DataFrame) -> DataFrame:
    """Rows whose passenger count cannot be read, with all their fields as given."""
    return raw.where(~F.coalesce(_readable(F.col("passengers")), F.lit(False))).select(*TRIP_COLUMNS)


def destination_totals(trips: DataFrame) -> DataFrame:
    """Passengers per known destination, a missing count adding 0."""
    return (trips.where(F.col("destination").isNotNull())
            .groupBy("destination")
            .agg(F.sum(F.coalesce("passengers", F.lit(0))).cast("long").alias("passengers")))


def popular_destination(trips: DataFrame) -> DataFrame:
    """The destination with the largest total; ties to the name that sorts first.

    A single aggregate over the per-destination totals picks the row, so the name
    shown always owns the total shown.
    """
    best = F.min(F.struct((-F.col("passengers")).alias("neg"), F.col("destination").alias("d")))
    return (destination_totals(trips).agg(best.alias("_b"))
            .where(F.col("_b").isNotNull())
            .select(F.col("_b.d").alias("destination"), (-F.col("_b.neg")).alias("passengers")))


def max_destination_total(trips: DataFrame) -> DataFrame:
    return destination_totals(trips).agg(F.max("passengers").alias("max_passengers"))


def avg_by_pickup(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("pickup").isNotNull()).groupBy("pickup")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.coalesce("passengers", F.lit(0))).alias("avg_passengers")))


def avg_by_cab(trips: DataFrame) -> DataFrame:
    """Mean passengers per row of each cab, with one of its drivers (the first by name)."""
    return (trips.groupBy("cab_id")
            .agg(F.min("driver").alias("driver"), F.count(F.lit(1)).alias("trips"),
                 F.avg(F.coalesce("passengers", F.lit(0))).alias("avg_passengers")))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cab_trips", *TRIP_COLUMNS)


# ---------------------------------------------------------------- jobs

def cab_trip_load(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    raw = read_trips(spark, tables_dir)
    quarantine_dir = quarantine_dir or run_folder(spark, "cab_quarantine")
    quarantined_trips(raw).write.parquet(quarantine_dir)
    return typed_trips(raw)


def cab_popular_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popular_destination(typed_trips(read_trips(spark, tables_dir)))


def cab_max_destination_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_destination_total(typed_trips(read_trips(spark, tables_dir)))


def cab_avg_by_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_by_pickup(typed_trips(read_trips(spark, tables_dir)))


def cab_avg_by_cab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_by_cab(typed_trips(read_trips(spark, tables_dir)))


def report(trips: DataFrame) -> DataFrame:
    """The three cab results as one table ``(result, name, value)``.

    One aggregation with three grouping sets (destination, pickup, cab) computes every
    total and trip count over a single scan. Its result (one row per destination,
    pickup and cab) is checkpointed to the shared checkpoint folder, and each report
    reads its own set from there instead of scanning the trips again.
    """
    ensure_rdd_checkpoint_dir(trips.sparkSession)
    passengers = F.coalesce("passengers", F.lit(0))
    totals = (trips.groupingSets([["destination"], ["pickup"], ["cab_id"]], "destination", "pickup", "cab_id")
              .agg(F.sum(passengers).cast("long").alias("total"), F.count(F.lit(1)).alias("trips"),
                   F.grouping("destination").alias("_gd"), F.grouping("pickup").alias("_gp"),
                   F.grouping("cab_id").alias("_gc"))
              .checkpoint())
    mean = (F.col("total") / F.col("trips")).cast("double").alias("value")
    destinations = totals.where((F.col("_gd") == 0) & F.col("destination").isNotNull())
    best = F.min(F.struct((-F.col("total")).alias("neg"), F.col("destination").alias("d")))
    popular = (destinations.agg(best.alias("_b")).where(F.col("_b").isNotNull())
               .select(F.lit("popular_destination").alias("result"), F.col("_b.d").alias("name"),
                       (-F.col("_b.neg")).cast("double").alias("value")))
    pickups = (totals.where((F.col("_gp") == 0) & F.col("pickup").isNotNull())
               .select(F.lit("avg_by_pickup").alias("result"), F.col("pickup").alias("name"), mean))
    cabs = (totals.where(F.col("_gc") == 0)
            .select(F.lit("avg_by_cab").alias("result"), F.col("cab_id").alias("name"), mean))
    return union_all([popular, pickups, cabs])


def cab_report(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The whole cab job: parse the records once, then the three reports as one table."""
    return report(cab_trip_load(spark, tables_dir, quarantine_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results

TRIP_LOAD_SQL = """
SELECT cab_id, plate, cab_type, driver, ongoing,
       CASE WHEN pickup = '''null''' THEN NULL ELSE pickup END AS pickup,
       CASE WHEN destination = '''null''' THEN NULL ELSE destination END AS destination,
       CASE WHEN passengers = '''null''' THEN NULL ELSE TRY_CAST(passengers AS INTEGER) END AS passengers
FROM cab_trips
WHERE passengers = '''null''' OR regexp_full_match(passengers, '[+-]?[0-9]+')
"""

DESTINATION_TOTALS_SQL = f"""
SELECT destination, CAST(sum(coalesce(passengers, 0)) AS BIGINT) AS passengers
FROM ({TRIP_LOAD_SQL}) WHERE destination IS NOT NULL GROUP BY destination
"""

POPULAR_DESTINATION_SQL = f"""
SELECT destination, passengers FROM ({DESTINATION_TOTALS_SQL})
ORDER BY passengers DESC, destination LIMIT 1
"""

MAX_DESTINATION_TOTAL_SQL = f"SELECT max(passengers) AS max_passengers FROM ({DESTINATION_TOTALS_SQL})"

AVG_BY_PICKUP_SQL = f"""
SELECT pickup, count(*) AS trips, avg(coalesce(passengers, 0)) AS avg_passengers
FROM ({TRIP_LOAD_SQL}) WHERE pickup IS NOT NULL GROUP BY pickup
"""

AVG_BY_CAB_SQL = f"""
SELECT cab_id, min(driver) AS driver, count(*) AS trips, avg(coalesce(passengers, 0)) AS avg_passengers
FROM ({TRIP_LOAD_SQL}) GROUP BY cab_id
"""

CAB_REPORT_SQL = f"""
SELECT 'popular_destination' AS result, destination AS name, CAST(passengers AS DOUBLE) AS value
FROM ({POPULAR_DESTINATION_SQL})
UNION ALL
SELECT 'avg_by_pickup', pickup, avg_passengers FROM ({AVG_BY_PICKUP_SQL})
UNION ALL
SELECT 'avg_by_cab', cab_id, avg_passengers FROM ({AVG_BY_CAB_SQL})
"""
