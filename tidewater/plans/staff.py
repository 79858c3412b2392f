"""Staff analyses: running headcount per department over the employee record feed,
leaving out excluded employees, and the join of employees with their locations.

The exclusion list meets the roster as an anti join on distinct ids, broadcast once
its size is proven small. The running count is the two-level prefix scan, so the
largest department is not counted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import drop_listed, drop_listed_since
from tidewater.operators.running import running_aggregates, running_count
from tidewater.session import run_folder
from tidewater.sources.releases import release
from tidewater.sources.sinks import write_lines
from tidewater.sources.tables import read_table


def running_headcount(kept: DataFrame) -> DataFrame:
    """Per kept record, the number of kept records of its department so far."""
    r = running_aggregates(kept, ["department"], "seq", {"headcount": running_count()})
    return r.select("seq", "employee_id", "department", F.col("headcount").cast("long").alias("headcount"))


def final_headcount(kept: DataFrame) -> DataFrame:
    return kept.groupBy("department").agg(F.count(F.lit(1)).alias("headcount"))


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_roster", "seq", "employee_id", "department", "arrived_at")


def _exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_exclusions", "employee_id", "listed_at")


def headcount_excluding(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = drop_listed(_roster(spark, tables_dir), _exclusions(spark, tables_dir), "employee_id")
    return running_headcount(kept)


def headcount_live_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``headcount_excluding``, but an exclusion only removes records arriving at or
    after it was listed."""
    kept = drop_listed_since(_roster(spark, tables_dir), _exclusions(spark, tables_dir), "employee_id",
                             "arrived_at", F.col("listed_at"))
    return running_headcount(kept)


def headcount_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = drop_listed(_roster(spark, tables_dir), _exclusions(spark, tables_dir), "employee_id")
    return final_headcount(kept)


def directory_entries(roster: DataFrame, exclusions: DataFrame, locations: DataFrame) -> DataFrame:
    """One entry per employee who is not excluded: each field as last given in the roster, all
    known locations in order, and the number of roster rows."""
    def latest(column: str):
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("seq"))).alias(column)

    entries = drop_listed(roster, exclusions, "employee_id").groupBy("employee_id").agg(
        *map(latest, ("name", "role", "department", "department_code")), F.count("*").alias("records"))
    places = locations.groupBy("employee_id").agg(F.array_sort(F.collect_set("location")).alias("locations"))
    return (entries.join(places, "employee_id", "left")
            .select("employee_id", "name", "role", "department", "department_code",
                    F.coalesce("locations", F.array().cast("array<string>")).alias("locations"), "records"))


def staff_directory(spark: SparkSession, tables_dir: str, directory_dir: str | None = None) -> DataFrame:
    """The staff directory, released as a whole to ``directory_dir`` or a fresh folder. Readers of
    the folder keep the old directory until the new one is complete."""
    roster = read_table(spark, tables_dir, "staff_roster", "seq", "employee_id", "name", "role", "department", "department_code")
    locations = read_table(spark, tables_dir, "staff_locations", "employee_id", "location")
    entries = directory_entries(roster, _exclusions(spark, tables_dir), locations)
    return release(entries, directory_dir or run_folder(spark, "staff_directory"))


DIRECTORY_SQL = """
WITH l AS (SELECT employee_id, list_sort(list(DISTINCT location)) AS locations FROM staff_locations WHERE location IS NOT NULL GROUP BY ALL)
SELECT r.employee_id, arg_max(name, seq) AS name, arg_max(role, seq) AS role, arg_max(department, seq) AS department,
       arg_max(department_code, seq) AS department_code, coalesce(any_value(l.locations), []) AS locations, count(*) AS records
FROM staff_roster r LEFT JOIN l ON l.employee_id = r.employee_id
WHERE r.employee_id NOT IN (SELECT employee_id FROM staff_exclusions WHERE employee_id IS NOT NULL)
GROUP BY r.employee_id
"""


def staff_location_join(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Employee id, name and location for every matching pair of roster and location rows.

    Also written as text lines with fields separated by one space, to ``output_dir`` or a
    fresh run folder.
    """
    roster = read_table(spark, tables_dir, "staff_roster", "employee_id", "name")
    places = read_table(spark, tables_dir, "staff_locations", "employee_id", "location")
    out = roster.join(places, "employee_id").select("employee_id", "name", "location")
    output_dir = output_dir or run_folder(spark, "staff_locations")
    return write_lines(out, output_dir, sep=" ")


# ---------------------------------------------------------------- DuckDB statements of the same results

_KEPT = """
SELECT * FROM staff_roster r
WHERE NOT EXISTS (SELECT 1 FROM staff_exclusions x WHERE x.employee_id = r.employee_id)
"""

HEADCOUNT_EXCLUDING_SQL = f"""
SELECT seq, employee_id, department,
       count(*) OVER (PARTITION BY department ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS headcount
FROM ({_KEPT})
"""

HEADCOUNT_LIVE_SQL = """
SELECT seq, employee_id, department,
       count(*) OVER (PARTITION BY department ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS headcount
FROM staff_roster r
WHERE NOT EXISTS (SELECT 1 FROM staff_exclusions x WHERE x.employee_id = r.employee_id
                  AND (x.listed_at IS NULL OR x.listed_at <= r.arrived_at))
"""

HEADCOUNT_BY_DEPARTMENT_SQL = f"""
SELECT department, count(*) AS headcount FROM ({_KEPT}) GROUP BY department
"""

STAFF_LOCATION_SQL = """
SELECT r.employee_id, r.name, l.location
FROM staff_roster r JOIN staff_locations l ON l.employee_id = r.employee_id
"""
