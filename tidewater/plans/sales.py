"""Sales analyses over the profit feed: rolling per-month aggregates, a count-triggered
cumulative report, category totals in the DataFrame API and in SQL, arrival-time
windows and a delimited-text round trip.

Rolling aggregates emit one row per record. They run on the two-level prefix scan of
``tidewater.operators.running``, so a month holding most of the feed is still split
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidewater.operators.running import (
    first_row,
    running_aggregates,
    running_count,
    running_max,
    running_max_by,
    running_min,
    running_min_by,
    running_sum,
)
from tidewater.operators.windows import sliding, tumbling
from tidewater.session import run_folder
from tidewater.sources.sinks import read_delimited, write_delimited, write_lines
from tidewater.sources.tables import read_table

SALES_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("sale_date", StringType()),
    StructField("month", StringType()),
    StructField("category", StringType()),
    StructField("product", StringType()),
    StructField("profit", IntegerType()),
    StructField("arrived_at", TimestampType()),
])

CARRIED = ("sale_date", "category", "product")


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profit_log")


def with_profit(sales: DataFrame) -> DataFrame:
    """Records that carry a profit; the others take no part in any profit figure."""
    return sales.where(F.col("profit").isNotNull())


def _rolling(sales: DataFrame, aggs) -> DataFrame:
    return running_aggregates(with_profit(sales), ["month"], "seq", aggs)


def rolling_sum(sales: DataFrame) -> DataFrame:
    """Per record: the month's profit total so far; other fields of the month's first record."""
    r = _rolling(sales, {"profit_sum": running_sum("profit"), "_first": first_row(*CARRIED)})
    return r.select("seq", "month", *[F.col(f"_first.{c}").alias(c) for c in CARRIED],
                    F.col("profit_sum").cast("long").alias("profit_sum"))


def rolling_min(sales: DataFrame) -> DataFrame:
    r = _rolling(sales, {"profit_min": running_min("profit"), "_first": first_row(*CARRIED)})
    return r.select("seq", "month", *[F.col(f"_first.{c}").alias(c) for c in CARRIED], "profit_min")


def rolling_max(sales: DataFrame) -> DataFrame:
    r = _rolling(sales, {"profit_max": running_max("profit"), "_first": first_row(*CARRIED)})
    return r.select("seq", "month", *[F.col(f"_first.{c}").alias(c) for c in CARRIED], "profit_max")


def rolling_min_by(sales: DataFrame) -> DataFrame:
    """Per record: the whole record with the month's lowest profit so far (earlier wins ties)."""
    r = _rolling(sales, {"_m": running_min_by("profit", *CARRIED)})
    return r.select("seq", "month", F.col("_m.order").alias("min_seq"),
                    *[F.col(f"_m.{c}").alias(c) for c in CARRIED], F.col("_m.value").alias("profit"))


def rolling_max_by(sales: DataFrame) -> DataFrame:
    """Per record: the whole record with the month's highest profit so far (earlier wins ties)."""
    r = _rolling(sales, {"_m": running_max_by("profit", *CARRIED)})
    return r.select("seq", "month", (-F.col("_m.order")).alias("max_seq"),
                    *[F.col(f"_m.{c}").alias(c) for c in CARRIED], F.col("_m.value").alias("profit"))


def rolling_average(sales: DataFrame) -> DataFrame:
    r = _rolling(sales, {"_s": running_sum("profit"), "_n": running_count()})
    return r.select("seq", "month", (F.col("_s") / F.col("_n")).cast("double").alias("avg_profit"))


def count_trigger(sales: DataFrame, n: int = 5) -> DataFrame:
    """After every ``n``-th record of a month, the month's cumulative profit and count.

    The totals never reset; category and product are the month's first record's.
    """
    r = _rolling(sales, {"records": running_count(), "profit_sum": running_sum("profit"),
                         "_first": first_row("category", "product")})
    return (r.where(F.col("records") % n == 0)
            .select("month", F.col("records").cast("long").alias("records"), "seq",
                    F.col("_first.category").alias("category"), F.col("_first.product").alias("product"),
                    F.col("profit_sum").cast("long").alias("profit_sum")))


def category_totals(sales: DataFrame, category: str = "Category5") -> DataFrame:
    """Profit per month for one category, ranked by ascending total (ties by month).

    The ranking window runs over the grouped result: one row per month.
    """
    totals = (with_profit(sales).where(F.col("category") == category)
              .groupBy("month").agg(F.sum("profit").cast("long").alias("profit_sum")))
    rank = F.row_number().over(Window.orderBy("profit_sum", "month"))
    return totals.select("month", "profit_sum", rank.cast("int").alias("rank"))


CATEGORY_TOTALS_SQL = """
SELECT month, profit_sum, CAST(row_number() OVER (ORDER BY profit_sum, month) AS INT) AS rank
FROM (
  SELECT month, CAST(sum(profit) AS BIGINT) AS profit_sum
  FROM profit_log
  WHERE category = 'Category5' AND profit IS NOT NULL
  GROUP BY month
) AS totals
"""


def _write_ordered(result: DataFrame, output_dir: str | None) -> DataFrame:
    return write_lines(result.orderBy("rank").coalesce(1), output_dir or run_folder(result.sparkSession, "category_profit"))


def _write_rows(result: DataFrame, output_dir: str | None) -> DataFrame:
    return write_lines(result, output_dir or run_folder(result.sparkSession, "rolling_profit"))


# ---------------------------------------------------------------- jobs

def profit_running_sum(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = rolling_sum(read_sales(spark, tables_dir))
    return _write_rows(out, output_dir)


def profit_running_min(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = rolling_min(read_sales(spark, tables_dir))
    return _write_rows(out, output_dir)


def profit_running_max(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = rolling_max(read_sales(spark, tables_dir))
    return _write_rows(out, output_dir)


def profit_running_min_by(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = rolling_min_by(read_sales(spark, tables_dir))
    return _write_rows(out, output_dir)


def profit_running_max_by(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = rolling_max_by(read_sales(spark, tables_dir))
    return _write_rows(out, output_dir)


def profit_running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_average(read_sales(spark, tables_dir))


def profit_count_trigger(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return count_trigger(read_sales(spark, tables_dir), n)


def category_profit_table(spark: SparkSession, tables_dir: str, category: str = "Category5",
                          output_dir: str | None = None) -> DataFrame:
    out = category_totals(read_sales(spark, tables_dir), category)
    return _write_ordered(out, output_dir)


def category_profit_sql(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The category query in SQL, over the sales records registered as ``profit_log``."""
    read_sales(spark, tables_dir).createOrReplaceTempView("profit_log")
    out = spark.sql(CATEGORY_TOTALS_SQL)
    return _write_ordered(out, output_dir)


def profit_tumbling_average(spark: SparkSession, tables_dir: str, size: str = "2 seconds") -> DataFrame:
    """Mean profit per month in each tumbling window of arrival time."""
    sales = with_profit(read_sales(spark, tables_dir))
    aggs = [F.count(F.lit(1)).alias("records"), F.avg("profit").alias("avg_profit")]
    return tumbling(sales, "arrived_at", size, ["month"], aggs)


def profit_sliding_average(spark: SparkSession, tables_dir: str, size: str = "2 seconds",
                           slide: str = "1 second") -> DataFrame:
    """Mean profit per month over sliding windows of arrival time."""
    sales = with_profit(read_sales(spark, tables_dir))
    aggs = [F.count(F.lit(1)).alias("records"), F.avg("profit").alias("avg_profit")]
    return sliding(sales, "arrived_at", size, slide, ["month"], aggs)


def profit_csv_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         sep: str = ";") -> DataFrame:
    """Write the sales records as delimited text with a header, then read them back
    with the declared schema (failing on any malformed line)."""
    folder = folder or run_folder(spark, "profit_csv_roundtrip")
    write_delimited(read_sales(spark, tables_dir).select(*SALES_SCHEMA.fieldNames()), folder, sep=sep)
    return read_delimited(spark, folder, SALES_SCHEMA, sep=sep)


def profit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit by month, category and product with totals at every level.

    ``share`` is a line's part of the line above it, ``place`` its rank among the lines there.
    Rows without profit take no part. One pass over the sales gives all levels.
    """
    levels = ["month", "category", "product"]
    lines = (with_profit(read_sales(spark, tables_dir)).rollup(*levels)
             .agg(F.sum("profit").alias("profit_sum"), F.count("*").alias("records"), F.grouping_id().alias("unused"))
             .where("records > 0").withColumn("level", 3 - F.bit_count("unused")))
    # The line above is given by the columns that are used there.
    above = [F.when(F.col("level") > i + 1, F.col(c)) for i, c in enumerate(levels[:2])]
    siblings = Window.partitionBy("level", *above)
    return lines.select(
        "level", *levels, "profit_sum", "records",
        (F.col("profit_sum") / F.nullif(F.sum("profit_sum").over(siblings), F.lit(0))).alias("share"),
        F.rank().over(siblings.orderBy(F.desc("profit_sum"))).cast("long").alias("place"),
    ).withColumn("share", F.when(F.col("level") == 0, 1.0).otherwise(F.col("share")))


PROFIT_REPORT_SQL = """
WITH g AS (
  SELECT length(replace(bin(7 - grouping(month, category, product)), '0', '')) AS level, month, category, product,
         sum(profit)::BIGINT AS profit_sum, count(*) AS records
  FROM profit_log WHERE profit IS NOT NULL GROUP BY ROLLUP (month, category, product) HAVING count(*) > 0
)
SELECT l.level::INTEGER AS level, l.month, l.category, l.product, l.profit_sum, l.records,
       CASE WHEN l.level = 0 THEN 1.0 ELSE l.profit_sum / nullif(up.profit_sum, 0)::DOUBLE END AS share,
       1 + (SELECT count(*) FROM g o WHERE o.level = l.level AND o.profit_sum > l.profit_sum
            AND (l.level < 2 OR o.month = l.month) AND (l.level < 3 OR o.category = l.category)) AS place
FROM g l LEFT JOIN g up ON up.level = l.level - 1 AND (l.level < 2 OR up.month = l.month) AND (l.level < 3 OR up.category = l.category)
"""

# ---------------------------------------------------------------- DuckDB statements of the same results

_RUN = "PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FIRST = (f"first_value(sale_date) OVER (PARTITION BY month ORDER BY seq) AS sale_date, "
          f"first_value(category) OVER (PARTITION BY month ORDER BY seq) AS category, "
          f"first_value(product) OVER (PARTITION BY month ORDER BY seq) AS product")

RUNNING_SUM_SQL = f"""
SELECT seq, month, {_FIRST}, CAST(sum(profit) OVER ({_RUN}) AS BIGINT) AS profit_sum
FROM profit_log WHERE profit IS NOT NULL
"""

RUNNING_MIN_SQL = f"""
SELECT seq, month, {_FIRST}, min(profit) OVER ({_RUN}) AS profit_min
FROM profit_log WHERE profit IS NOT NULL
"""

RUNNING_MAX_SQL = f"""
SELECT seq, month, {_FIRST}, max(profit) OVER ({_RUN}) AS profit_max
FROM profit_log WHERE profit IS NOT NULL
"""

RUNNING_MIN_BY_SQL = f"""
WITH r AS (
  SELECT seq, month, arg_min(seq, (profit, seq)) OVER ({_RUN}) AS min_seq
  FROM profit_log WHERE profit IS NOT NULL
)
SELECT r.seq, r.month, r.min_seq, m.sale_date, m.category, m.product, m.profit
FROM r JOIN profit_log m ON m.seq = r.min_seq
"""

RUNNING_MAX_BY_SQL = f"""
WITH r AS (
  SELECT seq, month, arg_max(seq, (profit, -seq)) OVER ({_RUN}) AS max_seq
  FROM profit_log WHERE profit IS NOT NULL
)
SELECT r.seq, r.month, r.max_seq, m.sale_date, m.category, m.product, m.profit
FROM r JOIN profit_log m ON m.seq = r.max_seq
"""

RUNNING_AVERAGE_SQL = f"""
SELECT seq, month, CAST(sum(profit) OVER ({_RUN}) AS DOUBLE) / count(*) OVER ({_RUN}) AS avg_profit
FROM profit_log WHERE profit IS NOT NULL
"""

COUNT_TRIGGER_SQL = f"""
WITH r AS (
  SELECT month, seq, count(*) OVER ({_RUN}) AS records,
         CAST(sum(profit) OVER ({_RUN}) AS BIGINT) AS profit_sum,
         first_value(category) OVER (PARTITION BY month ORDER BY seq) AS category,
         first_value(product) OVER (PARTITION BY month ORDER BY seq) AS product
  FROM profit_log WHERE profit IS NOT NULL
)
SELECT month, CAST(records AS BIGINT) AS records, seq, category, product, profit_sum
FROM r WHERE records % 5 = 0
"""

TUMBLING_AVERAGE_SQL = """
WITH w AS (
  SELECT *, CAST(floor(epoch_us(arrived_at) / 2000000) * 2000000 AS BIGINT) AS ws
  FROM profit_log WHERE profit IS NOT NULL
)
SELECT month, make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end,
       count(*) AS records, avg(profit) AS avg_profit
FROM w GROUP BY month, ws
"""

SLIDING_AVERAGE_SQL = """
WITH s AS (
  SELECT *, CAST(floor(epoch_us(arrived_at) / 1000000) * 1000000 AS BIGINT) AS s0
  FROM profit_log WHERE profit IS NOT NULL
), w AS (
  SELECT month, profit, s0 AS ws FROM s
  UNION ALL
  SELECT month, profit, s0 - 1000000 AS ws FROM s
)
SELECT month, make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end,
       count(*) AS records, avg(profit) AS avg_profit
FROM w GROUP BY month, ws
"""

CSV_ROUNDTRIP_SQL = """
SELECT seq, sale_date, month, category, product, profit, arrived_at FROM profit_log
"""
