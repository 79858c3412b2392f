"""The sales report and the staff directory, and what a failed release leaves behind."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.plans import sales, staff
from tidewater.sources.releases import release, released


def test_profit_report_equals_its_statement(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        assert assert_same_rows(sales.profit_report(spark, tables), tables, sales.PROFIT_REPORT_SQL)


def test_directory_equals_its_statement(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        assert assert_same_rows(staff.staff_directory(spark, tables), tables, staff.DIRECTORY_SQL)


def test_a_failed_release_leaves_the_old_one(spark, scratch_dir):
    assert released(spark, scratch_dir) is None
    release(spark.range(5), scratch_dir)
    broken = spark.range(100, numPartitions=4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("lost")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        release(broken, scratch_dir)
    assert released(spark, scratch_dir).count() == 5
    assert release(spark.range(7), scratch_dir).count() == 7
