import pytest

from tests.compare import assert_same_rows
from tidewater.plans import sales

CASES = [
    (sales.profit_running_sum, sales.RUNNING_SUM_SQL),
    (sales.profit_running_min, sales.RUNNING_MIN_SQL),
    (sales.profit_running_max, sales.RUNNING_MAX_SQL),
    (sales.profit_running_min_by, sales.RUNNING_MIN_BY_SQL),
    (sales.profit_running_max_by, sales.RUNNING_MAX_BY_SQL),
    (sales.profit_running_average, sales.RUNNING_AVERAGE_SQL),
    (sales.profit_count_trigger, sales.COUNT_TRIGGER_SQL),
    (sales.category_profit_table, sales.CATEGORY_TOTALS_SQL),
    (sales.category_profit_sql, sales.CATEGORY_TOTALS_SQL),
    (sales.profit_tumbling_average, sales.TUMBLING_AVERAGE_SQL),
    (sales.profit_sliding_average, sales.SLIDING_AVERAGE_SQL),
    (sales.profit_csv_roundtrip, sales.CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_running_sum_writes_comma_lines(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/running"
    result = sales.profit_running_sum(spark, odd_dir, output_dir=out)
    lines = spark.read.text(out).collect()
    assert len(lines) == result.count()
    assert all(len(r.value.split(",")) == 6 for r in lines)


def test_category_sql_writes_ordered_lines(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/category"
    result = sales.category_profit_sql(spark, odd_dir, output_dir=out)
    ranks = [int(r.value.split(",")[2]) for r in spark.read.text(out).collect()]
    assert ranks == list(range(1, result.count() + 1))
