"""Plan checks: batch jobs stay in the JVM, list joins are broadcast, scans are pruned,
and the whole fraud job reads the transactions once."""

import contextlib
import io

import pytest

from tidewater.plans import cabs, clickstream, fraud, friends, sales, sensors, staff, text

BATCH_JOBS = [
    fraud.fraud_alerts, fraud.fraud_flagged_customer, fraud.fraud_lost_card, fraud.fraud_velocity,
    fraud.fraud_city_change, fraud.fraud_alerts_live_lists, fraud.flagged_customer_state,
    sales.profit_running_sum, sales.profit_running_max_by, sales.profit_count_trigger, sales.category_profit_sql,
    sales.profit_sliding_average, cabs.cab_report, staff.headcount_excluding, staff.headcount_live_exclusions,
    staff.staff_location_join, clickstream.site_most_least_clicked, clickstream.user_click_sessions,
    clickstream.site_distinct_users_approx, sensors.reading_late_tolerant_sum, sensors.reading_session_sum,
    sensors.sensor_count_window_sum, sensors.reading_odd_even_split, text.word_count, text.topic_word_count,
    friends.friends_graph_build,
]


@pytest.fixture(autouse=True)
def whole_plans(spark, monkeypatch):
    """Results that jobs compute once and then write show their plan, not the stored rows."""
    frame, checkpoint = type(spark.range(1)), type(spark.range(1)).checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: checkpoint(df) if "_gd" in df.columns else df)


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_call_no_python(spark, small_dir, job):
    text_plan = plan(job(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text_plan


def test_fraud_job_scans_transactions_once_and_broadcasts_lists(spark, small_dir):
    p = plan(fraud.fraud_alerts(spark, small_dir), "simple")
    assert p.count("card_txns.parquet") == 1
    assert p.count("BroadcastHashJoin") == 2
    assert p.count("Exchange hashpartitioning(customer_id") == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    p = plan(clickstream.site_clicks(spark, small_dir))
    assert "ReadSchema: struct<website:string,event_time:timestamp>" in p


def test_rolling_aggregates_need_no_join(spark, small_dir):
    p = plan(sales.profit_running_sum(spark, small_dir), "simple")
    assert "Join" not in p
    # the records are shuffled once by (month, range); the other exchanges carry partials
    assert p.count("Exchange hashpartitioning(month") == 3


def test_session_stitching_reuses_the_row_partitioning(spark, small_dir):
    p = plan(clickstream.user_click_sessions(spark, small_dir), "simple")
    rows_exchanges = [line for line in p.splitlines() if "Exchange hashpartitioning(_session_key" in line]
    # the rows by (key, range), the summary's own pass by (key, range) and its window
    # over ranges by key; joining the summary back adds none
    assert len(rows_exchanges) == 3


def test_live_list_rules_do_not_shuffle_the_transactions(spark, small_dir):
    p = plan(fraud.fraud_alerts_live_lists(spark, small_dir), "simple")
    assert p.count("card_txns.parquet") == 1
    # the only exchanges reduce the two lists to one row per key before broadcasting
    assert p.count("Exchange hashpartitioning") == 2
    assert p.count("BroadcastHashJoin") == 2


def test_cab_report_scans_the_trips_once(spark, small_dir):
    p = plan(cabs.cab_report(spark, small_dir), "simple")
    assert "cab_trips.parquet" not in p or p.count("cab_trips.parquet") == 1
    assert "Scan ExistingRDD" in p
