"""Every batch job against a DuckDB statement of its result, on the odd tables
(nulls, repeated rows, repeated keys) and on the smallest scale."""

import pytest

from tests.compare import assert_same_rows
from tidewater.plans import cabs, clickstream, friends, sensors, staff, text

CASES = [
    (cabs.cab_trip_load, cabs.TRIP_LOAD_SQL),
    (cabs.cab_popular_destination, cabs.POPULAR_DESTINATION_SQL),
    (cabs.cab_max_destination_total, cabs.MAX_DESTINATION_TOTAL_SQL),
    (cabs.cab_avg_by_pickup, cabs.AVG_BY_PICKUP_SQL),
    (cabs.cab_avg_by_cab, cabs.AVG_BY_CAB_SQL),
    (cabs.cab_report, cabs.CAB_REPORT_SQL),
    (staff.headcount_excluding, staff.HEADCOUNT_EXCLUDING_SQL),
    (staff.headcount_live_exclusions, staff.HEADCOUNT_LIVE_SQL),
    (staff.headcount_by_department, staff.HEADCOUNT_BY_DEPARTMENT_SQL),
    (staff.staff_location_join, staff.STAFF_LOCATION_SQL),
    (clickstream.site_clicks, clickstream.SITE_CLICKS_SQL),
    (clickstream.site_clicks_country, clickstream.SITE_CLICKS_COUNTRY_SQL),
    (clickstream.site_most_least_clicked, clickstream.MOST_LEAST_CLICKED_SQL),
    (clickstream.site_distinct_users, clickstream.DISTINCT_USERS_SQL),
    (clickstream.user_avg_time_spent, clickstream.AVG_TIME_SPENT_SQL),
    (clickstream.user_click_sessions, clickstream.CLICK_SESSIONS_SQL),
    (clickstream.site_report, clickstream.SITE_CLICKS_SQL),
    (sensors.reading_tumbling_sum, sensors.TUMBLING_SUM_SQL),
    (sensors.reading_ascending_window_sum, sensors.ASCENDING_WINDOW_SUM_SQL),
    (sensors.reading_late_tolerant_sum, sensors.LATE_TOLERANT_SUM_SQL),
    (sensors.reading_session_sum, sensors.SESSION_SUM_SQL),
    (sensors.sensor_count_window_sum, sensors.COUNT_WINDOW_SUM_SQL),
    (sensors.reading_odd_even_split, sensors.ODD_EVEN_SQL),
    (sensors.reading_iterate_to_limit, sensors.ITERATE_TO_LIMIT_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.topic_word_count, text.TOPIC_WORD_COUNT_SQL),
    (friends.friends_graph_build, friends.GRAPH_BUILD_SQL),
    (friends.friends_shortest_paths, friends.SHORTEST_PATHS_SQL),
    (friends.friends_of_friends, friends.FRIENDS_OF_FRIENDS_SQL),
    (friends.friend_distance_histogram, friends.DISTANCE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_smallest_scale(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_approx_distinct_users_within_ten_percent(spark, tables):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    keys = ["website", "window_start"]
    exact = {tuple(r[k] for k in keys): r.users for r in clickstream.site_distinct_users(spark, d).collect()}
    approx = {tuple(r[k] for k in keys): r.users for r in clickstream.site_distinct_users_approx(spark, d).collect()}
    assert exact.keys() == approx.keys()
    assert all(approx[k] >= 1 and abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())


def test_approximate_users_are_close_in_small_windows(spark):
    """Made-up visits: 6,000 windows with one to nine users each."""
    from tidewater.plans.clickstream import distinct_users_approx

    visits = spark.range(6000).selectExpr("id AS w", "explode(sequence(0, id % 9)) AS u").selectExpr(
        "'a.example' AS website", "timestamp_seconds(10 * w) AS event_time", "concat('u', w, '-', u) AS user_id")
    users = distinct_users_approx(visits).selectExpr("users - 1 - pmod(unix_seconds(window_start) div 10, 9) AS off")
    assert users.count() == 6000 and users.where("off <> 0").count() == 0
