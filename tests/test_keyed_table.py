"""Upserts into a keyed table."""

from datetime import datetime

from tidewater.plans.fraud import flagged_customer_state, latest_flagged_entries
from tidewater.sources.keyed_table import create_keyed_table, keyed_table, upsert

ENTRIES = "customer_id string, account string, listed_at timestamp, entries long"


def test_later_entries_win_and_repeated_loads_change_nothing(spark, scratch_dir):
    table = f"{scratch_dir}/watchlist"
    create_keyed_table(spark, table)
    assert keyed_table(spark, table) is None
    # made-up watchlist entries
    first = spark.createDataFrame([("c1", "A", datetime(2026, 1, 2), 1), ("c1", "B", None, 1), ("c2", "C", None, 1)], ENTRIES)
    second = spark.createDataFrame([("c1", "D", datetime(2026, 1, 1), 1), ("c2", "D", None, 1), ("c3", "E", None, 1)], ENTRIES)
    for entries in (first, second, first, second.orderBy("account", ascending=False)):
        upsert(entries, table, latest_flagged_entries)
    got = sorted((r.customer_id, r.account, r.entries) for r in keyed_table(spark, table).collect())
    assert got == [("c1", "A", 3), ("c2", "D", 2), ("c3", "E", 1)]


def test_watchlist_job_leaves_its_table_unchanged_when_run_again(spark, odd_dir, scratch_dir):
    table = f"{scratch_dir}/watchlist"
    create_keyed_table(spark, table)
    first = flagged_customer_state(spark, odd_dir, table)
    again = flagged_customer_state(spark, odd_dir, table)
    assert first.inputFiles() == again.inputFiles()
    assert again.count() > 0
