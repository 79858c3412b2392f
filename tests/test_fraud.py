import pytest
from pyspark.sql import Row

from tests.compare import assert_same_rows
from tidewater.plans import fraud

CASES = [
    (fraud.fraud_flagged_customer, fraud.FLAGGED_CUSTOMER_TXNS_SQL),
    (fraud.fraud_lost_card, fraud.LOST_CARD_TXNS_SQL),
    (fraud.fraud_velocity, fraud.VELOCITY_SQL),
    (fraud.fraud_velocity_arrival, fraud.VELOCITY_ARRIVAL_SQL),
    (fraud.fraud_city_change, fraud.CITY_CHANGE_SQL),
    (fraud.fraud_alerts, fraud.FRAUD_ALERTS_SQL),
    (fraud.fraud_alerts_live_lists, fraud.LIVE_LIST_ALERTS_SQL),
    (fraud.flagged_customer_state, fraud.FLAGGED_STATE_SQL),
    (fraud.lost_card_state, fraud.LOST_CARD_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _txns(spark, rows):
    # made-up transactions for the rule edge cases
    return spark.createDataFrame(
        [Row(feed_offset=o, txn_id=f"T{o}", txn_time=t, city=c, customer_id=cu, card_id="1", amount=1)
         for o, t, c, cu in rows])


def test_city_change_cases(spark):
    base = "2026-01-01 00:00:0"
    seqs = {
        "ab": ["A", "B"],            # one change: nothing
        "aba": ["A", "B", "A"],      # third row flagged
        "abcc": ["A", "B", "C", "C"],  # last two flagged
        "aAa": ["A", "a", "A"],      # case only: nothing
        "a_b": ["A", "", "B"],       # empty city breaks the chain: one change
    }
    rows, o = [], 0
    for cust, cities in seqs.items():
        for i, c in enumerate(cities):
            o += 1
            rows.append((o, f"{base}{i}", c, cust))
    out = fraud.city_change_alerts(fraud.with_event_time(_txns(spark, rows)))
    got = sorted((r.customer_id, r.city, r.changes) for r in out.collect())
    assert got == [("aba", "A", 2), ("abcc", "C", 2), ("abcc", "C", 2)]


def test_velocity_threshold_and_window_edges(spark):
    rows, o = [], 0
    for i in range(10):          # exactly ten: no alert
        o += 1
        rows.append((o, f"2026-01-01 00:00:0{i}", "X", "ten"))
    for i in range(11):          # eleven inside one window: one alert
        o += 1
        rows.append((o, f"2026-01-01 00:00:{10 + i % 10:02d}", "X", "eleven"))
    for i in range(11):          # eleven across two windows: no alert
        o += 1
        rows.append((o, f"2026-01-01 00:00:{15 + i:02d}", "X", "split"))
    rows.append((o + 1, "2026-02-30 25:61:00", "X", "eleven"))  # invalid time: ignored
    out = fraud.velocity_alerts(fraud.with_event_time(_txns(spark, rows))).collect()
    assert [(r.customer_id, r.txn_count, r.first_feed_offset) for r in out] == [("eleven", 11, 11)]


def test_large_lists_take_the_semi_join_path(spark, odd_dir):
    from tests.compare import duckdb_rows, as_bag
    txns = fraud.with_event_time(fraud.read_txns(spark, odd_dir))
    flagged = spark.read.parquet(f"{odd_dir}/flagged_customers.parquet")
    lost = spark.read.parquet(f"{odd_dir}/lost_cards.parquet")
    got = fraud.all_alerts(txns, flagged, lost, max_broadcast_keys=0).toPandas()
    want = duckdb_rows(odd_dir, fraud.FRAUD_ALERTS_SQL)
    assert as_bag(got, got.columns) == as_bag(want, got.columns)


def test_live_lists_with_large_lists_take_the_semi_join_path(spark, odd_dir):
    from tests.compare import as_bag, duckdb_rows
    txns = fraud.read_txns(spark, odd_dir)
    flagged = spark.read.parquet(f"{odd_dir}/flagged_customers.parquet")
    lost = spark.read.parquet(f"{odd_dir}/lost_cards.parquet")
    got = fraud.live_list_alerts(txns, flagged, lost, max_broadcast_keys=0).toPandas()
    want = duckdb_rows(odd_dir, fraud.LIVE_LIST_ALERTS_SQL)
    assert as_bag(got, got.columns) == as_bag(want, got.columns)


def test_customer_cases_add_up(spark, odd_dir):
    alerts, txns = fraud.fraud_alerts(spark, odd_dir).toPandas(), fraud.read_txns(spark, odd_dir).toPandas()
    cases = fraud.fraud_customer_cases(spark, odd_dir).toPandas().set_index("customer_id").sort_index()
    flagged = txns[txns.feed_offset.isin(alerts.feed_offset)].groupby("customer_id")
    assert set(cases.index) == set(alerts.customer_id)
    assert (cases.transactions == flagged.size()).all() and cases.amount.fillna(0).sum() == flagged.amount.sum().sum()
    for rule, rows in alerts.groupby("rule"):
        assert cases[rule].sum() == len(rows)
