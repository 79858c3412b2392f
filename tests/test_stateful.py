"""Jobs on Spark's state store, stopped and restarted, on made-up feeds."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tidewater.sources import schemas
from tidewater.streaming.disputes import disputes, run_disputes, run_report_quarantine
from tidewater.streaming.outages import outages, run_outage_watch
from tidewater.streaming.profiles import PROFILE, after_profiles, customer_profiles, run_unusual_amounts, unusual_payments

SILENCE = 60


def silences(readings):
    clock, found = max(t for _, t in readings), set()
    for sensor in {s for s, _ in readings}:
        times = sorted({t for s, t in readings if s == sensor})
        found |= {(sensor, a, b, b - a) for a, b in zip(times, times[1:]) if b - a > SILENCE}
        found |= {(sensor, times[-1], None, clock - times[-1])} if clock - times[-1] > SILENCE else set()
    return found


def test_outages_are_right_after_every_stop(spark, scratch_dir):
    # Readings move on with the feed, and a fifth of them are late by up to the whole feed.
    pick, known = random.Random(7), []
    for run in range(5):
        rows = [(pick.randrange(6), pick.randrange(300 * run, 300 * run + 400) if pick.random() < 0.8 else pick.randrange(300 * run + 100))
                for _ in range(14)]
        known += rows
        feed = [(100 * run + i, sensor, at, None) for i, (sensor, at) in enumerate(rows)]
        spark.createDataFrame(feed, schemas.SENSOR_READINGS).write.mode("append").parquet(f"{scratch_dir}/feed")
        run_outage_watch(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", SILENCE)
        found = [tuple(r) for r in outages(spark, f"{scratch_dir}/out").collect()]
        assert len(found) == len(set(found)) and set(found) == silences(known)


def test_profiles_can_be_looked_up_as_they_were(spark, scratch_dir):
    pick, paid, states = random.Random(3), [], []
    for run in range(2):
        rows = [(100 * run + i, "t", None, "", pick.choice("ab"), "", "", pick.choice([None, 1, 2, 90]), None) for i in range(40)]
        paid += rows
        spark.createDataFrame(rows, schemas.CARD_TXNS).write.mode("append").parquet(f"{scratch_dir}/feed")
        run_unusual_amounts(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", factor=3, history=5)
        own = {c: [r[7] for r in paid if r[4] == c and r[7]] for c in "ab"}
        states.append({(c, len(a), sum(a)) for c, a in own.items()})
    wanted = set()
    for row in paid:
        before = [r[7] for r in paid if r[4] == row[4] and r[7] and r[0] < row[0]]
        if row[7] and len(before) >= 5 and row[7] * len(before) > 3 * sum(before):
            wanted.add((row[0], len(before)))
    assert wanted and {(r.feed_offset, r.earlier) for r in spark.read.parquet(f"{scratch_dir}/out").collect()} == wanted
    assert {tuple(r) for r in customer_profiles(spark, f"{scratch_dir}/checkpoint").collect()} == states[1]
    assert {tuple(r) for r in customer_profiles(spark, f"{scratch_dir}/checkpoint", batch_id=0).collect()} == states[0]


def test_payments_of_one_customer_are_spread_over_tasks(spark):
    # Far apart in the feed, so that different tasks hold them. A saved profile counts as earlier payments.
    paid = spark.createDataFrame([(i << 21, f"t{i}", "a", 100 if i == 7 else 2) for i in range(9)] + [(5, "u", "b", 90), (6, "v", None, 9)],
                                 "feed_offset long, txn_id string, customer_id string, amount int")
    saved = spark.createDataFrame([("a", 3, 14), ("b", 4, 4), ("c", 9, 9)], PROFILE)
    found = unusual_payments(after_profiles(paid, saved), factor=10, history=4)
    assert sorted(tuple(r) for r in found.collect()) == [(5, "u", "b", 90, 4, 1.0), (7 << 21, "t7", "a", 100, 10, 2.8)]
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "hashpartitioning(customer_id" in plan and "_bucket" in plan


@pytest.mark.parametrize("ahead", ["txns", "reports"])
def test_disputes_wait_for_the_other_feed_and_then_forget(spark, scratch_dir, ahead):
    begin = datetime(2026, 1, 1, tzinfo=timezone.utc)

    def day(n):
        return begin + timedelta(days=n)

    txns = [(i, f"t{i}", None, "", "", "", card, i, day(n)) for i, (card, n) in enumerate(
        [("x", 2), ("x", 3), ("y", 9), ("x", 10), ("x", 11), ("x", 40), ("x", 41), ("y", 300), ("y", 301)])]
    reports = [("x", "2026-01-11 00:00:00", "n", "s"), ("x", "2026-01-11 00:00:00", "m", "s"), ("y", "", "n", "s"),
               ("y", "2026-10-29 00:00:00", "n", "s"), ("y", "2026-10-30 12:00:00", "n", "s")]
    paths = [f"{scratch_dir}/{name}" for name in ("txns", "reports", "out", "checkpoint")]
    spark.createDataFrame(txns[:0 if ahead == "reports" else None], schemas.CARD_TXNS).write.parquet(paths[0])
    spark.createDataFrame(reports[:0 if ahead == "txns" else None], schemas.LOST_CARDS).write.parquet(paths[1])
    run_disputes(spark, *paths)
    if ahead == "txns":
        spark.createDataFrame(reports, schemas.LOST_CARDS).write.mode("append").parquet(paths[1])
    else:
        spark.createDataFrame(txns, schemas.CARD_TXNS).write.mode("append").parquet(paths[0])
    run_disputes(spark, *paths)
    found = sorted((r.feed_offset, (r.reported_at.replace(tzinfo=None) - datetime(2026, 1, 1)).days, r.phase) for r in disputes(spark, paths[2]).collect())
    assert found == [(1, 10, "before_report"), (3, 10, "after_report"), (4, 10, "after_report"), (5, 10, "after_report"),
                     (7, 301, "before_report"), (7, 302, "before_report"), (8, 301, "after_report"), (8, 302, "before_report")]
    # Once both feeds have moved on by half a year, only their new rows are kept.
    spark.createDataFrame([(9, "t9", None, "", "", "", "z", 1, day(500))], schemas.CARD_TXNS).write.mode("append").parquet(paths[0])
    spark.createDataFrame([("z", "2027-05-16 00:00:00", "n", "s")], schemas.LOST_CARDS).write.mode("append").parquet(paths[1])
    kept = {s["operatorName"]: s["numRowsTotal"] for s in run_disputes(spark, *paths).lastProgress["stateOperators"]}
    assert kept["symmetricHashJoin"] == 2 and disputes(spark, paths[2]).count() == len(found) + 1
    run_report_quarantine(spark, paths[1], f"{scratch_dir}/quarantine", f"{scratch_dir}/quarantine_checkpoint")
    assert [r.card_id for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()] == ["y"]
