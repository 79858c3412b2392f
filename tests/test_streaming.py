"""Streaming jobs on small made-up feeds: restart in the middle, compare with batch."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import Row

from tidewater.plans.fraud import all_alerts
from tidewater.plans.sensors import accepted_window_sums
from tidewater.plans.text import word_counts
from tidewater.streaming import counts
from tidewater.streaming.fraud import OPEN_TXNS, fraud_stream_result, run_fraud_stream
from tidewater.streaming.runner import latest_values, line_feed, previous_state, run_available, upsert_log_writer
from tidewater.streaming.windows import run_window_sums, window_sums_result


def test_word_counts_over_text_files_survive_a_restart(spark, scratch_dir):
    # made-up lines with punctuation, accents, empty and delimiter-only lines
    chunks = [["The slings and arrows", "of outrageous fortune,", ""], ["To be, or not to be", "...", "Café café"]]
    feed, out, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for i, lines in enumerate(chunks):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.mode("append").text(feed)
        run_available(upsert_log_writer(counts.word_count_updates(line_feed(spark, feed)), out), ckpt)
    got = Counter({r.word: r.n for r in latest_values(spark, out, ["word"]).collect()})
    every = [v for lines in chunks for v in lines]
    want = {r.word: r.n for r in word_counts(spark.createDataFrame([(v,) for v in every], "value string")).collect()}
    assert got == want
    assert got["be"] == 2 and got["caf"] == 2


def test_count_windows_fold_across_batches(spark):
    from tidewater.streaming.state import COUNT_STATE, fold_count_windows
    # sensor 1 had 7 readings pending with sum 70; 15 new readings of 1 complete two groups
    prior = spark.createDataFrame([(1, 7, 70)], COUNT_STATE)
    rows = spark.createDataFrame([(1, 100 + i, 1) for i in range(15)] + [(2, 200 + i, 2) for i in range(3)],
                                 "sensor_id long, arrival_seq long, value int")
    complete, state = fold_count_windows(rows, prior, 10)
    assert sorted(tuple(r) for r in complete.collect()) == [(1, 1, 73, 102), (1, 2, 10, 112)]
    assert sorted(tuple(r) for r in state.collect()) == [(1, 22, 2), (2, 3, 6)]


def test_fraud_stream_equals_the_batch_rules_however_it_is_cut(spark, scratch_dir):
    rnd = random.Random(3)
    start = datetime(2026, 1, 1)
    # made-up swipes: fixed city sequences, then long random windows with many changes
    swipes = [(cust, c, 0) for cust, cities in [("aba", "ABA"), ("abcc", "ABCC"), ("aAa", "AaA")] for c in cities]
    swipes += [("a_b", "A", 1), ("a_b", "", 1), ("a_b", "B", 1), ("listed", None, 2)]
    swipes += [(rnd.choice(["r1", "r2"]), rnd.choice(["X", "x", "Y", "", "Z"]), n // 2) for n in range(5, 90)]
    rows = [Row(feed_offset=i, txn_id=f"T{i}", customer_id=cust, card_id=f"C{i % 7}", city=city,
                received_at=start + timedelta(seconds=at)) for i, (cust, city, at) in enumerate(swipes)]
    rows.append(Row(feed_offset=len(rows), txn_id="untimed", customer_id="listed", card_id="C9", city="X", received_at=None))
    rows.append(Row(feed_offset=len(rows), txn_id="end", customer_id="", card_id="", city="", received_at=start + timedelta(days=1)))
    txns = spark.createDataFrame(rows)
    flagged = spark.createDataFrame([("listed",)], "customer_id string")
    lost = spark.createDataFrame([("C3",)], "card_id string")
    feed, out, ckpt = f"{scratch_dir}/swipes", f"{scratch_dir}/alerts", f"{scratch_dir}/fraud"
    for first, stop in [(0, 12), (12, 60), (60, len(rows))]:
        txns.where(f"feed_offset >= {first} AND feed_offset < {stop}").coalesce(1).write.mode("append").parquet(feed)
        if first:
            run_fraud_stream(spark, feed, flagged, lost, out, ckpt, max_files_per_trigger=1)
    got = fraud_stream_result(spark, out)
    want = all_alerts(txns, flagged, lost, "received_at").select(*got.columns)
    assert Counter(got.collect()) == Counter(want.collect())
    assert {r.rule for r in got.collect()} == {"flagged_customer", "lost_card", "velocity", "city_change"}
    # only the last transaction's window is still open
    assert [r.txn_id for r in previous_state(spark, f"{ckpt}/open_txns", 3, OPEN_TXNS).collect()] == ["end"]


def test_late_readings_are_judged_one_by_one(spark, scratch_dir):
    rnd = random.Random(8)
    # made-up readings, up to eight seconds late
    rows = [(i % 3, i, i * 400 - rnd.randrange(8_000) + 1_000_000, rnd.choice([None, i])) for i in range(120)]
    readings = spark.createDataFrame(rows, "sensor_id long, arrival_seq long, epoch_ms long, value int")
    want = Counter(accepted_window_sums(readings, 3_500).collect())
    for cuts in ([0, 120], [0, 7, 50, 51, 120]):
        base = f"{scratch_dir}/readings{len(cuts)}"
        for first, stop in zip(cuts, cuts[1:]):
            part = readings.where(f"arrival_seq >= {first} AND arrival_seq < {stop}")
            part.coalesce(1).write.mode("append").parquet(f"{base}/feed")
            run_window_sums(spark, f"{base}/feed", f"{base}/out", f"{base}/checkpoint")
        assert Counter(window_sums_result(spark, f"{base}/out").collect()) == want


def test_parity_split_stream_writes_each_side_once(spark, scratch_dir):
    from tidewater.streaming.routing import run_parity_split, side_output_lines
    feed, out, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    batches = [[(1, 7, 10, 3), (2, 7, 11, -4), (3, 7, 12, None)], [(4, 8, 13, 5), (5, 8, 14, 5)]]
    for rows in batches:
        spark.createDataFrame(rows, "arrival_seq long, sensor_id long, epoch_ms long, value int") \
            .coalesce(1).write.mode("append").parquet(feed)
        run_parity_split(spark, feed, out, ckpt)
    odd = sorted(int(r.value) for r in side_output_lines(spark, out, "odd").collect())
    even = sorted(int(r.value) for r in side_output_lines(spark, out, "even").collect())
    assert (odd, even) == ([3, 5, 5], [-4])


def test_delimited_feed_reads_typed_rows(spark, scratch_dir):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from tidewater.streaming.runner import delimited_feed, run_available
    schema = StructType([StructField("k", StringType()), StructField("v", IntegerType())])
    feed, out, ckpt = f"{scratch_dir}/csv", f"{scratch_dir}/csv_out", f"{scratch_dir}/csv_ckpt"
    spark.createDataFrame([("a", 1), ("b", None)], schema).write.option("sep", ";").csv(feed)
    writer = delimited_feed(spark, feed, schema, sep=";").writeStream.format("parquet").option("path", out)
    run_available(writer, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("a", 1), ("b", None)]


def test_click_stream_counts_late_rows_in_their_own_window(spark, scratch_dir):
    from datetime import datetime

    from tidewater.sources import schemas
    from tidewater.streaming.counts import run_site_clicks, site_clicks_result
    feed, out, ckpt = f"{scratch_dir}/visits", f"{scratch_dir}/clicks", f"{scratch_dir}/ckpt"
    # made-up visits: on time, one hour late, then four hours late
    batches = [datetime(2026, 1, 1, 10, 0, 3), datetime(2026, 1, 1, 9, 0, 5), datetime(2026, 1, 1, 6, 0, 1)]
    for t in batches:
        spark.createDataFrame([("u1", "n", "198.18.0.1", "US", "a.example", 5, t)], schemas.SITE_VISITS) \
            .coalesce(1).write.mode("append").parquet(feed)
        run_site_clicks(spark, feed, out, ckpt)
    got = sorted((r.window_start.hour, r.clicks) for r in site_clicks_result(spark, out).collect())
    assert got == [(6, 1), (9, 1), (10, 1)]


def _feed(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_sessions_grow_over_batches_and_include_the_last(spark, scratch_dir):
    from tidewater.sources import schemas
    from tidewater.streaming.sessions import run_session_sums, session_result
    feed, out, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # event times in seconds: 14 continues the first session, 15 lies inside the open one at its
    # second batch, 1 comes after its session closed
    seconds = [[0, 4, 9], [14, 30], [33, 1, 31, 26], [60]]
    for n, batch in enumerate(seconds):
        _feed(spark, feed, [(10 * n + i, 1, 1000 * s, s) for i, s in enumerate(batch)], schemas.SENSOR_READINGS)
        run_session_sums(spark, feed, out, ckpt)
    got = sorted((r.session_start.timestamp() % 100, r.session_end.timestamp() % 100, r.readings, r.value_sum)
                 for r in session_result(spark, out).collect())
    assert got == [(0, 19, 4, 27), (26, 38, 4, 120), (60, 65, 1, 60)]


def test_groups_are_delivered_when_full_also_after_a_stop(spark, scratch_dir):
    from tidewater.sources import schemas
    from tidewater.streaming.delivery import delivered_groups, run_group_delivery
    feed, out, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    delivered = []
    for rows, end in ((range(1, 6), False), (range(6, 8), False), (range(8, 16), False), (range(16, 18), True)):
        _feed(spark, feed, [(i, 1, i, None if i == 4 else i) for i in rows], schemas.SENSOR_READINGS)
        run_group_delivery(spark, feed, out, ckpt, 4, end_of_feed=end)
        delivered.append(delivered_groups(spark, out).count())
    assert delivered == [4, 4, 12, 17]
    groups = delivered_groups(spark, out)
    assert {r.arrival_seq: r.group_no for r in groups.collect()} == {i: (i + 3) // 4 for i in range(1, 18)}
    files = spark.read.parquet(out).where("group_no IS NOT NULL").selectExpr("input_file_name() AS file", "group_no").distinct()
    assert files.count() == files.select("file").distinct().count() == 5


def test_redelivered_transactions_pass_once(spark, scratch_dir):
    from datetime import datetime

    from tidewater.sources import schemas
    from tidewater.streaming.transactions import delivered_txns, run_first_deliveries
    feed, out, ckpt = f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # made-up transactions: offset, id and amount
    for batch in ([(1, "t1", 5), (2, "t1", 5), (3, "t1", None)], [(4, "t1", None), (5, "T1", 5)], [(6, "t1", 5)]):
        rows = [(n, t, "", "c", "u", "a", "k", amount, datetime(2026, 1, 1, 0, 0, n)) for n, t, amount in batch]
        _feed(spark, feed, rows, schemas.CARD_TXNS)
        run_first_deliveries(spark, feed, out, ckpt)
    assert sorted(r.feed_offset for r in delivered_txns(spark, out).collect()) == [1, 3, 5]
