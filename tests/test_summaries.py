"""Results from stored summaries: held against exact counts, however the input was cut."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from tests.compare import assert_same_rows, duckdb_rows
from tidewater.plans.audience import add_visits, audience, site_audience
from tidewater.sources import schemas
from tidewater.streaming import clickstream
from tidewater.streaming.frequent_words import frequent_words, run_frequent_words

AUDIENCE_SQL = """
WITH v AS (SELECT DISTINCT website, user_id, epoch_us(event_time) // 86400000000 AS d FROM site_visits),
days AS (SELECT DISTINCT website, d + i AS d FROM v, range(30) r(i) WHERE d + i <= (SELECT max(d) FROM v))
SELECT website, days.d, count(DISTINCT user_id) FILTER (v.d = days.d) AS n1, count(DISTINCT user_id) FILTER (v.d > days.d - 7) AS n7,
       count(DISTINCT user_id) AS n30
FROM days JOIN v USING (website) WHERE v.d BETWEEN days.d - 29 AND days.d GROUP BY website, days.d
"""


def test_audience_is_close_to_exact_counts(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        exact = {(r.website, r.d): (r.n1, r.n7, r.n30) for r in duckdb_rows(tables, AUDIENCE_SQL).itertuples()}
        found = {(r.website, (r.day - datetime(1970, 1, 1).date()).days): (r.users_1d, r.users_7d, r.users_30d)
                 for r in site_audience(spark, tables).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(a - b) <= 0.05 * b for key in exact for a, b in zip(found[key], exact[key]))


def test_later_visits_join_the_stored_days(spark, scratch_dir):
    # Made-up users; many come twice, on two days and in two loads.
    begin = datetime(2026, 3, 1, 23, 59, tzinfo=timezone.utc)
    for load in range(2):
        rows = [(f"u{i}", None, "", None, "a", None, begin + timedelta(days=3 * (i % 2))) for i in range(20_000 * load, 20_000 * load + 30_000)]
        add_visits(spark.createDataFrame(rows, schemas.SITE_VISITS), scratch_dir + "/sketches")
    last = {r.day.day: r for r in audience(spark, scratch_dir + "/sketches").collect()}
    assert sorted(last) == [1, 2, 3, 4] and last[2].users_1d == 0
    assert abs(last[1].users_30d - 25_000) < 1250 and abs(last[4].users_1d - 25_000) < 1250 and abs(last[4].users_7d - 50_000) < 2500


def test_frequent_words_stay_within_their_bounds(spark, scratch_dir):
    # Made-up messages: a few common words among very many that come once.
    pick, total, counts = random.Random(9), Counter(), Counter()
    for part in range(3):
        rows = []
        for i in range(400):
            topic = pick.choice("ab")
            words = [f"w{int(pick.paretovariate(0.7))}" if pick.random() < 0.6 else f"u{pick.getrandbits(50)}" for _ in range(200)]
            total[topic] += len(words)
            counts.update((topic, w) for w in words)
            rows.append((1000 * part + i, topic, 0, None, "  ".join(words)))
        spark.createDataFrame([*rows, (1, "a", 0, None, None), (2, "c", 0, None, " ")], schemas.TEXT_FEED).write.mode("append").parquet(f"{scratch_dir}/feed")
        run_frequent_words(spark, f"{scratch_dir}/feed", f"{scratch_dir}/checkpoint")
    found = {(r.topic, r.word): r for r in frequent_words(spark, f"{scratch_dir}/checkpoint").collect()}
    assert len(counts) > 50_000
    assert {key for key, n in counts.items() if n >= 0.001 * total[key[0]]} <= found.keys()
    for key, row in found.items():
        assert row.total == total[key[0]] and counts[key] >= 0.0005 * row.total and abs(row.n - counts[key]) <= 0.0005 * row.total


def test_peaks_do_not_depend_on_the_cut(spark, odd_dir, scratch_dir):
    visits = spark.read.parquet(f"{odd_dir}/visit_feed.parquet").select("feed_offset", "website", "event_time")
    end = spark.createDataFrame([(10 ** 12, "", datetime(9999, 12, 30))], visits.schema)
    bounds = visits.selectExpr("percentile_approx(feed_offset, array(0.1, 0.15, 0.6))").first()[0]
    for low, high in zip([-1, *bounds], [*bounds, 10 ** 11]):
        visits.where(f"feed_offset > {low} AND feed_offset <= {high}").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    end.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    clickstream.run_peak_load(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", max_files_per_trigger=1)
    assert assert_same_rows(clickstream.peak_load(spark, f"{scratch_dir}/out"), odd_dir, clickstream.PEAK_LOAD_SQL)
