"""Edge cases of the shared operators on small made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from tidewater.operators.graph import graph_edges, influence, shortest_paths, two_links_away
from tidewater.operators.iterate import iterate
from tidewater.operators.joins import drop_listed, keep_listed, keep_listed_since
from tidewater.operators.routing import parity_tag
from tidewater.operators.windows import count_windows, drop_closed_window_rows, extremes_per_group
from tidewater.plans.cabs import popular_destination, typed_trips
from tidewater.plans.sales import count_trigger


def test_list_joins_duplicate_and_empty_lists(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, k string")
    dup = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    empty = spark.createDataFrame([], "k string")
    assert sorted(r.id for r in keep_listed(rows, dup, "k").collect()) == [1]
    assert sorted(r.id for r in drop_listed(rows, dup, "k").collect()) == [2, 3]
    assert keep_listed(rows, empty, "k").count() == 0
    assert drop_listed(rows, empty, "k").count() == 3


def test_live_list_applies_at_and_after_entry_time(spark):
    t = datetime(2026, 1, 1, 12, 0, 0)
    rows = spark.createDataFrame([(1, "a", datetime(2026, 1, 1, 11)), (2, "a", t), (3, "a", datetime(2026, 1, 1, 13)),
                                  (4, "b", datetime(2026, 1, 1, 1))], "id int, k string, ts timestamp")
    lst = spark.createDataFrame([("a", t), ("b", None)], "k string, listed_at timestamp")
    got = keep_listed_since(rows, lst, "k", "ts", F.col("listed_at"))
    assert sorted(r.id for r in got.collect()) == [2, 3, 4]


def test_count_windows_edges(spark):
    # n-1, n, n+1 and 2n rows for four keys
    rows = [(k, k * 100 + i, 1) for k, m in [(1, 4), (2, 5), (3, 6), (4, 10)] for i in range(m)]
    df = spark.createDataFrame(rows, "k int, o long, v int")
    got = sorted((r.k, r.group_no, r.value_sum) for r in count_windows(df, ["k"], "o", "v", 5).collect())
    assert got == [(2, 1, 5), (3, 1, 5), (4, 1, 5), (4, 2, 5)]


def test_count_trigger_is_cumulative(spark):
    rows = [(i, "d", "M", f"C{i}", f"P{i}", 10) for i in range(1, 12)]
    schema = "seq long, sale_date string, month string, category string, product string, profit int"
    df = spark.createDataFrame(rows, schema)
    got = [(r.records, r.profit_sum, r.category) for r in count_trigger(df, 5).orderBy("records").collect()]
    assert got == [(5, 50, "C1"), (10, 100, "C1")]


def test_closed_windows_drop_late_rows(spark):
    # arrival order; a 5 s window; the third row arrives after its window closed
    rows = [(1, 1000, 1), (2, 7000, 1), (3, 4000, 1), (4, 6000, 1), (5, 9999, 1)]
    df = spark.createDataFrame(rows, "a long, e long, v int")
    asc = sorted(r.a for r in drop_closed_window_rows(df, "a", "e", 5000, 1).collect())
    assert asc == [1, 2, 4, 5]
    tolerant = sorted(r.a for r in drop_closed_window_rows(df, "a", "e", 5000, 3500).collect())
    assert tolerant == [1, 2, 3, 4, 5]


def test_extremes_ties_go_to_first_name(spark):
    df = spark.createDataFrame([("w", "b", 3), ("w", "a", 3), ("w", "c", 1), ("x", "z", 2)],
                               "g string, website string, clicks long")
    got = {r.g: (r.most_website, r.least_website) for r in extremes_per_group(df, ["g"], "website", "clicks").collect()}
    assert got == {"w": ("a", "c"), "x": ("z", "z")}


def test_popular_destination_owns_its_total_and_breaks_ties(spark):
    raw = spark.createDataFrame([
        ("c1", "p", "t", "d", "no", "x", "B", "3"),
        ("c1", "p", "t", "d", "no", "x", "A", "2"),
        ("c1", "p", "t", "d", "no", "x", "A", "'null'"),
        ("c1", "p", "t", "d", "no", "x", "A", "1"),
        ("c1", "p", "t", "d", "no", "x", "'null'", "6"),
        ("c1", "p", "t", "d", "no", "x", "C", "n/a"),
    ], "cab_id string, plate string, cab_type string, driver string, ongoing string, pickup string, "
       "destination string, passengers string")
    trips = typed_trips(raw)
    assert trips.count() == 5
    assert [tuple(r) for r in popular_destination(trips).collect()] == [("A", 3)]


def test_graph_cycles_self_loops_and_limits(spark):
    pairs = [("s", "a"), ("a", "s"), ("a", "a"), ("s", "a"), ("a", "b"), ("s", "b"),  # b is a direct friend too
             ("b", "c"), ("c", "d"), ("d", "e"), ("x", "y")]                        # x, y unreachable
    edges = graph_edges(spark.createDataFrame(pairs, "src string, dst string"))
    dist = {r.vertex: r.distance for r in shortest_paths(edges, "s", max_rounds=3).collect()}
    assert dist == {"s": 0.0, "a": 1.0, "b": 1.0, "c": 2.0, "d": 3.0, "e": None, "x": None, "y": None}
    assert sorted(r.vertex for r in two_links_away(edges, "s").collect()) == ["c"]


def test_iterate_counts_rounds(spark):
    seeds = spark.createDataFrame([(1, 7), (2, 10), (3, 12)], "id int, v int")
    out = iterate(seeds, "v", step=lambda v: v + 1, feed_back=lambda v: v < 10, emit=lambda v: v == 10)
    assert sorted((r.id, r.rounds) for r in out.collect()) == [(1, 3), (2, 0)]


def test_iterate_over_several_jobs_and_up_to_a_limit(spark):
    seeds = spark.createDataFrame([(1, 0), (2, 9), (3, 10)], "id int, v int")
    loop = dict(step=lambda v: v + 1, feed_back=lambda v: v < 10, emit=lambda v: v == 10, steps_per_job=3)
    assert sorted((r.id, r.rounds) for r in iterate(seeds, "v", **loop).collect()) == [(1, 10), (2, 1), (3, 0)]
    assert sorted(r.id for r in iterate(seeds, "v", max_rounds=4, **loop).collect()) == [2, 3]


def test_influence_equals_a_plain_walk(spark):
    pairs = [("a", "b"), ("a", "b"), ("b", "a"), ("c", "a"), ("c", "c"), ("c", "d"), ("e", "e")]
    links = {(s, d) for s, d in pairs if s != d}
    people = sorted({p for pair in pairs for p in pair})
    want = dict.fromkeys(people, 1 / len(people))
    for _ in range(3):
        out = {p: [d for s, d in links if s == p] for p in people}
        idle = sum(want[p] for p in people if not out[p])
        want = {p: 0.15 / len(people) + 0.85 * (idle / len(people) + sum(want[s] / len(out[s]) for s, d in links if d == p))
                for p in people}
    rows = influence(graph_edges(spark.createDataFrame(pairs, "src string, dst string")), rounds=3).collect()
    assert {r.person: round(r.influence, 12) for r in rows} == {p: round(v, 12) for p, v in want.items()}
    assert {r.person: r.followers for r in rows} == {"a": 2, "b": 1, "c": 0, "d": 1, "e": 0}


def test_parity_of_negative_and_null(spark):
    df = spark.createDataFrame([(-3,), (4,), (None,)], "v int")
    assert [r.t for r in df.select(parity_tag("v").alias("t")).collect()] == ["odd", "even", None]


def test_window_bounds_are_start_inclusive(spark):
    from tidewater.plans.clickstream import clicks
    # made-up visits on and around a ten-second boundary
    times = ["2026-01-01 00:00:09.999999", "2026-01-01 00:00:10", "2026-01-01 00:00:19.999999"]
    df = spark.createDataFrame([("w", t) for t in times], "website string, t string") \
        .select("website", F.to_timestamp("t").alias("event_time"))
    got = sorted((r.window_start.second, r.clicks) for r in clicks(df).collect())
    assert got == [(0, 1), (10, 2)]


def test_running_sum_goes_beyond_32_bits(spark):
    from tidewater.operators.running import running_aggregates, running_sum
    rows = [("k", i, 2_000_000_000) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    got = [r.s for r in running_aggregates(df, ["k"], "o", {"s": running_sum("v")}).orderBy("o").collect()]
    assert got == [2_000_000_000, 4_000_000_000, 6_000_000_000]


def test_single_row_keys_and_ties(spark):
    from tidewater.operators.running import running_aggregates, running_max_by, running_min_by
    df = spark.createDataFrame([("solo", 1, 5), ("t", 2, 3), ("t", 3, 3), ("t", 4, 1)], "k string, o long, v int")
    r = running_aggregates(df, ["k"], "o", {"mn": running_min_by("v"), "mx": running_max_by("v")}, bucket_width=2)
    got = {x.o: (x.mn.order, -x.mx.order) for x in r.collect()}
    assert got == {1: (1, 1), 2: (2, 2), 3: (2, 2), 4: (4, 2)}
