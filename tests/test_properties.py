"""Property tests: the city-change rule and graph distances against short sequential
models, on small generated inputs (a few examples each; every example runs Spark)."""

from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tidewater.operators.graph import graph_edges, shortest_paths
from tidewater.plans.fraud import city_change_alerts, with_event_time

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

cities = st.sampled_from(["A", "a", "B", "b ", "", "C"])
swipes = st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 25), cities), min_size=1, max_size=40)


def city_model(rows):
    out = {}
    groups = {}
    for offset, (cust, sec, city) in enumerate(rows):
        groups.setdefault((cust, sec // 10), []).append((offset, city))
    for walk in groups.values():
        last, changes = "", 0
        for offset, city in walk:
            c = city.lower()
            if last == "":
                last = c
            elif c != last:
                last, changes = c, changes + 1
            if changes >= 2:
                out[offset] = changes
    return out


@SETTINGS
@given(swipes)
def test_city_change_matches_sequential_walk(spark, rows):
    df = spark.createDataFrame([
        Row(feed_offset=i, txn_id=f"T{i}", txn_time=f"2026-01-01 00:00:{sec:02d}", city=city, customer_id=cust,
            card_id="1", amount=1)
        for i, (cust, sec, city) in enumerate(rows)])
    got = {r.feed_offset: r.changes for r in city_change_alerts(with_event_time(df)).collect()}
    assert got == city_model(rows)


vertices = st.sampled_from([f"v{i}" for i in range(8)])
edge_lists = st.lists(st.tuples(vertices, vertices), min_size=1, max_size=25)


def bfs_model(edges, source, limit):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        if dist[v] == limit:
            continue
        for w in adj.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    ends = {x for e in edges for x in e}
    return {v: (float(dist[v]) if v in dist else None) for v in ends}


@SETTINGS
@given(edge_lists, st.integers(1, 4))
def test_shortest_paths_match_breadth_first_search(spark, edges, limit):
    df = graph_edges(spark.createDataFrame(edges, "src string, dst string"))
    got = {r.vertex: r.distance for r in shortest_paths(df, "v0", max_rounds=limit).collect()}
    assert got == bfs_model(edges, "v0", limit)
