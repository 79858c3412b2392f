"""Weighted paths, circles and suggestions in made-up graphs against plain Python."""

import heapq
import math
import random
from collections import Counter
from itertools import combinations

from tests.compare import assert_same_rows
from tidewater.operators.graph import circles, closest_paths, suggestions
from tidewater.plans import friends


def distances(pairs, source):
    links = {}
    for (a, b), n in Counter(p for p in pairs if p[0] != p[1]).items():
        links.setdefault(a, {})[b] = 1 / n
    best, queue = {}, [(0.0, source)]
    while queue:
        distance, person = heapq.heappop(queue)
        if person not in best:
            best[person] = distance
            for friend, length in links.get(person, {}).items():
                heapq.heappush(queue, (distance + length, friend))
    return best, links


def test_closest_paths_equal_dijkstra(spark, scratch_dir):
    pick = random.Random(1)
    for number in range(2):
        people = [f"p{i}" for i in range(40)]
        pairs = [(pick.choice(people), pick.choice(people)) for _ in range(60)]
        pairs += [p for p in pairs for _ in range(pick.choice([0, 0, 1, 5]))] + [("p0", "p1")]
        # A long chain of short links beats the direct way to its end.
        pairs += [("p0", "end")] + [(f"{i and f'c{i}' or 'p0'}", f"c{i + 1}") for i in range(12) for _ in range(20)] + [("c12", "end")] * 20
        spark.createDataFrame(pairs, "src string, dst string").write.parquet(f"{scratch_dir}/{number}/friend_edges.parquet")
        best, links = distances(pairs, "p0")
        assert best["end"] < 1
        found = friends.friend_closest_paths(spark, f"{scratch_dir}/{number}", "p0").collect()
        assert {r.person for r in found} == {p for pair in pairs for p in pair}
        for row in found:
            assert (row.distance is None) == (row.person not in best) == (row.path is None)
            if row.path:
                assert math.isclose(row.distance, best[row.person])
                assert row.path[0] == "p0" and row.path[-1] == row.person
                assert math.isclose(row.distance, sum(links[a][b] for a, b in zip(row.path, row.path[1:])))


def test_nobody_else_is_reached_without_links(spark):
    edges = spark.createDataFrame([("a", "a", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double")
    assert [tuple(r) for r in closest_paths(edges, "a").collect()] == [("a", 0.0, ["a"])]


def test_circles_equal_a_count_of_all_threes(spark):
    pick = random.Random(2)
    people = [f"p{i}" for i in range(25)]
    pairs = [(pick.choice(people), pick.choice(people)) for _ in range(90)] + [("hub", p) for p in people]
    known = {frozenset(p) for p in pairs if p[0] != p[1]}
    count = Counter(p for three in combinations([*people, "hub"], 3) if all(frozenset(x) in known for x in combinations(three, 2)) for p in three)
    found = circles(spark.createDataFrame(pairs, "src string, dst string")).collect()
    assert {r.person: r.circles for r in found} == {p: count[p] for p in {x for pair in pairs for x in pair}}


def test_popular_friends_are_not_paired_with_everyone(spark):
    pick = random.Random(4)
    people = [f"p{i}" for i in range(40)]
    pairs = {(pick.choice(people), pick.choice(people)) for _ in range(90)}
    for hub, share in (("p0", 0.9), ("p1", 0.5), ("hub", 0.4)):
        pairs |= {p for other in people for p in ((hub, other), (other, hub)) if pick.random() < share}
    friends_of = {a: {y for x, y in pairs if x == a != y} for a in [*people, "hub"]}
    wanted = set()
    for person, own in friends_of.items():
        shared = Counter(c for friend in own for c in friends_of[friend] if c != person and c not in own)
        best = sorted(shared.items(), key=lambda found: (-found[1], found[0]))[:3]
        wanted |= {(person, place, name, n) for place, (name, n) in enumerate(best, 1)}
    edges = spark.createDataFrame(sorted(pairs), "src string, dst string")
    for max_pairs in (0, 20, 150, 10_000):
        found = [tuple(r) for r in suggestions(edges, 3, max_pairs).collect()]
        assert len(found) == len(wanted) and set(found) == wanted


def test_circles_and_suggestions_of_the_tables(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        assert_same_rows(friends.friend_circles(spark, tables), tables, friends.CIRCLES_SQL)
        assert_same_rows(friends.friend_suggestions(spark, tables), tables, friends.SUGGESTIONS_SQL)
