"""Friendship graph: building it from pairs, distances from one person, friends of
friends and the distance histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import (
    circles,
    closest_paths,
    distance_histogram,
    graph_edges,
    graph_vertices,
    influence,
    shortest_paths,
    suggestions,
    two_links_away,
)
from tidewater.session import run_folder
from tidewater.sources.sinks import write_lines
from tidewater.sources.tables import read_table

SOURCE = "p000000000"
MAX_ROUNDS = 10


def read_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_edges(read_table(spark, tables_dir, "friend_edges", "src", "dst"))


def friends_graph_build(spark: SparkSession, tables_dir: str, vertices_dir: str | None = None) -> DataFrame:
    """Edges with unit weight. With ``vertices_dir``, the vertex set (distinct
    endpoints) is delivered alongside as a Parquet table."""
    edges = read_edges(spark, tables_dir)
    vertices_dir = vertices_dir or run_folder(spark, "friend_vertices")
    graph_vertices(edges).write.parquet(vertices_dir)
    return edges


def friends_shortest_paths(spark: SparkSession, tables_dir: str, source: str = SOURCE,
                           max_rounds: int = MAX_ROUNDS) -> DataFrame:
    return shortest_paths(read_edges(spark, tables_dir), source, max_rounds)


def friends_of_friends(spark: SparkSession, tables_dir: str, source: str = SOURCE,
                       output_dir: str | None = None) -> DataFrame:
    out = two_links_away(read_edges(spark, tables_dir), source)
    output_dir = output_dir or run_folder(spark, "friends_of_friends")
    return write_lines(out, output_dir)


def friend_distance_histogram(spark: SparkSession, tables_dir: str, source: str = SOURCE,
                              max_rounds: int = MAX_ROUNDS) -> DataFrame:
    return distance_histogram(friends_shortest_paths(spark, tables_dir, source, max_rounds))


def friend_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone ranked by influence, to find whom to ask for spreading news."""
    return influence(read_edges(spark, tables_dir))


def friend_closest_paths(spark: SparkSession, tables_dir: str, source: str = SOURCE) -> DataFrame:
    """How close everyone is to ``source`` when a pair listed n times is 1/n apart, with a
    shortest chain of friends. Null for people that no chain reaches."""
    edges = read_edges(spark, tables_dir)
    lengths = edges.groupBy("src", "dst").agg((1 / F.count("*")).alias("weight"))
    found = closest_paths(lengths, source)
    return (graph_vertices(edges).join(found, "vertex", "left")
            .select(F.col("vertex").alias("person"), "distance", "path"))


def friend_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly knit everyone's friends are: ``closeness`` is the part of all pairs among
    them that know each other."""
    return circles(read_edges(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """People whom someone may know, through the friends they have in common."""
    return suggestions(read_edges(spark, tables_dir), top)


GRAPH_BUILD_SQL = "SELECT src, dst, 1.0::DOUBLE AS weight FROM friend_edges"

# Breadth-first search as a recursive statement; each level keeps only the vertices
# it reaches first, so the recursion stops at the search's depth limit.
SHORTEST_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM friend_edges WHERE src <> dst),
bfs(vertex, distance) AS (
  SELECT 'p000000000', 0
  UNION
  SELECT e.dst, b.distance + 1 FROM bfs b JOIN e ON e.src = b.vertex WHERE b.distance < 10
),
best AS (SELECT vertex, min(distance) AS distance FROM bfs GROUP BY vertex),
v AS (SELECT src AS vertex FROM friend_edges UNION SELECT dst FROM friend_edges)
SELECT v.vertex, CAST(best.distance AS DOUBLE) AS distance FROM v LEFT JOIN best USING (vertex)
"""

FRIENDS_OF_FRIENDS_SQL = f"SELECT vertex, distance FROM ({SHORTEST_PATHS_SQL}) WHERE distance = 2.0"

DISTANCE_HISTOGRAM_SQL = f"SELECT distance, count(*) AS vertices FROM ({SHORTEST_PATHS_SQL}) GROUP BY distance"

CIRCLES_SQL = """
WITH k AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_edges WHERE src <> dst),
both_ways AS (SELECT a, b FROM k UNION ALL SELECT b, a FROM k),
f AS (SELECT a AS person, count(*) AS friends FROM both_ways GROUP BY a),
c AS (SELECT p.a AS person, count(*) AS circles FROM both_ways p JOIN both_ways q ON p.a = q.a AND p.b < q.b
      JOIN k ON k.a = p.b AND k.b = q.b GROUP BY p.a),
v AS (SELECT src AS person FROM friend_edges UNION SELECT dst FROM friend_edges)
SELECT person, coalesce(friends, 0) AS friends, coalesce(circles, 0) AS circles,
       CASE WHEN friends > 1 THEN coalesce(circles, 0) / (friends * (friends - 1) / 2) END AS closeness
FROM v LEFT JOIN f USING (person) LEFT JOIN c USING (person)
"""

SUGGESTIONS_SQL = """
WITH l AS (SELECT DISTINCT src, dst FROM friend_edges WHERE src <> dst),
s AS (SELECT a.src AS person, b.dst AS suggestion, count(*) AS shared FROM l a JOIN l b ON a.dst = b.src
      WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM l WHERE l.src = a.src AND l.dst = b.dst) GROUP BY ALL),
r AS (SELECT person, row_number() OVER (PARTITION BY person ORDER BY shared DESC, suggestion)::INTEGER AS place, suggestion, shared FROM s)
SELECT * FROM r WHERE place <= 10
"""
