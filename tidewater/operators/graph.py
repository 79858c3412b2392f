"""Directed graphs as edge and vertex DataFrames: paths from one vertex, influence, circles.

Distances in links count every edge as one, so their search is a breadth-first frontier loop: each
round joins the newly reached vertices to their out-edges and keeps the targets not
reached before. A frontier (or reached set) whose row count is within a bound is
broadcast; a larger one is shuffled, where adaptive execution splits a hub's edges.
The Spark driver only decides when to stop; all rows stay on executors. Each round's
frontier is checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor be replaced without replaying earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.operators.joins import BROADCAST_MAX_KEYS, bounded_broadcast
from tidewater.session import ensure_rdd_checkpoint_dir

# People who could meet through one friend before that friend is looked at apart.
MAX_PAIRS_PER_FRIEND = 100_000
# Friends of a popular person that one task handles at a time.
SLICE_FRIENDS = 1000


def graph_edges(pairs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One edge per input pair with unit weight; repeats and self-loops kept."""
    return pairs.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                        F.lit(1.0).alias("weight"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """The distinct endpoints of ``edges`` as a ``vertex`` column."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.where(F.col("vertex").isNotNull()).distinct()


def _seed(spark: SparkSession, source: str) -> DataFrame:
    schema = StructType([StructField("vertex", StringType(), False)])
    return spark.createDataFrame([(source,)], schema)


def reached_within(edges: DataFrame, source: str, max_rounds: int = 10,
                   max_broadcast_rows: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Vertices reachable from ``source`` over at most ``max_rounds`` directed edges,
    with ``distance`` (double) = the least number of edges; the source itself at 0.0.
    """
    spark = edges.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    # One copy of each useful edge, materialised once for all rounds.
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    frontier = _seed(spark, source).withColumn("distance", F.lit(0.0))
    frontier_rows = reached_rows = 1
    layers = [frontier]
    for step in range(1, max_rounds + 1):
        reached = layers[0].select("vertex")
        for layer in layers[1:]:
            reached = reached.unionByName(layer.select("vertex"))
        # Row counts of every layer are known exactly, so a small frontier is shipped
        # to the tasks that scan the edges and a small reached set to the tasks that
        # drop revisits; larger ones are joined by shuffle.
        probe = F.broadcast(frontier) if frontier_rows <= max_broadcast_rows else frontier
        known = F.broadcast(reached) if reached_rows <= max_broadcast_rows else reached
        nxt = (probe.join(links, probe["vertex"] == links["src"])
               .select(F.col("dst").alias("vertex")).distinct()
               .join(known, "vertex", "left_anti")
               .withColumn("distance", F.lit(float(step)))
               .checkpoint())
        frontier_rows = nxt.count()
        if frontier_rows == 0:
            break
        reached_rows += frontier_rows
        layers.append(nxt)
        frontier = nxt
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out


def shortest_paths(edges: DataFrame, source: str, max_rounds: int = 10) -> DataFrame:
    """Every vertex of the graph with its distance from ``source`` (null if unreached)."""
    reached = reached_within(edges, source, max_rounds)
    return graph_vertices(edges).join(reached, "vertex", "left").select("vertex", "distance")


def closest_paths(edges: DataFrame, source: str, max_broadcast_rows: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """``vertex``, ``distance`` and ``path`` of everything reachable from ``source`` over weighted edges.

    A distance can still shrink after a vertex was first reached, by a chain of more but shorter
    edges. So each round passes on only the vertices that got closer in the last one, and the
    search ends when none did. ``path`` holds the vertices of one shortest chain. Weights must be
    positive; of parallel edges the shortest counts.
    """
    spark = edges.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    links = edges.where("src <> dst").groupBy("src", "dst").agg(F.min("weight").alias("weight")).checkpoint()
    closer = _seed(spark, source).select("vertex", F.struct(F.lit(0.0).alias("distance"), F.array("vertex").alias("path")).alias("best"))
    reached = closer
    while True:
        ways = closer.join(links, closer["vertex"] == links["src"]).select(F.col("dst").alias("vertex"), F.struct(
            (F.col("best.distance") + F.col("weight")).alias("distance"), F.concat("best.path", F.array("dst")).alias("path")).alias("best"))
        found = ways.groupBy("vertex").agg(F.min("best").alias("best"))
        known = reached.select("vertex", F.col("best.distance").alias("known"))
        closer = (found.join(known, "vertex", "left").where("known IS NULL OR best.distance < known")
                  .select("vertex", "best").checkpoint())
        rows = closer.count()
        if not rows:
            return reached.select("vertex", "best.*")
        closer = F.broadcast(closer) if rows <= max_broadcast_rows else closer
        reached = reached.join(closer.select("vertex"), "vertex", "left_anti").unionByName(closer).checkpoint()


def circles(edges: DataFrame) -> DataFrame:
    """Per person, how many others they know and how many circles of three they belong to.

    Two people know each other when an edge joins them in either direction. Each acquaintance is
    kept only with whichever of the two knows fewer people, so that even someone whom everybody
    knows has few to pair up, and each circle is found once.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    known = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    friends = known.select(F.explode(F.array("a", "b")).alias("person")).groupBy("person").agg(F.count("*").alias("friends")).checkpoint()
    ranked = (known.join(friends.select(F.col("person").alias("a"), F.struct("friends", "person").alias("x")), "a")
              .join(friends.select(F.col("person").alias("b"), F.struct("friends", "person").alias("y")), "b"))
    kept = ranked.select(F.least("x", "y")["person"].alias("low"), F.greatest("x", "y").alias("high")).checkpoint()
    pairs = (kept.alias("p").join(kept.alias("q"), "low").where("p.high < q.high")
             .select("low", F.col("p.high.person").alias("mid"), F.col("q.high.person").alias("top")))
    closed = pairs.join(kept.select(F.col("low").alias("mid"), F.col("high.person").alias("top")), ["mid", "top"])
    found = closed.select(F.explode(F.array("low", "mid", "top")).alias("person")).groupBy("person").agg(F.count("*").alias("circles"))
    people = graph_vertices(edges).withColumnRenamed("vertex", "person")
    return (people.join(friends, "person", "left").join(found, "person", "left").na.fill(0, ["friends", "circles"])
            .withColumn("closeness", F.when(F.col("friends") > 1, 2 * F.col("circles") / (F.col("friends") * (F.col("friends") - 1)))))


def suggestions(edges: DataFrame, top: int, max_pairs: int = MAX_PAIRS_PER_FRIEND) -> DataFrame:
    """For each person the ``top`` others whom most of their friends have as a friend, but not they.

    Friendship goes from ``src`` to ``dst``. Ties go to the smaller name.

    Everyone who has a friend is paired with everyone that friend has, unless these are more than
    ``max_pairs``. People with the same such popular friends share one list of whom those have as
    friends, best first. Each needs no more of it than ``top`` names beyond the ones they know.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").where("src <> dst").distinct().checkpoint()
    having = links.select(F.col("src").alias("person"), F.col("dst").alias("friend"))
    had = links.select(F.col("src").alias("friend"), F.col("dst").alias("suggestion"))
    known = links.select(F.col("src").alias("person"), F.col("dst").alias("suggestion"))
    friends = having.groupBy("person").agg(F.count("*").cast("int").alias("friends"))
    popular = (having.groupBy("friend").agg(F.count("*").alias("people"))
               .join(friends.withColumnRenamed("person", "friend"), "friend").where(F.col("people") * F.col("friends") > max_pairs)
               .select("friend", F.ceil(F.col("friends") / SLICE_FRIENDS).cast("int").alias("slices")).checkpoint())
    few = bounded_broadcast(popular)

    # A group is the people with the same popular friends, named after its first member.
    sharing = having.join(few, "friend").groupBy("person").agg(F.array_sort(F.collect_list(F.struct("friend", "slices"))).alias("popular")).checkpoint()
    groups = sharing.groupBy("popular").agg(F.min("person").alias("group")).checkpoint()
    members = sharing.join(groups, "popular").select("person", "group").checkpoint()
    asked = (groups.select("group", F.explode("popular").alias("p")).select("group", "p.*")
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices"))
    answers = had.join(few, "friend").withColumn("slice", F.pmod(F.xxhash64("suggestion"), "slices").cast("int")).drop("slices")
    listed = asked.join(answers, ["friend", "slice"]).groupBy("group", "suggestion").agg(F.count("*").alias("listed"))
    in_order = Window.partitionBy("group").orderBy(F.desc("listed"), "suggestion")
    listed = listed.withColumn("rank", F.row_number().over(in_order)).checkpoint()

    near = (having.join(few, "friend", "left_anti").join(members, "person", "left").join(had, "friend").where("person <> suggestion")
            .groupBy("person", "suggestion").agg(F.count("*").alias("shared"), F.max("group").alias("group"))
            .join(known, ["person", "suggestion"], "left_anti")
            .join(listed.drop("rank"), ["group", "suggestion"], "left")
            .select("person", "suggestion", (F.col("shared") + F.coalesce("listed", F.lit(0))).alias("shared")))
    far = (members.join(friends, "person")
           .select("person", "group", F.explode(F.sequence(F.lit(1), F.col("friends") + top + 1)).alias("rank"))
           .join(listed, ["group", "rank"]).where("person <> suggestion")
           .join(known, ["person", "suggestion"], "left_anti").select("person", "suggestion", F.col("listed").alias("shared")))
    # Whoever is in both has the full number in the first.
    both = _best_shared(near, top).drop("place").unionByName(far).groupBy("person", "suggestion").agg(F.max("shared").alias("shared"))
    return _best_shared(both, top).select("person", "place", "suggestion", "shared")


def _best_shared(found: DataFrame, top: int) -> DataFrame:
    best = Window.partitionBy("person").orderBy(F.desc("shared"), "suggestion")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)


def two_links_away(edges: DataFrame, source: str) -> DataFrame:
    """Vertices at distance 2 from ``source``: only the edges out of its direct neighbours
    are looked at, and nothing else of the graph."""
    near = edges.where((F.col("src") == source) & (F.col("dst") != source)).select(F.col("dst").alias("vertex")).distinct()
    near = bounded_broadcast(near)
    beyond = edges.join(near, edges["src"] == near["vertex"]).select(F.col("dst").alias("vertex"))
    return (beyond.where(F.col("vertex") != source).distinct().join(near, "vertex", "left_anti")
            .select("vertex", F.lit(2.0).alias("distance")))


def influence(edges: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Every person's influence: a share of that of each person who links to them.

    In each round a person divides their influence among their links, and everyone gets an
    equal part of what people without links hold and of ``1 - damping``. Repeated edges
    count once and links to oneself not at all. Returns ``person``, ``influence`` (adding up
    to 1) and ``followers``. Each round is checkpointed.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").where("src <> dst").distinct().checkpoint()
    followers = links.groupBy(F.col("dst").alias("person")).agg(F.count("*").alias("followers"))
    following = links.groupBy(F.col("src").alias("person")).agg(F.count("*").alias("links"))
    people = (graph_vertices(edges).withColumnRenamed("vertex", "person")
              .join(followers, "person", "left").join(following, "person", "left")
              .na.fill(0, ["followers", "links"]).checkpoint())
    number = people.count()
    ranked = people.withColumn("influence", F.lit(1.0) / number)
    for _ in range(rounds):
        idle = ranked.where("links = 0").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        given = (ranked.where("links > 0").select(F.col("person").alias("src"), (F.col("influence") / F.col("links")).alias("share"))
                 .join(links, "src").groupBy(F.col("dst").alias("person")).agg(F.sum("share").alias("given")))
        received = damping * (F.coalesce("given", F.lit(0.0)) + idle / number)
        ranked = (people.join(given, "person", "left")
                  .select(*people.columns, (received + (1 - damping) / number).alias("influence")).checkpoint())
    return ranked.select("person", "influence", "followers")


def distance_histogram(distances: DataFrame) -> DataFrame:
    """Number of vertices per distance, unreached vertices under a null distance."""
    return distances.groupBy("distance").agg(F.count(F.lit(1)).alias("vertices"))
