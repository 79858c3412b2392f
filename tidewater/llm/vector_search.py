"""The vectors with the largest inner products, exactly, for many queries at once.

Vectors are dealt to the nearest of a few anchors, the top level of a cover tree over the whole
table, and each anchor's vectors to blocks that fit a task. A task builds cover trees over its
block and over the queries sent to it and descends both together. A pair of nodes is left out
when no inner product between them can reach the worst of the best scores that any query of the
group has so far. A first search in each query's own surroundings gives those scores a start, and
keeps queries away from anchors that are out of reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.llm.storage import stored
from tidewater.sources.tables import read_table

ANCHORS = 64
BLOCK_ROWS = 32_768
QUERIES_PER_TASK = 2_048
LEAF_ROWS = 256
MAX_CHILDREN = 32
SCORES_AT_ONCE = 4_000_000
NOTHING = np.iinfo(np.int64).min
OWN_ROW = -(1 << 46)  # below any score, and still a whole number when multiplied by a block's rows


class Node:
    """Some rows of a matrix, a centre and the distance that covers them, and a finer level."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int):
        self.rows, self.centre, self.children = rows, points[centre], []
        near = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius = float(near.max())
        self.norm = float(np.linalg.norm(self.centre))
        if len(rows) <= LEAF_ROWS or not self.radius:
            return
        # The next level covers every row within half the distance. Rows that lie too far apart
        # for that have nothing to prune by and stay together.
        owner, centres = np.zeros(len(rows), np.int64), [centre]
        while near.max() > self.radius / 2:
            if len(centres) == MAX_CHILDREN:
                return
            centres.append(int(rows[near.argmax()]))
            distance = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            owner[distance < near] = len(centres) - 1
            near = np.minimum(near, distance)
        self.children = [Node(points, rows[owner == i], c) for i, c in enumerate(centres)]

    def reach(self, other: Node) -> float:
        """No inner product between rows of both nodes is larger."""
        return (self.centre @ other.centre + self.norm * other.radius + other.norm * self.radius
                + self.radius * other.radius) * (1 + 1e-12) + 1


class Search:
    """The best ``k`` data rows for each query. Equal scores go to the smaller row number."""

    def __init__(self, queries: np.ndarray, data: np.ndarray, floor: np.ndarray, k: int, query_id: np.ndarray, data_id: np.ndarray):
        self.queries, self.data, self.k = queries, data, k
        self.query_id, self.data_id = query_id, data_id
        self.worst = floor.copy()
        self.floor = floor
        self.scores = np.full((len(queries), k), NOTHING)
        self.found = np.full((len(queries), k), len(data))
        if len(queries) and len(data):
            self._descend(*(Node(p, np.arange(len(p)), 0) for p in (queries, data)))

    def _descend(self, group: Node, node: Node) -> None:
        if group.reach(node) < self.worst[group.rows].min():
            return
        if not group.children and not node.children:
            step = max(1, SCORES_AT_ONCE // len(node.rows))
            for first in range(0, len(group.rows), step):
                self._compare(group.rows[first:first + step], np.sort(node.rows))
        elif group.children and (not node.children or group.radius > node.radius):
            for part in group.children:
                self._descend(part, node)
        else:
            for part in sorted(node.children, key=group.reach, reverse=True):
                self._descend(group, part)

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        # Whole numbers below 2 ** 53 are exact in float64.
        scores = (self.queries[rows] @ self.data[others].T).astype(np.int64)
        scores[self.query_id[rows][:, None] == self.data_id[others]] = OWN_ROW
        if len(others) > self.k:
            ranked = scores * len(others) + np.arange(len(others))[::-1]
            best = np.argpartition(ranked, -self.k, axis=1)[:, -self.k:]
        else:
            best = np.broadcast_to(np.arange(len(others)), scores.shape)
        scores = np.take_along_axis(scores, best, 1)
        scores[scores == OWN_ROW] = NOTHING
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        found = np.concatenate([self.found[rows], others[best]], axis=1)
        order = np.lexsort((found, -scores.astype(np.float64)), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.found[rows] = np.take_along_axis(found, order, 1)
        self.worst[rows] = np.maximum(self.floor[rows], self.scores[rows][:, -1])


def _matrix(values: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    sizes = np.diff(values.offsets.to_numpy())
    matrix = np.zeros((len(sizes), dimension))
    matrix[np.arange(dimension) < sizes[:, None]] = values.flatten().to_numpy()
    return matrix


def _search_blocks(data: DataFrame, queries: DataFrame, k: int, dimension: int, parts: int) -> DataFrame:
    """``query``, ``id`` and ``score``: the best rows of each block for the queries sent to it,
    as far as their score is at least the query's ``floor``."""
    data = data.select("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "values")
    queries = queries.select("block", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "id", "values", "floor")
    schema = StructType([StructField("query", data.schema["id"].dataType), data.schema["id"], *StructType.fromDDL("score long")])

    def best(block: pa.Table, group: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        codes = pa.concat_arrays([c for t in (block, group) for c in t["id"].chunks]) if len(block) + len(group) else group["id"].combine_chunks()
        codes = codes.dictionary_encode().indices.fill_null(-1).to_numpy()
        found = Search(_matrix(group["values"], dimension), _matrix(block["values"], dimension), group["floor"].to_numpy(),
                       k, codes[len(block):], codes[:len(block)])
        row, column = np.nonzero((found.scores > NOTHING) & (found.scores >= found.floor[:, None]))
        return pa.Table.from_arrays(
            [group["id"].take(pa.array(row)), block["id"].take(pa.array(found.found[row, column])), pa.array(found.scores[row, column])],
            ["query", "id", "score"])

    return data.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(best, schema)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """For each query the ``k`` other rows with the largest inner products: ``query_id``, ``rank``
    (from 1), ``id_col`` and ``score``.

    Each component x counts as floor(``scale`` * x), so scores are whole numbers and exact up to
    2 ** 45. Equal scores go to the smaller id. Rows with a null vector, or one with a null or
    non-finite component, take no part. A shorter vector counts as if zeros followed. Rows with the
    query's own id are left out. A query id on several rows is answered once, for its smallest
    vector. Null ids can be found, after others with the same score, but are not queries. A table
    without rows or without queries gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.where(F.col(vector_col).isNotNull() & finite)
        .select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(scale * x.cast("double"))).alias("values"),
                F.coalesce(is_query & F.col(id_col).isNotNull(), F.lit(False)).alias("is_query"), F.monotonically_increasing_id().alias("row")),
        "vectors")
    dimension = rows.agg(F.max(F.size("values"))).first()[0]
    if dimension is None:
        return _ranked(rows.select(F.col("id").alias("query"), "id", F.lit(0).cast("long").alias("score")), k, id_col)

    # One row for each of a fixed number of hash values: any choice of anchors gives right results.
    chosen = rows.groupBy(F.pmod(F.xxhash64("values"), F.lit(ANCHORS))).agg(F.min("row").alias("row")).select("row")
    picked = rows.join(F.broadcast(chosen), "row").select("values").orderBy("row").collect()
    anchors = _matrix(pa.array([r["values"] for r in picked], pa.list_(pa.int64())), dimension)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest anchor of every row, and how far it is."""
        for batch in batches:
            points = _matrix(batch.column("values"), dimension)
            cell = np.argmax(points @ anchors.T - (anchors ** 2).sum(1) / 2, axis=1) if len(points) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(np.linalg.norm(points - anchors[cell], axis=1))],
                [*batch.schema.names, "cell", "distance"])

    placed = stored(rows.mapInArrow(place, StructType([*rows.schema, *StructType.fromDDL("cell int, distance double")])), "placed_vectors")
    # At most one row per anchor.
    cells = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    radius = np.array([cells[c].radius if c in cells else -np.inf for c in range(len(anchors))])
    blocks = [-(-cells[c].n // BLOCK_ROWS) if c in cells else 1 for c in range(len(anchors))]
    first, count = (F.array(*map(F.lit, x)).cast("array<long>") for x in (np.cumsum([0, *blocks[:-1]]).tolist(), blocks))
    own_block = F.get(first, F.col("cell")) + F.pmod(F.xxhash64("row"), F.get(count, F.col("cell")))
    data = placed.select(own_block.alias("block"), "id", "values")
    asked = (placed.where("is_query").groupBy("id").agg(F.min(F.struct("values", "row", "cell")).alias("q"))
             .select("id", "q.*").select("id", "values", own_block.alias("block"), F.lit(NOTHING).alias("floor")))
    asked = stored(asked, "vector_queries")
    parts = max(1, -(-asked.count() // QUERIES_PER_TASK))

    nearby = _search_blocks(data, asked, k, dimension, parts).groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    started = (asked.drop("floor", "block").join(nearby, F.col("id") == F.col("query"), "left")
               .select("id", "values", F.when(F.col("n") == k, F.col("least")).otherwise(NOTHING).alias("floor")))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with every anchor whose rows could still be among its best."""
        for batch in batches:
            points = _matrix(batch.column("values"), dimension)
            reach = points @ anchors.T + np.linalg.norm(points, axis=1)[:, None] * radius
            row, cell = np.nonzero(reach * (1 + 1e-12) + 1 >= batch.column("floor").to_numpy()[:, None])
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(row)) for c in batch.columns], pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    sent = started.mapInArrow(send, StructType([*started.schema, StructField("cell", placed.schema["cell"].dataType)]))
    sent = sent.select("id", "values", "floor", F.explode(F.sequence(
        F.get(first, F.col("cell")), F.get(first, F.col("cell")) + F.get(count, F.col("cell")) - 1)).alias("block"))
    return _ranked(_search_blocks(data, sent, k, dimension, parts), k, id_col)


def _ranked(found: DataFrame, k: int, id_col: str) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), ranked AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score,
           row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id)::INTEGER AS rank
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""
