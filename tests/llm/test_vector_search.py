"""The best inner products against a comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.llm import vector_search
from tidewater.llm.vector_search import NEAREST_EMBEDDINGS_SQL, nearest_embeddings, top_inner_products


def best_rows(vectors, query, k):
    own = [(float(np.dot(vectors[query], v)), -i) for i, v in enumerate(vectors) if i != query]
    return [(-i, int(score)) for score, i in sorted(own, reverse=True)[:k]]


@pytest.mark.parametrize("kind", ["clusters", "copies", "scattered"])
def test_results_equal_comparing_all(spark, monkeypatch, kind):
    # Made-up vectors in small blocks and leaves, so that trees have several levels.
    for name, value in {"BLOCK_ROWS": 150, "LEAF_ROWS": 8, "ANCHORS": 7, "QUERIES_PER_TASK": 40}.items():
        monkeypatch.setattr(vector_search, name, value)
    draw = np.random.default_rng(6)
    vectors = draw.integers(-200, 200, (900, 12))
    if kind == "clusters":
        vectors = vectors[draw.integers(0, 9, 900)] + draw.integers(-6, 7, (900, 12))
    elif kind == "copies":
        vectors[draw.random(900) < 0.4] = vectors[0]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.astype(float).tolist())], "vec_id long, embedding array<double>")
    found = {}
    for row in top_inner_products(rows, F.col("vec_id") % 9 == 0, k=4, scale=1).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert found == {q: best_rows(vectors, q, 4) for q in range(0, 900, 9)}


def test_tables_equal_a_cross_comparison(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same_rows(nearest_embeddings(spark, tables), tables, NEAREST_EMBEDDINGS_SQL)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 1.0]), (5, [2.0]),
            (None, [2.0, 0.0]), (6, []), (7, [-1.0, 0.0]), (7, [-1.0, 0.0]), (50, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(vectors, F.col("vec_id").isin(0, 1, 7), scale=1).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (0, 5, 2), (0, None, 2), (0, 6, 0), (0, 50, 0), (0, 7, -1), (7, 6, 0), (7, 50, 0), (7, 0, -1), (7, 5, -2), (7, None, -2)]
    assert top_inner_products(vectors, F.lit(False)).count() == 0
    assert top_inner_products(vectors.limit(0), F.lit(True)).count() == 0
