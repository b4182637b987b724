import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm import cover_tree, vector_blocks
from tallystream.llm.cover_tree import largest_products
from tallystream.llm.permutation_index import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16)) * 3
    found = np.floor(centres[rng.integers(0, 12, 1500)] * 8 + rng.normal(size=(1500, 16)) * 8)
    found[700:720] = found[0]  # ties
    return found


@pytest.fixture()
def table(spark, points, monkeypatch):
    monkeypatch.setattr(vector_blocks, "VECTORS_PER_BLOCK", 400)
    monkeypatch.setattr(vector_blocks, "QUERIES_PER_BLOCK", 40)
    odd = [(9000, None), (9050, []), (9100, [None] + [1.0] * 15), (9150, [float("nan")] * 16), (9200, [float("inf")] * 16),
           (None, [1.0] * 16), (9250, [1.0, 2.0])]
    return spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)] + [(*o, "x") for o in odd], SCHEMA)


def test_largest_products_equal_brute_force(table, points):
    found = largest_products(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect()
    expected = []
    for i in range(0, 1500, 10):
        scores = points @ points[i]
        others = np.delete(np.arange(1500), i)
        best = others[np.lexsort((others, -scores[others]))[:5]]
        expected += [(i, rank + 1, j, scores[j]) for rank, j in enumerate(best)]
    assert [tuple(r) for r in found] == expected


def test_nearest_vectors_recall_and_scores(table, points):
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0, 10).collect()
    hits = 0
    for i in range(0, 1500, 10):
        distances = np.sqrt(((points - points[i]) ** 2).sum(1))
        limit = np.sort(np.delete(distances, i))[9]
        own = sorted((r for r in found if r.query_id == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.vec_id != i for r in own)
        assert [r.score for r in own] == sorted(r.score for r in own) == [distances[r.vec_id] for r in own]
        hits += sum(r.score <= limit for r in own)
    assert hits >= 0.9 * 1500


def test_few_and_no_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 2.0], ""), (2, [0.0, 0.0], "")], SCHEMA)
    everything = F.lit(True)
    assert largest_products(rows, everything, 5).count() == 6
    assert nearest_vectors(rows, everything, 5).count() == 2  # the zero vector takes no part
    for search in (largest_products, nearest_vectors):
        assert search(rows.limit(0), everything, 5).count() == 0
        assert search(rows.limit(1), everything, 5).count() == 0


def test_nearest_of_many_copies_are_those_of_smallest_key(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 16))
    copies = np.sort(rng.permutation(3000)[:1000])
    points[copies] = points[copies[0]]
    rows = spark.createDataFrame([(i, p.tolist(), "") for i, p in enumerate(points)], SCHEMA)
    asking = copies[::100].tolist()
    found = nearest_vectors(rows, F.col("vec_id").isin(asking), 10).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(i, j) for i in asking for j in copies[copies != i][:10].tolist()]


def test_every_row_of_a_repeated_key_gets_its_own_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "VECTORS_PER_BLOCK", 100)
    points = np.random.default_rng(6).normal(size=(400, 8))
    keys = np.arange(400)
    keys[[390, 395]] = 7  # another vector of key 7, and a copy of its first one
    points[395] = points[7]
    rows = spark.createDataFrame([(int(i), p.tolist(), "") for i, p in zip(keys, points)], SCHEMA)
    others = np.flatnonzero(keys != 7)
    distances = [np.sqrt(((points[others] - points[i]) ** 2).sum(1)) for i in (7, 390, 395)]
    products = [-(points[others] @ points[i]) for i in (7, 390, 395)]
    for search, scores in ((nearest_vectors, distances), (largest_products, products)):
        found = search(rows, F.col("vec_id") == 7, 5).collect()
        expected = [(rank + 1, int(others[j])) for s in scores for rank, j in enumerate(np.argsort(s)[:5])]
        assert sorted((r["rank"], r.vec_id) for r in found) == sorted(expected)


def test_product_search_of_trees_with_few_children_is_exact(points, monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF", 16)
    spread = np.floor(np.random.default_rng(7).normal(size=(1500, 64)) * 256)  # no few balls cover these much closer
    for vectors in (points, spread):
        keys = np.arange(1500)
        asking = keys[::7]
        tree = cover_tree.build(vectors)
        open_nodes = [tree]
        while open_nodes:
            node = open_nodes.pop()
            assert len(node.children) <= 64
            open_nodes += node.children
        found = cover_tree._Search(vectors[asking], asking, vectors, keys, 5)
        found.meet(cover_tree.build(vectors[asking]), tree, np.inf)
        scores = vectors[asking] @ vectors.T
        scores[np.arange(len(asking)), asking] = -np.inf
        assert (found.places == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()


def test_single_precision_only_where_products_are_exact():
    whole = np.full((2, 64), 256.0)
    assert cover_tree.narrow(whole, whole) == np.float32
    assert cover_tree.narrow(whole * 8, whole) == cover_tree.narrow(whole + 0.5, whole) == np.float64
