"""Vector searches against brute force, on small tables with unusable, repeated and tied vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import neighbours, topk


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(4)
    values = random.standard_normal((3000, 16)).astype(np.float32)
    values[7] = values[5]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(9001, None), (9002, [None] * 16), (9003, [float("nan")] * 16), (9004, [float("inf")] * 16), (9005, []), (None, [1.0] * 16), rows[3]]
    return values, spark.createDataFrame([(*row, 0, "x") for row in rows + odd], "vec_id long, embedding array<float>, rank int, score string")


def test_highest_products_are_exact(vectors):
    values, table = vectors
    whole = np.floor(64 * values.astype(float)).astype(int)
    rows = topk.search_top(table, F.col("vec_id") % 20 == 0, k=20).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows}
    assert len(rows) == 150 * 20
    for q in range(0, 3000, 20):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:20]
        assert [found[q, r + 1] for r in range(20)] == [(i, score[i]) for i in order]


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    for rows in (topk.search_top(table, F.col("vec_id") == 0), neighbours.search_near(table, F.col("vec_id") == 0)):
        assert [(r["rank"], r.vec_id) for r in rows.orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert topk.search_top(table.where("false"), F.lit(True)).count() == neighbours.search_near(table.where("false"), F.lit(True)).count() == 0


def test_most_nearest_neighbours_are_found(vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 300)
    values, table = vectors
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    rows = neighbours.search_near(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in range(0, 3000, 50):
        near = unit @ unit[q]
        near[q] = -2
        own = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == q)
        assert len(own) == 5 and [s for _, _, s in own] == sorted((s for _, _, s in own), reverse=True)
        assert all(abs(score - near[i]) < 1e-12 for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 5 * 60


def test_equal_vectors_find_each_other(spark):
    random = np.random.default_rng(8)
    values = random.standard_normal((2000, 48))
    values[::5] = values[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    rows = neighbours.search_near(table, F.col("vec_id") % 50 == 0).collect()
    assert len(rows) == 40 * 5
    for q in range(0, 2000, 50):
        assert sorted(r.vec_id for r in rows if r.query_id == q) == [i for i in range(0, 35, 5) if i != q][:5]


def test_no_task_gets_a_whole_large_list_or_all_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 200)
    random = np.random.default_rng(9)
    values = random.standard_normal((3000, 16))
    values[:2000] = values[0] + 0.01 * values[:2000]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    whole, scan = neighbours._scan, spark.sparkContext.accumulator(0)

    def measured(key, left, right, k):
        scan.add(int(left.num_rows > 300 or right.num_rows > 600))
        return whole(key, left, right, k)

    monkeypatch.setattr(neighbours, "_scan", measured)
    rows = neighbours.search_near(table, F.col("vec_id") % 3 == 0).collect()
    assert len({(r.query_id, r.vec_id) for r in rows}) == len(rows) == 1000 * 5
    assert scan.value == 0
