"""Vector search against a sort of all scores."""

import math

import pytest

from hourfold.llm.tables import read_table
from hourfold.llm.top_k_search import embedding_neighbours, top_k


def expected(vectors, queries, k):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    return {(q, rank, -i, s) for q, vector in queries.items()
            for rank, (s, i) in enumerate(sorted(((score(vector, v), -i) for i, v in vectors.items() if i != q), reverse=True)[:k], 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, tables_root, folder):
    rows = read_table(spark, tables_root(folder), "embeddings").collect()
    vectors = {r.vec_id: [math.floor(x * 64) for x in r.embedding] for r in rows
               if r.embedding is not None and r.vec_id is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    found = {tuple(r) for r in embedding_neighbours(spark, tables_root(folder)).collect()}
    assert found == expected(vectors, {i: v for i, v in vectors.items() if i % 20 == 0}, 20)


@pytest.mark.parametrize("block", [50_000, 300])
def test_ties_copies_and_lengths(spark, block):
    """Many equal vectors, zeros and shorter vectors, in one tree and in several."""
    vectors = {i: [i % 7, -(i % 3), 2][:2 + (i % 5 > 0)] for i in range(2_500)} | {9_000 + i: [0, 0, 0] for i in range(1_200)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    queries = {i: v for i, v in vectors.items() if i % 500 == 0}
    found = {tuple(r) for r in top_k(frame, frame.where("vec_id % 500 = 0"), 5, block).collect()}
    assert found == expected(vectors, queries, 5)
    assert top_k(frame.limit(0), frame, 5).count() == 0


def test_repeated_ids(spark):
    """Copies of a query's row don't crowd out its matches, and each of its rows is answered."""
    rows = [(0, [9, i]) for i in range(30)] + [(0, [9, 0])] * 30 + [(i, [i, 1]) for i in range(1, 41)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k(frame, frame.where("vec_id = 0"), 20).collect()
    assert len(found) == 60 * 20
    assert {(r.rank, r.vec_id) for r in found} == {(rank, 41 - rank) for rank in range(1, 21)}
