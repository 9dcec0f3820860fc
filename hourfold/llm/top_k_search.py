"""Exact top-k search by inner product, best first through M-trees.

All vectors get one more component that makes their lengths equal to the largest one; a query gets 0
there. Then the largest inner products are the smallest Euclidean distances, and a metric tree can
find them. An M-tree (Ciaccia et al., 1997) keeps vectors in pages of bounded size. Each page has a
centre, a covering radius and its members' distances to the centre, and each inner node has the same
for its pages. The triangle inequality with these stored distances rules out most members and pages
before any distance to them is computed.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourfold.llm.tables import read_table, written

PAGE = 1_024  # entries of a node
BLOCK = 50_000  # vectors of one tree
QUERIES = 2_000  # queries that one task answers from a tree at a time
MOST_TASKS = 50_000


class Node:
    """A page of vectors (leaf) or of child nodes; distances are to the page's own centre."""

    def __init__(self, points: np.ndarray, values: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        self.centre = points[rows].mean(axis=0)
        to_centre = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius = float(to_centre.max())
        self.children: list[Node] = []
        if len(rows) <= PAGE or self.radius == 0:
            self.values, self.ids, self.parent_distance = values[rows], ids[rows], to_centre
            return
        pivots = points[rows[np.unique(np.linspace(0, len(rows) - 1, min(PAGE, 1 + len(rows) // (PAGE // 2))).astype(int))]]
        home = (np.square(pivots).sum(axis=1) - 2 * points[rows] @ pivots.T).argmin(axis=1)
        cells = [rows[home == pivot] for pivot in np.unique(home)]
        if len(cells) == 1:  # pivots that equal each other
            cells = np.array_split(rows, 2)
        self.children = [Node(points, values, ids, cell) for cell in cells]
        self.centres = np.array([child.centre for child in self.children])
        self.radii = np.array([child.radius for child in self.children])
        self.parent_distance = np.linalg.norm(self.centres - self.centre, axis=1)


def search(root: Node, length: float, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k best (score, -id) other than `own`, nodes nearest first; `length` is that of all the tree's points, squared."""
    target = np.append(query, 0).astype(np.float64)
    length += float(target @ target)
    slack = 1e-6 * (1 + length ** 0.5)
    best: list[tuple[int, int]] = []
    reach = np.inf  # distance of the k-th best so far
    queue = [(0.0, 0, float(np.linalg.norm(target - root.centre)), root)]
    turn = 0
    while queue:
        bound, _, distance, node = heapq.heappop(queue)
        if bound > reach + slack:
            break
        radii = node.radii if node.children else 0
        kept = np.flatnonzero(np.abs(distance - node.parent_distance) - radii <= reach + slack)
        if node.children:
            away = np.linalg.norm(node.centres[kept] - target, axis=1)
            for child, d in zip(kept, away):
                turn += 1
                heapq.heappush(queue, (max(0.0, d - node.radii[child]), turn, d, node.children[child]))
            continue
        scores = node.values[kept] @ query if 2 * len(kept) < len(node.ids) else (node.values @ query)[kept]
        ids = node.ids[kept]
        good = ids != own
        if len(best) == k:
            good &= scores >= best[-1][0]
        scores, ids = scores[good], ids[good]
        best = heapq.nlargest(k, best + [(int(scores[i]), -int(ids[i])) for i in np.lexsort((ids, -scores))[:k]])
        if len(best) == k:
            reach = max(0.0, length - 2 * best[-1][0]) ** 0.5
    return best


def _matrix(vectors: pd.Series) -> np.ndarray:
    size = max(map(len, vectors))
    return np.array([np.pad(np.asarray(v, np.int64), (0, size - len(v))) for v in vectors]).reshape(len(vectors), size)


def _tree(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("vec_id")
    values = _matrix(block["vector"])
    squares = np.square(values.astype(np.float64)).sum(axis=1)
    points = np.column_stack((values, np.sqrt(squares.max() - squares)))
    largest = float(np.abs(values).max(initial=0))
    if largest * largest * values.shape[1] < 2**52:  # then products of such vectors are exact as floats, and much faster
        values = values.astype(np.float64)
    tree = pickle.dumps((Node(points, values, block["vec_id"].to_numpy(), np.arange(len(points))), float(squares.max()), largest))
    return pd.DataFrame({"block": block["block"].iloc[:1], "tree": [tree]})


def _queries(block: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"query_block": block["block"].iloc[:1], "queries": [pickle.dumps((block["vec_id"].to_numpy(), _matrix(block["vector"])))]})


def _answers(k: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, group, queries in zip(batch["tree"], batch["query_block"], batch["queries"]):
                (root, length, largest), (own, vectors) = pickle.loads(tree), pickle.loads(queries)
                size = len(root.centre) - 1
                vectors = np.pad(vectors, ((0, 0), (0, max(0, size - vectors.shape[1]))))[:, :size]  # further ones meet zeros only
                if largest * float(np.abs(vectors).max(initial=0)) * size < 2**52:
                    vectors = vectors.astype(np.float64)
                found = [(group << 32 | row, int(q), -i, s) for row, (q, vector) in enumerate(zip(own, vectors)) for s, i in search(root, length, vector, q, k)]
                yield pd.DataFrame(found, columns=["query", "query_id", "vec_id", "score"])
    return rows


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """The k vectors of the highest inner product with each query: query_id, rank from 1, vec_id, score.

    Both frames have vec_id and vector, an array of longs; a shorter vector counts as if zeros
    followed. Ties go to the smaller vec_id, a query never finds its own vec_id, and fewer than k
    candidates are all returned. Rows that repeat a vec_id are candidates, and queries, of their own. Vectors are dealt into blocks, each indexed by
    a tree of its own, and every block of queries is answered from every tree, each pair in its own task's memory.
    """
    trees_needed, groups_needed = max(1, -(-vectors.count() // block)), max(1, -(-queries.count() // min(block, QUERIES)))
    dealt = lambda frame, count: frame.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block")).groupBy("block")
    trees = written(dealt(vectors, trees_needed).applyInPandas(_tree, "block long, tree binary"), "search-trees")
    asked = written(dealt(queries, groups_needed).applyInPandas(_queries, "query_block long, queries binary"), "search-queries")
    pairs = vectors.sparkSession.range(trees_needed * groups_needed).select(
        F.expr(f"id div {groups_needed}").alias("block"), (F.col("id") % groups_needed).alias("query_block"))
    tasks = min(trees_needed * groups_needed, MOST_TASKS)  # set here, as the search takes long for the size of its input
    pairs = pairs.join(trees, "block").join(asked, "query_block").repartition(tasks, "block", "query_block")
    found = pairs.select("tree", "query_block", "queries").mapInPandas(_answers(k), "query long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others, on components in 64ths, rounded down.

    Vectors that are null, or hold a null, NaN or infinite component, take no part.
    """
    table = read_table(spark, folder, "embeddings").where("vec_id is not null and embedding is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
