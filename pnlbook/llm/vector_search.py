"""Exact search for the vectors with the highest inner products, with a tree over each side.

Queries go to the data in blocks of bounded size. Every task arranges its vectors, and the
block's queries, in cover trees: a node has a centre and a covering radius, and its children
cover its vectors with smaller radii. Pairs of a query node and a data node are visited from
the most promising down. Centres and radii bound every inner product between two nodes; a
pair whose bound is below the worst k-th score among the node's queries is left out with
all that lies below it. The first scores to beat come from a bounded sample of the data, so
tasks return few vectors that aren't among the final ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 8192
BATCH_VECTORS = 8192
SAMPLE_VECTORS = 4096
LEAF = 128
_SHRINK = 0.75
_MOST_CHILDREN = 16


class Node(NamedTuple):
    """Rows ``low`` to ``high`` of the tree's order, all within ``radius`` of ``centre``."""

    low: int
    high: int
    centre: np.ndarray
    norm: float
    radius: float
    children: list


def cover_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """A tree over the rows, and the order of rows that its nodes refer to.

    A node's centre is one of its vectors and the centre of its first child too. The other children's
    centres are each the vector farthest from those before, so no two of them are closer to each
    other than the radius that covers every child.
    """
    order = np.arange(len(vectors))

    def build(low: int, high: int, centre: np.ndarray) -> Node:
        own = vectors[order[low:high]]
        nearest = np.linalg.norm(own - centre, axis=1)
        far = float(nearest.max())
        node = Node(low, high, centre, float(np.linalg.norm(centre)), far * (1 + 1e-9) + 1e-9, [])
        if high - low <= LEAF or far == 0:
            return node
        centres, owner = [centre], np.zeros(len(own), np.int64)
        while len(centres) < _MOST_CHILDREN and nearest.max() > _SHRINK * far:
            centres.append(own[int(nearest.argmax())])
            away = np.linalg.norm(own - centres[-1], axis=1)
            owner[away < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, away)
        by_owner = np.argsort(owner, kind="stable")
        order[low:high] = order[low:high][by_owner]
        cuts = low + np.searchsorted(owner[by_owner], np.arange(len(centres) + 1))
        for k, middle in enumerate(centres):
            if cuts[k + 1] > cuts[k]:
                node.children.append(build(int(cuts[k]), int(cuts[k + 1]), middle))
        return node

    return build(0, len(vectors), vectors[0]), order


class _Best:
    """The k best scores so far of every query, in the order of the query tree."""

    def __init__(self, ids: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.floor = ids, floor
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def worst(self, node: Node) -> float:
        own = slice(node.low, node.high)
        return float(np.maximum(self.scores[own, -1], self.floor[own]).min())

    def add(self, node: Node, scores: np.ndarray, ids: np.ndarray) -> None:
        own = slice(node.low, node.high)
        least = np.maximum(self.scores[own, -1], self.floor[own])
        hits = (scores >= least[:, None]) & (ids != self.ids[own, None])
        for row in np.flatnonzero(hits.any(axis=1)).tolist():
            at = node.low + row
            score = np.concatenate((self.scores[at], scores[row, hits[row]]))
            found = np.concatenate((self.found[at], ids[hits[row]]))
            top = np.lexsort((found, -score))
            # An id counts once, with its best score.
            top = top[np.sort(np.unique(found[top], return_index=True)[1])][:self.scores.shape[1]]
            self.scores[at], self.found[at] = -np.inf, np.iinfo(np.int64).max
            self.scores[at, :len(top)], self.found[at, :len(top)] = score[top], found[top]


def search_pairs(query_tree: Node, queries: np.ndarray, tree: Node, vectors: np.ndarray, ids: np.ndarray, best: _Best) -> int:
    """Visit the node pairs that may hold better scores; returns how many leaf pairs were compared."""

    def bound(q: Node, x: Node) -> float:
        return float(q.centre @ x.centre) + q.norm * x.radius + x.norm * q.radius + q.radius * x.radius + 1e-6

    heap = [(-bound(query_tree, tree), 0, query_tree, tree)]
    pushed = compared = 0
    while heap:
        most, _, q, x = heapq.heappop(heap)
        if -most < best.worst(q):
            continue
        if not q.children and not x.children:
            best.add(q, queries[q.low:q.high] @ vectors[x.low:x.high].T, ids[x.low:x.high])
            compared += 1
            continue
        split_query = q.children and (not x.children or q.radius >= x.radius)
        for a, b in [(c, x) for c in q.children] if split_query else [(q, c) for c in x.children]:
            pushed += 1
            most = bound(a, b)
            if most >= best.worst(a):
                heapq.heappush(heap, (-most, pushed, a, b))
    return compared


def _matrix(batch: pa.RecordBatch, size: int, scale: int | None) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(batch.num_rows, size)
    return np.floor(scale * values) if scale else values


def _search_block(data: DataFrame, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, scale: int | None) -> DataFrame:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_tree, order = cover_tree(queries)
        own = queries[order]
        best = _Best(query_ids[order], k, floor[order])
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_VECTORS):
                part = batch.slice(at, BATCH_VECTORS)
                vectors = _matrix(part, queries.shape[1], scale)
                tree, places = cover_tree(vectors)
                search_pairs(query_tree, own, tree, vectors[places], part.column("vec_id").to_numpy()[places], best)
        row, column = np.nonzero(np.isfinite(best.scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.ids[row]), pa.array(best.found[row, column]), pa.array(best.scores[row, column])],
            ["query_id", "vec_id", "score"])

    return data.mapInArrow(rows, "query_id long, vec_id long, score double")


def top_products(vectors: DataFrame, is_query, k: int = 20, scale: int | None = None, id_column: str = "vec_id",
                 vector_column: str = "embedding", block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` highest inner products.

    Queries are the rows where ``is_query`` holds; a row is never its own result. Equal scores
    rank by the smaller id. With ``scale`` every component x counts as floor(scale * x). Vectors are
    compared with those of their own length, empty ones too. Rows that share an id count as one,
    with the best score of any of them. Rows with a null id, and vectors that are null or have null
    or non-finite components, take no part.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    data = vectors.where(F.col(id_column).isNotNull() & finite)
    names = [F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")]
    asked = data.where(is_query).select(*names).dropDuplicates()
    data = data.select(*names)
    blocks = []

    def search(rows: list, size: int, sample: tuple[np.ndarray, np.ndarray]) -> None:
        queries = np.array([r.vector for r in rows], np.float64).reshape(len(rows), size)
        queries = np.floor(scale * queries) if scale else queries
        ids = np.array([r.vec_id for r in rows], np.int64)
        scores = queries @ sample[1].T
        scores[ids[:, None] == sample[0]] = -np.inf
        floor = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(rows), -np.inf)
        blocks.append(_search_block(data.where(F.size("vector") == size), ids, queries, floor, k, scale))

    for size in sorted(r.size for r in asked.select(F.size("vector").alias("size")).distinct().collect()):
        first = data.where(F.size("vector") == size).orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).toArrow().combine_chunks()
        first = first.to_batches()[0]
        ids, places = np.unique(first.column("vec_id").to_numpy(), return_index=True)
        sample = ids, _matrix(first, size, scale)[places]
        rows = []
        for row in asked.where(F.size("vector") == size).toLocalIterator():
            rows.append(row)
            if len(rows) == block_queries:
                search(rows, size, sample)
                rows = []
        if rows:
            search(rows, size, sample)
    if not blocks:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = blocks[0]
    for block in blocks[1:]:
        found = found.union(block)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
