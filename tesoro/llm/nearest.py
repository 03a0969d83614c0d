"""Exact top-k search by inner product with dual cover trees.

Queries and candidates are each kept in a tree of balls: a node has a centre
and the radius that covers all its points, and its children's centres lie apart
from each other. No candidate in a node can score more with a query in another
than their centres' product plus what both radii allow; if that is below the
worst k-th score of the query node, the pair of nodes is skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 5
#: Points in a leaf, and children of a node at most.
LEAF, FANOUT = 256, 8
#: About how many vectors a task holds of each side.
BLOCK = 8192


class Node:
    """A ball around some of the points: ``at`` has their positions."""

    def __init__(self, points: np.ndarray, at: np.ndarray):
        self.at, self.centre = at, points[at].mean(0)
        far = np.linalg.norm(points[at] - self.centre, axis=1)
        self.radius, self.norm = float(far.max()), float(np.linalg.norm(self.centre))
        self.children: list[Node] = []
        if len(at) > LEAF and self.radius > 0:
            # Centres are taken farthest first until they cover the node at half its radius.
            nearest = np.full(len(at), np.inf)
            owner = np.zeros(len(at), int)
            pick = int(np.argmax(far))
            for n in range(FANOUT):
                gap = np.linalg.norm(points[at] - points[at[pick]], axis=1)
                owner[gap < nearest] = n
                nearest = np.minimum(nearest, gap)
                pick = int(np.argmax(nearest))
                if nearest[pick] <= self.radius / 2:
                    break
            self.children = [Node(points, at[owner == n]) for n in np.unique(owner)]

    def most(self, other: Node) -> float:
        """No product of a point here and one there is larger."""
        bound = self.centre @ other.centre + self.norm * other.radius + other.norm * self.radius + self.radius * other.radius
        return float(bound) + 1e-6 * (1 + abs(float(bound)))


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` best scores and their ids, ties to smaller ids; -inf where there are fewer.

    A point with the query's own id is no candidate.
    """
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    root, top = Node(points, np.arange(len(points))), Node(queries, np.arange(len(queries)))
    stack = [(top.most(root), top, root)]
    while stack:
        most, q, p = stack.pop()
        if most < scores[q.at, -1].min():
            continue
        if q.children or p.children:
            if q.children and (not p.children or q.radius >= p.radius):
                pairs = [(child, p) for child in q.children]
            else:
                pairs = [(q, child) for child in p.children]
            stack += sorted(((a.most(b), a, b) for a, b in pairs), key=lambda pair: pair[0])
            continue
        for start in range(0, len(p.at), LEAF):  # equal points share a leaf, however many
            at = p.at[start : start + LEAF]
            new = queries[q.at] @ points[at].T
            new[query_ids[q.at][:, None] == ids[at]] = -np.inf
            better = np.flatnonzero(new.max(1) >= scores[q.at, -1])
            if len(better):
                rows = q.at[better]
                both = np.hstack([scores[rows], new[better]])
                names = np.hstack([found[rows], np.broadcast_to(ids[at], (len(rows), len(at)))])
                order = np.lexsort((names, -both), axis=1)[:, :k]
                scores[rows], found[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
    return scores, found


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """Vectors scaled to whole numbers as bytes; those with null or non-finite components are left out."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if vec_id is not None and vector.is_valid and not vector.values.null_count:
                    x = np.floor(256 * vector.values.to_numpy(zero_copy_only=False).astype(float))
                    if np.isfinite(x).all():
                        rows.append((vec_id, len(x), x.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary()))], ["vec_id", "size", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(scale, "vec_id long, size int, vector binary")


def top_products(vectors: DataFrame, is_query: str, k: int = K) -> DataFrame:
    """For each vector that meets the condition ``is_query``, the ``k`` others with the largest inner products.

    A component x counts as floor(256 * x). The result has ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Vectors
    that are null or have null or non-finite components take no part, and only
    vectors of equal length are compared. Both sides are dealt to blocks, each
    pair of blocks is searched by a task of its own, and the best are merged.
    """
    numbers = _whole_numbers(vectors)
    total, asked = numbers.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asked // BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    points = numbers.withColumns({"block": deal(blocks), "query_block": every(query_blocks)})
    queries = numbers.where(is_query).withColumns({"query_block": deal(query_blocks), "block": every(blocks)})
    names = ["query_id", "vec_id", "score"]

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        def side(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return np.array([np.frombuffer(v, float) for v in table["vector"].to_pylist()]), table["vec_id"].to_numpy()

        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        (asked, query_ids), (held, ids) = side(left), side(right)
        scores, found = search(asked, query_ids, held, ids, k)
        there = np.isfinite(scores)
        return pa.table([pa.array(np.repeat(query_ids, k)[there.ravel()]), pa.array(found[there]), pa.array(scores[there].astype(np.int64))], names)

    keys = ["size", "query_block", "block"]
    found = queries.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
