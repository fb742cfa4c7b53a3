"""Nearest vectors by inner product, with a vantage-point tree for every shard.

Vectors are spread over shards by id. A shard's tree splits its vectors again and again by their
distance to a vantage point, half inside the median distance and half outside. A query skips a
half if the triangle inequality shows that nothing there can be nearer than its k-th best so far.
``factor`` relaxes that test: 1 keeps the search exact, and smaller factors skip halves that come
only slightly too close, for less work and some loss.

Largest inner product becomes smallest distance when each vector gets one more component that
brings all of them to the same length, and queries get zero there.

Vectors that are null or zero, or hold a null or non-finite component, take no part; nor do rows
without an id. Of rows that repeat an id, the smallest vector counts. Equal vectors are one point
of the tree that carries their ids. Vectors of differing lengths are an error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import staged

SHARD_ROWS = 16_384
LEAF_ROWS = 256
#: Queries that one task holds, and that it searches for together.
TASK_QUERIES, QUERY_BLOCK = 65_536, 512
#: Inner products this close, in relation to the lengths, are compared exactly.
SLACK = 1e-9


class VantageTree:
    """A vantage-point tree over unit-free points; a leaf is searched in full."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.inner, self.outer = rows, None, None
        if len(rows) <= LEAF_ROWS:
            return
        self.vantage = points[rows[len(rows) // 2]]
        distance = np.sqrt(np.maximum(((points[rows] - self.vantage) ** 2).sum(axis=1), 0))
        self.radius = float(np.median(distance))
        inside = distance <= self.radius
        if inside.all():
            return
        self.inner = VantageTree(points, rows[inside])
        self.outer = VantageTree(points, rows[~inside])


class Search:
    """The k best points of each query so far, in terms of inner products."""

    def __init__(self, points: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.points, self.queries, self.factor = points, queries, factor
        self.best = np.full((len(queries), k), -np.inf)
        self.hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.lengths = (queries ** 2).sum(axis=1) + (points[0] ** 2).sum()
        self.slack = SLACK * self.lengths

    def visit(self, tree: VantageTree, active: np.ndarray, nearest_only: bool = False) -> None:
        """Searches ``tree`` for the active queries; ``nearest_only`` goes down to one leaf each,
        which gives the later full search a good bound from the start."""
        if not len(active):
            return
        if tree.inner is None:
            scores = self.queries[active] @ self.points[tree.rows].T
            if nearest_only:
                merged = np.concatenate([self.best[active], scores], axis=1)
                k = self.best.shape[1]
                self.best[active] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
                return
            query, row = np.nonzero(
                scores >= (self.best[active].min(axis=1) - self.slack[active])[:, None])
            self.hits.append((active[query], tree.rows[row], scores[query, row]))
            return
        gap = np.sqrt(((self.queries[active] - tree.vantage) ** 2).sum(axis=1)) - tree.radius
        if nearest_only:
            self.visit(tree.inner, active[gap <= 0], True)
            self.visit(tree.outer, active[gap > 0], True)
            return
        worst = self.lengths[active] - 2 * self.best[active].min(axis=1)
        reach = np.sqrt(np.maximum(worst, 0)) * self.factor + 1e-6
        self.visit(tree.inner, active[gap <= reach])
        self.visit(tree.outer, active[gap >= -reach])


def _search_shard(k: int, factor: float, longest: float):
    def search(keys: tuple, vectors: pa.Table, blocks: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if vectors.num_rows and blocks.num_rows:
            order = np.argsort(ids := vectors["vec_id"].to_numpy(), kind="stable")
            ids = ids[order]
            raw = np.stack(vectors["vector"].to_numpy())[order].astype(np.float64)
            # The k + 1 smallest ids of a vector are enough: equal vectors have equal scores.
            distinct, which = np.unique(raw, axis=0, return_inverse=True)
            members = np.argsort(which.ravel(), kind="stable")
            starts = np.searchsorted(which.ravel()[members], np.arange(len(distinct) + 1))
            missing = np.maximum(longest ** 2 - (distinct ** 2).sum(axis=1), 0)
            points = np.column_stack([distinct, np.sqrt(missing)])
            tree = VantageTree(points, np.arange(len(points)))
            query_ids = blocks["vec_id"].to_numpy()
            queries = np.stack(blocks["vector"].to_numpy()).astype(np.float64)
            for at in range(0, len(query_ids), QUERY_BLOCK):
                block, own = queries[at:at + QUERY_BLOCK], query_ids[at:at + QUERY_BLOCK]
                found = Search(points, np.column_stack([block, np.zeros(len(block))]), k + 1,
                               factor)
                everyone = np.arange(len(block))
                found.visit(tree, everyone, nearest_only=True)
                found.visit(tree, everyone)
                query, point, score = map(np.concatenate, zip(*found.hits))
                order = np.lexsort((-score, query))
                query, point, score = query[order], point[order], score[order]
                begin = np.searchsorted(query, everyone)
                bound = score[np.minimum(begin + k, np.searchsorted(query, everyone, "right") - 1)]
                near = score >= (bound - found.slack)[query]
                query, point = query[near], point[near]
                copies = np.minimum(np.diff(starts)[point], k + 1)
                within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                ids_at = np.repeat(starts[point], copies) + within
                query, point = np.repeat(query, copies), np.repeat(point, copies)
                exact = np.zeros(len(query))
                for axis in range(raw.shape[1]):  # in order, so that equal vectors score the same
                    exact += block[query, axis] * distinct[point, axis]
                vec_id = ids[members[ids_at]]
                order = np.lexsort((vec_id, -exact, query))
                order = order[vec_id[order] != own[query[order]]]
                rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order = order[rank < k]
                for column, values in zip(out, (own[query[order]], vec_id[order], exact[order])):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(
            out, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])
    return search


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0,
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product with each query,
    the query's own row excluded. ``vectors`` has vec_id and embedding; ``is_query`` is a condition
    on vec_id. Ties go to the smaller vec_id."""
    rows = staged(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
                  .filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
                  .groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    count, longest = rows.agg(F.count("*"), F.sqrt(F.max(square))).first()
    shards = max(1, -(-count // shard_rows))
    queries = rows.filter(is_query)
    blocks = max(1, -(-queries.count() // TASK_QUERIES))

    def spread(over: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(over)).cast("int")

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    by_shard = rows.withColumn("shard", spread(shards)).withColumn("block", each(blocks))
    by_block = queries.withColumn("shard", each(shards)).withColumn("block", spread(blocks))
    found = (by_shard.groupBy("shard", "block").cogroup(by_block.groupBy("shard", "block"))
             .applyInArrow(_search_shard(k, factor, longest or 0.0),
                           "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
