"""Exact top-k inner products by MaxScore.

Every component of a vector is a term with a weight. In each shard of the
vectors, the least and the largest contribution of every query term are known.
The weakest terms, which together cannot lift a vector to the k-th best score
so far, are not essential: only the others are added up for all vectors, and the
weak ones are probed, strongest first, for the vectors that can still compete.
The bar rises as results come in, so ever more terms are not essential. The
shards' best are merged at the end. The result is exact.

A few queries are scored together, each with its own split of the terms, so that
adding up is a product of matrices. Terms and vectors that none of them needs are not read.

Queries and vectors are dealt into blocks by hash; each task scores one block of
queries against one shard, so memory is bounded whatever the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letterpress.llm.tables import keep, read_table

#: Vectors of a shard, and queries of a block, on average.
SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
#: Queries that a task scores together: enough for fast products, few enough that their scores take little memory.
QUERIES_AT_ONCE = 32

BEST = "query_id long, vec_id long, score long"


class Shard:
    """Postings of one shard: a row of weights per term, vectors in id order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.most = self.postings.max(axis=1)
        self.least = self.postings.min(axis=1)
        self.weights_read = 0

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k vectors that score highest, equal scores by smaller id."""
        return self.best_of_each(np.array([query_id]), query[None], k)[1:]

    def best_of_each(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best vectors of every query: the query's row, the vector's id and the score."""
        sides = queries * self.least, queries * self.most
        low = np.minimum(*sides)
        bounds = np.maximum(*sides) - low
        terms = np.argsort(bounds, axis=1, kind="stable")
        strength = np.argsort(terms, axis=1)
        # What the weakest terms, by their number, add at most to the least score a vector can have.
        reach = np.pad(np.cumsum(np.take_along_axis(bounds, terms, axis=1), axis=1), ((0, 0), (1, 0)))
        # Until the end, scores are those above the least possible one.
        asked, rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.postings.dtype)
        first, size = 0, 8 * k
        while first < len(self.ids):
            found = np.bincount(asked, minlength=len(queries))
            # Vectors come by rising id, so one that only reaches the k-th best score is too late.
            bar = np.full((len(queries), 1), -1, self.postings.dtype)
            bar[found == k, 0] = scores[np.cumsum(found)[found == k] - 1]
            weak = np.maximum(0, (reach <= bar).sum(axis=1, keepdims=True) - 1)
            if (weak == queries.shape[1]).all() and queries.shape[1]:
                break  # all terms together lift no vector above the bars
            vectors = np.arange(first, min(first + size, len(self.ids)))
            sums = self._added(queries, low, strength >= weak, vectors)
            while (rest := np.take_along_axis(reach, weak, axis=1)).any():
                able = (sums + rest > bar).any(axis=0)
                vectors, sums = vectors[able], sums[:, able]
                # The strongest terms, until half of the reach is left, or all terms if most vectors still compete.
                aim = rest / 2 if 2 * len(vectors) < len(able) else 0
                weaker = (reach <= aim).sum(axis=1, keepdims=True) - 1
                sums += self._added(queries, low, (strength >= weaker) & (strength < weak), vectors)
                weak = weaker
            query, column = np.nonzero(sums > bar)
            other = self.ids[vectors[column]] != query_ids[query]
            query, column = query[other], column[other]
            asked, rows = np.concatenate([asked, query]), np.concatenate([rows, vectors[column]])
            scores = np.concatenate([scores, sums[query, column]])
            order = np.lexsort((rows, -scores, asked))
            order = order[np.arange(len(order)) - np.searchsorted(asked[order], asked[order]) < k]
            asked, rows, scores = asked[order], rows[order], scores[order]
            first, size = first + size, 2 * size
        return asked, self.ids[rows], scores + low.sum(axis=1)[asked]

    def _added(self, queries: np.ndarray, low: np.ndarray, chosen: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """What each query's chosen terms add to the least score of the vectors."""
        terms = np.flatnonzero(chosen.any(axis=0))
        weights = self.postings[terms[:, None], vectors]
        self.weights_read += weights.size
        return (queries * chosen)[:, terms] @ weights - (low * chosen).sum(axis=1, keepdims=True)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    lists = table.column("weights").combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(lists)), sizes)
    matrix[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    # Whole numbers are exact in float64 below 2**53, and much faster there.
    return matrix


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_vectors: int = SHARD_VECTORS,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k highest inner products.

    Both tables have ``vec_id`` and ``weights``, an array of whole numbers; missing
    components at the end count as 0. A query is never its own result. Equal
    scores rank by smaller id. Fewer than k other vectors give as many rows.
    """
    shards = max(1, -(-vectors.count() // shard_vectors))
    blocks = max(1, -(-queries.count() // query_block))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select(
            "vec_id",
            "weights",
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
            F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other),
        )

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[], [], []]
        if asked.num_rows and held.num_rows:
            width = max(
                int(np.diff(t.column("weights").combine_chunks().offsets.to_numpy()).max())
                for t in (asked, held)
            )
            questions, known = _matrix(asked, width), _matrix(held, width)
            largest = float(np.abs(questions).max(initial=0)) * float(np.abs(known).max(initial=0))
            if 4 * largest * max(1, width) < 2**53:
                questions, known = questions.astype(float), known.astype(float)
            shard = Shard(held.column("vec_id").to_numpy(), known)
            query_ids = np.array(asked.column("vec_id").to_pylist())
            for first in range(0, len(query_ids), QUERIES_AT_ONCE):
                some = slice(first, first + QUERIES_AT_ONCE)
                rows, ids, scores = shard.best_of_each(query_ids[some], questions[some], k)
                for column, values in zip(columns, (query_ids[some][rows], ids, scores), strict=True):
                    column.append(values.astype(np.int64))
        none = np.zeros(0, np.int64)
        return pa.table(
            {n: np.concatenate([none, *c]) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)}
        )

    best = (
        dealt(queries, "block", blocks, "shard", shards)
        .groupBy("block", "shard")
        .cogroup(dealt(vectors, "shard", shards, "block", blocks).groupBy("block", "shard"))
        .applyInArrow(score, BEST)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def whole_weights(embedding: str = "embedding", scale: int = 64):
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    value = F.col(embedding)
    finite = F.forall(
        value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    return F.when(
        finite, F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = keep(
        read_table(spark, tables_dir, "embeddings")
        .select("vec_id", whole_weights().alias("weights"))
        .where("weights is not null"),
        "whole-vectors",
    )
    return top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)
