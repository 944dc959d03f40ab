"""Hard negatives for contrastive training, from exact scores in a residue number system.

Vectors hold whole numbers. Their inner products are taken as matrix products
modulo several small primes: the remainders are so small that a float32 product
is exact, whatever order it adds in. Chinese remaindering puts the signed score
together again. So the scores are exact and the work is single-precision matrix
products.

An anchor's positives are its best rows of the same label. A hard negative is a
row of another label whose score lies in a window below the positive's score:
near enough to be hard, far enough not to be a positive that lacks its label.

Anchors and vectors are dealt into blocks, and each task scores one block of
anchors against one of vectors, so memory is bounded whatever their number. The
first pass finds the positives, the second what lies in their windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterpress.llm.tables import keep

#: Vectors and anchors of a block on average.
BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 4096
#: Anchors scored at once.
ROWS = 128

#: Components multiplied at once. 256 products of remainders up to 254 stay below 2**24.
COLUMNS = 256
#: The seven largest primes below 512. Their product is below 2**63.
PRIMES = (509, 503, 499, 491, 487, 479, 467)


def primes_for(largest: int) -> tuple[int, ...]:
    """As many primes as scores from ``-largest`` to ``largest`` need."""
    product = 1
    for count, prime in enumerate(PRIMES, 1):
        product *= prime
        if product > 2 * largest:
            return PRIMES[:count]
    raise ValueError(f"scores up to {largest} are too large; use a smaller scale")


def remainders(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Remainders nearest to zero, as float32."""
    half = prime // 2
    return ((matrix + half) % prime - half).astype(np.float32)


def joined_remainders(parts: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """The signed numbers nearest to zero that leave these remainders."""
    value, product = parts[0].copy(), primes[0]
    for part, prime in zip(parts[1:], primes[1:], strict=True):
        digit = (part - value % prime) * pow(product, -1, prime) % prime
        value += digit * product
        product *= prime
    return np.where(value > product // 2, value - product, value)


class ExactProducts:
    """Inner products with the rows of ``held``, for rows of ``asked``; both hold whole numbers."""

    def __init__(self, asked: np.ndarray, held: np.ndarray):
        width = held.shape[1]
        largest = width * int(np.abs(asked).max(initial=0)) * int(np.abs(held).max(initial=0))
        self.primes = primes_for(largest)
        self.columns = [slice(a, a + COLUMNS) for a in range(0, width, COLUMNS)]
        self.asked = [remainders(asked, p) for p in self.primes]
        self.held = [remainders(held, p).T for p in self.primes]
        self.shape = (len(asked), len(held))

    def rows(self, first: int, after: int) -> np.ndarray:
        parts = []
        for prime, asked, held in zip(self.primes, self.asked, self.held, strict=True):
            total = np.zeros((min(after, self.shape[0]) - first, self.shape[1]), np.int64)
            for columns in self.columns:
                total += (asked[first:after, columns] @ held[columns]).astype(np.int64)
            parts.append(total % prime)
        return joined_remainders(parts, self.primes)


def best(scores: np.ndarray, able: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores among ``able``, equal scores by place."""
    places = np.flatnonzero(able)
    found = scores[places]
    if len(places) > k:
        near = found >= np.partition(found, -k)[-k]
        places, found = places[near], found[near]
    return places[np.argsort(-found, kind="stable")[:k]]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    rows = table.column("weights").to_pylist()
    matrix = np.zeros((len(rows), width), np.int64)
    for row, values in enumerate(rows):
        matrix[row, : len(values)] = values
    return matrix


def _width(table: pa.Table) -> int:
    return int(pa.compute.max(pa.compute.list_value_length(table.column("weights"))).as_py() or 0)


def _scored(asked: DataFrame, held: DataFrame, schema: str, pick: Callable) -> DataFrame:
    """``pick(row of asked, scores, held ids, held labels)`` gives rows, for each block of both tables."""
    anchors, vectors = asked.count(), held.count()
    blocks, shards = max(1, -(-anchors // BLOCK_ANCHORS)), max(1, -(-vectors // BLOCK_VECTORS))
    rows = ROWS

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        )

    names = [part.split()[0] for part in schema.split(", ")]

    def score(queries: pa.Table, known: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and known.num_rows:
            known = known.sort_by("vec_id")
            ids, labels = known.column("vec_id").to_numpy(), known.column("label").to_numpy()
            width = max(_width(queries), _width(known))
            products = ExactProducts(_matrix(queries, width), _matrix(known, width))
            each = queries.drop_columns(["weights"]).to_pylist()
            for first in range(0, len(each), rows):
                for row, scores in zip(each[first : first + rows], products.rows(first, first + rows), strict=True):
                    found += pick(row, scores, ids, labels)
        return pa.table({n: pa.array([r[i] for r in found], pa.int64()) for i, n in enumerate(names)})

    return (
        dealt(asked, "block", blocks, "shard", shards)
        .groupBy("block", "shard")
        .cogroup(dealt(held, "shard", shards, "block", blocks).groupBy("block", "shard"))
        .applyInArrow(score, schema)
    )


def _first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    from_percent: int = 30,
    to_percent: int = 90,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``label`` and ``weights``, an array of whole
    numbers; missing components at the end count as 0. ``anchors`` selects the rows
    that are anchors. Each gets its best ``positives`` other rows of the same
    label, and each of these the best ``negatives`` rows of other labels that score
    from ``from_percent`` to ``to_percent`` of it. Equal scores rank by smaller id.
    Rows where one of the three columns is null take no part. Rows that share an id
    count as one, that with the smallest label and weights. Pairs without a
    negative, and empty tables, give no rows.
    """
    given = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "weights", anchors.alias("anchor"))
    rows = keep(
        given.dropna(subset=["vec_id", "label", "weights"])
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "weights", "anchor")).alias("row"))
        .select("vec_id", "row.*"),
        "labelled-vectors",
    )
    held, asked = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    def alike(row: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        places = best(scores, (labels == row["label"]) & (ids != row["vec_id"]), positives)
        return [(row["vec_id"], int(ids[p]), int(scores[p])) for p in places]

    near = _scored(asked, held, "anchor_id long, positive_id long, positive_score long", alike)
    pairs = (
        _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    )

    def in_windows(row: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        other, found = labels != row["label"], []
        for pair in row["pairs"]:
            score = pair["positive_score"]
            low, high = -(-from_percent * score // 100), to_percent * score // 100
            for p in best(scores, other & (scores >= low) & (scores <= high), negatives):
                found.append((row["vec_id"], pair["positive_id"], int(ids[p]), score, int(scores[p])))
        return found

    asked = keep(asked.join(pairs, "vec_id"), "anchors-with-positives")
    found = _scored(
        asked,
        held,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
        in_windows,
    )
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
