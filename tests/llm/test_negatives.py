"""Hard negatives and the exact products behind them, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from letterpress.llm import negatives

SCHEMA = "vec_id long, label int, weights array<long>, anchor_id string, block int"


def expected(rows, positives, count):
    """All pairs in plain Python; ``rows`` are (id, label, weights)."""
    found = set()
    for anchor, label, weights in rows:
        if anchor % 3:
            continue
        scores = {i: sum(a * b for a, b in zip(weights, w)) for i, _, w in rows}
        labels = {i: other for i, other, _ in rows}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == label and i != anchor][:positives]:
            able = [i for i in order if labels[i] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            for rank, i in enumerate(able[:count], 1):
                found.add((anchor, p, rank, i, scores[p], scores[i]))
    return found


def test_negatives_match_all_pairs_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(negatives, "ROWS", 7)
    rng = np.random.default_rng(5)
    # Few distinct values, so many scores tie; some vectors are shorter.
    rows = [(i, int(rng.integers(3)), rng.integers(-3, 9, 6 - i % 2).tolist()) for i in range(200)]
    odd = [(900, None, [1]), (903, 1, None), (None, 1, [1]), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    got = negatives.hard_negatives(table, F.expr("vec_id % 3 = 0"), positives=3, negatives=4)
    assert {tuple(r) for r in got.collect()} == expected(rows, 3, 4)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size, width", [(3, 5), (200, 64), (200, 700), (2**20, 300), (2**26, 40)])
def test_products_are_exact_whatever_the_size_of_the_numbers(size, width):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size, (rows, width), endpoint=True) for rows in (9, 30))
    a[0], b[0], b[1] = size, size, -size
    products = negatives.ExactProducts(a, b)
    got = np.concatenate([products.rows(0, 5), products.rows(5, 10)])
    assert (got == a @ b.T).all()


def test_scores_beyond_the_primes_are_refused():
    with pytest.raises(ValueError, match="too large"):
        negatives.primes_for(2**62)
