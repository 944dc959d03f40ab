"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from letterpress.session import fresh_path


def _keep(df: DataFrame) -> DataFrame:
    out = fresh_path(df.sparkSession, "graph")
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` with columns ``a`` and ``b``.

    The component is its smallest id; ids that only link to themselves are left
    out. Large-star and small-star steps alternate until the edges stop
    changing, which takes a number of rounds that grows with the logarithm of
    the ids. Each round is a few grouped minima and joins, so a hub with very
    many neighbours is folded before it is shuffled, and is written to the
    shared folder, so a lost executor costs one round at most.
    """
    links = _keep(edges.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = (
            small.select("a", F.col("m").alias("b"))
            .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct()
        )
        seen = Observation()
        links = _keep(small.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")))
        now = (seen.get["n"], seen.get["x"])
        if now == before:
            break
        before = now
    pairs = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return pairs.union(links.select("b", "b").distinct())
