"""Reply threads: the root and depth of every mail id, by pointer jumping.

Each mail id points to its parent: the smallest ``reply_to`` among its rows
that names an archived id. Ids with no such parent are thread roots, at
depth 0. Every round replaces each pointer by the pointer of the id it
points to and adds the distances, so the number of rounds grows with the
logarithm of the thread depth, not the depth. Ids whose pointers never
reach a root lie on or below a reply cycle (a mail replying to itself, or
reused ids replying to each other); they get no root and no depth.

Each round is one self-join on the pointer, written to the session's shared
folder before the next round reads it, so the lineage stays one round long
and a lost executor costs one round at most. The number of ids still
jumping is counted while a round is written; rounds stop when it reaches
zero or stops falling. A thread root that most ids point to is a hot join
key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from letterpress.session import fresh_path


def _parents(mails: DataFrame) -> DataFrame:
    ids = mails.select(F.col("message_id").alias("id")).distinct()
    links = mails.select(F.col("message_id").alias("id"), F.col("reply_to").alias("parent")).where(
        F.col("parent").isNotNull()
    )
    known = links.join(ids.withColumnRenamed("id", "parent"), "parent", "left_semi")
    parent = known.groupBy("id").agg(F.min("parent").alias("parent"))
    return ids.join(parent, "id", "left")


def reply_threads(mails: DataFrame) -> DataFrame:
    """``(message_id, thread_root, depth)`` per distinct mail id.

    Ids that reach a root are set aside in the round they do, and only the
    others are joined again.
    """
    spark: SparkSession = mails.sparkSession
    start = _parents(mails).select(
        "id",
        F.coalesce("parent", "id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    state, waiting = _write_round(spark, start)
    finished, jumping = state.where("done"), state.where("not done")
    while waiting:
        a, b = jumping.alias("a"), finished.union(jumping).alias("b")
        jumped = a.join(b, F.col("a.anc") == F.col("b.id")).select(
            F.col("a.id").alias("id"),
            F.col("b.anc").alias("anc"),
            (F.col("a.dist") + F.col("b.dist")).alias("dist"),
            F.col("b.done").alias("done"),
        )
        state, left = _write_round(spark, jumped)
        finished, jumping = finished.union(state.where("done")), state.where("not done")
        if left == waiting:
            break
        waiting = left
    return finished.union(jumping).select(
        F.col("id").alias("message_id"),
        F.when(F.col("done"), F.col("anc")).alias("thread_root"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
    )


def _write_round(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, int]:
    """Keep a round's ids in the shared folder; also how many are still jumping."""
    seen = Observation()
    out = fresh_path(spark, "reply-threads-round")
    df.observe(seen, F.count_if(~F.col("done")).alias("jumping")).write.parquet(out)
    return spark.read.schema(df.schema).parquet(out), seen.get["jumping"]


# Check SQL (DuckDB) over a ``mails`` view, used by the tests: walk up from
# every id, remembering the ids passed, and stop at a root or on a revisit.
REPLY_THREADS_SQL = """
WITH RECURSIVE
ids AS (SELECT DISTINCT message_id AS id FROM mails),
par AS (SELECT m.message_id AS id, min(m.reply_to) AS parent
        FROM mails m JOIN ids i ON m.reply_to = i.id GROUP BY m.message_id),
walk(id, cur, depth, seen) AS (
  SELECT id, id, 0, [id] FROM ids
  UNION ALL
  SELECT w.id, p.parent, w.depth + 1, list_append(w.seen, p.parent)
  FROM walk w JOIN par p ON p.id = w.cur
  WHERE NOT list_contains(w.seen, p.parent)),
last AS (SELECT id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY id)
SELECT l.id AS message_id,
       CASE WHEN p.id IS NULL THEN l.cur END AS thread_root,
       CASE WHEN p.id IS NULL THEN CAST(l.depth AS BIGINT) END AS depth
FROM last l LEFT JOIN par p ON p.id = l.cur
"""
