"""Discussions as an archive page shows them: each reply below the mail it answers.

Reading a thread from top to bottom is a walk around its tree that enters every
mail, goes through all its replies, and leaves it again. Each step of the walk has
one next step, which the order of the replies gives at once: from a mail to its
first reply, from the last reply back to the mail, from a reply to the one after it.
A mail's place is then the number of mails still to be entered until the walk ends,
and its depth the number still to be left without being entered.

Both are summed by pointer jumping: every round adds the sums of the step pointed to
and takes over its pointer, so the rounds grow with the logarithm of the largest
thread, however deep or wide it is. No two steps share a next step, so no join key of
a round is hot, even where most mails answer the same one. Mails on a reply cycle
walk in circles and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from letterpress.functions.mail import parse_mail_timestamp
from letterpress.session import fresh_path, keep, remove_folder

#: ``monotonically_increasing_id`` counts the rows of a task in this many bits.
ROW_BITS = 33


def _parents(mails: DataFrame) -> DataFrame:
    """``(id, sent, parent)`` per distinct mail id; ids that answer no other archived mail have no parent."""
    ids = mails.groupBy(F.col("message_id").alias("id")).agg(F.min(parse_mail_timestamp("sent_at")).alias("sent"))
    links = mails.where("reply_to <> message_id").select(F.col("message_id").alias("id"), "reply_to")
    known = links.join(ids.select(F.col("id").alias("reply_to")), "reply_to", "left_semi")
    return ids.join(known.groupBy("id").agg(F.min("reply_to").alias("parent")), "id", "left")


def _sorted_replies(mails: DataFrame) -> DataFrame:
    """``(id, parent, place)``: ``place`` sorts the replies to a mail by time, then id.

    The sort is over ranges of all replies, so many replies to one mail share the work
    of several tasks. Places are written down, since a second sort may cut elsewhere.
    """
    order = [F.col("parent"), F.col("sent").asc_nulls_last(), F.col("id")]
    placed = _parents(mails).repartitionByRange(*order).sortWithinPartitions(*order)
    return keep(placed.select("id", "parent", F.monotonically_increasing_id().alias("place")), "sorted-replies")


def _with_next(placed: DataFrame) -> DataFrame:
    """Adds ``next``, the place of the next reply to the same mail."""
    placed = placed.withColumn("task", F.shiftright("place", ROW_BITS))
    row = F.struct("place", "parent")
    # One row per task of the sort: what follows a task's last reply is the first of the next task.
    tasks = placed.groupBy("task").agg(F.min(row).alias("first"))
    behind = tasks.select("task", F.lead("first").over(Window.orderBy("task")).alias("behind"))
    follower = F.coalesce(F.lead(row).over(Window.partitionBy("task").orderBy("place")), F.col("behind"))
    return placed.join(F.broadcast(behind), "task").withColumn("follower", follower).select(
        "id", "parent", "place",
        F.when(F.col("follower.parent") == F.col("parent"), F.col("follower.place")).alias("next"),
    )


def _enter(place: Column | str) -> Column:
    return F.col(place) * 2


def _leave(place: Column | str) -> Column:
    return F.col(place) * 2 + 1


def _steps(placed: DataFrame) -> DataFrame:
    """``(at, next, last, mails, levels)``: every step of the walks; only leaving a root has no next."""
    families = placed.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.min("place").alias("first_reply"), F.max("place").alias("last_reply")
    )
    mails = placed.join(families, "id", "left")

    def step(at: Column, to: Column) -> Column:
        return F.struct(at.alias("at"), to.alias("next"))

    none = F.lit(None).cast("long")
    inner = mails.select(F.explode(F.array(
        step(_enter("place"), F.coalesce(_enter("first_reply"), _leave("place"))),
        step(_leave("last_reply"), _leave("place")),
        step(F.when(F.col("parent").isNull(), _leave("place")), none),
    )).alias("step"))
    across = _with_next(placed).where("next is not null").select(step(_leave("place"), _enter("next")).alias("step"))
    entering = F.col("at") % 2 == 0
    return inner.union(across).select("step.*").where("at is not null").select(
        "at", "next", F.col("at").alias("last"),
        F.when(entering, 1).otherwise(0).cast("long").alias("mails"),
        F.when(entering, 1).otherwise(-1).cast("long").alias("levels"),
    )


def _summed(steps: DataFrame) -> DataFrame:
    """``steps`` with ``mails`` and ``levels`` summed to the end of the walk, and its ``last`` step."""
    spark = steps.sparkSession
    former, waiting = None, None
    while True:
        seen, out = Observation(), fresh_path(spark, "thread-steps")
        steps.observe(seen, F.count_if(F.col("next").isNotNull()).alias("open")).write.parquet(out)
        state, left = spark.read.schema(steps.schema).parquet(out), seen.get["open"]
        if former:
            remove_folder(spark, former)
        # Each round ends some walk's open steps until only circles are left.
        if not left or left == waiting:
            return state.where("next is null")
        former, waiting = out, left
        a, b = state.where("next is not null").alias("a"), state.alias("b")
        jumped = a.join(b, F.col("a.next") == F.col("b.at")).select(
            "a.at", "b.next", "b.last", *[(F.col(f"a.{c}") + F.col(f"b.{c}")).alias(c) for c in ("mails", "levels")]
        )
        steps = state.where("next is null").union(jumped)


def mail_thread_view(mails: DataFrame) -> DataFrame:
    """``(message_id, root_id, depth, position)`` per distinct mail id.

    A mail answers the smallest ``reply_to`` among its rows that names another
    archived mail. ``position`` counts a thread's mails from 1 in reading order:
    everything below a mail follows it at once, and replies to the same mail come by
    the earliest valid time of their rows, those without one last, then by id. Mails
    on or below a reply cycle have no thread and are left out.
    """
    placed = _sorted_replies(mails)
    entered = _summed(_steps(placed)).where("at % 2 = 0").withColumn("place", F.shiftright("at", 1))
    found = entered.join(placed, "place")
    roots = found.where("parent is null").select("last", F.col("id").alias("root_id"), F.col("mails").alias("size"))
    return found.join(roots, "last").select(
        F.col("id").alias("message_id"),
        "root_id",
        (-F.col("levels")).alias("depth"),
        (F.col("size") - F.col("mails") + 1).alias("position"),
    )


# Check SQL (DuckDB) over a ``mails`` view, used by the tests: walk down from the roots
# and sort by the path of times and ids.
MAIL_THREAD_VIEW_SQL = r"""
WITH RECURSIVE
ids AS (SELECT message_id AS id,
               min(sent_at) FILTER (regexp_full_match(sent_at, '\d{4}-\d\d-\d\d-\d\d:\d\d:\d\d')
                 AND try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') IS NOT NULL) AS sent
        FROM mails GROUP BY message_id),
par AS (SELECT m.message_id AS id, min(m.reply_to) AS parent
        FROM mails m JOIN ids i ON m.reply_to = i.id WHERE m.reply_to <> m.message_id GROUP BY m.message_id),
nodes AS (SELECT i.id, p.parent, coalesce(i.sent, '~') || ' ' || i.id AS sort_key FROM ids i LEFT JOIN par p USING (id)),
walk(id, root_id, depth, path) AS (
  SELECT id, id, CAST(0 AS BIGINT), [sort_key] FROM nodes WHERE parent IS NULL
  UNION ALL
  SELECT n.id, w.root_id, w.depth + 1, list_append(w.path, n.sort_key) FROM walk w JOIN nodes n ON n.parent = w.id)
SELECT id AS message_id, root_id, depth, row_number() OVER (PARTITION BY root_id ORDER BY path) AS position FROM walk
"""
