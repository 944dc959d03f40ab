"""The people of a mail archive, judged by who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from letterpress.functions.mail import extract_sender_email
from letterpress.operators.joins import reply_pair_counts
from letterpress.session import fresh_path, keep, remove_folder

#: Part of an address's standing that it passes on to those it replies to.
PASSED_ON = 0.85
#: Greatest relative error of a score.
TOLERANCE = 0.002
#: Rounds of passing standing on between two writes.
ROUNDS_PER_WRITE = 4


def mail_author_rank(mails: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """``(email, score)``: whose mails draw replies, weighted by the standing of those who reply.

    Each address passes ``passed_on`` of its score on to the addresses it replied
    to, in proportion to its replies; the rest, and the scores of those who never
    replied, are shared out equally. Scores add up to 1. Addresses that neither
    replied nor were replied to have no row.

    What is shared out equally is the same for all, so scores are in proportion to
    ``1 + p + p² + …``, summed over all chains of replies that lead to an address. The terms
    are added round by round. Once a term is within ``tolerance`` of 0 for every
    address, all later ones together are within ``tolerance`` times the total, so the
    rounds stop. After the first few, terms shrink by about the same factor, so the
    rest of the series is added at once and the next rounds correct what that left over.

    Every few rounds are written to the shared folder and the ones before removed. A
    round is one join with the reply pairs and one grouped sum with a partial sum in each
    task, so an address that draws a third of all replies is folded first.
    """
    spark = mails.sparkSession
    pairs = keep(reply_pair_counts(mails), "reply-pairs")
    replies = pairs.groupBy("reply_email").agg(F.sum("reply_count").alias("replies"))
    shares = keep(
        pairs.join(replies, "reply_email").select(
            F.col("reply_email").alias("email"),
            F.col("parent_email").alias("to"),
            (F.lit(passed_on) * F.col("reply_count") / F.col("replies")).alias("share"),
        ),
        "reply-shares",
    )
    people = pairs.select(F.explode(F.array("parent_email", "reply_email")).alias("email")).distinct()
    one, none = F.lit(1.0), F.lit(0.0)
    state, folder = people.select("email", one.alias("total"), one.alias("term"), none.alias("last")), None
    ahead, is_series = 0.0, True
    while True:
        for _ in range(ROUNDS_PER_WRITE):
            moved = state.join(shares, "email").select(
                F.col("to").alias("email"), (F.lit(1 + ahead) * F.col("term") * F.col("share")).alias("term")
            )
            state = (
                state.select("email", "total", (F.lit(-ahead) * F.col("term")).alias("term"), F.col("term").alias("last"))
                .union(moved.select("email", "term", "term", none))
                .groupBy("email")
                .agg(F.sum("total").alias("total"), F.sum("term").alias("term"), F.sum("last").alias("last"))
            )
            ahead = 0.0
        seen, before, folder = Observation(), folder, fresh_path(spark, "author-rank")
        schema = state.schema
        state.observe(
            seen,
            F.max(F.abs("term")).alias("largest"),
            *[F.sum(c).alias(c) for c in ("total", "term", "last")],
        ).write.parquet(folder)
        state = spark.read.schema(schema).parquet(folder)
        if before:
            remove_folder(spark, before)
        found = seen.get
        if (found["largest"] or 0) < tolerance:
            return state.select("email", (F.col("total") / F.lit(found["total"])).alias("score"))
        if is_series:
            ahead, is_series = found["term"] / (found["last"] - found["term"]), False


def reply_triangles(mails: DataFrame) -> DataFrame:
    """``(email, correspondent_count, triangle_count, closeness)``: how close-knit a person's circle is.

    Two addresses correspond when one replied to the other. A triangle is a pair of
    correspondents who also correspond with each other; ``closeness`` is their
    share of all pairs, null for a single correspondent.

    Every link is pointed at the address with more correspondents. Then even a hub
    that writes to everyone points at few others, at most about the square root of
    twice the number of links, and only pairs of links from one address are tried.
    """
    sender = extract_sender_email("sender")
    written = mails.select("message_id", sender.alias("one")).dropna().distinct()
    replied = mails.select(F.col("reply_to").alias("message_id"), sender.alias("other")).dropna().distinct()
    links = keep(
        written.join(replied, "message_id")
        .where("one <> other")
        .select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
        .distinct(),
        "correspondents",
    )
    degree = links.select(F.explode(F.array("one", "other")).alias("email")).groupBy("email").agg(
        F.count("*").alias("correspondent_count")
    )
    degree = keep(degree, "correspondent-counts")
    rank = F.struct("correspondent_count", "email")
    ends = (
        links.join(degree.select(F.col("email").alias("one"), rank.alias("a")), "one")
        .join(degree.select(F.col("email").alias("other"), rank.alias("b")), "other")
        .select(F.least("a", "b").alias("few"), F.greatest("a", "b").alias("many"))
    )
    arcs = keep(ends.select(F.col("few.email").alias("few"), "many"), "correspondent-arcs")
    second = arcs.withColumnRenamed("many", "more")
    closing = arcs.select(F.col("few").alias("near"), F.col("many.email").alias("far"))
    triangles = (
        arcs.join(second, "few")
        .where("many < more")
        .select("few", F.col("many.email").alias("near"), F.col("more.email").alias("far"))
        .join(closing, ["near", "far"])
        .select(F.explode(F.array("few", "near", "far")).alias("email"))
        .groupBy("email")
        .agg(F.count("*").alias("triangle_count"))
    )
    n = F.col("correspondent_count")
    return degree.join(triangles, "email", "left").select(
        "email",
        "correspondent_count",
        F.coalesce("triangle_count", F.lit(0).cast("long")).alias("triangle_count"),
        F.when(n > 1, F.coalesce("triangle_count", F.lit(0)) / (n * (n - 1) / 2)).alias("closeness"),
    )


# Check SQL (DuckDB) over a ``mails`` view, used by the tests: every pair of correspondents is tried.
REPLY_TRIANGLES_SQL = """
WITH senders AS (
  SELECT message_id, reply_to, substr(sender, strpos(sender, '<') + 1) AS rest,
         CASE WHEN strpos(rest, '>') > 0 THEN substr(rest, 1, strpos(rest, '>') - 1) END AS email
  FROM mails),
half AS (
  SELECT DISTINCT p.email AS a, r.email AS b
  FROM senders p JOIN senders r ON r.reply_to = p.message_id WHERE p.email <> r.email),
links AS (SELECT a, b FROM half UNION SELECT b, a FROM half),
counts AS (SELECT a AS email, count(*) AS n FROM links GROUP BY a),
triangles AS (
  SELECT x.a AS email, count(*) AS n
  FROM links x JOIN links y ON y.a = x.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a)
SELECT c.email, c.n AS correspondent_count, coalesce(t.n, 0) AS triangle_count,
       CASE WHEN c.n > 1 THEN coalesce(t.n, 0) / (c.n * (c.n - 1) / 2) END AS closeness
FROM counts c LEFT JOIN triangles t USING (email)
"""
