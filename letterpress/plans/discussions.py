"""Discussions: all mails that replies connect, in one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterpress.functions.mail import extract_sender_email, parse_mail_timestamp
from letterpress.operators.components import connected_components


def mail_thread_summary(mails: DataFrame) -> DataFrame:
    """``(thread_id, mail_count, participant_count, first_sent_at, last_sent_at)`` per thread.

    Rows with one ``message_id`` are one mail. Replies to archived mails link
    them, in either direction and through chains of any length; a mail without
    links is a thread. A thread is named after its smallest id that replies to
    no archived mail, or after its smallest id where all reply (a cycle).
    Senders without an address and send times that do not parse add nothing.
    """
    ids = mails.select(F.col("message_id").alias("b")).distinct()
    links = (
        mails.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b"))
        .where("b is not null")
        .join(ids, "b", "left_semi")
        .select("a", "b")
        .distinct()
    )
    threads = connected_components(links).withColumnRenamed("id", "message_id")
    replying = links.select(F.col("a").alias("message_id"), F.lit(True).alias("replies")).distinct()
    return (
        mails.select(
            "message_id",
            extract_sender_email("sender").alias("email"),
            parse_mail_timestamp("sent_at").alias("sent"),
        )
        .join(threads, "message_id", "left")
        .join(replying, "message_id", "left")
        .groupBy(F.coalesce("component", "message_id").alias("thread"))
        .agg(
            F.coalesce(F.min(F.when(F.col("replies").isNull(), F.col("message_id"))), F.min("message_id")).alias(
                "thread_id"
            ),
            F.count_distinct("message_id").alias("mail_count"),
            F.count_distinct("email").alias("participant_count"),
            F.min("sent").alias("first_sent_at"),
            F.max("sent").alias("last_sent_at"),
        )
        .drop("thread")
    )


# Check SQL (DuckDB) over a ``mails`` view, used by the tests: every id with all ids it reaches.
MAIL_THREAD_SUMMARY_SQL = r"""
WITH RECURSIVE
ids AS (SELECT DISTINCT message_id AS id FROM mails),
links AS (SELECT DISTINCT message_id AS a, reply_to AS b FROM mails WHERE reply_to IN (SELECT id FROM ids)),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(id, other) AS (
  SELECT id, id FROM ids
  UNION
  SELECT r.id, w.b FROM reached r JOIN both_ways w ON w.a = r.other),
threads AS (SELECT id, min(other) AS thread FROM reached GROUP BY id),
parts AS (
  SELECT thread, message_id, message_id IN (SELECT a FROM links) AS replies,
         CASE WHEN regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}')
              THEN try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') END AS sent,
         substr(sender, strpos(sender, '<') + 1) AS rest,
         CASE WHEN strpos(rest, '>') > 0 THEN substr(rest, 1, strpos(rest, '>') - 1) END AS email
  FROM mails JOIN threads ON id = message_id)
SELECT coalesce(min(message_id) FILTER (NOT replies), min(message_id)) AS thread_id,
       count(DISTINCT message_id) AS mail_count, count(DISTINCT email) AS participant_count,
       min(sent) AS first_sent_at, max(sent) AS last_sent_at
FROM parts GROUP BY thread
"""
