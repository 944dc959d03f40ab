"""Joins: replies to their parents, and term counts to document counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterpress.functions.mail import extract_sender_email


def _parents_and_replies(mails: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Addresses are taken before the join: a pair with a malformed side is
    # dropped either way, and filtering first shrinks both join inputs.
    parents = mails.select(
        F.col("message_id"), extract_sender_email("sender").alias("parent_email")
    ).where(F.col("parent_email").isNotNull())
    replies = mails.select(
        F.col("reply_to"), extract_sender_email("sender").alias("reply_email")
    ).where(F.col("reply_email").isNotNull() & F.col("reply_to").isNotNull())
    return parents, replies


def join_replies(mails: DataFrame) -> DataFrame:
    """``(parent_email, reply_email)``: one row per (parent row, reply row) pair.

    Parent ``message_id`` equals reply ``reply_to`` exactly; a parent id held
    by k rows gives k rows per reply; pairs with a malformed sender are
    left out; self-replies are kept.
    """
    parents, replies = _parents_and_replies(mails)
    joined = parents.join(replies, parents["message_id"] == replies["reply_to"], "inner")
    return joined.select("parent_email", "reply_email")


def reply_pair_counts(mails: DataFrame) -> DataFrame:
    """``(parent_email, reply_email, reply_count)``: the weighted reply graph.

    The reply pairs are counted per address pair with a partial count in
    every task before the shuffle. A thread root holding a large share of
    all replies is one hot join key: adaptive execution splits its
    partition on the reply side and repeats the few parent rows, since the
    count after the join needs a shuffle anyway. Counting both sides per
    (id, address) before the join was measured 75% slower on ordinary
    archives, where (reply_to, address) is nearly unique, and no faster on
    skewed ones.
    """
    return join_replies(mails).groupBy("parent_email", "reply_email").agg(
        F.count(F.lit(1)).alias("reply_count")
    )


def join_tf_df(tf: DataFrame, df: DataFrame, n: DataFrame, id_col: str = "message_id") -> DataFrame:
    """``(id, term, tfidf)`` with ``tfidf = tf * N / df`` and no logarithm.

    ``tf * N`` is a 64-bit integer product, divided by ``df`` as a double.
    ``n`` is a one-row frame, so joining it is a broadcast of one row; the
    join on ``term`` is left to adaptive execution, which broadcasts the
    document counts when they are small and splits hot terms otherwise.
    """
    scored = tf.join(df, "term", "inner").crossJoin(F.broadcast(n.select(F.col("n").alias("_n"))))
    return scored.select(
        F.col(id_col),
        F.col("term"),
        ((F.col("tf").cast("long") * F.col("_n")).cast("double") / F.col("df")).alias("tfidf"),
    )
