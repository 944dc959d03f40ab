"""The six-mail case worked out by hand for every mail job."""

import pytest

from letterpress.operators.joins import join_replies
from letterpress.plans.mail import mail_count, mail_count_lines, malformed_mails, reply_graph
from letterpress.plans.tfidf import mail_tfidf
from letterpress.tables import MAIL_SCHEMA

SIX_MAILS = [
    ("m1", "2014-09-10-18:43:16", "Ann <ann@example.org>", "s", "Spark spark is fast", "none"),
    ("m2", "2014-09-11-08:00:00", "Bo <bo@example.org>", "s", "spark join, the join", "m1"),
    ("m3", "2014-09-30-23:59:59", "A. N. <ann@example.org>", "s", "join 42", "m2"),
    ("m4", "2014-10-01-00:00:00", "Bo <bo@example.org>", "s", "The message", "m1"),
    ("m5", "2014-10-02-09:00:00", "Ann <ann@example.org>", "s", "fast.", "m1"),
    ("m6", "2014-10-03-09:00:00", "Ann <ANN@example.org>", "s", "Été", "gone"),
]


@pytest.fixture()
def mails(spark):
    return spark.createDataFrame(SIX_MAILS, MAIL_SCHEMA)


def short(addr):
    return addr.replace("@example.org", "")


def test_mail_count(mails):
    got = sorted((r.month, short(r.email), r.mail_count) for r in mail_count(mails).collect())
    assert got == [("2014-09", "ann", 2), ("2014-09", "bo", 1), ("2014-10", "ANN", 1),
                   ("2014-10", "ann", 1), ("2014-10", "bo", 1)]


def test_mail_count_lines(mails):
    got = sorted(r.line for r in mail_count_lines(mails).collect())
    assert got == ["2014-09 ann@example.org 2", "2014-09 bo@example.org 1",
                   "2014-10 ANN@example.org 1", "2014-10 ann@example.org 1",
                   "2014-10 bo@example.org 1"]


def test_mail_tfidf(mails):
    got = sorted((r.message_id, r.term, r.tfidf) for r in mail_tfidf(mails).collect())
    assert got == sorted([("m1", "spark", 6.0), ("m1", "fast", 6.0), ("m2", "spark", 3.0),
                          ("m2", "join", 3.0), ("m3", "join", 3.0), ("m3", "42", 6.0),
                          ("m6", "été", 6.0)])


def test_reply_graph(mails):
    got = sorted((short(r.parent_email), short(r.reply_email), r.reply_count)
                 for r in reply_graph(mails).collect())
    assert got == [("ann", "ann", 1), ("ann", "bo", 2), ("bo", "ann", 1)]


def test_reply_graph_equals_brute_force_pairs(spark):
    # Repeated ids, a self-reply, a malformed sender, null and unknown reply-to.
    rows = [
        ("p", "t", "P <p@x>", "s", "b", "null"),
        ("p", "t", "P2 <p2@x>", "s", "b", None),
        ("r1", "t", "R <r@x>", "s", "b", "p"),
        ("r2", "t", "R <r@x>", "s", "b", "p"),
        ("r3", "t", "bad sender", "s", "b", "p"),
        ("s", "t", "S <s@x>", "s", "b", "s"),
        ("s", "t", "S <s@x>", "s", "b", "s"),
        ("u", "t", "U <u@x>", "s", "b", "nowhere"),
        ("e", "t", "E <e@x>", "s", "b", ""),
    ]
    mails = spark.createDataFrame(rows, MAIL_SCHEMA)
    brute = {}
    for p in rows:
        for r in rows:
            if r[5] is not None and p[0] == r[5] and "<" in p[2] and "<" in r[2]:
                key = (p[2].split("<")[1].rstrip(">"), r[2].split("<")[1].rstrip(">"))
                brute[key] = brute.get(key, 0) + 1
    got = {(r.parent_email, r.reply_email): r.reply_count for r in reply_graph(mails).collect()}
    assert got == brute
    pairs = join_replies(mails).collect()
    assert len(pairs) == sum(brute.values())


def test_malformed_mails_reasons(spark):
    # Made up for the test: deliberately broken mail rows.
    rows = [
        ("a", "2014-01-01-00:00:00", "A <a>", "s", "b", None),
        ("b", "2014-02-30-00:00:00", "B <b>", "s", "b", "x"),
        ("c", "2014-01-01-00:00:00", "no address", "s", "b", "x"),
        ("d", "2014-01-01-00:00:00", "<>", "s", "b", "x"),
        ("e", "2014-01-01-00:00:00", "E <e>", "s", "", ""),
    ]
    got = sorted((r.message_id, r.reason) for r in malformed_mails(spark.createDataFrame(rows, MAIL_SCHEMA)).collect())
    assert got == [("a", "short_record"), ("b", "bad_timestamp"), ("c", "bad_sender")]


def test_prefix_and_parsed_months_agree_on_valid_times(spark):
    from pyspark.sql import functions as F

    from letterpress.functions.mail import parse_mail_timestamp
    from letterpress.plans.mail import mail_count_by_parsed_month
    from letterpress.tables import read_table
    from tests.conftest import tables_dir

    mails = read_table(spark, tables_dir("odd"), "mails")
    valid = mails.where(parse_mail_timestamp("sent_at").isNotNull())
    by_prefix = {(r.month, r.email): r.mail_count for r in mail_count(valid).collect()}
    by_parsed = {(r.month, r.email): r.n for r in mail_count_by_parsed_month(mails).collect()}
    assert by_prefix == by_parsed
    assert mails.where(F.col("sent_at").isNotNull()).count() > valid.count()


def test_two_counts_in_one_plan(spark, mails):
    both = mail_count(mails).unionByName(mail_count(mails.where("message_id <> 'm1'")))
    assert both.count() == 10
