"""Threads in reading order against a plain walk down the replies."""

import random

from letterpress.plans.thread_view import MAIL_THREAD_VIEW_SQL, mail_thread_view
from letterpress.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

SCHEMA = "message_id string, sent_at string, reply_to string"


def brute_force(rows):
    """For rows with valid, equally long times or none."""
    ids = {r[0] for r in rows}
    sent, parent, below = {}, {}, {}
    for mid, at, reply_to in rows:
        sent[mid] = min(sent.get(mid, "~"), at or "~")
        if reply_to in ids and reply_to != mid:
            parent[mid] = min(parent.get(mid, reply_to), reply_to)
    for mid in sorted(ids, key=lambda m: (sent[m], m)):
        below.setdefault(parent.get(mid), []).append(mid)
    found = {}
    for root in below.get(None, []):
        open_mails, position = [(root, 0)], 0
        while open_mails:
            mid, depth = open_mails.pop()
            position += 1
            found[mid] = (root, depth, position)
            open_mails += [(m, depth + 1) for m in reversed(below.get(mid, []))]
    return found


def view(spark, rows):
    got = mail_thread_view(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({r.message_id for r in got})
    return {r.message_id: (r.root_id, r.depth, r.position) for r in got}


def test_replies_follow_the_mail_they_answer(spark):
    # Made up for the test: late and undated replies, repeated ids, a self-reply and a cycle.
    day = "2014-03-0{}-10:00:00".format
    rows = [("r", day(1), None), ("late", day(5), "r"), ("early", day(2), "r"), ("none", "2014-02-30-10:00:00", "r"),
            ("under", day(9), "early"), ("tie-b", day(3), "r"), ("tie-a", day(3), "r"), ("late", day(4), "gone"),
            ("self", None, "self"), ("below-self", None, "self"), ("x", None, "y"), ("y", None, "x"), ("z", None, "x")]
    got = view(spark, rows)
    thread = sorted((position, mid, depth) for mid, (root, depth, position) in got.items() if root == "r")
    assert [(mid, depth) for _, mid, depth in thread] == [
        ("r", 0), ("early", 1), ("under", 2), ("tie-a", 1), ("tie-b", 1), ("late", 1), ("none", 1)]
    assert [position for position, _, _ in thread] == list(range(1, 8))
    assert got["self"] == ("self", 0, 1) and got["below-self"] == ("self", 1, 2)
    assert not {"x", "y", "z"} & set(got)


def test_a_mail_with_most_replies_and_a_long_chain(spark):
    # Made up for the test: half of all mails answer one, the others chain or branch at random.
    rng = random.Random(3)
    rows = [("m0", None, None)]
    for i in range(1, 900):
        to = "m0" if i % 2 else f"m{i - 2}" if i < 500 and i > 2 else f"m{rng.randrange(i)}"
        rows.append((f"m{i}", rng.choice([None, f"2014-03-{rng.randint(10, 28)}-10:00:00"]), to))
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        for merged in ("false", "true"):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
            assert view(spark, rows) == brute_force(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_no_mails_and_only_cycles(spark):
    assert view(spark, []) == {}
    assert view(spark, [("x", None, "y"), ("y", None, "x")]) == {}


def test_tables_against_sql(spark):
    for folder in ("sf0.01", "odd"):
        mails = read_table(spark, tables_dir(folder), "mails")
        assert_same_rows(mail_thread_view(mails), tables_dir(folder), MAIL_THREAD_VIEW_SQL)
