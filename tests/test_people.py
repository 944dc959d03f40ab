"""Standing and circles of the people of a mail archive."""

import os
from collections import Counter

import numpy as np
import pytest

from letterpress.plans.people import mail_author_rank, reply_triangles
from letterpress.tables import MAIL_SCHEMA, read_table
from tests.conftest import tables_dir


def solved(mails):
    """The scores as the solution of the linear equations that define them."""
    rows = [(r.message_id, r.reply_to, r.sender or "") for r in mails.collect()]
    address = [s.split("<", 1)[-1].split(">")[0] if ">" in s.split("<", 1)[-1] else None for _, _, s in rows]
    parents = {}
    for (message_id, _, _), email in zip(rows, address):
        if email is not None:
            parents.setdefault(message_id, []).append(email)
    pairs = Counter(
        (p, email) for (_, reply_to, _), email in zip(rows, address) if email is not None for p in parents.get(reply_to, [])
    )
    people = sorted({e for pair in pairs for e in pair})
    place = {e: i for i, e in enumerate(people)}
    moves = np.zeros((len(people), len(people)))
    for (parent, replier), n in pairs.items():
        moves[place[parent], place[replier]] = n
    replies = moves.sum(axis=0)
    moves = np.where(replies > 0, moves / np.maximum(replies, 1), 1 / max(1, len(people)))
    scores = np.linalg.solve(np.eye(len(people)) - 0.85 * moves, np.full(len(people), 0.15 / max(1, len(people))))
    return dict(zip(people, scores))


@pytest.mark.parametrize("folder", [d for d in ("sf0.01", "odd") if os.path.isdir(tables_dir(d))])
def test_rank_solves_its_equations(spark, folder):
    mails = read_table(spark, tables_dir(folder), "mails")
    got, want = {r.email: r.score for r in mail_author_rank(mails).collect()}, solved(mails)
    assert set(got) == set(want)
    assert max(abs(got[e] / want[e] - 1) for e in want) < 0.005
    assert sum(got.values()) == pytest.approx(1)


def mail(message_id, sender, reply_to=None):
    return (message_id, None, sender and f"<{sender}>", None, None, reply_to)


def test_rank_of_long_chains_and_self_replies(spark):
    rows = [mail("m0", "p0")] + [mail(f"m{i}", f"p{i}", f"m{i - 1}") for i in range(1, 40)]
    rows += [mail("s", "self"), mail("s2", "self", "s"), mail("x", None, "m0"), mail("lone", "lone", "gone")]
    mails = spark.createDataFrame(rows, MAIL_SCHEMA)
    got, want = {r.email: r.score for r in mail_author_rank(mails).collect()}, solved(mails)
    assert set(got) == set(want) and "lone" not in got
    assert max(abs(got[e] / want[e] - 1) for e in want) < 0.005
    assert mail_author_rank(mails.limit(0)).count() == 0


def test_triangles_of_a_hub(spark):
    """A hub writes to everyone; three of them also write to each other."""
    rows = [mail("h", "hub")] + [mail(f"m{i}", f"p{i}", "h") for i in range(30)]
    rows += [mail("a", "p1", "m0"), mail("b", "p2", "m1"), mail("c", "p0", "m2"), mail("c", "p0", "m2")]
    rows += [mail("d", "p0", "m0"), mail(None, "p4"), mail("e", "p5", None)]
    got = {r.email: tuple(r)[1:] for r in reply_triangles(spark.createDataFrame(rows, MAIL_SCHEMA)).collect()}
    assert got["hub"] == (30, 3, 3 / 435)
    assert [got[f"p{i}"] for i in range(3)] == [(3, 3, 1.0)] * 3
    assert got["p9"] == (1, 0, None)
    assert len(got) == 31
