"""Frequent word sets against all sets of words, tried one by one."""

import random
from itertools import combinations

import pytest

from letterpress.plans import word_sets
from letterpress.tables import MAIL_SCHEMA


def expected(rows, percent):
    mails = {}
    for message_id, body in rows:
        mails.setdefault(message_id, set()).update((body or "").lower().split())
    words = sorted(set().union(*mails.values()))
    found = set()
    for size in range(1, len(words) + 1):
        for some in combinations(words, size):
            holding = [held for held in mails.values() if held.issuperset(some)]
            if holding and 100 * len(holding) >= percent * len(mails) and set.intersection(*holding) == set(some):
                found.add((" ".join(some), size, len(holding)))
    return found


@pytest.mark.parametrize("percent", [1, 20, 60])
def test_word_sets_match_all_sets(spark, monkeypatch, percent):
    monkeypatch.setattr(word_sets, "COUNTS_AT_ONCE", 60)  # several passes a round
    monkeypatch.setattr(word_sets, "ROWS", 7)
    made = random.Random(percent)
    vocabulary = ["Alpha", "beta", "gamma", "delta", "É", "zeta", "7"]
    rows = [(f"m{k % 50}", " ".join(made.sample(vocabulary, made.randint(0, 5)))) for k in range(60)]
    rows += [(f"t{k}", "alpha beta gamma delta zeta") for k in range(20)] + [("none", None), ("none2", "")]
    mails = spark.createDataFrame([(m, None, None, None, b, None) for m, b in rows], MAIL_SCHEMA)
    assert {tuple(r) for r in word_sets.mail_word_sets(mails, percent).collect()} == expected(rows, percent)


def test_words_of_every_mail_and_empty_tables(spark):
    rows = [(f"m{k}", None, None, None, f"Dear all regards w{k}", None) for k in range(30)]
    mails = spark.createDataFrame(rows, MAIL_SCHEMA)
    assert [tuple(r) for r in word_sets.mail_word_sets(mails).collect()] == [("all dear regards", 3, 30)]
    assert word_sets.mail_word_sets(mails.limit(0)).count() == 0
