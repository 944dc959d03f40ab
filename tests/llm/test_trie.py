"""The conversation trie and its subtree totals, against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from letterpress.llm.centroids import totals_of_part
from letterpress.llm.trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, seq string"


def expected(turns, ids=()):
    talks = {i: [] for i in ids}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    talks = {i: tuple(t[1:] for t in sorted(told)) for i, told in talks.items()}
    members = defaultdict(list)
    for conv_id, told in sorted(talks.items()):
        for depth in range(len(told) + 1):
            members[told[:depth]].append(conv_id)
    rows = set()
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = sum(not any(m[:-1] == n and m for m in members) for n in below)
        ends = ",".join(str(i) for i in held if talks[i] == node)
        rows.add((
            held[0], len(node), members[node[:-1]][0] if node else None, len(held),
            sum(m[:-1] == node and m != () for m in members), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.fixture(scope="module")
def turns():
    made = random.Random(3)
    rows = []
    for conv_id in range(70):
        for turn in range(made.randint(1, 6)):
            rows.append((conv_id * 211, turn, "user", made.choice(["yes", "no  more", "Yes", "a b c\n"])))
    rows += [(9000 + i, t, "user", "same words") for i in range(30) for t in range(2)]  # copies
    rows += [(-5, t, "user", f"chain {t % 2}") for t in range(60)]  # one long chain
    rows += [(1, None, "user", "yes"), (1, 0, None, None), (2, 3, "", ""), (None, 0, "user", "lost")]
    return rows


@pytest.mark.parametrize("part_nodes", [100_000, 25])
def test_nodes_match_plain_python(spark, turns, part_nodes):
    """With small parts, many cuts are made by joins."""
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA)
    silent = spark.createDataFrame([(77777,), (1,), (None,)], "conv_id long")
    got = conversation_trie(table, silent, part_nodes).collect()
    want = expected(turns, [77777])
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("near", [1, 4, 10**9])
def test_totals_of_chains_stars_and_trees(near):
    made = random.Random(near)
    parents = [-1] + [made.randrange(max(0, i - near), i) for i in range(1, 400)] + [-1]
    own = [(made.randint(-5, 5), 1) for _ in parents]
    want = [list(v) for v in own]
    for node in range(len(parents) - 1, -1, -1):
        if parents[node] >= 0:
            want[parents[node]] = [a + b for a, b in zip(want[parents[node]], want[node])]
    assert totals_of_part(parents, [w[1] for w in want], own) == want
