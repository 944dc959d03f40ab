"""Personal data and the field behind it. All addresses and numbers here are made up for the test."""

import hashlib
import itertools
import re
import time

import numpy as np
import pytest

from letterpress.llm import fields, personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD, OTHER_CARD = "4465758382889437", "4539 1488 0343 6467"


def is_valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        doubled = "".join(str(int(d) * (1 + k % 2)) if int(d) * (1 + k % 2) < 10 else str(int(d) * 2 - 9)
                          for k, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(kind, m[0])
    ]


TEXTS = [
    None,
    "",
    "no private words, just 12 apples @ home",
    "a@b.c+x@e.f, x@@y.z @q.r é_a@b.co.uk.",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 then 010.0.0.255, 1.2.3",
    f"{CARD} {OTHER_CARD} {CARD}1 {OTHER_CARD}-",
    "+1 (017) 555-7713, +1 2, +49 30 1234567 +1-2-3-4-5-6-7-8",
    f"pay {CARD} now. " + "some words " * 30 + f"twice {CARD} {CARD} over",
    f"𝔘 {CARD}\n+1 (017) 555-7713 x@y.org",
] + [f"note {k}: pay {CARD} or call +1 (017) 555-77{k:02d} from 10.0.0.{k}, m{k}@x.org, item {k}" for k in range(40)]


def test_patterns_and_added_spans(spark):
    rows = [(k, text, "other", 1) for k, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, base string, spans int")
    found = personal.find_personal_data(table)
    got = {r.doc_id: r for r in found.select("doc_id", personal.written(found.base).alias("base"),
                                            personal.written(found.spans).alias("spans")).collect()}
    assert {k: r.base for k, r in got.items()} == {k: ",".join(expected(t)) for k, t in enumerate(TEXTS)}
    for r in got.values():
        assert set(r.base.split(",")) <= set(r.spans.split(",")) | {""}
    # Numbers run together match no pattern; the same number elsewhere gives the label.
    text, more = TEXTS[7], set(got[7].spans.split(",")) - set(got[7].base.split(","))
    assert more == {f"card:{m.start()}:{m.end()}" for m in list(re.finditer(CARD, text))[1:]}
    assert got[2].spans == ""
    assert personal.find_personal_data(table.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["1", "a", "1.", "+1", "@", "a@", "1 ", " ", "+1 ("])
def test_time_grows_with_the_text_only(piece):
    text = piece * (400_000 // len(piece))
    start = time.process_time()
    personal.private_words(text, *personal.base_spans(text))
    assert time.process_time() - start < 20


def test_marginals_of_a_tree_are_exact():
    rng = np.random.default_rng(2)
    traits, labels = rng.normal(size=(5, 3)), 3
    links = [np.array([[0, 1], [1, 2]]), np.array([[1, 3], [4, 3]])]
    weights = fields.Weights(rng.normal(size=(3, labels)), rng.normal(size=(2, labels, labels)))
    known = np.array([-1, -1, 2, -1, -1])
    got = fields.marginals(fields.Words(traits, links, known), weights)
    want = np.zeros((5, labels))
    for given in itertools.product(range(labels), repeat=5):
        if given[2] == 2:
            score = sum(traits[i] @ weights.traits[:, y] for i, y in enumerate(given) if i != 2)
            score += sum(weights.links[k][given[a], given[b]] for k, pairs in enumerate(links) for a, b in pairs)
            for i, y in enumerate(given):
                want[i, y] += np.exp(score)
    assert np.abs(got - want / want.sum(axis=1, keepdims=True)).max() < 1e-2


def test_links_make_equal_words_agree():
    """Labels that no trait shows are learned from the other words of a group."""
    rng = np.random.default_rng(4)
    groups = np.repeat(np.arange(1, 201), 3)
    label = rng.integers(0, 2, 200)[groups - 1]
    words = fields.Words(np.ones((600, 1)), [fields.links_between(groups)], label)
    weights = fields.fit(words, 2)
    hidden = np.arange(600) % 3 != 0
    words.known = np.where(hidden, -1, label)
    assert (fields.marginals(words, weights).argmax(axis=1) == label).all()


def test_document_counts_and_digest(spark, scratch):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    table.write.parquet(f"{scratch}/documents.parquet")
    for r in personal.document_personal_data(spark, scratch).collect():
        base = expected(TEXTS[r.doc_id])
        counts = [sum(s.startswith(kind) for s in base) for kind in PATTERNS]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
