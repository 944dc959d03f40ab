"""Repeated lines against a comparison of every line with all earlier ones."""

import random

from letterpress.llm import lines
from letterpress.llm.lines import EDITS, drop_repeated_lines
from letterpress.llm.tables import keep


def apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def repeats(line, earlier, edits):
    most = max([n for start, n in edits.items() if min(len(line), len(earlier)) >= start], default=0)
    return line == earlier or abs(len(line) - len(earlier)) <= most and apart(line, earlier) <= most


def brute_force(texts, edits):
    seen, out = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            if not line.strip(" ") or not any(repeats(line, e, edits) for e in seen):
                kept.append(line)
            seen.append(line)
        out.append("\n".join(kept))
    return out


def changed(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "é", line[at] + "x"]) + line[at + 1:]
    return line


def test_lines_of_all_lengths_match_brute_force(spark):
    # Made up for the test: random lines, each followed somewhere by copies with up to four edits.
    rng = random.Random(8)
    for edits in (EDITS, {10: 1, 40: 2, 90: 3}, {}):
        texts = []
        for length in [*range(10, 32), *range(36, 44), *range(86, 106), 150, 200]:
            line = "".join(rng.choice("abcdefgh ") for _ in range(length - 1)) + "."
            texts += [line] + [changed(rng, line, rng.randint(0, 4)) for _ in range(3)]
        firsts, others = texts[::4], [t for i, t in enumerate(texts) if i % 4]
        rng.shuffle(others)
        texts = firsts + ["\n".join(others[i : i + 3]) for i in range(0, len(others), 3)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: r.text for r in drop_repeated_lines(docs, edits).collect()}
        assert [got[i] for i in range(len(texts))] == brute_force(texts, edits)


def test_short_lines_can_be_left_to_their_own_text(spark):
    docs = spark.createDataFrame([(1, "yes\nno\nyes"), (2, "yes\nno more")], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == ["yes\nno", "no more"]
    alone = drop_repeated_lines(docs, min_characters=20).orderBy("doc_id").collect()
    assert [r.text for r in alone] == ["yes\nno", "yes\nno more"]


def test_texts_are_fetched_after_the_search_for_shared_segments(spark, monkeypatch):
    read = {}

    def kept(df, label):
        read[label] = {name for f in df.inputFiles() for name in ("first-lines", "wanted-lines") if name in f}
        return keep(df, label)

    monkeypatch.setattr(lines, "keep", kept)
    near = ["a line that is long enough", "a line that is long enough!"]
    docs = spark.createDataFrame(list(enumerate(near)), "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [near[0], ""]
    assert read["wanted-texts"] == {"wanted-lines"}
