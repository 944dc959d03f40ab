"""Column expressions against plain-Python versions over many generated strings."""

import datetime as dt
import random
from collections import Counter


from letterpress.functions import (
    extract_sender_email,
    format_mail_timestamp,
    month_prefix,
    parse_mail_timestamp,
    token_array,
)

# Java's whitespace characters.
JAVA_WHITESPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f     　") | {
    chr(c) for c in range(0x2000, 0x200B) if c != 0x2007
}


def sender_address(s):
    if s is None:
        return None
    start = s.find("<") + 1
    end = s.find(">", start)
    return None if end < 0 else s[start:end]


def tokens(s):
    if s is None:
        return None
    out, cur = [], []
    for ch in s:
        if ch in JAVA_WHITESPACE:
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def strict_time(s):
    if s is None or len(s) != 19 or not all(
        (ch.isascii() and ch.isdigit()) if i not in (4, 7, 10, 13, 16) else ch == "-:"[i in (13, 16)]
        for i, ch in enumerate(s)
    ):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d-%H:%M:%S")
    except ValueError:
        return None


def random_texts(seed, n, alphabet):
    rng = random.Random(seed)
    out = [None]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))))
    return out


def test_sender_address_and_month_prefix(spark):
    values = random_texts(1, 3000, list("ab <>@.x") + ["é", " ", "😀"])
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", extract_sender_email("s").alias("e"), month_prefix("s").alias("m")).collect()
    for r in got:
        assert r.e == sender_address(r.s), r.s
        assert r.m == (r.s[:7] if r.s is not None and len(r.s) >= 7 else None), r.s


def test_tokens_match_java_whitespace(spark):
    alphabet = list("ab,.") + [" ", "\t", "\n", "\r", " ", " ", " ", " ", "　",
                               "\x1c", "\x0b", "\u0085", "᠎", "é"]
    values = random_texts(2, 3000, alphabet)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", token_array("s").alias("t")).collect():
        assert r.t == tokens(r.s), repr(r.s)


def test_strict_timestamps(spark):
    rng = random.Random(3)
    values = [None]
    for _ in range(3000):
        y, mo, d = rng.randint(1999, 2016), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y:04d}-{mo:02d}-{d:02d}-{h:02d}:{mi:02d}:{se:02d}"
        if rng.random() < 0.2:
            i = rng.randrange(len(text))
            text = text[:i] + rng.choice(["", " ", "x", "1", "-"]) + text[i + 1:]
        values.append(text)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", parse_mail_timestamp("s").alias("p"),
                     format_mail_timestamp(parse_mail_timestamp("s")).alias("f")).collect()
    for r in rows:
        assert r.p == strict_time(r.s), r.s
        assert r.f == (r.s if r.p is not None else None)
    assert sum(r.p is not None for r in rows) > 500


def test_delimited_scan_round_trips_random_records(spark, scratch):
    import os

    from letterpress.sources.delimited import scan_delimited

    rs, fs = "##//##", "#|#"
    rng = random.Random(4)
    alphabet = list("ab#|/ \n\ré") + ["\t"]
    records = []
    while len(records) < 400:
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
                  for _ in range(rng.randint(1, 6))]
        text = fs.join(fields)
        # Keep records whose text splits back into the same fields and records.
        # Records ending in '##//' or '##//#' would form the separator with it.
        if text.split(fs) == fields and rs not in text and not text.endswith(("##//", "##//#")):
            records.append(fields)
    body = rs.join(fs.join(r) for r in records) + rs
    if any(part.split(fs) != rec for part, rec in zip(body.split(rs), records)):
        raise AssertionError("generator produced an ambiguous archive")
    path = os.path.join(scratch, "random.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(body)
    names = [f"f{i}" for i in range(6)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "257")  # above the longest record
        df = scan_delimited(spark, path, names, rs, fs)
        assert df.rdd.getNumPartitions() > 20
        got = Counter(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == Counter(tuple((r + [None] * 6)[:6]) for r in records)
