"""Readers and writers on small files the tests write themselves."""

import gzip
import os

import pytest
from pyspark.sql import types as T

from letterpress.plans.xml import read_xml_records
from letterpress.sinks.text import read_lines, sink_lines, sink_tuple_text
from letterpress.sinks.xml import sink_xml
from letterpress.sources.csv import bind_typed_columns, scan_csv
from letterpress.sources.delimited import (
    drop_short_records,
    mask_positions,
    project_field_mask,
    scan_delimited,
    scan_file_pattern,
    scan_gzip,
    split_fields,
    read_records,
    scan_delimited_typed,
)
from letterpress.sources.xml import scan_xml
from letterpress.tables import MAIL_FIELDS, REPORT_SCHEMA

RS, FS = "##//##", "#|#"

# Made up for the test: awkward archive records.
RECORDS = [
    ["m1", "2014-01-01-00:00:00", "A <a@x>", "s", "line one\nline two\r\nthree", "null"],
    ["m2", "2014-01-02-00:00:00", "B <b@x>", "s", '"quoted start', "m1"],
    ["m3", "2014-01-03-00:00:00", "C <c@x>", "s", "ends with hash#", ""],
    ["m4", "2014-01-04-00:00:00", "D <d@x>", "s", "x" * 40000, "m1"],
    ["m5", "2014-01-05-00:00:00", "E <e@x>", "s", "short record"],
    ["m6", "", "", "", "", ""],
    ["m7", "2014-01-07-00:00:00", "F <f@x>", "s", "tab\there", "m2", "extra field"],
    ["m8", "2014-01-08-00:00:00", "G <g@x>", "s", "last one, no end", "m1"],
]


def archive_text(records, final_sep=True):
    body = RS.join(FS.join(r) for r in records)
    return body + (RS if final_sep else "")


def expected_rows(records):
    return sorted(tuple((r + [None] * 6)[:6]) for r in records)


@pytest.fixture()
def archive_dir(scratch):
    folder = os.path.join(scratch, "archive")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write(archive_text(RECORDS[:4]))
    with open(os.path.join(folder, "part-b.txt"), "w", encoding="utf-8", newline="") as f:
        f.write(archive_text(RECORDS[4:], final_sep=False))
    return folder


def test_scan_delimited_keeps_fields_exactly(spark, archive_dir):
    got = sorted(tuple(r) for r in scan_delimited(spark, archive_dir, MAIL_FIELDS).collect())
    assert got == expected_rows(RECORDS)


def test_scan_does_not_depend_on_split_size(spark, archive_dir):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        df = scan_delimited(spark, archive_dir, MAIL_FIELDS)
        assert df.rdd.getNumPartitions() > 10
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected_rows(RECORDS)


def test_gzip_equals_plain_and_pattern_reads_only_matches(spark, scratch):
    folder = os.path.join(scratch, "gz")
    os.makedirs(folder)
    for i, chunk in enumerate([RECORDS[:3], RECORDS[3:6], RECORDS[6:]]):
        with gzip.open(os.path.join(folder, f"mails-{i:03d}.gz"), "wt", encoding="utf-8", newline="") as f:
            f.write(archive_text(chunk))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not#|#an#|#archive##//##")
    by_pattern = sorted(tuple(r) for r in scan_file_pattern(spark, folder, "mails-*.gz", MAIL_FIELDS).collect())
    assert by_pattern == expected_rows(RECORDS)
    by_list = scan_gzip(spark, [os.path.join(folder, f"mails-{i:03d}.gz") for i in range(3)], MAIL_FIELDS,
                        min_partitions=4)
    assert sorted(tuple(r) for r in by_list.collect()) == expected_rows(RECORDS)


def test_mask_positions():
    assert mask_positions("000110", "right") == [1, 2]
    assert mask_positions("011000", "left") == [1, 2]
    assert mask_positions("100101", "right") == [0, 2, 5]
    assert mask_positions("100101", "left") == [0, 3, 5]
    assert mask_positions("111000100000000000", "left") == [0, 1, 2, 6]
    with pytest.raises(ValueError):
        mask_positions("10x1", "left")
    with pytest.raises(ValueError):
        mask_positions("101", "middle")


def test_project_and_drop_short_records(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), (None,)], "fields array<string>")
    with pytest.raises(ValueError):
        project_field_mask(df, ["x", "y"], "111", "left")
    got = project_field_mask(df, ["f0", "f2"], "101", "left").collect()
    assert [tuple(r) for r in got] == [("a", "c"), ("a", None), (None, None)]
    kept = drop_short_records(df, [1, 2]).collect()
    assert len(kept) == 1
    assert drop_short_records(df, [0]).count() == 2
    with pytest.raises(Exception):
        drop_short_records(df, [0, 4], "fail").collect()


def test_scan_csv_and_binding(spark, scratch):
    path = os.path.join(scratch, "reports.csv")
    with open(path, "w") as f:
        f.write(" dca ,r1cart,URLTransaction,,1,Duration,,5,0,123,2000000000\n")
        f.write("ord,r1cart,URLTransaction,/a,2,Duration,7,7,0,124,2000000000\n")
    rows = scan_csv(spark, path, REPORT_SCHEMA).orderBy("ts").collect()
    assert rows[0]["colo"] == " dca " and rows[0]["url"] == "" and rows[0]["value"] is None
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("a,b,c\n")
    with pytest.raises(Exception):
        scan_csv(spark, bad, REPORT_SCHEMA).collect()
    texts = spark.createDataFrame([("1", "x"), ("oops", "y"), (None, "z"), (" 2", "w"), ("3.0", "v")],
                                  "n string, s string")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType())])
    assert sorted((tuple(r) for r in bind_typed_columns(texts, schema).collect()), key=str) == [(1, "x"), (None, "z")]
    with pytest.raises(Exception):
        bind_typed_columns(texts, schema, on_invalid="fail").collect()


def test_xml_round_trip_keeps_markup_and_spaces(spark, scratch):
    # Made up for the test: values with markup, CDATA ends, outer spaces and a control character.
    rows = [(" Ann ", "", "O'Name & <1>", "a]]>b\r\nc"), ("Bo", None, "x", "y"), ("Cy", "C", "bad\u0001", "z")]
    df = spark.createDataFrame(rows, "given_name string, middle_initial string, last_name string, email_address string")
    out = os.path.join(scratch, "xml")
    sink_xml(df, out, "row")
    files = [f for f in os.listdir(out) if f.endswith(".xml")]
    assert files and all(open(os.path.join(out, f), encoding="utf-8").read().rstrip().endswith("</rows>")
                         for f in files if os.path.getsize(os.path.join(out, f)) > 0)
    back = read_xml_records(spark, out, df.columns, "row")
    assert sorted([tuple(r) for r in back.collect()], key=str) == sorted(rows[:2], key=str)
    schema = T.StructType([T.StructField("last_name", T.StringType()), T.StructField("nope", T.StringType())])
    assert sorted(r.last_name for r in scan_xml(spark, out, "row", schema).collect()) == ["O'Name & <1>", "x"]


def test_text_sinks(spark, scratch):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("b,c", "u", 2)], "x string, y string, n int")
    out = os.path.join(scratch, "tuples")
    sink_tuple_text(df, out)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == ["(a,null,1)", "(a,null,1)", "(b,c,u,2)"]
    out2 = os.path.join(scratch, "lines")
    sink_lines(df.selectExpr("x AS line").repartition(3), out2)
    assert sorted(r.line for r in read_lines(spark, out2).collect()) == ["a", "a", "b,c"]


def test_read_records_with_default_lines(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", newline="") as f:
        f.write("a,b\r\nc,d\ne,f")
    got = [r.fields for r in split_fields(read_records(spark, path, None), ",").collect()]
    assert sorted(got) == [["a", "b"], ["c", "d"], ["e", "f"]]


def test_typed_delimited_scan(spark, scratch):
    path = os.path.join(scratch, "metrics.txt")
    # Made up for the test: '|'-separated summaries, one with a bad number.
    with open(path, "w") as f:
        f.write("slc|abc|x|5|123;phx|abc|y|7|124;slc|def|z|oops|1;")
    schema = T.StructType([T.StructField("colo", T.StringType()), T.StructField("url", T.StringType()),
                           T.StructField("count", T.IntegerType()), T.StructField("sum", T.LongType())])
    df = scan_delimited_typed(spark, path, schema, record_sep=";", field_sep="|", mask="11011", order="left")
    assert sorted(tuple(r) for r in df.collect()) == [("phx", "abc", 7, 124), ("slc", "abc", 5, 123)]
    with pytest.raises(Exception):
        scan_delimited_typed(spark, path, schema, ";", "|", "11011", "left", on_invalid="fail").collect()


def test_records_ending_like_the_separator_survive_splits(spark, scratch):
    import random
    from collections import Counter

    rng = random.Random(2)
    records = ["".join(rng.choice("abc d\n") for _ in range(rng.randint(0, 60)))
               + rng.choice(["", "#", "##", "##/", "#/", "###", "####"]) for _ in range(2000)]
    path = os.path.join(scratch, "hashes.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(RS.join(records) + RS)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("100", "333", "5000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = Counter(r.value for r in read_records(spark, path, RS).collect())
            assert got == Counter(records), size
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_records_longer_than_a_split_are_never_lost_in_silence(spark, scratch):
    import random
    from collections import Counter

    # Made up for the test: short records around one that may be longer than a split of 40 bytes.
    rng = random.Random(5)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    outcomes = Counter()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
        spark.conf.set("spark.sql.files.openCostInBytes", "40")
        for i in range(60):
            records = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 12))) + rng.choice(["", "#", "##"])
                       for _ in range(rng.randint(1, 9))]
            records.insert(rng.randint(0, len(records)), "L" * rng.randint(20, 60) + rng.choice(["", "#"]))
            path = os.path.join(scratch, f"{i}.txt")
            with open(path, "w", encoding="utf-8", newline="") as f:
                f.write(RS.join(records) + RS)
            try:
                got = Counter(r.value for r in read_records(spark, path, RS).collect())
            except Exception as error:
                assert "fills a whole file split" in str(error)
                assert max(map(len, records)) + len(RS) >= 40
                outcomes["stopped"] += 1
            else:
                assert got == Counter(records)
                outcomes["whole"] += 1
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert outcomes["stopped"] and outcomes["whole"]
