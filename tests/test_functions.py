"""Column expressions on small hand-made rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from letterpress.functions import (
    extract_sender_email,
    first_character,
    format_count_line,
    format_mail_timestamp,
    format_month,
    has_xml_forbidden_char,
    is_alphanumeric_token,
    month_prefix,
    parse_mail_timestamp,
    token_array,
    tuple_line,
)


def one_col(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_extract_sender_email(spark):
    values = ["A <a> <b>", "a@x>", "a>b<c>", "<<a>>", "<>", "a@x", "A <a@x", "a>b<c", None,
              "Ann <Ann@Example.org>", " <a b> "]
    assert one_col(spark, values, extract_sender_email) == [
        "a", "a@x", "c", "<a", "", None, None, None, None, "Ann@Example.org", "a b",
    ]


def test_month_prefix(spark):
    values = ["2014-02-30-10:00:00", "  2014-01-01", "2014-0", None, "abcdefgh"]
    assert one_col(spark, values, month_prefix) == ["2014-02", "  2014-", None, None, "abcdefg"]


def test_parse_mail_timestamp_is_strict(spark):
    values = [
        "2014-09-10-18:43:16", "2016-02-29-23:59:59", "2014-02-30-00:00:00", "2014-9-1-1:2:3",
        "junk", " 2014-01-01-00:00:00", "2014-01-01-00:00:00Z", "2014-01-01-24:00:00",
        "2014-01-01-00:60:00", "2015-02-29-00:00:00", "", None, "2014-01-01 00:00:00",
    ]
    got = one_col(spark, values, parse_mail_timestamp)
    assert got[0] == dt.datetime(2014, 9, 10, 18, 43, 16)
    assert got[1] == dt.datetime(2016, 2, 29, 23, 59, 59)
    assert got[2:] == [None] * (len(values) - 2)


def test_timestamp_round_trip_ignores_session_zone(spark):
    values = ["2014-03-09-02:30:00", "1999-12-31-23:59:59", "2014-10-26-01:30:00"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = df.select(
            F.unix_seconds(parse_mail_timestamp("s")).alias("epoch"),
            format_mail_timestamp(parse_mail_timestamp("s")).alias("back"),
            format_month(parse_mail_timestamp("s")).alias("month"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = [
        int(dt.datetime.strptime(v, "%Y-%m-%d-%H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())
        for v in values
    ]
    assert [r.epoch for r in rows] == expected
    assert [r.back for r in rows] == values
    assert [r.month for r in rows] == [v[:7] for v in values]


def test_token_array_uses_java_whitespace(spark):
    values = ["x y", "p q", "  lead\ttrail \r\n", "", None, "a b c", "a\u001cb"]
    assert one_col(spark, values, token_array) == [
        ["x y"], ["p", "q"], ["lead", "trail"], [], None, ["a b c"], ["a", "b"],
    ]


def test_alphanumeric_tokens(spark):
    dropped = ["end.", "don't", "a_b", "3.14", "x²", "½", "é", "\U0001d400", "ok\U0001f600"]
    kept = ["Été", "ABC123", "٣٤", "データ", "Straße"]
    got = one_col(spark, dropped + kept, is_alphanumeric_token)
    assert got == [False] * len(dropped) + [True] * len(kept)


def test_lower_uses_full_unicode_mapping(spark):
    got = one_col(spark, ["ÉTÉ", "Straße", "ΟΔΟΣ", "ΣΑΣ1", "İ"], F.lower)
    assert got == ["été", "straße", "οδος", "σας1", "i̇"]


def test_first_character(spark):
    values = ["Jo", "b", " x", "", "   ", None, " ", "É"]
    assert one_col(spark, values, first_character) == ["J", "b", " ", " ", " ", " ", " ", "É"]


def test_xml_forbidden_characters(spark):
    # Made up for the test: text with a control character XML cannot hold.
    values = ["O'Name\u0001", "a & <b> ]]>", "tab\tcr\rlf\n", "￾", None]
    assert one_col(spark, values, has_xml_forbidden_char) == [True, False, False, True, None]


def test_line_formats(spark):
    df = spark.createDataFrame([("2014-09", "a@x", 3, None)], "m string, e string, n long, u string")
    row = df.select(format_count_line("m", "e", "n"), tuple_line("m", "u", "n")).first()
    assert row[0] == "2014-09 a@x 3"
    assert row[1] == "(2014-09,null,3)"


def test_timestamp_boundaries(spark):
    values = ["0001-01-01-00:00:00", "1900-02-28-23:59:59", "1969-12-31-23:59:59", "1970-01-01-00:00:00",
              "2000-02-29-12:00:00", "1900-02-29-00:00:00", "9999-12-31-23:59:59"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    # Text columns only: Python cannot hold every instant Spark can.
    rows = df.select(format_mail_timestamp(parse_mail_timestamp("s")).alias("f"),
                     format_month(parse_mail_timestamp("s")).alias("m"),
                     F.unix_seconds(parse_mail_timestamp("s")).alias("e")).collect()
    assert [r.f for r in rows] == values[:5] + [None, values[6]]
    assert [r.m for r in rows] == [v[:7] for v in values[:5]] + [None, "9999-12"]
    assert [rows[2].e, rows[3].e] == [-1, 0]
