"""Carriage returns in text, odd numbers as text, empty ids and hand-worked results."""

import os

import pytest

from letterpress.operators.filters import filter_field_equals
from letterpress.operators.terms import corpus_size, document_frequency_approx
from letterpress.plans.mail import mail_count_by_week, reply_latency_by_month
from letterpress.plans.rides import ride_trips
from letterpress.sinks.text import read_lines, sink_tuple_text
from letterpress.sources.csv import scan_csv
from letterpress.tables import MAIL_SCHEMA, RIDE_SCHEMA


def write(folder, text):
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as file:
        file.write(text)


def test_carriage_return_stays_in_text(spark, scratch):
    path = os.path.join(scratch, "csv")
    write(path, "a\rb,1\nc,2\n")
    read = scan_csv(spark, path, spark.createDataFrame([], "url string, n int").schema)
    assert sorted(tuple(r) for r in read.collect()) == [("a\rb", 1), ("c", 2)]
    out = os.path.join(scratch, "lines")
    sink_tuple_text(read, out)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == ["(a\rb,1)", "(c,2)"]


def test_bad_line_fails_whichever_columns_are_read(spark, scratch):
    path = os.path.join(scratch, "csv")
    write(path, "a,1\nb,x\n")
    read = scan_csv(spark, path, spark.createDataFrame([], "url string, n int").schema)
    with pytest.raises(Exception, match="(?i)malformed"):
        read.select("url").collect()


@pytest.mark.parametrize("text", ["99999999999", "--5", "\u00b2", "05", "", "-0"])
def test_text_that_is_no_integer_matches_nothing(spark, text):
    assert filter_field_equals(spark.createDataFrame([(5,), (0,)], "n int"), {"n": text}).count() == 0


def test_empty_id_counts_in_the_estimate(spark):
    terms = spark.createDataFrame([("", "x"), ("a", "x"), ("", "y")], "message_id string, term string")
    got = {r.term: r.df_estimate for r in document_frequency_approx(terms).collect()}
    assert got == {"x": 2, "y": 1}


def test_corpus_size_counts_every_row(spark):
    assert corpus_size(spark.createDataFrame([("a",), ("a",), (None,)], "id string")).first()[0] == 3


# Made up for the tests from here on: mails and rides.
def mail(key, sent_at, reply_to="null"):
    return (key, sent_at, "A <a@x>", "s", "b", reply_to)


def test_weeks_at_the_end_of_a_year(spark):
    times = ["2014-12-29-00:00:00", "2015-01-01-10:00:00", "2016-01-03-23:59:59", "2016-1-4-00:00:00"]
    mails = spark.createDataFrame([mail(str(i), t) for i, t in enumerate(times)], MAIL_SCHEMA)
    got = sorted(tuple(r) for r in mail_count_by_week(mails).collect())
    assert got == [("2015-W01", "a@x", 2), ("2015-W53", "a@x", 1)]


def test_reply_latency_worked_by_hand(spark):
    rows = [mail("p", "2014-01-31-23:00:00"), mail("q", "2014-02-01-00:00:00", "p"),
            mail("r", "2014-02-01-02:00:00", "p")]
    got = [tuple(r) for r in reply_latency_by_month(spark.createDataFrame(rows, MAIL_SCHEMA)).collect()]
    assert got == [("2014-02", 2, 7200.0, 10800)]


def test_trip_worked_by_hand(spark):
    from datetime import datetime

    start, end = datetime(2013, 1, 1, 10), datetime(2013, 1, 1, 10, 20)
    place = (-74.0, 40.7, -73.9, 40.8, 2)
    rows = [(1, 7, True, start, start, None, *place), (1, 7, False, end, start, end, *place),
            (2, 7, True, start, start, None, *place)]
    got = ride_trips(spark.createDataFrame(rows, RIDE_SCHEMA)).collect()
    assert [r.ride_id for r in got] == [1]
    assert 1200 in list(got[0].asDict().values())
