"""XML conversion jobs on small archives and user lists the tests write."""

import gzip
import os

import pytest

from letterpress.plans.metrics import metrics_by_url_csv
from letterpress.plans.xml import (
    USER_XML_MASK,
    delimited_to_xml,
    mail_archive_to_xml,
    read_xml_records,
    xml_round_trip_check,
)
from letterpress.sinks.xml import sink_xml

RS, FS = "##//##", "#|#"
NAMES = ["given_name", "middle_initial", "last_name", "email_address"]


def test_mail_archive_to_xml_keeps_text_exactly(spark, scratch):
    # Made up for the test: subjects with line breaks, markup and outer spaces.
    records = [
        ["<a@x>", "2014-01-01-00:00:00", "A <a@x>", " Re: <b> & \"c\" ]]> \r\nnext", "body", "null"],
        ["<b@x>", "2014-01-01-00:00:00", "B <b@x>", "", "body", ""],
        ["<c@x>", "2014-01-01-00:00:00", "C <c@x>", "short"],
        ["<d@x>", "2014-01-01-00:00:00", "D <d@x>", "bad \u0001 char", "body", "x"],
        ["<b@x>", "2014-01-01-00:00:00", "B <b@x>", "", "body", ""],
    ]
    src = os.path.join(scratch, "a.gz")
    with gzip.open(src, "wt", encoding="utf-8", newline="") as f:
        f.write(RS.join(FS.join(r) for r in records) + RS)
    out = os.path.join(scratch, "xml")
    mail_archive_to_xml(spark, src, out)
    back = sorted(tuple(r) for r in read_xml_records(spark, out, ["f0", "f3", "f5"], "mail").collect())
    assert back == sorted([
        ("<a@x>", " Re: <b> & \"c\" ]]> \r\nnext", "null"),
        ("<b@x>", "", ""),
        ("<b@x>", "", ""),
    ])
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.endswith(".xml"))
    assert "<mails>" in text and "</mails>" in text


def test_user_list_round_trip(spark, scratch):
    # Made up for the test: user lines with short, blank and unwritable entries.
    lines = [
        "Ann,B,O'Hara,1 Main St,Springfield,12345,ann@x,555-000-0000,g1,1.0,2.0,3.0,170,Acme & Co,eng",
        " Bo , ,Lee,,Town,54321,,,g2,,,,,,",
        "Cy,C,Short,only,five",
        "Di,D,Bad\u0001,s,c,11111,di@x,p,g3,,,,,,",
        "Ann,B,O'Hara,1 Main St,Springfield,12345,ann@x,555-000-0000,g1,1.0,2.0,3.0,170,Acme & Co,eng",
    ]
    src = os.path.join(scratch, "users.csv")
    with open(src, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    out = os.path.join(scratch, "xml")
    delimited_to_xml(spark, src, out, NAMES, USER_XML_MASK, "left")
    back = sorted(tuple(r) for r in read_xml_records(spark, out, NAMES, "row").collect())
    assert back == sorted([("Ann", "B", "O'Hara", "ann@x")] * 2 + [(" Bo ", " ", "Lee", "")])
    check = xml_round_trip_check(spark, src, out, NAMES, USER_XML_MASK, "left").first()
    assert tuple(check) == (3, 3, 0, 0, True)


def test_sink_xml_fail_mode(spark, scratch):
    # Made up for the test: a value with a control character XML cannot hold.
    df = spark.createDataFrame([("ok",), ("bad\u0001",)], "v string")
    with pytest.raises(Exception):
        sink_xml(df, os.path.join(scratch, "x"), "row", on_unwritable="fail")


def test_csv_rollup_filters_reach_the_scan(spark, scratch, capsys):
    src = os.path.join(scratch, "r.csv")
    with open(src, "w") as f:
        f.write("dca,r1cart,URLTransaction,,1,Duration,,5,0,9,9\n")
        f.write("dca,r1cart,URLTransaction,/a,2,Duration,3,5,1,8,2000000000\n")
        f.write("dca,r1cart,URLTransaction,/a,3,Duration,3,5,0,9,2000000000\n")
        f.write("dca,r2cart,URLTransaction,/a,4,Duration,3,5,0,9,9\n")
    df = metrics_by_url_csv(spark, src)
    df.explain("formatted")
    assert "PushedFilters: [IsNotNull(pool), IsNotNull(report), IsNotNull(metric), EqualTo(pool,r1cart)" in capsys.readouterr().out
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("", 5, 0, 9, 9), ("/a", 10, 0, 9, 4000000000)]
