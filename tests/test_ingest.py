"""Typed ingest with a quarantine: valid rows plus quarantined records equal the records read."""

import datetime as dt
import gzip
import os

from pyspark.sql import Observation

from letterpress.plans.archive import mail_count_archive
from letterpress.plans.ingest import (
    mail_archive_ingest,
    read_ingested_mails,
    read_ingested_reports,
    read_quarantine,
    report_csv_ingest,
)

RS, FS = "##//##", "#|#"


def test_mail_archive_ingest_quarantines_bad_records(spark, scratch):
    # Made up for the test: a tiny archive with a short record and bad send times.
    records = [
        ["m1", "2014-01-01-10:00:00", "A <a@x>", "s", "body\r\nline", "null", "ignored extra"],
        ["m2", "2014-02-30-10:00:00", "B <b@x>", "s", "b", "m1"],
        ["m3", "2014-01-01-10:00:00", "C <c@x>", "s"],
        ["m4", "2014-1-1-10:00:00", "D <d@x>", "", "", ""],
        ["m1", "2014-01-01-10:00:00", "A <a@x>", "s", "body\r\nline", "null"],
    ]
    src = os.path.join(scratch, "a.gz")
    with gzip.open(src, "wt", encoding="utf-8", newline="") as f:
        f.write(RS.join(FS.join(r) for r in records))
    dest = os.path.join(scratch, "table")
    mail_archive_ingest(spark, src, dest)
    valid = read_ingested_mails(spark, dest).collect()
    assert len(valid) == 2
    assert all(r.sent_at == dt.datetime(2014, 1, 1, 10) and r.body == "body\r\nline" for r in valid)
    bad = sorted((r.reason, r.raw_text.split(FS)[0]) for r in read_quarantine(spark, dest).collect())
    assert bad == [("bad_timestamp", "m2"), ("bad_timestamp", "m4"), ("short_record", "m3")]


def test_report_csv_ingest_quarantines_bad_lines(spark, scratch):
    # Made up for the test: report lines with a wrong field count and bad numbers.
    lines = [
        "dca,r1cart,URLTransaction,/a,1,Duration,,5,0,9,9",
        "dca,r1cart,URLTransaction,,2,Duration,3,5,0,9,9",
        "dca,r1cart,URLTransaction,/a,3,Duration,,5,0,9",
        "dca,r1cart,URLTransaction,/a,x,Duration,,5,0,9,9",
        "dca,r1cart,URLTransaction,/a,4,Duration,,5,0,9,99999999999",
        "dca,r1cart,URLTransaction,/a,5,Duration,1.5,5,0,9,9",
        "dca,r1cart,URLTransaction,/a,6,Duration,, 5,0,9,9",
    ]
    src = os.path.join(scratch, "r.csv")
    with open(src, "w", newline="") as f:
        f.write("\r\n".join(lines) + "\n")
    dest = os.path.join(scratch, "table")
    report_csv_ingest(spark, src, dest, crlf=True)
    valid = sorted((tuple(r) for r in read_ingested_reports(spark, dest).collect()), key=lambda r: r[4])
    assert [r[4] for r in valid] == [1, 2]
    assert valid[1][3] == "" and valid[0][6] is None and valid[1][6] == 3
    reasons = sorted(r.reason for r in read_quarantine(spark, dest).collect())
    assert reasons == ["bad_number"] * 4 + ["field_count"]
    assert len(valid) + len(reasons) == len(lines)


def test_archive_count_observes_malformed_records(spark, scratch):
    # Made up for the test: one record too short and one sender without '>'.
    records = [
        ["m1", "2014-01-01-10:00:00", "A <a@x>"],
        ["m2", "2014-01-01-10:00:00", "B <b@x"],
        ["m3", "2014-0"],
        ["m4", "2014-01-02-10:00:00", "A <a@x>", "s", "b", "m1"],
    ]
    src = os.path.join(scratch, "a.gz")
    with gzip.open(src, "wt", encoding="utf-8", newline="") as f:
        f.write(RS.join(FS.join(r) for r in records) + RS)
    seen = Observation("malformed")
    counts = mail_count_archive(spark, src, observation=seen).collect()
    assert [(r.month, r.email, r.mail_count) for r in counts] == [("2014-01", "a@x", 2)]
    assert seen.get["malformed_rows"] == 2
