"""Thread summaries and metric changes, worked out by hand."""

from datetime import date

from letterpress.plans.discussions import mail_thread_summary
from letterpress.plans.trends import metric_change_by_url
from letterpress.tables import MAIL_SCHEMA, REPORT_SCHEMA


def test_threads_join_replies_in_both_directions_and_through_cycles(spark):
    at = "2014-01-0{}-00:00:00".format
    mails = spark.createDataFrame(
        [
            ("b", at(2), "B <b@x>", "s", "t", "null"),
            ("a", at(1), "A <a@x>", "s", "t", "b"),
            ("c", "never", "B <b@x>", "s", "t", "a"),
            ("c", at(5), "none", "s", "t", None),
            ("y", at(3), "Y <y@x>", "s", "t", "z"),
            ("z", at(4), "Y <y@x>", "s", "t", "y"),
            ("self", at(6), "S <s@x>", "s", "t", "self"),
            ("alone", None, None, None, None, "gone"),
        ],
        MAIL_SCHEMA,
    )
    found = {
        r.thread_id: (r.mail_count, r.participant_count, r.first_sent_at and r.first_sent_at.day, r.last_sent_at and r.last_sent_at.day)
        for r in mail_thread_summary(mails).collect()
    }
    assert found == {"b": (3, 2, 1, 5), "y": (2, 1, 3, 4), "self": (1, 1, 6, 6), "alone": (1, 0, None, None)}
    assert mail_thread_summary(mails.limit(0)).count() == 0


def test_change_looks_back_seven_calendar_days(spark):
    day = 86_400_000
    values = {"pool": "r1cart", "report": "URLTransaction", "metric": "Duration", "colo": "c", "min": 0, "max": 0}

    def line(url, ts, count, total):
        row = values | {"url": url, "ts": ts, "count": count, "sum": total}
        return tuple(row.get(f.name) for f in REPORT_SCHEMA)

    lines = [line("u", 0, 1, 10), line("u", day - 1, 1, 30), line("u", 7 * day, 2, 80), line("u", 15 * day, 1, 5),
             line(None, day, 0, 7), line(None, 2 * day, 1, 7)]
    found = metric_change_by_url(spark.createDataFrame(lines, REPORT_SCHEMA)).collect()
    assert {(r.url, r.day): (r.mean_value, r.previous_mean, r.change) for r in found} == {
        ("u", date(1970, 1, 1)): (20.0, None, None),
        ("u", date(1970, 1, 8)): (40.0, 20.0, 2.0),
        ("u", date(1970, 1, 16)): (5.0, None, None),
        (None, date(1970, 1, 2)): (None, None, None),
        (None, date(1970, 1, 3)): (7.0, None, None),
    }
