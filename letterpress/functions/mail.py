"""Column expressions over mail fields: sender address, month and send time.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. None depends on the session time zone: send times are read
and written as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a mail send time.
MAIL_TIME_FORMAT = "yyyy-MM-dd-HH:mm:ss"

# Whole-text shape of a send time; Java's \d is ASCII digits only.
_MAIL_TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}\z"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_sender_email(sender: Column | str) -> Column:
    """Address part of a sender text.

    The text after the first ``<`` (from the start when there is none) up to
    the next ``>``, kept exactly. NULL when the sender is NULL or that ``>``
    is missing, so callers can treat NULL as "malformed".
    """
    s = _col(sender)
    start = F.instr(s, "<") + 1
    end = F.position(F.lit(">"), s, start)
    return F.when(end > 0, F.substring(s, start, end - start))


def month_prefix(sent_at: Column | str) -> Column:
    """First seven characters of the raw send time, unchecked; NULL if shorter."""
    s = _col(sent_at)
    return F.when(F.length(s) >= 7, F.substring(s, 1, 7))


def parse_mail_timestamp(sent_at: Column | str) -> Column:
    """Parse ``yyyy-MM-dd-HH:mm:ss`` as a UTC instant, strictly.

    The whole text must match with zero-padded fields, and the date and time
    must exist; otherwise the result is NULL. The instant is computed from
    the calendar date and the time of day, so it does not depend on the
    session time zone.
    """
    s = _col(sent_at)
    date = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    hour = F.substring(s, 12, 2).cast("int")
    minute = F.substring(s, 15, 2).cast("int")
    second = F.substring(s, 18, 2).cast("int")
    valid = (
        s.rlike(_MAIL_TIME_SHAPE)
        & date.isNotNull()
        & (hour < 24)
        & (minute < 60)
        & (second < 60)
    )
    epoch = (
        F.unix_date(date).cast("long") * _SECONDS_PER_DAY
        + hour * 3600
        + minute * 60
        + second
    )
    return F.when(valid, F.timestamp_seconds(epoch))


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def format_mail_timestamp(ts: Column | str) -> Column:
    """Write a timestamp back as ``yyyy-MM-dd-HH:mm:ss`` in UTC."""
    t = _col(ts)
    secs = F.unix_seconds(t)
    day_secs = secs - F.floor(secs / _SECONDS_PER_DAY) * _SECONDS_PER_DAY
    hh = F.lpad((day_secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((day_secs % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((day_secs % 60).cast("string"), 2, "0")
    return F.concat(
        F.date_format(_utc_date(t), "yyyy-MM-dd"), F.lit("-"), hh, F.lit(":"), mm, F.lit(":"), ss
    )


def format_month(ts: Column | str) -> Column:
    """Calendar month ``yyyy-MM`` of a timestamp, in UTC."""
    return F.date_format(_utc_date(_col(ts)), "yyyy-MM")


# Check SQL (DuckDB) for the column expressions above, used by the tests
# to check the Spark results with an independent engine.
def sender_email_sql(s: str) -> str:
    rest = f"substr({s}, strpos({s}, '<') + 1)"
    return f"CASE WHEN strpos({rest}, '>') > 0 THEN substr({rest}, 1, strpos({rest}, '>') - 1) END"


def month_prefix_sql(s: str) -> str:
    return f"CASE WHEN length({s}) >= 7 THEN substr({s}, 1, 7) END"


def parsed_time_sql(s: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({s}, '\d{{4}}-\d{{2}}-\d{{2}}-\d{{2}}:\d{{2}}:\d{{2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%d-%H:%M:%S') END"
    )


MONTH_PREFIX_QUERY_SQL = f"""
SELECT message_id, sent_at, {month_prefix_sql('sent_at')} AS month FROM mails
"""

EXTRACT_SENDER_EMAIL_QUERY_SQL = f"""
SELECT message_id, sender, {sender_email_sql('sender')} AS email FROM mails
"""

PARSE_MAIL_TIMESTAMP_QUERY_SQL = f"""
SELECT message_id, sent_at, parsed, strftime(parsed, '%Y-%m-%d-%H:%M:%S') AS formatted
FROM (SELECT message_id, sent_at, {parsed_time_sql('sent_at')} AS parsed FROM mails)
"""

FORMAT_MONTH_QUERY_SQL = f"""
SELECT message_id, strftime({parsed_time_sql('sent_at')}, '%Y-%m') AS month FROM mails
"""
