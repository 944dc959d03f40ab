"""Mail jobs: counts per month and sender, count lines, reply graph, review lists."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from letterpress.functions.lines import format_count_line
from letterpress.functions.mail import (
    extract_sender_email,
    format_month,
    month_prefix,
    parse_mail_timestamp,
)
from letterpress.operators.joins import reply_pair_counts
from letterpress.tables import MAIL_FIELDS

# Reasons a mail row is set aside for review, in the order they are tested.
REASON_SHORT_RECORD = "short_record"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_BAD_SENDER = "bad_sender"


# Prefix of the observed metric that counts malformed rows while a job runs;
# Spark reports it to query listeners and in streaming progress. Each use
# gets its own suffix, so two counts can meet in one plan.
MALFORMED_METRIC = "malformed_mail_rows"


def _keep_well_formed(df: DataFrame, ok, observation: Observation | None, on_malformed: str) -> DataFrame:
    counted = F.count_if(~ok).alias("malformed_rows")
    name = f"{MALFORMED_METRIC}_{uuid.uuid4().hex[:12]}"
    df = df.observe(observation if observation is not None else name, counted)
    if on_malformed == "drop":
        return df.where(ok)
    if on_malformed == "fail":
        return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("malformed mail row"))))
    raise ValueError(f"on_malformed is 'drop' or 'fail', not {on_malformed!r}")


def project_month_sender(
    mails: DataFrame, on_malformed: str = "drop", observation: Observation | None = None
) -> DataFrame:
    """``(month, email)`` per mail: the raw month prefix and the sender address.

    Rows without a seven-character ``sent_at`` or a sender address are
    malformed; they are dropped (or stop the job with ``fail``). They are
    counted while the job runs, in the given ``Observation`` or else in an
    observed metric named ``malformed_mail_rows_<suffix>``.
    """
    projected = mails.select(
        month_prefix("sent_at").alias("month"), extract_sender_email("sender").alias("email")
    )
    ok = F.col("month").isNotNull() & F.col("email").isNotNull()
    return _keep_well_formed(projected, ok, observation, on_malformed)


def mail_count(
    mails: DataFrame, on_malformed: str = "drop", observation: Observation | None = None
) -> DataFrame:
    """``(month, email, mail_count)``: mails per month prefix and sender address.

    Repeated rows each count. Counting is partial per task before the
    shuffle, so a sender writing a third of all mail costs one row per task.
    """
    return (
        project_month_sender(mails, on_malformed, observation)
        .groupBy("month", "email")
        .agg(F.count(F.lit(1)).alias("mail_count"))
    )


def parsed_month_sender(
    mails: DataFrame, on_malformed: str = "drop", observation: Observation | None = None
) -> DataFrame:
    """``(month, email)`` with the month of the strictly parsed UTC send time."""
    projected = mails.select(
        format_month(parse_mail_timestamp("sent_at")).alias("month"),
        extract_sender_email("sender").alias("email"),
    )
    ok = F.col("month").isNotNull() & F.col("email").isNotNull()
    return _keep_well_formed(projected, ok, observation, on_malformed)


def mail_count_by_parsed_month(
    mails: DataFrame, on_malformed: str = "drop", observation: Observation | None = None
) -> DataFrame:
    """``(month, email, n, line)`` over parsed send times, with the text line."""
    counts = (
        parsed_month_sender(mails, on_malformed, observation)
        .groupBy("month", "email")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.withColumn("line", format_count_line("month", "email", "n"))


def mail_count_by_week(
    mails: DataFrame, on_malformed: str = "drop", observation: Observation | None = None
) -> DataFrame:
    """``(week, email, mail_count)`` per ISO week (``yyyy-Www``, week 1 holds the first Thursday).

    Send times are parsed strictly, as for :func:`mail_count_lines`.
    """
    date = F.when(
        parse_mail_timestamp("sent_at").isNotNull(), F.try_to_date(F.substring("sent_at", 1, 10), "yyyy-MM-dd")
    )
    # The year of a week is that of its Thursday.
    year = F.year(F.date_add(F.date_trunc("week", date).cast("date"), 3))
    projected = mails.select(
        F.format_string("%04d-W%02d", year, F.weekofyear(date)).alias("week"),
        extract_sender_email("sender").alias("email"),
        date.isNotNull().alias("dated"),
    )
    ok = F.col("dated") & F.col("email").isNotNull()
    return (
        _keep_well_formed(projected, ok, observation, on_malformed)
        .groupBy("week", "email")
        .agg(F.count(F.lit(1)).alias("mail_count"))
    )


def mail_count_lines(
    mails: DataFrame, on_malformed: str = "drop", observation: Observation | None = None
) -> DataFrame:
    """``line``: ``yyyy-MM address count`` per month of the parsed send time and sender."""
    return mail_count_by_parsed_month(mails, on_malformed, observation).select("line")


def reply_graph(mails: DataFrame) -> DataFrame:
    """``(parent_email, reply_email, reply_count)``: direct replies per ordered address pair."""
    return reply_pair_counts(mails)


def malformed_mails(mails: DataFrame) -> DataFrame:
    """Rows the month, address or timestamp rules reject, with the first reason found."""
    any_null = F.lit(False)
    for name in MAIL_FIELDS:
        any_null = any_null | F.col(name).isNull()
    reason = (
        F.when(any_null, F.lit(REASON_SHORT_RECORD))
        .when(parse_mail_timestamp("sent_at").isNull(), F.lit(REASON_BAD_TIMESTAMP))
        .when(extract_sender_email("sender").isNull(), F.lit(REASON_BAD_SENDER))
    )
    return mails.select("message_id", "sent_at", "sender", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Check SQL (DuckDB) over a ``mails`` view, used by the tests.
def _well_formed_month_sender(month_sql: str) -> str:
    from letterpress.functions.mail import sender_email_sql

    return (
        f"SELECT {month_sql} AS month, {sender_email_sql('sender')} AS email FROM mails"
    )


_PREFIX_PAIRS_SQL = (
    "SELECT * FROM ("
    + _well_formed_month_sender("CASE WHEN length(sent_at) >= 7 THEN substr(sent_at, 1, 7) END")
    + ") WHERE month IS NOT NULL AND email IS NOT NULL"
)

PROJECT_MONTH_SENDER_SQL = _PREFIX_PAIRS_SQL

MAIL_COUNT_SQL = f"""
SELECT month, email, count(*) AS mail_count FROM ({_PREFIX_PAIRS_SQL}) GROUP BY month, email
"""

_PARSED_PAIRS_SQL = (
    "SELECT * FROM ("
    + _well_formed_month_sender(
        r"strftime(CASE WHEN regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}') "
        "THEN try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') END, '%Y-%m')"
    )
    + ") WHERE month IS NOT NULL AND email IS NOT NULL"
)

FORMAT_COUNT_LINE_SQL = f"""
SELECT month, email, n, month || ' ' || email || ' ' || CAST(n AS VARCHAR) AS line
FROM (SELECT month, email, count(*) AS n FROM ({_PARSED_PAIRS_SQL}) GROUP BY month, email)
"""

MAIL_COUNT_LINES_SQL = f"SELECT line FROM ({FORMAT_COUNT_LINE_SQL})"

_ADDRESSED_SQL = (
    "SELECT message_id, reply_to, "
    + "CASE WHEN strpos(substr(sender, strpos(sender, '<') + 1), '>') > 0 "
    + "THEN substr(substr(sender, strpos(sender, '<') + 1), 1, "
    + "strpos(substr(sender, strpos(sender, '<') + 1), '>') - 1) END AS email FROM mails"
)

JOIN_REPLIES_SQL = f"""
SELECT p.email AS parent_email, r.email AS reply_email
FROM ({_ADDRESSED_SQL}) p JOIN ({_ADDRESSED_SQL}) r ON p.message_id = r.reply_to
WHERE p.email IS NOT NULL AND r.email IS NOT NULL
"""

REPLY_GRAPH_SQL = f"""
SELECT parent_email, reply_email, count(*) AS reply_count
FROM ({JOIN_REPLIES_SQL}) GROUP BY parent_email, reply_email
"""

MALFORMED_MAILS_SQL = r"""
SELECT message_id, sent_at, sender, reason FROM (
  SELECT message_id, sent_at, sender,
    CASE WHEN message_id IS NULL OR sent_at IS NULL OR sender IS NULL OR subject IS NULL
              OR body IS NULL OR reply_to IS NULL THEN 'short_record'
         WHEN NOT regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}')
              OR try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') IS NULL THEN 'bad_timestamp'
         WHEN strpos(substr(sender, strpos(sender, '<') + 1), '>') = 0 THEN 'bad_sender'
    END AS reason
  FROM mails)
WHERE reason IS NOT NULL
"""


def reply_latency_by_month(mails: DataFrame) -> DataFrame:
    """How fast replies follow their parent, per calendar month of the reply.

    ``(month, replies, mean_latency_seconds, max_latency_seconds)`` over
    every (parent row, reply row) pair whose send times both parse; a
    reply sent before its parent counts with a negative latency. The join
    is on the parent id; a thread root holding a third of all replies is a
    skewed key that adaptive execution splits.
    """
    sent = parse_mail_timestamp("sent_at")
    parents = mails.select(F.col("message_id"), sent.alias("parent_at")).where(
        F.col("parent_at").isNotNull()
    )
    replies = mails.select(F.col("reply_to"), sent.alias("reply_at")).where(
        F.col("reply_at").isNotNull() & F.col("reply_to").isNotNull()
    )
    pairs = parents.join(replies, parents["message_id"] == replies["reply_to"], "inner")
    latency = (F.unix_seconds("reply_at") - F.unix_seconds("parent_at")).alias("latency")
    return (
        pairs.select(format_month("reply_at").alias("month"), latency)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.avg("latency").alias("mean_latency_seconds"),
            F.max("latency").alias("max_latency_seconds"),
        )
    )


REPLY_LATENCY_BY_MONTH_SQL = r"""
WITH t AS (
  SELECT message_id, reply_to,
         CASE WHEN regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}')
              THEN try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') END AS at
  FROM mails)
SELECT strftime(r.at, '%Y-%m') AS month, count(*) AS replies,
       avg(epoch(r.at) - epoch(p.at)) AS mean_latency_seconds,
       CAST(max(epoch(r.at) - epoch(p.at)) AS BIGINT) AS max_latency_seconds
FROM t p JOIN t r ON p.message_id = r.reply_to
WHERE p.at IS NOT NULL AND r.at IS NOT NULL
GROUP BY 1
"""

MAIL_COUNT_BY_WEEK_SQL = r"""
SELECT strftime(sent, '%G-W%V') AS week, email, count(*) AS mail_count
FROM (SELECT CASE WHEN regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') END AS sent,
             nullif(regexp_extract(CASE WHEN contains(sender, '<') THEN substr(sender, instr(sender, '<') + 1)
                                        ELSE sender END, '(?s)^([^>]*>)', 1), '') AS bracketed,
             left(bracketed, length(bracketed) - 1) AS email
      FROM mails)
WHERE sent IS NOT NULL AND email IS NOT NULL
GROUP BY ALL
"""
