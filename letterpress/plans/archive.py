"""Mail jobs that read the delimited (gzip) archive end to end.

Each job selects its fields with the same masks the archive readers have
always used and then runs the table job on them. Gzip files are one task
each; ``min_partitions`` spreads the records before the per-record work
when the files keep too few cores busy (or fewer than ``min_partitions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from letterpress.plans.mail import mail_count, mail_count_lines, reply_graph
from letterpress.plans.tfidf import mail_tfidf
from letterpress.sinks.text import sink_lines, sink_tuple_text
from letterpress.operators.partitioning import spread
from letterpress.sources.delimited import scan_gzip

# Archive field masks, rightmost digit is field 0 unless noted.
COUNT_MASK = "000110"  # sent_at, sender
TFIDF_MASK = "010001"  # message_id, body
REPLY_MASK = "100101"  # message_id, sender, reply_to
LINES_MASK_LEFT = "011000"  # sent_at, sender; first digit is field 0


def mail_count_archive(
    spark: SparkSession,
    path: str | Sequence[str],
    observation: Observation | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """``(month, email, mail_count)`` from archive files; malformed records are counted and left out."""
    mails = scan_gzip(
        spark, path, ["sent_at", "sender"], mask=COUNT_MASK, order="right",
    )
    return mail_count(spread(mails, min_partitions), observation=observation)


def mail_count_lines_archive(
    spark: SparkSession,
    path: str | Sequence[str],
    out: str,
    min_partitions: int | None = None,
) -> None:
    """Write ``yyyy-MM address count`` lines computed from archive files to ``out``.

    Records lacking the time or sender field are dropped silently.
    """
    mails = scan_gzip(
        spark, path, ["sent_at", "sender"], mask=LINES_MASK_LEFT, order="left",
        short_records="drop",
    )
    sink_lines(mail_count_lines(spread(mails, min_partitions)), out)


def mail_tfidf_archive(
    spark: SparkSession,
    path: str | Sequence[str],
    out: str,
    min_partitions: int | None = None,
) -> None:
    """Write ``(message_id,term,tfidf)`` lines scored from archive files to ``out``.

    A record without a body has no terms but still counts in N.
    """
    mails = scan_gzip(
        spark, path, ["message_id", "body"], mask=TFIDF_MASK, order="right",
    )
    sink_tuple_text(mail_tfidf(mails, min_partitions=min_partitions), out)


def reply_graph_archive(
    spark: SparkSession,
    path: str | Sequence[str],
    min_partitions: int | None = None,
) -> DataFrame:
    """The weighted reply graph from archive files; a missing reply-to field is NULL."""
    mails = scan_gzip(
        spark, path, ["message_id", "sender", "reply_to"], mask=REPLY_MASK, order="right",
    )
    return reply_graph(spread(mails, min_partitions))
