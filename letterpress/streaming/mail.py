"""Running mail counts per month and sender over an archive read as a stream.

The stream keeps the running count of each (month, email) in the state
store and emits the pairs that changed in each micro-batch. The current
counts are the latest change of each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from letterpress.plans.mail import project_month_sender
from letterpress.streaming.changes import ChangeTable, compact_changes, current_rows, latest_of, start_changes
from letterpress.tables import MAIL_SCHEMA

KEYS = ["month", "email"]
MAIL_COUNTS = ChangeTable("month STRING, email STRING, mail_count BIGINT", latest_of(KEYS, ["mail_count"]))


def mail_count_stream(
    spark: SparkSession,
    source_folder: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    schema: T.StructType = MAIL_SCHEMA,
    file_format: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running count of mails per month prefix and sender address."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    mails = reader.load(source_folder)
    counts = (
        project_month_sender(mails)
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("mail_count"))
    )

    return start_changes(counts.writeStream.outputMode("update"), table, checkpoint, available_now)


def read_stream_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(month, email, mail_count)``: the latest change of each pair."""
    return current_rows(spark, table, MAIL_COUNTS)


def compact_stream_counts(spark: SparkSession, table: str) -> int:
    """Fold all changes so far into a new snapshot; returns the last micro-batch it covers."""
    return compact_changes(spark, table, MAIL_COUNTS)
