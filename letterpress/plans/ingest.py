"""Ingest raw archives and report files into typed tables with a quarantine.

One pass over the input writes one Parquet table partitioned by ``status``:
``status=valid`` holds the typed rows, ``status=quarantined`` the raw text of
rejected records with the reason. Readers pick a side by partition pruning,
so the source is read and validated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterpress.functions.mail import parse_mail_timestamp
from letterpress.sources.delimited import (
    MAIL_FIELD_SEP,
    MAIL_RECORD_SEP,
    read_records,
    split_fields,
)
from letterpress.sources.csv import INTEGER_TEXT
from letterpress.tables import MAIL_FIELDS, REPORT_SCHEMA

VALID = "valid"
QUARANTINED = "quarantined"


def _write_split(
    checked: DataFrame, typed: Sequence[tuple[str, Column]], reason: Column, dest: str
) -> None:
    valid = reason.isNull()
    out = checked.select(
        *[F.when(valid, expr).alias(name) for name, expr in typed],
        F.when(reason.isNotNull(), F.col("value")).alias("raw_text"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )
    out.write.partitionBy("status").parquet(dest)


def read_valid(spark: SparkSession, dest: str, columns: Sequence[str]) -> DataFrame:
    """The typed rows of an ingested table."""
    return spark.read.parquet(dest).where(F.col("status") == VALID).select(*columns)


def read_quarantine(spark: SparkSession, dest: str) -> DataFrame:
    """``(raw_text, reason)`` of the records an ingest rejected."""
    return spark.read.parquet(dest).where(F.col("status") == QUARANTINED).select("raw_text", "reason")


# Typed mail columns, in archive order.
MAIL_TABLE_COLUMNS = MAIL_FIELDS


def mail_archive_ingest(
    spark: SparkSession,
    src: str | Sequence[str],
    dest: str,
    record_sep: str = MAIL_RECORD_SEP,
    field_sep: str = MAIL_FIELD_SEP,
    min_partitions: int | None = None,
) -> None:
    """Load a delimited (gzip) mail archive into a typed mail table.

    A record is valid with at least six fields and a send time that parses
    strictly as UTC ``yyyy-MM-dd-HH:mm:ss``; fields past the sixth are
    ignored. Invalid records are quarantined with reason ``short_record``
    or ``bad_timestamp``.
    """
    records = split_fields(read_records(spark, src, record_sep, min_partitions), field_sep)
    fields = F.col("fields")
    sent_at = parse_mail_timestamp(F.get(fields, 1))
    reason = F.when(F.size(fields) < len(MAIL_FIELDS), F.lit("short_record")).when(
        sent_at.isNull(), F.lit("bad_timestamp")
    )
    typed = [(name, sent_at if i == 1 else F.get(fields, i)) for i, name in enumerate(MAIL_FIELDS)]
    _write_split(records, typed, reason, dest)


def read_ingested_mails(spark: SparkSession, dest: str) -> DataFrame:
    return read_valid(spark, dest, MAIL_TABLE_COLUMNS)


def report_csv_ingest(
    spark: SparkSession,
    src: str | Sequence[str],
    dest: str,
    schema: T.StructType = REPORT_SCHEMA,
    optional: Sequence[str] = ("value",),
    field_sep: str = ",",
    crlf: bool = False,
) -> None:
    """Load headerless comma-separated report lines into a typed table.

    A line is valid with exactly as many fields as the schema and every
    number a valid integer of its type; fields named in ``optional`` may be
    empty (NULL). Text fields are kept exactly, empty as empty. Other lines
    are quarantined with reason ``field_count`` or ``bad_number``. Lines end
    with LF, so text may hold CR; with ``crlf`` one CR before it is dropped.
    """
    lines = read_records(spark, src, "\n")
    if crlf:
        lines = lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))
    records = split_fields(lines, field_sep)
    fields = F.col("fields")
    typed: list[tuple[str, Column]] = []
    bad_number: Column = F.lit(False)
    for i, f in enumerate(schema.fields):
        text = F.get(fields, i)
        if isinstance(f.dataType, T.StringType):
            typed.append((f.name, text))
            continue
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(f.dataType))
        if f.name in optional:
            value = F.when(text != "", value)
            bad = (text != "") & value.isNull()
        else:
            bad = value.isNull()
        bad_number = bad_number | bad
        typed.append((f.name, value))
    reason = F.when(F.size(fields) != len(schema.fields), F.lit("field_count")).when(
        bad_number, F.lit("bad_number")
    )
    _write_split(records, typed, reason, dest)


def read_ingested_reports(spark: SparkSession, dest: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    return read_valid(spark, dest, [f.name for f in schema.fields])
