"""Stored summary tables kept current by merging batches, at most once each.

A stored table is a folder holding immutable version folders of the merged
summary (``v000001-<id>/`` …) and a small commit log (``_log/``) with one
row per merged batch: its id, the version it produced, that version's
folder and, for a partitioned table, the partition values it rewrote.

Merging a batch rolls the current rows and the batch's summary up once more
and writes a new version, then appends the log row; a batch id found in the
log is skipped, so re-running a batch changes nothing. A crash between the
two writes leaves an unreferenced folder and no log row, and the re-run
merges the batch again. Nothing is deleted or overwritten. One writer at a
time is assumed.

Without a partition column every version holds the whole table, so a merge
costs one pass over the summary (bounded by the number of distinct keys).
With ``partition_by`` (such as the month of a mail count) a version holds
only the partition values its batch touched; the current table takes, for
each value, the newest version that wrote it. Batches of a growing archive
touch only recent months, so a merge rewrites those and leaves the history
alone. The log is read on the driver; it has one row per merged batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letterpress.operators.aggregates import remerge_metric_summaries
from letterpress.plans.mail import mail_count
from letterpress.plans.metrics import (
    DEFAULT_METRIC,
    DEFAULT_POOL,
    DEFAULT_REPORT,
    metrics_by_url,
)
from letterpress.session import remove_folder

LOG_SCHEMA = "version INT, batch_id STRING, data_dir STRING, parts ARRAY<STRING>, row_schema STRING"


def _log(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table}/_log")
    except AnalysisException:
        return None


def _entries(spark: SparkSession, table: str) -> list:
    log = _log(spark, table)
    return [] if log is None else log.orderBy(F.col("version").desc()).collect()


def merged_batches(spark: SparkSession, table: str) -> DataFrame:
    """``(version, batch_id)`` of every batch merged into the table."""
    log = _log(spark, table)
    if log is None:
        return spark.createDataFrame([], "version INT, batch_id STRING")
    return log.select("version", "batch_id")


def _owners(entries: list, only: Sequence[str] | None = None) -> dict[str, list[str]]:
    """Version folder → the partition values it currently holds (newest writer wins)."""
    owners: dict[str, list[str]] = {}
    seen: set[str] = set()
    for entry in entries:  # newest first
        for value in entry["parts"] or []:
            if value not in seen and (only is None or value in only):
                seen.add(value)
                owners.setdefault(entry["data_dir"], []).append(value)
    return owners


def _current(
    spark: SparkSession, entries: list, partition_by: str | None, only: Sequence[str] | None = None
) -> DataFrame | None:
    """Current rows: the newest whole version, or per partition value its newest writer."""
    if not entries:
        return None
    # Read with the recorded schema: partition values are folder names, and
    # Spark would otherwise guess their type from them.
    schema = T.StructType.fromJson(json.loads(entries[0]["row_schema"]))
    if partition_by is None:
        return spark.read.schema(schema).parquet(entries[0]["data_dir"])
    frames = [
        spark.read.schema(schema).parquet(data_dir).where(F.col(partition_by).cast("string").isin(values))
        for data_dir, values in _owners(entries, only).items()
    ]
    if not frames:
        return None
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_stored(spark: SparkSession, table: str, partition_by: str | None = None) -> DataFrame | None:
    """The current rows of a stored table, or None before the first merge."""
    return _current(spark, _entries(spark, table), partition_by)


def upsert_batch(
    spark: SparkSession,
    table: str,
    batch_id: str,
    batch_summary: DataFrame,
    remerge: Callable[[DataFrame], DataFrame],
    partition_by: str | None = None,
) -> bool:
    """Merge ``batch_summary`` into the stored table; False when the batch was merged before.

    With ``partition_by`` only the partition values present in the batch
    are read, merged and written. Their list is collected to the driver, so
    the column should have few values per batch (months, days). The batch is
    summarised once, into a staging folder that is removed after the merge.
    :func:`compact_stored` folds the version folders when they become many.
    """
    entries = _entries(spark, table)
    if any(e["batch_id"] == batch_id for e in entries):
        return False
    version = entries[0]["version"] if entries else 0
    staged = f"{table}/_staged-{uuid.uuid4().hex}"
    batch_summary.write.parquet(staged)
    batch_summary = spark.read.schema(batch_summary.schema).parquet(staged)
    parts = None
    if partition_by is not None:
        touched = batch_summary.select(F.col(partition_by).cast("string")).distinct().collect()
        parts = [r[0] for r in touched]
        if any(p is None for p in parts):
            raise ValueError(f"partition column {partition_by!r} must not be NULL")
    current = _current(spark, entries, partition_by, parts)
    if current is not None:
        merged = remerge(current.unionByName(batch_summary.select(*current.columns)))
    else:
        merged = batch_summary
    _commit(spark, table, version + 1, batch_id, merged, partition_by, parts)
    remove_folder(spark, staged)
    return True


def _commit(
    spark: SparkSession,
    table: str,
    version: int,
    batch_id: str,
    rows: DataFrame,
    partition_by: str | None,
    parts: list | None,
) -> None:
    """Write a version folder, then append its log row (the commit)."""
    new_dir = f"{table}/v{version:06d}-{uuid.uuid4().hex}"
    # Grouped by partition value, so that each value is one file and not one per task.
    writer = rows.repartition(partition_by).write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(new_dir)
    row_schema = json.dumps(rows.schema.jsonValue())
    entry = spark.createDataFrame([(version, batch_id, new_dir, parts, row_schema)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table}/_log")


def compact_stored(spark: SparkSession, table: str, partition_by: str | None = None) -> bool:
    """Write the current rows as one new version that owns every partition value.

    After many merges a partitioned table's current rows span many version
    folders; compaction brings reads back to one folder. The rows do not
    change, and the compaction is logged like a batch. The partition values
    are collected to the driver, as in a merge.
    """
    entries = _entries(spark, table)
    current = _current(spark, entries, partition_by)
    if current is None:
        return False
    parts = None
    if partition_by is not None:
        parts = [r[0] for r in current.select(F.col(partition_by).cast("string")).distinct().collect()]
    _commit(spark, table, entries[0]["version"] + 1, f"compaction-{uuid.uuid4().hex}", current,
            partition_by, parts)
    return True


# Partition column of a stored mail-count table.
MONTH_PART = "month_part"


def merge_mail_counts(
    spark: SparkSession, table: str, batch_mails: DataFrame, batch_id: str
) -> bool:
    """Add a new archive batch's ``(month, email)`` counts to a stored count table.

    The table is partitioned by month, so a batch rewrites only its months.
    Months are unchecked text; all that are not ``yyyy-MM`` share one partition.
    """

    def remerge(df: DataFrame) -> DataFrame:
        return df.groupBy(MONTH_PART, "month", "email").agg(F.sum("mail_count").alias("mail_count"))

    real = F.col("month").rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")
    counts = mail_count(batch_mails).withColumn(MONTH_PART, F.when(real, F.col("month")).otherwise("other"))
    return upsert_batch(spark, table, batch_id, counts, remerge, partition_by=MONTH_PART)


def read_mail_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """Current ``(month, email, mail_count)`` of a stored count table."""
    stored = read_stored(spark, table, partition_by=MONTH_PART)
    return None if stored is None else stored.select("month", "email", "mail_count")


# Hash buckets of a stored per-URL summary; a batch rewrites only the buckets
# its URLs fall into.
URL_BUCKETS = 256
_BUCKET = "url_bucket"


def merge_url_summaries(
    spark: SparkSession,
    table: str,
    batch_reports: DataFrame,
    batch_id: str,
    pool: str = DEFAULT_POOL,
    report: str = DEFAULT_REPORT,
    metric: str = DEFAULT_METRIC,
    buckets: int = URL_BUCKETS,
) -> bool:
    """Merge a batch of report lines, filtered and summarised per URL, into a stored table.

    URLs have no natural partition, so the table is partitioned by a hash
    bucket of the URL; a batch touching few URLs rewrites few buckets. Keep
    ``buckets`` the same for the life of a table.
    """

    def remerge(df: DataFrame) -> DataFrame:
        return remerge_metric_summaries(df, [_BUCKET, "url"])

    summary = metrics_by_url(batch_reports, pool, report, metric)
    bucketed = summary.withColumn(
        _BUCKET, F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")
    ).select(_BUCKET, *summary.columns)
    return upsert_batch(spark, table, batch_id, bucketed, remerge, partition_by=_BUCKET)


def read_url_summaries(spark: SparkSession, table: str) -> DataFrame | None:
    """Current per-URL summaries of a stored table."""
    stored = read_stored(spark, table, partition_by=_BUCKET)
    return None if stored is None else stored.drop(_BUCKET)


def apply_batches(
    spark: SparkSession,
    table: str,
    batches: Sequence[tuple[str, DataFrame]],
    merge: Callable[[SparkSession, str, DataFrame, str], bool],
    read: Callable[[SparkSession, str], DataFrame | None] = read_stored,
) -> DataFrame:
    """Merge batches in order and return the stored table."""
    for batch_id, batch in batches:
        merge(spark, table, batch, batch_id)
    stored = read(spark, table)
    if stored is None:
        raise ValueError("no batch was given")
    return stored
