"""Durable tables that a stream keeps current by appending what changed.

Each micro-batch appends its rows to ``<table>/changes``, in a partition of its own
number. The current rows are all changes merged. A micro-batch that is repeated after
a failure appends the same rows under the same number, and merging rows twice
changes nothing, so a stream can stop and start at any time.

``compact_changes`` folds the changes into a snapshot (``<table>/snapshots/…``,
recorded in ``<table>/_snapshots``); readers then take the latest snapshot and only
the changes of later micro-batches. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SNAPSHOT_LOG_SCHEMA = "upto BIGINT, data_dir STRING"


@dataclass(frozen=True)
class ChangeTable:
    """``schema`` of the rows, and ``merge`` from rows with a ``batch_id`` to the current rows.

    Merging must allow repeated rows, and rows that were merged before.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame]


def latest_of(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge by taking each key's values from its last micro-batch."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


def start_changes(
    writer: DataStreamWriter,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StreamingQuery:
    """Start a stream that appends ``prepare(rows of a micro-batch)`` to the table's changes."""

    def append(rows: DataFrame, batch_id: int) -> None:
        prepare(rows).write.mode("append").parquet(f"{table}/changes/batch_id={batch_id}")

    writer = writer.foreachBatch(append).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str | None]:
    try:
        log = spark.read.schema(SNAPSHOT_LOG_SCHEMA).parquet(f"{table}/_snapshots")
    except AnalysisException:
        return -1, None
    last = log.orderBy(F.col("upto").desc()).limit(1).collect()
    return (last[0]["upto"], last[0]["data_dir"]) if last else (-1, None)


def _rows(spark: SparkSession, table: str, kind: ChangeTable) -> tuple[DataFrame, int]:
    """The latest snapshot with all later changes, and the last micro-batch the snapshot covers."""
    upto, snapshot = _latest_snapshot(spark, table)
    schema = f"{kind.schema}, batch_id BIGINT"
    try:
        changes = spark.read.schema(schema).parquet(f"{table}/changes").where(F.col("batch_id") > upto)
    except AnalysisException:
        changes = spark.createDataFrame([], schema)
    if snapshot:
        before = spark.read.schema(kind.schema).parquet(snapshot)
        changes = before.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(changes)
    return changes, upto


def current_rows(spark: SparkSession, table: str, kind: ChangeTable) -> DataFrame:
    """The table as of its last complete micro-batch; empty before the first."""
    return kind.merge(_rows(spark, table, kind)[0])


def compact_changes(spark: SparkSession, table: str, kind: ChangeTable) -> int:
    """Fold all changes so far into a new snapshot; returns the last micro-batch it covers.

    Safe beside a running stream: changes of micro-batches after the last one seen
    here stay in the change table.
    """
    rows, upto = _rows(spark, table, kind)
    newest = rows.agg(F.max("batch_id")).first()[0]
    if newest is None or newest == upto:
        return upto
    folder = f"{table}/snapshots/upto-{newest:09d}-{uuid.uuid4().hex}"
    kind.merge(rows.where(F.col("batch_id") <= newest)).write.parquet(folder)
    entry = spark.createDataFrame([(newest, folder)], SNAPSHOT_LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table}/_snapshots")
    return newest
