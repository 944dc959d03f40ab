"""Spreading rows over more tasks than their input splits give."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows round-robin over ``partitions`` tasks; without a number they stay where they are.

    A single gzip file is read by one task, and per-row work would then leave
    the other cores idle. Only the caller knows whether that is worth a shuffle.
    """
    return df.repartition(partitions) if partitions else df
