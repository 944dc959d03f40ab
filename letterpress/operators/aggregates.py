"""Grouped counts and the merge of pre-aggregated metric summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_keys(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key combination; NULL is a key value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_per_element(df: DataFrame, name: str = "n") -> DataFrame:
    """Occurrences of each distinct whole row."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def metric_merge_columns(
    count: str = "count", low: str = "min", high: str = "max", total: str = "sum"
) -> list:
    """Aggregates that merge summaries: sum of counts, least min, greatest max, sum of sums.

    Sums are taken in 64 bits, so group totals beyond 32 bits do not wrap.
    """
    return [
        F.sum(F.col(count).cast("long")).alias("total_count"),
        F.min(low).alias("min_value"),
        F.max(high).alias("max_value"),
        F.sum(F.col(total).cast("long")).alias("total_sum"),
    ]


def merge_metric_summaries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``count, min, max, sum`` of summary lines per key.

    Every aggregate is associative, so Spark combines each task's rows
    before the shuffle and a hot key costs one partial row per task.
    """
    return df.groupBy(*keys).agg(*metric_merge_columns())


def remerge_metric_summaries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge already merged summaries (``total_count`` … ``total_sum``) again."""
    return df.groupBy(*keys).agg(
        *metric_merge_columns("total_count", "min_value", "max_value", "total_sum")
    )


# Check SQL (DuckDB) over a ``reports`` view, used by the tests.
COUNT_BY_COLO_URL_SQL = "SELECT colo, url, count(*) AS n FROM reports GROUP BY colo, url"
COUNT_PER_REPORT_LINE_SQL = "SELECT *, count(*) AS n FROM reports GROUP BY ALL"
MERGE_METRIC_SUMMARIES_SQL = (
    "SELECT colo, pool, report, metric, CAST(sum(count) AS BIGINT) AS total_count, "
    "min(min) AS min_value, max(max) AS max_value, CAST(sum(sum) AS BIGINT) AS total_sum "
    "FROM reports GROUP BY colo, pool, report, metric"
)
