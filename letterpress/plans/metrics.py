"""Roll-ups of pre-aggregated metric summary lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterpress.operators.aggregates import merge_metric_summaries, metric_merge_columns
from letterpress.operators.filters import filter_field_equals
from letterpress.sources.csv import fill_empty_text, scan_csv
from letterpress.sources.delimited import mask_positions
from letterpress.tables import REPORT_SCHEMA

DEFAULT_POOL = "r1cart"
DEFAULT_REPORT = "URLTransaction"
DEFAULT_METRIC = "Duration"

# Field mask of the report reader: every field but ts, rightmost digit is field 0.
REPORT_MASK = "11111101111"


def metric_slice(
    reports: DataFrame,
    pool: str = DEFAULT_POOL,
    report: str = DEFAULT_REPORT,
    metric: str = DEFAULT_METRIC,
) -> DataFrame:
    """Summary lines whose pool, report and metric equal the given texts exactly."""
    return filter_field_equals(reports, {"pool": pool, "report": report, "metric": metric})


def metrics_by(
    reports: DataFrame,
    key: str,
    pool: str = DEFAULT_POOL,
    report: str = DEFAULT_REPORT,
    metric: str = DEFAULT_METRIC,
) -> DataFrame:
    """``(key, total_count, min_value, max_value, total_sum)`` over the filtered slice."""
    return merge_metric_summaries(metric_slice(reports, pool, report, metric), [key])


def metrics_by_url(reports: DataFrame, pool: str = DEFAULT_POOL, report: str = DEFAULT_REPORT,
                   metric: str = DEFAULT_METRIC) -> DataFrame:
    """Filtered summaries merged per URL; NULL URLs form one group."""
    return metrics_by(reports, "url", pool, report, metric)


def metrics_by_colo(reports: DataFrame, pool: str = DEFAULT_POOL, report: str = DEFAULT_REPORT,
                    metric: str = DEFAULT_METRIC) -> DataFrame:
    """Filtered summaries merged per data center."""
    return metrics_by(reports, "colo", pool, report, metric)


def metrics_by_levels(
    reports: DataFrame,
    keys: Sequence[str] = ("url", "colo"),
    pool: str = DEFAULT_POOL,
    report: str = DEFAULT_REPORT,
    metric: str = DEFAULT_METRIC,
) -> DataFrame:
    """``(level, group_value, …)``: several roll-ups of one slice from a single scan.

    Grouping sets expand each filtered row once per level before the
    partial aggregation, so the reports are read and shuffled once for all
    levels.
    """
    sliced = metric_slice(reports, pool, report, metric)
    grouped = sliced.groupingSets([[k] for k in keys], *keys).agg(
        *metric_merge_columns(), *[F.grouping(k).alias(f"_g_{k}") for k in keys]
    )
    level: Column = F.lit(None).cast("string")
    value: Column = F.lit(None).cast("string")
    for k in reversed(keys):
        here = F.col(f"_g_{k}") == 0
        level = F.when(here, F.lit(k)).otherwise(level)
        value = F.when(here, F.col(k).cast("string")).otherwise(value)
    return grouped.select(
        level.alias("level"),
        value.alias("group_value"),
        "total_count",
        "min_value",
        "max_value",
        "total_sum",
    )


def metrics_by_url_and_colo(reports: DataFrame, pool: str = DEFAULT_POOL,
                            report: str = DEFAULT_REPORT, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Per-URL and per-data-center roll-ups together, from one read of the reports."""
    return metrics_by_levels(reports, ("url", "colo"), pool, report, metric)


def _csv_text_equals(field: str, text: str) -> Column:
    # In headerless text an empty field and a missing value are the same thing.
    c = F.col(field)
    return c.isNull() if text == "" else c == F.lit(text)


def metrics_by_url_csv(
    spark: SparkSession,
    path: str,
    pool: str = DEFAULT_POOL,
    report: str = DEFAULT_REPORT,
    metric: str = DEFAULT_METRIC,
    mask: str = REPORT_MASK,
) -> DataFrame:
    """The per-URL roll-up read straight from headerless comma-separated report files.

    The fields ``mask`` selects (rightmost digit is field 0) are read with
    their declared types; the equality filters reach the CSV scan, and the
    empty-text fill happens after them.
    """
    selected = [REPORT_SCHEMA.fields[p].name for p in mask_positions(mask, "right")]
    raw = scan_csv(spark, path, REPORT_SCHEMA, fill_empty=False).select(*selected)
    sliced = raw.where(
        _csv_text_equals("pool", pool)
        & _csv_text_equals("report", report)
        & _csv_text_equals("metric", metric)
    )
    filled = fill_empty_text(sliced, REPORT_SCHEMA)
    return merge_metric_summaries(filled, ["url"])


# Check SQL (DuckDB) over a ``reports`` view with the default slice, used by the tests.
_SLICE_SQL = (
    "SELECT * FROM reports WHERE pool = 'r1cart' AND report = 'URLTransaction' AND metric = 'Duration'"
)


def _rollup_sql(key: str) -> str:
    return (
        f"SELECT {key}, CAST(sum(count) AS BIGINT) AS total_count, min(min) AS min_value, "
        f"max(max) AS max_value, CAST(sum(sum) AS BIGINT) AS total_sum FROM ({_SLICE_SQL}) GROUP BY {key}"
    )


METRICS_BY_URL_SQL = _rollup_sql("url")
METRICS_BY_COLO_SQL = _rollup_sql("colo")
METRICS_BY_URL_AND_COLO_SQL = (
    "SELECT 'url' AS level, url AS group_value, total_count, min_value, max_value, total_sum "
    f"FROM ({METRICS_BY_URL_SQL}) UNION ALL "
    "SELECT 'colo' AS level, colo AS group_value, total_count, min_value, max_value, total_sum "
    f"FROM ({METRICS_BY_COLO_SQL})"
)
