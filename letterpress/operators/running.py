"""Running totals along time, also where one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def running(
    rows: DataFrame,
    keys: list[str],
    at: str,
    totals: Mapping[str, tuple[Callable, Callable]],
    until: int = 0,
    span: int = HOUR,
) -> DataFrame:
    """``rows`` with each column of ``totals`` replaced by its running value per key.

    ``totals`` gives the aggregate of a column (such as ``F.sum``) and how two partial
    values combine. ``at`` is a time in microseconds; a row covers all rows of its
    key up to ``at + until``, so ``until=-1`` leaves out its own moment. Keys and
    times must not be null.

    Rows are first totalled per key and ``span``, and each span starts from the total
    before it. So a task sorts one span of a key, never a whole key.
    """
    place = [*keys, "_span"]
    placed = rows.withColumn("_span", F.floor(F.col(at) / span))
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy(*place)
        .agg(*[total(c).alias(c) for c, (total, _) in totals.items()])
        .select(*place, *[total(c).over(before).alias(f"_before_{c}") for c, (total, _) in totals.items()])
    )
    within = Window.partitionBy(*place).orderBy(at).rangeBetween(Window.unboundedPreceding, until)

    def value(name: str) -> Column:
        if name not in totals:
            return F.col(name)
        total, combined = totals[name]
        return combined(F.col(f"_before_{name}"), total(name).over(within)).alias(name)

    return placed.join(carried, place).select(*map(value, rows.columns))


def added(a: Column, b: Column) -> Column:
    """Two partial sums as one; null counts as 0."""
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
