"""How metrics change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterpress.plans.metrics import DEFAULT_METRIC, DEFAULT_POOL, DEFAULT_REPORT, metric_slice

MILLISECONDS_PER_DAY = 86_400_000


def _quotient(total: str, count: str) -> Column:
    return F.when(F.col(count) != 0, F.col(total) / F.col(count))


def metric_change_by_url(
    reports: DataFrame,
    pool: str = DEFAULT_POOL,
    report: str = DEFAULT_REPORT,
    metric: str = DEFAULT_METRIC,
    days: int = 7,
) -> DataFrame:
    """``(url, day, mean_value, previous_mean, change)``: pages that became slower or faster.

    ``mean_value`` is a URL's mean of one UTC day, ``previous_mean`` that of the
    ``days`` calendar days before, and ``change`` their quotient. A mean over no
    lines or a count of 0 is null, and so is what follows from it. Lines are
    summed per URL and day first, so the window sees one row per day however
    many lines a URL has.
    """
    number = F.floor(F.col("ts") / MILLISECONDS_PER_DAY).cast("int")
    daily = (
        metric_slice(reports, pool, report, metric)
        .groupBy("url", number.alias("number"))
        .agg(F.sum("sum").alias("total"), F.sum("count").alias("n"))
    )
    before = Window.partitionBy("url").orderBy("number").rangeBetween(-days, -1)
    means = daily.select(
        "url",
        F.date_from_unix_date("number").alias("day"),
        _quotient("total", "n").alias("mean_value"),
        F.sum("total").over(before).alias("total_before"),
        F.sum("n").over(before).alias("n_before"),
    ).withColumn("previous_mean", _quotient("total_before", "n_before"))
    return means.select("url", "day", "mean_value", "previous_mean", _quotient("mean_value", "previous_mean").alias("change"))


# Check SQL (DuckDB) over a ``reports`` view with the default slice, used by the tests.
METRIC_CHANGE_BY_URL_SQL = """
WITH daily AS (
  SELECT url, CAST(epoch_ms(ts) AS DATE) AS day, CAST(sum(sum) AS DOUBLE) AS total, CAST(sum(count) AS DOUBLE) AS n
  FROM reports WHERE pool = 'r1cart' AND report = 'URLTransaction' AND metric = 'Duration'
  GROUP BY ALL),
means AS (
  SELECT a.url, a.day, a.total / nullif(a.n, 0) AS mean_value, sum(b.total) / nullif(sum(b.n), 0) AS previous_mean
  FROM daily a LEFT JOIN daily b
    ON a.url IS NOT DISTINCT FROM b.url AND b.day >= a.day - 7 AND b.day < a.day
  GROUP BY a.url, a.day, a.total, a.n)
SELECT *, mean_value / nullif(previous_mean, 0) AS change FROM means
"""


def metric_shift_by_url(
    reports: DataFrame,
    pool: str = DEFAULT_POOL,
    report: str = DEFAULT_REPORT,
    metric: str = DEFAULT_METRIC,
    days: int = 7,
) -> DataFrame:
    """``(url, shift_day, mean_before, mean_after, strength)``: the day that best splits a URL's history.

    A page that became slower for good has one mean up to some day and another from
    then on. Of all days with lines that leave ``days`` days on each side, this is
    the one where the two means explain most of the variance; ``strength`` is that
    part. The earliest wins if several tie. URLs with a shorter history have no row.

    Lines are summed per URL and day first, and running sums give both sides of every
    split at once, so a URL costs one pass over its days.
    """
    daily = (
        metric_slice(reports, pool, report, metric)
        .groupBy("url", F.floor(F.col("ts") / MILLISECONDS_PER_DAY).cast("int").alias("number"))
        .agg(F.sum("sum").alias("total"), F.sum("count").alias("n"))
    )
    whole = Window.partitionBy("url")
    past = whole.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sides = daily.select(
        "url",
        "number",
        (F.min("number").over(whole) + days).alias("first"),
        (F.max("number").over(whole) - days + 1).alias("last"),
        F.sum("n").over(past).alias("n_before"),
        F.sum("total").over(past).alias("total_before"),
        F.sum("n").over(whole).alias("n"),
        F.sum("total").over(whole).alias("total"),
    ).where("number between first and last")
    sides = sides.withColumns({"n_after": F.col("n") - F.col("n_before"), "total_after": F.col("total") - F.col("total_before")})
    means = sides.where("n_before > 0 and n_after > 0").select(
        "url",
        "number",
        F.col("n_before").cast("double").alias("a"),
        F.col("n_after").cast("double").alias("b"),
        (F.col("total_before") / F.col("n_before")).alias("mean_before"),
        (F.col("total_after") / F.col("n_after")).alias("mean_after"),
    )
    apart = F.col("mean_before") - F.col("mean_after")
    split = F.struct(
        (F.col("a") * F.col("b") / (F.col("a") + F.col("b")) * apart * apart).alias("strength"),
        (-F.col("number")).alias("earliest"),
        "mean_before",
        "mean_after",
    )
    return means.groupBy("url").agg(F.max(split).alias("best")).select(
        "url",
        F.date_from_unix_date(-F.col("best.earliest")).alias("shift_day"),
        "best.mean_before",
        "best.mean_after",
        "best.strength",
    )


# Check SQL (DuckDB) over a ``reports`` view with the default slice, used by the tests: every split is summed anew.
METRIC_SHIFT_BY_URL_SQL = """
WITH lines AS (
  SELECT coalesce('u' || url, 'none') AS key, url, CAST(epoch_ms(ts) AS DATE) AS day, count AS n, sum AS total
  FROM reports WHERE pool = 'r1cart' AND report = 'URLTransaction' AND metric = 'Duration'),
days AS (SELECT DISTINCT key, url, day FROM lines),
spans AS (SELECT key, min(day) AS first, max(day) AS last FROM days GROUP BY key),
sides AS (
  SELECT d.url, d.day, CAST(sum(n) FILTER (l.day < d.day) AS DOUBLE) AS a, CAST(sum(n) FILTER (l.day >= d.day) AS DOUBLE) AS b,
         sum(total) FILTER (l.day < d.day) / sum(n) FILTER (l.day < d.day) AS mean_before,
         sum(total) FILTER (l.day >= d.day) / sum(n) FILTER (l.day >= d.day) AS mean_after
  FROM days d JOIN spans s USING (key) JOIN lines l USING (key)
  WHERE d.day >= s.first + 7 AND d.day <= s.last - 6
  GROUP BY d.url, d.day),
splits AS (
  SELECT *, a * b / (a + b) * (mean_before - mean_after) * (mean_before - mean_after) AS strength
  FROM sides WHERE a > 0 AND b > 0)
SELECT url, day AS shift_day, mean_before, mean_after, strength FROM splits
QUALIFY row_number() OVER (PARTITION BY url ORDER BY strength DESC, day) = 1
"""
