"""Stored summary tables: any batch split or order gives the same table; re-runs add nothing."""

import os

from letterpress.plans.metrics import metrics_by_url
from letterpress.plans.mail import mail_count
from letterpress.plans.stored import (
    apply_batches,
    compact_stored,
    merge_mail_counts,
    merge_url_summaries,
    merged_batches,
    read_mail_counts,
    read_stored,
    read_url_summaries,
)
from letterpress.tables import read_table
from tests.conftest import tables_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_mail_counts_merge_in_any_order(spark, scratch):
    mails = read_table(spark, tables_dir("odd"), "mails")
    a, b, c = mails.randomSplit([0.5, 0.25, 0.25], seed=3)
    t1 = os.path.join(scratch, "t1")
    t2 = os.path.join(scratch, "t2")
    first = apply_batches(spark, t1, [("a", a), ("b", b), ("c", c)], merge_mail_counts, read_mail_counts)
    assert merge_mail_counts(spark, t1, b, "b") is False
    second = apply_batches(spark, t2, [("c", c), ("a", a), ("b", b), ("a", a)], merge_mail_counts,
                           read_mail_counts)
    expected = rows(mail_count(mails))
    assert rows(first) == expected
    assert rows(second) == expected
    assert rows(read_mail_counts(spark, t1)) == expected
    assert sorted(r.batch_id for r in merged_batches(spark, t2).collect()) == ["a", "b", "c"]


def test_url_summaries_merge_with_null_urls(spark, scratch):
    reports = read_table(spark, tables_dir("odd"), "reports")
    parts = reports.randomSplit([0.2, 0.3, 0.5], seed=9)
    table = os.path.join(scratch, "urls")
    batches = [(f"b{i}", p) for i, p in enumerate(parts)]
    stored = apply_batches(spark, table, batches + batches[:1], merge_url_summaries, read_url_summaries)
    assert rows(stored) == rows(metrics_by_url(reports))
    assert read_stored(spark, os.path.join(scratch, "nothing-yet")) is None


def test_small_url_batches_rewrite_few_buckets(spark, scratch):
    reports = read_table(spark, tables_dir("odd"), "reports")
    table = os.path.join(scratch, "urls")
    merge_url_summaries(spark, table, reports, "all")
    one_url = reports.where("url = '/cart/view'")
    merge_url_summaries(spark, table, one_url, "one")
    log = {r.batch_id: r for r in spark.read.parquet(os.path.join(table, "_log")).collect()}
    assert len(log["one"].parts) == 1 and len(log["all"].parts) > 50
    expected = metrics_by_url(reports.unionByName(one_url))
    assert rows(read_url_summaries(spark, table)) == rows(expected)


def test_batches_by_month_rewrite_only_their_months(spark, scratch):
    mails = read_table(spark, tables_dir("odd"), "mails")
    months = mail_count(mails)
    early = mails.where("substr(sent_at, 1, 7) < '2012-06'")
    late = mails.where("substr(sent_at, 1, 7) >= '2012-06' OR sent_at IS NULL")
    table = os.path.join(scratch, "by-month")
    merge_mail_counts(spark, table, early, "early")
    merge_mail_counts(spark, table, late, "late")
    log = {r.batch_id: r for r in spark.read.parquet(os.path.join(table, "_log")).collect()}
    assert all(m < "2012-06" for m in log["early"].parts)
    assert all(m >= "2012-06" for m in log["late"].parts)
    written = spark.read.parquet(log["late"].data_dir).select("month_part").distinct().collect()
    assert {str(r.month_part) for r in written} == set(log["late"].parts)
    assert rows(read_mail_counts(spark, table)) == rows(months)
    # A batch that reaches back into an old month rewrites just that month.
    again = mails.where("substr(sent_at, 1, 7) = '2010-01'")
    merge_mail_counts(spark, table, again, "again")
    doubled = months.where("month = '2010-01'").selectExpr("month", "email", "mail_count * 2 AS mail_count")
    expected = months.where("month <> '2010-01'").unionByName(doubled)
    assert rows(read_mail_counts(spark, table)) == rows(expected)
    # Compaction keeps the rows and leaves one folder owning every month.
    assert compact_stored(spark, table, "month_part")
    assert rows(read_mail_counts(spark, table)) == rows(expected)
    newest = max(spark.read.parquet(os.path.join(table, "_log")).collect(), key=lambda r: r.version)
    real = {r.month for r in expected.where(r"month rlike '^[0-9]{4}-(0[1-9]|1[0-2])$'").collect()}
    assert set(newest.parts) == real | {"other"}
    assert merge_mail_counts(spark, table, again, "again") is False


def test_partition_values_keep_their_text(spark, scratch):
    from letterpress.tables import MAIL_SCHEMA

    # Made up for the test: send times whose first seven characters look like numbers.
    rows_in = [("a", "0000123-x", "A <a@x>", "s", "b", "r"), ("b", "2014011", "B <b@x>", "s", "b", "r"),
               ("c", "2014-01-01-00:00:00", "C <c@x>", "s", "b", "r")]
    mails = spark.createDataFrame(rows_in, MAIL_SCHEMA)
    table = os.path.join(scratch, "numbers")
    merge_mail_counts(spark, table, mails.where("message_id IN ('a', 'b')"), "one")
    merge_mail_counts(spark, table, mails, "two")
    got = sorted((r.month, r.email, r.mail_count) for r in read_mail_counts(spark, table).collect())
    assert got == [("0000123", "a@x", 2), ("2014-01", "c@x", 1), ("2014011", "b@x", 2)]


def test_many_small_batches_compact_on_request(spark, scratch):
    from letterpress.plans.stored import upsert_batch

    table = os.path.join(scratch, "many")

    def remerge(df):
        return df.groupBy("part", "k").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n")

    for i in range(6):
        batch = spark.createDataFrame([(f"p{i}", "k", 1)], "part string, k string, n long")
        upsert_batch(spark, table, f"b{i}", batch, remerge, partition_by="part")
    assert compact_stored(spark, table, "part")
    log = spark.read.parquet(os.path.join(table, "_log")).collect()
    assert any(r.batch_id.startswith("compaction-") for r in log)
    got = sorted(tuple(r) for r in read_stored(spark, table, "part").select("part", "k", "n").collect())
    assert got == [(f"p{i}", "k", 1) for i in range(6)]


def test_garbage_months_share_one_partition(spark, scratch):
    from letterpress.tables import MAIL_SCHEMA

    # Made up for the test: send times that are no times.
    made = [(f"m{i}", f"x{i:06d}", "A <a@x>", "s", "b", "r") for i in range(300)]
    table = os.path.join(scratch, "garbage")
    merge_mail_counts(spark, table, spark.createDataFrame(made, MAIL_SCHEMA), "one")
    version = next(d for d in os.listdir(table) if d.startswith("v0"))
    folders = [d for d in os.listdir(os.path.join(table, version)) if "=" in d]
    assert folders == ["month_part=other"]
    assert len([f for f in os.listdir(os.path.join(table, version, folders[0])) if f.endswith(".parquet")]) == 1
    assert read_mail_counts(spark, table).count() == 300
    assert not [d for d in os.listdir(table) if d.startswith("_staged")]
