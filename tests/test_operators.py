"""Filters, counts and metric merges on small hand-made rows, with their laws."""

from pyspark.sql import functions as F

from letterpress.operators.aggregates import (
    count_by_keys,
    count_per_element,
    merge_metric_summaries,
    remerge_metric_summaries,
)
from letterpress.operators.filters import filter_field_equals, filter_geofence, filter_stop_words
from letterpress.operators.terms import (
    document_frequency,
    document_frequency_approx,
    mail_terms,
    split_tokens,
    term_frequency,
)
from letterpress.plans.metrics import metrics_by_colo, metrics_by_url, metrics_by_url_and_colo
from letterpress.tables import REPORT_SCHEMA, RIDE_SCHEMA

REPORTS = [
    ("slc", "r1cart", "URLTransaction", "abc", 1, "Duration", 9, 5, 0, 123, 123),
    ("phx", "r1cart", "URLTransaction", "abc", 2, "Duration", 9, 7, 0, 124, 124),
    ("slc", "r1cart", "URLTransaction", "def", 3, "Duration", 9, 3, 0, 123, 123),
    ("slc", "r2cart", "URLTransaction", "abc", 4, "Duration", 9, 100, 0, 999, 999),
    ("slc", "r1cart", "SQLTransaction", "abc", 5, "Duration", 9, 100, 0, 999, 999),
    ("slc", "r1cart", "URLTransaction", "abc", 6, "duration", 9, 100, 0, 999, 999),
    ("slc ", "r1cart", "URLTransaction", None, 7, "Duration", None, 2, 5, 6, 2000000000),
    ("slc ", "r1cart", "URLTransaction", None, 7, "Duration", None, 2, 5, 6, 2000000000),
]


def test_metric_rollups_match_hand_results(spark):
    reports = spark.createDataFrame(REPORTS, REPORT_SCHEMA)
    by_url = {r.url: tuple(r)[1:] for r in metrics_by_url(reports).collect()}
    assert by_url == {"abc": (12, 0, 124, 247), "def": (3, 0, 123, 123), None: (4, 5, 6, 4000000000)}
    by_colo = {r.colo: tuple(r)[1:] for r in metrics_by_colo(reports).collect()}
    assert by_colo == {"slc": (8, 0, 123, 246), "phx": (7, 0, 124, 124), "slc ": (4, 5, 6, 4000000000)}
    both = {(r.level, r.group_value): tuple(r)[2:] for r in metrics_by_url_and_colo(reports).collect()}
    assert both == {**{("url", k): v for k, v in by_url.items()}, **{("colo", k): v for k, v in by_colo.items()}}


def test_metric_merge_is_associative(spark):
    reports = spark.createDataFrame(REPORTS * 3, REPORT_SCHEMA)
    keys = ["colo", "pool", "report", "metric"]
    once = sorted(map(tuple, merge_metric_summaries(reports, keys).collect()), key=str)
    parts = reports.randomSplit([0.3, 0.3, 0.4], seed=5)
    merged = parts[0].transform(lambda d: merge_metric_summaries(d, keys))
    for p in parts[1:]:
        merged = merged.unionByName(merge_metric_summaries(p, keys))
    twice = sorted(map(tuple, remerge_metric_summaries(merged, keys).collect()), key=str)
    assert once == twice
    again = sorted(map(tuple, remerge_metric_summaries(merge_metric_summaries(reports, keys), keys).collect()), key=str)
    assert again == once


def test_counts(spark):
    reports = spark.createDataFrame(REPORTS, REPORT_SCHEMA)
    assert count_per_element(reports).agg(F.sum("n")).first()[0] == len(REPORTS)
    assert count_per_element(reports).where("n > 1").count() == 1
    keyed = {(r.colo, r.url): r.n for r in count_by_keys(reports, ["colo", "url"]).collect()}
    assert keyed[("slc ", None)] == 2 and keyed[("slc", "abc")] == 4


def test_filter_field_equals_text_forms(spark):
    reports = spark.createDataFrame(REPORTS, REPORT_SCHEMA)
    assert filter_field_equals(reports, {"url": "null"}).count() == 2
    assert filter_field_equals(reports, {"count": "7", "colo": "phx"}).count() == 1
    assert filter_field_equals(reports, {"pool": "R1cart"}).count() == 0
    assert filter_field_equals(reports, {"count": "07"}).count() == 0
    assert filter_field_equals(reports, {"value": "null", "ts": "7"}).count() == 2
    assert filter_field_equals(reports, {"sum": "2000000000"}).count() == 2


def test_geofence_cases(spark):
    rows = [
        (1, 1, True, None, None, None, -74.0, 40.7, 0.0, 0.0, 1),      # start only
        (2, 1, False, None, None, None, 0.0, 0.0, -74.0, 40.7, 1),     # end only
        (3, 1, True, None, None, None, -74.0, 40.7, -73.9, 40.8, 1),   # both
        (4, 1, True, None, None, None, 0.0, 0.0, 10.0, 10.0, 1),       # neither
        (5, 1, True, None, None, None, None, 40.7, None, None, 1),     # null coordinates
        (6, 1, True, None, None, None, -74.25, 40.875, None, None, 1),  # on the corner
        (7, 1, True, None, None, None, 40.7, -74.0, None, None, 1),     # swapped
    ]
    rides = spark.createDataFrame(rows, RIDE_SCHEMA)
    assert sorted(r.ride_id for r in filter_geofence(rides).collect()) == [1, 2, 3, 6]


def test_stop_words_and_tokens(spark):
    mails = spark.createDataFrame(
        [("a", "The THE the tothe there's message Message x"), ("b", None), ("c", "  ")],
        "message_id string, body string",
    )
    terms = [r.term for r in mail_terms(mails).collect()]
    assert sorted(terms) == ["tothe", "x"]
    assert filter_stop_words(spark.createDataFrame([("you",), ("your",)], "term string")).count() == 1
    tokens = split_tokens(mails).where("message_id = 'a'").orderBy("pos").collect()
    assert [t.pos for t in tokens] == list(range(8)) and tokens[5].token == "message"


def test_term_and_document_counts_pool_repeated_ids(spark):
    mails = spark.createDataFrame(
        [("m", "spark spark"), ("m", "spark join"), ("n", "join")], "message_id string, body string"
    )
    terms = mail_terms(mails)
    tf = {(r.message_id, r.term): r.tf for r in term_frequency(terms).collect()}
    assert tf == {("m", "spark"): 3, ("m", "join"): 1, ("n", "join"): 1}
    df = {r.term: r.df for r in document_frequency(terms).collect()}
    assert df == {"spark": 1, "join": 2}
    approx = {r.term: r.df_estimate for r in document_frequency_approx(terms).collect()}
    assert approx == df


def test_document_frequency_estimate_on_a_large_term(spark):
    n = 50000
    terms = spark.range(n).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("message_id"),
                                  F.lit("common").alias("term"))
    est = document_frequency_approx(terms).first().df_estimate
    assert abs(est - n) / n < 0.05
