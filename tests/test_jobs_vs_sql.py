"""Every table-reading job against the same computation written as SQL and run by DuckDB over the same tables."""

import os

import pytest

from letterpress import jobs
from letterpress.functions import mail as mail_fn
from letterpress.operators import aggregates, terms
from letterpress.plans import mail as mail_plans
from letterpress.plans import discussions, fleet, metrics, people, rides, tfidf, threads, trends
from letterpress.streaming import dispatch
from letterpress.streaming import rides as ride_streams
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

CASES = {
    "mail_count_by_week": (jobs.mail_count_by_week_job, mail_plans.MAIL_COUNT_BY_WEEK_SQL),
    "mail_count": (jobs.mail_count_job, mail_plans.MAIL_COUNT_SQL),
    "project_month_sender": (jobs.project_month_sender_job, mail_plans.PROJECT_MONTH_SENDER_SQL),
    "mail_count_lines": (jobs.mail_count_lines_job, mail_plans.MAIL_COUNT_LINES_SQL),
    "format_count_line": (jobs.format_count_line_job, mail_plans.FORMAT_COUNT_LINE_SQL),
    "reply_graph": (jobs.reply_graph_job, mail_plans.REPLY_GRAPH_SQL),
    "join_replies": (jobs.join_replies_job, mail_plans.JOIN_REPLIES_SQL),
    "malformed_mails": (jobs.malformed_mails_job, mail_plans.MALFORMED_MAILS_SQL),
    "month_prefix": (jobs.month_prefix_job, mail_fn.MONTH_PREFIX_QUERY_SQL),
    "extract_sender_email": (jobs.extract_sender_email_job, mail_fn.EXTRACT_SENDER_EMAIL_QUERY_SQL),
    "parse_mail_timestamp": (jobs.parse_mail_timestamp_job, mail_fn.PARSE_MAIL_TIMESTAMP_QUERY_SQL),
    "format_month": (jobs.format_month_job, mail_fn.FORMAT_MONTH_QUERY_SQL),
    "mail_tfidf": (jobs.mail_tfidf_job, tfidf.MAIL_TFIDF_SQL),
    "join_tf_df": (jobs.join_tf_df_job, tfidf.MAIL_TFIDF_SQL),
    "split_tokens": (jobs.split_tokens_job, terms.SPLIT_TOKENS_SQL),
    "filter_alphanumeric": (jobs.filter_alphanumeric_job, terms.ALPHANUMERIC_TOKENS_SQL),
    "lowercase_tokens": (jobs.lowercase_tokens_job, terms.LOWERCASE_TOKENS_SQL),
    "filter_stop_words": (jobs.filter_stop_words_job, terms.MAIL_TERMS_SQL),
    "term_frequency": (jobs.term_frequency_job, terms.TERM_FREQUENCY_SQL),
    "distinct_doc_terms": (jobs.distinct_doc_terms_job, terms.DISTINCT_DOC_TERMS_SQL),
    "document_frequency": (jobs.document_frequency_job, terms.DOCUMENT_FREQUENCY_SQL),
    "corpus_size": (jobs.corpus_size_job, terms.CORPUS_SIZE_SQL),
    "metrics_by_url": (jobs.metrics_by_url_job, metrics.METRICS_BY_URL_SQL),
    "metrics_by_colo": (jobs.metrics_by_colo_job, metrics.METRICS_BY_COLO_SQL),
    "metrics_by_url_and_colo": (jobs.metrics_by_url_and_colo_job, metrics.METRICS_BY_URL_AND_COLO_SQL),
    "merge_metric_summaries": (jobs.merge_metric_summaries_job, aggregates.MERGE_METRIC_SUMMARIES_SQL),
    "count_by_keys": (jobs.count_by_keys_job, aggregates.COUNT_BY_COLO_URL_SQL),
    "count_per_element": (jobs.count_per_element_job, aggregates.COUNT_PER_REPORT_LINE_SQL),
    "filter_field_equals": (jobs.filter_field_equals_job, jobs.NULL_URL_CART_REPORTS_SQL),
    "sink_tuple_text": (jobs.sink_tuple_text_job, jobs.REPORT_TUPLE_LINES_SQL),
    "sink_lines": (jobs.sink_lines_job, jobs.MESSAGE_ID_LINES_SQL),
    "sink_xml": (jobs.sink_xml_job, jobs.WRITABLE_USERS_SQL),
    "first_character": (jobs.first_character_job, jobs.FIRST_CHARACTER_SQL),
    "ride_cleansing_batch": (jobs.ride_cleansing_batch_job, rides.RIDES_IN_CITY_SQL),
    "filter_geofence": (jobs.filter_geofence_job, rides.RIDES_IN_CITY_SQL),
    "ride_cleansing": (jobs.ride_cleansing_job, rides.RIDES_IN_CITY_SQL),
    "stream_sink": (jobs.stream_sink_job, ride_streams.ALL_RIDE_EVENTS_SQL),
    "stream_event_source": (jobs.stream_event_source_job, ride_streams.ALL_RIDE_EVENTS_SQL),
    "ride_stream_ingest": (jobs.ride_stream_ingest_job, ride_streams.UNIQUE_RIDE_EVENTS_SQL),
    "mail_count_stream": (jobs.mail_count_stream_job, mail_plans.MAIL_COUNT_SQL),
    "ride_trips": (jobs.ride_trips_job, rides.RIDE_TRIPS_SQL),
    "reply_threads": (jobs.reply_threads_job, threads.REPLY_THREADS_SQL),
    "mail_thread_summary": (jobs.mail_thread_summary_job, discussions.MAIL_THREAD_SUMMARY_SQL),
    "metric_change_by_url": (jobs.metric_change_by_url_job, trends.METRIC_CHANGE_BY_URL_SQL),
    "metric_shift_by_url": (jobs.metric_shift_by_url_job, trends.METRIC_SHIFT_BY_URL_SQL),
    "reply_triangles": (jobs.reply_triangles_job, people.REPLY_TRIANGLES_SQL),
    "taxi_idle_periods": (jobs.taxi_idle_periods_job, fleet.TAXI_IDLE_PERIODS_SQL),
    "ride_duration_forecast": (jobs.ride_duration_forecast_job, fleet.RIDE_DURATION_FORECAST_SQL),
    "long_ride_alerts": (jobs.long_ride_alerts_job, dispatch.LONG_RIDE_ALERTS_SQL),
    "ride_demand_by_area": (jobs.ride_demand_by_area_job, dispatch.RIDE_DEMAND_SQL),
    "reply_latency_by_month": (jobs.reply_latency_by_month_job, mail_plans.REPLY_LATENCY_BY_MONTH_SQL),
}

DIRS = [d for d in ("sf0.01", "odd") if os.path.isdir(tables_dir(d))]


@pytest.mark.parametrize("folder", DIRS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    where = tables_dir(folder)
    assert_same_rows(job(spark, where), where, sql)
