"""Job entry points: each reads the Parquet tables of a folder and runs one job.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``mails.parquet``, ``reports.parquet``, ``users.parquet`` and
``rides.parquet``, and returns the job's result as a DataFrame. Jobs whose
work ends in files (text lines, XML, stream sinks) write them below the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterpress.functions.mail import (
    extract_sender_email,
    format_mail_timestamp,
    format_month,
    month_prefix,
    parse_mail_timestamp,
)
from letterpress.functions.text import first_character
from letterpress.operators.aggregates import count_by_keys, count_per_element, merge_metric_summaries
from letterpress.operators.filters import (
    filter_field_equals,
    filter_geofence,
)
from letterpress.operators.joins import join_replies, join_tf_df
from letterpress.operators.terms import (
    alphanumeric_tokens,
    corpus_size,
    distinct_doc_terms,
    document_frequency,
    document_frequency_approx,
    lowercase_tokens,
    mail_terms,
    split_tokens,
    term_frequency,
)
from letterpress.plans import mail as mail_plans
from letterpress.plans import metrics as metric_plans
from letterpress.plans.discussions import mail_thread_summary
from letterpress.plans.fleet import ride_duration_forecast, taxi_idle_periods
from letterpress.plans.hot_spots import pickup_hot_spots
from letterpress.plans.people import mail_author_rank, reply_triangles
from letterpress.plans.rides import ride_cleansing_batch, ride_trips
from letterpress.plans.tfidf import mail_tfidf
from letterpress.plans.thread_view import mail_thread_view
from letterpress.plans.threads import reply_threads
from letterpress.plans.trends import metric_change_by_url, metric_shift_by_url
from letterpress.plans.word_sets import mail_word_sets
from letterpress.plans.xml import read_xml_records
from letterpress.session import fresh_path
from letterpress.sinks.text import read_lines, sink_lines, sink_tuple_text
from letterpress.sinks.xml import sink_xml
from letterpress.streaming.dispatch import (
    long_ride_alerts,
    read_long_ride_alerts,
    read_ride_demand,
    ride_demand_by_area,
)
from letterpress.streaming.mail import mail_count_stream, read_stream_counts
from letterpress.streaming.rides import (
    ride_cleansing,
    ride_stream_ingest,
    stream_event_source,
    stream_sink,
)
from letterpress.tables import RIDE_FIELDS, USER_XML_FIELDS, read_table, stream_path


def _mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mails")


def _mail_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail ids and bodies."""
    return _mails(spark, tables_dir).select("message_id", "body")


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reports")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def _rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rides")


# ---------------------------------------------------------------- mail counts


def mail_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mails per month prefix and sender address; malformed rows left out."""
    return mail_plans.mail_count(_mails(spark, tables_dir))


def mail_count_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mails per ISO week and sender address; malformed rows left out."""
    return mail_plans.mail_count_by_week(_mails(spark, tables_dir))


def project_month_sender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month prefix and sender address of every well-formed mail."""
    return mail_plans.project_month_sender(_mails(spark, tables_dir))


def count_by_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines per (colo, url)."""
    return count_by_keys(_reports(spark, tables_dir), ["colo", "url"])


def month_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First seven characters of each raw send time."""
    return _mails(spark, tables_dir).select(
        "message_id", "sent_at", month_prefix("sent_at").alias("month")
    )


def extract_sender_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address part of each mail's sender text."""
    return _mails(spark, tables_dir).select(
        "message_id", "sender", extract_sender_email("sender").alias("email")
    )


def parse_mail_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send times parsed strictly as UTC and written back in the same pattern."""
    parsed = _mails(spark, tables_dir).select(
        "message_id", "sent_at", parse_mail_timestamp("sent_at").alias("parsed")
    )
    return parsed.withColumn("formatted", format_mail_timestamp("parsed"))


def format_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar month of each strictly parsed send time."""
    return _mails(spark, tables_dir).select(
        "message_id", format_month(parse_mail_timestamp("sent_at")).alias("month")
    )


def format_count_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed month and address: the count and its text line."""
    return mail_plans.mail_count_by_parsed_month(_mails(spark, tables_dir))


def mail_count_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the count lines as sharded text files and return them read back."""
    out = fresh_path(spark, "mail-count-lines")
    sink_lines(mail_plans.mail_count_lines(_mails(spark, tables_dir)), out)
    return read_lines(spark, out)


def malformed_mails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail rows the month, address or timestamp rules reject, with the reason."""
    return mail_plans.malformed_mails(_mails(spark, tables_dir))


def mail_count_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the running count over the mail table read as a stream, then read the counts."""
    table = fresh_path(spark, "mail-count-stream")
    query = mail_count_stream(
        spark, stream_path(tables_dir, "mails"), table, fresh_path(spark, "mail-count-stream-checkpoint")
    )
    query.awaitTermination()
    return read_stream_counts(spark, table)


# ---------------------------------------------------------------- reply graph


def reply_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted reply graph: (parent author, replier, number of direct replies)."""
    return mail_plans.reply_graph(_mails(spark, tables_dir))


def reply_latency_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per month of the reply with their mean and greatest delay after the parent."""
    return mail_plans.reply_latency_by_month(_mails(spark, tables_dir))


def reply_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thread root and reply depth of every mail id (none for ids on a reply cycle)."""
    return reply_threads(_mails(spark, tables_dir))


def mail_thread_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every discussion in reading order, each reply below the mail it answers."""
    return mail_thread_view(_mails(spark, tables_dir))


def mail_thread_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, participants, first and last mail of every discussion thread."""
    return mail_thread_summary(_mails(spark, tables_dir))


def mail_author_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing of every address in the reply graph: whose mails draw replies, and from whom."""
    return mail_author_rank(_mails(spark, tables_dir))


def reply_triangles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each person's correspondents also write to each other."""
    return reply_triangles(_mails(spark, tables_dir))


def join_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (parent author, replier) row per reply paired with its parent."""
    return join_replies(_mails(spark, tables_dir))


# ---------------------------------------------------------------- TF-IDF


def mail_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the mail bodies, store the scores as ``(id,term,score)`` lines, return the scores."""
    out = fresh_path(spark, "mail-tfidf")
    sink_tuple_text(mail_tfidf(_mails(spark, tables_dir)), out)
    return parse_tuple_scores(read_lines(spark, out))


def parse_tuple_scores(lines: DataFrame) -> DataFrame:
    """Read ``(message_id,term,tfidf)`` lines back; terms and scores hold no comma."""
    body = F.expr("substring(line, 2, length(line) - 2)")
    parts = F.split(body, ",", -1)
    n = F.size(parts)
    return lines.select(
        F.array_join(F.slice(parts, 1, n - 2), ",").alias("message_id"),
        F.element_at(parts, -2).alias("term"),
        F.element_at(parts, -1).cast("double").alias("tfidf"),
    )


def mail_tfidf_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF scores of the mail bodies, without writing them."""
    return mail_tfidf(_mails(spark, tables_dir))


def split_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace tokens of every mail body with their positions."""
    return split_tokens(_mail_texts(spark, tables_dir))


def filter_alphanumeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body tokens made only of letters and decimal digits."""
    return alphanumeric_tokens(_mail_texts(spark, tables_dir))


def lowercase_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphanumeric body tokens and their lower-case form."""
    return lowercase_tokens(_mail_texts(spark, tables_dir))


def filter_stop_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased alphanumeric body terms without stop words."""
    return mail_terms(_mail_texts(spark, tables_dir))


def term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term per mail id."""
    return term_frequency(mail_terms(_mail_texts(spark, tables_dir)))


def distinct_doc_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (mail id, term) pairs."""
    return distinct_doc_terms(mail_terms(_mail_texts(spark, tables_dir)))


def document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct mail ids holding each term."""
    return document_frequency(mail_terms(_mail_texts(spark, tables_dir)))


def document_frequency_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the number of mail ids holding each term."""
    return document_frequency_approx(mail_terms(_mail_texts(spark, tables_dir)))


def mail_word_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of words that at least a twentieth of all mails have in common."""
    return mail_word_sets(_mails(spark, tables_dir))


def corpus_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of mail rows, the N of TF-IDF."""
    return corpus_size(_mails(spark, tables_dir))


def join_tf_df_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF from separately computed term counts, document counts and N."""
    mails = _mails(spark, tables_dir)
    terms = mail_terms(mails.select("message_id", "body"))
    return join_tf_df(term_frequency(terms), document_frequency(terms), corpus_size(mails))


# ---------------------------------------------------------------- metrics


def metrics_by_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered metric summaries merged per URL."""
    return metric_plans.metrics_by_url(_reports(spark, tables_dir))


def metrics_by_colo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered metric summaries merged per data center."""
    return metric_plans.metrics_by_colo(_reports(spark, tables_dir))


def metrics_by_url_and_colo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-URL and per-data-center roll-ups from one scan."""
    return metric_plans.metrics_by_url_and_colo(_reports(spark, tables_dir))


def metric_change_by_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration per URL and day against the seven days before."""
    return metric_change_by_url(_reports(spark, tables_dir))


def metric_shift_by_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day that best splits each URL's history into two levels of mean duration."""
    return metric_shift_by_url(_reports(spark, tables_dir))


def merge_metric_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric summaries merged per (colo, pool, report, metric), unfiltered."""
    return merge_metric_summaries(_reports(spark, tables_dir), ["colo", "pool", "report", "metric"])


def count_per_element_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct report line."""
    return count_per_element(_reports(spark, tables_dir))


def filter_field_equals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart URL-transaction report lines without a URL."""
    tests = {"pool": "r1cart", "report": "URLTransaction", "url": "null"}
    return filter_field_equals(_reports(spark, tables_dir), tests)


def sink_tuple_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report (colo,url,count) tuples written as text lines and read back."""
    out = fresh_path(spark, "report-tuples")
    sink_tuple_text(_reports(spark, tables_dir), out, ["colo", "url", "count"])
    return read_lines(spark, out)


# ---------------------------------------------------------------- users and XML


def first_character_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First character of each user's middle initial, or a space."""
    return _users(spark, tables_dir).select(
        "guid", "middle_initial", first_character("middle_initial").alias("initial")
    )


def sink_xml_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' four name and address fields written as XML and read back."""
    out = fresh_path(spark, "users-xml")
    sink_xml(_users(spark, tables_dir).select(*USER_XML_FIELDS), out, "row")
    return read_xml_records(spark, out, USER_XML_FIELDS, "row")


def sink_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail ids written as sharded text lines and read back."""
    out = fresh_path(spark, "message-ids")
    sink_lines(_mails(spark, tables_dir), out, "message_id")
    return read_lines(spark, out)


# ---------------------------------------------------------------- rides


def ride_cleansing_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride events starting or ending inside the city box."""
    return ride_cleansing_batch(_rides(spark, tables_dir))


def ride_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rides: START and END events paired per ride, with the duration."""
    return ride_trips(_rides(spark, tables_dir))


def taxi_idle_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each taxi stood empty, with the rides before and after."""
    return taxi_idle_periods(_rides(spark, tables_dir))


def pickup_hot_spots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of the city where taxi pickups crowd together."""
    return pickup_hot_spots(_rides(spark, tables_dir))


def ride_duration_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's expected duration from earlier rides between the same areas, and the real one."""
    return ride_duration_forecast(_rides(spark, tables_dir))


def filter_geofence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride events starting or ending inside the city box."""
    return filter_geofence(_rides(spark, tables_dir))


def _read_sink(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*RIDE_FIELDS)


def ride_cleansing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleansing stream over the ride table, then read the landed rows."""
    table = fresh_path(spark, "ride-cleansing")
    query = ride_cleansing(
        spark, stream_path(tables_dir, "rides"), table, fresh_path(spark, "ride-cleansing-checkpoint")
    )
    query.awaitTermination()
    return _read_sink(spark, table)


def ride_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the ride table read as a stream, once per event, then read the landed rows."""
    table = fresh_path(spark, "ride-ingest")
    query = ride_stream_ingest(
        spark, stream_path(tables_dir, "rides"), table, fresh_path(spark, "ride-ingest-checkpoint")
    )
    query.awaitTermination()
    return _read_sink(spark, table)


def long_ride_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the overdue-ride stream over the ride table, then read its alerts."""
    table = fresh_path(spark, "ride-times")
    long_ride_alerts(
        spark, stream_path(tables_dir, "rides"), table, fresh_path(spark, "ride-times-checkpoint")
    ).awaitTermination()
    return read_long_ride_alerts(spark, table)


def ride_demand_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the demand stream over the ride table, then read its counts."""
    table = fresh_path(spark, "ride-demand")
    ride_demand_by_area(
        spark, stream_path(tables_dir, "rides"), table, fresh_path(spark, "ride-demand-checkpoint")
    ).awaitTermination()
    return read_ride_demand(spark, table)


def stream_event_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the event-time source emits, landed by the plain stream sink."""
    return stream_sink_job(spark, tables_dir)


def stream_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every ride event of the stream to a checkpointed table, then read it back."""
    table = fresh_path(spark, "ride-events")
    rides = stream_event_source(spark, stream_path(tables_dir, "rides"))
    query = stream_sink(rides, table, fresh_path(spark, "ride-events-checkpoint"))
    query.awaitTermination()
    return _read_sink(spark, table)


# Check SQL (DuckDB) over views of the tables, used by the tests.
def _first_character_sql() -> str:
    from letterpress.functions.text import first_character_sql

    return (
        f"SELECT guid, middle_initial, {first_character_sql('middle_initial')} AS initial FROM users"
    )


def _writable_users_sql() -> str:
    from letterpress.functions.text import xml_forbidden_sql

    cols = ", ".join(USER_XML_FIELDS)
    tests = " AND ".join(f"NOT coalesce({xml_forbidden_sql(c)}, false)" for c in USER_XML_FIELDS)
    return f"SELECT {cols} FROM users WHERE {tests}"


FIRST_CHARACTER_SQL = _first_character_sql()
WRITABLE_USERS_SQL = _writable_users_sql()
MESSAGE_ID_LINES_SQL = "SELECT message_id AS line FROM mails"
REPORT_TUPLE_LINES_SQL = (
    "SELECT '(' || coalesce(colo, 'null') || ',' || coalesce(url, 'null') || ',' "
    "|| coalesce(CAST(count AS VARCHAR), 'null') || ')' AS line FROM reports"
)
NULL_URL_CART_REPORTS_SQL = (
    "SELECT * FROM reports WHERE pool = 'r1cart' AND report = 'URLTransaction' "
    "AND (url IS NULL OR url = 'null')"
)
