"""Table operators: filters, token pipelines, aggregations and joins."""

from letterpress.operators.aggregates import (
    count_by_keys,
    count_per_element,
    merge_metric_summaries,
    remerge_metric_summaries,
)
from letterpress.operators.filters import (
    CITY_BOX,
    STOP_WORDS,
    filter_alphanumeric,
    filter_field_equals,
    filter_geofence,
    filter_stop_words,
    point_inside,
)
from letterpress.operators.joins import join_replies, join_tf_df, reply_pair_counts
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

__all__ = [
    "CITY_BOX",
    "STOP_WORDS",
    "alphanumeric_tokens",
    "corpus_size",
    "count_by_keys",
    "count_per_element",
    "distinct_doc_terms",
    "document_frequency",
    "document_frequency_approx",
    "filter_alphanumeric",
    "filter_field_equals",
    "filter_geofence",
    "filter_stop_words",
    "join_replies",
    "join_tf_df",
    "lowercase_tokens",
    "mail_terms",
    "merge_metric_summaries",
    "point_inside",
    "remerge_metric_summaries",
    "reply_pair_counts",
    "split_tokens",
    "term_frequency",
]
