"""TF-IDF over mail bodies: ``tf * N / df`` per mail and term, without a logarithm."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterpress.functions.text import is_alphanumeric_token, token_array
from letterpress.operators.filters import STOP_WORDS
from letterpress.operators.joins import join_tf_df
from letterpress.operators.partitioning import spread


def mail_tfidf(
    mails: DataFrame,
    stop_words: Iterable[str] = STOP_WORDS,
    id_col: str = "message_id",
    text_col: str = "body",
    min_partitions: int | None = None,
) -> DataFrame:
    """``(message_id, term, tfidf)`` for every mail id and surviving term.

    The corpus is read and tokenized once. Each record contributes its
    surviving terms plus one marker row with the empty term (real terms are
    never empty). One aggregation per (id, term), partial in every task,
    gives the term counts, and its exchange is reused for both other
    branches: N is the sum of the marker counts (every record counts, with
    or without terms) and the document counts leave the marker out through
    a condition on aggregated values, which the optimizer cannot push below
    the shared exchange. So even a gzip archive is decompressed a single
    time. With ``min_partitions`` the records are spread over so many tasks
    before tokenizing.
    """
    texts = spread(mails.select(id_col, text_col), min_partitions)
    tokens = texts.select(
        F.col(id_col),
        F.explode(F.concat(F.array(F.lit(_MARKER)), F.coalesce(token_array(text_col), F.array()))).alias("token"),
    )
    words = list(stop_words)
    terms = tokens.where(
        (F.col("token") == _MARKER) | (is_alphanumeric_token("token") & ~F.lower("token").isin(words))
    ).select(id_col, F.lower("token").alias("term"))
    counts = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    n = counts.agg(F.sum(F.when(F.col("term") == _MARKER, F.col("tf"))).alias("n"))
    df = (
        counts.groupBy("term")
        .agg(F.count_if((F.col("tf") > 0) & (F.col("term") != _MARKER)).alias("df"))
        .where(F.col("df") > 0)
    )
    # The markers match no term. A product with ``tf`` keeps the filter above the shared exchange.
    scored = counts.where(F.length("term") * F.col("tf") > 0)
    return join_tf_df(scored, df, n, id_col)


# The term of the one marker row each record adds; no token is empty.
_MARKER = ""


def _tfidf_sql() -> str:
    from letterpress.operators.terms import TERM_FREQUENCY_SQL

    return (
        "SELECT message_id, term, "
        "CAST(tf * (SELECT count(*) FROM mails) AS DOUBLE) / count(*) OVER (PARTITION BY term) AS tfidf "
        f"FROM ({TERM_FREQUENCY_SQL})"
    )


# Check SQL (DuckDB) over a ``mails`` view, used by the tests.
MAIL_TFIDF_SQL = _tfidf_sql()
