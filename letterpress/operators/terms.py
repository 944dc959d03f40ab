"""Token pipeline of the TF-IDF job and the counts built on it.

Tokens are the runs of non-whitespace characters of a mail body (Java's
whitespace definition). A token survives only when it is wholly letters and
decimal digits; survivors are lower-cased with Spark's full Unicode mapping
and stop words are dropped. All steps are built-in expressions fused into
the scan stage; the only shuffles are the aggregations.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterpress.functions.text import is_alphanumeric_token, token_array
from letterpress.operators.filters import STOP_WORDS


def split_tokens(df: DataFrame, id_col: str = "message_id", text_col: str = "body") -> DataFrame:
    """One row per token: ``(id, pos, token)``, ``pos`` 0-based within its text."""
    return df.select(
        F.col(id_col),
        F.posexplode(token_array(text_col)).alias("pos", "token"),
    ).select(id_col, F.col("pos").cast("int").alias("pos"), "token")


def alphanumeric_tokens(df: DataFrame, id_col: str = "message_id", text_col: str = "body") -> DataFrame:
    """``(id, token)`` for every token made only of letters and digits."""
    tokens = df.select(F.col(id_col), F.explode(token_array(text_col)).alias("token"))
    return tokens.where(is_alphanumeric_token("token"))


def lowercase_tokens(df: DataFrame, id_col: str = "message_id", text_col: str = "body") -> DataFrame:
    """``(id, token, term)``: alphanumeric tokens and their lower-case form."""
    return alphanumeric_tokens(df, id_col, text_col).withColumn("term", F.lower("token"))


def mail_terms(
    df: DataFrame,
    id_col: str = "message_id",
    text_col: str = "body",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """``(id, term)``: lower-cased alphanumeric tokens that are not stop words."""
    tokens = df.select(F.col(id_col), F.explode(token_array(text_col)).alias("token"))
    terms = tokens.where(is_alphanumeric_token("token")).select(id_col, F.lower("token").alias("term"))
    return terms.where(~F.col("term").isin(list(stop_words)))


def term_frequency(terms: DataFrame, id_col: str = "message_id") -> DataFrame:
    """``(id, term, tf)``: occurrences of each term per id; rows sharing an id pool."""
    return terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def distinct_doc_terms(terms: DataFrame, id_col: str = "message_id") -> DataFrame:
    """The distinct ``(id, term)`` pairs."""
    return terms.select(id_col, "term").distinct()


def document_frequency(terms: DataFrame, id_col: str = "message_id") -> DataFrame:
    """``(term, df)``: number of distinct ids holding each term, exactly."""
    return distinct_doc_terms(terms, id_col).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def document_frequency_approx(
    terms: DataFrame, id_col: str = "message_id", lg_nom_entries: int = 12
) -> DataFrame:
    """``(term, df_estimate)`` from a Theta sketch of the ids per term.

    Each task folds its rows into one small sketch per term before the
    shuffle, so a very common term costs one sketch per task, not one row
    per mail. Below ``2**lg_nom_entries`` distinct ids a sketch keeps every
    hash and the count is exact; above, the relative standard error is about
    ``1 / sqrt(2**lg_nom_entries)`` (1.6% for the default).
    """
    # A sketch skips empty text, and an id may be empty.
    sketch = F.theta_sketch_agg(F.concat(F.lit("id:"), F.col(id_col)), lg_nom_entries)
    return terms.groupBy("term").agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("df_estimate")
    )


def corpus_size(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows, counting every row."""
    return df.agg(F.count(F.lit(1)).alias("n"))


# Check SQL (DuckDB) over a ``mails`` view, used by the tests.
def _terms_sql() -> str:
    from letterpress.functions.text import alphanumeric_sql, lower_sql, tokens_sql

    words = ", ".join(f"'{w}'" for w in STOP_WORDS)
    return (
        f"SELECT message_id, {lower_sql('token')} AS term FROM "
        f"(SELECT message_id, unnest({tokens_sql('body')}) AS token FROM mails) "
        f"WHERE {alphanumeric_sql('token')} AND {lower_sql('token')} NOT IN ({words})"
    )


def _tokens_sql() -> str:
    from letterpress.functions.text import tokens_sql

    return (
        "SELECT message_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, "
        f"unnest(toks) AS token FROM (SELECT message_id, {tokens_sql('body')} AS toks FROM mails)"
    )


def _lowercase_sql() -> str:
    from letterpress.functions.text import alphanumeric_sql, lower_sql, tokens_sql

    return (
        f"SELECT message_id, token, {lower_sql('token')} AS term FROM "
        f"(SELECT message_id, unnest({tokens_sql('body')}) AS token FROM mails) "
        f"WHERE {alphanumeric_sql('token')}"
    )


def _alphanumeric_tokens_sql() -> str:
    from letterpress.functions.text import alphanumeric_sql, tokens_sql

    return (
        "SELECT message_id, token FROM "
        f"(SELECT message_id, unnest({tokens_sql('body')}) AS token FROM mails) "
        f"WHERE {alphanumeric_sql('token')}"
    )


MAIL_TERMS_SQL = _terms_sql()
SPLIT_TOKENS_SQL = _tokens_sql()
ALPHANUMERIC_TOKENS_SQL = _alphanumeric_tokens_sql()
LOWERCASE_TOKENS_SQL = _lowercase_sql()
TERM_FREQUENCY_SQL = f"SELECT message_id, term, count(*) AS tf FROM ({MAIL_TERMS_SQL}) GROUP BY ALL"
DISTINCT_DOC_TERMS_SQL = f"SELECT DISTINCT message_id, term FROM ({MAIL_TERMS_SQL})"
DOCUMENT_FREQUENCY_SQL = (
    f"SELECT term, count(DISTINCT message_id) AS df FROM ({MAIL_TERMS_SQL}) GROUP BY term"
)
CORPUS_SIZE_SQL = "SELECT count(*) AS n FROM mails"
