"""From raw documents to encoded training texts, in five stages.

Each stage takes what the one before it kept. The first four return documents
with the same columns; the last adds the piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterpress.llm.contamination import contamination, is_contaminated
from letterpress.llm.language import fit_languages, identified
from letterpress.llm.lines import drop_repeated_lines
from letterpress.llm.pieces import encode_documents
from letterpress.llm.similarity import near_copies
from letterpress.llm.tables import free_name, keep, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the labelled languages.

    Texts without a letter go, and texts far from every language. Without any
    labelled document nothing can be judged, and all stay.
    """
    models = fit_languages(docs)
    if models is None:
        return docs
    name = free_name(docs, "_language")
    found = docs.withColumn(name, identified(spark, models, "text"))
    return found.where(F.col(name)["accepted"]).drop(name)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line already gave.

    A document of which nothing is left goes. ``n_chars`` follows the new text.
    """
    left = drop_repeated_lines(docs).where("lines_dropped = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("lines_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    return docs.join(near_copies(docs), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty comes from the benchmark."""
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    name = free_name(docs, "_found")
    return docs.withColumn(name, found).where(~is_contaminated(F.col(name))).drop(name)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    return encode_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
