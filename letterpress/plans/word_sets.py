"""Sets of words that many mails have in common: recurring topics and templates.

A template of thirty words has a billion subsets, all of them frequent. So only
closed sets are looked for: those to which no word can be added without losing a mail.
Each closed set is reached from exactly one other by adding one word and then all
words that its mails share. Sets are therefore found in rounds, by size of the
chain that leads to them, and none twice.

A round counts, for all sets it tries, the words of the mails that hold them. Every
task does this for its own mails by matrix products and gives one count per set and
word, so a task's memory depends on the number of sets tried at once, not on how many
mails hold a word. What comes back are sets and words above the least share, whose number
does not grow with the archive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterpress.operators.terms import distinct_doc_terms, document_frequency, mail_terms
from letterpress.session import keep

#: Sets counted in one pass over the mails, times the number of frequent words.
COUNTS_AT_ONCE = 4_000_000
#: Mails multiplied at once.
ROWS = 2048


def _counter(sets: list[tuple[int, ...]], words: int):
    """Counts, for one task's mails, how many hold each set and each further word."""
    sizes = np.array([len(s) for s in sets], np.float32)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros((words, len(sets)), np.float32)
        for k, members in enumerate(sets):
            wanted[list(members), k] = 1
        totals = np.zeros((len(sets), words))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                held = part.column("held").to_pylist()
                mails = np.zeros((len(held), words), np.float32)
                mails[np.repeat(np.arange(len(held)), [len(h) for h in held]), [w for h in held for w in h]] = 1
                holds = (mails @ wanted == sizes).astype(np.float64)
                holds *= part.column("mails").to_numpy()[:, None]
                totals += holds.T @ mails
        place, word = np.nonzero(totals)
        columns = [place, word, totals[place, word].astype(np.int64)]
        for start in range(0, len(place), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[start : start + 100_000], pa.int64()) for c in columns], names=["place", "word", "n"]
            )

    return count


def _counts(held: DataFrame, sets: list[tuple[int, ...]], words: int, least: int) -> list[dict[int, int]]:
    """For each set, the words that at least ``least`` of its mails hold, with their number."""
    found: list[dict[int, int]] = []
    block = max(1, COUNTS_AT_ONCE // words)
    for start in range(0, len(sets), block):
        tried = sets[start : start + block]
        counted = (
            held.mapInArrow(_counter(tried, words), "place long, word long, n long")
            .groupBy("place", "word")
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least)
        )
        found += [{} for _ in tried]
        for row in counted.toLocalIterator():
            found[start + row["place"]][row["word"]] = row["n"]
    return found


def closed_sets(held: DataFrame, words: int, mails: int, least: int) -> list[tuple[tuple[int, ...], int]]:
    """Closed sets of word numbers that at least ``least`` of ``mails`` mails hold, with their number.

    ``held`` has one row per distinct combination of words, ``held``, with its number of ``mails``.
    """
    everyone = _counts(held, [()], words, least)[0]
    root = tuple(sorted(w for w, n in everyone.items() if n == mails))
    found = [(root, mails)] if root else []
    # Sets to extend: their words, the word that led to them, and what their mails hold.
    grown = [(root, -1, everyone)]
    while grown:
        tried = [
            (base, word, n)
            for base, last, counts in grown
            for word, n in counts.items()
            if word > last and word not in base
        ]
        counted = _counts(held, [tuple(sorted({*base, word})) for base, word, _ in tried], words, least)
        grown = []
        for (base, word, n), counts in zip(tried, counted, strict=True):
            closed = tuple(sorted(w for w, other in counts.items() if other == n))
            # A new word before the one added means that another chain leads here.
            if all(w in base for w in closed if w < word):
                found.append((closed, n))
                grown.append((closed, word, counts))
    return found


def mail_word_sets(mails: DataFrame, least_percent: int = 5) -> DataFrame:
    """``(words, word_count, mail_count)``: sets of words that many mails hold, as large as they get.

    A set is given when at least ``least_percent`` of all mails hold all its words and
    no further word is in all of these mails. Words are the terms of the TF-IDF job,
    joined by spaces in code point order. Rows with one ``message_id`` are one mail;
    mails without words count among all mails.
    """
    spark = mails.sparkSession
    total = mails.select("message_id").distinct().count()
    least = max(1, -(-least_percent * total // 100))
    terms = keep(distinct_doc_terms(mail_terms(mails)), "mail-words")
    # A mail of average length has room for its share of these, so they stay few.
    frequent = document_frequency(terms).where(F.col("df") >= least).orderBy("df", "term").toPandas()["term"].tolist()
    schema = "words string, word_count int, mail_count long"
    if not frequent:
        return spark.createDataFrame([], schema)
    numbers = spark.createDataFrame(list(enumerate(frequent)), "word int, term string")
    held = keep(
        terms.join(F.broadcast(numbers), "term")
        .groupBy("message_id")
        .agg(F.sort_array(F.collect_list("word")).alias("held"))
        .groupBy("held")
        .agg(F.count("*").alias("mails")),
        "mail-word-numbers",
    )
    found = closed_sets(held, len(frequent), total, least)
    rows = [(" ".join(sorted(frequent[w] for w in words)), len(words), n) for words, n in found]
    return spark.createDataFrame(rows, schema)
