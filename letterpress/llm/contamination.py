"""Benchmark passages in training texts, found with an FM-index per training shard.

Test phrases are windows of consecutive words of each benchmark item. A shard
is a run of documents that one task reads. Its words are indexed as a
Burrows-Wheeler transform in a wavelet matrix, all phrases are searched backwards
at once, occurrences are located through sampled suffix positions, and their
word ranges are merged into removal spans.

Words that no phrase holds cannot be part of an occurrence. They separate the
stretches that are indexed, and stretches shorter than the shortest phrase are
left out, so the index of ordinary text stays small. This changes no result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from letterpress.llm.tables import read_table, received, shared_object

#: Consecutive words that make a test phrase.
WINDOW = 13
#: Bytes of benchmark text searched at once; larger benchmarks are searched block by block.
BLOCK_BYTES = 16_000_000
#: Words of one index at most, apart from a single longer document.
SHARD_WORDS = 4_000_000
#: Every so many words a suffix position is kept.
SAMPLE_EVERY = 8
#: A document is contaminated when at least one word in so many is hit.
CONTAMINATED_SHARE = 20

#: ASCII letters and digits in lower case and all bytes of other characters are word bytes.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)

FOUND = "struct<n_words:long,spans:array<struct<start:int,stop:int>>,items:array<string>>"
FOUND_TYPE = pa.struct(
    [("n_words", pa.int64()),
     ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
     ("items", pa.list_(pa.string()))]
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split() if text else []


class WaveletMatrix:
    """Counts of a symbol before a position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            zeros_before = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, zeros_before in self.levels:
            one = (symbol >> bit) & 1 == 1
            below, first = zeros_before[position], zeros_before[start]
            zeros = zeros_before[-1]
            position = np.where(one, zeros + position - below, below)
            start = np.where(one, zeros + start - first, first)
        return position - start


class FMIndex:
    """Index of a sequence of symbols from 1 on; 0 separates stretches and matches nothing."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        n = len(symbols)
        suffixes = self._sorted_suffixes(symbols)
        before = np.where(suffixes > 0, symbols[suffixes - 1], 0)
        self.before = before
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))])
        self.wavelet = WaveletMatrix(before, max(1, int(alphabet).bit_length()))
        self.size = n
        # A walk to the left ends at a sampled position, at the latest where its stretch begins.
        self.sampled = (suffixes % SAMPLE_EVERY == 0) | (before == 0)
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = suffixes[self.sampled]

    @staticmethod
    def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
        """Prefix doubling. Every separator differs from all others, so ties end with a stretch."""
        n = len(symbols)
        separators = np.flatnonzero(symbols == 0)
        rank = symbols.astype(np.int64) + len(separators)
        rank[separators] = np.arange(len(separators))
        step = 1
        order = np.argsort(rank, kind="stable")
        while True:
            ordered = rank[order]
            changed = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = changed
            if changed[-1] == n - 1:
                return order
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            rank = rank * (n + 1) + after
            order = np.argsort(rank, kind="stable")
            step *= 2

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``[low, high)`` of the suffixes that start with each phrase.

        ``phrases`` has a phrase per row, ending in the last column and filled up
        with 0 on its left.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[:, column]
            live = np.flatnonzero((symbol > 0) & (low < high))
            if not len(live):
                continue
            first = self.counts[symbol[live]]
            low[live] = first + self.wavelet.rank(symbol[live], low[live])
            high[live] = first + self.wavelet.rank(symbol[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes of these rows begin."""
        rows = rows.copy()
        steps = np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at = rows[walking]
            symbol = self.before[at]
            rows[walking] = self.counts[symbol] + self.wavelet.rank(symbol, at)
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_rank[rows]] + steps


class Phrases:
    """Distinct test phrases of a block of benchmark items, and the items of each."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[start : start + window]), set()).add(item)
        self.owners = [sorted(owners[p]) for p in owners]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.table = np.zeros((len(owners), window), np.int64)
        for row, phrase in enumerate(owners):
            self.table[row, window - len(phrase) :] = phrase

    def search(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence in one shard: phrase, and first word counted over all its documents."""
        none = np.zeros(0, np.int64)
        ends = np.cumsum([len(d) + 1 for d in docs])
        symbols = np.zeros(ends[-1] if len(ends) else 0, np.int64)
        for doc, end in zip(docs, ends, strict=True):
            symbols[end - len(doc) - 1 : end - 1] = doc
        if not len(self.lengths) or not len(symbols):
            return none, none, none
        edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols > 0, [0]])))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.lengths.min()
        starts, sizes = starts[long], (stops - starts)[long]
        if not len(starts):
            return none, none, none
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        places = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], sizes + 1)
        indexed = symbols[places]
        indexed[begins[1:] - 1] = 0
        index = FMIndex(indexed, len(self.vocabulary))
        low, high = index.search(self.table)
        times = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(times)), times)
        offset = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times)
        at = places[index.locate(low[phrase] + offset)]
        return phrase, at, ends

    def find(self, texts: list[bytes | None], earlier: list[dict | None]) -> list[dict]:
        """Words, merged spans of hit words and items found, per document."""
        results, shard, words = [], [], 0
        for text in texts:
            found = plain_words(text)
            shard.append(np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found)))
            words += len(found)
            if words >= SHARD_WORDS:
                results += self._merged(shard, earlier[len(results) :])
                shard, words = [], 0
        return results + self._merged(shard, earlier[len(results) :])

    def _merged(self, docs: list[np.ndarray], earlier: list[dict | None]) -> list[dict]:
        phrase, at, ends = self.search(docs)
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        if len(phrase):
            doc_of = np.searchsorted(ends, at, side="right")
            first_word = np.concatenate([[0], ends])[doc_of]
            for d, p in set(zip(doc_of.tolist(), phrase.tolist(), strict=True)):
                items.setdefault(d, set()).update(self.owners[p])
            ranges = np.stack([doc_of, at - first_word, at - first_word + self.lengths[phrase]], 1)
            for d, start, stop in np.unique(ranges, axis=0).tolist():
                spans.setdefault(d, []).append((start, stop))
        results = []
        for d, doc in enumerate(docs):
            before = earlier[d]
            if before:
                spans.setdefault(d, []).extend((s["start"], s["stop"]) for s in before["spans"])
                items.setdefault(d, set()).update(before["items"])
            results.append(
                {
                    "n_words": len(doc),
                    "spans": [{"start": a, "stop": b} for a, b in merged_spans(spans.get(d, []))],
                    "items": sorted(items.get(d, ())),
                }
            )
        return results


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch joined."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _search(spark: SparkSession, phrases: Phrases):
    shared = shared_object(spark, phrases)

    @arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array(received(shared).find(texts.to_pylist(), earlier.to_pylist()), FOUND_TYPE)

    return search


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
):
    """A column for ``docs``: its words, merged spans of hit words, and items found.

    ``n_words`` counts words; ``spans`` are word positions from 0, ends exclusive;
    ``items`` are ids as text. Items shorter than the window count whole; items
    and documents without words match nothing. Items without an id share the id
    ``""``. The benchmark reaches the executors in blocks of about
    ``block_bytes``, each searched in every document and added to what the
    blocks before it found.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
        F.col(item_text_col).cast("binary").alias("text"),
    ).where(F.octet_length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = F.lit(None).cast(FOUND)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([(r["item"], bytes(r["text"])) for r in rows], window)
        found = _search(spark, phrases)(F.col(text_col).cast("binary"), found)
    return found


def hit_words(found):
    """Number of words inside the spans of a :func:`contamination` column."""
    return F.aggregate(
        found["spans"], F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"]
    )


def is_contaminated(found):
    """Whether at least one word in twenty is hit."""
    hits = hit_words(found)
    return (hits > 0) & (hits * CONTAMINATED_SHARE >= found["n_words"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items and hit words of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )
