"""Katz backoff language model over words, trained and applied at corpus scale.

Every word counts as itself in n-grams of up to three words. Counts are discounted
by Good-Turing, and each context's backoff weight gives what the discounts free
exactly to the words not seen after it, by their probability after the context one
word shorter. Probabilities of a context sum to 1 over all words and one unknown.

No table of n-grams is written. Texts are packed once in runs of many texts, a few
bytes a word. A run sends each of its distinct n-grams once, with its own count, to
the partition of the n-gram's hash and gets the count in all runs back. What the
discounts free after a context is added up in the same way, where texts need it that
the model does not learn from. So a partition gets a frequent n-gram once a run at most.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterpress.llm.tables import keep, read_table, settled
from letterpress.llm.words import WordHashes, split_words

#: Share of a run's tokens from which a word is frequent. At most 1 / share words are, so that
#: their places in the list of words take two bytes.
FREQUENT = 1 / 65_535
#: Tokens per partition of the n-grams, on average, and tokens packed in one run.
PART_TOKENS = 3_000_000
RUN_TOKENS = 1_000_000
#: Runs are joined with their answers in so many shares, which bounds the disk that the shuffles take.
SHARES = 4
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Sums below this one are rounding errors.
NOTHING = 1e-9

#: No word holds white space, so this hash stands for the edge of a text alone: its end, and, as a
#: context, its start.
END = np.uint64(WordHashes()[b"\n"])

RUNS = "run long, data binary"
#: ``brief``: the run only needs to know which sums are above zero.
ASKED = "part int, run long, brief boolean, keys binary, sums binary"
#: ``times``: how many keys of the partition add up to 0, 1 and so on; ``total``: the sum over all keys.
ANSWERS = "part int, run long, sums binary, times array<long>, total double"
RESULT = "row long, n_tokens long, n_known long, base_score double, score double"
#: What is added up by key: counts of n-grams by length, then sums by context of one and of two words.
AFTER_WORD, AFTER_PAIR = 4, 5


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays in few bytes: the first bytes of all values, then the second ones and so on, compressed."""
    data = pickle.dumps([(a.dtype.str, a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()) for a in arrays])
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> list[np.ndarray]:
    arrays = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True))
    return [np.frombuffer(a, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
            for kind, a in arrays]


def gram_keys(context: np.ndarray, rest: np.ndarray, size: int) -> np.ndarray:
    """Keys of n-grams from those of all words but the last, and of all but the first."""
    left, right = np.uint64(5 * size + 1), np.uint64(63 - 5 * size)
    return ((context << left) | (context >> right)) ^ rest


def discounts(times: np.ndarray) -> np.ndarray:
    """Factor per count from 0 to ``DISCOUNTED``; ``times[r]`` n-grams were seen r times.

    Where Good-Turing gives no usable factor, as in small or odd corpora, half a
    count is taken off.
    """
    factors = np.ones(DISCOUNTED + 1)
    plain = (np.arange(1, DISCOUNTED + 1) - 0.5) / np.arange(1, DISCOUNTED + 1)
    share = (DISCOUNTED + 1) * times[DISCOUNTED + 1] / times[1] if times[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * times[r + 1] / (r * times[r]) if times[r] else 0.0
        factor = (turing - share) / (1 - share) if share < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else plain[r - 1]
    return factors


class Run(NamedTuple):
    """Texts that are packed together; all of them are learned from, or none."""

    rows: np.ndarray
    starts: np.ndarray
    learned: bool
    words: np.ndarray
    tokens: np.ndarray

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the pairs that end at each token, the tokens that end triples, and the triples' keys."""
        words = self.words[self.tokens]
        context = np.roll(words, 1)
        context[self.starts] = END
        pairs = gram_keys(context, words, 2)
        at = np.delete(np.arange(len(words), dtype=np.int32), self.starts)
        return pairs, at, gram_keys(pairs[at - 1], pairs[at], 3)


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, as a run takes megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def packed_run(rows: list[int], found: list[np.ndarray], learned: bool, share: float) -> bytes:
    """A run's words by falling frequency, and each token as its word's place among them."""
    words, tokens, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    tokens = place[tokens]
    frequent = np.count_nonzero(counts >= share * len(tokens))
    return packed(
        np.array(rows, np.int64), np.array([len(f) for f in found], np.uint32), np.array([learned, frequent]),
        words[order], np.minimum(tokens, frequent).astype(np.uint16), tokens[tokens >= frequent],
    )


def unpacked_run(data: bytes) -> Run:
    rows, sizes, (learned, frequent), words, short, others = unpacked(data)
    tokens = short.astype(np.int32)
    tokens[short == frequent] = others
    return Run(rows, np.cumsum(sizes, dtype=np.int64) - sizes, bool(learned), words, tokens)


def packed_runs(texts: DataFrame) -> DataFrame:
    """The texts ``(row, text, learned)`` in runs."""
    share = FREQUENT

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        task, done = TaskContext.get().partitionId() << 32, 0
        rows, found, sizes = {True: [], False: []}, {True: [], False: []}, {True: 0, False: 0}

        def finished(learned: bool) -> pa.RecordBatch:
            nonlocal done
            done += 1
            data = packed_run(rows[learned], found[learned], learned, share)
            rows[learned], found[learned], sizes[learned] = [], [], 0
            return pa.record_batch({"run": pa.array([task + done], pa.int64()), "data": pa.array([data], pa.binary())})

        for batch in batches:
            for row, text, learned in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows[learned].append(row)
                found[learned].append(np.append(hashes.of(split_words(text or b"")), END))
                sizes[learned] += len(found[learned][-1])
                if sizes[learned] >= RUN_TOKENS:
                    yield finished(learned)
        for learned in (True, False):
            if rows[learned]:
                yield finished(learned)

    return texts.mapInArrow(local, RUNS)


def asked(
    run: int, kind: int, keys: np.ndarray, sums: list[np.ndarray], parts: int, brief: bool = False
) -> pa.RecordBatch:
    """What a run adds to each of its keys, which rise, in one row per partition of the keys."""
    bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)
    edges = [0, *np.searchsorted(keys, bounds), len(keys)]
    slices = [(kind * parts + p, slice(a, b)) for p, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b]
    return pa.record_batch({
        "part": pa.array([part for part, _ in slices], pa.int32()),
        "run": pa.array([run] * len(slices), pa.int64()),
        "brief": pa.array([brief] * len(slices), pa.bool_()),
        "keys": pa.array([packed(np.diff(keys[s], prepend=np.uint64(0))) for _, s in slices], pa.binary()),
        "sums": pa.array([packed(*(values[s] for values in sums)) for _, s in slices], pa.binary()),
    })


def added_up(table: pa.Table) -> pa.Table:
    """The sums of all runs for each key of a partition, in the order in which each run asked."""
    keys = [np.cumsum(unpacked(data)[0], dtype=np.uint64) for data in table["keys"].to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    brief = table["brief"].to_pylist()
    answers, first = [], None
    for values in zip(*map(unpacked, table["sums"].to_pylist()), strict=True):
        total = np.bincount(at, np.concatenate(values), len(distinct)).astype(values[0].dtype)
        first = total if first is None else first
        split = np.split(total[at], cuts)
        answers.append([(t > NOTHING).astype(t.dtype) if b else t for b, t in zip(brief, split, strict=True)])
    times = np.bincount(np.minimum(first, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
    others = [None] * (len(keys) - 1)
    return pa.table({
        "part": table["part"], "run": table["run"],
        "sums": pa.array([packed(*values) for values in zip(*answers, strict=True)], pa.binary()),
        "times": pa.array([times.tolist(), *others], pa.list_(pa.int64())),
        "total": pa.array([float(first.sum()), *others], pa.float64()),
    })


def counted(runs: DataFrame, size: int, parts: int) -> DataFrame:
    """How often n-grams of one length were seen in the texts learned from.

    For words and pairs, which can be contexts, also how many runs of other texts hold them.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            run = unpacked_run(row["data"])
            pairs, _, triples = run.keys()
            keys = (run.words[run.tokens], pairs, triples)[size - 1]
            distinct, counts = np.unique(keys, return_counts=True)
            sums = [counts * run.learned, np.full(len(distinct), not run.learned, np.int32)]
            yield asked(row["run"], size, distinct, sums if size < 3 else sums[:1], parts)

    return keep(runs.mapInArrow(local, ASKED).groupBy("part").applyInArrow(added_up, ANSWERS), "gram-counts")


class Model:
    """What every run needs of the model besides the counts of its own n-grams."""

    def __init__(self, counts: list[DataFrame]):
        self.factors, columns = [], [F.sum(F.get("times", F.lit(r))) for r in range(DISCOUNTED + 3)]
        for size, table in enumerate(counts, 1):
            *times, total = table.agg(*columns, F.sum("total")).first()
            times = np.array([n or 0 for n in times])
            self.factors.append(np.append(discounts(times), 1.0))
            if size == 1:
                self.types, self.tokens = int(times[1:].sum()), int(total or 0)
                seen = np.arange(DISCOUNTED + 1)
                freed = float((seen * times[seen] * (1 - self.factors[0][seen])).sum())
        # One more token than was seen is shared out, so unknown words never have nothing.
        self.unknown = (freed + 1) / (self.tokens + 1)

    def factor(self, size: int, counts: np.ndarray) -> np.ndarray:
        """What discounts leave of each count, as a share."""
        return self.factors[size - 1][np.minimum(counts, DISCOUNTED + 1)]

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.types + 1))


def joined(runs: DataFrame, answers: list[DataFrame], name: str, buckets: int) -> Iterator[DataFrame]:
    """Shares of the runs, each run with all its answers in one column.

    The runs are stored in buckets, so only the answers are shuffled, into as many partitions.
    """
    for share in range(SHARES):
        chosen = F.pmod(F.xxhash64("run"), F.lit(SHARES)) == share
        found = reduce(DataFrame.union, [a.where(chosen).select("run", "part", "sums") for a in answers])
        found = found.repartition(buckets, "run").groupBy("run").agg(F.collect_list(F.struct("part", "sums")).alias(name))
        yield runs.where(chosen).join(found, "run", "left")


def received_sums(answers: list[dict], parts: int) -> dict[int, list[np.ndarray]]:
    """A run's answers by kind, in the order of the keys that it asked for."""
    found = {}
    for answer in sorted(answers, key=lambda a: a["part"]):
        found.setdefault(answer["part"] // parts, []).append(unpacked(answer["sums"]))
    return {kind: [np.concatenate(c) for c in zip(*rows, strict=True)] for kind, rows in found.items()}


def distinct_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a run, and each key's place among them in half the memory of a whole number."""
    distinct, places = np.unique(keys, return_inverse=True)
    return distinct, places.astype(np.int32)


class Contexts:
    """The distinct n-grams of a run with their counts, and what is known of them as contexts.

    ``words``, ``pairs`` and ``triples`` count n-grams in all runs. ``freed`` and ``covered`` hold,
    for words and for pairs as contexts, what discounts free after them and what the words seen
    after them have by the shorter context. Where it matters, both are complete once the sums of
    all runs are in: every n-gram of a text that is learned from was seen, so such texts never back
    off and only need to know whether anything is freed, which is certain after a rare context.
    """

    def __init__(self, run: Run, model: Model, answers: dict[int, list[np.ndarray]]):
        pair_keys, self.at, triple_keys = run.keys()
        self.pair_keys, self.pair_of = distinct_places(pair_keys)
        distinct, self.triple_of = distinct_places(triple_keys)
        n_triples = len(distinct)
        del pair_keys, triple_keys, distinct
        self.order = np.argsort(run.words)
        self.words, words_elsewhere = np.empty((2, len(run.words)), np.int64)
        self.words[self.order], words_elsewhere[self.order] = answers[1]
        self.pairs, pairs_elsewhere = answers[2]
        self.triples = answers[3][0] if 3 in answers else np.zeros(0, np.int64)

        # For each distinct n-gram: its context, and the n-gram without its first word.
        before = np.roll(run.tokens, 1)
        before[run.starts] = np.flatnonzero(run.words == END)[0]
        self.pair_context, self.pair_rest = np.empty((2, len(self.pairs)), np.int32)
        self.pair_context[self.pair_of], self.pair_rest[self.pair_of] = before, run.tokens
        self.triple_context, self.triple_rest = np.empty((2, n_triples), np.int32)
        self.triple_context[self.triple_of] = self.pair_of[self.at - 1]
        self.triple_rest[self.triple_of] = self.pair_of[self.at]

        self.single = np.where(
            self.words > 0, self.words * model.factor(1, self.words) / (model.tokens + 1), model.unknown
        )
        self.pairs_kept = self.pairs * model.factor(2, self.pairs)
        own = [np.bincount(places, minlength=size) * run.learned for places, size in
               ((run.tokens, len(self.words)), (self.pair_of, len(self.pairs)), (self.triple_of, n_triples))]
        # Each run adds its share of an n-gram's count, so all runs together add the n-gram once.
        self.freed, self.covered = [], []
        for size, counts, context, lower in (
            (2, self.pairs, self.pair_context, self.single[self.pair_rest]),
            (3, self.triples, self.triple_context, self.pairs_kept[self.triple_rest]),
        ):
            mine, length = own[size - 1], len(own[size - 2])
            self.freed.append(np.bincount(context, mine * (1 - model.factor(size, counts)), length))
            self.covered.append(np.bincount(context, mine / np.maximum(counts, 1) * lower, length))
        # A pair that ends a text is no context.
        is_context = np.zeros(len(self.pairs), bool)
        is_context[self.triple_context] = True
        open_words = (self.words > DISCOUNTED) | ((self.words > 0) & (words_elsewhere > 0))
        open_pairs = (self.pairs > DISCOUNTED) | ((self.pairs > 0) & (pairs_elsewhere > 0))
        self.open = [self.order[open_words[self.order]], np.flatnonzero(is_context & open_pairs)]
        for i, kind in enumerate((AFTER_WORD, AFTER_PAIR)):
            if kind in answers:
                self.freed[i][self.open[i]], self.covered[i][self.open[i]] = answers[kind]


def backoff(seen: np.ndarray, freed: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each context, the count that its n-grams share, and log10 of its backoff weight."""
    # A context whose counts are all too high for a discount still leaves one count to the rest.
    whole = freed < NOTHING
    total = seen + whole
    weight = np.log10(np.where(whole, 1, freed) / total / np.maximum(1 - covered, 1e-15))
    return total, np.where(seen > 0, weight, 0.0)


def scored(run: Run, model: Model, known: Contexts) -> pa.RecordBatch:
    """Sums over the tokens of each text, from n-grams whose contexts are complete."""
    total, weight = backoff(known.words, known.freed[0], known.covered[0])
    pairs = np.where(
        known.pairs > 0,
        np.log10(np.maximum(known.pairs_kept, 1e-300) / total[known.pair_context]),
        weight[known.pair_context] + np.log10(known.single)[known.pair_rest],
    )
    total, weight = backoff(known.pairs, known.freed[1], known.covered[1] / total[known.pair_rest])
    kept = known.triples * model.factor(3, known.triples)
    triples = np.where(
        known.triples > 0,
        np.log10(np.maximum(kept, 1e-300) / total[known.triple_context]),
        weight[known.triple_context] + pairs[known.triple_rest],
    )
    score = pairs[known.pair_of]
    score[known.at] = triples[known.triple_of]
    return pa.record_batch({
        "row": run.rows,
        "n_tokens": np.diff(run.starts, append=len(run.tokens)),
        "n_known": np.add.reduceat((known.words > 0).astype(np.int64)[run.tokens], run.starts),
        "base_score": np.add.reduceat(model.base(known.words)[run.tokens], run.starts),
        "score": np.add.reduceat(score, run.starts),
    })


def _scores(runs: DataFrame, model: Model, parts: int) -> Iterator[DataFrame]:
    """Shares of ``(row, n_tokens, n_known, base_score, score)`` of every text, from runs with their ``counts``."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            run = unpacked_run(row["data"])
            known = Contexts(run, model, received_sums(row["counts"], parts))
            keys = run.words[known.open[0]], known.pair_keys[known.open[1]]
            for i, kind in enumerate((AFTER_WORD, AFTER_PAIR)):
                sums = [values[i][known.open[i]] for values in (known.freed, known.covered)]
                yield asked(row["run"], kind, keys[i], sums, parts, brief=run.learned)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            run = unpacked_run(row["data"])
            answers = received_sums(row["counts"] + (row["contexts"] or []), parts)
            yield scored(run, model, Contexts(run, model, answers))

    contexts = keep(runs.mapInArrow(ask, ASKED).groupBy("part").applyInArrow(added_up, ANSWERS), "gram-contexts")
    return (share.mapInArrow(score, RESULT) for share in joined(runs, [contexts], "contexts", parts))


def score_texts(
    docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` per record.

    The model learns from the rows for which the condition ``training`` holds.
    Tokens are words between ASCII white space with A-Z lower-cased, and one end
    per text; a null or empty text is an end alone. ``base_score`` adds log10 of
    the tokens' add-one shares, ``score`` is the model's log10 probability of the
    text. Ids are whole numbers. Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("row"),
        F.col(text_col).cast("binary").alias("text"),
        F.coalesce(training, F.lit(False)).alias("learned"),
    )
    # White space is at least as frequent as words end, which bounds the tokens closely enough.
    size = docs.agg(F.sum(F.octet_length(text_col)), F.count("*")).first()
    parts = 1 + int(((size[0] or 0) / 6 + size[1]) // PART_TOKENS)

    models = []

    def counted_runs() -> Iterator[DataFrame]:
        runs = keep(packed_runs(texts), "text-runs", parts, by="run")
        counts = [counted(runs, size, parts) for size in (1, 2, 3)]
        models.append(Model(counts))
        return joined(runs, counts, "counts", parts)

    def scores() -> Iterator[DataFrame]:
        runs = settled(spark, counted_runs, "counted-runs", parts, by="run")
        return _scores(runs, models[0], parts)

    return settled(spark, scores, "text-scores").select(
        F.col("row").alias("doc_id"),
        "n_tokens",
        "n_known",
        F.lit(models[0].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability, learned from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
