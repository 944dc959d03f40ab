"""Language identification by interpolated Kneser-Ney character models.

One model per language is fitted on a bounded sample of labelled texts. The
models share one set of sorted hash arrays: for every character sequence that
any language has seen, the log probability under each language is worked out
beforehand, so scoring is one binary search per character for all languages.

A text goes to the language with the lowest cross-entropy per character. Texts
that this language's model finds stranger than the language's own texts are
rejected, so a text in a language without a model is not taken for its nearest
relative. What is usual, and how far short texts stray from it, comes from sample
texts that the models were not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from letterpress.llm.tables import read_table, received, shared_object

#: Longest character sequence of the models.
ORDER = 4
#: About so many labelled texts per language are taken for fitting.
SAMPLE_TEXTS = 400
#: Every fifth sample text sets the rejection bound instead of the model.
CALIBRATION_EVERY = 5
#: Allowance for short texts, in deviations that nine of ten of these texts keep to.
REJECTION_MARGIN = 2.0
#: Bits per character above the usual that a text may always have, however long it is.
LEAST_ALLOWANCE = 1.25
#: Probability is shared with this many characters that a language may never have shown.
ALPHABET = 2000

UNDETERMINED = "und"
SPACE = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
RESULT = "struct<lang:string,score:double,cross_entropy:double,accepted:boolean>"
RESULT_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("cross_entropy", pa.float64()),
     ("accepted", pa.bool_())]
)

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def characters(text: str) -> np.ndarray:
    """Lower-case letters of a text with single spaces between words, after ``ORDER - 1`` spaces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[codes]
    first = np.empty_like(is_letter)
    first[:1] = True
    first[1:] = is_letter[:-1]
    kept = np.where(is_letter, codes, SPACE)[is_letter | first]
    return np.concatenate([np.full(ORDER - 1, SPACE, np.uint32), kept]).astype(np.uint64)


def keys_of(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of character codes."""
    with np.errstate(over="ignore"):
        value = np.full(len(grams), grams.shape[1] if grams.ndim > 1 else 0, np.uint64)
        for column in range(grams.shape[1]):
            value = (value + grams[:, column] + np.uint64(1)) * BASE
            value ^= value >> np.uint64(29)
    return value


def _unique(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, first, counts = np.unique(keys_of(grams), return_index=True, return_counts=True)
    return grams[first], counts.astype(float)


class KneserNey:
    """One language's model: per order, sorted keys with probabilities, and weights of contexts."""

    def __init__(self, texts: list[np.ndarray]):
        windows = [np.lib.stride_tricks.sliding_window_view(t, ORDER) for t in texts if len(t) >= ORDER]
        grams, counts = _unique(np.concatenate(windows))
        orders = [(grams, counts)]
        for _ in range(ORDER - 1):
            # Below the top order a sequence counts once for each character seen before it.
            orders.append(_unique(orders[-1][0][:, 1:]))
        self.grams = [g for g, _ in orders[::-1]]
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        self.weights: list[tuple[np.ndarray, np.ndarray]] = []
        for order, (grams, counts) in enumerate(orders[::-1], 1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, inverse = np.unique(keys_of(grams[:, :-1]), return_inverse=True)
            total = np.bincount(inverse, counts)
            weight = discount * np.bincount(inverse) / total
            lower = self.probability(grams[:, 1:]) if order > 1 else np.full(len(grams), 1 / ALPHABET)
            p = (counts - discount) / total[inverse] + weight[inverse] * lower
            keys = keys_of(grams)
            by_key = np.argsort(keys)
            self.tables.append((keys[by_key], p[by_key]))
            self.weights.append((contexts, weight))

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each row's last character after the ones before it."""
        order = grams.shape[1]
        if order == 0:
            return np.full(len(grams), 1 / ALPHABET)
        keys, values = self.tables[order - 1]
        found, at = _find(keys, keys_of(grams))
        result = np.where(found, values[at], 0.0)
        if not found.all():
            rest = grams[~found]
            contexts, weights = self.weights[order - 1]
            known, where = _find(contexts, keys_of(rest[:, :-1]))
            result[~found] = np.where(known, weights[where], 1.0) * self.probability(rest[:, 1:])
        return result


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


class LanguageModels:
    """All languages in shared sorted hash arrays, with each language's rejection bound."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        fitted, held = {}, {}
        for lang in self.languages:
            texts = [characters(t) for t in samples[lang]]
            held[lang] = texts[::CALIBRATION_EVERY]
            rest = [t for i, t in enumerate(texts) if i % CALIBRATION_EVERY]
            fitted[lang] = KneserNey(rest or texts)
        models = [fitted[lang] for lang in self.languages]
        self.tables, self.weights = [], []
        for order in range(1, ORDER + 1):
            grams, _ = _unique(np.concatenate([m.grams[order - 1] for m in models]))
            logs = np.stack([np.log2(m.probability(grams)) for m in models], axis=1)
            self.tables.append((keys_of(grams), logs.astype(np.float32)))
            contexts = np.unique(np.concatenate([m.weights[order - 1][0] for m in models]))
            logs = np.zeros((len(contexts), len(models)), np.float32)
            for column, model in enumerate(models):
                found, at = _find(model.weights[order - 1][0], contexts)
                logs[found, column] = np.log2(model.weights[order - 1][1][at[found]])
            self.weights.append((contexts, logs))
        self.usual = np.zeros(len(models))
        self.spread = np.zeros(len(models))
        sizes = {lang: np.array([len(t) - ORDER + 1 for t in held[lang]]) for lang in self.languages}
        seen = {lang: np.stack([self.bits(t) for t in held[lang]]) for lang in self.languages}
        for column, lang in enumerate(self.languages):
            usual = seen[lang][:, column].sum() / sizes[lang].sum()
            off = np.abs(seen[lang][:, column] / sizes[lang] - usual)
            self.usual[column] = usual
            self.spread[column] = np.quantile(off * np.sqrt(sizes[lang]), 0.9)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Bits that each language's model spends on a text."""
        return -self._logs(np.lib.stride_tricks.sliding_window_view(codes, ORDER)).sum(
            axis=0, dtype=float
        )

    def _logs(self, grams: np.ndarray) -> np.ndarray:
        order = grams.shape[1]
        if order == 0:
            return np.full((len(grams), len(self.languages)), -np.log2(ALPHABET), np.float32)
        keys, values = self.tables[order - 1]
        found, at = _find(keys, keys_of(grams))
        logs = values[at]
        if not found.all():
            rest = grams[~found]
            contexts, weights = self.weights[order - 1]
            known, where = _find(contexts, keys_of(rest[:, :-1]))
            logs[~found] = np.where(known[:, None], weights[where], 0) + self._logs(rest[:, 1:])
        return logs

    def identify(self, text: str | None) -> dict:
        """Language, posterior probability, bits per character, and whether the text is accepted.

        A text that is null or has no letter is undetermined and not accepted.
        """
        nothing = {"lang": UNDETERMINED, "score": 0.0, "cross_entropy": None, "accepted": False}
        if not text:
            return nothing
        codes = characters(text)
        if not (codes != SPACE).any():
            return nothing
        bits = self.bits(codes)
        size = len(codes) - ORDER + 1
        best = int(np.argmin(bits))
        posterior = 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()
        allowance = max(LEAST_ALLOWANCE, REJECTION_MARGIN * self.spread[best] / np.sqrt(size))
        return {
            "lang": self.languages[best],
            "score": float(min(1.0, posterior)),
            "cross_entropy": float(bits[best] / size),
            "accepted": bool(bits[best] / size <= self.usual[best] + allowance),
        }


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
) -> LanguageModels | None:
    """Models fitted on about ``sample_texts`` whole texts of each labelled language.

    The sample is the part of each language's rows whose hashed id is smallest,
    so it is the same whatever the partitions. Rows without a label or without a
    letter take no part; with none left there are no models.
    """
    named = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text")
    )
    share = named.groupBy("_lang").agg((F.lit(float(sample_texts)) / F.count("*")).alias("_share"))
    part = F.pmod(F.xxhash64(F.col("_id").cast("string"), F.lit("sample")), F.lit(1 << 20))
    # One row per language, so the texts stay where they are read.
    sample = (
        named.join(F.broadcast(share), "_lang")
        .where((part < F.col("_share") * (1 << 20)) & F.col("_text").rlike(r"\p{L}"))
        .select("_lang", "_id", "_text")
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["_lang"], str(r["_id"]), r["_text"])):
        samples.setdefault(row["_lang"], []).append(row["_text"])
    return LanguageModels(samples) if samples else None


def identified(spark: SparkSession, models: LanguageModels | None, text_col: str):
    """A column with the language of each whole text: ``lang, score, cross_entropy, accepted``.

    Without models every text is undetermined.
    """
    shared = shared_object(spark, models)

    @arrow_udf(RESULT)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = received(shared)
        nothing = {"lang": UNDETERMINED, "score": 0.0, "cross_entropy": None, "accepted": False}
        for texts in batches:
            found = [models.identify(t.as_py()) if models else nothing for t in texts]
            yield pa.array(found, RESULT_TYPE)

    return identify(F.col(text_col))


def in_fold(id_col: str, folds: int, fold: int):
    """Whether the checksum of an id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    models = fit_languages(docs.where(~in_fold("doc_id", 4, 2)))
    return docs.select(
        "doc_id",
        in_fold("doc_id", 4, 2).alias("held_out"),
        identified(spark, models, "text").alias("found"),
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.cross_entropy").alias("cross_entropy"),
        F.col("found.accepted").alias("accepted"),
    )
