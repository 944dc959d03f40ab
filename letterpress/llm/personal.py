"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in full. A skip-chain conditional random field then
labels the words around it: a number that a text repeats in another form, or run
together with another number, gets the label of its equals elsewhere in the text.
What the patterns found is given to it and stays as it is.

The field is fitted on a sample of the documents, with the patterns' spans as labels.
Only words with a digit or an at sign can be personal data here, so only these are
labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from letterpress.llm.fields import Weights, Words, fit, links_between, marginals
from letterpress.llm.tables import keep, read_table, received, shared_object

KINDS = ("email", "ip", "card", "phone")

#: Documents that the field is fitted on, and the most words that one of them gives.
SAMPLE_DOCUMENTS = 2000
SAMPLE_WORDS = 500
#: How probable a label must be for a span to be added.
SURE = 0.9
#: Shorter words are alike by chance.
LINKED_CHARACTERS = 5

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every run of digits matches, so none is tried again from its middle.
IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")
PRIVATE = re.compile(r"[0-9@]")
WHITE = " \n\t\r\v\f"
END = re.compile(f"[{WHITE}]")
EDGES = ".,;:!?\"'()[]{}<>|"
OTHER = re.compile(r"[^a-z0-9]+")

SPANS = "array<struct<kind:int,start:int,stop:int>>"
SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
WORD = pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("follows", pa.bool_()), ("traits", pa.int64()),
     ("same", pa.int64()), ("similar", pa.int64()), ("label", pa.int32())]
)
FOUND = pa.struct([("base", pa.list_(SPAN)), ("words", pa.list_(WORD))])
FOUND_DDL = (
    f"struct<base:{SPANS},words:array<struct<start:int,stop:int,follows:boolean,traits:long,"
    "same:long,similar:long,label:int>>>"
)

DIGIT_BOUNDS = np.array([1, 3, 4, 7, 8, 13, 16, 20])
TRAITS = 12 + len(DIGIT_BOUNDS)
#: The place of the trait of whole card numbers.
CARD_TRAIT = 9
#: The label of a word that lies in digits too long for one number.
UNKNOWN = -1


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def base_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """What the patterns find, as ``(kind, start, end)``, and runs of digits too long for a card."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if m[2] and all(map(_is_byte, m.groups()))]
    long = []
    for m in CARD.finditer(text):
        digits = NO_DIGITS.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
        elif len(digits) > 19:
            long.append(m.span())
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NO_DIGITS.sub("", m[0])) <= 15]
    return spans, long


def _traits(word: str, core: str, digits: str, follows: bool) -> int:
    flags = (
        True,
        "@" in core,
        any(map(str.isalpha, core)),
        core.count(".") == 3,
        "." in core,
        "-" in core,
        core.isdigit(),
        word.startswith("+"),
        word.startswith("(") and ")" in word,
        len(digits) >= 16 and len(digits) <= 19 and passes_luhn(digits),
        follows,
    )
    size = int(np.searchsorted(DIGIT_BOUNDS, len(digits), side="right"))
    return sum(flag << k for k, flag in enumerate(flags)) | 1 << (len(flags) + size)


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def private_words(text: str, spans: list[tuple[int, int, int]], long: list[tuple[int, int]]) -> list[dict]:
    """Words with a digit or an at sign, in order, with what the field needs to know of them."""
    covers = sorted([(a, b, kind + 1) for kind, a, b in spans] + [(a, b, UNKNOWN) for a, b in long])
    words, done, next_cover, open_covers = [], 0, 0, []
    found = PRIVATE.search(text)
    while found:
        start = max(done, *(text.rfind(w, done, found.start()) + 1 for w in WHITE))
        end = END.search(text, found.end())
        stop = end.start() if end else len(text)
        word = text[start:stop]
        follows = bool(words) and not text[done:start].strip(WHITE)
        done = stop
        found = PRIVATE.search(text, stop)
        core = word.strip(EDGES)
        start += len(word) - len(word.lstrip(EDGES))
        stop = start + len(core)
        while next_cover < len(covers) and covers[next_cover][0] < stop:
            open_covers.append(covers[next_cover])
            next_cover += 1
        open_covers = [c for c in open_covers if c[1] > start]
        digits = NO_DIGITS.sub("", core)
        plain = OTHER.sub("", core.lower())
        alike = core.lower().split("@")[0] if "@" in core else digits[-7:] if len(digits) >= 7 else ""
        words.append({
            "start": start,
            "stop": stop,
            "follows": follows,
            "traits": _traits(word, core, digits, follows),
            "same": _hash(plain) if len(plain) >= LINKED_CHARACTERS else 0,
            "similar": _hash(alike) if len(alike) >= LINKED_CHARACTERS else 0,
            "label": max((c[2] for c in open_covers), default=0),
        })
    return words


def _search(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        text = text.as_py()
        if not text or not PRIVATE.search(text):
            rows.append({"base": [], "words": []})
            continue
        spans, long = base_spans(text)
        base = [{"kind": k, "start": a, "stop": b} for k, a, b in sorted(spans)]
        rows.append({"base": base, "words": private_words(text, spans, long)})
    return pa.array(rows, FOUND)


def as_graph(documents: list[list[dict]], fitting: bool) -> Words:
    """The words of several documents as one graph. When labelling, only the patterns' labels are given."""
    words = [(k, w) for k, document in enumerate(documents) for w in document]

    def column(name: str, kind: type) -> np.ndarray:
        return np.array([w[name] for _, w in words], kind)

    traits = (column("traits", np.int64)[:, None] >> np.arange(TRAITS)) & 1
    after = np.flatnonzero(column("follows", bool))
    owner = np.array([k for k, _ in words], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    links = [np.stack([after - 1, after], axis=1)]
    for name in ("same", "similar"):
        group = column(name, np.int64)
        links.append(links_between(np.where(group == 0, 0, group ^ owner.view(np.int64))))
    label = column("label", np.int64)
    return Words(traits, links, label if fitting else np.where(label > 0, label, UNKNOWN))


def added_spans(document: list[dict], shares: np.ndarray) -> list[dict]:
    """Spans of neighbouring words that surely have the same label, where no pattern found any.

    Two whole card numbers side by side stay two spans.
    """
    spans, before = [], 0
    for word, share in zip(document, shares, strict=True):
        label = int(share.argmax())
        if word["label"] > 0 or share[label] < SURE:
            label = 0
        if label and label == before and word["follows"] and not word["traits"] >> CARD_TRAIT & 1:
            spans[-1]["stop"] = word["stop"]
        elif label:
            spans.append({"kind": label - 1, "start": word["start"], "stop": word["stop"]})
        before = label
    return spans


def _labelled(spark: SparkSession, weights: Weights):
    shared = shared_object(spark, weights)

    def label(words: pa.Array) -> pa.Array:
        documents = words.to_pylist()
        known = [d or [] for d in documents]
        if not any(known):
            return pa.array([[] for _ in known], pa.list_(SPAN))
        shares, rows, first = marginals(as_graph(known, fitting=False), received(shared)), [], 0
        for document in known:
            rows.append(added_spans(document, shares[first : first + len(document)]))
            first += len(document)
        return pa.array(rows, pa.list_(SPAN))

    return arrow_udf(label, SPANS)


def fit_field(found: DataFrame) -> Weights:
    """The field's weights, from ``SAMPLE_DOCUMENTS`` documents taken by hash."""
    size = F.size("found.words")
    sample = (
        found.where((size > 0) & (size <= SAMPLE_WORDS))
        .select("found.words", F.xxhash64("found.words").alias("order"))
        .orderBy("order")
        .limit(SAMPLE_DOCUMENTS)
        .toArrow()
    )
    documents = sample.column("words").to_pylist()
    if not any(documents):
        documents = []
    return fit(as_graph(documents, fitting=True), len(KINDS) + 1)


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per record ``(doc_id, base, spans)``, arrays of ``(kind, start, stop)`` by kind and start.

    ``kind`` is a place in ``KINDS``; offsets count code points and ends are
    exclusive. ``base`` holds what the patterns find, ``spans`` also what the field
    adds. A null or empty text has none. Repeated rows each get the same result.
    """
    found = keep(
        docs.select(F.col(id_col).alias("doc_id"), arrow_udf(_search, FOUND_DDL)(F.col(text_col)).alias("found")),
        "private-words",
    )
    more = _labelled(docs.sparkSession, fit_field(found))(F.col("found.words"))
    return found.select(
        "doc_id", F.col("found.base").alias("base"), F.sort_array(F.concat("found.base", more)).alias("spans")
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, with counts by kind."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def counted(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *map(counted, range(len(KINDS))),
        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_added"),
    )
