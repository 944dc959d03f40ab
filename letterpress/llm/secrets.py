"""Secrets in texts, told apart by how many owners share them.

Each text is searched for three kinds of credential-like spans. Every value
found is fingerprinted, and the fingerprints are counted over the whole corpus
by distinct repository and owner. A value that several owners share is a copied
example; one that stays with few owners and looks random is probably live.

The corpus-wide view also finds what no single text shows: where a probably
live value stands without any hint that it is a secret, that span is added with
the kind ``value``.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from letterpress.llm.tables import keep, read_table

#: Kinds of span in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "value")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_LENGTH = 12
# A run shorter than the least length holds no longer run, so the length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
BARE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
DIGIT = re.compile(r"[0-9]")

#: Bits per character from which a value looks random.
RANDOM_BITS = 2.5
#: From so many owners on, a value is a copied example.
COPIED_OWNERS = 3

SPAN = pa.struct(
    [("start", pa.int32()), ("rank", pa.int32()), ("stop", pa.int32()),
     ("value", pa.int64()), ("random", pa.bool_())]
)
SPAN_DDL = "array<struct<start:int,rank:int,stop:int,value:long,random:boolean>>"


def bits_per_character(value: str) -> float:
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values())


def _span(start: int, kind: str, stop: int, value: str) -> dict:
    return {
        "start": start,
        "rank": KINDS.index(kind),
        "stop": stop,
        "value": xxh3_64_intdigest(value.encode()) - (1 << 63),
        "random": bits_per_character(value) >= RANDOM_BITS,
    }


def candidate_spans(text: str | None) -> list[dict]:
    """Credential-like spans of one text, and bare values that could be one, by start and kind.

    A bare value is a run of at least 12 credential characters with a digit,
    outside every other span. Offsets count code points; ends are exclusive.
    """
    if not text:
        return []
    found = [
        _span(m.start(), "assign", m.end(), m[2])
        for m in ASSIGN.finditer(text)
        if len(m[2]) >= ASSIGN_LENGTH
    ]
    found += [_span(m.start(), "access", m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [_span(m.start(), "hex", m.end(), m[0]) for m in HEX.finditer(text)]
    # Both lists rise, so one pass over them tells which bare values touch a span.
    taken = sorted((s["start"], s["stop"]) for s in found)
    passed = reached = 0
    for m in BARE.finditer(text):
        while passed < len(taken) and taken[passed][0] < m.end():
            reached = max(reached, taken[passed][1])
            passed += 1
        if reached <= m.start() and DIGIT.search(m[0]):
            found.append(_span(m.start(), "value", m.end(), m[0]))
    return sorted(found, key=lambda s: (s["start"], s["rank"], s["stop"]))


def _candidates(texts: pa.Array) -> pa.Array:
    return pa.array([candidate_spans(t.as_py()) for t in texts], pa.list_(SPAN))


def written(spans):
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(
                ":", F.get(names, s["rank"]), s["start"].cast("string"), s["stop"].cast("string")
            ),
        ),
        ",",
    )


def value_owners(spans: DataFrame) -> DataFrame:
    """Per value: repositories and owners that hold it, and whether it is probably live.

    Rows of one value, repository and owner are folded before the counts, so a
    value copied into a third of all texts costs one row per owner and task.
    """
    held = spans.groupBy("value", "repository", "owner").agg(
        F.bool_or(F.col("rank") < KINDS.index("value")).alias("hinted"),
        F.bool_or("random").alias("random"),
    )
    return (
        held.groupBy("value")
        .agg(
            F.count_distinct("repository").alias("repositories"),
            F.count_distinct("owner").alias("owners"),
            F.bool_or("hinted").alias("hinted"),
            F.bool_or("random").alias("random"),
        )
        .where("hinted")
        .select(
            "value",
            "repositories",
            "owners",
            ((F.col("owners") < COPIED_OWNERS) & F.col("random")).alias("live"),
        )
    )


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "source",
    owner_col: str = "source",
) -> DataFrame:
    """Per record: ``(doc_id, base, spans)``, arrays of spans by start and kind.

    ``base`` holds the spans the patterns find; ``spans`` also those the
    corpus-wide counts add, and tells for each whether its value is live and how
    many owners share it. A null text has no spans. A null repository or owner
    counts as none. Rows that repeat an id and its text each get the same result.
    """
    found = keep(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text_col).alias("text_key"),
            F.col(repository_col).cast("string").alias("repository"),
            F.col(owner_col).cast("string").alias("owner"),
            arrow_udf(_candidates, SPAN_DDL)(F.col(text_col)).alias("candidates"),
        ),
        "secret-candidates",
    )
    each = found.where(F.size("candidates") > 0).select(
        "doc_id", "text_key", "repository", "owner", F.inline("candidates")
    )
    judged = (
        each.join(value_owners(each), "value")
        .where((F.col("rank") < KINDS.index("value")) | F.col("live"))
        .groupBy("doc_id", "text_key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "rank", "stop", "live", "owners", "repositories"))
            ).alias("spans")
        )
    )
    none = F.expr(
        "cast(array() as array<struct<start:int,rank:int,stop:int,live:boolean,"
        "owners:long,repositories:long>>)"
    )
    return (
        found.alias("f")
        .join(
            judged.alias("j"),
            F.col("f.doc_id").eqNullSafe(F.col("j.doc_id"))
            & F.col("f.text_key").eqNullSafe(F.col("j.text_key")),
            "left",
        )
        .select(
            F.col("f.doc_id").alias("doc_id"),
            F.filter("f.candidates", lambda s: s["rank"] < KINDS.index("value")).alias("base"),
            F.coalesce("j.spans", none).alias("spans"),
        )
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with counts by kind and by standing."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))

    def counted(kind: str):
        rank = KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        counted("assign"),
        counted("access"),
        counted("hex"),
        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )


def span_digest(spans: list[dict]) -> str:
    """The digest of spans as :func:`document_secrets` gives it, for one text."""
    text = ",".join(f"{KINDS[s['rank']]}:{s['start']}:{s['stop']}" for s in spans)
    return hashlib.sha256(text.encode()).hexdigest()
