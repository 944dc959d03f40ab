"""Removal of repeated lines, equal ones and ones a few edits apart.

The first occurrence of a line, by document id and position, stays. Later ones go,
and so does every line that lies within the edit threshold of an earlier one.

How many edits two lines may be apart grows with the length of the shorter one; the
shortest lines repeat only when equal.

Near lines are found by segments: a line is cut into one segment more than the
threshold allows edits, so at least one segment is unchanged in a near line. Each
line is filed under its own segments and under the substrings that could be a
segment of a shorter line, whose length and possible shift say where to look.
Lines that share a key are compared with Spark's banded edit distance. Semi joins
return a line once however many others it is near, so groups of near lines do
not multiply.

All steps are DataFrame operations. Lines are counted by hash before anything is
joined, so a line that a third of all documents hold is folded in each task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterpress.llm.tables import free_name, keep, read_table, settled

#: In how many passes lines are matched with the segments that others share.
SEGMENT_PASSES = 2
#: In how many passes the texts of those lines are fetched, each from its share of the documents.
TEXT_PASSES = 2
#: Edits by which near lines may differ, by the characters from which so many are allowed.
EDITS = {20: 1, 100: 2}


def allowed_edits(length: Column, edits: Mapping[int, int]) -> Column:
    """The threshold for a line of this length; it never falls as lines grow."""
    return F.greatest(F.lit(0), F.lit(0), *[F.when(length >= start, F.lit(n)) for start, n in edits.items()])


def segment_start(length: Column, segment: int, segments: int) -> Column:
    """Where a segment begins in a line of this length; the last segments are the longer ones."""
    base = F.floor(length / segments)
    longer = length - base * segments
    return base * segment + F.greatest(F.lit(0), longer - (segments - segment))


def _keys_for(length: Column, line: Column, shorter: int, edits: int) -> Column:
    """Keys under which a line finds those ``shorter`` characters shorter, of the given length.

    The line's own segments come first; only ``shorter=0`` has them.
    """
    own, moved = [], []
    for segment in range(edits + 1):
        start = segment_start(length, segment, edits + 1)
        size = segment_start(length, segment + 1, edits + 1) - start
        left = max(-segment, shorter - (edits - segment))
        right = min(segment, shorter + (edits - segment))
        for shift in range(left, right + 1):
            piece = F.substring(line, (start + shift + 1).cast("int"), size.cast("int"))
            (moved if shift else own).append(F.xxhash64(length, F.lit(segment), piece))
    return F.array(*own, *moved)


def segment_keys(line: Column, edits: Mapping[int, int]) -> Column:
    """Keys of a line: its segments, and substrings that may be segments of shorter lines."""
    found = []
    for shorter in range(max(edits.values(), default=0) + 1):
        length = F.char_length(line) - shorter
        for n in sorted({n for n in edits.values() if n >= max(shorter, 1)}):
            keys = _keys_for(length, line, shorter, n)
            found.append(F.when(allowed_edits(length, edits) == n, keys).otherwise(F.array().cast("array<bigint>")))
    return F.array_distinct(F.concat(F.array().cast("array<bigint>"), *found))


def _lines(docs: DataFrame, min_characters: int) -> DataFrame:
    """Every line that is not blank: ``id, text_key, pos, line, line_key``."""
    lines = docs.select("id", "text_key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    short = F.char_length("line") < min_characters
    # Two hashes and a length: lines are equal when all agree.
    own = [F.when(short, F.col("id")), F.when(short, F.col("text_key"))]
    return lines.where(F.trim("line") != "").withColumn(
        "line_key", F.struct(F.xxhash64("line", *own).alias("h"), F.hash("line").alias("g"))
    )


def _lines_at(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted lines of the documents: ``line_key, first, line``."""
    return (
        docs.join(wanted.hint("shuffle_hash"), ["id", "text_key"])
        .withColumn("lines", F.split("text", "\n"))
        .select(
            F.explode(
                F.transform(
                    "wanted",
                    lambda w: F.struct(
                        w["line_key"].alias("line_key"),
                        F.struct("id", "text_key", w["pos"].alias("pos")).alias("first"),
                        F.get("lines", w["pos"]).alias("line"),
                    ),
                )
            ).alias("w")
        )
        .select("w.*")
    )


def _near_lines(docs: DataFrame, firsts: DataFrame, edits: Mapping[int, int]) -> DataFrame:
    """Keys of the lines that are near an earlier, different line."""
    # One hash is enough to carry: lines that have it in common are compared as texts.
    firsts = firsts.withColumn("h", F.col("line_key.h"))
    keyed = firsts.where(F.size("segments") > 0).select("h", "own", F.posexplode("segments").alias("n", "segment"))
    keyed = keyed.select("h", "segment", (F.col("n") < F.col("own")).alias("own"))
    # Of two near lines, the shorter one has the key as its own segment.
    shared = keyed.groupBy("segment").agg(F.count("*").alias("c"), F.max("own").alias("own"))
    # Once written, their size is known, and a small table spares the lines a shuffle.
    shared = keep(shared.where("c > 1 and own").select("segment"), "shared-segments")
    members = None
    for k in range(SEGMENT_PASSES):
        # Each pass has its own share of the segments, so its shuffle files take as much less disk.
        share = F.pmod("segment", F.lit(SEGMENT_PASSES)) == k
        found = keep(keyed.where(share).join(shared.where(share), "segment", "left_semi"), "lines-sharing-segments")
        members = found if members is None else members.union(found)
    wanted = (
        firsts.select("first", "line_key", "h")
        .join(members.select("h").distinct(), "h", "left_semi")
        .groupBy("first.id", "first.text_key")
        .agg(F.collect_list(F.struct("first.pos", "line_key")).alias("wanted"))
    )
    # Once written, the shuffle files behind it are gone before those of the texts come.
    wanted = keep(wanted, "wanted-lines")
    texts = None
    for k in range(TEXT_PASSES):
        share = F.pmod(F.xxhash64("id"), F.lit(TEXT_PASSES)) == k
        found = keep(_lines_at(docs.where(share), wanted.where(share)), "wanted-texts")
        texts = found if texts is None else texts.union(found)
    texts = texts.distinct().withColumn("h", F.col("line_key.h"))
    sided = keep(members.join(texts, "h").drop("h"), "near-line-texts")
    later, earlier = sided.alias("later"), sided.alias("earlier")
    shorter = F.least(F.char_length("earlier.line"), F.char_length("later.line"))
    apart = F.call_function(
        "levenshtein", F.col("earlier.line"), F.col("later.line"), allowed_edits(shorter, edits)
    )
    return (
        later.join(
            earlier,
            (F.col("later.segment") == F.col("earlier.segment"))
            & (F.col("earlier.own") | F.col("later.own"))
            & (F.col("earlier.first") < F.col("later.first"))
            & (apart >= 0),
            "left_semi",
        )
        .select("line_key")
        .distinct()
    )


def without(lines: str, drops: str) -> Column:
    """The lines of an array column but those at the sorted positions ``drops``, as one text."""

    def run(k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(drops, k - 1) + 1)
        stop = F.coalesce(F.get(drops, k), F.size(lines))
        return F.slice(lines, start + 1, stop - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(drops)), run)), "\n")


def _repeated_places(
    docs: DataFrame, edits: Mapping[int, int], min_characters: int, id_col: str, text_col: str
) -> DataFrame:
    """``(id, text_key, drops)``: the positions of repeated lines in each text that has any."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    lines = _lines(rows.where("text is not null"), min_characters)
    long = F.char_length("line") >= min_characters
    firsts = keep(
        lines.withColumn("segments", F.when(long, segment_keys(F.col("line"), edits)))
        .withColumn("own", allowed_edits(F.char_length("line"), edits) + 1)
        .groupBy("line_key")
        .agg(
            F.min(F.struct("id", "text_key", "pos")).alias("first"),
            F.max("segments").alias("segments"),
            F.max("own").alias("own"),
            F.count("*").alias("times"),
        ),
        "first-lines",
    )
    near = _near_lines(rows, firsts, edits).withColumn("near", F.lit(True))
    repeated = (
        firsts.select("line_key", "first", "times")
        .join(near, "line_key", "left")
        .where("times > 1 or near")
        .select("line_key", "first", F.coalesce("near", F.lit(False)).alias("near"))
    )
    return (
        lines.select("id", "text_key", "pos", "line_key")
        .join(repeated, "line_key")
        .where(F.col("near") | (F.struct("id", "text_key", "pos") != F.col("first")))
        .groupBy("id", "text_key")
        .agg(F.array_sort(F.collect_set("pos")).alias("drops"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    edits: Mapping[int, int] = EDITS,
    min_characters: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``lines_dropped``.

    A line is repeated when an earlier one is equal or near: ``edits`` gives the edits
    allowed from so many characters on, and the shorter line decides. Lines of fewer
    than ``min_characters`` count as repeated only within their own text and when
    equal; by default no length is treated so. Blank lines never count. A text whose every line was repeated becomes
    empty. Null and empty texts stay as they are. Rows that repeat an id and its
    text count as one and keep the same lines. An existing column
    ``lines_dropped`` is replaced.
    """
    drops = settled(
        docs.sparkSession, lambda: _repeated_places(docs, edits, min_characters, id_col, text_col), "repeated-lines"
    )
    row_id, key, dropped, lines = (free_name(docs, n) for n in ("_id", "_text_key", "_drops", "_lines"))
    joined = docs.join(
        drops.toDF(row_id, key, dropped).hint("shuffle_hash"),
        F.col(id_col).eqNullSafe(F.col(row_id)) & (F.xxhash64(text_col) == F.col(key)),
        "left",
    ).withColumn(lines, F.when(F.col(dropped).isNotNull(), F.split(text_col, "\n")))
    left = F.when(F.col(dropped).isNull(), F.col(text_col)).otherwise(without(lines, dropped))
    return (
        joined.withColumn(text_col, left)
        .withColumn("lines_dropped", F.coalesce(F.size(dropped), F.lit(0)))
        .drop(row_id, key, dropped, lines)
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines_dropped", "text")
