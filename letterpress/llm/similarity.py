"""Similarity join on word n-grams through parity sketches.

A document's n-grams are hashed, and each flips one bit of a sketch. Two
sketches therefore differ in at most as many bits as their sets differ in
n-grams. Similar sets differ in few n-grams; if a sketch has one segment more
than that, a pair has at least one segment in common. Segments are compared only
within bands of set size, where the number of segments follows the largest set.
A segment into which no n-gram falls looks the same in unrelated documents. There
are enough segments that similar sets nearly always share one that is not empty;
empty ones are compared only where that is not certain.

Documents with the same set are folded into one class first. Candidates from
segments are thinned by a small sketch of the whole set and then compared set by
set, so the links are exact. Groups come first, from links between parts that are
still apart: every set is compared with one other, the smallest id that its
segments and sketch allow, and then with the sets that this has not joined to it.

All links lie within groups, so they are counted there, each set against every
other of its group. Large groups are cut into blocks, and a task compares two
blocks by a matrix product, so no row is made per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from letterpress.llm.tables import keep, read_table, settled
from letterpress.llm.words import WordHashes, mix, split_words
from letterpress.operators.components import connected_components

#: Sizes within a band differ by this factor at most.
BAND_GROWTH = 1.4
#: Fewest 64-bit parts of the sketch of a whole set, and the most shingles for each part.
WHOLE_PARTS = 8
SHINGLES_PER_PART = 128
#: In how many passes segments with several holders are found.
SEGMENT_PASSES = 4
#: Sets, and shingles in them, that a block of a group holds on average at most.
BLOCK_SETS = 500
BLOCK_SHINGLES = 2_000_000
#: Shingles compared at once.
COLUMNS = 4096

SKETCH = "struct<n:long,high:long,low:long,whole:array<long>,segments:array<long>>"


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words; a shorter text counts whole."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    value = np.full(count, size, np.uint64)
    for k in range(size):
        value = mix(value + words[k : k + count])
    return np.unique(value)


def band_start(size: int) -> tuple[int, int]:
    """The band of a set size: its smallest size and the next band's."""
    first = 1
    while True:
        after = max(first + 1, int(first * BAND_GROWTH))
        if size < after:
            return first, after
        first = after


def most_differing(total: int, percent: int) -> int:
    """In how many shingles two similar sets differ at most, by their sizes added up."""
    # Sets a and b with intersection i are similar from i >= p (a + b) / (100 + p) on.
    return total * (100 - percent) // (100 + percent)


@cache
def segment_count(largest: int, percent: int) -> int:
    """Segments for sets up to this size: more than can differ, even without those that no shingle falls into."""
    differing = most_differing(2 * largest, percent)
    count = differing + 1
    while count < 2 * largest and -count * math.expm1(-largest / count) < differing + 2:
        count += 1 + count // 16
    return count


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch segments of a set, in its own band and all higher ones where it can match.

    A segment is so wide that each shingle has a bit of its own, and is kept as the XOR of its shingles.
    """
    n = len(shingles)
    keys = []
    bands = [band_start(n)]
    while n * 100 // percent >= bands[-1][1]:
        bands.append(band_start(bands[-1][1]))
    for first, after in bands:
        if not most_differing(2 * (after - 1), percent):
            continue  # only equal sets are similar here
        segments = segment_count(after - 1, percent)
        # Shingles are in order, so those of a segment follow each other.
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        filled, start = np.unique(segment, return_index=True)
        place = np.arange(segments, dtype=np.uint64) + np.uint64(first << 32)
        content = np.zeros(segments, np.uint64)
        content[filled.astype(np.int64)] = np.bitwise_xor.reduceat(shingles, start)
        found = mix(content ^ mix(place))
        # With more filled segments than shingles can differ, a similar set has one of them as well.
        if len(filled) > most_differing(n + min(after - 1, n * 100 // percent), percent):
            found = found[filled.astype(np.int64)]
        keys.append(found)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def whole_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch of a whole set, half a bit or more for each shingle.

    Its length is a power of two, so the halves of a sketch, XORed, are the
    sketch of half the length.
    """
    parts = WHOLE_PARTS
    while parts * SHINGLES_PER_PART < len(shingles):
        parts *= 2
    place = (shingles >> np.uint64(6)) % np.uint64(parts * 64)
    flips = np.bincount(place.astype(np.int64), minlength=parts * 64) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes = WordHashes()
    return [shingle_set(hashes.of(split_words(t.as_py() or b"")), words) for t in texts]


def _sketches(words: int, percent: int):
    @arrow_udf(SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        n, high, low, whole, segments = [], [], [], [], []
        hashes = WordHashes()
        for text in texts:
            found = shingle_set(hashes.of(split_words(text.as_py() or b"")), words)
            n.append(len(found))
            high.append(int(np.bitwise_xor.reduce(mix(found))) if len(found) else 0)
            low.append(int(np.sum(mix(found ^ np.uint64(1)), dtype=np.uint64)))
            whole.append(whole_sketch(found))
            segments.append(segment_keys(found, percent))
        signed = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (high, low)]
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), *signed, _lists(whole), _lists(segments)],
            names=["n", "high", "low", "whole", "segments"],
        )

    return sketches


def _shingles(words: int):
    @arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return _lists(_sets(texts, words))

    return shingles


def _near(percent: int):
    """Whether the sizes and whole sketches of ``a`` and ``b`` allow the similarity."""
    length = F.least(F.size("a.whole"), F.size("b.whole"))

    def fold(sketch: str):
        """The sketch at the shorter length of the two, if that is at least half its own."""
        halves = F.zip_with(
            F.slice(sketch, F.lit(1), length), F.slice(sketch, length + 1, length), lambda x, y: x.bitwiseXOR(y)
        )
        return F.when(F.size(sketch) > length, halves).otherwise(F.col(sketch))

    differing = F.aggregate(
        F.zip_with(fold("a.whole"), fold("b.whole"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, x: total + x,
    )
    a, b = F.col("a.n"), F.col("b.n")
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (
        differing * (100 + percent) <= (a + b) * (100 - percent)
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have ``percent`` hundredths of their union in common."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(
        common * (100 + percent) >= (F.size("x") + F.size("y")) * percent
    ).select("a", "b")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    sizes = [len(x) for x in left + right]
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, held = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        holds = np.zeros((len(sizes), COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += holds[: len(left)] @ holds[len(left) :].T
    return common.astype(np.int64)


def _block_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Counts the links between two blocks of a group, or within one, for each set."""

    def count(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        _, once = np.unique(ids, return_index=True)
        table = table.take(pa.array(once))
        sets = [x.values.to_numpy() for x in table["set"]]
        copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
        n = np.array([len(x) for x in sets])
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = np.zeros(len(sets), np.int64)
        if len(left) and len(right):
            common = common_shingles([sets[i] for i in left], [sets[i] for i in right])
            similar = common * (100 + percent) >= (n[left][:, None] + n[right]) * percent
            if low == high:
                np.fill_diagonal(similar, False)
            else:
                links[right] = copies[left] @ similar
            links[left] = similar @ copies[right]
        return pa.table({"id": table["id"], "component": table["component"], "links": pa.array(links)})

    return count


def _links_of_sets(joined: DataFrame, sets: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """``(id, component, links)``: with how many records of other sets each set links.

    A set stands for all records that hold it, as ``copies`` lists them.
    """
    held = joined.join(copies.select(F.col("class_id").alias("id"), "c").distinct(), "id", "left")
    held = keep(
        held.withColumn("copies", F.coalesce("c", F.lit(1)).cast("long")).join(sets, "id"), "grouped-sets"
    )
    blocks = held.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.size("set")) / BLOCK_SHINGLES)).alias("blocks")
    )
    dealt = (
        held.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("id", "component", "copies", "set", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    schema = dealt.select("id", "component", F.col("copies").alias("links")).schema
    counted = dealt.groupBy("component", "low", "high").applyInArrow(_block_links(percent), schema)
    return counted.groupBy("id", "component").agg(F.sum("links").alias("links"))


def _shared_segments(sets: DataFrame) -> DataFrame:
    """``(id, segment)`` for each segment that at least two sets hold.

    Most segments have one holder only. They are found out in several passes, each over
    its own share of all segments, so the shuffle files of a pass take as much less disk.
    """
    found = None
    for k in range(SEGMENT_PASSES):
        held = sets.select("id", F.explode("segments").alias("segment"))
        held = held.where(F.pmod("segment", F.lit(SEGMENT_PASSES)) == k)
        repeated = held.groupBy("segment").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b")
        # A row that occurs twice must not count twice: its id would cancel out later.
        shared = held.join(repeated, "segment", "left_semi").select("id", "segment").distinct()
        shared = keep(shared, "shared-segments-pass")
        found = shared if found is None else found.union(shared)
    return found


def _grouped(
    docs: DataFrame, words: int, percent: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """All records with their set sizes, copies of equal sets, sets with a near one, and their groups."""
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100: sketches of sets further apart in size are not compared")
    all_docs = keep(
        docs.select(
            F.col(id_col).alias("id"), _sketches(words, percent)(F.col(text_col).cast("binary")).alias("s")
        ).select("id", "s.*"),
        "set-sketches",
    )
    exact = ["n", "high", "low"]
    sketched = all_docs.where("n > 0")
    classes = sketched.groupBy(*exact).agg(
        F.min("id").alias("class_id"), F.count_distinct("id").alias("c")
    )
    copies = keep(
        sketched.select("id", *exact)
        .join(classes.where("c > 1"), exact)
        .where("id <> class_id")
        .select("id", "class_id", "c"),
        "set-copies",
    )
    first = sketched.join(copies, "id", "left_anti")
    holders = _shared_segments(first)
    all_docs = keep(all_docs.drop("segments"), "set-sizes")
    # Near copies share many segments; of those held by the same sets, one is enough.
    enough = (
        holders.groupBy("segment")
        .agg(F.count("*").alias("c"), F.bit_xor(F.xxhash64("id")).alias("who"))
        .groupBy("c", "who")
        .agg(F.min("segment").alias("segment"))
        .select("segment")
    )
    members = holders.join(enough, "segment", "left_semi").join(
        all_docs.select("id", "n", "whole").dropDuplicates(["id"]), "id"
    )
    members = keep(members, "sketched-segments")
    # Only sets with a partner that the sketches allow are built, whatever their number of partners.
    allowed = keep(
        members.alias("a").join(
            members.alias("b"),
            (F.col("a.segment") == F.col("b.segment")) & (F.col("a.id") != F.col("b.id")) & _near(percent),
            "left_semi",
        ),
        "near-segments",
    )
    sets = keep(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("t"))
        .join(allowed.select("id").distinct().hint("shuffle_hash"), "id", "left_semi")
        .select("id", _shingles(words)("t").alias("set")),
        "shingle-sets",
    )
    # Where many sets share a segment, the smallest id stands for it.
    pivots = allowed.groupBy("segment").agg(F.min("id").alias("pivot"))
    wholes = allowed.select("id", "n", "whole").distinct()
    with_first = (
        allowed.select("id", "segment")
        .join(pivots, "segment")
        .where("id <> pivot")
        .select("id", "pivot")
        .distinct()
        .join(wholes.alias("a"), "id")
        .join(wholes.alias("b"), F.col("pivot") == F.col("b.id"))
        .where(_near(percent))
        .groupBy(F.col("a.id").alias("a"))
        .agg(F.min("b.id").alias("b"))
    )
    links = keep(_similar(keep(with_first, "candidates"), sets, percent), "links")
    joined = connected_components(links)
    sided = allowed.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = (
        sided.alias("a")
        .join(
            sided.alias("b"),
            (F.col("a.segment") == F.col("b.segment"))
            & (F.col("a.id") < F.col("b.id"))
            & (F.col("a.component") != F.col("b.component"))
            & _near(percent),
        )
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
    )
    more = keep(_similar(keep(apart, "candidates"), sets, percent), "links")
    if not more.isEmpty():
        joined = connected_components(links.union(more))
    return all_docs, copies, sets, joined


def near_copies(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id)`` of all records that links connect with a smaller id, as :func:`similar_groups` has them.

    Links are not counted, so sets within a group are not compared with each other.
    """

    def build() -> DataFrame:
        _, copies, _, joined = _grouped(docs, words, percent, id_col, text_col)
        # A copy has a smaller id with an equal set.
        others = joined.where("id <> component").select("id")
        return copies.select("id").union(others).distinct().select(F.col("id").alias("doc_id"))

    return settled(docs.sparkSession, build, "near-copies")


def similar_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, n_shingles, class_id, component_id, n_links)`` per record.

    Records link when their sets of ``words``-word shingles have at least
    ``percent`` hundredths of their union in common. ``class_id`` is the smallest
    id with an equal set, ``component_id`` the smallest id that links reach,
    and ``n_links`` the number of other ids that a record links with itself.
    ``percent`` is 50 at least. A null text or one without words has an empty set
    and links with nothing; a text shorter than a shingle counts whole. Ids must not be null, and an id
    stands for one text; rows may occur repeatedly. An empty table gives an empty
    result.
    """
    all_docs, copies, sets, joined = _grouped(docs, words, percent, id_col, text_col)
    classes = _links_of_sets(joined, sets, copies, percent).withColumnRenamed("id", "class_id")
    classes = classes.join(copies.select("class_id", "c").distinct(), "class_id", "full")
    return (
        all_docs.select("id", "n")
        .join(copies.select("id", "class_id").distinct(), "id", "left")
        .withColumn("class_id", F.coalesce("class_id", "id"))
        .join(classes, "class_id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            "class_id",
            F.coalesce("component", "class_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("c", F.lit(1)) - 1).alias("n_links"),
        )
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose three-word shingles agree to nine tenths, by group."""
    return similar_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)
