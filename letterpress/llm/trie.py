"""The prefix trie of conversations: what they share from the start, and what sharing saves.

Each distinct sequence of first turns is a node. Its key is a 128-bit hash built up
turn by turn, so conversations with the same start meet in one grouped count,
however many they are. Totals over subtrees come from a centroid decomposition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterpress.llm.centroids import PART_NODES, subtree_totals
from letterpress.llm.tables import keep

#: Ids that one row of a node's member list spans.
BLOCK_IDS = 4096

KEY = ["high", "low"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's starts: ``(conv_id, depth, length, words, high, low, parent_high, parent_low)``."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    told = turns.select(
        "conv_id",
        F.lit(1).alias("told"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    zero = F.lit(0).cast("long")
    start = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("told"), F.lit(None).cast("long").alias("turn"),
        zero.alias("a"), zero.alias("b"), zero.alias("words"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("told", F.asc_nulls_first("turn"), "a", "b")
    placed = (
        start.union(told)
        .where("conv_id is not null")
        .withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
        .withColumn("a", F.xxhash64("a", "depth"))
        .withColumn("b", F.xxhash64("b", "depth"))
    )
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id",
        "depth",
        (F.count("*").over(whole) - 1).alias("length"),
        "words",
        F.bit_xor("a").over(so_far).alias("high"),
        F.bit_xor("b").over(so_far).alias("low"),
        "a",
        "b",
    ).select(
        "conv_id", "depth", "length", "words", "high", "low",
        F.col("high").bitwiseXOR(F.col("a")).alias("parent_high"),
        F.col("low").bitwiseXOR(F.col("b")).alias("parent_low"),
    )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's member list. Its pieces come one after the other, in order."""
    key, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"high": key[0], "low": key[1], "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        found = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids")), strict=True):
            if (high, low) == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                found.append({"high": key[0], "low": key[1], "ends_sha256": digest.hexdigest()})
            key, digest = (high, low), hashlib.sha256(ids.encode())
        if found:
            yield pa.RecordBatch.from_pylist(found)
    if key is not None:
        yield row()


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node where conversations end: a digest of their ids in ascending order.

    Ids are first joined in blocks of neighbours, so a node where very many end
    is put together by many tasks, and one reads a row per block.
    """
    return (
        prefixes.where("depth = length")
        .groupBy(*KEY, F.floor(F.col("conv_id") / BLOCK_IDS).alias("block"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition(*KEY)
        .sortWithinPartitions(*KEY, "block")
        .mapInArrow(_digests, "high long, low long, ends_sha256 string")
    )


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, part_nodes: int = PART_NODES
) -> DataFrame:
    """One row per distinct start of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``,
    null first, ties by content; a null role or text counts as empty; turns without
    ``conv_id`` are left out. ``conversations`` lists further ids, so that those
    without any turn count too. Without conversations there are no nodes.

    ``conv_id`` is the smallest conversation with this start of ``depth`` turns;
    together they name the node, and ``parent_conv_id`` with the depth before names
    its parent. ``n_convs`` conversations start like this, ``n_children`` different
    turns follow, ``n_leaves`` nodes at or below have none that follows.
    ``saved_tokens``: words that need no second processing where starts are shared,
    over the node and all below it. ``ends_sha256``: SHA-256 of the ascending,
    comma-joined ids of the conversations that end here.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    prefixes = keep(_prefixes(turns, ids), "conversation-prefixes")
    nodes = keep(
        prefixes.groupBy(*KEY).agg(
            F.min("conv_id").alias("seq"),
            F.min("depth").alias("depth"),
            F.min("parent_high").alias("parent_high"),
            F.min("parent_low").alias("parent_low"),
            F.min("words").alias("words"),
            F.count("*").alias("n_convs"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        ),
        "conversation-nodes",
    )
    parent = ["parent_high", "parent_low"]
    names = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("seq").alias("parent_seq"))
    following = nodes.where("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    following = following.withColumnsRenamed(dict(zip(parent, KEY, strict=True)))
    tree = keep(
        nodes.join(names, parent, "left")
        .join(following, KEY, "left")
        .select(
            *KEY, "seq", "depth", "parent_seq", "weight", "n_convs",
            F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "conversation-tree",
    )
    owners = tree.select(*KEY, F.col("seq").alias("owner"), F.col("parent_seq").alias("parent_owner"))
    lineage = prefixes.join(owners, KEY).select(F.col("conv_id").alias("seq"), "depth", "owner", "parent_owner")
    totals = subtree_totals(tree, lineage, ["n_leaves", "saved_tokens"], part_nodes)
    return totals.join(_ends(prefixes), KEY, "left").select(
        F.col("seq").alias("conv_id"),
        "depth",
        F.col("parent_seq").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
