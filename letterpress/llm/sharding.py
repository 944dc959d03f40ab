"""Shards of near-equal size through fixed virtual slots.

Every record hashes to one of a fixed number of virtual slots by its id. Bytes
are summed per slot, and a slot map says which shard holds each slot. Records
never move on their own: rebalancing edits the map, and each edit is stored as
a new version, so any earlier placement can be read again.

The map has one entry per virtual slot whatever the size of the data, which
makes it safe to hold on the driver and to broadcast.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xxhash import xxh3_64_hexdigest

from letterpress.llm.tables import free_name, keep, read_table
from letterpress.session import shared_dir

SLOTS = 8192

MAP_SCHEMA = "virtual_slot int, shard int, first_position long"


def virtual_slot(id_col: str, slots: int = SLOTS):
    """The virtual slot of a record; a null id has a slot of its own kind like any value."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int")


def balanced_map(loads: dict[int, int], shards: int) -> dict[int, int]:
    """Slot to shard, largest slots first, each to the shard with the fewest bytes so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(loads, key=lambda s: (-loads[s], s)):
        held, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (held + loads[slot], shard))
    return placed


def rebalanced_map(
    current: dict[int, int], loads: dict[int, int], shards: int, tolerance: float = 0.02
) -> dict[int, int]:
    """Edit ``current`` until no shard is more than ``tolerance`` above the mean.

    Slots leave only shards above the mean, and go to the emptiest shard; slots
    of the map that hold no records stay where they are. Shards that no longer
    exist give up all their slots. Stops when no single move helps, so one slot
    larger than a whole shard's share stays put.
    """
    placed = dict(current)
    held = {shard: 0 for shard in range(shards)}
    homeless = []
    for slot, load in loads.items():
        shard = placed.get(slot)
        if shard is None or shard >= shards:
            homeless.append(slot)
        else:
            held[shard] += load
    for slot in sorted(homeless, key=lambda s: (-loads[s], s)):
        shard = min(held, key=lambda k: (held[k], k))
        placed[slot] = shard
        held[shard] += loads[slot]
    mean = sum(held.values()) / shards
    by_shard: dict[int, list[int]] = {shard: [] for shard in held}
    for slot in loads:
        by_shard[placed[slot]].append(slot)
    while True:
        full = max(held, key=lambda k: (held[k], -k))
        free = min(held, key=lambda k: (held[k], k))
        if held[full] <= mean * (1 + tolerance):
            return placed
        # Only a slot smaller than the gap brings the two shards closer.
        fits = [s for s in by_shard[full] if 0 < loads[s] < held[full] - held[free]]
        if not fits:
            return placed
        best = min(fits, key=lambda s: (abs(held[full] - held[free] - 2 * loads[s]), s))
        by_shard[full].remove(best)
        by_shard[free].append(best)
        placed[best] = free
        held[full] -= loads[best]
        held[free] += loads[best]


def write_slot_map(spark: SparkSession, path: str, version: int, placed: dict[int, int]) -> None:
    """Store one version of a slot map; versions are never overwritten."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """A stored version of a slot map, the newest by default."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).select("virtual_slot", "shard").collect()
    return {r["virtual_slot"]: r["shard"] for r in rows}


def newest_version(spark: SparkSession, path: str) -> int:
    """The newest version of a slot map stored below ``path``; 0 if there is none yet."""
    try:
        return spark.read.parquet(path).agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise


def maintained_map(spark: SparkSession, path: str, loads: dict[int, int], shards: int) -> dict[int, int]:
    """The stored slot map below ``path``, edited where today's bytes per slot ask for it.

    The first call deals the slots out. Later ones move only the slots that bring
    the shards back to near-equal sizes, and store each edit as the next version.
    """
    version = newest_version(spark, path)
    stored = read_slot_map(spark, path, version) if version else {}
    placed = rebalanced_map(stored, loads, shards) if stored else balanced_map(loads, shards)
    if placed != stored:
        write_slot_map(spark, path, version + 1, placed)
    return placed


def slot_loads(sized: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and records of each virtual slot of a table with ``virtual_slot`` and ``size``."""
    found = sized.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
    return {r["virtual_slot"]: (r["b"], r["n"]) for r in found.collect()}


def shard_documents(
    docs: DataFrame,
    shards: int,
    slots: int = SLOTS,
    slot_map: dict[int, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    map_path: str | None = None,
) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, virtual_slot)`` per record.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` the record's place in
    its shard, counted from 0 without gaps by virtual slot and id. Without
    ``slot_map`` the slots are dealt out for near-equal bytes; with one, its
    slots keep their shards and only unknown slots are placed. With ``map_path`` the
    map is the one that :func:`maintained_map` keeps there. A null text
    counts no bytes and has the checksum of an empty text. An empty table gives
    an empty result; columns other than the two named take no part.

    The text is read once. What is shuffled is a few numbers per record,
    ordered within each virtual slot, so no task orders a whole shard.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sized = keep(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            virtual_slot(id_col, slots).alias("virtual_slot"),
        ),
        "sized-records",
    )
    loads = slot_loads(sized)
    bytes_of = {slot: held for slot, (held, _) in loads.items()}
    if map_path is not None:
        placed = maintained_map(docs.sparkSession, map_path, bytes_of, shards)
    elif slot_map is None:
        placed = balanced_map(bytes_of, shards)
    else:
        placed = rebalanced_map(slot_map, bytes_of, shards, tolerance=float("inf"))
    rows, filled = [], [0] * shards
    for slot in sorted(loads):
        shard = placed[slot]
        rows.append((slot, shard, filled[shard]))
        filled[shard] += loads[slot][1]
    where = docs.sparkSession.createDataFrame(rows, MAP_SCHEMA)
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        sized.withColumn("place", F.row_number().over(in_slot))
        .join(F.broadcast(where), "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("first_position") + F.col("place") - 1).alias("slot"),
            "virtual_slot",
        )
    )


def write_shards(docs: DataFrame, placed: dict[int, int], path: str, slots: int = SLOTS,
                 id_col: str = "doc_id") -> None:
    """Write all columns of ``docs`` below ``path``, one folder per shard.

    Tasks are dealt by virtual slot, so a shard is written by many tasks.
    """
    slot = free_name(docs, "_slot")
    where = docs.sparkSession.createDataFrame(sorted(placed.items()), "slot int, shard int").toDF(slot, "shard")
    (
        docs.withColumn(slot, virtual_slot(id_col, slots))
        .join(F.broadcast(where), slot)
        .repartition(slot)
        .drop(slot)
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes.

    The slot map of each folder of tables is kept in the shared folder, so when the
    table has grown, most documents stay in their shards.
    """
    map_path = f"{shared_dir(spark)}/slot-map-{xxh3_64_hexdigest(tables_dir.rstrip('/'))}"
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=16, map_path=map_path)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
