"""Totals over all subtrees of a very large tree, by centroid decomposition.

Adding every node to all its ancestors takes work that grows with the depth of
the tree, and adding level by level takes as many rounds as the tree is deep. Both
fail on long chains. Here the tree is cut at a centroid, the deepest node that
still has more than half of the tree's weight at or below it. What lies at or below
it is totalled and added to each node on the path from there to the top. The parts
that remain weigh at most half as much and are cut in the same way, so no node takes
part in more cuts than the logarithm of the weight.

Parts of more nodes than one task should hold are cut by joins over the whole
table. The others are finished in the tasks that they are dealt to.

A node is the start of a sequence: the first ``depth`` steps of the sequences that
share them. Its id is ``(seq, depth)`` with the smallest ``seq`` among these.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterpress.llm.tables import keep

#: Most nodes of a part that one task finishes.
PART_NODES = 100_000

PART = ["top", "top_depth"]
NODE = ["seq", "depth"]


def totals_of_part(parents: list[int], weights: list[int], own: list[tuple]) -> list[list[int]]:
    """Subtree totals for trees given by the place of each node's parent, -1 for the tops.

    ``weights`` holds a weight of each whole subtree, more than its children have
    together.
    """
    children: list[list[int]] = [[] for _ in parents]
    stack: list[tuple] = []
    for node, parent in enumerate(parents):
        if parent < 0:
            stack.append((node, None, []))
        else:
            children[parent].append(node)
    weights = list(weights)
    totals = [[0] * len(values) for values in own]
    cut = [False] * len(parents)
    while stack:
        top, centroid, lower = stack.pop()
        if centroid is None:
            half, heavy = weights[top], top
            while heavy is not None:
                centroid = heavy
                left = [c for c in children[centroid] if not cut[c]]
                heavy = next((c for c in left if 2 * weights[c] > half), None)
            # The centroid waits until the parts below it are finished.
            stack.append((top, centroid, [(c, totals[c]) for c in left]))
            stack += [(c, None, []) for c in left]
            continue
        part = list(own[centroid])
        for child, before in lower:
            part = [p + now - then for p, now, then in zip(part, totals[child], before, strict=True)]
        node = centroid
        totals[node] = [a + b for a, b in zip(totals[node], part, strict=True)]
        while node != top:
            node = parents[node]
            totals[node] = [a + b for a, b in zip(totals[node], part, strict=True)]
            weights[node] -= weights[centroid]
        cut[centroid] = True
        if centroid != top:
            stack.append((top, None, []))
    return totals


def _finish(table: pa.Table, values: list[str]) -> pa.Table:
    """Add to ``values`` what whole parts still lack."""
    part, node = (list(zip(*(table.column(c).to_pylist() for c in names), strict=True)) for names in (PART, NODE))
    place = {key: i for i, key in enumerate(node)}
    above = table.column("parent_seq").to_pylist()
    parents = [-1 if p == n else place[above[i], n[1] - 1] for i, (p, n) in enumerate(zip(part, node, strict=True))]
    own = list(zip(*(table.column(f"own_{v}").to_pylist() for v in values), strict=True))
    totals = totals_of_part(parents, table.column("weight").to_pylist(), own)
    for k, value in enumerate(values):
        found = pa.array([t[k] for t in totals], pa.int64())
        at = table.schema.get_field_index(value)
        table = table.set_column(at, value, pa.compute.add(table.column(value), found))
    return table


def _finish_parts(values: list[str]):
    """Rows come sorted by part. A part is finished once its last row is there."""

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(c)[-1].as_py() for c in PART]
            tops, depths = (batch.column(c).to_numpy() for c in PART)
            start = int(((tops != last[0]) | (depths != last[1])).sum())
            same = bool(waiting) and [waiting[-1].column(c)[-1].as_py() for c in PART] == last
            if start or not same:
                whole = [*waiting, batch.slice(0, start)]
                yield from _finish(pa.Table.from_batches(whole), values).to_batches()
                waiting = []
            waiting.append(batch.slice(start))
        if waiting:
            yield from _finish(pa.Table.from_batches(waiting), values).to_batches()

    return finish


def _cut_large_parts(tree: DataFrame, large: DataFrame, lineage: DataFrame, values: list[str]) -> DataFrame:
    """One cut in each large part. The centroids leave with ``top`` null, as their totals are complete."""
    cut = (
        tree.join(large, PART)
        .where("2 * weight > total")
        .groupBy(*PART)
        .agg(F.max_by(F.struct("seq", "depth", "weight"), "depth").alias("cut"))
    )
    # The ancestor just below the centroid's depth tells which part a node falls into.
    ancestor = lineage.select("seq", F.col("depth").alias("below"), F.col("owner"), F.col("parent_owner"))
    placed = keep(
        tree.join(cut, PART, "left")
        .withColumn("below", F.when(F.col("depth") > F.col("cut.depth"), F.col("cut.depth") + 1))
        .join(ancestor, ["seq", "below"], "left")
        .withColumn("is_below", F.coalesce(F.col("parent_owner") == F.col("cut.seq"), F.lit(False)))
        .withColumn(
            "is_cut",
            F.coalesce((F.col("seq") == F.col("cut.seq")) & (F.col("depth") == F.col("cut.depth")), F.lit(False)),
        ),
        "placed-nodes",
    )
    sums = (
        placed.where("is_below or is_cut")
        .groupBy(*PART)
        .agg(F.first("cut").alias("cut"), *[F.sum(f"own_{v}").alias(f"add_{v}") for v in values])
    )
    path = (
        sums.alias("s")
        .join(lineage.alias("l"), F.col("l.seq") == F.col("s.cut.seq"))
        .where("l.depth <= s.cut.depth and l.depth >= s.top_depth")
        .select(
            F.col("l.owner").alias("seq"),
            F.col("l.depth").alias("depth"),
            F.col("s.cut.weight").alias("less"),
            *[f"add_{v}" for v in values],
        )
    )
    none = F.lit(None).cast("long")
    changed = {v: F.col(v) + F.coalesce(f"add_{v}", F.lit(0)) for v in values} | {
        "weight": F.col("weight") - F.coalesce("less", F.lit(0)),
        "top": F.when(F.col("is_cut"), none).when(F.col("is_below"), F.col("owner")).otherwise(F.col("top")),
        "top_depth": F.when(F.col("is_cut"), none)
        .when(F.col("is_below"), F.col("below"))
        .otherwise(F.col("top_depth")),
    }
    joined = placed.join(path, NODE, "left")
    return keep(joined.select(*[changed.get(c, F.col(c)).alias(c) for c in tree.columns]), "cut-parts")


def subtree_totals(
    tree: DataFrame, lineage: DataFrame, values: list[str], part_nodes: int = PART_NODES
) -> DataFrame:
    """``tree`` with each of ``values`` replaced by its total over the node's subtree.

    ``tree`` has one row per node: its id ``seq`` and ``depth``, ``parent_seq`` (null
    for the root), ``weight`` (of its whole subtree, more than its children have
    together) and the values, whole numbers. ``lineage`` has, for each sequence and
    depth, ``seq``, ``depth``, and the ``seq`` of the node there and of its parent,
    as ``owner`` and ``parent_owner``.
    """
    zero = F.lit(0).cast("long")
    root = tree.where("depth = 0").first()
    if root is None:
        return tree
    rest = tree.select("*", *[F.col(v).alias(f"own_{v}") for v in values]).withColumns(
        {v: zero for v in values} | {"top": F.lit(root["seq"]).cast("long"), "top_depth": zero}
    )
    complete = None
    while True:
        sizes = rest.groupBy(*PART).agg(F.count("*").alias("n"), F.max("weight").alias("total"))
        large = keep(sizes.where(F.col("n") > part_nodes).drop("n"), "large-parts")
        if large.isEmpty():
            break
        if complete is None:
            lineage = keep(lineage, "node-lineage")
        after = _cut_large_parts(rest, large, lineage, values)
        done = after.where("top is null")
        complete = done if complete is None else complete.union(done)
        rest = after.where("top is not null")
    finished = (
        rest.repartition(*PART).sortWithinPartitions(*PART).mapInArrow(_finish_parts(values), rest.schema)
    )
    both = finished if complete is None else finished.union(complete)
    return both.select(*tree.columns)
