"""Prefix tree of conversations: which openings are shared, and what that saves.

Each distinct sequence of first turns is a node.  Conversations that begin
alike share nodes, so a model can process their common turns once.

A node is named by a digest of its turns, and Spark counts the conversations
per digest.  What concerns whole subtrees is added up in shards: a minimal
perfect hash gives each node of a shard a slot, the digest stored there proves
that a node asked for is the one found, counts lie in flat arrays by slot, and
an array of parents' slots carries them up from the deepest nodes on.

A node shared by more than ``SHARD_CONVERSATIONS`` conversations belongs to the
crown of the tree, the subtrees below the crown are shards.  The crown has few
nodes, however large the corpus: with more conversations it starts higher.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.llm.tables import run_folder, stored

#: Conversations of a shard at most, but in corpora with over ``CROWN_NODES``
#: times as many turns.
SHARD_CONVERSATIONS = 200
#: Nodes of the crown at most.
CROWN_NODES = 1_000_000
#: Nodes of small shards that are added up together.
NODES_AT_ONCE = 200_000

NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]
NODE_COLUMNS = {"node_a": "long", "node_b": "long", "parent_a": "long", "parent_b": "long", "depth": "long",
                "conv_id": "long", "n_convs": "long", "own_tokens": "long", "n_children": "long",
                "n_leaves": "long", "saved_tokens": "long"}


class SlotTable:
    """A minimal perfect hash of distinct digests (two unsigned 64-bit halves):
    each gets a slot of its own below their number.

    Level by level, digests are hashed into a table of bits; those that have a
    place to themselves get the next free slots in the order of places, the
    others go to the next level.  ``find`` gives -1 for unknown digests.
    """

    def __init__(self, high, low):
        self.levels = []
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        left, used = np.arange(len(high)), 0
        while len(left):
            size = 2 * len(left) + 1
            place = self._places(high[left], low[left], len(self.levels), size)
            single = np.bincount(place, minlength=size) == 1
            slot = np.cumsum(single) - 1 + used
            self.levels.append((size, single, slot))
            alone = single[place]
            self.high[slot[place[alone]]] = high[left[alone]]
            self.low[slot[place[alone]]] = low[left[alone]]
            used += int(alone.sum())
            left = left[~alone]

    @staticmethod
    def _places(high, low, level: int, size: int):
        mixed = (high ^ low * np.uint64(2 * level + 3)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)

    def find(self, high, low):
        found, left = np.full(len(high), -1), np.arange(len(high))
        for level, (size, single, slot) in enumerate(self.levels):
            place = self._places(high[left], low[left], level, size)
            hit = single[place]
            found[left[hit]] = slot[place[hit]]
            left = left[~hit]
        known = found >= 0
        known[known] = (self.high[found[known]] == high[known]) & (self.low[found[known]] == low[known])
        return np.where(known, found, -1)


def add_up(nodes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Complete ``n_children, n_leaves`` and ``saved_tokens`` of whole subtrees
    and add ``parent_conv_id`` (-1 if the parent isn't among the nodes).  What
    these columns hold before comes from subtrees that aren't among the nodes."""
    half = lambda name: nodes[name].view(np.uint64)
    table = SlotTable(half("node_a"), half("node_b"))
    slot = table.find(half("node_a"), half("node_b"))
    up = table.find(half("parent_a"), half("parent_b"))
    up[nodes["depth"] == 0] = -1
    row_of = np.empty(len(slot), np.int64)
    row_of[slot] = np.arange(len(slot))
    by_slot = lambda name: nodes[name][row_of]
    parent, depth = up[row_of], by_slot("depth")
    children = by_slot("n_children") + np.bincount(parent[parent >= 0], minlength=len(slot))
    leaves = by_slot("n_leaves") + (children == 0)
    saved = by_slot("saved_tokens") + (by_slot("n_convs") - 1) * by_slot("own_tokens")
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    known = up >= 0
    parent_conv = np.where(known, by_slot("conv_id")[np.where(known, up, 0)], -1) if len(up) else up
    return nodes | {"n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved[slot],
                    "parent_conv_id": parent_conv}


def added_up(nodes: DataFrame) -> DataFrame:
    """``add_up`` for every shard (column ``shard``); a shard's nodes lie
    together in one partition."""
    names = [*NODE_COLUMNS, "parent_conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def result(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
            whole = pa.Table.from_batches(batches)
            found = add_up({name: whole[name].to_numpy() for name in NODE_COLUMNS})
            return pa.RecordBatch.from_arrays([pa.array(found[name]) for name in names], names)

        for batch in batches:
            if not len(batch):
                continue
            shard = batch["shard"].to_numpy()
            # Cut where the last shard of the batch begins, as it may go on.
            cut = int(np.searchsorted(shard, shard[-1]))
            if cut and size + cut >= NODES_AT_ONCE or held and size >= NODES_AT_ONCE and \
                    held[-1]["shard"][-1].as_py() != shard[0]:
                yield result([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += len(batch)
        if size:
            yield result(held)

    return nodes.select(*NODE_COLUMNS, "shard").mapInArrow(
        run, ", ".join(f"{name} {kind}" for name, kind in (NODE_COLUMNS | {"parent_conv_id": "long"}).items()))


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and number of first turns: ``conv_id, depth``,
    digests of the turns and of all but the last, the last text's length and
    whether the conversation ends there."""
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The order of turns with one number is settled by role and text.
    said = said.select("conv_id", "turn", F.struct(
        "role", F.substring("text", 1, 100), F.xxhash64("text")).alias("tie"),
        F.xxhash64("role", "text").alias("hash_a"), F.xxhash64(F.lit(1), "text", "role").alias("hash_b"),
        F.char_length("text").cast("long").alias("own_tokens"))
    start = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().withColumns({
        "turn": F.lit(None).cast(dict(turns.dtypes)["turn"]), "tie": F.lit(None).cast(said.schema["tie"].dataType),
        "hash_a": F.lit(0).cast("long"), "hash_b": F.lit(0).cast("long"), "own_tokens": F.lit(0).cast("long")})
    order = Window.partitionBy("conv_id").orderBy(F.col("tie").isNotNull(), F.asc_nulls_first("turn"), "tie")
    placed = start.union(said).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    # Hashes that depend on the place can be joined by exclusive or.
    at_place = lambda name: F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.xxhash64("depth", name)).cast("long")
    hashed = placed.withColumn("hash_a", at_place("hash_a")).withColumn("hash_b", at_place("hash_b"))
    named = hashed.withColumn("node_a", F.bit_xor("hash_a").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("node_b", F.bit_xor("hash_b").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return named.select(
        "conv_id", "depth", "own_tokens", *NODE, F.col("node_a").bitwiseXOR(F.col("hash_a")).alias("parent_a"),
        F.col("node_b").bitwiseXOR(F.col("hash_b")).alias("parent_b"), F.lead("depth").over(order).isNull().alias("is_last"))


def digests_of_ends(found: DataFrame) -> DataFrame:
    """``node_a, node_b, ends_sha256`` of nodes where conversations end: of their
    ids in ascending order, joined by commas.  The ids pass through in order and
    are never gathered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None

        def row(node, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])],
                                              [*NODE, "ends_sha256"])

        for batch in batches:
            rows = []
            for a, b, conv_id in zip(*[batch[name].to_pylist() for name in (*NODE, "conv_id")]):
                if (a, b) == last:
                    digest.update(b",%d" % conv_id)
                else:
                    if last:
                        rows.append(row(last, digest))
                    last, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
            if rows:
                yield pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        if last:
            yield row(last, digest)

    return found.where("is_last").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(
        *NODE, "conv_id").mapInArrow(run, "node_a long, node_b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``conv_id, turn, role, text``.

    A node is named by ``conv_id``, the least of its ``n_convs`` conversations,
    and ``depth``, its number of turns; ``parent_conv_id`` and ``depth`` - 1 name
    its parent.  ``n_leaves`` counts childless nodes of its subtree, itself
    included, ``saved_tokens`` the characters that the subtree's conversations
    share with others, and ``ends_sha256`` digests the ids of those that end here.

    Turns follow their number, those without one first.  Null roles and texts
    are empty, rows without ``conv_id`` are ignored.  ``conversations`` (with
    ``conv_id``) adds some without turns, which end at the root.  Without any
    conversation there is no node.
    """
    folder = run_folder(turns.sparkSession, "prefixes")
    found = stored(prefixes(turns, turns if conversations is None else conversations.select("conv_id").union(
        turns.select("conv_id"))), f"{folder}/prefixes")
    limit = max(SHARD_CONVERSATIONS, found.count() // CROWN_NODES)
    crown = found.groupBy(*NODE).agg(F.count("*").alias("n"), F.min("depth").alias("depth")).where(
        (F.col("n") > limit) | (F.col("depth") == 0)).select(*NODE, F.lit(True).alias("in_crown"))
    below = F.when(F.col("in_crown").isNull(), F.col("node_a"))
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    dealt = found.join(F.broadcast(crown), NODE, "left").withColumn("shard", F.first(below, ignorenulls=True).over(path))
    least = lambda *names: [F.min(name).alias(name) for name in names]
    zero = F.lit(0).cast("long")
    nodes = stored(dealt.groupBy(*NODE).agg(
        *least(*PARENT, "depth", "conv_id", "own_tokens", "shard"), F.count("*").alias("n_convs")), f"{folder}/nodes")
    empty = {"n_children": zero, "n_leaves": zero, "saved_tokens": zero}
    lower = stored(added_up(nodes.where("shard is not null").withColumns(empty).repartition("shard")
                            .sortWithinPartitions("shard")), f"{folder}/shards")
    # What hangs below each node of the crown, which one task then adds up.
    hanging = lower.where("parent_conv_id < 0").groupBy(*PARENT).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens")).withColumnsRenamed(dict(zip(PARENT, NODE)))
    upper = added_up(nodes.where("shard is null").join(hanging, NODE, "left").fillna(0, list(empty)).withColumn(
        "shard", zero).coalesce(1))
    upper = stored(upper, f"{folder}/crown")
    parents = upper.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                           F.col("conv_id").alias("crown_conv_id"))
    every = lower.join(F.broadcast(parents), PARENT, "left").unionByName(
        upper.withColumn("crown_conv_id", F.lit(None).cast("long")))
    parent = F.when(F.col("parent_conv_id") >= 0, F.col("parent_conv_id")).otherwise(F.col("crown_conv_id"))
    return every.join(digests_of_ends(found), NODE, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, parent).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
