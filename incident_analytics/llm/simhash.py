"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form groups.  Distinct fingerprints are compared, not documents, so
any number of exact copies costs as much as one.

Two fingerprints that differ in at most four bits agree on at least three of
seven bit blocks, so only those that share three blocks are compared.  Among
these, a pivot distance table holds every fingerprint's Hamming distance to a
set of reference fingerprints.  By the triangle inequality a pair whose
distances to any reference differ by more than the limit is too far apart and
is discarded; the bits of the survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from incident_analytics.llm.tables import ensure_checkpoints, read_table
from incident_analytics.operators.components import connected_components
from incident_analytics.operators.joins import join_frequent
from incident_analytics.operators.lineage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

BLOCKS_SHARED = 3
PIVOTS = 24
#: Fingerprints of a bucket that are compared in one task; larger buckets are
#: split so that each two of their parts meet in a task.
BUCKET_PART = 512


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer.

    A-Z are lower-cased and words are parted by ASCII white space.  A bit is
    set if it is set in more than half of the XXH64 hashes of all word
    shingles.  A text with fewer words than a shingle is one shingle; without
    words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    last = ends[shingle_words - 1:] or ends[-1:]
    starts = [0, *[end + 1 for end in ends[:count - 1]]]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """``simhash`` of a text column; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((t.as_py() or "").encode(), shingle_words) for t in texts],
                             pa.int64())

    return fingerprints(text)


def block_masks(max_distance: int) -> list[int]:
    """Masks of every choice of ``BLOCKS_SHARED`` blocks, where the 64 bits
    form ``max_distance + BLOCKS_SHARED`` blocks, as signed integers."""
    blocks = max_distance + BLOCKS_SHARED
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, BLOCKS_SHARED)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def linked_in_buckets(prints, sizes, max_distance: int = MAX_DISTANCE):
    """Pairs (fingerprint, fingerprint) that connect what lies within
    ``max_distance`` bits in each bucket; one less than the members of a
    connected set.  ``prints`` holds the buckets one after the other."""
    prints = prints.astype(np.uint64)
    references = np.random.default_rng(7).integers(0, 2**64, PIVOTS, np.uint64)
    table = np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)
    set_of = np.arange(len(prints))
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    left, gap = np.arange(len(prints)), 0
    while len(left):
        gap += 1
        left = left[left + gap < bucket_end[left]]
        near = left[set_of[left] != set_of[left + gap]]
        near = near[np.abs(table[near] - table[near + gap]).max(axis=1, initial=0) <= max_distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + gap]) <= max_distance]
        for i in near.tolist():
            a, b = set_of[i], set_of[i + gap]
            while a != set_of[a]:
                a = set_of[a]
            while b != set_of[b]:
                b = set_of[b]
            set_of[max(a, b)] = min(a, b)
        while len(near) and (set_of != set_of[set_of]).any():
            set_of = set_of[set_of]
    joined = np.flatnonzero(set_of != np.arange(len(prints)))
    return prints[joined].view(np.int64), prints[set_of[joined]].view(np.int64)


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: links between distinct fingerprints (column ``fingerprint``)
    that connect exactly those a chain of near pairs connects."""
    keys = F.explode(F.array([
        F.struct(F.lit(i).cast("short").alias("blocks"),
                 F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(block_masks(max_distance))]))
    # Each fingerprint becomes dozens of rows, so they are dealt to all cores first.
    spread = prints.select("fingerprint").repartition(4 * prints.sparkSession.sparkContext.defaultParallelism, "fingerprint")
    keyed = spread.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("blocks", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / BUCKET_PART)
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    # Spark takes either side for as small as the fingerprints, so it would broadcast the dozens of rows of each.
    met = keyed.join(shared.hint("merge"), ["blocks", "bits"]).select(
        "blocks", "bits", "fingerprint", part.alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    buckets = met.groupBy("blocks", "bits", F.least("part", "other").alias("low"),
                          F.greatest("part", "other").alias("high")).agg(
        F.collect_list("fingerprint").alias("prints")).select("prints")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            a, b = linked_in_buckets(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()),
                                     max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.mapInArrow(link, "a long, b long")


def rooted_fingerprints(marked: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, first_id, copies, root`` of each distinct fingerprint of
    ``id, fingerprint``: its least id, how many rows have it, and the fingerprint
    that names its group."""
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    roots = connected_components(near_links(prints, max_distance))
    return prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the least id in its group.

    Groups hold what chains of fingerprints within ``max_distance`` bits
    connect.  Texts without words, null ones included, share the fingerprint
    zero.  Repeated rows are returned as often as they occur; a group whose
    ids are all null has a null ``component_id``.
    """
    ensure_checkpoints(docs.sparkSession)
    marked = materialize(docs.select(F.col(id_col).alias("id"),
                                     fingerprint_column(F.col(text_col), shingle_words)
                                     .alias("fingerprint")))
    rooted = rooted_fingerprints(marked, max_distance)
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("size"))
    groups = join_frequent(rooted, least, ["root"], "size").select("fingerprint", "component_id", "copies")
    return join_frequent(marked, groups, ["fingerprint"], "copies").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the least id of each near-duplicate group, columns
    unchanged.  Null ids come last.  Rows are told apart by id and text, so
    documents of different groups all stay, whatever their ids."""
    ensure_checkpoints(docs.sparkSession)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("first"),
                   F.xxhash64("text").alias("first_hash"))
    marked = materialize(docs.select(key.alias("id"), fingerprint_column(F.col("text"), shingle_words)
                                     .alias("fingerprint")))
    first = rooted_fingerprints(marked, max_distance).groupBy("root").agg(
        F.min("first_id").alias("id")).select(F.col("id.first").alias("_first"),
                                              F.col("id.first_hash").alias("_first_hash"))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    return hashed.join(first, F.col("doc_id").eqNullSafe(F.col("_first")) & (
        F.col("_text_hash") == F.col("_first_hash")), "left_semi").dropDuplicates(
        ["doc_id", "_text_hash"]).drop("_text_hash")


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate group."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
