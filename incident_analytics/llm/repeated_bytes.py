"""Removing what is repeated: long strings of bytes that occur more than once.

Every byte that lies in a string of ``LENGTH`` bytes which also starts at
another place of the corpus is removed.  Such strings are prefixes of
suffixes, so suffixes are sorted, but one bucket at a time and only where
something can repeat:

1. A suffix belongs to the bucket of the least hash among the short grams of
   its first ``LENGTH`` bytes.  Equal strings share their bucket, and
   neighbouring suffixes mostly do too, so a text becomes a few dozen
   stretches.  Buckets with a single stretch are done, as are stretches that
   occur twice as a whole.  Only their hashes are shuffled.
2. Of the other buckets one copy of each distinct stretch is fetched.  Tasks
   sort the suffixes of bucket after bucket by their first bytes.  Long ties
   are resolved by ranks of a difference cover: a sparse set of places such
   that any two suffixes reach it with the same step.  So no comparison looks
   far ahead, and memory stays at a few times a block.
3. Buckets with very many distinct stretches are split into single strings,
   which are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from incident_analytics.llm.tables import read_table, run_folder, stored
from incident_analytics.operators.joins import join_frequent

#: Bytes of a string that must not occur twice; a multiple of ``COVER_STEPS``.
LENGTH = 200
#: Bytes of the grams that deal suffixes to buckets.
GRAM = 32
#: A string is compared as so many parts.
COVER_STEPS = 5
#: Starts of a text that are dealt to buckets at a time.
PIECE = 1 << 19
#: Bytes whose suffixes are sorted at a time.
BLOCK_BYTES = 1 << 20
#: Larger buckets are split into single strings.
BUCKET_STRETCHES = 2_000

#: Two hashes that name a row: of its text, and of its id and text.
KEY = ["text_hash", "row_hash"]


def least_ahead(values, width: int):
    """The least of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def gram_hashes(data, gram: int):
    """A hash of each ``gram`` bytes (a power of two) in a row."""
    hashes, reach = (data.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15), 1
    while reach < gram:
        hashes = hashes[:-reach] * np.uint64(0xD6E8FEB86659FD93) + hashes[reach:]
        hashes ^= hashes >> np.uint64(32)
        reach *= 2
    return hashes * np.uint64(0xFF51AFD7ED558CCD)


def stretches(text: bytes, length: int = LENGTH, gram: int = GRAM):
    """(bucket, first start, bytes) of the stretches that hold all strings of
    ``length`` bytes of a text; arrays, the bucket as a signed integer."""
    buckets, firsts, sizes = [], [], []
    data = np.frombuffer(text, np.uint8)
    place_bits = np.uint64((1 << (PIECE + length).bit_length()) - 1)
    for begin in range(0, len(data) - length + 1, PIECE):
        hashes = gram_hashes(data[begin:begin + PIECE + length - 1], gram)
        # The first of equal hashes wins, wherever the string stands.
        marked = hashes & ~place_bits | np.arange(len(hashes), dtype=np.uint64)
        least = least_ahead(marked, length - gram + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        buckets.append(hashes[(least[first] & place_bits).astype(np.int64)].view(np.int64))
        firsts.append(first + begin)
        sizes.append(np.diff(np.append(first, len(least))) + length - 1)
    if not buckets:
        return (np.zeros(0, np.int64),) * 3
    return np.concatenate(buckets), np.concatenate(firsts), np.concatenate(sizes)


def difference_cover(period: int) -> list[int]:
    """A small set of residues whose differences are all residues."""
    cover, missing = [0], set(range(1, period))
    while missing:
        gain = lambda c: len(missing & {d % period for m in cover for d in (c - m, m - c)})
        best = max(range(period), key=gain)
        missing -= {d % period for m in cover for d in (best - m, m - best)}
        cover.append(best)
    return sorted(cover)


def _dense(keys):
    """Numbers from 0 on, equal for equal keys."""
    return np.unique(keys, return_inverse=True)[1]


def _named(high, low):
    """Numbers from 0 on, equal for equal pairs of such numbers."""
    return _dense(high * (int(low.max(initial=0)) + 1) + low)


def _part_names(data, places, size: int):
    """Numbers that are equal for those ``places`` whose next ``size`` bytes are."""
    words, reach = data.astype(np.uint64), 1
    while 2 * reach <= min(size, 8):
        words = words[:-reach] << np.uint64(8 * reach) | words[reach:]
        reach *= 2
    named = lambda step: _dense(words[places + step])
    names = named(0)
    for step in [*range(reach, size - reach, reach), size - reach]:
        names = _named(names, named(step))
    return names


def repeated_strings(data, starts, length: int = LENGTH):
    """Which strings of ``length`` bytes at ``starts`` occur at two or more of
    the starts."""
    part, repeated = length // COVER_STEPS, np.zeros(len(starts), bool)
    # A hash of the first and last bytes leaves few suffixes to sort.
    gram = 1 << part.bit_length() - 1
    hashes = gram_hashes(data, gram)
    ends = _dense(hashes[starts] * np.uint64(3) + hashes[starts + length - gram])
    tied = np.flatnonzero(np.bincount(ends)[ends] > 1)
    if not len(tied):
        return repeated
    starts = starts[tied]
    # Places of the difference cover within these strings, named by the next
    # part and then by all parts but one.
    in_cover = np.isin(np.arange(part), difference_cover(part))
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + length - part + 1, -1)
    covered = np.flatnonzero((np.cumsum(inside)[:-1] > 0) & in_cover[np.arange(len(data)) % part])
    names = _part_names(data, np.concatenate([starts, starts + length - part, covered]), part)
    ends = _named(names[:len(starts)], names[len(starts):2 * len(starts)])
    ranks, whole = np.zeros(len(data) + length, np.int64), 1
    ranks[covered] = names[2 * len(starts):]
    while whole < COVER_STEPS - 1:
        step = min(whole, COVER_STEPS - 1 - whole)
        ranks[covered] = _named(ranks[covered], ranks[covered + step * part])
        whole += step
    # Strings with equal ends are equal if they agree from the cover on, which
    # any two reach together with one of the steps.
    for step in range(part):
        some = np.flatnonzero(in_cover[(starts + step) % part])
        same = _named(ends[some], ranks[starts[some] + step])
        repeated[tied[some]] |= np.bincount(same)[same] > 1
    return repeated


def _spans(flags, offset):
    """(start, end) of each run of true flags, as starts from ``offset`` on."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return (edges[::2] + offset).tolist(), (edges[1::2] + offset).tolist()


def with_text_key(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the row's key.  Copies of a text under other ids are
    rows of their own, so that no key has many rows."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"),
                       F.xxhash64("doc_id", text).alias("row_hash"))


def corpus_stretches(texts: DataFrame, length: int) -> DataFrame:
    """``text_hash, row_hash, bucket, digest, first, bytes`` of every text's stretches."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                data = text.as_py().encode()
                bucket, first, size = stretches(data, length, min(GRAM, 1 << (length // 6).bit_length()))
                digest = [xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (first + size).tolist())]
                found.append((bucket, np.array(digest, np.uint64).view(np.int64), first, size))
            ends = np.cumsum([0, *[len(row[0]) for row in found]]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([row[i] for row in found] or [[]]).astype(kind))
                     for i, kind in enumerate((np.int64, np.int64, np.int32, np.int32))]
            yield pa.RecordBatch.from_arrays([batch["text_hash"], batch["row_hash"], *lists],
                                             [*KEY, "bucket", "digest", "first", "bytes"])

    marked = texts.select(*KEY, "text").mapInArrow(
        mark, "text_hash long, row_hash long, bucket array<long>, digest array<long>, first array<int>, bytes array<int>")
    return marked.select(*KEY, F.inline(F.arrays_zip("bucket", "digest", "first", "bytes")))


def fetched(texts: DataFrame, wanted: DataFrame, columns: str, cut) -> DataFrame:
    """Rows that ``cut(text, list of wanted stretches)`` yields for each text
    with wanted stretches; ``wanted`` has the text's key."""
    lists = wanted.groupBy(*KEY).agg(F.collect_list(F.struct(
        *[c for c in wanted.columns if c not in KEY])).alias("wanted"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, text, found in zip(*[batch[c] for c in (*KEY, "text", "wanted")]):
                rows = cut(text.as_py().encode(), found.as_py())
                size = len(rows[0])
                yield pa.RecordBatch.from_arrays([
                    pa.array([a.as_py()] * size, pa.int64()), pa.array([b.as_py()] * size, pa.int64()),
                    *rows], [*KEY, *[c.split()[0] for c in columns.split(", ")]])

    return texts.join(lists, KEY).select(*KEY, "text", "wanted").mapInArrow(
        pieces, f"text_hash long, row_hash long, {columns}")


def spans_in_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """``text_hash, row_hash, start, end`` of what is repeated in the stretches of
    ``pieces`` (``bucket, first, data, alone``) whose digest stands ``alone``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, last = [], 0, None

        def spans() -> pa.RecordBatch:
            sizes = np.array([len(row[3]) for row in block])
            begins = np.cumsum(sizes) - sizes
            counts = sizes - length + 1
            starts = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
            repeated = repeated_strings(np.frombuffer(b"".join([row[3] for row in block]), np.uint8), starts, length)
            out, at = [], 0
            for (a, b, first, _, alone), count in zip(block, counts.tolist()):
                if alone and repeated[at:at + count].any():
                    out += [(a, b, start, end + length - 1) for start, end in zip(*_spans(
                        repeated[at:at + count], first))]
                at += count
            columns = list(zip(*out)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*KEY, "start", "end"])

        for batch in batches:
            for bucket, *row in zip(*[batch[c].to_pylist() for c in ("bucket", *KEY, "first", "data", "alone")]):
                if bucket != last and held >= BLOCK_BYTES:
                    yield spans()
                    block, held = [], 0
                last = bucket
                block.append(row)
                held += len(row[3])
        if block:
            yield spans()

    return pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        search, "text_hash long, row_hash long, start long, end long")


def repeated_spans(texts: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """``text_hash, row_hash, spans``: the places (start, end) that are repeated in
    each text that has any.  ``texts`` comes from ``with_text_key``."""
    every = stored(corpus_stretches(texts, length), f"{folder}/stretches")
    buckets = every.groupBy("bucket").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest"))
                                          .alias("mixed")).where("n > 1")
    shared = stored(join_frequent(every, buckets, ["bucket"], "n").drop("n"), f"{folder}/shared")
    digests = stored(shared.where("mixed").groupBy("bucket", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct(*KEY, "first", "bytes")).alias("one")), f"{folder}/digests")
    several = digests.where("n > 1").select("bucket", "digest", "n")
    as_span = [*KEY, F.col("first").cast("long").alias("start"), (F.col("first") + F.col("bytes")).cast("long").alias("end")]
    whole = shared.where("not mixed").select(*as_span).union(
        join_frequent(shared.where("mixed"), several, ["bucket", "digest"], "n").select(*as_span))
    large = digests.groupBy("bucket").count().where(F.col("count") > BUCKET_STRETCHES).select(
        "bucket", F.lit(True).alias("large"))
    chosen = digests.join(large, "bucket", "left").select(
        "one.*", "bucket", (F.col("n") == 1).alias("alone"), F.coalesce("large", F.lit(False)).alias("large"))

    def cut_stretches(text: bytes, wanted: list[dict]):
        return [pa.array([w["bucket"] for w in wanted], pa.int64()), pa.array([w["first"] for w in wanted], pa.int64()),
                pa.array([text[w["first"]:w["first"] + w["bytes"]] for w in wanted], pa.binary()),
                pa.array([w["alone"] for w in wanted], pa.bool_())]

    def cut_strings(text: bytes, wanted: list[dict]):
        starts = [at for w in wanted for at in range(w["first"], w["first"] + w["bytes"] - length + 1)]
        digests = np.array([xxh3_64_intdigest(text[at:at + length]) for at in starts], np.uint64)
        buckets = [w["bucket"] for w in wanted for _ in range(w["bytes"] - length + 1)]
        return [pa.array(buckets, pa.int64()), pa.array(digests.view(np.int64)), pa.array(starts, pa.int64())]

    part = spans_in_buckets(fetched(texts, chosen.where("not large").drop("large"),
                                    "bucket long, first long, data binary, alone boolean", cut_stretches), length)
    strings = fetched(texts, chosen.where("large").select(*KEY, "bucket", "first", "bytes"),
                      "bucket long, string long, start long", cut_strings).distinct()
    twice = strings.groupBy("bucket", "string").count().where("count > 1").select("bucket", "string")
    single = strings.join(twice, ["bucket", "string"], "left_semi").select(
        *KEY, "start", (F.col("start") + length).alias("end"))
    # A set, as repeated rows of the corpus share their key.
    return stored(whole.union(part).union(single).groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")), f"{folder}/spans")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans; those that overlap or touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``doc_id, text``: ``doc_id, n_bytes, removed`` (the
    merged spans of removed bytes) and ``kept``, the bytes that remain.

    Texts are judged as given, not as they are after removal, and strings never
    cross texts.  A copied text of at least ``length`` bytes is removed from
    every row that has it.  Null counts as empty.  Removal can cut a character
    of several bytes, so ``kept`` is binary.
    """
    texts = with_text_key(docs)
    spans = repeated_spans(texts, run_folder(docs.sparkSession, "repeats"), length)

    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            data, removed = text.as_py().encode(), merged([(s["start"], s["end"]) for s in found.as_py() or []])
            edges = [0, *[edge for span in removed for edge in span], len(data)]
            rows.append({"removed": [{"start": a, "end": b} for a, b in removed],
                         "kept": b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    return texts.join(spans, KEY, "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select(
        "doc_id", "n_bytes", "cut.removed", "cut.kept")


def removal_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document its bytes, the removed bytes and spans, and the SHA-256
    digest of what remains."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(docs, length).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def run_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the strings that occur more than once."""
    return removal_digests(read_table(spark, root, "documents"))
