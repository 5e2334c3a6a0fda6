"""Finding and removing passages of benchmark items in training documents.

A phrase is a run of ten words of an item (all words of a shorter item).  Each
task indexes its documents shard by shard with an FM-index and searches all
phrases in it.  Words that no item has can't be part of a match: they part the
text, and only stretches long enough for a phrase are indexed.  Overlapping
matches are merged into spans.

The phrases of a benchmark are stored in parts of bounded size in the shared
folder.  Tasks load one part after the other, so a benchmark of any size can
be searched, and none of it passes through the driver.
"""

from __future__ import annotations

import hashlib
import pickle
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.fm_index import FMIndex
from incident_analytics.llm.tables import open_store, read_table, run_folder

WINDOW_WORDS = 10
#: Words that a shard's index holds at most, but for a longer document.
SHARD_WORDS = 1 << 20
#: Benchmark text whose phrases a task holds at a time.
PART_BYTES = 8 << 20
#: Longer items are cut into overlapping pieces, so that parts are even.
PIECE_WORDS = 10_000

#: ASCII letters in lower case, digits and all bytes of other characters;
#: every other byte parts words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper()
                   else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in lower case; null has none."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Phrases(NamedTuple):
    """What to search for: symbols by word, and for each phrase length the
    distinct phrases (one per row) and the items that hold each."""

    symbols: dict[bytes, int]
    rows: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def benchmark_phrases(items: list[tuple[object, str | None]], window: int = WINDOW_WORDS) -> Phrases:
    """Every distinct phrase of (item id, text) pairs."""
    symbols: dict[bytes, int] = {}
    found: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = [symbols.setdefault(word, len(symbols) + 2) for word in words_of(text)]
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            found[size][tuple(words[at:at + size])].add("" if item_id is None else str(item_id))
    return Phrases(symbols, {size: np.array(list(rows)) for size, rows in found.items()},
                   {size: [sorted(ids) for ids in rows.values()] for size, rows in found.items()})


class Match(NamedTuple):
    """Of one document: its number of words, the merged spans of matched words
    (start, end) and the ids of the items they come from."""

    n_words: int
    spans: list[tuple[int, int]]
    items: list[str]


def search_shard(texts: list[list[int]], phrases: Phrases) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """(spans, item ids) of each document of a shard, given its words as
    symbols, 1 for those that no item has."""
    sizes = [len(words) for words in texts]
    symbols = np.fromiter((s for words in texts for s in [*words, 1]), np.int64, sum(sizes) + len(sizes))
    begins = np.cumsum([0, *[size + 1 for size in sizes]])
    shortest = min(phrases.rows, default=0)
    gaps = np.concatenate([[-1], np.flatnonzero(symbols == 1)])
    runs = np.diff(gaps) - 1
    kept = np.zeros(len(symbols) + 1, np.int64)
    long_runs = (runs >= shortest) & (runs > 0)
    kept[gaps[:-1][long_runs] + 1] += 1
    kept[gaps[1:][long_runs] + 1] -= 1
    kept = np.flatnonzero(np.cumsum(kept)[:-1])
    spans, items = defaultdict(list), defaultdict(set)
    if len(kept) and shortest:
        index = FMIndex(symbols[kept], len(phrases.symbols) + 2)
        for size, rows in phrases.rows.items():
            start, end = index.search(rows)
            count = end - start
            phrase = np.repeat(np.arange(len(rows)), count)
            suffix = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            place = kept[index.locate(suffix)]
            doc = np.searchsorted(begins, place, "right") - 1
            for d, at, row in zip(doc.tolist(), (place - begins[doc]).tolist(), phrase.tolist()):
                spans[d].append((at, at + size))
                items[d].update(phrases.items[size][row])
    return [(merged(spans[d]), sorted(items[d])) if d in spans else ([], []) for d in range(len(texts))]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def search_texts(texts: list[str | None], phrases: Phrases) -> Iterator[Match]:
    """The match of every text in turn, shard by shard."""
    shard, size = [], 0
    symbol = phrases.symbols.get

    def searched() -> Iterator[Match]:
        for words, (spans, items) in zip(shard, search_shard(shard, phrases)):
            yield Match(len(words), spans, items)

    for text in texts:
        words = [symbol(word, 1) for word in words_of(text)]
        if shard and size + len(words) > SHARD_WORDS:
            yield from searched()
            shard, size = [], 0
        shard.append(words)
        size += len(words)
    yield from searched()


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the characters from the first to the last word of each
    span of words."""
    plain = text.encode()
    marked, places, at = plain.translate(WORD_BYTES), [], 0
    for word in marked.split():
        at = marked.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for start, end in spans:
        kept.append(plain[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, plain[at:]]).decode()


def item_pieces(text: str | None, window: int) -> Iterator[str]:
    """Texts that together have the phrases of ``text``, and no others."""
    words = words_of(text)
    for at in range(0, max(1, len(words) - window + 1), PIECE_WORDS):
        yield b" ".join(words[at:at + PIECE_WORDS + window - 1]).decode()


def stored_phrases(benchmark: DataFrame, window: int) -> list[str]:
    """Files with the phrases of ``item_id, text``, one for each part."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).cast("long")).first()[0]
    folder = run_folder(benchmark.sparkSession, "phrases")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                pieces = list(item_pieces(text, window))
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(pieces), pa.string()), pa.array(
                    pieces, pa.string())], ["item_id", "text"])

    def store(part: pa.Table) -> pa.Table:
        items = list(zip(part["item_id"].to_pylist(), part["text"].to_pylist()))
        # A repeated task writes a file of its own.
        file = f"{folder}/{uuid.uuid4().hex}"
        system, path = open_store(file)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as out:
            out.write(pickle.dumps(tuple(benchmark_phrases(items, window))))
        return pa.table({"file": [file]})

    pieces = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, text string").where("text != ''").distinct()
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(size // PART_BYTES + 1))
    return [row.file for row in pieces.groupBy(part.alias("part")).applyInArrow(store, "file string").collect()]


@lru_cache(maxsize=1)
def load_phrases(file: str) -> Phrases:
    system, path = open_store(file)
    with system.open_input_stream(path) as stored:
        return Phrases(*pickle.loads(stored.read()))


def search_parts(texts: list[str | None], files: list[str]) -> list[Match]:
    """The match of every text with the phrases of all parts."""
    if not files:
        return list(search_texts(texts, Phrases({}, {}, {})))
    found = list(search_texts(texts, load_phrases(files[0])))
    for file in files[1:]:
        found = [Match(a.n_words, merged(a.spans + b.spans), sorted({*a.items, *b.items}))
                 for a, b in zip(found, search_texts(texts, load_phrases(file)))]
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``doc_id, text``: ``doc_id, n_words, n_hit`` (words
    inside any occurrence of a phrase), ``n_items`` and ``items_sha256`` (of
    the ids of the items that match, sorted as text and joined by commas) and
    ``contaminated``.

    Null and empty texts have no words, and an empty benchmark matches
    nothing.  Repeated rows are searched one by one.
    """
    files = stored_phrases(benchmark, window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = search_parts(batch["text"].to_pylist(), files)
            hit = [sum(end - start for start, end in m.spans) for m in matches]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([m.n_words for m in matches], pa.int64()),
                pa.array(hit, pa.int64()), pa.array([len(m.items) for m in matches], pa.int64()),
                pa.array([hashlib.sha256(",".join(m.items).encode()).hexdigest() for m in matches],
                         pa.string()), pa.array([n > 0 for n in hit], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                "contaminated boolean")


def clean_text(text, benchmark: DataFrame, window: int = WINDOW_WORDS):
    """A text column without the passages it shares with the benchmark; null
    stays null."""
    files = stored_phrases(benchmark, window)

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            yield pa.array([without_spans(text, match.spans) if match.spans else text
                            for text, match in zip(texts, search_parts(texts, files))], pa.string())

    return cleaned(text)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All rows of ``docs`` with ``clean_text`` in place of ``text``; ``n_chars``,
    if there is one, follows the text."""
    cleaned = docs.withColumn("text", clean_text(F.col("text"), benchmark, window))
    if "n_chars" in docs.columns:
        kind = dict(docs.dtypes)["n_chars"]
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(kind))
    return cleaned


def run_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every document searched for passages of the benchmark."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
