"""Token ids of a corpus in shard files that can be searched.

Documents are written in ascending order of their ids.  A shard file holds

* a line of JSON: the numbers of tokens, documents and bits;
* the document ids and, for each document, where its tokens end;
* per bit of a token id one plane of a wavelet matrix and its counts of ones.

``TokenShard`` reads single tokens, counts a token, finds its occurrences and
unpacks documents.  A file takes as many bits per token as the vocabulary
needs, and 1/16 more for the counts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.llm.byte_bpe import byte_characters, load_tokenizer
from incident_analytics.llm.tables import open_store, read_table, run_folder
from incident_analytics.llm.wavelet import RANK_BITS, BitPlane, WaveletMatrix
from incident_analytics.llm.word_ids import CACHED_WORDS, WordIds

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

#: A task begins a new shard after so many tokens; a document stays whole.
SHARD_TOKENS = 4 << 20

SHARD_SCHEMA = "partition int, part int, file string, n_docs long, n_tokens long"
DOC_SCHEMA = "partition int, part int, place long, doc_id long, start_in_shard long, n_tokens long, ids_crc32 long"


def shard_bytes(doc_ids: list[int | None], ends, tokens, bits: int) -> Iterator[bytes]:
    """The pieces of a shard file."""
    head = {"tokens": len(tokens), "docs": len(doc_ids), "bits": bits,
            "no_id": [i for i, doc_id in enumerate(doc_ids) if doc_id is None]}
    yield json.dumps(head).encode() + b"\n"
    yield np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes()
    yield np.asarray(ends, "<i8").tobytes()
    for plane in WaveletMatrix.build(tokens, bits).planes:
        yield plane.packed.tobytes()
        yield plane.ranks.astype("<u4").tobytes()


class TokenShard:
    """A shard file's contents: ``doc_ids``, ``ends`` and the wavelet matrix
    ``tokens``."""
    def __init__(self, data: bytes):
        line = data.index(b"\n") + 1
        head = json.loads(data[:line])
        at = line

        def take(kind: str, count: int):
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        missing = set(head["no_id"])
        self.doc_ids = [None if i in missing else doc_id
                        for i, doc_id in enumerate(take("<i8", head["docs"]).tolist())]
        self.ends = take("<i8", head["docs"])
        size = head["tokens"]
        packed = -(-size // 8)
        planes = []
        for _ in range(head["bits"]):
            bits = take("u1", packed)
            planes.append(BitPlane(bits, size, take("<u4", -(-packed // (RANK_BITS // 8)) + 1)))
        self.tokens = WaveletMatrix(planes, size)


def text_encoder(definition: str) -> Callable[[pa.Array], Iterator]:
    """A function from an Arrow array of texts to each text's ids in turn, for
    tokenizers that lower-case, drop white space and never join words across it.

    Texts that hold an added token, such as an end marker, are left to the
    library as a whole."""
    tokenizer = load_tokenizer(definition)
    normalize, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
    model = tokenizer.model
    shown = str.maketrans(dict(enumerate(byte_characters())))
    known: dict[str, bytes] = {}

    def of_piece(piece: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in model.tokenize(piece)])

    def of_word(word: str) -> bytes:
        # ASCII letters are in lower case already.
        if word.isalpha() and word.isascii():
            return of_piece(word)
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            return of_piece(word.encode().decode("latin-1").translate(shown))
        word = normalize(word)
        if len(known) > CACHED_WORDS // 4:
            known.clear()
        for piece, _ in (found := split(word)):
            if piece not in known:
                known[piece] = of_piece(piece)
        return b"".join([known[piece] for piece, _ in found])

    words = WordIds(of_word)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(texts: pa.Array) -> Iterator:
        marked = np.zeros(len(texts), bool)
        for token in added:
            marked |= pc.match_substring(pc.fill_null(texts, ""), token, ignore_case=True).to_numpy(zero_copy_only=False)
        for i, ids in enumerate(plain_ids(pc.if_else(pa.array(marked), "", texts) if marked.any() else texts)):
            yield np.array(tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32) \
                if marked[i] else ids

    def plain_ids(texts: pa.Array) -> Iterator:
        # Lower case and closing marks of their own change no ids, and leave far
        # fewer distinct words.
        texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")),
                                           r"([a-z])([!-&(-/:-@\[-`{-~]+)(\s|$)", r"\1 \2\3")
        return words.of_texts(pc.ascii_split_whitespace(texts))

    return encode


def write_shards(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text of ``doc_id, text`` and write the shards; return one
    row per shard: ``partition, part`` (their order), file and counts.

    ``end_id`` follows each document.  Null texts count as empty; documents
    without an id come first, and rows of the same id follow one another.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition = shared.value
        bits = max(load_tokenizer(definition).get_vocab_size() - 1, end_id).bit_length()
        encode, task = text_encoder(definition), TaskContext.get()
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        doc_ids, held, sizes, part, total = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            name = f"shard-{task.partitionId():05d}-{part:04d}-{task.taskAttemptId()}.tokens"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                for piece in shard_bytes(doc_ids, np.cumsum(sizes), np.concatenate(held), bits):
                    out.write(piece)
            row = (task.partitionId(), part, f"{folder}/{name}", len(doc_ids), total)
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, kinds)],
                ["partition", "part", "file", "n_docs", "n_tokens"])

        end = np.array([end_id], np.uint16 if bits <= 16 else np.uint32)
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                doc_ids.append(doc_id)
                held += [ids.astype(end.dtype), end]
                sizes.append(len(ids) + 1)
                total += sizes[-1]
                if total >= SHARD_TOKENS:
                    yield flush()
                    doc_ids, held, sizes, part, total = [], [], [], part + 1, 0
        if doc_ids:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    table = f"{folder}/shards.parquet"
    ordered.mapInArrow(write, SHARD_SCHEMA).write.parquet(table)
    return spark.read.parquet(table)


def read_shards(shards: DataFrame) -> DataFrame:
    """One row per document of the shard files: ``doc_id``, ``start`` (tokens
    of all documents before it), ``n_tokens`` and ``ids_crc32`` of its ids as
    little-endian 32-bit integers."""
    order = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("partition", "part", F.coalesce(F.sum("n_tokens").over(order), F.lit(0))
                           .alias("shard_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition, part, name in zip(*[batch[c].to_pylist() for c in ("partition", "part", "file")]):
                store, path = open_store(name)
                with store.open_input_file(path) as file:
                    shard = TokenShard(file.read())
                tokens, ends = shard.tokens.values(), shard.ends
                begins = np.concatenate([[0], ends[:-1]])
                wide = tokens.astype("<u4")
                crc = [zlib.crc32(wide[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                count = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([partition] * count, pa.int32()),
                    pa.array([part] * count, pa.int32()), pa.array(np.arange(count)),
                    pa.array(shard.doc_ids, pa.int64()), pa.array(begins),
                    pa.array(ends - begins), pa.array(crc, pa.int64())],
                    ["partition", "part", "place", "doc_id", "start_in_shard", "n_tokens", "ids_crc32"])

    # A shard's row is short, its file is not: each gets a task, which an
    # explicit number of partitions keeps Spark from merging.
    files = shards.select("partition", "part", "file").repartition(max(1, shards.count()))
    docs = files.mapInArrow(read, DOC_SCHEMA)
    return docs.join(F.broadcast(starts), ["partition", "part"]).select(
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")


def run_token_shards(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the shards written for
    the corpus.  ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = spark.read.text(f"file://{folder}/{TOKENIZER_FILE}", wholetext=True).first()[0]
    shards = write_shards(read_table(spark, root, "documents"), definition, run_folder(spark, "tokens"))
    return read_shards(shards)
