"""Byte-level BPE encoding and decoding with the tokenizers library.

A rank file (one base64 token and its rank per line) is turned into the
library's vocabulary and merge list.  The library works on characters, so
every byte stands for one printable character; decoding reverses that table
and joins bytes, which keeps characters intact that two tokens share.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incident_analytics.llm.tables import read_table
from incident_analytics.llm.word_ids import CACHED_WORDS, WordIds

#: How texts are split before merging, for the vocabularies that use it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text that a task works on at a time, but for longer texts, which
#: stay whole.  Words, ids and decoded bytes take many times that memory.
TEXT_AT_ONCE = 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 bytes for
    themselves, the others for the characters from U+0100 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _merged_parts(token: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """``token`` after all merges of a lower rank than ``below``."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def tokenizer_json(rank_lines: str) -> str:
    """The tokenizers definition that encodes as the ranks do."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
    char = byte_characters()
    shown = {token: "".join(char[b] for b in token) for token in ranks}
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        if len(token) > 1:
            parts = _merged_parts(token, ranks, rank)
            if len(parts) == 2:
                merges.append([shown[parts[0]], shown[parts[1]]])
    split = {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated",
             "invert": False}
    as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False,
                "use_regex": False}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [],
        "normalizer": None, "post_processor": None, "decoder": as_bytes,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, as_bytes]},
        "model": {"type": "BPE", "dropout": None, "unk_token": None,
                  "continuing_subword_prefix": None, "end_of_word_suffix": None,
                  "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {shown[token]: rank for token, rank in ranks.items()},
                  "merges": merges}})


def load_tokenizer(definition: str):
    """The tokenizer of a definition, working in the calling thread alone, as
    each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def text_encoder(definition: str) -> Callable[[pa.Array], Iterator]:
    """A function from an Arrow array of texts to each text's ids in turn.

    A word with the one blank before it is encoded alone.  In texts with runs
    of white space, whose split depends on what follows, the pieces of the
    whole text are taken instead.
    """
    model = load_tokenizer(definition).model
    shown = str.maketrans(dict(enumerate(byte_characters())))
    pieces = regex.compile(SPLIT_PATTERN).findall
    known: dict[str, bytes] = {}

    def of_piece(piece: str) -> bytes:
        text = piece.encode().decode("latin-1").translate(shown)
        return b"".join([token.id.to_bytes(4, "little") for token in model.tokenize(text)])

    def of_word(word: str) -> bytes:
        if len(found := pieces(word)) == 1:
            return of_piece(word)
        if len(known) > CACHED_WORDS // 4:
            known.clear()
        for piece in found:
            if piece not in known:
                known[piece] = of_piece(piece)
        return b"".join([known[piece] for piece in found])

    words = WordIds(of_word)
    run_of_space = regex.compile(r"\s\s|\0")

    def encode(texts: pa.Array) -> Iterator:
        texts = pc.fill_null(texts, "")
        plain = [run_of_space.search(text) is None for text in texts.to_pylist()]
        simple = pc.if_else(pa.array(plain, pa.bool_()), texts, "")
        by_word = words.of_texts(pc.split_pattern(pc.replace_substring(simple, " ", "\0 "), "\0"))
        for i, ids in enumerate(by_word):
            yield ids if plain[i] else np.frombuffer(of_word(texts[i].as_py()), "<u4")

    return encode


def id_decoder(definition: str) -> Callable[[np.ndarray], bytes]:
    """A function from ids to the bytes they stand for."""
    byte_of = {char: b for b, char in enumerate(byte_characters())}
    vocab = json.loads(definition)["model"]["vocab"]
    token = {rank: bytes(byte_of[c] for c in shown) for shown, rank in vocab.items()}
    tokens = pa.array([token.get(rank) for rank in range(max(token, default=-1) + 1)], pa.large_binary())

    def decode(ids) -> bytes:
        # Arrow lays the chosen tokens one after the other.
        chosen = tokens.take(pa.array(ids))
        data = chosen.buffers()[2]
        return data.to_pybytes() if data else b""

    return decode


def token_offsets(definition: str, text: str) -> list[tuple[int, int, int]]:
    """(id, start, end) of each token in characters of ``text``; tokens that
    share a character have the same or overlapping offsets."""
    encoding = load_tokenizer(definition).encode(text, add_special_tokens=False)
    return [(i, start, end) for i, (start, end) in zip(encoding.ids, encoding.offsets)]


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer definition for a rank file, read by Spark so that it may
    lie in any store.  A vocabulary is small: it travels with the tasks."""
    return tokenizer_json(spark.read.text(path, wholetext=True).first()[0])


def text_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``TEXT_AT_ONCE`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = before = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, before + TEXT_AT_ONCE, "right")))
        yield texts.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``token_ids`` (binary, little-endian unsigned
    32-bit) of every row's whole text.  Null and empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = text_encoder(shared.value)
        for texts in chain.from_iterable(map(text_parts, batches)):
            yield pa.array([found.tobytes() for found in encode(texts)], pa.binary())

    return docs.select(*keep, ids(F.col(text_col)).alias("token_ids"))


def decode_ids(encoded: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``decoded``, the bytes that ``token_ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = id_decoder(shared.value)
        for ids in batches:
            yield pa.array([decode(np.frombuffer(packed.as_py(), "<u4")) for packed in ids], pa.binary())

    return encoded.select(*keep, decoded("token_ids").alias("decoded"))


def encode_and_decode(docs: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``token_ids`` and ``decoded`` of every row's whole text,
    as by ``encode_texts`` and ``decode_ids``, but in one pass and one worker."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = pa.struct([("token_ids", pa.binary()), ("decoded", pa.binary())])

    @F.arrow_udf("struct<token_ids: binary, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = text_encoder(shared.value), id_decoder(shared.value)
        for texts in chain.from_iterable(map(text_parts, batches)):
            found = list(encode(texts))
            yield pa.StructArray.from_arrays([
                pa.array([ids.tobytes() for ids in found], pa.binary()),
                pa.array([decode(ids) for ids in found], pa.binary())], fields=list(kind))

    return docs.select(*keep, both("text").alias("_both")).select(*keep, "_both.token_ids", "_both.decoded")


def run_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the
    bytes they decode to.  ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = read_definition(spark, f"file://{folder}/{RANK_FILE}")
    return encode_and_decode(read_table(spark, root, "documents"), definition).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
