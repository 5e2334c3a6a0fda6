"""From raw documents to token ids: the stages of a training corpus.

Every stage takes all that the one before it kept.  ``run`` stores each
stage's result as Parquet in the session's shared folder and reads it again,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm import byte_bpe, decontaminate, line_rules, rule_ensemble, simhash
from incident_analytics.llm.tables import read_table, run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the rules; take shared lines out of the rest."""
    return line_rules.keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low quality score, learned from the labels."""
    return rule_ensemble.keep_good_texts(docs, rule_ensemble.train_rules(
        docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of the benchmark out of the texts."""
    return decontaminate.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary in ``$TOKENIZER_DIR``, decode the
    ids again and tell in ``restored`` whether that gives the text."""
    definition = byte_bpe.read_definition(
        spark, f"file://{os.environ['TOKENIZER_DIR']}/{byte_bpe.RANK_FILE}")
    kept = ("doc_id", "lang", "source")
    decoded = byte_bpe.encode_and_decode(docs, definition, keep=(*kept, "text"))
    return decoded.select(*kept, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data root."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
