"""Severity of toxic language by ordinal regression.

Severity grades are ordered: none, some, much.  One weight per word moves a
text along a single scale, and increasing thresholds cut the scale into grades
(a cumulative-link model with a logistic link).  The result is the expected
grade.

Labels say only whether a text is toxic.  So the words that mark toxic texts
are found first, and toxic texts are graded by how many of them they have.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.decontaminate import words_of
from incident_analytics.llm.rule_ensemble import training_sample
from incident_analytics.llm.tables import read_table

TRAINING_ROWS = 20_000
#: In how many toxic texts of the sample a word must occur to be weighed.
MIN_TOXIC_TEXTS = 3
#: A toxic text with at least so many distinct marked words has grade 2.
MUCH_WORDS = 4
#: Expected severity from which a text counts as toxic.
TOXIC_SEVERITY = 0.5


class SeverityModel(NamedTuple):
    weights: dict[bytes, float]
    thresholds: tuple[float, ...]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def expected_grade(scale, thresholds):
    """The mean grade at places on the scale: the sum over thresholds of the
    probability to lie above them."""
    return sum(_sigmoid(scale - t) for t in thresholds)


def fit_ordinal(rows: list[list[int]], grades: list[int], features: int, n_grades: int = 3,
                penalty: float = 0.02, steps: int = 400, rate: float = 0.3):
    """(weights, thresholds) for texts given as lists of features present.

    Gradient steps with Adam on the likelihood of the grades.  The gaps
    between thresholds are exponentials, which keeps them in order.
    """
    sizes = [len(row) for row in rows]
    row_of = np.repeat(np.arange(len(rows)), sizes)
    feature = np.fromiter((f for row in rows for f in row), np.int64, sum(sizes))
    grade = np.array(grades)
    params = np.concatenate([np.zeros(features), [2.0], np.full(n_grades - 2, 0.5)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps = np.exp(params[features + 1:])
        cuts = params[features] + np.concatenate([[0], np.cumsum(gaps)])
        scale = np.bincount(row_of, params[feature], len(rows))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = _sigmoid(edges[grade] - scale), _sigmoid(edges[grade + 1] - scale)
        share = np.maximum(high - low, 1e-9)
        by_low, by_high = low * (1 - low) / share, high * (1 - high) / share
        by_scale = (by_high - by_low) / len(rows)
        by_cut = np.array([(by_low * (grade == k + 1)).sum() - (by_high * (grade == k)).sum()
                           for k in range(n_grades - 1)]) / len(rows)
        slope = np.concatenate([
            np.bincount(feature, by_scale[row_of], features) + penalty / len(rows) * params[:features],
            [by_cut.sum()], [gap * by_cut[k + 1:].sum() for k, gap in enumerate(gaps)]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = params[features] + np.concatenate([[0], np.cumsum(np.exp(params[features + 1:]))])
    return params[:features], tuple(cuts.tolist())


def train_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn from ``doc_id, text`` and ``doc_id, toxic`` (1 toxic, 0 not).

    Spark counts in how many toxic and other texts each word occurs; only
    words that occur mostly in toxic texts reach the driver, with one short row
    per text of the sample.  Rows with a null id or
    label are ignored; without toxic texts nothing is toxic.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = F.broadcast(training_sample(labels, TRAINING_ROWS))
    word = F.array_distinct(F.filter(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
                                     lambda w: w != ""))
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select(
        F.monotonically_increasing_id().alias("row"), "toxic", word.alias("words")).repartition(8).cache()
    totals = texts.agg(F.count("*"), F.sum("toxic")).first()
    n_toxic = totals[1] or 0
    ratio = (F.col("toxic_texts") + 0.5) / (F.col("texts") - F.col("toxic_texts") + 0.5)
    marked = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic_texts")).where(
        (F.col("toxic_texts") >= MIN_TOXIC_TEXTS)
        & (ratio > 3 * (n_toxic + 0.5) / (totals[0] - n_toxic + 0.5)))
    words = [row.word for row in marked.select("word").orderBy("word").collect()]
    if not words:
        texts.unpersist()
        return SeverityModel({}, (10.0, 11.0))
    place = {w: i for i, w in enumerate(words)}
    held = texts.select("row", F.explode("words").alias("word")).join(marked.select("word"), "word")
    found = {row.row: row.words for row in held.groupBy("row").agg(
        F.sort_array(F.collect_list("word")).alias("words")).collect()}
    rows = texts.select("row", "toxic").orderBy("row").collect()
    texts.unpersist()
    present = [[place[w] for w in found.get(row.row, ())] for row in rows]
    strong = {i for i, count in enumerate(np.bincount(
        [i for row, held in zip(rows, present) if row.toxic for i in held], minlength=len(words)))
        if count >= 0.05 * n_toxic}
    grades = [0 if not row.toxic else 1 + (len(strong & set(held)) >= MUCH_WORDS)
              for row, held in zip(rows, present)]
    weights, thresholds = fit_ordinal(present, grades, len(words))
    return SeverityModel({w.encode(): float(x) for w, x in zip(words, weights)}, thresholds)


def severity_of(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, severity`` (0 to 2) and ``toxic`` of every row of ``doc_id,
    text``.  Each distinct word of the whole text counts once; null and empty
    texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        known = weights.keys()
        for batch in batches:
            scale = np.array([sum(weights[w] for w in known & set(words_of(text)))
                              for text in batch["text"].to_pylist()], float)
            severity = expected_grade(scale, thresholds)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(severity), pa.array(severity >= TOXIC_SEVERITY)],
                ["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        grade, "doc_id long, severity double, toxic boolean")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected severity of toxic language."""
    docs = read_table(spark, root, "documents")
    return severity_of(docs, train_severity(docs, read_table(spark, root, "labels")))
