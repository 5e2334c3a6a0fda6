"""Quality scores from a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root is a rule: a conjunction of limits on statistics.  A logistic regression
with an L1 penalty weighs the rules and drops most of them.  What is left is
compiled into one column expression, so scoring runs without Python.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.tables import read_table

#: Labelled texts used for training at most; more labels are sampled by hash.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.001
GOOD_SCORE = 0.7


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.char_length(text), F.lit(1))
    spaces = F.regexp_count(text, F.lit(r"[ \t\n]+")) + 1
    lines = F.split(text, "\n")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    return {
        "characters": F.char_length(text).cast("double"),
        "word_length": size / spaces,
        "symbols": share("[#*$%&|<>!@=_{}]"),
        "capitals": share(r"\p{Lu}"),
        "digits": share("[0-9]"),
        "stops": share("[.,;:?]"),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "distinct_words": F.size(F.array_distinct(F.split(text, r"[ \n]"))) / spaces,
    }


class Limit(NamedTuple):
    """``statistic <= value``, or above it."""

    statistic: str
    value: float
    below: bool


Rule = tuple[Limit, ...]


class RuleModel(NamedTuple):
    """Rules with their weights, and the score's intercept."""

    rules: list[tuple[Rule, float]]
    intercept: float


def tree_rules(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The paths from the root to each other node of a fitted tree."""
    found = [path] if path else []
    if node.numDescendants():
        name, value = names[node.split().featureIndex()], node.split().threshold()
        found += tree_rules(node.leftChild(), names, (*path, Limit(name, value, True)))
        found += tree_rules(node.rightChild(), names, (*path, Limit(name, value, False)))
    return found


def holds(rule: Rule) -> Column:
    """Whether a row of statistics fulfils a rule, as 1.0 or 0.0."""
    met = F.lit(True)
    for name, value, below in rule:
        met = met & (F.col(name) <= value if below else F.col(name) > value)
    return met.cast("double")


def training_sample(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` rows of ``doc_id`` and a label, chosen by a hash of the
    id so that a rerun takes the same."""
    share = min(1.0, rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)


def train_rules(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn from ``doc_id, text`` and ``doc_id, quality`` (1 good, 0 bad).

    Rows with a null id or label are ignored.  If only one label occurs, or
    none, every text gets the same score.
    """
    labels = labels.where("doc_id is not null and quality is not null").select(
        "doc_id", F.col("quality").cast("double").alias("label"))
    chosen = F.broadcast(training_sample(labels))
    names = list(text_statistics(F.lit("")))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")
    rows = texts.select("label", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])
    rows = rows.repartition(4).cache()
    kinds = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        rows.unpersist()
        return RuleModel([], 10.0 if kinds.get(1.0) else -10.0 if kinds else 0.0)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, maxBins=64,
                                    featureSubsetStrategy="0.6").fit(
        rows.select("label", array_to_vector(F.array(*names)).alias("features")))
    rules = list(dict.fromkeys(rule for tree in forest.trees
                               for rule in tree_rules(tree._call_java("rootNode"), names)))
    fulfilled = rows.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features")).cache()
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                                maxIter=60).fit(fulfilled)
    fulfilled.unpersist()
    rows.unpersist()
    weights = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if abs(w) > 1e-6]
    return RuleModel(weights, float(fitted.intercept))


def score_expression(model: RuleModel) -> Column:
    """The probability of label 1, from columns named as the statistics."""
    total = F.lit(model.intercept)
    for rule, weight in model.rules:
        total = total + weight * holds(rule)
    return 1 / (1 + F.exp(-total))


def with_score(rows: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of all columns) and ``score`` of every row."""
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    stats = rows.select(row, *[c.alias(n) for n, c in text_statistics(F.col(text_col)).items()])
    return stats.select("row", score_expression(model).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``doc_id, text``,
    with rules learned from the labels that are not held out.  Empty and null
    texts get a score too; repeated rows are scored alike."""
    model = train_rules(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return with_score(docs.select("doc_id", "text"), model).select(
        F.col("row.doc_id").alias("doc_id"), is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def keep_good_texts(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The rows whose text scores at least ``GOOD_SCORE``, columns unchanged."""
    return with_score(docs, model).where(F.col("score") >= GOOD_SCORE).select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
