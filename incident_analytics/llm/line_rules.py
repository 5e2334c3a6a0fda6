"""Quality rules for documents: word counts, repetition and shared lines.

Everything is a column expression, a grouped count or a join.  Beside limits
on single documents, lines that many documents of one host share (menus,
licences, notices) are removed, and documents that consist mostly of such
lines are rejected.

A line is shared if enough distinct documents of a host have it.  Copies must
not turn a document's lines into shared ones: equal texts count once, and
edited copies are told by the text outside their frequent lines.  Of the
documents that have a line, in the order of their text hashes, one counts if
most word triples of its other text occur in none before it.  Where copies
differ by single words, most triples of a changed line are still the old ones;
pages that only have a menu in common bring text of their own, however short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

BLANKS = " \t\n\x0b\x0c\r"

#: A line is shared if so many distinct documents of a host have it.
LINE_DOCUMENTS = 20
#: Word triples by which lines and texts are compared: those with the least
#: hashes.  A changed word changes three triples, too few to renew a line.
LINE_TRIPLES = 8
TEXT_TRIPLES = 32
#: Outside frequent lines, a document that is no edited copy has at least this
#: share of triples of its own.
MIN_OWN_SHARE = 0.7
#: Documents keep at least this share of their words' characters, or they are rejected.
MIN_KEPT_SHARE = 0.2


def words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                    lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def plain_line(line: Column) -> Column:
    """A line in lower case without ASCII white space around it."""
    return F.lower(F.trim(line, F.lit(BLANKS)))


def line_hash(line: Column) -> Column:
    return F.xxhash64(plain_line(line))


def sorted_windows(found: Column, size: int = 3) -> Column:
    """The hash and place of each window of ``size`` words, ordered by hash."""
    count = F.greatest(F.size(found) - (size - 1), F.lit(0))
    return F.sort_array(F.slice(F.transform(found, lambda _, i: F.struct(
        F.xxhash64(*[F.get(found, i + k) for k in range(size)]).alias("hash"), i.alias("at"))), 1, count))


def repeated_places(ordered: Column) -> Column:
    """Places, in order, of windows that occur twice or more among sorted ones.
    ``ordered`` must be a stored column: it is read once per window."""
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    repeated = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i + 1)) | same(
        w, F.get(ordered, i - 1)))
    return F.sort_array(F.transform(repeated, lambda w: w["at"]))


def covered_words(places: Column, size: int = 3) -> Column:
    """How many words the windows at sorted ``places`` cover together."""
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("total"))
    return F.aggregate(places, start, lambda seen, at: F.struct(
        at.alias("last"), (seen["total"] + F.least(F.lit(size), at - seen["last"])).alias("total")),
        lambda seen: seen["total"])


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, the counts of each row's whole text and
    ``base_failed``, whether it breaks the limits on single documents."""
    text = F.col("text")
    lines = lines_with_words(text)
    counted = docs.select(
        *keep, words(text).alias("words"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))
    counted = counted.select(*keep, F.size("words").cast("long").alias("n_words"),
                             F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                             "n_symbols", "n_dup_lines",
                             sorted_windows(F.col("words")).alias("windows"))
    counted = counted.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", covered_words(
        repeated_places(F.col("windows"))).cast("long").alias("n_repeat_words"))
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def word_characters(line: Column) -> Column:
    """How many characters of a line aren't ASCII white space."""
    return F.char_length(F.translate(line, BLANKS, ""))


def least(hashes: Column, count: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, count)


def lines_of_texts(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """``host, text_hash, line, triples``: each distinct line of each distinct
    text of a host, with the least hashes of three words in a row."""
    lines = F.array_distinct(F.transform(lines_with_words(F.col("text")), plain_line))
    found = docs.select(F.col(host_col).alias("host"), F.xxhash64("text").alias("text_hash"),
                        F.explode(lines).alias("plain"))
    found = found.select("host", "text_hash", F.xxhash64("plain").alias("line"), words(F.col("plain")).alias("words"))
    # The last two words of a line begin shorter windows, so every line has some.
    triples = F.transform("words", lambda word, i: F.hash(word, F.get("words", i + 1), F.get("words", i + 2)))
    return found.select("host", "text_hash", "line", least(triples, LINE_TRIPLES).alias("triples")).distinct()


def shared_lines(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """``host, line``: hashes of the lines that at least ``LINE_DOCUMENTS``
    distinct documents of a host share, edited copies counted once."""
    found = lines_of_texts(docs, host_col)
    frequent = found.groupBy("host", "line").count().where(F.col("count") >= LINE_DOCUMENTS).select(
        F.col("host").alias("_host"), F.col("line").alias("_line"))
    marked = found.join(frequent, (F.col("line") == F.col("_line"))
                        & F.col("host").eqNullSafe(F.col("_host")), "left")
    texts = marked.groupBy("host", "text_hash").agg(
        F.collect_list("_line").alias("lines"),
        F.flatten(F.collect_list(F.when(F.col("_line").isNull(), F.col("triples")))).alias("triples"))
    texts = texts.where(F.size("lines") > 0).select(
        "host", "text_hash", "lines", least(F.col("triples"), TEXT_TRIPLES).alias("triples"))
    held = texts.select("host", "text_hash", "triples", F.explode("lines").alias("line")).select(
        "host", "line", "text_hash", F.size("triples").alias("n_triples"),
        F.explode_outer("triples").alias("triple"))
    firsts = held.groupBy("host", "line", "triple").agg(
        F.min_by("n_triples", "text_hash").alias("n_triples"), F.min("text_hash").alias("text_hash"))
    own = firsts.groupBy("host", "line", "text_hash").agg(F.count("*").alias("own"),
                                                          F.max("n_triples").alias("n_triples"))
    counted = own.where(F.col("own") >= MIN_OWN_SHARE * F.col("n_triples")).groupBy("host", "line").count()
    return counted.where(F.col("count") >= LINE_DOCUMENTS).select("host", "line")


def removed_lines(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """``doc_id, text_hash, lines, removed_chars`` of the documents that have
    shared lines: the hashes of these lines and the characters of their words."""
    lines = F.transform(lines_with_words(F.col("text")), lambda line, i: F.struct(
        i.alias("at"), line_hash(line).alias("line"), word_characters(line).alias("n_chars")))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(host_col).alias("host"),
                        F.explode(lines).alias("found")).select("doc_id", "text_hash", "host", "found.*")
    shared = shared_lines(docs, host_col).withColumnRenamed("host", "shared_host")
    hit = found.join(shared.withColumnRenamed("line", "shared_line"), (
        F.col("line") == F.col("shared_line")) & F.col("host").eqNullSafe(F.col("shared_host")))
    # Repeated rows of a document give each of its lines several times.
    once = hit.select("doc_id", "text_hash", "at", "line", "n_chars").distinct()
    return once.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line").alias("lines"), F.sum("n_chars").alias("removed_chars"))


def _with_removed(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` (with ``doc_id`` and ``_text_hash``) beside what is removed."""
    removed = removed.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                             F.col("lines").alias("_lines"), F.col("removed_chars").alias("_removed"))
    return rows.join(removed, rows["doc_id"].eqNullSafe(F.col("_id"))
                     & (F.col("_text_hash") == F.col("_hash")), "left")


def _is_kept() -> Column:
    # One comparison of both sides of the join.  Catalyst would push a test of
    # base_failed alone below the stored columns and compute them per word.
    allowed = F.when(F.col("base_failed"), -1.0).otherwise((1 - MIN_KEPT_SHARE) * F.col("word_chars"))
    return F.coalesce(F.col("_removed"), F.lit(0)) <= allowed


def judge_documents(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """One row per row of ``doc_id, text`` and the host column: the counts of
    ``text_statistics`` and ``kept``.

    A document is kept if it passes the limits on single documents and keeps
    enough text without its shared lines.  Null texts have no words and fail.
    Null hosts form one host.  Every row counts as a document.
    """
    rows = text_statistics(docs.withColumn("_text_hash", F.xxhash64("text")), ("doc_id", "_text_hash"))
    columns = [c for c in rows.columns if c != "_text_hash"]
    return _with_removed(rows, removed_lines(docs, host_col)).select(*columns, _is_kept().alias("kept"))


def keep_good_documents(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their shared
    lines.  All columns stay; ``n_chars``, if there is one, follows the text."""
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row")
    rows = docs.select(row, "doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    judged = _with_removed(text_statistics(rows, ("_row", "doc_id", "_text_hash")),
                           removed_lines(docs, host_col)).where(_is_kept())
    text, lines = F.col("_row.text"), F.col("_lines")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(
        lines, line_hash(line))), "\n")
    text = F.when(lines.isNull(), text).otherwise(left)
    new = {"text": text, "n_chars": F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return judged.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in columns])


def run_document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document judged by the quality rules."""
    return judge_documents(read_table(spark, root, "documents"))
