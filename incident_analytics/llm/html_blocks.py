"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: stretches of text without a block tag inside.
Each block is described by its ancestors (tags, class and id words) and by its
text.  The model labels all blocks of a page together as main text or not,
since neighbours mostly share their label, and Viterbi decoding finds the best
labelling.

Training pages are labelled by their markup: what stands in ``article`` or
``main`` is main text, but for navigation, forms, notices, adverts, sidebars
and comments in it.  To learn more than one site's habits, each page is also
rebuilt with other containers and with further blocks of these kinds.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.tables import read_table

#: Pages used for training at most, chosen by a hash of their ids.
TRAINING_PAGES = 300
#: Blocks trained on from the beginning and from the end of a longer page, and
#: characters of a block that are kept for it; more tell the model nothing new.
TRAINING_BLOCKS, TRAINING_CHARACTERS = 100, 1_024

INLINE_TAGS = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark
q s samp small span strike strong sub sup time tt u var wbr""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
SILENT_TAGS = frozenset("head iframe noscript object script select style svg template textarea".split())
#: Only in these does a slash at the end of a tag close the element.
FOREIGN_TAGS = frozenset("svg math".split())
#: What can stand in a head; anything else ends it, as its end tag is optional.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: A new tag of these closes an open one of the same set.
SELF_CLOSING = (frozenset({"p"}), frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"tr"}),
                frozenset({"td", "th"}), frozenset({"option"}))
CONTAINERS = frozenset("article aside body div footer form header html main nav ol section table ul".split())

MAIN_TAGS = {"<article>", "<main>"}
#: Tags and names of what isn't main text wherever it stands.
OTHER_NAMES = frozenset("""<aside> <footer> <form> <header> <nav> ad ads advert advertisement banner
breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu
modal nav navbar navigation newsletter notice notices popup promo related reply replies responses
share sharing sidebar social sponsor sponsored subscribe widget""".split())
MAIN_CONTAINERS = ("<article>", "<main>", "content", "post", "entry", "story", "article", "main", "body")

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_WORD = re.compile("[a-z]+")


class Block(NamedTuple):
    """Text with references decoded and white space collapsed, the tags and
    names around it, and how much of it is link text."""

    text: str
    around: tuple[str, ...]
    linked: float


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order.  Unclosed and stray
    tags are tolerated."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    # How often each name and tag is open, so that deep nesting costs no more.
    open_names: dict[str, int] = {}
    linked, silent, in_link, foreign, at = 0, 0, 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(open_names), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(tag: str, within: frozenset[str] = frozenset()) -> None:
        nonlocal silent, in_link, foreign
        if f"<{tag}>" not in open_names:
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == tag:
                for name, names in stack[i:]:
                    silent -= name in SILENT_TAGS
                    in_link -= name == "a"
                    foreign -= name in FOREIGN_TAGS
                    for opened in (f"<{name}>", *names):
                        open_names[opened] -= 1
                        if not open_names[opened]:
                            del open_names[opened]
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    def leave_head(text: str, tag: str = "") -> None:
        while stack and stack[-1][0] == "head" and (text.strip() or tag and tag not in HEAD_TAGS):
            close("head")

    for found in MARKUP.finditer(page):
        leave_head(page[at:found.start()])
        if not silent and found.start() > at:
            parts.append(page[at:found.start()])
            linked += (found.start() - at) * (in_link > 0)
        at = found.end()
        tag = (found[3] or "").lower()
        leave_head("", "" if found[2] else tag or (found[1] or "").lower())
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            if tag == "br":
                parts.append("\n")
                continue
            end_block()
        if found[2]:
            close(tag, CONTAINERS if tag not in CONTAINERS else frozenset())
        elif tag not in VOID_TAGS and not (found[4].endswith("/") and (foreign or tag in FOREIGN_TAGS)):
            for alike in SELF_CLOSING:
                if tag in alike:
                    for other in alike:
                        close(other, CONTAINERS)
            names = tuple(word for m in NAMES.finditer(found[4]) for word in NAME_WORD.findall(
                html.unescape(m[1] or m[2] or m[3] or "").lower()))
            stack.append((tag, names))
            for opened in (f"<{tag}>", *names):
                open_names[opened] = open_names.get(opened, 0) + 1
            foreign += tag in FOREIGN_TAGS
            silent += tag in SILENT_TAGS
            in_link += tag == "a"
    leave_head(page[at:])
    if not silent:
        parts.append(page[at:])
    end_block()
    return blocks


def block_features(block: Block) -> list[str]:
    """Names of what holds for a block."""
    text = block.text
    told = ["other"] if OTHER_NAMES.intersection(block.around) else []
    return [*block.around, *told, f"length {min(len(text).bit_length(), 10)}",
            f"linked {round(block.linked * 3)}", f"ends {text[-1] in '.!?:;…'}",
            f"words {min(text.count(' ').bit_length(), 5)}"]


def markup_label(block: Block) -> int:
    """1 for main text by the page's own markup, else 0."""
    return int(bool(MAIN_TAGS & set(block.around)) and not OTHER_NAMES & set(block.around))


def training_pages(pages: list[list[Block]], seed: int = 5) -> list[tuple[list[Block], list[int]]]:
    """Labelled pages: each as it is and rebuilt with other containers and
    further blocks of every kind that isn't main text."""
    choose = random.Random(seed)
    texts = [block.text for page in pages for block in page] or [""]
    others = sorted(OTHER_NAMES)
    out = []
    for page in pages:
        labels = [markup_label(block) for block in page]
        out.append((page, labels))
        container = choose.choice(MAIN_CONTAINERS)
        blocks, kinds = [], []
        for block, label in zip(page, labels):
            around = tuple(container if name in MAIN_TAGS else name for name in block.around)
            if container[0] != "<":
                around = (*around, "<div>")
            blocks.append(block._replace(around=around))
            kinds.append(label)
            if choose.random() < 0.4:
                outer = around if label else ("<html>", "<body>")
                tag = choose.choice(("<div>", "<p>", "<section>", "<ul>"))
                name = choose.choice(others)
                for _ in range(choose.choice((1, 1, 2, 4))):
                    blocks.append(Block(choose.choice(texts), (*outer, tag, name), choose.choice((0.0, 0.0, 1.0))))
                    kinds.append(0)
        out.append((blocks, kinds))
    return out


class BlockModel(NamedTuple):
    """Weight of each feature for main text, and of a label's successor."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]


def _log_sum(a, b):
    return np.logaddexp(a, b)


def train_blocks(pages: list[tuple[list[Block], list[int]]], steps: int = 80, rate: float = 0.2,
                 penalty: float = 1e-4) -> BlockModel:
    """Fit the field by its likelihood: forward and backward sums over all
    pages at once give the expected labels, Adam takes the steps."""
    pages = [page for page in pages if page[0]]
    names: dict[str, int] = {}
    rows, columns, at = [], [], 0
    width = max((len(labels) for _, labels in pages), default=0)
    used = np.zeros((len(pages), width), bool)
    truth = np.zeros((len(pages), width), np.int64)
    for i, (blocks, labels) in enumerate(pages):
        used[i, :len(labels)], truth[i, :len(labels)] = True, labels
        for block in blocks:
            for feature in block_features(block):
                rows.append(at)
                columns.append(names.setdefault(feature, len(names)))
            at += 1
    if not names:
        return BlockModel({}, ((0.0, 0.0), (0.0, 0.0)))
    rows, columns = np.array(rows), np.array(columns)
    params = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    follows = used[:, 1:]
    seen = np.array([[(follows & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)]
                     for a in (0, 1)])
    for step in range(1, steps + 1):
        score = np.zeros((len(pages), width, 2))
        score[..., 1][used] = np.bincount(rows, params[columns], at)
        moves = params[-4:].reshape(2, 2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, width):
            into = [_log_sum(ahead[:, t - 1, 0] + moves[0, b], ahead[:, t - 1, 1] + moves[1, b]) for b in (0, 1)]
            ahead[:, t] = np.where(used[:, t, None], np.stack(into, 1) + score[:, t], ahead[:, t - 1])
        total = _log_sum(ahead[:, -1, 0], ahead[:, -1, 1])
        for t in range(width - 2, -1, -1):
            later = score[:, t + 1] + behind[:, t + 1]
            out = [_log_sum(moves[a, 0] + later[:, 0], moves[a, 1] + later[:, 1]) for a in (0, 1)]
            behind[:, t] = np.where(used[:, t + 1, None], np.stack(out, 1), 0)
        main = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None])
        wrong = (main - truth)[used]
        pair = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :]
                      - total[:, None, None, None])
        slope = np.concatenate([np.bincount(columns, wrong[rows], len(names)),
                                (pair[follows].sum(axis=0) - seen).ravel()]) / at + penalty * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    moves = params[-4:].reshape(2, 2).tolist()
    return BlockModel({name: float(params[i]) for name, i in names.items()}, tuple(map(tuple, moves)))


def label_blocks(blocks: list[Block], model: BlockModel) -> list[int]:
    """The most probable labels of a page's blocks (Viterbi)."""
    (stay0, to1), (to0, stay1) = model.moves
    best0, best1, back = 0.0, 0.0, []
    for i, block in enumerate(blocks):
        main = sum(model.weights.get(feature, 0.0) for feature in block_features(block))
        if not i:
            best0, best1 = 0.0, main
            continue
        from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1
        back.append((int(from0), int(from1)))
        best0, best1 = (max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1) + main)
    if not blocks:
        return []
    labels = [int(best1 > best0)]
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return labels[::-1]


def main_text(page: str | None, model: BlockModel) -> str:
    """The main blocks of a page, joined by spaces; empty for null."""
    blocks = leaf_blocks(page or "")
    return " ".join(block.text for block, label in zip(blocks, label_blocks(blocks, model)) if label)


def train_on_pages(pages: DataFrame, rows: int = TRAINING_PAGES) -> BlockModel:
    """Fit the model to a bounded sample of ``page_id, html``.  Pages of any
    length are trained on; of very long ones the blocks at both ends."""

    @F.arrow_udf("array<struct<text: string, around: array<string>, linked: double>>")
    def blocks(pages: pa.Array) -> pa.Array:
        found = []
        for page in pages:
            every = leaf_blocks(page.as_py() or "")
            if len(every) > 2 * TRAINING_BLOCKS:
                every = every[:TRAINING_BLOCKS] + every[-TRAINING_BLOCKS:]
            found.append([{"text": b.text[:TRAINING_CHARACTERS - 1] + b.text[-1], "around": list(b.around), "linked": b.linked}
                          if len(b.text) > TRAINING_CHARACTERS else b._asdict() | {"around": list(b.around)} for b in every])
        return pa.array(found, pa.list_(pa.struct([
            ("text", pa.string()), ("around", pa.list_(pa.string())), ("linked", pa.float64())])))

    share = min(1.0, rows / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = [[Block(b.text, tuple(b.around), b.linked) for b in row.blocks]
             for row in chosen.limit(2 * rows).select(blocks("html").alias("blocks")).collect()]
    return train_blocks(training_pages(found))


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``page_id, url, html``.
    Null and empty pages have an empty text; repeated rows stay."""
    shared = pages.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = BlockModel(*shared.value)
        for batch in batches:
            yield pa.array([main_text(page.as_py(), known) for page in batch], pa.string())

    return pages.select("page_id", "url", text("html").alias("text")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    return extract_main_text(pages, train_on_pages(pages))
