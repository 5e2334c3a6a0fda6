"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a stretch of words in which each word equals the one a period later,
and which can't be extended.  Looping generators, pasted blocks and listings
leave such runs in a text.

The words of many texts are compressed together by Re-Pair: in rounds, pairs
of neighbouring symbols that occur repeatedly become new symbols.  A run lies
within some symbol of the resulting grammar and crosses the boundary between
the symbol's two parts, or it crosses a boundary between the symbols that are
left at the top.  So runs are sought only at boundaries, once for each symbol,
and carried over to every place that the symbol stands for.  At least half of
a run lies on one side of the boundary and holds two periods there, which
yields the periods to try.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words compressed together, but for longer texts, which stay whole.
WORDS_AT_ONCE = 300_000
#: Pairs of places compared at a time.
PAIRS_AT_ONCE = 2_000_000

RUNS = "array<struct<start: long, length: long, period: long>>"


class Boundaries(NamedTuple):
    """Places ``at`` between two parts that together span ``low`` to ``high``."""

    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _ordered_before(keys):
    """The place before each one that has an equal key, or -1."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    before = np.full(len(keys), -1)
    before[order[1:][same]] = order[:-1][same]
    return before


def may_have_runs(words, text_of):
    """The numbers of the texts that can have a run.

    All pairs of words in a run but those of its first period occurred one
    period before, so a text without such a stretch of pairs has no run.
    """
    pairs = words[:-1] * (words.max(initial=0) + 1) + words[1:]
    before = _ordered_before(pairs)
    seen = (before >= 0) & (text_of[1:] == text_of[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], seen.view(np.int8), [0]])))
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.zeros(0, np.int64)
    gaps = np.where(seen, np.arange(len(pairs)) - before, len(pairs))
    least = np.minimum.reduceat(gaps, begin)
    enough = (end - begin >= MIN_WORDS - 2) & ((MIN_PERIODS - 1) * least <= end - begin + 1)
    return np.unique(text_of[begin[enough]])


def _dense(keys):
    """Numbers from 0 on, equal for equal keys."""
    return np.unique(keys, return_inverse=True)[1]


class Repeats:
    """How far two places of the same text agree.  ``levels[k]`` numbers the
    stretches of ``2 ** k`` words; those that a text's end cuts are unique."""

    def __init__(self, words, ends):
        size = len(words)
        self.levels = [np.append(words, -1 - size)]
        left, length = ends - np.arange(size), 1
        while True:
            level, whole = self.levels[-1], np.flatnonzero(left >= 2 * length)
            both = level[whole] * size + level[whole + length]
            named = _dense(both)
            if not len(whole) or named.max() + 1 == len(whole):
                break
            following = -1 - np.arange(size + 1)
            following[whole] = named
            self.levels.append(following)
            length *= 2

    def ahead(self, a, b):
        """How many words from ``a`` and ``b`` on are equal."""
        a, b, start = a.copy(), b.copy(), a
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            # The longest stretches may follow one another.
            while (step := (level[a] == level[b]) << k).any():
                a += step
                b += step
                if k < len(self.levels) - 1:
                    break
        return a - start

    def behind(self, a, b):
        """How many words before ``a`` and ``b`` are equal."""
        a, b, start = a.copy(), b.copy(), a
        for k in range(len(self.levels) - 1, -1, -1):
            level, length = self.levels[k], 1 << k
            while (step := ((level[a - length] == level[b - length]) & (a >= length)) << k).any():
                a -= step
                b -= step
                if k < len(self.levels) - 1:
                    break
        return start - a


def compressed(words, text_of):
    """(boundaries of symbols, places of each symbol, boundaries at the top).

    In each round a pair is replaced where it is more frequent than the pairs
    that overlap it.  Of a symbol the first place gives the boundary; its
    other places are listed as (symbol, how far from the first).
    """
    symbols, at, length = words.copy(), np.arange(len(words)), np.ones(len(words), np.int64)
    text, named = text_of, int(words.max(initial=0)) + 1
    parts, copies, first_symbol = [], [], 0
    while len(symbols) > 1:
        pairs = symbols[:-1] * named + symbols[1:]
        pairs[text[1:] != text[:-1]] = -1
        _, kind, count = np.unique(pairs, return_inverse=True, return_counts=True)
        often = np.where(pairs >= 0, count[kind], 0)
        if often.max() < 2:
            break
        # Equally frequent pairs are ranked by a scrambled number, so that not
        # only one of a long chain of them wins.
        rank = np.where(often > 1, often * len(symbols) + kind * 0x9E3779B1 % len(symbols), 0)
        rank = rank * (len(symbols) + 1) + kind * (often > 1)
        turn = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
        group = np.repeat(np.arange(len(turn)), np.diff(np.append(turn, len(rank))))
        top = np.concatenate([[0], rank[turn], [0]])
        wins = (top[1:-1] > top[:-2]) & (top[1:-1] > top[2:])
        chosen = np.flatnonzero(wins[group] & ((np.arange(len(rank)) - turn[group]) % 2 == 0))
        _, first, new = np.unique(kind[chosen], return_index=True, return_inverse=True)
        start, whole = at[chosen], length[chosen] + length[chosen + 1]
        parts.append((start[first], at[chosen + 1][first], start[first] + whole[first]))
        copies.append((new + first_symbol, start - start[first][new]))
        first_symbol += len(first)
        symbols[chosen], length[chosen] = named + new, whole
        named += len(first)
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, at, length, text = symbols[kept], at[kept], length[kept], text[kept]
        symbols = _dense(symbols)
        named = int(symbols.max()) + 1
    joint = lambda lists, width: [np.concatenate(c) for c in zip(*lists)] if lists else [np.zeros(0, np.int64)] * width
    low, middle, high = joint(parts, 3)
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    begin = np.searchsorted(text_of, text[inner], "left")
    end = np.searchsorted(text_of, text[inner], "right")
    return Boundaries(middle, low, high), joint(copies, 2), Boundaries(at[inner], begin, end)


def _periods(bounds: Boundaries, words, repeats: Repeats) -> Iterator[tuple[np.ndarray, ...]]:
    """(number of the boundary, period, place) wherever a run may cross a
    boundary; the place and the one a period later lie in the run.  Short periods
    are told by single words, longer ones by four words that recur."""
    longest = (bounds.high - bounds.low) // MIN_PERIODS
    number = np.arange(len(bounds.at))
    padded = np.append(words, -1)
    for period in (1, 2, 3):
        fits = number[longest >= period]
        at = bounds.at[fits]
        after = padded[at] == padded[np.minimum(at + period, len(words))]
        before = (at > period) & (padded[at - 1] == padded[at - 1 - period])
        for some, place in ((after, at), (before, at - period)):
            yield fits[some], np.full(some.sum(), period), place[some]
    if len(repeats.levels) < 3:
        return
    fours, size = repeats.levels[2][:-1], len(words) + 1
    sorted_keys = np.sort(fours[fours >= 0] * size + np.flatnonzero(fours >= 0))
    for ahead in (True, False):
        place = bounds.at if ahead else bounds.at - 4
        fits = number[(longest >= 4) & (place >= 0) & (place < len(words))]
        fits = fits[fours[place[fits]] >= 0]
        key = fours[place[fits]] * size + place[fits]
        if ahead:
            begin = np.searchsorted(sorted_keys, key + 4)
            end = np.searchsorted(sorted_keys, key + np.minimum(longest[fits], size - 1 - place[fits]), "right")
        else:
            begin = np.searchsorted(sorted_keys, key - np.minimum(longest[fits], place[fits]))
            end = np.searchsorted(sorted_keys, key - 4, "right")
        count = np.maximum(end - begin, 0)
        total = np.concatenate([[0], np.cumsum(count)])
        start = 0
        while start < len(fits):
            stop = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS_AT_ONCE, "right")) - 1)
            some = count[start:stop]
            of = np.repeat(np.arange(start, stop), some)
            other = np.arange(some.sum()) - np.repeat(total[start:stop] - total[start], some) + begin[of]
            period = np.abs(sorted_keys[other] - key[of])
            yield fits[of], period, bounds.at[fits[of]] - (0 if ahead else period)
            start = stop


def _runs_at(at, period, repeats: Repeats):
    """(start, end) of the stretch with each period around each place."""
    return at - repeats.behind(at, at + period), at + period + repeats.ahead(at, at + period)


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text by start, then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    ids, used = [], 0
    for words in texts:
        last = dict(zip(words, range(used, used + len(words))))
        ids.append(np.fromiter(map(last.__getitem__, words), np.int64, len(words)))
        used += len(words)
    sizes = np.array([len(words) for words in texts], np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    words = np.concatenate([*ids, np.zeros(0, np.int64)])
    chosen = may_have_runs(words, text_of)
    if not len(chosen):
        return found
    keep = np.isin(text_of, chosen)
    words, text_of = _dense(words[keep]), text_of[keep]
    begins = np.searchsorted(text_of, chosen)
    ends = np.searchsorted(text_of, text_of, "right")
    repeats = Repeats(words, ends)
    inner, (symbol, shift), outer = compressed(words, text_of)
    runs = []
    for bounds, carried in ((inner, True), (outer, False)):
        for number, period, at in _periods(bounds, words, repeats):
            start, end = _runs_at(at, period, repeats)
            least = np.maximum(MIN_WORDS, MIN_PERIODS * period)
            at = np.maximum(start, bounds.low[number])
            held = np.minimum(end, bounds.high[number]) - at >= least
            number, period, at = number[held], period[held], at[held]
            if carried and len(number):
                order = np.argsort(symbol, kind="stable")
                first = np.searchsorted(symbol[order], number)
                count = np.searchsorted(symbol[order], number, "right") - first
                of = np.repeat(np.arange(len(number)), count)
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[of]
                at, period = at[of] + shift[order[place]], period[of]
                start, end = _runs_at(at, period, repeats)
            else:
                start, end = start[held], end[held]
            runs.append(np.unique(np.stack([start, end, period], 1), axis=0))
    every = np.unique(np.concatenate(runs), axis=0)
    # A stretch also has the multiples of its period; the smallest comes first.
    smallest = np.ones(len(every), bool)
    smallest[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
    for start, end, period in every[smallest].tolist():
        text = int(text_of[start])
        offset = int(begins[np.searchsorted(chosen, text)])
        found[text].append((start - offset, end - start, period))
    return [sorted(of_text, key=lambda run: (run[0], run[2])) for of_text in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, with only the first period of each run."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join([w for w, inside in zip(words, np.cumsum(dropped).tolist()) if not inside])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``doc_id, text``: ``doc_id, n_words, runs`` (start,
    length and period in words) and ``collapsed``, the text with each run cut
    to its first period and single blanks between words.

    Words are parted by ASCII white space.  Null and empty texts have no words
    and no runs; repeated rows are returned as often as they occur.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size = 0, 0
            texts: list[list[bytes]] = []
            for end, text in enumerate(batch["text"], 1):
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or end == len(batch):
                    runs = find_runs(texts)
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"][start:end], pa.array([len(words) for words in texts], pa.int64()),
                        pa.array([[dict(zip(("start", "length", "period"), run)) for run in of_text]
                                  for of_text in runs], pa.list_(pa.struct(
                                      [(name, pa.int64()) for name in ("start", "length", "period")]))),
                        pa.array([collapsed(words, found) for words, found in zip(texts, runs)],
                                 pa.binary()).cast(pa.string())],
                        ["doc_id", "n_words", "runs", "collapsed"])
                    start, size, texts = end, 0, []

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with most periods; the first of equals, null without runs."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one with its exponent in
    thousandths, and SHA-256 digests of all runs (a line ``start,length,period``
    each) and of the collapsed text."""
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(
        ",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    best = F.col("best")
    return periodic_runs(docs).withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
