"""Periodic runs against a search of every period."""

import random

from incident_analytics.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_text(draw):
    words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.choice([0, 1, 7, 40, 120]))]
    for _ in range(draw.randrange(4) if len(words) > 8 else 0):
        at = draw.randrange(len(words))
        period = 1 + draw.randrange(max(1, (len(words) - at) // 3))
        for i in range(at, min(len(words), at + period * draw.randrange(2, 9))):
            words[i] = words[at + (i - at) % period]
    return words


def test_runs_equal_a_search_of_every_period():
    draw, total = random.Random(3), 0
    for size in [1, 3, 40] * 40:
        texts = [looping_text(draw) for _ in range(size)]
        found = periodic_runs.find_runs(texts)
        assert found == [plain_runs(words) for words in texts]
        total += sum(map(len, found))
    assert total > 300


def test_runs_of_documents(spark, documents, texts, no_documents, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 500)
    found = {row.doc_id: row for row in periodic_runs.periodic_runs(documents).collect()}
    assert len(found) == len(texts) and periodic_runs.periodic_runs(documents).count() == documents.count()
    for i, text in texts:
        words = (text or "").encode().split()
        if len(words) < 3000:
            runs = plain_runs(words)
            inside = {at for start, length, period in runs for at in range(start + period, start + length)}
            assert [tuple(run) for run in found[i].runs] == runs and found[i].n_words == len(words)
            assert found[i].collapsed.encode() == b" ".join(w for at, w in enumerate(words) if at not in inside)
    assert (found[5].runs[0].length, found[5].collapsed) == (800, "same")
    assert periodic_runs.run_digests(no_documents).count() == 0
    # Of equally strong runs the first counts.
    tied = spark.createDataFrame([(1, "a b " * 5 + "c " + "d e f " * 5 + "g"), (None, "x " * 6)], "doc_id long, text string")
    best = {row.doc_id: row for row in periodic_runs.run_digests(tied).collect()}
    assert (best[1].n_runs, best[1].start, best[1].exponent_milli) == (2, 0, 5000) and best[None].length == 6
