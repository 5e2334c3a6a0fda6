"""Removal of repeated strings against a count of every string."""

import collections
import random

import numpy as np
import pytest

from incident_analytics.llm import repeated_bytes

from .conftest import prose


def plain_removal(texts, length):
    """(bytes, removed spans, kept) of each text."""
    data = [(text or "").encode() for text in texts]
    count = collections.Counter(d[at:at + length] for d in data for at in range(len(d) - length + 1))
    for d in data:
        inside = np.zeros(len(d), bool)
        for at in range(len(d) - length + 1):
            if count[d[at:at + length]] > 1:
                inside[at:at + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))).tolist()
        yield list(zip(edges[::2], edges[1::2])), bytes(b for b, gone in zip(d, inside) if not gone)


def test_strings_are_compared_whole():
    draw = random.Random(4)
    for _ in range(60):
        length, letters = draw.choice([20, 40, 200]), draw.choice([1, 2, 4])
        data = bytes(draw.randrange(letters) for _ in range(draw.choice([length, length + 3, 900])))
        data += data[5:300] + data if draw.random() < 0.5 else b""
        starts = np.array([at for at in range(len(data) - length + 1) if draw.random() < 0.8 or not at])
        count = collections.Counter(data[at:at + length] for at in starts.tolist())
        found = repeated_bytes.repeated_strings(np.frombuffer(data, np.uint8), starts, length)
        assert found.tolist() == [count[data[at:at + length]] > 1 for at in starts.tolist()]


def test_stretches_hold_every_string_once(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "PIECE", 64)
    text = prose(7, 300).encode() * 2
    bucket_of = {}
    next_start = 0
    for bucket, first, size in zip(*repeated_bytes.stretches(text)):
        assert first == next_start
        next_start = first + size - 199
        for at in range(first, next_start):
            assert bucket_of.setdefault(text[at:at + 200], bucket) == bucket
    assert next_start == len(text) - 199


@pytest.mark.parametrize("limit", [2_000, 1])
def test_removal_equals_a_count_of_all_strings(spark, no_documents, monkeypatch, limit):
    monkeypatch.setattr(repeated_bytes, "BUCKET_STRETCHES", limit)
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 4_000)
    base, shared = prose(900, 120), prose(901, 45)
    texts = [None, "", "short", base, base, base.replace("stone", "Stöne", 1), base[:400] + "!" + base[401:],
             "x" * 450, "a" * 199, "a" * 199, *[f"{prose(i, 30)}{shared}{prose(i + 50, 30)}" for i in range(910, 925)],
             prose(940, 4_000), prose(941, 40) + "é" * 150 + "ü" + "é" * 150]
    docs = spark.createDataFrame([(i, text, 1, "clash") for i, text in enumerate(texts)],
                                 "doc_id long, text string, bucket int, spans string")
    found = {row.doc_id: row for row in repeated_bytes.remove_repeats(docs).collect()}
    for i, (spans, kept) in enumerate(plain_removal(texts, 200)):
        assert ([tuple(span) for span in found[i].removed], bytes(found[i].kept)) == (spans, kept), i
    assert sum(bool(row.removed) for row in found.values()) > 18
    digests = repeated_bytes.removal_digests(docs.union(docs.where("doc_id = 2"))).where("doc_id = 2").collect()
    assert [tuple(row)[1:4] for row in digests] == [(5, 0, 0)] * 2
    assert repeated_bytes.remove_repeats(no_documents).count() == 0
