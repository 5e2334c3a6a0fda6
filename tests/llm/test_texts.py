"""Operators on documents against plain Python versions of what they promise."""

import base64
import collections
import hashlib
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from incident_analytics.llm import (
    byte_bpe, decontaminate, line_rules, rule_ensemble, simhash, token_shards, toxicity, word_ids,
)

from .conftest import prose

FOLDER = os.environ["TOKENIZER_DIR"]


def by_id(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_byte_bpe_encodes_as_tiktoken_and_decodes(documents, texts, no_documents):
    path = f"{FOLDER}/{byte_bpe.RANK_FILE}"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    definition = byte_bpe.read_definition(documents.sparkSession, path)
    encoded = byte_bpe.encode_texts(documents, definition)
    ids = by_id(encoded)
    assert all(np.frombuffer(ids[i][0], "<u4").tolist() == plain.encode_ordinary(t or "") for i, t in texts)
    decoded = by_id(byte_bpe.decode_ids(encoded, definition))
    assert all(decoded[i][0] == (t or "").encode() for i, t in texts)
    assert byte_bpe.encode_texts(no_documents, definition).count() == 0
    assert [start for _, start, _ in byte_bpe.token_offsets(definition, "the 😀")][:2] == [0, 3]


def test_the_last_stage_restores_the_texts(spark):
    rows = [(1, "Ünï cödé  😀 I'll go"), (2, None), (3, "")]
    docs = spark.createDataFrame([(*row, "en", "a") for row in rows], "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.token_ids(spark, docs, "").collect()
    assert [r.restored for r in found] == [True] * 3 and sum(r.n_tokens > 0 for r in found) == 1


def test_encoding_and_decoding_in_one_pass(documents, no_documents):
    definition = byte_bpe.read_definition(documents.sparkSession, f"{FOLDER}/{byte_bpe.RANK_FILE}")
    apart = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, definition), definition, keep=("doc_id", "token_ids"))
    assert by_id(byte_bpe.encode_and_decode(documents, definition)) == by_id(apart)
    assert byte_bpe.encode_and_decode(no_documents, definition).count() == 0


def test_texts_are_encoded_a_few_at_a_time(texts, monkeypatch):
    monkeypatch.setattr(byte_bpe, "TEXT_AT_ONCE", 3000)
    column = pa.array([text for _, text in texts], pa.string())
    parts = list(byte_bpe.text_parts(column))
    assert pa.concat_arrays(parts).equals(column) and len(parts) > 5
    assert all(len(part) == 1 or sum(len((t or "").encode()) for t in part.to_pylist()) <= 3000 for part in parts)


def test_texts_with_markers_are_encoded_as_by_the_library():
    # Made up for the test: documents that quote a tokenizer's own markers.
    definition = open(f"{FOLDER}/{token_shards.TOKENIZER_FILE}").read()
    plain = Tokenizer.from_str(definition)
    found = ["see <|endoftext|> here", "<|startoftext|>", "A<|ENDOFTEXT|>b <|end", None, "plain text"]
    ids = [i.tolist() for i in token_shards.text_encoder(definition)(pa.array(found))]
    assert ids == [plain.encode(text or "", add_special_tokens=False).ids for text in found]
    assert 49407 in ids[0]


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42)
              for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(documents, texts, no_documents):
    prints = {i: fingerprint(t) for i, t in texts}
    group = dict(zip(prints, prints))
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = by_id(simhash.near_duplicate_groups(documents))
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicate_groups(documents).count() == documents.count()
    assert simhash.near_duplicate_groups(no_documents).count() == 0
    kept = simhash.one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_one_per_group_keeps_documents_that_share_an_id(spark):
    a, b, c, d = (prose(i, 80) for i in range(500, 504))
    rows = [(None, a), (None, b), (7, c), (7, d), (8, c), (None, d), (7, c), (None, a)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(row) for row in kept} == {(None, a), (None, b), (7, c), (7, d)} and len(kept) == 4


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_PART", 4)
    prints = [1 << a | 1 << b for a in range(12) for b in range(a)] + [-1, -2, 0x0F0F << 40]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in links.collect():
            root[a] = root[b] = min(root[a], root[b])
    assert len(set(root.values())) == 3


def test_rows_made_from_fingerprints_are_not_broadcast(spark):
    links = simhash.near_links(spark.range(9).withColumnRenamed("id", "fingerprint"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert len(links.collect()) > 0


def test_benchmark_phrases_equal_plain_search(spark, documents, texts, no_documents):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(
        {c: c + 32 for c in range(65, 91)}))
    long = words(texts[6][1])
    items = [(1, " ".join(long[500:540])), (12, " ".join(long[530:560]).upper()), (3, "Ünï cödé"), (4, None),
             (5, ""), (6, prose(99, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = collections.defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            phrases[tuple(found[i:i + 10])].add(str(item))
    expected = {}
    for i, text in texts:
        found, hit, held = words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for at in range(len(found) - size + 1):
                if ids := phrases.get(tuple(found[at:at + size])):
                    hit.update(range(at, at + size))
                    held |= ids
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        expected[i] = (len(found), len(hit), len(held), digest, bool(hit))
    assert by_id(decontaminate.benchmark_matches(documents, benchmark)) == expected
    assert sum(e[-1] for e in expected.values()) >= 2
    cleaned = decontaminate.remove_passages(documents, benchmark)
    assert cleaned.columns == documents.columns
    assert not any(m[-1] for m in by_id(decontaminate.benchmark_matches(cleaned, benchmark)).values())
    assert decontaminate.benchmark_matches(no_documents, benchmark).count() == 0
    assert not any(m[-1] for m in by_id(decontaminate.benchmark_matches(documents, benchmark.limit(0))).values())


def test_a_benchmark_searched_in_parts_gives_the_same(spark, documents, texts, monkeypatch):
    found = texts[6][1].split()
    items = [(i, " ".join(found[9 * i:9 * i + 25])) for i in range(60)]
    items += [(100, " ".join(found[3000:3400])), (None, prose(3, 60)), (101, None), (102, "one"), (102, "one")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert len(decontaminate.stored_phrases(benchmark, 10)) == 1
    whole = by_id(decontaminate.benchmark_matches(documents, benchmark))
    cleaned = by_id(decontaminate.remove_passages(documents, benchmark))
    assert whole[6][2] == 61 and whole[3][-1]
    monkeypatch.setattr(decontaminate, "PART_BYTES", 2_000)
    monkeypatch.setattr(decontaminate, "PIECE_WORDS", 7)
    assert len(decontaminate.stored_phrases(benchmark, 10)) > 3
    assert by_id(decontaminate.benchmark_matches(documents, benchmark)) == whole
    assert by_id(decontaminate.remove_passages(documents, benchmark)) == cleaned


def plain_statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), len(found) < 50 or 2 * len(repeated) > len(found))


def test_line_rules_equal_plain_counts(documents, texts, no_documents):
    found = by_id(line_rules.judge_documents(documents))
    assert {i: row[:-1] for i, row in found.items()} == {i: plain_statistics(t) for i, t in texts}
    assert all(row[-1] != row[-2] for row in found.values())
    assert line_rules.judge_documents(documents).count() == documents.count()
    assert line_rules.judge_documents(no_documents).count() == 0


def test_shared_lines_are_removed_but_copies_stay(spark):
    menu = "home about contact login"
    own = [f"{prose(i, 60)}" for i in range(100, 130)]
    rows = [(i, f"{menu}\n{text}") for i, text in enumerate(own)]
    rows += [(50 + i, own[0]) for i in range(40)]
    rows += [(200, "\n".join([menu] * 20))]
    docs = spark.createDataFrame([(i, t, "a", len(t)) for i, t in rows],
                                 "doc_id long, text string, source string, n_chars int")
    kept = {r.doc_id: r for r in line_rules.keep_good_documents(docs).collect()}
    assert set(kept) == {i for i, _ in rows} - {200}
    assert kept[3].text == own[3] and kept[3].n_chars == len(own[3]) and kept[60].text == own[0]


def test_long_menus_and_lines_beside_many_copies_are_shared(spark):
    menu = "\n".join(f"menu entry number {i}" for i in range(10))
    own = ["\n".join(prose(1000 + 3 * i + k, 20).replace("\n", " ") for k in range(3)) for i in range(60)]
    notice = "this notice stands on every page"
    other = [prose(2000 + i, 60) for i in range(200)]
    copied = prose(3000, 100).split()
    edited = [" ".join([*copied[:i % 100], f"edit{i}", *copied[i % 100 + 1:]]) for i in range(300)]
    rows = [(i, f"{menu}\n{text}", "menus") for i, text in enumerate(own)]
    rows += [(1000 + i, f"{notice}\n{text}", "copies") for i, text in enumerate(other)]
    rows += [(2000 + i, f"{notice}\n{prose(3001, 60)}", "copies") for i in range(1000)]
    rows += [(4000 + i, f"{notice}\nread on below\n{text}", "edits") for i, text in enumerate(edited)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_rules.keep_good_documents(docs).collect()}
    assert [kept[i] for i in range(60)] == own
    assert [kept[1000 + i] for i in range(200)] == other and kept[2500] == prose(3001, 60)
    assert all(kept[i] == text for i, text, source in rows if source == "edits")


def plain_verdicts(rows):
    """``kept`` of (id, text, host) rows without edited copies: lines that 20
    distinct texts of a host have go, with them texts that lose over 80%."""
    plain = lambda line: line.strip(" \t\v\f\r").lower()
    holders = collections.defaultdict(set)
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            holders[host, plain(line)].add(text)
    size = lambda text: len(re.sub(r"[\x20\x09-\x0D]", "", text))
    lost = {i: sum(size(line) for line in (text or "").split("\n") if len(holders[host, plain(line)]) >= 20)
            for i, text, host in rows}
    return {i: not plain_statistics(text)[-1] and lost[i] <= 0.8 * size(text or "") for i, text, _ in rows}


def test_thin_pages_under_a_long_menu_are_rejected(spark):
    menu = "\n".join(prose(5000 + i, 20).replace("\n", " ").strip() for i in range(10))
    own = lambda i, n: prose(6000 + i, n).replace("\n", " ")
    rows = [(i, f"{menu}\n{own(i, 20)}", "thin") for i in range(200)]
    rows += [(1000 + i, f"{menu}\n{own(i, 80)}", "full") for i in range(200)]
    rows += [(2000 + i, f"{menu}\n{own(i, 20)}", None) for i in range(19)]
    rows += [(3000 + i, "\r\n".join([menu.replace("\n", "\t\n"), own(i, 20)]), None if i % 2 else "other")
             for i in range(60)]
    rows += [(4000, None, "thin"), (4001, "", "thin"), (4002, menu, "thin"), (4003, own(1, 60), "thin")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in line_rules.judge_documents(docs).collect()}
    assert kept == plain_verdicts(rows)
    assert not any(kept[i] for i in range(200)) and all(kept[1000 + i] for i in range(200))


def test_edited_copies_keep_the_lines_they_have_in_common(spark):
    original = prose(7000, 180).split(" ")
    rows = []
    for i in range(400):
        edited, at = list(original), i % len(original)
        edited[at] = f"edit{i}" + "\n" * edited[at].count("\n")
        rows.append((i, " ".join(edited), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_rules.keep_good_documents(docs).collect()} == {i: t for i, t, _ in rows}


def test_documents_are_rejected_by_the_words_they_lose(spark):
    notice, padded = " ".join(f"w{i}" for i in range(100)), "home" + " " * 5000 + "about"
    quarter = " ".join(f"own{i:03}" for i in range(16))
    assert 0.24 < len(quarter.replace(" ", "")) / len(f"{notice}{quarter}".replace(" ", "")) < 0.26
    rows = [(i, f"{notice}\n{padded}\n{prose(i, 200)}") for i in range(30)]
    rows += [(50, f"{notice}\n{quarter}"), (51, f"{padded}\n{prose(51, 60)}"), (52, f"{notice}\nshort end")]
    docs = spark.createDataFrame([(*row, "a") for row in rows], "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in line_rules.judge_documents(docs).collect()}
    assert (kept.pop(52), set(kept.values())) == (False, {True})


def test_token_shards_read_back(documents, texts, no_documents, tmp_path):
    definition = open(f"{FOLDER}/{token_shards.TOKENIZER_FILE}").read()
    plain = Tokenizer.from_str(definition)
    shards = token_shards.write_shards(documents.dropDuplicates(["doc_id"]), definition, f"file://{tmp_path}/a")
    start, expected, everything = 0, {}, []
    for i, text in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        everything += ids
    assert by_id(token_shards.read_shards(shards)) == expected
    first = shards.orderBy("partition", "part").first()
    shard = token_shards.TokenShard(open(first.file.removeprefix("file://"), "rb").read())
    held = everything[:first.n_tokens]
    assert [shard.tokens[i] for i in range(0, len(held), 97)] == held[::97]
    assert shard.tokens.count(2) == held.count(2) and shard.tokens.find(2, 1) == held.index(2, held.index(2) + 1)
    empty = token_shards.write_shards(no_documents, definition, f"file://{tmp_path}/b")
    assert token_shards.read_shards(empty).count() == 0


def test_known_words_are_looked_up_faster_than_arrow_lists_them():
    texts = pa.array([[f"word{i}" for i in range(100_000)]])
    words = word_ids.WordIds(lambda word: int(word[4:]).to_bytes(4, "little"))
    assert np.array_equal(next(words.of_texts(texts)), np.arange(100_000))

    def seconds(run):
        start = time.process_time()
        run()
        return time.process_time() - start

    pairs = [(seconds(lambda: list(words.of_texts(texts))), seconds(texts.flatten().to_pylist)) for _ in range(7)]
    assert min(a for a, _ in pairs) < min(b for _, b in pairs)


def test_severity_is_learned_from_any_number_of_words(spark):
    # Made-up insults: 2,600 different words, each in four toxic texts.
    insults = [f"slur{i}" for i in range(2_600)]
    rows = [(i, prose(i, 30) + " " + " ".join(insults[i % 130 * 20:i % 130 * 20 + 20]), 1) for i in range(520)]
    rows += [(1000 + i, prose(1000 + i, 30), 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_severity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert {word.encode() for word in insults} <= set(model.weights)
    assert {r.doc_id: int(r.toxic) for r in toxicity.severity_of(docs, model).collect()} == {i: t for i, _, t in rows}


def test_ordinal_fit_is_the_most_likely_one():
    rows, grades = [[], [0], [0, 1], [1], [], [0], [1, 2], [2]] * 5, [0, 0, 1, 1, 0, 1, 2, 2] * 5
    weights, cuts = toxicity.fit_ordinal(rows, grades, 3)

    def loss(values):
        edges = [-np.inf, *values[3:], np.inf]
        below = lambda edge, scale: 1 / (1 + np.exp(scale - edge))
        scales = [sum(values[f] for f in row) for row in rows]
        return -sum(np.log(below(edges[g + 1], s) - below(edges[g], s)) for g, s in zip(grades, scales)) / len(
            rows) + 0.01 * np.dot(values[:3], values[:3]) / len(rows)

    best = np.array([*weights, *cuts])
    assert all(loss(best + step) >= loss(best) - 1e-5 for k in range(5) for step in 0.1 * np.array([1, -1])[:, None] * np.eye(5)[k])


def test_learned_scores_on_held_out_rows(spark):
    # Made-up labels: shouted texts are bad, insults are toxic.
    rows = [(i, prose(i, 80).upper() if i % 3 == 0 else prose(i, 80) + " you idiot clown" * (i % 5 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 > 0 and i % 5 == 0)) for i, _ in rows]
                                   + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in rule_ensemble.score_documents(docs, labels).collect()}
    held = [r for r in scored.values() if r.held_out and r.doc_id < 400]
    assert held and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    assert all(0 <= r.score <= 1 for r in scored.values()) and len(scored) == 402
    severity = {r.doc_id: r for r in toxicity.severity_of(docs, toxicity.train_severity(
        docs, labels.where("doc_id % 2 = 0"))).collect()}
    assert all(r.toxic == (i < 400 and i % 3 > 0 and i % 5 == 0) for i, r in severity.items())
    nothing = labels.limit(0)
    assert rule_ensemble.score_documents(docs, nothing).count() == 402
    assert not any(r.toxic for r in toxicity.severity_of(docs, toxicity.train_severity(docs, nothing)).collect())
