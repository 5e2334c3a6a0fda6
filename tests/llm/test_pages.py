"""Operators on web pages, made up for the tests."""

import base64
import gzip
import hashlib
import itertools
import random
import time

import pytest

from incident_analytics.llm import html_blocks, url_filter, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><!-- <p>no</p> --><article><h1>Title %d</h1>
<p>First <b>bo</b>ld &amp; plain\n text of the story number %d.<p>More of it follows here.<div class="ad">Buy now</div>
</article><div class="comments"><p>I liked it.</p></div><footer>&copy; us</footer><script>var a = "</p>";</script>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"https://www.site{i}.org/en/{i}", PAGE % (i, i)) for i in range(30)]
    rows += [(40, "http://a.com/x", rows[3][2]), (41, None, None), (42, "no scheme", ""), (43, "x://y\r\nz", "<p"),
             (44, "http://b.com", "<main>" + "<p>long text.</p>" * 5000)]
    return spark.createDataFrame([(*row, "clash", 1) for row in [*rows, rows[0]]],
                                 "page_id long, url string, html string, digest string, offset int")


def test_archives_read_back(pages, tmp_path):
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(pages, folder)
    found = warc.read_records(index).collect()
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert len(found) == pages.count()
    for r in found:
        payload = html[r.page_id]
        first = min(i for i, other in html.items() if other == payload)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert r.payload == (payload if first == r.page_id else None)
    one = index.where("page_id = 7").first()
    text = gzip.decompress(open(one.file.removeprefix("file://"), "rb").read())
    assert text.count(b"WARC/1.1\r\n") >= 1
    assert [r.page_id for r in warc.read_records(index.where("page_id = 7")).collect()] == [7]
    assert warc.read_records(warc.write_archives(pages.limit(0), folder + "2")).count() == 0


def test_reads_are_coalesced():
    places = [("a", 0, 10), ("a", 20, 10), ("a", 30 + warc.GAP_BYTES + 1, 5), ("b", 0, 5)]
    assert [len(group) for group in warc.coalesced_reads(places)] == [2, 1, 1]


def test_main_text_leaves_out_what_surrounds_it(pages):
    found = {r.page_id: r for r in html_blocks.extract_main_text(pages, html_blocks.train_on_pages(pages)).collect()}
    for i in range(30):
        assert found[i].text == f"Title {i} First bold & plain text of the story number {i}. More of it follows here."
        assert found[i].n_chars == len(found[i].text)
    assert found[41].text == found[42].text == ""
    assert html_blocks.extract_main_text(pages.limit(0), html_blocks.train_on_pages(pages.limit(0))).count() == 0


def test_only_long_pages_are_trained_on(spark):
    rows = [(i, "http://a.org", PAGE.replace("<article>", "<article>" + f"<p>Long part {i} of it.</p>" * 800) % (i, i))
            for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_blocks.extract_main_text(pages, html_blocks.train_on_pages(pages)).collect()
    assert all(r.text.count("Long part") == 800 and r.text.endswith("More of it follows here.") for r in found)


def test_a_slash_closes_no_html_element():
    page = '<div class="comments"><div class=x/>Anna</div><p>I drove over it today.</p></div><p>Text</p>'
    assert ["comments" in block.around for block in html_blocks.leaf_blocks(page)] == [True, True, False]
    drawn = "<p>a<svg><path d=x/><g/></svg>b<math/>c</p><div/>d"
    assert [block.text for block in html_blocks.leaf_blocks(drawn)] == ["a", "b", "c", "d"]


def test_parsing_time_grows_with_the_page():
    def seconds(count):
        start = time.process_time()
        assert len(html_blocks.leaf_blocks("<div class=a>x</b>" * count)) == count
        return time.process_time() - start

    seconds(1_000)
    assert seconds(40_000) < 30 * max(seconds(4_000), 0.01)


def test_viterbi_finds_the_best_of_all_labellings():
    draw = random.Random(8)
    for _ in range(40):
        blocks = [html_blocks.Block("x" * draw.randrange(1, 40), (f"n{draw.randrange(3)}",), 0.0)
                  for _ in range(draw.randrange(1, 8))]
        names = sorted({name for block in blocks for name in html_blocks.block_features(block)})
        model = html_blocks.BlockModel({name: draw.uniform(-1, 1) for name in names},
                                       tuple((draw.uniform(-2, 2), draw.uniform(-2, 2)) for _ in range(2)))

        def score(labels):
            own = sum(model.weights[name] for block, label in zip(blocks, labels) if label
                      for name in html_blocks.block_features(block))
            return own + sum(model.moves[a][b] for a, b in itertools.pairwise(labels))

        best = max(itertools.product((0, 1), repeat=len(blocks)), key=score)
        assert score(html_blocks.label_blocks(blocks, model)) == pytest.approx(score(best))


def test_a_head_ends_without_its_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><template><p>no</p></template>\n"
    for body in ("<body><p>Some text</p>", "<p>Some text</p></body>", "Some <b>text</b>", "Some text",
                 "<textarea>no</textarea>Some text", "</head><body>Some text", "<head><body>Some text"):
        assert [block.text for block in html_blocks.leaf_blocks(head + body)] == ["Some text"]
    assert html_blocks.leaf_blocks(head) == []


def test_urls(spark):
    urls = {"https://Sub.Example.ORG/en/12?x": ("sub.example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://a.com?q=/de/": ("a.com", "", None, "allow"),
            "http://x.casino.com/a": ("x.casino.com", "/a", None, "block"),
            "http://casinos-of-art.net/a": ("casinos-of-art.net", "/a", None, "allow"),
            "http://free.net/recipes": ("free.net", "/recipes", None, "allow"),
            "http://free.net/cheap-free": ("free.net", "/cheap-free", None, "block"),
            "http://free.net/free": ("free.net", "/free", None, "allow"),
            "http://a.example.net/search?q=porn": ("a.example.net", "/search", None, "block"),
            "http://a.example.net/search?q=online%20poker": ("a.example.net", "/search", None, "block"),
            "http://a.example.net/#casino": ("a.example.net", "/", None, "block"),
            "http://a.example.net/?a=1&ref=casino.example.net": ("a.example.net", "/", None, "allow"),
            "casino.example.net/poker": ("", "", None, "block"),
            "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)],
                                  "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
