"""Main text extraction on hand-written pages, and the alignment against a plain table."""

import random
import time
import tracemalloc

import pytest
import re
from functools import lru_cache
from html import unescape

from ledgerflow.llm import main_text


def longest(a, b):
    @lru_cache(None)
    def size(i, j):
        if not i or not j:
            return 0
        return size(i - 1, j - 1) + 1 if a[i - 1] == b[j - 1] else max(size(i - 1, j), size(i, j - 1))
    return size(len(a), len(b))


@pytest.mark.parametrize("cells", [main_text.TABLE_CELLS, 4])
def test_common_lines_is_a_longest_common_subsequence(monkeypatch, cells):
    monkeypatch.setattr(main_text, "TABLE_CELLS", cells)
    random.seed(8)
    for _ in range(500):
        a, b = (random.choices("abcd", k=random.randint(0, 12)) for _ in range(2))
        found = [a[i] for i in sorted(main_text.common_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in found) and len(found) == longest(a, b)


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="home"><header>Site</header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad-slot">Buy</div>%s
<section id="comments"><article><p>Nice!</p></article></section><form>Name <input></form><footer>&copy; 2020</footer></body></html>"""


def test_article_page():
    article = '<article><header><h1>Ti &amp;\n tle</h1></header><p><b>One<br>two<p>Th<i>re</i>e &lt;b&gt; <!-- no --><p class="advert">Buy<p>\n</p>Four</article>'
    assert main_text.main_text(PAGE % article, []) == "Ti & tle\nOne two\nThree <b>\nFour"


def test_names_of_the_layout_do_not_drop_the_text():
    for page in ('<body class="single has-sidebar sidebar"><p>Text</p>', '<div class="content-with-sidebar"><p>Text</p></div>',
                 '<article class="post category-social social"><p>Text</p></article>', '<html id="menu"><main class="search"><p>Text</p></main>',
                 '<div class="layout sidebar"><div class="ad">Buy</div><article><p>Text</p><div class="share">Share</div></article></div><p>By</p>'):
        assert main_text.main_text(page, []).split("\n")[0] == "Text", page
        assert "Buy" not in main_text.main_text(page, []) and "Share" not in main_text.main_text(page, [])
    for page in ('<div class="sidebar"><article>Teaser</article></div>', '<div id="comment-list"><article>A much longer reply</article></div>',
                 '<div class="ad-slot">Buy</div>', '<div class="big site-footer">Imprint</div>', '<ul class="main-nav"><li>Home</ul>'):
        assert main_text.main_text(page + "<div>Some text</div>", []) == "Some text", page


def test_frame_without_markup_is_shared_by_neighbours(spark):
    pages = [(i, f"http://x.example/{i:03}", f"<div>Welcome to X</div><div>Story {i} begins</div><div>{'long ' * 20_000 if i == 3 else 'short'} {i}</div><div>All rights</div>")
             for i in range(40)]
    pages += [(50, None, None), (51, "", ""), (52, "http://alone.example/", "<p>Only</p>"), (52, "http://alone.example/", "<p>Only</p>")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    got = [tuple(r) for r in main_text.extract(table).collect()]
    assert len(got) == len(pages)
    want = {i: f"Story {i} begins\n{('long ' * 20_000).strip() if i == 3 else 'short'} {i}" for i in range(40)}
    assert {i: t for i, _, t in got} == want | {50: "", 51: "", 52: "Only"}
    assert main_text.extract(table.limit(0)).count() == 0


def test_copies_keep_their_text(spark):
    page = "<div>Welcome</div><div class='ad'>%s</div><div>Story %s</div>"
    pages = [("http://x.example/post", "a", 1), ("http://x.example/post?ref=x", "b", 1), ("http://x.example/post/?ref=y", "c", 1),
             ("http://x.example/mirror/post", "d", 1), ("http://x.example/zoo", "e", 2), ("http://x.example/zoo?ref=x", "f", 2),
             ("http://y.example/post", "g", 3), ("http://y.example/post?ref=x", "h", 3)]
    table = spark.createDataFrame([(i, url, page % (ad, story)) for i, (url, ad, story) in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract(table).collect()}
    assert got == {i: f"Story {story}" if story < 3 else "Welcome\nStory 3" for i, (_, _, story) in enumerate(pages)}


def test_job_returns_the_articles(spark, sf001):
    pages = {p.page_id: p for p in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = main_text.page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search("<article>(.*?)</article>", pages[r.page_id].html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", " ", article[1])) if article else []
        want = "\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))
        assert (r.text, r.n_chars) == (want, len(want))


def test_broken_and_very_long_pages_take_time_and_memory_in_proportion():
    begin = time.monotonic()
    assert main_text.main_text("<p>Text</p>" + "<a " * 100_000, []) == "Text"
    assert main_text.main_text("<div class='sidebar'>" * 20_000 + "<p>Text" + "</div></b>" * 20_000 + "<p>End", []) == "End"
    assert main_text.main_text("<i class=x>" * 20_000 + "Text" + "</p>" * 20_000, []) == "Text"
    tracemalloc.start()
    a, b = ([random.randrange(40_000) for _ in range(20_000)] for _ in range(2))
    found = main_text.common_lines(a + ["same"] * 9, b + ["same"] * 9)
    assert len(found) > 9 and tracemalloc.get_traced_memory()[1] < 40 << 20
    tracemalloc.stop()
    assert time.monotonic() - begin < 60
