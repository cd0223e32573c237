"""Main text of small invented pages."""

from __future__ import annotations

import time

import pytest

from collocate.llm.main_text import blocks, extract_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></ul></nav><!-- ad --><div class="ad">Buy</div><header class="top">Site</header>
<article><header><h1>A &amp; B</h1></header><p>One  <b>bold</b>
line<br>next&nbsp;line<p>Two<div class="share-bar share">Share</div><form>Mail</form><p>Same</p>
<section class="comments"><p>Nice!</p></section></article><aside>More</aside><footer>&copy; x</footer></body></html>"""


def kept(page):
    return [b.text for b in blocks(page) if b.main and not b.marked]


def test_article_blocks():
    assert kept(PAGE) == ["A & B", "One bold line next line", "Two", "Same"]


@pytest.mark.parametrize("page, want", [
    ("", []), ("<article>", []), ("<article>a < b</article>", ["a < b"]), ("<article>a<p><b>b<p>c</b>d", ["a", "b", "cd"]),
    ("<article><p>a</article>b", ["a"]), ("<article><script>x", []), ("<article>&lt;p&gt; &#233;", ["<p> é"]),
    ("<ARTICLE CLASS='x'><P>a<!-- b --> c", ["a c"])])
def test_broken_markup(page, want):
    assert kept(page) == want


@pytest.mark.parametrize("page", [
    *(f"<body class='{name}'><p>Menu<article><p>Text</article>"
      for name in ("right-sidebar", "has-sidebar", "sticky-header", "comments-open", "sidebar")),
    "<div class='page has-sidebar'><article class='has-banner'>Text</article></div>", "<main class=banner>Text</main>",
    "<form><main>Text</main></form>", "<main>Text<div class=comments-area><article class=comment>Nice!</article></div></main>"])
def test_layout_names_keep_the_article(page):
    assert kept(page) == ["Text"]


@pytest.mark.parametrize("part", ["<a ", "<a>", "<div>", "<b></i>", "<!", "<p <a '", "</p>"])
def test_malformed_pages_take_linear_time(part):
    start = time.perf_counter()
    list(blocks("<article>Text" + part * 100_000))
    assert time.perf_counter() - start < 20


def test_style_tree_judges_named_branches_of_articles(spark):
    page = "<article><p>As always.</p><div class=box><p>Read our terms</p></div><div class=story><p>Story {0}</p></div></article>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(12)]
    rows += [(20 + i, "http://b.example/", "<article><div class=x>Same</div></article>") for i in range(9)]
    rows += [(40, "http://c.example/", "<div class=widget><article>Text</article></div>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"As always.\nStory {i}" for i in range(12))
    assert all(got[20 + i] == "Same" for i in range(9)) and got[40] == "Text"


def test_style_tree_removes_repeated_branches(spark):
    page = "<div class=top>Welcome to us</div><div class=story><p>Story {0}</p></div><div class=end>All rights</div>"
    rows = [(i, f"http://Site.example/{i}", page.format(i)) for i in range(12)]
    rows += [(50, "http://other.example/", page.format(50)), (51, None, None), (52, "x", ""), (53, "http://site.example/a", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as site", "2 as text")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"Story {i}" for i in range(12))
    assert got[50] == "Welcome to us\nStory 50\nAll rights" and got[51] == got[52] == ""
    assert got[53] == "A & B\nOne bold line next line\nTwo\nSame"
    assert extract_main_text(pages.limit(0)).count() == 0
