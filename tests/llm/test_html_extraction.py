"""Main text of made-up pages: what near copies, shared headings and layout classes must not take away."""

import pytest

from starmart.llm import html_extraction


def _texts(spark, pages):
    rows = spark.createDataFrame([(i, url, page) for i, (url, page) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_extraction.extract_text(rows).orderBy("page_id").collect()]


@pytest.mark.parametrize("holder", ["<article>{}</article>", "<div class=story>{}</div>", "<main><div class=byline>By Ann</div><div>{}</div></main>"])
def test_near_copies_keep_the_text_they_share(spark, holder):
    page = "<body><div class=topbar>My site</div>" + holder + "<div class=bottom>All rights</div>"
    shared = "<h1>Flood</h1><p>The river rose.</p><p>Nobody was hurt.</p>"
    got = _texts(spark, [("http://a/1", page.format(shared)), ("http://a/2", page.format(shared + "<p>Updated at noon.</p>"))] * 2)
    first = ("By Ann\n" if "byline" in holder else "") + "Flood\nThe river rose.\nNobody was hurt."
    assert got[1] == got[3] == first + "\nUpdated at noon." and first in got[0]


def test_heading_of_all_articles_stays(spark):
    page = "<body><nav>menu</nav><article><section><h2>Summary</h2><p>Short {0}</p></section><section><h2>Text</h2><p>Long {0}</p></section></article>"
    assert _texts(spark, [(f"http://a/{i}", page.format(i)) for i in range(4)]) == [f"Summary\nShort {i}\nText\nLong {i}" for i in range(4)]


@pytest.mark.parametrize("start,end", [
    ('<body class="home no-sidebar"><div>', "</div>"), ('<main class="content with-sidebar">', "</main>"),
    ('<article class="post comments-open">', "</article>"), ('<div class="layout sidebar-left"><article>', "</article></div>")])
def test_layout_classes_hide_no_article(start, end):
    page = (f"<html>{start}<p>One of many words</p><div class='share-buttons'>Share</div><p>Two</p>{end}"
            "<div class=comments><article class=comment>Nice</article></div><div class=related-posts><article>Other</article></div>")
    assert html_extraction.main_text(page, None) == "One of many words\nTwo"


def test_no_pages_and_a_long_page(spark):
    assert _texts(spark, [("http://a/", "<article>" + "<p>word " * 50_000)])[0].count("word") == 50_000
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extraction.extract_text(none).count() == 0
