"""Main text of invented web pages."""

from __future__ import annotations

import time
import tracemalloc

import pytest

from grandlivre.llm.main_text import main_texts, read_page, story

FRAME = '<div class="cookie-notice">We use cookies</div><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>'


def test_main_text(spark):
    article = f"""<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>{FRAME}<article><header><h1>A &amp; B</h1></header>
<p>One <b>bold</b>
 line<br>here<p>Two &lt;x&gt;<div class="share">Share this</div><section id="comments"><p>First!</p></section></article><aside>More</aside><form>Name <input></form><footer>(c)</footer></body></html>"""
    plain = "<html><body><div class=box><p>Only text</p>tail</div></body></html>"
    sites = [(k, f"http://site.example/{k}", f"<body><div class=top>Always the same words</div><div class=mid><p>Story {k} {'abc' * k}</p></div></body>") for k in range(10, 30)]
    rows = [(1, "http://a.example/x", article), (2, None, plain), (3, "nonsense", None), (None, "http://a.example/", ""), (2, None, plain), *sites]
    found = [(r["page_id"], r["text"], r["n_chars"]) for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert (1, "A & B\n\nOne bold line here\n\nTwo <x>", 34) in found
    assert found.count((2, "Only text\n\ntail", 15)) == 2 and (3, "", 0) in found and (None, "", 0) in found
    assert {text for k, text, _ in found if k and k >= 10} == {f"Story {k} {'abc' * k}" for k in range(10, 30)}


def test_names_alone_do_not_remove_the_article(spark):
    side = '<div class="sidebar"><p>Latest</p></div>'
    pages = [
        f'<body><div class="layout has-sidebar"><article><p>Short story</p></article>{side}</div><div>{"Elsewhere " * 9}</div></body>',
        f'<body><div class="share-wrap"><main><p>Short story</p></main>{side}</div></body>',
        f'<body><div class="with-comments"><p>Short story</p>{side}</div></body>',
        '<body><p>Short story</p><div class="related"><article>One</article><article>Two</article></div></body>',
    ]
    found = main_texts(spark.createDataFrame([(k, None, html) for k, html in enumerate(pages)], "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == dict.fromkeys(range(4), "Short story")


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


STORY = "<p>A long story that goes on.</p>" * 9
TEASER = "<article><h2>Another story</h2><p>Read it now.</p></article>"
TOLD = ["A long story that goes on."] * 9


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (f"<main><h1>Title</h1>{STORY}{TEASER}{TEASER}</main>", ["Title", *TOLD]),
        (f"<div>{STORY}</div>{TEASER}", TOLD),
        (f"<main><h1>Title</h1><article>{STORY}</article></main>", ["Title", *TOLD]),
        (f"<h1>Title</h1><div>Menu</div><article>{STORY}</article>", ["Title", *TOLD]),
        (f"<article><h1>Title</h1>{STORY}</article>{TEASER}", ["Title", *TOLD]),
        (f"<main><p>Oops.</p></main><div>{STORY}</div>", ["Oops.", *TOLD]),
        (f"<div class='share-wrap'>{STORY * 2}</div><article><p>One.</p></article>", TOLD * 2),
        ("<div class='ad'>Buy this and that now.</div><article><p>Short.</p></article>", ["Short."]),
        (TEASER * 3, ["Another story", "Read it now."] * 3),
        ("<p>Text <a href='x", ["Text"]),
        ("<p>1 < 2", ["1 < 2"]),
    ],
)
def test_the_story_stays_whatever_its_container(html, texts):
    assert story(read_page(html), set()) == texts


@pytest.mark.parametrize(
    "html",
    [
        "<p>x" + "<a " * 350_000,
        "<div>" * 50_000 + "x" + "</b>" * 50_000,
        '<div class="ad">' * 50_000 + "x",
        "<b>" * 50_000 + "<h2>x" * 50_000,
        "x" + "<a '" * 100_000 + ">" + '<i ">' * 50_000,
    ],
)
def test_broken_pages_take_little_time_and_memory(html):
    start = time.process_time()
    read_page(html)
    assert time.process_time() - start < 20
    tracemalloc.start()
    read_page(html[:200_000])
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
