"""Main text of made-up pages, and of the given ones against a direct reading of their article element."""

from __future__ import annotations

import os
import re
import time
from html import unescape

from kestrel.llm.pages import extract_main_text, main_text, page_texts
from tests.conftest import data_dir

STORY = "This is the first part of a story that was told in the town, and it is long enough to be sure of."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
    <header><a href="/">Home of the news and of all that is in it for you and for me</a></header>
    <div id="cookie-notice">We use cookies and that is what the law wants us to say to you.</div>
    <article><header><h1>A &amp; B</h1></header><p>{STORY}<br>It&nbsp;goes   on.<p>Short.</p>
    <div class="share"><a href="x">Tweet</a></div><div class=ad>Buy this now.</div>
    <blockquote>He said &quot;no&quot; &lt;b&gt; <b>bold</b></blockquote>
    <section class="comments"><p>{STORY}</p></section></article>
    <aside>{STORY}</aside><form>Your name <input></form><footer>&copy; {STORY}</footer></body></html>"""
    assert main_text(page) == f'A & B\n\n{STORY} It goes on.\n\nShort.\n\nHe said "no" <b> bold'


def test_blocks_without_an_article_element():
    page = f"""<div><a href=1>One</a> <a href=2>Two</a></div><h2>Title</h2><div>{STORY}</div><div>Fine.</div><div>{STORY}</div>
    <div><a href=3>More stories from all over the world and the rest of it</a></div><div>Contact us</div>"""
    assert main_text(page) == f"Title\n\n{STORY}\n\nFine.\n\n{STORY}"


def test_names_of_wrappers_do_not_hide_the_article():
    beside = f'<div class="sidebar"><p>{STORY}</p></div><div id="comments"><article>{STORY} {STORY}</article><article>{STORY}</article></div>'
    for names in (
        "layout has-sidebar", "content no-sidebar", "elementor-widget elementor-widget-text-editor", "post comments-open", "sidebar-layout", "widget"
    ):
        for element in ("article", "main", "div"):
            text = f"<{element}><h1>Title</h1><p>{STORY}</p><p>{STORY}</p></{element}>"
            assert main_text(f'<div class="{names}">{text}</div>{beside}') == f"Title\n\n{STORY}\n\n{STORY}", (names, element)
    assert main_text(f'<div class="sidebar"><main><p>Short.</p></main></div><div class="cookies">{STORY}</div>') == "Short."


def test_a_teaser_element_is_not_the_article():
    story = f"<h1>Title</h1><p>{STORY}</p><p>{STORY}</p><p>{STORY}</p>"
    teaser = '<article><a href="2">Next</a></article>'
    assert main_text(f"<div>{story}</div>{teaser}") == f"Title\n\n{STORY}\n\n{STORY}\n\n{STORY}"
    assert main_text(f"<div>{story}</div><article><p>{STORY}</p></article>").startswith(f"Title\n\n{STORY}\n\n{STORY}\n\n{STORY}")


def test_a_form_around_the_page_does_not_hide_it():
    search = "<form>Search all of the pages that we have for you here in the archive <input></form>"
    page = '<form action="page.aspx"><div><a href=1>One</a></div><div><h1>Title</h1><p>%s</p></div></form>' % STORY
    assert main_text(page) == f"Title\n\n{STORY}"
    assert main_text(f"{search}<div><p>{STORY}</p><p>{STORY}</p></div>") == f"{STORY}\n\n{STORY}"


def test_links_inside_the_article_stay():
    page = f'<article><h1><a href="/self">The title</a></h1><p>{STORY}</p><p><a href="x">{STORY}</a></p></article>'
    assert main_text(page) == f"The title\n\n{STORY}\n\n{STORY}"


def test_languages_without_listed_stop_words():
    stories = (
        "Wczoraj wieczorem mieszkańcy miasta spotkali się przed ratuszem, aby wspólnie obejrzeć pokaz sztucznych ogni nad rzeką.",
        "Вчера вечером жители города собрались перед ратушей, чтобы вместе посмотреть праздничный салют над рекой.",
        "I går kväll samlades stadens invånare framför rådhuset för att tillsammans titta på fyrverkerier över floden.",
        "昨日の夜、町の人々は市役所の前に集まり、川の上に打ち上げられた花火を一緒に眺めました。",
    )
    for story in stories:
        menu = '<div><a href="1">AAA</a> <a href="2">BBB</a></div>'
        assert main_text(f"{menu}<div>{story}</div><div>{story}</div>{menu}") == f"{story}\n\n{story}"


def test_odd_pages():
    assert [main_text(p) for p in (None, "", "  ", "<p", "<!-- x", "<script>x", "<p></p>")] == [""] * 7
    assert main_text("just text, 1 < 2 &amp 3") == "just text, 1 < 2 & 3"
    assert main_text(f"<article><p>{STORY}</p><p>cut o") == f"{STORY}\n\ncut o"
    began = time.time()
    for part in ("<", "<a '", '<div class="', "<p>a", "&", "<!--", "<b x=\"' ", "<div>"):
        main_text(part * 20000)
    assert time.time() - began < 20


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "u"), (1, "<p>Hi", "v")], "page_id long, html string, links string")
    assert sorted(tuple(r) for r in extract_main_text(pages).collect()) == [(1, "", "u"), (1, "Hi", "v")]


def test_query_over_the_pages(spark):
    folder = data_dir("sf0.01")
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|<footer|$)", pages[r.page_id].html or "", re.DOTALL)
        parts = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<[^>]*$", "", re.sub("<br>", " ", article[1]))) if article else []
        want = [" ".join(unescape(p).split()) for p in parts]
        assert r.text == "\n\n".join(p for p in want if p) and r.n_chars == len(r.text) and r.url == pages[r.page_id].url
