"""Main text of pages. All pages and texts here are made up."""

from __future__ import annotations

import os
import re
import html as H

import numpy as np

from racelake.llm import pages as P

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">One</a></li><li><a>Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept</button></div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 text&nbsp;here.<br>More.<p>Second</p><div class="ad">Buy things now</div><ul><li>Item <a href="x">link</a></li></ul><p>End &lt;tag&gt;.</p></article>
<aside>Other stories</aside><div id="comments"><p>Great read, thank you all so much for this, I learnt a lot today.</p></div>
<form><label>Mail</label></form><footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert P.main_text(PAGE) == "A & B\n\nFirst bold text here. More.\n\nSecond\n\nItem link\n\nEnd <tag>."


def test_wrappers_named_after_what_stands_beside_the_article():
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div class="no-comments"', 'form id="page-form"'):
        for element in ("article", "main"):
            page = f"<{wrapper}><{element}><h1>Title</h1><p>First text here.</p><div class=ad>Buy now</div></{element}><aside>Other</aside></div>"
            assert P.main_text(page) == "Title\n\nFirst text here.", (wrapper, element)


def test_articles_in_lists_of_other_texts_stay_out():
    for wrapper in ('ol class="comment-list"', 'div id="comments"', "aside", "footer", 'div class="related-posts"'):
        page = f"<main><p>Main text.</p></main><{wrapper}><article><p>Thank you for this.</p></article></{wrapper.split()[0]}>"
        assert P.main_text(page) == "Main text.", wrapper


def test_an_article_keeps_parts_named_after_their_text():
    page = """<article><h2 id="search-and-notice">Search and notice</h2><p>One <span class="search">two</span> three.</p>
        <h2 id="comments-on-the-draft">Comments on the draft</h2><section id="related-work"><p>Others did this.</p></section>
        <figure><img src=a><figcaption>A caption</figcaption></figure><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> here.</p>
        <div class="ad-slot-2">Buy</div><div class="cookie-notice-box">We use cookies</div><ul class="related-posts"><li>Other</li></ul></article>"""
    assert P.main_text(page).split("\n\n") == ["Search and notice", "One two three.", "Comments on the draft", "Others did this.", "A caption", "So x=2 here."]


def test_plain_markup_is_judged_by_words_and_links():
    body = " ".join(["word"] * 60)
    page = f"<div><a href=a>Home</a> <a href=b>News</a></div><div>{body}</div><div>{body}</div><div><a>Next</a></div>"
    assert P.main_text(page) == f"{body}\n\n{body}"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "v", "<article><p>cut &am"), (3, "w", "<article>a</p <p>b"), (4, "x", "<!-- open"),
            (5, "y", "<article><p>" + "long " * 50_000), (5, "y", "<script>never closed <p>x</p>"), (6, "z", "a < b and c > d")]
    got = P.extract(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, n_chars int")).collect()
    assert [(r.page_id, r.url) for r in got] == [r[:2] for r in rows]
    assert [r.text for r in got[:3]] == ["", "", "cut &am"]
    assert got[5].n_chars == 249_999 and all(r.n_chars == len(r.text) for r in got)


def test_tree_on_pages_it_has_not_seen(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    source = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    good = 0
    for r in P.page_text(spark, root).collect():
        inner = re.sub(r"</article>.*", "", source[r.page_id].split("<article>", 1)[-1], flags=re.S)
        want = [" ".join(H.unescape(re.sub(r"<[^>]*(>|$)", "", x)).split()) for x in re.split(r"</?(?:p|h1)>", inner)]
        good += r.text == "\n\n".join(filter(None, want))
    assert good >= 0.99 * len(source)


def test_training_separates_a_table():
    rng = np.random.default_rng(1)
    rows = rng.random((300, 3))
    labels = (rows[:, 0] > 0.5) & (rows[:, 2] < 0.7)
    tree = P.train(rows[:200], labels[:200].astype(float))
    assert (P.predict(tree, rows[200:]) == labels[200:]).mean() > 0.93
