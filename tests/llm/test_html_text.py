"""Main text of pages (made up for the tests), and of the test pages against their marked article."""

import html
import os
import random
import re

from reelmerge.llm import html_text as ht

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="site-header"><p>Site name and slogan of the house</p></header>
<nav><ul><li><a href="/a">one</a></li><li><a href="/b">two</a></li></ul></nav>
<div class="cookie-notice">We use cookies, do you agree to all of that?</div>
<article><h1>A  title</h1><p>First <b>bo</b>ld &amp; text, long enough to count.<p>Second&nbsp;part<br>goes
on<div class="ad">Buy this great thing now, it is cheap</div><p>Third part &lt;b&gt; ends here.</p>
<form>Your name <input> and more words <button>Go</button></form></article>
<section id="comments"><p>I liked this article a lot, thanks for writing it all down.</p></section>
<aside>Other articles that you may like to read today</aside><footer>&copy; somebody, all rights reserved</footer></body>"""
TEXT = "A title First bold & text, long enough to count. Second part goes on Third part <b> ends here."


def test_made_up_page():
    weights = ht.learn_weights([PAGE] * 10)
    assert ht.main_text(PAGE, weights) == TEXT
    plain = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert ht.main_text(plain, weights) == TEXT


LONG = "This paragraph is long enough to be what the page is about, as no other part of it has so many words."
AD = '<div class="ad">Buy this great thing now, it is cheap</div>'


def test_articles_survive_their_surroundings():
    """Pages on which names, missing end tags or adverts could cost text."""
    weights = ht.learn_weights([PAGE] * 10)
    nav = '<nav><a href="/">Home</a> and <a href="/b">more of it</a></nav>'
    body = f"<h1>Short one</h1>{AD}<p>{LONG}</p>{AD}<p>The end.</p>"
    text = f"Short one {LONG} The end."
    for page in (
        f"{nav}<form action='/x'><article>{body}</article></form><footer>All rights reserved</footer>",
        f"{nav}<form action='/x'><div>{body}</div><input></form><footer>All rights reserved</footer>",
        f"{nav}<div class='content has-sidebar'><article>{body}</article><div class='sidebar'>Other news of today</div></div>",
        f"{nav}<div class='content has-sidebar'>{body}<div class='sidebar'>Other news of today</div></div>",
        f"<ul><li class='menu'>Home<li class='menu'>About us</ul><article>{body}</article>",
        f"<ul><li class='menu'>Home<article>{body}</article>",
        f"{nav}<div><p class='menu'>Home<div><article>{body}</article></div></div>",
        f"{nav}{body}<footer>All rights reserved",
        f"<table><tr><td class='nav'>Home<tr><td>{body}</table>",
        f"<b>{nav}<article></b>{body}</i></span></article>",
    ):
        assert ht.main_text(page, weights) == text, page


def test_region_has_the_highest_sum():
    """Without elements around them, words and tags are cut where no other cut scores more."""
    weights = ht.Weights({"br": -3.0}, -1.0, frozenset())
    rng = random.Random(7)
    for _ in range(300):
        parts = [rng.choice(["<br>", "w "]) for _ in range(rng.randrange(1, 40))]
        scores = [-3.0 if part == "<br>" else 1.0 for part in parts]
        sums = {(i, j): sum(scores[i:j]) for i in range(len(parts)) for j in range(i + 1, len(parts) + 1)}
        found = ht.main_text("".join(parts), weights).split()
        best = max(sums.values())
        assert len(found) in {parts[i:j].count("w ") for (i, j), total in sums.items() if total == best} if best > 0 else not found


def test_odd_pages_take_linear_time():
    weights = ht.learn_weights([])
    for page in ("<u><div>" + "<i>" * 90_000 + "</u>" * 90_000, "<div><p>" * 60_000, "<li><div>" * 60_000, "</p>" * 90_000,
                 "<" * 200_000, "<a " * 100_000, '<a b="' * 50_000, "<!--" * 100_000, "<script>" * 50_000, "&amp" * 9):
        ht.main_text(page, weights)
    assert ht.main_text("", weights) == "" and ht.main_text("<p></p>", weights) == ""
    assert ht.main_text("word " * 9, weights) == ("word " * 9).strip()


def _article(page):
    body = re.search(r"(?s)<article>(.*)</article>", page)[1]
    body = re.sub(r"</?(?:p|h1|br|div|li|ul)>", " ", body)
    return " ".join(html.unescape(re.sub(r"<[^>]*>", "", body)).split())


def test_marked_articles(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    weights = ht.train_weights(pages)
    got = {r["page_id"]: r["text"] for r in ht.extract_main_text(pages, weights).collect()}
    wrong = [r["page_id"] for r in pages.collect() if got[r["page_id"]] != _article(r["html"])]
    assert not wrong, wrong[:10]


def test_null_and_empty(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>a b", "y"), (None, "u", "<p>a b", "y")], "page_id long, url string, html string, text string")
    rows = ht.extract_main_text(pages, ht.train_weights(pages)).collect()
    assert sorted((r["text"] for r in rows)) == ["", "a b", "a b"]
    assert ht.extract_main_text(pages.limit(0), ht.train_weights(pages.limit(0))).count() == 0
