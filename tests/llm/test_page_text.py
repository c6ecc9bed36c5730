"""Main text of pages; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from runnel.llm.page_text import main_text, page_articles

LONG = "The river rose for three days and carried boats, fences and one garden shed past the old mill before it fell again."
MENU = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>Contact us</a></li></ul>"
COMMENT = "I was there too and it was nothing like this, the shed was mine and it has never been found by anyone. " * 4


def around(article: str) -> str:
    """A page with everything that may stand around an article."""
    return (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{a:b}}</style><script>if (a<b) document.write('<p>no</p>')</script></head>"
        f"<body class='has-sidebar'><header><h1>The Site</h1>{MENU}</header><nav>{MENU}</nav>"
        f"<div id='cookie-notice'><p>We use cookies, as all do, to learn what you read here and for how long you do so.</p></div>"
        f"{article}<div class='sidebar widget-area'><p>{LONG}</p></div><form action=/s><label>Search</label><input name=q><button>Go</button></form>"
        f"<div class=comments><h3>Comments</h3><article class=comment><p>{COMMENT}</p></article></div><!-- <p>old</p> -->"
        f"<noscript><p>Turn scripts on</p></noscript><footer><p>&copy; The Site. {LONG}</p></footer></body></html>"
    )


@pytest.mark.parametrize("tag", ["article", "main", "div class='content'", "div", "section id=story"])
def test_only_the_article_stays(tag):
    body = f"<h1>High water</h1><p>{LONG}</p><p>Short.</p><div class=ad>Buy boats</div><p>{LONG}<br>End &amp; <b>be</b>ginning&nbsp;&#8212; a<i>b</i></p>"
    want = f"High water {LONG} Short. {LONG} End & beginning — ab"
    assert main_text(around(f"<{tag}>{body}</{tag.split()[0]}>")) == want


def test_headline_before_the_article():
    assert main_text(f"<nav>{MENU}</nav><h1>High water</h1><article><p>{LONG}</p></article>") == f"High water {LONG}"


def test_unmarked_menus_count_as_links():
    assert main_text(f"<div>{MENU}</div><div><p>{LONG}</p><p>{LONG}</p></div><div>{MENU}</div>") == f"{LONG} {LONG}"


def test_parts_of_one_article_with_few_words_each():
    parts = "".join(f"<section><h2>Day {i}</h2><p>{LONG}</p><p>Calm.</p></section>" for i in range(3))
    assert main_text(around(f"<article><header><h1>Log</h1></header>{parts}<footer>By M.</footer></article>")) == "Log " + " ".join(
        f"Day {i} {LONG} Calm." for i in range(3)
    )


def test_broken_markup():
    assert main_text(f"<article><h1>A &lt; B &amp</h1><p><b>{LONG}<br><p>1 < 2 <a title='x > y' href=>link</a><li>item") == f"A < B & {LONG} 1 < 2 link item"
    assert main_text("<p>cut <scr") == "cut"
    assert main_text("<p>one<!-- never closed <p>two") == "one"
    assert main_text("just text,\n no   markup") == "just text, no markup"
    for nothing in (None, "", " \n", "<html></html>", "<nav><a>x</a></nav>", "<script>x", "<!--"):
        assert main_text(nothing) == ""


def test_long_and_deep_pages_take_little_time():
    start = time.monotonic()
    assert main_text("<div>" * 30_000 + LONG + "</p>" * 30_000) == LONG
    assert len(main_text("<article>" + f"<p class='a'>{LONG}" * 20_000)) == 20_000 * (len(LONG) + 1) - 1
    assert main_text("<p>" + LONG + '<a b="' * 20_001).startswith(LONG)
    assert time.monotonic() - start < 20


def test_every_page_has_a_row(spark, tmp_path):
    pages = [(1, "u", around(f"<article><p>{LONG} é😀</p></article>"), "x"), (1, "u", None, "x"), (None, None, "", "x"), (2, "v", "<p>a", None), (2, "v", "<p>a", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string, text string").write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted((r.page_id or 0, r.url or "", r.text, r.n_chars) for r in page_articles(spark, str(tmp_path)).collect())
    assert got == [(0, "", "", 0), (1, "u", "", 0), (1, "u", f"{LONG} é😀", len(LONG) + 3), (2, "v", "a", 1), (2, "v", "a", 1)]
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert page_articles(spark, str(tmp_path / "none")).count() == 0
