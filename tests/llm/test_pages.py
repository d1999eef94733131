"""Text extraction from pages and archives of pages.  All pages are made up for the tests."""

import base64
import hashlib

from starloom.llm.extraction import extract_text, main_text
from starloom.llm.warc import read_archives, write_archives

PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/x'>Menu</a></li></ul></nav>"
        "<div class='ad'>Buy a great many of these things right now</div><article><h1>A &amp; B</h1><p>First  words\nof <b>it</b>.</p>"
        "<aside>Not this</aside><p>Last one</p></article><div id='comments'><p>I disagree with all of it, really</p></div>"
        "<footer>&copy; me</footer></body></html>")
PAGES = "page_id bigint, url string, html string, payload int, text int"


def test_the_article_is_found_without_what_surrounds_it(spark):
    rows = [(1, "u", PAGE, 1, 1), (2, None, None, 1, 1), (3, "u", "", 1, 1), (None, "u", "<p>Only this", 1, 1), (1, "u", PAGE, 1, 1),
            (5, "u", "<nav>menu</nav>", 1, 1), (6, "u", "a <b", 1, 1)]
    found = extract_text(spark.createDataFrame(rows, PAGES)).select("page_id", "text").collect()
    text = "A & B\n\nFirst words of it.\n\nLast one"
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (1, text), (2, ""), (3, ""), (None, "Only this"), (1, text), (5, ""), (6, "a <b")]))
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_elements_around_the_article_do_not_hide_it(spark):
    text = "A heading\n\nThe text of the page in a few more words."
    body = "<h1>A heading</h1><p>The text of the page in a few more words.</p>"
    teaser = "<div class='teasers'><p>Many other things that one could read here as well on another day, if one had the time</p></div>"
    site = [f"<body><div id='wrapper'><div class='page'>{teaser}<article>{body}<p>This was page {i}.</p></article></div>{teaser}</div></body>"
            for i in range(60)]
    pages = [*site, f"<div class='teasers'><main>{body}</main></div>", f"<div class='teasers'>{body}</div>",
             f"<article><div class='teasers'>{body}</div></article>"]
    found = extract_text(spark.createDataFrame([(i, "u", p, 1, 1) for i, p in enumerate(pages)], PAGES)).select("page_id", "text")
    assert dict(map(tuple, found.collect())) == {i: f"{text}\n\nThis was page {i}." if i < 60 else text for i in range(63)}


def test_marks_hide_neither_the_article_nor_what_follows_an_open_paragraph():
    text = "The text of the page in a few more words."
    for page in (f"<html class='no-cookies'><body class='has-sidebar'><p>{text}</body></html>",
                 f"<article class='post social'><p>{text}</article>", f"<main id='form'><p>{text}</main>",
                 f"<div class='content-sidebar-wrap'><main><p>{text}</main><div class='sidebar'>Or read this</div></div>",
                 f"<form id='page'><article><p>{text}</article></form>",
                 f"<article><p class='notice'>Note<p>{text}</article>", f"<article><p class='notice'>Note<div>{text}</div></article>",
                 f"<ul><li class='ad'>Buy<ul><li>this</ul><li>{text}</ul>", f"<dl><dt class='ad'>Buy<dd>{text}</dl>",
                 f"<table><tr class='ad'><td>Buy<tr><td class='ad'>this<td>{text}</table>",
                 f"<article><p>{text}</p><div class='related'><article>Another one to read</article></div></article>",
                 f"<div><p>{text}</p></div><div id='comments'><article class='comment'>I disagree with it</article></div>"):
        assert main_text(page, {}) == text, page


def test_short_blocks_of_an_article_stay():
    long = "The text of the page in quite a few more words than the others have."
    costs = {"div": 0.1, "p": 0.1}
    for inner, blocks in [
            (f"<h1>Storm</h1><div class='lead'><figure class='wide'><img src=x><figcaption>Waves</figcaption></figure><p>{long}</p></div><p>End</p>", ["Storm", "Waves", long, "End"]),
            (f"<ul class='plain'><li>One</li><li class='x'>Two</li></ul><p>{long}</p><table class='t'><tr><td>1</td><td>2</td></tr></table>", ["One", "Two", long, "1", "2"]),
            (f"<p class='social-history'>{long}</p><div class='related-work'>Others did this</div>", [long, "Others did this"]),
            (f"<p>{long}</p><div class='comment-list'>I disagree with all of this</div><div class='ad box'>Buy</div><p>End</p>", [long, "End"]),
            (f"<p title=it's>{long}</p><p class=\"a\"\">Two</p><p data-class='ad'>Three</p>", [long, "Two", "Three"])]:
        for page in (f"<body><nav>Menu</nav><article>{inner}</article><footer>me</footer>", f"<main>{inner}</main>"):
            assert main_text(page, {}) == main_text(page, costs) == "\n\n".join(blocks), page
    assert main_text(f"<h1>Storm</h1><div class='new'><div class='newer'><p>{long}</p></div></div>", {}) == f"Storm\n\n{long}"


def test_very_long_page():
    assert len(main_text("<p>" + "word " * 400_000 + "</p>", {})) == 1_999_999


def test_archives_return_what_was_written(spark, tmp_path):
    long = "".join(chr(33 + i * i % 90) for i in range(300_000))
    rows = [(1, "http://a.example/ü\r\nX: y", "same", 0, 0), (2, None, "same", 0, 0), (3, "u", None, 0, 0), (4, "u", "", 0, 0),
            (5, "u", long, 0, 0), (6, "u", "P*M\x18\x00\x00\x00\x00 é\r\n\r\n", 0, 0), (None, "u", "no id", 0, 0)]
    write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"))
    found = {r["page_id"]: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, *_ in rows:
        payload, r = (html or "").encode(), found[page_id]
        original = {1: 2, 3: 4}.get(page_id)
        assert (r["payload_bytes"], r["refers_to"]) == (len(payload), original)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["record_type"] == ("revisit" if original else "response")
        assert r["payload"] == (None if original else payload)
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
