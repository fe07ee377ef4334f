"""Article text of small made-up pages."""

from __future__ import annotations

import time

from shoplake.llm.html_text import extract_texts, main_text

BODY = "The harbour was quiet that morning, and nobody had expected the long ship to return so early in the year."
PAGE = f"""<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href=/>Home</a> <a href=/b>News</a></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for every reader who visits it.</p></div>
<div id=main><h1>A  Quiet
Harbour</h1><p>{BODY}</p><p>Salt &amp; tar &#8212; <b>bold</b>ly <a href=x>said</a>.<ul><li>one<li>two</ul>
<script>var x = "<p>no</p>";</script></div><div class=sidebar><p>Related text that is long enough to look like a paragraph.</p></div>
<section class="comments"><p>Reader: {BODY}</p></section><footer>All about us</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == f"A Quiet Harbour {BODY} Salt & tar — boldly said. one two"


def test_unlabelled_parts_less_dense_than_the_page_are_left_out():
    page = f"""<body><div><p>We use cookies.</p><p>Read <i>more</i>.</p></div><h1>Harbour</h1>
    <div><div><p>{BODY}</p><p>{BODY}</p><p>{BODY}</p></div><section><p>{BODY}</p><p>{BODY}</p></section></div>
    <div><h2>Elsewhere</h2><p>Tide tables</p><p>Lost dogs</p></div></body>"""
    assert main_text(page) == " ".join(["Harbour", *[BODY] * 5])


def test_marked_wrapper_of_the_article_stays():
    article = f"<div><h1>Harbour</h1><p>{BODY}</p><p>{BODY}</p></div>"
    comments = "<section class=comments>" + f"<div class=comment><p>Reader: {BODY}</p></div>" * 5 + "</section>"
    for start, end in (("<div class='site has-sidebar'>", "</div>"), ("<main class=with-comments>", "</main>"), ("<form>", "</form>")):
        page = f"<body>{start}<div class=sidebar><p>Tide tables</p></div>{article}{comments}{end}<footer>About us</footer></body>"
        assert main_text(page) == f"Harbour {BODY} {BODY}"


def test_valid_pages_with_left_out_tags():
    assert main_text(f"<html><head><title>T</title><meta charset=utf-8><body><p>{BODY}</p></body></html>") == BODY
    assert main_text(f"<head><title>T</title><p>{BODY}</p>") == BODY
    assert main_text(f"<head><title>T</title>{BODY}") == BODY
    assert main_text(f"<body><div><svg/><p>{BODY}</p><svg><path d=x /><g><path/></g></svg><p>{BODY}</p></div>") == f"{BODY} {BODY}"


def test_short_parts_of_the_article_stay():
    long = f"<p>{BODY}</p>" * 4
    want = " ".join([BODY] * 4)
    for start, end in (("<article>", "</article>"), ("<div id=page>", "</div>")):
        page = f"<body><nav><a href=/>Home</a></nav>{start}<section>{long}</section><section><h2>Later</h2><p>It rained.</p></section>{end}</body>"
        assert main_text(page) == f"{want} Later It rained."
        assert main_text(f"<body>{start}<div>{long}</div><p>The end.</p>{end}<footer>About</footer></body>") == f"{want} The end."


def test_very_many_open_elements_take_linear_time():
    page = "<body><ul><li>" + "<i>a" * 100_000 + "<li>b</li></b>" * 50_000
    begin = time.process_time()
    text = main_text(page)
    assert len("".join(text.split())) == 150_000 and time.process_time() - begin < 30


def test_empty_table_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{BODY}</p>", "extra", 7)], "page_id bigint, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in extract_texts(pages).collect()] == [(1, "u", BODY, len(BODY))]
    assert extract_texts(pages.limit(0)).count() == 0


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>open <b>tags", "</div></p>", "<" * 1000, "<div>" * 3000 + "deep", f"<p>{'word ' * 40_000}</p>"]
    rows = [(i, None, h) for i, h in enumerate(pages)]
    got = {r.page_id: r for r in extract_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[i].text for i in range(5)] == ["", "", "plain text", "open tags", ""]
    assert got[6].text == "deep" and got[7].n_chars == 40_000 * 5 - 1
    assert all(r.n_chars == len(r.text) for r in got.values())
