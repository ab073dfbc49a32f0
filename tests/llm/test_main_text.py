"""Tests for main text extraction from HTML. All pages are synthetic."""

import time

import pytest
from pyspark.sql import functions as F

from spendlens.llm.main_text import extract_main_text, extract_page_text

FIRST_PARAGRAPH = "The council met on Tuesday and talked for a long time about the new bridge over the river."
SECOND_PARAGRAPH = "Nobody knew what it would cost, so the vote was put off until the engineers have reported."
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Weather")
)
BODY = f"<h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Bridge\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
COMMENT = (
    "I have crossed that river for forty years, and I have opinions about it. " * 6
)

LAYOUTS = {
    "semantic": f"<header>Daily</header><nav>{MENU}</nav><article>{BODY}</article><aside>{FIRST_PARAGRAPH}</aside><footer>c",
    "named": f'<div id="cookieNotice">{SECOND_PARAGRAPH}</div><div>{BODY}</div><div class="comments"><p>{COMMENT}</div>',
    "anonymous": f"<div>Daily</div><div><ul>{MENU}</ul></div><div>{BODY}</div><div>Made by us in 2024</div>",
    "form around all": f'<form action="/"><div><ul>{MENU}</ul></div><div>{BODY}</div></form>',
    "misleading wrapper": f'<div class="has-sidebar"><main>{BODY}</main><div class="sidebar">Archive</div></div>',
    "teasers": f"<main><article>{BODY}</article><article><p>More on bridges</p></article></main>",
    "comments in article": f'<article>{BODY}<section id="comments"><article>{COMMENT}</article></section></article>',
    "advert": f'<div><h1>Bridge</h1><p>{FIRST_PARAGRAPH}<div class="ad"><p>Buy</p><p>now</p></div><p>Yes.<p>{SECOND_PARAGRAPH}</div>',
    "boxes as paragraphs": f"<div><h1>Bridge</h1><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div><p>Imprint",
    "headline apart": f"<div><h1>Bridge</h1></div><div><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<td>{FIRST_PARAGRAPH}<tr><td>Made by us in 2024</table>",
    "unnamed comments": f"<div>{FIRST_PARAGRAPH}</div><div>{BODY}</div><div><div><b>Ana</b><p>{FIRST_PARAGRAPH}</p></div></div>",
    "unnamed advert": f"<div><h1>Bridge</h1><p>{FIRST_PARAGRAPH}<div><p>Buy<p>now</div><p>Yes.<div>Sale</div><p>{SECOND_PARAGRAPH}</div>",
    "flat": f"<div>Daily</div>{BODY}<div>Made by us in 2024</div>",
    "nested articles": f"<article>{BODY}<article><p>{COMMENT}</article></article>",
    "long comments in main": f"<main><article>{BODY}</article><div><p>{COMMENT}</div></main>",
    "boxes in main": f"<main><h1>Bridge</h1><div><p>{FIRST_PARAGRAPH}<p>Yes.</div><div><p>{SECOND_PARAGRAPH}</div></main><p>Imprint",
    "headline outside": f'<h1>Bridge</h1><div class="post-content"><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div><p>{FIRST_PARAGRAPH}',
    "only teasers marked": f"<div>{BODY}</div><div><article>More on bridges</article></div>",
    "cut off": f"<nav>{MENU}</nav><article>{BODY}<p><a hr",
    "code": f'<title>T</title><style>p{{}}</style><SCRIPT>a="</p>"<b</SCRIPT><!-- <p>x</p> -->{BODY}<p hidden>no',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a &amp;lt; b\n\t&eacute;&#233;&#xE9; </p>", "a &lt; b ééé"),
        ('<p title="a > b">un<b>broken</b>, 1 < 2</p>', "unbroken, 1 < 2"),
        ("<p>one<br>two</p><ul><li>three<li>four</ul>", "one\ntwo\nthree\nfour"),
        (
            '<article><p>See</p><p><a href="/x">this link</a></p><p>too</p></article>',
            "See\nthis link\ntoo",
        ),
        ("<p>Press <button>Like</button> twice</p>", "Press twice"),
        ('<pre><code><span class="comment"># note</span></code></pre>', "# note"),
        (
            "<article><header><h1>Title</h1></header><footer>Tags</footer></article>",
            "Title",
        ),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
        (
            f"<p>{FIRST_PARAGRAPH}<table><tr><td>a<td>1</table>",
            f"{FIRST_PARAGRAPH}\na\n1",
        ),
        ("no markup", "no markup"),
        (f"<nav>{MENU}</nav><article></article><footer>{FIRST_PARAGRAPH}</footer>", ""),
    ],
)
def test_extracts_text_within_blocks(html, expected):
    assert extract_page_text(html) == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>a", "<b>", "</i>", '<a href="', "<!--", "<script ", "<p>word</p>", "<"],
)
def test_runs_in_linear_time_on_pathological_html(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_long_pages_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, BODY),
        (None, BODY),
        (3, f"<p>{FIRST_PARAGRAPH}</p>" * 30_000),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").withColumn(
        "text", F.lit(5)
    )
    results = extract_main_text(pages).select("text", "n_chars").collect()
    assert results == [
        (text, len(text))
        for text in ("", "", ARTICLE, ARTICLE, "\n".join([FIRST_PARAGRAPH] * 30_000))
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
