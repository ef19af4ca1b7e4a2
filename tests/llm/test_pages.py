"""Main text of pages in several layouts, made up for the tests."""

from __future__ import annotations

import pytest

from trip_analytics.llm import pages

BODY = [
    "The river rose by two metres overnight, and the town closed its lower bridge at dawn.",
    "Nobody was hurt, said the mayor; most families had left on Tuesday, when the first warning came.",
    "Short line.",
    "By noon the water had begun to fall again &amp; the &eacute;cole reopened, though the cellars stayed full.",
]
TEXT = " ".join(["River rises", *BODY]).replace("&amp;", "&").replace("&eacute;", "é")
PARAGRAPHS = "".join(f"<p>{p}</p>\n" for p in BODY)
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(12)) + "</ul>"
LAYOUTS = {
    "article": f"<html><head><title>x</title></head><body><nav>{MENU}</nav><article><h1>River rises</h1>{PARAGRAPHS}"
    "</article><aside>Most read, this week: nothing, really.</aside><footer>&copy; Town paper, 2020.</footer></body></html>",
    "divs": f'<body><div id="top-menu">{MENU}</div><div class="cookie-notice">We use cookies, as everyone does. Accept?</div>'
    f'<div class="wrap"><div class="content"><h1>River rises</h1>{PARAGRAPHS}</div>'
    f'<div class="sidebar">{MENU}</div></div><div id="comments"><p>I was there, and it was much worse than that, believe me.</p></div>'
    '<form><label>Mail</label><input name="m"><button>Send</button></form></body>',
    "unclosed": f"<body><header>Town paper</header><div class=ad>Buy boats, now!</div><main><h1>River <i>ri</i>ses</h1><p>"
    f"{'<p>'.join(BODY)}<script>if (a < b) document.write('<p>no</p>')</script><!-- <p>not this -->"
    "</main><footer>Imprint, terms, contact.",
    "breaks": f"<body><table><tr><td>{MENU}<td><div><h1>River rises</h1>{'<br><br>'.join(BODY)}</div></table></body>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_of_each_layout(layout):
    assert pages.main_text(LAYOUTS[layout]) == TEXT


NOTES = "<p>Two more gauges will be built, and the bridge gets new lamps.</p>"
WRAPPERS = {
    "hidden in other attributes": '<body style="overflow:hidden"><article aria-hidden="false" data-id="hidden">{}</article></body>',
    "a name within a class": '<body><div class="content no-sidebar">{}</div><div class="sidebar">Buy boats, now!</div></body>',
    "a name for the whole page": '<body><div class="widget">{}<div class="ad">Buy boats, now!</div></div></body>',
    "a form around the page": '<body><form id="page">{}<div class="newsletter">Mail, weekly.</div></form></body>',
}


@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_wrappers_do_not_hide_the_article(wrapper):
    assert pages.main_text(WRAPPERS[wrapper].format(f"<h1>River rises</h1>{PARAGRAPHS}")) == TEXT


def test_parts_of_an_article_are_kept():
    page = f'<article><h1>River rises</h1>{PARAGRAPHS}<section id="discussion">{NOTES}</section><figure><figcaption>The bridge</figcaption></figure></article>'
    assert pages.main_text(page) == f"{TEXT} {NOTES[3:-4]} The bridge"
    assert pages.main_text(page.replace("<figure>", "<figure hidden>")) == f"{TEXT} {NOTES[3:-4]}"


def test_long_advertisement_beside_a_short_article():
    assert pages.main_text(f'<div class="ad">{PARAGRAPHS}</div><article><h1>River rises, again.</h1></article>') == "River rises, again."


@pytest.mark.parametrize("icon", ['<svg class="i" width="9"/>', "<svg><path d='M0'/></svg>", '<svg viewBox="0 0 9 9" />'])
def test_icons_before_the_article(icon):
    assert pages.main_text(f"<body>{icon}<article><h1>{icon}River rises</h1>{PARAGRAPHS}</article></body>") == TEXT


def test_content_beside_an_article_element():
    page = f"<body><nav>{MENU}</nav><article><h1>River rises</h1>{PARAGRAPHS}</article><div><p>{BODY[0]}</p><p>{BODY[1]}</p></div></body>"
    assert pages.main_text(page) == f"{TEXT} {BODY[0]} {BODY[1]}"


OTHERS = ["reader-comments", "user-comments", "postComments", "comment-body", "discussion", "cookie-message", "ad-slot"]


@pytest.mark.parametrize("name", OTHERS)
def test_parts_named_as_no_article(name):
    """Comments and notices as long as a paragraph, beside the article and inside it."""
    other = f'<div class="{name}"><p>I was there, and it was much worse than that, believe me.</p></div>'
    assert pages.main_text(f"<body><div class='text'><h1>River rises</h1>{PARAGRAPHS}</div>{other}</body>") == TEXT
    assert pages.main_text(f"<body><article><h1>River rises</h1>{PARAGRAPHS}{other}</article></body>") == TEXT


def test_comments_as_articles_and_text_not_shown():
    comment = "<article class='comment'><p>I was there, and it was much worse than that, believe me.</p></article>"
    draft = "<div style='color:red; display: none'><p>This was an earlier draft, which nobody should read.</p></div>"
    assert pages.main_text(f"<main><h1>River rises</h1>{PARAGRAPHS}{draft}{comment * 2}</main>") == TEXT


ENTRY = "Gauge of the upper town, read at noon"
PARTS = {
    "two sections": f"<div>{PARAGRAPHS * 2}</div><div>{PARAGRAPHS}</div>",
    "a long list": f"<p>{BODY[0]}</p><ul>{f'<li>{ENTRY}</li>' * 40}</ul>",
    "a long table": f"<p>{BODY[0]}</p><table>{f'<tr><td>{ENTRY}<td>12</tr>' * 40}</table>",
    "a long quotation": f"<p>{BODY[0]}</p><blockquote>{PARAGRAPHS * 3}</blockquote><p>{BODY[1]}</p>",
}


@pytest.mark.parametrize("parts", PARTS)
def test_all_parts_without_an_article_element(parts):
    page = f'<body><div id="top-menu">{MENU}</div><div class="content">{PARTS[parts]}</div></body>'
    assert pages.main_text(page) == pages.main_text(f"<article>{PARTS[parts]}</article>")
    assert pages.main_text(page).startswith(BODY[0]) and len(pages.main_text(page)) > len(BODY[0]) * 5


def test_stored_pages(spark, small_dir):
    """The stored pages keep their article in one element."""
    html = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    for row in pages.page_texts(spark, small_dir).collect():
        inside = html[row["page_id"]].split("<article>")[1].split("</article>")[0]
        title = inside.split("<h1>")[1].split("</h1>")[0].split("&")[0].split()
        assert row["text"].split()[: len(title) - 1] == title[:-1]
        assert row["n_chars"] == len(row["text"]) and "<" not in row["text"]
        assert "track(" not in row["text"] and ".example.com" not in row["text"]


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain  text\n only"), (None, "u", "<p>a"), (5, "u", "</p></div>< <>&#0;<b"), (6, "u", "<div>" * 3000 + "deep")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int")
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(table).collect()}
    assert (found[1], found[2], found[3], found[None], found[6]) == ("", "", "plain text only", "a", "deep")
    assert pages.extract_main_text(table.limit(0)).count() == 0
