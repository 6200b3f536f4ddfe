"""Main texts of made-up pages: malformed markup, names on any element, and blocks that only their neighbours explain."""

import random

import pytest

from costlens.llm import html_text
from costlens.llm.trees import predict

LONG = "word " * 60
LONG_TEXT = LONG.strip()


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.train(spark)


@pytest.mark.parametrize("html, text", [
    # Marked sections are comments.
    (f"<p>{LONG}<![foo[bar]]><![ x><![if IE]></p><p>{LONG}<![endif]>", f"{LONG_TEXT}\n{LONG_TEXT}"),
    (f"<p>{LONG}<![ never closed", LONG_TEXT),
    # Names count on every element, also where its end tag is left out.
    (f"<article><p class=ad>Buy now<p>{LONG}<ul><li class='comment'>{LONG}<li>one<li>two</ul></article>", f"{LONG_TEXT}\none\ntwo"),
    (f"<article><div class='article-comments'><p>{LONG}</div><p>End.</article>", "End."),
    (f"<div id=siteFooterLinks>{LONG}</div><p>{LONG}", LONG_TEXT),
    # A name that only begins with such a word names something else.
    (f"<div class='share-price-report'><p>Shares</p><p>{LONG}</p></div>", f"Shares\n{LONG_TEXT}"),
    # Linked lines before a long paragraph are no article, unless markup says so.
    (f"<div><a href=/>see all of our great offers</a></div><p>{LONG}", LONG_TEXT),
    (f"<a href=/><h3>five more words of advert</h3></a><p>{LONG}", LONG_TEXT),
    (f"<article><p><a href=/>see the whole report here</a><p>{LONG}</article>", f"see the whole report here\n{LONG_TEXT}"),
    # A link ends with the element around it, and media that are never closed hide nothing.
    (f"<div><a href=/>menu</div><p>{LONG}<video src=x><p>{LONG}", f"{LONG_TEXT}\n{LONG_TEXT}"),
    (f"<p>{LONG}<video>No video.</video><script>var t='</p>'</script><!-- x --></p>", LONG_TEXT),
    (f"<p>a &amp; b&nbsp;c&#33;\n {LONG}", f"a & b c! {LONG_TEXT}"), ("", ""), ("<br><hr>", ""), ("<p>" * 3000 + LONG, LONG_TEXT),
])
def test_main_text(tree, html, text):
    assert html_text.main_text(html, tree) == text


def test_neighbours_decide_where_names_say_nothing(tree):
    def kept(*blocks):
        return [bool(predict(tree, row)) for row in html_text.with_neighbours([(*block, 0, 0) for block in blocks])]

    text, short, menu = (80, 0.0), (5, 0.0), (3, 1.0)
    # The same short line is a heading between paragraphs and an imprint below a row of links.
    assert kept(text, short, text) == [True, True, True]
    assert kept(text, text, menu, menu, menu, short) == [True, True, False, False, False, False]


def test_no_markup_raises_an_error(tree):
    pick = random.Random(4)
    parts = ["<", ">", "!", "[", "]", "--", "&#", "&x", ";", "/", "p", "a ", "div", "<![CDATA[", "<!DOCTYPE", "script", "video", '"', "=", "\0", "é", " "]
    for _ in range(5000):
        html_text.main_text("".join(pick.choices(parts, k=pick.randrange(40))), tree)


def test_null_and_very_long_pages(spark, tree):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, f"<p>{LONG}</p>" * 5000)], "page_id int, html string")
    texts = {row.page_id: row.text for row in pages.select("page_id", html_text.extract(tree).alias("text")).collect()}
    assert texts == {1: "", 2: "", 3: "\n".join([LONG_TEXT] * 5000)}
    assert pages.limit(0).select(html_text.extract(tree)).collect() == []
