"""Tests for main text extraction from corpus pages and synthetic pages with other layouts."""

import html
import math
import re

import pytest

from courtledger.llm import queries
from courtledger.llm.html_extraction import (
    composite_density,
    extract,
    extract_main_text,
)
from courtledger.llm.html_tree import parse
from tests.llm.support import assert_single_udf_pass, prose, table
from tests.support.tables import (
    assert_same_rows,
    read_table_rows,
    collect_sorted_tuples,
)

TITLE, *PARAGRAPHS = BLOCKS = [
    prose(0, 5),
    prose(1, 60),
    prose(2, 3),
    prose(3, 90),
    prose(4, 40),
]
HEADLINE = f"<h1>{TITLE}</h1>"
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{prose(n, 2)}</a>" for n in range(10, 18))
    + "</ul>"
)
USER_COMMENTS = "".join(
    f"<div><a href='/u'>anon</a><p>{prose(n, 70)}</p></div>" for n in range(20, 26)
)


def paragraphs(texts: list[str] = PARAGRAPHS) -> str:
    return "".join(f"<p>{text}</p>\n" for text in texts)


LAYOUTS = {
    "semantic": f"""<header><h1>site</h1></header><nav>{MENU}</nav><main><article>
        <header>{HEADLINE}</header>{paragraphs()}<footer>filed under things</footer></article>
        <aside>{prose(5, 200)}</aside></main><footer>{prose(6, 30)}</footer>""",
    "named": f"""<div id="cookieNotice">{prose(5, 50)}</div><div class="page has-sidebar">
        <div class="post">{HEADLINE}{paragraphs(PARAGRAPHS[:2])}<div class="ad-slot">buy</div>
        {paragraphs(PARAGRAPHS[2:])}<form><p>subscribe here</p></form></div></div>""",
    "long comments": f"<div>{HEADLINE}{paragraphs()}</div><div id='comments'>{USER_COMMENTS}</div>",
    "unnamed comments": f"{MENU}<div>{HEADLINE}{paragraphs()}</div><div>{USER_COMMENTS * 4}</div>",
    "split frame": f"""<div class="entry-header">{HEADLINE}</div><div>{paragraphs(PARAGRAPHS[:2])}
        <div><a href="/shop">buy this today</a></div>{paragraphs(PARAGRAPHS[2:])}</div>{MENU}""",
    "unnamed": f"""<div class="a1">{MENU}</div><div class="b2"><div class="c3">{HEADLINE}
        {paragraphs()}<div class="d4">{MENU}</div></div><div class="e5"><h3>More</h3>{MENU}</div>
        </div><div class="f6">{prose(6, 12)} <a href="/terms">terms</a></div>""",
    "table": f"""<table><tr><td colspan=2>{MENU}<tr><td>{MENU}<td>{HEADLINE}{paragraphs()}
        <tr><td><a href="/">home</a> {prose(6, 5)}</table>""",
    "sections": f"""<div>{MENU}</div><div>{HEADLINE}<section>{paragraphs(PARAGRAPHS[:3])}</section>
        <section>{paragraphs(PARAGRAPHS[3:])}</section></div>""",
    "list": f"<div>{HEADLINE}<p>{PARAGRAPHS[0]}<ul><li>{'<li>'.join(PARAGRAPHS[1:])}</ul></div>",
    "unclosed": f"<title>t</title>{MENU}<div>{HEADLINE}<p><b>{'<p>'.join(PARAGRAPHS)}</i></span>",
    "in a form": f"<form><div>{MENU}</div><div>{HEADLINE}{paragraphs()}</div></form>",
    "in a form, lesser headline": f"""<form><nav>{MENU}</nav><div><h2>{TITLE}</h2>{paragraphs()}
        </div><footer>{prose(6, 30)}</footer></form>""",
    "layout and topic names": f"""<div class="page has-sidebar"><aside>{prose(5, 200)}</aside>
        <article class="post tag-social comments-open"><h2>{TITLE}</h2>{paragraphs()}</article>
        <div class="comments comments-open">{USER_COMMENTS}</div></div>""",
    "slashes in tags": f"""<div>{HEADLINE}<script src=/a/>run()</script><script src="b"/>
        {paragraphs()}</div>""",
}


def test_corpus_extraction_matches_article_element_text(spark, small):
    pages = read_table_rows(small.folder, "pages")
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        page["text"] = "\n".join(filter(None, blocks))
        page["n_chars"] = len(page["text"])
    extracted_df = queries.page_main_text(spark, small.folder)
    assert_same_rows(extracted_df, pages)
    assert_single_udf_pass(extracted_df)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_handles_inline_markup_entities_and_whitespace():
    page = """<p> un<b>bro</b>ken\n\t<a href=x>link</a>,<br>&lt;i&gt; &amp;amp; &#x1F642;&eacute;
        <script>write("</p>x")</script><!-- <p>no --><span hidden><span>a</span>b</span> end </p>"""
    assert extract_main_text(page) == "unbroken link, <i> &amp; 🙂é end"


def test_composite_density_matches_formula():
    body, block, *_ = parse(
        "<div><p>12345678<a href=x>90</a></p></div><a href=y>1234567890</a>"
    )
    base = math.log(10 / 8 * 2 + 12 / 20 * 10 + math.e)
    assert composite_density(block, body) == pytest.approx(
        10 / 3 * math.log(10 / 2 * 3 / 1, base)
    )


def test_handles_edge_case_pages_duplicate_rows_and_column_conflicts(spark):
    many_paragraphs = [prose(n, 20) for n in range(5000)]
    expected = {
        None: "",
        "": "",
        "bare text": "bare text",
        f"<nav>{MENU}</nav><footer>the end</footer>": "",
        "<p>cut off <a hre": "cut off",
        "<![odd[ <p a=1 a class>one</p> </div></p>": "one",
        "<a " * 100_000: "",
        f"a < b &#{'9' * 5000};": "a < b \ufffd",
        f"&#{'0' * 5000}65; &#{'0' * 5000};": "A \ufffd",
        f"<form><h2>Write to us</h2>{paragraphs()}</form>": "",
        "<div>" * 20_000 + "deep": "deep",
        paragraphs(many_paragraphs): "\n".join(many_paragraphs),
    }
    rows = [(None, page, "old") for page in [*expected] * 2]
    pages = table(spark, "page_id bigint, html string, text string", rows)
    actual = collect_sorted_tuples(extract(pages), "html", "text")
    assert len(actual) == len(rows) and dict(actual) == expected
    assert extract(pages.limit(0)).isEmpty()
