"""Tests for main-text extraction, using synthetic pages with known article text."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.main_text import composite_density, main_text, with_main_text
from almoner.llm.queries import page_texts, read_table
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.tables import rows

TITLE = generate_text(6, 0)
FIRST = generate_text(90, 1)
SHORT = "Yes."
LAST = generate_text(70, 2)
ARTICLE = "\n".join([TITLE, FIRST, SHORT, LAST])
BLOCKS = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
H2_BLOCKS = BLOCKS.replace("h1>", "h2>")
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(2, n)}</a>' for n in range(9))
    + "</ul>"
)
COMMENTS = "".join(
    f"<article><a href='/u'>u</a><p>{generate_text(150, n)}</p></article>"
    for n in range(9)
)
DATED_COMMENTS = "".join(
    f"<li><p>{generate_text(120, n)}</p><p>ann, <time>May {n}</time></p>"
    for n in range(1, 4)
)
ANONYMOUS_COMMENTS = "".join(
    f"<div><p>{generate_text(120, n)}</p></div>" for n in range(4)
)

LAYOUTS = {
    "declared": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BLOCKS}</article>"
    f"<aside><p>{generate_text(300, 3)}</p></aside><footer>{generate_text(20, 4)}</footer>",
    "undeclared": f"<div>{LINKS}</div><div><div>{BLOCKS}</div><div><h3>More</h3>{LINKS}</div></div>"
    f"<div>{generate_text(15, 4)}</div>",
    "beside undeclared notices": f"<div><div>{LINKS}</div><div><p>{generate_text(20, 7)}</p></div>"
    f"<div><h1>{TITLE}</h1></div><div><p>{FIRST}<p>{SHORT}<p>{LAST}</div><div>{generate_text(9, 8)}</div>",
    "in a table": f"<table><tr><td>{LINKS}<td>{BLOCKS}<td>{LINKS}<tr><td>{generate_text(9, 5)}</table>",
    "straight in the body": f"{LINKS}{BLOCKS}<div>{LINKS}</div>",
    "outweighed by comments": f"<main>{BLOCKS}<div id=readerComments>{COMMENTS}</div></main>",
    "outweighed by undeclared comments": f"<article>{BLOCKS}</article><div>{COMMENTS}</div>",
    "before signed posts": f"<div><div>{BLOCKS}</div><div><h3>Say</h3>{COMMENTS}</div></div>",
    "before loose posts": f"<div>{LINKS}</div><div>{BLOCKS}</div>{COMMENTS}",
    "before dated posts": f"<main><section>{BLOCKS}</section><ol>{DATED_COMMENTS}</ol></main>",
    "before a titled thread": f"<div>{BLOCKS}</div><div><h2>Comments</h2>{ANONYMOUS_COMMENTS}</div>",
    "around a counted thread": f"<article>{BLOCKS}<div><h3><b>4</b> Replies</h3>{ANONYMOUS_COMMENTS}</div>",
    "after a title card": f"<article><h1>{TITLE}</h1></article><div><p>{FIRST}<p>{SHORT}<p>{LAST}",
    "named for what it has": f"<nav>{LINKS}</nav><div class='post has-comments no-ads'>{H2_BLOCKS}",
    "in a wrapper named for its side": f"<div class=sidebar-left>{LINKS}<main>{H2_BLOCKS}</main>",
    "in a form with its menu": f"<form><nav>{LINKS}</nav><div>{H2_BLOCKS}</div><footer>{SHORT}",
    "interrupted": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div>{LINKS}</div>"
    f"<div class='ad-slot'>{generate_text(30, 6)}</div><form><label>Mail</label><input></form>"
    f"<p>{SHORT}</p><p hidden>unseen</p><script>'<p>no</p>'</script><p>{LAST}</p></article>",
    "in sections": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><section><p>{FIRST}<p>{SHORT}</section>"
    f"<section><blockquote>{LAST}</blockquote></section></div>",
    "headed by its largest section": f"<article><section><h1>{TITLE}</h1><p>{FIRST}</section>"
    f"<section><p>{SHORT}</section><section><p><b>{LAST}</b></section></article>",
    "wrapped in a form": f"<form><div class='with-sidebar'>{LINKS}<div>{BLOCKS}</div></div></form>",
    "unclosed": f"<title>Tab</title><nav>{LINKS}</nav><div><h1>{TITLE}</h2><p><b>{FIRST}<br>"
    f"<p>{SHORT}</i></p><![if x]><!-- <p>no</p> --><p>{LAST}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_extracts_two_part_article_by_density_alone():
    page = f"<div>{LINKS}</div><div><p>{FIRST}<p>{SHORT}</div><div>{LINKS}</div>"
    page += f"<div><p>{LAST}</div><div>by <a href=/>somebody</a></div>"
    assert main_text(page) == f"{FIRST}\n{SHORT}\n{LAST}"


@pytest.mark.parametrize(
    "name, part, whole",
    [
        ("Shop", "<li><a href=/>{}</a><p>{}", "<div>{}<ol>{}</ol></div>"),
        ("Comments", "<section><h2>{}</h2><p>{}</section>", "<div>{}{}</div>"),
        (
            "Shop",
            "<div><h2><a href=/>{}</a></h2><p>{}</div>",
            "<div><div>{}</div>{}</div>",
        ),
    ],
)
def test_article_lists_and_sections_are_not_classified_as_comments(name, part, whole):
    page = whole.format(f"<h1>{TITLE}</h1><p>{FIRST}</p>", 2 * part.format(name, LAST))
    assert main_text(page) == "\n".join([TITLE, FIRST, name, LAST, name, LAST])


def test_includes_siblings_with_same_class_as_headline_container():
    first_part = f"<p>{FIRST}" * 5
    second_part = f"<p>{LAST}" * 4
    unrelated = f"<p>{generate_text(70, 9)}" * 4
    page = f"<div>{LINKS}</div><div class=part><h1>{TITLE}</h1>{first_part}</div>"
    page += f"<div class=part>{second_part}</div><div class=column>{unrelated}</div>"
    assert main_text(page) == "\n".join([TITLE, *[FIRST] * 5, *[LAST] * 4])


def test_links_and_tags_lower_the_density():
    baseline = composite_density(400, 4, 0, 0, 0.1)
    assert baseline > composite_density(400, 40, 0, 0, 0.1)
    assert (
        baseline
        > composite_density(400, 4, 200, 2, 0.1)
        > composite_density(400, 4, 400, 4, 0.1)
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<article><p> a&amp;lt;\n\t<b>b</b>c&nbsp;&#x1F600; <a href=/>d</a> <p> </article>"
    assert main_text(page) == "a&lt; bc 😀 d"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + BLOCKS) == ARTICLE
    assert main_text(f"<p>{FIRST}" * 5_000) == "\n".join([FIRST] * 5_000)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> </a> <li> <nav> <h1> <![ <!-- < &# x".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_returns_non_null_text_for_every_row(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, BLOCKS),
        (None, BLOCKS),
    ]
    pages_df = with_colliding_columns(
        spark.createDataFrame(pages, "text long, html string")
    )
    assert rows(with_main_text(pages_df), "text") == [("",)] * 3 + [(ARTICLE,)] * 2
    assert with_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_element_text_from_sample_pages(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    expected = {}
    for page_id, page in rows(read_table(spark, data_dir, "pages"), "page_id", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page_id] = "\n".join(filter(None, lines))
    assert dict(rows(page_texts(spark, data_dir), "page_id", "text")) == expected
