"""Test main-text extraction on synthetic pages in several layouts, including deliberately malformed HTML."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightledger.llm.html_blocks import Node
from nightledger.llm.html_text import composite_density, main_text, with_main_text
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table

FIRST, SECOND, THIRD = (
    generate_text(seed, size) for seed, size in enumerate((80, 45, 60))
)
ARTICLE = f"Title {FIRST} Yes. {SECOND} {THIRD}"
BLOCKS = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(i, 3)}</a>" for i in range(8))
    + "</ul>"
)
NOTE = generate_text("note", 15)
COMMENTS = "".join(
    f"<div><p>{generate_text(seed, 90)}</p></div>" for seed in range(10, 16)
)

LAYOUTS = {
    "semantic tags": f"<header>{NOTE}</header><nav>{LINKS}</nav><article>{BLOCKS}</article><aside>{COMMENTS}</aside>",
    "named blocks": f"<div id=cookieBar>{NOTE}</div><div>{BLOCKS}</div><div class='user-comments'>{COMMENTS}</div>",
    "no names at all": f"<div>{LINKS}</div><div><p>{NOTE}</div><div>{BLOCKS}</div><div>{LINKS}</div><div>{NOTE}</div>",
    "a table": f"<table><tr><td colspan=2>{NOTE}<tr><td>{LINKS}{NOTE}<td>{BLOCKS}<tr><td>{NOTE}</table>",
    "bare body": f"<head><title>{NOTE}</title><style>p{{}}</style></head>{LINKS}{BLOCKS}<script>'</p>x'</script>",
    "furniture inside": f"<article>{BLOCKS}<div class=ad>{NOTE}</div>{LINKS}<form>{NOTE}</form><p hidden>x</article>",
    "sections": (
        f"<div>{LINKS}</div><div><h1>Title</h1><section><p>{FIRST}</section><section><p>Yes.</section>"
        f"<section><p>{SECOND}<p>{THIRD}</section></div><div>{NOTE}</div>"
    ),
    "title apart": f"{LINKS}<div><div><h1>Title</h1></div><div><p>{FIRST}<p>Yes.<p>{SECOND}<p>{THIRD}</div></div>",
    "a quotation": f"{LINKS}<div><h2>Title</h2><p>{FIRST}<p>Yes.<blockquote><p>{SECOND}<p>{THIRD}</blockquote></div>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{FIRST}<br><br>Yes.<br>{SECOND}<hr>{THIRD}</div><div>{NOTE}</div>",
    "misnamed wrapper": f"<form><div class='page sidebar-left'>{BLOCKS}</div><footer>{NOTE}</footer></form>",
    "unclosed tags": f"<nav>{LINKS}</nav><div><h1>Title</h1><p><b>{FIRST}<br><p>Yes.</i><p>{SECOND}</b><p>{THIRD}",
    "comments as articles": f"<main><article>{BLOCKS}</article><section><article>{COMMENTS}</article></section></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("lead", ["<p>One line.</p>", "<p>One</p><p>line.</p>"])
@pytest.mark.parametrize(
    "body",
    [
        "<div><p>{}</p><p>{}</p></div>",
        "<article><p>{}</p><p>{}</p></article>",
        "<article><div><p>{}</p></div><div><p>{}</p></div></article>",
    ],
)
def test_extracts_body_outside_article_element_containing_title(lead, body):
    html = f"{LINKS}<article><h1>Title</h1>{lead}</article>{body.format(FIRST, SECOND)}{LINKS}"
    assert main_text(html) == f"Title One line. {FIRST} {SECOND}"


def test_ignores_teaser_containing_first_heading():
    assert (
        main_text(
            f"<article><h1>Elsewhere</h1><p>One line.</p></article><div>{BLOCKS}</div>"
        )
        == ARTICLE
    )


def test_filters_article_sibling_blocks_by_threshold():
    html = f"<article>{BLOCKS}</article><p>{FIRST}</p><p>Top</p>"
    assert main_text(html) == f"{ARTICLE} {FIRST}"


def test_normalizes_entities_whitespace_and_inline_markup():
    html = "<p> a&amp;b&#33;&lt;i&gt;\n\t caf&eacute;&nbsp; un<b>bro</b>ken <a href=x>link</a><!-- no --></p><p>next"
    assert main_text(html) == "a&b!<i> café unbroken link next"


def test_composite_density_matches_published_formula_and_penalizes_links():
    linked_node, plain_node = (
        Node(
            "div",
            0,
            chars=200,
            link_chars=link_chars,
            tags=4,
            link_tags=link_chars // 25,
        )
        for link_chars in (50, 0)
    )
    log_base = math.log(200 / 150 * 50 + 0.2 * 200 + math.e)
    assert composite_density(linked_node, 0.2) == pytest.approx(
        200 / 4 * math.log(200 / 50 * 4 / 2, log_base)
    )
    assert composite_density(linked_node, 0.2) < composite_density(plain_node, 0.2) / 3


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&;#'= ax",
                "<p>",
                "</p>",
                "<a>",
                "</a>",
                "<td>",
                "</div>",
                "<![",
                "<nav>",
            ]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_with_main_text_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("plain", "plain"),
        (f"<p>{long_text}", long_text),
    ]
    cases += [
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        (f"<p>a&#{'9' * 5_000};", "a\ufffd"),
    ]
    cases += [
        ('<p>1 < 2 <a href="cut', "1 < 2"),
        ("<p>before" + "<a " * 50_000, "before"),
    ]
    pages_df = add_conflicting_columns(
        table(spark, "html string", [case[:1] for case in cases]), "text"
    )
    assert to_multiset(with_main_text(pages_df).select("html", "text")) == to_multiset(
        cases
    )
    assert_conflicting_columns_preserved(with_main_text(pages_df))
    assert with_main_text(pages_df.limit(0)).isEmpty()
