"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    main_text,
    train_block_classifier,
)
from shelfmark.llm.min_cut import label_nodes
from shelfmark.llm.queries import page_texts
from shelfmark.llm.tables import CORPUS_TABLES, read_corpus_table
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

FIRST = prose(1, 50)
SECOND = prose(2, 40)
OTHER = prose(3, 120)
PARAGRAPHS = f"<p>{FIRST}</p><p>Short<p>{SECOND}</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>All the news of today.</a></ul>"
HTML_FRAGMENTS = [
    *"<>/&#;![]-='\" ",
    "p",
    "div",
    "<h1>",
    "<article>",
    "<section>",
    "script",
    "<td>",
    "</p>",
    "<![",
    "<a ",
]
LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article><aside><p>{OTHER}</aside></main>",
    f"<div class='page has-sidebar'><div id='post'>{BODY}</div><div class='sideBar'><p>{OTHER}</p></div></div>",
    f"<div>{LINKS}</div><div>{BODY}</div><div><div>Made by us in 2024.</div>{LINKS}</div>",
    f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
    f"<article>{BODY}{LINKS}<section id='comments'><article><p>{OTHER}</p></article></section></article>",
    f"<form><div class='cookie-notice'><p>{prose(4, 20)}</p></div><div>{BODY}</div><button>Send</button></form>",
    f"<article><header><h1>Title</h1><p>By us</header><p>{FIRST}<div class=ad>{OTHER}</div><p>Short<p>{SECOND}",
    f"<title>T</title><script>let a = '<p>x';</script><!-- <p>y --><p hidden>{OTHER}</p></div>{BODY}<form>Name</form>",
    f"<div class=a1><p>{prose(4, 30)}</p></div><div class=b2>{BODY}</div><div class=c3><b>Al</b><p>{OTHER}</p></div>",
    f"<main><div><p>{prose(4, 30)}</p></div><article>{BODY}</article><div><h3>More</h3><p>{OTHER}</p></div></main>",
    f"{LINKS}<div><h1>Title</h1><section><p>{FIRST}<p>Short</section><section><p>{SECOND}</section></div><p>Us</p>",
    f"<div class=sidebar-left><article>{BODY.replace('h1', 'h2')}</article></div><div><p>{prose(4, 30)}</p></div>",
    f"<div><h1>Title</h1><div><div><p>{FIRST}</div><ul><li>Short</ul><div><p>{SECOND}</div></div></div>{LINKS}",
    f"<article>{BODY}<section><h2>3 Comments</h2><div><b>Al</b><p>{OTHER}</p></div></section></article>",
    f"<div>{BODY}<h3>Related posts</h3><p>{prose(4, 20)}<h3>Leave a reply</h3><p>{OTHER}</div>",
    f"<article class='post comments-open'>{BODY}</article><div id=comments><p>{OTHER}</div>",
    f"<div class=content-sidebar-wrap><main>{BODY}</main></div><footer><p>{OTHER}</footer>",
    f"<div><p>We use cookies to improve this site.</p></div>{BODY}<div>© 2024 Us.</div>",
    f"<article><h1>Title</h1><p>{FIRST}<div>Advertisement</div><p>Short<p>{SECOND}</article>",
    f"<div><div class=page-header><h1>Title</h1></div>{PARAGRAPHS}</div>",
    f"<article><header><div><h2><a href='/self'>Title</a></h2></div><h4>By us</h4></header>{PARAGRAPHS}</article>",
    f"<header><h1>Site</h1></header><main><h1>Title</h1><article><nav><h2>Parts</h2></nav>{PARAGRAPHS}</article>",
]


@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(st.tuples(*[st.integers(0, 5)] * 3), max_size=14),
)
def test_min_cut_labels_have_minimum_cost(node_scores, edges):
    def compute_cost(labels) -> tuple[int, int]:
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return cut_weight - sum(
            score for score, label in zip(node_scores, labels) if label
        ), sum(labels)

    assert compute_cost(label_nodes(node_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=6))
    )


@pytest.fixture(scope="module")
def trained(spark, small_data):
    return train_block_classifier(read_corpus_table(spark, small_data, "pages"))


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(page, trained):
    assert (
        main_text(page)
        == main_text(page, trained)
        == f"Title\n{FIRST}\nShort\n{SECOND}"
    )


def test_keeps_ambiguous_block_between_content_blocks():
    link = "<p><a href='/source'>The source</a></p>"
    assert (
        main_text(f"<div><p>{FIRST}</p>{link}<p>{SECOND}</p></div>")
        == f"{FIRST}\nThe source\n{SECOND}"
    )
    assert main_text(f"<div>{link}</div>") == ""


def test_prefers_titled_article_regardless_of_length():
    assert (
        main_text(
            f"<article><h1>Hi</h1><p>Yes</p></article><div><p>{OTHER}<p>{FIRST}</div>"
        )
        == "Hi\nYes"
    )


@pytest.mark.parametrize("tag", ["span", "div", "article"])
def test_site_name_is_not_extracted_as_title(tag):
    page = f"<body><header><h1>Site</h1></header><{tag}>{PARAGRAPHS}</{tag}>"
    assert main_text(page) == f"{FIRST}\nShort\n{SECOND}"


def test_keeps_article_text_containing_boilerplate_keywords():
    lines = ["Comments", "They use cookies.", "Loops", FIRST]
    assert main_text(
        "<article><h2>{}</h2><p>{}<h2>{}</h2><p>{}</article>".format(*lines)
    ) == "\n".join(lines)


def test_decodes_html_entities_and_collapses_whitespace():
    page = (
        "<article><p> a&amp;lt;&#233;&#x1F600;\n\t<b>b</b>c&nbsp; <i>d</i> <br>e &#"
        + "9" * 5000
        + ";</p></article>"
    )
    assert main_text(page) == "a&lt;é😀 bc d\ne \ufffd"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_extracts_articles_from_pages_table(spark, small_data):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_corpus_table(spark, small_data, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, small_data)) == expected


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<div>" * 20_000 + "<p>A line." * 20_000
    rows = [(None, None, None), (1, "u", ""), (1, "u", ""), (2, "u", long_page)]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, CORPUS_TABLES["pages"], rows))
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, "\n".join(["A line."] * 20_000)),
    ]
    empty_df = create_df(spark, CORPUS_TABLES["pages"], [])
    assert (
        train_block_classifier(empty_df) == tuple(PRIOR_WEIGHTS.values())
        and extract_main_text(empty_df).isEmpty()
    )
