"""Tests for main text extraction. The inline HTML pages are synthetic, and some are deliberately malformed."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries
from larder.llm.main_text import PRIOR_WEIGHTS, fit_block_weights, extract_main_text
from larder.llm.min_cut import find_min_cut
from tests.builders import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import fetch_sql_rows

FIRST_PARAGRAPH = "The harbour reopened on Monday, after a winter in which three storms had torn away most of the outer wall."
SECOND_PARAGRAPH = "Boats came in one by one through the afternoon, and by evening the quay was as crowded as it had ever been."
COMMENT_TEXT = "I have been reading this paper for twenty years, and I must say that nothing in it has ever surprised me."
NAV_MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
ARTICLE_HTML = (
    f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_BLOCKS = ["Harbour", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]
COMMENT_POSTS = [
    f"<div><div><div>Ann</div><div>3 May</div></div><p>{COMMENT_TEXT}</p></div>",
    f"<div><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p><small>by Ann</small></div>",
    f"<section><h4>Ann</h4><div><p>{COMMENT_TEXT}</p></div></section>",
    f"<article><p>{COMMENT_TEXT}</p></article>",
]
STEP_HTML = f"<div><div>Step</div><p>{SECOND_PARAGRAPH}</p></div>"

LAYOUTS = [
    *(
        f"<div><div>{ARTICLE_HTML}</div><div><h2>Your views</h2>{post * 12}</div></div>"
        for post in COMMENT_POSTS
    ),
    *(
        f"<article>{ARTICLE_HTML}<section><h2>Your views</h2>{post * 2}</section></article>"
        for post in COMMENT_POSTS
    ),
    f"<main><div>{ARTICLE_HTML}</div><ol>{f'<li><b>Ann</b><p>{COMMENT_TEXT}' * 12}</ol></main>",
    f"<div itemprop='articleBody'>{ARTICLE_HTML}<p itemprop='comment'>{COMMENT_TEXT}</p></div>",
    f"""<head><title>Site</title><style>p {{}}</style><script>x = "</p><p>{COMMENT_TEXT}"</script></head>
        <header><h1>Site</h1><nav>{NAV_MENU_HTML}</nav></header><div id="cookieNotice"><p>{COMMENT_TEXT}</p></div>
        <main><article>{ARTICLE_HTML}<form><p>{COMMENT_TEXT}</p><button>Send</button></form>
        <section id="comments">{f"<article><p>{COMMENT_TEXT}</p></article>" * 9}</section></article></main>
        <aside><article><p>{COMMENT_TEXT}</p></article></aside><p>{COMMENT_TEXT}</p><footer>&copy; Site</footer>""",
    f"""<body class="has-sidebar"><div class="top-menu">{NAV_MENU_HTML}</div><div class="content-sidebar-wrap">
        <div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    f"<div>{NAV_MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href='/1'>{COMMENT_TEXT}</a></div><div>All rights reserved</div>",
    f"<table><tr><td>{NAV_MENU_HTML}<td>{ARTICLE_HTML}</table><div><a href='/terms'>Terms</a> | <a href='/jobs'>Jobs</a></div>",
    f"<form><div role='navigation'>{NAV_MENU_HTML}</div><div>{ARTICLE_HTML}</div><p hidden>{COMMENT_TEXT}</p></form>",
    f"""<article><header><h1>Harbour</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">{COMMENT_TEXT}</div><p>Yes.
        <div class="share">Share</div><!-- <p>{COMMENT_TEXT} --><p style="display: none">x<P TITLE="a > b">{SECOND_PARAGRAPH}""",
    f"<div>{NAV_MENU_HTML}</div><div>{''.join(f'<div>{block}</div>' for block in ARTICLE_BLOCKS)}</div><div>{NAV_MENU_HTML}</div>",
    f"""<div><div><p>{COMMENT_TEXT}</p></div><div>{NAV_MENU_HTML}</div></div><div>{ARTICLE_HTML}</div>
        <div><h3>2 replies</h3>{f"<div><a href='/u'>Ann</a><p>{COMMENT_TEXT}</p></div>" * 2}</div>""",
    f"<div>{NAV_MENU_HTML}</div><div><h1>Harbour</h1>{''.join(f'<div><p>{block}</div>' for block in ARTICLE_BLOCKS[1:])}</div>",
    f"<article class='post has-comments'>{ARTICLE_HTML}</article><div class='comments'>{f'<p>{COMMENT_TEXT}' * 9}</div>",
]
PAGES = {
    **{layout: ARTICLE_BLOCKS for layout in LAYOUTS},
    **{
        empty_page: []
        for empty_page in (
            None,
            "",
            " ",
            f"<nav>{NAV_MENU_HTML}</nav>",
            "<script>never closed",
            "<!-- never closed",
        )
    },
    "<article><p>a&amp;b &lt;i&gt; &#233;&#x1F642;\n in<b>li</b>ne<br>1 < 2</article>": [
        "a&b <i> é🙂 inline 1 < 2"
    ],
    f"<div><p>{FIRST_PARAGRAPH}<p><a href='/map'>The map</a><p>{SECOND_PARAGRAPH}</div><div>{NAV_MENU_HTML}</div>": [
        FIRST_PARAGRAPH,
        "The map",
        SECOND_PARAGRAPH,
    ],
    f"<article><p>{FIRST_PARAGRAPH}<ul><li>Rope<li>Tar</ul><pre>a  b</pre></article>": [
        FIRST_PARAGRAPH,
        "Rope",
        "Tar",
        "a b",
    ],
    f"<article><p>&#{'9' * 5000};</article>": ["�"],
    f"{'<div>' * 20_000}<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>{'</b><a ' * 20_000}": [
        FIRST_PARAGRAPH
    ]
    * 20_000,
    FIRST_PARAGRAPH: [FIRST_PARAGRAPH],
    # Repeated elements that are part of the main content.
    f"<article><p>{FIRST_PARAGRAPH}<div>{STEP_HTML * 3}</div></article>": [
        FIRST_PARAGRAPH,
        *["Step", SECOND_PARAGRAPH] * 3,
    ],
    f"<article>{ARTICLE_HTML}<div>{STEP_HTML * 3}</div><p>{FIRST_PARAGRAPH}</article>": [
        *ARTICLE_BLOCKS,
        *["Step", SECOND_PARAGRAPH] * 3,
        FIRST_PARAGRAPH,
    ],
    f"<article>{ARTICLE_HTML}<ol>{f'<li>Step<p>{SECOND_PARAGRAPH}' * 3}</ol></article>": [
        *ARTICLE_BLOCKS,
        *["Step", SECOND_PARAGRAPH] * 3,
    ],
    f"<div><p>{COMMENT_TEXT}</div><article>{STEP_HTML * 3}</article>": [
        "Step",
        SECOND_PARAGRAPH,
    ]
    * 3,
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labelling(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels, strict=True)
            if label != (score > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert compute_cost(find_min_cut(node_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_main_text_across_layouts(spark, data_dir, trained):
    weights = fit_block_weights(
        queries.read_table(spark, data_dir, "pages").where(str(trained))
    )
    assert (weights != tuple(PRIOR_WEIGHTS.values())) == trained
    pages_df = make_df(spark, "html string", [(page,) for page in PAGES]).selectExpr(
        "html", "'extra' AS text"
    )
    for page, text in pages_df.withColumn(
        "text", extract_main_text("html", weights)
    ).collect():
        assert text == "\n\n".join(PAGES[page]), (page or "")[:1000]


def test_query_returns_article_text(spark, data_dir):
    expected = []
    for page_id, url, page in fetch_sql_rows("FROM pages", data_dir, "pages"):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        ).replace("<br>", " ")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.extract_page_texts(spark, data_dir), expected)
