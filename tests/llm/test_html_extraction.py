"""Tests for main text extraction on synthetic pages with layouts not seen in training."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linepulse.llm import queries
from linepulse.llm.corpus import read_corpus
from linepulse.llm.decision_tree import fit_tree, predict
from linepulse.llm.html_blocks import CHROME, CONTENT, Block, extract_text_blocks
from linepulse.llm.html_extraction import (
    block_features,
    default_block_tree,
    extract_main_text,
    train_block_tree,
)
from tests.builders import collect_sorted
from tests.llm.builders import rows, with_conflicting_columns

BLOCK_TREE = default_block_tree()
LONG_PARAGRAPH = " ".join(
    ["The river rose through the night and the town moved its boats."] * 3
)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>All news</a><li><a href='/x'>About</a></ul>"
ARTICLE_HTML = f"<h1>High water</h1><p>{LONG_PARAGRAPH}<p>Then it <a href='/r'>fell</a> again.<p>{LONG_PARAGRAPH}</p>"
MAIN_TEXT = f"High water\n{LONG_PARAGRAPH}\nThen it fell again.\n{LONG_PARAGRAPH}"
LAYOUTS = [
    f"<header><h1>Daily</h1>{MENU_HTML}</header><main>{ARTICLE_HTML}</main><aside>{LONG_PARAGRAPH}</aside>",
    f"<article>{ARTICLE_HTML}<form>{LONG_PARAGRAPH}</form>"
    f"<div id='comments'><article>{LONG_PARAGRAPH}</article></div></article>",
    f"<div class='cookieNotice'>{LONG_PARAGRAPH}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div><p>{LONG_PARAGRAPH}",
    f"<body class='nav-open'><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<div>{MENU_HTML}</div><div>© Daily</div>",
    f"<article>{ARTICLE_HTML}{MENU_HTML}<p hidden>{LONG_PARAGRAPH}<script>let p = '<p>{LONG_PARAGRAPH}'</script></article>",
    f"<form>{MENU_HTML}<p>{LONG_PARAGRAPH}</p><div><article>{ARTICLE_HTML}</article></div>"
    f"<aside><article>{LONG_PARAGRAPH}</article></aside><div class='content'>{LONG_PARAGRAPH}</div></form>",
]


def make_pages_df(spark, values):
    return rows(spark, "page_id long, html string", values)


def test_extracts_only_article_text_from_each_layout(spark):
    extracted = extract_main_text(make_pages_df(spark, enumerate(LAYOUTS)))
    assert collect_sorted(extracted, "page_id", "text") == [
        (n, MAIN_TEXT) for n in range(len(LAYOUTS))
    ]


def test_extracts_article_from_wrapper_with_boilerplate_class_or_id(spark):
    wrappers = [
        "<div class='widget Blog'>{}</div>",
        "<div class='page header-fixed'>{}</div>",
        "<article class='post comments-open'>{}</article>",
        "<main><article class='post comments-open'>{}</article></main>",
        "<div id='sidebar-layout'><div class='widget'><article>{}</article></div></div>",
    ]
    notice = f"<div class='cookieNotice'>{LONG_PARAGRAPH}</div><div class='menu'>{MENU_HTML}</div>"
    comments = (
        f"<div id='comments'><h2>Replies</h2>{f'<p>Agreed. {LONG_PARAGRAPH}' * 9}</div>"
    )
    cases = [
        case
        for wrap in (wrapper.format for wrapper in wrappers)
        for case in [
            (wrap(ARTICLE_HTML), MAIN_TEXT),
            (notice + wrap(ARTICLE_HTML) + comments, MAIN_TEXT),
            (wrap(notice + ARTICLE_HTML + comments), MAIN_TEXT),
            (
                wrap(f"<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</p>{comments}"),
                f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
            ),
            (wrap(ARTICLE_HTML) * 2, f"{MAIN_TEXT}\n{MAIN_TEXT}"),
            (wrap(MENU_HTML), ""),
        ]
    ]
    extracted = extract_main_text(
        make_pages_df(spark, enumerate(page for page, _ in cases))
    )
    assert collect_sorted(extracted, "page_id", "text") == list(
        enumerate(text for _, text in cases)
    )


def test_markup_hints_are_weighed_against_other_page_text(spark):
    body = f"<p>{LONG_PARAGRAPH}</p>" * 4
    boilerplate = "Other words stand here. " * 6
    layouts = [
        f"<p>{LONG_PARAGRAPH}</p><div id='comments'><div class='content'>{boilerplate * 5}</div></div>",
        f"<article><p>{LONG_PARAGRAPH}</p><div id='comments'><p>{boilerplate * 5}<p>{boilerplate}</div></article>",
        f"<div id='header'><h1>Daily</h1><p>{boilerplate}</div><div class='widget Blog'>{body}</div>",
        f"<article><h1>High water</h1><p>By us</p><div class='text-widget'>{body}</div></article>",
    ]
    body_text = "\n".join([LONG_PARAGRAPH] * 4)
    extracted = extract_main_text(make_pages_df(spark, enumerate(layouts)))
    expected = [
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        body_text,
        f"High water\nBy us\n{body_text}",
    ]
    assert collect_sorted(extracted, "page_id", "text") == list(enumerate(expected))


@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.booleans(), st.booleans(), st.booleans())
    )
)
def test_keeps_content_and_drops_boilerplate_regardless_of_adjacent_blocks(layout):
    blocks = [
        Block(
            "",
            n_words,
            n_words * is_link,
            is_heading,
            CONTENT if is_content else CHROME,
        )
        for n_words, is_link, is_heading, is_content in layout
    ]
    for block, features in zip(blocks, block_features(blocks), strict=True):
        if block.region == CHROME or not block.link_words:
            assert predict(BLOCK_TREE, features) == (block.region == CONTENT)


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = collect_sorted(read_corpus(spark, data_dir, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article_text(page), len(extract_article_text(page)))
        for page_id, page in expected
    ]
    assert (
        collect_sorted(
            queries.page_texts(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a&amp;lt;b &#233;&nbsp;\n c<b>d</b><br>e", ["a&lt;b é cd e"]),
        ("<p><b>one<p>two</b></i></p>three<!-- <p>no -->", ["one", "two", "three"]),
        (
            "<title>no</title><style>p{}</style><![odd[ x ]]>1 < 2<svg><text>no</svg>!",
            ["1 < 2!"],
        ),
        ("<p class=ad>buy<div>kept</div>", ["buy", "kept"]),
        ("<div>" * 50_000 + "deep&#" + "9" * 5000, ["deep\ufffd"]),
    ],
    ids=["references", "unclosed", "unseen", "implied-end", "deep"],
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_tree_learns_feature_interaction_and_ignores_noise():
    points = np.random.default_rng(0).random((600, 3))
    labels = (points[:, 0] > 0.3) & (points[:, 2] < 0.6)
    tree = fit_tree(points[:400], labels[:400], max_depth=4, min_leaf=2)
    assert (
        np.mean([predict(tree, point) for point in points[400:]] == labels[400:]) > 0.97
    )


def test_trains_block_tree_on_custom_labels(spark):
    schema = (
        "page int, position int, words int, link_words int, heading boolean, region string, "
        "main boolean"
    )
    main_after_link_rows = [
        (1, n, 3, 3 * (n % 3 == 0), False, "plain", n % 3 == 1) for n in range(30)
    ]
    labelled = rows(spark, schema, [*main_after_link_rows, (None,) * 7])
    page = make_pages_df(
        spark, [(1, "<p>a b c<p><a href='/'>d e f</a><p>g h i<p>j k l")]
    )
    assert collect_sorted(
        extract_main_text(page, train_block_tree(labelled)), "text"
    ) == ["g h i"]
    assert train_block_tree(labelled.limit(0)) is True


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    values = [
        (None, None),
        (1, ""),
        (2, MENU_HTML),
        (2, MENU_HTML),
        (3, f"<main>{f'<p>{LONG_PARAGRAPH}' * 12_000}"),
    ]
    extracted = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, values), "text", "n_blocks")
    )
    assert collect_sorted(extracted, "text") == [
        "",
        "",
        "",
        "",
        "\n".join([LONG_PARAGRAPH] * 12_000),
    ]
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
