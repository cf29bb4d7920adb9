"""Tests for article extraction from synthetic HTML pages, many deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rolemill.llm.extraction import article_text, extract_articles
from rolemill.session import create_local_df
from tests.llm.corpora import prose
from tests.rows import values

FIRST, SECOND, THIRD, NOISE = (" ".join(prose(seed, 60).split()) for seed in range(4))
STORY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
STORY_TEXT = f"{FIRST}\nShort.\n{SECOND}"
MENU_HTML = "".join(
    f'<li><a href="/{n}">A link, with commas, to page {n}</a>' for n in range(60)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{NOISE}</header><nav>{NOISE}</nav><article>{STORY}</article><footer>{NOISE}",
        f"<div><ul>{MENU_HTML}</ul></div><div>{STORY}</div><div>© 2025</div>",
        f"<div>{STORY}</div><div id='userComments'><article>{f'<p>{NOISE}</p>' * 9}</article>",
        f"<main>{STORY}<aside><p>{NOISE}</aside><div class='ad-slot'>{NOISE}</div></main>",
        f"<article>{STORY}<ul>{MENU_HTML}</ul><form><p>{NOISE}</p></form></article>",
        f"<form><div class='sidebar-left'><main>{STORY}</main></div></form>",
        f"<form><div class='menu'>{NOISE}</div><div id='content'>{STORY}</div></form>",
        f"<div class='has-sidebar'>{STORY}</div><div class='cookie-notice'><p>{NOISE}</div>",
        f"<table><tr><td><ul>{MENU_HTML}</ul><td>{STORY}<tr><td>Imprint</table>",
        f"<title>{NOISE}</title><script>x = '<p>{NOISE}</p>'</script><!-- {NOISE} -->{STORY}",
        f"{STORY}<p hidden>{NOISE}</p><p><span style='display: none'>{NOISE}</span>",
        f"<article>{STORY}<span class='advert'>{NOISE}</span></article>",
        f"<![odd]><![CDATA[x]]></div></p>{STORY}<a href='cut off",
        f"<nav>{NOISE}</nav><article class='comments-open'>{STORY}</article>",
        f"<main>{STORY}<ol class='commentlist'><li>{NOISE}</ol><div id='adbox'>{NOISE}</div>",
        f"<div id='leftsidebar'>{f'<p>{NOISE}' * 9}</div><div id='maincontent'>{STORY}</div>",
        f"<main><div>{STORY}</div><div><h3>12 Comments</h3>{f'<p>{NOISE}' * 12}</div></main>",
        f"<a href='#a'>Skip</a><div class='sidebar-right'><div class='post'>{STORY}</div></div>",
        f"<div>{STORY}</div><ol>{'<li><div>Ann</div><div>Thanks a lot.</div>' * 3}</ol>",
    ],
    ids=range(19),
)
def test_removes_boilerplate(page):
    assert article_text(page) == STORY_TEXT


def test_blocks_are_decoded_normalised_and_joined_in_document_order():
    page = f"""<article><header><h1> Fish &amp;amp; chips&#33;</h1></header>
        <p><b>{FIRST}<br>next&nbsp;\n line<p>un<i>bro</i>ken <a href="/">link</a></b> end
        <ul><li>one<li>two</ul>loose text<table><tr><td>cell<td>other</table>
        <p><a href="/">Only a link</a></article>"""
    assert article_text(page).split("\n") == [
        "Fish &amp; chips!",
        FIRST,
        "next line",
        "unbroken link end",
        "one",
        "two",
        "loose text",
        "cell",
        "other",
        "Only a link",
    ]


def test_keeps_sibling_elements_that_continue_the_article():
    page = f"""<div><h1>Title</h1><div>{STORY}</div><div><a href="/">{NOISE}</a></div>
        <div><p>{THIRD}</p></div><div>Top</div></div>"""
    assert article_text(page) == f"Title\n{STORY_TEXT}\n{THIRD}"


def test_keeps_lists_and_blockquotes_next_to_top_scoring_container():
    page = f"<div>{STORY * 9}</div><blockquote>{THIRD}</blockquote><ul><li>{FIRST}</ul><ul>{MENU_HTML}"
    assert article_text(page) == "\n".join([STORY_TEXT] * 9 + [THIRD, FIRST])


def test_keeps_article_with_commentary_class_and_comments_heading():
    page = f"<div class='commentary'>{STORY}<h2>Comments</h2><p>{THIRD}</p></div>"
    assert article_text(page) == f"{STORY_TEXT}\nComments\n{THIRD}"


def test_keeps_all_article_sections_regardless_of_length():
    page = f"<article><section>{STORY * 30}</section><section><p>The end.</section></article>"
    assert article_text(page) == "\n".join([STORY_TEXT] * 30 + ["The end."])


def test_ignores_long_ad_when_article_is_short_or_empty():
    page = f"<div class='ad'>{NOISE}</div><article>%s</article><footer>{NOISE}</footer>"
    assert (article_text(page % "<p>Hi"), article_text(page % "")) == ("Hi", "")


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<p><b>", "<li><ul>", "<i><div></i>"]
)
def test_handles_deeply_nested_html(opening):
    assert article_text(opening * 30_000 + STORY) == STORY_TEXT


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*'<>/&#;!-[ x9"=', *"p div a li main td nav script".split()])
    )
)
def test_malformed_html_yields_normalised_lines_without_raising(parts):
    text = article_text("".join(parts))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_returns_one_row_per_edge_case_input(spark):
    huge_char_ref = "<p>a&#" + "9" * 5000 + ";b"
    rows = [
        (1, None),
        (2, ""),
        *[(3, STORY)] * 2,
        (None, STORY * 3000),
        (4, huge_char_ref),
    ]
    pages_df = create_local_df(spark, rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    assert values(extract_articles(pages_df), "page_id text") == [
        (None, "\n".join([STORY_TEXT] * 3000)),
        (1, ""),
        (2, ""),
        *[(3, STORY_TEXT)] * 2,
        (4, "a\N{REPLACEMENT CHARACTER}b"),
    ]
    assert extract_articles(pages_df.limit(0)).isEmpty()
