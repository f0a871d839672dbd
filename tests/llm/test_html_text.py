"""Test article extraction across layouts, with and without descriptive tags or classes. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.corpus import SCHEMAS
from barwright.llm.html_text import extract_main_text, main_text
from barwright.llm.jobs import page_main_text
from barwright.sources.tables import create_small_table
from tests.llm.made_up_pages import STYLES, generate_page_and_article
from tests.llm.samples import read_stored_rows, with_conflicting_columns
from tests.tables import collect_tuples

FIRST_PARAGRAPH = "The river rose overnight, and by dawn the lower town stood in water. Boats, ropes and sandbags were sent."
SECOND_PARAGRAPH = "By noon, the level had begun to fall. The council, which met twice, expects the roads to open on Friday."
PARAGRAPHS = (
    f"<p>{FIRST_PARAGRAPH}</p><h2>Relief</h2><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE = f"Flood {FIRST_PARAGRAPH} Relief Yes. {SECOND_PARAGRAPH}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">All about {name}</a></li>' for name in "ABC")
    + "</ul>"
)
COOKIE_NOTICE = "We use cookies, as everyone does. By reading on, you agree."
USER_COMMENT = (
    "<p>I was there, and it was far worse than this report says. Who pays for it?</p>"
)
COPYRIGHT_NOTICE = "Copyright, all rights reserved."
COMMENTS_WITH_AUTHORS = (
    f'<div><div><a href="/user">reader</a> 3 May</div>{USER_COMMENT * 3}</div>' * 5
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1>{MENU}</header><div role="dialog">{COOKIE_NOTICE}</div><main><article>
        <header><h1>Flood</h1></header>{PARAGRAPHS}<aside>{USER_COMMENT}</aside><footer>{COPYRIGHT_NOTICE}</footer>
        <section><article>{USER_COMMENT * 9}</article></section></article></main><form><p>{COOKIE_NOTICE}</p></form>""",
    "named": f"""<div id="header"><h1>Daily</h1></div><div class="page has-sidebar"><div class="post"><h1>Flood</h1>
        <div class="adSlot">{COOKIE_NOTICE}</div>{PARAGRAPHS}</div><div class="sidebar">{USER_COMMENT * 9}</div>
        <div id="comments">{USER_COMMENT * 30}</div></div><div class="site-footer">{COPYRIGHT_NOTICE}</div>""",
    "meaningless names": f"""<div class="c1">{MENU}</div><div class="c2">{COOKIE_NOTICE}</div><div class="c3"><h1>Flood</h1>
        <div class="c4">{PARAGRAPHS}</div></div><div class="c5"><h3>Views</h3>{f'<div class="c6">{USER_COMMENT}</div>' * 30}
        </div><div class="c7"><p>{COPYRIGHT_NOTICE}</p></div>""",
    "no names": f"""<div><div>{MENU}</div><div><p>{COOKIE_NOTICE}</p></div><div><h2>Flood</h2>{PARAGRAPHS}{MENU}</div>
        <div>{f"<div>{USER_COMMENT}</div>" * 30}</div><div>{COPYRIGHT_NOTICE}</div></div>""",
    "table": f"""<table><tr><td>{MENU}<p>{COOKIE_NOTICE}<td><h1>Flood</h1>{PARAGRAPHS}<tr><td>{COPYRIGHT_NOTICE}</table>""",
    "inside a form": f"""<form><nav>{MENU}</nav><div class="content-sidebar-wrap"><div><h1>Flood</h1>{PARAGRAPHS}
        </div></div><label>Search</label><button>Go</button></form>""",
    "boxes as paragraphs": f"""<div>{MENU}</div><div class="a"><h1>Flood</h1><div class="b">{FIRST_PARAGRAPH}</div><h2>Relief</h2>
        <div class="b">Yes.</div><div class="b">{SECOND_PARAGRAPH}</div></div><div class="c">{COPYRIGHT_NOTICE}</div>""",
    "nested boxes": f"""<div><h1>Daily</h1>{MENU}</div><div><div><h1>Flood</h1><table><tr><td>{FIRST_PARAGRAPH}</table>
        <div><h2>Relief</h2></div><p>Yes.</p><div><p>{SECOND_PARAGRAPH}</p></div></div><div>{USER_COMMENT}</div></div>""",
    "line breaks": f"""<div class="a">{COOKIE_NOTICE}</div><div class="b"><b>Flood</b><br>{FIRST_PARAGRAPH}<br><br>Relief<br>Yes.<br>
        {SECOND_PARAGRAPH}</div><div class="c">{COPYRIGHT_NOTICE}</div>""",
    "named sections": f"""<section class="a"><p>{COOKIE_NOTICE}</p></section><section class="b"><h1>Flood</h1>{PARAGRAPHS}
        </section><section class="c"><p>{COPYRIGHT_NOTICE}</p></section>""",
    "nameless sections": f"""<section><p>{COOKIE_NOTICE}</p></section><section><h1>Flood</h1>{PARAGRAPHS}</section>
        <section><h3>About</h3>{USER_COMMENT}</section><section><p>{COPYRIGHT_NOTICE}</p></section>""",
    "sections as chapters": f"""<nav><section>{MENU}</section></nav><section><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></section>
        <section><h2>Relief</h2><p>Yes.</p></section><section><p>{SECOND_PARAGRAPH}</p></section>""",
    "announced comments": f"<article><h1>Flood</h1>{PARAGRAPHS}<div><h3>12 Comments</h3>{USER_COMMENT * 12}</div></article>",
    "comments between chapters": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Kommentare (2)</h2>
        {f"<div><h2>reader</h2>{USER_COMMENT}</div>" * 2}<h2>Relief</h2><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></article>""",
    "header of a post": f"""<header>{MENU}</header><div class="post"><header><h1>Flood</h1></header>{PARAGRAPHS}""",
    "wrapper named like furniture": f"""<div class="layout-sidebar"><div class="post"><h2>Flood</h2>{PARAGRAPHS}</div>
        <div class="sidebar">{USER_COMMENT}</div></div><div>{COPYRIGHT_NOTICE}</div>""",
    "thread in the article": f"<article><h1>Flood</h1>{PARAGRAPHS}<section><h3>Views</h3>{COMMENTS_WITH_AUTHORS}</section>",
    "long thread below": f"<div><div><h1>Flood</h1></div><div>{PARAGRAPHS}</div></div><div>{COMMENTS_WITH_AUTHORS}</div>",
    "comments as articles": f"""<div><h1>Flood</h1>{PARAGRAPHS}</div>
        <div>{f"<article><div>reader, 3 May</div>{USER_COMMENT * 2}</article>" * 3}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<head><title>Daily</title><style>p{}</style><script>var end = "</p>";</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>A &amp; B &lt;b&gt; &#233;&#x1F600; &amp;amp; AT&T",
            "A & B <b> é😀 &amp; AT&T",
        ),
        (
            "<p> un<b>bro</b>ken,\n\t <i>spaced</i><br>out <!-- not this --></p>",
            "unbroken, spaced out",
        ),
        (
            "<P><b>One.<p>Two.<ul><li>three<li>four</ul></div></span>",
            "One. Two. three four",
        ),
        (
            "<article><p>Text.</p><table><tr><td>1<td>2</table><blockquote>Said.</blockquote>",
            "Text. 1 2 Said.",
        ),
        (
            '<article><p>See <a href="/x">this rather long link</a>.</p></article>',
            "See this rather long link.",
        ),
        (
            '<p>Shown.<span hidden>Not.</span><span style="display: none">Nor.</span></p>',
            "Shown.",
        ),
        ('<p>1 < 2.</p><![odd]><p>Cut off.</p><a href="', "1 < 2. Cut off."),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        (
            f'<nav>{MENU}</nav><div class="ad">{COOKIE_NOTICE}</div><article></article><footer>{COPYRIGHT_NOTICE}</footer>',
            "",
        ),
        (
            '<div class="ad3f"><p>Text.</p></div><div class="ad3">Buy, buy, buy!</div>',
            "Text.",
        ),
        (MENU, ""),
        ("plain text", "plain text"),
        (
            "<article><p>How.</p>" + "<div><b>Step</b><p>Stir it.</p></div>" * 2,
            "How. Step Stir it. Step Stir it.",
        ),
        (
            f"<div>{PARAGRAPHS}</div><div><h2>About</h2><p>{COOKIE_NOTICE}</p></div>",
            ARTICLE.removeprefix("Flood "),
        ),
        (
            f"<article><h1>Flood</h1><h4>2 comments</h4><p>{FIRST_PARAGRAPH}</p></article>",
            f"Flood 2 comments {FIRST_PARAGRAPH}",
        ),
        (
            f"<p>{FIRST_PARAGRAPH}</p><h2>Comments by the mayor</h2><p>{SECOND_PARAGRAPH}</p>",
            f"{FIRST_PARAGRAPH} Comments by the mayor {SECOND_PARAGRAPH}",
        ),
    ],
    ids=range(16),
)
def test_decoding_and_whitespace_match_browser_rendering(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("style", STYLES)
def test_exact_match_rate_on_random_layouts(style):
    pages = [generate_page_and_article(seed, style) for seed in range(1000, 1300)]
    n_exact_matches = sum(main_text(page) == article for page, article in pages)
    assert n_exact_matches >= len(pages) * (
        1 if style in ("semantic", "named") else 0.9
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", "".join(LAYOUTS.values()))
            + [*"<>&#;![-'\"/ x", "<![", "&#x"]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()
    assert "  " not in text


def test_sample_pages_match_article_element_text(spark, sample_dir):
    def build_expected_row(page):
        article_html = re.search(
            "<article>(.*)</article>", page["html"], re.DOTALL
        ).group(1)
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = sorted(map(build_expected_row, read_stored_rows(sample_dir, "pages")))
    assert collect_tuples(page_main_text(spark, sample_dir), "page_id") == expected


def test_handles_edge_case_pages_and_empty_input(spark):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        *[(3, "u", "<p>😀</p>", "😀")] * 2,
        (4, "u", "<div><span>" * 20_000 + "Deep.", "Deep."),
        (
            None,
            "u",
            "<p>Again, and again.</p>" * 30_000,
            " ".join(["Again, and again."] * 30_000),
        ),
    ]
    pages_df = with_conflicting_columns(
        create_small_table(spark, [case[:3] for case in cases], SCHEMAS["pages"])
    )
    assert collect_tuples(extract_main_text(pages_df), "page_id") == [
        (i, url, text, len(text)) for i, url, _, text in cases
    ]
    assert collect_tuples(extract_main_text(pages_df.limit(0))) == []
