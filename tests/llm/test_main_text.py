from __future__ import annotations

import html
import re

import pytest

from showledger.llm import queries
from showledger.llm.main_text import extract_main_text, extract_page_text
from tests.support import make_df, sorted_rows

# These pages, including their notices and reader comments, are synthetic test data.
FIRST_PARAGRAPH = "The harbor reopened on Monday, after a winter of repairs, and the ferries left on time."
SECOND_PARAGRAPH = "Traders, who had waited for months, said that the delay cost them dearly. Few remain."
THIRD_PARAGRAPH = "The council, for its part, promised a review; it has not said when that work will begin."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Not yet.</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_LINES = [
    "Harbor opens",
    FIRST_PARAGRAPH,
    SECOND_PARAGRAPH,
    "Not yet.",
    THIRD_PARAGRAPH,
]
COMMENT_TEXT = "I read this twice, and honestly, I disagree with every word of it. Who checks these?"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(30)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{COMMENT_TEXT}</p></header><nav><ul>{NAV_LINKS_HTML}</ul></nav>
        <main><article><header><h1>Harbor opens</h1></header><div>{BODY_HTML}</div>
        <aside><p>{COMMENT_TEXT}</p></aside><footer>{COMMENT_TEXT}</footer></article>
        <section id="comments">{f"<article><p>{COMMENT_TEXT}</p></article>" * 20}</section></main>""",
    "named": f"""<div class="cookieNotice"><p>{COMMENT_TEXT}</p></div><div class="page has-sidebar">
        <div class="story"><h1>Harbor opens</h1>{BODY_HTML}<div class="ad-slot">{COMMENT_TEXT}</div>
        <form><p>{COMMENT_TEXT}</p><input name="mail"></form></div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    "unnamed": f"""<div class="a"><ul>{NAV_LINKS_HTML}</ul></div><div class="b">Buy now, pay later.</div>
        <div class="c"><h1>Harbor opens</h1><div class="d">{BODY_HTML}</div></div>
        <div class="e"><p>Printed somewhere, 2020.</p></div>""",
    "unnamed comments": f"""<div><div class="k"><h1>Harbor opens</h1>{BODY_HTML}</div>
        <div class="m">{f'<div class="n"><b>Reader</b><p>{COMMENT_TEXT}</p></div>' * 3}</div></div>""",
    "teaser article": f"""<div class="k"><h1>Harbor opens</h1>{BODY_HTML}</div>
        <div class="m"><article><p>Also today: rain, again.</p></article></div>""",
    "table": f"""<form id="all"><table><tr><td><ul>{NAV_LINKS_HTML}</ul><td class="x"><h1>Harbor opens</h1>
        {BODY_HTML.replace("</p>", "")}<tr><td>Contact us.</table></form>""",
    "topic names": f"""<nav><ul>{NAV_LINKS_HTML}</ul></nav><article class="post category-social tag-ads">
        <h2>Harbor opens</h2>{BODY_HTML}</article><div class="widget_tag_cloud">{COMMENT_TEXT}</div>""",
    "layout names": f"""<div class="content-with-sidebar"><div class="story no-comments">
        <h2>Harbor opens</h2>{BODY_HTML}</div><div class="sidebar-no-border">{COMMENT_TEXT}</div></div>""",
    "page in a form": f"""<form id="all"><nav><ul>{NAV_LINKS_HTML}</ul></nav><div><h2>Harbor opens</h2>
        {BODY_HTML}</div><footer>{COMMENT_TEXT}</footer></form>""",
    "insets": f"""<article><h1>Harbor opens</h1><div role="alertdialog">{COMMENT_TEXT}</div>{BODY_HTML}
        <div class="paywall"><p>{COMMENT_TEXT}</p></div><div id="disqus_thread">{COMMENT_TEXT}</div>
        <div itemprop="comment"><p>{COMMENT_TEXT}</p></div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page).split("\n\n") == ARTICLE_LINES


def test_smoothing_keeps_headings_lists_and_quotes_between_paragraphs():
    short_blocks = (
        "<h2>Costs</h2><ul><li>Cranes<li>Piers</ul><blockquote><p>Too slow</blockquote>"
    )
    blocks = extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}{short_blocks}<p>{SECOND_PARAGRAPH}</article>"
    ).split("\n\n")
    assert blocks == [
        FIRST_PARAGRAPH,
        "Costs",
        "Cranes",
        "Piers",
        "Too slow",
        SECOND_PARAGRAPH,
    ]
    assert (
        extract_page_text(
            f"<div><p>{FIRST_PARAGRAPH}{short_blocks}<p>{SECOND_PARAGRAPH}</div>"
        ).split("\n\n")
        == blocks
    )


def test_content_derived_ids_and_classes_are_not_boilerplate_markers():
    heading = '<h2 id="social-effects">Social effects</h2>'
    code = '<pre>fare = 2 <span class="comment"># per trip</span></pre>'
    blocks = extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}{heading}{code}</article>"
    ).split("\n\n")
    assert blocks == [FIRST_PARAGRAPH, "Social effects", "fare = 2 # per trip"]


def test_form_with_own_footer_is_not_treated_as_article():
    form = f"<form><p>{COMMENT_TEXT}</p><footer>We never share it.</footer></form>"
    assert extract_page_text(form) == ""


def test_hidden_emphasis_closes_at_matching_end_tag():
    page = "<p>One <em hidden>no <em>no</em> no</em>two, <b>three.<p>Four,</b> five."
    assert extract_page_text(page) == "One two, three.\n\nFour, five."


def test_inline_end_tag_does_not_close_nested_block():
    page = f"<article><span><p>{FIRST_PARAGRAPH}</span> {SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></article>"
    assert extract_page_text(page).split("\n\n") == [
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        THIRD_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a &amp;lt; <b>b</b>c&#233;\n\t&copy;<br>d </p>", "a &lt; bcé © d"),
        ('<script>x="<p>no</p>"</script><style>p{}</style><!-- <p>no --><p>yes', "yes"),
        ('<p>one<span hidden>no</span><span style="display: none">no</span>.', "one."),
        ("<div>One, two.<br> <br>Three, four.</div>", "One, two.\n\nThree, four."),
        ("</p></div>1 < 2 <![odd[ x ]]>and more", "1 < 2 and more"),
        (
            "<nav>Home</nav><div class='ad'>Buy.</div><article></article><footer>End.</footer>",
            "",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut" + '<a b="' * 50_000, "cut"),
        ("a&#" + "1" * 5000 + ";b &amp", "a\ufffdb &"),
    ],
    ids=[
        "references",
        "code",
        "hidden",
        "breaks",
        "stray",
        "no article",
        "deep",
        "cut",
        "number",
    ],
)
def test_converts_markup_to_plain_text(page, text):
    assert extract_page_text(page) == text


def test_edge_cases_return_one_row_per_input_row(spark):
    schema = "page_id long, url string, html string, text int"
    long_html = "<p>🙂 b.</p>" * 20_000
    rows = [
        (1, "u", None, 0),
        (None, None, "", 0),
        (2, "u", long_html, 0),
        *[(3, "u", "<p>é", 0)] * 2,
    ]
    assert sorted_rows(extract_main_text(make_df(spark, schema, rows))) == sorted_rows(
        [
            (1, "u", "", 0),
            (None, None, "", 0),
            (2, "u", "\n\n".join(["🙂 b."] * 20_000), 119_998),
            *[(3, "u", "é", 1)] * 2,
        ]
    )
    assert extract_main_text(make_df(spark, schema, [])).isEmpty()


def test_sample_page_text_matches_article_element(spark, medium_dataset):
    pages = queries.read_table(spark, medium_dataset, "pages").select("page_id", "html")
    for page in (
        queries.page_texts(spark, medium_dataset).join(pages, "page_id").collect()
    ):
        blocks = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].split(
            "<p>"
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n\n".join(filter(None, texts))
