"""Tests for HTML main text extraction. All pages, including their comments and malformed markup, are synthetic."""

import html
import re
from itertools import combinations, product
from random import Random

import pytest

from rentloom.functions.sql import create_literal_df
from rentloom.llm import html_extraction, queries
from rentloom.llm.html_examples import generate_synthetic_pages
from rentloom.llm.html_extraction import main_text
from rentloom.llm.html_features import FEATURES
from rentloom.llm.min_cut import find_min_cut_source_side
from tests.llm.corpus import with_conflicting_columns

ARTICLE_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town stood in water."
)
UNRELATED_PARAGRAPH = (
    "Something else entirely is said here, at a length that could pass for an article."
)
BODY_HTML = f"<p>{ARTICLE_PARAGRAPH}<p>It <a href=/x>fell</a> a<b>gain</b>.<h2>After</h2><ul><li>Mud<li>Silt</ul><p>{ARTICLE_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Flood\n\n{ARTICLE_PARAGRAPH}\n\nIt fell again.\n\nAfter\n\nMud\n\nSilt\n\n{ARTICLE_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<a href=/>Home</a> | <a href=/a>News of the day</a> | <a href=/b>About us</a>"
)
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header><h1>Flood</h1><p>Share</p></header>{BODY_HTML}"
    f"<div class='ad-slot'><p>{UNRELATED_PARAGRAPH}</div><section id=comments><article><p>{UNRELATED_PARAGRAPH * 9}</article></section></article>"
    f"<aside><p>{UNRELATED_PARAGRAPH}</aside></main><form><label>Mail</label></form><footer><p>{UNRELATED_PARAGRAPH}</footer>",
    f"<title>Flood - Site</title><div>{NAV_LINKS_HTML}</div><div>We use cookies.</div><div><h1>Flood</h1><div>{BODY_HTML}</div></div>"
    f"<div><h3>More</h3><ul><li><a href=/1>{UNRELATED_PARAGRAPH}</a></ul></div><div>&copy; Site</div>",
    f"<body class=has-sidebar><form><div class='page with-sidebar'><div class=postBody><h1>Flood</h1>{BODY_HTML}</div>"
    f"<div class=sideBar><p>{UNRELATED_PARAGRAPH}</div></div></form>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Flood</h1>{BODY_HTML}<tr><td>Printed in 1999</table>",
    f"<article><h1>Flood</h1><p hidden>{UNRELATED_PARAGRAPH}</p><script>'</p>'</script>{BODY_HTML}<ul><li><a href=/1>Next story</a>"
    f"<li><a href=/2>Earlier story</a></ul><noscript><p>{UNRELATED_PARAGRAPH}</p></noscript></article><div><p>{UNRELATED_PARAGRAPH * 5}</div>",
    f"<div><div><h1>Flood</h1>{BODY_HTML}<div><h3>Comments (2)</h3><p>{UNRELATED_PARAGRAPH * 9}<p>{UNRELATED_PARAGRAPH}</div></div></div>"
    f"<div><div><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}</div></div>",
]


@pytest.mark.parametrize(
    "page",
    LAYOUTS,
    ids=["landmarks", "bare", "wrapped", "table", "inline extras", "unnamed"],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == EXPECTED_TEXT


MISLEADING_LAYOUTS = {
    "topic classes": f"<div class='post category-social tag-search'><h1>Flood</h1>{BODY_HTML}</div>"
    f"<div class=sidebar><p>{UNRELATED_PARAGRAPH * 9}</div>",
    "short article": f"<div class=sidebar-left><article><h1>Flood</h1>{BODY_HTML}</article></div><footer>{UNRELATED_PARAGRAPH * 9}",
    "teaser": f"<div><h1>Flood</h1>{BODY_HTML}</div><div class=sidebar><article><h1>Else</h1><p>{UNRELATED_PARAGRAPH}</article></div>",
    "comments in the article": f"<article><h1>Flood</h1>{BODY_HTML}<h3>3 comments</h3><div><h4>Ana</h4><p>{UNRELATED_PARAGRAPH}</div>",
    "flat comments": f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{BODY_HTML}<h2>Comments</h2><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}</div>",
    "header beside": f"<title>Flood | Site</title><main><header><h1>Flood</h1></header><article>{BODY_HTML}</article>",
    "named header": f"<title>Flood | Site</title><header><h1>Site</h1></header><div class=post>"
    f"<div class=entry-header><h1>Flood</h1></div><div class=entry-content>{BODY_HTML}</div></div>",
    "role": f"<div role=main><h1>Flood</h1>{BODY_HTML}</div><div><p>{UNRELATED_PARAGRAPH * 15}</div>",
    "shareable body": f"<article><h1>Flood</h1><div class='entry-content share-enabled'>{BODY_HTML}</div></article>",
    "body in a widget": f"<article><h1>Flood</h1><div class=elementor-widget-container>{BODY_HTML}</div></article>",
    "layout class": f"<nav>{NAV_LINKS_HTML}</nav><div class='layout sidebar-right'><div><h2>Flood</h2>{BODY_HTML}</div>"
    f"<div class=sidebar><p>{UNRELATED_PARAGRAPH}</div></div>",
    "page-wide form": f"<form><div>{NAV_LINKS_HTML}</div><div><h2>Flood</h2>{BODY_HTML}</div></form>",
    "neutral notice": f"<div><h1>Flood</h1>{BODY_HTML}<div class=bar><p>We use cookies to improve your experience.</div>",
    "readers": f"<article><h1>Flood</h1>{BODY_HTML}<h2>What readers say</h2><div><p>{UNRELATED_PARAGRAPH}</div><div><p>{UNRELATED_PARAGRAPH}</div>",
    "bylines": f"<article><h1>Flood</h1>{BODY_HTML}<div><b>Ana</b><p>{UNRELATED_PARAGRAPH}</div><div><b>Bo</b><p>{UNRELATED_PARAGRAPH}</div>",
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_exact_article_despite_misleading_markup(layout):
    assert main_text(MISLEADING_LAYOUTS[layout]) == EXPECTED_TEXT


def test_keeps_header_lead_and_widget_paragraphs():
    lead_page = f"<article><header><h1>Flood</h1><p>{UNRELATED_PARAGRAPH}</p></header>{BODY_HTML}</article>"
    assert main_text(lead_page) == EXPECTED_TEXT.replace(
        "Flood", f"Flood\n\n{UNRELATED_PARAGRAPH}"
    )
    widget_page = (
        f"<nav>{NAV_LINKS_HTML}</nav><div><h1>Flood</h1>"
        + f"<div class=widget><div><p>{ARTICLE_PARAGRAPH}</div></div>" * 4
    )
    assert main_text(widget_page) == "Flood" + f"\n\n{ARTICLE_PARAGRAPH}" * 4


def test_exact_match_rate_on_held_out_pages_with_obfuscated_class_names():
    def reverse_class_names(page):
        return re.sub(
            "class='([^']*)'", lambda match: f"class='{match[1][::-1]}'", page
        )

    assert (
        sum(
            main_text(reverse_class_names(page)) == text
            for page, text in generate_synthetic_pages(1000, seed=99)
        )
        > 850
    )


def test_link_only_paragraph_is_kept_only_with_smoothness_edges(monkeypatch):
    page = f"<div class=xq><h1>Flood</h1><p>{ARTICLE_PARAGRAPH}<p><a href=/r>Read what the council reported.</a><p>{ARTICLE_PARAGRAPH}</div>"
    assert "council" in main_text(page)
    monkeypatch.setattr(html_extraction, "_smoothness_edges", lambda page: [])
    assert "council" not in main_text(page)


def test_keeps_anchors_code_and_table_rows_with_boilerplate_like_names():
    page = (
        f"<article><h1>Flood</h1><h2 id=related-work>Related work</h2><p>{ARTICLE_PARAGRAPH}"
        "<section id=side-effects><h2>Side effects</h2><p>Mud</br>and silt.</section>"
        "<pre><span class=comment># a note</span></pre><table><tr class=header><th>Year<tr><td>1999</table>"
        f"<section id=newsletter><h2>Newsletter</h2><p>{UNRELATED_PARAGRAPH}</section></article>"
    )
    expected = [
        "Flood",
        "Related work",
        ARTICLE_PARAGRAPH,
        "Side effects",
        "Mud and silt.",
        "# a note",
        "Year",
        "1999",
    ]
    assert main_text(page).split("\n\n") == expected


def test_min_cut_finds_minimum_cost_labelling():
    rng = Random(12)
    for _ in range(200):
        terminals = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (a, b, rng.randint(0, 6))
            for a, b in combinations(range(7), 2)
            if rng.random() < 0.4
        ]

        def cost(labels):
            unary_cost = sum(
                abs(value)
                for value, label in zip(terminals, labels)
                if (value > 0) != label
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(find_min_cut_source_side(terminals, edges)) == min(
            product((False, True), repeat=7), key=cost
        )


def test_smoothing_keeps_low_confidence_block_between_content_blocks():
    weights = {**dict.fromkeys(FEATURES, 0), "bias": -1, "ends_sentence": 5}
    assert main_text("<p>One.<p>two<p>Three.", weights) == "One.\n\ntwo\n\nThree."
    assert main_text("<p>two", weights) == ""


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        "<p>a &amp;lt; b&#33;\n c<br>d&nbsp;e < f &am": "a &lt; b! c d e < f &am",
        "</div><![odd[x]]><p>Cut off.<a href='": "Cut off.",
        "<div>" * 20_000 + "<p>Deep.": "Deep.",
        "<article>" + "<p><b>Again." * 20_000: "\n\n".join(["Again."] * 20_000),
    }
    pages_df = with_conflicting_columns(
        create_literal_df(
            spark, [(page,) for page in [*expected, None]], "html string"
        ),
        "text",
    )
    assert [row.text for row in html_extraction.with_main_text(pages_df).collect()] == [
        *expected.values(),
        "",
    ]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet").drop("url")
    for row in pages_df.join(
        queries.main_text(spark, sample_dir), "page_id", "left"
    ).collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert row.n_chars == len(row.text)


def test_fit_weights_learns_from_labels(spark):
    text_without_title = EXPECTED_TEXT.removeprefix("Flood\n\n")
    labelled_df = create_literal_df(
        spark,
        [(page, text_without_title) for page in LAYOUTS],
        "html string, text string",
    )
    weights = html_extraction.fit_weights(labelled_df.coalesce(1))
    assert (
        main_text(
            f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Drought</h1>{BODY_HTML}</article>",
            weights,
        )
        == text_without_title
    )
