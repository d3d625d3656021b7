"""Tests for article extraction from synthetic HTML pages with varied layouts."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemend.llm.articles import (
    extract_article_text,
    detect_content_regions,
    extract_articles,
    gaussian_kernel,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_sorted,
    table,
    with_colliding_columns,
    words,
)

ONE, TWO, THREE, OTHER = (" ".join(words(50, seed)) + "." for seed in range(4))
BODY = f"<p>{ONE}</p><h2>Part</h2><p>{TWO}</p><ul><li>a</li><li>b</li></ul><p>End.</p>"
ARTICLE = ["Title", ONE, "Part", TWO, "a", "b", "End."]
LINKS = "<ul>" + '<li><a href="/x">Some other page</a></li>' * 6 + "</ul>"
TAGS = "p div li td h1 html header nav main article form section span".split()
HTML_FRAGMENTS = [
    fragment
    for tag in TAGS
    for fragment in (f"<{tag}>", f"</{tag}>", f"<{tag} role=main>")
]
HTML_FRAGMENTS += ["<a href=x>", "<br>", "<![", "<!--", "&#", "<", " ", "x", "y", ONE]


def blocks(spark, pages):
    rows = collect_sorted(
        extract_articles(table(spark, enumerate(pages), "doc_id int, html string"))
    )
    return [row.text.split("\n\n") if row.text else [] for row in rows]


def test_extracts_same_article_from_every_layout(spark):
    story = f"<h1>Title</h1>{BODY}"
    comment = f"<div><b>Sam</b><p>{OTHER}</p></div>"
    pages = [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{story}</article>"
        f"<aside><p>{OTHER * 9}</p></aside><footer>{OTHER}</footer>",
        f'<div id="topNav">{LINKS}</div><div class="cookie-bar">{OTHER}</div>'
        f'<div class="post">{story}</div><div id="comments">{comment * 9}</div>',
        f"<div>{LINKS}</div><div>{story}</div><div>{LINKS}</div><div>{comment * 9}</div>"
        "<div>&copy; Nobody</div>",
        f"<table><tr><td>{LINKS}<td>{story}<tr><td>Contact us</table>",
        f'<body class="has-sidebar"><form><div class="sidebar-layout"><div>{story}</div>'
        f'<div class="sidebar">{OTHER}</div></div></form></body>',
        f"<main><article><header><h1>Title</h1><p>By Sam</p></header>{BODY}{LINKS}"
        f'<div class="ad">{OTHER}</div><form><p>Join us</p></form><p hidden>{OTHER}</p>'
        f'<section class="comments"><article><p>{OTHER * 9}</p></article></section></article>',
        f"<h1>Title</h1><div>{BODY}</div>{LINKS}",
        f"{LINKS}<div>{''.join(f'<div>{block}</div>' for block in ARTICLE)}</div><div>Hi</div>",
        f"<main><div>{story}</div><div>{comment * 9}</div></main>",
        f'<article class="has-comments">{story}<article>{OTHER}</article></article>',
        f"<div>{story}</div>{LINKS}<div><div><h4>Sam</h4><p>{OTHER * 3}</p></div></div>",
        f"<div>{OTHER}</div>{story}<div>{comment * 2}</div>",
        f'<div><h1>Title</h1><p>{ONE}</p><div class="rest"><h2>Part</h2><p>{TWO}<li>a<li>b<p>End.',
        f"<section><h1>Title</h1><p>{ONE}</p></section><section><h2>Part</h2><p>{TWO}</p>"
        "<ul><li>a<li>b</ul><p>End.</section>",
        f"<title>No</title><style>p{{}}</style><script>x='</p>'</script>{LINKS}{story}<!-- no -->",
    ]
    for page, actual in zip(pages, blocks(spark, pages)):
        assert actual == ARTICLE, page


def test_decodes_entities_and_normalizes_whitespace(spark):
    cases = {
        "<p> a\n\t b&amp;c &eacute;&#x20000; <b>bo</b>ld<br>d </p>": [
            "a b&c é𠀀 bold d"
        ],
        "<article><p><b>one<br><p>two<br> <br>three": ["one", "two", "three"],
        f'<p>{ONE}<p>See <a href="x">this</a> too.<p><a href="y">Source</a><p>{THREE}': [
            ONE,
            "See this too.",
            "Source",
            THREE,
        ],
        "just 1 < 2 R&D": ["just 1 < 2 R&D"],
        '<p>cut off <a href="x': ["cut off"],
        "<p>never closed" + "<a " * 100_000: ["never closed"],
        "<p>a<![if x]>b&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;": ["ab\ufffdA"],
    }
    assert blocks(spark, cases) == list(cases.values())


def test_pages_without_article_return_empty_text(spark):
    pages = [
        None,
        "",
        "<html></html>",
        LINKS,
        f"<nav>{ONE}</nav><footer>{TWO}</footer>",
        "",
        "",
    ]
    assert blocks(spark, pages) == [[]] * len(pages)


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    actual = blocks(spark, [f"<p>{ONE}</p>" * 20_000, "<div><span>" * 20_000 + ONE])
    assert actual == [[ONE] * 20_000, [ONE]]


def test_smoothing_extends_content_region_across_short_line():
    ratios = np.array([1, 1, 1, 0, 200, 1, 300, 0, 1, 1, 1], float)
    is_content = detect_content_regions(ratios, np.array([0.25, 0.5, 0.25]))
    assert (
        is_content[4:7].all() and not is_content[:3].any() and not is_content[8:].any()
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = extract_article_text("".join(fragments), gaussian_kernel(1))
    assert text == text.strip() and "  " not in text and "\n\n\n" not in text


def test_handles_colliding_columns_and_empty_input(spark):
    schema = "html string, text string"
    pages_df = with_colliding_columns(table(spark, [("<p>a", "mine")], schema))
    assert_colliding_columns_preserved(extract_articles(pages_df), "text")
    assert extract_articles(table(spark, [], schema)).collect() == []
