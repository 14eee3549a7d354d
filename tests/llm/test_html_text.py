"""Main-text extraction. All pages are made up for the tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forkline.llm.html_text import extract_main_text, extract_main_blocks
from tests.llm.corpus import make_df, with_extra_columns
from tests.support import get_physical_plan, collect_rows

ENGLISH_PARAGRAPH = " ".join(
    ["The ferry leaves at dawn, and it is the only way to reach the island in winter."]
    * 3
)
GERMAN_PARAGRAPH = " ".join(
    ["Die Fähre ist im Winter der einzige Weg, und sie fährt nicht bei Sturm."] * 3
)
READER_COMMENT = " ".join(
    ["I was on that ferry with my aunt, and we did not like it at all."] * 9
)
KEYWORDS = " ".join(["cheap ferry tickets island deals"] * 6)
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
ARTICLE_HTML = f"<h1>Ferry</h1><p>{ENGLISH_PARAGRAPH}</p><p>Really.</p><h2>Winter</h2><p>{GERMAN_PARAGRAPH}</p><p>The end.</p>"
ARTICLE_BLOCKS = [
    "Ferry",
    ENGLISH_PARAGRAPH,
    "Really.",
    "Winter",
    GERMAN_PARAGRAPH,
    "The end.",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{READER_COMMENT}</footer>",
    "main": f"<div>{READER_COMMENT[:200]}</div><main>{ARTICLE_HTML}<aside>{READER_COMMENT}</aside></main>",
    "named": f"<div id=topNav>Menu</div><div class=post>{ARTICLE_HTML}</div><div class=comments><p>{READER_COMMENT}</div>",
    "bare": f"<div>Welcome</div>{LINKS}<div>{ARTICLE_HTML}</div>{LINKS}<div>{KEYWORDS}</div><div>© 2026</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td class=sidebar>{READER_COMMENT}<tr><td>Imprint</table>",
    "wrapped": f"<form><div class='page has-sidebar'>{ARTICLE_HTML}<div class=sidebar>{ENGLISH_PARAGRAPH}</div></div></form>",
    "comments": f"<article>{ARTICLE_HTML}<section id=comments><article><p>{READER_COMMENT}</article></section></article>",
    "nested remarks": f"<article>{ARTICLE_HTML}<article><p>{READER_COMMENT}</p></article></article>",
    "teasers": f"<article><h3>More</h3><p>{ENGLISH_PARAGRAPH}</article><article>{ARTICLE_HTML}</article>",
    "notices": f"<div class=cookie-notice>{READER_COMMENT}</div>{ARTICLE_HTML}<form><p>{ENGLISH_PARAGRAPH}<input></form><p hidden>{READER_COMMENT}",
    "scripts": f"<title>T</title><style>p{{}}</style><script>s='</p>{ENGLISH_PARAGRAPH}'</script><!-- {ENGLISH_PARAGRAPH} -->{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_blocks(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")[0]
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize(
    ("before", "after", "kept"),
    [
        (ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH, True),
        (ENGLISH_PARAGRAPH, KEYWORDS, False),
        (LINKS, LINKS, False),
    ],
)
def test_short_blocks_inherit_label_from_nearest_classified_neighbours(
    before, after, kept
):
    blocks, _ = extract_main_blocks(
        f"<div>{before}</div><div>One</div><div>Two</div><div>{after}</div>"
    )
    assert ("One" in blocks) == ("Two" in blocks) == kept
    assert KEYWORDS not in blocks


def test_article_keeps_short_lines_and_drops_ads_and_link_lists():
    page = f"<article><header><h1>Hi</h1>By me</header><div class=ad>Buy</div><p>Yes.<div class=ad>Buy</div>{LINKS}"
    assert extract_main_blocks(page)[0] == ["Hi", "Yes."]


def test_article_without_semantic_tags_keeps_short_lines_and_drops_adjacent_boilerplate():
    article = f"<div><h1><a href=/>Hi</a></h1><div class=ad>Buy</div><div>{KEYWORDS}</div><div>Yes.</div></div>"
    page = f"{LINKS}<div>{READER_COMMENT[:90]}</div>{article}<p>© 2026{LINKS}"
    assert extract_main_blocks(page)[0] == ["Hi", KEYWORDS, "Yes."]


def test_normalizes_html_entities_inline_markup_and_whitespace():
    page = "<article><p> a&amp;b&nbsp;&#233;\n\t<b>bo</b>ld<br>&lt;p&gt; <button>Go</button><p><b>open<br><br>next"
    assert extract_main_blocks(page)[0] == ["a&b é bold <p>", "open", "next"]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <a\thref> </a> <article> </article> <div\thidden> </div> <h1> <br> <p/> <svg> "
            "<script> <main> <form> <![ <!-- < > & &#0; &#xD800; text".split(" ")
            + ["&#" + "9" * 5000, ENGLISH_PARAGRAPH]
        )
    )
)
def test_handles_malformed_html(fragments):
    blocks, total_blocks = extract_main_blocks("".join(fragments))
    assert len(blocks) <= total_blocks and all(
        block.encode() and block == " ".join(block.split()) for block in blocks
    )


def test_handles_edge_case_pages_duplicates_and_column_name_collisions(spark):
    deeply_nested_html = "<article>" + "<div><b>line" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, LINKS),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (None, deeply_nested_html),
    ]
    pages_df = with_extra_columns(
        make_df(spark, "page_id long, html string", rows), "text", "n_chars", "_fields"
    )
    expected_texts = [
        "",
        "",
        "",
        *["\n".join(ARTICLE_BLOCKS)] * 2,
        "\n".join(["line"] * 30_000),
    ]
    result_df = extract_main_text(pages_df)
    assert collect_rows(result_df, "text", "n_chars", "_fields") == [
        (text, len(text), "extra") for text in expected_texts
    ]
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and extract_main_text(pages_df.limit(0)).isEmpty()
    )
