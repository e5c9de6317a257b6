import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from snaplake.llm import queries
from snaplake.llm.html_text import extract_main_text, html_to_main_text
from snaplake.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_passed_through,
    generate_sentence,
    with_clashing_columns,
)

# The pages in this file are synthetic test data.
ONE = generate_sentence(1, 70)
TWO = generate_sentence(2, 70)
CHATTER = generate_sentence(3, 70)
NOUNS = ", ".join(["hops", "malt", "yeast", "water"] * 5)
NAV_LINKS = '<div><a href="/">Home</a> <a href="/news">News</a></div>'

PAGES = {
    "furniture": (
        f"""<header><h1>Site</h1></header><div id="cookieNotice"><p>{CHATTER}</div>
        <main><article><header><h1>Title</h1><p>By a writer</header><p>{ONE}<div class="ad">{CHATTER}</div><p>So.
        <form><label>Mail</label></form><section class="comments"><article><p>{CHATTER}</article></section>
        </article><aside>{CHATTER}</aside></main><div>{CHATTER}</div><footer>{CHATTER}</footer>""",
        ["Title", ONE, "So."],
    ),
    "no telling markup": (
        f"{NAV_LINKS}<div>Log in</div><div><h2>Title</h2><p>{ONE}</p><p>Yes.</p><p>{TWO}</p><p>End.</p></div>"
        f"<div>Imprint</div>{NAV_LINKS}<div>{'cheap offer ' * 20}</div>",
        ["Title", ONE, "Yes.", TWO, "End."],
    ),
    "a paragraph without stop words": (
        f"<div><p>{ONE}<p>{NOUNS}<p>{TWO}</div>",
        [ONE, NOUNS, TWO],
    ),
    "a named article": (
        f'{NAV_LINKS}<div class="post"><h1>Title</h1><p>{NOUNS}</div><p>{CHATTER}',
        ["Title", NOUNS],
    ),
    "flat page": (
        f"{NAV_LINKS}<h2>Title</h2><p>{ONE}</p><p>Share</p>{NAV_LINKS}",
        ["Title", ONE],
    ),
    "a form around everything": (
        f'<body class="sidebar"><form>{NAV_LINKS}<h1>Title</h1><p>{ONE}</form></body>',
        ["Title", ONE],
    ),
    "references and inline markup": (
        "<article><h1> A&amp;B\n\t&#233;&#x41; &lt;p&gt;</h1><p>in<b>line</b> <a href=x>a</a> b<br>c<br> <br>d",
        ["A&B éA <p>", "inline a b c", "d"],
    ),
    "unseen text": (
        f'<title>T</title><style>p{{}}</style><p>{ONE}<script>"</p>"</script><!-- <p>x --></p><p hidden>{TWO}',
        [ONE],
    ),
    "lists and tables": (
        "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
        list("Tabcd"),
    ),
    "teasers in articles": (
        f"<article><p>Read on</p></article>{NAV_LINKS}<div><p>{ONE}</p></div>",
        [ONE],
    ),
    "cut off": (f"<p>{ONE}</p></div></span><![odd]><a href='", [ONE]),
    "deep nesting": ("<div>" * 20_000 + ONE, [ONE]),
    "only links": (NAV_LINKS, []),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_without_boilerplate(name):
    page, expected_blocks = PAGES[name]
    assert html_to_main_text(page) == "\n".join(expected_blocks)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> <li> <tr> </html> <article> <h1> <svg> <br> <![ <!-- < &# a".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = html_to_main_text(" ".join(fragments))
    assert text == "" or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_query_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = []
    for page_id, url, page in queries.load_table(
        spark, medium_tables, "pages"
    ).collect():
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, text_blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_tables), expected)


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    long_text = generate_sentence(4, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (None, f"<p>{long_text}"),
        (3, f"<p>{ONE}"),
        (3, f"<p>{ONE}"),
    ]
    pages_df = with_clashing_columns(
        create_local_df(spark, rows, "page_id bigint, html string"), "text"
    )
    extracted = extract_main_text(pages_df).collect()
    expected = [(1, ""), (2, ""), (None, long_text), (3, ONE), (3, ONE)]
    assert_same_rows([(row.page_id, row.text) for row in extracted], expected)
    assert_passed_through(extracted)
