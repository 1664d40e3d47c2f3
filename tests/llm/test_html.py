"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import json
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.html import extract_main_text, induce_wrappers
from panelcast.llm.html.content import main_text
from panelcast.llm.html.dom import Node, parse
from panelcast.llm.html.matching import Shape, find_matching_texts, build_outline
from panelcast.queries.inputs import read_table
from tests.llm.building import random_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("", ""),
        ("bare  text &amp;lt; 3 < 4", "bare text &lt; 3 < 4"),
        ("<p>un<b>brok</b>en<br>line<p>next &#233;&eacute;", "unbroken line next éé"),
        (
            '<script>a="</p><p>x"</script><!-- <p>y --><P title="a>b">z</P><style>p{}',
            "z",
        ),
        ("<header>site</header><ul><li>one<li>two</ul><footer>end", "one two"),
        (
            '<article><header><h1>T</h1></header>a<span class="ad">b</span>c</article>d',
            "T ac",
        ),
        (
            '<article><p>a</p><div id="userComments"><article>b</article></div></article>',
            "a",
        ),
        (
            '<article><p hidden>a<p style="display: none">b<p>c<button>d</button></article>',
            "c",
        ),
        (
            '<form><div class="has-sidebar">x<article><h1>a</h1><p>b</article></div></form>',
            "a b",
        ),
        (
            "<article><h2>teaser</h2></article><article><h1>a</h1><p>b</p></article>",
            "a b",
        ),
        ('<main><h1>a</h1><p>b</p><ul><li><a href="/">more</a></ul></main><p>c', "a b"),
        (
            "<div>short</div><div><h1>a</h1><p>b</p></div><div><p>a long remark</p></div>",
            "a b",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ('<article class="post tag-social-media"><h2>a</h2><p>b</p></article>', "a b"),
        ('<article class="post sponsored"><h2>a</h2><p>b</p></article>', "a b"),
        ('<pre><code>a <span class="hljs-comment"># b</span></code></pre>', "a # b"),
        (
            '<div class="sidebar-left"><h1>a</h1><p>b</p><div class="sidebar">c</div></div>',
            "a b",
        ),
        (
            '<article><p>a<section id="ad-hoc-proofs"><h2>Ad hoc proofs</h2>',
            "a Ad hoc proofs",
        ),
        (
            '<article><p>a<div class="related-reading"><h3>See</h3><a href="/">more here</a>',
            "a",
        ),
        (
            f'<div><h1>a</h1><p>b</p></div><div class="comments"><p>{random_text(0, 900)}</div>',
            "a b",
        ),
        ('<div class="ad">a</div><div class="cookie-notice">b</div><form>c</form>', ""),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=lambda text: text[:30],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert main_text(parse(markup.encode())) == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <p <div <nav <article <a <!-- --> = \" ' &# x".split())
    )
)
def test_malformed_html_parses_and_aligns_with_itself(fragments):
    root = parse(" ".join(fragments[:20]).encode())
    outline = Shape.of_outline(json.loads(json.dumps(build_outline(root))))
    aligned = {node for _, node in find_matching_texts(outline, Shape.of_page(root))}
    assert aligned == {node for node in root.walk() if node.text}
    assert main_text(root, aligned) == ""


def make_article_lines(seed: int) -> list[str]:
    return [random_text(100 * seed + line, 12) for line in range(1 + 7 * seed % 40)]


def make_non_semantic_page(lines: list[str], include_promo: bool) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    promo = "<div><p>Sale this week</p></div>" * include_promo
    body = "".join(f"<p>{line}</p>" for line in lines)
    return f"<p>The Daily Example</p>{promo}<div><p>Read on:</p>{body}<p>Tell a friend</p></div>"


def test_learns_templates_from_pages_of_same_host(spark):
    rows = [
        (
            n,
            f"http://news.example/{n}",
            make_non_semantic_page(make_article_lines(n), n % 9 > 0),
        )
        for n in range(40)
    ]
    expected = {n: " ".join(make_article_lines(n)) for n in range(40)}
    rows += [(100 + n, f"http://news.example/copy/{n}", rows[3][2]) for n in range(100)]
    expected |= {100 + n: expected[3] for n in range(100)}

    near_duplicates = {300 + n: [*make_article_lines(2), f"edit {n}"] for n in range(6)}
    for page_id, lines in near_duplicates.items():
        rows.append(
            (
                page_id,
                f"http://copies.example/{page_id}",
                f"<article><p>{'<p>'.join(lines)}",
            )
        )
        expected[page_id] = " ".join(lines)

    long_article = [random_text(n, 20) for n in range(5_000)]
    rows += [
        (400, None, "<p>Tell a friend"),
        (401, "http://alone.example/", "<p>Tell a friend"),
    ]
    rows += [(402, "http://news.example/null", None), rows[0]]
    rows += [
        (None, "http://news.example/long", make_non_semantic_page(long_article, True))
    ]
    expected |= {
        400: "Tell a friend",
        401: "Tell a friend",
        402: "",
        None: " ".join(long_article),
    }

    pages_df = table(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "0 AS text", "'clash' AS host"
    )
    wrappers_df = induce_wrappers(pages_df)
    results = extract_main_text(pages_df, wrappers_df).collect()
    assert len(results) == len(rows) and {row.host for row in results} == {"clash"}
    assert {row.page_id: row.text for row in results} == expected

    unseen_page = (
        1,
        "https://NEWS.example/new",
        make_non_semantic_page(["Fresh."], False),
    )
    assert (
        extract_main_text(table(spark, [unseen_page], PAGES_SCHEMA), wrappers_df)
        .first()
        .text
        == "Fresh."
    )


def render_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


def extract_texts(spark, html_pages: list[str | None]) -> list[str]:
    rows = [
        (n, f"http://site.example/{n}", markup) for n, markup in enumerate(html_pages)
    ]
    return [
        row.text
        for row in sorted(extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect())
    ]


def test_learns_boilerplate_at_any_position_among_many_siblings(spark):
    notices = [f"Notice {n}" for n in range(15)]
    blocks = "".join(f"<div>Block {n}</div>" for n in range(15))
    articles = [
        [random_text(100 * n + line, 12) for line in range(40)] for n in range(8)
    ]
    bodies = [
        render_paragraphs(
            [*notices, *lines[: 13 + 2 * n], "Continued below", *lines[13 + 2 * n :]]
        )
        for n, lines in enumerate(articles)
    ]
    html_pages = [f"{blocks}<div>{body}</div>{blocks}" for body in bodies]
    assert extract_texts(spark, html_pages) == [" ".join(lines) for lines in articles]


SECTION_TEMPLATES = [
    "<div><p>Sport today</p>{}<p>More sport</p></div>",
    "<div class=money><p>Money today</p>{}<p>More money</p></div>",
    "<section><p>Travel today</p>{}<p>More travel</p></section>",
]


def test_learns_separate_template_per_host_layout(spark):
    html_pages = [
        SECTION_TEMPLATES[n % 3].format(render_paragraphs(make_article_lines(n)))
        for n in range(18)
    ]
    html_pages += [
        f"<center><p>Rare{render_paragraphs(make_article_lines(n))}</center>"
        for n in (18, 19)
    ]
    html_pages.append(
        SECTION_TEMPLATES[2].format(
            f"{render_paragraphs(make_article_lines(20))}<table></table>"
        )
    )
    html_pages.append(render_paragraphs(make_article_lines(21)))
    html_pages = [f"<p>The Daily Example</p>{markup}" for markup in html_pages]
    expected = [" ".join(make_article_lines(n)) for n in range(22)]
    html_pages += [None, "", "<h1>Not found</h1>"] * 50
    assert extract_texts(spark, html_pages) == expected + ["", "", "Not found"] * 50


def test_learns_boilerplate_when_no_page_pair_contains_all_of_it(spark):
    excluded_pairs = list(combinations(range(9), 2))
    offers = [
        [f"Offer {pair}" for pair in excluded_pairs if n not in pair] for n in range(9)
    ]
    html_pages = [
        render_paragraphs(offers[n] + make_article_lines(n)) for n in range(9)
    ]
    assert extract_texts(spark, html_pages) == [
        " ".join(make_article_lines(n)) for n in range(9)
    ]


def test_preserves_text_of_near_duplicates_in_separate_layout(spark):
    articles = [make_article_lines(n) for n in range(6)] + [
        [*make_article_lines(7), f"edit {n}"] for n in range(2)
    ]
    html_pages = [
        ("<div>" if n < 6 else "<section>") + render_paragraphs(lines)
        for n, lines in enumerate(articles)
    ]
    assert extract_texts(spark, html_pages) == [" ".join(lines) for lines in articles]


# Maps each page template to its expected text. Placeholders index into make_article_parts().
COMMON_PAGE_LAYOUTS = {
    "<div><h1>{0}</h1><p>{1}</p></div><div><p>{2}</p><p>{3}</p></div>": "{0} {1} {2} {3}",
    "<main><div><h1>{0}</h1><p>{1}</p></div><div><p>{2}<p>{3}</div></main>": "{0} {1} {2} {3}",
    '<p>{1}</p><div class="content has-sidebar"><h2>{0}</h2><p>{2}<p>{3}</div>': "{1} {0} {2} {3}",
    '<div class="sidebar-wrapper"><p>{2}<p>{3}<div class="sidebar">{1}</div></div>': "{2} {3}",
    "<form><div><h2>{0}</h2><p>{2}<p>{3}</div><div id=comments>{4}</div></form>": "{0} {2} {3}",
    '<article><h1>{0}</h1><p>{2}<section id="related-work"><p>{3}</article>': "{0} {2} {3}",
    "<header><h1>{0}</h1></header><div><p>{2}</div><div><p>{3}</div>": "{0} {2} {3}",
    "<h1>{0}</h1><article><p>{2}</article><div class=ad-slot>{4}</div>": "{0} {2}",
    "<article><h1>{0}</h1><h2>Ingredients</h2><ul><li>Salt<li>{1}</ul><h2>Method</h2><p>{2}"
    "</article>": "{0} Ingredients Salt {1} Method {2}",
}


def make_article_parts(seed: int) -> list[str]:
    """Generate a headline, a byline, two equal-length paragraphs and a longer comment."""
    headline, byline, body, comment = (
        random_text(seed * 1_000 + n, n) for n in (5, 3, 60, 300)
    )
    return [headline, byline, body, body[::-1], comment]


@pytest.mark.parametrize("markup", COMMON_PAGE_LAYOUTS)
def test_extracts_full_article_from_common_layouts_without_wrapper(markup):
    text = main_text(parse(markup.format(*make_article_parts(0)).encode()))
    assert text == COMMON_PAGE_LAYOUTS[markup].format(*make_article_parts(0))


def test_extracts_template_slots_and_drops_unmarked_boilerplate(spark):
    notice = f"<div><h3>About us</h3><p>{random_text(1, 200)}</p></div>"
    rows, expected = [], {}
    for site, (markup, text) in enumerate(COMMON_PAGE_LAYOUTS.items()):
        for page_id in range(100 * site, 100 * site + 20):
            page = f"<h2>The Daily Example</h2>{markup.format(*make_article_parts(page_id))}{notice}"
            rows.append((page_id, f"http://site{site}.example/{page_id}", page))
            expected[page_id] = text.format(*make_article_parts(page_id))
    results = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert dict(results) == expected


def test_wrapper_size_does_not_grow_with_host_layout_count(spark):
    names = ["".join(pair) for pair in combinations("abcdefghijkl", 2)]
    rows = [
        (
            n,
            "http://site.example/",
            f"<div class=x{name}><p>All of {name}{render_paragraphs(make_article_lines(n))}",
        )
        for n, name in enumerate(names * 4)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    wrappers_df = induce_wrappers(pages_df)
    assert [len(row.wrapper) < 120 for row in wrappers_df.collect()] == [True] * len(
        names
    )
    results = (
        extract_main_text(pages_df, wrappers_df).select("page_id", "text").collect()
    )
    assert dict(results) == {
        n: " ".join(make_article_lines(n)) for n in range(len(rows))
    }


def test_fully_aligns_long_sibling_sequences():
    lines = [f"line {n}" for n in range(3_000)]
    outline = Shape.of_outline(build_outline(parse(render_paragraphs(lines).encode())))
    page = Shape.of_page(parse(render_paragraphs(lines[5:] + lines[:5]).encode()))
    assert sorted(index for index, _ in find_matching_texts(outline, page)) == list(
        range(5, 3_000)
    )


def max_matching_texts(left: Node, right: Node) -> int:
    if left.tag != right.tag or left.text or right.text:
        return int((left.tag, left.text) == (right.tag, right.text))
    row = [0] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, row = row, [0]
        for j, right_child in enumerate(right.children):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + max_matching_texts(left_child, right_child),
                )
            )
    return row[-1]


HTML_FRAGMENTS = [
    "<div>",
    "<div class=x>",
    "</div>",
    "<p>a</p>",
    "<p>b</p>",
    "<p>c</p>",
    "<h2>a</h2>",
    "x",
]
TREE_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8).map(
    lambda p: parse("".join(p).encode())
)


@settings(max_examples=300, deadline=None)
@given(TREE_STRATEGY, TREE_STRATEGY)
def test_alignment_size_matches_dynamic_programming_reference(left, right):
    pairs = dict(
        find_matching_texts(Shape.of_outline(build_outline(left)), Shape.of_page(right))
    )
    texts = [node.text for node in left.walk() if node.text]
    assert all(texts[index] == node.text for index, node in pairs.items())
    assert len(set(pairs.values())) == max_matching_texts(left, right)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_returns_full_article_text(spark, larger_tables):
    expected = set()
    for page_id, url, markup in read_table(spark, larger_tables, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", markup)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.add((page_id, url, text, len(text)))
    assert (
        set(map(tuple, queries.page_texts(spark, larger_tables).collect())) == expected
    )


@pytest.mark.parametrize(
    "gap", [" ", "  ", "\t", "\r\n", "\u00a0", "\u2003 ", "&nbsp;", "&#32; "]
)
def test_collapses_whitespace_within_block(gap):
    page = f"<article><p>{gap}one{gap}two &amp; three{gap}</p></article>"
    assert main_text(parse(page.encode())) == "one two & three"
