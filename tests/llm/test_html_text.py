"""Tests for HTML main content extraction. All pages are synthetic."""

import html
import math
import re
from functools import reduce
from operator import add

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtform.llm import queries
from courtform.llm.html_text import Page, composite_density, main_text, with_main_text
from courtform.llm.html_tree import parse
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import get_query_plan, with_clashing_columns

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning the lower meadows were under water. "
    * 3
)
SECOND_PARAGRAPH = (
    "Farmers moved their sheep to the ridge, as their grandparents had done before them. "
    * 2
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Then it fell.</p>"
ARTICLE_TEXT = (
    f"Flood\n{FIRST_PARAGRAPH.strip()}\n{SECOND_PARAGRAPH.strip()}\nThen it fell."
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <a> </a> <div> </div> <li> <nav> <svg> <!-- < & x y".split()


def test_composite_density_matches_formula():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2, math.log(100 / 80 * 20 + 0.1 * 100 + math.e))
    )
    assert composite_density(100, 4, 20, 2, linked=0.1) == pytest.approx(expected)
    assert composite_density(50, 5, 50, 5, linked=0.1) == 0


def test_density_identifies_article_without_semantic_markup():
    source = (
        f"<div><div>{NAV_LINKS_HTML}</div><div>Buy boots today.</div><div>{ARTICLE_HTML}</div>"
        f"<div><h3>More</h3>{NAV_LINKS_HTML}</div></div><div>All rights reserved.</div>"
    )
    page = Page(parse(source))
    children = [
        n for n, element in enumerate(page.boxes) if element.parent == page.heart
    ]
    assert page.density_sum[page.heart] == pytest.approx(
        sum(page.density[n] for n in children)
    )
    assert [page.boxes[n].tag for n in children] == ["h1", "p", "p", "p"]
    assert page.threshold <= page.density[0] < page.density[page.heart]
    assert main_text(source) == ARTICLE_TEXT


def test_merges_article_split_across_two_dense_blocks():
    continuation = (
        f"<div><div><p>{SECOND_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div></div>"
    )
    source = f"{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div>{continuation}"
    assert (
        main_text(source)
        == f"{ARTICLE_TEXT}\n{SECOND_PARAGRAPH.strip()}\n{FIRST_PARAGRAPH.strip()}"
    )


@pytest.mark.parametrize(
    "wrapper", ["article", "main", 'div class="entry has-comments"']
)
def test_excludes_marked_boilerplate_regardless_of_length(wrapper):
    filler = f"<p>{'Chatter that is not the article. ' * 40}</p>" * 3
    source = (
        f"<title>Tab</title><style>p {{}}</style><header>{filler}</header>"
        f'<div id="cookieNotice">{filler}</div><{wrapper}>{ARTICLE_HTML}<div class="ad">Boots</div>'
        f'<script>s = "</p>"</script><form><p>Sign up</p></form><p hidden>x</p>{NAV_LINKS_HTML}<!-- c -->'
        f'</{wrapper.split()[0]}><aside>{filler}</aside><div role="navigation">{filler}</div>'
        f'<section class="comments"><article>{filler}</article></section><footer>{filler}'
    )
    assert main_text(source) == ARTICLE_TEXT


BODY_HTML = ARTICLE_HTML.removeprefix("<h1>Flood</h1>")
POST_HTML = f'<article class="post comments-open"><h2>Flood</h2>{BODY_HTML}</article>'
CLOSING_SENTENCE = "By noon the road was open again."
LONGER = f"{ARTICLE_TEXT}\n{CLOSING_SENTENCE}"
PREFACED = f"{CLOSING_SENTENCE}\n{ARTICLE_TEXT}"
COMMENT_HTML = f"<p>{'I read this and I do not believe a word of it. ' * 4}</p>"
TEMPLATES = {
    "hint on the article": (POST_HTML, ARTICLE_TEXT),
    "hint on a wrapper": (
        f'<div class="content-sidebar-wrap">{POST_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "name on a wrapper": (
        f'<div class="content-sidebar">{POST_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "hinted body": (
        f'<h1>Flood</h1><div class="article-body share-enabled">{BODY_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "hint on a section": (
        f'<article>{ARTICLE_HTML}<section id="social-history"><p>{CLOSING_SENTENCE}</p></section></article>',
        LONGER,
    ),
    "hint on an advert": (
        f'<div>{ARTICLE_HTML}<div class="ad-slot">{COMMENT_HTML}</div></div>',
        ARTICLE_TEXT,
    ),
    "hidden, unclosed": (
        f"<div><h1>Flood</h1><p hidden>x{BODY_HTML.replace('</p>', '')}</div>",
        ARTICLE_TEXT,
    ),
    "nested article": (
        f"<article><p>{CLOSING_SENTENCE}</p><article>{ARTICLE_HTML}</article></article>",
        PREFACED,
    ),
    "second article": (
        f"<article>{ARTICLE_HTML}</article><article><p>{CLOSING_SENTENCE}</p></article>",
        LONGER,
    ),
    "header in main": (
        f"<main><header><h1>Flood</h1></header><div>{BODY_HTML}</div></main>",
        ARTICLE_TEXT,
    ),
    "closing part": (
        f'<div class="a">{ARTICLE_HTML}</div><div class="b"><p>{CLOSING_SENTENCE}</div>',
        LONGER,
    ),
    "nested sections": (
        f"<div><section><div>{ARTICLE_HTML}</div></section><section><div><p>{CLOSING_SENTENCE}</div></section></div>",
        LONGER,
    ),
    "anchor": (
        f'<article><div>{ARTICLE_HTML}</div><div id="end"><p>{CLOSING_SENTENCE}</div></article>',
        LONGER,
    ),
    "widget": (
        f'<div>{ARTICLE_HTML}</div><div id="disqus_thread">{COMMENT_HTML * 2}</div>',
        ARTICLE_TEXT,
    ),
    "posts": (
        f"<div>{ARTICLE_HTML}</div><div>{f'<div><div>Ann</div>{COMMENT_HTML}</div>' * 3}</div>",
        ARTICLE_TEXT,
    ),
}


@pytest.mark.parametrize(
    "frame", ["{}", f"{NAV_LINKS_HTML}{{}}<footer>Legal"], ids=["bare", "menu"]
)
@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_exact_article_text_across_templates(template, frame):
    source, expected = TEMPLATES[template]
    assert main_text(frame.format(source)) == expected


def find_main_content_recursively(elements: list) -> tuple[int, float, int]:
    """Return the node with the highest density sum, the density threshold and the content root.

    This reference implementation assumes the page has no semantic markup.
    """

    def get_children(node: int) -> list[int]:
        return [
            child for child, element in enumerate(elements) if element.parent == node
        ]

    def sum_subtree(node: int, count_fn) -> int:
        return count_fn(elements[node]) + sum(
            sum_subtree(child, count_fn) for child in get_children(node)
        )

    def get_counts(node: int) -> tuple:
        links = sum_subtree(node, lambda element: element.links)
        tags = (
            sum(
                sum_subtree(child, lambda element: element.tag != "")
                for child in get_children(node)
            )
            + links
        )
        return (
            sum_subtree(node, lambda e: len(e.text)),
            tags,
            sum_subtree(node, lambda e: e.link_chars),
            links,
        )

    def get_density(node: int) -> float:
        return composite_density(
            *get_counts(node), max(get_counts(0)[2], 1) / max(get_counts(0)[0], 1)
        )

    def get_min_path_density(node: int) -> float:
        return (
            min(get_density(node), get_min_path_density(elements[node].parent))
            if node
            else get_density(0)
        )

    def is_menu(node: int) -> bool:
        chars, _, link_chars, links = get_counts(node)
        return link_chars > 0.7 * chars and links > 1 and get_density(node) <= threshold

    def find_content_root(node: int) -> int:
        parent = elements[node].parent
        can_expand = parent > 0 and get_density(parent) > threshold
        return (
            find_content_root(parent)
            if can_expand and not any(map(is_menu, get_children(parent)))
            else node
        )

    best_node = max(
        range(len(elements)),
        key=lambda node: reduce(add, map(get_density, get_children(node)), 0),
    )
    threshold = get_min_path_density(best_node)
    return best_node, threshold, find_content_root(best_node)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.recursive(
        st.sampled_from(
            [
                ARTICLE_HTML,
                BODY_HTML,
                NAV_LINKS_HTML,
                COMMENT_HTML,
                CLOSING_SENTENCE,
                "<h2>More</h2>",
            ]
        ),
        lambda children: st.lists(children, max_size=3).map(
            lambda fragments: f"<div>{''.join(fragments)}</div>"
        ),
        max_leaves=6,
    )
)
def test_content_selection_matches_recursive_reference(source):
    page = Page(parse(source))
    assert (page.heart, page.threshold, page.extent) == find_main_content_recursively(
        page.boxes
    )


def test_keeps_article_inside_wrapper_marked_as_boilerplate():
    source = f'<form><div class="sidebar-left">{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div></div></form>'
    assert main_text(source) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", ""),
        ("<nav>Only a menu</nav>", ""),
        ("bare  text", "bare text"),
        ("<p>a &amp; b&#33; &eacute;&#x41;\n\t c&nbsp;d", "a & b! éA c d"),
        (
            "<p>un<b>bro</b>ken <a href=x>link<p>a<br>b</p>tail",
            "unbroken link\na\nb\ntail",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c",
            "one\ntwo\na\nb\nc",
        ),
        (
            "<article><header><h1>Title</h2></header><p>Body</div></span></p>",
            "Title\nBody",
        ),
        ("<p>a<![odd[ b ]]>c &#" + "9" * 5000 + "; &#0000000000065;", "ac � A"),
        ("<ul><li hidden>x<li>one<li>two</ul>", "one\ntwo"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_and_minimal_html(source, expected):
    assert main_text(source) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tag_soup_yields_non_empty_normalised_lines(fragments):
    text = main_text(" ".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_with_main_text_handles_edge_cases_and_preserves_columns(spark, capsys):
    long_html = "<article>" + "<p>One more line.</p>" * 30_000
    rows = [
        (1, None, "old"),
        (None, ARTICLE_HTML, None),
        (None, ARTICLE_HTML, None),
        (2, long_html, "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id int, html string, text string")
    pages_df = with_clashing_columns(pages_df)
    result_df = with_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    expected = ["", ARTICLE_TEXT, ARTICLE_TEXT, "\n".join(["One more line."] * 30_000)]
    assert [row.text for row in result_df.collect()] == expected
    assert with_main_text(pages_df.limit(0)).collect() == []
    assert "Exchange" not in get_query_plan(result_df, capsys)


def test_page_texts_query_matches_sample_article_elements(spark, sample):
    def extract_article_text(source: str | None) -> str:
        inner_html = "".join(
            re.findall(r"<article>(.*?)(?:</article>|$)", source or "", re.DOTALL)
        )
        blocks = re.split(r"</?(?:p|h1|br)>", re.sub(r"</?b>", "", inner_html))
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = [
        {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        for page in sample.rows("pages")
        for text in [extract_article_text(page["html"])]
    ]
    assert_same_rows(collect_rows(queries.page_texts(spark, sample.folder)), expected)


def test_extracts_sample_pages_without_semantic_markup(sample):
    pages = [page["html"] for page in sample.rows("pages") if page["html"]]
    semantic_tag_pattern = re.compile(r'(</?)(?:nav|article|footer|div class="ad")>')
    n_unchanged = sum(
        main_text(page) == main_text(semantic_tag_pattern.sub(r"\1div>", page))
        for page in pages
    )
    assert n_unchanged >= 0.95 * len(pages)
