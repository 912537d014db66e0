"""Test wrapper induction and HTML parsing. All pages and comments are synthetic."""

import html
import re
from itertools import combinations
from random import Random

import pytest

from starloom.llm.documents import read_input
from starloom.llm.jobs import page_texts
from starloom.llm.main_text import extract_main_text, extract_host_texts, match_trees
from starloom.llm.page_trees import Node, parse_page
from tests.comparing import to_multiset, create_df, max_partition_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_article_lines(number):
    return [
        f"Title {number}",
        *generate_text(number, 40 + 30 * (number % 4)).split("\n"),
    ]


def unmarked_page(number):
    """Build a page with no semantic markup to identify the article."""
    title, *paragraphs = make_article_lines(number)
    banner = "<div><div>Sale ends today</div></div>" * (number % 2)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div><ul><li><a>Home</a><li><a>Read story {number + 1}</a></ul></div>{banner}"
        f"<div><div><h1>{title}</h1>{body}<p>Tell a friend about us.</div>"
        f"<div><h3>Weather</h3><div>{number} degrees</div></div></div>"
        f"<div>All rights reserved. {'Really. ' * 30}</div>"
    )


def extract_main_texts(*pages):
    return extract_host_texts(list(map(parse_page, pages)))


def test_tree_matching_agrees_with_brute_force():
    rng = Random(2)

    def generate_tree(depth):
        children = [generate_tree(depth - 1) for _ in range(rng.randrange(depth + 1))]
        return Node(rng.choice("ab"), children, [])

    def reference_score(left, right):
        if left.label != right.label:
            return 0
        return 1 + max(
            sum(map(reference_score, left_children, right_children))
            for size in range(min(len(left.children), len(right.children)) + 1)
            for left_children in combinations(left.children, size)
            for right_children in combinations(right.children, size)
        )

    for _ in range(300):
        left, right = generate_tree(4), generate_tree(4)
        assert match_trees(left, right)[0] == reference_score(left, right)


def test_tree_matching_does_not_truncate_long_sibling_lists():
    rng = Random(3)

    def generate_tree(*widths):
        children = (
            [generate_tree(*widths[1:]) for _ in range(rng.choice(widths[0]))]
            if widths
            else []
        )
        return Node("a" if len(widths) == 2 else rng.choice("abc"), children, [])

    def reference_score(left, right):
        if left.label != right.label:
            return 0
        row = [0] * (len(left.children) + 1)
        for right_child in right.children:
            prev_row, row = row, [0]
            for k, left_child in enumerate(left.children):
                row.append(
                    max(
                        row[k],
                        prev_row[k + 1],
                        prev_row[k] + reference_score(left_child, right_child),
                    )
                )
        return 1 + row[-1]

    for _ in range(10):
        left, right = generate_tree(range(20, 150), range(4)), generate_tree(
            range(70, 150), range(4)
        )
        assert match_trees(left, right)[0] == reference_score(left, right)


@pytest.mark.parametrize("tag", ["div", "p", "h2"])
@pytest.mark.parametrize("long_page", [0, 4, 8])
def test_removes_trailing_boilerplate_from_long_and_short_pages(tag, long_page):
    pages, expected = [], []
    for n in range(9):
        sections = [
            (f"{n}-{k}", f"{n}.{k}") for k in range(40 if n == long_page else 10)
        ]
        body = "".join(f"<h2>{heading}</h2><p>{line}</p>" for heading, line in sections)
        pages.append(f"<article>{body}<{tag}>Thanks for reading.</{tag}></article>")
        expected.append("\n".join(map("\n".join, sections)))
    assert extract_main_texts(*pages) == expected


def test_learns_template_from_other_pages():
    assert "Tell a friend" in extract_main_texts(unmarked_page(3))[0]
    assert extract_main_texts(*map(unmarked_page, range(6))) == [
        "\n".join(make_article_lines(n)) for n in range(6)
    ]


def test_removes_static_and_rotating_boilerplate_inside_article():
    pages = [
        f"<article><p>{generate_text(n, 25)}</p><div>Buy thing {n % 2}</div><p>Thank you.</article>"
        for n in range(10)
    ]
    assert extract_main_texts(*pages) == [generate_text(n, 25) for n in range(10)]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    lines = make_article_lines(3)
    pages = [
        "".join(f"<p>{line}" for line in [*lines, f"Edit {n // 2}"]) for n in range(12)
    ]
    assert extract_main_texts(*pages) == [
        "\n".join([*lines, f"Edit {n // 2}"]) for n in range(12)
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a &amp;\n\t<b>b</b>c&#33; &eacute;<br>d<p>e", "a & bc! é d\ne"),
        (
            "<title>t</title><style>p{}</style><script>x='</p>y'</script><!-- z -->a",
            "a",
        ),
        ("<article>a<p>b</p>c<ul><li>d<li hidden>x<li>e</ul>", "a\nb\nc\nd\ne"),
        ("<main><table><tr><td>a<td>b<tr><th>c</table>", "a\nb\nc"),
        (
            "<main><h2 id=related-work>a</h2><pre>b <span class=comment># c</span>",
            "a\nb # c",
        ),
        (
            "<header>x</header><article><header><h1>a</h1></header>b<footer>y</footer>",
            "a\nb",
        ),
        (
            "<p>a</p><aside>x</aside><form>y<button>z</button></form><div id=cookieNotice>x",
            "a",
        ),
        (
            "<article><p>a</article><div class=comments><article><p>A far longer comment",
            "a",
        ),
        (
            "<p>a<span hidden>x</span><span class=ad>y</span><p style='display: none'>z<p>b",
            "a\nb",
        ),
        (
            "<form><div class='has-sidebar'><nav>x</nav><main><p>a</main></div></form>",
            "a",
        ),
        ("</p></div>a<![odd]><p <", "a"),
        ("<div>" * 5000 + "a<p>b", "a\nb"),
    ],
    ids=lambda value: ascii(value[:24]),
)
def test_single_page_uses_markup_heuristics(markup, text):
    assert extract_main_texts(markup) == [text]


def test_very_long_pages_retain_all_blocks():
    pages = [
        "".join(f"<h2>{n}-{k}</h2><p>{n}.{k}" for k in range(1500)) for n in range(2)
    ]
    assert [len(text.split("\n")) for text in extract_main_texts(*pages)] == [
        3000,
        3000,
    ]


def test_preserves_all_edge_case_rows(spark):
    rows = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (None, None, "<p>x"),
        (3, "?", "y"),
    ] * 2
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA))
    expected = [
        (1, "http://a/", ""),
        (2, "http://a/", ""),
        (None, None, "x"),
        (3, "?", "y"),
    ] * 2
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_skewed_host_is_split_across_partitions(spark, as_if_large):
    rows = [(n, f"https://Big.example:{n}/x", unmarked_page(n)) for n in range(800)]
    texts_df = extract_main_text(create_df(spark, rows, PAGE_SCHEMA), cohort_pages=20)
    assert dict(texts_df["page_id", "text"].collect()) == {
        n: "\n".join(make_article_lines(n)) for n in range(800)
    }
    assert max_partition_rows(texts_df) < len(rows) / 3


BOILERPLATE_NOTICE = "Printed copies are not kept up to date."


def host_texts(spark, pages, **options):
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    texts_df = extract_main_text(create_df(spark, rows, PAGE_SCHEMA), **options)
    return [row.text for row in sorted(texts_df.collect())]


def test_rare_layout_uses_host_wide_counts(spark):
    rows, expected = [], []
    for num_pages, num_notices in [(32, 8), (33, 8), (400, 20), (200, 5), (201, 4)]:
        for n in range(num_pages):
            notice = f"<div>{BOILERPLATE_NOTICE}</div>" * (n < num_notices)
            url = f"http://{num_pages}.example/{n}"
            rows.append(
                (n, url, f"<article><p>{generate_text(n, 25)}</p>{notice}</article>")
            )
            expected.append(
                (
                    n,
                    url,
                    generate_text(n, 25)
                    + f"\n{BOILERPLATE_NOTICE}" * (n < num_notices < 5),
                )
            )
    assert to_multiset(
        extract_main_text(create_df(spark, rows, PAGE_SCHEMA))
    ) == to_multiset(expected)


def test_aggregates_boilerplate_counts_across_layouts(spark, either_size):
    pages, expected = [], []
    for n in range(60):
        sections = [(f"{n}-{k}", f"{n}.{k} {n}:{k}") for k in range(3 + n % 23)]
        body = "".join(f"<h2>{heading}</h2><p>{line}</p>" for heading, line in sections)
        pages.append(
            f"<article>{body}" + f"<div>{BOILERPLATE_NOTICE}</div>" * (n % 10 == 0)
        )
        expected.append("\n".join(map("\n".join, sections)))
    assert (
        host_texts(spark, pages, cohort_pages=4)
        == expected
        == extract_main_texts(*pages)
    )


def test_keeps_text_that_is_rare_in_its_template_slot(spark):
    lines = [
        [generate_text(n, 25), BOILERPLATE_NOTICE if n < 6 else f"Note {n}"]
        for n in range(100)
    ]
    pages = [f"<article><p>{line}</p><div>{note}</div>" for line, note in lines]
    assert host_texts(spark, pages) == list(map("\n".join, lines))


@pytest.mark.parametrize("articles", [1, 12])
def test_duplicate_articles_count_once_per_host(spark, articles):
    lines = [
        [*make_article_lines(n % articles), f"Edit {n}" + " again" * (n % 5)]
        for n in range(120)
    ]
    pages = ["".join(f"<p>{line}" for line in page) for page in lines]
    assert host_texts(spark, pages, cohort_pages=8) == list(map("\n".join, lines))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_input(spark, sample_dir("0.01"), "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert to_multiset(page_texts(spark, sample_dir("0.01"))) == to_multiset(expected)
