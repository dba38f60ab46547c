"""Test main-text extraction, using synthetic sites and pages."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelcare.llm import jobs
from reelcare.llm.page_outline import FURNITURE, outline
from reelcare.llm.style_tree import (
    extract_main_text,
    parse_outlines,
    build_site_style_tree,
)
from tests.llm.samples import random_texts, read_sample_rows
from tests.support import assert_same_rows, make_df, sort_rows, rows

SENTENCES = [
    f"Story {text}." for text in sorted(set(random_texts(400, "abcdefgh", 40)) - {""})
]


def pages(spark, input_rows):
    df = make_df(
        spark, "page_id long, url string, html string", input_rows
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("junk") for name in ("text", "nodes", "layout", "kept")}
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;\n c<p>d", ["a &lt; b é c", "d"]),
        ("<p>un<b>bro</b>ken<br>line<!-- <p>no --></p>", ["unbroken line"]),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style>yes',
            ["yes"],
        ),
        ("<div>before<p>inner</p>after</div>", ["before", "inner", "after"]),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c",
            ["one", "two", "a", "b", "c"],
        ),
        ("<p>a<svg><title>no</title><p>no</p></svg>b<button>no</button></p>", ["ab"]),
        ("</div></p>a < b <![bogus]> c", ["a < b c"]),
        ("<p>a<span hidden>no<span>no</span>no</span>b<span>c</span>", ["abc"]),
        ("<p>a<a href='/' style='top:0; DISPLAY: none'>no</a>b<img hidden>c", ["abc"]),
        ("<p>a<i style='visibility:hidden'>never closed</p><p>b", ["a", "b"]),
        ("<p><b style='backface-visibility: hidden'>a</b><b style>b</b>", ["ab"]),
    ],
)
def test_outline_extracts_text_blocks(markup, blocks):
    assert [block.text for block in outline("", markup).blocks] == blocks


@pytest.mark.parametrize(
    ("markup", "is_furniture"),
    [
        ("<h2 id='related-work'>Related work</h2>", False),
        ("<h2 class='related'>More stories</h2>", True),
        ("<div id='related'>More stories</div>", True),
        ("<div style='display:none'>Sign in first</div>", True),
        ("<div style='display:flex'>The story</div>", False),
    ],
)
def test_outline_detects_boilerplate_from_markup(markup, is_furniture):
    page = outline("", f"<article>{markup}</article>")
    (block,) = page.blocks
    assert (page.nodes[block.node].weight == FURNITURE) == is_furniture


def test_outline_handles_malformed_markup():
    fragments = [
        "<",
        ">",
        "</",
        "<!",
        "<![",
        "<?",
        "-->",
        "&#",
        "9" * 5000,
        ";",
        "=",
        '"',
        " ",
    ]
    fragments += [
        "p",
        "x",
        "<p>",
        "<li>",
        "<svg>",
        "</div>",
        "<div ",
        "<a href>",
        "<a hidden>",
        "</a>",
    ]
    for markup in random_texts(2000, fragments):
        page = outline("", markup)
        assert all(node.parent < i for i, node in enumerate(page.nodes))


def test_entropy_alone_removes_unmarked_boilerplate(shuffling_spark):
    def make_page_case(page_id):
        article = [
            SENTENCES[page_id],
            *SENTENCES[100 + 4 * page_id :][: 1 + page_id % 4],
            "Thanks for reading.",
        ]
        markup = (
            "<div>Welcome to the Daily Example. Home. World. Sport.</div>"
            f"<div><h1>{article[0]}</h1><p>{'<p>'.join(article[1:])}</p>"
            "<div class='q1'>Tell a friend about us.</div></div>"
            f"<div><p>Printed on day {page_id}. All rights reserved."
            f"<p>Offer {'AB'[page_id % 2]} ends soon.</div>"
        )
        return (page_id, f"https://News.example.com:80/{page_id}", markup), (
            page_id,
            " ".join(article),
        )

    input_rows, expected = zip(*map(make_page_case, range(24)))
    other_site_page = (99, "https://other.example.com/", input_rows[0][2])
    actual = rows(
        extract_main_text(pages(shuffling_spark, [*input_rows, other_site_page])),
        "page_id",
        "text",
    )
    assert actual[:-1] == list(expected)
    assert actual[-1][1].startswith("Welcome to the Daily Example.")


def test_importance_scores_match_known_values(spark):
    markups = ["<p>same. a</p>", "<p>same. b</p><h1>x</h1>"]
    outlines_df = parse_outlines(
        pages(
            spark,
            [(page_id, "//host", markup) for page_id, markup in enumerate(markups)],
        )
    )
    tree = {row.key: row for row in build_site_style_tree(outlines_df).collect()}
    root, paragraph, heading = (
        tree[node.key] for node in outline("host", markups[1]).nodes
    )
    assert (root.pages, paragraph.pages, heading.pages) == (2, 2, 1)
    assert root.presentation == pytest.approx(math.log(2, 4))
    assert (paragraph.content, heading.content) == pytest.approx(
        (1 - 4 / 6 * math.log(2, 4), 1)
    )


def test_phrases_are_deduplicated_per_page_but_char_counts_include_repeats(spark):
    markups = ["<p>same. a. same<p>same<h1>same</h1>", "<p>same. b"]
    outlines_df = parse_outlines(
        pages(spark, [(None, "//host", markup) for markup in markups])
    )
    tree = {row.key: row for row in build_site_style_tree(outlines_df).collect()}
    _, paragraph, heading = (
        tree[node.key] for node in outline("host", markups[0]).nodes
    )
    assert (paragraph.content, heading.content) == pytest.approx(
        (1 - 4 / 6 * math.log(2, 4), 1)
    )
    assert (paragraph.chars, heading.chars) == (9, 4)


@pytest.mark.parametrize("copies", [1, 1000])
def test_preserves_repeated_sentences_within_article(spark, copies):
    body = [" ".join(SENTENCES[:4]), *SENTENCES[:4] * 2]
    markup = (
        f"<nav>Home</nav><article><h1>Title</h1><p>{'<p>'.join(body * 2)}</article>"
    )
    extracted_df = extract_main_text(
        pages(spark, [(1, "https://example.com/a", markup)] * copies)
    )
    assert rows(extracted_df, "text") == [(" ".join(["Title", *body * 2]),)] * copies


def test_extraction_handles_edge_cases_and_marked_boilerplate(spark):
    full_markup = (
        "<header>Site</header><div class='has-sidebar'><ul><li><a href='/'>Home</a></ul>"
        "<article class='post tag-cookies'><header><h1>Title</h1></header>"
        "<p>This is what the page is about. See <a href='/x'>this</a>."
        "<div class='adSlot'>Buy</div><p><a href='/y'>Source</a><form>Sign up</form></article>"
        "<div class='x7'>An advert that no markup gives away</div><section id='comments'>"
        "<article><p>A reader comment that goes on for longer than the article does.</article>"
        "</section><aside>More</aside></div><div role='contentinfo'>Legal</div>"
    )
    duplicate_page = (
        5,
        "https://copies.example.com/a",
        "<h1>Same</h1><p>Same text on every page.",
    )
    input_rows = [
        (1, "https://a.example.com", full_markup),
        (2, None, None),
        (3, "", ""),
        (None, "https://b.example.com", "plain text"),
        (4, "https://deep.example.com", "<div>" * 5000 + "word " * 100_000),
        *[duplicate_page] * 30,
        (
            6,
            "https://wrapped.example.com",
            "<form>Search<main><p>Inside a form</main></form>",
        ),
    ]
    expected = [
        (1, "Title This is what the page is about. See this. Source"),
        (2, ""),
        (3, ""),
        (None, "plain text"),
        (4, " ".join(["word"] * 100_000)),
        *[(5, "Same Same text on every page.")] * 30,
        (6, "Inside a form"),
    ]
    assert rows(
        extract_main_text(pages(spark, input_rows)), "page_id", "text"
    ) == sort_rows(expected)


def test_preserves_articles_with_wrappers_or_shared_content(spark):
    def make_story(i):
        return (
            f"<h1>{SENTENCES[i]}</h1><p>{'<p>'.join(SENTENCES[40 + 8 * i :][:8])}</p>"
        )

    table_template = (
        "<div><table><tr><th>Year<th>Sum<tr><td>2020<td>{at}.5</table></div>"
    )
    site_templates = {
        "open": "<article class='post comments-open'>{story}</article>",
        "wrap": "<div class='content-sidebar-wrap'><article>{story}</article><aside>x</div>",
        "form": "<form>Search<article>{story}</article><div class='ad'>Buy {title}</div></form>",
        "copies": "<article><h1>{title}</h1><div class='body'><p>{shared}</div></article>",
        "numbers": f"<article>{{story}}{table_template}</article>",
        "weekly": "<article><header><h1>Weekly report {at}</h1></header>{story}</article>",
        "sections": "<article><h2>Background</h2>{story}<h3>Results</h3><p>Good.</article>",
    }
    input_rows = []
    expected = []
    shared_text = " ".join(SENTENCES[:30])
    for site, template in site_templates.items():
        for i in range(30):
            body = template.format(
                at=i, story=make_story(i), title=SENTENCES[i], shared=shared_text
            )
            input_rows.append(
                (
                    len(input_rows),
                    f"//{site}.example",
                    f"<nav>Home</nav>{body}<p>Legal notes",
                )
            )
            article = re.search("<article.*</article>", body)[0]
            expected.append(
                (len(expected), " ".join(re.sub("<[^>]*>", " ", article).split()))
            )
    assert (
        rows(extract_main_text(pages(spark, input_rows)), "page_id", "text") == expected
    )


def test_boilerplate_only_page_is_empty_and_ties_select_first_block(spark):
    input_rows = [
        (
            1,
            "//a",
            "<header><h1>Site</h1><p>Motto</header><div class='ad'>Buy</div><footer>c",
        ),
        (2, "//b", "<form><h1>one</h1></form><div class='menu'><h1>two</h1></div>"),
    ]
    assert rows(extract_main_text(pages(spark, input_rows)), "page_id", "text") == [
        (1, ""),
        (2, "one"),
    ]


def test_style_tree_matches_reference(spark, sample_dir):
    input_rows = [
        tuple(page.values()) for page in read_sample_rows(sample_dir, "pages")
    ]
    style_counts = defaultdict(Counter)
    phrase_page_counts = defaultdict(Counter)
    char_counts = Counter()
    for _, url, markup in input_rows:
        page, seen = outline(url.split("/")[2].lower().partition(":")[0], markup), set()
        for node in page.nodes:
            style_counts[node.key][node.style] += 1
        for node_index, text in page.blocks:
            normalised_text = (
                re.sub("[0-9]+", "0", text) if any(map(str.isalpha, text)) else text
            )
            for phrase in re.split("[.!?·•] ", normalised_text):
                char_counts[page.nodes[node_index].key] += len(phrase)
                seen.add((page.nodes[node_index].key, phrase))
        for key, phrase in seen:
            phrase_page_counts[key][phrase] += 1

    def build_expected_row(key):
        n_pages = style_counts[key].total()
        phrase_chars = sum(map(len, phrase_page_counts[key]))
        style_entropy = -sum(
            n / n_pages * math.log(n / n_pages, n_pages + 2)
            for n in style_counts[key].values()
        )
        weighted_phrase_entropy = sum(
            len(phrase) * math.log(n, n_pages + 2)
            for phrase, n in phrase_page_counts[key].items()
        )
        return (
            key,
            n_pages,
            char_counts[key] / n_pages,
            style_entropy,
            1 - weighted_phrase_entropy / phrase_chars if phrase_chars else 0.0,
        )

    tree_df = build_site_style_tree(parse_outlines(pages(spark, input_rows)))
    assert_same_rows(tree_df.collect(), map(build_expected_row, list(style_counts)))


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(pages(spark, []))) == []


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_page_texts_job_extracts_exact_article_text(spark, request, folder):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    data_dir = request.getfixturevalue(folder)
    assert rows(jobs.page_texts(spark, data_dir)) == sort_rows(
        map(build_expected_row, read_sample_rows(data_dir, "pages"))
    )
