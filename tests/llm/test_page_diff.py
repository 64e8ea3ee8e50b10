"""Tests for main text extraction. All pages are synthetic."""

import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderpulse.llm import jobs
from orderpulse.llm.html_lines import FURNITURE, read_page
from orderpulse.llm.page_diff import extract_main_text
from tests.llm.corpus import row_counts, random_text, table

SCHEMA = "page_id long, url string, html string"


def make_page_without_semantic_markup(section, story_blocks, date_label=""):
    """Build a page whose boilerplate can only be detected by comparing it with neighbouring pages."""
    blocks = [
        f"Welcome to {section}",
        *story_blocks[:1],
        f"Read {section} daily",
        *story_blocks[1:],
        date_label,
        "All rights reserved",
    ]
    return f"<title>{story_blocks[0]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


def make_story_blocks(seed):
    return [random_text(10 * seed + i, 12) for i in range(3)]


def test_removes_lines_shared_with_nearest_url_on_same_host(skewed):
    urls = [
        (section, f"https://Site.example:8/{section}/{n}#top")
        for section in ("news", "sport")
        for n in range(20)
    ]
    rows = [
        (
            page_id,
            url,
            make_page_without_semantic_markup(section, make_story_blocks(page_id)),
        )
        for page_id, (section, url) in enumerate(urls)
    ]
    other_host_row = (
        99,
        "http://other.example/news/1",
        make_page_without_semantic_markup("news", make_story_blocks(99)),
    )
    actual = {
        row.page_id: row
        for row in extract_main_text(
            table(skewed, [*rows, other_host_row], SCHEMA)
        ).collect()
    }
    for page_id, (section, _) in enumerate(urls):
        assert actual[page_id].text == "\n\n".join(make_story_blocks(page_id))
        assert (
            actual[page_id].n_shared_lines == 3
            and f"/{section}/" in actual[page_id].neighbour_path
        )
    assert actual[99].neighbour_path is None and "Welcome to news" in actual[99].text


def test_preserves_main_text_shared_by_duplicates_revisions_and_quotes(small):
    pages = [make_page_without_semantic_markup("news", make_story_blocks(1))] * 4 + [
        make_page_without_semantic_markup("news", make_story_blocks(2))
    ]
    pages += [
        make_page_without_semantic_markup("news", make_story_blocks(3), day)
        for day in ("Monday", "Tuesday")
    ]
    pages += [make_page_without_semantic_markup("news", make_story_blocks(4))]
    pages += [
        f"<article><p>Own {n}</p><p>Quoted</p><div>Tell a friend</div></article>"
        for n in range(2)
    ]
    rows = [
        (n, f"http://{'a' if n < 8 else 'b'}.example/{n}", page)
        for n, page in enumerate(pages)
    ]
    expected = [make_story_blocks(1)] * 4 + [
        make_story_blocks(2),
        [*make_story_blocks(3), "Monday"],
        [*make_story_blocks(3), "Tuesday"],
        make_story_blocks(4),
    ]
    expected += [["Own 0", "Quoted"], ["Own 1", "Quoted"]]
    actual = sorted(extract_main_text(table(small, rows, SCHEMA)).collect())
    assert [row.text.split("\n\n") for row in actual] == expected


def test_removes_boilerplate_despite_consecutive_revisions_or_shared_title(skewed):
    def make_shared_title_page(blocks):
        return "<title>Gazette</title>" + "".join(
            f"<div>{block}</div>" for block in [random_text(7, 60), *blocks, "Imprint"]
        )

    revisions = [
        [*make_story_blocks(3), day]
        for day in ("Monday", "Tuesday", "Friday", "Sunday")
    ]
    short_stories = [make_story_blocks(n)[:1] for n in range(10, 14)]
    hosts = {
        "inner": [
            (make_page_without_semantic_markup("news", blocks), blocks)
            for blocks in (make_story_blocks(1), *revisions, make_story_blocks(2))
        ],
        "first": [
            (make_page_without_semantic_markup("news", blocks), blocks)
            for blocks in (*revisions, make_story_blocks(2))
        ],
        "notes": [(make_shared_title_page(blocks), blocks) for blocks in short_stories],
        "mixed": [
            (make_shared_title_page(blocks), blocks)
            for blocks in (*short_stories[:2], *revisions, *short_stories[2:])
        ],
        "alone": [
            (make_shared_title_page(blocks), [random_text(7, 60), *blocks, "Imprint"])
            for blocks in revisions
        ],
    }
    cases = {
        f"http://{host}.example/{n}": case
        for host, pages in hosts.items()
        for n, case in enumerate(pages)
    }
    actual = extract_main_text(
        table(skewed, [(1, url, page) for url, (page, _) in cases.items()], SCHEMA)
    ).collect()
    assert {row.url: row.text.split("\n\n") for row in actual} == {
        url: blocks for url, (_, blocks) in cases.items()
    }


def test_handles_edge_case_rows(small):
    paragraphs = [f"line {n}" for n in range(30_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url", "just text"),
        (None, "http://a.example", "<p>x"),
    ]
    rows += [(4, "http://a.example/", "<p>y")] * 2 + [(4, "http://a.example/", "<p>z")]
    rows += [(5, "http://a.example/long", "<p>".join(paragraphs))]
    expected_texts = ["", "", "just text", "x", "y", "y", "z", "\n\n".join(paragraphs)]
    actual = extract_main_text(table(small, rows, SCHEMA)).select(
        "page_id", "url", "text"
    )
    assert row_counts(actual) == Counter(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(table(small, [], SCHEMA)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(small, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in jobs.read_table(small, sample_dir, "pages").collect()
    }
    actual = jobs.extract_page_texts(small, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;\n b<br>c&#233;<p><b>d<p>e</b>f", ["a & b cé", "d", "ef"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- c --><p>a<span hidden>b</span><![if x]>',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>e",
            ["a"],
        ),
        (
            '<div class="cookieNotice">c</div><p class="ad">x<p>a<div id="comments"><article>r</article></div>',
            ["a"],
        ),
        (
            '<p>x</p><article><header><h1>t</h1></header><ul><li>a<li>b</ul><p class="share">s</article>',
            list("tab"),
        ),
        ("<form><nav>n</nav><h1>title</h1><p>story</p></form>", ["title", "story"]),
        (
            '<div class="sidebar-layout"><main><p>story</p></main><div>x</div></div>',
            ["story"],
        ),
        (
            '<div class="has-sidebar"><div><a href=a>home</a> | <a href=/x>x</a></div>see <a href=a>it</a>',
            ["see it"],
        ),
        (
            "<div class=k1><h1>t</h1><p>the story</p></div><div class=k2><p>reader</p></div>",
            ["t", "the story"],
        ),
        (
            "<section><h1>t</h1><p>first part</p></section><section><p>rest</p></section>",
            ["t", "first part", "rest"],
        ),
        ('<article class="comments-open"><h2 id="related-work">h</h2><p>a', ["h", "a"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=range(12),
)
def test_detects_boilerplate_from_markup(page, expected):
    lines, zones, _ = read_page(page)
    assert [line for line, zone in zip(lines, zones) if zone != FURNITURE] == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>cut off <a href='x", ["cut off"]),
        ("<p>a<!-- never closed <p>b", ["a"]),
        ("<p>a<script>if (b < c) {", ["a"]),
        ("<p>a<!-->b<!--x--!>c<?php d ?></>e", ["abce"]),
        (
            "<P title='>' lang=it's>1 < 2 <3</P><SCRIPT>'</scripts>'</Script >b",
            ["1 < 2 <3", "b"],
        ),
        ("<svg/>a<script src='s'/>b<span hidden href=/x/>c</span>", ["ab"]),
        (
            f"<p>&#{'9' * 5000};&#{'0' * 5000}65;&#x{'F' * 5000};&amp;#66;",
            ["\ufffdA\ufffd&#66;"],
        ),
    ],
    ids=range(7),
)
def test_parses_malformed_html_like_a_browser(page, expected):
    assert read_page(page).lines == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<a b= ",
        "<!--",
        "</",
        "<?",
        "<![",
        "<script>",
        "&#0",
        "<title>x",
    ],
)
def test_parses_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    assert read_page("<p>kept</p>" + piece * 100_000).lines[0] == "kept"
    assert time.process_time() - start_time < 10


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/![]-&#;='\" px",
                *"li nav svg article <p> <li> <nav> <b> </p> <svg>".split(),
            ]
        )
    )
)
def test_parses_arbitrary_tag_soup(fragments):
    lines, zones, _ = read_page("".join(fragments))
    assert len(lines) == len(zones) and all(
        line and line == line.strip() for line in lines
    )
