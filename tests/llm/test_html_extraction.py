"""HTML main-text extraction tests. All pages and URLs here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skysift.llm import queries
from skysift.llm.html_extraction import align_lines, extract_main_text
from skysift.llm.html_lines import FURNITURE, extract_visible_lines
from skysift.operators.execution import create_local_table
from tests.helpers import index_by_key, read_rows
from tests.llm.helpers import make_random_text, with_conflicting_columns


def run_extraction(spark, rows: list[tuple]) -> dict:
    pages = create_local_table(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return index_by_key(
        extract_main_text(with_conflicting_columns(pages, "host path blocks text")),
        "page_id",
    )


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to identify its main content."""
    lines = [
        "Welcome to our site",
        f"You are in {section}",
        *paragraphs,
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a <b>b</b>c &amp;&#x41;&lt;p&gt;\n d<br>e<p>f",
            ["a bc &A<p> d", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no -->1 < 2<style>p{}',
            ["1 < 2"],
        ),
        ('<P TITLE="a > b" data-x=it\'s>a</P><img alt=">"/>b<a href="', ["a", "b"]),
        ("<nav><ul><li>x<li>y</nav>a<p class='ad'>x<p>b<form>x</form>", ["a", "b"]),
        (
            "<header>x</header><article><header>a</header><footer>x</footer></article>",
            ["a"],
        ),
        (
            "<div class='has-sidebar shadow'>a<div id=user-comments><article>x</div>b",
            ["a", "b"],
        ),
        ("<p hidden>x</p><p style='display: none'>x</p></div></p>a<svg/>b", ["ab"]),
    ],
)
def test_extracts_lines_from_edge_case_markup(page, expected):
    assert [
        line.text for line in extract_visible_lines(page) if line.zone != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<form><nav>x</nav><article><p>a<form>x</form></article></form>", ["a"]),
        ("<form><div class=content-sidebar-wrap><article>a</article><aside>x", ["a"]),
        (
            "<div class='page sidebar-right'><h1>a</h1><p>b<div class=left-menu>x",
            ["a", "b"],
        ),
        ("<div class=site-header><h1>x</h1></div><form><h1>a</h1></form>", ["a"]),
        ("<article class='post comments-open'>a</article>", ["a"]),
        ("<p>a</p><div class=sidebar-right><article>x</article></div>", ["a"]),
        ("<form><p>x</form><div class=sidebar><article>x</div>", []),
        ("<form><div id=user-comments><article>x</div></form>", []),
    ],
)
def test_full_page_wrapper_is_not_boilerplate(page, expected):
    assert [
        line.text for line in extract_visible_lines(page) if line.zone != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a<div class=adSlot>x</div><div ID=commentList>x</div><p class=CookieBanner>x",
            ["a"],
        ),
        ("<p class=css-1ad3f>a<p class=sc-bAdXk>b<p class=ad300>x", ["a", "b"]),
        ("<h2 id=related-work>a</h2><div id=related-posts>x</div>", ["a"]),
        (
            "<pre><span class='token comment'># a</span> b</pre><p class=comment>x",
            ["# a b"],
        ),
        ("<p>un<span hidden>x</span>broken<a class=share>x</a>, a", ["unbroken, a"]),
        (
            "<div role=dialog>x</div><div role='Search'>x</div><p class=search-result>a",
            ["a"],
        ),
    ],
)
def test_boilerplate_attribute_matching_avoids_false_positives(page, expected):
    assert [
        line.text for line in extract_visible_lines(page) if line.zone != FURNITURE
    ] == expected


def test_deeply_nested_wrappers_take_linear_time():
    assert [
        line.text for line in extract_visible_lines("<form><article>" * 30_000 + "a")
    ] == ["a"]


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<div>", "</i><b>", "<!--", "<script "]
)
def test_malformed_markup_takes_linear_time(unit):
    assert len(extract_visible_lines(unit * 50_000)) <= 1


@settings(deadline=None, database=None, max_examples=300)
@given(
    *[st.lists(st.sampled_from([0, 1, 2, 3, 2**64 - 1, 2**64 - 2]), max_size=14)] * 2
)
def test_aligned_lines_are_a_longest_common_subsequence(left, right):
    lcs = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lcs[i + 1][j + 1] = max(lcs[i][j] + (a == b), lcs[i][j + 1], lcs[i + 1][j])
    aligned = [a for a, is_match in zip(left, align_lines(left, right)) if is_match]
    right_iter = iter(right)
    assert len(aligned) == lcs[-1][-1] and all(item in right_iter for item in aligned)


def test_page_diff_removes_template_without_semantic_markup(spark):
    sections = ["news", "sport", "travel"] * 20
    rows = [
        (
            i,
            f"https://site.example/{section}/{i}?x=1",
            make_non_semantic_page(section, make_random_text(i, 30)),
        )
        for i, section in enumerate(sections)
    ]
    rows.append((100, "http://WWW.site.example:80/news/0/#top", rows[0][2]))
    rows.append(
        (101, "https://other.example/news/1", make_non_semantic_page("news", "Alone"))
    )
    result = run_extraction(spark, rows)
    for i, section in enumerate(sections):
        assert (
            result[i]["blocks"] == [make_random_text(i, 30)]
            and result[i]["n_shared"] == 3
        )
        assert (
            sections[result[i]["partner_id"]] == section
            and result[i]["partner_id"] != i
        )
    assert result[100]["blocks"] == result[0]["blocks"]
    assert result[101]["partner_id"] is None and len(result[101]["blocks"]) == 4


def test_preserves_duplicate_articles_and_shared_paragraphs(spark):
    paragraphs = [make_random_text(1, 40), make_random_text(2, 40)]
    semantic_template = (
        "<p>Menu</p><article><p>{}</p><p>Licence</p><div>Print this</div></article>"
    )
    rows = [
        (1, "//a.example/1", make_non_semantic_page("news", make_random_text(0, 40))),
        (2, "//a.example/20", make_non_semantic_page("news", *paragraphs)),
        (3, "//a.example/21", make_non_semantic_page("news", *paragraphs, "Update")),
        (4, "//a.example/3", make_non_semantic_page("news", make_random_text(3, 40))),
        (5, "b.example/1", semantic_template.format(paragraphs[0])),
        (6, "b.example/2", semantic_template.format(paragraphs[1])),
        (7, "c.example/1", "<p>Twice</p>"),
        (8, "c.example/2", "<p>Twice</p>"),
    ]
    blocks = {
        page_id: row["blocks"] for page_id, row in run_extraction(spark, rows).items()
    }
    assert blocks[2] == paragraphs and blocks[3] == [*paragraphs, "Update"]
    assert blocks[5] == [paragraphs[0], "Licence"] and blocks[7] == ["Twice"]


def test_handles_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(30_000)]
    rows = [(None, "a.example/x", "lost"), (1, None, "a"), (2, "", None), (3, "::", "")]
    rows += [(4, "a.example/", "b"), (4, "a.example/", "b"), (4, "a.example/", "a")]
    rows += [
        (5, "b.example/1", make_non_semantic_page("x", *lines)),
        (6, "b.example/2", make_non_semantic_page("x", "y")),
    ]
    blocks = {
        page_id: row["blocks"] for page_id, row in run_extraction(spark, rows).items()
    }
    assert blocks == {1: ["a"], 2: [], 3: [], 4: ["b"], 5: lines, 6: ["y"]}
    assert run_extraction(spark, []) == {}


def test_job_extracts_articles_from_sample_pages(spark, large_dir):
    result = index_by_key(queries.page_texts(spark, large_dir), "page_id")
    for page in read_rows(large_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        row = result[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
