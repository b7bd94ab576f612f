"""Test main text extraction by site template removal. All pages are synthetic."""

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import pages, prose, with_conflicting_columns
from wickline.llm.extraction import extract_main_text
from wickline.llm.extraction.outline import parse_outline

NOTICE = "We keep this site running with your help."


def make_unlabelled_page(page_id: int, article: str) -> str:
    """Build a page with no tags or attributes that identify its boilerplate."""
    return (
        f'<div data-page="{page_id}">Front page, weather and sport</div><div>Offer {page_id % 4} of the week</div>'
        f"<div><p>{article}</p><p>{NOTICE}</p></div><div><p>Printed on recycled electrons</p></div>"
    )


def extract_page_texts(spark, rows, **options) -> dict:
    return dict(
        extract_main_text(pages(spark, rows), **options)
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_removes_recurring_subtrees_only_within_the_same_host(
    spark, max_broadcast_bytes
):
    rows = [
        (
            page_id,
            f"http://News.example/{page_id}",
            make_unlabelled_page(page_id, prose(page_id, 40)),
        )
        for page_id in range(24)
    ]
    rows += [
        (100, "http://other.example/", f"<p>{NOTICE}</p>"),
        (101, None, f"<p>{NOTICE}</p>"),
    ]
    expected = {page_id: prose(page_id, 40) for page_id in range(24)} | {
        100: NOTICE,
        101: NOTICE,
    }
    assert (
        extract_page_texts(spark, rows, max_broadcast_bytes=max_broadcast_bytes)
        == expected
    )


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(spark):
    articles = [prose(0, 40)] * 60 + [
        f"{prose(1, 40)}</p><p>Update {revision}" for revision in range(10)
    ]
    articles += [prose(seed, 40) for seed in range(2, 22)]
    rows = [
        (page_id, f"http://a.example/{page_id}", make_unlabelled_page(page_id, text))
        for page_id, text in enumerate(articles)
    ]
    assert extract_page_texts(spark, rows) == {
        page_id: text.replace("</p><p>", " ") for page_id, text in enumerate(articles)
    }


def test_single_page_hosts_use_markup_heuristics(spark):
    expected = {
        "<p>a  <b>b</b>c\n d<br>e<p>f &amp; &#x67; &lt;p&gt;&nbsp;": "a bc d e f & g <p>",
        '<title>t</title><style>p{}</style><script>var t="</p><p>x";</script><!-- <p>no</p> -->yes': "yes",
        "<header>h</header><nav>n</nav><div>text</div><aside>s</aside><form>f</form><footer>f</footer>": "text",
        "<div>out</div><article><header><h1>Title</h1></header>body<p id='comments'>c</article>": "Title body",
        '<body class="sidebar"><div class="has-sidebar"><p>a<span class="ad">x</span><span hidden>y</span>b': "ab",
        "<ul><li><a href=/>Home</a><li><a>About</a></ul><div><p>Some <a>linked</a> prose</div>": "Some linked prose",
        '<form><main><p title="a > b">1 < 2</p></main></form></div></p><p class="cut': "1 < 2",
        "<table><tr><td>a<td>b<tr><td>c</table>": "a b c",
    }
    rows = [
        (page_id, f"http://host{page_id}.example/", html)
        for page_id, html in enumerate(expected)
    ]
    assert extract_page_texts(spark, rows) == dict(enumerate(expected.values()))


def test_handles_nulls_duplicate_rows_and_large_pages(spark):
    long_text = prose(3, 200_000)
    rows = [
        (1, None, None),
        (2, "no host", ""),
        (None, "http://a.example/", "<div>" * 20_000 + long_text),
    ]
    rows += [(3, "http://a.example/", "<p>again</p>")] * 6
    actual = extract_main_text(with_conflicting_columns(pages(spark, rows))).select(
        "page_id", "text"
    )
    assert_same_rows(actual, [(1, ""), (2, ""), (None, long_text), *[(3, "again")] * 6])


def test_empty_input(spark):
    assert extract_page_texts(spark, []) == {}


@pytest.mark.parametrize(
    ("other", "is_equal"),
    [
        ('<DIV id="x">\n<p>a   b</div>', True),
        ("<div><p>a c</p></div>", False),
        ("<div><h1>a b</h1></div>", False),
    ],
)
def test_subtree_hash_depends_only_on_tags_and_text(other, is_equal):
    assert (
        parse_outline("<div><p>a b</p></div>").subtrees[-1]
        == parse_outline(other).subtrees[-1]
    ) == is_equal
