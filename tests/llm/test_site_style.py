"""Test that main-text extraction recovers the original article text from HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import html_layout, queries
from starsift.llm.site_style import extract_main_text
from tests.llm.corpus import SCHEMAS, generate_text, with_conflicting_columns
from tests.support import make_df, read_rows, values


def assert_extracts(spark, cases: list[tuple[str | None, str | None, str]]) -> None:
    """Check the extracted text for each ``(url, html, expected_text)`` case."""
    rows = [
        {"page_id": i, "url": url, "html": page}
        for i, (url, page, _) in enumerate(cases)
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], rows), "text", "host", "shape"
    )
    actual = values(extract_main_text(pages_df).orderBy("page_id"), "url", "text")
    assert actual == [(url, text) for url, _, text in cases]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>e &amp;lt; &#x41;&nbsp;&bogus;",
            ["ab c d", "e &lt; A &bogus;"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p><p>"</script >a<!-- <p>b --><style>p{}',
            ["a"],
        ),
        ('<div title="a>b" x=it\'s>1 < 2</span></div>3<hr>4', ["1 < 2", "3", "4"]),
        ("<table><tr><td>a<td>b<tr><th>c</table><ul><li>d<li>e</ul>", list("abcde")),
        (
            "a<button><span>b</span>c</button><svg/>d<span hidden><span>e</span>f</span>",
            ["ad"],
        ),
        ("a&#" + "9" * 5000 + ";<p", ["a\ufffd"]),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in html_layout.parse(page, "site")[1]] == blocks


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' a&!-", "div", "<p>", "script", "<main>", "</li>"])
    )
)
def test_parses_arbitrary_markup(fragments):
    nodes, blocks = html_layout.parse("".join(fragments), "site")
    assert all(block.text and block.node < len(nodes) for block in blocks)


def test_entropy_identifies_article_without_semantic_markup(large_cluster):
    def make_case(site: str, i: int) -> tuple[str, str, str]:
        paragraphs = [
            generate_text(f"{site} {i} {n}", 15) for n in range(1 + i % 3)
        ] + ["Read on."]
        article = f"<div>{''.join(f'<p>{text}' for text in paragraphs)}<div>Print this</div></div>"
        # The boilerplate div is the longest, and must be dropped along with its per-page counter.
        divs = [article, f"<div>{generate_text(site, 80)}<div>Visitor {i}</div></div>"]
        body = "".join(divs if site == "a" else reversed(divs))
        rotating_banner = (
            f"<div>Welcome</div><div>Offer {i % (40 if site == 'a' else 3)}</div>"
        )
        return f"https://{site}.test/{i}", rotating_banner + body, "\n".join(paragraphs)

    cases = [make_case("a", i) for i in range(300)] + [
        make_case("b", i) for i in range(12)
    ]
    assert_extracts(large_cluster, cases + [make_case("a", 0)] * 150)


def test_falls_back_to_markup_when_site_statistics_are_insufficient(spark):
    def make_semantic_page(i: int) -> str:
        return (
            f"<header>Site {i}</header><div class='cookie-bar'>Cookies {i}</div><nav>Menu {i}</nav>"
            f"<div class='page has-sidebar'><article><header><h1>Title {i}</h1></header>"
            f"<p>{generate_text(i, 30)}</p><div class=ad>Buy {i}</div><form>Mail {i}</form></article>"
            f"<section id=comments><article>{generate_text(-i - 1, 90)}</article></section>"
            f"<aside>More {i}</aside><div>Teaser {i}</div></div><footer>Legal {i}</footer>"
        )

    long_text = generate_text("long", 50_000)
    links = "".join(f"<a href=/{i}>Section {i}</a> " for i in range(9))
    cases = [
        *(
            (
                f"http://{min(i, 3)}.test/",
                make_semantic_page(i),
                f"Title {i}\n{generate_text(i, 30)}",
            )
            for i in range(9)
        ),
        *[
            (
                "http://copies.test/",
                "<nav>Menu</nav><div><p>The same.</div>",
                "The same.",
            )
        ]
        * 30,
        (
            "http://links.test/",
            f"<div>{links}</div><div>A short note.</div>",
            "A short note.",
        ),
        (
            "http://form.test/",
            "<form><nav>Menu</nav><h1>Title</h1><p>Body</form>",
            "Title\nBody",
        ),
        (
            "http://teaser.test/",
            "<aside><article><h1>Teaser</aside><article>Text",
            "Text",
        ),
        (
            "http://unclosed.test/",
            "<div class=menu><a href=/>Home</a><main>Text",
            "Text",
        ),
        (
            "http://none.test/",
            "<nav>Menu</nav><article></article><footer>Legal</footer>",
            "",
        ),
        ("http://deep.test/", "<div>" * 3000 + long_text, long_text),
        (None, "plain  text", "plain text"),
        *[(None, None, ""), ("", "", ""), ("x", "<p> </p>", "")],
    ]
    assert_extracts(spark, cases)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        parts = (
            re.sub("<[^>]*>", " ", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.page_texts(spark, empty_corpus).collect() == []
