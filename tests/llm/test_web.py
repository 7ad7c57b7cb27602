"""HTML extraction returns the full article text without boilerplate. All test pages are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refrain.llm.web.article import extract_article_blocks
from refrain.llm.web.dom import parse_html
from refrain.llm.web.extraction import extract_articles, induce_wrappers
from refrain.llm.web.wrappers import TemplateNode
from tests.llm.corpus import to_multiset, table

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <a> <nav> <main> <svg> <!-- < > ' = x &#0; &".split()
)


def make_non_semantic_page(page_number):
    """Return (html, article text) for a page whose markup does not identify its boilerplate.

    Odd-numbered pages have an extra block that shifts the positions of the following blocks.
    """
    body = [
        f"Title {page_number}",
        *(f"Paragraph {i} of story {page_number}." for i in range(1 + page_number % 4)),
    ]
    html = f"""<div>Welcome to the site, whose banner is a good deal longer than any of its stories.</div>
        {"<section></section>" * (page_number % 2)}
        <div><h1>{body[0]}</h1><p>{"<p>".join(body[1:])}<p>Please subscribe.</div><div>All rights reserved.</div>"""
    return html, "\n".join(body)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c\n\t d&#233;<br>e<P>f</p>g",
            ["a &lt; bc dé", "e", "f", "g"],
        ),
        (
            """<title>t</title><script>"</p><p>no"</script><!-- <p>no --><p title="a>b">1 < 2<style>""",
            ["1 < 2"],
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article><h1>T</h1><p><b>text<br></article><footer>c",
            ["T", "text"],
        ),
        (
            "<article><header><h1>T</h1>by me</header>text<aside>x</aside><div id='userComments'>y</div>",
            ["T", "text"],
        ),
        (
            "<form><div class='with-sidebar'><main><p>text</p><form>search</form></main><div>box</div>",
            ["text"],
        ),
        (
            "<div class='has-sidebar'><div><h1>T</h1><p>text</div><div class=sidebar>box</div>",
            ["T", "text"],
        ),
        (
            "<article class='post comments-open'><p>the long text</article><p class=comment>reply",
            ["the long text"],
        ),
        (
            "<p>a <button>go</button><span class=share>s</span><svg><g>i</g></svg>b<p hidden>c",
            ["a b"],
        ),
        (
            "<ul><li><a>Home</a></ul><p>see <a>this</a><ul><li>one<li>two</ul>",
            ["see this", "one", "two"],
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>a</table><p>a<p>a",
            ["a", "b", "a", "a", "a"],
        ),
        pytest.param("<div>" * 5_000 + "deep", ["deep"], id="deep"),
        ("plain text", ["plain text"]),
        ("<p>cut <a href='x", ["cut"]),
    ],
)
def test_extracts_article_blocks_from_single_page(html, blocks):
    assert extract_article_blocks(parse_html(html)) == blocks


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_arbitrary_html_aligns_with_its_own_template(html):
    wrapper = TemplateNode.of_page(parse_html(html), "first")
    for article in ("second", "third"):
        wrapper.absorb(
            TemplateNode.from_json(
                TemplateNode.of_page(parse_html(html), article).to_json()
            )
        )
    wrapper.keep_template(3)
    tree = parse_html(html)
    assert set(wrapper.template_nodes(TemplateNode.of_page(tree, ""))) == {
        node for node in tree.walk() if node.text
    }


def test_removes_template_blocks_and_keeps_varying_content(spark):
    cases = [
        (f"https://Plain.example:80/{n}", *make_non_semantic_page(n)) for n in range(12)
    ]
    cases += [
        (
            f"http://copies.example/{n}",
            f"<p class=ad>advert {n}</p><p>Story.</p>",
            "Story.",
        )
        for n in range(5)
    ]
    cases += [
        (f"http://near.example/{n}", f"<article><p>Story.<p>{n}", f"Story.\n{n}")
        for n in range(5)
    ]
    cases += [
        (f"http://other.example/{n}", f"<p>Story {n}.</p>", f"Story {n}.")
        for n in range(4)
    ]
    cases += [
        ("http://other.example/quote", "<p>Please subscribe.</p>", "Please subscribe.")
    ]
    cases += [
        (None, "<p>nowhere", "nowhere"),
        ("http://plain.example/", None, ""),
        ("?", "", ""),
    ]
    cases += [
        ("http://long.example/", "<p>line</p>" * 30_000, "\n".join(["line"] * 30_000))
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]

    pages_df = table(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in cases_with_ids],
        PAGE_SCHEMA,
    ).repartition(3)
    expected = Counter(
        (page_id, url, text) for page_id, (url, _, text) in cases_with_ids
    )
    assert (
        to_multiset(extract_articles(pages_df, induce_wrappers(pages_df))) == expected
    )


def test_empty_table(spark):
    pages_df = table(spark, [], PAGE_SCHEMA)
    assert extract_articles(pages_df, induce_wrappers(pages_df)).collect() == []
