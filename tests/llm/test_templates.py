import html
import re
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacegate.llm.markup import parse_page
from pacegate.llm.queries import main_text_report
from pacegate.llm.templates import MAX_LISTED_SUBTREES, extract_main_text
from tests.llm.corpus import collect_by_id, table, generate_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic fragments of malformed HTML.
HTML_FRAGMENTS = "<p>|</p>|<div|>|<![if|<!--|<script>|<article>|</b>|&#x0;|&#xD800;|x|<a href='|<nav/>|</"


def article(markup):
    page = parse_page(markup, 16)
    return [block for i, block in enumerate(page.blocks) if i not in page.ruled_out]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("", []),
        ("plain &amp; simple", ["plain & simple"]),
        (
            "<p> a\n\tb <b>c</b>d&nbsp;&eacute;&#8364;&lt;p&gt;<br>e<p>f",
            ["a b cd é€<p>", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a",
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><form>f</form><aside>s</aside><footer>f",
            ["a"],
        ),
        (
            "<div>out</div><article><h1>a</h1><div class='top ad'>x</div>b</article>",
            ["a", "b"],
        ),
        (
            "<article><header><h1>a</h1></header><p>b<footer>tags</footer></article>",
            ["a", "b"],
        ),
        (
            "<article>a</article><section id=userComments><article>x</article></section>",
            ["a"],
        ),
        (
            "<form><div class=sidebar-left><main><p>a<p hidden>x<p>b</main></div></form>",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar reading'><p>a <span class=ad>x<span>y</span>z</span>b",
            ["a b"],
        ),
        (
            "<ul><li><a href=/>Home<li><a href=/b>Shop</a></ul><div><p>Some prose.</div>",
            ["Some prose."],
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            list("abcde"),
        ),
        (
            "<pre>a <span class=comment># b</span></pre><tr class=header><th>c",
            ["a # b", "c"],
        ),
        (
            "<article><p>a</p><p>a</p><p><a href=/x>link</a></p></article>",
            ["a", "a", "link"],
        ),
    ],
)
def test_extracts_expected_blocks_from_html(markup, blocks):
    assert article(markup) == blocks


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split("|")), max_size=15))
def test_parses_malformed_html(fragments):
    page = parse_page("".join(fragments), 1)
    assert all(
        0 <= subtree.first < subtree.end <= len(page.blocks)
        for subtree in page.subtrees
    )


@pytest.mark.parametrize(
    ("tag", "n_kept"), [("div", 50_000), ("article", 50_000), ("nav", 0)]
)
def test_parses_deeply_nested_html_without_truncation(tag, n_kept):
    assert len(article(f"<{tag}>word" * 50_000)) == n_kept


def test_removes_unmarked_templates_by_per_host_frequency(spark, as_if_large):
    rng = Random(1)
    adverts = [f"Try our offer number {i} today" for i in range(3)]
    donation_prompt = "Please support us with a small gift"
    common_phrase = "A saying that authors like to repeat"

    def render_page(i, blocks):
        body = "".join(f"<p>{block}</p>" for block in blocks)
        menu = "<div><div>Start</div><div>About us</div><div>Archive</div></div>"
        return f"{menu}<div id=n{i}>{adverts[i % 3]}</div><div>{body}<div>{donation_prompt}</div></div>"

    articles = [
        [
            "Notes",
            generate_text(rng, 40),
            *[common_phrase][: i % 3 == 0],
            generate_text(rng, 40),
        ]
        for i in range(30)
    ]
    articles += [articles[0]] * 150
    rows = [
        (i, f"https://BIG.example/{i}", render_page(i, blocks))
        for i, blocks in enumerate(articles)
    ]
    rows += [
        (-1, "https://small.example/", render_page(0, ["Own"])),
        (-2, None, render_page(0, ["Own"])),
        (-3, "x", None),
    ]
    actual = collect_by_id(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id"
    )

    assert [actual[i].text for i in range(180)] == [
        "\n".join(blocks) for blocks in articles
    ]
    assert {actual[i].n_template_blocks for i in range(180)} == {5}
    unfiltered_text = f"Start\nAbout us\nArchive\n{adverts[0]}\nOwn\n{donation_prompt}"
    assert actual[-1].text == actual[-2].text == unfiltered_text
    assert actual[-3].text == ""


def test_removes_template_exceeding_max_listed_subtrees(spark):
    rng = Random(3)
    articles = [generate_text(rng, 40) for _ in range(12)]

    def make_page_row(i, host, n_notices):
        notices = (
            f"<div>Notice number {n} of this site</div>" for n in range(n_notices)
        )
        return (
            i,
            f"http://{host}.example/",
            f"{''.join(notices)}<div><p>{articles[i]}</div>",
        )

    rows = [make_page_row(i, "large", MAX_LISTED_SUBTREES + 1) for i in range(6)]
    rows += [make_page_row(i, "small", 2) for i in range(6, 12)]
    actual = collect_by_id(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    assert [actual[i].text for i in range(12)] == articles
    assert (actual[0].n_template_blocks, actual[6].n_template_blocks) == (
        MAX_LISTED_SUBTREES + 1,
        2,
    )


def test_article_revisions_are_not_treated_as_template(spark):
    shared_text = generate_text(Random(2), 200)
    rows = [
        (i, "http://a.example/", f"<article><p>{shared_text}<p>Edit {i}</article>")
        for i in range(20)
    ]
    actual = collect_by_id(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    assert all(row.text == f"{shared_text}\nEdit {i}" for i, row in actual.items())


def test_report_extracts_article_text_from_sample(spark, large_sample):
    actual = collect_by_id(main_text_report(spark, large_sample), "page_id")
    pages = pq.read_table(f"{large_sample}/pages.parquet").to_pylist()
    assert len(actual) == len(pages) and any(
        row.n_template_blocks for row in actual.values()
    )
    for page in pages:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        ]
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]][1:4] == (page["url"], text, len(text))
