import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from postlake.llm.extraction import (
    InductionConfig,
    extract_main_text,
    extract_host_articles,
)
from postlake.llm.markup import Page
from postlake.llm.queries import main_texts as main_text_query
from postlake.llm.wrappers import Wrapper, match_trees
from tests import support
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

# Synthetic site templates. The headline, body and two non-article texts vary by page.
LAYOUTS = {
    "marked up": """<header><h1>The Site</h1></header><nav><a href=/>{other}</a></nav>
        <div id=cookieNotice>{more}</div><main><article><header><h1>{headline}</h1><p>{other}</p>
        </header>{body}<div class="ad-slot">{other}</div><footer>{other}</footer></article>
        <section id=comments><article><p>{more}</p></article></section></main>
        <aside><p>{more}</p></aside><form><p>{other}<button>Send</button></form>""",
    "unnamed": """<div><a href=/>Home</a> <a href=/x>{other}</a></div>
        <div><p>{standing}</p><p>Standing words.</p></div>
        <div><h1>{headline}</h1>{body}<div>Tell your friends about us.</div></div>
        <div>{other}</div><div><div><b>A reader</b><p>{other}</p></div></div>""",
    "headline apart": """<form><div class="page has-sidebar"><div class=c1><h1>{headline}</h1>
        <div class=c2>{body}</div><ul><li><a href=/1>{other}</a><li><a href=/2>More</a></ul></div>
        <div class=box><p>{standing}</p></div></div></form>""",
    "numbered classes": """<div class=w><div class=c1><p>{other}</p></div><div class=c2>
        <h1>{headline}</h1>{body}</div><div class=c3><div><p>{other}</div></div></div>""",
    "look-alikes": """<div class=box><h2>About</h2><p>{standing}</div>
        <div class=box><h2>{headline}</h2>{body}</div><div class=box><h2>Also</h2><p>{other}""",
    "sections": """<div class=x><section><h1>{headline}</h1></section><section>{body}</section>
        </div><div class=y>{other}</div>""",
    "table": """<table><tr><td colspan=2>The Site<tr><td><p>{standing}<td><h1>{headline}</h2>{body}
        <tr><td>{other}</table>""",
}


def extract_text_blocks(markup):
    return [text.value for text in Page(markup).root.texts()]


def make_page_and_article(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    blocks = [generate_text((seed, n), 30 if n else 5) for n in range(2 + seed % 4)]
    markup = LAYOUTS[layout].format(
        headline=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        other=generate_text((seed, "other"), 8),
        more=generate_text((seed, "more"), 400),
        standing=generate_text("standing", 400),
    )
    return markup, "\n".join(blocks)


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "url string, html string")


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a\n b&nbsp;c &amp;amp; &#233;&lt;p&gt;</p>", ["a b c &amp; é<p>"]),
        ("<p><b>a<i>b</b>c<br><p>d", ["abc", "d"]),
        (
            '<script>x="</p><p>y"</SCRIPT><style>p{}</style>a<!-- <p>b --><title>t</title>c',
            ["ac"],
        ),
        (
            '<p title="a>b" x=\'<p>\'>1 < 2 <3</p></div></p>z<a href="',
            ["1 < 2 <3", "z"],
        ),
        ("<div>a<p>b</p>c<ul><li>d<li>e</ul></div>", ["a", "b", "c", "d", "e"]),
        (
            "a<span hidden>b<span>c</span>d</span>e<div style='display: none'><p>f</div>",
            ["ae"],
        ),
        ("<svg><title/><text>a</text></svg>b<select><option>c</select><!-- cut", ["b"]),
        ("<div>" * 5_000 + "a" + "</div>" * 4_999 + "b", ["a", "b"]),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(9),
)
def test_extracts_visible_blocks_from_malformed_html(markup, blocks):
    assert extract_text_blocks(markup) == blocks


HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <h1> <nav> <article> <svg> <script> <!-- < > " = & a'.split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*HTML_FRAGMENTS, "<a href=x>"])).map("".join),
        max_size=4,
    )
)
def test_extraction_handles_arbitrary_markup(html_pages):
    assert len(extract_host_articles(html_pages)) == len(html_pages)


def test_match_trees_aligns_most_similar_subtrees_in_order():
    wrapper = Wrapper(
        [Page("<div><ul><li>a</ul></div><div><h1>b</h1><p>c</div><pre>d").root]
    )
    article = ("div", (("h1", ()), ("h2", ()), ("p", ())))
    assert match_trees(wrapper.root.children, [article, ("pre", ())]) == (
        4,
        {0: 1, 1: 2},
    )
    assert match_trees(wrapper.root.children, [("pre", ()), article]) == (3, {1: 1})


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_variable_template_slot(layout):
    html_pages, articles = zip(
        *(make_page_and_article(layout, seed) for seed in range(6))
    )
    assert extract_host_articles(html_pages) == list(articles)


def test_non_semantic_template_requires_multiple_pages():
    markup, article = make_page_and_article("unnamed", 1)
    assert extract_host_articles([markup]) != [article]


def test_duplicates_versions_and_shared_lines_are_not_treated_as_boilerplate():
    markup, article = make_page_and_article("marked up", 3)
    other_pages = [make_page_and_article("marked up", seed)[0] for seed in range(2)]
    assert extract_host_articles([markup] * 20 + other_pages)[0] == article
    versions = [
        markup.replace('<div class="ad', f'<p>Version {n}<div class="ad')
        for n in range(9)
    ]
    assert extract_host_articles(versions) == [
        f"{article}\nVersion {n}" for n in range(9)
    ]
    page_lines = [
        [generate_text(n, 30), *["A common line."] * (n % 2)] for n in range(20)
    ]
    assert extract_host_articles(
        ["<article><p>" + "<p>".join(lines) for lines in page_lines]
    ) == ["\n".join(lines) for lines in page_lines]


def test_large_host_is_extracted_correctly_across_partitions(spark):
    samples = [make_page_and_article("unnamed", seed) for seed in range(600)]
    pages_df = pages(
        spark,
        [(f"http://a.example/{n}", markup) for n, (markup, _) in enumerate(samples)],
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = extract_main_text(pages_df, InductionConfig(cohort_pages=20))
        actual = actual.select("text", spark_partition_id().alias("task")).collect()
    assert sorted(row.text for row in actual) == sorted(
        article for _, article in samples
    )
    assert len({row.task for row in actual}) >= 6


@pytest.mark.parametrize(
    "ending", ["", "<!-- {0} --><aside>Visitor {0}</aside>"], ids=range(2)
)
def test_duplicates_do_not_affect_extraction_of_other_pages(spark, ending):
    duplicate, *unique_samples = (
        make_page_and_article("unnamed", seed) for seed in range(101)
    )
    rows = [
        (f"http://a.example/{n}", markup)
        for n, (markup, _) in enumerate(unique_samples)
    ]
    expected = {url: article for (url, _), (_, article) in zip(rows, unique_samples)}
    rows += [
        ("http://a.example/copy", duplicate[0] + ending.format(n)) for n in range(6_000)
    ]
    actual = dict(extract_main_text(pages(spark, rows)).select("url", "text").collect())
    assert sum(actual[url] != article for url, article in expected.items()) == 0


def test_extracts_article_for_every_duplicate_page(spark):
    samples = [make_page_and_article("unnamed", seed) for seed in range(20)]
    rows = [(f"http://a.example/{n}", markup) for n, (markup, _) in enumerate(samples)]
    expected = {url: article for (url, _), (_, article) in zip(rows, samples)}
    # No template can be inferred on a host where this is the only page, however often it repeats.
    other_host_page = ("http://b.example/", samples[0][0])
    expected[other_host_page[0]] = extract_host_articles([other_host_page[1]])[0]
    rows += [rows[0]] * 4_999 + [other_host_page] * 5
    actual = extract_main_text(pages(spark, rows)).select("url", "text").collect()
    assert Counter(row.url for row in actual) == Counter(url for url, _ in rows)
    assert sum(row.text != expected[row.url] for row in actual) == 0


def test_cohort_exceeding_memory_limit_reuses_wrapper(spark):
    articles_by_html = dict(
        make_page_and_article("unnamed", seed) for seed in range(12)
    )
    pages_df = pages(
        spark, [("http://a.example/", markup) for markup in articles_by_html]
    )
    actual = extract_main_text(
        pages_df, InductionConfig(cohort_characters=1_000)
    ).collect()
    assert len(actual) == len(articles_by_html)
    assert sum(row.text != articles_by_html[row.html] for row in actual) == 0


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 10) for n in range(30_000)]
    cases = [
        (None, None, ""),
        ("http://a.example/", "", ""),
        ("http://a.example/", "<nav>Only a menu</nav>", ""),
        (None, "Bare  text", "Bare text"),
        *[("no host", "<p>Again", "Again")] * 300,
        (
            "http://b.example/",
            "".join(f"<p>{text}" for text in paragraphs),
            "\n".join(paragraphs),
        ),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [case[:2] for case in cases]), "text"
    )
    actual = extract_main_text(pages_df).collect()
    support.assert_same_rows([(row.url, row.html, row.text) for row in actual], cases)
    assert_conflicting_columns_preserved(actual)
    assert not extract_main_text(pages(spark, [])).collect()


def test_query_returns_text_blocks_of_each_article_element(spark):
    data_dir = support.get_dataset_path("sf0.1")
    expected = []
    for page in support.read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    support.assert_same_rows(main_text_query(spark, data_dir), expected)
