import html
import re
import time
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, regexp_replace

from tastemill.llm import jobs
from tastemill.llm.html_trees import outline
from tastemill.llm.tables import read_table
from tastemill.llm.tree_matching import TEXT, Node, match_trees
from tastemill.llm.wrappers import extract_main_text
from tests.helpers import read_pandas, collect_sorted_rows
from tests.llm.helpers import (
    LONG_TEXT,
    disable_broadcast_joins,
    prose,
    table,
    with_clashing_columns,
)

# All pages in this module, including the malformed ones, are synthetic test data.
HTML_FRAGMENTS = [" ", *"< > / = \" ' p a li nav script !-- -- x &amp".split()]
STANDALONE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text &amp; 1 < 2": "just text & 1 < 2",
    "<P>a <b>bo</b>ld\n&#233;&nbsp;x<br>y<p title='>'>z<!-- no --><script>'</p>'</script>": (
        "a bold é x\ny\nz"
    ),
    "<header>site</header><article><header><h1>T</h1></header><p>a<span class=ad>no</span>b"
    "<div class='user-comments'><article>no</article></div><form>no</form></article>": "T\nab",
    "<form><div class='with-sidebar'><h1>T</h1><ul><li>a<li>b</ul><p hidden>no</div></form>": (
        "T\na\nb"
    ),
    "<nav>only a menu</nav><p>cut <a href='off": "cut",
    "<div>" * 5000 + "<nav><p>no</nav>deep<div class=ad>no</div>": "deep",
    "<article>" * 500 + "<aside>no</aside>deep": "deep",
    "<div class='content has-sidebar'><article><h2>T</h2><p>a</article></div>": "T\na",
    "<h1>Site</h1><article class='post category-social'><h2>T</h2><p>a</article>": "T\na",
    "<div class=sidebar-left><h2 id=comments>Title</h2><p>a b c</div><div class=sidebar>no</div>": (
        "Title\na b c"
    ),
    "<article><p>See <a class=related href=/>the full report</a> today.<section id=related-work>b"
    "</section><div class=share-this><a href=/>no</a></div></article>": (
        "See the full report today.\nb"
    ),
    "<article>first</article><article>later</article>": "first",
    "".join(f"<p>{line}</p>" for line in LONG_TEXT.split("\n")): LONG_TEXT,
}


def extract_texts(spark, pages):
    pages_df = with_clashing_columns(
        table(spark, "pages", [(n, *page) for n, page in enumerate(pages)])
    )
    return [text for _, _, text in collect_sorted_rows(extract_main_text(pages_df))]


def article(seed):
    return [prose(f"{seed} {n}", 15 if n else 3) for n in range(2 + seed % 5)]


def render_html(blocks):
    return f"<h2>{blocks[0]}</h2>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


@pytest.mark.parametrize("fits", [True, False])
def test_learns_host_template_without_semantic_markup(spark, fits):
    if not fits:
        disable_broadcast_joins(spark)

    def make_page(n):
        optional_block = "<div class=x>Only on some days.</div>" * (n % 3 == 0)
        return (
            f"<div class=a>{prose('about us', 200)}</div>{optional_block}"
            f"<div class=b><a href=/>{prose(n, 99)}</a></div>"
            f"<div class=c>{render_html(article(n))}<p>Thanks for reading.</p></div>"
            f"<div class=d>Served in {n} ms</div>"
        )

    pages = [(f"https://A.example:80/{n}", make_page(n)) for n in range(30)]
    other_host_page = (
        "https://b.example/",
        "<div class=c><p>Thanks for reading.</p></div>",
    )
    expected = ["\n".join(article(n)) for n in range(30)]
    assert extract_texts(spark, [*pages, other_host_page]) == [
        *expected,
        "Thanks for reading.",
    ]


def make_templated_page(template, variant, n):
    """Return (url, html) for a page with long boilerplate and a layout set by template and variant."""
    return "//a.example", (
        f"<div class={template}><div class=about>{prose(template, 200)}</div>"
        f"<div class=story>{render_html(article(5 * n))}</div>"
        f"<div class={'v' * (variant + 1)}><a href=/>More</a></div></div>"
    )


@pytest.mark.parametrize("fits", [True, False])
def test_learns_templates_for_less_frequent_layouts(spark, fits):
    if not fits:
        disable_broadcast_joins(spark)
    layouts = [
        (template, variant)
        for template, n_variants, n_pages in [
            ("news", 9, 3),
            ("blog", 20, 2),
            ("forum", 10, 1),
        ]
        for variant in [*range(n_variants)] * n_pages
    ]
    pages = [make_templated_page(*layout, n) for n, layout in enumerate(layouts)]
    assert extract_texts(spark, pages) == [
        "\n".join(article(5 * n)) for n in range(len(pages))
    ]


def test_template_search_continues_past_unmatched_frequent_layout(spark):
    errors = [f"Error {n}" for n in range(5)]
    pages = [make_templated_page("blog", n, n) for n in range(4)] + [
        ("//a.example", e) for e in errors
    ]
    assert (
        extract_texts(spark, pages)
        == ["\n".join(article(5 * n)) for n in range(4)] + errors
    )


def test_removes_only_host_wide_boilerplate_from_article_element(spark):
    texts = [
        [*article(n), "A line that some articles share." if n % 3 else f"End {n}."]
        for n in range(24)
    ]
    pages = [
        ("//a.example", f"<article>{render_html(t)}<div>Like us!</div></article>")
        for t in texts
    ]
    assert extract_texts(spark, pages + pages[:1] * 300) == [
        "\n".join(t) for t in texts + texts[:1] * 300
    ]


@pytest.mark.parametrize("n_pages", [1, 2, 7, 8, 40])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_recurring_article_text_regardless_of_host_size(spark, n_pages, tag):
    texts = [
        ["Ingredients", prose(n, 20), "Serves 4.", prose(f"{n}", 20)]
        for n in range(n_pages)
    ]
    pages = [
        ("//a.example", f"<{tag}>{render_html(blocks)}</{tag}>") for blocks in texts
    ]
    assert extract_texts(spark, pages) == list(map("\n".join, texts))


@pytest.mark.parametrize(
    ("tag", "n_stories", "n_fetches"), [("article", 3, 10), ("div", 1, 2)]
)
def test_recrawled_article_is_not_treated_as_boilerplate(
    spark, tag, n_stories, n_fetches
):
    articles = [article(n) for n in range(n_stories)] * n_fetches
    pages = [
        (
            "//a.example",
            f"<{tag}>{render_html(blocks)}</{tag}><div class=x>Served in {n} ms</div>",
        )
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == list(map("\n".join, articles))


def test_handles_edge_case_pages(spark):
    pages = [(url, page) for url in (None, "no host") for page in STANDALONE_PAGE_CASES]
    duplicates = [("http://a.example", "<p>the same page</p>")] * 20
    assert (
        extract_texts(spark, pages + duplicates)
        == [*STANDALONE_PAGE_CASES.values()] * 2 + ["the same page"] * 20
    )
    assert extract_texts(spark, []) == []
    all_null_result = extract_main_text(table(spark, "pages", [(None, None, None)] * 2))
    assert collect_sorted_rows(all_null_result) == [(None, None, "")] * 2


def test_tree_matching_preserves_order_and_aligns_first_and_last_nodes():
    def match_pages(*pages):
        score, pairs = match_trees(*[Node.of(outline(page).shape) for page in pages])
        return int(score), sorted(pairs)

    assert match_pages("<p>a<p>b", "<p>a<p>b<p>c<p>d") == (5, [(0, 0), (1, 2)])
    heading = "<h1>a</h1>"
    items = "<ul><li>b<li>c</ul>"
    assert match_pages(heading + items, items + heading) == (6, [(1, 0), (2, 1)])


def elements(children):
    return st.tuples(st.sampled_from("ab"), st.lists(children, min_size=1, max_size=5))


@settings(deadline=None, database=None, max_examples=300)
@given(
    *[st.lists(st.recursive(st.just((TEXT, [])), elements, max_leaves=6), max_size=5)]
    * 2
)
def test_tree_matching_equals_brute_force_search(left_children, right_children):
    def brute_force_score(left, right):
        matchings = [
            zip(left_subset, right_subset)
            for n in range(6)
            for left_subset in combinations(left[1], n)
            for right_subset in combinations(right[1], n)
        ]
        return left[0] == right[0] and 1 + max(
            sum(brute_force_score(*p) for p in pairs) for pairs in matchings
        )

    def get_leaf_paths(shape):
        return (
            [()]
            if shape[0] == TEXT
            else [(shape[0], *p) for c in shape[1] for p in get_leaf_paths(c)]
        )

    left = ("page", left_children)
    right = ("page", right_children)
    n_matched, pairs = match_trees(Node.of(left), Node.of(right))
    assert n_matched == brute_force_score(left, right)
    assert all(get_leaf_paths(left)[i] == get_leaf_paths(right)[j] for i, j in pairs)
    assert all(list(indices) == sorted(set(indices)) for indices in zip(*pairs))


def test_long_pages_align_in_under_a_second():
    pages = [
        "<ul><li>a</ul>" + "<h2>a</h2><p>b" * 1000,
        "<h2>a</h2><p>b<pre>c</pre>" * 667,
    ]
    trees = [Node.of(outline(page).shape) for page in pages]
    start_time = time.thread_time()
    assert (
        len(match_trees(*trees)[1]) == 2 * 667 and time.thread_time() - start_time < 1
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_outline_parses_arbitrary_markup(page):
    result = outline(page)
    assert len(Node.of(result.shape).leaves) == len(result.leaves) and all(result.texts)


def test_job_extracts_exact_article_text(spark, medium_dir):
    def extract_article_blocks(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return filter(
            None,
            (
                " ".join(html.unescape(t).split())
                for t in re.split("<[^>]*>", article_html)
            ),
        )

    pages = read_pandas(medium_dir, "pages")
    texts = ["\n".join(extract_article_blocks(page)) for page in pages.html]
    expected = sorted(zip(pages.page_id, pages.url, texts, map(len, texts)))
    assert collect_sorted_rows(jobs.page_texts(spark, medium_dir)) == expected


def test_wrapper_induction_extracts_articles_without_semantic_markup(spark, medium_dir):
    pages = read_table(spark, medium_dir, "pages")
    html_col = col("html")
    html_col = regexp_replace(
        html_col, r"(</?)(article|main|nav|header|footer|aside|form)\b", "$1div"
    )
    pages = pages.withColumn(
        "html", regexp_replace(html_col, ' (class|id|role)="[^"]*"', "")
    )
    expected = set(
        collect_sorted_rows(
            jobs.page_texts(spark, medium_dir).select("page_id", "text")
        )
    )

    def compute_accuracy(df):
        return len(
            expected & set(collect_sorted_rows(extract_main_text(df).drop("url")))
        ) / len(expected)

    assert compute_accuracy(pages) > 0.99
    # Boilerplate longer than the article can only be detected by comparing pages from the same host.
    boilerplate = lit(f"<body><div><p>{prose('about us', 3000)}</p></div>")
    pages = pages.withColumn(
        "html", regexp_replace("html", lit("(?i)<body[^>]*>"), boilerplate)
    )
    assert (
        compute_accuracy(pages) > 0.9
        and compute_accuracy(pages.withColumn("url", lit(""))) < 0.1
    )
