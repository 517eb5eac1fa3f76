import html
import re

import pytest
from pyspark.sql import functions as F

from reelmill.llm import recipe
from reelmill.llm.decision_tree import predict
from reelmill.llm.html_blocks import extract_text_blocks
from reelmill.llm.main_text import (
    extract_main_text,
    labelled_blocks,
    train_block_classifier,
)
from reelmill.llm.page_examples import generate_example_pages
from tests.building import values
from tests.llm.samples import prose, make_df_with_conflicting_columns

# Synthetic pages, each paired with its expected lines of main text.
FIRST = prose(1, 70)
SECOND = prose(2, 45)
ASIDE = prose(3, 40)
MENU = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"
PAGES = [
    (None, []),
    ("<html><script>document.write('<p>no</p>')</script>", []),
    (
        f"""<header><h1>Site</h1>{MENU}</header><div class="cookie-banner"><p>{ASIDE}</div>
        <main><article><header><h1>Fish &amp; chips</h1></header><p>{FIRST}
        <div class=ad><p>{ASIDE}</p></div><h2>Part two</h2><p>Short.
        <ul><li>one<li>two</ul><p>{SECOND} <a href=x>a link</a></article>
        <section id="comments"><article><p>{ASIDE}</p></article></section></main>
        <aside><p>{ASIDE}</aside><form><label>Mail</label><button>Go</button></form>
        <footer>© Example</footer>""",
        ["Fish & chips", FIRST, "Part two", "Short.", "one", "two", f"{SECOND} a link"],
    ),
    (
        f"""<body class="has-sidebar"><div id="navBar">{MENU}</div><div class="entry-content">
        <h1>Title here</h1><p>{FIRST}</p></div><div class="sidebar"><p>{ASIDE}</p></div>""",
        ["Title here", FIRST],
    ),
    (
        f"""<div>{MENU}</div><div><h1>No names at all</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div>{MENU}</div><div>All rights reserved</div>""",
        ["No names at all", FIRST, SECOND],
    ),
    (
        "<article><h1>Brief</h1><p>One.<p>Two.</p>Bare text",
        ["Brief", "One.", "Two.", "Bare text"],
    ),
    (f"<footer>{ASIDE}</footer>", []),
    ("<article>" + f"<p>{FIRST}" * 3000 + "<a href='cut", [FIRST] * 3000),
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(generate_example_pages(spark))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("a<my-tag>b</my-tag>c<br>d\n\t e&nbsp;f", ["abc d e f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F525; 1 < 2", ["<p> &amp; é🔥 1 < 2"]),
        ("<P title='a>b'>one</P><!-- <p>no --><div>two", ["one", "two"]),
        ("<title>no</title><STYLE>p{}</STYLE>yes<script>'</p>'", ["yes"]),
        (
            "<p hidden>no</p><p style='display: none'>no</p><p class='a hidden b'>yes",
            ["yes"],
        ),
        ("one<svg/> two<svg><text>no</text></svg> three", ["one two three"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_text_blocks_from_edge_case_markup(page, texts):
    assert [block["text"] for block in extract_text_blocks(page)] == texts


def test_extracts_main_text_from_varied_layouts(spark, tree):
    cases = [*enumerate(PAGES), (None, PAGES[3]), (3, PAGES[3])]
    rows = [(page_id, None, page) for page_id, (page, _) in cases]
    pages_df = make_df_with_conflicting_columns(
        spark, "page_id bigint, url string, html string", rows
    )
    result_df = extract_main_text(pages_df.withColumn("text", F.lit("other")), tree)
    texts = [(page_id or 0, "\n".join(lines)) for page_id, (_, lines) in cases]
    expected = sorted((page_id, text, len(text)) for page_id, text in texts)
    assert values(result_df.fillna(0), "page_id", "text", "n_chars") == expected
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_extracts_article_inside_boilerplate_like_wrapper(spark, tree):
    article_body = f"<h1>Title here</h1><p>{FIRST}</p><p>{SECOND}</p>"
    template = f"<nav>{MENU}</nav>{{}}<div class=comments><article><p>{prose(4, 300)}</article></div>"
    article_page, div_page = (
        template.format(f"<{tag}>{article_body}</{tag}>") for tag in ("article", "div")
    )
    with_article = [
        f"<form id=page>{article_page}</form>",
        f"<form id=page>{div_page}</form>",
        f"<div class=content-sidebar-wrap>{article_page}<aside><p>{ASIDE}</aside></div>",
        template.format(
            f"<article class='post comments-open'>{article_body}</article>"
        ),
        f"<div class=modal><h1>Cookies</h1><p>{prose(5, 200)}</div>{article_page}",
        f"<div class=modal><h1>Cookies</h1><p>{prose(5, 200)}</div>{div_page}",
    ]
    without_article = [
        "<form><h1>Sign in</h1><label>Your name</label></form>",
        f"<header><h1>Site</h1><p>News of the day</header>{template.format('')}",
    ]
    rows = [
        (page_id, None, page)
        for page_id, page in enumerate(with_article + without_article)
    ]
    pages_df = make_df_with_conflicting_columns(
        spark, "page_id bigint, url string, html string", rows
    )
    expected = [f"Title here\n{FIRST}\n{SECOND}"] * len(with_article) + [""] * len(
        without_article
    )
    assert values(extract_main_text(pages_df, tree), "page_id", "text") == list(
        enumerate(expected)
    )


def test_accuracy_on_held_out_pages(spark, tree):
    blocks_df = labelled_blocks(generate_example_pages(spark, 150, seed=1))
    is_correct = predict(
        tree, {name: F.col(name) for name in blocks_df.columns}
    ) == F.col("is_main")
    assert blocks_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97


def test_main_text_of_crawled_pages_matches_article_element(spark, small, tree):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", " ", text)).split())
            for text in blocks
        )
        return "\n".join(filter(None, lines))

    pages_df = recipe.read_table(spark, small, "pages")
    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in values(pages_df, "page_id", "html")
    ]
    assert values(extract_main_text(pages_df, tree), "page_id", "text") == expected
