"""Test main text extraction on synthetic pages that the decision tree was not trained on."""

import html
import re

import pytest

from meterlake.llm import queries
from meterlake.llm.main_text import Split, extract_main_text, train_tree
from meterlake.llm.page_layouts import generate_labelled_pages
from meterlake.llm.tables import PAGES
from tests.builders import make_df
from tests.llm.texts import prose, with_conflicting_columns

FIRST = prose(60, 1)
SECOND = prose(45, 2)
OTHER = prose(30, 3)
LINKS_HTML = "".join(f'<li><a href="/{n}">Page {n}</a>' for n in range(5))


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, *pages: str | None) -> list[str]:
    pages_df = with_conflicting_columns(
        make_df(spark, "number bigint, html string", enumerate(pages))
    )
    return [text for _, text in sorted(extract_main_text(pages_df, tree).collect())]


def test_extracts_article_across_markup_styles(spark, tree):
    article = f"<h1>The title</h1><p>{FIRST}<p>Yes.</p><p>{SECOND}</p>"
    pages = [
        f"""<title>Site</title><header>Site name</header><nav><ul>{LINKS_HTML}</ul></nav>
        <div class="cookie-banner"><p>{OTHER}</p></div><main><article>{article}
        <aside>{OTHER}</aside><script>let end = "</article>";</script></article>
        <section id="comments"><article><p>{OTHER} {OTHER}</p></article></section></main>
        <form><p>{OTHER}</p><button>Send</button></form><footer>{OTHER}""",
        f"""<body class="has-sidebar"><div class="topMenu">Home</div>
        <div class="entry-content">{article}<div class="ad">{OTHER}</div></div>
        <div id="sidebar"><p>{OTHER}</p></div><p hidden>{OTHER}</p>""",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{article}</div><div>© 2025 <a href=x>Contact</a></div>",
        f"<form><table><tr><td><ul>{LINKS_HTML}</ul><td>{article}</table></form>",
    ]
    assert (
        extract_texts(spark, tree, *pages)
        == [f"The title\n\n{FIRST}\n\nYes.\n\n{SECOND}"] * 4
    )


def test_handles_edge_case_pages(spark, tree):
    paragraphs = [prose(20, i) for i in range(5_000)]
    expected = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS_HTML}</ul></nav><footer>{OTHER}</footer>": "",
        "<article><p> a&amp;b\t&lt;c&gt;&nbsp;&#233;": "a&b <c> é",
        "<article><p>one<br>un<b>broken<!-- x --><![x]>": "one unbroken",
        "<article>"
        + "".join(f"<div><p>{text}" for text in paragraphs): "\n\n".join(paragraphs),
        FIRST: FIRST,
    }
    assert extract_texts(spark, tree, *expected, None) == [*expected.values(), ""]
    assert extract_texts(spark, tree) == []


def test_replaces_invalid_utf8_bytes(spark, tree):
    pages_df = make_df(spark, "raw binary", [(b"<article>caf\xe9 open",)])
    text_df = extract_main_text(
        pages_df.selectExpr("string(raw) AS html"), tree
    ).select("text")
    assert text_df.first()[0] == "caf\N{REPLACEMENT CHARACTER} open"


def test_precision_and_recall_on_held_out_layouts(spark, tree):
    n_correct = n_predicted = n_expected = 0
    for page, text in extract_main_text(
        generate_labelled_pages(spark, 150, seed=1), tree
    ).collect():
        predicted = set(text.split("\n\n"))
        expected = set(page.main_text.split("\n\n"))
        n_correct = n_correct + len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert n_correct / n_predicted >= 0.97 and n_correct / n_expected >= 0.97


def test_tree_learns_from_adjacent_block_features_alone(spark):
    page = "<p>one a</p><p>one b</p><p><a href=x>one c</a></p><p>one d</p><p>one e</p><p>one f</p>"
    training_df = make_df(
        spark, "html string, main_text string", [(page, "one d")] * 30
    )
    assert train_tree(training_df) == Split("previous_link_density", 0.5, False, True)


def test_query_extracts_each_sample_article(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    expected = {
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in PAGES.read(spark, sample_dir).collect()
    }
    assert (
        set(map(tuple, queries.page_main_texts(spark, sample_dir).collect()))
        == expected
    )
