"""Test block splitting and main text extraction on synthetic pages and held-out sample pages."""

import re
from html import unescape
from itertools import product

import pyarrow as pa
import pytest

from hyphae.llm import jobs
from hyphae.llm.html_blocks import FEATURES, block_features, split_blocks
from hyphae.llm.html_examples import generate_example_pages
from hyphae.llm.html_extraction import extract_main_text, fit_block_tree
from hyphae.sources.tables import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, rows_of, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SENTENCE = " ".join(["Spores drift far on a dry autumn wind."] * 6)


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_example_pages(spark))


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;\n c<br>d<P>w<b>ho</B>le",
            ["a &amp; b é c d", "whole"],
        ),
        (
            '<script>x = "</p>"</script ><style>p{}</style><title>t</title>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<div title="a > b" data-x=1>1 < 2 <3</div></span>x<hr>y',
            ["1 < 2 <3", "x", "y"],
        ),
        (
            '<p hidden>a<p>b<span style="DISPLAY: none">c</span><svg/>d<button>e</button>',
            ["bd"],
        ),
        ("<!DOCTYPE html><?php x ?><ul><li>a<li>b</ul>c<a href='", ["a", "b", "c"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + "; x", ["\ufffd x"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_splits_html_into_flat_text_blocks(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_block_features_include_neighbour_word_count_and_link_density():
    features = block_features(
        split_blocks("<p><a>ab</a> cd<p>one two three<p><a>all</a>")
    )
    middle_features = dict(zip(FEATURES, features[1]))
    assert [middle_features[name] for name in FEATURES[:6]] == [3, 0, 2, 0.5, 1, 1]


@pytest.mark.parametrize(
    "layout",
    [
        """<body class="has-sidebar"><form><header><h1>Site</h1></header><div class="cookieBanner">
        <p>{other}</div><article><header><h1>Title</h1></header><p>{main}<div class="ad-slot">Buy
        </div><p>Yes.<section id="comments"><article><p>{other}</article></section></article>
        <aside><p>{other}</aside><p>{other}</form>""",
        """<div role="navigation"><a>Home</a></div><div class="post"><h2>Title</h2><p>{main}<p>Yes.
        </div><div><p>{other}</div><footer>{other}""",
        """<div><a>Home</a> | <a>About</a></div><h1>Title</h1><p>{main}<p>Yes.
        <ul><li><a>Next story</a><li><a>Imprint</a></ul>""",
    ],
    ids=["elements", "class names", "no hints"],
)
def test_extracts_only_article_text(tree, layout):
    html = layout.format(main=SENTENCE, other=SENTENCE.upper())
    assert tree.main_texts(pa.array([html])).to_pylist() == [
        f"Title\n\n{SENTENCE}\n\nYes."
    ]


def test_keeps_plain_article_text_regardless_of_adjacent_blocks(tree):
    neighbours = [
        "",
        "<ul><li><a>Share</a></ul>",
        "<p>Short.</p>",
        f"<p><a>See</a> {SENTENCE}</p>",
    ]
    cases = product(
        neighbours, ("p", "h2", "li"), ("Kept.", f"Kept. {SENTENCE}"), neighbours
    )
    pages = [
        f"<article>{before}<{tag}>{text}</{tag}>{after}</article>"
        for before, tag, text, after in cases
    ]
    assert all("Kept." in text for text in tree.main_texts(pa.array(pages)).to_pylist())


def test_tree_is_accurate_on_held_out_pages(spark, tree):
    n_correct = n_blocks = 0
    for page in rows_of(generate_example_pages(spark, seed=1)):
        blocks, main_texts = split_blocks(page["html"]), page["main_text"].split("\n\n")
        n_correct += (
            tree.classify(block_features(blocks))
            == [b.text in main_texts for b in blocks]
        ).sum()
        n_blocks += len(blocks)
    assert n_correct / n_blocks > 0.99


def test_job_extracts_article_from_each_sample_page(spark, sample_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = (
            " ".join(unescape(text).split()) for text in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        return {**page, "text": text, "n_chars": len(text)}

    result_df = jobs.extract_page_texts(spark, sample_dir)
    assert_same_rows(result_df, map(build_expected_row, read_rows(sample_dir, "pages")))


def test_handles_edge_case_pages(spark, tree):
    long_text = "\n\n".join([SENTENCE] * 5000)
    text_by_html = {
        None: "",
        "": "",
        "<nav><a>Home</a></nav>": "",
        "<a " * 200_000: "",
        "<div>" * 50_000 + f"<article><p>😀 {SENTENCE}": f"😀 {SENTENCE}",
        "<article><p>" + long_text.replace("\n\n", "<p>"): long_text,
    }
    pages_df = create_small_df(
        spark, [{"html": html} for html in text_by_html] * 2, PAGES_SCHEMA
    )
    expected = [
        dict(page_id=None, url=None, text=t, n_chars=len(t))
        for t in text_by_html.values()
    ]
    assert_same_rows(
        extract_main_text(with_conflicting_columns(pages_df), tree), expected * 2
    )
    assert (
        extract_main_text(create_small_df(spark, [], PAGES_SCHEMA), tree).collect()
        == []
    )


def test_fit_block_tree_raises_without_labelled_text(spark):
    with pytest.raises(ValueError, match="no text to learn from"):
        fit_block_tree(create_small_df(spark, [{}], "html string, main_text string"))
