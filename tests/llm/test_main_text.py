"""Tests for main text extraction, using brute-force marginals and hand-written HTML pages."""

import html
import itertools
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartload.llm import queries
from cartload.llm.web.dom import parse_html
from cartload.llm.web.extraction import (
    extract_main_text,
    fit_to_markup,
    fit_to_texts,
    iter_main_texts,
)
from cartload.llm.web.features import FEATURE_NAMES
from cartload.llm.web.tree_model import ContentModel, Forest, Tree
from tests.llm.corpora import generate_text
from tests.support import sort_rows, to_sorted_rows

PARAGRAPHS = [" ".join(generate_text(n, 45).split()) for n in range(3)]
BODY_TEMPLATE = "<h1>A &amp; B</h1><p>{} <a href=/x>more</a><div class='ad-slot'>Buy!</div><p>{}<ul><li>one<li>two</ul><p>{}"
ARTICLE = "A & B\n\n{} more\n\n{}\n\none\n\ntwo\n\n{}".format(*PARAGRAPHS)
PAGE_TEMPLATE = """<html><head><title>T</title><script>x = "<p>no</p>"</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><div id=cookieNotice>We use cookies.</div><div class="layout with-sidebar">
    <div class=menu><a href=/>Home</a></div>{}<section class=comments><article><p>{}</p></article></section>
    <aside><p>Elsewhere</p></aside></div><form><p>Sign up<button>Go</button></form><footer>(c)</footer>"""
PAGE_SCHEMA = "page_id long, url string, html string, text string"


def reference_article_text(page):
    article_html = page.partition("<article>")[2].partition("</article>")[0]
    blocks = (
        re.sub("<[a-z/][^>]*>?", "", block)
        for block in re.split("</?(?:p|h1)>", article_html)
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.fixture(scope="module")
def model(spark, small_corpus):
    return fit_to_markup(spark.read.parquet(f"{small_corpus}/pages.parquet"))


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parent_arrays = [[-1, 0, 1, 1, 0, 4], [-1], [-1, 0, 1]]
    forest = Forest(
        Tree(p, [0] * len(p), rng.integers(0, 4, (len(p), len(FEATURE_NAMES))).tolist())
        for p in parent_arrays
    )
    model = ContentModel(rng.normal(size=ContentModel.untrained().weights.shape))
    labellings = np.array(list(itertools.product([0, 1], repeat=len(forest.parents))))

    def compute_weight(labels):
        padded_labels = [*labels, 0]
        content_nodes = np.flatnonzero(labels)
        return math.exp(
            sum(
                model.weights[
                    padded_labels[forest.parents[n]], forest.features[n]
                ].sum()
                for n in content_nodes
            )
        )

    expected = np.average(
        labellings, axis=0, weights=list(map(compute_weight, labellings))
    )
    assert model.marginals(forest) == pytest.approx(expected)


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d&nbsp;&lt;e&gt; &#233;<p>f", ["ab c d <e> é", "f"]),
        ("<div>a<p>b</p>c<hr>d</span></div>", ["a", "b", "c", "d"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c<span>d</span>e</span><!-- f --><![x]>g",
            ["bg"],
        ),
        ("<div><svg><text>a</div>b<style>p {}</style>", ["b"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<p>cut <a hre", ["cut"]),
        ("<p>cut<script>var x", ["cut"]),
    ],
)
def test_parses_visible_blocks_from_malformed_html(page, blocks):
    assert [text for _, text in parse_html(page).blocks] == blocks


def test_extracts_article_text_from_every_page(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    articles = [
        (page["page_id"], page["url"], reference_article_text(page["html"] or ""))
        for page in pages
    ]
    assert to_sorted_rows(queries.main_text(spark, sample_dir)) == sort_rows(
        (*row, len(row[2])) for row in articles
    )


def test_extracts_articles_from_unseen_pages_without_semantic_markup(model, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].drop_null().to_pylist()
    stripped_pages = [
        re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert (
        np.mean(
            [
                text == reference_article_text(page)
                for text, page in zip(iter_main_texts(stripped_pages, model), pages)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        "<article>{}</article>",
        "<main>{}</main>",
        "<div id=post>{}</div>",
        "<div>{}</div>",
    ],
)
def test_removes_boilerplate_across_layouts(model, wrapper):
    page = PAGE_TEMPLATE.format(
        wrapper.format(BODY_TEMPLATE.format(*PARAGRAPHS)), generate_text("comment", 60)
    )
    assert [
        list(iter_main_texts([page], content_model))
        for content_model in (model, ContentModel.untrained())
    ] == [[ARTICLE]] * 2


def test_supervised_training_overrides_markup_heuristics(spark):
    def make_labelled_page(n):
        text = " ".join(generate_text(n, 40).split())
        return (
            f"<article><p>{text}</p><ul><li><a href=/{n}>Read also</a></ul></article>",
            text,
        )

    model = fit_to_texts(
        spark.createDataFrame(
            [make_labelled_page(n) for n in range(30)], "html string, main_text string"
        )
    )
    assert list(iter_main_texts([make_labelled_page(99)[0]], model)) == [
        make_labelled_page(99)[1]
    ]


def test_handles_edge_case_pages(spark):
    nested_page = "<article>" + "<div>" * 5_000 + "deep"
    long_page = "<main>" + "<p>word " * 20_000
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", nested_page, "deep"),
        (2, "u", nested_page, "deep"),
    ]
    cases += [
        (3, "u", long_page, "\n\n".join(["word"] * 20_000)),
        (4, "u", "<nav>Home</nav>", ""),
    ]
    for rows in (cases, []):
        pages_df = spark.createDataFrame(
            [(*row[:3], "clash") for row in rows], PAGE_SCHEMA
        )
        assert to_sorted_rows(
            extract_main_text(pages_df, fit_to_markup(pages_df, max_page_bytes=1_000))
        ) == sort_rows((page_id, url, text) for page_id, url, _, text in rows)
