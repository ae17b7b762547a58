"""Train the content model on labelled pages and use it to extract the main text of each page."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.batches import map_texts, slice_by_bytes
from cartload.llm.corpus import sanitize_text
from cartload.llm.web.dom import parse_html
from cartload.llm.web.features import Outline, Region
from cartload.llm.web.tree_model import ContentModel, Forest, Tree

MAX_TRAINING_PAGES = 400
MAX_TRAINING_PAGE_BYTES = 256 << 10

_PARSE_SLICE_BYTES = 1 << 20

_Example = tuple[Tree, list[bool]]


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of `html` for every row, including duplicates, without a shuffle.

    The text joins the blocks of elements with a content probability above 0.5, in document order, separated by blank
    lines. It is empty if the page is null, empty or has no content. Pages are parsed in full regardless of length or
    depth, even if malformed or truncated. Null ids and URLs pass through, and other columns are ignored.
    """

    def extract(htmls: pa.Array) -> list[str]:
        return [
            text
            for part in slice_by_bytes(htmls, _PARSE_SLICE_BYTES)
            for text in iter_main_texts(htmls[part].to_pylist(), model)
        ]

    return pages.select(
        "page_id",
        "url",
        map_texts(sanitize_text("html"), extract, pa.string()).alias("text"),
    )


def iter_main_texts(htmls: list[str], model: ContentModel) -> Iterator[str]:
    """Yield the main text of each page in a batch."""
    outlines = [Outline(parse_html(html)) for html in htmls]
    forest = Forest(
        Tree(outline.parents, outline.regions(), outline.traits())
        for outline in outlines
    )
    is_content, offset = (model.marginals(forest) > 0.5).tolist(), 0
    for outline in outlines:
        yield "\n\n".join(
            text
            for element_index, text in outline.page.blocks
            if is_content[offset + element_index]
        )
        offset += len(outline.parents)


def fit_to_texts(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> ContentModel:
    """Train on pages with `html` and a ground-truth `main_text` whose blocks are separated by blank lines.

    Samples at most `max_pages` distinct rows of at most `max_page_bytes` each, by hash, from the whole table.
    """
    pages = labelled_pages.filter("main_text IS NOT NULL").select(
        sanitize_text("html"), "main_text"
    )
    return _fit_content_model(
        [
            _label_from_text(*page)
            for page in _sample_pages(pages, max_pages, max_page_bytes)
        ]
    )


def fit_to_markup(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> ContentModel:
    """Train on pages whose markup identifies the article with <article>, <main> or a class name.

    Each page is augmented with a copy without the article hint and one without any hints, so that the model learns to
    find articles by structure and text. Sampling is as in `fit_to_texts`. If no sampled page has an article hint, the
    untrained model is returned.
    """
    sample = _sample_pages(
        pages.select(sanitize_text("html")), max_pages, max_page_bytes
    )
    return _fit_content_model(
        [example for (html,) in sample for example in _label_from_markup(html)]
    )


def _sample_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int
) -> list[tuple[str, ...]]:
    """Collect the distinct rows with the smallest hashes. Ranking hashes alone avoids shuffling unsampled pages."""
    eligible = pages.filter(
        sum(F.octet_length(name) for name in pages.columns) <= max_page_bytes
    )
    row_hash = F.xxhash64(*pages.columns)
    (cutoff,) = (
        eligible.select(row_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()
    )
    return (
        []
        if cutoff is None
        else sorted(
            map(tuple, eligible.filter(row_hash <= cutoff).distinct().collect())
        )
    )


def _fit_content_model(examples: list[_Example]) -> ContentModel:
    if not examples:
        return ContentModel.untrained()
    trees, labels = zip(*examples)
    return ContentModel.fit(Forest(trees), np.concatenate(labels))


def _label_from_text(html: str, main_text: str) -> _Example:
    """Label an element as content if most of its own text is in `main_text`. Use its subtree if empty or tied."""
    outline = Outline(parse_html(html))
    main_blocks = {" ".join(block.split()) for block in main_text.split("\n\n")}
    votes = [0] * len(outline.parents)
    for element_index, text in outline.page.blocks:
        votes[element_index] += len(text) if text in main_blocks else -len(text)
    labels = [
        (own_votes or subtree_votes) > 0
        for own_votes, subtree_votes in zip(votes, outline.subtree_sums(votes))
    ]
    return Tree(outline.parents, outline.regions(), outline.traits()), labels


def _label_from_markup(html: str) -> list[_Example]:
    outline = Outline(parse_html(html))
    regions = outline.regions()
    features = outline.traits()
    labels = [region >= Region.ARTICLE_ROOT for region in regions]
    boilerplate_only = [
        region if region == Region.FURNITURE else Region.UNMARKED for region in regions
    ]
    variants = (
        [regions, boilerplate_only, [Region.UNMARKED] * len(regions)]
        if any(labels)
        else []
    )
    return [(Tree(outline.parents, variant, features), labels) for variant in variants]
