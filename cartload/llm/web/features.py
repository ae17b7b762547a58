"""Extract markup and text features for each element of a page."""

from __future__ import annotations

import re
from bisect import bisect_left
from enum import IntEnum
from functools import lru_cache

from cartload.llm.web.dom import HEADINGS, Page


class Region(IntEnum):
    """An element's page region, inferred from tags and class names alone. `FURNITURE` means boilerplate."""

    UNMARKED = 0
    OUTSIDE = 1
    FURNITURE = 2
    ARTICLE_ROOT = 3
    ARTICLE = 4


# Tags, and keywords in class names, ids and roles, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disqus foot footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing side sidebar social sponsor sponsored subscribe
    widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

_TAG_GROUPS = [
    {"p"},
    {"h1"},
    HEADINGS - {"h1"},
    {"ul", "ol", "dl"},
    {"li", "dt", "dd"},
    {"table", "tr", "td", "th"},
]
_TAG_GROUPS += [{"pre", "blockquote"}, {"body"}]
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS, start=1) for tag in tags
}
_LENGTH_BIN_EDGES = (0, 20, 50, 100, 200)
_RATIO_BIN_EDGES = (0, 0.1, 0.3, 0.5, 0.8)

# Each feature is categorical, with values below `_N_FEATURE_VALUES`. Weights are indexed by (region, feature, value).
FEATURE_NAMES = (
    "constant",
    "tag",
    "own_length",
    "link_share",
    "page_share",
    "paragraph_share",
    "title_side",
)
_N_FEATURE_VALUES = len(_TAG_GROUPS) + 1
FEATURE_SHAPE = (len(Region), len(FEATURE_NAMES), _N_FEATURE_VALUES)


class _MarkupHint(IntEnum):
    """The role suggested by an element's own tag and attributes. Article hints are ordered by increasing confidence."""

    NONE = 0
    FURNITURE = 1
    HEADER = 2
    NAMED_CONTENT = 3
    MAIN = 4
    ARTICLE = 5


class Outline:
    """A parsed page with subtree aggregates for each element."""

    def __init__(self, page: Page) -> None:
        self.page = page
        self.parents = [element.parent for element in page.elements]
        self._marks = [
            _get_markup_hint(element.tag, element.names) for element in page.elements
        ]
        self._own_prose = [
            element.n_chars - element.n_link_chars for element in page.elements
        ]
        self._prose = self.subtree_sums(self._own_prose)
        self._n_titles = self.subtree_sums(
            [element.tag == "h1" for element in page.elements]
        )

    def subtree_sums(self, values: list[int]) -> list[int]:
        """Return each element's value plus the values of all its descendants."""
        sums = list(values)
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums

    def regions(self) -> list[Region]:
        """Return each element's region. The strongest article hint outside boilerplate identifies the article."""
        hints = self._marks
        in_boilerplate = [False]
        in_article = [False]
        n_mains = self.subtree_sums([hint == _MarkupHint.MAIN for hint in hints])
        for i, parent in enumerate(self.parents[1:], start=1):
            # Wrappers such as <div class="with-sidebar"> and an article's own header are not boilerplate.
            wraps_article = n_mains[i] or (
                self._n_titles[i] and 2 * self._prose[i] > self._prose[0]
            )
            is_boilerplate = hints[i] == _MarkupHint.FURNITURE and not wraps_article
            is_page_header = (
                hints[i] == _MarkupHint.HEADER
                and not in_article[parent]
                and not n_mains[i]
            )
            in_boilerplate.append(
                in_boilerplate[parent] or is_boilerplate or is_page_header
            )
            in_article.append(
                in_article[parent] or hints[i] >= _MarkupHint.NAMED_CONTENT
            )

        candidates = [
            hint if self._prose[i] and not in_boilerplate[i] else _MarkupHint.NONE
            for i, hint in enumerate(hints)
        ]
        strongest_hint = max(candidates)
        regions = [
            (
                Region.OUTSIDE
                if strongest_hint >= _MarkupHint.NAMED_CONTENT
                else Region.UNMARKED
            )
        ]
        for i, parent in enumerate(self.parents[1:], start=1):
            if in_boilerplate[i]:
                regions.append(Region.FURNITURE)
            elif regions[parent] >= Region.ARTICLE_ROOT:
                regions.append(Region.ARTICLE)
            else:
                is_root = candidates[i] == strongest_hint >= _MarkupHint.NAMED_CONTENT
                regions.append(Region.ARTICLE_ROOT if is_root else regions[0])
        return regions

    def traits(self) -> list[tuple[int, ...]]:
        """Return each element's feature values, in `FEATURE_NAMES` order."""
        elements = self.page.elements
        total_non_link_chars = max(self._prose[0], 1)
        n_chars = self.subtree_sums([element.n_chars for element in elements])
        paragraph_chars = list(self._own_prose)
        for parent, non_link_chars in zip(self.parents[1:], self._own_prose[1:]):
            paragraph_chars[parent] += non_link_chars
        title_index = next(
            (i for i, element in enumerate(elements) if element.tag == "h1"), 0
        )
        return [
            (
                0,
                _TAG_TO_GROUP.get(element.tag, 0),
                bisect_left(_LENGTH_BIN_EDGES, element.n_chars),
                bisect_left(
                    _RATIO_BIN_EDGES, (n_chars[i] - self._prose[i]) / max(n_chars[i], 1)
                ),
                bisect_left(_RATIO_BIN_EDGES, self._prose[i] / total_non_link_chars),
                bisect_left(
                    _RATIO_BIN_EDGES, paragraph_chars[i] / total_non_link_chars
                ),
                2 if self._n_titles[i] else int(i >= title_index),
            )
            for i, element in enumerate(elements)
        ]


@lru_cache(maxsize=4_096)
def _get_markup_hint(tag: str, names: str) -> _MarkupHint:
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    if tag == "main":
        return _MarkupHint.MAIN
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_KEYWORDS:
        return _MarkupHint.FURNITURE
    if tag == "article":
        return _MarkupHint.ARTICLE
    if tag == "header" or "header" in words:
        return _MarkupHint.HEADER
    return _MarkupHint.NAMED_CONTENT if words & _ARTICLE_KEYWORDS else _MarkupHint.NONE
