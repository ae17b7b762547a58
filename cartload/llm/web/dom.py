"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Standard HTML tags, grouped by their role in the layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Some end tags are optional. Map each start tag to the open elements it implicitly closes, innermost first.
_IMPLICIT_CLOSE_RULES = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLICIT_CLOSE_RULES["tr"] = ["td", "th", "tr"]

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")


@dataclass(slots=True)
class Element:
    """A block element. `names` joins its class, id and role. Counts cover its own text, excluding whitespace."""

    tag: str
    names: str
    parent: int
    n_chars: int = 0
    n_link_chars: int = 0


@dataclass
class Page:
    """A parsed page: elements in document order, with the root at index 0, and (element index, text) blocks."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", "", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse_html(html: str) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and skipping scripts and hidden elements."""
    builder = _TreeBuilder()
    # Browsers treat a marked section as a comment, whereas the standard library raises on unknown ones.
    builder.feed(html.replace("<![", "<!_["))
    builder.close()
    return builder.page


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._path = [0]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        # The root tag of the subtree being skipped, and the open element count per tag in it, including the root.
        self._hiding: str | None = None
        self._n_hidden: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if (
            self._hiding
            and self._n_hidden.total() == 1
            and self._hiding in self._ended_by(tag)
        ):
            self.handle_endtag(self._hiding)
        if tag in _VOID_TAGS:
            if tag == "hr" and not self._hiding:
                self._end_block()
            elif tag == "br":
                self.handle_data(" ")
        elif (
            self._hiding or tag in _NON_TEXT_TAGS or (attrs and _is_hidden(dict(attrs)))
        ):
            self._hiding = self._hiding or tag
            self._n_hidden[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._open(
                tag,
                " ".join(
                    value
                    for name, value in attrs
                    if value and name in ("class", "id", "role")
                ),
            )
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._hiding and self._n_hidden[tag]:
            self._n_hidden[tag] -= 1
            if not self._n_hidden[self._hiding]:
                self._hiding, self._n_hidden = None, Counter()
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self._end_block()
            if self._hiding:
                self._hiding, self._n_hidden = None, Counter()
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            if self._in_link:
                self._innermost.n_link_chars += sum(map(len, data.split()))

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not _INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    @property
    def _innermost(self) -> Element:
        return self.page.elements[self._path[-1]]

    @staticmethod
    def _ended_by(tag: str) -> list[str]:
        return ["p", *_IMPLICIT_CLOSE_RULES.get(tag, ())] if tag in _BLOCK_TAGS else []

    def _open(self, tag: str, names: str) -> None:
        self._end_block()
        for tag_to_close in self._ended_by(tag):
            if self._innermost.tag == tag_to_close:
                self._close_innermost()
        self.page.elements.append(Element(tag, names, self._path[-1]))
        self._path.append(len(self.page.elements) - 1)
        self._n_open[tag] += 1

    def _close_innermost(self) -> str:
        tag = self.page.elements[self._path.pop()].tag
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            words, self._pieces = "".join(self._pieces).split(), []
            if words:
                text = " ".join(words)
                self.page.blocks.append((self._path[-1], text))
                self._innermost.n_chars += len(text) - len(words) + 1


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
