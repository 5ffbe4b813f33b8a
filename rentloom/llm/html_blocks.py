"""Parse an HTML page into a list of text blocks, each linked to its position in the DOM tree."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Block-level elements that end a text block, void elements, and elements whose content is not visible body text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "category-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``names`` holds the tokens from its class, id, role and itemprop attributes."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0
    role: str = ""
    names: frozenset[str] = frozenset()
    is_unseen: bool = False


@dataclass(slots=True)
class TextBlock:
    """The text between two block-level tags. ``inner`` is the deepest element known to contain all of it."""

    text: str
    link_share: float
    element: Element
    inner: Element


class ParsedPage(HTMLParser):
    """Parses a page into its ``elements`` (parents first), visible ``blocks`` (in document order) and ``title``.

    Missing end tags are inferred roughly as a browser would, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        super().__init__()
        root = Element("#document")
        self.elements = [root]
        self.blocks = []
        self.title = ""
        self._current, self._open_blocks = root, [root]
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        self._link: Element | None = None
        self._pieces: list[str] = []
        self._holders: set[Element] = set()
        self._link_chars = 0
        self.feed(html.removeprefix("\ufeff"))
        # If the page is truncated inside a tag or comment, do not flush the remaining markup as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self._holders:
            text = " ".join("".join(self._pieces).split())
            element = self._open_blocks[-1]
            inner = self._holders.pop() if len(self._holders) == 1 else element
            self.blocks.append(
                TextBlock(text, min(self._link_chars / len(text), 1.0), element, inner)
            )
        self._pieces, self._holders, self._link_chars = [], set(), 0

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            if self._current is self._open_blocks[-1]:
                self._open_blocks.pop()
            if self._current is self._link:
                self._link = None
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._within_embedded()
        if is_block:
            self._end_block()
            while self._open_blocks[-1].tag == "p" or self._open_blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open_blocks[-1])
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS:
            return
        element = Element(tag, self._current, self._current.depth + 1)
        element.is_unseen = self._current.is_unseen or tag in _INVISIBLE_TAGS
        if attrs:
            attributes = {name: value or "" for name, value in attrs}
            raw_names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            element.role = attributes.get("role", "")
            element.names = frozenset(
                map(
                    str.lower,
                    _NAME_TOKEN_PATTERN.findall(
                        _MODIFIER_CLASS_PATTERN.sub("", raw_names)
                    ),
                )
            )
            if (
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            ):
                element.is_unseen = True
            if tag == "a" and "href" in attributes:
                self._link = element
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element
        if is_block:
            self._open_blocks.append(element)

    def _within_embedded(self) -> bool:
        """Return whether the parser is in hidden content nested in a visible block, whose text must not be split."""
        return self._current.is_unseen and not self._open_blocks[-1].is_unseen

    def handle_endtag(self, tag: str) -> None:
        element = self._open[tag][-1] if self._open[tag] else None
        is_inline = element is not None and element.depth > self._open_blocks[-1].depth
        if tag == "a":
            self._link = None
        elif tag == "br":
            self._pieces.append(" ")
        if is_inline:
            self._close(element)
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if element:
                self._close(element)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(data)
            if stripped := data.strip():
                self._holders.add(self._current)
                self._link_chars += len(stripped) if self._link else 0
        elif self._current.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)
