"""Block features for the content classifier, derived from the text, page position and surrounding elements.

Class names, ids and roles are only soft signals. The article is first located by text density, and a name such as
"sidebar" is discounted by the fraction of the article's text that also falls under that name.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

from rentloom.llm.html_blocks import TextBlock, Element, ParsedPage

FEATURES = (
    "bias",
    "link_share",
    "container_link_share",
    "log_length",
    "ends_sentence",
    "is_paragraph",
    "is_top_heading",
    "is_headline",
    "heading_in_title",
    "in_body",
    "in_story",
    "before_story",
    "in_article",
    "outside_articles",
    "in_furniture_tag",
    "is_header_label",
    "named_furniture",
    "named_comments",
    "named_wrapper",
    "named_content",
    "in_record",
    "under_comments_heading",
    "is_lone_notice",
)

# Tags and keywords (in class names, ids and roles) that indicate boilerplate, user comments or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_COMMENT_NAMES = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Patterns for short comment-section headings, notices, and text that addresses the reader directly.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\b(comments?|repl(y|ies)|responses|readers|your (reactions|say|thoughts)|kommentare|commentaires|comentarios)\b",
    re.IGNORECASE,
)
_NOTICE_PATTERN = re.compile(
    r"\b(cookies|consent|privacy|subscribe|newsletter|advertisement)\b", re.IGNORECASE
)
_DIRECT_ADDRESS_PATTERN = re.compile(
    r"\b(we|our|you|your|this (web)?site)\b", re.IGNORECASE
)
_MAX_NOTICE_CHARS = 400
# A block shorter than this with no sentence-ending punctuation is treated as a label, such as a byline or a date.
_MAX_LABEL_CHARS = 40
# Multipliers used to locate the article: for text beside or under a top-level heading, text under a boilerplate or
# comment name, and text with a stronger boilerplate signal.
_HEADED_WEIGHT = 4
_NAMED_WEIGHT = 0.3
_UNLIKELY_WEIGHT = 0.05
_LANDMARKS = frozenset({"article", "main"})
_PARAGRAPH_TAGS = frozenset({"p", "pre", "blockquote"})
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_CONTAINER_TAGS = frozenset(
    {"#document", "article", "body", "html", "main", "section", "td", "div"}
)


def _is_landmark(element: Element) -> bool:
    return element.tag in _LANDMARKS or element.role in _LANDMARKS


def _get_container(element: Element) -> Element:
    return element if element.tag in _CONTAINER_TAGS else element.parent


def _collect_descendants(page: ParsedPage, roots: set[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    descendants = set(roots)
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _collect_ancestors(page: ParsedPage, elements: set[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    ancestors = set(elements)
    for element in reversed(page.elements):
        if element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _tagged(page: ParsedPage, *tags: str) -> set[Element]:
    """Return the elements whose tag or role is in ``tags``."""
    return {
        element
        for element in page.elements
        if element.tag in tags or element.role in tags
    }


def _get_heading_blocks(page: ParsedPage) -> list[TextBlock]:
    return [block for block in page.blocks if block.element.tag in _HEADING_TAGS]


def _ends_sentence(block: TextBlock) -> bool:
    return block.text[-1] in ".!?。！？"


def _is_label(block: TextBlock) -> bool:
    return len(block.text) < _MAX_LABEL_CHARS and not _ends_sentence(block)


def _is_likely_notice(block: TextBlock) -> bool:
    has_keyword = len(block.text) < _MAX_NOTICE_CHARS and _NOTICE_PATTERN.search(
        block.text
    )
    return bool(
        has_keyword and (_is_label(block) or _DIRECT_ADDRESS_PATTERN.search(block.text))
    )


def _sum_by_element(
    page: ParsedPage, block_values: Iterable[float]
) -> Counter[Element]:
    """Sum per-block values over each element's subtree."""
    sums: Counter[Element] = Counter()
    for block, value in zip(page.blocks, block_values):
        sums[block.inner] += value
    for element in reversed(page.elements):
        sums[element.parent] += sums[element]
    return sums


def _find_misleadingly_named_elements(page: ParsedPage) -> set[Element]:
    """Find elements whose names are unrelated to layout: code, table rows within articles, and heading anchors."""
    exempt = _collect_descendants(page, _tagged(page, "code", "pre"))
    exempt |= _tagged(page, "th", "thead", "tr") & _collect_descendants(
        page, _tagged(page, "article")
    )
    for block in _get_heading_blocks(page):
        slug, parent = (
            frozenset(re.findall("[a-z]+", block.text.lower())),
            block.element.parent,
        )
        anchors = [
            block.inner,
            block.element,
            *([parent] if parent.tag == "section" and len(slug) > 1 else []),
        ]
        exempt.update(element for element in anchors if element.names == slug)
    return exempt


def _find_comment_like_siblings(
    page: ParsedPage, n_blocks: Counter[Element]
) -> set[Element]:
    """Find same-tag siblings that each contain a label followed by a sentence, as user comments typically do."""
    groups: defaultdict[tuple, set[Element]] = defaultdict(set)
    for label, text in pairwise(page.blocks):
        record = text.element.parent
        if (
            _is_label(label)
            and label.element.tag not in ("h1", "h2", "h3")
            and not _is_label(text)
        ):
            if (
                record in (label.element, label.element.parent)
                and record
                and n_blocks[record] <= 4
            ):
                groups[record.parent, record.tag].add(record)
    return set().union(
        *[
            group
            for (_, tag), group in groups.items()
            if len(group) > 1 and tag not in ("dl", "tr")
        ]
    )


def _flag_blocks_under_comments_heading(page: ParsedPage) -> list[bool]:
    """Flag blocks under a heading such as "3 comments" that starts the last section of its parent."""
    min_tag_by_parent: dict[Element, str] = {}
    comment_headings = set()
    for block in reversed(_get_heading_blocks(page)):
        heading = block.element
        min_later_tag = min_tag_by_parent.get(block.element.parent, "h7")
        if (
            "h1" < heading.tag < min_later_tag
            and len(block.text) < _MAX_LABEL_CHARS
            and _COMMENTS_HEADING_PATTERN.search(block.text)
        ):
            comment_headings.add(heading)
        else:
            min_tag_by_parent[heading.parent] = min(heading.tag, min_later_tag)
    section_parents, comment_elements = set(), set()
    for element in page.elements if comment_headings else ():
        if element in comment_headings:
            section_parents.add(element.parent)
        if element.parent in section_parents or element.parent in comment_elements:
            comment_elements.add(element)
    return [block.inner in comment_elements for block in page.blocks]


class _ArticleLayout:
    """The estimated location of the article within a page.

    The ``body`` is the container with the highest weighted text density. The ``story`` is the smallest subtree that
    contains both the body and the ``headline``.
    """

    def __init__(self, page: ParsedPage):
        self.page = page
        self.n_blocks = _sum_by_element(page, [1] * len(page.blocks))
        landmarks = set(filter(_is_landmark, page.elements))
        self.named_content = _collect_descendants(
            page,
            {element for element in page.elements if element.names & _CONTENT_NAMES},
        )
        # Headers inside the content belong to the article; only page-level headers are boilerplate.
        content_elements = _collect_descendants(page, landmarks) | self.named_content
        reliably_named = set(page.elements) - _find_misleadingly_named_elements(page)
        headers = {
            element
            for element in reliably_named
            if "header" in (element.tag, *element.names)
        }
        boilerplate = _tagged(page, *_BOILERPLATE_TAGS) - (headers & content_elements)
        self.in_furniture = _collect_descendants(page, boilerplate)
        self.headers, self.in_record = headers, _collect_descendants(
            page, _find_comment_like_siblings(page, self.n_blocks)
        )
        self.is_comment = _flag_blocks_under_comments_heading(page)
        self.named: defaultdict[str, set[Element]] = defaultdict(set)
        for element in reliably_named:
            for keyword in (element.names & (_BOILERPLATE_NAMES | _COMMENT_NAMES)) | (
                {element.tag} & {"form"}
            ):
                self.named[keyword].add(element)

        penalized = set().union(*self.named.values())
        unlikely = self.in_furniture | self.in_record
        weights: dict[Element | None, float] = {None: 1.0}
        for element in page.elements:
            weights[element] = max(
                weights[element.parent]
                * (_NAMED_WEIGHT if element in penalized else 1),
                1e-3,
            )
        self.in_landmark = _collect_descendants(
            page, {element for element in landmarks - unlikely if weights[element] == 1}
        )
        self.sizes = [
            len(block.text)
            * (1 - block.link_share)
            * weights[block.inner]
            * (_UNLIKELY_WEIGHT if block.inner in unlikely or is_comment else 1)
            * (
                _UNLIKELY_WEIGHT
                if self.in_landmark and block.inner not in self.in_landmark
                else 1
            )
            for block, is_comment in zip(page.blocks, self.is_comment)
        ]
        self._locate(unlikely)

    def _locate(self, unlikely: set[Element]) -> None:
        page = self.page
        headings = [
            (index, block)
            for index, block in enumerate(page.blocks)
            if block.element.tag in ("h1", "h2")
            and block.inner not in unlikely
            and not self.is_comment[index]
        ]
        top_tag = min(
            (block.element.tag for _, block in headings if not block.link_share),
            default="h2",
        )
        heading_containers = {
            self._frame(block.element)
            for _, block in headings
            if block.element.tag <= top_tag
        }
        density: Counter[Element] = Counter()
        for block, size in zip(page.blocks, self.sizes):
            container = _get_container(block.element)
            density[container] += size
            density[self._frame(container)] += (
                size / 2 * (self._frame(container) is not container)
            )
        for container in density:
            density[container] *= (
                _HEADED_WEIGHT
                if container in heading_containers
                or self._frame(container) in heading_containers
                else 1
            )
        body = max(density, key=density.get, default=page.elements[0])
        self.in_body = _collect_descendants(page, {body})
        body_start = next(
            (
                index
                for index, block in enumerate(page.blocks)
                if block.inner in self.in_body
            ),
            0,
        )

        child_indices = [
            index
            for index, block in enumerate(page.blocks)
            if block.element.parent is body
        ]
        self.last_sentence = max(
            (index for index in child_indices if _ends_sentence(page.blocks[index])),
            default=body_start,
        )

        def score_headline(heading: tuple[int, TextBlock]) -> tuple:
            index, block = heading
            return page.title.startswith(block.text), -abs(index - body_start)

        def is_adjacent_to_body(index: int) -> bool:
            blocks_between = page.blocks[
                min(index + 1, body_start) : max(index, body_start)
            ]
            return all(
                block.link_share < 0.5 or index > body_start for block in blocks_between
            )

        candidates = [
            heading
            for heading in headings
            if abs(heading[0] - body_start) <= 3 and is_adjacent_to_body(heading[0])
        ]
        headline_index, self.headline = max(
            candidates, key=score_headline, default=(body_start, None)
        )
        self.first = (
            headline_index
            if headline_index < body_start
            or self.headline
            and self.headline.element.tag == "h1"
            else body_start
        )
        self.around_body = _collect_ancestors(page, {body}) - {None}
        common_ancestors = (
            self.around_body & _collect_ancestors(page, {self.headline.element})
            if self.headline
            else {body}
        )
        self.in_story = _collect_descendants(
            page, {max(common_ancestors, key=lambda element: element.depth)}
        )
        articles = sorted(
            filter(_is_landmark, self.around_body), key=lambda element: element.depth
        )
        self.in_article = _collect_descendants(page, set(articles[-1:]))

    def _frame(self, element: Element) -> Element:
        """Return the nearest ancestor that has more blocks and is not a small header, going at most four levels up."""
        ancestor = element
        for _ in range(4):
            if ancestor.parent and (
                self.n_blocks[ancestor] <= self.n_blocks[element]
                or self._is_own_header(ancestor)
            ):
                ancestor = ancestor.parent
        return ancestor

    def _is_own_header(self, element: Element) -> bool:
        return element in self.headers and self.n_blocks[element] <= 3

    def name_evidence(self, keywords: Iterable[str]) -> list[float]:
        """Score each block from 0 to 1 by its most discriminative matching keyword.

        A keyword's score is the fraction of the story's weighted text that it does not match. Names on elements that
        enclose the body or the headline are ignored.
        """
        blocks = self.page.blocks
        sizes = [
            size * (block.inner in self.in_story)
            for block, size in zip(blocks, self.sizes)
        ]
        exempt = self.around_body | (
            _collect_ancestors(self.page, {self.headline.inner})
            if self.headline
            else set()
        )
        scores = [0.0] * len(blocks)
        for keyword in self.named.keys() & keywords:
            matched_elements = _collect_descendants(
                self.page, self.named[keyword] - exempt
            )
            matched_indices = [
                index
                for index, block in enumerate(blocks)
                if block.inner in matched_elements
            ]
            matched_fraction = sum(sizes[index] for index in matched_indices) / (
                sum(sizes) or 1
            )
            for index in matched_indices:
                scores[index] = max(scores[index], 1 - matched_fraction)
        return scores


def extract_block_features(page: ParsedPage) -> Iterator[dict[str, float]]:
    """Yield the ``FEATURES`` values for each block of a page."""
    layout = _ArticleLayout(page)
    char_counts = _sum_by_element(page, (len(block.text) for block in page.blocks))
    link_char_counts = _sum_by_element(
        page, (len(block.text) * block.link_share for block in page.blocks)
    )
    in_named_wrapper = _collect_descendants(
        page, set().union(*layout.named.values()) & layout.around_body
    )
    name_scores = layout.name_evidence(
        _BOILERPLATE_NAMES | {"form"}
    ), layout.name_evidence(_COMMENT_NAMES)
    for index, (block, boilerplate_score, comment_score) in enumerate(
        zip(page.blocks, *name_scores)
    ):
        tag = block.element.tag
        container = _get_container(block.element)
        inner = block.inner
        is_separate_container = container not in layout.around_body
        in_header = is_separate_container and container in layout.headers
        yield {
            "bias": 1.0,
            "link_share": block.link_share,
            "container_link_share": link_char_counts[container]
            / char_counts[container],
            "log_length": math.log1p(min(len(block.text) / 6, 100)),
            "ends_sentence": _ends_sentence(block),
            "is_paragraph": tag in _PARAGRAPH_TAGS,
            "is_top_heading": tag == "h1",
            "is_headline": block is layout.headline,
            "heading_in_title": tag in _HEADING_TAGS
            and page.title.startswith(block.text),
            "in_body": inner in layout.in_body,
            "in_story": inner in layout.in_story,
            "before_story": index < layout.first,
            "in_article": inner in layout.in_article,
            "outside_articles": bool(layout.in_landmark)
            and inner not in layout.in_landmark,
            "in_furniture_tag": inner in layout.in_furniture,
            "is_header_label": in_header
            and tag not in _HEADING_TAGS
            and _is_label(block),
            "named_furniture": boilerplate_score,
            "named_comments": comment_score > 0,
            "named_wrapper": inner in in_named_wrapper,
            "named_content": inner in layout.named_content,
            "in_record": inner in layout.in_record
            and not layout.first <= index <= layout.last_sentence,
            "under_comments_heading": layout.is_comment[index] and index > layout.first,
            "is_lone_notice": is_separate_container
            and layout.n_blocks[container] <= 2
            and _is_likely_notice(block),
        }
