"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph is scored by length and comma count. Scores propagate to ancestor containers,
decaying with each level, and are down-weighted inside elements marked as boilerplate. Container
scores are then discounted by link density. The top-scoring container is selected, along with
siblings that look like related content. Boilerplate is removed only after scoring, and only inside
the selection, so a misleadingly named wrapper cannot cause the article to be dropped.

Each page is parsed independently and in full, regardless of size or depth. Duplicate rows produce
identical text, an empty DataFrame stays empty, and other columns are ignored.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column

from dockhand.functions.columns import ColumnOrName
from dockhand.llm.batches import map_slices, sanitize_text
from dockhand.llm.page_marks import (
    CONTENT_TAGS,
    MARK_WEIGHTS,
    Mark,
    is_content,
    is_muted,
    mark_elements,
)
from dockhand.llm.page_tree import HEADINGS, Block, Element, PageTree, BlockPrefixSums

_CONTAINER_TAGS = {"article", "body", "center", "div", "form", "main", "section", "td"}

# Fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SHORT_PARAGRAPH_LENGTH = 25
# Score bonus for containing a title, and for a name that suggests content.
_HINT_BONUS = 5
# If the top container is inside boilerplate and scores below this, the page has no article.
_MIN_PENALIZED_SCORE = 1
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
# Link density above which an element is treated as a menu.
_MENU_LINK_DENSITY = 0.5
# In an article header, shorter blocks without terminal punctuation are treated as bylines or dates.
_LEAD_CHARS = 80
_SENTENCE_ENDS = tuple(".!?…。！？")


def extract_main_text(page: ColumnOrName) -> Column:
    """Extract the article from a full HTML page, joining its blocks in order with two newlines.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements
    and user comments, but keeps the article's own headings and lead. HTML entities are decoded, and
    whitespace within a block is collapsed to a single space. Ties go to the first container.
    Returns an empty string if the page is null or has no article.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(article_text, pages.to_pylist()), pa.string())

    return map_slices(extract, sanitize_text(page), "string")


def article_text(page: str) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    tree = PageTree(page, is_muted)
    marks = mark_elements(tree)
    weights = propagate_weights(tree, marks)
    scores = score_containers(tree, weights)
    best = max(scores, key=scores.get, default=None)
    if (
        best is None
        or weights[best] <= MARK_WEIGHTS[Mark.FURNITURE]
        and scores[best] < _MIN_PENALIZED_SCORE
    ):
        return ""
    return _ArticleBuilder(tree, _remove_boilerplate(tree, marks, best)).text_around(
        best
    )


def score_containers(
    tree: PageTree, weights: dict[Element, float]
) -> dict[Element, float]:
    """Score every container that a block contributes to, in order of first contribution."""
    body, *descendants = tree.elements
    nearest_container: dict[Element | None, Element | None] = {None: None, body: body}
    for element in descendants:
        # Treat a div that wraps a single block as a paragraph rather than a container.
        is_container = element.tag in _CONTAINER_TAGS and (
            element.end - element.first > 1 or is_content(element)
        )
        nearest_container[element] = (
            element if is_container else nearest_container[element.parent]
        )

    raw_scores = defaultdict(float)
    for block in tree.blocks:
        container = nearest_container[block.owner]
        block_score = weights[block.owner] * _points(block)
        for ancestor_weight in _ANCESTOR_WEIGHTS:
            if container and block_score:
                raw_scores[container] += ancestor_weight * block_score
                container = nearest_container[container.parent]

    text_length = BlockPrefixSums(
        weights[block.owner] * len(block.text) for block in tree.blocks
    )
    link_length = BlockPrefixSums(
        weights[block.owner] * block.linked_chars for block in tree.blocks
    )
    title_count = BlockPrefixSums(
        weights[block.owner] * (block.owner.tag == "h1") for block in tree.blocks
    )

    def score(element: Element) -> float:
        title_hint = (
            0 if element is body else min(title_count(element), weights[element])
        )
        content_hint = is_content(element)
        multiplier = 4 if element.tag == "article" and title_hint else 1 + content_hint
        base_score = raw_scores[element] + _HINT_BONUS * (
            title_hint + content_hint * weights[element]
        )
        return (
            multiplier
            * base_score
            * (1 - link_length(element) / (text_length(element) or 1))
        )

    return {element: score(element) for element in raw_scores}


def propagate_weights(
    tree: PageTree, marks: dict[Element, Mark]
) -> dict[Element, float]:
    """Multiply mark weights down the tree, resetting the inherited weight at any `<main>`."""
    weights = {}
    for element in tree.elements:
        inherited = 1 if element.tag in ("body", "main") else weights[element.parent]
        weights[element] = inherited * MARK_WEIGHTS[marks.get(element)]
    return weights


def _points(block: Block) -> float:
    if len(block.text) < _SHORT_PARAGRAPH_LENGTH:
        return len(block.text) / _SHORT_PARAGRAPH_LENGTH
    return 1 + sum(map(block.text.count, ",，、،")) + min(len(block.text) // 100, 3)


def _remove_boilerplate(
    tree: PageTree, marks: dict[Element, Mark], best: Element
) -> list[Block]:
    """Return all blocks, clearing the text of those inside marked elements.

    Marks on `best` and its ancestors are ignored. Also exempt are a wrapper holding most of the
    text of a container with no content hint, and the headings and lead of a header inside content.
    """
    ancestors, node = set(), best
    while node:
        ancestors.add(node)
        node = node.parent
    non_link_length = BlockPrefixSums(
        len(block.text) - block.linked_chars for block in tree.blocks
    )
    wrapper_threshold = float("inf") if is_content(best) else non_link_length(best) / 2

    boilerplate = set()
    in_content = set()
    in_header = set()
    for element in tree.elements:
        mark = None if element in ancestors else marks.get(element)
        is_article_header = mark is Mark.HEADER and element.parent in in_content
        is_exempt = (
            is_article_header
            or mark is Mark.WRAPPER
            and non_link_length(element) > wrapper_threshold
        )
        if element.parent in boilerplate or mark and not is_exempt:
            boilerplate.add(element)
        if is_article_header or element.parent in in_header:
            in_header.add(element)
        if (
            element.parent in in_content
            or element.tag in _CONTAINER_TAGS
            and is_content(element)
        ):
            in_content.add(element)

    def should_keep(block: Block) -> bool:
        is_lead = len(block.text) >= _LEAD_CHARS or block.text.endswith(_SENTENCE_ENDS)
        is_byline = (
            block.owner in in_header and block.owner.tag not in HEADINGS and not is_lead
        )
        return block.owner not in boilerplate and not is_byline

    return [
        block if should_keep(block) else Block(block.owner, "", 0)
        for block in tree.blocks
    ]


class _ArticleBuilder:
    """Builds the article from non-boilerplate blocks of the top container and related elements."""

    def __init__(self, tree: PageTree, blocks: list[Block]):
        self._elements = tree.elements
        self._blocks = blocks
        self._chars = BlockPrefixSums(len(block.text) for block in blocks)
        self._linked = BlockPrefixSums(block.linked_chars for block in blocks)
        self._points = BlockPrefixSums(map(_points, blocks))
        self._titles = BlockPrefixSums(
            block.owner.tag == "h1" and block.text != "" for block in blocks
        )

    def text_around(self, container: Element) -> str:
        best, selected = self._widened(container), set()
        for element in self._elements:
            is_candidate = element.parent in selected or self._goes_with(element, best)
            if element is best or is_candidate and not self._is_menu(element):
                selected.add(element)
        blocks = (
            block for block in self._blocks if block.text and block.owner in selected
        )
        if self._is_menu(best):
            blocks = (
                block
                for block in blocks
                if block.linked_chars <= _MENU_LINK_DENSITY * len(block.text)
            )
        return "\n\n".join(block.text for block in blocks)

    def _widened(self, best: Element) -> Element:
        """Return the enclosing `<article>`, or else the outermost wrapper that adds no text."""
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while (
            best.tag != "main"
            and best.parent
            and self._chars(best.parent) == self._chars(best)
        ):
            best = best.parent
        return best

    def _goes_with(self, element: Element, best: Element) -> bool:
        if element.parent is not best.parent or self._unlinked(element) < 0.75:
            return False
        signature = element.tag, element.attributes.get("class")
        same_signature = signature == (best.tag, best.attributes.get("class"))
        min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * self._points(best))
        meets_min_score = self._points(element) * self._unlinked(element) >= min_score
        if best.tag in CONTENT_TAGS:
            return (
                same_signature
                and meets_min_score
                or element.tag == "h1"
                and not self._has_title(best)
            )
        is_continuation = (
            same_signature and signature != ("div", None) or is_content(element)
        )
        return meets_min_score or is_continuation or element.tag not in _CONTAINER_TAGS

    def _has_title(self, element: Element) -> bool:
        first_tag = self._blocks[element.first].owner.tag
        return (
            first_tag == "h2"
            and element.parent.tag != "main"
            or bool(self._titles(element))
        )

    def _is_menu(self, element: Element) -> bool:
        is_group = (
            element.tag in {"ul", "ol", "dl", "table", *_CONTAINER_TAGS} - CONTENT_TAGS
        )
        return is_group and 1 - self._unlinked(element) > _MENU_LINK_DENSITY

    def _unlinked(self, element: Element) -> float:
        return 1 - self._linked(element) / max(self._chars(element), 1)
