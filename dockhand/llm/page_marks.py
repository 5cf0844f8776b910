"""Classify page elements as likely boilerplate from their tags, attributes and headings.

Authors name a wrapper after anything it contains, so a name only makes an element less likely to
be the article. Each mark has a *weight* that scales the score of everything inside the element.
"""

import re
from enum import Enum
from functools import lru_cache

from dockhand.llm.page_tree import HEADINGS, Element, PageTree, BlockPrefixSums

# Tags whose text is never article content, and tags that identify an article.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog fieldset footer label menu nav object select svg template "
    "video".split()
)
CONTENT_TAGS = {"article", "main"}

# Keywords in a class, id or role that indicate adverts, other boilerplate, content or layout.
_ADVERT_WORDS = set(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup recommended related respond share sharing sidebar "
    "signup social subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
_STRUCTURE_WORDS = _CONTENT_WORDS | set(
    "area articles bar block bottom box buttons container form inner left links list page panel "
    "posts right section site slot thread top wrap wrapper".split()
)
_COMMENT_WORD = re.compile(r"comment(?!a)\w*|disqus|replies|reply")
# Modifiers such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_].*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"(\d[\d,.]*|no|one) (comments?|repl(y|ies)|responses?)( (on|to) [\"“].*)?:?"
    r"|((readers?|users?)['’]? )?comments( ?\(\d+\))?:?|leave a (comment|reply):?",
    re.IGNORECASE,
)


class Mark(Enum):
    """The reason an element is flagged as likely boilerplate."""

    NEVER = "it is hidden, or its tag is one of furniture"
    COMMENTS = "it is named or headed like reader comments"
    FURNITURE = "it is named like furniture"
    HEADER = "it is a header, of the page or of the article"
    WRAPPER = "it is a form, or has a doubtful name but holds a title"


# Comment sections are the only boilerplate that is often far longer than the article.
MARK_WEIGHTS = {
    None: 1,
    Mark.WRAPPER: 1 / 2,
    Mark.HEADER: 1 / 8,
    Mark.FURNITURE: 1 / 8,
    Mark.COMMENTS: 1 / 1024,
    Mark.NEVER: 0,
}


def mark_elements(tree: PageTree) -> dict[Element, Mark]:
    """Return the mark of each likely boilerplate element. Descendants do not inherit marks."""
    comment_sections = _find_comment_sections(tree)
    container_levels = _find_title_containers(tree, comment_sections)
    marks = {}
    for element in tree.elements:
        if _is_always_excluded(element):
            marks[element] = Mark.NEVER
        elif element in comment_sections:
            marks[element] = Mark.COMMENTS
        elif mark := _classify_by_names(element):
            contains_article = container_levels.get(element, 0) > (mark is Mark.HEADER)
            marks[element] = Mark.WRAPPER if contains_article else mark
        elif element.tag == "form":
            marks[element] = Mark.WRAPPER
    return marks


def is_muted(inline: Element) -> bool:
    """Return whether an inline element's text is excluded from its block."""
    class_names = inline.attributes.get("class", "").split()
    return _is_always_excluded(inline) or any(
        _ADVERT_WORDS & _tokenize_name(name) for name in class_names
    )


def is_content(element: Element) -> bool:
    """Return whether an element has a content tag, or a content name with no boilerplate words."""
    names = " ".join(
        element.attributes.get(key, "") for key in ("class", "role", "id", "itemprop")
    )
    return element.tag in CONTENT_TAGS or any(
        _CONTENT_WORDS & words and not _classify_words(words)
        for words in map(_tokenize_name, names.split())
    )


def _is_always_excluded(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _classify_by_names(element: Element) -> Mark | None:
    """Classify an element by the keywords in its class, role and id.

    Classes are chosen by designers, but ids are often generated from arbitrary heading text, so an
    id is only used if it consists entirely of boilerplate and layout keywords.
    """
    attributes = element.attributes
    names = f"{attributes.get('class', '')} {attributes.get('role', '')}".split()
    words = frozenset({"header"} & {element.tag}).union(*map(_tokenize_name, names))
    id_words = _tokenize_name(attributes.get("id", "")) - _STRUCTURE_WORDS
    if element.tag not in HEADINGS and all(
        _classify_words({word}) for word in id_words
    ):
        words |= id_words
    if element.tag in {"thead", "tfoot", "tr", "th", *HEADINGS}:
        words -= {"header", "foot", "footer"}
    return _classify_words(words)


def _classify_words(words: frozenset[str] | set[str]) -> Mark | None:
    if any(map(_COMMENT_WORD.fullmatch, words)):
        return Mark.COMMENTS
    if _BOILERPLATE_WORDS & words:
        return Mark.FURNITURE
    return Mark.HEADER if "header" in words else None


@lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", name))))


def _find_title_containers(
    tree: PageTree, comment_sections: set[Element]
) -> dict[Element, int]:
    """Map elements to a level: 1 if they contain an h1, 2 if they are or contain titled content."""

    def count_headings(*tags: str) -> BlockPrefixSums:
        is_title = (
            block.owner.tag in tags
            and block.owner not in comment_sections
            and not block.linked_chars
            for block in tree.blocks
        )
        return BlockPrefixSums(is_title)

    count_h1 = count_headings("h1")
    count_titles = count_headings("h1", "h2")
    container_levels = {}
    for element in reversed(tree.elements):
        is_titled_content = (
            element.tag == "main" or count_titles(element) and is_content(element)
        )
        if level := max(
            2 if is_titled_content else bool(count_h1(element)),
            container_levels.get(element, 0),
        ):
            container_levels[element] = level
            container_levels[element.parent] = max(
                level, container_levels.get(element.parent, 0)
            )
    return container_levels


def _find_comment_sections(tree: PageTree) -> set[Element]:
    """Return headings like "3 Comments" and their later siblings, up to an equal or higher heading."""
    comment_sections = set()
    open_heading_by_parent = {}
    for element in tree.elements:
        if element.end - element.first == 1:
            block = tree.blocks[element.first]
            tag = block.owner.tag
            if (
                tag in HEADINGS
                and tag != "h1"
                and _COMMENTS_HEADING.fullmatch(block.text)
            ):
                open_heading_by_parent[element.parent] = tag
            elif tag in HEADINGS and tag <= open_heading_by_parent.get(
                element.parent, ""
            ):
                del open_heading_by_parent[element.parent]
        if element.parent in open_heading_by_parent:
            comment_sections.add(element)
    return comment_sections
