"""Tests for main-text extraction from synthetic HTML pages with common site layouts."""

import random

import pytest

from dockhand.llm.html_text import (
    score_containers,
    propagate_weights,
    extract_main_text,
)
from dockhand.llm.page_marks import is_muted, mark_elements
from dockhand.llm.page_tree import PageTree
from dockhand.llm.queries import page_texts
from tests.llm.texts import prose, with_conflicting_columns
from tests.support import to_sorted_rows

ONE, TWO, THREE, NOISE = (prose(seed, 5).replace(". ", ", ") for seed in range(4))
PARAGRAPHS = f"<p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE = [ONE, "Yes.", TWO]
LINKS = f"<ul>{'<li><a href=/x>Another story, with a long title, that you may like</a>' * 9}</ul>"
COMMENTS = f"<li><p>{NOISE}</p><p>{NOISE}</p></li>" * 30
TOPICS = [
    "related-work",
    "side-effects",
    "binary-search",
    "discussion",
    "social-insects",
]

LAYOUTS = {
    "named by tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>"
        f"<p>By someone</p></header>{PARAGRAPHS}<aside><p>{NOISE}</aside><footer>Tags</footer>"
        f"</article></main><form><p>{NOISE}<input></form><footer><p>{NOISE}</footer>",
        ["Title", *ARTICLE],
    ),
    "named by classes, with comments longer than the article": (
        f'<div id="cookieNotice"><p>{NOISE}</div><div class="page has-sidebar"><div class=post>'
        f'{PARAGRAPHS}<div class="ad-slot">{NOISE}</div></div><div class="sidebar"><p>{NOISE}</div>'
        f"<section id='comments'>{f'<article><p>{NOISE}</article>' * 20}</section></div>",
        ARTICLE,
    ),
    "not named at all": (
        f"<div>{LINKS}</div><div><div>{PARAGRAPHS}{LINKS}</div><div><p>About us<p>Jobs</div></div>"
        "<div>All rights reserved, now and for ever.</div>",
        ARTICLE,
    ),
    "continued in siblings": (
        f"<div><h1>Title</h1><div class=a>{PARAGRAPHS * 3}</div><div class=b>Buy now</div>"
        f"<div class=a><h2>End</h2><p>Bye.</div><p>{THREE}</p><div>{LINKS}</div></div>",
        ["Title", *ARTICLE * 3, "End", "Bye.", THREE],
    ),
    "in sections, with lists and tables": (
        f"<article><section>{PARAGRAPHS}</section><section><ol><li>a<li>b</ol><table><tr><td>1<td>2"
        "<tr><td>3</table><blockquote>Quoted</blockquote><p><a href=/s>Source</a></article>",
        [*ARTICLE, "a", "b", "1", "2", "3", "Quoted", "Source"],
    ),
    "a table with line breaks": (
        f"<TABLE><TR><TD>{LINKS}<TD>{ONE}<BR>Yes.<br> <br/>{TWO}</TABLE>",
        [f"{ONE} Yes.", TWO],
    ),
    "inside one large form": (
        f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{PARAGRAPHS}<button>Go</button></div></form>",
        ["Title", *ARTICLE],
    ),
    "names that only look like furniture": (
        f'<div class="sidebar-layout"><main><div><a name=top><h2 id=related-work>Work</h2><p>{ONE}'
        "<pre>x = 1 <span class=comment># one</span><span class=ad>Buy</span></pre></div></main>",
        ["Work", ONE, "x = 1 # one"],
    ),
    "a tiny article beside longer noise": (
        f'<div class="ad">{NOISE}</div><article><p>Hi.</article><div>Made of recycled bits</div>',
        ["Hi."],
    ),
    "scripts, hidden parts and tricky attributes": (
        '<title>T</title><script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><article>'
        '<p title="a > b">Sh<b>ow</b>n<span hidden>no</span><svg><text>no</text></svg>'
        "<p style='display: none'>no</article><script>never closed",
        ["Shown"],
    ),
    "entities and white space": (
        f"<p> a &lt;b&gt;&nbsp;&amp;amp;\n\t&#233;&#x1F600; 1 < 2 &#{'9' * 5000};",
        ["a <b> &amp; é😀 1 < 2 \N{REPLACEMENT CHARACTER}"],
    ),
    "two equally good containers": (
        "<div><div class=a><p>First<p>one</div>x</div><div><div class=b><p>Other<p>one</div>x",
        ["First", "one"],
    ),
    "a titled article beside longer unnamed text": (
        f"<main><article><h1>Title</h1><p>{ONE}</article><div>{f'<p>{NOISE}' * 5}</div></main>",
        ["Title", ONE],
    ),
    "a paragraph among many links": (
        f"<a href=/>Home</a>{LINKS}<p>{ONE}</p>{LINKS}",
        [ONE],
    ),
    "nothing but furniture": (f"<nav>{NOISE}</nav>{LINKS}<footer>{NOISE}</footer>", []),
    "nothing but named furniture": (
        '<div class="footer"><p>About us<p>All rights reserved',
        [],
    ),
    "in a wrapper that is named after its sidebar": (
        f'<div class="content-sidebar-wrap"><article><h2>Title</h2>{PARAGRAPHS}</article>'
        f'<div class="sidebar"><p>{NOISE}<p>{NOISE}</div></div><div>Made of recycled bits</div>',
        ["Title", *ARTICLE],
    ),
    "in such a wrapper, above much longer comments": (
        f'<div class="content-sidebar-wrap"><article><h1>Title</h1>{PARAGRAPHS}</article></div>'
        f'<div id="comments"><ol>{COMMENTS}</ol></div>',
        ["Title", *ARTICLE],
    ),
    "unnamed and untitled in a doubtful wrapper": (
        f'<div class="widget Blog"><div>{PARAGRAPHS}</div></div><footer>{NOISE}</footer>',
        ARTICLE,
    ),
    "inside one large form, with a lesser title": (
        f"<form><nav>{LINKS}</nav><div><h2>Title</h2>{PARAGRAPHS}</div></form>"
        "<div>All rights reserved, now and for ever.</div>",
        ["Title", *ARTICLE],
    ),
    "open for comments, below the site's name": (
        f'<h1>Site</h1><article class="post comments-open"><h2>Title</h2>{PARAGRAPHS}</article>',
        ["Title", *ARTICLE],
    ),
    "in sections whose ids come from their topics": (
        f"<article><p>{ONE}"
        + "".join(
            f"<section id={topic}><p>{topic}<p>{TWO}</section>" for topic in TOPICS
        ),
        [ONE, *(text for topic in TOPICS for text in (topic, TWO))],
    ),
    "with a lead and the head of a table": (
        f"<article><header><h1>Title</h1><p>3 May</p><p>In short, yes.</p></header>{PARAGRAPHS}"
        '<table><tr class="header"><td>Year<tr><td>1999</table><form><p>Your email</form>',
        ["Title", "In short, yes.", *ARTICLE, "Year", "1999"],
    ),
    "with comments under other names": (
        f'<div><h1>Title</h1>{PARAGRAPHS}<ol class="commentlist">{COMMENTS}</ol>'
        f'<div id="disqus_thread">{COMMENTS}</div></div>',
        ["Title", *ARTICLE],
    ),
    "with comments that only a heading announces": (
        f"<div><div><h1>Title</h1>{PARAGRAPHS}<h3>Leave a reply</h3><p>{NOISE}<h2>More</h2>"
        f"<p>{THREE}</div><div><h3>3 Comments</h3><div><ul>{COMMENTS}</ul></div></div></div>",
        ["Title", *ARTICLE, "More", THREE],
    ),
    "plain text": ("Just  text", ["Just text"]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text(evaluate, layout):
    html, expected_blocks = LAYOUTS[layout]
    assert evaluate(extract_main_text("text"), [html]) == ["\n\n".join(expected_blocks)]


def random_node(rng: random.Random, depth: int) -> tuple:
    """Generate a random div as `(class_name, children)` or paragraph as `(text, is_link)`."""
    if depth == 0 or rng.random() < 0.3:
        text = "".join(rng.choices("abcdefgh,", k=rng.randint(1, 400)))
        return text, rng.random() < 0.2
    class_name = rng.choice(["", "", "post", "sidebar", "comments"])
    return class_name, [random_node(rng, depth - 1) for _ in range(rng.randint(2, 3))]


def markup(node: tuple) -> str:
    if isinstance(node[1], list):
        return f'<div class="{node[0]}">{"".join(map(markup, node[1]))}</div>'
    return f"<p><a href=/>{node[0]}</a></p>" if node[1] else f"<p>{node[0]}</p>"


def score_recursively(
    node: tuple, node_weight: float, scores: list[float]
) -> list[tuple]:
    """Append each div's score to `scores` and return the subtree's paragraphs with weights and depths."""
    class_name, children = node
    if not isinstance(children, list):
        return [(*node, node_weight, -1)]
    node_weight *= {"sidebar": 1 / 8, "comments": 1 / 1024}.get(class_name, 1)
    child_results = [
        score_recursively(child, node_weight, scores) for child in children
    ]
    paragraphs = [
        (*paragraph, depth + 1)
        for result in child_results
        for *paragraph, depth in result
    ]
    score = 5 * node_weight * (class_name == "post")
    for text, _, weight, depth in paragraphs:
        text_score = (
            len(text) / 25
            if len(text) < 25
            else 1 + text.count(",") + min(len(text) // 100, 3)
        )
        score += text_score * weight * [1, 1 / 2, 1 / 6, 1 / 9, 1 / 12, 0, 0][depth]
    weighted_sizes = [
        (len(text) * weight, is_link) for text, is_link, weight, _ in paragraphs
    ]
    non_link_ratio = sum(size for size, is_link in weighted_sizes if not is_link) / sum(
        size for size, _ in weighted_sizes
    )
    scores.append(score * (1 + (class_name == "post")) * non_link_ratio)
    return paragraphs


def test_random_tree_scores_match_recursive_reference():
    for seed in range(200):
        node = random_node(random.Random(seed), 6)
        expected = []
        score_recursively(("", [node]), 1, expected)
        tree = PageTree(markup(node), is_muted)
        actual = score_containers(tree, propagate_weights(tree, mark_elements(tree)))
        assert sorted(actual.values()) == pytest.approx(sorted(expected), abs=1e-9)


def test_extracts_full_text_from_long_nested_and_malformed_pages(evaluate):
    # All pages except the first are intentionally malformed.
    pages = [
        f"<p>{ONE}" * 10_000,
        "<div><b>" * 30_000 + "deep",
        "</i>" * 30_000 + "stray",
    ]
    pages += [
        "kept" + unclosed_tag * 50_000
        for unclosed_tag in ("<a ", "<!--", '<a b="', "<![x", "<script ")
    ]
    expected = ["\n\n".join([ONE] * 10_000), "deep", "stray", *["kept"] * 5]
    assert evaluate(extract_main_text("text"), pages) == expected


def test_returns_text_for_every_input_row(spark, table):
    rows = [(1, "u", "<p>é😀"), (1, "u", "<p>é😀"), (None, None, None), (2, "v", "")]
    pages = with_conflicting_columns(
        table("page_id bigint, url string, html string", *rows)
    )
    expected = [
        (None, None, "", 0),
        (1, "u", "é😀", 2),
        (1, "u", "é😀", 2),
        (2, "v", "", 0),
    ]
    assert to_sorted_rows(page_texts(spark, {"pages": pages})) == expected
    assert page_texts(spark, {"pages": pages.limit(0)}).collect() == []
