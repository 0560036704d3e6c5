"""Detect user comment threads on pages whose markup does not label them.

Comments have the same text density as the article and are often longer. They are detected by title
or by structure: a sequence of posts that each begin or end with a signature (a name or date).
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from almoner.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Page

SIGNATURE_TAGS = frozenset("a cite time".split())
MAX_SIGNATURE_CHARS = 80
MIN_POSTS = 2
# Minimum fraction of a thread's text that must be in posts. The rest is its title and reply form.
MIN_POST_TEXT_RATIO = 3 / 4

# Titles specific to comment threads, and ambiguous titles that an article section may also use.
_COMMENT_NOUN_PATTERN = r"(?:comments?|responses?|repl(?:y|ies))"
THREAD_TITLE_PATTERN = re.compile(
    rf"(?i)(?:\d+|leave a|reader|readers['’]?|user) {_COMMENT_NOUN_PATTERN}:?|{_COMMENT_NOUN_PATTERN} ?\(\d+\):?"
)
AMBIGUOUS_TITLE_PATTERN = re.compile(r"(?i)(?:comments|replies):?")


class _Block(NamedTuple):
    """A text block's number, its text if it is a heading, and whether it is a post signature."""

    number: int
    title: str
    is_signature: bool


def find_comment_threads(page: Page, article: int) -> list[int]:
    """Return the comment thread elements. ``article`` is the element with the headline and body.

    Lists within an article can resemble posts, so structural detection applies only after it ends.
    """
    bounds, char_counts = _first_and_last_blocks(page)
    candidates = [
        element
        for element, (first, last) in bounds.items()
        if first != last
        and (first.is_signature or last.is_signature)
        and not first.title
    ]
    sibling_counts = Counter(page.parents[element] for element in candidates)
    posts = {
        element
        for element in candidates
        if sibling_counts[page.parents[element]] >= MIN_POSTS
    }

    article_elements = _collect_subtrees(page, {article})
    post_char_counts = Counter()
    threads = []
    for element in sorted(bounds.keys() - {0}, reverse=True):
        if element in posts:
            post_char_counts[element] = char_counts[element]
        post_char_counts[page.parents[element]] += post_char_counts[element]
        title = bounds[element][0].title
        is_mostly_posts = (
            post_char_counts[element] >= MIN_POST_TEXT_RATIO * char_counts[element]
        )
        follows_article = element > article and element not in article_elements
        is_likely_thread = follows_article and (
            is_mostly_posts or AMBIGUOUS_TITLE_PATTERN.fullmatch(title)
        )
        if page.tags[element] in CONTAINER_TAGS and (
            is_likely_thread or THREAD_TITLE_PATTERN.fullmatch(title)
        ):
            threads.append(element)
    return threads


def _first_and_last_blocks(
    page: Page,
) -> tuple[dict[int, tuple[_Block, _Block]], Counter]:
    """Return the first and last blocks and the character count of each element containing text."""
    heading_elements, signature_elements = (
        _collect_subtrees(
            page, {element for element, tag in enumerate(page.tags) if tag in tags}
        )
        for tags in (HEADING_TAGS, SIGNATURE_TAGS)
    )
    bounds, char_counts = {}, Counter()

    def update_stats(element: int, first: _Block, last: _Block, length: int) -> None:
        current_first, current_last = bounds.get(element, (first, last))
        bounds[element] = min(current_first, first), max(current_last, last)
        char_counts[element] += length

    text_nodes = (
        (element, block_id, text.strip()) for element, block_id, text in page.texts
    )
    for block_id, block_nodes in groupby(
        filter(itemgetter(2), text_nodes), itemgetter(1)
    ):
        elements, _, texts = zip(*block_nodes)
        is_short = sum(map(len, texts)) <= MAX_SIGNATURE_CHARS
        title = (
            " ".join(" ".join(texts).split()) if elements[0] in heading_elements else ""
        )
        block = _Block(
            block_id, title, is_short and not signature_elements.isdisjoint(elements)
        )
        for element, text in zip(elements, texts):
            update_stats(element, block, block, len(text))
    for element in range(len(page.tags) - 1, 0, -1):
        if element in bounds:
            update_stats(page.parents[element], *bounds[element], char_counts[element])
    return bounds, char_counts


def _collect_subtrees(page: Page, roots: set[int]) -> set[int]:
    """Return ``roots`` and all their descendants."""
    elements = set(roots)
    for element, parent in enumerate(page.parents):
        if parent in elements:
            elements.add(element)
    return elements
