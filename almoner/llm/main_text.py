"""Web page main text extraction using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, penalised by the proportion of links. Articles
consist of consecutive dense siblings, so the element with the largest sum of child densities lies
within the article. The minimum density on its path to the body is used as the threshold for all
other elements.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from almoner.llm.batches import iter_text_chunks
from almoner.llm.comment_threads import find_comment_threads
from almoner.llm.html_tree import CONTAINER_TAGS, Page, parse_page

# Tags and class, id or role keywords that identify an element as boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead banner
    footer contentinfo copyright sidebar complementary widget related recommended share sharing
    social byline cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe
    signup login search ad ads advert adverts advertisement advertising sponsor sponsored promo
    comment comments reply replies discussion""".split()
)
# Tokens after a qualifier, as in "page-with-sidebar", do not describe the element itself.
QUALIFIERS = frozenset("has with without no tag category".split())
# Non-semantic containers. One alongside the densest container is included in the article only if
# its density sum is at least MIN_PART_SHARE of the densest container's.
LAYOUT_TAGS = frozenset("div center table tbody tr td".split())
MIN_PART_SHARE = 1 / 3
# An element with less text than this multiple of its headline length is only a title block.
MIN_ARTICLE_HEADLINES = 4
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def with_main_text(
    pages: DataFrame, html: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's main text as ``output_col``, with one text block per line in page order.

    Character references are decoded, and whitespace within a block is collapsed. Pages are parsed
    in full regardless of length, nesting depth or malformed markup. Null HTML and boilerplate-only
    pages produce an empty string. All rows and other columns are preserved, with no shuffle.
    """

    @arrow_udf("string")
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            yield pa.array(map(main_text, chunk.to_pylist()), pa.string())

    return pages.withColumn(output_col, extract_main_text(make_valid_utf8(html)))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    nodes = _compute_densities(page)
    _select(nodes)
    content_runs = (run for run in page.texts if nodes[run[0]].kept)
    blocks = (
        "".join(run[2] for run in runs).split()
        for _, runs in groupby(content_runs, itemgetter(1))
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalised for link text and tags. Zero divisors are set to 1."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = chars * link_chars / (chars - link_chars) + page_link_ratio * chars
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return (
        chars
        / tags
        * math.log1p(inverse_link_ratio)
        / math.log(math.log(link_penalty + math.e))
    )


@dataclass(eq=False)
class _Node:
    """An HTML element with aggregate statistics for its subtree."""

    tag: str
    parent: _Node | None
    classes: str | None = None
    own_chars: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    has_headline: bool = False
    has_main: bool = False
    has_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    kept: bool = False


def _compute_densities(page: Page) -> list[_Node]:
    """Compute each element's density and density sum, treating boilerplate as link text."""
    nodes: list[_Node] = []
    for tag, parent_index in zip(page.tags, page.parents):
        nodes.append(
            _Node(tag, nodes[parent_index] if nodes else None, has_headline=tag == "h1")
        )
    for index, _, text in page.texts:
        nodes[index].own_chars += len(text.strip())
        nodes[index].chars = nodes[index].own_chars
    body, *descendants = nodes
    for node in reversed(descendants):
        node.parent.chars += node.chars
        node.parent.tags += node.tags + 1
        node.parent.has_headline |= node.has_headline
        node.parent.has_main |= node.has_main or node.tag == "main"
        node.parent.has_furniture |= node.has_furniture or node.tag in BOILERPLATE_TAGS
    for node, attributes in zip(descendants, page.attributes[1:]):
        node.in_article = node.parent.in_article or node.tag == "article"
        node.is_furniture = node.parent.is_furniture or _is_boilerplate(
            node, attributes, body
        )
        node.in_link, node.classes = "href" in attributes, attributes.get("class")
    _count_links(nodes)
    if (article := _find_article_node(nodes)) and (
        threads := find_comment_threads(page, nodes.index(article))
    ):
        for index in threads:
            nodes[index].is_furniture |= not nodes[index].has_headline
        _count_links(nodes)

    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for node in nodes:
        counts = node.chars, node.tags, node.link_chars, node.link_tags
        node.density = composite_density(*counts, page_link_ratio)
        if node.parent:
            node.parent.density_sum += node.density
        if node.tag in CONTAINER_TAGS and not node.in_link:
            # Treat text directly inside a container as an additional child.
            node.density_sum += composite_density(
                node.own_chars, 1, 0, 0, page_link_ratio
            )
    return nodes


def _count_links(nodes: list[_Node]) -> None:
    """Propagate link and boilerplate flags to descendants, then aggregate link counts bottom-up."""
    body, *descendants = nodes
    body.link_chars = body.link_tags = 0
    for node in descendants:
        node.is_furniture |= node.parent.is_furniture
        node.in_link |= node.parent.in_link or node.is_furniture
        node.link_chars, node.link_tags = node.own_chars * node.in_link, 0
    for node in reversed(descendants):
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags + (node.tag == "a")


def _is_boilerplate(
    node: _Node, attributes: dict[str, str | None], body: _Node
) -> bool:
    markers = {node.tag} & BOILERPLATE_TAGS
    if attributes:
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role")
        ).split():
            tokens = map(str.lower, _NAME_PART_PATTERN.findall(name))
            markers |= BOILERPLATE_KEYWORDS & {
                *takewhile(lambda token: token not in QUALIFIERS, tokens)
            }
    is_most_of_page = 2 * node.chars > body.chars
    if not markers or node.has_main:
        return False
    if node.has_headline:
        # Exempt an article's own header, and page wrappers with names like "sidebar-left".
        return not (node.in_article or is_most_of_page)
    # Some sites wrap the entire page, including navigation, in a single form.
    return not (markers == {"form"} and node.has_furniture and is_most_of_page)


def _path_to_body(node: _Node) -> list[_Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _find_article_node(nodes: list[_Node]) -> _Node | None:
    """Find the smallest element with the headline and enough body text, preferring <article>."""
    headline = next(
        (n for n in nodes if n.tag == "h1" and n.chars > n.link_chars), None
    )
    if not headline:
        return None
    path = _path_to_body(headline)
    nearest_article = [node for node in path if node.tag == "article"][:1]
    min_chars = MIN_ARTICLE_HEADLINES * headline.chars
    return next(
        (
            node
            for node in nearest_article + path
            if node.chars - node.link_chars > min_chars
        ),
        None,
    )


def _find_densest_container(nodes: list[_Node]) -> _Node:
    """Return the container with the largest density sum.

    A long comment thread can score higher than the article itself, so if an <article> element
    contains the headline and enough body text, the search is restricted to its subtree.
    """
    article = _find_article_node(nodes)
    subtree = {article if article and article.tag == "article" else nodes[0]}
    for node in nodes:
        if node.parent in subtree:
            subtree.add(node)
    containers = (
        node for node in nodes if node in subtree and node.tag in CONTAINER_TAGS
    )
    return max(containers, key=lambda node: node.density_sum)


def _select(nodes: list[_Node]) -> None:
    """Mark the elements whose text belongs to the article."""
    body, *descendants = nodes
    path = _path_to_body(_find_densest_container(nodes))
    densest = path[0]
    threshold = min(node.density for node in path)

    # The densest container may be one of several sections. The others branch off its path to the
    # nearest enclosing <article> or, failing that, the nearest element containing the headline.
    headline_container = next((node for node in path if node.has_headline), body)
    scope_root = next(
        (node for node in path if node.tag == "article"), headline_container
    )
    ancestors = set(path[1 : path.index(scope_root) + 1])
    content_root = scope_root if scope_root.tag == "article" else densest
    content_root.kept, nodes_in_scope = not content_root.is_furniture, {scope_root}

    def is_major_section(node: _Node) -> bool:
        return (
            node.density >= threshold
            and node.density_sum >= MIN_PART_SHARE * densest.density_sum
        )

    # If the headline is in the first of several matching siblings, include the later ones too.
    for node in (
        nodes[nodes.index(scope_root) + 1 :]
        if scope_root.tag in ("div", "section")
        else ()
    ):
        is_matching_sibling = (node.parent, node.tag, node.classes) == (
            scope_root.parent,
            scope_root.tag,
            scope_root.classes,
        )
        if is_matching_sibling and is_major_section(node) and not node.is_furniture:
            node.kept = True
            nodes_in_scope.add(node)

    def is_article_content(node: _Node) -> bool:
        if node.parent.kept or (
            node.parent in ancestors and node.tag not in LAYOUT_TAGS
        ):
            # Inside an article, a single link is more likely a citation than navigation.
            has_many_links = node.link_tags > (0 if scope_root is body else 1)
            is_link_list = has_many_links and 3 * node.link_chars > 2 * node.chars
            return node.density >= threshold or not (
                is_link_list and node.tag in CONTAINER_TAGS
            )
        if node.parent in ancestors:
            return is_major_section(node)
        return node.tag == "h1" and not node.link_chars

    for node in descendants:
        if node.parent in nodes_in_scope:
            nodes_in_scope.add(node)
            if node in ancestors:
                node.kept = node.parent.kept
            elif node is not content_root:
                is_link_outside_content = node.in_link and not node.parent.kept
                node.kept = (
                    not node.is_furniture
                    and not is_link_outside_content
                    and is_article_content(node)
                )
