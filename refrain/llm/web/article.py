"""Extract a page's article text from its non-template blocks."""

from __future__ import annotations

from collections.abc import Container

from refrain.llm.web.dom import Node

_LINK_CONTAINER_TAGS = frozenset("div ol section table ul".split())
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_PAGE_HEADER_NAMES = frozenset("banner header masthead".split())

# Threshold for both the share of link text that marks a menu and the share of prose that marks the article container.
_DOMINANT_SHARE = 0.8


def extract_article_blocks(tree: Node, template: Container[Node] = ()) -> list[str]:
    """Return the article's text blocks in document order.

    The article is the ``main`` or ``article`` element with the most prose. If there is none, fall back to the
    deepest container that holds nearly all the prose and has no sibling title or paragraph. An ``article`` element
    that is mostly template indicates near-duplicate pages across the site, so it is kept in full.
    """
    article_path = _find_article_path(tree)
    region, is_declared = _find_declared_article(_Content(tree, (), article_path))
    if template:
        non_template = _Content(region.node, template, article_path)
        if (
            not is_declared
            or region.node.tag == "main"
            or 2 * non_template.prose > region.prose
        ):
            region = non_template
    while not is_declared and region.children:
        largest = max(region.children, key=lambda child: child.prose)
        sibling_tags = {
            child.node.tag for child in region.children if child is not largest
        }
        is_dominant = (
            largest.node.tag in _CONTAINER_TAGS
            and largest.prose >= _DOMINANT_SHARE * region.prose
        )
        if not is_dominant or sibling_tags & {"h1", "p"}:
            break
        region = largest
    return region.blocks()


def _find_declared_article(page: _Content) -> tuple[_Content, bool]:
    """Return ``(region, True)`` if the markup declares an article, otherwise ``(page, False)``."""
    region = page
    for tag in ("main", "article"):
        largest = max(
            region.outermost(tag), key=lambda candidate: candidate.prose, default=None
        )
        if largest and (
            region is page or largest.prose >= (1 - _DOMINANT_SHARE) * region.prose
        ):
            region = largest
    return region, region is not page


class _Content:
    """A subtree without template or boilerplate nodes. ``prose`` and ``linked`` count non-link and link characters."""

    def __init__(
        self,
        node: Node,
        template: Container[Node],
        article_path: set[Node],
        in_article: bool = False,
    ):
        self.node, self.children = node, []
        in_article |= node.tag in ("article", "main")
        for child in node.children:
            if not child.furniture or child in article_path:
                candidates = [child]
            else:
                # Keep the title from a header inside the article.
                is_article_header = in_article and "header" in child.label.split()
                candidates = (
                    [
                        descendant
                        for descendant in child.walk()
                        if descendant.tag == "h1"
                    ]
                    if is_article_header
                    else []
                )
            contents = (
                _Content(candidate, template, article_path, in_article)
                for candidate in candidates
                if candidate not in template
            )
            self.children += [
                content for content in contents if content.node.text or content.children
            ]
        self.prose = (
            len(node.text) - node.linked + sum(child.prose for child in self.children)
        )
        self.linked = node.linked + sum(child.linked for child in self.children)

    def outermost(self, tag: str) -> list[_Content]:
        return (
            [self]
            if self.node.tag == tag
            else [match for child in self.children for match in child.outermost(tag)]
        )

    def is_menu(self) -> bool:
        return (
            self.node.tag in _LINK_CONTAINER_TAGS
            and self.linked > _DOMINANT_SHARE * (self.linked + self.prose)
        )

    def blocks(self) -> list[str]:
        if self.node.text:
            return [self.node.text]
        return [
            block
            for child in self.children
            if not child.is_menu()
            for block in child.blocks()
        ]


def _find_article_path(tree: Node) -> set[Node]:
    """Return the article's container and its ancestors, or an empty set if there is no clear container.

    These nodes are never treated as boilerplate, e.g. a form wrapping the whole page or a "with-sidebar" layout.
    """
    parents = {child: node for node in tree.walk() for child in node.children}

    def get_path_to_root(node: Node) -> list[Node]:
        return [node, *get_path_to_root(parents[node])] if node in parents else [node]

    for main in (node for node in parents if node.tag == "main"):
        return set(get_path_to_root(main))
    title_paths = [get_path_to_root(node)[1:] for node in parents if node.tag == "h1"]
    for article in (
        node for ancestors in title_paths for node in ancestors if node.tag == "article"
    ):
        return set(get_path_to_root(article))
    for ancestors in title_paths:
        in_page_header = any(
            not _PAGE_HEADER_NAMES.isdisjoint(node.label.split()) for node in ancestors
        )
        if (
            not in_page_header
            and not ancestors[0].furniture
            and any(child.tag == "p" for child in ancestors[0].children)
        ):
            return set(ancestors)
    return set()
