"""Build a site's wrapper by aligning and merging its page trees with simple tree matching.

The algorithm is from Yang, "Identifying Syntactic Differences Between Two Programs" (1991). A single page is itself
a wrapper and any two wrappers can be merged, so a site's pages can be aggregated across any number of tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b
from heapq import nlargest

from refrain.llm.web.dom import Node

# Each template node retains its most frequent children and texts, which include any that occur on most pages.
_MAX_CHILDREN, _MAX_TEXTS = 64, 64
# Minimum share of pages and number of distinct articles for a text at a given position to count as template.
TEMPLATE_SHARE, TEMPLATE_ARTICLES = 0.6, 3

Matching = list[tuple[int, int, "Matching"]]


class TemplateNode:
    """DOM nodes aligned across pages. Consecutive leaf siblings with the same label are collapsed into one node.

    ``texts`` maps the digest of each text at this position to its page count and a few of those pages' article digests.
    """

    def __init__(
        self,
        label: str,
        pages: int,
        texts: dict[str, tuple[int, list[str]]],
        children: list[TemplateNode],
    ):
        self.label = label
        self.pages = pages
        self.texts = texts
        self.children = children
        self.nodes: list[tuple[str, Node]] = []

    @classmethod
    def of_page(cls, node: Node, article_digest: str) -> TemplateNode:
        """Build a wrapper for a single page. Pages with the same article share an ``article_digest``."""
        wrapper = cls(node.label, 1, {}, [])
        if all(child.text for child in node.children):
            wrapper.nodes = [
                (digest(block.text), block)
                for block in node.children or [node]
                if block.text
            ]
            wrapper.texts = {
                text_digest: (1, [article_digest]) for text_digest, _ in wrapper.nodes
            }
            return wrapper
        for child in (cls.of_page(child, article_digest) for child in node.children):
            previous = wrapper.children[-1] if wrapper.children else None
            if (
                previous
                and previous.label == child.label
                and not previous.children
                and not child.children
            ):
                previous.texts |= child.texts
                previous.nodes += child.nodes
            else:
                wrapper.children.append(child)
        return wrapper

    def absorb(self, other: TemplateNode) -> None:
        """Merge another wrapper of the same site into this one."""
        self._absorb(other, _match_trees(self, other)[1])

    def _absorb(self, other: TemplateNode, matching: Matching) -> None:
        self.pages += other.pages
        for text_digest, (pages, articles) in other.texts.items():
            if existing := self.texts.get(text_digest):
                pages = existing[0] + pages
                articles = sorted({*existing[1], *articles})[:TEMPLATE_ARTICLES]
            self.texts[text_digest] = pages, articles
        if len(self.texts) > 4 * _MAX_TEXTS:
            self.texts = dict(
                nlargest(_MAX_TEXTS, self.texts.items(), key=lambda item: item[1][0])
            )

        merged, left_start, right_start = [], 0, 0
        for i, j, child_matching in matching:
            self.children[i]._absorb(other.children[j], child_matching)
            merged += [
                *self.children[left_start:i],
                *other.children[right_start:j],
                self.children[i],
            ]
            left_start, right_start = i + 1, j + 1
        self.children = [
            *merged,
            *self.children[left_start:],
            *other.children[right_start:],
        ]
        if len(self.children) > 2 * _MAX_CHILDREN:
            most_frequent = set(
                nlargest(_MAX_CHILDREN, self.children, key=lambda child: child.pages)
            )
            self.children = [child for child in self.children if child in most_frequent]

    def keep_template(self, site_page_count: int) -> None:
        """Prune variable texts and rare children in place, leaving only the template."""
        self.texts = {
            text_digest: (pages, [])
            for text_digest, (pages, articles) in self.texts.items()
            if pages >= TEMPLATE_SHARE * site_page_count
            and len(articles) >= TEMPLATE_ARTICLES
        }
        self.children = [
            child for child in self.children if child.pages >= TEMPLATE_ARTICLES
        ]
        for child in self.children:
            child.keep_template(site_page_count)

    def template_nodes(self, page: TemplateNode) -> Iterator[Node]:
        """Yield the page's blocks that align with a node of this template and match one of its texts."""
        stack = [(self, page, _match_trees(self, page)[1])]
        while stack:
            template_node, page_node, matching = stack.pop()
            yield from (
                node
                for text_digest, node in page_node.nodes
                if text_digest in template_node.texts
            )
            stack += [
                (template_node.children[i], page_node.children[j], child_matching)
                for i, j, child_matching in matching
            ]

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda node: [node.label, node.pages, node.texts, node.children],
        )

    @classmethod
    def from_json(cls, text: str) -> TemplateNode:
        def build_node(
            label: str, pages: int, texts: dict, children: list
        ) -> TemplateNode:
            return cls(label, pages, texts, [build_node(*child) for child in children])

        return build_node(*json.loads(text))


def digest(text: str) -> str:
    """Return a 6-byte BLAKE2b hash of ``text`` as a hex string."""
    return blake2b(text.encode(errors="replace"), digest_size=6).hexdigest()


def _match_trees(left: TemplateNode, right: TemplateNode) -> tuple[int, Matching]:
    """Return the weight and pairs of the maximum-weight, order-preserving matching of children with equal labels.

    Uses simple tree matching. Each pair has weight 1, or 2 if it shares a text, plus that of its children's matching.
    """
    root_weight = 1 + (not left.texts.keys().isdisjoint(right.texts.keys()))
    if not left.children or not right.children:
        return root_weight, []
    # Each dynamic programming cell holds the best weight so far and its pairs as a linked list in reverse order.
    row = [(0, None)] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        prev_row, row = row, [(0, None)]
        for j, right_child in enumerate(right.children):
            best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            if left_child.label == right_child.label:
                weight, child_matching = _match_trees(left_child, right_child)
                if prev_row[j][0] + weight > best[0]:
                    best = prev_row[j][0] + weight, (
                        (i, j, child_matching),
                        prev_row[j][1],
                    )
            row.append(best)
    (weight, backpointer), matching = row[-1], []
    while backpointer:
        pair, backpointer = backpointer
        matching.append(pair)
    return root_weight + weight, matching[::-1]
