"""A lenient HTML parser that builds a tree of visible text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Tags grouped by parsing behaviour.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript template iframe".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_WIDGET_TAGS = frozenset("audio button canvas object select svg video".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
# Elements with optional end tags, mapped to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

# Tags and id, class or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = (
    frozenset("aside dialog footer form header menu nav".split()) | _WIDGET_TAGS
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Exact ids and class names that override the boilerplate keywords, as in "post comments-open".
_ARTICLE_NAMES = frozenset("article entry main post story".split())

# Matches a comment, declaration or tag. For tags, captures the closing slash, name and attributes.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|"
    r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_ID_PATTERN = re.compile(r"[a-fA-F]*\d[a-fA-F\d]{5,}")

# Deeper elements are flattened to this depth, as in browsers. This bounds the recursion depth of tree traversals.
MAX_DEPTH = 64

TEXT_LABEL = "#text"


class Node:
    """A block element, or a block of ``text`` with ``linked`` characters inside links.

    ``label`` is the tag followed by the words in its id, class and role. ``furniture`` is true if these mark the
    node as boilerplate.
    """

    def __init__(
        self,
        tag: str,
        label: str,
        is_boilerplate: bool = False,
        text: str = "",
        linked: int = 0,
    ):
        self.tag = tag
        self.label = label
        self.furniture = is_boilerplate
        self.text = text
        self.linked = linked
        self.children: list[Node] = []

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse_html(html: str) -> Node:
    """Parse HTML into a tree, decoding character references and collapsing whitespace within each block."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, position)
            position = end_tag.end() if end_tag else len(html)
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.open_elements[0]


class _TreeBuilder:
    def __init__(self):
        self.open_elements = [Node("body", "body")]
        self._open_tags: dict[str, int] = {}
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        # Stack of open inline boilerplate tags, such as buttons. Their text is skipped without ending the block.
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            self._parts.append(unescape(text))
            self._linked += len(self._parts[-1].strip()) if self._in_link else 0

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._attach(
                Node(
                    TEXT_LABEL,
                    TEXT_LABEL,
                    text=text,
                    linked=min(self._linked, len(text)),
                )
            )
        self._parts, self._linked, self._muted_by = [], 0, []

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or tag in _RAW_TEXT_TAGS:
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        words = (
            sorted(
                {
                    word.lower()
                    for word in _NAME_WORD_PATTERN.findall(
                        _GENERATED_ID_PATTERN.sub(" ", names)
                    )
                }
            )
            if names
            else []
        )
        has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(
            words
        ) and _ARTICLE_NAMES.isdisjoint(names.split())
        is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS or has_boilerplate_name
        if (
            tag in _INLINE_TAGS
            or tag in _WIDGET_TAGS
            or self._muted_by
            and self._muted_by[0] in _WIDGET_TAGS
        ):
            self._in_link |= tag == "a"
            if (
                tag == self._muted_by[0] if self._muted_by else is_boilerplate
            ) and not attributes.endswith("/"):
                self._muted_by.append(tag)
            return
        self.end_block()
        while (
            current_tag := self.open_elements[-1].tag
        ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(current_tag, ()):
            self._pop()
        element = Node(tag, " ".join([tag, *words]), is_boilerplate)
        if not is_hidden:
            self._attach(element)
        self.open_elements.append(element)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in self._muted_by:
            self._muted_by.pop()
        elif self._open_tags.get(tag):
            self.end_block()
            while self._pop() != tag:
                continue
        elif tag == "p":
            self.end_block()

    def _pop(self) -> str:
        tag = self.open_elements.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _attach(self, node: Node) -> None:
        if len(self.open_elements) > MAX_DEPTH:
            node.furniture |= self.open_elements[-1].furniture
        self.open_elements[min(len(self.open_elements), MAX_DEPTH) - 1].children.append(
            node
        )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's id, classes and role as a space-separated string, and whether the element is hidden."""
    names, is_hidden = [], False
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("id", "class", "role"):
            names.append(value.strip("\"'"))
        is_hidden |= (
            attribute == "hidden"
            or attribute == "style"
            and "display:none" in value.lower().replace(" ", "")
        )
    return " ".join(names), is_hidden
