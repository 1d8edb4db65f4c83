"""Parse raw HTML into well-nested block elements and text slots, repairing malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from ledgerhound.llm.wrappers import LINK_TEXT, TEXT, Node

# Inline elements do not break a text block. Void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header hidden "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Classes that describe an element's contents or an article's topic rather than the element's purpose.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without)[-_]\S+", re.IGNORECASE)
_TOPIC_CLASS = re.compile(r"\b(?:category|tag)-\S+", re.IGNORECASE)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
} | dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS)

# Beyond this depth, an element adds a level only if it has a content or boilerplate marker its ancestors lack.
_MAX_DEPTH = 48
_REGION_TAGS = frozenset({"article", "main"})
_CONTENT_TAGS = (
    _REGION_TAGS | HEADING_TAGS | {"p", "pre", "blockquote", "ul", "ol", "dl", "table"}
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Capture at most eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


def parse_page(html: str) -> tuple[Node, list[str]]:
    """Parse a page into a tree and an ordered list of text blocks. Each slot holds the index of its block.

    An element's label is its tag and the words in its class, id and role, joined by dots. Comments, scripts,
    styles and elements without text are dropped.
    """
    builder = _TreeBuilder()
    pos = 0
    for match in _MARKUP.finditer(html):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        _, is_end, tag, attributes = match.groups()
        if is_end:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[pos:])
    return builder.finish(), builder.blocks


def tag_of(label: str) -> str:
    """Return the tag name from an element's label."""
    return label.partition(".")[0]


def is_boilerplate(label: str) -> bool:
    """Return whether the label indicates a menu, header, footer, sidebar, notice, ad, form or user comment."""
    tag, *words = label.split(".")
    return tag in _BOILERPLATE_TAGS or (
        tag not in ("html", "body", "main") and not _BOILERPLATE_WORDS.isdisjoint(words)
    )


def _build_label(tag: str, attributes: str) -> str:
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        # Skip heading ids, which are usually generated from the heading text.
        if name in ("class", "role") or (name == "id" and tag not in HEADING_TAGS):
            cleaned_value = _MODIFIER_CLASS.sub(
                "", _TOPIC_CLASS.sub("", value) if tag == "article" else value
            )
            words.update(map(str.lower, _NAME_PART.findall(cleaned_value)))
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            words.add("hidden")
    return ".".join([tag, *sorted(words)])


def _label_markers(label: str) -> frozenset[str]:
    """Return the parts of a label that mark it as content or boilerplate."""
    tag, *words = label.split(".")
    boilerplate = (
        (_BOILERPLATE_TAGS & {tag}) | _BOILERPLATE_WORDS.intersection(words)
        if is_boilerplate(label)
        else set()
    )
    return (_CONTENT_TAGS & {tag}) | boilerplate


@dataclass
class _OpenElement:
    tag: str
    node: Node
    deep_marks: frozenset[str] = frozenset()
    # A collapsed element shares its parent's node and applies its label only to the text it directly contains.
    collapsed_label: str | None = None
    plain_namesakes: int = 0

    def deep_child(self, tag: str, label: str) -> _OpenElement:
        new_markers = _label_markers(label) - self.deep_marks
        if not new_markers:
            return _OpenElement(tag, self.node, self.deep_marks, label)
        # Reset boilerplate markers on entering an article: a false positive outside it may be real boilerplate inside.
        inherited_markers = (
            self.deep_marks & _CONTENT_TAGS
            if new_markers & _REGION_TAGS
            else self.deep_marks
        )
        return _OpenElement(tag, Node(label), inherited_markers | new_markers)


class _TreeBuilder:
    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._open = [_OpenElement("", Node("page"))]
        self._open_by_tag: dict[str, list[_OpenElement]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw: str) -> None:
        text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
        self._text.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag not in _INLINE_TAGS:
            self._end_block()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        if tag not in _INLINE_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        label = _build_label(tag, attributes) if attributes else tag
        if tag not in _INLINE_TAGS or is_boilerplate(label):
            self._end_block()
            at_max_depth = len(self._open) >= _MAX_DEPTH
            element = (
                self._open[-1].deep_child(tag, label)
                if at_max_depth
                else _OpenElement(tag, Node(label))
            )
            self._open.append(element)
            self._open_by_tag[tag].append(element)
        elif same_tag_ancestor := self._innermost(tag):
            same_tag_ancestor.plain_namesakes += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        element = self._innermost(tag)
        if tag not in _INLINE_TAGS:
            self._end_block()
        if element and element.plain_namesakes:
            element.plain_namesakes -= 1
        elif element:
            while self._close() is not element:
                pass

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0].node

    def _innermost(self, tag: str) -> _OpenElement | None:
        open_elements = self._open_by_tag.get(tag)
        return open_elements[-1] if open_elements else None

    def _close(self) -> _OpenElement:
        self._end_block()
        self._in_link = False
        element = self._open.pop()
        self._open_by_tag[element.tag].pop()
        if element.node.children and not element.collapsed_label:
            self._open[-1].node.children.append(element.node)
        return element

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            slot_label = LINK_TEXT if 2 * self._link_chars > len(text) else TEXT
            element = self._open[-1]
            slot = Node(slot_label, filling=[len(self.blocks)])
            element.node.children.append(
                Node(element.collapsed_label, [slot])
                if element.collapsed_label
                else slot
            )
            self.blocks.append(text)
        self._text, self._link_chars = [], 0
