"""Identify the article slots in a page's expression, using slot statistics from the host's pages."""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

from ledgerhound.llm.html_tokens import HEADING_TAGS, is_boilerplate, tag_of
from ledgerhound.llm.wrappers import LINK_TEXT, TEXT, Node

# Minimum number of pages a text must appear on to count as template text.
MIN_TEMPLATE_PAGES = 3

# Loose text is dropped only if the article makes up at least this share of the article and loose text combined.
DOMINANT_SHARE = 0.6

# Tags that hold article prose rather than the surrounding layout.
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}

# Lists and tables. Inside an article, those that also contain plain text are not menus, so their links are kept.
_COLLECTION_TAGS = frozenset({"ul", "ol", "dl", "table"})


class Role(IntEnum):
    """Slot classification. ``LOOSE`` is text in plain layout elements, outside the element containing all the prose."""

    CUT = 0
    LOOSE = 1
    ARTICLE = 2


class Evidence(NamedTuple):
    """Statistics for a slot across the pages that populate it. Equal min and max hashes mean the text is constant."""

    pages: int
    chars: int
    lowest_text: int
    highest_text: int
    lowest_page: int
    highest_page: int

    def is_template(self, host_pages: int) -> bool:
        """Return whether at least half of the host's pages share this slot's text without all being duplicates."""
        is_constant = (
            self.lowest_text == self.highest_text
            and self.lowest_page != self.highest_page
        )
        return is_constant and self.pages >= max(MIN_TEMPLATE_PAGES, host_pages / 2)


def assign_slot_roles(
    shape: Node, chars: Sequence[float], is_template: Sequence[bool]
) -> list[Role]:
    """Assign a role to each slot of a page's expression, given its average length and whether it is template text.

    Boilerplate, template text and link lists are pruned. The article is then the ``<article>`` or ``<main>``
    element, or else the smallest region containing the title and all the prose. If no text varies, the constant
    text is classified instead.
    """
    for index, slot in enumerate(shape.slots()):
        slot.filling = [index]
    non_template_chars = [
        0 if is_constant else length
        for length, is_constant in zip(chars, is_template, strict=True)
    ]
    roles = _Layout(shape, non_template_chars).roles() or _Layout(shape, chars).roles()
    return [roles.get(index, Role.CUT) for index in range(len(chars))]


class _Layout:
    def __init__(self, shape: Node, chars: Sequence[float]) -> None:
        self._shape = shape
        self._chars = chars
        self._page_weight = self._weight(shape)

    def roles(self) -> dict[int, Role]:
        content = self._pruned(self._shape, in_article=False)
        semantic_region = self._declared(content, "article") or self._declared(
            content, "main"
        )
        region = semantic_region or _narrow_region(content)
        titles = (
            [] if _find_by_tags(region, "h1") else _find_by_tags(content, "h1")[-1:]
        )
        loose_roles = (
            {}
            if semantic_region
            else {slot.filling[0]: Role.LOOSE for slot in content.slots()}
        )
        return loose_roles | {
            slot.filling[0]: Role.ARTICLE
            for node in (*titles, region)
            for slot in node.slots()
        }

    def _weight(self, node: Node) -> float:
        return sum(
            self._chars[slot.filling[0]] for slot in node.slots() if slot.label == TEXT
        )

    def _pruned(self, node: Node, in_article: bool, keep_links: bool = False) -> Node:
        tag = tag_of(node.label)
        in_article = in_article or tag in ("article", "main")
        if tag in _COLLECTION_TAGS:
            keep_links = in_article and self._weight(node) > 0
        content_nodes = []
        for member in node.members():
            if not member.children:
                has_content = self._chars[member.filling[0]] > 0 or (
                    in_article and tag == "h1"
                )
                if has_content and (
                    member.label != LINK_TEXT or tag in _PROSE_TAGS or keep_links
                ):
                    content_nodes.append(member)
            elif not is_boilerplate(member.label) or self._wraps_content(member):
                if (subtree := self._pruned(member, in_article, keep_links)).children:
                    content_nodes.append(subtree)
            elif in_article and "header" in member.label.split("."):
                content_nodes += [
                    heading
                    for heading in member.walk()
                    if tag_of(heading.label) in HEADING_TAGS
                ]
        return Node(node.label, content_nodes, repeated=node.repeated)

    def _wraps_content(self, node: Node) -> bool:
        """Return whether apparent boilerplate, such as a form or a "sidebar-left", wraps the main content."""
        if tag_of(node.label) in ("header", "footer", "nav", "aside"):
            return False
        has_title = bool(_find_by_tags(node, "h1"))
        has_article = has_title and (
            _find_by_tags(node, "article") or 2 * self._weight(node) > self._page_weight
        )
        return bool(has_article or _find_by_tags(node, "main"))

    def _declared(self, content: Node, tag: str) -> Node | None:
        """Return the element with this tag that contains the title, or else at least a quarter of the text."""
        candidates = [
            (bool(_find_by_tags(node, "h1")), self._weight(node), node)
            for node in _find_by_tags(content, tag)
        ]
        has_title, weight, node = max(
            candidates, key=lambda entry: entry[:2], default=(False, 0, None)
        )
        return node if has_title or 4 * weight >= self._weight(content) else None


def _narrow_region(region: Node) -> Node:
    """Narrow a region to the smallest layout element with all its prose, provided it has a heading and body text."""
    while (
        len(
            candidates := [
                child
                for child in region.children
                if _find_by_tags(child, *_PROSE_TAGS, *_COLLECTION_TAGS)
            ]
        )
        == 1
    ):
        (candidate,) = candidates
        heading_slots = sum(
            len(heading.slots()) for heading in _find_by_tags(candidate, *HEADING_TAGS)
        )
        if (
            candidate.repeated
            or tag_of(candidate.label) in _PROSE_TAGS
            or not 0 < heading_slots < len(candidate.slots())
        ):
            break
        region = candidate
    return region


def _find_by_tags(node: Node, *tags: str) -> list[Node]:
    return [
        descendant for descendant in node.walk() if tag_of(descendant.label) in tags
    ]
