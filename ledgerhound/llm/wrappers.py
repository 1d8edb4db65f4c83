"""Wrapper induction: infer union-free regular expressions over well-nested token streams by pairwise alignment.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001). An expression is a sequence of elements, text slots
and groups, any of which may be optional or repeated. On a mismatch, a recurring run becomes a repeated group,
and any other unmatched node becomes optional. Nodes with the same constant text are aligned first.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

# Non-element labels: the two slot types, a group, and an unordered group whose members are all optional.
TEXT, LINK_TEXT, GROUP, ANY_ORDER = "#text", "#link", "#group", "#any"

# Maximum number of nodes in a repeating unit.
_MAX_PERIOD = 4

# Longer runs without a constant are generalised to (a? b? c?)+, since their order is not informative.
_MAX_WIDTH = 48


@dataclass
class Node:
    """A node in an expression tree. ``filling`` holds caller-defined slot annotations, concatenated on merge.

    ``constant`` identifies text that the slot shares with most other samples. Constant slots are never reordered.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    filling: list = field(default_factory=list)
    constant: int | None = None

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def slots(self) -> list[Node]:
        return [node for node in self.walk() if node.label in (TEXT, LINK_TEXT)]

    def members(self) -> list[Node]:
        """Return the children, with groups recursively flattened."""
        return [
            member
            for child in self.children
            for member in (child.members() if _is_group(child) else [child])
        ]

    def to_json(self) -> str:
        def serialize(node: Node) -> list:
            children = list(map(serialize, node.children))
            return [
                node.label,
                children,
                int(node.optional),
                int(node.repeated),
                node.filling,
                node.constant,
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Node:
        def build(
            label: str,
            children: list,
            optional: int,
            repeated: int,
            filling: list,
            constant: int | None,
        ) -> Node:
            return cls(
                label,
                [build(*child) for child in children],
                bool(optional),
                bool(repeated),
                filling,
                constant,
            )

        return build(*json.loads(text))

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        body = (
            f"({inner})"
            if _is_group(self)
            else f"<{self.label}>{inner}</>" if self.children else self.label
        )
        return body + (
            "*"
            if self.optional and self.repeated
            else "?" * self.optional + "+" * self.repeated
        )


def fold_repeats(node: Node) -> None:
    """Convert a page tree to an expression by collapsing adjacent runs of the same structure into repeated groups."""
    for child in node.children:
        fold_repeats(child)
    for period in range(1, _MAX_PERIOD + 1):
        if len(node.children) < 2 * period:
            return
        node.children = _fold_tandem_repeats(node.children, period)


def generalise_long_runs(node: Node) -> None:
    """Replace each long run that has no constant with an unordered group, to keep alignment cheap."""
    for child in node.children:
        generalise_long_runs(child)
    _generalise_child_order(node, _MAX_WIDTH)


def merge_into_wrapper(wrapper: Node, sample: Node, grow: bool = True) -> None:
    """Generalise ``wrapper`` in place to match everything ``sample`` matches. Mutates ``sample``, so do not reuse it.

    If ``grow`` is False, unmatched sample nodes are dropped instead of being added to the wrapper.
    """
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.filling += sample.filling
    if wrapper.constant is None:
        wrapper.constant = sample.constant
    if _labels(wrapper.children) == _labels(sample.children):
        for wrapper_node, sample_node in zip(
            wrapper.children, sample.children, strict=True
        ):
            merge_into_wrapper(wrapper_node, sample_node, grow)
        return

    if ANY_ORDER in _labels(wrapper.children + sample.children):
        _generalise_child_order(wrapper)
        _generalise_child_order(sample)
    if not _is_group(wrapper):
        _wrap_matching_groups(sample, of=wrapper)
        _wrap_matching_groups(wrapper, of=sample)
    merged = []
    for wrapper_node, sample_node in _align(
        wrapper.children, sample.children, (_anchor_key, _structure_key, _name_key)
    ):
        if wrapper_node and sample_node:
            merge_into_wrapper(wrapper_node, sample_node, grow)
        else:
            (wrapper_node or sample_node).optional = True
        if wrapper_node or grow:
            merged.append(wrapper_node or sample_node)
    wrapper.children = merged
    _generalise_child_order(wrapper, _MAX_WIDTH)


def _is_group(node: Node) -> bool:
    return node.label in (GROUP, ANY_ORDER)


def _labels(nodes: Sequence[Node]) -> list[str]:
    return [node.label for node in nodes]


def _name_key(node: Node) -> Hashable:
    return (GROUP, _name_key(node.children[0])) if node.label == GROUP else node.label


def _collect_constants(*nodes: Node) -> frozenset[int]:
    return frozenset(
        node.constant
        for root in nodes
        for node in root.walk()
        if node.constant is not None
    )


def _anchor_key(node: Node) -> Hashable:
    """Return a key that matches only nodes with the same name and the same non-empty set of constants."""
    return (_name_key(node), _collect_constants(node) or id(node))


def _structure_key(node: Node) -> Hashable:
    """Return a key for the node's structure, ignoring the order and repetition of its members."""
    return (
        (node.label, frozenset(map(_structure_key, node.members())))
        if node.children
        else node.label
    )


def _fold_tandem_repeats(nodes: list[Node], period: int) -> list[Node]:
    structure_keys = list(map(_structure_key, nodes))
    folded, start = [], 0
    while start < len(nodes):
        end = start + period
        while (
            structure_keys[end : end + period] == structure_keys[start : start + period]
        ):
            end += period
        if end == start + period:
            folded.append(nodes[start])
            start += 1
            continue
        repeat_unit = nodes[start : start + period]
        for i, node in enumerate(nodes[start + period : end]):
            merge_into_wrapper(repeat_unit[i % period], node)
        folded.append(repeat_unit[0] if period == 1 else Node(GROUP, repeat_unit))
        folded[-1].repeated = True
        start = end
    return folded


def _wrap_matching_groups(node: Node, of: Node) -> None:
    """Group each run of ``node``'s children that matches a single occurrence of a repeated group in ``of``."""
    ungrouped_constants = _collect_constants(
        *[child for child in of.children if child.label != GROUP]
    )
    for group_labels in [
        _labels(child.children) for child in of.children if child.label == GROUP
    ]:
        for start in range(len(node.children)):
            run = node.children[start : start + len(group_labels)]
            if _labels(run) == group_labels and ungrouped_constants.isdisjoint(
                _collect_constants(*run)
            ):
                node.children[start : start + len(group_labels)] = [Node(GROUP, run)]


def _generalise_child_order(node: Node, max_run_length: int = 0) -> None:
    """Replace each constant-free run of more than ``max_run_length`` children with an unordered group."""
    if _is_group(node) or len(node.children) <= max_run_length:
        return
    children = []
    for has_constant, members in groupby(
        node.children, lambda child: bool(_collect_constants(child))
    ):
        run = list(members)
        children += (
            run
            if has_constant or len(run) <= max_run_length
            else [_build_unordered_group(run)]
        )
    node.children = children


def _build_unordered_group(run: list[Node]) -> Node:
    by_label: dict[str, Node] = {}
    for member in Node(GROUP, run).members():
        member.optional = True
        if by_label.setdefault(member.label, member) is not member:
            merge_into_wrapper(by_label[member.label], member)
    return Node(
        ANY_ORDER, [by_label[label] for label in sorted(by_label)], repeated=True
    )


def _align(
    left: list[Node], right: list[Node], key_funcs: Sequence[Callable[[Node], Hashable]]
) -> Iterator[tuple[Node | None, Node | None]]:
    """Align two sequences on the first key function, then recursively align the gaps on the remaining ones."""
    if not (key_funcs and left and right):
        yield from ((node, None) for node in left)
        yield from ((None, node) for node in right)
        return
    matcher = SequenceMatcher(
        None,
        list(map(key_funcs[0], left)),
        list(map(key_funcs[0], right)),
        autojunk=False,
    )
    for tag, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        runs = left[left_start:left_end], right[right_start:right_end]
        yield from (
            zip(*runs, strict=True) if tag == "equal" else _align(*runs, key_funcs[1:])
        )
