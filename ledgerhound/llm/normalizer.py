"""SentencePiece normalisation with byte-level alignment to the original text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerhound.llm.batches import lengths_to_offsets, concat_ranges

# U+2581, the SentencePiece whitespace marker.
SPACE_MARK = "▁"

# Protobuf field numbers for the model's normaliser spec and its four settings.
_NORMALIZER_FIELD = 3
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5

_SPACE = ord(" ")


@dataclass(frozen=True, eq=False)
class AlignedTexts:
    """Concatenated texts, with each byte mapped to the offset of its source character.

    ``offsets`` holds the text boundaries in ``data`` and ``sources``; ``ends`` holds each text's source end offset.
    """

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    ends: np.ndarray

    def resized(self, repeats: np.ndarray) -> tuple[AlignedTexts, np.ndarray]:
        """Return a copy to overwrite, with each byte repeated ``repeats`` times, and each byte's new position."""
        new_positions = lengths_to_offsets(repeats)
        return (
            AlignedTexts(
                self.data.repeat(repeats),
                new_positions[self.offsets],
                self.sources.repeat(repeats),
                self.ends,
            ),
            new_positions,
        )

    def starts_of(self, pattern: bytes) -> np.ndarray:
        """Return a mask of the positions where ``pattern``, a single encoded character, starts."""
        is_match = self.data == pattern[0]
        for shift in range(1, len(pattern)):
            is_match[:-shift] &= self.data[shift:] == pattern[shift]
        return is_match


@dataclass(frozen=True, eq=False)
class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie whose leaves point to null-terminated replacements."""

    units: np.ndarray
    replacements: np.ndarray

    @classmethod
    def parse(cls, compiled: bytes) -> CharacterMap:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        return cls(
            np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64),
            np.frombuffer(compiled[trie_end:], np.uint8),
        )

    def apply(self, texts: AlignedTexts) -> tuple[AlignedTexts, np.ndarray]:
        """Replace leftmost-longest matches, returning the rewritten texts and the source offsets of deletions."""
        if not len(self.units):
            return texts, texts.sources[:0]
        lengths, replacement_offsets = self._longest_prefixes(texts)
        starts = _select_leftmost_matches(lengths)
        replacement_offsets = replacement_offsets[starts]
        terminators = np.flatnonzero(self.replacements == 0)
        new_lengths = (
            terminators[np.searchsorted(terminators, replacement_offsets)]
            - replacement_offsets
        )
        repeats = np.ones(len(lengths), np.int64)
        repeats[concat_ranges(starts, lengths[starts])] = 0
        repeats[starts] = new_lengths
        rewritten, new_positions = texts.resized(repeats)
        rewritten.data[concat_ranges(new_positions[starts], new_lengths)] = (
            self.replacements[concat_ranges(replacement_offsets, new_lengths)]
        )
        return rewritten, texts.sources[starts[new_lengths == 0]]

    def _longest_prefixes(self, texts: AlignedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest prefix match at each position.

        The trie traversal is vectorised over all characters. Each unit stores its label in the low byte, a leaf
        flag in bit 8, and the offset to its children in the higher bits.
        """
        lengths, replacement_offsets = np.zeros((2, len(texts.data)), np.int64)
        starts = np.flatnonzero(_is_character_start(texts.data))
        text_ends = texts.offsets[1:].repeat(np.diff(texts.offsets))[starts]
        nodes = np.full(len(starts), _child_offset(self.units[0]))
        length = 0
        while len(starts):
            labels = texts.data[starts + length]
            length += 1
            units = self.units[nodes ^ labels]
            nodes = nodes ^ labels ^ _child_offset(units)
            is_match = (units & 0x800000FF) == labels
            has_leaf = is_match & ((units & 0x100) > 0)
            lengths[starts[has_leaf]], replacement_offsets[starts[has_leaf]] = (
                length,
                self.units[nodes[has_leaf]] & 0x7FFFFFFF,
            )
            is_active = is_match & (starts + length < text_ends)
            starts = starts[is_active]
            text_ends = text_ends[is_active]
            nodes = nodes[is_active]
        return lengths, replacement_offsets


@dataclass(frozen=True)
class Normalizer:
    """Applies the normalisation rules defined by a SentencePiece model."""

    character_map: CharacterMap
    add_prefix: bool
    squeeze_spaces: bool
    space: bytes

    @classmethod
    def of_model(cls, model: bytes) -> Normalizer:
        settings = dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in _fields(model)
                    if field_number == _NORMALIZER_FIELD
                )
            )
        )
        return cls(
            CharacterMap.parse(settings.get(_CHARACTER_MAP, b"")),
            bool(settings.get(_ADD_PREFIX, True)),
            bool(settings.get(_SQUEEZE_SPACES, True)),
            (SPACE_MARK if settings.get(_MARK_SPACES, True) else " ").encode(),
        )

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        """Normalise concatenated texts, which must be valid UTF-8."""
        character_starts = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * _is_character_start(data)
        )
        ends = offsets[1:].astype(np.int32)
        texts, deletions = self.character_map.apply(
            AlignedTexts(data, offsets, character_starts, ends)
        )
        if self.squeeze_spaces:
            texts = _collapse_spaces(texts)
        if self.add_prefix:
            first_deletions = np.append(deletions, ends[-1:])[
                np.searchsorted(deletions, offsets[:-1])
            ]
            texts = _add_dummy_prefix(
                texts,
                np.diff(texts.offsets if self.squeeze_spaces else offsets) > 0,
                first_deletions,
            )
        texts = _escape_spaces(texts, self.space)
        return (
            _strip_trailing_spaces(texts, self.space) if self.squeeze_spaces else texts
        )


def disable_normalization(model: bytes) -> bytes:
    """Return the model with normalisation disabled. In protobuf, an appended field overrides its earlier value."""
    settings = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALIZER_FIELD << 3 | 2, len(settings)]) + settings


def _is_character_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _child_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _select_leftmost_matches(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of non-overlapping matches, selected greedily from left to right."""
    starts = np.flatnonzero(lengths)
    selected, last_end = [], 0
    for start, end in zip(
        starts.tolist(), (starts + lengths[starts]).tolist(), strict=True
    ):
        if start >= last_end:
            selected.append(start)
            last_end = end
    return np.array(selected, np.int64)


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    is_space = texts.data == _SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[texts.offsets] = True
    return texts.resized(~(is_space & follows_space[:-1]))[0]


def _add_dummy_prefix(
    texts: AlignedTexts, needs_prefix: np.ndarray, first_deletions: np.ndarray
) -> AlignedTexts:
    """Prepend a space whose source span covers any characters deleted before the text's first byte."""
    starts = texts.offsets[:-1][needs_prefix]
    prefix_sources = np.minimum(
        np.append(texts.sources, texts.ends[-1:])[starts], first_deletions[needs_prefix]
    )
    data = np.insert(texts.data, starts, _SPACE)
    sources = np.insert(texts.sources, starts, prefix_sources)
    return AlignedTexts(
        data, texts.offsets + lengths_to_offsets(needs_prefix), sources, texts.ends
    )


def _escape_spaces(texts: AlignedTexts, space: bytes) -> AlignedTexts:
    space_positions = np.flatnonzero(texts.data == _SPACE)
    repeats = np.ones(len(texts.data), np.int64)
    repeats[space_positions] = len(space)
    escaped, new_positions = texts.resized(repeats)
    escaped.data[new_positions[space_positions, None] + np.arange(len(space))] = list(
        space
    )
    return escaped


def _strip_trailing_spaces(texts: AlignedTexts, space: bytes) -> AlignedTexts:
    is_non_space = _is_character_start(texts.data) & ~texts.starts_of(space)
    non_spaces_before = lengths_to_offsets(is_non_space)
    is_trailing = texts.starts_of(space) & (
        non_spaces_before[:-1]
        == non_spaces_before[texts.offsets[1:]].repeat(np.diff(texts.offsets))
    )
    trailing = np.flatnonzero(is_trailing)
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[trailing[:, None] + np.arange(len(space))] = False
    ends = texts.ends.copy()
    np.minimum.at(
        ends,
        np.searchsorted(texts.offsets, trailing, side="right") - 1,
        texts.sources[trailing],
    )
    return AlignedTexts(texts.data, texts.offsets, texts.sources, ends).resized(
        keep_mask
    )[0]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
