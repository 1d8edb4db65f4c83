"""Language-agnostic character, word and line statistics, used as features by the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhound.llm.batches import (
    byte_view,
    split_lowercase_words,
    offsets_to_segment_ids,
    reduce_segments,
    flatten_non_empty,
)

# ASCII character classes, each reported as a fraction of the text's characters.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "white_space": string.whitespace,
    "full_stop": ".",
    "exclamation": "!?",
    "pause": ",;:",
    "quote_or_bracket": "\"'()-",
    "symbol": "#$%&*+=@^_`~",
    "markup": "/<>[\\]{|}",
}
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the statistics keyed by name, with one finite value per text. Ratios with a zero denominator are 0."""
    return (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return ``document_statistics`` as a feature matrix with one row per text."""
    return np.column_stack(list(document_statistics(texts).values())).astype(np.float32)


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = byte_view(texts)
    byte_counts = np.bincount(
        offsets_to_segment_ids(offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    # In UTF-8, every non-ASCII character has a leading byte of 0xC0 or higher.
    non_ascii_counts = byte_counts[:, 0xC0:].sum(axis=1)
    char_counts = byte_counts[:, :0x80].sum(axis=1) + non_ascii_counts
    byte_probs = _safe_divide(byte_counts, np.diff(offsets)[:, None])
    return {
        "characters": char_counts,
        "non_ascii_share": _safe_divide(non_ascii_counts, char_counts),
        "byte_entropy": -(
            byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))
        ).sum(axis=1),
    } | {
        f"{name}_share": _safe_divide(
            byte_counts[:, list(chars.encode())].sum(axis=1), char_counts
        )
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_lowercase_words(texts)
    lengths = pc.binary_length(words).to_numpy().astype(np.float64)
    codes = _encode_strings_per_text(words, offsets)
    frequencies, frequency_offsets = _frequencies(codes, len(texts))
    word_counts = np.diff(offsets)
    mean_length = _segment_mean(lengths, offsets)
    return {
        "words": word_counts,
        "mean_word_length": mean_length,
        "word_length_variance": _segment_mean(lengths**2, offsets) - mean_length**2,
        "short_word_share": _segment_mean(lengths <= _SHORT_WORD_BYTES, offsets),
        "long_word_share": _segment_mean(lengths >= _LONG_WORD_BYTES, offsets),
        "stutter_share": _segment_mean(np.diff(codes, prepend=-1) == 0, offsets),
        "distinct_word_share": _safe_divide(np.diff(frequency_offsets), word_counts),
        "single_use_word_share": _safe_divide(
            reduce_segments(frequencies == 1, frequency_offsets), word_counts
        ),
        "top_word_share": _safe_divide(
            reduce_segments(frequencies, frequency_offsets, np.maximum), word_counts
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, offsets = flatten_non_empty(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    lengths = pc.binary_length(lines).to_numpy()
    has_terminal_punctuation = (
        pc.binary_length(pc.ascii_rtrim(lines, '.!?"')).to_numpy() < lengths
    )
    _, frequency_offsets = _frequencies(
        _encode_strings_per_text(lines, offsets), len(texts)
    )
    return {
        "lines": np.diff(offsets),
        "mean_line_length": _segment_mean(lengths, offsets),
        "short_line_share": _segment_mean(lengths <= _SHORT_LINE_BYTES, offsets),
        "finished_line_share": _segment_mean(has_terminal_punctuation, offsets),
        "distinct_line_share": _safe_divide(
            np.diff(frequency_offsets), np.diff(offsets)
        ),
    }


def _encode_strings_per_text(strings: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode each distinct (text, string) pair as a unique integer, with the text index in the upper 32 bits."""
    return (
        offsets_to_segment_ids(offsets) << 32
        | strings.dictionary_encode().indices.to_numpy()
    )


def _frequencies(codes: np.ndarray, num_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of each distinct code and the per-text offsets into those counts."""
    unique_codes, counts = np.unique(codes, return_counts=True)
    return counts, np.searchsorted(unique_codes >> 32, np.arange(num_texts + 1))


def _segment_mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_divide(reduce_segments(values, offsets), np.diff(offsets))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
