"""Word shingling and SetSketch similarity estimation (Ertl, "SetSketch", 2021).

Each set element generates exponentially spaced points assigned to random registers, and each register stores the
quantised negative logarithm of its minimum point. The sketch of a union is the element-wise maximum of the input
sketches. The probability that two sets have the same value in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash

from ledgerhound.llm.batches import (
    split_lowercase_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

REGISTERS = 256

# With this base and rate, one byte per register covers cardinalities from one to a billion.
_BASE = 1.125
_RATE = 20.0

# Standard deviations required to reject a pair. The false negative rate at the threshold is about 1 in 10 ** 7.
_DEVIATIONS = 5.2

_LIKELIHOOD_GRID = np.linspace(0, 1, 65)
_PAIR_BATCH_SIZE = 4096

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    words, offsets = split_lowercase_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    lengths = np.diff(offsets)
    # Zero-pad each text so that a short one still fills a shingle.
    starts = offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes[encoded.indices.to_numpy()]
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN + padded[shift : shift + len(rolling_hashes)]
        )
    shingles = _mix_bits(rolling_hashes)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return [
        _sorted_distinct(shingles[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]


def compute_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return one sketch row of ``REGISTERS`` bytes per set. An empty set produces all zeros."""
    elements = np.concatenate(sets)
    set_ids = offsets_to_segment_ids(lengths_to_offsets([len(s) for s in sets]))
    minima = np.full((len(sets), REGISTERS), np.inf)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        # Use a fixed draw schedule so that an element's points are summed identically in every set.
        draws = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        bits = _mix_bits(draws[:, None] * _GOLDEN + elements).view(np.int64)
        points = last_points - np.log(
            (bits >> 12) * 2.0**-52 + (0.5 + 2.0**-53)
        ).cumsum(axis=0)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * REGISTERS + (bits & (REGISTERS - 1))).ravel(),
            points.ravel(),
        )
        # Points increase monotonically, so drop an element once it exceeds all of its set's register minima.
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_draws += len(draws)
    return (
        np.floor(1 - np.log(minima / (_RATE * REGISTERS)) / math.log(_BASE))
        .clip(0, 255)
        .astype(np.uint8)
    )


def filter_candidate_pairs(
    registers: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that may meet the similarity threshold, and their maximum-likelihood estimates.

    Bounds on the set sizes and the number of equal registers prune most pairs before the likelihood-ratio test.
    """
    candidates, estimates = [pairs[:0]], [np.empty(0)]
    min_equal = REGISTERS * threshold - _DEVIATIONS * math.sqrt(REGISTERS) / 2
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        batch = pairs[start : start + _PAIR_BATCH_SIZE]
        left = registers[batch[:, 0]]
        right = registers[batch[:, 1]]
        equal = np.count_nonzero(left == right, axis=1)
        pair_sizes = sizes[batch]
        max_jaccard = pair_sizes.min(axis=1) / pair_sizes.max(axis=1)
        is_candidate = (equal >= min_equal) & (max_jaccard >= threshold)
        if not is_candidate.any():
            continue
        greater = np.count_nonzero(left[is_candidate] > right[is_candidate], axis=1)
        grid = np.column_stack(
            [
                max_jaccard[is_candidate, None] * _LIKELIHOOD_GRID,
                np.full(len(greater), threshold),
            ]
        )
        size_fraction = pair_sizes[is_candidate, 0] / pair_sizes[is_candidate].sum(
            axis=1
        )
        log_likelihoods = _log_likelihoods(
            greater[:, None], equal[is_candidate, None], size_fraction[:, None], grid
        )
        constrained_max = log_likelihoods.max(
            axis=1, where=grid >= threshold, initial=-np.inf
        )
        passes_test = (
            log_likelihoods.max(axis=1) - constrained_max <= _DEVIATIONS**2 / 2
        )
        candidates.append(batch[is_candidate][passes_test])
        estimates.append(
            grid[np.arange(len(grid)), log_likelihoods.argmax(axis=1)][passes_test]
        )
    return np.concatenate(candidates), np.concatenate(estimates)


def _log_likelihoods(
    greater: np.ndarray, equal: np.ndarray, fraction: np.ndarray, jaccard: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of each Jaccard similarity given the register comparison counts.

    ``greater`` and ``equal`` count the registers where the left sketch is greater than or equal to the right,
    respectively. ``fraction`` is the left set's size divided by the sum of both sizes.
    """

    def prob_greater(size_fraction: np.ndarray) -> np.ndarray:
        exclusive_fraction = np.maximum(
            size_fraction - (1 - size_fraction) * jaccard, 1e-12
        )
        return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(_BASE)

    p_gt = prob_greater(fraction)
    p_lt = prob_greater(1 - fraction)
    return (
        greater * np.log(p_gt)
        + (REGISTERS - greater - equal) * np.log(p_lt)
        + equal * np.log1p(-p_gt - p_lt)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
