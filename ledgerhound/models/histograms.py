"""Per-task gradient histograms for tree training. This module is pickled by value and shipped to executors.

Each gradient and Hessian pair is stored as one complex number, so a single addition accumulates both.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from ledgerhound.models.trees import SplitCandidates, pack_bits

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Filtering rows has its own cost, so it only pays off when at least this fraction is skipped.
_MIN_SKIP_FRACTION = 0.3

# With up to this many slot combinations, the histogram for one byte still fits in the CPU cache.
_MAX_COMBINATIONS = 64

# Approximate number of rows sampled to find the feature with the highest variance.
_SPREAD_ROWS = 1000


class FeaturePacking(NamedTuple):
    """Packs features with few bins into one-byte mixed-radix codes so they can be aggregated in a single pass.

    ``digits`` lists each byte's features as (feature, number of bins), most significant first.
    """

    cuts: SplitCandidates
    digits: list[list[tuple[int, int]]]
    sizes: list[int]

    @classmethod
    def of(cls, cuts: SplitCandidates) -> FeaturePacking:
        digits, sizes = [[]], [1]
        for feature, num_bins in sorted(
            enumerate((np.diff(cuts.starts) + 1).tolist()), key=lambda item: -item[1]
        ):
            byte = next(
                (byte for byte, size in enumerate(sizes) if size * num_bins <= 256),
                len(sizes),
            )
            if byte == len(sizes):
                digits.append([])
                sizes.append(1)
            digits[byte].append((feature, num_bins))
            sizes[byte] *= num_bins
        return cls(cuts, digits, sizes)

    def codes_of(self, matrix: np.ndarray) -> np.ndarray:
        """Encode a feature matrix as packed codes indexed by (byte, row)."""
        bins = self.cuts.bins_of(matrix)
        codes = np.zeros((len(self.sizes), len(matrix)), np.uint16)
        for byte, digits in enumerate(self.digits):
            for feature, num_bins in digits:
                codes[byte] = codes[byte] * num_bins + bins[:, feature]
        return codes.astype(np.uint8)

    def exceeding(self, codes: np.ndarray) -> np.ndarray:
        """Compute the ``SplitCandidates.exceeding`` bitmasks from packed codes.

        Each bin is compared with all ranks at once, starting from its least significant bit.
        """
        starts = self.cuts.starts
        cut_masks = np.empty((starts[-1], (codes.shape[1] + 63) // 64), np.uint64)
        for remaining, digits in zip(codes, self.digits):
            for position, (feature, num_bins) in reversed(list(enumerate(digits))):
                bins = remaining
                masks = cut_masks[starts[feature] : starts[feature + 1]]
                if position:
                    remaining = bins // num_bins
                    bins = bins - remaining * num_bins
                masks[:1] = 0
                for bit in range((num_bins - 1).bit_length()):
                    is_set = pack_bits(bins & (1 << bit))
                    lower = masks[: 1 << bit]
                    upper = masks[1 << bit : 2 << bit]
                    np.bitwise_and(lower[: len(upper)], is_set, out=upper)
                    lower |= is_set
        return cut_masks

    def similar_rows(
        self, codes: np.ndarray, row_indices: np.ndarray, max_rows: int
    ) -> Iterator[np.ndarray]:
        """Partition rows into blocks of at most ``max_rows`` by recursively bisecting on the highest-variance feature."""
        # Per-feature lookup tables from code to bin, rescaled to a common range.
        bin_lookups = [(0, np.zeros(256, np.uint8))]
        for byte, digits in enumerate(self.digits):
            remaining = np.arange(256)
            for _, num_bins in reversed(digits):
                remaining, bins = divmod(remaining, num_bins)
                bin_lookups.append(
                    (byte, (bins * 255 // max(1, num_bins - 1)).astype(np.uint8))
                )

        def bisect_rows(indices: np.ndarray) -> Iterator[np.ndarray]:
            if len(indices) <= max_rows:
                # Restore the original order: consecutive additions to the same histogram cell would stall the CPU.
                yield np.sort(indices)
                return
            num_blocks = math.ceil(len(indices) / max_rows)
            sample = codes[:, indices[:: 1 + len(indices) // _SPREAD_ROWS]]
            byte, lookup = max(
                bin_lookups, key=lambda item: item[1][sample[item[0]]].var()
            )
            sorted_indices = indices[
                lookup[codes[byte, indices]].argsort(kind="stable")
            ]
            for half in np.split(
                sorted_indices, [len(indices) * (num_blocks // 2) // num_blocks]
            ):
                yield from bisect_rows(half)

        return bisect_rows(row_indices)


class GradientHistogram:
    """Accumulates gradient sums by slot and code over any number of row blocks.

    If ``total_histogram`` (the sums over all rows) is given, the rows of a dominant slot are skipped and its sums
    are derived by histogram subtraction.
    """

    def __init__(
        self,
        packing: FeaturePacking,
        slots: int,
        total_histogram: GradientHistogram | None = None,
    ) -> None:
        self.packing = packing
        self.sums = [np.zeros((slots, 256), complex) for _ in packing.sizes]
        self.everyone = total_histogram
        self.skipped: int | None = None

    def add(
        self,
        codes: np.ndarray,
        gradients: np.ndarray,
        sparse_rows: dict[int, np.ndarray],
        slots: np.ndarray,
    ) -> None:
        """Accumulate a block of rows. ``sparse_rows`` is the result of ``find_sparse_row_indices(codes)``."""
        for byte, indices in sparse_rows.items():
            self._add(
                byte,
                _get_slot_offsets(slots[indices]),
                codes[byte, indices],
                gradients[indices],
            )
        if self.everyone and self.skipped is None:
            counts = np.bincount(slots)
            self.skipped = (
                int(counts.argmax())
                if counts.max() >= _MIN_SKIP_FRACTION * len(slots)
                else -1
            )
        indices = None
        if self.skipped not in (None, -1):
            is_included = slots != self.skipped
            if not (num_included := np.count_nonzero(is_included)):
                return
            if num_included <= (1 - _MIN_SKIP_FRACTION) * len(slots):
                indices = np.flatnonzero(is_included)
                slots = slots.take(indices, mode="clip")
                gradients = gradients.take(indices, mode="clip")
        offsets = _get_slot_offsets(slots)
        for byte, byte_codes in enumerate(codes):
            if byte not in sparse_rows:
                self._add(
                    byte,
                    offsets,
                    (
                        byte_codes
                        if indices is None
                        else byte_codes.take(indices, mode="clip")
                    ),
                    gradients,
                )

    def histograms(self) -> np.ndarray:
        """Return the sums indexed by (gradient or Hessian, slot, cell).

        Each cut has a cell for the rows where it is the feature's highest cut exceeded. The last cell sums all rows.
        """
        starts = self.packing.cuts.starts
        cells = np.empty((len(self.sums[0]), starts[-1] + 1), complex)
        for byte, (sums, digits) in enumerate(zip(self.sums, self.packing.digits)):
            if self.skipped not in (None, -1):
                sums[self.skipped] += self.everyone.sums[byte].sum(axis=0) - sums.sum(
                    axis=0
                )
            joint_sums = np.ascontiguousarray(sums[:, : self.packing.sizes[byte]].T)
            for feature, num_bins in digits:
                joint_sums = joint_sums.reshape(num_bins, -1, len(cells))
                cells[:, starts[feature] : starts[feature + 1]] = (
                    joint_sums[1:].sum(axis=1).T
                )
                joint_sums = joint_sums.sum(axis=0)
        cells[:, -1] = self.sums[0].sum(axis=1)
        return np.array([cells.real, cells.imag])

    def _add(
        self, byte: int, offsets: np.ndarray, codes: np.ndarray, gradients: np.ndarray
    ) -> None:
        offsets.view(np.uint8)[::8] = codes
        np.add.at(self.sums[byte].reshape(-1), offsets, gradients)


def _get_slot_offsets(slots: np.ndarray) -> np.ndarray:
    """Return each row's slot offset in the flattened sums. The low byte is reserved for the row's code."""
    offsets = slots.astype("<i8")
    offsets <<= 8
    return offsets


def group_trees_by_slots(slot_counts: dict[int, int]) -> list[dict[int, int]]:
    """Group trees by their slot counts so that each group has few slot combinations.

    Rows are aggregated once per group, by combination, and each tree's histogram is derived from the result.
    """
    groups: list[dict[int, int]] = []
    for tree_id in sorted(slot_counts, key=slot_counts.get):
        if (
            not groups
            or math.prod(groups[-1].values()) * slot_counts[tree_id] > _MAX_COMBINATIONS
        ):
            groups.append({})
        groups[-1][tree_id] = slot_counts[tree_id]
    return groups


def find_sparse_row_indices(codes: np.ndarray) -> dict[int, np.ndarray]:
    """Return the indices of the nonzero rows for each sparse byte.

    Zero rows are safe to skip: code 0 exceeds no cut, and the totals come from the first byte, which stays dense.
    """
    sparse_bytes = [
        byte
        for byte in range(1, len(codes))
        if np.count_nonzero(codes[byte]) < 0.1 * codes.shape[1]
    ]
    return {byte: np.flatnonzero(codes[byte] > 0) for byte in sparse_bytes}
