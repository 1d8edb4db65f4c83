"""Reproducible random samples, splits and folds of exact sizes.

Each row's random draw is a seeded hash of its id, which must be unique. A sample of k rows consists of the k
lowest draws. The k-th lowest is found from histograms of the draws and used as a filter threshold, so the
table itself is never sorted or shuffled and the result does not depend on its partitioning or row order.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import flag, is_fraud, is_labelled, named
from ledgerhound.schema import DEFAULT_SEED, LABEL, ROW_ID, require_columns

SPLIT = "split"
TRAIN = "train"
TEST = "test"
FOLD = "fold_no"

# Each pass resolves this many bits of a draw, so it returns at most 4,096 counts per cutoff.
_BITS_PER_PASS = 12

StratumSizes = Mapping[int, int]


class InsufficientCandidatesError(ValueError):
    """Fewer rows match ``is_sample_candidate`` than the sample needs. Extremely unlikely unless ids are duplicated."""


def is_train() -> Column:
    """Return a predicate matching rows in the train split."""
    return F.col(SPLIT) == TRAIN


def is_test() -> Column:
    """Return a predicate matching rows in the test split."""
    return F.col(SPLIT) == TEST


def draw(salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the row id to a pseudorandom 64-bit integer. Draws with different salts are independent."""
    return F.xxhash64(F.lit(salt), F.lit(seed), F.col(ROW_ID))


def in_bernoulli_sample(
    probability: float, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects each row independently with ``probability``; usable on streams."""
    return draw(salt, seed) <= math.ceil(_share(probability) * 2**64) - 2**63 - 1


def is_sample_candidate(
    total: int, fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Match the lowest draws of ``total`` rows: the ``in_sample`` size plus a margin of six standard deviations."""
    expected_count = (math.sqrt(total * _share(fraction)) + 3) ** 2
    return in_bernoulli_sample(
        expected_count / max(total, expected_count), "sample", seed
    )


def in_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, total: int | None = None
) -> Column:
    """Return a predicate matching exactly ``fraction`` of the rows, rounding the row count half to even.

    Given the ``total`` row count, it finds the same sample from only the rows matching ``is_sample_candidate``,
    or raises ``InsufficientCandidatesError``.
    """
    exact_fraction = _share(fraction)

    def compute_quotas(sizes: StratumSizes) -> StratumSizes:
        size = sizes.get(0, 0)
        quota = round((size if total is None else total) * exact_fraction)
        if quota > size:
            raise InsufficientCandidatesError(
                f"The sample takes {quota} rows, but only {size} are shortlisted"
            )
        return {0: quota}

    return _in_stratified_sample(df, F.lit(0), draw("sample", seed), compute_quotas)


def in_subsample(
    df: DataFrame, fraction: float, label: str = LABEL, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate matching all frauds and exactly ``fraction`` of the non-frauds; false for other labels."""
    exact_fraction = _share(fraction)
    require_columns(df, [label])

    def compute_quotas(sizes: StratumSizes) -> StratumSizes:
        if not sizes.get(1):
            raise ValueError(f"There is no fraud to keep: no row has {label} = 1")
        return {0: round(sizes.get(0, 0) * exact_fraction)}

    is_sampled = _in_stratified_sample(
        df, _stratum(label), draw("subsample", seed), compute_quotas
    )
    return F.coalesce(is_fraud(label), F.lit(False)) | is_sampled


def stratified_subsample(
    df: DataFrame, fraction: float = 0.1, label: str = LABEL, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep every fraud and exactly ``fraction`` of the non-frauds."""
    return df.filter(in_subsample(df, fraction, label, seed))


def stratified_split(
    df: DataFrame,
    test_fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
    quota_column: str | None = None,
) -> DataFrame:
    """Return the labelled rows with a ``split`` column marking ceil(test_fraction * n) as test, stratified by label.

    If given, ``quota_column`` names an extra column holding the number of test rows with the row's label.
    """
    exact_fraction = _share(test_fraction)
    test_counts: dict[int, int] = {}

    def compute_quotas(sizes: StratumSizes) -> StratumSizes:
        test_counts.update(
            allocate_proportionally(
                math.ceil(sum(sizes.values()) * exact_fraction), sizes
            )
        )
        return test_counts

    labelled_df = df.filter(is_labelled())
    in_test_set = _in_stratified_sample(
        labelled_df, _stratum(LABEL), draw("split", seed), compute_quotas
    )
    new_columns = {SPLIT: F.when(in_test_set, TEST).otherwise(TRAIN)}
    if quota_column:
        new_columns[quota_column] = (
            F.when(is_fraud(), test_counts.get(1, 0))
            .otherwise(test_counts.get(0, 0))
            .cast("long")
        )
    return labelled_df.withColumns(new_columns)


def in_tuning_subset(
    split_df: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate matching floor(fraction * m) of the m train rows, stratified by label."""
    exact_fraction = _share(fraction)
    return is_train() & _in_stratified_sample(
        split_df.filter(is_train()),
        _stratum(LABEL),
        draw("tuning", seed),
        lambda sizes: allocate_proportionally(
            math.floor(sum(sizes.values()) * exact_fraction), sizes
        ),
    )


def assign_folds(df: DataFrame, num_folds: int = 3, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row a zero-based fold number. Fold sizes differ by at most one, with the larger folds first."""
    if num_folds < 2:
        raise ValueError(f"There must be at least two folds, got {num_folds}")

    def compute_fold_end_ranks(sizes: StratumSizes) -> dict[int, list[int]]:
        base_size, remainder = divmod(sizes.get(0, 0), num_folds)
        return {
            0: list(
                accumulate(
                    base_size + (fold < remainder) for fold in range(num_folds - 1)
                )
            )
        }

    row_draw = draw("fold", seed)
    cutoffs = _find_draws_at_ranks(df, F.lit(0), row_draw, compute_fold_end_ranks)
    return sum((flag(row_draw > cutoff.prefix) for cutoff in cutoffs), F.lit(0))


def allocate_proportionally(total: int, sizes: StratumSizes) -> dict[int, int]:
    """Allocate ``total`` in proportion to ``sizes`` by the largest remainder method, breaking ties by lowest key."""
    population_size = sum(sizes.values())
    quotas = {key: total * size // population_size for key, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda key: (-(total * sizes[key] % population_size), key)
    )
    for key in by_remainder[: total - sum(quotas.values())]:
        quotas[key] += 1
    return quotas


def _share(fraction: float) -> Fraction:
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must lie in (0, 1], got {fraction}")
    return Fraction(str(fraction))


def _stratum(label: str) -> Column:
    return F.when(is_labelled(label), named(label).cast("int"))


def _in_stratified_sample(
    df: DataFrame,
    stratum: Column,
    row_draw: Column,
    compute_quotas: Callable[[StratumSizes], StratumSizes],
) -> Column:
    """Match each stratum's lowest draws, up to the quota that ``compute_quotas`` derives from the stratum sizes."""
    cutoffs = _find_draws_at_ranks(
        df,
        stratum,
        row_draw,
        lambda sizes: {key: [quota] for key, quota in compute_quotas(sizes).items()},
    )
    return reduce(
        or_,
        (
            stratum.eqNullSafe(cutoff.stratum) & (row_draw <= cutoff.prefix)
            for cutoff in cutoffs
        ),
        F.lit(False),
    )


@dataclass(frozen=True)
class _RankSearch:
    """Radix selection state: the target is the ``rank``-th lowest of the ``size`` draws starting with ``prefix``."""

    stratum: int
    prefix: int
    rank: int
    size: int


def _find_draws_at_ranks(
    df: DataFrame,
    stratum: Column,
    row_draw: Column,
    compute_ranks: Callable[[StratumSizes], Mapping[int, list[int]]],
) -> list[_RankSearch]:
    """Find the draws at the one-based target ranks by radix selection. Each returned ``prefix`` is a full draw."""
    require_columns(df, [ROW_ID])
    draws_df = df.select(stratum.alias("stratum"), row_draw.alias("draw")).filter(
        F.col("stratum").isNotNull()
    )
    shift = 64 - _BITS_PER_PASS
    stratum_histograms = _histograms(draws_df, "stratum", shift)
    target_ranks = compute_ranks(
        {key: sum(counts.values()) for key, counts in stratum_histograms.items()}
    )
    searches = [
        _narrow_rank_search(key, rank, stratum_histograms[key])
        for key, key_ranks in target_ranks.items()
        for rank in key_ranks
        if rank
    ]
    while searches and shift:
        prefix_matches = [
            (F.col("stratum") == search.stratum)
            & (F.shiftright("draw", shift) == search.prefix)
            for search in searches
        ]
        candidates_df = (
            draws_df.filter(reduce(or_, prefix_matches))
            .select("draw", F.posexplode(F.array(*prefix_matches)))
            .filter("col")
        )
        fits_in_one_pass = all(
            search.size <= 1 << _BITS_PER_PASS for search in searches
        )
        shift = 0 if fits_in_one_pass else max(0, shift - _BITS_PER_PASS)
        search_histograms = _histograms(candidates_df, "pos", shift)
        searches = [
            _narrow_rank_search(search.stratum, search.rank, search_histograms[index])
            for index, search in enumerate(searches)
        ]
    return searches


def _histograms(draws_df: DataFrame, key: str, shift: int) -> dict[int, dict[int, int]]:
    """Count the draws by prefix for each value of ``key``."""
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for key_value, prefix, count in (
        draws_df.groupBy(key, F.shiftright("draw", shift)).count().collect()
    ):
        histograms[key_value][prefix] = count
    return histograms


def _narrow_rank_search(
    stratum: int, rank: int, histogram: Mapping[int, int]
) -> _RankSearch:
    prefixes = sorted(histogram)
    cumulative_counts = list(accumulate(histogram[prefix] for prefix in prefixes))
    index = bisect_left(cumulative_counts, rank)
    size = histogram[prefixes[index]]
    return _RankSearch(
        stratum, prefixes[index], rank - (cumulative_counts[index] - size), size
    )
