"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from ledgerhound.functions.moments import per_group
from ledgerhound.functions.scalars import as_column, named
from ledgerhound.operators.broadcasts import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    is_broadcastable,
)
from ledgerhound.operators.running import (
    Greatest,
    Measure,
    WindowFrame,
    with_running_aggregates,
)
from ledgerhound.operators.skew import group_hash, find_hot_groups, get_int_setting
from ledgerhound.schema import ROW_ID
from ledgerhound.session import materialize

_SALT = "_salt"
_SALTS = "_salts"

# The size that ``is_broadcastable`` estimates for a row with two numeric columns.
_FILTER_WORD_BYTES = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key; ``how`` is left, inner, semi or anti.

    The lookup table is broadcast if its measured size is small enough. Otherwise both sides are shuffled,
    with hot keys salted and their lookup rows replicated once per salt. Both inputs are scanned
    more than once, so materialize them first if they are expensive to compute.
    """
    keys = list(keys)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return df.join(lookup_df.hint("merge"), keys, how)

    # Materialize so that both sides see the same hot keys (at most MAX_SLICES rows with two numeric columns).
    hot_groups = materialize(hot_groups.toDF("_group", _SALTS))
    num_salts = F.coalesce(_SALTS, F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.join(
            F.broadcast(hot_groups), group_hash(keys) == F.col("_group"), "left"
        )
        return joined.withColumn(_SALT, salt).drop(*hot_groups.columns)

    # The partition ID spreads even exact duplicates and, unlike a random salt, is stable across task retries.
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(_row_hash(df), F.spark_partition_id()), num_salts)
    )
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )


def anti_join(df: DataFrame, reference_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``reference_df``. ``df`` must have one row per key.

    A large ``reference_df`` is first reduced to the shared keys by a key-only semi join. If those can be
    broadcast, ``df`` is not shuffled; otherwise only the rows that pass their Bloom filter are shuffled.
    """
    keys = list(keys)
    reference_keys = reference_df.select(*keys)
    if is_broadcastable(reference_keys):
        return df.join(F.broadcast(reference_keys), keys, "anti")
    shared_keys = materialize(
        reference_keys.join(broadcast_if_small(df.select(*keys)), keys, "semi")
    )
    if is_broadcastable(shared_keys):
        return df.join(F.broadcast(shared_keys), keys, "anti")
    candidates, unmatched = _split_by_bloom_filter(df, shared_keys, keys)
    return candidates.join(shared_keys.hint("merge"), keys, "anti").unionByName(
        unmatched
    )


def prefilter_by_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` by the keys of ``reference_df`` without shuffling it. Follow with an exact join to remove false positives."""
    return _split_by_bloom_filter(df, reference_df, keys)[0]


def split_by_key_membership(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``reference_df`` and rows whose key is not.

    The split is exact if the reference keys can be broadcast; otherwise a Bloom filter may give false positives.
    """
    reference_keys = reference_df.select(
        *keys, F.lit(True).alias("_is_known")
    ).distinct()
    if not is_broadcastable(reference_keys):
        return _split_by_bloom_filter(df, reference_df, keys)
    joined = df.join(F.broadcast(reference_keys), list(keys), "left")
    is_match = F.col("_is_known").isNotNull()
    return joined.filter(is_match).drop("_is_known"), joined.filter(~is_match).drop(
        "_is_known"
    )


def build_range_filter(df: DataFrame, name: str, max_ranges: int = 64) -> Column:
    """Build a predicate for Parquet page skipping, with up to ``max_ranges`` ranges covering a long column's values.

    The ranges exclude the widest gaps, so the filter stays selective for a run of new IDs plus a few old ones.
    """
    value = F.col(name)
    lagged = with_running_aggregates(
        df,
        [],
        [name],
        {
            "_previous": Greatest(name, WindowFrame.BEFORE),
            "_last": Greatest(name, WindowFrame.WHOLE),
        },
    )
    widest_gaps = lagged.orderBy(
        (value.cast("double") - F.col("_previous")).desc_nulls_first()
    ).take(max_ranges)
    starts = sorted(widest_gaps, key=lambda row: row[name])
    ends = [row["_previous"] for row in starts[1:]] + [
        row["_last"] for row in starts[:1]
    ]

    def build_predicate(low: int, high: int) -> str:
        range_sql = f"`{name}` BETWEEN {starts[low][name]} AND {ends[high]}"
        mid = (low + high) // 2
        return (
            range_sql
            if low == high
            else f"{range_sql} AND ({build_predicate(low, mid)} OR {build_predicate(mid + 1, high)})"
        )

    return F.expr(build_predicate(0, len(starts) - 1) if starts else "false")


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Measure],
    inclusive: bool = False,
) -> DataFrame:
    """Add running aggregates to each row, computed over earlier events with the same keys.

    ``inclusive`` also includes events at the row's own time. Null keys and times never match. Rows and
    events are unioned into one ordered sequence, which avoids the fan-out of joining each row to its events.
    """
    is_event = F.col("_is_event")
    payload_cols = [name for name in events.columns if name not in (*keys, time_col)]
    combined = df.withColumns(
        {"_is_event": F.lit(False), "_tie": _row_hash(df)}
    ).unionByName(
        events.dropna(subset=[*keys, time_col]).withColumn("_is_event", F.lit(True)),
        allowMissingColumns=True,
    )
    order_by = [time_col, ~is_event if inclusive else is_event, "_tie"]
    return (
        with_running_aggregates(combined, keys, order_by, measures)
        .filter(~is_event)
        .drop("_is_event", "_tie", *payload_cols)
    )


def resume_running_aggregates(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Resume ``with_running_aggregates`` from each group's ``history`` rows, which are aggregated but not sorted."""
    totals = history.groupBy(*keys).agg(
        *[measures[name].of_rows(per_group).alias(name) for name in measures]
    )
    # Prepend each group's totals to its window as a seed row, avoiding a second shuffle for a join.
    seed_rows = materialize(
        totals.dropna(subset=list(keys)).select(
            *keys, F.struct(*measures).alias("_opening")
        )
    )
    is_new_row = F.col("_opening").isNull()
    combined = df.unionByName(seed_rows, allowMissingColumns=True)
    masked_measures = {
        name: replace(measure, value=F.when(is_new_row, as_column(measure.value)))
        for name, measure in measures.items()
    }
    windowed = with_running_aggregates(
        combined,
        keys,
        [is_new_row, *order_by],
        {**masked_measures, "_start": Greatest("_opening", WindowFrame.THROUGH)},
    )
    merged_aggregates = {
        name: measure.merge(F.col("_start")[name], F.col(name))
        for name, measure in measures.items()
    }
    return (
        windowed.filter(is_new_row)
        .withColumns(merged_aggregates)
        .select(*map(named, df.columns), *measures)
    )


def _split_by_bloom_filter(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass and fail a Bloom filter of the reference keys, sized to fit ``MAX_BROADCAST_BYTES``."""
    if df.select(*keys).dtypes != reference_df.select(*keys).dtypes:
        # Equal keys of different types have different hashes.
        return df, df.limit(0)
    key_hash = group_hash(keys)
    word_index = F.pmod(
        key_hash,
        F.lit(max(1, get_int_setting(df, MAX_BROADCAST_BYTES) // _FILTER_WORD_BYTES)),
    )

    def build_bit_mask(shift: int) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )

    mask = build_bit_mask(52).bitwiseOR(build_bit_mask(58))
    bloom_filter = materialize(
        reference_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def _row_hash(df: DataFrame) -> Column:
    """Hash the row ID, or all atomic columns if there is none, to distribute rows that share a key."""
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(*map(named, [ROW_ID] if ROW_ID in atomic_cols else atomic_cols))
