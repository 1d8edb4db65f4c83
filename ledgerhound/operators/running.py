"""Skew-resistant running aggregates that stay parallel when one group dominates the table.

A window function sends each group to one task. Here a hot group is range-partitioned by its sort key into
slices that are windowed separately. Each slice's results are then merged with the partial aggregates of the
group's other slices, joined from a table with one row per slice. The rows are still shuffled only once, and
the result is identical to that of a plain window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerhound.functions import moments
from ledgerhound.functions.arrays import with_count_at_most
from ledgerhound.functions.moments import Scope
from ledgerhound.functions.scalars import all_of, as_column
from ledgerhound.operators.broadcasts import broadcast_if_small
from ledgerhound.operators.skew import group_hash, find_hot_group_boundaries
from ledgerhound.session import materialize

_SLICE = "_slice"


class WindowFrame(Enum):
    """An aggregate's window frame: from the start of the group to the previous, current or last row."""

    BEFORE = -1
    THROUGH = Window.currentRow
    WHOLE = Window.unboundedFollowing

    def over(self, window: WindowSpec) -> Scope:
        frame = window.rowsBetween(Window.unboundedPreceding, self.value)
        return lambda aggregate: aggregate.over(frame)


@dataclass(frozen=True, eq=False)
class Measure(ABC):
    """An aggregate whose results over disjoint sets of rows can be merged."""

    value: Column | str
    span: WindowFrame

    @abstractmethod
    def of_rows(self, scope: Scope) -> Column:
        """Aggregate the input rows."""

    @abstractmethod
    def of_slices(
        self, partial_agg: Column, scope: Scope, window: WindowSpec
    ) -> Column:
        """Combine the per-slice partial aggregates."""

    @abstractmethod
    def merge(self, preceding: Column, current: Column) -> Column:
        """Merge the aggregate of the preceding slices (null if there are none) with that of the current slice."""


class Total(Measure):
    """The sum of the non-null values, or 0 if there are none."""

    def of_rows(self, scope: Scope) -> Column:
        return F.zeroifnull(scope(F.sum(as_column(self.value))))

    def of_slices(
        self, partial_agg: Column, scope: Scope, window: WindowSpec
    ) -> Column:
        return scope(F.sum(partial_agg))

    def merge(self, preceding: Column, current: Column) -> Column:
        return F.coalesce(preceding + current, current)


class Greatest(Measure):
    """The maximum value, or null if there is none. On the sort key with ``BEFORE``, this acts as ``lag``."""

    def of_rows(self, scope: Scope) -> Column:
        return scope(F.max(as_column(self.value)))

    def of_slices(
        self, partial_agg: Column, scope: Scope, window: WindowSpec
    ) -> Column:
        return scope(F.max(partial_agg))

    def merge(self, preceding: Column, current: Column) -> Column:
        return F.greatest(preceding, current)


class Moments(Measure):
    """Summary statistics of the non-null values, in the format used by ``ledgerhound.functions.moments``."""

    def of_rows(self, scope: Scope) -> Column:
        return moments.summarize(as_column(self.value), scope)

    def of_slices(
        self, partial_agg: Column, scope: Scope, window: WindowSpec
    ) -> Column:
        first_mean = WindowFrame.WHOLE.over(window)(
            F.first(partial_agg["mean"], ignorenulls=True)
        )
        return moments.merge_summaries(partial_agg, first_mean, scope)

    def merge(self, preceding: Column, current: Column) -> Column:
        return moments.merge(preceding, current)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Measure],
    boundaries: pa.Table | None = None,
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    Without keys the whole table is one group. ``order_by`` should be unique within a group, because tied
    rows share a slice. The key, sort and measure columns are scanned more than once, so materialize
    ``df`` first if it is expensive to compute. Calls with the same rows, keys and ordering can reuse the
    ``boundaries`` from one ``find_slice_boundaries`` call, which saves two scans each.
    """
    order_by = [as_column(column) for column in order_by]
    slicing = _slice_hot_groups(
        df,
        keys,
        order_by,
        find_slice_boundaries(df, keys, order_by) if boundaries is None else boundaries,
    )
    if slicing is None:
        return _with_window_measures(
            df, Window.partitionBy(*keys).orderBy(*order_by), measures
        )

    sliced_df, is_hot = slicing
    windowed_df = _with_window_measures(
        sliced_df, Window.partitionBy(*keys, _SLICE).orderBy(*order_by), measures
    )
    carry_df = materialize(
        _aggregate_across_slices(sliced_df.filter(is_hot), keys, measures)
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(_carry_column_name(name)))
        for name in (*keys, _SLICE)
    )

    def finalize_measure(name: str, measure: Measure) -> Column:
        carry = F.col(_carry_column_name(name))
        current = F.col(name)
        return (
            F.coalesce(carry, current)
            if measure.span is WindowFrame.WHOLE
            else measure.merge(carry, current)
        )

    # carry_df has at most MAX_SLICES rows, but its keys can be any length, so it may be too large to broadcast.
    return (
        windowed_df.join(broadcast_if_small(carry_df), join_condition, "left")
        .withColumns(
            {
                name: finalize_measure(name, measure)
                for name, measure in measures.items()
            }
        )
        .drop(_SLICE, *carry_df.columns)
    )


def with_position(
    df: DataFrame, name: str, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number within each group, or over the whole table if there are no keys."""
    return with_running_aggregates(
        df, keys, order_by, {name: Total(F.lit(1), WindowFrame.BEFORE)}
    )


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> pa.Table:
    """Return the hot groups' slice boundaries in ascending order: at most about ``MAX_SLICES`` rows, often none."""
    boundaries_df = find_hot_group_boundaries(df, keys, _place(keys, order_by))
    if boundaries_df is None:
        return pa.table({})
    return boundaries_df.toArrow().sort_by(
        [("group", "ascending"), ("rank", "ascending")]
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _with_window_measures(
    df: DataFrame, window: WindowSpec, measures: Mapping[str, Measure]
) -> DataFrame:
    return df.withColumns(
        {
            name: measure.of_rows(measure.span.over(window))
            for name, measure in measures.items()
        }
    )


def _place(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Build a struct of the group hash and sort key, for comparison with the slice boundaries."""
    fields = [group_hash(keys), *map(as_column, order_by)]
    return F.struct(
        *[column.alias(f"part{index}") for index, column in enumerate(fields)]
    )


def _slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: list[Column], boundaries: pa.Table
) -> tuple[DataFrame, Column] | None:
    """Return ``df`` with slice numbers and a predicate matching hot groups, or None if no group is hot."""
    if not boundaries.num_rows:
        return None
    # The boundaries are embedded in the plan, so slicing is deterministic across task retries.
    range_key = _place(keys, order_by)
    boundary_values = boundaries["value"].combine_chunks()
    single_row_table = pa.table(
        {"cuts": pa.ListArray.from_arrays([0, len(boundary_values)], boundary_values)}
    )
    schema = StructType().add(
        "cuts", ArrayType(df.select(range_key).schema[0].dataType)
    )
    sorted_boundaries = df.sparkSession.createDataFrame(
        single_row_table, schema
    ).scalar()
    is_hot = group_hash(keys).isin(boundaries["group"].unique().to_pylist())
    return (
        with_count_at_most(
            df,
            _SLICE,
            sorted_boundaries,
            F.when(is_hot, range_key),
            len(boundary_values),
        ),
        is_hot,
    )


def _aggregate_across_slices(
    hot_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """For each slice, aggregate each measure over the group's preceding slices, or all its slices for ``WHOLE``."""
    partials_df = hot_df.groupBy(*keys, _SLICE).agg(
        *[
            measure.of_rows(moments.per_group).alias(name)
            for name, measure in measures.items()
        ]
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)

    def merge_partials(name: str, measure: Measure) -> Column:
        frame = (
            WindowFrame.WHOLE
            if measure.span is WindowFrame.WHOLE
            else WindowFrame.BEFORE
        )
        return measure.of_slices(F.col(name), frame.over(window), window).alias(
            _carry_column_name(name)
        )

    return partials_df.select(
        *[F.col(name).alias(_carry_column_name(name)) for name in (*keys, _SLICE)],
        *[merge_partials(name, measure) for name, measure in measures.items()],
    )
