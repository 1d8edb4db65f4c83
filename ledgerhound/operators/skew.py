"""Data skew detection: find hot groups that are too large for one task.

Detection only affects how work is partitioned, never query results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Session settings: groups below the minimum are never split, and groups above the maximum always are.
MIN_TASK_ROWS = ("spark.ledgerhound.minTaskRows", 10_000)
MAX_TASK_ROWS = ("spark.ledgerhound.maxTaskRows", 4_000_000)

# Slices are hash-partitioned, so they are kept small enough for several to share one task.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16
_SAMPLES_PER_TASK = SAMPLES_PER_SLICE * SLICES_PER_TASK

# Limits the size of the sample, the list of hot groups and all related broadcasts.
MAX_SLICES = 1 << 17


def get_int_setting(df: DataFrame, option: tuple[str, int]) -> int:
    """Read an integer from the session config, given a (name, default) option."""
    name, default = option
    return int(df.sparkSession.conf.get(name, str(default)))


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys to a fixed-size value; without keys all rows form one group."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the groups that exceed the target rows per task, or None if the whole table fits in one task.

    Each row holds a ``group`` hash and the number of ``slices`` to split that group into.
    """
    sample_df = _sample_rows(df.select(group_hash(keys).alias("group")))
    if sample_df is None:
        return None
    sample_count = F.col("count")
    num_slices = F.ceil(sample_count / SAMPLES_PER_SLICE).alias("slices")
    return (
        sample_df.groupBy("group")
        .count()
        .filter(sample_count > _SAMPLES_PER_TASK)
        .select("group", num_slices)
    )


def find_hot_group_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame | None:
    """Return boundaries that split hot groups into roughly equal slices, or None if the table fits in one task.

    Each row holds a boundary's ``group`` hash, its ``value`` and a ``rank`` that increases with the value. A
    group's sample is ranked by a sort, which can spill to disk, and is never collected into a single row.
    """
    sample_df = _sample_rows(
        df.select(group_hash(keys).alias("group"), sort_key.alias("value"))
    )
    if sample_df is None:
        return None
    ordered_window = Window.partitionBy("group").orderBy("value")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = sample_df.withColumns(
        {
            "rank": F.row_number().over(ordered_window) - 1,
            "size": F.count("*").over(unbounded_window),
        }
    )
    is_boundary = (F.col("rank") > 0) & (F.col("rank") % SAMPLES_PER_SLICE == 0)
    return ranked_df.filter(is_boundary & (F.col("size") > _SAMPLES_PER_TASK)).drop(
        "size"
    )


def in_hot_group(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows whose group exceeds the target rows per task, or None if no group does."""
    hot_groups_df = find_hot_groups(df, keys)
    hashes = (
        [] if hot_groups_df is None else [row.group for row in hot_groups_df.collect()]
    )
    return group_hash(keys).isin(hashes) if hashes else None


def _sample_rows(df: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if all rows fit in one task."""
    row_count = df.count()
    min_task_rows = get_int_setting(df, MIN_TASK_ROWS)
    if row_count <= min_task_rows:
        return None
    avg_task_rows = row_count / df.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        max(avg_task_rows, min_task_rows), get_int_setting(df, MAX_TASK_ROWS)
    )
    rows_per_slice = max(rows_per_task / SLICES_PER_TASK, row_count / MAX_SLICES)
    return df.sample(fraction=min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)
