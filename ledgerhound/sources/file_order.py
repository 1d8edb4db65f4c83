"""Assign row numbers to a file scan in storage order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import WindowFrame, Total, with_running_aggregates
from ledgerhound.session import materialize, materialize_as_table

BLOCK_START, COUNTER = "_block_start", "_counter"


def with_file_position(scan_df: DataFrame, name: str) -> DataFrame:
    """Add a 0-based row index across all files in path order. Large files are still read in parallel."""
    indexed_df = scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias(BLOCK_START),
        F.monotonically_increasing_id().alias(COUNTER),
    )
    return add_position_across_blocks(indexed_df, name, files=["_file"]).drop("_file")


def add_position_across_blocks(
    df: DataFrame, name: str, files: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Convert a ``COUNTER`` that is consecutive within each file block into a 0-based row index per group.

    Spark splits files based on the cores currently available, so block boundaries can differ between scans. The
    input is therefore materialized once, and both block row counts and row indexes are computed from that copy.
    """
    materialized_df = materialize_as_table(df)
    block_keys = [*files, BLOCK_START]
    block_stats_df = materialize(
        materialized_df.groupBy(*block_keys).agg(
            F.count("*").alias("rows"), F.min(COUNTER).alias("first")
        )
    )
    cumulative_df = with_running_aggregates(
        block_stats_df,
        within,
        block_keys,
        {"before": Total("rows", WindowFrame.BEFORE)},
    )
    offsets_df = materialize(
        cumulative_df.select(
            *block_keys, (F.col("before") - F.col("first")).alias("_offset")
        )
    )
    numbered_df = lookup_join(materialized_df, offsets_df, block_keys).withColumn(
        name, F.col(COUNTER) + F.col("_offset")
    )
    return numbered_df.drop(BLOCK_START, COUNTER, "_offset")
