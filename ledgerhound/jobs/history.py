"""Incremental updates to the stored training history and its feature table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.operators.broadcasts import broadcast_if_small, is_broadcastable
from ledgerhound.operators.features import (
    DEFAULT_WINDOW_SIZE,
    TIME_GAP,
    SENDER_FEATURES,
    finalize_sender_history,
    count_time_gaps,
    is_complete,
    find_sender_boundaries,
    build_sender_history,
)
from ledgerhound.operators.joins import lookup_join, anti_join, prefilter_by_keys
from ledgerhound.operators.quantiles import median_from_counts
from ledgerhound.schema import ROW_ID, SENDER, STEP, require_columns
from ledgerhound.session import materialize, materialize_as_table
from ledgerhound.sources.stored_table import StoredTable
from ledgerhound.sources.transactions import deduplicate_transactions

ORIGIN = "origin"

# Feature columns that a refresh reads from incomplete rows.
_PRESCAN_COLUMNS = ("log_amount", TIME_GAP)


class HistoryStore:
    """Training history table with one row per transaction ID.

    ``origin`` records each row's status relative to the initial load: ``kept`` from it, ``replaced`` by an
    update, or newly ``inserted``. This makes merges idempotent, and gives the same result regardless of how
    updates are batched or ordered.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = StoredTable(spark, f"{base_dir}/history", keys=(ROW_ID,))

    def start_from(self, transactions: DataFrame) -> None:
        """Write the initial history if the table does not exist yet."""
        if not self.table.exists():
            self.table.replace(transactions.withColumn(ORIGIN, F.lit("kept")))

    def merge(self, updates: DataFrame) -> None:
        """Upsert incoming transactions. Scans the existing IDs and writes only the incoming rows."""
        existing_df = self.read()
        incoming_df = materialize(
            deduplicate_transactions(updates).select(*existing_df.drop(ORIGIN).columns)
        )
        initial_ids = existing_df.filter(F.col(ORIGIN) != "inserted").select(
            ROW_ID, F.lit("replaced").alias(ORIGIN)
        )
        replaced_ids = materialize(
            initial_ids.join(
                broadcast_if_small(incoming_df.select(ROW_ID)), ROW_ID, "semi"
            )
        )
        self.table.upsert(
            incoming_df.join(broadcast_if_small(replaced_ids), ROW_ID, "left").fillna(
                {ORIGIN: "inserted"}
            )
        )

    def read(self) -> DataFrame:
        """Return the stored transactions with their ``origin``."""
        return self.table.read()


class FeatureStore:
    """Feature table that is refreshed incrementally by recomputing only the affected senders.

    ``features`` holds the final rows. There are two auxiliary tables: ``incomplete_rows``, which still count toward
    sender history, and ``gap_counts``, which provides the median time gap without a full scan. A refresh writes all
    three under one version and commits ``features`` last, so the other two take effect only if it completes.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, window_size: int = DEFAULT_WINDOW_SIZE
    ) -> None:
        self.window_size = window_size
        self.table = StoredTable(spark, f"{base_dir}/features", keys=(ROW_ID,))
        self.incomplete = StoredTable(
            spark, f"{base_dir}/incomplete_rows", keys=(ROW_ID,)
        )
        self.gaps = StoredTable(spark, f"{base_dir}/gap_counts")

    def start_from(self, transactions: DataFrame) -> None:
        """Compute and write features for the initial history if the table does not exist yet."""
        if not self.table.exists():
            boundaries = find_sender_boundaries(transactions)
            prescan_df = materialize_as_table(
                _prescan_transactions(transactions, boundaries)
            )
            self.gaps.replace(count_time_gaps(prescan_df), version=0)
            self.incomplete.replace(
                prescan_df.dropna(subset="_row").select("_row.*", *_PRESCAN_COLUMNS),
                version=0,
            )
            median = median_from_counts(self.gaps.read())
            history = build_sender_history(
                transactions, self.window_size, cuts=boundaries
            )
            self.table.replace(finalize_sender_history(history, median), version=0)

    def refresh(self, updates: DataFrame) -> None:
        """Apply new, late-arriving and relabelled transactions, recomputing each sender from their earliest change."""
        version = self.table.next_version()
        features = self.read()
        is_first_tx = F.col("is_first_tx") == 1
        existing_df = features.withColumn(
            TIME_GAP, F.when(~is_first_tx, F.col(TIME_GAP))
        )
        existing_df = existing_df.unionByName(
            self.incomplete.read(version), allowMissingColumns=True
        )
        stale_df, recomputed_df = self._revisions(existing_df, updates)

        old_counts = self.gaps.read(version)
        count_deltas = count_time_gaps(recomputed_df).union(
            count_time_gaps(stale_df).withColumn("count", -F.col("count"))
        )
        new_counts = (
            old_counts.union(count_deltas)
            .groupBy("value")
            .agg(F.sum("count").alias("count"))
        )
        self.gaps.replace(new_counts.filter(F.col("count") > 0), version)
        old_median = median_from_counts(old_counts)
        new_median = median_from_counts(self.gaps.read(version + 1))

        def find_removed_rows(condition: Column) -> DataFrame:
            return stale_df.filter(condition).join(
                recomputed_df.filter(condition), ROW_ID, "anti"
            )

        is_complete_row = is_complete(recomputed_df)
        self.incomplete.upsert(
            recomputed_df.filter(~is_complete_row),
            version,
            removed=find_removed_rows(~is_complete_row),
        )
        upsert_df = recomputed_df
        if new_median != old_median:
            upsert_df = recomputed_df.unionByName(
                anti_join(existing_df.filter(is_first_tx), stale_df, [ROW_ID])
            )
        self.table.upsert(
            finalize_sender_history(upsert_df, new_median),
            version,
            removed=find_removed_rows(is_complete_row),
        )

    def read(self) -> DataFrame:
        """Return the stored features, equivalent to ``engineer_features`` on all transactions applied so far."""
        return self.table.read()

    def _revisions(
        self, existing_df: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows invalidated by ``updates`` and their recomputed replacements."""
        columns = existing_df.drop(*SENDER_FEATURES).columns
        incoming_df = materialize(deduplicate_transactions(updates).select(*columns))
        incoming_ids = broadcast_if_small(incoming_df.select(ROW_ID))

        # An update may change a row's sender or step, so the history at the old sender and step is also affected.
        replaced_df = prefilter_by_keys(existing_df, incoming_df, [ROW_ID]).join(
            incoming_ids, ROW_ID, "semi"
        )
        changed_keys = replaced_df.select(SENDER, STEP).union(
            incoming_df.select(SENDER, STEP).dropna()
        )
        first_changes = materialize(
            changed_keys.groupBy(SENDER).agg(F.min(STEP).alias("first_change"))
        )
        unchanged_df, stale_df = _split_at_first_change(existing_df, first_changes)
        pending_df = materialize(
            stale_df.join(incoming_ids, ROW_ID, "anti")
            .select(*columns)
            .unionByName(incoming_df)
        )
        return stale_df, materialize(
            build_sender_history(pending_df, self.window_size, earlier=unchanged_df)
        )


def _prescan_transactions(transactions: DataFrame, boundaries: pa.Table) -> DataFrame:
    """Return all time gaps, plus incomplete rows as ``_row`` structs. Complete rows with no gap are dropped.

    This column-pruned pass provides the median gap up front, so features can be written once in their final form.
    """
    require_columns(transactions, [STEP, "amount", SENDER, ROW_ID])
    incomplete_row = F.when(~is_complete(transactions), F.struct("*"))
    projected_df = transactions.select(
        ROW_ID, SENDER, STEP, incomplete_row.alias("_row")
    ).withColumn("amount", F.col("_row.amount"))
    return (
        build_sender_history(projected_df, cuts=boundaries)
        .select("_row", *_PRESCAN_COLUMNS)
        .filter(F.isnotnull("_row") | F.isnotnull(TIME_GAP))
    )


def _split_at_first_change(
    existing_df: DataFrame, first_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split affected senders' history into steps and amounts before ``first_change``, and remaining rows with gaps."""
    is_unchanged = F.col(STEP) < F.col("first_change")
    history_cols = (SENDER, STEP, "log_amount")
    unused_cols = set(SENDER_FEATURES) - {TIME_GAP}

    def join_first_changes(df: DataFrame) -> DataFrame:
        return lookup_join(df, first_changes, [SENDER], "inner")

    if is_broadcastable(first_changes):
        affected_df = join_first_changes(existing_df)
        amounts = affected_df.select(*history_cols, "first_change")
        affected_df = affected_df.drop(*unused_cols)
    else:
        # This join requires a shuffle, so join the pruned columns first and use the result to prefilter the full rows.
        amounts = materialize(
            join_first_changes(
                prefilter_by_keys(
                    existing_df.select(*history_cols), first_changes, [SENDER]
                )
            )
        )
        affected_df = join_first_changes(
            prefilter_by_keys(
                existing_df.drop(*unused_cols),
                amounts.filter(~is_unchanged),
                [SENDER, STEP],
            )
        )
    return amounts.filter(is_unchanged), materialize(affected_df.filter(~is_unchanged))
