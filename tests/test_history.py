"""Tests that the history and feature tables reach the same state regardless of feed order, batching or retries."""

import pytest
from pyspark.sql import DataFrameWriter

from ledgerhound.jobs.history import FeatureStore, HistoryStore
from ledgerhound.operators.features import TIME_GAP, engineer_features
from ledgerhound.plans import tables
from ledgerhound.plans.loading import MERGE_FEED_INTO_LOG_SQL
from ledgerhound.sources.stored_table import StoredTable
from tests.awkward import create_dataframe, transaction
from tests.support import assert_matches_sql, assert_same_rows


def test_overlapping_incremental_merges_match_single_merge(
    spark, awkward_data, tmp_path
):
    feed_df = tables.read_feed(spark, awkward_data)
    for increment_df in feed_df.filter("batch_id > 2"), feed_df.filter("batch_id <= 4"):
        store = HistoryStore(spark, str(tmp_path))
        store.start_from(tables.history(spark, awkward_data))
        store.merge(increment_df)
    assert_matches_sql(store.read(), MERGE_FEED_INTO_LOG_SQL, awkward_data)


def test_refresh_is_atomic_and_retry_rewrites_only_affected_rows(
    spark, tmp_path, monkeypatch
):
    history = [
        transaction(1, nameOrig="untouched", step=1),
        transaction(2, nameOrig="late", step=1),
        transaction(3, nameOrig="late", step=9),
        transaction(4, nameOrig="misbooked", step=1),
        transaction(5, nameOrig="misbooked", step=31),
        transaction(6, nameOrig="relabelled", step=1),
        transaction(7, nameOrig="relabelled", step=21, isFraud=None),
    ]
    feed = [
        transaction(4, nameOrig="other", step=2),
        transaction(6, nameOrig="relabelled", step=1, isFraud=None),
        transaction(7, nameOrig="relabelled", step=21, isFraud=1),
        transaction(8, nameOrig="late", step=4, amount=99.0),
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.start_from(create_dataframe(spark, history))

    original_write = DataFrameWriter.parquet

    def fail_before_success_marker(writer, path):
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "parquet", fail_before_success_marker)
        store.refresh(create_dataframe(spark, feed))
    assert_same_rows(store.read(), engineer_features(create_dataframe(spark, history)))

    expected = engineer_features(
        create_dataframe(
            spark, list({row["tx_id"]: row for row in history + feed}.values())
        )
    ).collect()
    assert {row[TIME_GAP] for row in expected if row.is_first_tx} == {5}
    for _ in range(2):
        store.refresh(create_dataframe(spark, feed))
        assert_same_rows(store.read(), expected)
        assert_same_rows(
            StoredTable(spark, f"{tmp_path}/features", ("tx_id",)).read(), expected
        )

    def get_rewritten_ids(version: int) -> set[int]:
        return {
            row.tx_id
            for row in spark.read.parquet(
                f"{tmp_path}/features/v*{version}-*-changes"
            ).collect()
        }

    # Only the first refresh changes the median gap, which is imputed for rows 1 and 2 (their senders' first rows).
    assert (get_rewritten_ids(1), get_rewritten_ids(2)) == (
        {1, 2, 3, 4, 5, 6, 7, 8},
        {3, 4, 7, 8},
    )
