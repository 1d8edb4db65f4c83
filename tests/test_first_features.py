"""Tests for the I/O cost and correctness of the feature store's initial load."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ledgerhound.jobs.history import FeatureStore
from ledgerhound.operators.features import (
    TIME_GAP,
    engineer_features,
    count_time_gaps,
    build_sender_history,
)
from ledgerhound.operators.skew import MAX_TASK_ROWS, MIN_TASK_ROWS
from tests.awkward import create_dataframe, transaction
from tests.support import assert_same_rows, settings, work_done


def test_initial_load_writes_history_once(spark, tmp_path, monkeypatch):
    history_df = spark.range(2000).selectExpr(
        "id AS tx_id",
        "id % 97 AS step",
        "concat('C', id % 50) AS nameOrig",
        "double(id) AS amount",
        "if(id % 101 = 0, NULL, 0) AS isFraud",
        "sha2(string(id), 512) AS memo",
    )
    expected = engineer_features(history_df).collect()
    write_sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_size(writer, path, **options):
        original_write(writer, path, **options)
        write_sizes.append(
            sum(part.stat().st_size for part in Path(path).glob("part-*"))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_size)
    store = FeatureStore(spark, str(tmp_path))
    store.start_from(history_df)
    assert sum(write_sizes) < 1.3 * max(write_sizes)
    assert_same_rows(store.read(), expected)


def test_initial_load_scans_history_four_times_and_reads_back_only_time_gaps(
    spark, tmp_path
):
    columns = (
        "id AS tx_id",
        "id % 97 AS step",
        "concat('C', id % 11000) AS nameOrig",
        "1d AS amount",
        "0 AS isFraud",
    )
    spark.range(12_000).selectExpr(*columns).write.parquet(f"{tmp_path}/history")
    with work_done(spark, tmp_path / "log") as metrics:
        FeatureStore(spark, f"{tmp_path}/store").start_from(
            spark.read.parquet(f"{tmp_path}/history")
        )
    assert 0 < metrics["read"] < 4 * 12_000 + 3 * 1000


@pytest.mark.parametrize("task_rows", [8, 1000], ids=["sliced", "whole"])
def test_initial_load_keeps_time_gaps_of_duplicate_and_incomplete_rows(
    spark, tmp_path, task_rows
):
    hot_key_rows = [
        transaction(n, nameOrig="busy", step=n // 2 * 3) for n in range(100, 200)
    ]
    edge_case_rows = [
        transaction(60, nameOrig=None, step=1),
        transaction(61, nameOrig="busy", step=None),
        transaction(62, nameOrig="alone", step=1),
        transaction(63, nameOrig="", step=1, amount=None),
        *[transaction(64, nameOrig="", step=5, isFraud=None)] * 2,
    ]
    history_df = create_dataframe(spark, hot_key_rows + edge_case_rows)
    store = FeatureStore(spark, str(tmp_path))
    with settings(spark, {MIN_TASK_ROWS[0]: task_rows, MAX_TASK_ROWS[0]: task_rows}):
        store.start_from(history_df)
    assert_same_rows(store.read(), engineer_features(history_df))
    assert_same_rows(
        store.gaps.read(), count_time_gaps(build_sender_history(history_df))
    )
    assert_same_rows(
        store.incomplete.read().select("tx_id", TIME_GAP),
        [(63, None), (64, 4.0), (64, 0.0)],
    )


def test_empty_history_initializes_empty_table(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.start_from(create_dataframe(spark, [transaction(1)]).limit(0))
    assert store.read().isEmpty()
