"""Tests that with_features_or_nulls returns complete and incomplete rows in a single scan."""

import pytest

from ledgerhound.operators.features import (
    TIME_GAP,
    SENDER_FEATURES,
    engineer_features,
    find_incomplete_rows,
    with_features_or_nulls,
)
from ledgerhound.operators.skew import MAX_TASK_ROWS, MIN_TASK_ROWS
from tests.awkward import create_dataframe, transaction
from tests.support import assert_same_rows, settings, work_done


def test_result_scans_input_once(spark, tmp_path):
    rows = [
        transaction(n, step=n if n % 7 else None, isFraud=0 if n % 5 else None)
        for n in range(100)
    ]
    create_dataframe(spark, rows).write.parquet(f"{tmp_path}/rows")
    result_df = with_features_or_nulls(spark.read.parquet(f"{tmp_path}/rows"))
    with work_done(spark, tmp_path / "log") as metrics:
        assert len(result_df.collect()) == 100
    assert metrics["read"] == 100


@pytest.mark.parametrize("task_rows", [8, 1000], ids=["sliced", "whole"])
def test_rows_with_null_sender_or_step_are_kept_without_affecting_features(
    spark, task_rows
):
    hot_key_rows = [
        transaction(n, nameOrig="busy", step=3 * n, amount=1.0 + n if n % 9 else None)
        for n in range(100)
    ]
    null_key_rows = [
        *[transaction(100, nameOrig=None, step=5)] * 150,
        *[transaction(101, nameOrig="busy", step=None)] * 2,
        transaction(None, nameOrig="busy", step=None),
        transaction(102, nameOrig=None, step=None),
    ]
    df = create_dataframe(
        spark, [*hot_key_rows, *null_key_rows, transaction(103, nameOrig="")]
    )
    with settings(spark, {MIN_TASK_ROWS[0]: task_rows, MAX_TASK_ROWS[0]: task_rows}):
        result_df = with_features_or_nulls(df)
    assert result_df.columns == [*df.columns, "is_complete", *SENDER_FEATURES]
    assert_same_rows(
        result_df.filter("is_complete").drop("is_complete"), engineer_features(df)
    )
    assert result_df.filter("tx_id = 103").first()[TIME_GAP] == 3
    incomplete_rows = find_incomplete_rows(df).drop("fault_columns").collect()
    assert_same_rows(
        result_df.filter("NOT is_complete"),
        [(*row, False, *[None] * 8) for row in incomplete_rows],
    )


def test_empty_input_returns_empty_result(spark):
    assert with_features_or_nulls(
        create_dataframe(spark, [transaction(1)]).limit(0)
    ).isEmpty()
