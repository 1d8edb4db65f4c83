"""Tests for the materialized training set."""

from ledgerhound.jobs.training import TrainingSet
from tests.awkward import create_dataframe, transaction
from tests.support import plan_of


def test_training_set_scan_prunes_unused_columns(spark):
    rows = [
        transaction(1),
        transaction(2, isFraud=1),
        transaction(3, newbalanceDest=None),
    ]
    ids_df = TrainingSet.prepare(create_dataframe(spark, rows)).rows.select("tx_id")
    assert "newbalanceDest" not in plan_of(ids_df)
    assert sorted(row.tx_id for row in ids_df.collect()) == [1, 2]
