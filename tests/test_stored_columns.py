"""A training set prepared for specific model inputs stores only the columns it needs."""

from ledgerhound.jobs.training import TrainingSet
from ledgerhound.models.preprocessing import MODEL_INPUTS, with_model_columns
from tests.awkward import create_dataframe, transaction
from tests.support import assert_same_rows


def test_unused_columns_are_pruned_but_still_checked_for_completeness(spark):
    rows = [
        transaction(n, step=n, amount=n + 1.0, newbalanceDest=None if n == 2 else 1.0)
        for n in range(5)
    ]
    full_df, pruned_df = (
        TrainingSet.prepare(create_dataframe(spark, rows), inputs=inputs).rows
        for inputs in (None, MODEL_INPUTS)
    )
    assert {"newbalanceDest", "sender_mean"} <= set(full_df.columns) - set(
        pruned_df.columns
    )
    required_columns = ["tx_id", "isFraud", "split", *MODEL_INPUTS.columns]
    actual = with_model_columns(pruned_df).select(required_columns).collect()
    assert sorted(row.tx_id for row in actual) == [0, 1, 3, 4]
    assert_same_rows(actual, with_model_columns(full_df).select(required_columns))
