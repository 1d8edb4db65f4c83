"""Inputs are sent to tasks in a compact encoding that decodes to exactly the model's feature vector."""

import pytest

from ledgerhound.models.classifier import build_training_examples
from ledgerhound.models.preprocessing import Preprocessor
from ledgerhound.models.vectors import to_array_column, to_matrix


@pytest.mark.parametrize("size", [0, 1, 300])
def test_compact_inputs_match_feature_vector_and_do_not_grow_with_cardinality(
    spark, size
):
    df = spark.createDataFrame(
        [
            (1, 1, 5.0, "k0", 7),
            (2, 0, None, "k299", None),
            (3, 0, float("inf"), None, 0),
            (4, 0, float("nan"), "?", 1),
        ],
        "tx_id long, isFraud int, fee double, kind string, visits int",
    ).coalesce(1)
    preprocessor = Preprocessor(
        {"fee": 1.0}, {"fee": 3.0}, {"kind": [f"k{n}" for n in range(size)]}, ["visits"]
    )
    expected = [vector for (vector,) in df.select(preprocessor.array()).collect()]
    examples_df = build_training_examples(df, preprocessor, 1.0)
    encoded_inputs = examples_df.toArrow()["inputs"].combine_chunks()
    assert to_matrix(encoded_inputs).tolist() == expected
    assert [
        vector
        for (vector,) in examples_df.select(
            to_array_column(examples_df, "inputs")
        ).collect()
    ] == expected
    assert encoded_inputs.nbytes <= 24 * len(encoded_inputs)
