import pytest
from pyspark.sql import functions as F

from ledgerhound.llm.fingerprints import (
    SAMPLES,
    fingerprint_documents,
    estimate_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import plan_of

# Each pair holds the weights of the same terms in two documents.
WEIGHT_PAIRS = [
    ([1, 1, 1, 0], [1, 1, 0, 1]),
    ([1], [2]),
    ([30], [100]),
    ([8, 1, 3], [2, 5, 3]),
    ([2, 0], [0, 2]),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    num_trials = 300
    rows = [
        (
            pair_id,
            trial,
            side,
            " ".join(
                f"w{trial}-{term} " * weight for term, weight in enumerate(weights)
            ),
        )
        for pair_id, pair in enumerate(WEIGHT_PAIRS)
        for side, weights in enumerate(pair)
        for trial in range(num_trials)
    ]
    docs_df = documents(spark, rows, "pair long, trial long, side long, text string")
    collision_rates_df = (
        fingerprint_documents(docs_df, keep=["pair", "trial"])
        .groupBy("pair", "trial")
        .agg(F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other"))
        .groupBy("pair")
        .agg(F.avg(estimate_similarity(F.col("one"), F.col("other"))))
    )
    expected = {
        pair_id: sum(map(min, *pair)) / sum(map(max, *pair))
        for pair_id, pair in enumerate(WEIGHT_PAIRS)
    }
    assert dict(collision_rates_df.collect()) == pytest.approx(
        expected, abs=2 / (num_trials * SAMPLES) ** 0.5
    )


def test_edge_case_rows_get_fingerprints_that_depend_only_on_words(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, " one\n")]
    fingerprints_df = fingerprint_documents(documents(spark, rows))
    assert (
        "Python" not in plan_of(fingerprints_df)
        and plan_of(fingerprints_df).count("Exchange") == 1
    )
    actual = fingerprints_df.collect()
    by_id = dict(actual)
    assert len(actual) == len(rows)
    assert by_id[0] == by_id[1] == by_id[2] and by_id[3] == by_id[None]
    assert len(set(by_id.values())) == len(EDGE_CASE_TEXTS) - 2
    assert {len(value) for value in by_id.values()} == {8 * SAMPLES}


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
