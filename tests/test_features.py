import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhound.models.components import with_principal_components
from ledgerhound.operators import features, recipients
from ledgerhound.operators.correlation import compute_collinearity, compute_correlations
from ledgerhound.operators.features import SENDER_FEATURES, engineer_features
from ledgerhound.operators.rings import find_rings
from ledgerhound.plans import tables
from tests.awkward import create_dataframe, transaction
from tests.support import assert_same_rows, data_folder, plan_of, settings, work_done

# A synthetic set of transactions, small enough to verify by hand.
EXAMPLE = [
    (1, 1, "C1", 100, "M1", 0),
    (2, 2, "C1", 100, "C9", 0),
    (3, 2, "C1", 1000, "C9", 1),
    (4, 10, "C1", 0, "M1", 0),
    (5, 20, "C1", 50, "C8", 0),
    (6, 24, "C1", 200, "M2", 0),
    (7, 50, "C1", 300, "C9", 0),
    (8, 3, "C2", 10_000_000, "C9", 1),
    (9, 1, "C3", 10, "C8", 0),
    (10, 28, "C3", 5000, "C8", 1),
]


@pytest.fixture
def example(spark):
    schema = "tx_id long, step long, nameOrig string, amount long, nameDest string, isFraud int"
    return spark.createDataFrame(EXAMPLE, schema)


def collect_by_id(df, *columns):
    return {row[0]: row[1:] for row in df.select("tx_id", *columns).collect()}


def test_sender_features_match_expected_values(example):
    result = collect_by_id(engineer_features(example), *SENDER_FEATURES)
    assert len(result) == 10
    assert result[1] == pytest.approx(
        (4.615121, 1, 4.615121, None, 1, 0, 8, 1), abs=1e-6
    )
    assert result[3] == pytest.approx(
        (6.908755, 3, 16.138996, 4.615121, 1, 2.293634, 0, 0), abs=1e-6
    )
    assert result[7] == pytest.approx(
        (5.707110, 6, 31.081237, 4.229021, 2.306779, 0.640759, 26, 0), abs=1e-6
    )
    assert result[10] == pytest.approx(
        (8.517393, 2, 10.915288, 2.397895, 1, 6.119498, 27, 0), abs=1e-6
    )


def test_global_shift_uses_previous_sender_stats_for_first_rows(example):
    result = collect_by_id(
        features.build_global_shift_features(example),
        "sender_mean",
        "sender_std",
        "zscore_amount",
    )
    assert 1 not in result
    assert result[8] == pytest.approx((4.440177, 2.178638, 5.360192), abs=1e-6)
    assert result[9] == pytest.approx((16.118096, 1, -13.720200), abs=1e-6)


def test_one_transaction_per_sender_gives_zero_gap_and_empty_global_shift_features(
    example,
):
    single_tx_df = example.filter("tx_id IN (1, 8, 9)")
    assert set(
        collect_by_id(engineer_features(single_tx_df), features.TIME_GAP).values()
    ) == {(0,)}
    assert features.build_global_shift_features(single_tx_df).isEmpty()


def test_window_size_first_gap_and_ordering_are_configurable(example):
    rows = engineer_features(
        example.orderBy(F.desc("tx_id")), 2, first_gap=1.5, ordered=True
    ).collect()
    assert [row.tx_id for row in rows] == list(range(1, 11))
    assert [row.tx_count_6hr for row in rows] == [1, 2, 2, 2, 2, 2, 2, 1, 1, 2]
    assert rows[0].time_since_last_tx == 1.5


def test_incomplete_row_is_dropped_but_counts_toward_history(example):
    df = example.withColumn("memo.text", F.when(F.col("tx_id") != 9, "x"))
    result = collect_by_id(engineer_features(df), "is_first_tx")
    assert 9 not in result
    assert result[10] == (0,)


def test_handles_infinite_amounts_and_extreme_steps(spark):
    df = create_dataframe(
        spark,
        [
            transaction(1, step=-(2**63), amount=math.inf),
            transaction(2, step=2**63 - 1, oldbalanceOrg=-math.inf),
            transaction(3, step=2**63 - 1),
        ],
    )
    result = collect_by_id(engineer_features(df), "sender_mean", features.TIME_GAP)
    assert result == {2: (None, 2.0**64), 3: (pytest.approx(math.log(11)), 0)}
    assert collect_by_id(features.find_incomplete_rows(df), "fault_columns") == {
        1: ("amount",)
    }
    assert collect_by_id(
        features.with_sender_velocity(df), "tx_count_last_6_steps"
    ) == {1: (1,), 2: (2,), 3: (2,)}


def test_rejects_invalid_input(example):
    with pytest.raises(TypeError):
        engineer_features(EXAMPLE)
    for column in "step", "amount", "nameOrig", "isFraud":
        with pytest.raises(ValueError, match=column):
            engineer_features(example.drop(column))
    with pytest.raises(ValueError, match="numeric"):
        engineer_features(example.withColumn("step", F.col("step").cast("string")))
    with pytest.raises(ValueError, match="at least 1"):
        engineer_features(example, window_size=0)


def test_all_sender_features_share_one_window(spark):
    plan = plan_of(
        engineer_features(tables.history(spark, data_folder("sf0.001")), first_gap=1.0)
    )
    assert plan.count("Exchange") == plan.count("Window [") == 1


def test_shuffles_each_row_once_with_skewed_sender(spark, tmp_path):
    history_df = tables.history(spark, data_folder("sf0.1"))
    skewed_df = history_df.withColumn(
        "nameOrig", F.when(F.col("tx_id") % 3 == 0, "hot").otherwise(F.col("nameOrig"))
    )
    with work_done(spark, tmp_path / "log") as metrics:
        engineer_features(skewed_df).write.format("noop").mode("append").save()
    assert 0.95 < metrics["shuffled"] / history_df.count() < 1.05


def test_completeness_check_columns_are_pruned_before_shuffle(spark):
    features_df = engineer_features(
        tables.history(spark, data_folder("sf0.001")), first_gap=1.0
    )
    plan = plan_of(features_df.select("zscore_amount"))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "newbalanceDest" in before_shuffle
    assert "newbalanceDest" not in after_shuffle


def test_recipient_features_support_custom_column_names(example):
    df = example.withColumnsRenamed(
        {"step": "hour_no", "nameDest": "payee", "isFraud": "stolen"}
    )
    column_names = {"step": "hour_no", "recipient": "payee", "label": "stolen"}

    def collect_fraud_counts(mark_fn) -> list[int]:
        return [
            row.fraud_count_orig
            for row in mark_fn(df.drop("stolen"), df, **column_names)
            .sort("tx_id")
            .collect()
        ]

    assert collect_fraud_counts(recipients.mark_repeat_perpetrators) == [
        0,
        0,
        0,
        0,
        0,
        0,
        2,
        1,
        0,
        0,
    ]
    assert collect_fraud_counts(recipients.mark_time_blind) == [
        0,
        13,
        13,
        0,
        2,
        0,
        13,
        13,
        2,
        2,
    ]


def test_chain_star_and_self_loop_each_form_one_ring(spark):
    edges = (
        [(f"A{n:04}", f"A{n + 1:04}") for n in range(2000)]
        + [(f"B{n}", "B") for n in range(50)]
        + [("C", "C")] * 2
    )
    fraud_df = create_dataframe(
        spark,
        [
            transaction(n, nameOrig=a, nameDest=b, isFraud=1)
            for n, (a, b) in enumerate(edges)
        ],
    )
    rings_df = (
        find_rings(fraud_df).groupBy("ring_id", "ring_accounts", "ring_frauds").count()
    )
    assert_same_rows(
        rings_df, [("A0000", 2001, 2000, 2001), ("B", 51, 50, 51), ("C", 1, 2, 1)]
    )


def test_rings_spanning_batches_match_reference_connected_components(spark):
    edges = [
        (f"A{a}", f"A{b}")
        for a, b in np.random.default_rng(3).integers(400, size=(300, 2))
    ]
    ring_by_account = {}
    for a, b in edges:
        merged = ring_by_account.get(a, {a}) | ring_by_account.get(b, {b})
        ring_by_account |= dict.fromkeys(merged, merged)
    fraud_df = create_dataframe(
        spark,
        [
            transaction(n, nameOrig=a, nameDest=b, isFraud=1)
            for n, (a, b) in enumerate(edges)
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        rings_df = find_rings(fraud_df).select("account", "ring_id", "ring_accounts")
    assert_same_rows(
        rings_df,
        [(account, min(ring), len(ring)) for account, ring in ring_by_account.items()],
    )


def test_finds_no_rings_without_fraud(spark):
    assert find_rings(create_dataframe(spark, [transaction(1)])).isEmpty()


@pytest.fixture
def related_columns():
    rng = np.random.default_rng(5)
    return rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) * [1, 1e6, 1e-3, 5] + [
        0,
        1e9,
        0,
        3,
    ]


def test_correlations_are_independent_of_batch_size(spark, related_columns):
    df = spark.createDataFrame(related_columns.tolist(), list("abcd"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            compute_correlations(df, [("a", "b")]),
            [("a", "b", 400, np.corrcoef(related_columns.T)[0, 1])],
        )


def test_collinearity_matches_least_squares_regression(spark, related_columns):
    df = spark.createDataFrame(related_columns.tolist(), list("abcd"))
    df = df.withColumns({"constant": F.lit(0.1), "twin": -2 * F.col("d")})
    result = {
        row.feature: row[1:] for row in compute_collinearity(df, df.columns).collect()
    }
    scaled = (related_columns - related_columns.mean(axis=0)) / related_columns.std(
        axis=0
    )
    (residual,) = np.linalg.lstsq(scaled[:, 1:], scaled[:, 0])[1]
    assert result["a"][0] == pytest.approx(1 - residual / len(scaled), abs=1e-9)
    assert result["twin"] == pytest.approx((1, "d", -1), abs=1e-9)
    assert result["constant"] == (None, None, None)


def test_principal_components_match_svd(spark, related_columns):
    df = spark.createDataFrame(related_columns.tolist(), list("abcd"))
    actual = with_principal_components(df, df.columns, 3).drop(*df.columns).collect()
    scaled = (related_columns - related_columns.mean(axis=0)) / related_columns.std(
        axis=0
    )
    components = [
        row * np.sign(max(row, key=abs))
        for row in np.linalg.svd(scaled, full_matrices=False)[2][:3]
    ]
    np.testing.assert_allclose(actual, scaled @ np.transpose(components), atol=1e-8)
