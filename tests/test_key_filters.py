"""Tests that joins with too many keys to broadcast avoid shuffling most unmatched rows."""

from ledgerhound.jobs.history import FeatureStore
from ledgerhound.operators.broadcasts import MAX_BROADCAST_BYTES
from ledgerhound.operators.features import engineer_features
from ledgerhound.operators.joins import anti_join, prefilter_by_keys
from tests.awkward import create_dataframe, transaction
from tests.support import assert_same_rows, settings, work_done


def test_anti_join_with_many_keys_shuffles_few_full_rows(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id", "string(id) AS memo")
    keys_df = spark.range(0, 20_000, 20)
    with settings(spark, {MAX_BROADCAST_BYTES[0]: 8000}), work_done(
        spark, tmp_path / "log"
    ) as metrics:
        unmatched_rows = anti_join(df, keys_df, ["id"]).collect()
    assert sorted(unmatched_rows) == [(n, str(n)) for n in range(20_000) if n % 20]
    # The join keys alone account for 21,000 shuffled rows.
    assert metrics["shuffled"] < 28_000


def test_prefilter_keeps_matches_when_key_types_differ(spark):
    keys_df = spark.range(5).selectExpr("int(id) AS id")
    assert {
        row.id for row in prefilter_by_keys(spark.range(9), keys_df, ["id"]).collect()
    } >= set(range(5))


def test_refresh_with_too_many_senders_to_broadcast_matches_full_recompute(
    spark, tmp_path
):
    history = [
        transaction(n, nameOrig=f"C{n % 30}", step=n // 7, amount=1.0 + n)
        for n in range(150)
    ]
    feed = [
        transaction(n, nameOrig=f"C{n % 37}", step=n % 25, amount=2.0 + n)
        for n in range(140, 160)
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.start_from(create_dataframe(spark, history))
    with settings(spark, {MAX_BROADCAST_BYTES[0]: 128}):
        store.refresh(create_dataframe(spark, feed))
        refreshed_rows = store.read().collect()
    assert_same_rows(
        refreshed_rows, engineer_features(create_dataframe(spark, history[:140] + feed))
    )
