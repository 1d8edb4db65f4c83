"""Tests for flagging repeat perpetrators when there are too many fraud recipients to broadcast."""

from ledgerhound.operators.broadcasts import MAX_BROADCAST_BYTES
from ledgerhound.operators.recipients import mark_repeat_perpetrators
from tests.support import settings, work_done


def test_rows_of_unmatched_recipients_bypass_shuffles(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id AS tx_id", "id AS step", "'C' || nullif(id % 10000, 0) AS nameDest"
    )
    history_df = df.filter("tx_id < 500").selectExpr("*", "1 AS isFraud")
    with settings(spark, {MAX_BROADCAST_BYTES[0]: 8000}), work_done(
        spark, tmp_path / "log"
    ) as metrics:
        marked_rows = mark_repeat_perpetrators(df, history_df).collect()
    actual = sorted(
        (row.tx_id, row.is_repeat_perpetrator, row.fraud_count_orig)
        for row in marked_rows
    )
    assert actual == [
        (tx_id, *[int(10_000 < tx_id < 10_500)] * 2) for tx_id in range(20_000)
    ]
    assert metrics["shuffled"] < 10_000
