"""Test that the fraud analysis chart subsample, drawn from prefiltered candidates, matches a full-table sample."""

import pytest

from ledgerhound.jobs.analysis import write_fraud_analysis
from ledgerhound.operators import sampling
from ledgerhound.plans import tables
from tests.awkward import create_dataframe, transaction
from tests.support import data_folder, read_csv_output, work_done


def assert_matches_full_data_sample(df, output_dir):
    non_fraud_df = df.filter("isFraud = 0")
    expected_df = non_fraud_df.filter(sampling.in_sample(non_fraud_df, 0.1)).union(
        df.filter("isFraud = 1")
    )
    expected_ids = [
        row[0]
        for row in expected_df.selectExpr("coalesce(string(tx_id), '')").collect()
    ]
    assert sorted(
        row["tx_id"] for row in read_csv_output(output_dir / "chart_subsample.csv")
    ) == sorted(expected_ids)


def test_analysis_reads_less_than_six_full_table_scans(spark, tmp_path):
    history_df = tables.history(spark, data_folder("sf0.01"))
    with work_done(spark, tmp_path / "log") as metrics:
        write_fraud_analysis(history_df, f"{tmp_path}/out").collect()
    assert 0 < metrics["read"] < 6 * history_df.count()
    assert_matches_full_data_sample(history_df, tmp_path / "out")


@pytest.mark.parametrize("others", [0, 60])
def test_duplicate_ids_outside_candidate_set_are_still_sampled(spark, tmp_path, others):
    excluded_id = (
        spark.range(1000, 1100)
        .toDF("tx_id")
        .filter(~sampling.is_sample_candidate(400, 0.1))
        .first()
        .tx_id
    )
    edge_cases = [
        transaction(None),
        transaction(-1, isFraud=None),
        transaction(-2, isFraud=2),
    ]
    frauds = [transaction(-3, isFraud=1, nameOrig=None, type=None)] * 2
    df = create_dataframe(
        spark,
        [
            *[transaction(excluded_id)] * 400,
            *map(transaction, range(others)),
            *edge_cases,
            *frauds,
        ],
    )
    candidates_df = df.filter("isFraud = 0").filter(
        sampling.is_sample_candidate(401 + others, 0.1)
    )
    with pytest.raises(sampling.InsufficientCandidatesError):
        sampling.in_sample(candidates_df, 0.1, total=401 + others)

    summary = write_fraud_analysis(df, str(tmp_path)).first()
    assert (summary.labelled_rows, summary.fraud_types) == (403 + others, [])
    assert (summary.repeat_perpetrators, summary.repeat_victims) == (1, 0)
    assert_matches_full_data_sample(df, tmp_path)


@pytest.mark.parametrize("frauds", [0, 3])
def test_analysis_handles_table_without_non_fraud_rows(spark, tmp_path, frauds):
    df = create_dataframe(spark, [transaction(n, isFraud=1) for n in range(3)]).limit(
        frauds
    )
    summary = write_fraud_analysis(df, str(tmp_path)).first()
    assert (summary.labelled_rows, summary.top_recipient_frauds) == (frauds, frauds)
    assert summary.fraud_types == ["PAYMENT"][:frauds]
    assert_matches_full_data_sample(df, tmp_path)
