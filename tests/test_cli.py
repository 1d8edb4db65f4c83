import logging

import pytest

from ledgerhound.cli import main
from ledgerhound.jobs.history import HistoryStore
from ledgerhound.plans.loading import MERGE_FEED_INTO_LOG_SQL
from ledgerhound.plans.streams import STREAM_PERPETRATOR_ALERTS_SQL
from ledgerhound.sources.stored_table import StoredTable
from tests import awkward
from tests.support import assert_matches_sql, read_csv_output

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(autouse=True)
def quiet_afterwards():
    """Reset the log level after each test, since CLI commands enable library logging process-wide."""
    yield
    logging.getLogger("ledgerhound").setLevel(logging.NOTSET)


def test_train_and_score_on_csv_export(tmp_path, caplog):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "\n".join(awkward.csv_lines(awkward.history_rows())), encoding="utf-8"
    )
    path_args = ["--input", str(csv_path), "--output", str(tmp_path)]
    with caplog.at_level("INFO", logger="ledgerhound"):
        assert main(["train", *path_args, "--trees", "2", "--depth", "2"]) == 0
        assert main(["score", *path_args, "--model", f"{tmp_path}/model"]) == 0
    assert f"Loaded {len(awkward.history_rows())} rows" in caplog.text
    assert "fraud weight" in caplog.text
    assert {
        row["predicted_isFraud"]
        for row in read_csv_output(tmp_path / "predictions.csv")
    } <= {"0", "1"}


def test_runs_query_by_name(awkward_data, tmp_path, caplog, capsys):
    assert main(["queries"]) == 0
    assert "roc_auc: Each model's exact area" in capsys.readouterr().out
    with caplog.at_level("INFO", logger="ledgerhound"):
        assert (
            main(
                ["query", "roc_auc", "--input", awkward_data, "--output", str(tmp_path)]
            )
            == 0
        )
    assert len(read_csv_output(tmp_path / "roc_auc.csv")) == 4


def test_query_writes_reports_to_output_dir(awkward_data, tmp_path):
    assert (
        main(
            [
                "query",
                "prepare_subsample_job",
                "--input",
                awkward_data,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    rows = read_csv_output(tmp_path / "prepare_subsample_job.csv")
    sampled_ids = {row["tx_id"] for row in rows if row["in_sample"] == "true"}
    assert sampled_ids == {
        row["tx_id"] for row in read_csv_output(tmp_path / "subsample.csv")
    }


def test_update_and_stream_commands_process_feed(spark, awkward_data, tmp_path):
    path_args = [
        "--input",
        f"{awkward_data}/txn_feed.parquet",
        "--output",
        str(tmp_path),
    ]
    history_args = ["--history", f"{awkward_data}/txn_log.parquet"]
    assert main(["update", *path_args, *history_args]) == 0
    assert_matches_sql(
        HistoryStore(spark, str(tmp_path)).read(), MERGE_FEED_INTO_LOG_SQL, awkward_data
    )

    assert main(["stream", "perpetrator-alerts", "--once", *path_args]) == 1
    assert (
        main(["stream", "perpetrator-alerts", "--once", *path_args, *history_args]) == 0
    )
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/alerts").read(),
        STREAM_PERPETRATOR_ALERTS_SQL,
        awkward_data,
    )


def test_missing_input_logs_message_and_returns_nonzero_exit_code(tmp_path, caplog):
    with caplog.at_level("INFO", logger="ledgerhound"):
        assert (
            main(
                [
                    "profile",
                    "--input",
                    f"{tmp_path}/absent.csv",
                    "--output",
                    str(tmp_path),
                ]
            )
            == 1
        )
    assert "There is no file or folder" in caplog.text
