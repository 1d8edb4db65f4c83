"""Streaming jobs produce their specified results across micro-batches, failures and restarts."""

import itertools
import os
import signal
import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.plans import scoring, streams, tables
from ledgerhound.schema import FEED, INBOX, SCORES
from ledgerhound.streaming import accounts, monitors
from ledgerhound.streaming.arrivals import WatchedFolder, parquet_stream, replay
from ledgerhound.streaming.folder import (
    ADDED_COLUMNS,
    FileAudit,
    FolderScoring,
    watch_folder,
)
from ledgerhound.streaming.subsample import IncrementalSubsample
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    read_csv_output,
    work_done,
)


def run_with_a_failure(spark, job_factory, rows, schema, base_dir: Path):
    """Stream the rows as three files, restarting after the second batch fails between its write and its commit."""
    rows_per_file = len(rows) // 3 + 1
    chunks = enumerate(itertools.batched(rows, rows_per_file))

    def stream_next_file():
        index, chunk = next(chunks)
        awkward.write_table(
            base_dir / "landing" / f"{index}.parquet", list(chunk), schema
        )
        return parquet_stream(spark, f"{base_dir}/landing", schema)

    job_factory().run(stream_next_file())
    failing_job = job_factory()
    original_handle = failing_job.handle

    def write_then_fail(batch, version):
        original_handle(batch, version)
        raise OSError("the machine is gone")

    failing_job.handle = write_then_fail
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        failing_job.run(stream_next_file())
    job = job_factory()
    job.run(stream_next_file())
    return job


@pytest.mark.parametrize(
    ("monitor", "rows", "schema", "statement"),
    [
        (
            monitors.StepFraudShare,
            awkward.feed_rows,
            FEED,
            streams.STREAM_STEP_FRAUD_SHARE_SQL,
        ),
        (
            monitors.SenderProfiles,
            awkward.feed_rows,
            FEED,
            streams.STREAM_SENDER_PROFILES_SQL,
        ),
        (
            monitors.SenderVelocity,
            awkward.feed_rows,
            FEED,
            streams.STREAM_SENDER_VELOCITY_SQL,
        ),
        (
            monitors.DailyConfusion,
            awkward.score_rows,
            SCORES,
            streams.STREAM_DAILY_CONFUSION_SQL,
        ),
    ],
    ids=["steps", "profiles", "velocity", "confusion"],
)
def test_monitors_count_each_row_once(
    spark, awkward_data, tmp_path, monitor, rows, schema, statement
):
    job = run_with_a_failure(
        spark, lambda: monitor(spark, str(tmp_path)), rows(), schema, tmp_path
    )
    assert_matches_sql(job.result(), statement, awkward_data)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (accounts.SenderZScores, streams.STREAM_SENDER_ZSCORES_SQL),
        (accounts.PerpetratorAlerts, streams.STREAM_PERPETRATOR_ALERTS_SQL),
        (accounts.FraudRecipients, streams.STREAM_FRAUD_HISTORY_SQL),
    ],
    ids=["zscores", "alerts", "recipients"],
)
def test_account_jobs_preserve_state_and_ignore_duplicates(
    spark, awkward_data, tmp_path, kind, statement
):
    sorted_rows = sorted(
        awkward.feed_rows(),
        key=lambda row: (row["arrived_at"], row["step"] or 0, row["tx_id"]),
    )
    history_df = tables.history(spark, awkward_data)
    rows = sorted_rows + sorted_rows[::4]
    job = run_with_a_failure(
        spark, lambda: kind(spark, str(tmp_path), history_df), rows, FEED, tmp_path
    )
    assert_matches_sql(job.result(), statement, awkward_data)


def test_zscores_are_independent_of_micro_batch_boundaries(spark, tmp_path):
    rows = [
        awkward.transaction(
            n, amount=n * 9.0, arrived_at=awkward.START + timedelta(hours=n)
        )
        for n in range(6)
    ]
    history_df = awkward.create_dataframe(spark, [awkward.transaction(99)])

    def compute_zscores(name: str, files: list[list[dict]], max_bytes: int | None):
        for index, file_rows in enumerate(files):
            awkward.write_table(
                tmp_path / name / "in" / f"{index}.parquet", file_rows, FEED
            )
            os.utime(
                tmp_path / name / "in" / f"{index}.parquet", (1e9 + index, 1e9 + index)
            )
        job = accounts.SenderZScores(spark, f"{tmp_path}/{name}/out", history_df)
        job.run(parquet_stream(spark, f"{tmp_path}/{name}/in", FEED, max_bytes))
        return job.result()

    interleaved = [rows[::2], rows[1::2]]
    single_batch_df = compute_zscores(
        "whole", interleaved, accounts.SenderZScores.max_batch_bytes
    )
    assert_same_rows(
        compute_zscores("cut", [rows[:3], rows[3:]], max_bytes=1), single_batch_df
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        compute_zscores("refused", interleaved, max_bytes=1)


def test_micro_batch_reads_do_not_scale_with_history_size(spark, tmp_path):
    batch_rows = [
        awkward.transaction(tx_id, nameOrig=f"C{tx_id % 7}")
        for tx_id in (5, 10**7, 10**7 + 1)
    ]
    records_read = []
    for size in 100_000, 600_000:
        history_df = spark.range(size).selectExpr(
            "id tx_id", "'C' || id nameOrig", "id step", "double(id) amount"
        )
        job = accounts.SenderZScores(spark, f"{tmp_path}/{size}", history_df)
        with work_done(spark, tmp_path / f"log{size}") as metrics:
            job.handle(awkward.create_dataframe(spark, batch_rows, FEED), version=1)
        records_read.append(metrics["read"])
        assert_same_rows(
            job.result().select("tx_id", "earlier_rows"), [(10**7, 1), (10**7 + 1, 1)]
        )
    assert 0 < records_read[1] < 1.5 * records_read[0] < 20_000


def test_recipient_recount_reads_do_not_scale_with_history_size(spark, tmp_path):
    batch_rows = [
        awkward.transaction(0, nameDest="C0", step=1, isFraud=0),
        awkward.transaction(1, nameDest="C1", step=3, isFraud=0),
        awkward.transaction(10**7, nameDest="C0", step=None, isFraud=1),
    ]
    records_read = []
    for size in 90_000, 540_000:
        history_df = spark.range(size).selectExpr(
            "id tx_id",
            "'C' || if(id % 3 = 0, 0, id) nameDest",
            "if(id = 0, 1, 2 + id % 5) step",
            "1 isFraud",
        )
        job = accounts.FraudRecipients(spark, f"{tmp_path}/{size}", history_df)
        with work_done(spark, tmp_path / f"log{size}") as metrics:
            job.handle(awkward.create_dataframe(spark, batch_rows, FEED), version=1)
        records_read.append(metrics["read"])
        recipients_df = job.result().where("nameDest in ('C0', 'C1', 'C2')")
        assert_same_rows(recipients_df, [("C0", size // 3, 2, 6), ("C2", 1, 4, 4)])
    assert 0 < records_read[1] < 1.5 * records_read[0] < 20_000


def test_subsample_is_independent_of_micro_batch_boundaries(
    spark, awkward_data, tmp_path
):
    job = run_with_a_failure(
        spark,
        lambda: IncrementalSubsample(spark, str(tmp_path)),
        awkward.feed_rows(),
        FEED,
        tmp_path,
    )
    expected_df = streams.stream_stratified_subsample(spark, awkward_data)
    assert "isFlaggedFraud" not in job.result().columns
    assert_same_rows(
        job.result().select("tx_id"), expected_df.where("in_sample").select("tx_id")
    )


def test_subsample_keeps_all_fraud_and_about_ten_percent_of_non_fraud(spark):
    pdf = streams.stream_stratified_subsample(spark, data_folder("sf0.01")).toPandas()
    non_fraud_in_sample = pdf.in_sample[pdf.isFraud == 0]
    assert pdf.tx_id.is_unique
    assert pdf.in_sample[pdf.isFraud == 1].all()
    assert not pdf.in_sample[~pdf.isFraud.isin([0, 1])].any()
    assert (
        abs(non_fraud_in_sample.sum() - len(non_fraud_in_sample) / 10)
        <= 1.5 * len(non_fraud_in_sample) ** 0.5
    )


def test_folder_scoring_writes_each_file_once_despite_a_failure(
    spark, awkward_data, tmp_path
):
    model = tables.load_saved_model(spark, awkward_data)
    files = awkward.inbox_rows()
    reordered_files = files[::3] + files[1::3] + files[2::3]
    job = run_with_a_failure(
        spark,
        lambda: FolderScoring(spark, str(tmp_path), model),
        reordered_files,
        INBOX,
        tmp_path,
    )
    assert_matches_sql(job.result(), scoring.WATCH_FOLDER_SCORING_JOB_SQL, awkward_data)
    assert_matches_sql(
        job.write_manifest(), scoring.SCORING_RESTART_MANIFEST_SQL, awkward_data
    )
    assert job.audit.read().count() == len(files)


@pytest.mark.usefixtures("as_if_large")
def test_watch_folder_scores_each_file_separately(spark, awkward_data, tmp_path):
    contents = {file["path"]: file["content"] for file in awkward.inbox_rows()}
    inbox = tmp_path / "in"
    predictions_dir = tmp_path / "out" / "predictions"

    def write_and_score(*names: str) -> FolderScoring:
        for name in names:
            (inbox / name).parent.mkdir(exist_ok=True)
            (inbox / name).write_bytes(contents[name].encode())
        return watch_folder(
            spark,
            str(inbox),
            f"{awkward_data}/model_leaves.parquet",
            f"{tmp_path}/out",
            every=None,
        )

    def find_output(stem: str) -> Path:
        (output_dir,) = predictions_dir.glob(
            f"*/predictions_{stem}_????????_??????.csv"
        )
        return output_dir

    assert write_and_score().result().isEmpty()
    write_and_score("memo.csv", "surplus.csv", "upper.CSV", "archive/old.csv")
    initial_parts = set(predictions_dir.glob("*/*/part-*"))
    job = write_and_score("bulk.csv", "reordered.csv", "header only.csv")

    assert initial_parts < set(predictions_dir.glob("*/*/part-*"))
    assert dict(
        job.audit.read()
        .where("status <> 'accepted'")
        .select("path", "status")
        .collect()
    ) == {
        "surplus.csv": "malformed",
        "upper.CSV": "ignored",
    }
    (memo_row,) = read_csv_output(find_output("memo"))
    assert list(memo_row) == [*awkward.HEADER.split(","), "memo", *ADDED_COLUMNS]
    assert (memo_row["memo"], memo_row["sender_mean"]) == ('a, "b" é', "")
    assert list(read_csv_output(find_output("reordered"))[0]) == [
        *reversed(awkward.HEADER.split(",")),
        *ADDED_COLUMNS,
    ]
    assert read_csv_output(find_output("header only")) == []

    bulk_rows = (
        job.result()
        .join(job.audit.read().where("path = 'bulk.csv'"), "file_id")
        .sort("row_no")
        .collect()
    )
    assert len(list(find_output("bulk").glob("part-*"))) > 1
    written_rows = [
        (float(row["amount"]), float(row["fraud_probability"]))
        for row in read_csv_output(find_output("bulk"))
    ]
    assert written_rows == [(row.amount, row.fraud_probability) for row in bulk_rows]


def test_audit_records_every_file_status_and_logs_rejections(spark, tmp_path, caplog):
    inbox = WatchedFolder(spark, f"{tmp_path}/in", f"{tmp_path}/journal")
    job = FileAudit(spark, f"{tmp_path}/out")
    # Synthetic files, 50 of which have an invalid header.
    contents = {f"bad{index}.csv": "what\n" for index in range(50)} | {"zero.csv": ""}
    for name, text in (
        contents
        | dict.fromkeys(["_x.csv", ".y.csv", "gone.csv"], f"{awkward.HEADER}\n1\n")
    ).items():
        (tmp_path / "in" / name).write_text(text)
    inbox.poll()
    (tmp_path / "in" / "gone.csv").unlink()
    job.run(inbox.stream())
    expected = dict.fromkeys(contents, "missing_columns") | dict.fromkeys(
        ["_x.csv", ".y.csv"], "accepted"
    )
    expected |= {"zero.csv": "empty", "gone.csv": "missing"}
    assert dict(job.result().select("path", "status").collect()) == expected
    assert sum(message.startswith("Skipped bad") for message in caplog.messages) == 50
    assert (
        "Skipped gone.csv as missing: it was gone before it could be read"
        in caplog.messages
    )


def test_file_added_after_startup_is_discovered(spark, tmp_path):
    inbox = WatchedFolder(spark, f"{tmp_path}/in", f"{tmp_path}/journal")
    job = FileAudit(spark, f"{tmp_path}/out")
    file_counter = itertools.count()

    def poll_then_write_file() -> None:
        inbox.poll()
        (tmp_path / "in" / f"_{next(file_counter)}.csv").write_text(awkward.HEADER)

    job.run(inbox.stream(), every="1 second", max_batches=1, poll=poll_then_write_file)
    assert ("_0.csv", "accepted") in job.result().select("path", "status").collect()


def test_file_replaced_by_rename_is_processed_as_new(spark, tmp_path):
    inbox = WatchedFolder(spark, f"{tmp_path}/in", f"{tmp_path}/journal")
    job = FileAudit(spark, f"{tmp_path}/out")
    # A synthetic file with an invalid header, followed by its corrected version.
    for text in "what\n", awkward.HEADER:
        (tmp_path / "draft").write_text(text)
        (tmp_path / "draft").replace(tmp_path / "in" / "day.csv")
        inbox.poll()
        inbox.poll()
        job.run(inbox.stream())
    assert_same_rows(
        job.result().select("path", "status"),
        [("day.csv", "missing_columns"), ("day.csv", "accepted")],
    )


def test_job_processes_pending_files_after_restart(spark, awkward_data, tmp_path):
    inbox_df = tables.read_raw_table(spark, awkward_data, tables.INBOX_TABLE)
    stream_df = replay(inbox_df, f"{tmp_path}/landing", deliveries=2)
    job = FileAudit(spark, f"{tmp_path}/out")
    job.run(stream_df, max_batches=1)
    assert 0 < job.result().count() < inbox_df.count()
    job.run(stream_df)
    assert_same_rows(job.result().select("file_id"), inbox_df.select("file_id"))


def test_watch_folder_fails_fast_without_a_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        watch_folder(spark, f"{tmp_path}/in", f"{tmp_path}/model", f"{tmp_path}/out")


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_watch_folder_shuts_down_gracefully_on_signal(
    spark, awkward_data, tmp_path, monkeypatch, number
):
    original_await = StreamingQuery.awaitTermination
    original_handler = signal.getsignal(number)

    def schedule_signal_and_wait(query, timeout):
        threading.Timer(
            0.2, signal.pthread_kill, [threading.get_ident(), number]
        ).start()
        return original_await(query, timeout)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", schedule_signal_and_wait)
    watch_folder(
        spark,
        f"{tmp_path}/in",
        f"{awkward_data}/model_leaves.parquet",
        f"{tmp_path}/out",
        every="1 second",
    )
    assert not spark.streams.active
    assert signal.getsignal(number) == original_handler
