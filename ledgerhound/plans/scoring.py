"""Scoring of feed batches, incoming files and the transaction history with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.jobs.scoring import (
    compare_with_full_history,
    explain_alerts,
    measure_input_drift,
    score_batches,
    predict_batches,
)
from ledgerhound.jobs.training import TrainingSet, model_path, train_boosted_model
from ledgerhound.models.classifier import FraudModel
from ledgerhound.models.preprocessing import MODEL_INPUTS
from ledgerhound.models.scoring import score_transactions
from ledgerhound.operators.alerts import get_daily_alerts
from ledgerhound.operators.evaluation import compute_daily_backtest
from ledgerhound.plans import sql_parts as sql
from ledgerhound.plans import tables
from ledgerhound.schema import FILE_ID, LABEL, PREDICTION, PROBABILITY, ROW_NO
from ledgerhound.session import new_work_folder
from ledgerhound.streaming.arrivals import replay
from ledgerhound.streaming.folder import FileAudit, FolderScoring

_SCORED_COLUMNS = (
    f"{sql.COLUMNS}, {sql.FEATURE_COLUMNS}, fraud_probability, predicted_isFraud"
)
_SCORED_BATCHES = sql.scoring_sql(
    sql.features(sql.DELIVERED, sql.COMPLETE_EXCEPT_LABEL, within="batch_id")
)
_WATCHED_FILES = sql.parsed_files_cte(
    "path LIKE '%.csv' AND path NOT LIKE '%/%'",
    ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "nameDest"],
)
_SCORED_FILES = sql.scoring_sql(
    sql.features("accepted_rows", "is_whole", "file_id", "row_no"),
    key="file_id, row_no",
)


def score_batch_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return feed transactions with features and predictions, and write one CSV output per batch."""
    model = tables.load_saved_model(spark, data_dir)
    return score_batches(
        tables.read_feed(spark, data_dir),
        model,
        tables.resolve_output_folder(spark, output_dir),
    )


SCORE_BATCH_JOB_SQL = (
    f"SELECT tx_id, batch_id, {_SCORED_COLUMNS} FROM {_SCORED_BATCHES}"
)


def top_alerts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 feed transactions per day by predicted fraud probability."""
    return get_daily_alerts(
        predict_batches(
            tables.read_feed(spark, data_dir), tables.load_saved_model(spark, data_dir)
        )
    )


TOP_ALERTS_PER_DAY_SQL = f"""
    SELECT {sql.DAY} AS day_no,
        row_number() OVER (PARTITION BY day_no ORDER BY fraud_probability DESC, amount DESC, tx_id)::INT AS alert_rank,
        tx_id, nameOrig, nameDest, amount, fraud_probability, predicted_isFraud
    FROM {_SCORED_BATCHES} QUALIFY alert_rank <= 20"""


def explain_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the fraud log-odds for feed transactions flagged by the model."""
    model = tables.load_saved_model(spark, data_dir)
    return explain_alerts(
        tables.read_feed(spark, data_dir), tables.history(spark, data_dir), model
    )


def input_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model input's distribution in the history and the feed, with its population stability index."""
    return measure_input_drift(
        tables.history(spark, data_dir), tables.read_feed(spark, data_dir)
    )


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily confusion matrix, log loss and ROC AUC on the labelled history."""
    return compute_daily_backtest(
        score_transactions(
            tables.history(spark, data_dir), tables.load_saved_model(spark, data_dir)
        )
    )


_SCORED_HISTORY = f"(SELECT *, {sql.DAY} AS day_no FROM {sql.scoring_sql(sql.HISTORY_FEATURES)} WHERE isFraud IN (0, 1))"
SAVED_MODEL_BACKTEST_SQL = f"""
    SELECT day_no, {sql.outcome_counts_sql("predicted_isFraud = 1")},
        avg(-ln(greatest(if(isFraud = 1, fraud_probability, 1 - fraud_probability), 1e-15))) AS log_loss,
        {sql.ROC_AUC_FROM_MIDRANKS} AS roc_auc
    FROM {sql.with_midranks(_SCORED_HISTORY, "day_no", "fraud_probability")} GROUP BY day_no"""


def history_reset_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how resetting sender history between batches changes each batch's features and alerts."""
    model = tables.load_saved_model(spark, data_dir)
    return compare_with_full_history(
        tables.history(spark, data_dir), tables.read_feed(spark, data_dir), model
    )


HISTORY_RESET_EFFECT_SQL = f"""
    SELECT batch_id, count(*) AS scored_rows, count(*) FILTER (a.is_first_tx > f.is_first_tx) AS false_first_rows,
        avg(abs(a.zscore_amount - f.zscore_amount)) AS mean_zscore_shift,
        avg(abs(a.fraud_probability - f.fraud_probability)) AS mean_probability_shift,
        count(*) FILTER (a.predicted_isFraud > f.predicted_isFraud) AS alerts_only_alone,
        count(*) FILTER (a.predicted_isFraud < f.predicted_isFraud) AS alerts_only_full
    FROM {_SCORED_BATCHES} a JOIN {sql.scoring_sql(sql.features(sql.MERGED, sql.COMPLETE_EXCEPT_LABEL))} f USING (tx_id)
    GROUP BY batch_id"""


def stream_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each incoming file is ignored, rejected or accepted for scoring."""
    job = FileAudit(spark, tables.resolve_output_folder(spark, output_dir))
    job.run(tables.read_inbox_stream(spark, data_dir))
    return job.result().select(FILE_ID, "path", "status", "data_rows")


STREAM_FILE_AUDIT_SQL = (
    f"{_WATCHED_FILES} SELECT file_id, path, status, data_rows FROM verdicts"
)


def watch_folder_scoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rows from accepted files with features and predictions, and write one CSV output per file."""
    job = FolderScoring(
        spark,
        tables.resolve_output_folder(spark, output_dir),
        tables.load_saved_model(spark, data_dir),
    )
    job.run(tables.read_inbox_stream(spark, data_dir))
    return job.result()


WATCH_FOLDER_SCORING_JOB_SQL = (
    f"{_WATCHED_FILES} SELECT file_id, row_no, {_SCORED_COLUMNS} FROM {_SCORED_FILES}"
)


def scoring_restart_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scoring job after one micro-batch, restart it and return the output manifest for accepted files."""
    work_dir = new_work_folder(spark, "restart")
    model = tables.load_saved_model(spark, data_dir)
    file_stream = replay(
        tables.read_raw_table(spark, data_dir, tables.INBOX_TABLE),
        f"{work_dir}/landing",
        deliveries=2,
    )
    FolderScoring(spark, work_dir, model).run(file_stream, max_batches=1)
    restarted_job = FolderScoring(spark, work_dir, model)
    restarted_job.run(file_stream)
    return restarted_job.write_manifest()


SCORING_RESTART_MANIFEST_SQL = f"""
    {_WATCHED_FILES}
    SELECT file_id, path,
        'predictions_' || replace(path, '.csv', '') || strftime(arrived_at, '_%Y%m%d_%H%M%S') || '.csv' AS output_name,
        data_rows AS rows_read, count(row_no) AS rows_written,
        count(*) FILTER (predicted_isFraud = 1) AS predicted_frauds
    FROM verdicts LEFT JOIN {_SCORED_FILES} USING (file_id) WHERE status = 'accepted' GROUP BY ALL"""


def train_then_watch_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on the history, save and reload it, then score the rows of accepted files."""
    output_root = tables.resolve_output_folder(spark, output_dir)
    training_set = TrainingSet.prepare(
        tables.history(spark, data_dir), inputs=MODEL_INPUTS
    )
    train_boosted_model(training_set, f"{output_root}/training")
    model = FraudModel.load(spark, model_path(f"{output_root}/training"))
    job = FolderScoring(spark, f"{output_root}/scoring", model)
    job.run(tables.read_inbox_stream(spark, data_dir))
    threshold = F.lit(model.threshold).alias("threshold")
    return job.result().select(
        FILE_ID, ROW_NO, LABEL, PROBABILITY, threshold, PREDICTION
    )
