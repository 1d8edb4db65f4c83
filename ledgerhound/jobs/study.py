"""End-to-end pipeline for the fraud study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerhound.jobs.analysis import write_fraud_analysis, profile_transactions
from ledgerhound.jobs.training import TrainingSet, train_boosted_model
from ledgerhound.jobs.tuning import tune
from ledgerhound.models.boosting import Boosting
from ledgerhound.models.classifier import LabelCounts
from ledgerhound.models.preprocessing import MODEL_INPUTS
from ledgerhound.models.tuning import SEARCH_SPACE
from ledgerhound.session import run_concurrently, create_summary_df
from ledgerhound.sources.sinks import write_report


def run_study(
    transactions: DataFrame,
    output_dir: str,
    candidates: Sequence[Boosting],
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Profile and explore the data, derive features, then train, evaluate, tune and save the model.

    Each stage writes to a subdirectory named after it. The stages share one feature set and run
    concurrently. Writes and returns ``study_summary``, which has one row per key metric.
    """
    training_set = TrainingSet.prepare(transactions, inputs=MODEL_INPUTS)
    column_profiles, fraud_summary, training_result, best_candidate = run_concurrently(
        transactions.sparkSession,
        lambda: profile_transactions(transactions, f"{output_dir}/profile").collect(),
        lambda: write_fraud_analysis(transactions, f"{output_dir}/explore")
        .drop("fraud_types")
        .first(),
        lambda: train_boosted_model(training_set, f"{output_dir}/train", settings),
        lambda: tune(training_set, f"{output_dir}/tune", candidates).best,
    )
    train_counts = LabelCounts.of(training_set.train)
    metrics_by_stage = {
        "profile": {
            "row_count": column_profiles[0].row_count,
            "column_count": len(column_profiles),
            "duplicate_rows": column_profiles[0].duplicate_rows,
            "missing_values": sum(profile.missing_count for profile in column_profiles),
        },
        "explore": fraud_summary.asDict(),
        "features": {
            "median_gap": training_set.median_gap,
            "model_inputs": len(training_result.model.input_names),
        },
        "train": {
            "train_rows": train_counts.total,
            "fraud_weight": train_counts.fraud_weight,
        },
        "evaluate": training_result.quality.asDict(),
        "tune": {name: getattr(best_candidate.settings, name) for name in SEARCH_SPACE}
        | {"mean_recall": best_candidate.mean_recall},
    }
    summary = create_summary_df(
        transactions.sparkSession,
        [
            (stage, metric, None if value is None else float(value))
            for stage, metrics in metrics_by_stage.items()
            for metric, value in metrics.items()
        ],
        "stage string, measure string, value double",
    )
    return write_report(summary, output_dir, "study_summary")
