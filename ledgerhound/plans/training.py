"""Train, tune and validate fraud models on the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs import experiments
from ledgerhound.jobs.study import run_study
from ledgerhound.jobs.training import (
    TrainingSet,
    train_boosted_model,
    train_random_forest,
)
from ledgerhound.jobs.tuning import compare_with_tuned, tune
from ledgerhound.models.preprocessing import MODEL_INPUTS
from ledgerhound.models.tuning import get_grid_settings, sample_random_settings
from ledgerhound.plans import tables
from ledgerhound.plans.tables import resolve_output_folder


def _prepare_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.prepare(tables.history(spark, data_dir), inputs=MODEL_INPUTS)


def train_boosted_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a boosted-tree model, save it with its reports, and return scores for all labelled transactions."""
    return train_boosted_model(
        _prepare_training_set(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).scores


def train_random_forest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a class-balanced random forest, write test reports, and return scores for all labelled transactions."""
    return train_random_forest(
        tables.history(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).scores


def tune_random_search_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cross-validated fraud recall for ten random boosted-tree hyperparameter combinations."""
    return tune(
        _prepare_training_set(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        sample_random_settings(),
    ).trials


def tune_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cross-validated fraud recall for all 72 boosted-tree hyperparameter combinations."""
    return tune(
        _prepare_training_set(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        get_grid_settings(),
    ).trials.drop("trial")


def tuned_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare baseline and best tuned recall; retrain and save the tuned model only if recall improves."""
    return compare_with_tuned(
        _prepare_training_set(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        sample_random_settings(),
    )


def full_study_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study from data profiling to saved model, write each stage's reports, and return summary metrics."""
    return run_study(
        tables.history(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        sample_random_settings(),
    )


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an out-of-fold score for each labelled transaction."""
    return experiments.score_out_of_fold(
        _prepare_training_set(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def leakage_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return scores for three feature sets: baseline, baseline plus a leaky feature, and categorical only."""
    return experiments.compare_feature_sets(
        _prepare_training_set(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def train_with_recipient_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return scores from a model whose features include each recipient's prior frauds in the training set."""
    return experiments.fit_with_recipient_history(
        _prepare_training_set(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def train_on_subsample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return scores from a model trained on all frauds and 10% of non-frauds, and tested at the true fraud rate."""
    return experiments.fit_on_subsample(
        _prepare_training_set(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def out_of_time_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the latest 30% of transactions with a model trained only on earlier ones."""
    return experiments.validate_out_of_time(
        tables.history(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test log loss per boosting iteration, to help choose the number of trees."""
    return experiments.loss_by_tree_count(_prepare_training_set(spark, data_dir))
