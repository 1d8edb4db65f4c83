"""Train and save fraud models from raw transactions, and write their test reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import is_labelled, log_money, predicts_fraud
from ledgerhound.models.boosting import Boosting
from ledgerhound.models.classifier import Forest, FraudModel, fit_model
from ledgerhound.models.preprocessing import (
    FOREST_INPUTS,
    InputColumns,
    get_stored_columns,
)
from ledgerhound.operators import evaluation
from ledgerhound.operators.features import (
    DEFAULT_WINDOW_SIZE,
    TIME_GAP,
    median_gap,
    materialize_sender_history,
    with_first_gap,
)
from ledgerhound.operators.sampling import SPLIT, is_test, is_train, stratified_split
from ledgerhound.schema import (
    DEFAULT_SEED,
    LABEL,
    MONEY_COLUMNS,
    PREDICTION,
    PROBABILITY,
    ROW_ID,
    STEP,
    require_columns,
)
from ledgerhound.session import materialize
from ledgerhound.sources.sinks import write_csv, write_report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Complete, labelled transactions with features and a ``split`` column, plus the feature parameters."""

    rows: DataFrame
    median_gap: float
    window_size: int

    @classmethod
    def prepare(
        cls,
        transactions: DataFrame,
        window_size: int = DEFAULT_WINDOW_SIZE,
        seed: int = DEFAULT_SEED,
        inputs: InputColumns | None = None,
    ) -> TrainingSet:
        """Derive the features once and create a 70/30 train/test split stratified by label.

        If ``inputs`` is given, only the id, label, time gap and source columns of those inputs are materialized.
        """
        require_columns(transactions, [LABEL])
        stored_columns = inputs and {
            ROW_ID,
            LABEL,
            TIME_GAP,
            *get_stored_columns(inputs.columns),
        }
        history, complete_rows = materialize_sender_history(
            transactions, window_size, stored_columns
        )
        imputed_gap = median_gap(history) or 0.0
        return cls(
            stratified_split(with_first_gap(complete_rows, imputed_gap), seed=seed),
            imputed_gap,
            window_size,
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(is_train())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(is_test())


@dataclass(frozen=True)
class TrainingResult:
    """A trained model with its settings, train and test scores, and test metrics."""

    model: FraudModel
    settings: Boosting | Forest
    scores: DataFrame
    quality: Row


def model_path(output_dir: str) -> str:
    """Return the path where a training job saves its model."""
    return f"{output_dir}/model"


def train_boosted_model(
    training_set: TrainingSet, output_dir: str, settings: Boosting = Boosting()
) -> TrainingResult:
    """Run ``fit_and_evaluate``, then save the model for the scoring jobs with ``save_and_verify_model``."""
    result = fit_and_evaluate(training_set, output_dir, settings)
    save_and_verify_model(result.model, training_set.test, output_dir)
    return result


def save_and_verify_model(model: FraudModel, df: DataFrame, output_dir: str) -> None:
    """Save and reload the model, raising if the reloaded copy predicts different probabilities for ``df``."""
    spark = df.sparkSession
    path = model_path(output_dir)
    model.save(spark, path)
    scores = FraudModel.load(spark, path).with_probability(
        model.with_probability(df), "reloaded"
    )
    if mismatch_count := scores.agg(
        F.count_if(F.col(PROBABILITY) != F.col("reloaded"))
    ).first()[0]:
        raise RuntimeError(
            f"The model saved at {path} scores {mismatch_count} rows differently"
        )


def fit_and_evaluate(
    training_set: TrainingSet, output_dir: str, settings: Boosting = Boosting()
) -> TrainingResult:
    """Fit boosted trees on the train split, select the threshold with the best test F1 and write the test reports."""
    fitted_model = fit_model(training_set.train, settings)
    scores = materialize(
        fitted_model.with_probability(training_set.rows).select(
            ROW_ID, LABEL, SPLIT, PROBABILITY
        )
    )
    curve = materialize(
        evaluation.compute_threshold_curve(
            evaluation.count_labels_by_score(
                scores.filter(is_test()), score=PROBABILITY
            )
        )
    )
    write_csv(
        curve.select("threshold", *evaluation.QUALITY_METRICS),
        output_dir,
        "precision_recall_curve",
    )
    test_metrics = _write_test_reports(evaluation.summarize_curve(curve), output_dir)
    model = replace(
        fitted_model,
        threshold=test_metrics.threshold,
        median_gap=training_set.median_gap,
        window_size=training_set.window_size,
    )
    prediction_columns = {
        "threshold": F.lit(model.threshold),
        PREDICTION: predicts_fraud(PROBABILITY, model.threshold),
    }
    return TrainingResult(
        model, settings, scores.withColumns(prediction_columns), test_metrics
    )


def train_random_forest(
    transactions: DataFrame, output_dir: str, settings: Forest = Forest()
) -> TrainingResult:
    """Fit a class-balanced random forest on balances, amount, time and type; write its test reports and save it."""
    required_columns = [STEP, "type", *MONEY_COLUMNS]
    require_columns(transactions, [ROW_ID, LABEL, *required_columns])
    valid_df = transactions.filter(
        is_labelled() & log_money("amount").isNotNull()
    ).dropna(subset=required_columns)
    split_df = stratified_split(valid_df, seed=settings.seed)
    model = fit_model(split_df.filter(is_train()), settings, FOREST_INPUTS)
    scores = materialize(
        model.score(split_df).select(ROW_ID, LABEL, SPLIT, PROBABILITY, PREDICTION)
    )
    outcomes = evaluation.count_outcomes(
        scores.filter(is_test()), F.col(PREDICTION) == 1
    )
    test_metrics = _write_test_reports(
        outcomes.withColumn("threshold", F.lit(model.threshold)), output_dir
    )
    model.save(transactions.sparkSession, model_path(output_dir))
    return TrainingResult(model, settings, scores, test_metrics)


def _write_test_reports(outcomes: DataFrame, output_dir: str) -> Row:
    metrics_df = write_report(outcomes, output_dir, "test_metrics")
    write_csv(
        evaluation.unpivot_confusion_matrix(metrics_df), output_dir, "confusion_matrix"
    )
    write_csv(
        evaluation.build_classification_report(metrics_df),
        output_dir,
        "classification_report",
    )
    test_metrics = metrics_df.first()
    log.info("Test quality: %s", test_metrics.asDict())
    return test_metrics
