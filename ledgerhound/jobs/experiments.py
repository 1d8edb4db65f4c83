"""Training experiments that assess the robustness of the fraud model's test metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import is_labelled
from ledgerhound.jobs.training import TrainingSet
from ledgerhound.models.boosting import Boosting
from ledgerhound.models.classifier import (
    LabelCounts,
    fit_model,
    fit_models,
    build_training_examples,
)
from ledgerhound.models.losses import compute_staged_log_losses
from ledgerhound.models.preprocessing import MODEL_INPUTS, with_model_columns
from ledgerhound.operators.evaluation import evaluate
from ledgerhound.operators.features import (
    median_gap,
    materialize_sender_history,
    with_first_gap,
)
from ledgerhound.operators.quantiles import inverse_cdf_quantiles
from ledgerhound.operators.recipients import (
    PERPETRATOR_COUNT,
    PERPETRATOR_FLAG,
    mark_repeat_perpetrators,
)
from ledgerhound.operators.sampling import (
    FOLD,
    SPLIT,
    assign_folds,
    in_subsample,
    is_test,
    is_train,
)
from ledgerhound.schema import LABEL, PROBABILITY, RECIPIENT, ROW_ID, STEP
from ledgerhound.session import materialize, materialize_as_table, create_summary_df
from ledgerhound.sources.sinks import write_csv


def score_out_of_fold(
    dataset: TrainingSet,
    output_dir: str,
    params: Boosting = Boosting(),
    num_folds: int = 3,
) -> DataFrame:
    """Return out-of-fold predictions for every row and write per-fold metrics to ``fold_quality``."""
    folds_df = dataset.rows.withColumn(
        FOLD, assign_folds(dataset.rows, num_folds, params.seed)
    )
    models = fit_models(
        [
            (folds_df.filter(F.col(FOLD) != fold), MODEL_INPUTS)
            for fold in range(num_folds)
        ],
        params,
    )
    fold_scores = [
        model.with_probability(folds_df.filter(F.col(FOLD) == fold))
        for fold, model in enumerate(models)
    ]
    scores = materialize(
        reduce(DataFrame.unionByName, fold_scores).select(
            ROW_ID, LABEL, FOLD, PROBABILITY
        )
    )
    _write_metrics(scores, output_dir, "fold_quality", [FOLD])
    return scores


def compare_feature_sets(
    dataset: TrainingSet, output_dir: str, params: Boosting = Boosting()
) -> DataFrame:
    """Score with three feature sets: baseline, baseline plus the leaky ``is_balance_drained``, and categorical only.

    Writes each model's test metrics to ``quality_by_inputs``.
    """
    feature_sets = {
        "usual_probability": MODEL_INPUTS,
        "leaky_probability": replace(MODEL_INPUTS, plain=["is_balance_drained"]),
        "categories_probability": replace(MODEL_INPUTS, scaled=[]),
    }
    df = with_model_columns(dataset.rows, ["is_balance_drained"])
    models = fit_models(
        [(dataset.train, feature_set) for feature_set in feature_sets.values()], params
    )
    for name, model in zip(feature_sets, models):
        df = model.with_probability(df, name)
    scores = materialize(
        df.select(ROW_ID, LABEL, "is_balance_drained", SPLIT, *feature_sets)
    )
    scores_by_model = scores.filter(is_test()).unpivot(
        [LABEL], list(feature_sets), "inputs", PROBABILITY
    )
    _write_metrics(scores_by_model, output_dir, "quality_by_inputs", ["inputs"])
    return scores


def fit_with_recipient_history(
    dataset: TrainingSet, output_dir: str, params: Boosting = Boosting()
) -> DataFrame:
    """Train with additional repeat-perpetrator features, derived only from earlier fraud in the training set."""
    perpetrator_cols = [PERPETRATOR_FLAG, PERPETRATOR_COUNT]
    df = materialize_as_table(mark_repeat_perpetrators(dataset.rows, dataset.train))
    model = fit_model(
        df.filter(is_train()), params, replace(MODEL_INPUTS, plain=perpetrator_cols)
    )
    scored_df = model.with_probability(df)
    scores = materialize(
        scored_df.select(
            ROW_ID, STEP, RECIPIENT, LABEL, SPLIT, *perpetrator_cols, PROBABILITY
        )
    )
    _write_metrics(scores.filter(is_test()), output_dir, "test_metrics")
    return scores


def fit_on_subsample(
    dataset: TrainingSet,
    output_dir: str,
    params: Boosting = Boosting(),
    fraction: float = 0.1,
) -> DataFrame:
    """Train with non-fraud training rows downsampled to ``fraction``, and evaluate on the full test set."""
    df = dataset.rows.withColumn(
        "in_fit", is_train() & in_subsample(dataset.train, fraction, seed=params.seed)
    )
    model = fit_model(df.filter("in_fit"), params)
    scores = materialize(
        model.with_probability(df).select(ROW_ID, LABEL, SPLIT, "in_fit", PROBABILITY)
    )
    _write_metrics(scores.filter(is_test()), output_dir, "test_metrics")
    return scores


def validate_out_of_time(
    transactions: DataFrame,
    output_dir: str,
    params: Boosting = Boosting(),
    train_fraction: float = 0.7,
) -> DataFrame:
    """Fit the full pipeline, including the median time gap, on steps up to a cutoff, and score the later steps."""
    history, complete_df = materialize_sender_history(transactions)
    steps = complete_df.filter(is_labelled()).select(F.col(STEP).alias("value"))
    cutoff_step = F.lit(
        inverse_cdf_quantiles(steps, [], {"cut_step": train_fraction}).first().cut_step
    ).cast("long")
    in_train_period = F.col(STEP) <= cutoff_step
    df = with_first_gap(
        complete_df, median_gap(history.filter(in_train_period))
    ).filter(is_labelled())
    model = fit_model(df.filter(in_train_period), params)
    scored_df = model.with_probability(df.filter(~in_train_period))
    scores = materialize(
        scored_df.select(
            ROW_ID, STEP, LABEL, cutoff_step.alias("cut_step"), PROBABILITY
        )
    )
    _write_metrics(scores, output_dir, "test_metrics")
    return scores


def loss_by_tree_count(
    dataset: TrainingSet, params: Boosting = Boosting()
) -> DataFrame:
    """Return weighted train and unweighted test log loss per boosting round, flagging the lowest test loss."""
    model = fit_model(dataset.train, params)
    train_counts = LabelCounts.of(dataset.train)
    test_counts = LabelCounts.of(dataset.test)

    def compute_losses(df: DataFrame, fraud_weight: float) -> list[float]:
        return compute_staged_log_losses(
            build_training_examples(df, model.preprocessor, fraud_weight),
            model.classifier,
        )

    train_losses = compute_losses(dataset.train, train_counts.fraud_weight)
    test_losses = compute_losses(dataset.test, 1.0)
    best_tree_count = test_losses.index(min(test_losses)) + 1
    return create_summary_df(
        dataset.rows.sparkSession,
        [
            (
                tree_count,
                train_counts.total,
                test_counts.total,
                train_loss,
                test_loss,
                tree_count == best_tree_count,
            )
            for tree_count, (train_loss, test_loss) in enumerate(
                zip(train_losses, test_losses), start=1
            )
        ],
        "tree_count int, train_rows bigint, test_rows bigint, train_log_loss double, test_log_loss double,"
        " is_best boolean",
    )


def _write_metrics(
    scores: DataFrame, output_dir: str, name: str, group_cols: Sequence[str] = ()
) -> None:
    write_csv(evaluate(scores, group_cols, PROBABILITY), output_dir, name)
