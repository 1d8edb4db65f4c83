"""Batch scoring of incoming transactions with a saved model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import is_labelled
from ledgerhound.models.explanations import compute_feature_contributions
from ledgerhound.models.leaves import LeafModel
from ledgerhound.models.preprocessing import (
    MODEL_INPUTS,
    Preprocessor,
    with_model_columns,
)
from ledgerhound.models.scoring import Scorer, score_transactions
from ledgerhound.operators.drift import compute_population_stability
from ledgerhound.operators.features import engineer_features
from ledgerhound.operators.joins import anti_join
from ledgerhound.schema import LABEL, PREDICTION, PROBABILITY, ROW_ID
from ledgerhound.session import materialize, run_concurrently
from ledgerhound.sources import storage
from ledgerhound.sources.sinks import new_output, write_csv_per_group
from ledgerhound.sources.transactions import deduplicate_transactions

BATCH = "batch_id"


def predict_batches(feed: DataFrame, model: Scorer) -> DataFrame:
    """Return the feed's complete transactions with features and predictions, computed independently per batch."""
    return score_transactions(_deduplicate_feed(feed), model, within=[BATCH])


def score_batches(feed: DataFrame, model: Scorer, output_dir: str) -> DataFrame:
    """Run ``predict_batches``, write one CSV output per batch under ``predictions`` and return the scored rows."""
    scored = materialize(predict_batches(feed, model))
    write_csv_per_group(scored, output_dir, "predictions", BATCH, groups=feed)
    return scored


def explain_alerts(feed: DataFrame, history: DataFrame, model: LeafModel) -> DataFrame:
    """Return per-feature log-odds contributions for each transaction that ``predict_batches`` flags as fraud."""
    alerts, background = run_concurrently(
        feed.sparkSession,
        lambda: materialize(
            predict_batches(feed, model).filter(F.col(PREDICTION) == 1)
        ),
        lambda: engineer_features(history).filter(is_labelled()),
    )
    return compute_feature_contributions(alerts, background, model)


def measure_input_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure drift between the labelled history's model inputs and those derived per batch at scoring time."""
    baseline_inputs, scoring_inputs = run_concurrently(
        feed.sparkSession,
        lambda: with_model_columns(engineer_features(history).filter(is_labelled())),
        lambda: with_model_columns(
            engineer_features(_deduplicate_feed(feed), within=[BATCH], optional=[LABEL])
        ),
    )
    return compute_population_stability(
        baseline_inputs, scoring_inputs, MODEL_INPUTS.scaled, MODEL_INPUTS.categorical
    )


def assemble_inputs(
    history: DataFrame, new_transactions: DataFrame, output_dir: str
) -> DataFrame:
    """Build ``model_inputs`` from the complete new transactions for an externally served model.

    The preprocessor is fitted on the labelled history and written to ``preprocessor.json``. If there are no
    labelled rows, scaling statistics cannot be computed and the result is empty.
    """
    spark = history.sparkSession

    def prepare_labelled_inputs() -> DataFrame:
        labelled = engineer_features(history).filter(is_labelled())
        return materialize(with_model_columns(labelled).select(*MODEL_INPUTS.columns))

    labelled_inputs, features = run_concurrently(
        spark,
        prepare_labelled_inputs,
        lambda: engineer_features(materialize(new_transactions), optional=[LABEL]),
    )
    preprocessor = Preprocessor.fit(labelled_inputs)
    with new_output(spark, output_dir, "preprocessor.json") as path:
        storage.write_text(spark, path, preprocessor.to_json())
    scoring_inputs = with_model_columns(features).filter(
        F.lit(not labelled_inputs.isEmpty())
    )
    return scoring_inputs.select(ROW_ID, preprocessor.array().alias("model_inputs"))


def compare_with_full_history(
    history: DataFrame, feed: DataFrame, model: Scorer
) -> DataFrame:
    """Report how each batch's features and predictions change when scored with every sender's full history."""
    deduplicated_feed = _deduplicate_feed(feed)
    all_transactions = anti_join(history, deduplicated_feed, [ROW_ID]).unionByName(
        deduplicated_feed, allowMissingColumns=True
    )
    comparison_struct = F.struct(
        "is_first_tx", "zscore_amount", PROBABILITY, PREDICTION
    )
    batch_scores, full_history_scores = run_concurrently(
        feed.sparkSession,
        lambda: score_transactions(deduplicated_feed, model, within=[BATCH]).select(
            ROW_ID, BATCH, comparison_struct.alias("alone")
        ),
        lambda: score_transactions(all_transactions, model, optional=[BATCH]).filter(
            F.col(BATCH).isNotNull()
        ),
    )

    def compute_delta(field_name: str) -> Column:
        return F.col("alone")[field_name] - F.col("full")[field_name]

    return (
        batch_scores.join(
            full_history_scores.select(ROW_ID, comparison_struct.alias("full")), ROW_ID
        )
        .groupBy(BATCH)
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if(compute_delta("is_first_tx") > 0).alias("false_first_rows"),
            F.avg(F.abs(compute_delta("zscore_amount"))).alias("mean_zscore_shift"),
            F.avg(F.abs(compute_delta(PROBABILITY))).alias("mean_probability_shift"),
            F.count_if(compute_delta(PREDICTION) > 0).alias("alerts_only_alone"),
            F.count_if(compute_delta(PREDICTION) < 0).alias("alerts_only_full"),
        )
    )


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    return materialize(deduplicate_transactions(feed.drop("arrived_at")))
