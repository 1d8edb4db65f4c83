"""Column expressions for classification metrics. Fraud is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)

# Avoids division by zero in the F1 used to rank thresholds when precision and recall are both 0.
F1_SMOOTHING = 1e-6

# Probabilities are clipped to this lower bound to keep log loss finite.
PROBABILITY_FLOOR = 1e-15


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1_score(precision: Column, recall: Column) -> Column:
    """Compute the F1 score without smoothing."""
    return safe_divide(2 * precision * recall, precision + recall)


def smoothed_f1(precision: Column, recall: Column) -> Column:
    """Compute the smoothed F1 score used to rank thresholds."""
    return 2 * precision * recall / (precision + recall + F1_SMOOTHING)


def confusion_counts(
    predicted_fraud: Column, fraud_count: Column, non_fraud_count: Column
) -> list[Column]:
    """Return aggregates for the four ``CONFUSION_COLUMNS`` from per-row fraud and non-fraud counts."""
    cells = (
        F.when(predicted_fraud, fraud_count).otherwise(0),
        F.when(predicted_fraud, non_fraud_count).otherwise(0),
        F.when(predicted_fraud, 0).otherwise(fraud_count),
        F.when(predicted_fraud, 0).otherwise(non_fraud_count),
    )
    return [
        F.coalesce(F.sum(cell), F.lit(0)).alias(name)
        for name, cell in zip(CONFUSION_COLUMNS, cells)
    ]


def precision_and_recall() -> dict[str, Column]:
    """Compute ``fraud_precision`` and ``fraud_recall`` from the ``CONFUSION_COLUMNS``."""
    true_positives = F.col("true_positives")
    return {
        "fraud_precision": safe_divide(
            true_positives, true_positives + F.col("false_positives")
        ),
        "fraud_recall": safe_divide(
            true_positives, true_positives + F.col("false_negatives")
        ),
    }


def log_loss(true_class_probability: Column) -> Column:
    """Compute per-row log loss from the predicted probability of the true class."""
    return -F.log(F.greatest(true_class_probability, F.lit(PROBABILITY_FLOOR)))
