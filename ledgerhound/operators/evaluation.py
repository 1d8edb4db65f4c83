"""Exact evaluation metrics for fraud scores.

Metrics are computed in stages: ``count_labels_by_score`` counts the labels per distinct score,
``compute_threshold_curve`` accumulates those counts in descending score order, and ``summarize_curve`` reduces a
curve to its best threshold and ROC AUC. ``keys`` identify the groups, such as models, that are evaluated separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions import metrics
from ledgerhound.functions.arrays import explode_records
from ledgerhound.functions.metrics import CONFUSION_COLUMNS, safe_divide
from ledgerhound.functions.scalars import day_number, flag, is_fraud, is_labelled
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.quantiles import inverse_cdf_quantiles
from ledgerhound.operators.running import WindowFrame, Total, with_running_aggregates
from ledgerhound.schema import LABEL, PREDICTION, PROBABILITY, STEP, require_columns
from ledgerhound.session import materialize

QUALITY_METRICS = ("fraud_precision", "fraud_recall", "f1")


def filter_valid_scores(scores_df: DataFrame, score: str = "score") -> DataFrame:
    """Keep the rows that have a score and are labelled as fraud or non-fraud."""
    require_columns(scores_df, [LABEL, score])
    return scores_df.filter(is_labelled() & F.col(score).isNotNull() & ~F.isnan(score))


def count_labels_by_score(
    scores_df: DataFrame, keys: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Count ``frauds`` and ``non_frauds`` per distinct score, aliased as ``threshold``, and materialize the result."""
    return materialize(
        filter_valid_scores(scores_df, score)
        .groupBy(*keys, F.col(score).alias("threshold"))
        .agg(
            F.count_if(is_fraud()).alias("frauds"),
            F.count_if(~is_fraud()).alias("non_frauds"),
        )
    )


def compute_threshold_curve(
    counts_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``CONFUSION_COLUMNS`` and ``QUALITY_METRICS`` for predicting fraud at or above each threshold."""
    aggregates = {
        "true_positives": Total("frauds", WindowFrame.THROUGH),
        "false_positives": Total("non_frauds", WindowFrame.THROUGH),
        "fraud_rows": Total("frauds", WindowFrame.WHOLE),
        "non_fraud_rows": Total("non_frauds", WindowFrame.WHOLE),
    }
    negatives = {
        "false_negatives": F.col("fraud_rows") - F.col("true_positives"),
        "true_negatives": F.col("non_fraud_rows") - F.col("false_positives"),
    }
    return _with_quality_metrics(
        with_running_aggregates(
            counts_df, keys, [-F.col("threshold")], aggregates
        ).withColumns(negatives)
    )


def summarize_curve(curve_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's best-F1 threshold (lowest on ties), its confusion counts and metrics, and two AUC scores.

    ``roc_auc`` is the area under the ROC curve. ``average_precision`` is the area under the precision-recall
    curve, which distinguishes models better when fraud is rare.
    """
    operating_point = F.struct("threshold", *CONFUSION_COLUMNS, *QUALITY_METRICS)
    summary_df = curve_df.groupBy(*keys).agg(
        F.max_by(operating_point, F.struct("f1", -F.col("threshold"))).alias("best"),
        F.sum("frauds").alias("fraud_rows"),
        F.sum("non_frauds").alias("non_fraud_rows"),
        area_under_roc().alias("roc_auc"),
        F.try_divide(
            F.sum(F.col("frauds") * F.col("fraud_precision")), F.sum("frauds")
        ).alias("average_precision"),
    )
    return summary_df.select(
        *keys, "best.*", "fraud_rows", "non_fraud_rows", "roc_auc", "average_precision"
    )


def evaluate(
    scores_df: DataFrame, keys: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Build the threshold curve from labelled scores and reduce it with ``summarize_curve``."""
    return summarize_curve(
        compute_threshold_curve(count_labels_by_score(scores_df, keys, score), keys),
        keys,
    )


def area_under_roc() -> Column:
    """Aggregate a curve into its ROC AUC: the fraction of fraud/non-fraud pairs ranked correctly, counting ties as half."""
    higher_ranked_frauds = F.col("true_positives") - F.col("frauds") / 2
    pair_count = F.sum("frauds").cast("double") * F.sum("non_frauds")
    return F.try_divide(F.sum(F.col("non_frauds") * higher_ranked_frauds), pair_count)


def compute_calibration(
    scores_df: DataFrame, keys: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed fraud rate for equal-width score bins between 0 and 1.

    Upweighting frauds in training inflates scores, so check calibration before treating them as probabilities.
    """
    bin_index = F.floor(
        F.least(F.greatest(F.col("score") * num_bins, F.lit(0)), F.lit(num_bins - 1))
    ).cast("int")
    return (
        filter_valid_scores(scores_df)
        .groupBy(*keys, bin_index.alias("band_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL).alias("fraud_share"),
        )
    )


def count_outcomes(
    df: DataFrame, is_alert: Column, keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the confusion counts, precision and recall of an alert condition on labelled rows. Supports streaming."""
    counts = metrics.confusion_counts(is_alert, flag(is_fraud()), flag(~is_fraud()))
    return (
        df.filter(is_labelled())
        .groupBy(*keys)
        .agg(*counts)
        .withColumns(metrics.precision_and_recall())
    )


def unpivot_confusion_matrix(
    confusion_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the ``CONFUSION_COLUMNS`` at each ``threshold`` into four rows, one per confusion matrix cell."""
    labels = dict(zip(CONFUSION_COLUMNS, [(1, 1), (0, 1), (1, 0), (0, 0)]))
    cells = (
        {
            "true_label": actual,
            "predicted_label": predicted,
            "threshold": F.col("threshold"),
            "row_count": F.col(name),
        }
        for name, (actual, predicted) in labels.items()
    )
    return confusion_df.select(*keys, explode_records(cells))


def build_classification_report(
    confusion_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Expand each row of ``CONFUSION_COLUMNS`` into per-class metrics, accuracy, and macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        precision = safe_divide(true_pos, true_pos + false_pos)
        recall = safe_divide(true_pos, true_pos + false_neg)
        return [
            precision,
            recall,
            metrics.f1_score(precision, recall),
            true_pos + false_neg,
        ]

    non_fraud_metrics = compute_class_metrics(tn, fn, fp)
    fraud_metrics = compute_class_metrics(tp, fp, fn)
    metric_pairs = list(zip(non_fraud_metrics[:3], fraud_metrics[:3]))
    null_metric = F.lit(None).cast("double")
    lines = {
        "0": non_fraud_metrics,
        "1": fraud_metrics,
        "accuracy": [null_metric, null_metric, safe_divide(tp + tn, total), total],
        "macro avg": [*[(a + b) / 2 for a, b in metric_pairs], total],
        "weighted avg": [
            *[
                safe_divide(a * non_fraud_metrics[3] + b * fraud_metrics[3], total)
                for a, b in metric_pairs
            ],
            total,
        ],
    }
    columns = ("report_line", "class_precision", "class_recall", "f1", "support")
    return confusion_df.select(
        *keys,
        explode_records(
            dict(zip(columns, [line, *values])) for line, values in lines.items()
        ),
    )


def evaluate_out_of_time(
    scores_df: DataFrame, keys: Sequence[str], tuning_fraction: float = 0.7
) -> DataFrame:
    """Tune each group's threshold on its earlier rows, then evaluate it on both those rows and the later holdout."""
    valid_df = (
        filter_valid_scores(scores_df)
        .filter(F.col(STEP).isNotNull())
        .select(*keys, STEP, LABEL, "score")
    )
    cutoffs_df = materialize(
        inverse_cdf_quantiles(
            valid_df.withColumnRenamed(STEP, "value"),
            keys,
            {"cut_step": tuning_fraction},
        )
    )
    is_tuning = F.col(STEP) <= F.col("cut_step")
    thresholds_df = evaluate(
        lookup_join(valid_df, cutoffs_df, keys).filter(is_tuning), [*keys, "cut_step"]
    )
    thresholds_df = materialize(thresholds_df.select(*keys, "cut_step", "threshold"))

    def aggregate_phase(name: str, in_phase: Column) -> Column:
        is_alert = F.col("score") >= F.col("threshold")
        counts = metrics.confusion_counts(
            is_alert, flag(in_phase & is_fraud()), flag(in_phase & ~is_fraud())
        )
        return F.struct(
            F.lit(name).alias("phase"), F.count_if(in_phase).alias("row_count"), *counts
        )

    phases_df = (
        lookup_join(valid_df, thresholds_df, keys)
        .groupBy(*thresholds_df.columns)
        .agg(
            F.array(
                aggregate_phase("choose", is_tuning),
                aggregate_phase("check", ~is_tuning),
            ).alias("phases")
        )
        .select(*thresholds_df.columns, F.inline("phases"))
    )
    return _with_quality_metrics(phases_df).select(
        *keys, "phase", "cut_step", "threshold", "row_count", *QUALITY_METRICS
    )


def evaluate_segments(
    scores_df: DataFrame, keys: Sequence[str], segment_col: str
) -> DataFrame:
    """Compute each segment's confusion counts at its group's best threshold, and the ROC AUC within the segment."""
    segment_keys = [*keys, segment_col]
    counts_df = count_labels_by_score(scores_df, segment_keys)
    summary_df = summarize_curve(
        compute_threshold_curve(_merge_label_counts(counts_df, keys), keys), keys
    )
    thresholds_df = materialize(
        summary_df.select(*keys, F.col("threshold").alias("chosen"))
    )
    segments_df = lookup_join(
        counts_df.filter(F.col(segment_col).isNotNull()), thresholds_df, keys
    )
    confusion_counts = metrics.confusion_counts(
        F.col("threshold") >= F.col("chosen"), F.col("frauds"), F.col("non_frauds")
    )
    return (
        compute_threshold_curve(segments_df, segment_keys)
        .groupBy(*segment_keys, "chosen")
        .agg(*confusion_counts, area_under_roc().alias("roc_auc"))
        .withColumnRenamed("chosen", "threshold")
    )


def compute_daily_backtest(scored_df: DataFrame) -> DataFrame:
    """Compute daily confusion counts, log loss and ROC AUC for scored transactions."""
    counts_df = count_labels_by_score(
        scored_df.withColumn("day_no", day_number()),
        ["day_no", PREDICTION],
        PROBABILITY,
    )
    frauds = F.col("frauds")
    non_frauds = F.col("non_frauds")
    probability = F.col("threshold")
    loss = frauds * metrics.log_loss(probability) + non_frauds * metrics.log_loss(
        1 - probability
    )
    daily_df = counts_df.groupBy("day_no").agg(
        *metrics.confusion_counts(F.col(PREDICTION) == 1, frauds, non_frauds),
        (F.sum(loss) / F.sum(frauds + non_frauds)).alias("log_loss"),
    )
    curve_df = compute_threshold_curve(
        _merge_label_counts(counts_df, ["day_no"]), ["day_no"]
    )
    return daily_df.join(
        curve_df.groupBy("day_no").agg(area_under_roc().alias("roc_auc")), "day_no"
    )


def _merge_label_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("frauds", "non_frauds")]
    return materialize(counts_df.groupBy(*keys, "threshold").agg(*sums))


def _with_quality_metrics(confusion_df: DataFrame) -> DataFrame:
    metrics_df = confusion_df.withColumns(metrics.precision_and_recall())
    return metrics_df.withColumn(
        "f1", metrics.smoothed_f1(F.col("fraud_precision"), F.col("fraud_recall"))
    )
