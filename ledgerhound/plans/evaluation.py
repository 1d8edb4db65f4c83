"""Evaluation metrics for each model with labelled scores in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import evaluation, sketches
from ledgerhound.operators.evaluation import QUALITY_METRICS
from ledgerhound.plans import sql_parts as sql
from ledgerhound.plans import tables
from ledgerhound.sources.sinks import write_report

_BY_MODEL = ("model_name",)
_F1 = (
    "2 * fraud_precision * fraud_recall / (fraud_precision + fraud_recall + 1e-6) AS f1"
)


def _curve_sql(scores_relation: str) -> str:
    return f"""
        SELECT model_name, threshold, true_positives, false_positives,
            true_positives / (true_positives + false_positives) AS fraud_precision,
            coalesce(true_positives / nullif(frauds, 0), 0) AS fraud_recall, {_F1}
        FROM (
            SELECT DISTINCT model_name, score AS threshold,
                sum(isFraud) OVER from_top::BIGINT AS true_positives,
                sum(1 - isFraud) OVER from_top::BIGINT AS false_positives,
                sum(isFraud) OVER (PARTITION BY model_name) AS frauds
            FROM {scores_relation} WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC))"""


def _best_threshold_sql(scores_relation: str) -> str:
    return f"""
        SELECT model_name, threshold, fraud_precision, fraud_recall, f1 FROM ({_curve_sql(scores_relation)})
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1"""


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluate(tables.scores(spark, data_dir), _BY_MODEL)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every distinct score threshold."""
    curve_df = evaluation.compute_threshold_curve(
        evaluation.count_labels_by_score(tables.scores(spark, data_dir), _BY_MODEL),
        _BY_MODEL,
    )
    return curve_df.select(
        *_BY_MODEL, "threshold", "true_positives", "false_positives", *QUALITY_METRICS
    )


PRECISION_RECALL_CURVE_SQL = _curve_sql(sql.VALID_SCORES)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each model."""
    return _summaries(spark, data_dir).select(*_BY_MODEL, "threshold", *QUALITY_METRICS)


BEST_THRESHOLD_SQL = _best_threshold_sql(sql.VALID_SCORES)
_DECISIONS = f"""(
    SELECT *, (score >= threshold)::INT AS decision
    FROM {sql.VALID_SCORES} JOIN (SELECT model_name, threshold FROM ({BEST_THRESHOLD_SQL})) USING (model_name))"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its best threshold."""
    return evaluation.unpivot_confusion_matrix(_summaries(spark, data_dir), _BY_MODEL)


CONFUSION_MATRIX_SQL = f"""
    SELECT model_name, true_label, predicted_label, threshold,
        count(*) FILTER (isFraud = true_label AND decision = predicted_label) AS row_count
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label FROM {_DECISIONS})
    GROUP BY ALL"""


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a report of each model's per-class precision, recall and F1, plus accuracy and averages."""
    report_df = evaluation.build_classification_report(
        _summaries(spark, data_dir), _BY_MODEL
    )
    return write_report(
        report_df,
        tables.resolve_output_folder(spark, output_dir),
        "classification_report",
    )


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT model_name, label, count(*) FILTER (isFraud = label AND decision = label) AS hits,
            count(*) FILTER (isFraud = label) AS size,
            coalesce(hits / nullif(count(*) FILTER (decision = label), 0), 0) AS p,
            coalesce(hits / nullif(size, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, unnest([0, 1]) AS label FROM {_DECISIONS}) GROUP BY model_name, label)
    SELECT model_name, label::VARCHAR AS report_line, p AS class_precision, r AS class_recall, f AS f1, size AS support
    FROM classes
    UNION ALL SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(size), sum(size)::BIGINT
    FROM classes GROUP BY model_name
    UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(size)::BIGINT
    FROM classes GROUP BY model_name
    UNION ALL SELECT model_name, 'weighted avg', wavg(p, size), wavg(r, size), wavg(f, size), sum(size)::BIGINT
    FROM classes GROUP BY model_name"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's exact area under the ROC curve."""
    return _summaries(spark, data_dir).select(
        *_BY_MODEL, "fraud_rows", "non_fraud_rows", "roc_auc"
    )


ROC_AUC_SQL = f"""
    SELECT model_name, count(*) FILTER (isFraud = 1) AS fraud_rows, count(*) FILTER (isFraud = 0) AS non_fraud_rows,
        {sql.ROC_AUC_FROM_MIDRANKS} AS roc_auc
    FROM {sql.with_midranks(sql.VALID_SCORES, "model_name", "score")} GROUP BY model_name"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's exact area under the precision-recall curve; null for a model that met no fraud."""
    return _summaries(spark, data_dir).select(
        *_BY_MODEL, "fraud_rows", "average_precision"
    )


AVERAGE_PRECISION_SQL = f"""
    SELECT model_name, count(*) FILTER (isFraud = 1) AS fraud_rows,
        avg(fraud_precision) FILTER (isFraud = 1) AS average_precision
    FROM (SELECT *, avg(isFraud) OVER (PARTITION BY model_name ORDER BY score DESC) AS fraud_precision
          FROM {sql.VALID_SCORES})
    GROUP BY model_name"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean score and observed fraud rate in ten equal-width score bins."""
    return evaluation.compute_calibration(tables.scores(spark, data_dir), _BY_MODEL)


SCORE_CALIBRATION_SQL = f"""
    SELECT model_name, least(greatest(floor(score * 10), 0), 9)::INT AS band_no, count(*) AS row_count,
        avg(score) AS mean_score, avg(isFraud) AS fraud_share
    FROM {sql.VALID_SCORES} GROUP BY ALL"""


def threshold_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's threshold on its earliest 70% of rows and evaluate it on the later rows."""
    return evaluation.evaluate_out_of_time(tables.scores(spark, data_dir), _BY_MODEL)


THRESHOLD_OUT_OF_TIME_SQL = f"""
    WITH timed AS (
        SELECT *, min(step) FILTER (10 * so_far >= 7 * total) OVER (PARTITION BY model_name) AS cut_step
        FROM (SELECT *, count(*) OVER (PARTITION BY model_name ORDER BY step) AS so_far,
                  count(*) OVER (PARTITION BY model_name) AS total
              FROM {sql.VALID_SCORES} WHERE step IS NOT NULL)),
    phased AS (
        SELECT model_name, cut_step, threshold, score, unnest(['choose', 'check']) AS phase,
            unnest([if(step <= cut_step, isFraud, NULL), if(step > cut_step, isFraud, NULL)]) AS isFraud
        FROM timed JOIN ({_best_threshold_sql("(FROM timed WHERE step <= cut_step)")}) USING (model_name))
    SELECT model_name, phase, cut_step, threshold, row_count, {sql.PRECISION_AND_RECALL}, {_F1}
    FROM (SELECT model_name, phase, cut_step, threshold, count(isFraud) AS row_count,
              {sql.outcome_counts_sql("score >= threshold")}
          FROM phased GROUP BY ALL)"""


def metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false negatives, false positives and ROC AUC per transaction type."""
    return evaluation.evaluate_segments(
        tables.scores(spark, data_dir), _BY_MODEL, "type"
    )


METRICS_BY_TYPE_SQL = f"""
    SELECT model_name, type, threshold, {sql.outcome_counts_sql("decision = 1")}, {sql.ROC_AUC_FROM_MIDRANKS} AS roc_auc
    FROM {sql.with_midranks(_DECISIONS, "model_name, type", "score")}
    WHERE type IS NOT NULL GROUP BY model_name, type, threshold"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, without sorting its scores."""
    return sketches.estimate_roc_auc(tables.scores(spark, data_dir), _BY_MODEL)


def approx_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's precision-recall curve with 100 points, one per percent of recall."""
    return sketches.estimate_threshold_curve(tables.scores(spark, data_dir), _BY_MODEL)
