"""Data preparation jobs: ingestion, profiling, exploratory analysis and subsampling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import is_fraud, is_labelled
from ledgerhound.operators import distributions, explore, sampling
from ledgerhound.operators.correlation import correlate_all
from ledgerhound.operators.features import with_features_or_nulls
from ledgerhound.operators.profile import class_balance, describe_columns
from ledgerhound.schema import (
    DEFAULT_SEED,
    FILE_ID,
    LABEL,
    ROW_ID,
    ROW_NO,
    TRANSACTION_COLUMNS,
)
from ledgerhound.session import materialize, materialize_as_table, run_concurrently
from ledgerhound.sources.csv_files import parse_exports
from ledgerhound.sources.sinks import write_csv, write_reports
from ledgerhound.sources.transactions import load_transactions


def load_exports(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse labelled CSV exports into typed rows, and write file rejection reasons to ``refused_files``."""
    parsed = parse_exports(files)
    write_csv(parsed.refusals, output_dir, "refused_files")
    return parsed.rows.select(FILE_ID, ROW_NO, *TRANSACTION_COLUMNS)


def ingest_export(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV or Parquet export that has no row IDs. Add a 1-based ``row_no`` and, for complete rows, features."""
    df = with_features_or_nulls(load_transactions(spark, path))
    return df.select((F.col(ROW_ID) + 1).alias(ROW_NO), "*").drop(ROW_ID)


def profile_transactions(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Write ``column_profile``, ``correlation_matrix`` and ``rows_per_label``, and return the column profile."""
    reports = {
        "column_profile": describe_columns,
        "correlation_matrix": correlate_all,
        "rows_per_label": class_balance,
    }
    return write_reports(transactions, output_dir, reports)["column_profile"]


def write_fraud_analysis(
    transactions: DataFrame, output_dir: str, chart_fraction: float = 0.1
) -> DataFrame:
    """Write the source tables for fraud vs. non-fraud charts and return ``key_findings``.

    Only ``chart_subsample`` is downsampled, for scatter plots. Every other table covers all labelled rows.
    """
    spark = transactions.sparkSession
    labelled_df = transactions.filter(is_labelled())

    def write_chart_subsample(df: DataFrame, non_fraud_count: int) -> None:
        try:
            is_sampled = sampling.in_sample(
                df.filter(~is_fraud()), chart_fraction, total=non_fraud_count
            )
        except sampling.InsufficientCandidatesError:
            df, is_sampled = labelled_df, sampling.in_sample(
                labelled_df.filter(~is_fraud()), chart_fraction
            )
        write_csv(df.filter(is_fraud() | is_sampled), output_dir, "chart_subsample")

    def write_counts(label_counts: DataFrame, fraud_df: DataFrame) -> DataFrame:
        reports = {
            "key_findings": partial(explore.key_findings, fraud_df),
            "labels_by_type": partial(explore.labels_by, name="type"),
            "labels_by_hour": explore.labels_by_hour,
            "labels_by_party_pair": partial(explore.labels_by, name="tx_type"),
        }
        return write_reports(label_counts, output_dir, reports)["key_findings"]

    def write_counts_and_subsample() -> DataFrame:
        label_counts = materialize(explore.count_labels_by_segment(labelled_df))
        non_fraud_count = (
            label_counts.filter(~is_fraud()).agg(F.sum("row_count")).collect()[0][0]
            or 0
        )
        # Materialize all fraud rows and the non-fraud sample candidates in one scan, so later passes read only those.
        candidates_df = materialize_as_table(
            labelled_df.filter(
                is_fraud()
                | sampling.is_sample_candidate(non_fraud_count, chart_fraction)
            )
        )
        counts_task = partial(
            write_counts, label_counts, candidates_df.filter(is_fraud())
        )
        return run_concurrently(
            spark,
            counts_task,
            partial(write_chart_subsample, candidates_df, non_fraud_count),
        )[0]

    def write_distributions() -> None:
        reports = {
            "log_quartiles": partial(distributions.log_quartiles, labelled_df),
            "log_densities": partial(distributions.log_densities, labelled_df),
            "means_and_medians": partial(distributions.means_and_medians, labelled_df),
        }
        write_reports(distributions.summarize_money(labelled_df), output_dir, reports)

    return run_concurrently(spark, write_counts_and_subsample, write_distributions)[0]


def prepare_subsample(
    transactions: DataFrame,
    output_dir: str,
    fraction: float = 0.1,
    label_col: str = LABEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write all fraud rows and ``fraction`` of non-fraud rows to ``subsample``. Return all rows with ``in_sample``."""
    is_sampled = sampling.in_subsample(transactions, fraction, label_col, seed)
    write_csv(transactions.filter(is_sampled), output_dir, "subsample")
    return transactions.withColumn("in_sample", is_sampled)
