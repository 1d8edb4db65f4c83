"""Reproducible samples, train/test splits and cross-validation folds of the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.jobs.analysis import prepare_subsample
from ledgerhound.operators import sampling
from ledgerhound.plans import tables
from ledgerhound.schema import LABEL, ROW_ID, STEP


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return all transactions, flagging an exact-size random sample of ``fraction`` of the rows."""
    history_df = tables.history(spark, data_dir).select(ROW_ID, STEP)
    return history_df.withColumn("in_sample", sampling.in_sample(history_df, fraction))


def prepare_subsample_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a subsample of all fraud rows and 10% of the rest, and return all rows with an ``in_sample`` flag."""
    flagged_df = prepare_subsample(
        tables.history(spark, data_dir), tables.resolve_output_folder(spark, output_dir)
    )
    return flagged_df.select(ROW_ID, LABEL, "in_sample")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled transactions 70/30 into exact-size train and test sets, stratified by label."""
    history_df = tables.history(spark, data_dir).select(ROW_ID, LABEL)
    return sampling.stratified_split(history_df, quota_column="label_test_rows")


def tuning_subset_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split with a stratified 10% of the training set assigned to three tuning folds."""
    split_df = sampling.stratified_split(
        tables.history(spark, data_dir).select(ROW_ID, LABEL)
    )
    in_subset = sampling.in_tuning_subset(split_df)
    tuning_df = split_df.filter(in_subset)
    return split_df.withColumns(
        {
            sampling.FOLD: F.when(in_subset, sampling.assign_folds(tuning_df)),
            "tuning_rows": F.lit(tuning_df.count()).cast("long"),
        }
    )
