"""A first look at a table: sizes, missing values, repeated rows, summary statistics and label balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import explode_records
from ledgerhound.functions.scalars import is_fraud, is_labelled, named, nan_to_null
from ledgerhound.operators.quantiles import QUARTILES, exact_quantiles
from ledgerhound.operators.running import WindowFrame, Total, with_running_aggregates
from ledgerhound.schema import LABEL, ROW_ID, split_columns_by_type
from ledgerhound.session import materialize, run_concurrently


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column except the row ID, with its kind, type, missing count and exact statistics if numeric."""
    numeric_cols, _ = split_columns_by_type(rows)
    df = rows.drop(ROW_ID)
    counts, numeric_stats = run_concurrently(
        rows.sparkSession,
        lambda: materialize(_compute_column_counts(df, numeric_cols)),
        lambda: _compute_numeric_stats(df, numeric_cols),
    )
    # Safe to broadcast: the statistics have one row per numeric column.
    return counts.join(F.broadcast(numeric_stats), "column_name", "left").select(
        *counts.columns, "mean_value", "std_value", "min_value", *QUARTILES, "max_value"
    )


def find_duplicate_groups(rows: DataFrame) -> DataFrame:
    """Return the values, ID range and size of each group of duplicate rows, ignoring the row ID when comparing."""
    return (
        rows.groupBy(*[named(name) for name in rows.columns if name != ROW_ID])
        .agg(
            F.min(ROW_ID).alias("first_tx_id"),
            F.max(ROW_ID).alias("last_tx_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )


def class_balance(rows: DataFrame) -> DataFrame:
    """Return each label's row count, share and size rank, plus class weights that balance fraud and non-fraud."""
    class_size = F.col("row_count")
    counts = (
        rows.filter(F.col(LABEL).isNotNull())
        .groupBy(LABEL)
        .agg(F.count("*").alias("row_count"))
    )
    measures = {
        "rank": Total(F.lit(1), WindowFrame.THROUGH),
        "all": Total(class_size, WindowFrame.WHOLE),
        "labelled": Total(F.when(is_labelled(), class_size), WindowFrame.WHOLE),
    }
    return with_running_aggregates(
        materialize(counts), [], [-class_size, LABEL], measures
    ).select(
        LABEL,
        "row_count",
        (class_size / F.col("all")).alias("share"),
        F.col("rank").cast("int").alias("size_rank"),
        F.when(is_fraud(), (F.col("labelled") - class_size) / class_size)
        .when(is_labelled(), 1.0)
        .alias("boost_weight"),
        F.when(is_labelled(), F.col("labelled") / (2 * class_size)).alias(
            "balanced_weight"
        ),
    )


def _compute_column_counts(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute each column's missing count and the table's row and duplicate counts in a single scan."""
    occurrences = F.col("_copies")
    row_count = F.zeroifnull(F.sum(occurrences))

    def build_counts_struct(name: str) -> Column:
        value = _to_double(name) if name in numeric_cols else named(name)
        non_null_count = F.zeroifnull(F.sum(F.when(value.isNotNull(), occurrences)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit("numeric" if name in numeric_cols else "categorical").alias("kind"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            row_count.alias("row_count"),
            (row_count - F.count("*")).alias("duplicate_rows"),
            (row_count - non_null_count).alias("missing_count"),
            non_null_count.alias("present_count"),
        )

    distinct_df = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("_copies"))
    return distinct_df.agg(
        F.array(*map(build_counts_struct, df.columns)).alias("columns")
    ).select(F.inline("columns"))


def _compute_numeric_stats(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles per numeric column, plus mean, stddev, min and max in the same scan as the quantile sketch."""
    null_record = {
        "column_name": F.lit(None).cast("string"),
        "value": F.lit(None).cast("double"),
    }
    unpivoted = df.select(
        explode_records(
            [{"column_name": name, "value": _to_double(name)} for name in numeric_cols]
            or [null_record]
        )
    )
    return exact_quantiles(
        unpivoted,
        ["column_name"],
        QUARTILES,
        mean_value=F.avg("value"),
        std_value=F.stddev_samp("value"),
        min_value=F.min("value"),
        max_value=F.max("value"),
    )


def _to_double(name: str) -> Column:
    return nan_to_null(named(name).cast("double"))
