"""Feature drift detection between historical and new data, using the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import explode_records
from ledgerhound.functions.scalars import flag
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.quantiles import inverse_cdf_quantiles
from ledgerhound.session import materialize

# Values are rounded to this many decimals so that floating-point error cannot move them across a bin edge.
_DECIMALS = 6

# Lower bound on a bin's proportion, which keeps the PSI finite.
_SHARE_FLOOR = 1e-4


def compute_population_stability(
    history_df: DataFrame,
    new_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Return ``history_rows`` and ``new_rows`` per ``input_name`` and ``bin``, with each input's ``stability_index``.

    A numeric value's bin is the number of exact historical quantiles below it, and each category is its own bin.
    The result is empty if either DataFrame is empty. ``history_df`` is scanned twice.
    """
    rounded_cols = {
        name: F.round(F.col(name).cast("double"), _DECIMALS) for name in numeric_cols
    }
    values_df = history_df.select(
        explode_records(
            {"input_name": name, "value": value} for name, value in rounded_cols.items()
        )
    )
    probabilities = {f"cut{i}": i / num_bins for i in range(1, num_bins)}
    bin_edges = {
        name: edges
        for name, *edges in inverse_cdf_quantiles(
            values_df, ["input_name"], probabilities
        ).collect()
    }
    bin_exprs = {
        name: sum(
            (flag(F.col(name) > edge) for edge in bin_edges.get(name, [])), F.lit(0)
        )
        for name in numeric_cols
    }
    bin_exprs |= {name: F.col(name) for name in categorical_cols}

    def assign_bins(df: DataFrame, is_new: bool) -> DataFrame:
        return df.withColumns(rounded_cols).select(
            explode_records(
                {"input_name": name, "bin": expr.cast("string"), "is_new": is_new}
                for name, expr in bin_exprs.items()
            )
        )

    counts_df = materialize(
        assign_bins(history_df, False)
        .union(assign_bins(new_df, True))
        .groupBy("input_name", "bin")
        .agg(
            F.count_if(~F.col("is_new")).alias("history_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
    )
    totals = counts_df.agg(
        *[
            F.sum(count_col).alias(count_col)
            for count_col in ("history_rows", "new_rows")
        ]
    ).collect()[0]

    def bin_proportion(count_col: str) -> Column:
        return F.greatest(
            F.col(count_col) * len(bin_exprs) / (totals[count_col] or 1),
            F.lit(_SHARE_FLOOR),
        )

    expected = bin_proportion("history_rows")
    actual = bin_proportion("new_rows")
    psi_df = counts_df.groupBy("input_name").agg(
        F.sum((actual - expected) * F.log(actual / expected)).alias("stability_index")
    )
    return lookup_join(counts_df, psi_df, ["input_name"]).filter(F.lit(all(totals)))
