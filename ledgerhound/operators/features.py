"""Transaction features derived from the current row and the sender's prior transactions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerhound.functions import moments, scalars
from ledgerhound.functions.scalars import all_of, flag, log_money, named
from ledgerhound.operators.broadcasts import broadcast_if_small
from ledgerhound.operators.joins import (
    as_of_join,
    lookup_join,
    resume_running_aggregates,
)
from ledgerhound.operators.quantiles import (
    median_from_counts,
    discrete_quantiles,
    value_counts,
)
from ledgerhound.operators.running import (
    Greatest,
    Moments,
    WindowFrame,
    Total,
    find_slice_boundaries,
    with_running_aggregates,
)
from ledgerhound.operators.skew import in_hot_group
from ledgerhound.schema import (
    LABEL,
    MONEY_COLUMNS,
    ROW_ID,
    SENDER,
    SOURCE_FLAG,
    STEP,
    require_columns,
    require_numeric,
)
from ledgerhound.session import materialize, materialize_as_table

DEFAULT_WINDOW_SIZE = 6

TIME_GAP = "time_since_last_tx"

# The columns that ``engineer_features`` adds, in output order.
SENDER_FEATURES = (
    "log_amount",
    "tx_count_6hr",
    "cum_amount_sent",
    "sender_mean",
    "sender_std",
    "zscore_amount",
    TIME_GAP,
    "is_first_tx",
)


def engineer_features(
    transactions: DataFrame,
    window_size: int = DEFAULT_WINDOW_SIZE,
    *,
    within: Sequence[str] = (),
    row_id: str = ROW_ID,
    first_gap: float | None = None,
    optional: Collection[str] = (),
    ordered: bool = False,
    keep_incomplete: bool = False,
) -> DataFrame:
    """Add ``SENDER_FEATURES`` and drop incomplete rows. Dropped rows still count toward sender history.

    Args:
        window_size: Maximum number of the sender's most recent rows counted by ``tx_count_6hr``.
        within: Extra partition columns, such as a batch ID. History and the median time gap are
            computed separately for each group.
        row_id: Tiebreaker column for a sender's rows within the same step.
        first_gap: Time gap for a sender's first row. Defaults to the median gap, or 0 if there are no gaps.
        optional: Columns excluded from the completeness check, such as the label when scoring.
        ordered: Sort the result by sender and then by time.
        keep_incomplete: Keep incomplete rows with null features instead of dropping them.
    """
    require_columns(
        transactions,
        [name for name in (STEP, "amount", SENDER, LABEL) if name not in optional],
    )
    require_numeric(transactions, [STEP, "amount"])
    complete_flag = {"_complete": is_complete(transactions, optional)}
    if keep_incomplete:
        history = build_sender_history(
            transactions, window_size, within, row_id, keep_unplaced=True
        ).withColumns(complete_flag)
    else:
        # Check completeness before the window so that unused columns can be pruned ahead of the shuffle.
        history = build_sender_history(
            transactions.withColumns(complete_flag), window_size, within, row_id
        )
    output_cols = [named(name) for name in history.columns if name != "_complete"]
    if first_gap is None:
        # Materialize to avoid computing the window twice, for the median and for the result.
        history = materialize_as_table(history)
        if within:
            medians = materialize(
                discrete_quantiles(
                    _select_time_gaps(history, within), within, {"_median_gap": 0.5}
                )
            )
            history, first_gap = lookup_join(history, medians, within), F.col(
                "_median_gap"
            )
        else:
            first_gap = median_gap(history)
    imputed = with_first_gap(history, first_gap)
    masked_features = {
        name: F.when(F.col("_complete"), F.col(name)) for name in SENDER_FEATURES
    }
    features = (
        imputed.withColumns(masked_features)
        if keep_incomplete
        else imputed.filter("_complete")
    ).select(output_cols)
    return features.orderBy(*within, SENDER, STEP, row_id) if ordered else features


def build_sender_history(
    transactions: DataFrame,
    window_size: int = DEFAULT_WINDOW_SIZE,
    within: Sequence[str] = (),
    row_id: str = ROW_ID,
    earlier: DataFrame | None = None,
    cuts: pa.Table | None = None,
    keep_unplaced: bool = False,
) -> DataFrame:
    """Add ``SENDER_FEATURES`` to every row with a sender and a step. Each sender's first row has a null time gap.

    ``earlier`` is a previous result of this function to resume from; its rows must precede each sender's new rows.
    Without ``earlier`` or ``within``, passes over the same data can reuse ``cuts`` from ``find_sender_boundaries``.
    Without ``earlier``, ``keep_unplaced`` retains rows missing a sender or step. These have a null time gap and
    do not count toward any sender's history.
    """
    require_columns(transactions, [STEP, "amount", SENDER, row_id, *within])
    require_numeric(transactions, [STEP, "amount"])
    _validate_window_size(window_size)
    has_sender_and_step = _has_sender_and_step(transactions)
    time_gap = _steps_between(F.col("_previous_step"), F.col(STEP))
    if keep_unplaced:
        # Salt by row ID so that rows with a null sender do not skew a single task.
        df = transactions.withColumn(
            "_unplaced", F.when(~has_sender_and_step, F.xxhash64(named(row_id)))
        )
        keys = [*within, SENDER, "_unplaced"]
        time_gap = F.when(has_sender_and_step, time_gap)
    else:
        df = transactions.filter(has_sender_and_step)
        keys = [*within, SENDER]
    measures = {
        "_position": Total(F.lit(1), WindowFrame.THROUGH),
        "_sent": Total("log_amount", WindowFrame.THROUGH),
        "_earlier": Moments("log_amount", WindowFrame.BEFORE),
        "_previous_step": Greatest(STEP, WindowFrame.BEFORE),
    }
    amounts = df.withColumn("log_amount", log_money("amount"))
    order_by = [STEP, row_id]
    if earlier is None:
        windowed = with_running_aggregates(amounts, keys, order_by, measures, cuts)
    else:
        windowed = resume_running_aggregates(amounts, earlier, keys, order_by, measures)
    return windowed.withColumns(
        {
            "tx_count_6hr": F.least("_position", F.lit(window_size)),
            "cum_amount_sent": F.col("_sent"),
            **build_amount_features(F.col("_earlier")),
            TIME_GAP: time_gap,
            "is_first_tx": flag(F.col("_position") == 1),
        }
    ).drop(*measures, "_unplaced")


def find_sender_boundaries(transactions: DataFrame) -> pa.Table:
    """Return the slice boundaries that ``build_sender_history`` uses to split senders too large for one task."""
    require_columns(transactions, [STEP, "amount", SENDER, ROW_ID])
    require_numeric(transactions, [STEP, "amount"])
    return find_slice_boundaries(
        transactions.filter(_has_sender_and_step(transactions)),
        [SENDER],
        [STEP, ROW_ID],
    )


def materialize_sender_history(
    transactions: DataFrame,
    window_size: int = DEFAULT_WINDOW_SIZE,
    keep_cols: Collection[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the sender history and return (all rows, complete rows), optionally limited to ``keep_cols``.

    The completeness flag is stored with each row, so later scans read only the columns they need.
    It is computed from all columns before the window, so dropped columns are never shuffled.
    """
    require_columns(transactions, [STEP, "amount", SENDER, ROW_ID])
    require_numeric(transactions, [STEP, "amount"])
    history = build_sender_history(
        transactions.withColumn("_complete", is_complete(transactions)), window_size
    )
    if keep_cols is not None:
        history = history.drop(*set(history.columns) - {"_complete", *keep_cols})
    materialized = materialize_as_table(history)
    return materialized.drop("_complete"), materialized.filter("_complete").drop(
        "_complete"
    )


def build_amount_features(earlier: Column) -> dict[str, Column]:
    """Build the features that compare a row's ``log_amount`` with the moments of earlier amounts."""
    return {
        "sender_mean": moments.mean(earlier),
        "sender_std": moments.safe_stddev(earlier),
        "zscore_amount": moments.zscore(F.col("log_amount"), earlier),
    }


def median_gap(history: DataFrame) -> float | None:
    """Return the exact median time gap in a sender history, or None if no sender has at least two rows."""
    return median_from_counts(count_time_gaps(history))


def count_time_gaps(history: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct time gap ``value`` in a sender history."""
    return value_counts(_select_time_gaps(history))


def finalize_sender_history(
    history: DataFrame, first_gap: Column | float | None, optional: Collection[str] = ()
) -> DataFrame:
    """Drop incomplete rows from a sender history and fill null time gaps with ``first_gap``, falling back to 0."""
    return with_first_gap(history.filter(is_complete(history, optional)), first_gap)


def with_first_gap(history: DataFrame, first_gap: Column | float | None) -> DataFrame:
    """Fill the null time gap of each sender's first row with ``first_gap``, falling back to 0."""
    return history.withColumn(
        TIME_GAP, F.coalesce(TIME_GAP, F.lit(first_gap).cast("double"), F.lit(0.0))
    )


def is_complete(df: DataFrame, optional: Collection[str] = ()) -> Column:
    """Return a predicate that is true when no required value is missing and the log amount is defined."""
    return all_of(_build_validity_checks(df, optional).values())


def with_features_or_nulls(transactions: DataFrame) -> DataFrame:
    """Add ``is_complete`` and ``SENDER_FEATURES`` to every transaction, with null features for incomplete rows."""
    df = engineer_features(transactions, keep_incomplete=True).withColumn(
        "is_complete", F.isnotnull("is_first_tx")
    )
    return df.select(*map(named, df.drop(*SENDER_FEATURES).columns), *SENDER_FEATURES)


def find_incomplete_rows(transactions: DataFrame) -> DataFrame:
    """Return the rows that ``engineer_features`` drops, listing their invalid columns in ``fault_columns``."""
    invalid_cols = [
        F.when(~is_valid, name)
        for name, is_valid in _build_validity_checks(transactions).items()
    ]
    return transactions.filter(~is_complete(transactions)).withColumn(
        "fault_columns", F.concat_ws(",", *invalid_cols)
    )


def build_global_shift_features(
    transactions: DataFrame, window_size: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Build sender features for models trained on statistics shifted across the whole sorted table.

    Each sender's first row is compared with all amounts of the previous sender in name order.
    Rows with a null mean are dropped, and the result is empty if there is no median gap. New models
    should use ``engineer_features``, which never mixes senders.
    """
    require_columns(transactions, [LABEL])
    history = materialize(build_sender_history(transactions, window_size))
    first_gap = median_gap(history)
    features = finalize_sender_history(history, first_gap).filter(
        F.lit(first_gap is not None)
    )
    sender_stats = materialize(
        transactions.filter(F.col(SENDER).isNotNull())
        .groupBy(SENDER)
        .agg(moments.summarize(log_money("amount")).alias("amounts"))
    )
    lagged = with_running_aggregates(
        sender_stats,
        [],
        [SENDER],
        {"preceding": Greatest(F.struct(SENDER, "amounts"), WindowFrame.BEFORE)},
    )
    prev_sender_stats = materialize(
        lagged.select(SENDER, F.col("preceding.amounts").alias("_borrowed"))
    )
    is_first = F.col("is_first_tx") == 1
    first_rows = features.filter(is_first).join(
        broadcast_if_small(prev_sender_stats), SENDER
    )
    first_rows = first_rows.withColumns(build_amount_features(F.col("_borrowed"))).drop(
        "_borrowed"
    )
    return (
        features.filter(~is_first)
        .unionByName(first_rows)
        .filter(F.col("sender_mean").isNotNull())
    )


def with_row_features(transactions: DataFrame) -> DataFrame:
    """Add row-level features that need no history. The two flags leak the label, so models exclude them."""
    return transactions.withColumns(
        {
            "hour": scalars.hour_of_day(),
            "tx_type": scalars.party_pair(),
            "log_amount": log_money("amount"),
            **{f"log10_{name}": scalars.log10_money(name) for name in MONEY_COLUMNS},
            "is_balance_drained": flag(scalars.moves_whole_balance()),
            "max_tx_amount": flag(scalars.hits_amount_cap()),
        }
    )


def velocity_column_name(steps: int) -> str:
    """Return the name of the column that counts a sender's transactions in the last ``steps`` steps."""
    return f"tx_count_last_{steps}_steps"


def with_sender_velocity(
    transactions: DataFrame, steps: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Add the sender's transaction count over the last ``steps`` steps to each row with a sender and a step.

    The count is the difference of two running counts, because Spark recomputes a sliding frame for every row.
    Hot senders are pre-aggregated per step. Each step's count is added at that step and subtracted
    ``steps`` later, and the running total of these deltas can be split across tasks.
    """
    _validate_window_size(steps)
    output_col = velocity_column_name(steps)
    valid_df = transactions.filter(F.col(SENDER).isNotNull() & F.col(STEP).isNotNull())
    # Cast to decimal so that the lookback does not overflow at the minimum step value.
    window = Window.partitionBy(SENDER).orderBy(F.col(STEP).cast("decimal(20)"))
    running_count, expired_count = (
        F.count("*").over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -steps)
    )
    is_hot = in_hot_group(valid_df, [SENDER])
    if is_hot is None:
        return valid_df.withColumn(output_col, running_count - expired_count)

    increments = materialize(
        valid_df.filter(is_hot).groupBy(SENDER, STEP).agg(F.count("*").alias("_change"))
    )
    decrements = increments.withColumns(
        {STEP: F.try_add(STEP, F.lit(steps)), "_change": -F.col("_change")}
    )
    measures = {output_col: Total("_change", WindowFrame.THROUGH)}
    hot_df = as_of_join(
        valid_df.filter(is_hot),
        increments.unionByName(decrements),
        [SENDER],
        STEP,
        measures,
        inclusive=True,
    )
    return (
        valid_df.filter(~is_hot)
        .withColumn(output_col, running_count - expired_count)
        .unionByName(hot_df)
    )


def _validate_window_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"The window size must be at least 1, got {size}")


def _select_time_gaps(history: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return history.select(*within, F.col(TIME_GAP).alias("value"))


def _steps_between(earlier: Column, later: Column) -> Column:
    """Return ``later - earlier`` as a double, using exact subtraction with a floating-point fallback on overflow."""
    return F.coalesce(
        F.try_subtract(later, earlier).cast("double"), later.cast("double") - earlier
    )


def _is_present(df: DataFrame, name: str) -> Column:
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return (scalars.nan_to_null(name) if is_float else named(name)).isNotNull()


def _has_sender_and_step(df: DataFrame) -> Column:
    """Return a predicate for rows with a sender and a step, both of which sender history requires."""
    return _is_present(df, SENDER) & _is_present(df, STEP)


def _build_validity_checks(
    df: DataFrame, optional: Collection[str] = ()
) -> dict[str, Column]:
    """Map each required input column to a predicate that is true when its value is valid."""
    excluded_cols = {SOURCE_FLAG, *SENDER_FEATURES, *optional}
    return {
        name: log_money(name).isNotNull() if name == "amount" else _is_present(df, name)
        for name in df.columns
        if name not in excluded_cols
    }
