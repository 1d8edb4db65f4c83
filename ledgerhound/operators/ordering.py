"""Global row numbering and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.operators.running import with_position
from ledgerhound.schema import ROW_ID, SENDER, STEP
from ledgerhound.session import materialize


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column],
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows, overall or for each ``per`` group, with a 1-based rank in ``rank_col``.

    In both cases each task emits only its local top rows, so large groups add no extra cost.
    """
    candidates = df if per else df.orderBy(*order_by).limit(n)
    ranked = candidates.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n).select(
        *per, rank_col, *[name for name in df.columns if name not in per]
    )


def with_order_positions(transactions: DataFrame) -> DataFrame:
    """Add each row's 0-based position in time order and in sender order, both with nulls last."""
    time_order = [*_nulls_last(STEP), ROW_ID]
    time_indexed = materialize(with_position(transactions, "time_position", time_order))
    return with_position(
        time_indexed, "sender_position", [*_nulls_last(SENDER), "time_position"]
    )


def _nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull(), F.col(name)]
