"""Loading a saved ``FraudModel`` or ``LeafModel`` and scoring raw transactions with it."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.models.classifier import FraudModel
from ledgerhound.models.leaves import LeafModel
from ledgerhound.operators.features import engineer_features
from ledgerhound.schema import LABEL, ROW_ID, require_columns
from ledgerhound.sources.transactions import read_by_extension


class Scorer(Protocol):
    """The model interface required by the scoring jobs. Any object that implements it can be used."""

    @property
    def required_columns(self) -> list[str]:
        """The transaction columns required for scoring."""

    @property
    def window_size(self) -> int:
        """The window size used to compute the model's features."""

    @property
    def median_gap(self) -> float | None:
        """The time gap to impute for a sender's first row, or None to use the median of the scored rows."""

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and ``predicted_isFraud`` to rows that have the sender features."""


def load_model(spark: SparkSession, path: str) -> Scorer:
    """Load a ``LeafModel`` from a .parquet path, or otherwise a directory written by ``FraudModel.save``."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return LeafModel.from_table(read_by_extension(spark, path))
    return FraudModel.load(spark, path)


def score_transactions(
    transactions_df: DataFrame,
    model: Scorer,
    within: Sequence[str] = (),
    row_id: str = ROW_ID,
    optional: Collection[str] = (),
) -> DataFrame:
    """Compute features using the model's settings and score the complete rows. Labels are optional.

    The remaining arguments are forwarded to ``engineer_features``.
    """
    require_columns(transactions_df, model.required_columns)
    features_df = engineer_features(
        transactions_df,
        model.window_size,
        within=within,
        row_id=row_id,
        first_gap=model.median_gap,
        optional=[LABEL, *optional],
    )
    return model.score(features_df)
