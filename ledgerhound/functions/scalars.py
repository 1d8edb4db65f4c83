"""Scalar expressions and predicates for transactions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhound.schema import AMOUNT_CAP, LABEL, RECIPIENT, RISKY_TYPES, SENDER, STEP

STEPS_PER_DAY = 24

# Inclusive range of hours in which fraud is most common.
EARLY_HOURS = (2, 5)


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return named(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, F.lit(True))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    value = as_column(value)
    return F.when(~F.isnan(value), value)


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(value).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def log_money(value: Column | str) -> Column:
    """Return ln(1 + value) for finite values greater than -1, otherwise null."""
    return F.log(1 + finite(value))


def log10_money(value: Column | str) -> Column:
    """Return log10(1 + value) for finite values greater than -1, otherwise null."""
    return F.log10(1 + finite(value))


def logistic(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def hour_of_day(step: Column | str = STEP) -> Column:
    """Return the hour of day (0-23), including for negative steps."""
    return F.pmod(as_column(step), F.lit(STEPS_PER_DAY)).cast("int")


def day_number(step: Column | str = STEP) -> Column:
    """Return floor(step / 24), using integer arithmetic to avoid precision loss."""
    step = as_column(step)
    return F.call_function("div", step, F.lit(STEPS_PER_DAY)) - flag(
        step % STEPS_PER_DAY < 0
    )


def party_pair() -> Column:
    """Return the sender and recipient account types, such as ``C-M`` for a customer paying a merchant."""
    return F.concat(F.substring(SENDER, 1, 1), F.lit("-"), F.substring(RECIPIENT, 1, 1))


def is_fraud(label_col: str = LABEL) -> Column:
    """Check whether the row is labelled as fraud."""
    return named(label_col) == 1


def is_labelled(label_col: str = LABEL) -> Column:
    """Check whether the label is 0 (non-fraud) or 1 (fraud). Any other value is treated as unlabelled."""
    return named(label_col).isin(0, 1)


def has_risky_type() -> Column:
    """Check whether the transaction type is one in which fraud occurs."""
    return F.col("type").isin(*RISKY_TYPES)


def in_early_hours() -> Column:
    """Check whether the transaction occurred within ``EARLY_HOURS``."""
    return hour_of_day().between(*EARLY_HOURS)


def moves_whole_balance() -> Column:
    """Check whether the amount equals the sender's opening balance."""
    return nan_to_null("amount") == F.col("oldbalanceOrg")


def empties_account() -> Column:
    """Check whether the sender's closing balance is zero."""
    return F.col("newbalanceOrig") == 0


def hits_amount_cap() -> Column:
    """Check whether the amount equals the per-transaction limit."""
    return F.col("amount") == AMOUNT_CAP


def predicts_fraud(probability: Column | str, threshold: Column | float) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return flag(as_column(probability) >= threshold)


def prediction_file_name(path: Column | str, timestamp: Column | str) -> Column:
    """Build the timestamped output file name for an input file's predictions."""
    stem = F.replace(as_column(path), F.lit(".csv"), F.lit(""))
    # Slice the string representation so timezone-naive timestamps are never converted via the session time zone.
    timestamp_suffix = F.translate(
        F.substring(as_column(timestamp).cast("string"), 1, 19), " -:", "_"
    )
    return F.concat(
        F.lit("predictions_"), stem, F.lit("_"), timestamp_suffix, F.lit(".csv")
    )
