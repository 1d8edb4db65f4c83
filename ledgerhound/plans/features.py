"""Feature engineering and validation for historical transactions, and model inputs for new transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.scoring import assemble_inputs
from ledgerhound.models.components import with_principal_components
from ledgerhound.models.preprocessing import (
    MODEL_INPUTS,
    InputColumns,
    Preprocessor,
    with_model_columns,
)
from ledgerhound.operators import features
from ledgerhound.operators.alerts import get_top_anomalies
from ledgerhound.operators.correlation import compute_collinearity, screen_for_leakage
from ledgerhound.operators.features import SENDER_FEATURES, engineer_features
from ledgerhound.plans import sql_parts as sql
from ledgerhound.plans import tables
from ledgerhound.schema import (
    LABEL,
    MONEY_COLUMNS,
    ROW_ID,
    SENDER,
    STEP,
    TRANSACTION_COLUMNS,
)
from ledgerhound.session import materialize


def engineer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete transactions with their sender's rolling count, running total, z-score and time gap."""
    return engineer_features(tables.history(spark, data_dir))


ENGINEER_FEATURES_JOB_SQL = (
    f"SELECT tx_id, {sql.COLUMNS}, {sql.FEATURE_COLUMNS} FROM {sql.HISTORY_FEATURES}"
)


def engineer_features_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sender features with a global shift, for compatibility with models trained on them.

    Each sender's first row inherits the preceding sender's statistics.
    """
    return features.build_global_shift_features(tables.history(spark, data_dir)).select(
        ROW_ID, STEP, SENDER, *SENDER_FEATURES
    )


ENGINEER_FEATURES_AS_CODED_SQL = f"""
    WITH borrowed AS (
        SELECT nameOrig, lag(avg(x)) OVER (ORDER BY nameOrig) AS borrowed_mean,
            lag({sql.stddev_or_one("x")}) OVER (ORDER BY nameOrig) AS borrowed_std, count(step) AS timed_rows
        FROM (SELECT *, {sql.log1p_sql("amount")} AS x FROM txn_log) WHERE nameOrig IS NOT NULL GROUP BY nameOrig),
    shifted AS (
        SELECT * REPLACE (
            if(is_first_tx = 1, borrowed_mean, sender_mean) AS sender_mean,
            if(is_first_tx = 1, borrowed_std, sender_std) AS sender_std)
        FROM {sql.HISTORY_FEATURES} JOIN borrowed USING (nameOrig))
    SELECT tx_id, step, nameOrig, {sql.FEATURE_COLUMNS}
    FROM (SELECT * REPLACE ((log_amount - sender_mean) / sender_std AS zscore_amount) FROM shifted)
    WHERE sender_mean IS NOT NULL AND (SELECT max(timed_rows) FROM borrowed) > 1"""


def incomplete_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows dropped by feature engineering and their invalid columns, so dropped fraud cases are visible."""
    return features.find_incomplete_rows(tables.history(spark, data_dir)).select(
        ROW_ID, LABEL, "fault_columns"
    )


INCOMPLETE_ROWS_AUDIT_SQL = f"""
    SELECT tx_id, isFraud,
        concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in TRANSACTION_COLUMNS)})
            AS fault_columns
    FROM (SELECT * REPLACE ({sql.log1p_sql("amount")} AS amount) FROM {sql.HISTORY}) WHERE fault_columns <> ''"""


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-level features: hour, party pair, log-scaled monetary values, and drained and capped flags."""
    return features.with_row_features(tables.history(spark, data_dir)).drop(
        *TRANSACTION_COLUMNS
    )


ROW_FEATURES_SQL = f"""
    SELECT tx_id, {sql.HOUR} AS hour, {sql.PARTY_PAIR} AS tx_type, {sql.log1p_sql("amount")} AS log_amount,
        {", ".join(f"{sql.log1p_sql(name, 'log10')} AS log10_{name}" for name in MONEY_COLUMNS)},
        ((amount = oldbalanceOrg) IS TRUE)::INT AS is_balance_drained,
        ((amount = 10000000) IS TRUE)::INT AS max_tx_amount
    FROM {sql.HISTORY}"""


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, count the sender's transactions in a trailing six-hour range window."""
    return features.with_sender_velocity(
        tables.history(spark, data_dir).select(ROW_ID, SENDER, STEP)
    )


SENDER_VELOCITY_SQL = """
    SELECT tx_id, nameOrig, step,
        count(*) OVER (PARTITION BY nameOrig ORDER BY step RANGE 5 PRECEDING) AS tx_count_last_6_steps
    FROM txn_log WHERE nameOrig IS NOT NULL AND step IS NOT NULL"""


def unusual_transactions_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 transactions by absolute amount z-score relative to the sender's history."""
    return get_top_anomalies(tables.history(spark, data_dir))


UNUSUAL_TRANSACTIONS_TOP_SQL = f"""
    SELECT row_number() OVER (ORDER BY round(abs(zscore_amount), 6) DESC, tx_id)::INT AS unusual_rank, *
    FROM (
        SELECT tx_id, nameOrig, step, amount, count(*) OVER earlier AS earlier_rows,
            coalesce((x - avg(x) OVER earlier) / {sql.stddev_or_one("x", "OVER earlier")}, 0) AS zscore_amount
        FROM (SELECT *, {sql.log1p_sql("amount")} AS x FROM txn_log)
        WHERE {sql.all_not_null(["nameOrig", "step", "x"])}
        WINDOW earlier AS (PARTITION BY nameOrig ORDER BY step, tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    QUALIFY unusual_rank <= 100"""


def leakage_screen(
    spark: SparkSession, data_dir: str, cutoff: float = 0.8
) -> DataFrame:
    """Compute each candidate feature's correlation with the label and flag likely target leakage."""
    return screen_for_leakage(engineer_features_job(spark, data_dir), cutoff)


_CANDIDATES = {name: name for name in (STEP, *MONEY_COLUMNS, *SENDER_FEATURES)} | {
    "hour": sql.HOUR,
    "is_balance_drained": "amount = oldbalanceOrg",
    "max_tx_amount": "amount = 10000000",
    "tx_type_C-C": f"{sql.PARTY_PAIR} = 'C-C'",
    "tx_type_C-M": f"{sql.PARTY_PAIR} = 'C-M'",
}
LEAKAGE_SCREEN_SQL = f"""
    SELECT feature, count(x) AS pair_rows,
        CASE WHEN min(x) < max(x) AND min(isFraud) < max(isFraud) THEN corr(x, isFraud) END AS correlation,
        (abs(correlation) >= 0.8 AND NOT isnan(correlation)) IS TRUE AS is_leak
    FROM (SELECT unnest({list(_CANDIDATES)}) AS feature) LEFT JOIN (
        SELECT * FROM (
            SELECT isFraud, unnest({list(_CANDIDATES)}) AS feature,
                unnest([{", ".join(f"({expr})::DOUBLE" for expr in _CANDIDATES.values())}]) AS x
            FROM {sql.HISTORY_FEATURES})
        WHERE isFraud IN (0, 1) AND x IS NOT NULL
    ) USING (feature)
    GROUP BY feature"""


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multicollinearity for each numeric model input and identify the input most correlated with it."""
    return compute_collinearity(
        with_model_columns(engineer_features_job(spark, data_dir)), MODEL_INPUTS.scaled
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each transaction's seven numeric model inputs to five principal components."""
    inputs_df = with_model_columns(engineer_features_job(spark, data_dir)).select(
        ROW_ID, *MODEL_INPUTS.scaled
    )
    return with_principal_components(materialize(inputs_df), MODEL_INPUTS.scaled).drop(
        *MODEL_INPUTS.scaled
    )


_SCALED = (STEP, "hour", "amount", "log_amount", *MONEY_COLUMNS[1:])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric columns of new transactions using statistics fitted on the history."""
    preprocessor = Preprocessor.fit(
        with_model_columns(tables.history(spark, data_dir), _SCALED),
        InputColumns(scaled=_SCALED),
    )
    new_df = with_model_columns(tables.read_new_transactions(spark, data_dir), _SCALED)
    return new_df.select(
        ROW_ID, *[preprocessor.scaled(name).alias(f"scaled_{name}") for name in _SCALED]
    )


def _standardised_sql(name: str) -> str:
    return f"""({name} - (SELECT avg({name}) FROM fitted))
        / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM fitted)"""


_DERIVED_INPUTS = f"{sql.HOUR} AS hour, {sql.log1p_sql('amount')} AS log_amount"
_FINITE_MONEY = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MONEY_COLUMNS
)
STANDARD_SCALE_SQL = f"""
    WITH fitted AS (SELECT step, {_DERIVED_INPUTS}, {_FINITE_MONEY} FROM txn_log)
    SELECT tx_id, {", ".join(f"{_standardised_sql(name)} AS scaled_{name}" for name in _SCALED)}
    FROM (SELECT tx_id, step, {_DERIVED_INPUTS}, {_FINITE_MONEY} FROM {sql.DELIVERED})"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the type and party pair of new transactions using categories fitted on the history."""
    columns = MODEL_INPUTS.categorical
    preprocessor = Preprocessor.fit(
        with_model_columns(tables.history(spark, data_dir), columns),
        InputColumns(categorical=columns),
    )
    new_df = with_model_columns(tables.read_new_transactions(spark, data_dir), columns)
    return new_df.select(
        ROW_ID,
        *columns,
        *[
            preprocessor.indicators(name).alias(f"{name}_indicators")
            for name in columns
        ],
    )


_INDICATORS = ", ".join(
    f"list_transform({name}_categories, lambda c: ((c = {name}) IS TRUE)::INT) AS {name}_indicators"
    for name in MODEL_INPUTS.categorical
)
_CATEGORIES = ", ".join(
    f"(SELECT coalesce(list_sort(list(DISTINCT {name})), [])[2:] FROM fitted WHERE {name} IS NOT NULL)"
    f" AS {name}_categories"
    for name in MODEL_INPUTS.categorical
)
ONE_HOT_ENCODE_SQL = f"""
    WITH fitted AS (SELECT type, {sql.PARTY_PAIR} AS tx_type FROM txn_log)
    SELECT tx_id, type, tx_type, {_INDICATORS}
    FROM (SELECT *, {sql.PARTY_PAIR} AS tx_type, {_CATEGORIES} FROM {sql.DELIVERED})"""


def model_input_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each new transaction's feature vector and write the feature names and fitted parameters."""
    history_df = tables.history(spark, data_dir)
    new_df = tables.read_new_transactions(spark, data_dir)
    return assemble_inputs(
        history_df, new_df, tables.resolve_output_folder(spark, output_dir)
    )


_STANDARDISED_INPUTS = ", ".join(map(_standardised_sql, MODEL_INPUTS.scaled))
MODEL_INPUT_MATRIX_SQL = f"""
    WITH fitted AS (
        SELECT *, {sql.HOUR} AS hour, {sql.PARTY_PAIR} AS tx_type FROM {sql.HISTORY_FEATURES} WHERE isFraud IN (0, 1)),
    new_rows AS (
        SELECT *, {sql.HOUR} AS hour, {sql.PARTY_PAIR} AS tx_type, {_CATEGORIES}
        FROM {sql.features(sql.DELIVERED, sql.COMPLETE_EXCEPT_LABEL)})
    SELECT tx_id, [{_STANDARDISED_INPUTS}] || type_indicators::DOUBLE[] || tx_type_indicators::DOUBLE[] AS model_inputs
    FROM (SELECT *, {_INDICATORS} FROM new_rows) WHERE EXISTS (FROM fitted)"""
