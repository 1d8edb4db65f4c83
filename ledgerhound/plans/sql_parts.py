"""SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from ledgerhound.schema import LABEL, MONEY_COLUMNS, TRANSACTION_COLUMNS

COLUMNS = ", ".join(TRANSACTION_COLUMNS)
FEATURE_COLUMNS = "log_amount, tx_count_6hr, cum_amount_sent, sender_mean, sender_std, zscore_amount, time_since_last_tx, is_first_tx"
HOUR = "((step % 24 + 24) % 24)::INT"
DAY = "floor(step / 24)::BIGINT"
PARTY_PAIR = "(left(nameOrig, 1) || '-' || left(nameDest, 1))"

_NAN_TO_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in MONEY_COLUMNS
)
HISTORY = f"(SELECT * EXCLUDE (isFlaggedFraud) REPLACE ({_NAN_TO_NULL}) FROM txn_log)"
DELIVERED = f"(SELECT DISTINCT * EXCLUDE (isFlaggedFraud) REPLACE ({_NAN_TO_NULL}) FROM txn_feed)"
MERGED = f"""(
    SELECT tx_id, {COLUMNS} FROM {HISTORY} WHERE tx_id NOT IN (SELECT tx_id FROM txn_feed)
    UNION ALL SELECT tx_id, {COLUMNS} FROM {DELIVERED})"""
VALID_SCORES = (
    "(SELECT * FROM backtest_scores WHERE isFraud IN (0, 1) AND NOT isnan(score))"
)


def log1p_sql(expr: str, log_function: str = "ln") -> str:
    """Return SQL for ``log(1 + expr)``, which is NULL unless the value is finite and greater than -1."""
    return f"(CASE WHEN isfinite({expr}) AND {expr} > -1 THEN {log_function}(1 + {expr}) END)"


def stddev_or_one(expr: str, over: str = "") -> str:
    """Return SQL for the sample standard deviation, defaulting to 1 with fewer than two distinct values."""
    return f"(CASE WHEN min({expr}) {over} < max({expr}) {over} THEN stddev_samp({expr}) {over} ELSE 1 END)"


def all_not_null(columns: Iterable[str]) -> str:
    """Return a SQL predicate requiring all ``columns`` to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def outcome_counts_sql(alert_condition: str) -> str:
    """Return SQL for the confusion matrix counts of an alert condition."""
    return f"""
        count(*) FILTER (({alert_condition}) IS TRUE AND isFraud = 1) AS true_positives,
        count(*) FILTER (({alert_condition}) IS TRUE AND isFraud = 0) AS false_positives,
        count(*) FILTER (({alert_condition}) IS NOT TRUE AND isFraud = 1) AS false_negatives,
        count(*) FILTER (({alert_condition}) IS NOT TRUE AND isFraud = 0) AS true_negatives"""


PRECISION_AND_RECALL = """
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS fraud_precision,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS fraud_recall"""


def with_midranks(source: str, partition_keys: str, score_column: str) -> str:
    """Return a subquery adding each score's ``midrank`` within its partition, for ``ROC_AUC_FROM_MIDRANKS``."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_keys} ORDER BY {score_column})
                  + (count(*) OVER (PARTITION BY {partition_keys}, {score_column}) - 1) / 2 AS midrank
        FROM {source})"""


ROC_AUC_FROM_MIDRANKS = """
    (sum(midrank * isFraud) - sum(isFraud) * (sum(isFraud) + 1) / 2) / nullif(sum(isFraud) * sum(1 - isFraud), 0)"""

COMPLETE = all_not_null(TRANSACTION_COLUMNS)
COMPLETE_EXCEPT_LABEL = all_not_null(
    name for name in TRANSACTION_COLUMNS if name != LABEL
)


def features(
    source: str,
    completeness_filter: str = COMPLETE,
    within: str = "true",
    row_id: str = "tx_id",
) -> str:
    """Return a subquery that adds sender features to ``source``, then applies ``completeness_filter``."""
    return f"""(
        SELECT * EXCLUDE (gap) FROM (
            SELECT *,
                coalesce((log_amount - sender_mean) / sender_std, 0) AS zscore_amount,
                coalesce(gap, median(gap) OVER (PARTITION BY {within}), 0) AS time_since_last_tx,
                (gap IS NULL)::INT AS is_first_tx
            FROM (
                SELECT *,
                    least(row_number() OVER sender, 6) AS tx_count_6hr,
                    sum(log_amount) OVER sender AS cum_amount_sent,
                    avg(log_amount) OVER earlier AS sender_mean,
                    {stddev_or_one("log_amount", "OVER earlier")} AS sender_std,
                    (step - lag(step) OVER sender)::DOUBLE AS gap
                FROM (SELECT *, {log1p_sql("amount")} AS log_amount FROM {source})
                WHERE nameOrig IS NOT NULL AND step IS NOT NULL
                WINDOW sender AS (PARTITION BY {within}, nameOrig ORDER BY step, {row_id}),
                    earlier AS (PARTITION BY {within}, nameOrig ORDER BY step, {row_id}
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
        WHERE log_amount IS NOT NULL AND {completeness_filter})"""


def scoring_sql(feature_source: str, key: str = "tx_id") -> str:
    """Return a subquery adding the fraud probability and prediction from ``model_leaves`` to ``feature_source``."""
    return f"""(
        WITH inputs AS MATERIALIZED (SELECT * FROM {feature_source}),
        steps AS (SELECT leaf_id, unnest(conditions, recursive := true) FROM model_leaves),
        readings AS (
            SELECT {key}, feature, CASE
                WHEN feature = 'hour' THEN {HOUR}
                WHEN feature = 'log_amount' THEN log_amount
                WHEN feature = 'tx_count_6hr' THEN tx_count_6hr
                WHEN feature = 'cum_amount_sent' THEN cum_amount_sent
                WHEN feature = 'oldbalanceOrg' THEN oldbalanceOrg
                WHEN feature = 'zscore_amount' THEN zscore_amount
                WHEN feature = 'time_since_last_tx' THEN time_since_last_tx
                WHEN starts_with(feature, 'type_') THEN (feature = 'type_' || type)::INT
                WHEN starts_with(feature, 'tx_type_') THEN (feature = 'tx_type_' || {PARTY_PAIR})::INT
            END AS reading
            FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM steps)) AS feature FROM inputs)),
        passed AS (
            SELECT {key}, leaf_id, count(*) AS steps_passed
            FROM readings JOIN steps USING (feature)
            WHERE reading IS NOT NULL AND (low IS NULL OR reading >= low) AND (high IS NULL OR reading < high)
            GROUP BY ALL),
        totals AS (
            SELECT {key}, sum(weight) AS weight
            FROM passed JOIN model_leaves USING (leaf_id)
            WHERE steps_passed = len(conditions)
            GROUP BY ALL)
        SELECT * EXCLUDE (weight, log_odds),
            1 / (1 + exp(-log_odds)) AS fraud_probability, (log_odds >= 0)::INT AS predicted_isFraud
        FROM (
            SELECT *, coalesce(weight, 0)
                + (SELECT coalesce(sum(weight), 0) FROM model_leaves WHERE len(conditions) = 0) AS log_odds
            FROM inputs LEFT JOIN totals USING ({key})))"""


HISTORY_FEATURES = features(HISTORY)


def parsed_files_cte(file_filter: str, required_columns: Iterable[str]) -> str:
    """Return a WITH clause that parses and validates ``inbox_files``.

    Defines ``verdicts`` (validation status per file) and ``accepted_rows`` (typed rows from accepted files).
    """
    quoted_pattern = '"(?:[^"]|"")*"'
    int_pattern = "[+-]?[0-9]+"
    float_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    numeric_specs = {
        "step": ("BIGINT", int_pattern),
        LABEL: ("INT", int_pattern),
    } | dict.fromkeys(MONEY_COLUMNS, ("DOUBLE", float_pattern))
    field_exprs = {
        name: f"cells[list_position(names, '{name}')]" for name in TRANSACTION_COLUMNS
    }
    cast_exprs = ", ".join(
        f"try_cast({field_exprs[name]} AS {numeric_specs.get(name, ['VARCHAR'])[0]}) AS {name}"
        for name in field_exprs
    )
    numeric_checks = " AND ".join(
        f"({field_exprs[name]} IS NULL OR regexp_full_match({field_exprs[name]}, '{pattern}') AND {name} IS NOT NULL)"
        for name, (_, pattern) in numeric_specs.items()
    )
    return rf"""
        WITH texts AS (
            SELECT file_id, list_filter(
                regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'), lambda l: l <> '') AS lines
            FROM inbox_files WHERE {file_filter}),
        split AS (
            SELECT file_id, row_no,
                regexp_full_match(line || ',', '(?:(?:{quoted_pattern}|[^",]*),)*') AS well_quoted,
                list_transform(regexp_extract_all(line || ',', '({quoted_pattern}|[^,]*),', 1),
                    lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
            FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no FROM texts)),
        headers AS (SELECT file_id, fields AS names, well_quoted AS header_ok FROM split WHERE row_no = 0),
        data_rows AS (
            SELECT file_id, row_no, {cast_exprs},
                well_quoted AND len(cells) <= len(names) AND {numeric_checks} AS sound,
                len(list_filter(names,
                    lambda n, i: cells[i] IS NULL AND n NOT IN ('isFraud', 'isFlaggedFraud'))) = 0 AS is_whole
            FROM (
                SELECT *, list_transform(fields,
                    lambda f: CASE WHEN f NOT IN ('', 'NA', 'NaN', 'null') THEN f END) AS cells
                FROM split JOIN headers USING (file_id) WHERE row_no > 0)),
        verdicts AS (
            SELECT file_id, path, arrived_at, CASE
                    WHEN NOT ({file_filter}) THEN 'ignored'
                    WHEN names IS NULL THEN 'empty'
                    WHEN NOT list_has_all(names, {list(required_columns)}) THEN 'missing_columns'
                    WHEN NOT header_ok OR list_unique(names) < len(names) OR NOT all_sound THEN 'malformed'
                    ELSE 'accepted' END AS status,
                CASE WHEN status = 'accepted' THEN coalesce(line_count, 0) END AS data_rows
            FROM inbox_files LEFT JOIN headers USING (file_id) LEFT JOIN (
                SELECT file_id, count(*) AS line_count, bool_and(sound) AS all_sound FROM data_rows GROUP BY ALL
            ) USING (file_id)),
        accepted_rows AS (
            SELECT * FROM data_rows WHERE file_id IN (SELECT file_id FROM verdicts WHERE status = 'accepted'))"""
