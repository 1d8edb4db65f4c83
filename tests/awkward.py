"""Small test tables of edge-case rows. All accounts, amounts and malformed files are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerhound.schema import FEED, INBOX, SCORES, TRANSACTION_COLUMNS

NAN = float("nan")
START = datetime(2025, 3, 30, 1, 59, 59, 999999)
LOG_SCHEMA = StructType(
    [field for field in FEED if field.name not in ("batch_id", "arrived_at")]
)
HEADER = ",".join(TRANSACTION_COLUMNS)

# The last two sort differently by code point than in UTF-16.
EDGE_CASE_NAMES = [
    "",
    " C1",
    "c1",
    "C10",
    "\N{CYRILLIC CAPITAL LETTER ES}1",
    "M1",
    "\N{FULLWIDTH TILDE}",
    "\N{MONEY BAG}x",
]


def transaction(tx_id: int, **values: object) -> dict:
    """Build a default payment row, overriding fields with ``values``."""
    defaults = dict(
        zip(
            TRANSACTION_COLUMNS,
            [1, "PAYMENT", 10.0, "C1", 100.0, 90.0, "M1", 0.0, 0.0, 0],
        )
    )
    return {
        "tx_id": tx_id,
        "batch_id": 1,
        "arrived_at": START,
        **defaults,
        "isFlaggedFraud": 0,
        **values,
    }


def create_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = LOG_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows with the given schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def random_transaction(rng: random.Random, tx_id: int) -> dict:
    """Generate a row with skewed keys: one sender, one recipient and one step each get a third of all rows."""

    def random_account(hot_key: str) -> str:
        return rng.choice(
            [
                hot_key,
                f"C{rng.randrange(60)}",
                rng.choice([f"C{rng.randrange(900)}", rng.choice(EDGE_CASE_NAMES)]),
            ]
        )

    def random_amount() -> float:
        edge_cases = [0.0, -0.0, -0.5, -1.0, -250.0, NAN, 1e7, 0.1]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.15
            else round(rng.lognormvariate(8, 2), 2)
        )

    row = transaction(
        tx_id,
        step=rng.choice([5, rng.randrange(-30, 100), rng.randrange(12)]),
        type=rng.choice(
            ["CASH_OUT", "TRANSFER"] * 4
            + ["PAYMENT", "DEBIT", "CASH_IN", "transfer", "CASH_OUT ", ""]
        ),
        nameOrig=random_account("C1"),
        nameDest=random_account("C2"),
        isFraud=rng.choice([0] * 14 + [1] * 5 + [2, -1]),
        isFlaggedFraud=int(rng.random() < 0.1),
        **{
            name: random_amount()
            for name in (
                "amount",
                "oldbalanceOrg",
                "newbalanceOrig",
                "oldbalanceDest",
                "newbalanceDest",
            )
        },
    )
    if row["nameOrig"] == "c1":
        row["amount"] = 0.1
    if row["isFraud"] == 1 and rng.random() < 0.8:
        row |= {"oldbalanceOrg": row["amount"], "newbalanceOrig": 0.0}
    return row | {
        name: None
        for name in (*TRANSACTION_COLUMNS, "isFlaggedFraud")
        if rng.random() < 0.02
    }


def history_rows(count: int = 500) -> list[dict]:
    """Generate historical rows with ids out of time order, including duplicates that differ only by id."""
    rng = random.Random(1)
    rows = [
        random_transaction(rng, tx_id) for tx_id in rng.sample(range(-100, 900), count)
    ]
    return rows + [row | {"tx_id": 1000 + i} for i, row in enumerate(rows[:6] * 3)]


def feed_rows(count: int = 200) -> list[dict]:
    """Generate out-of-order feed rows, including redelivered duplicates and updates to historical rows."""
    rng = random.Random(2)
    ids = [row["tx_id"] for row in history_rows()[:40]] + list(
        range(2000, 2000 + count)
    )
    rows = []
    for tx_id in ids:
        batch_id = rng.choice([0, rng.randrange(8)])
        rows.append(
            random_transaction(rng, tx_id)
            | {"batch_id": batch_id, "arrived_at": START + timedelta(hours=batch_id)}
        )
    rows.append(transaction(3000, batch_id=99, type="AIRTIME", nameDest="X1"))
    rows += rng.choices(rows, k=30) + [rows[50]] * 60
    rng.shuffle(rows)
    return rows


def csv_lines(
    rows: list[dict], columns: tuple[str, ...] = TRANSACTION_COLUMNS
) -> list[str]:
    """Format the rows as CSV lines, starting with a header."""
    records = [
        [
            "" if row[name] is None else str(row[name]).replace("nan", "NaN")
            for name in columns
        ]
        for row in rows
    ]
    return [",".join(fields) for fields in [columns, *records]]


def inbox_rows() -> list[dict]:
    """Build inbox rows for valid and deliberately malformed CSV files in various formats, plus one bulk export."""
    line = "7,TRANSFER,1.0E3,C1,1000,0,C2,0,0,1"
    bulk_rows = history_rows()[:150]
    contents = {
        "bulk.csv": "\n".join(csv_lines(bulk_rows)),
        "reordered.csv": "\r\n".join(
            csv_lines(
                bulk_rows[:20], ("isFlaggedFraud", *reversed(TRANSACTION_COLUMNS))
            )
        )
        + "\r\n",
        "relevé 1 (2).csv.fixed.csv": f"\N{BYTE ORDER MARK}\n\r\n{HEADER}\n\n{line}\n{line}",
        "memo.csv": f'{HEADER},memo\n{line},"a, ""b"" é"\n{line},\n{line},"NA"\n{line}\n',
        "quoted.csv": '"step","type","amount","nameOrig","oldbalanceOrg","nameDest"\n"+3","X,Y",".5","""C","5.","M1"\n',
        "short.csv": f"{HEADER}\n{line}\n7,TRANSFER,5,C1,1000,0,C2,0,0\n8,TRANS",
        "header only.csv": HEADER,
        "null.csv": None,
        "empty.csv": "",
        "blank.csv": "\n\r\n",
        "no header.csv": line,
        "lower.csv": f"{HEADER.lower()}\n{line}",
        "semicolons.csv": f"{HEADER}\n{line}".replace(",", ";"),
        "twice.csv": f"{HEADER},step\n{line},7",
        "open header.csv": f'{HEADER},"memo\n{line},x',
        "surplus.csv": f"{HEADER}\n{line}\n{line},",
        "open quote.csv": f'{HEADER}\n{line}\n7,"TRANS',
        "stray quote.csv": f"{HEADER}\n{line}".replace("C1", 'C"1'),
        "padded number.csv": f"{HEADER}\n {line}",
        "fractional step.csv": f"{HEADER}\n7.0{line[1:]}",
        "huge step.csv": f"{HEADER}\n{'9' * 20}{line}",
        "suffixed amount.csv": f"{HEADER}\n{line}".replace("1.0E3", "5d"),
        "upper.CSV": f"{HEADER}\n{line}",
        "archive/old.csv": f"{HEADER}\n{line}",
        "partial.csv.tmp": f"{HEADER}\n{line}",
    }
    files = [*contents.items(), ("memo.csv", contents["memo.csv"])]
    return [
        dict(zip(INBOX.names, (file_id, path, START, content)))
        for file_id, (path, content) in enumerate(files)
    ]


def score_rows() -> list[dict]:
    """Generate scores for four models: fine-grained, coarse, one with no fraud labels and one with only fraud labels."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        model = rng.choice(["fine"] * 5 + ["coarse"] * 3 + ["Fine", "all fraud"])
        label = {"Fine": 0, "all fraud": 1}.get(
            model, rng.choice([0] * 8 + [1, 1, 1, 2, None])
        )
        score = rng.random() ** (1 if label == 1 else 6)
        score = rng.choice(
            [round(score, 1) if model == "coarse" else score] * 20
            + [None, NAN, 0.0, -0.0, 1.0]
        )
        step = (
            3
            if model == "all fraud"
            else rng.choice([rng.randrange(-30, 100)] * 20 + [None])
        )
        rows.append(
            dict(
                zip(
                    SCORES.names,
                    (
                        i // 2,
                        model,
                        step,
                        rng.choice(["A", "a", "B", None]),
                        label,
                        score,
                    ),
                )
            )
        )
    return rows + rows[:30]


def write_leaves(path: Path, leaves: list[tuple[list[tuple], float]]) -> str:
    """Write (conditions, weight) pairs as a Parquet table of tree leaves and return its path."""
    condition_type = pa.struct(
        {"feature": pa.string(), "low": pa.float64(), "high": pa.float64()}
    )
    columns = {
        "leaf_id": pa.array(range(len(leaves)), pa.int64()),
        "tree_no": pa.array([0] * len(leaves), pa.int32()),
        "conditions": pa.array(
            [conditions for conditions, _ in leaves], pa.list_(condition_type)
        ),
        "weight": pa.array([weight for _, weight in leaves], pa.float64()),
    }
    pq.write_table(pa.table(columns), path)
    return str(path)


LEAVES = [
    ([], -0.5),
    ([("type_TRANSFER", 0.5, None)], 0.5),
    ([("type_TRANSFER", 0.5, None), ("hour", 2.0, 6.0)], 0.75),
    (
        [
            ("type_TRANSFER", None, 0.5),
            ("log_amount", 9.0, None),
            ("tx_count_6hr", None, 3.0),
        ],
        1.25,
    ),
    ([("tx_type_C-M", 1.0, None)], -2.0),
    ([("tx_type_-C", 1.0, None), ("oldbalanceOrg", None, None)], 0.125),
    ([("zscore_amount", 1.1, None), ("cum_amount_sent", None, 80.3)], 1.0),
    ([("time_since_last_tx", 1.5, None), ("type_it's", None, 0.5)], 0.25),
    ([("isFraud", 1.0, None)], 8.0),
    ([("hour", None, None), ("unknown", None, None)], 8.0),
]


def write_tables(data_dir: Path) -> str:
    """Write all test tables to ``data_dir`` and return its path."""
    write_table(data_dir / "txn_log.parquet", history_rows(), LOG_SCHEMA)
    write_table(data_dir / "txn_feed.parquet", feed_rows(), FEED)
    write_table(data_dir / "inbox_files.parquet", inbox_rows(), INBOX)
    write_table(data_dir / "backtest_scores.parquet", score_rows(), SCORES)
    write_leaves(data_dir / "model_leaves.parquet", LEAVES)
    return str(data_dir)
