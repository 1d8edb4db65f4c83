"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ber cho dé el fu gri ho ix ka lo mün or pa qui re so tu".split()

# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = "row digest standing winner kept key place size count node score component_id epochs held_out".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(f"{word}." if i % 9 == 8 else word for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉCOLE école\xa0x \x00 𝄞",
    "a" * 20_000,
    generate_text(-1, 30_000),
]


def split_lowercase_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns whose names collide with operator columns."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    ).checkpoint()


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
