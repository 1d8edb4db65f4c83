"""Column expressions for document DataFrames, which have an integer ``doc_id`` and a ``text`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import as_column

# ASCII whitespace only: space, and tab through carriage return. A word is a run of any other characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at 4 MB for the whole session, unless a limit is already set, and return ``df`` unchanged.

    Spark's default is 64 MB. Each task holds several off-heap copies of a batch, in the JVM and in its
    Python worker, and the allocators do not release that memory afterwards.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    return df


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def sanitize_text(name: str = "text") -> Column:
    """Prepare a text column for Python workers: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(name)).alias(name)


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_no() -> Column:
    """Return a unique row id. It is non-deterministic across scans, so materialise the rows before using it."""
    return F.monotonically_increasing_id().alias("row_no")


def words(text: Column | str) -> Column:
    """Split the text into words, in order. Null produces an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.size(words(text)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the document is in ``fold``, based on the CRC-32 of its id as a string. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")
