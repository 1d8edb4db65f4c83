"""Exact deduplication with DataFrame operations, resolving heavy hitters before the main shuffle to avoid skew.

Texts are duplicates if they are identical after removing whitespace. Each group keeps the text with the most code
points as its canonical row, breaking ties by smallest id.

Misra-Gries summaries identify candidate frequent digests, and an exact aggregation confirms them and selects their
canonical rows. That small table is broadcast, so duplicates of a frequent text are filtered out map-side. Only the
remaining rows are shuffled by digest, and none of their groups exceeds 1 / ``counters`` of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.llm.text import WHITE_SPACE, doc_id, null_to_empty, row_no, row_struct
from ledgerhound.session import materialize, materialize_as_table

COUNTERS = 8192

# Each summary covers a run of at most 2 ** 20 rows within one partition.
_RUN_BITS = 20


def mark_exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Full texts are compared, and null, empty and blank texts are treated as equal. Null ids sort last in ties. Exactly
    one row per group is kept, even among identical rows. Other columns are ignored; empty input produces no rows.
    """
    # The row number breaks ties, so only the canonical row of a frequent text is shuffled.
    digests = materialize_as_table(documents.select(*_digest_and_sort_key(row_no())))
    joined_df = _join_frequent_duplicates(
        digests, find_frequent_duplicates(digests, counters)
    )
    digest_window = Window.partitionBy("digest")
    marked_df = joined_df.filter(~_is_known_duplicate()).withColumns(
        {
            "kept": _is_first_copy(),
            "winner": F.min("standing").over(digest_window),
            "group_size": F.coalesce("group_size", F.count("*").over(digest_window)),
        }
    )
    return marked_df.unionByName(
        joined_df.filter(_is_known_duplicate()).withColumn("kept", F.lit(False))
    ).select(
        "standing.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return the documents that ``mark_exact_duplicates`` keeps, preserving all input columns regardless of name."""
    frequent_duplicates = find_frequent_duplicates(
        materialize_as_table(documents.select(*_digest_and_sort_key())), counters
    )
    joined_df = _join_frequent_duplicates(
        documents.select(row_struct(), *_digest_and_sort_key()), frequent_duplicates
    )
    return (
        joined_df.filter(~_is_known_duplicate())
        .withColumn("kept", _is_first_copy())
        .filter("kept")
        .select("row.*")
    )


def find_frequent_duplicates(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``group_size`` and ``winner`` of each duplicated ``digest`` in over 1 / (counters + 1) of rows."""
    count_threshold = max(1, digests.count() // (counters + 1))
    return materialize(
        digests.join(
            F.broadcast(misra_gries(digests, "digest", counters)), "digest", "semi"
        )
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min("standing").alias("winner"))
        .filter(F.col("group_size") > count_threshold)
    )


def misra_gries(df: DataFrame, key: str, counters: int) -> DataFrame:
    """Return up to ``counters`` keys, each with a ``count`` underestimated by at most 1 / (counters + 1) of all rows.

    Every key with a higher frequency is therefore included. Runs of rows are summarised independently and then
    merged (Agarwal et al., "Mergeable summaries", 2012): counts are summed, the (counters + 1)-th largest is
    subtracted from each, and only positive counts are kept.
    """

    def decrement_counts(counts: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("run").orderBy(F.desc("count"))
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = F.zeroifnull(
            F.nth_value("count", counters + 1).over(unbounded_window)
        )
        return counts.select(key, (F.col("count") - decrement).alias("count")).filter(
            "count > 0"
        )

    runs = df.select(
        key, F.shiftright(F.monotonically_increasing_id(), _RUN_BITS).alias("run")
    )
    merged_counts = (
        decrement_counts(runs.groupBy("run", key).count())
        .groupBy(key)
        .agg(F.sum("count").alias("count"))
    )
    return decrement_counts(
        merged_counts.orderBy(F.desc("count"), key)
        .limit(counters + 1)
        .withColumn("run", F.lit(0))
    )


def _digest_and_sort_key(*tie_breakers: Column) -> list[Column]:
    """Return the text's digest and a sort key that orders the canonical row first."""
    text = null_to_empty("text")
    negated_length = (-F.length(text)).alias("brevity")
    is_id_null = F.col("doc_id").isNull().alias("nameless")
    sort_key = F.struct(negated_length, is_id_null, doc_id(), *tie_breakers)
    return [
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
        sort_key.alias("standing"),
    ]


def _join_frequent_duplicates(
    df: DataFrame, frequent_duplicates: DataFrame
) -> DataFrame:
    # Small enough to broadcast: at most one row of about 100 bytes per counter.
    return df.join(F.broadcast(frequent_duplicates), "digest", "left")


def _is_known_duplicate() -> Column:
    return F.coalesce(F.col("standing") != F.col("winner"), F.lit(False))


def _is_first_copy() -> Column:
    return F.row_number().over(Window.partitionBy("digest").orderBy("standing")) == 1
