"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010), using only native Spark expressions.

A document's terms are its lowercased words, weighted by term frequency. Two fingerprints match in each
sample with probability sum(min(weights)) / sum(max(weights)), the generalised Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import named
from ledgerhound.llm.text import words

SAMPLES = 32

# Hex digits per sample. Distinct samples collide with probability 1 in 2 ** 32.
_DIGITS = 8

# Bits per uniform variate. One 64-bit hash provides three variates.
_UNIFORM_BITS = 21


def fingerprint_documents(
    documents_df: DataFrame, keep: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return one row per input row, with the columns in ``keep`` and the ``fingerprint`` of its full ``text``.

    Terms are counted per row and reduced to samples before the shuffle, so only one small row per document is
    shuffled. The shuffle key is based on content rather than a row number, so task retries are deterministic.

    Null, empty and blank texts share a fingerprint distinct from all others. Duplicate rows and rows with null
    ids are preserved. Other columns are ignored, and empty input produces no rows.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    passthrough_cols = {f"kept{index}": name for index, name in enumerate(keep)}
    hashed_df = documents_df.select(
        F.xxhash64("text").alias("text_hash"),
        *[named(name).alias(alias) for alias, name in passthrough_cols.items()],
        F.sort_array(
            F.transform(words(F.lower("text")), lambda word: F.xxhash64(word))
        ).alias("hashes"),
    )
    min_ranks = {
        f"sample{index}": F.min(_sample_rank(index)) for index in range(samples)
    }
    return (
        _weighted_terms(hashed_df, ["text_hash", *passthrough_cols])
        .groupBy("text_hash", *passthrough_cols)
        .agg(
            *[min_rank.alias(name) for name, min_rank in min_ranks.items()],
            F.count_if("is_first").alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            *[F.col(alias).alias(name) for alias, name in passthrough_cols.items()],
            F.array_join(F.transform(F.array(*min_ranks), _rank_to_hex), "").alias(
                "fingerprint"
            ),
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of text similarity."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_DIGITS))
    digits = F.lit(_DIGITS)
    return F.size(
        F.filter(
            starts, lambda pos: left.substr(pos, digits) == right.substr(pos, digits)
        )
    ) / F.size(starts)


def _weighted_terms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run-length encode the sorted ``hashes`` into ``term`` and ``weight`` rows, with a placeholder term if empty."""
    hashes, ends = F.col("hashes"), F.col("ends")
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(hashes)),
        lambda end: ~F.get(hashes, end - 1).eqNullSafe(F.get(hashes, end)),
    )

    def encode_run(end: Column, index: Column) -> Column:
        return F.struct(
            F.get(hashes, end - 1).alias("term"),
            (end - F.zeroifnull(F.get(ends, index - 1))).alias("n"),
        )

    return (
        df.withColumn("ends", run_ends)
        .select(
            *keys,
            F.posexplode_outer(F.transform(ends, encode_run)).alias("number", "run"),
        )
        .select(
            *keys,
            (F.zeroifnull("number") == 0).alias("is_first"),
            F.zeroifnull("run.term").alias("term"),
            F.coalesce("run.n", F.lit(1)).cast("double").alias("weight"),
        )
    )


def _sample_rank(sample_index: int) -> Column:
    """Compute a term's rank for one sample. The document's lowest-ranked term is selected.

    The method draws r and c from Gamma(2, 1) and a uniform b, quantizes the log weights on a grid with step r
    and offset b, and assigns rank c / z, where z is the first grid point above the term's weight. Here
    r = -ln(u * v) and b = ln(v) / ln(u * v) for uniform u and v, which has the same distribution and puts the
    first grid point above 1 at 1 / u. Most weights fall below that point and need no additional logarithm.

    The rank depends only on the term and its grid cell, so it also serves as the sample's identifier.
    """
    bits = F.xxhash64("term", F.lit(sample_index))
    u, weight = _uniform(bits, 0), F.col("weight")
    c = -F.log(_uniform(bits, 1) * _uniform(bits, 2))
    step = u * _uniform(F.xxhash64(bits), 0)
    cell = F.floor(F.log(weight * u) / -F.log(step)) + 1
    return (
        c
        * u
        * F.when(weight * u < 1, 1.0)
        .when(weight * u * step < 1, step)
        .otherwise(F.pow(step, cell))
    )


def _uniform(bits: Column, field_index: int) -> Column:
    field = F.shiftrightunsigned(bits, field_index * _UNIFORM_BITS).bitwiseAND(
        (1 << _UNIFORM_BITS) - 1
    )
    return (field + 0.5) * 2.0**-_UNIFORM_BITS


def _rank_to_hex(rank: Column) -> Column:
    return F.lower(
        F.lpad(
            F.hex(F.shiftrightunsigned(F.xxhash64(rank), 64 - 4 * _DIGITS)),
            _DIGITS,
            "0",
        )
    )
