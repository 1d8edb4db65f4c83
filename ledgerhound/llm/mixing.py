"""Mix sources to target weights using DataFrame operations, without sorting or shuffling the documents.

Each source reaches its target by repeating all of its documents for a whole number of epochs, then sampling those
whose id hash falls below a threshold. The threshold is derived from a histogram of word counts per hash bucket,
refining only the bucket in which the budget runs out. Mixes are nested: a larger target selects a superset of
what a smaller one selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.llm.text import doc_id, row_struct, word_count
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import (
    WindowFrame,
    Total,
    with_running_aggregates,
    with_position,
)
from ledgerhound.session import materialize, materialize_as_table

_HASH_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class Mix:
    """A sampling plan that defines how many times each document is included; see ``plan_mix``."""

    documents: DataFrame
    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return the allocation for each document.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``copies``, ``source``.
        """
        return lookup_join(self.sizes, self.quotas, ["key"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_num_copies() * F.col("size")).alias("taken"),
            _num_copies().alias("copies"),
            "key.source",
        )

    def mixed_documents(self) -> DataFrame:
        """Return the documents with all columns, each repeated by its allocated number of copies."""
        keyed_docs = self.documents.select(
            row_struct(), _source_key(), _place(self.seed)
        )
        repeated = F.explode(F.array_repeat(F.lit(True), _num_copies().cast("int")))
        return (
            lookup_join(keyed_docs, self.quotas, ["key"])
            .select("row", repeated)
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the corpus word count across sources, given rows of ``source`` and ``weight``.

    Each target is capped at ``max_epochs`` times its source's word count. The excess is redistributed to the other
    sources by weight, or left unallocated once all are capped. Each source ends within half a document of its target.

    A null source is treated as a separate source. Sources with no positive weight or no words are excluded, and
    null text counts as zero words. Rows with the same id, or a null id, are sampled together.
    Other columns may have any name. Empty input produces an empty mix.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    sizes = materialize_as_table(
        documents.select(
            doc_id(), _source_key(), _place(seed), word_count("text").alias("size")
        )
    )
    positive_weights = weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    sources = materialize(
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.groupBy(_source_key()).agg(
                F.max("weight").cast("double").alias("weight")
            ),
            "key",
            "left",
        )
    )
    target_words = F.round("target").cast("long")
    remainder = F.zeroifnull(F.try_mod(target_words, F.col("source_size")))
    epochs = F.zeroifnull(
        F.try_divide(target_words - remainder, F.col("source_size"))
    ).cast("long")
    quotas = _with_target_sizes(sources, budget, max_epochs).withColumns(
        {"epochs": epochs, "rest": remainder}
    )
    thresholds = _compute_sampling_thresholds(
        sizes.filter("size > 0"), quotas.filter("rest > 0")
    )
    return Mix(
        documents, sizes, materialize(quotas.join(thresholds, "key", "left")), seed
    )


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(documents.select("source").distinct())
    indexed_sources = with_position(
        sources, "position", [F.col("source").isNull(), "source"]
    )
    weight = F.get(
        F.lit([float(value) for value in pattern]),
        (F.col("position") % len(pattern)).cast("int"),
    )
    return indexed_sources.select("source", weight.alias("weight"))


def _with_target_sizes(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, limited to its cap.

    Sources saturate in order of cap / weight. Assuming that only the first k are saturated never overestimates
    the level and is exact for the correct k, so the level is the maximum over those candidates.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_running_aggregates(
        sources.filter(weight.isNotNull()),
        [],
        [-cap / weight, F.xxhash64("key")],
        {
            "all_caps": Total(cap, WindowFrame.WHOLE),
            "open_caps": Total(cap, WindowFrame.THROUGH),
            "open_weight": Total(weight, WindowFrame.THROUGH),
        },
    )
    candidate_level = (word_budget - (F.col("all_caps") - F.col("open_caps"))) / F.col(
        "open_weight"
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn("target", F.least(cap, F.zeroifnull(weight) * level))


def _compute_sampling_thresholds(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each source, find the hash ``threshold`` below which the total word count is closest to ``rest``."""
    # Each window partition (one source) has at most 2 ** _BUCKET_BITS rows.
    preceding_buckets = (
        Window.partitionBy("key")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_single_hash = F.col("lowest") == F.col("highest")
    threshold = F.col("lowest") + (2 * F.col("rest") >= F.col("words")).cast("long")
    threshold_dfs = []
    boundaries = quotas.select("key", "rest", F.lit(0).cast("long").alias("bucket"))
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        bucketed = sizes.withColumn("bucket", F.shiftright("place", shift))
        histogram = (
            lookup_join(bucketed, boundaries, ["key", "bucket"], "inner")
            .groupBy(
                "key",
                "rest",
                F.shiftright("place", shift - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("place").alias("lowest"),
                F.max("place").alias("highest"),
            )
        )
        remainders = histogram.withColumn(
            "rest", F.col("rest") - F.zeroifnull(F.sum("words").over(preceding_buckets))
        )
        refined = materialize(
            remainders.filter(F.col("rest").between(0, F.col("words") - 1))
        )
        threshold_dfs.append(
            refined.filter(has_single_hash).select("key", threshold.alias("threshold"))
        )
        boundaries = refined.filter(~has_single_hash).select("key", "rest", "bucket")
        if boundaries.isEmpty():
            break
    return reduce(DataFrame.union, threshold_dfs)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return F.struct("source").alias("key")


def _place(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 64 - _HASH_BITS
    ).alias("place")


def _num_copies() -> Column:
    return F.col("epochs") + (F.col("place") < F.zeroifnull("threshold")).cast("long")
