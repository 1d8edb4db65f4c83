"""Document quality classification using boosted trees over text statistics, with map-side scoring."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.batches import chunk_slices, rebatch_by_text_size
from ledgerhound.llm.boosted_trees import FlatTrees, fit_trees
from ledgerhound.llm.document_statistics import statistics_matrix
from ledgerhound.llm.text import doc_id, limit_arrow_batch_size, sanitize_text
from ledgerhound.operators.joins import lookup_join
from ledgerhound.session import materialize

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from text alone. The model is a few arrays, serialised with each task."""

    trees: FlatTrees

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a text is high quality. Texts are not truncated; null is scored as empty."""
        trees = self.trees

        def probabilities(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice in chunk_slices(texts):
                scores[row_slice] = trees.probabilities(
                    statistics_matrix(texts[row_slice])
                )
            return pa.array(scores)

        return F.arrow_udf(probabilities, "double")(sanitize_text(text_col))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, preserving duplicates and all columns."""
        return limit_arrow_batch_size(documents).filter(self.score() >= min_score)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    num_trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.1,
) -> QualityClassifier:
    """Train a classifier on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_training_rows`` labelled ids are sampled by hash. Features are computed on the executors, and
    only the feature vectors (about 100 bytes each) are collected to the driver to fit the trees.

    Null ids, other label values, labels with no matching document and extra columns are ignored. Rows are
    deduplicated by id, keeping the minimum label and, for an id with several texts, the minimum feature vector.
    With a single class, all scores are close to that class; with no labelled documents, all scores are 0.5.
    """
    sampled_labels = materialize(_sample_labels(labels, max_training_rows))
    examples = (
        lookup_join(
            limit_arrow_batch_size(documents).select(doc_id(), sanitize_text()),
            sampled_labels,
            ["doc_id"],
            "inner",
        )
        .mapInArrow(_with_statistics, "doc_id long, label int, statistics array<float>")
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    flat_features = examples["statistics"].combine_chunks().flatten().to_numpy()
    features = flat_features.reshape(
        len(examples), len(flat_features) // max(1, len(examples))
    )
    return QualityClassifier(
        fit_trees(
            features, examples["label"].to_numpy(), num_trees, depth, learning_rate
        )
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the labels of the ``sample_size`` ids with the lowest hashes.

    Prefiltering to about twice the sample size keeps the top-k input small regardless of table size.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy(doc_id()).agg(
        F.min("quality").cast("int").alias("label")
    )
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        doc_labels.filter(hash_fraction * doc_labels.count() <= 2 * sample_size + 100)
        .orderBy(hash_fraction, "doc_id")
        .limit(sample_size)
    )


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        features = statistics_matrix(batch["text"])
        vectors = pa.ListArray.from_arrays(
            np.arange(0, features.size + 1, features.shape[1]), features.ravel()
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], "statistics": vectors}
        )
