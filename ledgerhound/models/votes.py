"""Vectorised scoring for MLlib random forests. This module is pickled by value and shipped to executors.

MLlib traverses each tree one row at a time. This module routes batches through the same trees using bitmasks and
sums the votes in the same order, so the probabilities are bit-identical to MLlib's.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerhound.models.trees import SplitCandidates, LeafRouter, Tree
from ledgerhound.models.vectors import to_matrix
from ledgerhound.session import new_work_folder
from ledgerhound.sources import storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_forest_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[Tree]:
    """Extract the trees of a binary classification forest. Node values hold class probabilities as ``p0 + 1j * p1``.

    Per-node class weights are only accessible from Python in the saved model, so this reads a temporary saved copy.
    """
    temp_dir = new_work_folder(spark, "forest")
    try:
        forest.write().session(spark).save(temp_dir)
        model_df = spark.read.parquet(storage.escape_glob(f"{temp_dir}/data"))
        nodes = model_df.select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("node"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            *[
                F.col("nodeData.impurityStats")[label].alias(f"weight{label}")
                for label in (0, 1)
            ],
        ).toArrow()
    finally:
        fs, path = storage.resolve(spark, temp_dir)
        fs.delete(path, True)
    return [
        _build_tree(group.to_records())
        for _, group in nodes.to_pandas().sort_values("node").groupby("tree")
    ]


def predict_forest_probability(trees: Sequence[Tree], inputs: Column) -> Column:
    """Return the probability of label 1 using the trees from ``extract_forest_trees``.

    ``inputs`` can be an array or a ``compact_inputs`` struct.
    """

    @F.arrow_udf("double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cuts = SplitCandidates.used_by(trees)
        routers = [LeafRouter(cuts.in_bins(tree), cuts) for tree in trees]
        for batch in batches:
            cut_masks = cuts.exceeding(to_matrix(batch))
            votes = sum(
                router.pick(tree.value, cut_masks, len(batch))
                for tree, router in zip(trees, routers)
            )
            yield pa.array(votes.imag / (votes.real + votes.imag))

    return predict_batches(inputs)


def _build_tree(nodes: np.recarray) -> Tree:
    """Build a tree from saved MLlib nodes, renumbered breadth-first. Saved leaves have negative child IDs."""
    tree, levels = Tree.root(), [nodes[:1]]
    while len(split_indices := np.flatnonzero(levels[-1]["left"] >= 0)):
        splits = levels[-1][split_indices]
        tree = tree.split(
            tree.first_open + split_indices, splits["feature"], splits["threshold"]
        )
        levels.append(nodes[np.column_stack([splits["left"], splits["right"]]).ravel()])
    ordered_nodes = np.concatenate(levels)
    total = ordered_nodes["weight0"] + ordered_nodes["weight1"]
    # A tree trained on an empty sample has zero weight and contributes no vote.
    total[total == 0] = 1
    return tree._replace(
        value=ordered_nodes["weight0"] / total + 1j * (ordered_nodes["weight1"] / total)
    )
