"""Tests that optimized random forest training and scoring match plain MLlib. All test data is synthetic."""

from pathlib import Path

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerhound.models import classifier
from ledgerhound.models.classifier import Forest, FraudModel, fit_model
from ledgerhound.models.preprocessing import InputColumns
from ledgerhound.session import get_shared_folder
from tests.support import plan_of

DEEP_FOREST = Forest(trees=4, max_depth=14, min_leaf_rows=1)
INPUTS = InputColumns(scaled=["size"], categorical=["kind"], plain=["place"])


def hash_bucket(name: str, num_buckets: int):
    return F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(num_buckets))


def probabilities(model: FraudModel, rows) -> dict[int, float]:
    return dict(
        model.with_probability(rows).select("tx_id", "fraud_probability").collect()
    )


def mllib_probabilities(model: FraudModel, rows) -> dict[int, float]:
    features_df = rows.withColumn(
        model.classifier.getFeaturesCol(), model.preprocessor.vector()
    )
    return dict(
        model.classifier.transform(features_df)
        .select("tx_id", vector_to_array("probability")[1])
        .collect()
    )


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(2000, numPartitions=2).select(
        F.col("id").alias("tx_id"),
        (hash_bucket("size", 1000) / 7).alias("size"),
        hash_bucket("kind", 4).cast("string").alias("kind"),
        F.nullif(hash_bucket("place", 30), F.lit(7)).alias("place"),
        (hash_bucket("label", 100) < hash_bucket("place", 30))
        .cast("int")
        .alias("isFraud"),
    )


@pytest.fixture(scope="module")
def model(rows):
    return fit_model(rows, DEEP_FOREST, INPUTS)


def test_node_id_caching_is_enabled_and_does_not_change_scores(
    rows, model, monkeypatch
):
    def create_uncached_classifier(**params):
        return RandomForestClassifier(**params | {"cacheNodeIds": False})

    assert model.classifier.getCacheNodeIds()
    monkeypatch.setattr(
        classifier, "RandomForestClassifier", create_uncached_classifier
    )
    assert mllib_probabilities(model, rows) == mllib_probabilities(
        fit_model(rows, DEEP_FOREST, INPUTS), rows
    )


def test_filtering_on_prediction_evaluates_arrow_udf_once(rows, model):
    assert (
        plan_of(model.score(rows).filter("predicted_isFraud = 1")).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "place",
    ["place", "place + 0.5", "double('nan')"],
    ids=["seen", "on_a_split", "missing"],
)
def test_forest_scores_match_mllib_exactly(rows, model, place):
    input_df = rows.withColumn("place", F.expr(place))
    assert max(tree.depth for tree in model.classifier.trees) == DEEP_FOREST.max_depth
    assert probabilities(model, input_df) == mllib_probabilities(model, input_df)


def test_single_leaf_and_empty_trees_match_mllib(spark):
    df = spark.range(2).select(
        *[F.col("id").alias(name) for name in ("tx_id", "place", "isFraud")]
    )
    leaf_only_model = fit_model(df, Forest(), InputColumns(plain=["place"]))
    assert leaf_only_model.classifier.totalNumNodes == Forest.trees
    assert probabilities(leaf_only_model, df) == mllib_probabilities(
        leaf_only_model, df
    )


def test_reloaded_forest_scores_identically_and_leaves_no_temp_copy(
    spark, rows, model, tmp_path
):
    model.save(spark, str(tmp_path))
    assert probabilities(FraudModel.load(spark, str(tmp_path)), rows) == probabilities(
        model, rows
    )
    assert not list(Path(get_shared_folder(spark)).glob("forest-*"))
