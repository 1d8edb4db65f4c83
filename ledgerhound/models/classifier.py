"""Tree ensemble training, and the trained fraud model used for scoring."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import explode_records
from ledgerhound.functions.scalars import (
    flag,
    is_fraud,
    is_labelled,
    logistic,
    predicts_fraud,
)
from ledgerhound.models.boosting import (
    BoostedTrees,
    Boosting,
    fit_boosted_trees,
    training_partitions,
)
from ledgerhound.models.preprocessing import (
    MODEL_INPUTS,
    InputColumns,
    Preprocessor,
    get_source_columns,
    with_model_columns,
)
from ledgerhound.models.trees import Tree
from ledgerhound.models.vectors import to_array_column
from ledgerhound.models.votes import predict_forest_probability, extract_forest_trees
from ledgerhound.operators.features import DEFAULT_WINDOW_SIZE
from ledgerhound.schema import (
    DEFAULT_SEED,
    PREDICTION,
    PROBABILITY,
    ROW_ID,
    require_columns,
)
from ledgerhound.session import map_concurrently, materialize
from ledgerhound.sources import storage

log = logging.getLogger(__name__)

_VECTOR = "_vector"


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest."""

    trees: int = 50
    max_depth: int = 12
    min_leaf_rows: int = 3
    bins: int = 64
    seed: int = DEFAULT_SEED

    def fit(self, examples_df: DataFrame) -> ProbabilisticClassificationModel:
        """Train the forest with MLlib, first partitioning and sorting by id because its sampling depends on row order.

        Node ids are cached per row and tree, so each pass descends one level instead of restarting at the root.
        Lost node ids can be recomputed from the materialized rows, so they need no separate checkpoint.
        """
        sorted_df = examples_df.repartition(
            training_partitions(examples_df.sparkSession), "id"
        ).sortWithinPartitions("id")
        vector = array_to_vector(to_array_column(examples_df, "inputs"))
        weight = F.col("signed_weight")
        train_df = sorted_df.select(
            vector.alias(_VECTOR),
            flag(weight > 0).alias("label"),
            F.abs(weight).alias("weight"),
        )
        return RandomForestClassifier(
            featuresCol=_VECTOR,
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
            cacheNodeIds=True,
            checkpointInterval=-1,
        ).fit(materialize(train_df))


@dataclass(frozen=True)
class LabelCounts:
    """Counts of fraud and non-fraud rows in a dataset."""

    frauds: int
    non_frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> LabelCounts:
        return cls(
            *df.filter(is_labelled())
            .agg(F.count_if(is_fraud()), F.count_if(~is_fraud()))
            .collect()[0]
        )

    @property
    def total(self) -> int:
        return self.frauds + self.non_frauds

    @property
    def has_both(self) -> bool:
        return self.frauds > 0 and self.non_frauds > 0

    @property
    def fraud_weight(self) -> float:
        """The fraud class weight that balances the two classes, or 1 if either class is absent."""
        return self.non_frauds / self.frauds if self.has_both else 1.0


@dataclass(frozen=True)
class FraudModel:
    """A trained classifier with its preprocessor, decision threshold and feature settings."""

    preprocessor: Preprocessor
    classifier: BoostedTrees | ProbabilisticClassificationModel
    threshold: float = 0.5
    median_gap: float | None = None
    window_size: int = DEFAULT_WINDOW_SIZE

    @property
    def input_names(self) -> list[str]:
        """The feature names, in the order of the classifier's input vector."""
        return self.preprocessor.input_names

    @property
    def required_columns(self) -> list[str]:
        """The transaction columns from which the inputs are derived."""
        return get_source_columns(self.preprocessor.columns)

    @cached_property
    def _voting_trees(self) -> list[Tree]:
        return extract_forest_trees(SparkSession.active(), self.classifier)

    def with_probability(
        self, features: DataFrame, name: str = PROBABILITY
    ) -> DataFrame:
        """Add a column with each row's fraud probability."""
        inputs_df = with_model_columns(features, self.preprocessor.columns)
        require_columns(inputs_df, self.preprocessor.columns)
        if isinstance(self.classifier, BoostedTrees):
            # Wrap the UDF in a generator so that a downstream filter on the scores does not evaluate the trees twice.
            scored_df = inputs_df.select(
                "*",
                explode_records(
                    [
                        {
                            "_log_odds": self.classifier.log_odds(
                                self.preprocessor.compact()
                            )
                        }
                    ]
                ),
            )
            probability = logistic("_log_odds")
        elif isinstance(self.classifier, RandomForestClassificationModel):
            vote_share = predict_forest_probability(
                self._voting_trees, self.preprocessor.compact()
            )
            scored_df = inputs_df.select(
                "*", explode_records([{"_vote_share": vote_share}])
            )
            probability = F.col("_vote_share")
        else:
            output_columns = {
                "rawPredictionCol": "",
                "predictionCol": "",
                "probabilityCol": "_probabilities",
            }
            param_map = {
                self.classifier.getParam(param): column
                for param, column in output_columns.items()
            }
            scored_df = self.classifier.transform(
                inputs_df.withColumn(_VECTOR, self.preprocessor.vector()), param_map
            )
            probability = vector_to_array("_probabilities")[1]
        temp_columns = [
            column for column in scored_df.columns if column not in features.columns
        ]
        return scored_df.withColumn(name, probability).drop(*temp_columns)

    def score(self, features: DataFrame) -> DataFrame:
        """Add probability and prediction columns, predicting fraud at or above the threshold."""
        return self.with_probability(features).withColumn(
            PREDICTION, predicts_fraud(PROBABILITY, self.threshold)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``. ``load`` ignores it until it is fully written."""
        version_dir = f"{path}/v{len(storage.matching(spark, path, 'v*')):06d}"
        if isinstance(self.classifier, BoostedTrees):
            storage.write_text(
                spark, f"{version_dir}/trees.json", self.classifier.to_json()
            )
        else:
            PipelineModel([self.classifier]).write().session(spark).save(
                f"{version_dir}/classifier"
            )
        settings = {
            "threshold": self.threshold,
            "median_gap": self.median_gap,
            "window_size": self.window_size,
        }
        storage.write_text(
            spark, f"{version_dir}/model.json", json.dumps(settings, indent=2)
        )
        storage.write_text(
            spark, f"{version_dir}/preprocessor.json", self.preprocessor.to_json()
        )
        storage.write_text(spark, f"{version_dir}/_SUCCESS", "")
        log.info("Saved the model in %s", version_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load the latest complete model version under ``path``."""
        success_markers = storage.matching(spark, path, "v*/_SUCCESS")
        if not success_markers:
            raise FileNotFoundError(f"There is no saved model at {path}")
        version_dir = success_markers[-1].removesuffix("/_SUCCESS")
        settings = json.loads(storage.read_text(spark, f"{version_dir}/model.json"))
        preprocessor = Preprocessor.from_json(
            storage.read_text(spark, f"{version_dir}/preprocessor.json")
        )
        if storage.exists(spark, f"{version_dir}/trees.json"):
            classifier = BoostedTrees.from_json(
                storage.read_text(spark, f"{version_dir}/trees.json")
            )
        else:
            (classifier,) = (
                PipelineModel.read()
                .session(spark)
                .load(f"{version_dir}/classifier")
                .stages
            )
        return cls(preprocessor, classifier, **settings)


def fit_model(
    train: DataFrame,
    settings: Boosting | Forest = Boosting(),
    inputs: InputColumns = MODEL_INPUTS,
) -> FraudModel:
    """Fit the preprocessor, the fraud class weight and the trees using only the labelled rows of ``train``."""
    if isinstance(settings, Boosting):
        return fit_models([(train, inputs)], settings)[0]
    preprocessor, examples_df = _prepare_training_data(train, inputs, settings)
    return FraudModel(preprocessor, settings.fit(examples_df))


def fit_models(
    variants: Sequence[tuple[DataFrame, InputColumns]], settings: Boosting
) -> list[FraudModel]:
    """Fit one model per (training data, input columns) pair as in ``fit_model``, sharing the training passes."""
    spark = variants[0][0].sparkSession
    preprocessors, tables = zip(
        *map_concurrently(
            spark, lambda variant: _prepare_training_data(*variant, settings), variants
        )
    )
    return [
        FraudModel(preprocessor, trees)
        for preprocessor, (trees,) in zip(
            preprocessors, fit_boosted_trees(tables, [settings])
        )
    ]


def build_training_examples(
    df: DataFrame, preprocessor: Preprocessor, fraud_weight: float
) -> DataFrame:
    """Return each row's hashed ``id``, ``inputs`` and ``signed_weight`` (negative for non-fraud rows)."""
    return with_model_columns(df, preprocessor.columns).select(
        F.xxhash64(ROW_ID).alias("id"),
        preprocessor.compact().alias("inputs"),
        F.when(is_fraud(), fraud_weight).otherwise(-1.0).alias("signed_weight"),
    )


def _prepare_training_data(
    train: DataFrame, inputs: InputColumns, settings: Boosting | Forest
) -> tuple[Preprocessor, DataFrame]:
    labelled_df = with_model_columns(train.filter(is_labelled()), inputs.columns)
    counts = LabelCounts.of(labelled_df)
    if not counts.has_both:
        raise ValueError(
            f"Training needs both labels, but got {counts.frauds} frauds and {counts.non_frauds} others"
        )
    preprocessor = Preprocessor.fit(labelled_df, inputs).steadied()
    log.info(
        "Training %s on %d rows with a fraud weight of %.2f",
        settings,
        counts.total,
        counts.fraud_weight,
    )
    log.info("Model inputs: %s", preprocessor.input_names)
    return preprocessor, build_training_examples(
        labelled_df, preprocessor, counts.fraud_weight
    )
