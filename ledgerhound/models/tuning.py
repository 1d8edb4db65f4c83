"""Cross-validated hyperparameter search for boosted trees, maximising fraud recall."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import flag, is_fraud
from ledgerhound.models.boosting import Boosting, fit_boosted_trees, staged_log_odds
from ledgerhound.models.classifier import LabelCounts, build_training_examples
from ledgerhound.models.preprocessing import Preprocessor, with_model_columns
from ledgerhound.operators.sampling import FOLD, assign_folds
from ledgerhound.schema import DEFAULT_SEED
from ledgerhound.session import map_concurrently

# Candidate values for each ``Boosting`` hyperparameter.
SEARCH_SPACE = {
    "learning_rate": (0.01, 0.1, 0.3),
    "max_depth": (3, 5, 7),
    "n_estimators": (50, 100),
    "row_share": (0.8, 1.0),
    "feature_share": (0.8, 1.0),
}


@dataclass(frozen=True)
class Trial:
    """A hyperparameter combination and its fraud recall on each held-out fold."""

    settings: Boosting
    fold_recalls: list[float]

    @property
    def mean_recall(self) -> float:
        return fmean(self.fold_recalls)


def get_grid_settings() -> list[Boosting]:
    """Return every combination in ``SEARCH_SPACE``, in ascending order."""
    return [
        Boosting(**dict(zip(SEARCH_SPACE, values)))
        for values in product(*SEARCH_SPACE.values())
    ]


def sample_random_settings(
    num_samples: int = 10, seed: int = DEFAULT_SEED
) -> list[Boosting]:
    """Return a reproducible sample of distinct combinations from ``SEARCH_SPACE``."""
    return random.Random(seed).sample(get_grid_settings(), num_samples)


def cross_validate(
    df: DataFrame,
    candidates: Sequence[Boosting],
    num_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> list[Trial]:
    """Evaluate each candidate's recall at a 0.5 probability threshold on the same folds of the labelled ``df``.

    The preprocessor is refitted on each fold's training split and shared across candidates.
    All models are trained together in the same passes over the data. Candidates that differ only in
    ``n_estimators`` share one fit, since the smaller ensemble is a prefix of the larger.
    """
    spark = df.sparkSession
    counts = LabelCounts.of(df)
    if counts.total < num_folds:
        raise ValueError(f"Cannot cut {counts.total} rows into {num_folds} folds")
    folds_df = with_model_columns(df).withColumn(
        FOLD, assign_folds(df, num_folds, seed)
    )

    def prepare_fold(fold: int) -> tuple[DataFrame, DataFrame]:
        train_df = folds_df.filter(F.col(FOLD) != fold)
        preprocessor = Preprocessor.fit(train_df).steadied()
        fraud_df = build_training_examples(
            folds_df.filter((F.col(FOLD) == fold) & is_fraud()), preprocessor, 1.0
        )
        return (
            build_training_examples(train_df, preprocessor, counts.fraud_weight),
            fraud_df,
        )

    train_dfs, held_out_fraud_dfs = zip(
        *map_concurrently(spark, prepare_fold, range(num_folds))
    )
    candidates_by_base_settings: dict[Boosting, list[Boosting]] = defaultdict(list)
    for settings in candidates:
        candidates_by_base_settings[replace(settings, n_estimators=1)].append(settings)
    groups = list(candidates_by_base_settings.values())
    models = fit_boosted_trees(train_dfs, [max(group) for group in groups])

    def evaluate_fold(fold: int) -> dict[Boosting, float]:
        stages = [
            (model, [candidate.n_estimators for candidate in group])
            for model, group in zip(models[fold], groups)
        ]
        log_odds_df = held_out_fraud_dfs[fold].select(
            F.posexplode(staged_log_odds(F.col("inputs"), stages))
        )
        recall_by_pos = dict(
            log_odds_df.groupBy("pos").agg(F.avg(flag(F.col("col") >= 0))).collect()
        )
        return {
            candidate: recall_by_pos.get(pos, 0.0)
            for pos, candidate in enumerate(chain(*groups))
        }

    recalls_by_fold = map_concurrently(spark, evaluate_fold, range(num_folds))
    return [
        Trial(settings, [recalls[settings] for recalls in recalls_by_fold])
        for settings in candidates
    ]
