"""Payment fraud detection with Spark: data profiling, feature engineering, model training and scoring."""

from ledgerhound.models.boosting import Boosting
from ledgerhound.models.classifier import Forest, FraudModel, fit_model
from ledgerhound.models.scoring import load_model, score_transactions
from ledgerhound.operators.evaluation import evaluate
from ledgerhound.operators.features import engineer_features
from ledgerhound.operators.recipients import mark_repeat_perpetrators
from ledgerhound.operators.sampling import stratified_split, stratified_subsample
from ledgerhound.session import build_session, materialize
from ledgerhound.sources.transactions import load_transactions
from ledgerhound.streaming.folder import watch_folder

__all__ = [
    "Boosting",
    "Forest",
    "FraudModel",
    "build_session",
    "engineer_features",
    "evaluate",
    "fit_model",
    "load_model",
    "load_transactions",
    "mark_repeat_perpetrators",
    "materialize",
    "score_transactions",
    "stratified_split",
    "stratified_subsample",
    "watch_folder",
]
