"""Tests for fitting multiple models in shared passes over the data."""

from ledgerhound.models.boosting import Boosting
from ledgerhound.models.classifier import fit_models
from ledgerhound.models.preprocessing import InputColumns


def test_fit_models_does_not_checkpoint_full_feature_vectors(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "id AS tx_id", "double(id % 10) AS amount", "int(id % 10 > 7) AS isFraud"
    )
    stored_columns = []
    checkpoint = type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: stored_columns.extend(self.columns) or checkpoint(self),
    )
    variants = [
        (df.filter(f"tx_id % 3 <> {fold}"), InputColumns(plain=["amount"]))
        for fold in range(2)
    ]
    for model in fit_models(variants, Boosting(max_depth=1, n_estimators=1)):
        assert model.score(df).filter("predicted_isFraud <> isFraud").isEmpty()
    assert stored_columns and "inputs" not in stored_columns
