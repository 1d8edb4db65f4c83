"""Tests for training, tuning and scoring. Models are kept small so the tests run quickly."""

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerhound.jobs import experiments
from ledgerhound.jobs.scoring import assemble_inputs, score_batches
from ledgerhound.jobs.study import run_study
from ledgerhound.jobs.training import (
    TrainingSet,
    model_path,
    save_and_verify_model,
    train_boosted_model,
    train_random_forest,
)
from ledgerhound.models.boosting import Boosting, fit_boosted_trees
from ledgerhound.models.classifier import (
    Forest,
    FraudModel,
    LabelCounts,
    fit_model,
    build_training_examples,
)
from ledgerhound.models.preprocessing import (
    InputColumns,
    Preprocessor,
    with_model_columns,
)
from ledgerhound.models.scoring import load_model, score_transactions
from ledgerhound.models.tuning import (
    get_grid_settings,
    cross_validate,
    sample_random_settings,
)
from ledgerhound.operators.sampling import assign_folds
from ledgerhound.plans import tables
from ledgerhound.streaming.folder import FolderScoring
from tests import awkward
from tests.support import assert_same_rows, data_folder, read_csv_output

SMALL_BOOSTING = Boosting(learning_rate=0.3, max_depth=6, n_estimators=6)


def best_f1(
    pdf: pd.DataFrame, score_column: str = "fraud_probability"
) -> tuple[float, float]:
    """Return the best F1 and the lowest threshold that achieves it, trying every distinct score as a threshold."""
    is_fraud = pdf.isFraud.to_numpy() == 1
    scores = pdf[score_column].to_numpy()

    def compute_f1(threshold: float) -> float:
        precision = is_fraud[scores >= threshold].mean()
        recall = (scores[is_fraud] >= threshold).mean()
        return 2 * precision * recall / (precision + recall + 1e-6)

    threshold = max(np.unique(scores), key=compute_f1)
    return compute_f1(threshold), threshold


def held_out(scores_df) -> pd.DataFrame:
    return scores_df.where("split = 'test'").toPandas()


@pytest.fixture(scope="module")
def history(spark):
    return tables.history(spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def data(history):
    return TrainingSet.prepare(history)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def trained(data, output):
    return train_boosted_model(data, str(output), SMALL_BOOSTING)


def test_boosted_trees_detect_held_out_fraud_at_best_f1_threshold(trained, output):
    test_pdf = held_out(trained.scores)
    f1, threshold = best_f1(test_pdf)
    assert len(test_pdf) == math.ceil(0.3 * trained.scores.count())
    assert f1 >= 0.4
    assert set(test_pdf.threshold) == {threshold}
    assert (
        test_pdf.predicted_isFraud == (test_pdf.fraud_probability >= threshold)
    ).all()
    cells = read_csv_output(output / "confusion_matrix.csv")
    confusion_matrix = {
        (int(cell["true_label"]), int(cell["predicted_label"])): int(cell["row_count"])
        for cell in cells
    }
    assert (
        confusion_matrix
        == test_pdf.groupby(["isFraud", "predicted_isFraud"]).size().to_dict()
    )


def test_reloaded_model_reproduces_training_scores_from_raw_transactions(
    spark, history, trained, output
):
    model = load_model(spark, model_path(str(output)))
    assert replace(model, classifier=None) == replace(trained.model, classifier=None)
    columns = ["tx_id", "fraud_probability", "predicted_isFraud"]
    rescored_df = score_transactions(history.drop("isFraud"), model).join(
        trained.scores, "tx_id", "semi"
    )
    assert_same_rows(rescored_df.select(columns), trained.scores.select(columns))


def test_saving_again_activates_new_version_and_retains_previous(
    spark, trained, tmp_path
):
    for threshold in 0.1, 0.2:
        replace(trained.model, threshold=threshold).save(spark, str(tmp_path))
    assert FraudModel.load(spark, str(tmp_path)).threshold == 0.2
    assert len(list(tmp_path.glob("*/model.json"))) == 2


def test_save_verification_fails_when_reloaded_model_differs(
    data, trained, tmp_path, monkeypatch
):
    original_to_json = Preprocessor.to_json

    def to_json_with_zero_means(preprocessor):
        return original_to_json(
            replace(preprocessor, means=dict.fromkeys(preprocessor.means, 0.0))
        )

    monkeypatch.setattr(Preprocessor, "to_json", to_json_with_zero_means)
    with pytest.raises(RuntimeError, match="differently"):
        save_and_verify_model(trained.model, data.test, str(tmp_path))


def test_saved_preprocessor_input_names_align_with_feature_vector(spark, tmp_path):
    history_df = awkward.create_dataframe(
        spark, [awkward.transaction(1), awkward.transaction(2, step=3, type="TRANSFER")]
    )
    new_df = awkward.create_dataframe(
        spark, [awkward.transaction(3, step=5, type="TRANSFER", isFraud=None)]
    )
    (row,) = assemble_inputs(history_df, new_df, str(tmp_path)).collect()
    preprocessor_json = json.loads((tmp_path / "preprocessor.json").read_text())
    inputs = dict(zip(preprocessor_json["input_names"], row.model_inputs, strict=True))
    assert (
        preprocessor_json["means"]["hour"],
        inputs["hour"],
        inputs["type_TRANSFER"],
    ) == (2, 3, 1)


def test_one_hot_encoding_supports_high_cardinality(spark):
    df = spark.range(10_002).select(F.format_string("k%05d", "id").alias("kind"))
    indicators = Preprocessor.fit(df, InputColumns(categorical=["kind"])).indicators(
        "kind"
    )
    assert df.where("kind = 'k10000'").select(indicators).first()[0] == [0] * 9999 + [
        1,
        0,
    ]


def test_stream_scoring_imputes_median_gap_from_trained_model(
    spark, trained, awkward_data, tmp_path
):
    job = FolderScoring(spark, str(tmp_path), trained.model)
    job.run(tables.read_inbox_stream(spark, awkward_data))
    scores_pdf = job.result().toPandas()
    assert "X,Y" in set(scores_pdf.type)
    assert scores_pdf.fraud_probability.between(0, 1).all()
    assert set(scores_pdf.time_since_last_tx[scores_pdf.is_first_tx == 1]) == {
        trained.model.median_gap
    }


def test_boosted_trees_are_independent_of_input_partitioning(data, trained):
    refit_df = fit_model(
        data.train.repartition(5, "step"), SMALL_BOOSTING
    ).with_probability(data.rows)
    assert_same_rows(
        refit_df.select("tx_id", "fraud_probability"),
        trained.scores.select("tx_id", "fraud_probability"),
    )


def test_training_requires_both_labels(data):
    with pytest.raises(ValueError, match="both labels"):
        fit_model(data.train.where("isFraud = 0"), SMALL_BOOSTING)


def test_random_forest_detects_held_out_fraud_and_reports_accuracy(history, tmp_path):
    test_pdf = held_out(
        train_random_forest(history, str(tmp_path), Forest(trees=10)).scores
    )
    assert best_f1(test_pdf)[0] >= 0.4
    assert (test_pdf.predicted_isFraud == (test_pdf.fraud_probability >= 0.5)).all()
    report = {
        line["report_line"]: line
        for line in read_csv_output(tmp_path / "classification_report.csv")
    }
    assert float(report["accuracy"]["f1"]) == pytest.approx(
        (test_pdf.predicted_isFraud == test_pdf.isFraud).mean()
    )


def test_loss_curve_ends_at_full_model_log_loss(data, trained):
    curve = experiments.loss_by_tree_count(data, SMALL_BOOSTING).toPandas()
    pdf = trained.scores.toPandas()
    pdf["loss"] = -np.log(
        np.where(pdf.isFraud == 1, pdf.fraud_probability, 1 - pdf.fraud_probability)
    )
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    assert curve.iloc[-1].tolist()[:5] == pytest.approx(
        [
            SMALL_BOOSTING.n_estimators,
            len(train_pdf),
            len(test_pdf),
            train_pdf.groupby("isFraud").loss.mean().mean(),
            test_pdf.loss.mean(),
        ]
    )
    assert curve.train_log_loss.is_monotonic_decreasing
    assert curve.index[curve.is_best].tolist() == [curve.test_log_loss.idxmin()]


def test_log_loss_is_clipped_for_confident_misclassifications(data):
    (row,) = experiments.loss_by_tree_count(
        data, Boosting(learning_rate=1e6, max_depth=1, n_estimators=1)
    ).collect()
    error_count = row.test_log_loss * row.test_rows / -math.log(1e-15)
    assert 0 < error_count < row.test_rows and error_count == pytest.approx(
        round(error_count)
    )


def test_out_of_fold_scores_do_not_leak_held_out_labels(data, tmp_path):
    scores_df = experiments.score_out_of_fold(data, str(tmp_path), SMALL_BOOSTING)
    fold_sizes = [size for _, size in scores_df.groupBy("fold_no").count().collect()]
    assert sum(fold_sizes) == data.rows.count()
    assert max(fold_sizes) - min(fold_sizes) <= 1
    assert all(
        float(fold["f1"]) >= 0.4
        for fold in read_csv_output(tmp_path / "fold_quality.csv")
    )

    first_fold_df = scores_df.where("fold_no = 0").select("tx_id", "fraud_probability")
    out_of_fold_model = fit_model(
        data.rows.join(first_fold_df, "tx_id", "anti"), SMALL_BOOSTING
    )
    expected_df = out_of_fold_model.with_probability(
        data.rows.join(first_fold_df, "tx_id", "semi")
    )
    assert_same_rows(first_fold_df, expected_df.select(first_fold_df.columns))


def test_f1_is_highest_with_leaky_flag_and_lowest_with_only_categoricals(
    data, tmp_path
):
    test_pdf = held_out(
        experiments.compare_feature_sets(data, str(tmp_path), SMALL_BOOSTING)
    )
    categorical_f1, baseline_f1, leaky_f1 = (
        best_f1(test_pdf, f"{name}_probability")[0]
        for name in ("categories", "usual", "leaky")
    )
    assert categorical_f1 < baseline_f1 < leaky_f1


def test_recipient_history_uses_only_earlier_training_frauds(data, tmp_path):
    pdf = experiments.fit_with_recipient_history(
        data, str(tmp_path), SMALL_BOOSTING
    ).toPandas()
    fraud_steps = (
        pdf[(pdf.split == "train") & (pdf.isFraud == 1)]
        .groupby("nameDest")
        .step.agg(list)
        .to_dict()
    )
    expected = [
        sum(step < row.step for step in fraud_steps.get(row.nameDest, []))
        for row in pdf.itertuples()
    ]
    assert pdf.fraud_count_orig.tolist() == expected
    assert best_f1(pdf[pdf.split == "test"])[0] >= 0.4


def test_subsampled_fit_uses_all_training_frauds_and_ten_percent_of_non_frauds(
    data, tmp_path
):
    pdf = experiments.fit_on_subsample(data, str(tmp_path), SMALL_BOOSTING).toPandas()
    sizes = pdf.groupby(["split", "isFraud"]).size()
    sampled_counts = pdf.groupby(["split", "isFraud"]).in_fit.sum()
    assert sampled_counts.tolist() == [
        0,
        0,
        round(sizes["train", 0] / 10),
        sizes["train", 1],
    ]
    assert best_f1(pdf[pdf.split == "test"])[0] >= 0.35


def test_out_of_time_validation_does_not_leak_future_labels(history, data, tmp_path):
    scores_df = experiments.validate_out_of_time(history, str(tmp_path), SMALL_BOOSTING)
    steps = np.sort(data.rows.select("step").toPandas().step)
    cutoff_step = int(steps[math.ceil(7 * len(steps) / 10) - 1])
    assert scores_df.groupBy("cut_step").count().collect() == [
        (cutoff_step, (steps > cutoff_step).sum())
    ]

    label = F.col("isFraud")
    flipped_df = history.withColumn(
        "isFraud", F.when(F.col("step") > cutoff_step, 1 - label).otherwise(label)
    )
    rescored_df = experiments.validate_out_of_time(
        flipped_df, str(tmp_path), SMALL_BOOSTING
    )
    assert_same_rows(rescored_df.drop("isFraud"), scores_df.drop("isFraud"))


def test_grid_has_72_candidates_and_random_search_is_reproducible():
    assert len(set(get_grid_settings())) == 72
    assert get_grid_settings() == sorted(get_grid_settings())
    assert len(set(sample_random_settings())) == 10
    assert (
        sample_random_settings()
        == sample_random_settings()
        != sample_random_settings(seed=1)
    )


def test_fold_recall_matches_model_fitted_on_remaining_folds(data):
    params = replace(
        SMALL_BOOSTING, max_depth=2, n_estimators=3, row_share=0.8, feature_share=0.8
    )
    trial, _ = cross_validate(
        data.train, [params, replace(params, max_depth=1, bins=8)]
    )
    folds_df = with_model_columns(data.train).withColumn(
        "fold_no", assign_folds(data.train, 3)
    )
    train_df = folds_df.where("fold_no <> 1")
    preprocessor = Preprocessor.fit(train_df).steadied()
    ((trees,),) = fit_boosted_trees(
        [
            build_training_examples(
                train_df, preprocessor, LabelCounts.of(folds_df).fraud_weight
            )
        ],
        [params],
    )
    fraud_pdf = (
        FraudModel(preprocessor, trees)
        .with_probability(folds_df.where("fold_no = 1 and isFraud = 1"))
        .toPandas()
    )
    assert (
        0
        < trial.fold_recalls[1]
        == pytest.approx((fraud_pdf.fraud_probability >= 0.5).mean())
    )


def test_study_runs_every_stage_on_edge_case_data(spark, awkward_data, tmp_path):
    params = replace(SMALL_BOOSTING, n_estimators=2)
    summary_df = run_study(
        tables.history(spark, awkward_data), str(tmp_path), [params], params
    )
    metrics = {(row.stage, row.measure): row.value for row in summary_df.collect()}
    assert metrics["profile", "row_count"] == len(awkward.history_rows())
    assert (
        metrics["evaluate", "threshold"]
        == FraudModel.load(spark, f"{tmp_path}/train/model").threshold
    )
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {
        "profile",
        "explore",
        "train",
        "tune",
        "study_summary.csv",
        "_outputs",
    }


def test_rescoring_batch_overwrites_only_its_own_output(spark, awkward_data, tmp_path):
    feed_df = tables.read_feed(spark, awkward_data)
    model = tables.load_saved_model(spark, awkward_data)
    sizes = dict(
        score_batches(feed_df, model, str(tmp_path))
        .groupBy("batch_id")
        .count()
        .collect()
    )
    score_batches(feed_df.where("batch_id = 0"), model, str(tmp_path))
    assert {
        batch: len(read_csv_output(tmp_path / "predictions" / f"output={batch}.csv"))
        for batch in sizes
    } == sizes


def test_rescoring_batch_with_no_valid_rows_writes_header_only(
    spark, awkward_data, tmp_path
):
    feed_df = tables.read_feed(spark, awkward_data).where("batch_id = 0")
    model = tables.load_saved_model(spark, awkward_data)
    columns = score_batches(feed_df, model, str(tmp_path)).columns
    score_batches(feed_df.withColumn("amount", F.lit(-5.0)), model, str(tmp_path))
    (part_file,) = (tmp_path / "predictions" / "output=0.csv").glob("part-*")
    assert part_file.read_text().splitlines() == [",".join(columns)]


def test_scoring_rejects_input_with_missing_model_column(spark, awkward_data):
    df = tables.history(spark, awkward_data).drop("nameDest")
    with pytest.raises(ValueError, match="nameDest"):
        score_transactions(df, tables.load_saved_model(spark, awkward_data))


def test_scoring_supports_model_with_thousands_of_leaves(spark, tmp_path):
    leaves = [
        ([("oldbalanceOrg", float(bound), None)], 1 / 1024) for bound in range(3000)
    ]
    model = load_model(spark, awkward.write_leaves(tmp_path / "leaves.parquet", leaves))
    (row,) = score_transactions(
        awkward.create_dataframe(spark, [awkward.transaction(1, oldbalanceOrg=1023.0)]),
        model,
    ).collect()
    assert row.fraud_probability == pytest.approx(1 / (1 + math.exp(-1)))
