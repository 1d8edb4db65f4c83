import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerhound.llm.boosted_trees import fit_trees
from ledgerhound.llm.document_statistics import document_statistics
from ledgerhound.llm.quality import fit_quality_classifier
from ledgerhound.llm.queries import quality_scores, read_table
from ledgerhound.llm.text import in_fold
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_tables
from tests.support import assert_same_rows, data_folder

LABELS = "doc_id long, quality int"


def test_document_statistics_match_expected_values():
    stats = document_statistics(pa.array(["", "Go go go.\n\n# é\nGo go go.", "go."]))
    expected = {
        "characters": 24,
        "upper_case_share": 2 / 24,
        "non_ascii_share": 1 / 24,
        "words": 8,
        "stutter_share": 2 / 8,
        "distinct_word_share": 4 / 8,
        "top_word_share": 4 / 8,
        "lines": 3,
        "finished_line_share": 2 / 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] for values in stats.values())


def test_boosted_trees_match_naive_traversal_and_learn_feature_interaction():
    rows = np.random.default_rng(0).random((3000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(int)
    model = fit_trees(rows[:2000], labels[:2000], trees=20, depth=3, learning_rate=0.3)

    def get_leaf_value(row, tree):
        node = 0
        while node < 7:
            node = 2 * node + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            )
        return model.leaves[tree, node - 7]

    margins = np.array(
        [
            model.prior + sum(get_leaf_value(row, tree) for tree in range(20))
            for row in rows[2000:]
        ]
    )
    assert model.probabilities(rows[2000:]) == pytest.approx(1 / (1 + np.exp(-margins)))
    assert ((margins > 0) == labels[2000:]).mean() > 0.97


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    scores = quality_scores(spark, data_dir).checkpoint()
    labels = read_table(spark, data_dir, "labels")
    test_pdf = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (
        (test_pdf.predicted == test_pdf.quality).mean()
        >= 0.95
        > test_pdf.quality.mean()
    )

    flipped_df = labels.withColumn(
        "quality",
        F.when(in_fold(0, 5), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    texts_df = (
        read_table(spark, data_dir, "documents").select("doc_id", "text").sort("text")
    )
    assert_same_rows(
        quality_scores(
            spark, write_tables(tmp_path, documents=texts_df, labels=flipped_df)
        ),
        scores,
    )


def test_classifier_handles_edge_cases_and_preserves_high_quality_rows(spark):
    good = [(n, generate_text(n, 50 + n)) for n in range(40)]
    spam = [(100 + n, "BUY!! " * (50 + n)) for n in range(40)]
    labels = [(n, int(n < 100)) for n, _ in good + spam] + [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (999, 0),
    ]
    df = documents(spark, [*good, *spam, good[0], (None, good[1][1])])
    classifier = fit_quality_classifier(df, documents(spark, labels, LABELS))
    assert_same_rows(classifier.keep_good(df), df.where("text not like 'BUY%'"))
    scores = [
        score
        for (score,) in documents(spark, enumerate(EDGE_CASE_TEXTS))
        .select(classifier.score())
        .collect()
    ]
    assert scores[0] == scores[1] and all(0 < score < 1 for score in scores)


def test_max_training_rows_limits_sample_size(spark):
    docs_df = documents(spark, enumerate(["x"] * 400))
    labels_df = documents(spark, enumerate([1] * 400), LABELS)
    assert fit_quality_classifier(
        docs_df, labels_df, max_training_rows=9
    ).trees.prior == pytest.approx(np.log(10))


def test_score_defaults_to_half_without_training_data(spark):
    classifier = fit_quality_classifier(
        documents(spark, []), documents(spark, [], LABELS)
    )
    assert documents(spark, [(1, "a")]).select(classifier.score()).collect() == [(0.5,)]
    assert classifier.keep_good(documents(spark, [])).collect() == []
