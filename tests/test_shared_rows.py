"""Tests for fitting multiple hyperparameter candidates on one shared training table."""

from ledgerhound.models import boosting
from ledgerhound.session import materialize
from tests.support import settings
from tests.test_tree_passes import make_training_examples


def test_candidates_share_one_copy_of_training_data_and_match_standalone_fit(
    spark, monkeypatch
):
    block_counts = []

    def materialize_and_count(blocks_df):
        blocks_df = materialize(blocks_df)
        block_counts.append(blocks_df.count())
        return blocks_df

    monkeypatch.setattr(boosting, "materialize", materialize_and_count)
    candidates = [
        boosting.Boosting(rate, 2, 2, row_share=fraction)
        for rate in (0.1, 0.3)
        for fraction in (0.8, 1.0)
    ]
    with settings(spark, {boosting.TRAINING_PARTITIONS: 1}):
        (batch_models,) = boosting.fit_boosted_trees(
            [make_training_examples(spark, 500)], candidates
        )
    assert block_counts == [1]
    ((standalone_model,),) = boosting.fit_boosted_trees(
        [make_training_examples(spark, 500)], candidates[2:3]
    )
    assert (
        standalone_model.to_json()
        == batch_models[2].to_json()
        != batch_models[3].to_json()
    )
