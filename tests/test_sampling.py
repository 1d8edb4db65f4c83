import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhound.jobs.analysis import prepare_subsample
from ledgerhound.operators import sampling
from ledgerhound.plans import sampling as queries
from ledgerhound.plans import tables
from ledgerhound.sources.transactions import load_transactions
from tests.support import assert_same_rows, data_folder, plan_of


def create_labelled_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "tx_id long, isFraud int")


def ids(df) -> set[int]:
    return {row.tx_id for row in df.collect()}


@pytest.mark.parametrize(
    ("size", "drawn"),
    [(0, 0), (4, 0), (5, 0), (15, 2), (25, 2), (26, 3), (30_001, 3000)],
)
def test_sample_size_rounds_half_to_even(spark, size, drawn):
    df = spark.range(size).toDF("tx_id")
    assert df.where(sampling.in_sample(df, 0.1)).count() == drawn


def test_multi_pass_sampling_selects_lowest_random_keys(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    df = spark.range(5000).toDF("tx_id")
    assert ids(df.where(sampling.in_sample(df, 0.37))) == ids(
        df.orderBy(sampling.draw("sample")).limit(1850)
    )


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = spark.range(3000).toDF("tx_id")
    reordered_df = df.orderBy(F.desc("tx_id")).repartition(3)
    sample_ids = ids(df.where(sampling.in_sample(df, 0.1)))
    assert sample_ids == ids(reordered_df.where(sampling.in_sample(reordered_df, 0.1)))
    assert len(sample_ids & ids(df.where(sampling.in_sample(df, 0.1, seed=7)))) < 60
    assert all(
        65 < count < 135
        for count in Counter(tx_id // 1000 for tx_id in sample_ids).values()
    )


def test_flagging_sample_requires_no_shuffle(spark):
    assert "Exchange" not in plan_of(
        queries.sample_fraction(spark, data_folder("sf0.001"))
    )


def test_subsample_keeps_all_frauds_and_drops_invalid_labels(spark):
    df = create_labelled_df(spark, [0] * 45 + [1] * 7 + [2, -1, None])
    assert Counter(
        row.isFraud for row in sampling.stratified_subsample(df).collect()
    ) == {0: 4, 1: 7}
    assert df.where(sampling.in_subsample(df, 1).isNull()).isEmpty()


@pytest.mark.parametrize(
    ("labels", "arguments", "message"),
    [
        ([0, 1], {"fraction": 0}, "fraction"),
        ([0, 1], {"fraction": 1.5}, "fraction"),
        ([0, 1], {"label": "target"}, "target"),
        ([0, 2], {}, "no fraud"),
    ],
)
def test_subsample_rejects_invalid_input(spark, labels, arguments, message):
    with pytest.raises(ValueError, match=message):
        sampling.stratified_subsample(create_labelled_df(spark, labels), **arguments)


def test_subsample_output_round_trips_and_is_overwritten_on_rerun(spark, tmp_path):
    history_df = tables.history(spark, data_folder("sf0.001"))
    prepare_subsample(history_df, str(tmp_path), fraction=0.9)
    sample_df = (
        prepare_subsample(history_df, str(tmp_path))
        .where("in_sample")
        .drop("in_sample")
    )
    assert_same_rows(
        load_transactions(spark, f"{tmp_path}/subsample.csv"),
        sample_df.replace("", None),
    )


@given(st.integers(0, 10**15), st.integers(1, 10**15), st.fractions(0, 1))
def test_quotas_sum_to_total_and_are_proportional_within_one_row(
    non_frauds, frauds, fraction
):
    sizes = {0: non_frauds, 1: frauds}
    total = math.ceil((non_frauds + frauds) * fraction)
    quotas = sampling.allocate_proportionally(total, sizes)
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[key] * (non_frauds + frauds) - total * sizes[key])
        < non_frauds + frauds
        for key in sizes
    )


def test_stratified_split_assigns_tied_remainder_to_non_frauds(spark):
    split_df = sampling.stratified_split(
        create_labelled_df(spark, [0] * 5 + [1] * 5 + [2, None]), quota_column="quota"
    )
    sizes = Counter((row.isFraud, row.split, row.quota) for row in split_df.collect())
    assert sizes == {
        (0, "test", 2): 2,
        (0, "train", 2): 3,
        (1, "test", 1): 1,
        (1, "train", 1): 4,
    }


def test_tuning_folds_evenly_divide_stratified_ten_percent_of_training_split(spark):
    pdf = queries.tuning_subset_folds(spark, data_folder("sf0.01")).toPandas()
    train_pdf = pdf[pdf.split == "train"]
    tuning_pdf = pdf.dropna(subset="fold_no")
    assert len(pdf) - len(train_pdf) == math.ceil(3 * len(pdf) / 10)
    assert set(pdf.tuning_rows) == {len(tuning_pdf)} == {len(train_pdf) // 10}
    assert set(tuning_pdf.split) == {"train"}
    assert (
        abs(tuning_pdf.isFraud.sum() - train_pdf.isFraud.mean() * len(tuning_pdf)) < 1
    )
    assert tuning_pdf.groupby("fold_no").size().tolist() == [
        (len(tuning_pdf) + 2 - fold) // 3 for fold in range(3)
    ]
