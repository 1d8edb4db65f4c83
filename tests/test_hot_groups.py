"""Tests that skew-resistant windows, joins and quantiles match Spark's built-ins and spread hot keys across tasks."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerhound.functions import moments
from ledgerhound.functions.arrays import with_count_at_most
from ledgerhound.operators.broadcasts import MAX_BROADCAST_BYTES
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.quantiles import (
    median_from_counts,
    exact_quantiles,
    inverse_cdf_quantiles,
    value_counts,
)
from ledgerhound.operators.running import (
    Greatest,
    Moments,
    WindowFrame,
    Total,
    with_running_aggregates,
    with_position,
)
from tests.support import assert_same_rows, plan_of, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 90% of the rows have a null key."""
    return spark.range(2000).select(
        "id", F.when(F.col("id") >= 1800, F.col("id")).alias("key")
    )


@pytest.mark.usefixtures("as_if_large")
@hypothesis_settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", None, None, "", "b"]),
            st.none() | st.floats(),
            st.none() | st.integers(-1000, 1000).map(lambda cents: 15 + cents / 100),
        ),
        min_size=80,
        max_size=120,
    ),
    st.sampled_from([["key"], []]),
)
def test_sliced_windows_match_builtin_windows(spark, rows, keys):
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "id int, key string, at double, x double",
    )
    aggregates = {
        "total": Total("x", WindowFrame.THROUGH),
        "whole": Total("x", WindowFrame.WHOLE),
        "most": Greatest("x", WindowFrame.BEFORE),
        "summary": Moments("x", WindowFrame.BEFORE),
    }
    summary = F.col("summary")
    actual_df = with_running_aggregates(df, keys, ["at", "id"], aggregates).select(
        "id",
        "total",
        "whole",
        "most",
        moments.mean(summary),
        moments.safe_stddev(summary),
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id",
        F.zeroifnull(F.sum("x").over(window)),
        F.zeroifnull(F.sum("x").over(Window.partitionBy(*keys))),
        F.max("x").over(preceding_window),
        F.avg("x").over(preceding_window),
        F.coalesce(F.nullifzero(F.stddev_samp("x").over(preceding_window)), F.lit(1.0)),
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_window_spreads_hot_key_across_tasks(spark, skewed):
    tied_timestamp = F.lit("2025-03-30 01:30:00.123456").cast("timestamp_ntz")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_share(
                with_position(skewed, "position", [tied_timestamp, "id"], ["key"])
            )
            < 0.25
        )


@pytest.mark.usefixtures("as_if_large")
def test_query_plan_stays_small_with_many_slices(spark):
    numbered_df = with_position(spark.range(150_000), "position", ["id"])
    assert len(plan_of(numbered_df)) < 100_000
    assert numbered_df.filter("position <> id").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_constant_column_has_zero_variance_across_slices(spark):
    constant_df = spark.range(500).withColumn("x", F.lit(0.1))
    moments_df = with_running_aggregates(
        constant_df, [], ["id"], {"earlier": Moments("x", WindowFrame.BEFORE)}
    )
    prior_moments = F.col("earlier")
    assert moments_df.select(
        moments.safe_stddev(prior_moments), moments.zscore(F.col("x"), prior_moments)
    ).distinct().collect() == [(1, 0)]


def test_binary_search_handles_ties_and_boundaries(spark):
    values_df = spark.createDataFrame(
        [(value,) for value in (None, 0, 1, 2, 3, 9)], "value int"
    )
    counts_df = with_count_at_most(
        values_df, "count", F.lit([1, 3, 3, 3]), F.col("value"), 4
    )
    assert dict(counts_df.collect()) == {None: 0, 0: 0, 1: 1, 2: 1, 3: 4, 9: 4}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_builtin_join(spark, skewed, how):
    df = skewed.union(skewed.fillna(7))
    lookup_df = spark.range(1900).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_spreads_hot_key_across_tasks(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_share(
                lookup_join(skewed.fillna(7), spark.range(1900).toDF("key"), ["key"])
            )
            < 0.25
        )


def test_broadcast_threshold_accounts_for_string_length(spark, skewed):
    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(10).select(
            F.col("id").alias("key"), F.repeat(F.lit("x"), text_length).alias("text")
        )
        return plan_of(lookup_join(skewed, lookup_df, ["key"]))

    with settings(spark, {MAX_BROADCAST_BYTES[0]: 1000}):
        assert "BroadcastHashJoin" in get_join_plan(1)
        assert "Broadcast" not in get_join_plan(200)


def test_bracketed_quantiles_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.lognormal(8, 3, 40_002),
        "tied": np.where(rng.random(30_000) < 0.499, 0, rng.normal(size=30_000) ** 2),
        "two values": np.repeat([1.0, 2.0], 5000),
        "small": np.array([1.0, 2.0, 3.0, 4.0]),
    }
    rows = [(name, float(value)) for name in groups for value in groups[name]]
    values_df = spark.createDataFrame(rows, "name string, value double")
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "near_median": 0.501,
        "highest": 1.0,
    }
    expected = [
        (name, *np.quantile(groups[name], list(probabilities.values())))
        for name in groups
    ]
    assert_same_rows(exact_quantiles(values_df, ["name"], probabilities), expected)


def test_quantiles_with_extra_aggregates_keep_null_keys_and_all_null_groups(spark):
    values_df = spark.createDataFrame(
        [(None, 1.0), (None, 4.0), ("blank", None)], "name string, value double"
    )
    summary_df = exact_quantiles(
        values_df, ["name"], {"median": 0.5}, size=F.count("value")
    )
    assert_same_rows(summary_df, [(None, 2, 2.5), ("blank", 0, None)])


@pytest.mark.parametrize("size", [1, 4, 7, 120_004])
def test_median_is_exact_at_low_and_high_cardinality(spark, size):
    values_df = spark.range(size).select(F.floor(F.col("id") / 2).alias("value"))
    assert median_from_counts(value_counts(values_df)) == np.median(
        np.arange(size) // 2
    )


@pytest.mark.parametrize(("size", "expected"), [(10, 6), (11, 7), (90, 62), (0, None)])
def test_inverse_cdf_quantiles_avoid_floating_point_error(spark, size, expected):
    assert (
        inverse_cdf_quantiles(spark.range(size).toDF("value"), [], {"cut": 0.7})
        .first()
        .cut
        == expected
    )
