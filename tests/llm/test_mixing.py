from collections import Counter

import pytest

from ledgerhound.llm.mixing import plan_mix
from ledgerhound.llm.queries import plan_standard_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_lowercase_words
from tests.support import assert_same_rows, plan_of

COLUMNS = "doc_id long, text string, source string"
SOURCES = ["big", "big", "big", "Zed", "é", None, "a", "big", "b"]
ROWS = [(n, "w " * (n % 13), SOURCES[n % 9]) for n in range(18_000)] + [
    (-1, None, "wordless")
]


def compute_reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (budget * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * scale > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return plan_standard_mix(documents(spark, ROWS, COLUMNS))


def test_source_allocation_is_within_half_a_document_of_target(mix):
    sizes, allocated = Counter(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_lowercase_words(text))
    weights = {"Zed": 5, "a": 2, "b": 1, "big": 5, "wordless": 2, "é": 1, None: 5}
    targets = compute_reference_targets(sizes, weights, 1.5)
    rows = mix.allocation().collect()
    for row in rows:
        allocated[row.source] += row.taken
    assert len(rows) == len(ROWS)
    assert {row.source: row.source_size for row in rows} == dict(sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(allocated[source] - target) <= 6.5 for source, target in targets.items()
    )
    assert {row.copies for row in rows} == {0, 1, 2}


def test_upsamples_whole_documents_without_a_shuffle(mix):
    mixed_df = mix.mixed_documents()
    assert mixed_df.columns == mix.documents.columns
    assert "hashpartitioning" not in plan_of(mixed_df) and "Sort" not in plan_of(
        mixed_df
    )
    assert_same_rows(
        mixed_df.groupBy("doc_id").count(),
        mix.allocation().filter("copies > 0").select("doc_id", "copies"),
    )


@pytest.mark.usefixtures("as_if_large")
def test_mix_is_independent_of_partitioning_and_join_strategy(mix):
    assert_same_rows(
        plan_standard_mix(mix.documents.repartition(5)).allocation(), mix.allocation()
    )


def test_larger_budget_selects_superset_of_smaller_budget(spark):
    edge_case_rows = [(None, text, "unweighted") for text in EDGE_CASE_TEXTS]
    docs_df = documents(
        spark,
        [*ROWS[:300], *ROWS[:20], (None, "no id", "big"), *edge_case_rows],
        COLUMNS,
    )
    weights_df = spark.createDataFrame(
        [("big", 1.0), (None, 1.0), ("a", None)], "source string, weight double"
    )
    small_mix, large_mix = (
        set(plan_mix(docs_df, weights_df, budget).mixed_documents().collect())
        for budget in (0.005, 0.02)
    )
    assert small_mix < large_mix
    assert {row.source for row in small_mix} == {"big", None}


def test_empty_input_returns_empty_mix(spark):
    assert plan_standard_mix(documents(spark, [], COLUMNS)).allocation().collect() == []
