from collections import Counter

import pytest

from ledgerhound.llm import queries
from ledgerhound.llm.exact_duplicates import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, write_tables
from tests.support import assert_matches_sql, assert_same_rows, data_folder, work_done


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.001")
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, data_dir),
        queries.EXACT_DUPLICATE_GROUPS_SQL,
        data_dir,
    )


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_result_is_independent_of_detected_heavy_hitters(spark, tmp_path, counters):
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot" + " " * (n % 4) + "text" for n in range(40)],
        *[f"t {n % 25}" for n in range(60)],
    ]
    docs_df = documents(spark, enumerate(texts))
    data_dir = write_tables(tmp_path, documents=docs_df)
    assert_matches_sql(
        mark_exact_duplicates(docs_df, counters),
        queries.EXACT_DUPLICATE_GROUPS_SQL,
        data_dir,
    )


def test_misra_gries_finds_all_heavy_hitters_within_error_bound(spark):
    keys = [0 if n % 3 == 0 else 1 if n % 4 == 1 else n for n in range(900)]
    estimates = dict(
        misra_gries(
            documents(spark, zip(keys), "item long"), "item", counters=7
        ).collect()
    )
    assert {0, 1} <= set(estimates) and len(estimates) <= 7
    assert all(
        0 <= count - estimates.get(key, 0) <= len(keys) / 8
        for key, count in Counter(keys).items()
    )


@pytest.mark.parametrize("counters", [1, 1000])
def test_keeps_one_row_per_group_with_all_columns(spark, counters):
    docs_df = documents(
        spark,
        [
            (4, "a b"),
            (4, "a b"),
            (None, "a\tb"),
            (2, "ab"),
            (None, "c"),
            (9, None),
            (8, ""),
        ],
    )
    assert_same_rows(
        drop_exact_duplicates(docs_df, counters),
        documents(spark, [(4, "a b"), (None, "c"), (8, "")]),
    )
    assert mark_exact_duplicates(docs_df, counters).filter("kept").count() == 3


@pytest.mark.parametrize("shared_id", [7, None])
def test_heavy_hitter_is_not_shuffled_even_if_all_rows_tie(spark, tmp_path, shared_id):
    marked_df = mark_exact_duplicates(
        documents(spark, [(shared_id, "hot")] * 500 + [(1, "rare")])
    )
    with work_done(spark, tmp_path / "log") as metrics:
        result_counts = Counter(
            (row.keep_id, row.group_size, row.kept) for row in marked_df.collect()
        )
    assert result_counts == {
        (shared_id, 500, True): 1,
        (shared_id, 500, False): 499,
        (1, 1, True): 1,
    }
    assert metrics["shuffled"] <= 2


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
