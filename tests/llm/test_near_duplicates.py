import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerhound.llm import queries
from ledgerhound.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from ledgerhound.llm.set_sketch import (
    filter_candidate_pairs,
    shingle_sets,
    compute_sketches,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_tables
from tests.support import assert_matches_sql, assert_same_rows, data_folder, work_done


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Build variants near the similarity threshold, pairs at and just below it, a chain, and texts sharing a passage."""
    variants = [
        apply_random_edits(generate_text(1, 120), 1 + seed % 4, seed)
        for seed in range(120)
    ]
    chain = [numbered_words(1000 + 10 * step, 1100 + 10 * step) for step in range(25)]
    borderline = [
        numbered_words(0, 404),
        numbered_words(0, 304),
        numbered_words(500, 904),
        numbered_words(500, 803),
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 80)} {generate_text(100 + seed, 12 + seed % 20)}"
        for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "a b c d e",
        *variants,
        *variants[:9],
        *chain,
        *borderline,
        *shared_prefix_texts,
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_union_sketch_is_elementwise_max_of_input_sketches():
    texts = pa.array(
        [numbered_words(0, 3), numbered_words(2, 5000), numbered_words(0, 5000), ""]
    )
    small, large, union, empty = compute_sketches(shingle_sets(texts, 1))
    assert (np.maximum(small, large) == union).all()
    assert small.all() and not empty.any()


@pytest.mark.parametrize(
    ("first", "second", "similarity"),
    [((0, 400), (0, 300), 0.75), ((0, 95), (5, 100), 0.9)],
)
def test_likelihood_filter_estimates_similarity_without_false_negatives(
    first, second, similarity
):
    texts = [
        numbered_words(1000 * n + start, 1000 * n + end)
        for n in range(300)
        for start, end in (first, second)
    ]
    sets = shingle_sets(pa.array(texts), 1)
    registers = compute_sketches(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    pairs = np.arange(600).reshape(-1, 2)
    retained_pairs, estimates = filter_candidate_pairs(
        registers, sizes, np.concatenate([pairs, pairs[:-1] + 1]), 0.75
    )
    assert retained_pairs.tolist() == pairs.tolist()
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        data_dir,
    )


@pytest.mark.usefixtures("as_if_large")
def test_bucket_pruning_and_tiling_preserve_duplicate_groups(spark, tmp_path):
    docs_df = documents(spark, enumerate(make_edge_case_texts(), start=-50))
    marked_df = mark_near_duplicates(docs_df, slice_shingles=6 * 4096)
    assert_matches_sql(
        marked_df,
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        write_tables(tmp_path, documents=docs_df),
    )


def test_keeps_rows_with_empty_text_or_null_id_with_all_columns(spark):
    expected_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, [*expected_rows, (2, "c b a d"), (3, "A  B C")])
    assert_same_rows(
        drop_near_duplicates(docs_df, SimilarityConfig(words=1)),
        documents(spark, expected_rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_shared_id_merges_connected_components(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs_df = documents(spark, [(2, text_a), (5, text_a), (5, text_b), (7, text_b)])
    assert_same_rows(
        mark_near_duplicates(docs_df).select("doc_id", "component_id"),
        [(2, 2), (5, 2), (5, 2), (7, 2)],
    )


@pytest.mark.parametrize(
    "variants", [1, 60], ids=["repeated rows", "one id with many texts"]
)
def test_shuffle_volume_scales_linearly_with_rows_per_id(spark, tmp_path, variants):
    def measure_shuffle(num_copies):
        text = generate_text(1, 40)
        docs_df = documents(
            spark,
            [(1, text), *[(2, f"{text} {n % variants}") for n in range(num_copies)]],
        )
        with work_done(spark, tmp_path / str(num_copies)) as metrics:
            assert_same_rows(
                mark_near_duplicates(docs_df).select("component_id"),
                [(1,)] * (num_copies + 1),
            )
        return metrics["shuffled"]

    assert measure_shuffle(60) <= 3 * measure_shuffle(20)
