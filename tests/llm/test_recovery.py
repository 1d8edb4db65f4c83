"""Test that operators that shuffle return the same rows when map outputs are lost and recomputed."""

import pytest

from ledgerhound.llm import queries
from ledgerhound.llm.chat import format_conversations
from ledgerhound.llm.fingerprints import fingerprint_documents
from tests.support import assert_same_rows, data_folder, losing_map_outputs


def formatted_conversations(spark, data_dir):
    return format_conversations(queries.read_table(spark, data_dir, "conversations"))


def fingerprints(spark, data_dir):
    return fingerprint_documents(queries.read_table(spark, data_dir, "documents"))


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """Write each table as three files so that a lost map output affects only one of several tasks."""
    folder = tmp_path_factory.mktemp("split")
    for name in "documents", "labels", "pages", "conversations":
        queries.read_table(spark, data_folder("sf0.001"), name).repartition(
            3
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        formatted_conversations,
        fingerprints,
        queries.page_texts,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.archived_pages,
        queries.source_mix,
        queries.exact_duplicate_groups,
        queries.quality_scores,
    ],
)
def test_results_are_unchanged_after_map_output_loss(spark, split_tables, query):
    with losing_map_outputs(spark) as affected_shuffle_ids:
        recovered_rows = query(spark, split_tables).collect()
    assert affected_shuffle_ids and recovered_rows
    assert_same_rows(recovered_rows, query(spark, split_tables))
