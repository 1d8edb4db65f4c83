from collections import Counter

import corpus_pipeline
from ledgerhound.session import materialize_as_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_tables

COLUMNS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int"


def test_each_stage_filters_expected_rows_and_preserves_edge_cases(spark, tmp_path):
    clean = [(n, generate_text(n, 150 + n), ("a", "b", None)[n % 3]) for n in range(60)]
    edge_cases = [(100 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    spam = [(200 + n, "BUY!! " * (50 + n), "a") for n in range(40)]
    duplicates = [clean[0], (300, clean[1][1].replace(" ", "\t"), "b")]
    near_duplicate = (400, f"{clean[2][1]} and so on", "a")
    null_id_row = (None, generate_text(999, 150), None)
    docs_df = documents(
        spark,
        [*clean, *edge_cases, *spam, *duplicates, near_duplicate, null_id_row],
        COLUMNS,
    )
    labels_df = documents(
        spark, [(n, int(n < 200)) for n, *_ in clean + edge_cases + spam], LABELS
    )
    data_dir = write_tables(tmp_path, labels=labels_df)

    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs_df = docs_df.columns, materialize_as_table(
            stage(spark, docs_df, data_dir)
        )
        assert name == "sentencepiece" or docs_df.columns == input_columns
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert set(raw - filtered) == {n for n, *_ in spam}
    assert set(filtered - exact_deduped) == {0, 100, 101, 300}
    assert set(exact_deduped - near_deduped) == {400}
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2
    assert encoded == mixed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=documents(spark, [], COLUMNS),
        labels=documents(spark, [], LABELS),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
