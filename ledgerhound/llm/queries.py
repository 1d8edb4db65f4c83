"""Predefined queries over a data directory containing the ``documents``, ``labels`` and ``pages`` tables.

Each ``*_SQL`` constant is the DuckDB reference implementation of the query with the same name.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.llm.exact_duplicates import mark_exact_duplicates
from ledgerhound.llm.extraction import extract_main_text
from ledgerhound.llm.language_model import score_documents
from ledgerhound.llm.mixing import Mix, cyclic_weights, plan_mix
from ledgerhound.llm.near_duplicates import mark_near_duplicates
from ledgerhound.llm.quality import MIN_SCORE, QualityClassifier, fit_quality_classifier
from ledgerhound.llm.text import doc_id, in_fold
from ledgerhound.llm.tokenization import encode_documents
from ledgerhound.llm.web_archives import (
    read_archives,
    summarize_captures,
    write_archives,
)
from ledgerhound.plans.tables import resolve_output_folder, table_path

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def load_sentencepiece_model(tokenizer_dir: str | None = None) -> bytes:
    """Load the SentencePiece model from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


def fit_standard_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Fit a quality classifier, holding out one fifth of the labels for testing."""
    return fit_quality_classifier(documents, labels.filter(~_is_quality_holdout()))


def plan_standard_mix(documents: DataFrame) -> Mix:
    """Plan a mix of 150% of the corpus, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return plan_mix(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of the token ids and decoded text."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six sevenths of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), shingled AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead, lead(word, 4) OVER ahead
    ) AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), elements AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
), links AS (
    SELECT a.doc_id AS node, b.doc_id AS neighbour
    FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION
    SELECT doc_id, neighbour FROM reached JOIN links USING (node)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM elements) USING (doc_id)
GROUP BY doc_id, size
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with payload deduplication, then read the archives back and summarise their records."""
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return summarize_captures(read_archives(spark, archive_dir))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS smallest,
        if(payload_bytes >= 100, nullif(smallest, page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, along with its source's size and target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).allocation()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def summarize_token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of both results and the number of bytes its tokens span."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        load_sentencepiece_model(tokenizer_dir),
        with_decoded=True,
    )
    spanned_bytes = F.element_at("offsets", -1) - F.element_at("offsets", 1)
    return encoded.select(
        "doc_id", *token_digests(), spanned_bytes.cast("long").alias("spanned_bytes")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_standard_classifier(
        documents, read_table(spark, data_dir, "labels")
    ).score()
    scored = documents.select(
        doc_id(), _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def _is_quality_holdout() -> Column:
    return in_fold(0, 5)
