"""Corpus preparation pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage
except the last preserves its input columns, regardless of their names. Null text is treated as empty, long
text is not truncated, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.llm.exact_duplicates import drop_exact_duplicates
from ledgerhound.llm.near_duplicates import drop_near_duplicates
from ledgerhound.llm.queries import (
    load_sentencepiece_model,
    fit_standard_classifier,
    read_table,
    plan_standard_mix,
    token_digests,
)
from ledgerhound.llm.tokenization import encode_documents
from ledgerhound.session import build_session, materialize_as_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the labels in ``sf_dir``. No-op if there are no labels."""
    return fit_standard_classifier(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that differ only in white space, and of repeated rows, keep the longest with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Documents with no words or no ID are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the source mix. Null is treated as a separate source."""
    return plan_standard_mix(docs).mixed_documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ``ids``, with digests of the IDs and the decoded text."""
    return encode_documents(docs, load_sentencepiece_model(), with_decoded=True).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline over a data folder and write its result as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="the new folder to write")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
