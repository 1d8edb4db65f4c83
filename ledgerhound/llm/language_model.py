"""Language-model scoring with a byte-level context tree weighting (CTW) model and a unigram baseline.

Both models tokenize text into words, lowercase A-Z and append an end token. The byte model encodes each word with
a trailing space and the end token as a line feed. Its contexts cross word boundaries but not document boundaries.

Neither model is broadcast, since both grow with the corpus. Documents are grouped into blocks, and each block's
distinct words and n-grams are joined to the models to fetch only the rows it needs. A frequent word therefore takes
one row per block rather than one per occurrence, and a task holds only the model rows for one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerhound.llm.batches import (
    byte_view,
    chunk_slices,
    groups,
    split_lowercase_words,
    lengths_to_offsets,
    reduce_segments,
    rebatch_by_text_size,
)
from ledgerhound.llm.context_trees import (
    MAX_DEPTH,
    SUBTREE_DEPTH,
    gram_log_probabilities,
)
from ledgerhound.llm.text import doc_id, limit_arrow_batch_size, sanitize_text
from ledgerhound.session import materialize_as_table

_END_TOKEN = "\n"

# A block id is the input partition id followed by this many bits for the block's index within the partition.
_BLOCK_BITS = 30

# Chunk sizes for counting and for model lookups. Each lookup first hashes the block's vocabulary.
_COUNTING_BYTES = 2 << 20
_LOOKUP_BYTES = 6 << 20

# Each row of a block is a document, a word or an n-gram. Columns for the other two row types are null.
_BLOCK_ROWS = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "text": pa.string(),
        "word": pa.string(),
        "gram": pa.int64(),
        "count": pa.int64(),
    }
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, n_bytes long"


def score_documents(
    documents_df: DataFrame,
    held_out: Column,
    depth: int = 4,
    block_bytes: int = 48 << 20,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score the full text of every document.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, the number of those tokens seen in
    training (``n_known``), ``train_tokens``, the add-one smoothed unigram ``base_score``, and the byte model's
    ``score``, ``n_bytes`` and ``bits_per_byte``. Both scores are log10 probabilities. ``depth`` is the maximum
    context length in bytes. ``block_bytes`` trades task memory against shuffle size without affecting results.

    Null, empty or blank text is a single end token. Duplicate rows are each counted, ids may be null, and a null
    ``held_out`` is treated as false. With no training data, each byte costs 8 bits. Other columns are ignored,
    and empty input produces no rows.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    input_df = limit_arrow_batch_size(documents_df).select(
        doc_id(), held_out.eqNullSafe(True).alias("held_out"), sanitize_text()
    )
    blocks_df = materialize_as_table(
        input_df.mapInArrow(
            partial(_split_into_blocks, depth, block_bytes),
            from_arrow_schema(_BLOCK_ROWS),
        )
    )
    words_df, train_tokens, vocab_size = _corpus_word_counts(
        blocks_df.where("word is not null")
    )
    ngrams_df = blocks_df.where("gram is not null")
    ngram_counts_df = materialize_as_table(
        ngrams_df.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    model_df = gram_log_probabilities(ngram_counts_df, depth)
    texts_df = blocks_df.where("held_out is not null").select(
        "block", "doc_id", "held_out", "text"
    )
    scores_df = (
        texts_df.unionByName(words_df, allowMissingColumns=True)
        .unionByName(
            ngrams_df.select("block", "gram").join(model_df.hint("merge"), "gram"),
            allowMissingColumns=True,
        )
        .repartitionById(*_assign_block_partitions(texts_df))
        .withColumn(
            "section", 2 * F.col("block") + F.col("text").isNotNull().cast("long")
        )
        .sortWithinPartitions("section")
        .drop("block")
        .mapInArrow(partial(_score_blocks, depth), _SCORE_SCHEMA)
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(train_tokens + vocab_size + 1)
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        "n_bytes",
        (-F.col("score") * F.log2(F.lit(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _assign_block_partitions(texts_df: DataFrame) -> tuple[int, Column]:
    """Return a partition count and a unique partition id per block, avoiding hash partitioning collisions."""
    partition_id = F.shiftright("block", _BLOCK_BITS)
    block_index = F.col("block") % (1 << _BLOCK_BITS)
    num_partitions, max_blocks = texts_df.agg(
        F.zeroifnull(F.max(partition_id)) + 1, F.zeroifnull(F.max(block_index)) + 1
    ).first()
    return num_partitions * max_blocks, (partition_id * max_blocks + block_index).cast(
        "int"
    )


def _corpus_word_counts(words_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each block's words with corpus-wide training counts, the training token count and the vocabulary size."""
    word_window = Window.partitionBy("word")
    is_first = F.col("block") == F.min("block").over(word_window)
    counts_df = materialize_as_table(
        words_df.select(
            "block",
            "word",
            F.sum("count").over(word_window).alias("count"),
            is_first.alias("is_first"),
        )
    )
    train_tokens, vocab_size = (
        counts_df.where("is_first and count > 0")
        .agg(F.zeroifnull(F.sum("count")), F.count("*"))
        .first()
    )
    return counts_df.drop("is_first"), train_tokens, vocab_size


class _CountAccumulator:
    """Accumulate counts by key, periodically merging the partial counts."""

    def __init__(self, key: str) -> None:
        self.key = key
        self.parts: list[pa.Table] = []

    def add(self, keys: pa.Array, count_mask: np.ndarray) -> None:
        """Record every key, but count only the occurrences selected by ``count_mask``."""
        encoded = keys.dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy()[count_mask], minlength=len(encoded.dictionary)
        )
        self.parts.append(pa.table({self.key: encoded.dictionary, "count": counts}))
        if sum(map(len, self.parts)) > 3 * len(self.parts[0]):
            self.parts = [self.total()]

    def total(self) -> pa.Table:
        partial_counts = pa.concat_tables(self.parts)
        encoded = partial_counts[self.key].combine_chunks().dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), partial_counts["count"].to_numpy()
        )
        return pa.table(
            {self.key: encoded.dictionary, "count": counts.astype(np.int64)}
        )


def _split_into_blocks(
    depth: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def assign_block_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for chunk in rebatch_by_text_size(batches, min(block_bytes, _COUNTING_BYTES)):
            yield (
                TaskContext.get().partitionId() << _BLOCK_BITS
            ) + bytes_read // block_bytes, chunk
            bytes_read += chunk.nbytes

    for block_id, chunks in groupby(assign_block_ids(), itemgetter(0)):
        word_counts = _CountAccumulator("word")
        ngram_counts = _CountAccumulator("gram")
        for _, chunk in chunks:
            texts = _token_streams(chunk["text"])
            train_mask = ~chunk["held_out"].to_numpy(zero_copy_only=False)
            for acc, (keys, offsets) in (
                (word_counts, _split_tokens(texts)),
                (ngram_counts, _extract_ngrams(texts, depth)),
            ):
                acc.add(keys, np.repeat(train_mask, np.diff(offsets)))
            yield from _block_rows(
                block_id,
                pa.table(chunk.drop_columns("text").append_column("text", texts)),
            )
        yield from _block_rows(block_id, word_counts.total())
        yield from _block_rows(block_id, ngram_counts.total())


def _block_rows(block_id: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in table.to_batches(max_chunksize=1 << 16):
        columns = {
            field.name: pa.nulls(len(batch), field.type) for field in _BLOCK_ROWS
        }
        columns |= {"block": np.full(len(batch), block_id)} | dict(
            zip(batch.column_names, batch.columns, strict=True)
        )
        yield pa.record_batch(columns, schema=_BLOCK_ROWS)


def _score_blocks(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each block. Input sections alternate between a block's model rows and its documents."""
    sections = (section_batches for _, section_batches in groups(batches, "section"))
    for model_batches in sections:
        words, ngrams = [], []
        for batch in model_batches:
            words.append(batch.select(["word", "count"]).drop_null())
            ngrams.append(batch.select(["gram", "log10_probability"]).drop_null())
        yield from _score_block(
            next(sections),
            pa.Table.from_batches(words),
            pa.Table.from_batches(ngrams),
            depth,
        )


def _score_block(
    documents: Iterator[pa.RecordBatch], words: pa.Table, ngrams: pa.Table, depth: int
) -> Iterator[pa.RecordBatch]:
    word_counts = words["count"].to_numpy()
    ngram_index = pd.Index(ngrams["gram"].to_numpy())
    log_probabilities = ngrams["log10_probability"].to_numpy()

    def score_bytes(texts: pa.Array) -> np.ndarray:
        keys, offsets = _extract_ngrams(texts, depth)
        return reduce_segments(
            log_probabilities[ngram_index.get_indexer(keys.to_numpy())], offsets
        )

    for chunk in rebatch_by_text_size(documents, _LOOKUP_BYTES):
        texts = chunk["text"]
        tokens, offsets = _split_tokens(texts)
        counts = word_counts[pc.index_in(tokens, words["word"]).to_numpy()]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.diff(offsets),
                "n_known": reduce_segments(counts > 0, offsets),
                "log_counts": reduce_segments(np.log10(counts + 1.0), offsets),
                "score": np.concatenate(
                    [score_bytes(texts[row_slice]) for row_slice in chunk_slices(texts)]
                ),
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            }
        )


def _token_streams(texts: pa.Array) -> pa.Array:
    """Return each text as space-separated words followed by the end token."""
    words, offsets = split_lowercase_words(texts)
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
    return pc.binary_join_element_wise(
        joined, pc.if_else(np.diff(offsets) > 0, f" {_END_TOKEN}", _END_TOKEN), ""
    )


def _split_tokens(streams: pa.Array) -> tuple[pa.Array, np.ndarray]:
    token_lists = pc.split_pattern(streams, " ")
    return token_lists.flatten(), lengths_to_offsets(
        token_lists.value_lengths().to_numpy()
    )


def _extract_ngrams(streams: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram ending at each byte and the per-text offsets. Texts are left-padded with end tokens."""
    data, offsets = byte_view(
        pc.binary_join_element_wise(_END_TOKEN * depth, streams, "")
    )
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(data), "<i8", padded, strides=1)
    in_bounds = np.ones(len(data), bool)
    in_bounds[offsets[1:, None] - np.arange(1, depth + 1)] = False
    return pa.array(
        byte_windows[in_bounds] & (256 ** (depth + 1) - 1)
    ), offsets - depth * np.arange(len(offsets))
