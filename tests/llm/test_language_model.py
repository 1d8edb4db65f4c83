import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerhound.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_lowercase_words,
)
from tests.support import assert_same_rows


def get_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding ``depth`` bytes in reverse order, bit) for each bit of the text."""
    encoded = b"\n" * depth + " ".join([*split_lowercase_words(text), "\n"]).encode()
    for offset in range(depth, len(encoded)):
        bits = f"{encoded[offset]:08b}"
        yield from (
            (bits[:i], encoded[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


def weighted_probability(observations, depth):
    """Compute the reference context-tree weighting probability of (context, bit) pairs as an exact fraction."""
    kt_estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            weighted_probability(child, depth - 1) for child in children.values()
        )
    ) / 2


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_context_tree_weighting(spark, depth):
    texts = ["abab ABAB abc", "cab é abab", "abab abab", "", "ab é zq abc", None]
    training_data = defaultdict(list)
    for prefix, context, bit in (
        bit_context
        for text in texts[:4]
        for bit_context in get_bit_contexts(text, depth)
    ):
        training_data[prefix].append((context, bit))

    def log_probability(prefix, context, bit):
        observations = training_data[prefix]
        return math.log10(
            weighted_probability([*observations, (context, bit)], depth)
            / weighted_probability(observations, depth)
        )

    expected = [
        sum(
            log_probability(*bit_context)
            for bit_context in get_bit_contexts(text, depth)
        )
        for text in texts
    ]
    scores_df = score_documents(
        documents(spark, enumerate(texts)), F.col("doc_id") >= 4, depth
    )
    assert_same_rows(scores_df.select("doc_id", "score"), enumerate(expected))


def test_unigram_scores_are_exact_on_edge_cases_regardless_of_block_size(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 40) for n in range(20))]),
        (3, "One"),
        (None, "one more"),
    ]
    tokenized = [
        (
            doc_id,
            doc_id is not None and doc_id % 4 == 0,
            [*split_lowercase_words(text), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, is_held_out, tokens in tokenized
        if not is_held_out
        for token in tokens
    )
    total = counts.total()

    def unigram_score(tokens):
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            unigram_score(tokens),
        )
        for doc_id, is_held_out, tokens in tokenized
    ]
    docs_df = documents(spark, rows)
    held_out = F.col("doc_id") % 4 == 0
    scores = score_documents(docs_df, held_out).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert_same_rows(score_documents(docs_df, held_out, block_bytes=1000), scores)


def test_held_out_text_has_lower_bits_per_byte_in_training_word_order(spark):
    training_text = generate_text(1, 200)
    rows = enumerate(
        [
            training_text,
            " ".join(reversed(training_text.split())),
            *[training_text] * 10,
        ]
    )
    original_row, reversed_row = (
        score_documents(documents(spark, rows), F.col("doc_id") < 2)
        .sort("doc_id")
        .take(2)
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert 2 * original_row.bits_per_byte < reversed_row.bits_per_byte < 8


def test_scores_eight_bits_per_byte_without_training_data(spark):
    (row,) = score_documents(documents(spark, [(1, "ab c")]), F.lit(True)).collect()
    assert (row.n_known, row.base_score, row.n_bytes, row.bits_per_byte) == (
        0,
        0,
        6,
        pytest.approx(8),
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
