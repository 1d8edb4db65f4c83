from functools import cache
from importlib.resources import files
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerhound.llm.queries import (
    load_sentencepiece_model,
    summarize_token_round_trips,
)
from ledgerhound.llm.tokenization import PieceCodec, decode_documents, encode_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sha256, write_tables
from tests.support import assert_same_rows

# Whitespace variants, and characters that compatibility normalization composes, decomposes, replaces or removes.
SPACES = [*" \t\n\xa0　▁", "  "]
FRAGMENTS = [*SPACES, *"\x00\x01​́각eéﬁＡ㍿¨𝄞ｶﾞ", "the", "ing", "<s>", "<0x41>"]


def length_prefixed(field_number: int, payload: bytes) -> bytes:
    size = len(payload)
    return (
        bytes(
            [
                field_number << 3 | 2,
                size & 0x7F | 0x80,
                size >> 7 & 0x7F | 0x80,
                size >> 14,
            ]
        )
        + payload
    )


@cache
def codec_and_library(
    rules: str | None, prefix: bool, squeeze: bool
) -> tuple[PieceCodec, SentencePieceProcessor]:
    """Build a codec and a reference processor with the default vocabulary and the given normalizer settings."""
    charsmap = (
        (files("sentencepiece") / "package_data" / f"{rules}.bin").read_bytes()
        if rules
        else b""
    )
    model = load_sentencepiece_model() + length_prefixed(
        3, length_prefixed(2, charsmap) + bytes([3 << 3, prefix, 4 << 3, squeeze])
    )
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("rules", [None, "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    ("prefix", "squeeze"), [(True, False), (True, True), (False, True)]
)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, derandomize=True, max_examples=150)
def test_token_ids_and_spans_match_sentencepiece(rules, prefix, squeeze, texts):
    codec, reference = codec_and_library(rules, prefix, squeeze)
    ids, offsets = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]
    for text, byte_offsets in zip(texts, offsets.to_pylist(), strict=True):
        span_texts = [
            text.encode()[start:end].decode() for start, end in pairwise(byte_offsets)
        ]
        assert span_texts == [
            text[start:end]
            for start, end in reference.encode_as_offset_mapping(text)["offsets"]
        ]


def test_round_trip_summary_matches_sentencepiece(spark, tmp_path):
    reference = SentencePieceProcessor(model_proto=load_sentencepiece_model())
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, " a▁b ")]
    encoded = [
        (doc_id, text or "", reference.encode(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        summarize_token_round_trips(
            spark, write_tables(tmp_path, documents=documents(spark, rows))
        ),
        [
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(reference.decode(ids)),
                len(text.encode()),
            )
            for doc_id, text, ids in encoded
        ],
    )


def test_token_ids_decode_to_original_text(spark):
    # Synthetic text whose last byte is invalid UTF-8.
    invalid_df = documents(spark, [(-1, "")]).withColumn(
        "text", F.unhex(F.lit("61FF")).cast("string")
    )
    encoded_df = encode_documents(
        documents(spark, enumerate(EDGE_CASE_TEXTS)).union(invalid_df),
        load_sentencepiece_model(),
    )
    nulls_df = spark.createDataFrame(
        [(-2, None), (-3, [None])], "doc_id long, ids array<int>"
    )
    decoded_df = decode_documents(
        encoded_df.unionByName(nulls_df, allowMissingColumns=True),
        load_sentencepiece_model(),
    )
    assert_same_rows(
        decoded_df,
        [
            *enumerate(text or "" for text in EDGE_CASE_TEXTS),
            (-1, "a�"),
            (-2, ""),
            (-3, ""),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), load_sentencepiece_model()),
            load_sentencepiece_model(),
        ).collect()
        == []
    )
