"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Texts are normalised in this module to track their alignment to the source. The sentencepiece library then only
handles segmentation, once per distinct word in a chunk. Piece boundaries are computed from the piece lengths and
mapped to source offsets through the alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerhound.llm.batches import (
    from_byte_view,
    byte_view,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from ledgerhound.llm.normalizer import AlignedTexts, Normalizer, disable_normalization
from ledgerhound.llm.text import doc_id, limit_arrow_batch_size, sanitize_text


class PieceCodec:
    """Encodes and decodes Arrow arrays using a serialised SentencePiece model.

    Raises ValueError if the model uses the whitespace marker as a suffix or exempts pieces from normalisation.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=disable_normalization(model)
        )
        self._normalizer = Normalizer.of_model(model)
        ids = list(range(self._processor.vocab_size()))
        pieces = self._processor.id_to_piece(ids)
        self._piece_bytes = np.where(
            self._processor.is_byte(ids), 1, [len(piece.encode()) for piece in pieces]
        )
        space = self._normalizer.space.decode()
        self._words_stand_alone = space in pieces and not any(
            map(re.compile(f"[^{space}]{space}").search, pieces)
        )
        vocab_text = " ".join(pieces)
        normalized = self._normalizer.normalize(*byte_view(pa.array([vocab_text])))
        if normalized.data.tobytes().decode() != self._processor.normalize(vocab_text):
            raise ValueError("This model's normalisation is not supported")

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and byte offsets: the start of every piece, then the end of the last."""
        data, offsets = byte_view(texts)
        normalized = self._normalizer.normalize(data, offsets)
        ids, lengths = self._segment(self._words(normalized))
        piece_offsets = lengths_to_offsets(lengths)
        list_offsets = np.searchsorted(piece_offsets, normalized.offsets)
        source_offsets = np.insert(
            normalized.sources[piece_offsets[:-1]], list_offsets[1:], normalized.ends
        )
        source_offsets -= (
            offsets[:-1].astype(np.int32).repeat(np.diff(list_offsets) + 1)
        )
        return (
            pa.ListArray.from_arrays(list_offsets, ids),
            pa.ListArray.from_arrays(
                list_offsets + np.arange(len(list_offsets)), source_offsets
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        sequences = [flat_ids[start:end] for start, end in pairwise(offsets)]
        return pa.array(self._processor.decode(sequences, num_threads=1), pa.string())

    def _words(self, texts: AlignedTexts) -> pa.Array:
        """Split the texts before each run of spaces, or leave them whole if a piece could span such a boundary."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._words_stand_alone:
            width = len(self._normalizer.space)
            is_space = texts.starts_of(self._normalizer.space)
            is_boundary[width:-1] = is_space[width:] & ~is_space[:-width]
        is_boundary[texts.offsets] = True
        return from_byte_view(texts.data, np.flatnonzero(is_boundary))

    def _segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words and return each piece's token id and length in normalised bytes."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

        def segment_as(out_type: type, arrow_type: pa.DataType) -> pa.Array:
            sequences = self._segmenter.encode(
                distinct_words, out_type=out_type, num_threads=1
            )
            return (
                pa.array(sequences, pa.list_(arrow_type))
                .take(encoded.indices)
                .flatten()
            )

        ids = segment_as(int, pa.int32()).to_numpy()
        if (ids == self._segmenter.unk_id()).any():
            # The length of an unknown piece can only be determined from its text.
            return ids, np.diff(byte_view(segment_as(str, pa.string()))[1])
        return ids, self._piece_bytes[ids]


def encode_documents(
    documents: DataFrame, model: bytes, with_decoded: bool = False
) -> DataFrame:
    """Encode each document to a row of ``doc_id``, ``ids`` and ``offsets``, without truncation or BOS/EOS tokens.

    Piece n spans bytes ``offsets[n]`` up to ``offsets[n + 1]`` of the UTF-8 text. When one character produces
    several pieces, the last spans the character and the others have empty spans. ``with_decoded`` adds a
    ``decoded`` column in the same pass, to show what is lost in a round trip.

    Null or empty text produces no ids and a single offset of 0. Invalid UTF-8 is first replaced with U+FFFD.
    Duplicate rows and rows with null ids are kept. Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, ids array<int>, offsets array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    encode = partial(_encode, PieceCodec(model), with_decoded)
    return (
        limit_arrow_batch_size(documents)
        .select(doc_id(), sanitize_text())
        .mapInArrow(encode, schema)
    )


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null token ids are skipped. An id outside the vocabulary raises an error.
    """
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    decode = partial(_decode, PieceCodec(model))
    return (
        limit_arrow_batch_size(encoded)
        .select(doc_id(), ids)
        .mapInArrow(decode, "doc_id long, text string")
    )


def _encode(
    codec: PieceCodec, with_decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches):
        ids, offsets = codec.encode(chunk["text"])
        encoded = pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": ids, "offsets": offsets}
        )
        yield (
            encoded.append_column("decoded", codec.decode(ids))
            if with_decoded
            else encoded
        )


def _decode(
    codec: PieceCodec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
        )
