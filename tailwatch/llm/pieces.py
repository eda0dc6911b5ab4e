"""Encode and decode text with a SentencePiece model using the ``tokenizers`` library.

The model file is broadcast and the tokenizer is rebuilt once per worker (``piece_model``). Rows are processed
independently in a single scan, without a shuffle. Every input to the rebuilt tokenizer is also encoded with the
``sentencepiece`` library, so parity is verified on the full corpus rather than a sample.
"""

import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tailwatch.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from tailwatch.llm.tasks import (
    Columns,
    lengths_to_offsets,
    make_arrow_udf,
    to_list_array,
    get_worker_cached,
)
from tailwatch.llm.word_cache import WordCache
from tailwatch.llm.words import Words, to_utf8_bytes
from tailwatch.warehouse.locations import Location

# Sentinel appended to the ids of a word or text when the two libraries disagree. Removed after counting.
_MISMATCH_ID = -1

# Appending this protobuf fragment to a model file sets the normalizer's add_dummy_prefix field to false.
_WITHOUT_DUMMY_PREFIX = bytes([0x1A, 0x02, 0x18, 0x00])

_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Tokenize each row's ``text`` and return ``doc_id``, the token ``ids``, ``n_tokens`` and two validation flags.

    ``parity`` is true if both libraries produced the same ids; on a mismatch, the ``sentencepiece`` ids are used.
    ``round_trip`` is true if the ids decode to exactly the input text. It is false if normalization changes the
    text or the text contains the marker ``▁``. Each worker encodes its batches on ``threads`` threads.

    Null or empty text produces no ids. Duplicate rows and null document ids are kept; other columns are ignored.
    """
    model_bc = _broadcast_model(docs, model_path)
    encode = make_arrow_udf(
        lambda texts: get_worker_cached(_Codec, model_bc.value, threads).encode(texts),
        "ids array<int>, n_tokens long, parity boolean, round_trip boolean",
    )
    return docs.select(
        "doc_id", encode(F.col("text").cast("string")).alias("encoded")
    ).select("doc_id", "encoded.*")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_bc = _broadcast_model(encoded, model_path)
    decode = make_arrow_udf(
        lambda ids: {
            "text": get_worker_cached(_Decoder.of, model_bc.value).decode(ids)
        },
        "text string",
    )
    return encoded.select(
        "doc_id", decode(F.col("ids").cast("array<long>"))["text"].alias("text")
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Read the model file, validate that it is a supported model, and broadcast its bytes."""
    content = Location(df.sparkSession, model_path).read_bytes()
    PieceModel.parse(content)
    return df.sparkSession.sparkContext.broadcast(content)


class _Decoder:
    """Decodes batches of token ids with a vectorized Arrow lookup of each piece's bytes."""

    def __init__(self, model: PieceModel):
        self._unknown_id = model.unknown_id
        self._is_spoken = np.array([piece.type != CONTROL for piece in model.pieces])
        surfaces = model.surfaces()
        drops_prefix = model.add_dummy_prefix or model.remove_extra_whitespaces
        start_surfaces = [
            text[drops_prefix and piece.text[0] == SPACE_MARKER :]
            for piece, text in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + start_surfaces, pa.large_binary())

    @classmethod
    def of(cls, content: bytes) -> "_Decoder":
        return cls(PieceModel.parse(content))

    def spell(
        self, ids: np.ndarray, offsets: np.ndarray, segment_offsets: np.ndarray
    ) -> list[bytes]:
        """Decode ``ids`` to byte strings split at ``segment_offsets``. ``offsets`` delimits each text's ids."""
        indices = ids.copy()
        for start, end in pairwise(offsets.tolist()):
            first_non_control = next(
                (i for i in range(start, end) if self._is_spoken[ids[i]]), None
            )
            if first_non_control is not None:
                indices[first_non_control] += len(self._is_spoken)
        return pc.binary_join(
            to_list_array(self._surfaces.take(indices), segment_offsets),
            pa.scalar(b"", pa.large_binary()),
        ).to_pylist()

    def decode(self, column: pa.ListArray) -> list[str]:
        ids = column.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._is_spoken)), ids, self._unknown_id)
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        # Split at control pieces so that the bytes on either side cannot combine into one character.
        segment_offsets = np.union1d(offsets, np.flatnonzero(~self._is_spoken[ids]))
        decoded = (
            segment.decode(errors="surrogateescape")
            for segment in self.spell(ids, offsets, segment_offsets)
        )
        segments = [_SURROGATE_ESCAPE.sub("\ufffd", segment) for segment in decoded]
        return [
            "".join(segments[start:end])
            for start, end in pairwise(np.searchsorted(segment_offsets, offsets))
        ]


class _Codec:
    def __init__(self, content: bytes, threads: int):
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        model = PieceModel.parse(content)
        self._tokenizer = model.tokenizer()
        self._decoder = _Decoder(model)
        self._prefix = b" " if model.add_dummy_prefix else b""
        self._cache = WordCache(self._verified) if model.encodes_words_apart else None
        # Cached words already include their leading spaces, so neither tokenizer needs to normalize them.
        self._normalize = str if self._cache else model.normalizer().normalize_str
        self._original = SentencePieceProcessor(
            model_proto=content + _WITHOUT_DUMMY_PREFIX * bool(self._cache)
        )

    def encode(self, column: pa.Array) -> Columns:
        texts = to_utf8_bytes(column)
        if self._cache:
            prefixed_texts = [
                text and self._prefix + text.replace(SPACE_MARKER.encode(), b" ")
                for text in texts
            ]
            ids, offsets = self._cache.encode(Words.with_leading_spaces(prefixed_texts))
        else:
            encoded = self._verified([text.decode() for text in texts])
            ids, offsets = np.fromiter(
                chain.from_iterable(encoded), np.int32
            ), lengths_to_offsets(list(map(len, encoded)))
        cumulative_mismatches = np.searchsorted(
            np.flatnonzero(ids == _MISMATCH_ID), offsets
        )
        if cumulative_mismatches[-1]:
            ids, offsets = ids[ids != _MISMATCH_ID], offsets - cumulative_mismatches
        return {
            "ids": to_list_array(ids, offsets),
            "n_tokens": np.diff(offsets),
            "parity": np.diff(cumulative_mismatches) == 0,
            "round_trip": [
                text == decoded
                for text, decoded in zip(
                    texts, self._decoder.spell(ids, offsets, offsets)
                )
            ],
        }

    def _verified(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            list(map(self._normalize, texts)), add_special_tokens=False
        )
        pairs = zip(
            (encoding.ids for encoding in encodings),
            self._original.encode(texts, num_threads=1),
        )
        return [
            ids if ids == expected else [*expected, _MISMATCH_ID]
            for ids, expected in pairs
        ]
