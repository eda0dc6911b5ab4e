"""Tests for SentencePiece encoding and sequence packing against the tokenizer libraries run on whole texts."""

import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from tailwatch.llm import jobs, packing, piece_model, pieces, word_cache
from tailwatch.llm.words import Words
from tests.builders import load, table, sorted_tuples
from tests.llm.corpus import make_documents, random_text

FRAGMENTS = [
    *"abcXYZ019.,'-",
    " ",
    " ",
    "  ",
    " " * 37,
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\0",
    "\xa0",
    "\u0301",
]
FRAGMENTS += [
    *"▁Σİﬁ",
    "漢字",
    "🙂",
    "the",
    "ing",
    "'ll",
    "aaaaa",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


def make_edge_case_texts(count: int = 400) -> list[str]:
    rng = random.Random(0)
    return ["", " ", "  "] + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)
    ]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """Serialize (field number, value) pairs of integers, floats and byte strings as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(number: int, value: int | float | bytes) -> bytes:
        if isinstance(value, bytes):
            return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
        if isinstance(value, float):
            return encode_varint(8 * number + 5) + struct.pack("<f", value)
        return encode_varint(8 * number) + encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def make_unigram_model(byte_fallback: bool, normalizer_spec: bytes) -> bytes:
    """Build a serialized SentencePiece unigram model with a small hand-written vocabulary."""
    rng = random.Random(1)
    vocab = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        *((text, 0.0, piece_model.CONTROL) for text in ("<s>", "</s>")),
    ]
    vocab += [("<|endoftext|>", 0.0, piece_model.USER_DEFINED)]
    vocab += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    normal_pieces = [
        *"▁abcefghinstx014<>/",
        "▁the",
        "the",
        "th",
        "he",
        "ing",
        "in",
        "▁a",
        "ab",
        "bc",
        "fi",
    ]
    vocab += [(text, -rng.uniform(2, 9), piece_model.NORMAL) for text in normal_pieces]
    entries = [
        (1, message((1, text.encode()), (2, score), (3, kind)))
        for text, score, kind in vocab
    ]
    return message(
        *entries,
        (2, message((3, piece_model.UNIGRAM), (35, int(byte_fallback)))),
        (3, normalizer_spec),
    )


def test_encoding_and_decoding_match_sentencepiece(spark):
    reference = SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL))
    texts = [None, *make_edge_case_texts(), random_text(1, 200_000), "x" * 5000]
    docs_df = make_documents(spark, [*enumerate(texts), (0, None), (None, "no id")])
    encoded_df = pieces.encode_pieces(docs_df, tokenizer_path(jobs.PIECE_MODEL))
    rows = sorted_tuples(docs_df.fillna(""), "doc_id", "text")
    expected = [
        (doc_id, reference.encode(text), True, "▁" not in text) for doc_id, text in rows
    ]
    assert (
        sorted_tuples(encoded_df, "doc_id", "ids", "parity", "round_trip") == expected
    )
    decoded_df = pieces.decode_pieces(encoded_df, tokenizer_path(jobs.PIECE_MODEL))
    assert sorted_tuples(decoded_df) == [
        (doc_id, reference.decode(ids)) for doc_id, ids, *_ in expected
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
def test_rebuilds_unigram_model_with_its_normalizer(byte_fallback, rules):
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    normalizer = SentencePieceNormalizer(rule_name=rules, **options)
    model_proto = make_unigram_model(
        byte_fallback, normalizer.serialized_normalizer_spec()
    )
    encoded = pieces._Codec(model_proto, threads=1).encode(
        pa.array(make_edge_case_texts())
    )
    assert encoded["ids"].to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(make_edge_case_texts())
    # The libraries apply a character map to combining marks in different ways.
    mismatches = [
        text
        for has_parity, text in zip(encoded["parity"], make_edge_case_texts())
        if not has_parity
    ]
    assert all(rules != "identity" and "\u0301" in text for text in mismatches)


def test_parity_mismatch_is_flagged_and_falls_back_to_sentencepiece(monkeypatch):
    codec = pieces._Codec(
        Path(tokenizer_path(jobs.PIECE_MODEL)).read_bytes(), threads=1
    )
    monkeypatch.setattr(codec, "_normalize", str.lower)
    texts = ["all small", "one Capital", "small again"]
    encoded = codec.encode(pa.array(texts))
    assert encoded["parity"].tolist() == [True, False, True]
    assert encoded["ids"].to_pylist() == SentencePieceProcessor(
        model_file=tokenizer_path(jobs.PIECE_MODEL)
    ).encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    reference = SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL))
    rng = random.Random(2)
    id_lists = [rng.choices(range(400), k=rng.randint(0, 12)) for _ in range(300)] + [
        [1, 272, 2]
    ]
    encoded_df = table(
        spark,
        "doc_id long, ids array<int>",
        enumerate([*id_lists, None, [None, -5, 10**6]]),
    )
    expected = [*map(reference.decode, id_lists), "", reference.decode([0, 0, 0])]
    assert sorted_tuples(
        pieces.decode_pieces(encoded_df, tokenizer_path(jobs.PIECE_MODEL))
    ) == list(enumerate(expected))


@pytest.mark.parametrize("content", [b"", b"not a model", b"\x0a\x05ab"])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError):
        piece_model.PieceModel.parse(content)


def test_word_cache_encodes_correctly_after_overflow(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 100)
    cache = word_cache.WordCache(
        lambda words: [list(word.encode())[1:] for word in words]
    )
    for n in range(30):
        texts = [random_text(n, 5 * n).encode(), b"", b"a " + b"long" * 30 + b"%d" % n]
        ids, offsets = cache.encode(Words.between(texts))
        expected = [b"".join(word[1:] for word in text.split()) for text in texts]
        assert [
            bytes(part.tolist()) for part in np.split(ids, offsets[1:-1])
        ] == expected


def assert_packed(
    rows: list, texts: dict[int, str | None], tokenizer_name: str, max_length: int
) -> None:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for doc_id, text in texts.items()
    }
    packed_counts = Counter()
    for row in sorted(rows, key=lambda row: row.start):
        expected_bytes = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        ).tobytes()
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(expected_bytes)
        assert row.length == min(
            max_length, 2 ** ((row.doc_tokens - row.start).bit_length() - 1)
        )
        assert row.asDict().get("ids", expected_bytes) == expected_bytes
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sorted(row.sequence_id for row in rows) == list(range(len(rows)))


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_packs_each_token_into_one_sequence_of_power_of_two_length(
    spark, name, by_word
):
    texts = dict(
        enumerate(
            [
                None,
                *make_edge_case_texts(),
                random_text(1, 30_000),
                "a " * 63,
                "a " * 64,
            ],
            -5,
        )
    )
    docs_df = make_documents(spark, [*texts.items(), (7, texts[7]), (None, "no id")])
    rows = packing.pack_documents(
        docs_df,
        tokenizer_path(name),
        2,
        max_length=64,
        batch_tokens=256,
        by_word=by_word,
    ).collect()
    assert_packed(rows, texts, name, 64)

    batch_sizes = Counter((row.batch_id, row.length) for row in rows)
    assert sorted(batch_id for batch_id, _ in batch_sizes) == list(
        range(len(batch_sizes))
    )
    partial_lengths = [
        length for (_, length), count in batch_sizes.items() if count * length != 256
    ]
    assert len(partial_lengths) == len(set(partial_lengths)) and all(
        count * length <= 256 for (_, length), count in batch_sizes.items()
    )


def test_sequence_ids_are_independent_of_partitioning(spark):
    docs_df = make_documents(spark, list(enumerate(make_edge_case_texts(60))))
    assert sorted_tuples(
        jobs.build_training_sequences(docs_df.coalesce(1))
    ) == sorted_tuples(jobs.build_training_sequences(docs_df.repartition(5)))


def test_empty_input_returns_no_rows(spark):
    assert sorted_tuples(jobs.build_training_sequences(make_documents(spark, []))) == []
    assert (
        sorted_tuples(
            pieces.encode_pieces(
                make_documents(spark, []), tokenizer_path(jobs.PIECE_MODEL)
            )
        )
        == []
    )


def test_jobs_match_tokenizer_libraries_on_sample_data(spark, sample_dir):
    texts = (
        load(sample_dir, "documents").set_index("doc_id").text.sort_index().to_dict()
    )
    assert_packed(
        jobs.packed_sequences(spark, sample_dir).collect(),
        texts,
        jobs.PACKING_TOKENIZER,
        4096,
    )
    encoded = zip(
        texts,
        SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL)).encode(
            list(texts.values())
        ),
    )
    assert sorted_tuples(jobs.piece_ids(spark, sample_dir)) == [
        (doc_id, ids, len(ids), True, True) for doc_id, ids in encoded
    ]
