"""Build training sequences that need no padding and never cross document boundaries.

Each document is split by the binary decomposition of its token count: 13 tokens become pieces of 8, 4 and 1.
Every piece is a separate sequence, and each batch contains sequences of a single length (Pouransari et al.,
"Dataset decomposition", 2024).
"""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tailwatch.llm.inputs import deduplicate_texts_by_id
from tailwatch.llm.tasks import (
    Columns,
    lengths_to_offsets,
    make_arrow_udf,
    to_list_array,
    get_worker_cached,
)
from tailwatch.llm.word_cache import WordCache
from tailwatch.llm.words import Words, to_utf8_bytes
from tailwatch.runtime import store
from tailwatch.warehouse.locations import Location

# Sequences of each length are numbered in several shards per task, up to 2 ** MAX_SHARD_BITS shards.
MAX_SHARD_BITS = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 4096,
    batch_tokens: int = 2**19,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id``, and split each document into sequences of power-of-two lengths.

    Returns one row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (as
    little-endian unsigned 32-bit integers), their checksum ``ids_crc32``, and the document's ``doc_tokens``.
    ``sequence_id`` is contiguous from 0, ordered by descending length and then by hash, and independent of
    partitioning. Each ``batch_id`` holds ``batch_tokens`` tokens in sequences of a single length; only the
    last batch of each length may have fewer.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it: each distinct word
    is then encoded once per worker, which is several times faster.

    Null or empty text produces one sequence containing only ``eos_token_id``. Rows are deduplicated by
    ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it"
        )
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).read_text()
    )

    def tokenize(texts: pa.Array) -> Columns:
        ids, offsets = get_worker_cached(
            _Encoder, tokenizer_json.value, by_word
        ).encode(texts)
        return _split_into_pieces(
            np.insert(ids, offsets[1:], eos_token_id), np.diff(offsets) + 1, max_length
        )

    tokenize_udf = make_arrow_udf(
        tokenize,
        "doc_tokens long, pieces array<struct<start: long, length: long, ids: binary>>",
    )
    pieces = (
        deduplicate_texts_by_id(docs)
        .select("doc_id", tokenize_udf(F.col("text")).alias("cut"))
        .select("doc_id", F.inline("cut.pieces"), "cut.doc_tokens")
        .withColumn("ids_crc32", F.crc32("ids"))
    )
    return _numbered(store(pieces), batch_tokens)


def binary_lengths(n_tokens: int, max_length: int) -> Iterator[int]:
    """Yield piece lengths: ``max_length`` as often as it fits, then the remainder as descending powers of two."""
    n_full, remainder = divmod(n_tokens, max_length)
    yield from [max_length] * n_full
    yield from (
        2**bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    )


def _split_into_pieces(
    ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> Columns:
    lengths_by_doc = [
        list(binary_lengths(n_tokens, max_length)) for n_tokens in doc_tokens.tolist()
    ]
    piece_counts = list(map(len, lengths_by_doc))
    lengths = np.fromiter(chain.from_iterable(lengths_by_doc), np.int64)
    offsets = lengths_to_offsets(lengths)
    starts = offsets[:-1] - np.repeat(lengths_to_offsets(doc_tokens)[:-1], piece_counts)
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
    id_bytes = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    pieces = pa.StructArray.from_arrays(
        [starts, lengths, id_bytes], ["start", "length", "ids"]
    )
    return {
        "doc_tokens": doc_tokens,
        "pieces": to_list_array(pieces, lengths_to_offsets(piece_counts)),
    }


def _numbered(pieces: DataFrame, batch_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``batch_id``, using cumulative shard counts to index pieces in each length bucket."""
    shuffle_key = F.xxhash64("doc_id", "start")
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = pieces.withColumn(
        "shard",
        F.shiftright(
            shuffle_key, 64 - min(n_partitions.bit_length() + 2, MAX_SHARD_BITS)
        ),
    )
    cumulative_window = Window.partitionBy("length").orderBy("shard")
    # At most 2 ** MAX_SHARD_BITS rows per length, regardless of corpus size.
    shard_counts = sharded.groupBy("length", "shard").count()
    shard_counts = store(
        shard_counts.withColumn(
            "before", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )

    first_sequence_id = first_batch_id = F.lit(0).cast("long")
    n_sequences = n_batches = 0
    for length, count in sorted(
        shard_counts.groupBy("length").sum("count").collect(), reverse=True
    ):
        first_sequence_id = F.when(F.col("length") == length, n_sequences).otherwise(
            first_sequence_id
        )
        first_batch_id = F.when(F.col("length") == length, n_batches).otherwise(
            first_batch_id
        )
        n_sequences += count
        n_batches += -(-count * length // batch_tokens)

    shard_window = Window.partitionBy("length", "shard").orderBy(
        shuffle_key, "doc_id", "start"
    )
    return (
        sharded.join(F.broadcast(shard_counts.drop("count")), ["length", "shard"])
        .withColumn("place", F.col("before") + F.row_number().over(shard_window) - 1)
        .select(
            *pieces.columns,
            (first_sequence_id + F.col("place")).alias("sequence_id"),
            (first_batch_id + F.expr(f"place * length div {batch_tokens}")).alias(
                "batch_id"
            ),
        )
    )


class _Encoder:
    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each) if by_word else None

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cache:
            return self._cache.encode(Words.between(to_utf8_bytes(texts)))
        encoded = self._encode_each(texts.to_pylist())
        return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_offsets(
            list(map(len, encoded))
        )
