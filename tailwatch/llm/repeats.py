"""Exact substring deduplication of a corpus using suffix arrays sharded by content.

A *window* is ``length`` bytes of one document. It duplicates an earlier window if its longest previous factor is
at least that long. A global suffix array would shuffle many times the corpus size, so suffixes are sharded to
co-locate identical windows, and only shards that can contain a match are built:

1. Split each text into *phrases*, runs of windows with the same *anchor* (``suffix_order.split_into_phrases``).
2. Drop anchors that occur only once in the corpus, as they have no repeated window. This prunes most of the text.
3. Deduplicate phrases so that each is sorted only once, as in prefix-free parsing (Boucher et al., 2019). Even a
   passage that appears in a third of all documents is reduced to one copy before the shuffle.
4. Sort the suffixes of each anchor's distinct phrases in one task, and derive the longest previous factors from
   their previous and next smaller positions (``suffix_order.longest_previous_factors``).
5. Split skewed anchors, which have too many distinct phrases for one task, into single-window phrases. These go
   through step 3 again, which distributes them across the cluster.

Whole phrases are compared by 128-bit hashes, and suffixes byte by byte. Nothing is sampled or capped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tailwatch.llm.arrays import let
from tailwatch.llm.inputs import (
    deduplicate_texts_by_id,
    join_doc_results,
    deduplicate_by_key,
)
from tailwatch.llm.suffix_order import split_into_phrases, longest_previous_factors
from tailwatch.llm.tasks import (
    Columns,
    lengths_to_offsets,
    chunk_slices,
    make_arrow_udf,
    to_list_array,
    map_batches,
    concat_ranges,
    rebatch_by_group,
)
from tailwatch.llm.words import to_utf8_bytes
from tailwatch.operators.joins import join_with_skew_counts
from tailwatch.runtime import WorkingTables, store

# Maximum number of suffixes a task sorts for one anchor, and the chunk size for sorting small anchors together.
MAX_ANCHOR_WINDOWS = 100_000
SORTED_AT_ONCE = 20_000

# Schema of a mark: a run of repeated windows beginning at start, and whether they have an earlier occurrence.
_MARKS = "doc_id long, start int, windows int, is_later boolean"


def remove_repeats(
    docs: DataFrame, length: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove from each document all bytes covered by a repeated window of ``length`` UTF-8 bytes.

    A window is repeated if it also occurs at any other position, in the same document or another, with or
    without overlap. With ``keep_first``, the occurrence with the lowest ``doc_id`` and position is exempt.

    The output columns are ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``, in bytes) and the ``kept`` bytes, which may contain partial characters.

    Null text is treated as empty. Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped,
    and other columns are ignored.
    """
    texts = deduplicate_texts_by_id(docs)
    spans = F.coalesce("spans", F.array())
    stripped = make_arrow_udf(_strip_spans_as_bytes, "kept binary")(
        F.col("text"), spans
    )
    return join_doc_results(
        texts, _find_repeated_spans(texts, length, keep_first), "left"
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        spans.alias("spans"),
        stripped["kept"].alias("kept"),
    )


def strip_repeats(
    docs: DataFrame, length: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by :func:`remove_repeats` from ``text``, preserving all other columns.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. Null text stays null, and
    a document whose text is removed entirely is kept with an empty string.
    """
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    spans = _find_repeated_spans(
        unique_docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        length,
        keep_first,
    )
    text = make_arrow_udf(_strip_spans_as_text, "text string")(
        F.col("row.text").cast("string"), F.col("spans")
    )["text"]
    docs_with_spans = join_doc_results(
        unique_docs.select("doc_id", F.struct("*").alias("row")), spans, "left"
    )
    return docs_with_spans.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _find_repeated_spans(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Return the repeated ``spans`` per ``doc_id``, omitting documents that have none."""
    if length < 1:
        raise ValueError("a window must have at least one byte")
    with WorkingTables() as working:
        distinct, marks = _deduplicate_phrases(
            _find_shared_anchor_phrases(texts, length, working), working
        )
        candidates = _load_candidate_phrases(distinct, texts, length, working)

        shards = (
            candidates.filter(~F.col("is_crowded"))
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        marks = marks.unionByName(
            map_batches(shards, partial(_mark_previous_factors, length=length), _MARKS)
        )
        skewed_phrases = candidates.filter("is_crowded")
        if skewed_phrases.count():
            schema = "doc_id long, start int, windows int, digest binary"
            windows = working.store(
                map_batches(
                    skewed_phrases, partial(_hash_windows, length=length), schema
                )
            )
            marks = marks.unionByName(_deduplicate_phrases(windows, working)[1])

        covered = F.struct(
            "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")
        )
        marks = marks.filter("is_later") if keep_first else marks
        spans_by_doc = marks.groupBy("doc_id").agg(
            F.collect_list(covered).alias("covered")
        )
        merged = make_arrow_udf(
            _merge_spans, "spans array<struct<start: int, end: int>>"
        )(F.col("covered"))
        return store(spans_by_doc.select("doc_id", merged["spans"].alias("spans")))


def _find_shared_anchor_phrases(
    texts: DataFrame, length: int, working: WorkingTables
) -> DataFrame:
    extract_udf = make_arrow_udf(
        partial(_extract_phrases, length=length),
        "phrases array<struct<start: int, windows: int, anchor: long, uses: int, digest: binary>>",
    )
    phrases = texts.select("doc_id", extract_udf(F.col("text")).alias("cut")).select(
        "doc_id", F.inline("cut.phrases")
    )
    phrases = working.store(phrases)
    shared_anchors = working.store(
        phrases.groupBy("anchor")
        .agg(F.sum("uses").alias("count"))
        .filter(F.col("count") > 1)
    )
    candidates = working.store(
        join_with_skew_counts(phrases, shared_anchors, ["anchor"], "left_semi")
    )
    working.release(phrases, shared_anchors)
    return candidates


def _deduplicate_phrases(
    phrases: DataFrame, working: WorkingTables
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct phrase, and marks for all occurrences of duplicated phrases."""
    position = F.struct("doc_id", "start")
    key_cols = [name for name in phrases.columns if name not in ("doc_id", "start")]
    distinct = working.store(
        phrases.groupBy(key_cols).agg(
            F.min(position).alias("first"), F.count("*").alias("count")
        )
    )
    repeated = distinct.filter(F.col("count") > 1).select("digest", "first", "count")
    occurrences = join_with_skew_counts(phrases, repeated, ["digest"])
    marks = occurrences.select(
        "doc_id", "start", "windows", (position != F.col("first")).alias("is_later")
    )
    return distinct.select("first.*", *key_cols), marks


def _load_candidate_phrases(
    distinct: DataFrame, texts: DataFrame, length: int, working: WorkingTables
) -> DataFrame:
    """Load the bytes of the distinct phrases whose anchor still occurs more than once after deduplication."""
    anchors = distinct.groupBy("anchor").agg(
        F.sum("uses").alias("count"),
        (F.sum("windows") > MAX_ANCHOR_WINDOWS).alias("is_crowded"),
    )
    candidates_by_doc = (
        join_with_skew_counts(
            distinct.drop("digest"),
            working.store(anchors.filter(F.col("count") > 1)),
            ["anchor"],
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("anchor", "is_crowded", "start", "windows")).alias(
                "wanted"
            )
        )
    )
    phrases = let(
        F.col("text").cast("binary"),
        lambda text_bytes: F.transform(
            "wanted",
            lambda candidate: candidate.withField(
                "phrase",
                F.substring(
                    text_bytes,
                    candidate["start"] + 1,
                    candidate["windows"] + length - 1,
                ),
            ),
        ),
    )
    return working.store(
        join_doc_results(texts, candidates_by_doc, "inner").select(
            "doc_id", F.inline(phrases)
        )
    )


def _extract_phrases(texts: pa.Array, length: int) -> Columns:
    phrases_by_doc, digests = [], []
    for text in to_utf8_bytes(texts):
        phrases_by_doc.append(
            np.hstack([np.empty((4, 0), np.int64), *split_into_phrases(text, length)])
        )
        starts, window_counts = phrases_by_doc[-1][:2].tolist()
        digests += [
            xxh3_128_digest(text[start : start + n + length - 1])
            for start, n in zip(starts, window_counts)
        ]
    columns = [*np.hstack(phrases_by_doc), pa.array(digests, pa.binary())]
    phrases = pa.StructArray.from_arrays(
        columns, ["start", "windows", "anchor", "uses", "digest"]
    )
    return {
        "phrases": to_list_array(
            phrases,
            lengths_to_offsets(
                [doc_phrases.shape[1] for doc_phrases in phrases_by_doc]
            ),
        )
    }


def _hash_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Columns]:
    for batch in batches:
        for chunk in chunk_slices(batch["windows"].to_numpy(), SORTED_AT_ONCE):
            doc_ids, starts = _window_positions(batch[chunk])
            digests = [
                xxh3_128_digest(phrase[start : start + length])
                for phrase in batch["phrase"][chunk].to_pylist()
                for start in range(len(phrase) - length + 1)
            ]
            yield {
                "doc_id": doc_ids,
                "start": starts,
                "windows": np.ones_like(starts),
                "digest": digests,
            }


def _mark_previous_factors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_group(batches, ["anchor"]):
        for anchor_slice in chunk_slices(
            np.add.reduceat(batch["windows"].to_numpy(), offsets[:-1]), SORTED_AT_ONCE
        ):
            shard = batch[offsets[anchor_slice.start] : offsets[anchor_slice.stop]]
            shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            factors, sources = longest_previous_factors(
                shard["phrase"].to_pylist(), length
            )
            is_later = factors > 0
            is_source = np.zeros(len(factors), bool)
            is_source[sources[is_later]] = True
            doc_ids, starts = _window_positions(shard)
            yield _run_length_encode(doc_ids[is_later], starts[is_later], True)
            yield _run_length_encode(
                doc_ids[is_source & ~is_later], starts[is_source & ~is_later], False
            )


def _window_positions(phrases: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    window_counts = phrases["windows"].to_numpy()
    return np.repeat(phrases["doc_id"].to_numpy(), window_counts), concat_ranges(
        phrases["start"].to_numpy(), window_counts
    )


def _run_length_encode(
    doc_ids: np.ndarray, starts: np.ndarray, is_later: bool
) -> Columns:
    """Collapse each run of consecutive windows into a single mark."""
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1] + 1)
    run_offsets = np.flatnonzero(is_run_start)
    return {
        "doc_id": doc_ids[run_offsets],
        "start": starts[run_offsets],
        "windows": np.diff(run_offsets, append=len(starts)),
        "is_later": np.full(len(run_offsets), is_later),
    }


def _merge_spans(covered: pa.ListArray) -> Columns:
    """Merge each document's overlapping or adjacent spans. A large per-document offset keeps documents separate."""
    doc_offsets = covered.value_parent_indices().to_numpy() << 32
    starts, ends = (
        np.sort(doc_offsets + field.to_numpy()) for field in covered.flatten().flatten()
    )
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return {
        "spans": to_list_array(
            spans, np.searchsorted(starts >> 32, np.arange(len(covered) + 1))
        )
    }


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _strip_spans_as_bytes(texts: pa.Array, spans: pa.ListArray) -> Columns:
    byte_ranges = (
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in spans.to_pylist()
    )
    return {"kept": list(map(_remove_spans, to_utf8_bytes(texts), byte_ranges))}


def _strip_spans_as_text(texts: pa.Array, spans: pa.ListArray) -> Columns:
    stripped_texts = [
        (
            _remove_spans(
                text, [_align_to_char_boundaries(text, **span) for span in doc_spans]
            )
            if doc_spans
            else text
        )
        for text, doc_spans in zip(
            texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
        )
    ]
    return {"text": stripped_texts}


def _align_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a byte span so that it covers only complete UTF-8 characters."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
