"""Tests for repeated passage removal against a brute-force index of all sliding windows."""

import hashlib
import os
import random

import pytest

from tailwatch.llm import jobs, repeats, suffix_order
from tailwatch.operators import joins
from tests.builders import load, sorted_tuples
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_text,
    repeated_spans,
    remove_spans,
)


def make_passages(length: int) -> dict[int, str | None]:
    """Build passages at and just below the minimum length, plus widely shared, periodic and intra-document repeats."""
    rng = random.Random(1)
    shared = random_text(1, length // 3)
    base = random_text(2, length)
    exact, too_short = (
        "".join(rng.choices("abcdefgh\0", k=size)) for size in (length, length - 1)
    )
    texts = [
        f"{random_text(10 + n, 20)} {shared} {random_text(90 + n, n)}"
        for n in range(40)
    ] + [base] * 12
    texts += [apply_random_edits(base, n, 2) for n in range(12)] + [
        f"<{exact}>",
        f"({exact})",
        exact,
        f"<{too_short}>",
        f"({too_short})",
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "x" * 3000,
        "wv" * length,
        "word " * 400 + "end " * 100,
    ]
    texts += [
        f"{random_text(3, length)} - {random_text(3, length)}",
        "".join(rng.choices("01", k=4000)),
        None,
        "",
        "short",
    ]
    full_text = random_text(4, length)
    texts += [
        full_text,
        full_text[: length // 2],
        full_text[length // 2 : length + length // 4],
    ]
    return dict(zip(rng.sample(range(-200, 200), len(texts)), texts))


def assert_matches_reference(
    spark, texts: dict[int, str | None], length: int, keep_first: bool
) -> None:
    expected = [
        (
            doc_id,
            len((texts[doc_id] or "").encode()),
            sum(end - start for start, end in spans),
            spans,
            remove_spans(texts[doc_id], spans),
        )
        for doc_id, spans in repeated_spans(texts, length, keep_first).items()
    ]
    assert (
        sorted_tuples(
            repeats.remove_repeats(
                make_documents(spark, texts.items()), length, keep_first
            )
        )
        == expected
    )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("length", [200, 13])
def test_removes_exactly_the_bytes_in_repeated_windows(spark, length, keep_first):
    assert_matches_reference(spark, make_passages(length), length, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_skewed_anchors_and_key_salting_preserve_results(
    spark, monkeypatch, keep_first
):
    monkeypatch.setattr(repeats, "MAX_ANCHOR_WINDOWS", 300)
    monkeypatch.setattr(joins, "KEY_ROWS_PER_TASK", 10)
    assert_matches_reference(spark, make_passages(200), 200, keep_first)


def test_finds_repeats_across_slice_boundaries(spark):
    long_text = random_text(5, 50_000)
    boundary_passage = long_text.encode()[suffix_order.SLICE_WINDOWS - 150 :][
        :500
    ].decode(errors="ignore")
    assert_matches_reference(
        spark,
        {1: boundary_passage, 2: long_text, 3: long_text[-300:]},
        200,
        keep_first=False,
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, {}, 200, keep_first=True)


def test_stripping_preserves_columns_nulls_and_multibyte_characters(spark):
    # The characters on each side of the passage differ between documents but share the UTF-8 byte adjacent to it.
    passage = random_text(6, 60)
    docs_df = make_documents(
        spark,
        [
            (1, f"é{passage}é"),
            (1, f"é{passage}é"),
            (2, f"©{passage}è"),
            (3, None),
            (None, passage),
        ],
    )
    stripped_df = repeats.strip_repeats(docs_df)
    assert stripped_df.columns == docs_df.columns
    assert sorted_tuples(stripped_df.filter("spans = 'spans'"), "doc_id", "text") == [
        (1, f"é{passage}é"),
        (2, "©è"),
        (3, None),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_longest_previous_factors_match_brute_force(seed):
    rng = random.Random(seed)
    phrases = [bytes(rng.choices(b"a\0", k=rng.randint(3, 30))) for _ in range(8)]
    suffixes = [phrase[n:] for phrase in phrases for n in range(len(phrase) - 2)]
    for n, (factor, source) in enumerate(
        zip(*suffix_order.longest_previous_factors(phrases, 3))
    ):
        prefix_lengths = [
            len(os.path.commonprefix([suffixes[n], previous]))
            for previous in suffixes[:n]
        ]
        assert factor == max(
            (length for length in prefix_lengths if length >= 3), default=0
        )
        assert not factor or prefix_lengths[source] == factor


def test_job_matches_reference(spark, sample_dir):
    texts = load(sample_dir, "documents").set_index("doc_id").text.to_dict()
    expected = []
    for doc_id, spans in repeated_spans(texts, 200, keep_first=False).items():
        n_bytes = len(texts[doc_id].encode())
        remaining = remove_spans(texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert sorted_tuples(jobs.repeated_passages(spark, sample_dir)) == expected
