"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from tailwatch.llm import jaccard, jobs
from tailwatch.llm.shingles import SetTile, Threshold
from tailwatch.llm.tasks import lengths_to_offsets
from tailwatch.operators import joins
from tests.builders import sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    reference_components,
    make_documents,
    apply_random_edits,
    brute_force_similar_pairs,
    random_text,
    shingles,
)


def families() -> dict[int, str | None]:
    """Build tight and loose clusters, a chain with dissimilar ends, shared boilerplate, duplicates and edge cases."""
    tight_base = random_text(1, 120)
    loose_base = random_text(2, 90)
    boilerplate = random_text(3, 50)
    texts = [apply_random_edits(tight_base, n, 1) for n in range(120)] + [
        apply_random_edits(loose_base, n, n % 4) for n in range(100)
    ]
    texts += [f"{boilerplate} {random_text(100 + n, n)}" for n in range(50)] + [
        random_text(4, 30)
    ] * 40
    words = random_text(5, 200).split()
    texts += [" ".join(words[n : n + 60]) for n in range(0, 140, 5)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one\vtwo ",
        "Ä",
        "ä",
        "one two",
        "a " * 9,
        "a " * 5,
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def expected_groups(
    texts: dict[int, str | None], threshold_percent: int = 80, width: int = 5
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component_ids = reference_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, threshold_percent)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def compute_groups(spark, texts: dict[int, str | None], *args) -> list[tuple]:
    groups_df = jaccard.near_duplicate_groups(
        make_documents(spark, texts.items()), *args
    )
    return sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id")


def assert_all_links_are_found(spark, texts: dict[int, str | None]) -> None:
    pairs_df, members_df = jaccard.similar_pairs(make_documents(spark, texts.items()))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    class_ids = {
        a: (
            min(b for b in shingle_sets if shingle_sets[b] == shingle_sets[a])
            if shingle_sets[a]
            else a
        )
        for a in shingle_sets
    }
    assert dict(sorted_tuples(members_df, "doc_id", "class_id")) == class_ids
    expected = brute_force_similar_pairs(
        {class_id: shingle_sets[class_id] for class_id in class_ids.values()}, 80
    )
    assert sorted_tuples(pairs_df) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def assert_all_links_are_counted(spark, texts: dict[int, str | None]) -> None:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    degrees = Counter(
        endpoint
        for pair in brute_force_similar_pairs(shingle_sets, 80)
        for endpoint in pair
    )
    counts_df = jaccard.link_counts(make_documents(spark, texts.items()))
    assert sorted_tuples(counts_df, "doc_id", "n_links") == [
        (doc_id, degrees[doc_id]) for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (45, 2), (100, 5)])
def test_groups_match_connected_components(spark, percent, width):
    assert compute_groups(spark, families(), percent / 100, width) == expected_groups(
        families(), percent, width
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    assert_all_links_are_found(spark, families())


def test_link_counts_include_duplicates_of_documents_and_neighbours(spark):
    texts = families()
    assert_all_links_are_counted(
        spark, texts | {doc_id + 1000: texts[doc_id] for doc_id in sorted(texts)[::7]}
    )


def test_tiling_and_key_salting_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 1500)
    monkeypatch.setattr(jaccard, "WITNESSES", 2)
    monkeypatch.setattr(joins, "KEY_ROWS_PER_TASK", 30)
    assert compute_groups(spark, families()) == expected_groups(families())
    assert_all_links_are_found(spark, families())
    assert_all_links_are_counted(spark, families())


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_text(6, 104).split()
    long_text = random_text(7, 150_000)
    texts = {1: " ".join(words), 2: " ".join(words[:84]), 3: " ".join(words[21:])}
    texts |= {
        4: long_text,
        5: apply_random_edits(long_text, 1, 300),
        6: f"{long_text} {random_text(8, 60_000)}",
    }
    assert [row[2] for row in compute_groups(spark, texts)] == [1, 1, 3, 4, 4, 6]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = random_text(9, 80)
    edge_cases = [(5, None), (5, "b"), (6, None), (None, "c")]
    docs_df = make_documents(
        spark, [(3, text), (3, text), (4, apply_random_edits(text, 1, 1)), *edge_cases]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(
        deduplicated_df.filter("class_id = 'class_id'"), "doc_id", "text"
    ) == [(3, text), (5, "b"), (6, None)]


def test_empty_input_returns_no_groups(spark):
    assert compute_groups(spark, {}) == []


def test_empty_input_returns_no_link_counts(spark):
    assert_all_links_are_counted(spark, {})


def test_additional_orderings_prune_false_positive_candidates():
    shared = np.arange(60)
    query_only = np.arange(100, 140)
    other_only = np.arange(200, 240)
    shingle_sets = [
        [*shared, *query_only],
        [*shared, *other_only],
        [*shared, *query_only[:-1], 300],
    ]
    tile = SetTile(
        np.concatenate(shingle_sets),
        lengths_to_offsets([100] * 3),
        np.full(3, 100),
        Threshold.of(0.8),
    )
    assert tile.candidates(0, np.array([1, 2])).tolist() == [2]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, sample_dir),
        run_sql(jobs.NEAR_DUPLICATES_SQL, sample_dir),
    )
