"""Tests for exact and approximate nearest neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwatch.llm import forest, jobs, pivots, vectors
from tailwatch.runtime import WorkingTables
from tests.builders import load, table, sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import with_clashing_columns

INVALID_EMBEDDINGS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [1.0, np.nan]),
    (-40, [np.inf, 1.0]),
    (-50, []),
    (-60, [1.0]),
]


def make_embeddings(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )


def make_clustered_vectors(n_rows: int = 3000) -> dict[int, list[float]]:
    """Build clusters with different norms, with one hot vector duplicated across a third of the rows."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 12))[
        rng.integers(20, size=n_rows)
    ] + 0.1 * rng.normal(size=(n_rows, 12))
    points[::3] = points[0]
    return dict(enumerate(points.astype(np.float32).tolist()))


def nearest(
    points: dict[int, list[float]], query_stride: int, k: int, scale: int | None = None
) -> list[tuple]:
    ids = np.array(list(points))
    matrix = np.array(list(points.values()), float)
    matrix = np.floor(matrix * scale).astype(np.int64) if scale else matrix
    neighbours = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = np.cumsum(matrix * matrix[query], axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][:k]
        neighbours += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def search(operator, embeddings_df, query_stride: int, **kwargs) -> list[tuple]:
    neighbours_df = operator(
        embeddings_df.filter(F.col("vec_id") % query_stride == 0),
        embeddings_df,
        **kwargs
    )
    return sorted_tuples(neighbours_df, "query_id", "rank", "vec_id", "score")


def assert_recall(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    retrieved, relevant = (
        {(query_id, *hit) for query_id, _, *hit in rows} for rows in (actual, expected)
    )
    assert len(retrieved & relevant) >= 0.9 * len(relevant)


@pytest.mark.parametrize("scale", [None, 4])
def test_exact_search_matches_brute_force_with_ties_and_hot_vector(spark, scale):
    actual = search(
        pivots.exact_neighbours,
        make_embeddings(spark, make_clustered_vectors().items()),
        20,
        k=10,
        scale=scale,
    )
    assert actual == nearest(make_clustered_vectors(), 20, 10, scale)


def test_exact_search_over_many_passes_and_tiles(spark, monkeypatch):
    for module, name, value in [
        (pivots, "ANNULUS_ROWS", 20),
        (pivots, "FIRST_ANNULI", 1),
        (pivots, "GROWTH", 6),
    ]:
        monkeypatch.setattr(module, name, value)
    monkeypatch.setattr(vectors, "TILE_ROWS", 30)
    embeddings_df = make_embeddings(spark, make_clustered_vectors().items())
    assert search(pivots.exact_neighbours, embeddings_df, 20, k=30) == nearest(
        make_clustered_vectors(), 20, 30
    )


def test_triangle_inequality_prunes_other_clusters(spark):
    corpus_df = vectors.filter_valid_vectors(
        make_embeddings(spark, make_clustered_vectors().items())
    )
    space = vectors.Space.of(corpus_df)
    with WorkingTables() as working_tables:
        _, annuli = pivots._build_pivot_index(corpus_df, space, working_tables)
    point = space.lift_rows(np.array([make_clustered_vectors()[1]]))[0]
    assert 0 < len(annuli.within(point, 0.05, slice(None))) < len(annuli.cells) / 2


def test_forest_meets_recall_target_including_unsampled_queries(spark):
    embeddings_df = make_embeddings(spark, make_clustered_vectors().items())
    assert_recall(
        search(forest.approximate_neighbours, embeddings_df, 4),
        nearest(make_clustered_vectors(), 4, 20),
    )


def test_forest_yields_each_leaf_once_starting_with_query_leaves():
    points = np.random.default_rng(1).normal(size=(500, 6))
    trees = forest.Forest.grow(points[1:], trees=3, depth=4, seed=0)
    leaves = list(trees.nearest_leaves(points[0]))
    assert (
        sorted(leaves) == list(range(3 * 16))
        and leaves[:3] == trees.leaves_of(points[:1])[0].tolist()
    )


def test_handles_invalid_duplicate_and_zero_vectors(spark):
    valid_vectors = {
        0: [1.0, 0.5],
        1: [2.0, 0.0],
        2: [2.0, 0.0],
        3: [-1.0, 0.25],
        10: [0.0, 0.0],
    }
    embeddings_df = make_embeddings(
        spark,
        [
            *valid_vectors.items(),
            (1, [2.0, 0.0]),
            (None, [9.0, 9.0]),
            *INVALID_EMBEDDINGS,
        ],
    )
    assert search(pivots.exact_neighbours, embeddings_df, 10, scale=1024) == nearest(
        valid_vectors, 10, 10, 1024
    )
    assert search(forest.approximate_neighbours, embeddings_df, 10) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -0.875),
    ]


def test_integer_scores_are_exact_beyond_double_precision_and_saturate(spark):
    embeddings_df = make_embeddings(
        spark,
        [
            (0, [2.0**30, 1.0]),
            (1, [2.0**30, 1.0]),
            (2, [2.0**30, 2.0]),
            (3, [2.0**40, 0.0]),
        ],
    )
    assert search(pivots.exact_neighbours, embeddings_df, 10, k=2, scale=1) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
    ]


@pytest.mark.parametrize(
    "operator", [pivots.exact_neighbours, forest.approximate_neighbours]
)
@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, operator, rows):
    assert search(operator, make_embeddings(spark, rows), 10) == []


def test_exact_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_neighbours(spark, sample_dir),
        run_sql(jobs.EXACT_NEIGHBOURS_SQL, sample_dir),
    )


def test_approximate_job_meets_recall_target(spark, sample_dir):
    points = load(sample_dir, "embeddings").set_index("vec_id").embedding.to_dict()
    neighbours_df = jobs.approximate_neighbours(spark, sample_dir).drop(
        "measured_recall"
    )
    assert_recall(sorted_tuples(neighbours_df), nearest(points, 20, 20))
