"""Exact top-k inner product search using an index on the distance to the nearest pivot.

Each row is keyed by its nearest pivot and its distance to that pivot, and consecutive keys form *annuli*. By the
triangle inequality, a row at distance ``d`` from a pivot is at least ``|d - q|`` from a query at distance ``q``
from that pivot. Each query probes annuli in order of this lower bound, in passes of increasing size, and stops
when the bound exceeds the distance to its k-th best row (Jagadish et al., "iDistance", 2005).

Clustered vectors need only a few annuli per query. Uniformly distributed high-dimensional vectors cannot be
pruned, so the search degrades to a tiled full scan.
"""

import itertools
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.llm import vectors
from tailwatch.llm.tasks import Columns, make_arrow_udf
from tailwatch.llm.vectors import Space, to_matrix
from tailwatch.runtime import WorkingTables, store

# Distances, which range from 0 to 2, are bucketed into this many rings. Rings are then merged into annuli.
RINGS = 256
ANNULUS_ROWS = 512

# Number of annuli a query probes in the first pass, and the growth factor for each subsequent pass.
FIRST_ANNULI = 8
GROWTH = 32

_PIVOT_REFINEMENTS = 4

# Tolerance well above the floating-point error of any distance, so that rounding never prunes a row.
_SLACK = 1e-6


@dataclass(frozen=True)
class Annuli:
    """Index metadata. Annulus ``n`` is cell ``cells[n]``, which covers a distance range from pivot ``owners[n]``."""

    pivots: np.ndarray
    cells: np.ndarray
    owners: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def within(self, point: np.ndarray, radius: float, places: slice) -> np.ndarray:
        """Return the cells in slice ``places`` of the point's probe order that may contain a row within ``radius``."""
        pivot_distances = _distances(point[None], self.pivots)[0, self.owners]
        lower_bounds = np.maximum(
            np.maximum(self.inner - pivot_distances, pivot_distances - self.outer), 0
        )
        candidates = np.lexsort((pivot_distances, lower_bounds))[places]
        return self.cells[candidates[lower_bounds[candidates] <= radius + _SLACK]]


def exact_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 10, scale: int | None = None
) -> DataFrame:
    """Return the top ``k`` corpus rows by inner product for each query, or all rows if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``; a row with the same id as the query is excluded. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller id. If ``scale`` is set, each
    component ``x`` is first quantized to ``floor(scale * x)``, and scores are integers clamped to the long range.

    Vectors are dropped if they are null, differ from the corpus's most common dimension, have a null id, or contain
    a null or non-finite component. Zero vectors are kept. Rows are deduplicated by id, and other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = vectors.filter_valid_vectors(queries)
    corpus = vectors.filter_valid_vectors(corpus)
    if scale is not None:
        quantized = F.transform("embedding", lambda value: F.floor(value * scale))
        queries = queries.withColumn("embedding", quantized)
        corpus = corpus.withColumn("embedding", quantized)

    with WorkingTables() as working:
        corpus = working.store(corpus)
        space, hits = Space.of(corpus), vectors.empty_hits(corpus)
        if not space.rows:
            return vectors.explode_ranked_hits(hits)
        indexed, annuli = _build_pivot_index(space.members(corpus), space, working)
        annuli_bc = corpus.sparkSession.sparkContext.broadcast(annuli)
        queries = working.store(space.members(queries))

        pass_offsets = itertools.chain(
            [0], (FIRST_ANNULI * GROWTH**step for step in itertools.count())
        )
        for start, end in itertools.takewhile(
            lambda span: span[0] < len(annuli.cells), itertools.pairwise(pass_offsets)
        ):
            find_cells = partial(
                _find_remaining_cells,
                annuli=annuli_bc,
                space=space,
                places=slice(start, end),
            )
            kth_scores = hits.selectExpr(
                "query_id AS vec_id", f"double(get(scores, {k - 1})) AS floor"
            )
            probes = space.with_cells(
                queries.join(kth_scores, "vec_id", "left"), find_cells, F.col("floor")
            )
            probes = working.store(probes.filter(F.size("cells") > 0))
            if probes.isEmpty():
                break
            hits = working.store(
                vectors.merge_hits(
                    hits.unionByName(vectors.probe_cells(probes, indexed, k)), k
                )
            )
        return store(vectors.explode_ranked_hits(hits))


def _build_pivot_index(
    corpus: DataFrame, space: Space, working: WorkingTables
) -> tuple[DataFrame, Annuli]:
    """Return the corpus with each row's annulus in ``cells``, along with the annulus metadata."""
    num_pivots = min(math.ceil(math.sqrt(space.rows) / 4), vectors.MAX_CELLS // RINGS)
    pivots = _select_pivots(space.sample(corpus), num_pivots)

    def find_nearest_pivot(embeddings: pa.ListArray) -> Columns:
        distances = _distances(space.lift_rows(to_matrix(embeddings)), pivots)
        return {"pivot": distances.argmin(axis=1), "distance": distances.min(axis=1)}

    key = make_arrow_udf(find_nearest_pivot, "pivot int, distance double")(
        F.col("embedding")
    ).alias("key")
    ring = F.col("pivot") * RINGS + F.least(
        F.floor(F.col("distance") / 2 * RINGS), F.lit(RINGS - 1)
    ).cast("int")
    keyed = working.store(
        corpus.select("*", key)
        .select("vec_id", "embedding", "key.*")
        .withColumn("ring", ring)
    )

    # There are at most MAX_CELLS rings, regardless of corpus size.
    rings = keyed.groupBy("pivot", "ring").agg(
        F.count("*").alias("rows"),
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("pivot").orderBy("ring")
    ) - F.col("rows")
    rings = rings.withColumn("annulus", F.floor(preceding_rows / ANNULUS_ROWS))
    rings = working.store(
        rings.withColumn(
            "cell", F.min("ring").over(Window.partitionBy("pivot", "annulus"))
        )
    )
    cell_bounds = (
        rings.groupBy("cell", "pivot")
        .agg(F.min("inner"), F.max("outer"))
        .toArrow()
        .sort_by("cell")
    )

    indexed = keyed.join(
        F.broadcast(rings.select("ring", F.array("cell").alias("cells"))), "ring"
    )
    return indexed, Annuli(pivots, *(column.to_numpy() for column in cell_bounds))


def _select_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Return the sample's centroids after a few k-means iterations. Pivot quality affects pruning, not correctness."""
    pivots = sample[:count].copy()
    for _ in range(_PIVOT_REFINEMENTS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _find_remaining_cells(
    embeddings: pa.ListArray,
    floors: pa.Array,
    annuli: Broadcast,
    space: Space,
    places: slice,
) -> Columns:
    """Return the cells each query still needs to probe within slice ``places`` of its probe order.

    ``floors`` holds each query's k-th best score so far.
    """
    queries = to_matrix(embeddings)
    cells = []
    for point, norm, kth_score in zip(
        space.lift_queries(queries), np.linalg.norm(queries, axis=1), floors.to_pylist()
    ):
        # If all scores are 0, ranking depends only on ids, so no cell can be pruned.
        is_bounded = kth_score is not None and norm * space.norm > 0
        radius = (
            math.sqrt(max(2 - 2 * kth_score / (norm * space.norm), 0))
            if is_bounded
            else math.inf
        )
        cells.append(annuli.value.within(point, radius, places))
    return {"cells": cells}
