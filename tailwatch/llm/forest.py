"""Approximate nearest-neighbour search by inner product, using a forest of random-projection trees.

The trees are built from a bounded sample and broadcast, and every row is assigned to one leaf per tree. A query
traverses all trees with a single priority queue, nearest leaves first, and the rows in the probed leaves are
ranked exactly. The number of leaves to probe depends on the data, so it is tuned against a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.llm import vectors
from tailwatch.llm.tasks import Columns, to_list_array
from tailwatch.llm.vectors import Space, to_matrix
from tailwatch.runtime import WorkingTables, store

# Number of queries also run by brute force, to measure recall as a function of the number of leaves probed.
RECALL_SAMPLE_QUERIES = 256

_MIN_SAMPLES_PER_LEAF = 8


@dataclass(frozen=True)
class Forest:
    """Complete binary trees. Node ``n`` has children ``2n`` (below its hyperplane) and ``2n + 1`` (above it)."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Build a forest, splitting each node at the median projection onto the line through two random members."""
        rng = np.random.default_rng(seed)
        normals = rng.normal(size=(trees, 2**depth, sample.shape[1]))
        offsets = np.zeros((trees, 2**depth))
        for tree in range(trees):
            points_by_node = {1: sample}
            for node in range(1, 2**depth):
                points = points_by_node.pop(node)
                normal = normals[tree, node]
                if (
                    len(points) > 1
                    and (
                        direction := np.subtract(*rng.choice(points, 2, replace=False))
                    ).any()
                ):
                    normal[:] = direction / np.abs(direction).max()
                normal /= np.linalg.norm(normal)
                projections = points @ normal
                offsets[tree, node] = np.median(projections) if len(points) else 0
                is_above = projections > offsets[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[~is_above],
                    points[is_above],
                )
        return cls(normals, offsets)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id in each tree. Leaf ids are unique across the forest."""
        trees, leaves_per_tree = self.offsets.shape
        leaves = np.empty((len(points), trees), np.int32)
        for tree in range(trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaves[:, tree] = (tree - 1) * leaves_per_tree + nodes
        return leaves

    def nearest_leaves(self, point: np.ndarray) -> Iterator[int]:
        """Yield every leaf, ordered by the sum of squared distances to the hyperplanes crossed to reach it."""
        trees, leaves_per_tree = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    self.normals[tree, node].dot(point) - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node

    def probes(
        self, point: np.ndarray, min_leaves: int, min_rows: int, leaf_sizes: np.ndarray
    ) -> list[int]:
        """Return the nearest ``min_leaves`` leaves, adding more until a single tree contributes ``min_rows`` rows."""
        trees, leaves_per_tree = self.offsets.shape
        leaves, rows_per_tree = [], [0] * trees
        for leaf in self.nearest_leaves(point):
            leaves.append(leaf)
            rows_per_tree[leaf // leaves_per_tree] += leaf_sizes[leaf]
            if len(leaves) >= min_leaves and max(rows_per_tree) >= min_rows:
                break
        return leaves


def approximate_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, or all candidates if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; rows with the query's own id are excluded. The result has
    ``query_id``, ``rank``, ``vec_id`` and the exact ``score``, with ties broken by ascending id. The number of
    leaves to probe is tuned on up to ``RECALL_SAMPLE_QUERIES`` queries to reach ``recall`` against brute force,
    and ``measured_recall`` is the recall achieved on that sample.

    Vectors are dropped if they are null or zero, differ from the corpus's most common dimension, or have a null
    id or a null or non-finite component. Rows are deduplicated by id, and other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1 or not 0 < trees <= vectors.MAX_CELLS:
        raise ValueError(
            "k and trees must be positive, and recall above 0 and at most 1"
        )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    with WorkingTables() as tables:
        corpus = tables.store(vectors.filter_valid_vectors(corpus).filter(is_nonzero))
        space = Space.of(corpus)
        corpus = space.members(corpus)
        queries = tables.store(
            space.members(vectors.filter_valid_vectors(queries).filter(is_nonzero))
        )
        query_sample = (
            queries.orderBy(F.xxhash64("vec_id"))
            .limit(RECALL_SAMPLE_QUERIES)
            .toArrow()
            .combine_chunks()
        )
        if not space.rows or not len(query_sample):
            return vectors.explode_ranked_hits(vectors.empty_hits(corpus)).withColumn(
                "measured_recall", F.lit(1.0)
            )

        corpus_sample = space.sample(corpus)
        n_leaves = min(
            math.sqrt(space.rows) / 2,
            len(corpus_sample) / _MIN_SAMPLES_PER_LEAF,
            vectors.MAX_CELLS / trees,
        )
        forest = Forest.grow(
            corpus_sample, trees, int(math.log2(max(n_leaves, 1))), seed
        )
        forest_bc = corpus.sparkSession.sparkContext.broadcast(forest)

        def assign_leaves(embeddings: pa.ListArray) -> Columns:
            cells = forest_bc.value.leaves_of(space.lift_rows(to_matrix(embeddings)))
            return {
                "cells": to_list_array(
                    cells.ravel(), np.arange(len(embeddings) + 1) * trees
                )
            }

        indexed_df = tables.store(space.with_cells(corpus, assign_leaves))
        leaf_sizes = np.zeros(forest.offsets.size, np.int64)
        for leaf, count in (
            indexed_df.select(F.explode("cells")).groupBy("col").count().collect()
        ):
            leaf_sizes[leaf] = count
        min_leaves, measured_recall = _tune_leaf_count(
            forest, space, query_sample.to_batches()[0], indexed_df, k, recall
        )

        def select_probes(embeddings: pa.ListArray) -> Columns:
            points = space.lift_queries(to_matrix(embeddings))
            return {
                "cells": [
                    forest_bc.value.probes(point, min_leaves, k + 1, leaf_sizes)
                    for point in points
                ]
            }

        hits = vectors.probe_cells(
            tables.store(space.with_cells(queries, select_probes)), indexed_df, k
        )
        return store(
            vectors.explode_ranked_hits(vectors.merge_hits(hits, k)).withColumn(
                "measured_recall", F.lit(measured_recall)
            )
        )


def _tune_leaf_count(
    forest: Forest,
    space: Space,
    query_sample: pa.RecordBatch,
    indexed_df: DataFrame,
    k: int,
    recall: float,
) -> tuple[int, float]:
    """Return the minimum leaf count that reaches ``recall`` on the sampled queries, and the recall achieved."""
    ground_truth_df = vectors.explode_ranked_hits(
        vectors.brute_force_search(query_sample, indexed_df, k)
    )
    neighbour_leaves: dict[int, list[list[int]]] = {}
    for query_id, cells in (
        indexed_df.join(F.broadcast(ground_truth_df), "vec_id")
        .select("query_id", "cells")
        .collect()
    ):
        neighbour_leaves.setdefault(query_id, []).append(cells)

    probe_counts = []
    for query_id, point in zip(
        query_sample["vec_id"].to_pylist(),
        space.lift_queries(to_matrix(query_sample["embedding"])),
    ):
        missing, leaves = neighbour_leaves.get(query_id, []), enumerate(
            forest.nearest_leaves(point), 1
        )
        while missing:
            n_probed, leaf = next(leaves)
            probe_counts += [n_probed for cells in missing if leaf in cells]
            missing = [cells for cells in missing if leaf not in cells]
    if not probe_counts:
        return 1, 1.0
    min_leaves = sorted(probe_counts)[math.ceil(recall * len(probe_counts)) - 1]
    return min_leaves, float(np.mean(np.array(probe_counts) <= min_leaves))
