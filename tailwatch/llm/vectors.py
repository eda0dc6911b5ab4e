"""Helpers shared by both vector searches: input validation and exact scoring of the cells a query probes.

An index assigns each row to some *cells* and selects the cells each query probes. A cell's queries and rows are
then compared in tiles of bounded size, so even a cell that holds a third of all rows does not cause task skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.llm.inputs import deduplicate_by_key
from tailwatch.llm.tasks import (
    Columns,
    make_arrow_udf,
    flatten_list_array,
    to_list_array,
    map_batches,
    map_groups,
)
from tailwatch.llm.tiles import explode_tile_ids

# Approximate number of queries, and of candidate rows, per tile.
TILE_ROWS = 1024

# Limits on the rows and vector components (16 MB) in an index's training sample, and on its number of cells.
SAMPLE_ROWS = 2**15
SAMPLE_VALUES = 2**21
MAX_CELLS = 2**17

_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping rows with a null id, vector or component.

    Empty vectors and those with a non-finite component are also dropped. Rows are deduplicated by id.
    """
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return deduplicate_by_key(
        df.filter(is_finite & (F.size("embedding") > 0)), "vec_id", "embedding"
    )


@dataclass(frozen=True)
class Space:
    """A corpus's most common ``dimension``, the number of ``rows`` with that dimension, and their maximum ``norm``."""

    dimension: int
    rows: int
    norm: float

    @classmethod
    def of(cls, corpus_df: DataFrame) -> "Space":
        norm = F.sqrt(
            F.aggregate(
                "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
            )
        )
        stats_df = corpus_df.groupBy(F.size("embedding").alias("dimension")).agg(
            F.count("*").alias("rows"), F.max(norm)
        )
        return cls(
            *stats_df.orderBy(F.desc("rows"), "dimension").first() or (1, 0, 0.0)
        )

    def members(self, vectors_df: DataFrame) -> DataFrame:
        """Filter to vectors of this dimension, since the inner product with the corpus is undefined for others."""
        return vectors_df.filter(F.size("embedding") == self.dimension)

    def with_cells(
        self, vectors_df: DataFrame, assign_cells: Callable[..., Columns], *args: Column
    ) -> DataFrame:
        """Add a ``cells`` column using ``assign_cells``. Chunks are small because a vector may get very many cells."""
        cells_udf = make_arrow_udf(
            assign_cells, "cells array<int>", chunk_size=256 * self.dimension
        )
        return vectors_df.withColumn(
            "cells", cells_udf(F.col("embedding"), *args)["cells"]
        )

    def sample(self, corpus_df: DataFrame) -> np.ndarray:
        """Sample the rows with the smallest id hashes, up to the sample limits, and apply :meth:`lift_rows`."""
        sample_size = min(max(SAMPLE_VALUES // self.dimension, 1), SAMPLE_ROWS)
        uniform_hash = F.xxhash64("vec_id") / 2.0**64 + 0.5
        sample_df = (
            corpus_df.filter(uniform_hash <= 2 * (sample_size + 32) / self.rows)
            .orderBy(uniform_hash, "vec_id")
            .limit(sample_size)
        )
        return self.lift_rows(
            to_matrix(sample_df.toArrow()["embedding"].combine_chunks())
        )

    def lift_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors to unit vectors with one extra component, so a larger inner product means a smaller distance.

        This is the reduction of Bachrach et al., "Speeding up the Xbox recommender system", 2014.
        """
        scaled = vectors / (self.norm or 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    @staticmethod
    def lift_queries(queries: np.ndarray) -> np.ndarray:
        """Normalize and zero-pad queries to match :meth:`lift_rows`. A zero query stays zero."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.column_stack(
            [queries / np.where(norms, norms, 1), np.zeros(len(queries))]
        )


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def probe_cells(queries_df: DataFrame, indexed_df: DataFrame, k: int) -> DataFrame:
    """Return a top-``k`` hit list per query and tile, excluding the row with the query's own id.

    Both inputs must be materialized and have ``vec_id``, ``embedding`` and a ``cells`` array.
    """
    exploded_dfs = [
        df.select("vec_id", "embedding", F.explode("cells").alias("cell"))
        for df in (queries_df, indexed_df)
    ]
    assignments_df = (
        exploded_dfs[0]
        .withColumn("asks", F.lit(True))
        .unionByName(exploded_dfs[1].withColumn("asks", F.lit(False)))
    )
    bucket_counts_df = assignments_df.groupBy("cell").agg(
        F.ceil(F.count_if("asks") / TILE_ROWS).alias("asking"),
        F.ceil(F.count_if(~F.col("asks")) / TILE_ROWS).alias("answering"),
    )
    # The bucket counts have at most MAX_CELLS rows, so they are safe to broadcast.
    assignments_df = assignments_df.join(
        F.broadcast(
            bucket_counts_df.filter((F.col("asking") > 0) & (F.col("answering") > 0))
        ),
        "cell",
    )
    tile = explode_tile_ids(
        F.col("vec_id"), F.col("asks"), F.col("asking"), F.col("answering")
    ).alias("tile")
    assignments_df = assignments_df.select("cell", tile, "asks", "vec_id", "embedding")
    return map_groups(
        assignments_df,
        ["cell", "tile"],
        partial(_score_tile, k=k),
        hits_schema(indexed_df),
    )


def brute_force_search(
    queries: pa.RecordBatch, corpus_df: DataFrame, k: int
) -> DataFrame:
    """Compute exact top-``k`` hit lists for a tile-sized batch of queries by scanning the whole corpus."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_hits = []
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                top_hits = [
                    _top_k_hits(
                        _joined(
                            [
                                *top_hits,
                                _exact_hits(
                                    queries, batch[start : start + TILE_ROWS], k
                                ),
                            ]
                        ),
                        k,
                    )
                ]
        yield from map(_to_hit_lists, top_hits)

    return merge_hits(
        map_batches(
            corpus_df.select("vec_id", "embedding"),
            scan_partition,
            hits_schema(corpus_df),
        ),
        k,
    )


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge hit lists into the top ``k`` distinct hits per query. A task holds one batch of lists at a time."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = []
        for batch in filter(len, batches):
            (vec_ids, offsets), (scores, _) = flatten_list_array(
                batch["vec_ids"]
            ), flatten_list_array(batch["scores"])
            query_ids = np.repeat(batch["query_id"].to_numpy(), np.diff(offsets))
            top_hits = _top_k_hits(
                _joined([*carryover, (query_ids, vec_ids, scores)]), k
            )
            is_last_query = top_hits[0] == query_ids[-1]
            yield _to_hit_lists([column[~is_last_query] for column in top_hits])
            carryover = [[column[is_last_query] for column in top_hits]]
        yield from map(_to_hit_lists, carryover)

    return map_batches(
        hits.repartition("query_id").sortWithinPartitions("query_id"),
        merge_partition,
        hits.schema.toDDL(),
    )


def hits_schema(vectors_df: DataFrame) -> str:
    """Return the DDL schema of a query's non-empty, best-first hit list. Scores use the embedding's element type."""
    return f"query_id long, vec_ids array<long>, scores {vectors_df.schema['embedding'].dataType.simpleString()}"


def empty_hits(vectors_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the hit list schema."""
    return vectors_df.sparkSession.createDataFrame([], hits_schema(vectors_df))


def explode_ranked_hits(hits: DataFrame) -> DataFrame:
    """Explode merged hit lists into rows of ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``."""
    exploded_df = hits.select(
        "query_id", F.posexplode(F.arrays_zip("vec_ids", "scores"))
    )
    return exploded_df.selectExpr(
        "query_id", "pos + 1 as rank", "col.vec_ids as vec_id", "col.scores as score"
    )


def _score_tile(tile: pa.RecordBatch, k: int) -> Columns:
    is_query = tile["asks"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return {"query_id": [], "vec_ids": [], "scores": []}
    return _to_hit_lists(_exact_hits(tile.filter(is_query), tile.filter(~is_query), k))


def _exact_hits(queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int) -> _Hits:
    """Return each query's top ``k`` candidates, sorted by query and then by rank.

    Matrix multiplication rounds differently across tiles, which would break ties inconsistently. It is only used
    to build a shortlist, which is rescored by summing the products in component order, in the vectors' own dtype.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    left = to_matrix(queries["embedding"])
    right = to_matrix(candidates["embedding"])
    approx_scores = left.astype(float) @ right.astype(float).T
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores[~is_not_self] = -np.inf
    tolerance = (
        1e-15
        * left.shape[1]
        * np.linalg.norm(left, axis=1)
        * np.linalg.norm(right, axis=1).max()
    )
    kth = max(len(candidates) - k, 0)
    query_idx, candidate_idx = np.nonzero(
        is_not_self
        & (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    )

    scores = np.zeros(len(query_idx), left.dtype)
    for query_components, candidate_components in zip(
        np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)
    ):
        scores += query_components.take(query_idx) * candidate_components.take(
            candidate_idx
        )
    if scores.dtype.kind == "i":
        estimates = approx_scores[query_idx, candidate_idx]
        scores = np.where(
            np.abs(estimates) < 2.0**63,
            scores,
            np.sign(estimates).astype(np.int64) * (2**63 - 1),
        )
    return _top_k_hits((query_ids[query_idx], vec_ids[candidate_idx], scores), k)


def _joined(partial_hits: list[_Hits]) -> _Hits:
    return tuple(map(np.concatenate, zip(*partial_hits)))


def _top_k_hits(hits: _Hits, k: int) -> _Hits:
    order = np.lexsort((hits[1], -hits[2], hits[0]))
    query_ids = hits[0][order]
    vec_ids = hits[1][order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (query_ids[1:] != query_ids[:-1]) | (vec_ids[1:] != vec_ids[:-1])
    order, query_ids = order[is_first], query_ids[is_first]
    is_top_k = np.ones(len(order), bool)
    is_top_k[k:] = query_ids[k:] != query_ids[:-k]
    return tuple(column[order[is_top_k]] for column in hits)


def _to_hit_lists(hits: _Hits) -> Columns:
    query_ids, starts = np.unique(hits[0], return_index=True)
    offsets = np.append(starts, len(hits[0]))
    return {
        "query_id": query_ids,
        "vec_ids": to_list_array(hits[1], offsets),
        "scores": to_list_array(hits[2], offsets),
    }
