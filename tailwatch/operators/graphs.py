"""Iterative graph algorithms on edge tables with the columns ``origin`` and ``destination``.

All run to convergence with no depth limit, and truncate lineage by checkpointing to the shared directory.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.operators.joins import join_lookup, measure
from tailwatch.runtime import WorkingTables, materialize, store

RANK_ITERATIONS_PER_CHECKPOINT = 6

# Stop extrapolating after this many checkpoints; plain iteration is guaranteed to converge.
EXTRAPOLATIONS = 8

# A node's rank mass in the current iteration and the previous three.
_MASS_COLUMNS = ["mass_0", "mass_1", "mass_2", "mass_3"]


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node``, including those with only self-loops, with a representative node as its ``component``.

    Each iteration merges every node into the node within two hops that has the lowest hash, using a new seed.
    This contracts a star in one iteration and shrinks even a long path by a constant fraction, so the iteration
    count is logarithmic (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
    contractions", 2018). ``group_keys`` columns identify independent graphs, which are processed together.
    """
    group_keys = list(group_keys)
    both_directions = F.array(
        F.struct(F.col("origin").alias("node"), F.col("destination").alias("other")),
        F.struct(F.col("destination").alias("node"), F.col("origin").alias("other")),
    )
    with WorkingTables() as tables:
        adjacency = tables.store(
            edges.select(*group_keys, F.inline(both_directions)).distinct()
        )
        mappings = []
        # A mapping has one row per node and every node has an edge, so the edge table's size bounds the mapping's.
        while (edge_bytes := measure(adjacency)) or not mappings:
            mapping = tables.store(
                _find_merge_targets(
                    adjacency, group_keys, len(mappings), 2 * edge_bytes
                )
            )
            previous, adjacency = adjacency, tables.store(
                _contract_edges(adjacency, mapping, group_keys, edge_bytes)
            )
            tables.release(previous)
            mappings.append((mapping, edge_bytes))

        labels, _ = mappings.pop()
        for mapping, mapping_bytes in reversed(mappings):
            final_labels = labels.select(
                *group_keys,
                F.col("node").alias("component"),
                F.col("component").alias("final"),
            )
            labels = join_lookup(
                mapping, final_labels, [*group_keys, "component"], "left", mapping_bytes
            ).select(
                *group_keys, "node", F.coalesce("final", "component").alias("component")
            )
        return store(labels)


def _find_merge_targets(
    adjacency: DataFrame, group_keys: list[str], seed: int, rank_bytes: int
) -> DataFrame:
    """Set each ``node``'s ``component`` to the node within two hops that has the lowest hash."""
    node_rank, neighbor_rank = (
        F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("id"))
        for col in ("node", "other")
    )
    one_hop_min = adjacency.groupBy(*group_keys, "node").agg(
        F.least(node_rank, F.min(neighbor_rank)).alias("first")
    )
    return (
        join_lookup(
            adjacency, one_hop_min, [*group_keys, "node"], lookup_bytes=rank_bytes
        )
        .groupBy(*group_keys, F.col("other").alias("node"))
        .agg(F.min("first")["id"].alias("component"))
    )


def _contract_edges(
    adjacency: DataFrame, mapping: DataFrame, group_keys: list[str], mapping_bytes: int
) -> DataFrame:
    """Return the contracted edges without self-loops. Each of two passes relabels one endpoint and reverses the edge."""
    for _ in range(2):
        relabeled = join_lookup(
            adjacency, mapping, [*group_keys, "node"], lookup_bytes=mapping_bytes
        )
        adjacency = relabeled.select(
            *group_keys, F.col("other").alias("node"), F.col("component").alias("other")
        )
    return adjacency.filter(F.col("node") != F.col("other")).distinct()


def shortest_path_costs(
    sources: DataFrame, edges: DataFrame, destination_cost: Column
) -> DataFrame:
    """Compute the minimum ``cost`` of each ``node`` reachable from ``sources``, which must have both columns.

    ``destination_cost`` computes the cost at an edge's destination from the edge's columns and the ``cost`` at
    its origin, or null if the edge cannot be traversed. Only nodes whose cost just improved are expanded, and
    the edges are not shuffled as long as this frontier is small enough to broadcast.
    """
    best_costs = materialize(sources.select("node", "cost", F.lit(True).alias("fell")))
    while frontier_bytes := measure(
        frontier := best_costs.filter("fell").select(
            F.col("node").alias("origin"), "cost"
        )
    ):
        candidates = join_lookup(
            edges, frontier, ["origin"], lookup_bytes=frontier_bytes
        ).select(
            F.col("destination").alias("node"),
            destination_cost.alias("cost"),
            F.lit(True).alias("fell"),
        )
        # The existing row sorts first on ties, so an equal cost does not count as an improvement.
        best_costs = materialize(
            best_costs.withColumn("fell", F.lit(False))
            .unionByName(candidates.filter(F.col("cost").isNotNull()))
            .groupBy("node")
            .agg(F.min(F.struct("cost", "fell")).alias("best"))
            .select("node", "best.*")
        )
    return best_costs.drop("fell")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from edges with a ``weight``, to a relative ``tolerance``.

    The scores are proportional to the solution of mass = 1 + damping × inflow, which needs no global
    sum for dangling nodes. If the next iteration changes each mass by between ``low`` and ``high``, each mass
    is between 1 - high and 1 - low times its converged value. This bounds the error of every score.
    """
    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("total"))
    transitions = edges.join(out_weights, "origin").select(
        "origin",
        "destination",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    nodes = edges.select(
        F.explode(F.array("origin", "destination")).alias("origin")
    ).distinct()
    # A self-loop with a null share carries each node's mass history forward, so an iteration reads the masses once.
    transitions = materialize(
        transitions.unionByName(
            nodes.withColumn("destination", F.col("origin")), allowMissingColumns=True
        )
    )
    masses = transitions.filter(F.col("share").isNull()).select(
        "origin", *(F.lit(1.0).alias(name) for name in _MASS_COLUMNS)
    )
    mass_bytes = measure(masses)

    current_col, previous_col = _MASS_COLUMNS[:2]
    updates = [
        (1 + F.coalesce(F.sum(F.col(current_col) * F.col("share")), F.lit(0.0))).alias(
            current_col
        )
    ]
    updates += [
        F.max(F.when(F.col("share").isNull(), F.col(new))).alias(old)
        for new, old in itertools.pairwise(_MASS_COLUMNS)
    ]
    deltas = [F.col(new) - F.col(old) for new, old in itertools.pairwise(_MASS_COLUMNS)]
    inner_products = F.array(
        *(F.array(*(F.sum(a * b) for b in deltas)) for a in deltas)
    )

    for checkpoint in itertools.count():
        for _ in range(RANK_ITERATIONS_PER_CHECKPOINT):
            contributions = join_lookup(
                transitions, masses, ["origin"], lookup_bytes=mass_bytes
            )
            masses = contributions.groupBy(F.col("destination").alias("origin")).agg(
                *updates
            )
        masses = materialize(masses)
        low, high, total, gram = masses.agg(
            F.min(deltas[0]), F.max(deltas[0]), F.sum(previous_col), inner_products
        ).first()
        if total is None or (high < 1 and (1 - low) / (1 - high) <= 1 + tolerance):
            return masses.select(
                F.col("origin").alias("node"),
                (F.col(previous_col) / (total or 1)).alias("score"),
            )
        if checkpoint < EXTRAPOLATIONS:
            masses = masses.withColumn(current_col, _extrapolate_masses(np.array(gram)))


def _extrapolate_masses(gram: np.ndarray) -> Column:
    """Combine recent masses to minimize the residual (reduced rank extrapolation), halving the iteration count."""
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-12 * np.eye(len(gram)), np.ones(len(gram))
    )
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(_MASS_COLUMNS, weights / weights.sum())
    )
