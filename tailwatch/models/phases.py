"""Flight phase clustering using k-means on altitude, speed and vertical rate.

Clusters are initialized from fixed altitude bands instead of random seeds, which MLlib's k-means does not
support. This makes the result deterministic and guarantees a fit no worse than the initial bands.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tailwatch.runtime import materialize
from tailwatch.schemas import STATE_KEY

MEASURES = ["baro_altitude", "velocity", "vertical_rate"]
INITIAL_SPLITS_M = (1000, 3000, 6000, 9000)
CELL_SIZE_STDDEVS = 0.1

Centroids = dict[int, list[float]]


def cluster_flight_phases(
    raw_df: DataFrame,
    splits_m: Sequence[float] = INITIAL_SPLITS_M,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign a ``phase``, numbered by ascending mean altitude, to each report that has all three measures.

    ``tolerance`` is the maximum fraction of reports that may be closer to another phase's centroid than their own.
    Most iterations run on reports pre-aggregated into grid cells, so the full history is scanned only a few times.
    """
    complete_df = raw_df.dropna(subset=MEASURES)
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in MEASURES
    ]
    means, stddevs = complete_df.agg(
        F.array(*map(F.avg, MEASURES)), F.array(*stddev_exprs)
    ).first()
    points_df = complete_df.select(
        *STATE_KEY,
        sum((F.col("baro_altitude") >= split).cast("int") for split in splits_m).alias(
            "band"
        ),
        F.lit(1).alias("weight"),
        *(
            ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
            for name, mean, stddev in zip(MEASURES, means, stddevs)
        ),
    )
    if means[0] is None:
        return points_df.select(*STATE_KEY, F.col("band").alias("phase"))

    cell_keys = [
        F.floor(F.col(name) / CELL_SIZE_STDDEVS).alias(f"cell_{name}")
        for name in MEASURES
    ]
    cell_means = [F.avg(name).alias(name) for name in MEASURES]
    cells_df = points_df.groupBy("band", *cell_keys).agg(
        F.count("*").alias("weight"), *cell_means
    )
    num_clusters = len(splits_m) + 1
    _, coarse_centroids = _run_kmeans(
        materialize(cells_df), F.col("band"), num_clusters, tolerance / 2
    )
    assignment, centroids = _run_kmeans(
        points_df, _nearest_centroid(coarse_centroids)["id"], num_clusters, tolerance
    )

    ids_by_altitude = F.lit(sorted(centroids, key=centroids.get))
    return points_df.select(
        *STATE_KEY,
        (F.array_position(ids_by_altitude, assignment) - 1).cast("int").alias("phase"),
    )


def _run_kmeans(
    points_df: DataFrame, assignment: Column, num_clusters: int, tolerance: float
) -> tuple[Column, Centroids]:
    """Run Lloyd's algorithm from an initial ``assignment`` and return the final assignment and its centroids."""
    weighted_sums = [F.sum(F.col(name) * F.col("weight")) for name in MEASURES]
    agg_exprs = F.sum("weight").alias("weight"), F.array(*weighted_sums).alias("sums")
    means = _compute_centroids(
        points_df.groupBy(assignment.alias("id")).agg(*agg_exprs).collect()
    )
    while True:
        centroids = _reseed_empty_clusters(points_df, means, num_clusters)
        new_assignment = _nearest_centroid(centroids)["id"]
        transitions = (
            points_df.groupBy(
                assignment.alias("earlier_id"), new_assignment.alias("id")
            )
            .agg(*agg_exprs)
            .collect()
        )
        reassigned_weight = sum(
            row.weight for row in transitions if row.id != row.earlier_id
        )
        if centroids == means and reassigned_weight <= tolerance * sum(
            row.weight for row in transitions
        ):
            return assignment, means
        assignment = new_assignment
        means = _compute_centroids(transitions)


def _compute_centroids(partial_sums: Sequence[Row]) -> Centroids:
    def compute_mean(rows: list[Row]) -> list[float]:
        return (
            np.sum([row.sums for row in rows], axis=0) / sum(row.weight for row in rows)
        ).tolist()

    return {
        cluster_id: compute_mean([row for row in partial_sums if row.id == cluster_id])
        for cluster_id in {row.id for row in partial_sums}
    }


def _reseed_empty_clusters(
    points_df: DataFrame, means: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid.

    Stops early once every point coincides with a centroid.
    """
    centroids = dict(means)
    for cluster_id in sorted(set(range(num_clusters)) - set(means)):
        distance, *point = points_df.agg(
            F.max(F.struct(_nearest_centroid(centroids)["distance"], *MEASURES))
        ).first()[0]
        if distance < 1e-20:
            break
        centroids[cluster_id] = point
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``id``."""

    def build_distance_sql(cluster_id: int) -> str:
        squared_distance = " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(MEASURES, centroids[cluster_id])
        )
        return f"struct({squared_distance} AS distance, {cluster_id} AS id)"

    return F.expr(f"array_min(array({', '.join(map(build_distance_sql, centroids))}))")
