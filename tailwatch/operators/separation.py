"""Close-encounter detection and spatial clustering of aircraft within a snapshot."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    Vector,
    cosine_to_km,
    position_vector,
    km_to_chord_bound,
)
from tailwatch.functions.times import CONTACT_GAP_S
from tailwatch.kernels.chaining import chain_tiles
from tailwatch.operators.graphs import connected_components
from tailwatch.operators.joins import semi_join_lookup, join_lookup, measure
from tailwatch.operators.proximity import (
    NeighbourSearch,
    cube_id,
    is_within,
    with_cubes_near,
)
from tailwatch.operators.sequences import sessionize
from tailwatch.runtime import materialize, store

SNAPSHOT = ["batch_time"]
NODE = ["batch_time", "node"]
LINK = ["batch_time", "origin", "destination"]
TILE = ["tile", "batch_time"]
GROUPS = "batch_time long, icao24 string, home boolean, cluster string, aircraft long, piece long, border long"

# Tile side length, in multiples of the neighbour radius. At this size about 5% of aircraft lie in an overlap.
TILE_SIDE = 64
ROWS_PER_TILE = 50_000
MAX_CHEAP_COMPARISONS = 2500


def close_encounters(
    flights: DataFrame, km: int = 5, vertical_ft: int = 1000, floor_ft: int = 18000
) -> DataFrame:
    """Find pairs of aircraft at or above ``floor_ft`` that are within ``km`` and less than ``vertical_ft`` apart."""
    en_route = flights.filter(
        ~F.col("on_ground") & (F.col("altitude_ft") >= floor_ft)
    ).select("batch_time", "altitude_ft", "icao24", *position_vector().aliased())
    a, b = F.col("a"), F.col("b")
    altitude_diff = b["altitude_ft"] - a["altitude_ft"]
    is_ordered = (altitude_diff > 0) | (
        (altitude_diff == 0) & (a["icao24"] < b["icao24"])
    )
    return (
        NeighbourSearch(
            en_route,
            SNAPSHOT,
            km_to_chord_bound(km),
            height=F.col("altitude_ft") / vertical_ft,
        )
        .candidates()
        .filter(
            is_ordered
            & (altitude_diff < vertical_ft)
            & is_within(Vector.within(a), Vector.within(b), km)
        )
        .select(
            "batch_time",
            F.least(a["icao24"], b["icao24"]).alias("icao24_a"),
            F.greatest(a["icao24"], b["icao24"]).alias("icao24_b"),
            cosine_to_km(Vector.within(a).dot(Vector.within(b))).alias("distance_km"),
            altitude_diff.alias("vertical_ft"),
        )
    )


def build_encounter_episodes(
    encounters: DataFrame, max_gap_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Sessionize each pair's encounters, splitting on gaps over ``max_gap_s``, and report each closest approach."""
    closest = F.struct(
        "distance_km", "vertical_ft", F.col("batch_time").alias("closest_time")
    )
    pair_key = ["icao24_a", "icao24_b"]
    episodes = sessionize(
        encounters, pair_key, F.lit(True), max_gap_s, {"closest": (F.min, closest)}
    )
    return episodes.select(
        *pair_key,
        "start_time",
        "end_time",
        F.col("reports").alias("snapshots"),
        "closest.*",
    )


def traffic_clusters(raw: DataFrame, km: int = 5) -> DataFrame:
    """Return the members of single-linkage clusters of airborne aircraft, linking those at most ``km`` apart.

    Each snapshot is partitioned into tiles that overlap just enough for any two neighbours to share one. Each tile is
    clustered within a task, so pairs are never shuffled; only clusters that extend into an overlap are merged later.
    """
    tile_clusters = store(_cluster_within_tiles(raw, km))
    edges = (
        tile_clusters.filter(F.col("border").isNotNull())
        .select("batch_time", "piece", "border")
        .toDF(*LINK)
    )
    fragments = tile_clusters.filter(
        F.col("home") & F.col("piece").isNotNull()
    ).withColumnRenamed("piece", "node")
    members = store(
        join_lookup(
            fragments.select(*NODE, "icao24"),
            connected_components(edges, SNAPSHOT),
            NODE,
            "left",
        ).select(
            "batch_time", "icao24", F.coalesce("component", "node").alias("component")
        )
    )
    cluster_key = ["batch_time", "component"]
    columns = ["batch_time", "icao24", "cluster", "aircraft"]
    clusters = members.groupBy(cluster_key).agg(
        F.min("icao24").alias("cluster"), F.count("*").alias("aircraft")
    )
    merged = join_lookup(
        members, store(clusters.filter(F.col("aircraft") > 1)), cluster_key
    )
    return (
        tile_clusters.filter(F.col("piece").isNull())
        .select(columns)
        .union(merged.select(columns))
    )


def _cluster_within_tiles(raw: DataFrame, km: int) -> DataFrame:
    """Cluster each tile, in the output format of :func:`chain_tiles`. ``home`` marks an aircraft's primary tile.

    A finer grid uses cubes small enough that all aircraft in a cube are neighbours. Tiles with over ``ROWS_PER_TILE``
    rows are clustered by joins on these cubes, so a hotspot of any size collapses to a single node.
    """
    point = Vector.named()
    side = km_to_chord_bound(km) * 0.99 / math.sqrt(3)
    tile_side = TILE_SIDE * km_to_chord_bound(km)
    overlap = km_to_chord_bound(km) / 2

    def with_grid_columns(rows: DataFrame) -> DataFrame:
        low_tile, high_tile = (
            cube_id(Vector(*(x + offset for x in point)), tile_side)
            for offset in (-overlap, overlap)
        )
        is_primary_tile = F.col("tile") == cube_id(point, tile_side)
        points = rows.select(*TILE, "icao24", *position_vector().aliased())
        return points.withColumns(
            {
                "node": cube_id(point, side),
                "home": is_primary_tile,
                "shared": low_tile != high_tile,
            }
        )

    columns = ["batch_time", "icao24", "latitude", "longitude"]
    is_finite = (F.abs("latitude") < math.inf) & (F.abs("longitude") < math.inf)
    airborne = raw.filter(
        ~F.col("on_ground") & F.col("batch_time").isNotNull() & is_finite
    )
    tiled = with_cubes_near(
        airborne.select(*columns, *position_vector().aliased()),
        "tile",
        point,
        tile_side,
        overlap,
    )
    tiled = tiled.select("tile", *columns)

    def cluster_partitions(rows: DataFrame) -> DataFrame:
        ordered = rows.repartition(*TILE).sortWithinPartitions(
            *TILE, F.asc_nulls_last("icao24")
        )
        return with_grid_columns(ordered).mapInArrow(
            partial(chain_tiles, side=side, km=km, radius_km=EARTH_RADIUS_KM), GROUPS
        )

    hot_tiles = store(
        tiled.groupBy(TILE).count().filter(F.col("count") > ROWS_PER_TILE).select(TILE)
    )
    if not (hot_tiles_bytes := measure(hot_tiles)):
        return cluster_partitions(tiled)
    dense, sparse = (
        join_lookup(tiled, hot_tiles, TILE, how, hot_tiles_bytes)
        for how in ("left_semi", "left_anti")
    )
    points = with_grid_columns(store(dense))
    labels = _find_cube_components(
        points, store(_find_candidate_cube_pairs(points, side, km)), km
    )
    fragment_id = F.coalesce("component", "node")
    border_node = F.when(
        F.col("shared") & (F.col("node") != fragment_id), F.col("node")
    )
    fragments = join_lookup(points, labels, NODE, "left").select(
        "batch_time",
        "icao24",
        "home",
        fragment_id.alias("piece"),
        border_node.alias("border"),
    )
    return cluster_partitions(sparse).unionByName(fragments, allowMissingColumns=True)


def _bounding_box(cube: str) -> tuple[Vector, Vector]:
    return Vector.named(f"{cube}.low_"), Vector.named(f"{cube}.high_")


def _boxes_within(
    a: tuple[Vector, Vector], b: tuple[Vector, Vector], km: int
) -> Column:
    """Check whether two bounding boxes, each given as (min corner, max corner), are within ``km`` of each other."""
    gaps = [
        F.greatest(low_a - high_b, low_b - high_a, F.lit(0.0))
        for low_a, high_a, low_b, high_b in zip(*a, *b)
    ]
    return sum(gap * gap for gap in gaps) <= km_to_chord_bound(km) ** 2


def _find_candidate_cube_pairs(points: DataFrame, side: float, km: int) -> DataFrame:
    """Find cube pairs whose aircraft bounding boxes are within ``km``, with self-pairs for multi-aircraft cubes.

    A pair is ``proven`` to contain neighbours if the aircraft sampled from each cube are within ``km`` of each other.
    """
    cubes = store(
        points.groupBy(NODE).agg(
            F.count("*").alias("members"),
            *(
                F.min_by(axis, F.xxhash64(*AXES)).alias(f"sample_{axis}")
                for axis in AXES
            ),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
    )
    centres = Vector(
        *((F.floor(axis / side) + 0.5) * side for axis in Vector.named("sample_"))
    )
    a, b = F.col("a"), F.col("b")
    is_ordered = (a["node"] < b["node"]) | (
        (a["node"] == b["node"]) & (a["members"] > 1)
    )
    samples_in_range = is_within(
        Vector.named("a.sample_"), Vector.named("b.sample_"), km
    )
    return (
        # Neighbours are at most two cubes apart along each axis.
        NeighbourSearch(cubes.select("*", *centres.aliased()), SNAPSHOT, 2.1 * side)
        .candidates()
        .filter(is_ordered & _boxes_within(_bounding_box("a"), _bounding_box("b"), km))
        .select(
            "*",
            a["node"].alias("origin"),
            b["node"].alias("destination"),
            samples_in_range.alias("proven"),
        )
    )


def _find_cube_components(points: DataFrame, pairs: DataFrame, km: int) -> DataFrame:
    """Find connected components of cubes with cheap checks first; verify expensive pairs only if still disconnected."""
    is_cheap = F.col("a.members") <= MAX_CHEAP_COMPARISONS / F.col("b.members")
    unverified = pairs.filter(~F.col("proven"))
    edges = (
        pairs.filter("proven")
        .select(LINK)
        .unionByName(_verify_cube_pairs(points, unverified.filter(is_cheap), km))
    )
    labels = connected_components(edges, SNAPSHOT)

    expensive = unverified.filter(~is_cheap)
    if expensive.isEmpty():
        return labels
    for end in ("origin", "destination"):
        expensive = expensive.join(
            labels.toDF("batch_time", end, f"{end}_label"), ["batch_time", end], "left"
        )
    disconnected = store(
        expensive.filter(
            F.coalesce(F.col("origin_label") != F.col("destination_label"), F.lit(True))
        )
    )
    if disconnected.isEmpty():
        return labels
    return connected_components(
        labels.toDF(*LINK).unionByName(_verify_cube_pairs(points, disconnected, km)),
        SNAPSHOT,
    )


def _verify_cube_pairs(points: DataFrame, pairs: DataFrame, km: int) -> DataFrame:
    """Return cube pairs that contain neighbours, by semi-joining the points near the other cube's bounding box."""
    point = Vector.named()

    def find_candidate_points(end: str, other: str) -> DataFrame:
        endpoints = pairs.select(*LINK, F.col(end).alias("node"), other)
        members = join_lookup(points.select(*NODE, *AXES), endpoints, NODE)
        return (
            members.filter(_boxes_within((point, point), _bounding_box(other), km))
            .select(*LINK, *AXES)
            .distinct()
        )

    candidates = find_candidate_points("destination", "a").select(
        *LINK, *point.aliased("partner_")
    )
    in_range = is_within(point, Vector.named("partner_"), km)
    return semi_join_lookup(
        find_candidate_points("origin", "b"), materialize(candidates), LINK, in_range
    ).select(LINK)
