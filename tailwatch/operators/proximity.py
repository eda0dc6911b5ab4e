"""Radius searches, implemented as equi-joins on the cubes of a 3D grid enclosing the globe."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.functions.geo import (
    AXES,
    Vector,
    cosine_to_km,
    has_coordinates,
    position_vector,
    km_to_chord_bound,
)
from tailwatch.operators.joins import join_lookup, measure, salt_hot_keys, top_k_per_key
from tailwatch.runtime import materialize

FIRST_SEARCH_KM = 40
CELL_ROWS_PER_TASK = 1000

# Side length of a grid cell, as a multiple of the search radius. Larger cells replicate fewer rows across cell
# boundaries; smaller cells compare fewer pairs that are out of range.
CELL_SIDE = 5


def _numbered(x: Column, y: Column, z: Column, side: float) -> Column:
    width = 2 * math.ceil(1 / side) + 4
    return (x * width + y) * width + z


def cube_id(point: Vector, side: float) -> Column:
    """Return the ID of the grid cube that contains a unit vector."""
    return _numbered(*(F.floor(coord / side) for coord in point), side)


def with_cubes_near(
    rows: DataFrame, name: str, point: Vector, side: float, distance: float
) -> DataFrame:
    """Replicate each row to every cube within ``distance`` of its point on all axes, with the cube ID in ``name``."""
    exploded = rows
    for axis, coord in zip(AXES, point):
        cube_indices = F.sequence(
            F.floor((coord - distance) / side), F.floor((coord + distance) / side)
        )
        exploded = exploded.withColumn(f"_near_{axis}", F.explode(cube_indices))
    return exploded.select(
        *rows.columns, _numbered(*Vector.named("_near_"), side).alias(name)
    )


def find_sites_within(
    points: DataFrame, keys: Sequence[str], sites: DataFrame, km: int, k: int = 1
) -> DataFrame:
    """Return each point's keys with the ``code`` and ``distance_km`` of sites within ``km`` whole kilometres.

    Among sites with identical coordinates, only the ``k`` lowest codes can be in a point's ``k`` nearest,
    so the rest are dropped to limit join fan-out.
    """
    side = 2 * km_to_chord_bound(km)
    point_vector = Vector.named()
    site_vector = Vector.named("site_")
    position_columns = [f"site_{axis}" for axis in AXES]
    valid_sites = sites.filter(has_coordinates()).select(
        "code", *position_vector().aliased("site_")
    )
    valid_sites = valid_sites.withColumn("cube", cube_id(site_vector, side))
    rank = F.dense_rank().over(Window.partitionBy(position_columns).orderBy("code"))
    site_lookup = (
        valid_sites.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .drop("rank")
        .distinct()
    )
    probes = with_cubes_near(
        points.select(*keys, *position_vector().aliased()),
        "cube",
        point_vector,
        side,
        km_to_chord_bound(km),
    )
    return (
        join_lookup(probes, site_lookup, ["cube"], lookup_bytes=measure(valid_sites))
        .filter(is_within(point_vector, site_vector, km))
        .select(
            *keys,
            "code",
            cosine_to_km(point_vector.dot(site_vector)).alias("distance_km"),
        )
    )


def is_within(a: Vector, b: Vector, km: int) -> Column:
    """Return whether two unit vectors are within ``km`` whole kilometres; a cheap prefilter rejects most pairs."""
    return (a.dot(b) >= 1 - km_to_chord_bound(km) ** 2 / 2) & (
        cosine_to_km(a.dot(b)) <= km
    )


def find_nearest_within(
    points: DataFrame, keys: Sequence[str], sites: DataFrame, km: int, k: int
) -> DataFrame:
    """Return each point's ``k`` nearest site codes within ``km``, ranked in ``place`` by distance, then code.

    A small-radius first pass resolves points in dense areas, where the full radius would match thousands
    of sites. Only the remaining points are searched at the full radius.
    """

    def search(query_points: DataFrame, radius_km: int) -> DataFrame:
        matches = find_sites_within(query_points, keys, sites, radius_km, k)
        per_code = matches.groupBy(*keys, "code").agg(
            F.min("distance_km").alias("distance_km")
        )
        return top_k_per_key(per_code, keys, ["distance_km", "code"], k)

    if km <= FIRST_SEARCH_KM:
        return search(points, km)
    points = materialize(points.select(*keys, "latitude", "longitude"))
    first_pass = materialize(search(points, FIRST_SEARCH_KM))
    unresolved = points.join(
        first_pass.filter(F.col("place") == k), list(keys), "left_anti"
    )
    return first_pass.unionByName(
        search(unresolved, km).filter(F.col("distance_km") > FIRST_SEARCH_KM)
    )


@dataclass(frozen=True)
class NeighbourSearch:
    """Spatial self-join of rows in the same ``scope`` whose points (``x``, ``y``, ``z``) are within ``distance``.

    If ``height`` is set, the second row of a pair must also be between 0 and 1 above the first, inclusive.
    ``rows`` is scanned three times.
    """

    rows: DataFrame
    scope: Sequence[str]
    distance: float
    height: Column | None = None

    def candidates(self) -> DataFrame:
        """Return candidate pairs as the scope columns plus structs ``a`` and ``b``.

        Every ordered pair of neighbours appears once, including self-pairs, along with some false positives.
        To limit skew, rows are counted per cell and hot cells are salted across multiple tasks.
        """
        side = CELL_SIDE * self.distance
        # Put the hash first: a sort-merge join sorts fastest when the first key decides the comparison.
        join_keys = ["_cell", *self.scope, "_cube", "_layer"]
        record = F.struct(
            *(name for name in self.rows.columns if name not in self.scope)
        )
        targets = self._with_cell(
            self.rows.withColumn("_cube", cube_id(Vector.named(), side)), self._layer()
        )
        exploded = with_cubes_near(
            self.rows, "_cube", Vector.named(), side, self.distance
        )
        probes = self._with_cell(
            exploded, F.explode(F.sequence(self._layer(), self._layer(above=1)))
        )
        targets = targets.select(*join_keys, record.alias("b"))
        probes = probes.select(*join_keys, record.alias("a"))
        targets, probes = salt_hot_keys(targets, probes, ["_cell"], CELL_ROWS_PER_TASK)
        return probes.join(targets.hint("merge"), [*join_keys, "_salt"]).select(
            *self.scope, "a", "b"
        )

    def _layer(self, above: int = 0) -> Column:
        return F.lit(0) if self.height is None else F.floor(self.height + above)

    def _with_cell(self, rows: DataFrame, layer: Column) -> DataFrame:
        return rows.withColumn("_layer", layer).withColumn(
            "_cell", F.xxhash64(*self.scope, "_cube", "_layer")
        )
