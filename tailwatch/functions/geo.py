"""Geometry on a spherical Earth.

Spatial searches use unit vectors, which have no discontinuity at the antimeridian or the poles and
treat out-of-range coordinates as ordinary angles.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


class Vector(NamedTuple):
    """A 3D vector stored as three double columns, in Earth radii."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def at(cls, latitude: Column, longitude: Column) -> "Vector":
        """Build a unit vector from a latitude and longitude in degrees."""
        lat = F.radians(latitude)
        lon = F.radians(longitude)
        return cls(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))

    @classmethod
    def named(cls, prefix: str = "") -> "Vector":
        """Build a vector from the columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
        return cls(*(F.col(prefix + axis) for axis in AXES))

    @classmethod
    def within(cls, struct: Column) -> "Vector":
        """Build a vector from the ``x``, ``y`` and ``z`` fields of a struct."""
        return cls(*(struct[axis] for axis in AXES))

    def aliased(self, prefix: str = "") -> list[Column]:
        """Return the components aliased to the column names that :meth:`named` reads."""
        return [component.alias(prefix + axis) for component, axis in zip(self, AXES)]

    def dot(self, other: "Vector") -> Column:
        """Return the dot product, which for unit vectors is the cosine of the angle between them."""
        return self.x * other.x + self.y * other.y + self.z * other.z

    def unit(self) -> "Vector":
        """Normalize the vector to unit length; the zero vector is unchanged."""
        norm = F.greatest(F.sqrt(self.dot(self)), F.lit(1e-30))
        return Vector(*(component / norm for component in self))


def position_vector() -> Vector:
    """Return the unit vector for a row's ``latitude`` and ``longitude``."""
    return Vector.at(F.col("latitude"), F.col("longitude"))


def has_coordinates() -> Column:
    """Check whether both coordinates are non-null."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def has_coordinates_in_range() -> Column:
    """Check whether latitude is within ±90 degrees and longitude within ±180 degrees."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def is_null_island() -> Column:
    """Check whether the position is (0, 0), which receivers often send when they have no fix."""
    return (F.col("latitude") == 0) & (F.col("longitude") == 0)


def is_usable_position() -> Column:
    """Check whether the coordinates are in range and not (0, 0)."""
    return has_coordinates_in_range() & ~is_null_island()


def clamp_unit(value: Column) -> Column:
    """Clamp a non-null value to [-1, 1], since floating-point error can push a cosine out of range."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))


def round_km(km: Column) -> Column:
    """Round a distance half up to whole kilometres."""
    return F.floor(km + 0.5)


def cosine_to_km(cosine: Column) -> Column:
    """Convert the non-null cosine of a central angle to a distance in whole kilometres."""
    return round_km(F.acos(clamp_unit(cosine)) * EARTH_RADIUS_KM)


def cosine_to_arc(cos_start: Column, cos_end: Column, cos_arc: Column) -> Column:
    """Return the cosine of the angular distance from a point to a great-circle arc.

    The inputs are the cosines of the angles from the point to each endpoint and between the two endpoints.
    """
    projects_onto_arc = (
        (cos_arc < 1 - 1e-9)
        & (cos_start > cos_arc * cos_end)
        & (cos_end > cos_arc * cos_start)
    )
    cos_sq = F.try_divide(
        cos_start * cos_start + cos_end * cos_end - 2 * cos_arc * cos_start * cos_end,
        1 - cos_arc * cos_arc,
    )
    return F.greatest(
        F.when(projects_onto_arc, F.sqrt(F.abs(cos_sq))), cos_start, cos_end
    )


def km_to_chord_bound(km: int) -> float:
    """Return an upper bound on the chord length, in Earth radii, of distances that round to at most ``km``."""
    return 2 * math.sin(min((km + 0.501) / EARTH_RADIUS_KM, math.pi) / 2)


def arc_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the unrounded haversine distance; exactly 0 for equal positions, null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) * 0.5), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) * 0.5), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in whole kilometres."""
    return round_km(arc_km(lat1, lon1, lat2, lon2))


def distance_km_from(origin: Column) -> Column:
    """Return the unrounded distance to a row's position from a struct with ``latitude`` and ``longitude``."""
    return arc_km(
        origin["latitude"], origin["longitude"], F.col("latitude"), F.col("longitude")
    )


def wrap_degrees(degrees: Column) -> Column:
    """Wrap an angle within ±540 degrees to [-180, 180); angles already in range are unchanged."""
    return (
        F.when(degrees >= 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )
