"""Track simplification: reduce each track to the points needed to replay it."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    has_coordinates_in_range,
    wrap_degrees,
)
from tailwatch.kernels.thinning import thin_pieces
from tailwatch.operators.joins import join_lookup, measure
from tailwatch.runtime import materialize, store

ROWS_PER_TASK = 250_000

POINT = ["batch_time", "latitude", "longitude"]
PIECE = ["icao24", "piece"]
_WHOLE_TRACK = -(2**63)


def simplify_tracks(raw: DataFrame, tolerance_km: int = 5) -> DataFrame:
    """Simplify each track so that linear interpolation over time stays within ``tolerance_km`` of every report.

    Uses time-aware Douglas-Peucker: keep the endpoints, then recursively keep the report with the largest
    interpolation error until all are within tolerance. Tracks with over ``ROWS_PER_TASK`` reports are first
    split by distributed aggregations, and the resulting segments are simplified within tasks.
    """
    rows = raw.filter(has_coordinates_in_range()).select(
        "icao24", F.lit(_WHOLE_TRACK).alias("piece"), *POINT
    )
    small_segments = []
    while size_bytes := measure(oversized := _find_oversized_segments(rows)):
        joined = join_lookup(rows, oversized, PIECE, "left", size_bytes)
        is_oversized = F.col("first").isNotNull()
        small_segments.append(joined.filter(~is_oversized).select(rows.columns))
        rows = store(_split_segments(joined.filter(is_oversized), tolerance_km))

    segments = (
        reduce(DataFrame.unionByName, small_segments, rows)
        .repartition(*PIECE)
        .sortWithinPartitions(*PIECE, "batch_time")
    )
    simplified = segments.mapInArrow(
        partial(thin_pieces, tolerance_km=tolerance_km, radius_km=EARTH_RADIUS_KM),
        segments.schema,
    )
    # Deduplicate split points: a segment's ID is the time of its first point, which also ends the previous segment.
    return simplified.filter(F.col("batch_time") != F.col("piece")).drop("piece")


def _find_oversized_segments(rows: DataFrame) -> DataFrame:
    """Return the segments that are too large for one task, each with its ``first`` and ``last`` point."""
    first, last = (
        F.struct(*(agg(name, "batch_time").alias(name) for name in POINT))
        for agg in (F.min_by, F.max_by)
    )
    segments = rows.groupBy(PIECE).agg(
        F.count("*").alias("rows"), first.alias("first"), last.alias("last")
    )
    return materialize(segments.filter(F.col("rows") > ROWS_PER_TASK).drop("rows"))


def _split_segments(rows: DataFrame, tolerance_km: int) -> DataFrame:
    """Split each segment at its point of maximum error, or keep only its endpoints if it is within tolerance."""
    time = F.col("batch_time")
    worst = F.min(
        F.struct((-_interpolation_error_km()).alias("negated_km"), "batch_time")
    )
    splits = rows.groupBy(PIECE).agg(
        F.when(-worst["negated_km"] > tolerance_km, worst["batch_time"]).alias("cut")
    )
    split_time = F.col("cut")
    is_endpoint = time.isin(F.col("first.batch_time"), F.col("last.batch_time"))
    segment_ids = (
        F.when(time == split_time, F.array("piece", split_time))
        .when(time > split_time, F.array(split_time))
        .when((time < split_time) | is_endpoint, F.array("piece"))
    )
    return join_lookup(rows, materialize(splits), PIECE).select(
        "icao24", F.explode(segment_ids).alias("piece"), *POINT
    )


def _interpolation_error_km() -> Column:
    first, last = F.col("first"), F.col("last")
    fraction = (F.col("batch_time") - first["batch_time"]) / (
        last["batch_time"] - first["batch_time"]
    )
    latitude = first["latitude"] + (last["latitude"] - first["latitude"]) * fraction
    longitude = (
        first["longitude"]
        + wrap_degrees(last["longitude"] - first["longitude"]) * fraction
    )
    return great_circle_km(latitude, longitude, F.col("latitude"), F.col("longitude"))
