"""Staging transformations that convert raw reports to flight records in aviation units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch import schemas
from tailwatch.functions.labels import blank_to_null
from tailwatch.functions.numbers import to_feet, to_fpm, to_knots


def latest_batch_time(raw: DataFrame) -> Column:
    """Return the maximum ``batch_time`` of ``raw`` as a scalar subquery, which Spark pushes down to the scan."""
    return raw.agg(F.max("batch_time")).scalar()


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot; aircraft seen only in earlier snapshots are excluded."""
    return raw.filter(F.col("batch_time") == latest_batch_time(raw))


def get_latest_snapshots(raw: DataFrame, count: int) -> DataFrame:
    """Return the rows of the latest ``count`` snapshots, reading only ``batch_time`` from older ones."""
    latest_times = (
        raw.select("batch_time").distinct().orderBy(F.desc("batch_time")).limit(count)
    )
    return raw.filter(
        F.col("batch_time") >= latest_times.agg(F.min("batch_time")).scalar()
    )


def with_aviation_units(raw: DataFrame) -> DataFrame:
    """Add integer columns in feet, knots and feet per minute alongside the metric values."""
    return raw.withColumns(
        {
            "altitude_ft": to_feet(F.col("baro_altitude")),
            "speed_kts": to_knots(F.col("velocity")),
            "vertical_rate_fpm": to_fpm(F.col("vertical_rate")),
        }
    )


def stage_flights(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert raw rows to the staging schema, adding aviation units and setting blank callsigns and squawks to null."""
    cleaned_columns = {
        name: blank_to_null(F.col(name)) for name in ("callsign", "squawk")
    }
    return (
        with_aviation_units(raw)
        .withColumns(cleaned_columns)
        .select(*schemas.FLIGHTS.names, *extra_columns)
    )
