"""Enrich flights with their airline, emergency label and nearest hub or airfield."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch import schemas
from tailwatch.functions.labels import (
    UNLISTED_AIRLINE,
    airline_prefix,
    emergency_label,
    is_emergency,
)
from tailwatch.operators.joins import join_lookup, measure
from tailwatch.operators.nearest import DistanceTolerance, with_nearest
from tailwatch.operators.proximity import find_nearest_within
from tailwatch.operators.staging import latest_snapshot, stage_flights


def build_airline_lookup(airlines: DataFrame) -> DataFrame:
    """Deduplicate to one ``airline`` per ``prefix``, keeping the name that sorts first, to prevent join fan-out."""
    valid_airlines = airlines.filter(
        F.col("icao").isNotNull() & F.col("name").isNotNull()
    )
    return valid_airlines.groupBy(F.col("icao").alias("prefix")).agg(
        F.min("name").alias("airline")
    )


def with_airline(rows: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline``, looked up by callsign prefix; null if there is no match."""
    with_prefix = rows.withColumn("prefix", airline_prefix(F.col("callsign")))
    return join_lookup(
        with_prefix,
        build_airline_lookup(airlines),
        ["prefix"],
        "left",
        measure(airlines),
    ).drop("prefix")


def with_airline_or_other(rows: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline``, defaulting to ``UNLISTED_AIRLINE`` for unmatched flights."""
    return with_airline(rows, airlines).fillna({"airline": UNLISTED_AIRLINE})


def label_emergencies(flights: DataFrame) -> DataFrame:
    """Add ``alert`` with the label of an emergency squawk; null otherwise."""
    return flights.withColumn("alert", emergency_label())


def prepare_hub_sites(airports: DataFrame) -> DataFrame:
    """Project airports to the site schema used by spatial searches."""
    return airports.select(F.col("iata").alias("code"), "latitude", "longitude")


def with_hub(
    rows: DataFrame, airports: DataFrame, code: str = "hub", km: str = "hub_km"
) -> DataFrame:
    """Add the nearest airport's code and distance, with no distance limit; null if no airport has coordinates."""
    return with_nearest(rows, prepare_hub_sites(airports), code, km)


def nearest_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``nearest_airport`` and ``nearest_airport_km``; the result is empty if no airport has coordinates."""
    with_airport = with_hub(flights, airports, "nearest_airport", "nearest_airport_km")
    return with_airport.filter(F.col("nearest_airport_km").isNotNull())


def enrich_flights(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Add the airline, emergency label and nearest hub without shuffling the flights."""
    return nearest_airport(label_emergencies(with_airline(flights, airlines)), airports)


def flights_current(
    raw: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return one enriched row per aircraft in the latest snapshot."""
    return enrich_flights(
        stage_flights(latest_snapshot(raw)), airports, airlines
    ).select(schemas.CURRENT.names)


def prepare_airfield_sites(airfields: DataFrame) -> DataFrame:
    """Project airfields with a non-null ``ident`` to the site schema used by spatial searches."""
    return airfields.filter(F.col("ident").isNotNull()).select(
        F.col("ident").alias("code"), "latitude", "longitude"
    )


def find_nearest_airfield(
    raw: DataFrame, airfields: DataFrame, tolerance: DistanceTolerance | None = None
) -> DataFrame:
    """Find each report's nearest airfield and its distance; ``tolerance`` allows an approximate match."""
    points = raw.select(*schemas.STATE_KEY, "latitude", "longitude")
    return with_nearest(
        points, prepare_airfield_sites(airfields), "ident", "distance_km", tolerance
    ).drop("latitude", "longitude")


def find_diversion_airfields(
    raw: DataFrame, airfields: DataFrame, radius_km: int = 200, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest airfields within ``radius_km`` of each emergency report."""
    emergencies = raw.filter(is_emergency())
    candidates = find_nearest_within(
        emergencies, schemas.STATE_KEY, prepare_airfield_sites(airfields), radius_km, k
    )
    return candidates.select(
        *schemas.STATE_KEY, "place", F.col("code").alias("ident"), "distance_km"
    )
