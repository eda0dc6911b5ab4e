"""Operations overview panels, computed from the current flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.labels import UNLISTED_AIRLINE, alert_message, is_emergency
from tailwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tailwatch.operators.joins import top_k_per_key

PANELS = ("airline", "hub", "country")
LISTING_COLUMNS = [
    "icao24",
    "callsign",
    "airline",
    "origin_country",
    "altitude_ft",
    "speed_kts",
    "vertical_rate_fpm",
    "on_ground",
    "squawk",
    "alert",
    "nearest_airport",
    "nearest_airport_km",
]


def compute_rankings(
    current_flights: DataFrame, k: int = 10, panels: Sequence[str] = PANELS
) -> DataFrame:
    """Rank each panel's top ``k`` labels by aircraft count in a single scan, breaking ties by ascending label."""
    labels = {
        "airline": F.coalesce("airline", F.lit(UNLISTED_AIRLINE)),
        "hub": F.col("nearest_airport"),
        "country": F.col("origin_country"),
    }
    counts = (
        current_flights.select(*(labels[panel].alias(panel) for panel in panels))
        .unpivot([], None, "panel", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("panel", "label")
        .agg(F.count("*").alias("aircraft"))
    )
    top_labels = top_k_per_key(counts, ["panel"], [F.desc("aircraft"), "label"], k)
    return top_labels.select("panel", "place", "label", "aircraft")


def _rank_panel(current_flights: DataFrame, panel: str, k: int) -> DataFrame:
    return (
        compute_rankings(current_flights, k, [panel])
        .select("place", F.col("label").alias(panel), "aircraft")
        .orderBy("place")
    )


def get_top_airlines(current_flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` airlines by aircraft count, treating all unlisted airlines as one group."""
    return _rank_panel(current_flights, "airline", k)


def get_top_hubs(current_flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hubs, counting each aircraft toward its nearest hub regardless of distance."""
    return _rank_panel(current_flights, "hub", k)


def top_countries(current_flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries of registration by aircraft count."""
    return _rank_panel(current_flights, "country", k)


def active_alerts(current_flights: DataFrame) -> DataFrame:
    """Return the alert message and position of each aircraft with an active emergency."""
    alerted = current_flights.filter(F.col("alert").isNotNull())
    return alerted.select(
        "icao24", "alert", alert_message().alias("message"), "latitude", "longitude"
    )


def build_flight_listing(current_flights: DataFrame) -> DataFrame:
    """Select the columns shown to operators in the current flights table."""
    return current_flights.select(LISTING_COLUMNS)


def build_map_points(
    flights: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build points for three map layers: ``all``, ``alerted`` and ``flagged`` (one point per violated rule)."""
    base_layers = F.when(is_emergency(), F.lit(["all", "alerted"])).otherwise(
        F.lit(["all"])
    )
    layers = F.concat(base_layers, thresholds.each_broken(lambda rule: "flagged"))
    return flights.select(
        F.explode(layers).alias("layer"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
