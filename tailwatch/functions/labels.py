"""Codes, display labels and alert messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels for the transponder codes reserved for emergencies.
EMERGENCY_LABELS = {
    "7500": "Hijack (7500)",
    "7600": "Radio failure (7600)",
    "7700": "General emergency (7700)",
}

# Fallback label for callsigns with no match in the airline lookup table.
UNLISTED_AIRLINE = "Other / GA"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null without trimming whitespace."""
    return F.when(text != "", text)


def airline_prefix(callsign: Column) -> Column:
    """Extract the candidate airline code from a callsign; null for an empty callsign."""
    return F.upper(F.substring(blank_to_null(callsign), 1, 3))


def is_emergency() -> Column:
    """Check whether a row's squawk is an emergency code; null if the squawk is null."""
    return F.col("squawk").isin(*EMERGENCY_LABELS)


def emergency_label() -> Column:
    """Return the label for a row's squawk if it is an emergency code, otherwise null."""
    return F.coalesce(
        *(
            F.when(F.col("squawk") == code, label)
            for code, label in EMERGENCY_LABELS.items()
        )
    )


def alert_message() -> Column:
    """Format a one-line alert for an enriched flight: emergency type, aircraft, operator and nearest hub."""
    unknown = F.lit("unknown")
    return F.format_string(
        "%s — %s (%s), nearest hub %s ~%d km",
        "alert",
        F.coalesce(blank_to_null(F.col("callsign")), "icao24"),
        F.coalesce(
            blank_to_null(F.col("airline")),
            blank_to_null(F.col("origin_country")),
            unknown,
        ),
        F.coalesce("nearest_airport", unknown),
        "nearest_airport_km",
    )


def age_text(age_s: Column) -> Column:
    """Format an age as minutes, rounded down, and a non-negative remainder in seconds."""
    return F.format_string("%dm %ds", F.floor(age_s / 60), F.pmod(age_s, F.lit(60)))


def health_issue_message(min_cov: float, max_age_min: float) -> Column:
    """Describe a snapshot's failed health checks; empty when it is healthy."""
    stale_message = F.format_string(
        f"latest batch is %dm old (> {max_age_min:g}m)", F.floor(F.col("age_s") / 60)
    )
    coverage_message = F.format_string(
        f"altitude coverage %.1f%% (< {min_cov:g}%%)", "altitude_cov"
    )
    return F.concat_ws(
        " · ",
        F.when(F.col("stale"), stale_message),
        F.when(F.col("low_coverage"), coverage_message),
    )
