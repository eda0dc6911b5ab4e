"""Per-aircraft time series operators: sessionization, validity periods, forward fill and resampling."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailwatch.functions.geo import (
    has_coordinates_in_range,
    distance_km_from,
    round_km,
    wrap_degrees,
)
from tailwatch.functions.labels import blank_to_null, emergency_label, is_emergency
from tailwatch.functions.times import CONTACT_GAP_S, floor_epoch, utc_date
from tailwatch.operators.enrichment import with_airline, with_airline_or_other
from tailwatch.operators.joins import join_lookup
from tailwatch.operators.sequences import (
    sessionize,
    with_bounded_window,
    with_previous_within,
)
from tailwatch.operators.staging import latest_batch_time
from tailwatch.runtime import materialize

AIRCRAFT_KEY = ["icao24"]


def with_airborne_steps(df: DataFrame, max_gap_s: int = CONTACT_GAP_S) -> DataFrame:
    """Add the elapsed time (``step_s``) and distance (``step_km``) since the aircraft's previous report.

    The values are null unless both reports are airborne and at most ``max_gap_s`` apart.
    """
    lagged = with_previous_within(
        df, AIRCRAFT_KEY, ["latitude", "longitude", "on_ground"], max_gap_s
    )
    both_airborne = ~F.col("on_ground") & ~F.col("previous.on_ground")
    return lagged.withColumns(
        {
            "step_s": F.when(
                both_airborne, F.col("batch_time") - F.col("previous.batch_time")
            ),
            "step_km": F.when(both_airborne, distance_km_from(F.col("previous"))),
        }
    )


def flight_legs(flights: DataFrame, max_gap_s: int = CONTACT_GAP_S) -> DataFrame:
    """Sessionize airborne reports into legs with their first callsign, maximum altitude and distance flown."""
    steps = with_airborne_steps(
        flights.filter(F.col("on_ground").isNotNull()), max_gap_s
    )
    aggregations = {
        "named": (
            F.min,
            F.when(F.col("callsign").isNotNull(), F.struct("batch_time", "callsign")),
        ),
        "max_altitude_ft": (F.max, F.col("altitude_ft")),
        "km": (F.sum, F.coalesce("step_km", F.lit(0.0))),
    }
    return (
        sessionize(steps, AIRCRAFT_KEY, ~F.col("on_ground"), max_gap_s, aggregations)
        .filter("state")
        .select(
            "icao24",
            "start_time",
            "end_time",
            "reports",
            "named.callsign",
            "max_altitude_ft",
            round_km(F.col("km")).alias("distance_km"),
        )
    )


def compute_fleet_utilization(
    state_vectors: DataFrame, airlines: DataFrame, max_gap_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Aggregate distinct airborne aircraft, airborne time and distance flown by airline and UTC date."""
    steps = with_airborne_steps(state_vectors, max_gap_s).filter(
        F.col("step_s").isNotNull()
    )
    return (
        with_airline_or_other(
            steps.select("icao24", "batch_time", "callsign", "step_s", "step_km"),
            airlines,
        )
        .groupBy("airline", utc_date(F.col("batch_time")).alias("flight_date"))
        .agg(
            F.count_distinct("icao24").alias("aircraft"),
            F.sum("step_s").alias("airborne_s"),
            round_km(F.sum("step_km")).alias("distance_km"),
        )
    )


def detect_emergency_episodes(
    flights: DataFrame, max_gap_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Runs of one emergency squawk, with their steepest descent and whether they reach the newest snapshot.

    Emergencies are rare, so only the aircraft that ever had one are shuffled and sorted.
    """
    emergency_aircraft = materialize(
        flights.filter(is_emergency()).select("icao24").distinct()
    )
    squawk_reports = flights.filter(F.col("squawk").isNotNull()).select(
        "icao24", "batch_time", "squawk", "vertical_rate_fpm"
    )
    aggregations = {"min_vertical_rate_fpm": (F.min, F.col("vertical_rate_fpm"))}
    return (
        sessionize(
            join_lookup(squawk_reports, emergency_aircraft, AIRCRAFT_KEY, "left_semi"),
            AIRCRAFT_KEY,
            emergency_label(),
            max_gap_s,
            aggregations,
        )
        .filter(F.col("state").isNotNull())
        .select(
            "icao24",
            "start_time",
            "end_time",
            F.col("state").alias("alert"),
            "reports",
            "min_vertical_rate_fpm",
            (F.col("end_time") == latest_batch_time(flights)).alias("ongoing"),
        )
    )


def build_callsign_periods(state_vectors: DataFrame, airlines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each aircraft's callsign and airline.

    Validity periods are contiguous, and ``valid_to`` is null for the current period.
    """
    periods = sessionize(
        state_vectors.filter(F.col("callsign") != ""), AIRCRAFT_KEY, F.col("callsign")
    ).select(
        "icao24",
        F.col("start_time").alias("valid_from"),
        F.col("after.batch_time").alias("valid_to"),
        F.col("state").alias("callsign"),
        "reports",
    )
    return with_airline(periods, airlines).select(
        "icao24", "valid_from", "valid_to", "callsign", "airline", "reports"
    )


def fill_missing_fields(
    state_vectors: DataFrame, max_age_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Forward-fill each aircraft's missing callsign, altitude and squawk from values at most ``max_age_s`` old.

    ``filled`` is the number of fields filled in each row.
    """
    fill_cols = ["callsign", "baro_altitude", "squawk"]
    normalized_cols = {
        name: blank_to_null(F.col(name)) for name in ("callsign", "squawk")
    }

    def build_fill_exprs(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)

        def forward_fill(name: str) -> Column:
            last_non_null_time = F.max(
                F.when(F.col(name).isNotNull(), F.col("batch_time"))
            ).over(running_window)
            return F.when(
                F.col("batch_time") - last_non_null_time <= max_age_s,
                F.last(name, ignorenulls=True).over(running_window),
            )

        return {f"latest_{name}": forward_fill(name) for name in fill_cols}

    filled_flags = [
        (F.col(name).isNull() & F.col(f"latest_{name}").isNotNull()).cast("int")
        for name in fill_cols
    ]
    return with_bounded_window(
        state_vectors.withColumns(normalized_cols),
        AIRCRAFT_KEY,
        build_fill_exprs,
        before_s=max_age_s,
    ).select(
        "batch_time",
        "icao24",
        *(F.col(f"latest_{name}").alias(name) for name in fill_cols),
        sum(filled_flags).alias("filled"),
    )


def resample_tracks(
    state_vectors: DataFrame, step_s: int = 300, max_gap_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Resample position and altitude to a regular time grid, linearly interpolating gaps up to ``max_gap_s``."""
    value_cols = ["latitude", "longitude", "baro_altitude"]
    current_time = F.col("batch_time")
    previous_time = F.col("previous.batch_time")
    grid_start = (
        floor_epoch(F.coalesce(previous_time, current_time - 1), step_s) + step_s
    )
    grid_end = floor_epoch(current_time, step_s)
    grid_times = F.when(
        grid_start <= grid_end, F.sequence(grid_start, grid_end, F.lit(step_s))
    )
    is_interpolated = F.col("grid_time") < current_time

    def interpolate(name: str) -> Column:
        normalize = wrap_degrees if name == "longitude" else lambda value: value
        previous_value = F.col(f"previous.{name}")
        delta = (
            normalize(F.col(name) - previous_value)
            * (F.col("grid_time") - previous_time)
            / (current_time - previous_time)
        )
        return (
            F.when(is_interpolated, normalize(previous_value + delta))
            .otherwise(F.col(name))
            .alias(name)
        )

    return (
        with_previous_within(
            state_vectors.filter(has_coordinates_in_range()),
            AIRCRAFT_KEY,
            value_cols,
            max_gap_s,
        )
        .withColumn("grid_time", F.explode(grid_times))
        .select(
            "icao24",
            "grid_time",
            *map(interpolate, value_cols),
            is_interpolated.alias("interpolated"),
        )
    )
