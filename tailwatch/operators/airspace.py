"""Airspace usage analytics: holding patterns, route efficiency, flight levels, winds aloft and hub traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    arc_km,
    is_usable_position,
    distance_km_from,
    position_vector,
    round_km,
)
from tailwatch.functions.labels import EMERGENCY_LABELS
from tailwatch.functions.numbers import grid_index, percent, to_knots, whole
from tailwatch.functions.times import CONTACT_GAP_S
from tailwatch.operators.enrichment import with_airline, with_airline_or_other, with_hub
from tailwatch.operators.plausibility import is_jump
from tailwatch.operators.sequences import sessionize, with_previous_within
from tailwatch.operators.staging import with_aviation_units
from tailwatch.operators.tracks import AIRCRAFT_KEY, with_airborne_steps

# Slower aircraft, such as helicopters, can stay in one place without circling.
MIN_HOLDING_MPS = 50
# A racetrack pattern takes about four minutes, so a much shorter step can fall entirely on a straight leg.
MIN_HOLDING_STEP_S = 120
# A holding pattern reverses course at least once and stays within roughly this distance.
MIN_HOLDING_TURN_DEGREES = 180
MAX_HOLDING_EXTENT_KM = 50

# Codes that any number of aircraft may use at once: unassigned, VFR, conspicuity and emergency codes.
SHARED_SQUAWKS = ("0000", "1000", "1200", "2000", "7000", *EMERGENCY_LABELS)

LEVEL_FLIGHT_FPM = 300
CRUISE_ALTITUDE_RANGE_FT = (18_000, 60_000)
CRUISE_SPEED_RANGE_MPS = (50, 400)

MIN_WIND_REPORTS = 30
# Track sector width. An aircraft's reports in the same cell and sector count as a single pass.
PASS_DEGREES = 30
MIN_WIND_PASSES = 8
# Minimum determinant of the track covariance matrix, which is 0.25 for uniform directions and 0 on a single airway.
MIN_TRACK_SPREAD = 0.02


def holding_patterns(
    raw: DataFrame, airports: DataFrame, max_progress: float = 0.4
) -> DataFrame:
    """Detect periods in which an aircraft turned at least 180 degrees while staying within a small area.

    A holding period has at least two steps between position fixes, each with a ratio of displacement to distance
    flown below ``max_progress``. Turns use the smaller angle between tracks, so ``turned_degrees`` is a lower bound.
    A step with zero displacement is treated as a stale position. The hub is the one nearest to the last position.
    """
    fixes = raw.filter(
        is_usable_position()
        & F.col("time_position").isNotNull()
        & F.col("true_track").between(0, 360)
    )
    lag_columns = ["latitude", "longitude", "on_ground", "time_position", "true_track"]
    is_airborne_step = ~F.col("on_ground") & ~F.col("previous.on_ground")
    steps = with_previous_within(
        with_aviation_units(fixes), AIRCRAFT_KEY, lag_columns, CONTACT_GAP_S
    ).withColumns(
        {
            "step_s": F.when(
                is_airborne_step,
                F.try_subtract("time_position", "previous.time_position"),
            ),
            "step_km": distance_km_from(F.col("previous")),
        }
    )
    flown_km = F.col("velocity") * F.col("step_s") / 1000
    is_holding = (
        (F.col("velocity") >= MIN_HOLDING_MPS)
        & (F.col("step_km") > 0)
        & (F.col("step_km") < flown_km * max_progress)
    )
    eligible_steps = steps.filter(
        F.col("step_s").isNull() | (F.col("step_s") >= MIN_HOLDING_STEP_S)
    )
    aggregations = {
        "held_s": (F.try_sum, F.when(is_holding, F.col("step_s"))),
        "turned": (
            F.sum,
            180
            - F.abs(180 - F.abs(F.col("true_track") - F.col("previous.true_track"))),
        ),
        "min_altitude_ft": (F.min, F.col("altitude_ft")),
        "last": (
            F.max,
            F.when(is_holding, F.struct("batch_time", "latitude", "longitude")),
        ),
        **{
            f"{agg.__name__}_{axis}": (agg, coord)
            for axis, coord in zip(AXES, position_vector())
            for agg in (F.min, F.max)
        },
    }
    extent_km = (
        F.sqrt(
            sum(F.pow(F.col(f"max_{axis}") - F.col(f"min_{axis}"), 2) for axis in AXES)
        )
        * EARTH_RADIUS_KM
    )
    holding_periods = (
        sessionize(
            eligible_steps, AIRCRAFT_KEY, is_holding, CONTACT_GAP_S, aggregations
        )
        .withColumn("turned_degrees", whole(F.round("turned", 6)))
        .filter(F.col("state") & (F.col("reports") >= 2))
        .filter(
            (F.col("turned_degrees") >= MIN_HOLDING_TURN_DEGREES)
            & (extent_km <= MAX_HOLDING_EXTENT_KM)
        )
        .select(
            "icao24",
            "start_time",
            "end_time",
            "held_s",
            "turned_degrees",
            "min_altitude_ft",
            "last.*",
        )
    )
    return with_hub(holding_periods, airports).drop(
        "batch_time", "latitude", "longitude"
    )


def compute_route_efficiency(
    flights: DataFrame, airlines: DataFrame, min_direct_km: int = 100
) -> DataFrame:
    """Compare distance flown with the great-circle distance between leg endpoints, per airline.

    Excludes legs with an implausible position jump, and short legs, where turns after take-off dominate.
    """
    position = F.struct("batch_time", "latitude", "longitude")
    aggregations = {
        "first": (F.min, position),
        "last": (F.max, position),
        "named": (
            F.min,
            F.when(F.col("callsign").isNotNull(), F.struct("batch_time", "callsign")),
        ),
        "flown": (F.sum, F.col("step_km")),
        "jumped": (F.max, is_jump(round_km(F.col("step_km")), F.col("step_s"))),
    }
    steps = with_airborne_steps(
        flights.filter(F.col("on_ground").isNotNull() & is_usable_position())
    )
    endpoints = [
        F.col(f"{endpoint}.{coord}")
        for endpoint in ("first", "last")
        for coord in ("latitude", "longitude")
    ]
    legs = (
        sessionize(
            steps, AIRCRAFT_KEY, ~F.col("on_ground"), CONTACT_GAP_S, aggregations
        )
        .filter(F.col("state") & ~F.col("jumped"))
        .select("named.callsign", "flown", arc_km(*endpoints).alias("direct"))
        .filter(F.col("direct") >= min_direct_km)
    )
    return (
        with_airline_or_other(legs, airlines)
        .groupBy("airline")
        .agg(
            F.count("*").alias("legs"),
            round_km(F.sum("flown")).alias("flown_km"),
            round_km(F.sum("direct")).alias("direct_km"),
            round_km(F.max(F.col("flown") - F.col("direct"))).alias(
                "longest_detour_km"
            ),
        )
        .withColumn(
            "excess_pct",
            percent(F.col("flown_km") - F.col("direct_km"), F.col("direct_km")),
        )
    )


def _filter_cruise_reports(raw: DataFrame) -> DataFrame:
    """Return reports from level flight at cruising altitude that have a valid track."""
    is_level = F.col("vertical_rate_fpm").between(-LEVEL_FLIGHT_FPM, LEVEL_FLIGHT_FPM)
    in_cruise_band = F.col("altitude_ft").between(*CRUISE_ALTITUDE_RANGE_FT)
    return with_aviation_units(raw).filter(
        ~F.col("on_ground")
        & is_level
        & in_cruise_band
        & F.col("true_track").between(0, 360)
    )


def compute_flight_level_usage(raw: DataFrame) -> DataFrame:
    """Compute cruise traffic per flight level and the percentage that violates the semicircular rule.

    The rule assigns odd thousands of feet to eastbound traffic and even thousands to westbound traffic.
    """
    flight_level = whole(F.col("altitude_ft") / 1000) * 10
    is_eastbound = F.col("true_track") % 360 < 180
    is_eastbound_level = F.col("flight_level") % 20 == 10
    return (
        _filter_cruise_reports(raw)
        .withColumn("flight_level", flight_level.cast("int"))
        .groupBy("flight_level")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("icao24").alias("aircraft"),
            F.count_if(is_eastbound).alias("eastbound"),
            percent(F.count_if(is_eastbound != is_eastbound_level), F.count("*")).alias(
                "against_rule_pct"
            ),
        )
    )


def winds_aloft(
    raw: DataFrame, cell_degrees: float = 10, layer_ft: int = 10_000
) -> DataFrame:
    """Estimate the mean wind per grid cell and altitude layer by regressing cruise ground speed on track.

    For wind speeds well below airspeed, ground speed = airspeed + east × sin(track) + north × cos(track).
    The least-squares fit has a closed form in terms of covariances, so one aggregation fits all cells.

    Airspeed varies between aircraft types by far more than typical wind speeds, and reports from one aircraft on one
    track are not independent. Each such pass therefore counts as one sample. ``error_kts`` is the standard error of
    the wind vector, and an estimate is ``significant`` only if its magnitude exceeds three standard errors.
    """
    cell_keys = [
        grid_index(F.col("latitude"), cell_degrees).alias("cell_y"),
        grid_index(F.col("longitude"), cell_degrees).alias("cell_x"),
        (F.floor(F.col("altitude_ft") / layer_ft) * layer_ft).alias("from_ft"),
    ]
    passes = (
        _filter_cruise_reports(raw)
        .filter(
            is_usable_position() & F.col("velocity").between(*CRUISE_SPEED_RANGE_MPS)
        )
        .groupBy(*cell_keys, "icao24", F.floor(F.col("true_track") / PASS_DEGREES))
        .agg(
            F.count("*").alias("reports"),
            F.avg("velocity").alias("speed"),
            F.avg(F.sin(F.radians("true_track"))).alias("east"),
            F.avg(F.cos(F.radians("true_track"))).alias("north"),
        )
    )
    speed = F.col("speed")
    east = F.col("east")
    north = F.col("north")
    moments = {
        "reports": F.sum("reports"),
        "passes": F.count("*"),
        "speed_speed": F.var_pop(speed),
        "mean_speed": F.avg(speed),
        "mean_east": F.avg(east),
        "mean_north": F.avg(north),
        "east_east": F.var_pop(east),
        "north_north": F.var_pop(north),
        "east_north": F.covar_pop(east, north),
        "east_speed": F.covar_pop(east, speed),
        "north_speed": F.covar_pop(north, speed),
    }
    determinant = F.col("east_east") * F.col("north_north") - F.pow("east_north", 2)

    def fit_wind_component(axis: str, other_axis: str) -> Column:
        diagonal_term = F.col(f"{axis}_speed") * F.col(f"{other_axis}_{other_axis}")
        return (
            diagonal_term - F.col(f"{other_axis}_speed") * F.col("east_north")
        ) / determinant

    eastward = fit_wind_component("east", "north")
    northward = fit_wind_component("north", "east")
    airspeed = (
        F.col("mean_speed")
        - eastward * F.col("mean_east")
        - northward * F.col("mean_north")
    )
    residual_variance = F.abs(
        F.col("speed_speed")
        - eastward * F.col("east_speed")
        - northward * F.col("north_speed")
    )
    std_error = F.sqrt(
        residual_variance
        / (F.col("passes") - 3)
        * (F.col("east_east") + F.col("north_north"))
        / determinant
    )
    return (
        passes.groupBy("cell_y", "cell_x", "from_ft")
        .agg(*(moment.alias(name) for name, moment in moments.items()))
        .filter(
            (F.col("reports") >= MIN_WIND_REPORTS)
            & (F.col("passes") >= MIN_WIND_PASSES)
        )
        .filter(determinant >= MIN_TRACK_SPREAD)
        .select(
            "cell_y",
            "cell_x",
            "from_ft",
            "reports",
            to_knots(eastward).alias("eastward_kts"),
            to_knots(northward).alias("northward_kts"),
            to_knots(airspeed).alias("airspeed_kts"),
            to_knots(std_error).alias("error_kts"),
            (F.hypot(eastward, northward) > 3 * std_error).alias("significant"),
        )
    )


def count_hub_handovers(
    raw: DataFrame, airports: DataFrame, max_gap_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Count airborne transitions from one nearest hub to another, and the distinct aircraft, per hub pair."""
    hub_reports = with_hub(raw.filter(is_usable_position()), airports).select(
        "icao24", "batch_time", "on_ground", "hub"
    )
    return (
        with_previous_within(hub_reports, AIRCRAFT_KEY, ["on_ground", "hub"], max_gap_s)
        .filter(
            ~F.col("on_ground")
            & ~F.col("previous.on_ground")
            & (F.col("hub") != F.col("previous.hub"))
        )
        .groupBy(F.col("previous.hub").alias("from_hub"), F.col("hub").alias("to_hub"))
        .agg(
            F.count("*").alias("crossings"),
            F.count_distinct("icao24").alias("aircraft"),
        )
    )


def _filter_near_hubs(rows: DataFrame, airports: DataFrame, km: int) -> DataFrame:
    return with_hub(rows, airports).filter(
        F.col("hub").isNotNull() & (F.col("hub_km") <= km)
    )


def compute_hub_market_share(
    raw: DataFrame, airports: DataFrame, airlines: DataFrame, km: int = 50
) -> DataFrame:
    """Compute each hub's top airline by aircraft count and its market concentration, over known airlines within ``km``.

    ``concentration`` is the Herfindahl-Hirschman index, the sum of the squared percentage shares.
    """
    matched = with_airline(raw, airlines).filter(F.col("airline").isNotNull())
    fleets = (
        _filter_near_hubs(matched, airports, km)
        .groupBy("hub", "airline")
        .agg(F.count_distinct("icao24").alias("fleet"))
    )
    fleet_size = F.col("fleet")
    return fleets.groupBy("hub").agg(
        F.count("*").alias("airlines"),
        F.sum(fleet_size).alias("aircraft"),
        F.min(F.struct(-fleet_size, "airline"))["airline"].alias("leader"),
        percent(F.max(fleet_size), F.sum(fleet_size)).alias("leader_pct"),
        (F.sum(F.pow(fleet_size * 100, 2)) / F.pow(F.sum(fleet_size), 2)).alias(
            "concentration"
        ),
    )


def find_squawk_conflicts(
    raw: DataFrame, airports: DataFrame, km: int = 250
) -> DataFrame:
    """Find discrete squawk codes used by multiple airborne aircraft at once within ``km`` of the same hub."""
    is_discrete = F.col("squawk").rlike(r"\A[0-7]{4}\z") & ~F.col("squawk").isin(
        *SHARED_SQUAWKS
    )
    return (
        _filter_near_hubs(raw.filter(~F.col("on_ground") & is_discrete), airports, km)
        .groupBy("hub", "squawk", "batch_time")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("hub", "squawk")
        .agg(
            F.count("*").alias("snapshots"),
            F.min("batch_time").alias("first_time"),
            F.max("batch_time").alias("last_time"),
            F.max("count").alias("max_aircraft"),
        )
    )
