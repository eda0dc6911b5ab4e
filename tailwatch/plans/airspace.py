"""Airspace usage jobs: holding patterns, route efficiency, flight levels, winds aloft and hub traffic."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.operators import airspace
from tailwatch.plans.definitions import (
    AIRCRAFT_WINDOW,
    HAS_VALID_POSITION,
    arc_km,
    select_staged_flights,
    with_run_ids,
    percent,
    with_airline,
    with_hub,
)
from tailwatch.plans.inputs import read_all_flights
from tailwatch.sources.datasets import read_history, read_table, read_tables

_STEP_KM = arc_km("earlier.latitude", "earlier.longitude", "latitude", "longitude")
_LEG_ENDS = [
    f"{end}({angle}, batch_time)"
    for end in ("min_by", "max_by")
    for angle in ("latitude", "longitude")
]
_FLOWN = (
    "NOT on_ground AND NOT earlier.on_ground AND batch_time - earlier.batch_time <= 900"
)
_CRUISING = f"""(
    SELECT * FROM {select_staged_flights()} NATURAL JOIN (SELECT batch_time, icao24, true_track FROM state_vectors)
    WHERE NOT on_ground AND abs(vertical_rate_fpm) <= 300 AND altitude_ft BETWEEN 18000 AND 60000
        AND true_track BETWEEN 0 AND 360)"""


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect holding patterns, which indicate congestion at a hub.

    A holding episode turns at least 180 degrees within 50 km over two or more steps between position fixes, each
    with a displacement under 40% of the distance flown. Returns one row per episode with its duration in seconds,
    total turn in degrees, minimum altitude and nearest hub.
    """
    return airspace.holding_patterns(
        *read_tables(spark, data_dir, "state_vectors", "airports")
    )


_UNIT_VECTOR = [
    f"cos(radians(latitude)) * {trig_func}(radians(longitude))"
    for trig_func in ("cos", "sin")
]
_SQUARED_EXTENT = " + ".join(
    f"pow(max({component}) - min({component}), 2)"
    for component in [*_UNIT_VECTOR, "sin(radians(latitude))"]
)

HOLDING_PATTERNS_SQL = f"""
WITH fixes AS (
    SELECT * FROM {select_staged_flights()} NATURAL JOIN (SELECT batch_time, icao24, time_position, true_track FROM state_vectors)
    WHERE {HAS_VALID_POSITION} AND time_position IS NOT NULL AND true_track BETWEEN 0 AND 360),
steps AS (
    SELECT *, CASE WHEN {_FLOWN} THEN time_position - earlier.time_position END AS step_s,
        abs(true_track - earlier.true_track) AS swing,
        coalesce(velocity >= 50 AND {_STEP_KM} > 0 AND {_STEP_KM} < 0.4 * velocity * step_s / 1000, false) AS circles
    FROM (SELECT *, lag(f) OVER ({AIRCRAFT_WINDOW}) AS earlier FROM fixes f)
    WHERE coalesce(step_s >= 120, true)),
spells AS (
    SELECT icao24, min(batch_time) AS start_time, max(batch_time) AS end_time, sum(step_s)::BIGINT AS held_s,
        round(round(sum(least(swing, 360 - swing)), 6))::BIGINT AS turned_degrees, min(altitude_ft) AS min_altitude_ft
    FROM {with_run_ids("steps", "circles", 900)} WHERE circles GROUP BY icao24, run
    HAVING count(*) > 1 AND turned_degrees >= 180 AND 6371 * sqrt({_SQUARED_EXTENT}) <= 50)
SELECT s.*, nearest_airport AS hub, nearest_airport_km AS hub_km
FROM spells s LEFT JOIN {with_hub("(SELECT * FROM steps WHERE circles)")} h
    ON h.icao24 = s.icao24 AND h.batch_time = s.end_time"""


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's distance flown with the great-circle distance, as an indicator of excess fuel burn.

    Returns one row per airline. Only legs that span at least 100 km with no implausible position jump are included.
    """
    return airspace.compute_route_efficiency(
        read_all_flights(spark, data_dir), read_table(spark, data_dir, "airlines")
    )


ROUTE_EFFICIENCY_SQL = f"""
WITH known AS (SELECT * FROM {select_staged_flights()} WHERE on_ground IS NOT NULL AND {HAS_VALID_POSITION}),
legs AS (
    SELECT first(callsign ORDER BY batch_time) FILTER (callsign IS NOT NULL) AS callsign, sum({_STEP_KM}) AS flown,
        {arc_km(*_LEG_ENDS)} AS direct
    FROM (
        SELECT *, lag(r) OVER (PARTITION BY icao24, run ORDER BY batch_time) AS earlier
        FROM {with_run_ids("known", "on_ground", 900)} r)
    WHERE NOT on_ground GROUP BY icao24, run
    HAVING NOT bool_or(round({_STEP_KM}) > 100 + (batch_time - earlier.batch_time) / 2))
SELECT airline, count(*) AS legs, round(sum(flown))::BIGINT AS flown_km, round(sum(direct))::BIGINT AS direct_km,
    round(max(flown - direct))::BIGINT AS longest_detour_km,
    {percent("flown_km - direct_km", "direct_km")} AS excess_pct
FROM {with_airline("legs")} WHERE direct >= 100 GROUP BY airline"""


def flight_level_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per flight level and the percentage flying against the semicircular (east/west) rule.

    Returns one row per flight level, in increments of ten, using level-flight reports at 18,000 to 60,000 ft.
    """
    return airspace.compute_flight_level_usage(read_history(spark, data_dir))


FLIGHT_LEVEL_USAGE_SQL = f"""
SELECT thousands * 10 AS flight_level, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
    count(*) FILTER (east) AS eastbound,
    {percent("count(*) FILTER (east <> (thousands % 2 = 1))", "count(*)")} AS against_rule_pct
FROM (SELECT *, round(altitude_ft / 1000)::INT AS thousands, true_track % 360 < 180 AS east FROM {_CRUISING})
GROUP BY thousands"""


def winds_aloft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate winds aloft from the ground speeds of cruising aircraft; tailwinds explain many overspeed alerts.

    Returns one row per ten-degree cell and 10,000 ft altitude band with at least 30 reports from 8 passes on varied
    tracks. Includes the standard error and whether the estimate is significant relative to it.
    """
    return airspace.winds_aloft(read_history(spark, data_dir))


def hub_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure traffic flow between neighbouring hubs by counting changes in an airborne aircraft's nearest hub.

    Returns one row per directed hub pair, counting transitions between consecutive reports at most 15 minutes apart.
    """
    return airspace.count_hub_handovers(
        *read_tables(spark, data_dir, "state_vectors", "airports")
    )


HUB_HANDOVERS_SQL = f"""
SELECT earlier.nearest_airport AS from_hub, nearest_airport AS to_hub, count(*) AS crossings,
    count(DISTINCT icao24) AS aircraft
FROM (SELECT *, lag(h) OVER ({AIRCRAFT_WINDOW}) AS earlier FROM {with_hub("state_vectors")} h WHERE {HAS_VALID_POSITION})
WHERE {_FLOWN} AND from_hub <> to_hub GROUP BY ALL"""


def hub_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hub's leading airline and its market share, based on the aircraft seen within 50 km.

    Returns one row per hub. Only listed airlines are included, and an aircraft is counted once per airline it flew for.
    """
    return airspace.compute_hub_market_share(
        *read_tables(spark, data_dir, "state_vectors", "airports", "airlines")
    )


HUB_MARKET_SHARE_SQL = f"""
SELECT hub, count(*) AS airlines, sum(fleet)::BIGINT AS aircraft, first(airline ORDER BY fleet DESC, airline) AS leader,
    {percent("max(fleet)", "sum(fleet)")} AS leader_pct, sum(pct * pct) AS concentration
FROM (
    SELECT nearest_airport AS hub, airline, count(DISTINCT icao24) AS fleet,
        100 * fleet / sum(fleet) OVER (PARTITION BY hub) AS pct
    FROM {with_hub(with_airline("state_vectors", "NULL"))}
    WHERE airline IS NOT NULL AND hub IS NOT NULL AND nearest_airport_km <= 50 GROUP BY hub, airline)
GROUP BY hub"""


def squawk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate squawk codes near a hub, which could cause aircraft to be misidentified on radar.

    Returns one row per hub and discrete code used by multiple airborne aircraft within 250 km in the same snapshot.
    """
    return airspace.find_squawk_conflicts(
        *read_tables(spark, data_dir, "state_vectors", "airports")
    )


SQUAWK_CONFLICTS_SQL = f"""
SELECT hub, squawk, count(*) AS snapshots, min(batch_time) AS first_time, max(batch_time) AS last_time,
    max(users) AS max_aircraft
FROM (
    SELECT nearest_airport AS hub, squawk, batch_time, count(*) AS users FROM {with_hub("state_vectors")}
    WHERE NOT on_ground AND nearest_airport_km <= 250 AND regexp_full_match(squawk, '[0-7]{{4}}')
        AND squawk NOT IN ('0000', '1000', '1200', '2000', '7000', '7500', '7600', '7700')
    GROUP BY ALL)
WHERE users > 1 AND hub IS NOT NULL GROUP BY ALL"""
