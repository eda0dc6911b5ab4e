"""Jobs that track each aircraft over time or compare aircraft within a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.operators import separation, simplify, tracks
from tailwatch.plans.definitions import (
    ALERT_LABEL,
    AIRCRAFT_WINDOW,
    IS_EMERGENCY,
    COORDINATES_IN_RANGE,
    UTC_DATE,
    arc_km,
    select_staged_flights,
    km_between,
    with_run_ids,
    with_airline,
    join_within_km,
)
from tailwatch.plans.inputs import read_all_flights
from tailwatch.sources.datasets import read_history, read_tables

_STEP_KM = arc_km("earlier.latitude", "earlier.longitude", "latitude", "longitude")


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's reports into flight legs, which the feed does not identify.

    Returns one row per run of airborne reports, with the first callsign, maximum altitude and distance along
    the reported positions. An on-ground report or a gap of over 15 minutes ends a leg.
    """
    return tracks.flight_legs(read_all_flights(spark, data_dir))


FLIGHT_LEGS_SQL = f"""
SELECT icao24, min(batch_time) AS start_time, max(batch_time) AS end_time, count(*) AS reports,
    first(callsign ORDER BY batch_time) FILTER (callsign IS NOT NULL) AS callsign, max(altitude_ft) AS max_altitude_ft,
    round(coalesce(sum({_STEP_KM}), 0))::BIGINT AS distance_km
FROM (
    SELECT *, lag(r) OVER (PARTITION BY icao24, run ORDER BY batch_time) AS earlier
    FROM {with_run_ids(f"(SELECT * FROM {select_staged_flights()} WHERE on_ground IS NOT NULL)", "on_ground", 900)} r)
WHERE NOT on_ground GROUP BY icao24, run"""


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet utilization for each airline.

    Returns one row per airline and UTC date with the number of aircraft flown, and the total seconds and
    kilometres between consecutive airborne reports at most 15 minutes apart.
    """
    return tracks.compute_fleet_utilization(
        *read_tables(spark, data_dir, "state_vectors", "airlines")
    )


FLEET_UTILIZATION_SQL = f"""
SELECT airline, {UTC_DATE} AS flight_date, count(DISTINCT icao24) AS aircraft,
    sum(batch_time - earlier.batch_time)::BIGINT AS airborne_s, round(sum({_STEP_KM}))::BIGINT AS distance_km
FROM (SELECT *, lag(r) OVER ({AIRCRAFT_WINDOW}) AS earlier FROM {with_airline("state_vectors")} r)
WHERE NOT on_ground AND NOT earlier.on_ground AND batch_time - earlier.batch_time <= 900 GROUP BY ALL"""


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each aircraft's consecutive reports with the same emergency code into episodes.

    Returns one row per episode with its minimum vertical rate. A different code or a gap of over 15 minutes
    ends an episode, and ``ongoing`` is true if it includes the latest snapshot.
    """
    return tracks.detect_emergency_episodes(read_all_flights(spark, data_dir))


EMERGENCY_EPISODES_SQL = f"""
SELECT icao24, min(batch_time) AS start_time, max(batch_time) AS end_time, {ALERT_LABEL} AS alert, count(*) AS reports,
    min(vertical_rate_fpm) AS min_vertical_rate_fpm,
    max(batch_time) = (SELECT max(batch_time) FROM state_vectors) AS ongoing
FROM {with_run_ids(f"(SELECT * FROM {select_staged_flights()} WHERE squawk IS NOT NULL)", "squawk", 900)}
WHERE {IS_EMERGENCY} GROUP BY icao24, run, squawk"""


def callsign_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each aircraft's callsigns for point-in-time joins.

    Returns one row per run of reports with the same callsign, with its airline. A period is valid from its
    first report until the next period starts; the current period has a null ``valid_to``.
    """
    return tracks.build_callsign_periods(
        *read_tables(spark, data_dir, "state_vectors", "airlines")
    )


CALLSIGN_PERIODS_SQL = f"""
SELECT icao24, min(batch_time) AS valid_from,
    lead(min(batch_time)) OVER (PARTITION BY icao24 ORDER BY run) AS valid_to, callsign, airline, count(*) AS reports
FROM {with_run_ids(with_airline("(SELECT * FROM state_vectors WHERE callsign <> '')", "NULL"), "callsign")}
GROUP BY icao24, run, callsign, airline"""


def fill_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing callsign, altitude and squawk values for each aircraft.

    Returns one row per report. Only values actually reported in the preceding 15 minutes are carried forward,
    and ``filled`` counts the imputed fields.
    """
    return tracks.fill_missing_fields(read_history(spark, data_dir))


FILL_MISSING_FIELDS_SQL = f"""
SELECT batch_time, icao24, c AS callsign, b AS baro_altitude, s AS squawk,
    (c IS DISTINCT FROM f.callsign)::INT + (b IS DISTINCT FROM f.baro_altitude)::INT
        + (s IS DISTINCT FROM f.squawk)::INT AS filled
FROM (
    SELECT *, last_value(callsign IGNORE NULLS) OVER recent AS c,
        last_value(baro_altitude IGNORE NULLS) OVER recent AS b, last_value(squawk IGNORE NULLS) OVER recent AS s
    FROM {select_staged_flights()} WINDOW recent AS ({AIRCRAFT_WINDOW} RANGE 900 PRECEDING)) f"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks onto a common five-minute time grid for comparison and animation.

    Returns one row per aircraft and grid time that matches a report or falls between two at most 15 minutes
    apart. Values are linearly interpolated, using the shorter arc for longitude, and never extrapolated.
    """
    return tracks.resample_tracks(read_history(spark, data_dir))


RESAMPLE_TRACKS_SQL = f"""
WITH points AS (SELECT * FROM state_vectors WHERE {COORDINATES_IN_RANGE}),
ticks AS (
    SELECT *, unnest(range(floor(a.batch_time / 300)::BIGINT * 300 + 300, batch_time, 300)) AS grid_time
    FROM (SELECT *, lag(points) OVER ({AIRCRAFT_WINDOW}) AS a FROM points) WHERE batch_time - a.batch_time <= 900)
SELECT icao24, batch_time AS grid_time, latitude, longitude, baro_altitude, false AS interpolated
FROM points WHERE batch_time % 300 = 0
UNION ALL
SELECT icao24, grid_time, a.latitude + (latitude - a.latitude) * part,
    (a.longitude + ((longitude - a.longitude + 540) % 360 - 180) * part + 540) % 360 - 180,
    a.baro_altitude + (baro_altitude - a.baro_altitude) * part, true
FROM (SELECT *, (grid_time - a.batch_time) / (batch_time - a.batch_time) AS part FROM ticks)"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed for map playback within a 5 km tolerance.

    Returns the retained reports. Error is measured against the position interpolated at the same timestamp,
    which preserves stops and speed changes as well as turns.
    """
    return simplify.simplify_tracks(read_history(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect losses of separation between en-route aircraft in the history.

    Returns one row per snapshot and pair of airborne aircraft at or above 18,000 ft that are at most 5 km apart
    horizontally and less than 1,000 ft vertically. The lower ICAO address comes first.
    """
    return separation.close_encounters(read_all_flights(spark, data_dir))


CLOSE_ENCOUNTERS_SQL = f"""
WITH en_route AS (SELECT * FROM {select_staged_flights()} WHERE NOT on_ground AND altitude_ft >= 18000)
SELECT a.batch_time, a.icao24 AS icao24_a, b.icao24 AS icao24_b, {km_between("a", "b")} AS distance_km,
    abs(a.altitude_ft - b.altitude_ft) AS vertical_ft
FROM {join_within_km("en_route", "en_route", 5)}
WHERE a.batch_time = b.batch_time AND a.icao24 < b.icao24 AND vertical_ft < 1000"""


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group close encounters into episodes, to distinguish a single crossing from sustained proximity.

    Returns one row per aircraft pair and run of encounters at most 15 minutes apart, with the separation and
    time at closest approach.
    """
    return separation.build_encounter_episodes(close_encounters(spark, data_dir))


_BY_PAIR = "PARTITION BY icao24_a, icao24_b ORDER BY batch_time"

ENCOUNTER_EPISODES_SQL = f"""
SELECT icao24_a, icao24_b, min(batch_time) AS start_time, max(batch_time) AS end_time, count(*) AS snapshots,
    min(distance_km) AS distance_km, first(vertical_ft ORDER BY distance_km, vertical_ft) AS vertical_ft,
    first(batch_time ORDER BY distance_km, vertical_ft, batch_time) AS closest_time
FROM {with_run_ids(f"({CLOSE_ENCOUNTERS_SQL})", "true", 900, _BY_PAIR)} GROUP BY icao24_a, icao24_b, run"""


def traffic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find congested airspace using connected components, linking aircraft at most 5 km apart.

    Returns one row per snapshot and airborne aircraft in a cluster of two or more. ``cluster`` is the lowest
    ICAO address in the cluster and ``aircraft`` is the cluster size.
    """
    return separation.traffic_clusters(read_history(spark, data_dir))


TRAFFIC_CLUSTERS_SQL = f"""
WITH RECURSIVE airborne AS (SELECT * FROM state_vectors WHERE NOT on_ground),
neighbours AS MATERIALIZED (
    SELECT a.batch_time, a.icao24, b.icao24 AS other FROM {join_within_km("airborne", "airborne", 5)}
    WHERE a.batch_time = b.batch_time AND a.icao24 <> b.icao24),
reached AS (
    SELECT * FROM neighbours
    UNION SELECT r.batch_time, r.icao24, n.other
    FROM reached r JOIN neighbours n ON n.batch_time = r.batch_time AND n.icao24 = r.other)
SELECT batch_time, icao24, min(other) AS cluster, count(*) AS aircraft FROM reached GROUP BY ALL"""
