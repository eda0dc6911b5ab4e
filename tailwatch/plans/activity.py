"""Jobs that aggregate flight activity over the full history."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.operators import metrics, staging, traffic
from tailwatch.plans import definitions
from tailwatch.plans.definitions import (
    AIRCRAFT_WINDOW,
    IS_EMERGENCY,
    COORDINATES_IN_RANGE,
    UTC_DATE,
    select_staged_flights,
    floor_to,
    with_airline,
    with_hub,
)
from tailwatch.sources.datasets import read_history, read_table, read_tables

_METRICS = definitions.metrics()


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the full history into the staging schema used by the marts and anomaly rules.

    Returns one row per report, with feet, knots and feet per minute alongside the metric values. Converted values
    are rounded to integers, half away from zero. Empty callsigns and squawks become null.
    """
    return staging.stage_flights(read_history(spark, data_dir))


STAGE_FLIGHTS_SQL = f"SELECT * FROM {select_staged_flights()}"


def activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity metrics for every snapshot, to backfill trends or validate the mart.

    Includes total, airborne and on-ground aircraft counts, distinct countries, mean altitude and speed, the exact
    95th-percentile altitude and the emergency count. Means include on-ground aircraft and ignore nulls.
    """
    return metrics.activity_metrics(stage_flights(spark, data_dir))


ACTIVITY_METRICS_SQL = f"SELECT * FROM {_METRICS}"


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, airborne and on-ground aircraft in each snapshot.

    Aircraft with a null ``on_ground`` are counted only in the total.
    """
    return metrics.count_by_status(stage_flights(spark, data_dir))


STATUS_COUNTS_SQL = (
    f"SELECT batch_time, total_aircraft, airborne, on_ground FROM {_METRICS}"
)


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct countries of registration in each snapshot."""
    return metrics.count_countries(stage_flights(spark, data_dir))


COUNTRY_COUNT_SQL = f"SELECT batch_time, countries FROM {_METRICS}"


def mean_altitude_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's mean altitude and speed, rounded to the nearest foot and knot."""
    return metrics.compute_mean_altitude_speed(stage_flights(spark, data_dir))


MEAN_ALTITUDE_SPEED_SQL = (
    f"SELECT batch_time, avg_altitude_ft, avg_speed_kts FROM {_METRICS}"
)


def p95_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's exact 95th-percentile altitude, which is robust to occasional outliers."""
    return metrics.compute_p95_altitude(stage_flights(spark, data_dir))


P95_ALTITUDE_SQL = f"SELECT batch_time, p95_altitude_ft FROM {_METRICS}"


def emergency_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft squawking 7500, 7600 or 7700 in each snapshot."""
    return metrics.count_emergencies(stage_flights(spark, data_dir))


EMERGENCY_COUNT_SQL = f"SELECT batch_time, emergencies FROM {_METRICS}"


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs for the latest snapshot directly from the history.

    A null mean altitude defaults to 0.
    """
    return metrics.get_latest_kpis(
        metrics.activity_metrics(
            staging.latest_snapshot(stage_flights(spark, data_dir))
        )
    )


LATEST_KPIS_SQL = f"""
SELECT batch_time, total_aircraft, airborne, on_ground, countries, coalesce(avg_altitude_ft, 0) AS avg_altitude_ft,
    emergencies
FROM {_METRICS} ORDER BY batch_time DESC LIMIT 1"""


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time series for the activity charts, smoothed over a time-based window to handle irregular polling.

    Returns one row per snapshot with the mean altitude, the airborne count, its change since the previous snapshot
    and its one-hour rolling mean. Gaps are not filled.
    """
    return metrics.compute_activity_trend(stage_flights(spark, data_dir))


ACTIVITY_TREND_SQL = f"""
SELECT snapshot_ts, airborne, avg_altitude_ft, airborne - lag(airborne) OVER (ORDER BY batch_time) AS airborne_change,
    avg(airborne) OVER (ORDER BY batch_time RANGE 3599 PRECEDING) AS airborne_hour_mean
FROM {_METRICS}"""


def airline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten airlines in each snapshot to track rank changes over time.

    Returns up to ten rows per snapshot. ``previous_place`` is the airline's rank in the previous snapshot, even if
    outside the top ten, or null if it had no aircraft in that snapshot.
    """
    return traffic.build_airline_leaderboard(
        *read_tables(spark, data_dir, "state_vectors", "airlines")
    )


AIRLINE_LEADERBOARD_SQL = f"""
WITH places AS (
    SELECT batch_time, airline, count(*) AS aircraft, dense_rank() OVER (ORDER BY batch_time) AS snapshot,
        row_number() OVER (PARTITION BY batch_time ORDER BY count(*) DESC, airline)::INT AS place
    FROM {with_airline("state_vectors")} GROUP BY batch_time, airline)
SELECT p.batch_time, p.place, p.airline, p.aircraft, q.place AS previous_place
FROM places p LEFT JOIN places q ON q.airline = p.airline AND q.snapshot = p.snapshot - 1 WHERE p.place <= 10"""


def hub_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic by hub, assigning each report to its nearest hub.

    Returns one row per hub and hour with the report count, distinct aircraft, the peak aircraft count in a snapshot
    and when it first occurred, and the number of aircraft that squawked an emergency.
    """
    return traffic.hub_traffic_hourly(
        *read_tables(spark, data_dir, "state_vectors", "airports")
    )


HUB_TRAFFIC_HOURLY_SQL = f"""
SELECT nearest_airport AS hub, {floor_to(3600)} AS hour_start, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
    max(present) AS peak_aircraft, first(batch_time ORDER BY present DESC, batch_time) AS peak_time,
    count(DISTINCT icao24) FILTER ({IS_EMERGENCY}) AS emergency_aircraft
FROM (SELECT *, count(*) OVER (PARTITION BY nearest_airport, batch_time) AS present FROM {with_hub("state_vectors")})
WHERE nearest_airport IS NOT NULL GROUP BY ALL"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a traffic cube by airline, country and hour so that any slice can be read without aggregating.

    ``level`` is the grouping ID: bits 4, 2 and 1 mark subtotals over airline, country and hour.
    Distinct aircraft counts are exact at every level.
    """
    return traffic.build_traffic_cube(
        *read_tables(spark, data_dir, "state_vectors", "airlines")
    )


TRAFFIC_CUBE_SQL = f"""
SELECT grouping(airline, origin_country, hour_start)::INT AS level, airline, origin_country, hour_start,
    count(*) AS reports, count(*) FILTER (NOT on_ground) AS airborne_reports,
    count(*) FILTER ({IS_EMERGENCY}) AS emergency_reports, count(DISTINCT icao24) AS aircraft
FROM (SELECT *, {floor_to(3600)} AS hour_start FROM {with_airline("state_vectors")})
GROUP BY CUBE (airline, origin_country, hour_start) HAVING count(*) > 0"""


def airline_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each airline's altitude and speed with percentiles, which are robust to sensor spikes.

    Returns one row per airline with the exact, interpolated median and 95th percentile of each measure over its
    airborne reports.
    """
    return traffic.compute_airline_percentiles(
        stage_flights(spark, data_dir), read_table(spark, data_dir, "airlines")
    )


AIRLINE_PERCENTILES_SQL = f"""
SELECT airline, count(*) AS reports,
    quantile_cont(altitude_ft, 0.5) AS p50_altitude_ft, quantile_cont(altitude_ft, 0.95) AS p95_altitude_ft,
    quantile_cont(speed_kts, 0.5) AS p50_speed_kts, quantile_cont(speed_kts, 0.95) AS p95_speed_kts
FROM {with_airline(select_staged_flights())} WHERE NOT on_ground GROUP BY airline"""


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate positions into heatmap cells, since the history is too large to plot point by point.

    Returns one row per zoom level and cell (4, 1 or 0.25 degrees wide) with the report count, distinct aircraft and
    mean altitude. Out-of-range coordinates are excluded.
    """
    return traffic.build_density_grid(stage_flights(spark, data_dir))


DENSITY_GRID_SQL = f"""
SELECT zoom, floor(latitude / degrees)::INT AS cell_y, floor(longitude / degrees)::INT AS cell_x, count(*) AS reports,
    count(DISTINCT icao24) AS aircraft, round(avg(altitude_ft))::BIGINT AS avg_altitude_ft
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([4, 1, 0.25]) AS degrees FROM {select_staged_flights()} WHERE {COORDINATES_IN_RANGE})
GROUP BY ALL"""


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure aircraft churn between snapshots, which a stable total count can hide.

    Returns one row per snapshot. Aircraft are counted as ``continued`` (also in the previous snapshot),
    ``first_seen`` or ``returned``. ``vanished`` counts aircraft from the previous snapshot that are now missing.
    """
    return traffic.snapshot_turnover(read_history(spark, data_dir))


SNAPSHOT_TURNOVER_SQL = f"""
SELECT *, lag(aircraft, 1, 0) OVER (ORDER BY batch_time) - continued AS vanished
FROM (
    SELECT batch_time, count(*) AS aircraft, count(*) FILTER (since = 1) AS continued,
        count(*) FILTER (since IS NULL) AS first_seen, count(*) FILTER (since > 1) AS returned
    FROM (
        SELECT batch_time, snapshot - lag(snapshot) OVER ({AIRCRAFT_WINDOW}) AS since
        FROM (SELECT *, dense_rank() OVER (ORDER BY batch_time) AS snapshot FROM state_vectors))
    GROUP BY batch_time)"""


def aircraft_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an aircraft dimension table for lookups by ICAO address, since the feed does not provide one.

    Returns one row per ``icao24`` with the first and last report times, report count, active days, and most frequent
    airline and country (ties broken alphabetically). ``countries`` greater than 1 indicates a shared address.
    """
    return traffic.build_aircraft_profiles(
        *read_tables(spark, data_dir, "state_vectors", "airlines")
    )


AIRCRAFT_PROFILES_SQL = f"""
SELECT icao24, min(batch_time) AS first_time, max(batch_time) AS last_time, count(*) AS reports,
    count(*) FILTER ({IS_EMERGENCY}) AS emergency_reports, count(DISTINCT {UTC_DATE}) AS days,
    first(airline ORDER BY for_airline DESC, airline) AS airline,
    first(origin_country ORDER BY from_country DESC, origin_country) AS origin_country,
    count(DISTINCT origin_country) AS countries
FROM (
    SELECT *, count(airline) OVER (PARTITION BY icao24, airline) AS for_airline,
        count(origin_country) OVER (PARTITION BY icao24, origin_country) AS from_country
    FROM {with_airline("state_vectors", "NULL")})
GROUP BY icao24"""
