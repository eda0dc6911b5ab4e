"""Jobs that apply the anomaly rules to the latest snapshot or the full history."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tailwatch.operators import anomalies
from tailwatch.plans.definitions import (
    CURRENT_FLIGHTS,
    LATEST_FLIGHTS,
    select_staged_flights,
    with_run_ids,
    with_airline,
    with_rules,
)
from tailwatch.plans.inputs import (
    read_all_flights,
    read_latest_flights,
    create_warehouse_with_current_flights,
)
from tailwatch.sources.datasets import read_table
from tailwatch.warehouse import reports


def steep_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current flights descending at 2,500 ft/min or faster."""
    return anomalies.filter_steep_descents(read_latest_flights(spark, data_dir))


STEEP_DESCENT_SQL = f"SELECT * FROM {LATEST_FLIGHTS} WHERE vertical_rate_fpm <= -2500"


def steep_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current flights climbing at 3,000 ft/min or faster."""
    return anomalies.filter_steep_climbs(read_latest_flights(spark, data_dir))


STEEP_CLIMB_SQL = f"SELECT * FROM {LATEST_FLIGHTS} WHERE vertical_rate_fpm >= 3000"


def overspeeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current flights with a ground speed of 650 knots or more."""
    return anomalies.filter_overspeed(read_latest_flights(spark, data_dir))


OVERSPEEDING_SQL = f"SELECT * FROM {LATEST_FLIGHTS} WHERE speed_kts >= 650"


def extreme_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current flights at 50,000 ft or above."""
    return anomalies.filter_extreme_altitude(read_latest_flights(spark, data_dir))


EXTREME_ALTITUDE_SQL = f"SELECT * FROM {LATEST_FLIGHTS} WHERE altitude_ft >= 50000"


def flag_anomalies(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Apply the anomaly rules to the full history to review past alerts.

    Returns one row per report and violated rule, with the rule's label in ``anomaly``.
    """
    return anomalies.flag_anomalies(read_all_flights(spark, data_dir), thresholds)


FLAG_ANOMALIES_SQL = f"SELECT anomaly, * EXCLUDE (anomaly, rule, reading, hit) FROM {with_rules(select_staged_flights())} WHERE hit"


def anomaly_report(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """List aircraft in the current-flights mart that breach a descent, climb, speed or altitude threshold.

    Returns one row per aircraft and violated rule, labelled with the configured threshold. Thresholds are
    inclusive, null values are never flagged, and aircraft on the ground are included.
    """
    return reports.anomaly_report(
        create_warehouse_with_current_flights(spark, data_dir), thresholds
    )["flagged"]


ANOMALY_REPORT_SQL = f"""
SELECT anomaly, icao24, callsign, airline, origin_country, altitude_ft, speed_kts, vertical_rate_fpm, on_ground,
    nearest_airport
FROM {with_rules(CURRENT_FLIGHTS)} WHERE hit"""


def anomaly_counts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the current aircraft violating each rule, for the four counters above the anomaly listing.

    Always returns one row per rule, even if its count is zero.
    """
    return anomalies.count_anomalies(read_latest_flights(spark, data_dir), thresholds)


ANOMALY_COUNTS_SQL = f"""
SELECT rule, count(*) FILTER (hit) AS aircraft
FROM (SELECT unnest(['Steep descent', 'Steep climb', 'Overspeed', 'Extreme altitude']) AS rule)
LEFT JOIN {with_rules(LATEST_FLIGHTS)} USING (rule) GROUP BY rule"""


def anomaly_rates(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute anomaly rates per airline, so airlines can be compared regardless of traffic volume.

    Returns one row per airline and rule: the number of reports with a non-null reading, the number flagged,
    the distinct aircraft flagged, and the flagged percentage.
    """
    return anomalies.compute_anomaly_rates(
        read_all_flights(spark, data_dir),
        read_table(spark, data_dir, "airlines"),
        thresholds,
    )


ANOMALY_RATES_SQL = f"""
SELECT airline, rule, count(reading) AS measured, count(*) FILTER (hit) AS flagged,
    count(DISTINCT icao24) FILTER (hit) AS aircraft, 100 * flagged / nullif(measured, 0) AS flagged_pct
FROM {with_rules(with_airline(select_staged_flights()))} GROUP BY airline, rule"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every selectable threshold against the history to help tune alert volume.

    Returns one row per rule and threshold, including zero counts, with the number of reports, distinct aircraft
    and distinct snapshots that would have been flagged.
    """
    return anomalies.sweep_thresholds(read_all_flights(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT t.rule, threshold::INT AS threshold, count(icao24) AS reports, count(DISTINCT icao24) AS aircraft,
    count(DISTINCT batch_time) AS snapshots
FROM (
    SELECT rule, unnest(generate_series(low, high, step)) AS threshold
    FROM (VALUES ('Steep descent', 1000, 6000, 250), ('Steep climb', 1000, 6000, 250), ('Overspeed', 400, 800, 10),
        ('Extreme altitude', 40000, 60000, 1000)) v(rule, low, high, step)) t
LEFT JOIN {with_rules(select_staged_flights())} r
    ON r.rule = t.rule AND CASE r.rule WHEN 'Steep descent' THEN -reading ELSE reading END >= threshold
GROUP BY ALL"""


def anomaly_episodes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect sustained anomalies, excluding one-off sensor spikes.

    Returns one row per episode: two or more consecutive reports from an aircraft that violate the same rule and
    are at most 15 minutes apart. ``peak`` is the episode's most extreme value.
    """
    return anomalies.detect_anomaly_episodes(
        read_all_flights(spark, data_dir), thresholds
    )


ANOMALY_EPISODES_SQL = f"""
SELECT icao24, rule, min(batch_time) AS start_time, max(batch_time) AS end_time, count(*) AS reports,
    CASE rule WHEN 'Steep descent' THEN min(reading) ELSE max(reading) END AS peak
FROM {with_run_ids(with_rules(select_staged_flights()), "hit", 900, "PARTITION BY icao24, rule ORDER BY batch_time")}
WHERE hit GROUP BY icao24, rule, run HAVING count(*) > 1"""
