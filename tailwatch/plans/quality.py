"""Data quality jobs that check the history's coverage, timeliness and plausibility."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.operators import plausibility, quality, reception
from tailwatch.plans.definitions import (
    AIRCRAFT_WINDOW,
    COORDINATES_IN_RANGE,
    BATCH_QUALITY,
    QUALITY_AGGREGATES,
    select_staged_flights,
    floor_to,
    km_between,
    with_run_ids,
    percent,
    with_airline,
)
from tailwatch.plans.inputs import read_all_flights
from tailwatch.runtime import new_scratch_path
from tailwatch.sources.datasets import read_history, read_latest_snapshots, read_tables
from tailwatch.warehouse import reports


def _last_write_time(history_df: DataFrame) -> Column:
    """Return the latest ``ingested_at`` in epoch seconds, used as the reference time for age checks."""
    return history_df.agg(F.unix_seconds(F.max("ingested_at"))).scalar()


_AGE_S = "(SELECT floor(epoch_us(max(ingested_at)) / 1e6)::BIGINT FROM state_vectors) - batch_time AS age_s"


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-snapshot completeness and freshness metrics that all quality views build on.

    Returns one row per snapshot with its row count, altitude, callsign and squawk coverage, and the
    percentage of positions at most 30 seconds old. Percentages are rounded to one decimal place.
    """
    return quality.batch_quality(read_history(spark, data_dir))


BATCH_QUALITY_SQL = f"SELECT * FROM {BATCH_QUALITY}"


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute altitude, callsign and squawk coverage for each snapshot.

    An empty callsign counts as missing, but an empty squawk counts as present.
    """
    return quality.compute_field_coverage(read_history(spark, data_dir))


FIELD_COVERAGE_SQL = (
    f"SELECT * EXCLUDE (snapshot_ts, fresh_pos_pct) FROM {BATCH_QUALITY}"
)


def position_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each snapshot's positions that are at most 30 seconds old.

    A position with a null timestamp does not count as fresh.
    """
    return quality.compute_position_freshness(read_history(spark, data_dir))


POSITION_FRESHNESS_SQL = f"SELECT batch_time, fresh_pos_pct FROM {BATCH_QUALITY}"


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return altitude coverage, freshness and row count per snapshot, in time order, for the quality charts."""
    return quality.get_quality_trend(batch_quality(spark, data_dir))


QUALITY_TREND_SQL = f'SELECT snapshot_ts, altitude_cov, fresh_pos_pct, "rows" FROM {BATCH_QUALITY} ORDER BY batch_time'


def recent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics for the latest 20 snapshots, to distinguish transient from sustained drops.

    Rows are sorted newest first. ``below_threshold`` flags altitude coverage under 90%.
    """
    return quality.recent_batches(
        quality.batch_quality(read_latest_snapshots(spark, data_dir, snapshots=20))
    )


RECENT_BATCHES_SQL = f"""
SELECT * EXCLUDE (batch_time), altitude_cov < 90 AS below_threshold FROM {BATCH_QUALITY} ORDER BY batch_time DESC LIMIT 20"""


def batch_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the latest snapshot as of the history's last write."""
    history_df = read_history(spark, data_dir)
    return quality.compute_batch_age(history_df, _last_write_time(history_df))


BATCH_AGE_SQL = f"SELECT batch_time, {_AGE_S} FROM (SELECT max(batch_time) AS batch_time FROM state_vectors)"


def latest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's age, row count, altitude coverage and position freshness."""
    latest_quality_df = quality.batch_quality(read_latest_snapshots(spark, data_dir))
    return quality.get_latest_quality(
        latest_quality_df, _last_write_time(read_history(spark, data_dir))
    )


LATEST_QUALITY_SQL = f"""
SELECT batch_time, age_s, floor(age_s / 60)::BIGINT || 'm ' || (age_s % 60 + 60) % 60 || 's' AS age_text, "rows",
    altitude_cov, fresh_pos_pct
FROM (SELECT *, {_AGE_S} FROM {BATCH_QUALITY}) ORDER BY batch_time DESC LIMIT 1"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the newest snapshot alone, which is all that a health probe needs.

    The verdict is that of ``quality_report``, but older snapshots are not profiled.
    """
    latest_quality_df = quality.batch_quality(read_latest_snapshots(spark, data_dir))
    return quality.evaluate_quality_gate(
        latest_quality_df, _last_write_time(read_history(spark, data_dir))
    )


QUALITY_GATE_SQL = f"""
SELECT *, age_s > 900 AS stale, altitude_cov < 90 AS low_coverage, NOT (stale OR low_coverage) AS healthy,
    concat_ws(' · ',
        CASE WHEN stale THEN 'latest batch is ' || floor(age_s / 60)::BIGINT || 'm old (> 15m)' END,
        CASE WHEN low_coverage THEN printf('altitude coverage %.1f%% (< 90%%)', altitude_cov) END) AS message
FROM ({LATEST_QUALITY_SQL})"""


def quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: int | None = None,
    min_cov: float = quality.MIN_COVERAGE,
    max_age_min: float = quality.MAX_AGE_MIN,
) -> DataFrame:
    """Publish the data quality report and return the quality gate result for the latest snapshot.

    Writes the trend, recent snapshots and gate result as tables. The gate flags ``stale`` when age exceeds
    ``max_age_min`` and ``low_coverage`` when coverage is below ``min_cov``, and describes both in ``message``.
    The input directory is an archive, so age is measured at its last write unless ``as_of`` is provided.
    """
    history_df = read_history(spark, data_dir)
    report = reports.quality_report(
        history_df,
        _last_write_time(history_df) if as_of is None else as_of,
        min_cov,
        max_age_min,
    )
    return reports.publish_report(
        spark, report, new_scratch_path(spark, "quality-report")
    )["gate"]


QUALITY_REPORT_SQL = QUALITY_GATE_SQL


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when the quality gate would have failed, to track feed reliability.

    Returns one row per incident. A ``stale`` incident lasts from 15 minutes after a snapshot until the next
    snapshot. A ``low_coverage`` incident spans consecutive snapshots under 90% altitude coverage and ends at
    the first snapshot that meets the threshold.
    """
    return quality.find_quality_incidents(batch_quality(spark, data_dir))


QUALITY_INCIDENTS_SQL = f"""
WITH snapshots AS (SELECT *, lead(batch_time) OVER (ORDER BY batch_time) AS next_time FROM {BATCH_QUALITY})
SELECT 'stale' AS kind, batch_time + 900 AS start_time, next_time AS end_time, 0::BIGINT AS snapshots,
    NULL::DOUBLE AS worst_cov
FROM snapshots WHERE next_time - batch_time > 900
UNION ALL
SELECT 'low_coverage', min(batch_time), last(next_time ORDER BY batch_time), count(*), min(altitude_cov)
FROM {with_run_ids("snapshots", "altitude_cov < 90", window="ORDER BY batch_time")}
WHERE altitude_cov < 90 GROUP BY run"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency, which determines how long consumers must wait for a complete snapshot.

    Returns one row per snapshot with its delivery count, minimum and maximum delay, and the number of rows
    ingested after a row from a newer snapshot.
    """
    return quality.summarize_late_arrivals(read_history(spark, data_dir))


LATE_ARRIVALS_SQL = """
SELECT batch_time, count(*) AS reports, count(DISTINCT ingested_at) AS deliveries, min(delay_s) AS min_delay_s,
    max(delay_s) AS max_delay_s, count(*) FILTER (ingested_at > overtaken_at) AS late_reports
FROM (
    SELECT *, floor(epoch_us(ingested_at) / 1e6)::BIGINT - batch_time AS delay_s,
        min(ingested_at) OVER (ORDER BY batch_time RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at
    FROM state_vectors)
GROUP BY batch_time"""


def coverage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quality metrics by region, to distinguish poor local reception from a feed-wide failure.

    Returns one row per 10-degree grid cell that has reports, with the same percentages as ``batch_quality``.
    """
    return quality.compute_coverage_by_region(read_history(spark, data_dir))


COVERAGE_BY_REGION_SQL = f"""
SELECT floor(latitude / 10)::INT AS cell_y, floor(longitude / 10)::INT AS cell_x, {QUALITY_AGGREGATES}
FROM state_vectors GROUP BY ALL"""


def implausible_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible positions in the history that would distort tracks and distances.

    ``reason`` is ``out_of_range``, ``zero_position`` or ``jump``. A jump is a position whose distance from the
    aircraft's previous valid position exceeds 100 km plus 0.5 km per elapsed second.
    """
    return plausibility.find_implausible_positions(read_history(spark, data_dir))


IMPLAUSIBLE_POSITIONS_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN NOT ({COORDINATES_IN_RANGE}) THEN 'out_of_range' WHEN latitude = 0 AND longitude = 0 THEN 'zero_position' END
        AS reason
    FROM state_vectors)
SELECT batch_time, icao24, 'jump' AS reason, {km_between("earlier", "here")} AS distance_km,
    batch_time - earlier.batch_time AS elapsed_s
FROM (SELECT *, lag(judged) OVER ({AIRCRAFT_WINDOW}) AS earlier FROM judged WHERE reason IS NULL) here
WHERE distance_km > 100 + elapsed_s / 2
UNION ALL SELECT batch_time, icao24, reason, NULL, NULL FROM judged WHERE reason IS NOT NULL"""


def frozen_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aircraft that the feed kept reporting after their position stopped updating.

    Returns one row per run of two or more reports with the same ``time_position`` whose lag exceeds 30 seconds.
    """
    return plausibility.frozen_positions(read_history(spark, data_dir))


FROZEN_POSITIONS_SQL = f"""
SELECT icao24, min(batch_time) AS start_time, max(batch_time) AS end_time, time_position, count(*) AS reports,
    end_time - time_position AS max_lag_s
FROM {with_run_ids("(SELECT * FROM state_vectors WHERE time_position IS NOT NULL)", "time_position")}
GROUP BY icao24, run, time_position HAVING reports > 1 AND max_lag_s > 30"""


def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callsigns that are ambiguous because multiple aircraft used them in the same snapshot.

    Returns one row per callsign, ignoring case and padding, with the number of affected snapshots, the first
    and last conflict times, the maximum aircraft count in one snapshot, and the total distinct aircraft count.
    """
    return plausibility.find_callsign_conflicts(read_history(spark, data_dir))


CALLSIGN_CONFLICTS_SQL = """
SELECT plain AS callsign, count(DISTINCT batch_time) AS snapshots, min(batch_time) AS first_time,
    max(batch_time) AS last_time, max(users) AS max_aircraft, count(DISTINCT icao24) AS aircraft
FROM (
    SELECT *, upper(trim(callsign, ' ')) AS plain, count(*) OVER (PARTITION BY plain, batch_time) AS users
    FROM state_vectors)
WHERE plain <> '' AND users > 1 GROUP BY plain"""


def unmatched_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callsign prefixes missing from the airline lookup table and measure the traffic they affect.

    Returns one row per three-letter prefix with no airline name, with its report count, distinct aircraft count
    and most frequent origin country, which helps identify the airline.
    """
    return plausibility.find_unmatched_prefixes(
        *read_tables(spark, data_dir, "state_vectors", "airlines")
    )


UNMATCHED_PREFIXES_SQL = f"""
SELECT prefix, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
    first(origin_country ORDER BY from_country DESC, origin_country) AS top_country
FROM (
    SELECT *, upper(left(callsign, 3)) AS prefix,
        count(origin_country) OVER (PARTITION BY prefix, origin_country) AS from_country
    FROM {with_airline("state_vectors", "NULL")} WHERE airline IS NULL)
WHERE regexp_full_match(prefix, '[A-Z]{{3}}') GROUP BY prefix"""


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated spikes in sensor readings, to distinguish false alerts from real ones.

    Returns one row per report and measure that is above or below both adjacent readings by over 15,000 ft,
    200 kts or 6,000 ft/min, with the interpolated value and whether the reading triggers an anomaly rule.
    """
    return plausibility.sensor_spikes(read_all_flights(spark, data_dir))


SENSOR_SPIKES_SQL = f"""
WITH readings AS (
    SELECT batch_time, icao24, unnest(['altitude_ft', 'speed_kts', 'vertical_rate_fpm']) AS measure,
        unnest([altitude_ft, speed_kts, vertical_rate_fpm]) AS reading, unnest([15000, 200, 6000]) AS size,
        unnest([altitude_ft >= 50000, speed_kts >= 650, vertical_rate_fpm NOT BETWEEN -2499 AND 2999]) AS alerted
    FROM {select_staged_flights()})
SELECT batch_time, icao24, measure, reading,
    round((a.reading * (b.batch_time - batch_time) + b.reading * (batch_time - a.batch_time))
        / (b.batch_time - a.batch_time))::BIGINT AS expected, alerted
FROM (
    SELECT *, lag(readings) OVER w AS a, lead(readings) OVER w AS b
    FROM readings WINDOW w AS (PARTITION BY icao24, measure ORDER BY batch_time))
WHERE batch_time - a.batch_time <= 900 AND b.batch_time - batch_time <= 900
    AND abs(reading - a.reading) > size AND abs(reading - b.reading) > size
    AND (reading > a.reading) = (reading > b.reading)"""


def reception_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions where airborne aircraft drop out of the feed, to guide receiver placement.

    Returns one row per 10-degree grid cell. ``steps`` counts airborne reports followed by another within
    an hour, and ``gaps`` counts the steps in which the aircraft missed at least one snapshot.
    """
    return reception.find_reception_gaps(read_history(spark, data_dir))


RECEPTION_GAPS_SQL = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY batch_time) AS poll FROM state_vectors)
SELECT floor(earlier.latitude / 10)::INT AS cell_y, floor(earlier.longitude / 10)::INT AS cell_x, count(*) AS steps,
    count(*) FILTER (poll - earlier.poll > 1) AS gaps,
    coalesce(sum(batch_time - earlier.batch_time) FILTER (poll - earlier.poll > 1), 0)::BIGINT AS silent_s,
    {percent("gaps", "steps")} AS gap_pct
FROM (SELECT *, lag(numbered) OVER ({AIRCRAFT_WINDOW}) AS earlier FROM numbered)
WHERE NOT on_ground AND NOT earlier.on_ground AND batch_time - earlier.batch_time <= 3600 GROUP BY cell_y, cell_x"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect snapshots with abnormal row counts, since coverage checks do not catch partial deliveries.

    Returns one row per snapshot whose row count deviates by over 15% from the preceding hour's mean.
    That hour must contain at least three snapshots.
    """
    return reception.detect_volume_anomalies(read_history(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
SELECT a.batch_time, CASE WHEN a."rows" < avg(b."rows") THEN 'drop' ELSE 'surge' END AS kind, a."rows",
    avg(b."rows") AS expected_rows, {percent('a."rows" * count(*)', 'sum(b."rows")')} AS pct_of_expected
FROM {BATCH_QUALITY} a JOIN {BATCH_QUALITY} b ON a.batch_time - b.batch_time BETWEEN 1 AND 3600
GROUP BY a.batch_time, a."rows"
HAVING abs(a."rows" * count(*) - sum(b."rows")) > 0.15 * sum(b."rows") AND count(*) >= 3"""


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift that type checks miss, such as a unit change from metres to feet.

    Returns one row per measure and hour whose preceding hour has reports. ``shift`` ranges from 0 for identical
    distributions to 1 for disjoint ones, and ``drifted`` is true when it exceeds 0.3.
    """
    return reception.value_drift(read_all_flights(spark, data_dir))


VALUE_DRIFT_SQL = f"""
WITH readings AS (
    SELECT {floor_to(3600)} AS hour_start, unnest(['altitude_ft', 'speed_kts', 'vertical_rate_fpm']) AS measure,
        unnest([altitude_ft / 5000, speed_kts / 50, (vertical_rate_fpm + 4500) / 1000]) AS steps,
        unnest([10, 14, 9]) AS last_bin
    FROM {select_staged_flights()}),
shares AS (
    SELECT hour_start, measure, bin, count(*) AS n, n / sum(n) OVER (PARTITION BY hour_start, measure) AS p
    FROM (SELECT *, CASE WHEN steps IS NULL THEN -1 ELSE least(greatest(floor(steps), 0), last_bin) END AS bin
        FROM readings)
    GROUP BY hour_start, measure, bin)
SELECT a.hour_start, a.measure, sum(a.n)::BIGINT AS reports,
    round(1 - sum(least(a.p, coalesce(b.p, 0))), 9) AS shift, shift > 0.3 AS drifted
FROM shares a LEFT JOIN shares b ON (b.hour_start + 3600, b.measure, b.bin) = (a.hour_start, a.measure, a.bin)
WHERE a.hour_start - 3600 IN (SELECT hour_start FROM shares) GROUP BY a.hour_start, a.measure"""
