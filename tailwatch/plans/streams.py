"""Streaming jobs that process all available files of a source table and return the resulting table.

Live tables include late-arriving rows and are independent of arrival order. A job resumes from a previous
run when given its ``path``; otherwise it starts a new run in the shared scratch directory.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.operators.loads import get_first_deliveries
from tailwatch.plans.definitions import (
    ALERT_LABEL,
    IS_EMERGENCY,
    HISTORY_CANDIDATES,
    POSITIONED_STATES,
    BATCH_QUALITY,
    QUALITY_AGGREGATES,
    STAGED_CANDIDATES,
    STATE_COLUMNS,
    enriched,
    select_staged_flights,
    floor_to,
    select_on_time_rows,
    metrics,
    select_latest_snapshot,
    with_run_ids,
    stored,
    with_airline,
    with_hub,
    with_rules,
)
from tailwatch.plans.feed import PAYLOAD_OFFERS
from tailwatch.plans.inputs import create_warehouse
from tailwatch.plans.live import open_live_table
from tailwatch.runtime import new_scratch_path
from tailwatch.sources.datasets import read_table, stream_table
from tailwatch.streaming import ingest
from tailwatch.warehouse.ingest import refresh
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.reports import snapshot_audit_report


def _catch_up_live_table(
    spark: SparkSession, data_dir: str, name: str, path: str | None
) -> DataFrame:
    """Resume the live table at ``path``, or create one, and return it after processing all available files."""
    table, stream = open_live_table(
        spark, name, data_dir, path or new_scratch_path(spark, name)
    )
    return table.catch_up(stream)


def ingest_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payload files as they arrive, keeping the history and both marts up to date.

    Invalid payloads are quarantined without stopping the stream. Returns the write-once metrics mart, whose
    contents do not depend on the number of runs per micro-batch.
    """
    warehouse = create_warehouse(spark, data_dir, seeds=True, history=True)
    payload_stream = stream_table(spark, data_dir, "feed_payloads")
    ingest.start_ingest_loop(
        spark, warehouse.root, payload_stream, interval_s=None
    ).awaitTermination()
    return warehouse.metrics.read()


INGEST_LOOP_SQL = f"SELECT * FROM {metrics(select_on_time_rows(stored(HISTORY_CANDIDATES, PAYLOAD_OFFERS)))}"


def refresh_beside_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh from staged loads concurrently with streaming ingestion, then check warehouse consistency.

    Returns one row per snapshot with its row count and distinct ``aircraft`` count in the history, and its
    aircraft count in the current-flights mart. ``metrics_sound`` is true if an on-time snapshot has exactly one
    metrics row or a late snapshot has none. Lock acquisition order determines which snapshots are late, but
    does not affect the output.
    """
    warehouse = create_warehouse(spark, data_dir, seeds=True, history=True)
    ingest_query = ingest.stream_ingest(
        warehouse, stream_table(spark, data_dir, "feed_payloads"), interval_s=0
    )
    try:
        refresh(
            Warehouse.open(spark, warehouse.root),
            staged=read_table(spark, data_dir, "staged_states"),
        )
        ingest_query.processAllAvailable()
    finally:
        ingest_query.stop()
    raw_df = warehouse.raw.read()
    count_dfs = [
        raw_df.groupBy("batch_time").agg(F.count_distinct("icao24").alias("aircraft")),
        warehouse.current.read()
        .groupBy("batch_time")
        .agg(F.count("*").alias("current_aircraft")),
        warehouse.metrics.read()
        .groupBy("batch_time")
        .agg(F.count("*").alias("metrics_rows")),
    ]
    snapshots_df = reduce(
        lambda left, right: left.join(right, "batch_time", "left"),
        count_dfs,
        get_first_deliveries(raw_df),
    )
    has_expected_metrics_rows = (
        F.col("metrics_rows") == F.when(F.col("late"), 0).otherwise(1)
    ).alias("metrics_sound")
    return snapshots_df.fillna(0).select(
        "batch_time",
        "raw_rows",
        "aircraft",
        "current_aircraft",
        has_expected_metrics_rows,
    )


REFRESH_BESIDE_LOOP_SQL = f"""
WITH raw AS {stored(HISTORY_CANDIDATES, STAGED_CANDIDATES, PAYLOAD_OFFERS)}
SELECT batch_time, count(*) AS raw_rows, count(DISTINCT icao24) AS aircraft,
    count(nearest_airport_km) AS current_aircraft, true AS metrics_sound
FROM raw LEFT JOIN {enriched(select_latest_snapshot("raw"))} USING (batch_time, icao24) GROUP BY batch_time"""


def stream_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged loads into an empty warehouse and return a snapshot audit report.

    Returns one row per stored snapshot. A ``late`` snapshot is written to the history but has no metrics and
    never becomes current. ``metrics_aircraft`` is less than ``raw_rows`` if later loads completed the snapshot.
    """
    warehouse = create_warehouse(spark, data_dir)
    ingest.stream_loads(
        warehouse, stream_table(spark, data_dir, "staged_states"), interval_s=None
    ).awaitTermination()
    return snapshot_audit_report(warehouse)


STREAM_LATE_BATCHES_SQL = f"""
WITH raw AS {stored(STAGED_CANDIDATES)}
SELECT batch_time, min(load_id) AS first_load_id, count(*) AS raw_rows, total_aircraft IS NULL AS late,
    total_aircraft AS metrics_aircraft, batch_time = max(batch_time) OVER () AS is_current
FROM raw LEFT JOIN {metrics(select_on_time_rows("raw"))} USING (batch_time) GROUP BY batch_time, total_aircraft"""


def stream_batch_quality(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Update the quality table incrementally, so that reads do not rescan the history.

    Returns one row per snapshot, as in ``batch_quality``. ``below_threshold`` flags altitude coverage under 90%.
    """
    return _catch_up_live_table(spark, data_dir, "batch_quality", path)


STREAM_BATCH_QUALITY_SQL = (
    f"SELECT *, altitude_cov < 90 AS below_threshold FROM {BATCH_QUALITY}"
)


def stream_emergency_alerts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Maintain an emergency log that, unlike the active alerts, persists across snapshots.

    Returns one row per aircraft and emergency code with the first and last report times, the report count, and
    the callsign and nearest hub from the latest report.
    """
    return _catch_up_live_table(spark, data_dir, "emergency_alerts", path)


STREAM_EMERGENCY_ALERTS_SQL = f"""
WITH emergencies AS (SELECT *, {ALERT_LABEL} AS alert FROM {select_staged_flights()} WHERE {IS_EMERGENCY})
SELECT icao24, e.alert, min(batch_time) AS first_time, max(batch_time) AS last_time, count(*) AS reports,
    last(e.callsign ORDER BY batch_time) AS callsign, last(nearest_airport ORDER BY batch_time) AS hub,
    last(nearest_airport_km ORDER BY batch_time) AS hub_km
FROM emergencies e LEFT JOIN {with_hub("emergencies")} USING (batch_time, icao24) GROUP BY ALL"""


def stream_anomaly_windows(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Count anomalies in sliding windows as reports arrive, to detect bursts.

    Returns one row per rule and 15-minute window, sliding every 5 minutes, with counts of matching reports and
    distinct aircraft.
    """
    return _catch_up_live_table(spark, data_dir, "anomaly_windows", path)


STREAM_ANOMALY_WINDOWS_SQL = f"""
SELECT {floor_to(300)} - earlier_s AS window_start, rule, count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM (SELECT *, unnest([0, 300, 600]) AS earlier_s FROM {with_rules(select_staged_flights())} WHERE hit) GROUP BY ALL"""


def stream_airline_activity(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Aggregate airline activity in 15-minute tumbling windows as reports arrive.

    Returns one row per window and airline with mean altitude and counts of reports, airborne reports and
    distinct aircraft.
    """
    return _catch_up_live_table(spark, data_dir, "airline_activity", path)


STREAM_AIRLINE_ACTIVITY_SQL = f"""
SELECT {floor_to(900)} AS window_start, airline, count(*) AS reports,
    count(*) FILTER (NOT on_ground) AS airborne_reports, count(DISTINCT icao24) AS aircraft,
    round(avg(altitude_ft))::BIGINT AS avg_altitude_ft
FROM {with_airline(select_staged_flights())} GROUP BY ALL"""


def stream_last_known(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Maintain each aircraft's last known state, so that it can be queried after leaving the feed.

    Returns one row per aircraft, seeded from the history and upserted from the staged rows. Late or duplicate
    rows never overwrite newer ones.
    """
    return _catch_up_live_table(spark, data_dir, "last_known", path)


STREAM_LAST_KNOWN_SQL = f"""
SELECT {STATE_COLUMNS} FROM (SELECT * FROM state_vectors UNION ALL BY NAME SELECT * FROM {POSITIONED_STATES})
WHERE icao24 IS NOT NULL AND batch_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY batch_time DESC, load_id NULLS FIRST, stage_id) = 1"""


def stream_contact_sessions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Sessionize each aircraft's reports to detect loss of contact while airborne.

    Returns one row per session of reports at most 15 minutes apart. A session is ``closed`` once the feed's
    event time is over 15 minutes past its end. ``lost_airborne`` flags closed sessions that ended airborne.
    """
    return _catch_up_live_table(spark, data_dir, "contact_sessions", path)


STREAM_CONTACT_SESSIONS_SQL = f"""
SELECT * EXCLUDE (airborne), closed AND airborne AS lost_airborne
FROM (
    SELECT icao24, min(batch_time) AS start_time, max(batch_time) AS end_time, count(*) AS reports,
        last(latitude ORDER BY batch_time) AS last_latitude, last(longitude ORDER BY batch_time) AS last_longitude,
        max(max(batch_time)) OVER () - max(batch_time) > 900 AS closed,
        last(on_ground ORDER BY batch_time) IS false AS airborne
    FROM {with_run_ids("state_vectors", "true", 900)} GROUP BY icao24, run)"""


def stream_emergency_descents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Join emergency squawks to steep descents as they arrive, to detect possible loss of cabin pressure.

    Returns one row per pair of an emergency report and a descent of at least 2,500 ft/min by the same aircraft,
    at most 15 minutes apart in either order.
    """
    return _catch_up_live_table(spark, data_dir, "emergency_descents", path)


STREAM_EMERGENCY_DESCENTS_SQL = f"""
SELECT icao24, e.batch_time AS emergency_time, d.batch_time AS descent_time, e.squawk, d.vertical_rate_fpm
FROM state_vectors e JOIN {select_staged_flights()} d USING (icao24)
WHERE e.{IS_EMERGENCY} AND d.vertical_rate_fpm <= -2500 AND abs(e.batch_time - d.batch_time) <= 900"""


def stream_region_coverage(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Update regional quality metrics incrementally, without rescanning the history.

    Returns the same rows as ``coverage_by_region``: one per 10-degree grid cell, including out-of-range cells.
    """
    return _catch_up_live_table(spark, data_dir, "region_coverage", path)


STREAM_REGION_COVERAGE_SQL = f"""
SELECT floor(latitude / 10)::INT AS cell_y, floor(longitude / 10)::INT AS cell_x, {QUALITY_AGGREGATES}
FROM state_vectors GROUP BY ALL"""
