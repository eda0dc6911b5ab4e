"""Jobs on the latest snapshot: the current-flights mart and the operations overview."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.operators import enrichment, overview
from tailwatch.plans import definitions
from tailwatch.plans.definitions import (
    ALERT_LABEL,
    CURRENT_FLIGHTS,
    IS_EMERGENCY,
    LATEST_FLIGHTS,
    STATE_COLUMNS,
    select_latest_snapshot,
    with_rules,
)
from tailwatch.plans.inputs import (
    read_enriched_flights,
    create_warehouse,
    read_latest_flights,
    read_enrichable_flights,
    create_warehouse_with_current_flights,
)
from tailwatch.runtime import run_concurrently
from tailwatch.schemas import STATE
from tailwatch.sources.datasets import read_history, read_latest_snapshots, read_table
from tailwatch.warehouse import marts, reports


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw rows of the latest snapshot, which defines the current state.

    Aircraft last seen in an earlier snapshot are excluded.
    """
    return read_latest_snapshots(spark, data_dir).select(STATE.names)


LATEST_SNAPSHOT_SQL = f"SELECT {STATE_COLUMNS} FROM {select_latest_snapshot()}"


def flights_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current-flights mart that backs the live views.

    Returns one row per aircraft in the latest snapshot, in feet, knots and feet per minute, enriched with the
    airline (by callsign prefix), emergency squawk label, and nearest hub with its distance in whole kilometres.
    Hub ties go to the lowest IATA code. Overwrites the staging table and the mart, then reads the mart back.
    """
    return create_warehouse_with_current_flights(spark, data_dir).current.read()


FLIGHTS_CURRENT_SQL = f"SELECT * FROM {CURRENT_FLIGHTS}"


def with_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each current flight's airline by the first three characters of its callsign.

    Unmatched prefixes yield null; duplicate prefixes resolve to the name that sorts first.
    """
    return enrichment.with_airline(
        read_latest_flights(spark, data_dir), read_table(spark, data_dir, "airlines")
    )


WITH_AIRLINE_SQL = f"SELECT * FROM {definitions.with_airline(LATEST_FLIGHTS, 'NULL')}"


def label_emergencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the emergency squawk codes of the current flights.

    ``alert`` holds the label for 7500, 7600 and 7700, and is null for every other code.
    """
    return enrichment.label_emergencies(read_latest_flights(spark, data_dir))


LABEL_EMERGENCIES_SQL = f"SELECT *, {ALERT_LABEL} AS alert FROM {LATEST_FLIGHTS}"


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest hub for each current flight, with no distance limit.

    Great-circle distances are rounded to whole kilometres, and ties go to the lowest IATA code.
    """
    return enrichment.nearest_airport(
        read_latest_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


NEAREST_AIRPORT_SQL = f"SELECT * FROM {definitions.with_hub(LATEST_FLIGHTS)}"


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the operations overview from the marts: KPIs, trend, rankings, alerts and flight listing.

    Each section is written to a table. Returns the rankings: the top ten labels by current aircraft count for
    each of the ``airline``, ``hub`` and ``country`` panels.
    """
    warehouse = create_warehouse(spark, data_dir, seeds=True)
    history = read_history(spark, data_dir)
    with warehouse.writing():
        run_concurrently(
            spark,
            lambda: marts.rebuild_current(
                warehouse, read_latest_snapshots(spark, data_dir)
            ),
            lambda: marts.backfill_metrics(warehouse.metrics, history),
        )
    return reports.publish_report(
        spark, reports.overview_report(warehouse), f"{warehouse.root}/reports/overview"
    )["rankings"]


OVERVIEW_REPORT_SQL = f"""
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label)::INT AS place, label,
    count(*) AS aircraft
FROM (
    SELECT unnest(['airline', 'hub', 'country']) AS panel,
        unnest([coalesce(airline, 'Other / GA'), nearest_airport, origin_country]) AS label
    FROM {CURRENT_FLIGHTS})
WHERE label IS NOT NULL GROUP BY panel, label QUALIFY place <= 10"""


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten airlines by current aircraft count.

    Aircraft with no matching airline are grouped as ``Other / GA``.
    """
    airlines = read_table(spark, data_dir, "airlines")
    return overview.get_top_airlines(
        enrichment.with_airline(read_enrichable_flights(spark, data_dir), airlines)
    )


TOP_AIRLINES_SQL = f"SELECT place, label AS airline, aircraft FROM ({OVERVIEW_REPORT_SQL}) WHERE panel = 'airline'"


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten hubs by current aircraft count.

    Each aircraft counts towards its nearest hub at any distance, and ties go to the lowest IATA code.
    """
    return overview.get_top_hubs(read_enriched_flights(spark, data_dir))


TOP_HUBS_SQL = f"SELECT place, label AS hub, aircraft FROM ({OVERVIEW_REPORT_SQL}) WHERE panel = 'hub'"


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten countries of registration by current aircraft count.

    Aircraft with a null country are excluded.
    """
    return overview.top_countries(read_enrichable_flights(spark, data_dir))


TOP_COUNTRIES_SQL = f"SELECT place, label AS country, aircraft FROM ({OVERVIEW_REPORT_SQL}) WHERE panel = 'country'"


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the emergencies in the latest snapshot for the operator on duty.

    Returns one row per aircraft squawking 7500, 7600 or 7700, with its position and a one-line message giving
    its identifier, airline and distance to the nearest hub.
    """
    return overview.active_alerts(read_enriched_flights(spark, data_dir))


ACTIVE_ALERTS_SQL = f"""
SELECT icao24, alert,
    alert || ' — ' || coalesce(callsign, icao24)
        || ' (' || coalesce(nullif(airline, ''), nullif(origin_country, ''), 'unknown')
        || '), nearest hub ' || coalesce(nearest_airport, 'unknown') || ' ~' || nearest_airport_km || ' km' AS message,
    latitude, longitude
FROM {CURRENT_FLIGHTS} WHERE alert IS NOT NULL"""


def flight_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current flights with the columns shown to operators.

    Returns one row per aircraft, in aviation units only.
    """
    return overview.build_flight_listing(read_enriched_flights(spark, data_dir))


FLIGHT_LISTING_SQL = f"""
SELECT icao24, callsign, airline, origin_country, altitude_ft, speed_kts, vertical_rate_fpm, on_ground, squawk, alert,
    nearest_airport, nearest_airport_km
FROM {CURRENT_FLIGHTS}"""


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the points for the three live maps.

    Layer ``all`` contains every current aircraft, ``alerted`` those with an emergency squawk, and ``flagged``
    one point per aircraft and violated anomaly rule. Points are not deduplicated.
    """
    return overview.build_map_points(read_latest_flights(spark, data_dir))


MAP_POINTS_SQL = f"""
SELECT 'all' AS layer, latitude AS lat, longitude AS lon FROM {LATEST_FLIGHTS}
UNION ALL SELECT 'alerted', latitude, longitude FROM {LATEST_FLIGHTS} WHERE {IS_EMERGENCY}
UNION ALL SELECT 'flagged', latitude, longitude FROM {with_rules(LATEST_FLIGHTS)} WHERE hit"""
