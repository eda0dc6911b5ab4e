"""Jobs that build and load a warehouse. Each creates its own in the session's shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.functions.times import floor_epoch
from tailwatch.operators.loads import STAGED_ORDER, has_null_key
from tailwatch.plans.definitions import (
    HISTORY_CANDIDATES,
    POSITIONED_STATES,
    STAGED_CANDIDATES,
    STATE_COLUMNS,
    enriched,
    select_on_time_rows,
    metrics,
    select_latest_snapshot,
    stored,
)
from tailwatch.plans.feed import PAYLOAD_OFFERS
from tailwatch.plans.inputs import create_warehouse
from tailwatch.runtime import new_scratch_path
from tailwatch.schemas import STATE
from tailwatch.sources.datasets import read_history, read_table, read_tables
from tailwatch.warehouse import (
    hindsight,
    ingest,
    integrity,
    layers,
    loading,
    marts,
    reports,
    restating,
)
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.tables import PartitionedTable, partition_by_day


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse and seed its airport and airline lookup tables from CSV files, as on every startup.

    Each table loads the first valid, non-empty file and ignores later versions. Malformed files are logged and
    skipped. Returns the union of both stored tables, with ``seed`` identifying the source table.
    """
    lookup_files_df = read_table(spark, data_dir, "lookup_files")
    warehouse = layers.init_warehouse(
        spark, new_scratch_path(spark, "warehouse"), lookup_files_df
    )
    airports_df = (
        warehouse.airports.read()
        .withColumnRenamed("iata", "code")
        .select(F.lit("airports").alias("seed"), "*")
    )
    airlines_df = (
        warehouse.airlines.read()
        .withColumnRenamed("icao", "code")
        .select(F.lit("airlines").alias("seed"), "*")
    )
    return airports_df.unionByName(airlines_df, allowMissingColumns=True)


def load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows into the append-only history, deduplicating by key.

    Rows without a position are dropped, and a load containing a null key is recorded as rejected. Existing rows
    take precedence over staged rows, and earlier deliveries over later ones. Returns the stored raw table.
    """
    warehouse = create_warehouse(spark, data_dir)
    with warehouse.writing():
        loading.import_history(warehouse.raw, read_history(spark, data_dir), order=None)
        loading.land_staged(warehouse, read_table(spark, data_dir, "staged_states"))
    return warehouse.raw.read().select(STATE.names)


_LOADED = stored(HISTORY_CANDIDATES, STAGED_CANDIDATES)

LOAD_STATES_SQL = f"SELECT {STATE_COLUMNS} FROM {_LOADED}"


def append_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows and append to the write-once metrics mart.

    A snapshot's metrics reflect its first load only, and a snapshot that arrives after a newer one gets no row.
    Returns the full mart, with the same columns as ``activity_metrics``.
    """
    warehouse = create_warehouse(spark, data_dir, history=True)
    with warehouse.writing():
        loading.land_staged(warehouse, read_table(spark, data_dir, "staged_states"))
        marts.append_metrics(warehouse)
    return warehouse.metrics.read()


APPEND_METRICS_SQL = f"SELECT * FROM {metrics(select_on_time_rows(_LOADED))}"


def refresh_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a manual refresh: ingest pending loads, rebuild the marts and return the KPIs.

    Returns one row for the latest snapshot. The six KPIs reflect its first delivery, whereas
    ``current_aircraft`` is counted from the rebuilt mart and includes aircraft from later deliveries.
    """
    warehouse = create_warehouse(spark, data_dir, seeds=True, history=True)
    with warehouse.writing():
        marts.rebuild_current(warehouse, marts.read_latest_snapshot(warehouse.raw))
    ingest.refresh(
        Warehouse.open(spark, warehouse.root),
        staged=read_table(spark, data_dir, "staged_states"),
    )
    return reports.headline_metrics(warehouse)


REFRESH_KPIS_SQL = f"""
WITH raw AS {_LOADED}
SELECT batch_time, total_aircraft, airborne, on_ground, countries, coalesce(avg_altitude_ft, 0) AS avg_altitude_ft,
    emergencies, (SELECT count(*) FROM {enriched(select_latest_snapshot("raw"))}) AS current_aircraft
FROM {metrics(select_on_time_rows("raw"))} ORDER BY batch_time DESC LIMIT 1"""


def ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending JSON payloads and rebuild the marts in a single idempotent pass.

    Quarantines invalid payloads, appends rows with new keys to the history, and computes metrics for new
    snapshots. Returns the stored current-flights mart.
    """
    warehouse = create_warehouse(spark, data_dir, seeds=True, history=True)
    ingest.ingest_once(
        spark, warehouse.root, read_table(spark, data_dir, "feed_payloads")
    )
    return warehouse.current.read()


INGEST_ONCE_SQL = f"WITH raw AS {stored(HISTORY_CANDIDATES, PAYLOAD_OFFERS)} SELECT * FROM {enriched(select_latest_snapshot('raw'))}"


def enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each report's airline, emergency label and nearest hub to avoid recomputing them downstream.

    Returns one row per report, using the same enrichment rules as ``flights_current``. The table is
    partitioned by day, and rerunning the backfill overwrites it.
    """
    table = PartitionedTable(
        spark,
        new_scratch_path(spark, "enriched-history"),
        partition_by_day("batch_time"),
    )
    marts.backfill_enrichment(
        table, *read_tables(spark, data_dir, "state_vectors", "airports", "airlines")
    )
    return table.read()


ENRICH_HISTORY_SQL = f"""
SELECT batch_time, icao24, airline, alert, nearest_airport, nearest_airport_km FROM {enriched("state_vectors")}"""


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and run its integrity checks.

    Parquet does not enforce key constraints, so an external writer could violate them. Returns one row per
    invariant of the raw history and marts, with counts of the keys, snapshots or rows checked and in violation.
    """
    warehouse = create_warehouse(spark, data_dir, seeds=True, history=True)
    ingest.refresh(warehouse, staged=read_table(spark, data_dir, "staged_states"))
    return integrity.check_warehouse(warehouse)


def import_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically import a history export into an empty warehouse, enforcing the raw table's constraints.

    The export contains the stored reports followed by the staged reports. If null keys fail validation, the
    import is retried without those rows. Returns the metrics mart with each snapshot's row counts in the raw
    table and the current-flights mart.
    """
    history_df, staged_df = read_tables(
        spark, data_dir, "state_vectors", "staged_states"
    )
    export_df = history_df.unionByName(staged_df, allowMissingColumns=True)
    sort_order = list(map(F.asc_nulls_first, STAGED_ORDER))
    warehouse = create_warehouse(spark, data_dir, seeds=True)
    try:
        ingest.import_export(warehouse, export_df, sort_order)
    except ingest.ImportRefused:
        ingest.import_export(warehouse, export_df.filter(~has_null_key()), sort_order)

    metrics_df = warehouse.metrics.read()
    for column_name, table in {
        "raw_rows": warehouse.raw,
        "current_aircraft": warehouse.current,
    }.items():
        counts_df = (
            table.read().groupBy("batch_time").agg(F.count("*").alias(column_name))
        )
        metrics_df = metrics_df.join(counts_df, "batch_time", "left").fillna(
            {column_name: 0}
        )
    return metrics_df


_KEYED_OFFERS = f"""(
    SELECT {STATE_COLUMNS}, load_id, stage_id AS turn, 0 AS ord FROM {POSITIONED_STATES}
    WHERE icao24 IS NOT NULL AND batch_time IS NOT NULL)"""

IMPORT_HISTORY_SQL = f"""
WITH raw AS {stored(HISTORY_CANDIDATES, _KEYED_OFFERS)}
SELECT m.*, total_aircraft::BIGINT AS raw_rows,
    (SELECT count(*) FROM {enriched(select_latest_snapshot("raw"))} c WHERE c.batch_time = m.batch_time) AS current_aircraft
FROM {metrics("raw")} m"""


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the airport and airline lookup tables with their latest versions and restate the history.

    Returns one row per report whose airline, nearest hub or hub distance changes, with the old and new values
    of all three. A malformed or empty version leaves the existing lookup table unchanged.
    """
    warehouse = create_warehouse(spark, data_dir, seeds=True, history=True)
    ingest.backfill(warehouse)
    return restating.restate(warehouse, read_table(spark, data_dir, "lookup_files"))


_AS_OF_COLUMNS = (
    "as_of, icao24, batch_time, age_s, callsign, longitude, latitude, altitude_ft, airline, alert, nearest_airport, "
    "nearest_airport_km"
)


def snapshot_as_of(spark: SparkSession, data_dir: str, step_s: int = 900) -> DataFrame:
    """Reconstruct point-in-time views of current flights, so that reviewers can see what operators saw.

    The as-of times are the ends of the ``step_s`` intervals (15 minutes by default) in which rows were ingested.
    Returns one row per as-of time and aircraft in the latest snapshot, using only rows ingested by that time.
    """
    warehouse = create_warehouse(spark, data_dir, seeds=True, history=True)
    as_of_times_df = warehouse.raw.read().select(
        floor_epoch(hindsight.ingested_at_seconds() + step_s - 1, step_s).alias("as_of")
    )
    return hindsight.flights_as_of(warehouse, as_of_times_df).select(
        _AS_OF_COLUMNS.split(", ")
    )


SNAPSHOT_AS_OF_SQL = f"""
WITH moments AS (SELECT DISTINCT ceil(epoch_us(ingested_at) / 900e6)::BIGINT * 900 AS as_of FROM state_vectors),
known AS (
    SELECT as_of, batch_time, icao24, as_of - batch_time AS age_s
    FROM moments JOIN state_vectors ON epoch_us(ingested_at) <= as_of * 1000000
    QUALIFY batch_time = max(batch_time) OVER (PARTITION BY as_of))
SELECT {_AS_OF_COLUMNS} FROM known JOIN {enriched("state_vectors")} USING (batch_time, icao24)"""
