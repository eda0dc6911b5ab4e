"""Input readers and warehouse setup shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch import schemas
from tailwatch.functions.geo import has_coordinates
from tailwatch.operators.enrichment import enrich_flights
from tailwatch.operators.staging import stage_flights
from tailwatch.runtime import new_scratch_path
from tailwatch.sources.datasets import (
    read_history,
    read_latest_snapshots,
    read_table,
    read_tables,
)
from tailwatch.warehouse.ingest import import_external_tables
from tailwatch.warehouse.layers import Warehouse, init_warehouse
from tailwatch.warehouse.marts import rebuild_current


def read_all_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history, converted to aviation units."""
    return stage_flights(read_history(spark, data_dir))


def read_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot, converted to aviation units."""
    return stage_flights(read_latest_snapshots(spark, data_dir))


def read_enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot and enrich it with airlines, alerts and hubs, without writing a table."""
    lookup_tables = read_tables(spark, data_dir, "airports", "airlines")
    return enrich_flights(read_latest_flights(spark, data_dir), *lookup_tables).select(
        schemas.CURRENT.names
    )


def read_enrichable_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights that :func:`read_enriched_flights` keeps, skipping the nearest-hub search.

    Returns all current flights, or none if no airport has coordinates.
    """
    hubs = read_table(spark, data_dir, "airports").filter(has_coordinates())
    return read_latest_flights(spark, data_dir).filter(hubs.exists())


def create_warehouse(
    spark: SparkSession, data_dir: str, *, seeds: bool = False, history: bool = False
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, optionally importing the lookup tables and history."""
    warehouse = init_warehouse(spark, new_scratch_path(spark, "warehouse"))
    lookup_tables = (
        read_tables(spark, data_dir, "airports", "airlines") if seeds else []
    )
    import_external_tables(
        warehouse,
        read_history(spark, data_dir) if history else None,
        *lookup_tables,
        order=None
    )
    return warehouse


def create_warehouse_with_current_flights(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    """Create a warehouse and build its staging table and current-flights mart from the latest snapshot."""
    warehouse = create_warehouse(spark, data_dir, seeds=True)
    with warehouse.writing():
        rebuild_current(warehouse, read_latest_snapshots(spark, data_dir))
    return warehouse
