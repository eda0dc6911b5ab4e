"""Readers for a directory of input tables, each a Parquet file or directory named ``<table>.parquet``.

A warehouse root is also accepted; it provides the history and the airport and airline lookup tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tailwatch import schemas
from tailwatch.operators.staging import latest_snapshot, get_latest_snapshots
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.locations import Location
from tailwatch.warehouse.marts import read_latest_snapshot, read_recent_snapshots

TABLES = {
    "state_vectors": schemas.HISTORY,
    "legacy_states": schemas.LEGACY_HISTORY,
    "staged_states": schemas.STAGED,
    "feed_payloads": schemas.PAYLOADS,
    "airports": schemas.AIRPORTS,
    "airlines": schemas.AIRLINES,
    "airfields": schemas.AIRFIELDS,
    "lookup_files": schemas.LOOKUP_FILES,
}
WAREHOUSE_TABLES = {
    "state_vectors": "raw",
    "airports": "airports",
    "airlines": "airlines",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    if table in WAREHOUSE_TABLES and Warehouse.is_set_up(spark, data_dir):
        return (
            getattr(Warehouse(spark, data_dir), WAREHOUSE_TABLES[table])
            .read()
            .select(TABLES[table].names)
        )
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables and return them in the requested order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history, which has one row per aircraft and snapshot."""
    return read_table(spark, data_dir, "state_vectors")


def read_latest_snapshots(
    spark: SparkSession, data_dir: str, snapshots: int = 1
) -> DataFrame:
    """Read the given number of latest snapshots. In a warehouse, older day partitions are skipped."""
    if Warehouse.is_set_up(spark, data_dir):
        raw_table = Warehouse(spark, data_dir).raw
        latest_df = (
            read_latest_snapshot(raw_table)
            if snapshots == 1
            else read_recent_snapshots(raw_table, snapshots)
        )
        return latest_df.select(schemas.HISTORY.names)
    history_df = read_history(spark, data_dir)
    return (
        latest_snapshot(history_df)
        if snapshots == 1
        else get_latest_snapshots(history_df, snapshots)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **options: str
) -> DataFrame:
    """Read a table as a stream, passing ``options`` to Spark's file source."""
    if not Location(spark, table_path(data_dir, table)).exists():
        raise FileNotFoundError(f"there is no table at {table_path(data_dir, table)}")
    # The file source treats a plain path as a directory, whereas a glob also matches a single file.
    glob_path = table_path(data_dir, f"{{{table}}}")
    return spark.readStream.schema(TABLES[table]).options(**options).parquet(glob_path)
