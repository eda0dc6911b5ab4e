"""Warehouse table definitions and initialization."""

import logging
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwatch import schemas
from tailwatch.runtime import run_concurrently
from tailwatch.sources.seeds import parse_csv_records
from tailwatch.warehouse.locations import Location
from tailwatch.warehouse.lock import exclusive
from tailwatch.warehouse.tables import PartitionedTable, Table, partition_by_day

log = logging.getLogger(__name__)


class Warehouse:
    """Four layers of tables under one root directory.

    ``raw`` holds the append-only history and rejected input, ``seed`` the lookup tables, ``staging``
    the latest snapshot in aviation units, and ``marts`` the reporting tables. Staging and marts are
    derived entirely from raw and seed, so rerunning a job recovers from a crash.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = str(root).rstrip("/")
        self.raw = PartitionedTable(
            spark, f"{root}/raw/state_vectors", partition_by_day("batch_time")
        )
        self.quarantine = Table(spark, f"{root}/raw/quarantine")
        self.rejected_loads = Table(spark, f"{root}/raw/rejected_loads")
        self.airports = Table(spark, f"{root}/seed/airports")
        self.airlines = Table(spark, f"{root}/seed/airlines")
        self.staging = Table(spark, f"{root}/staging/flights")
        self.current = Table(spark, f"{root}/marts/flights_current")
        self.metrics = PartitionedTable(
            spark, f"{root}/marts/activity_metrics", partition_by_day("batch_time")
        )
        self.enriched = PartitionedTable(
            spark, f"{root}/marts/enriched_history", partition_by_day("batch_time")
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse without creating anything."""
        if not cls.is_set_up(spark, root):
            raise FileNotFoundError(f"no warehouse has been set up at {root}")
        return cls(spark, root)

    @staticmethod
    def is_set_up(spark: SparkSession, root: str) -> bool:
        """Return whether a warehouse has been initialized at ``root``."""
        return Table(spark, f"{root}/raw/state_vectors").exists()

    def declared_schemas(self) -> dict[Table | PartitionedTable, StructType]:
        """Map each table to the schema declared by this version of the library."""
        return {
            self.raw: schemas.RAW,
            self.quarantine: schemas.QUARANTINED_PAYLOADS,
            self.rejected_loads: schemas.REJECTED_LOADS,
            self.airports: schemas.AIRPORTS,
            self.airlines: schemas.AIRLINES,
            self.staging: schemas.FLIGHTS,
            self.current: schemas.CURRENT,
            self.metrics: schemas.METRICS,
            self.enriched: schemas.ENRICHED_HISTORY,
        }

    def seeds(self) -> dict[str, Table]:
        """Return the lookup tables, keyed by seed file name."""
        return {"airports.csv": self.airports, "airlines.csv": self.airlines}

    def writing(self) -> AbstractContextManager[None]:
        """Hold the writer lock for a ``with`` block, preventing concurrent writers from inserting duplicate keys."""
        return exclusive(Location(self.spark, f"{self.root}/_writer"))

    def retired(self) -> list[str]:
        """List the superseded directories of all tables, which a retention policy may expire."""
        return [
            folder for table in self.declared_schemas() for folder in table.retired()
        ]

    def register_views(self) -> None:
        """Register the current state of each table as a temporary view named ``<layer>_<table>``."""
        for table in self.declared_schemas():
            table.read().createOrReplaceTempView(
                "_".join(table.folder.path.split("/")[-2:])
            )


def init_warehouse(
    spark: SparkSession, root: str, lookup_files: DataFrame | None = None
) -> Warehouse:
    """Create missing layers and tables, add missing columns to existing tables and seed empty lookup tables.

    Existing rows are never modified, so this is safe to run on every startup.
    """
    warehouse = Warehouse(spark, root)
    with warehouse.writing():
        for table, schema in warehouse.declared_schemas().items():
            if not table.exists():
                table.create(schema)
            elif added_columns := table.evolve_schema(schema):
                log.info("added %s to %s", ", ".join(added_columns), table.folder.path)
        if lookup_files is not None:
            seeds = warehouse.seeds().items()
            seed_inputs = [
                (seed, lookup_files.filter(F.col("file_name") == name))
                for name, seed in seeds
            ]
            run_concurrently(
                spark,
                *(partial(seed_from_files, *seed_input) for seed_input in seed_inputs),
            )
    return warehouse


def seed_if_empty(table: Table, rows: DataFrame) -> None:
    """Write ``rows`` to a lookup table only if it is empty."""
    if table.is_empty():
        table.append(rows)


def seed_from_files(table: Table, files: DataFrame) -> None:
    """Seed an empty lookup table from the first valid, non-empty CSV file in ``file_id`` order."""
    if (
        table.is_empty()
        and (seed_df := read_first_valid_file(table, files, F.asc("file_id")))
        is not None
    ):
        table.append(seed_df)


def read_first_valid_file(
    table: Table, files: DataFrame, order: Column
) -> DataFrame | None:
    """Read the first non-empty CSV file in ``order`` that matches the table schema, logging malformed files."""
    records = parse_csv_records(files, table.schema)
    validation_results = (
        records.groupBy("file_id").agg(F.min("problem").alias("problem")).orderBy(order)
    )
    for file_id, error in validation_results.toLocalIterator():
        if error is None:
            return records.filter(F.col("file_id") == file_id).select(
                table.schema.names
            )
        log.warning(
            "lookup file %d was not loaded into %s: %s",
            file_id,
            table.folder.path,
            error,
        )
    return None
