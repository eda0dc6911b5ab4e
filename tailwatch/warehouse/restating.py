"""Reload the lookup tables on demand and restate the data derived from them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.operators.enrichment import enrich_flights
from tailwatch.runtime import store
from tailwatch.schemas import STATE_KEY
from tailwatch.warehouse.ingest import backfill
from tailwatch.warehouse.layers import Warehouse, read_first_valid_file
from tailwatch.warehouse.marts import refresh_current
from tailwatch.warehouse.tables import Table

log = logging.getLogger(__name__)

# Enriched history columns that depend on the lookup tables, keyed by their name in the change report.
RESTATED_COLUMNS = {
    "airline": "airline",
    "hub": "nearest_airport",
    "hub_km": "nearest_airport_km",
}


def restate(warehouse: Warehouse, lookup_files: DataFrame) -> DataFrame:
    """Reload each lookup table from its latest valid file, restate the marts, and return the changed records.

    Each row has the state key and the ``old_`` and ``new_`` airline, hub and distance. The raw and metrics tables
    are not modified, and only the affected daily partitions of the enriched history are rewritten. Changes are
    diffed against the stored data, so a rerun after a crash completes the work and any other rerun is a no-op.
    """
    with warehouse.writing():
        for name, seed in warehouse.seeds().items():
            latest_df = read_first_valid_file(
                seed, lookup_files.filter(F.col("file_name") == name), F.desc("file_id")
            )
            if latest_df is not None and _has_seed_changed(seed, latest_df):
                seed.replace(latest_df)
                log.info("%s is replaced by its newest edition", seed.folder.path)
        refresh_current(warehouse)

    restated_df = enrich_flights(
        warehouse.raw.read(), warehouse.airports.read(), warehouse.airlines.read()
    )
    changes_df = store(_diff_enrichment(warehouse.enriched.read(), restated_df))
    if affected_dates := warehouse.enriched.partitions_of(changes_df):
        backfill(warehouse, affected_dates)
    return changes_df


def _has_seed_changed(seed: Table, incoming_df: DataFrame) -> bool:
    stored_df = seed.read()
    return (
        not stored_df.exceptAll(incoming_df)
        .union(incoming_df.exceptAll(stored_df))
        .isEmpty()
    )


def _diff_enrichment(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *STATE_KEY,
            *(
                F.col(column).alias(f"{prefix}_{name}")
                for name, column in RESTATED_COLUMNS.items()
            ),
        )

    old, new = (
        F.struct(*(F.col(f"{prefix}_{name}").alias(name) for name in RESTATED_COLUMNS))
        for prefix in ("old", "new")
    )
    return (
        select_prefixed(old_df, "old")
        .join(select_prefixed(new_df, "new"), STATE_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *STATE_KEY,
            *(
                f"{prefix}_{name}"
                for name in RESTATED_COLUMNS
                for prefix in ("old", "new")
            ),
        )
    )
