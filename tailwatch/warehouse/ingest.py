"""End-to-end ingestion jobs: acquire the writer lock, load pending data, then refresh the marts.

Every job is idempotent: rerunning after a crash or with redelivered files never writes duplicate keys.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.operators.loads import drop_unpositioned, has_null_key
from tailwatch.runtime import WorkingTables, run_concurrently
from tailwatch.warehouse.layers import Warehouse, init_warehouse, seed_if_empty
from tailwatch.warehouse.loading import (
    import_history,
    land_parsed,
    land_staged,
    parse_for_landing,
)
from tailwatch.warehouse.marts import (
    backfill_enrichment,
    backfill_metrics,
    refresh_marts,
)

log = logging.getLogger(__name__)

# Approximate batch size for loading a payload backlog. A run is never split across batches.
GROUP_BYTES = 64 * 2**30

FIRST_INGESTED = ("ingested_at",)


class ImportRefused(ValueError):
    """Raised when an export violates the raw history constraints. None of its rows are written."""


def refresh(
    warehouse: Warehouse,
    *,
    payloads: DataFrame | None = None,
    staged: DataFrame | None = None,
) -> int:
    """Load payloads or staged rows into an existing warehouse, refresh its marts and return the pre-dedupe row count.

    Without input, the marts are still refreshed from stored data. For a backlog, the marts are refreshed
    after each batch, and other writers can acquire the lock while the next batch is parsed.
    """
    if payloads is not None and staged is not None:
        raise ValueError(
            "payloads and staged rows number their loads separately; refresh with one at a time"
        )
    if payloads is None:
        return _load_with_lock(warehouse, land_staged, staged)
    row_count = 0
    with WorkingTables() as working_tables:
        for batch in _iter_run_batches(payloads, working_tables):
            parsed = working_tables.store(parse_for_landing(batch))
            row_count += _load_with_lock(warehouse, land_parsed, parsed)
            working_tables.release(parsed)
    return row_count


def _load_with_lock(
    warehouse: Warehouse,
    load_fn: Callable[[Warehouse, DataFrame], int],
    df: DataFrame | None,
) -> int:
    with warehouse.writing():
        row_count = 0 if df is None else load_fn(warehouse, df)
        refresh_marts(warehouse)
    log.info("the marts of %s are refreshed", warehouse.root)
    return row_count


def _iter_run_batches(
    payloads: DataFrame, working_tables: WorkingTables
) -> Iterator[DataFrame]:
    """Yield payloads in batches of consecutive complete runs, collecting only one row per run to the driver."""
    run_sizes = (
        payloads.groupBy("run_id").agg(F.sum(F.octet_length("body"))).dropna().collect()
    )
    boundaries, batch_bytes = [], 0
    for run_id, run_bytes in sorted(run_sizes):
        if batch_bytes and batch_bytes + run_bytes > GROUP_BYTES:
            boundaries.append(run_id)
            batch_bytes = 0
        batch_bytes += run_bytes
    if boundaries:
        # Write the payloads sorted by run so that each batch scans only its own files.
        payloads = working_tables.store(payloads.orderBy("run_id", "payload_id"))
    remaining_df = payloads
    for boundary in boundaries:
        yield remaining_df.filter(
            F.col("run_id").isNull() | (F.col("run_id") < boundary)
        )
        remaining_df = payloads.filter(F.col("run_id") >= boundary)
    yield remaining_df


def ingest_once(
    spark: SparkSession,
    root: str,
    payloads: DataFrame,
    lookup_files: DataFrame | None = None,
) -> int:
    """Initialize the warehouse, ingest the pending payloads and return the pre-dedupe row count."""
    return refresh(init_warehouse(spark, root, lookup_files), payloads=payloads)


def import_external_tables(
    warehouse: Warehouse,
    history: DataFrame | None = None,
    airports: DataFrame | None = None,
    airlines: DataFrame | None = None,
    *,
    order: Sequence[Column | str] | None = FIRST_INGESTED,
) -> None:
    """Import external tables: populate empty seed tables, load the history and backfill its metrics.

    Metrics are immutable, so they are computed from the stored rows only after the import succeeds.
    ``order`` is the tiebreaker for duplicate keys; pass None if the history's keys are known to be unique.
    """

    def import_history_with_metrics() -> None:
        had_rows = bool(warehouse.raw.partitions())
        import_history(warehouse.raw, history, order)
        raw_df = warehouse.raw.read()
        backfill_metrics(
            warehouse.metrics,
            raw_df,
            raw_df.filter(F.col("load_id").isNull()) if had_rows else None,
        )

    seeds = (warehouse.airports, airports), (warehouse.airlines, airlines)
    tasks = [partial(seed_if_empty, seed, df) for seed, df in seeds if df is not None]
    if history is not None:
        tasks.append(import_history_with_metrics)
    with warehouse.writing():
        run_concurrently(warehouse.spark, *tasks)


def import_export(
    warehouse: Warehouse,
    export: DataFrame,
    order: Sequence[Column | str] = FIRST_INGESTED,
) -> None:
    """Idempotently import an exported history as a single unit and build the marts from the stored rows.

    If any row with coordinates has a null key, the entire export is rejected before anything is written.
    """
    if null_key_count := drop_unpositioned(export).filter(has_null_key()).count():
        log.error(
            "the import into %s is refused for %d null key(s)",
            warehouse.root,
            null_key_count,
        )
        raise ImportRefused(
            f"{null_key_count} positioned row(s) of the export have no icao24 or no batch_time"
        )
    import_external_tables(warehouse, export, order=order)
    refresh(warehouse)


def backfill(warehouse: Warehouse, days: list[str] | None = None) -> None:
    """Rebuild the enriched history from the raw history for the given UTC dates, or all dates by default.

    Ingestion never writes to the enriched table, so this skips the writer lock and does not block ingestion.
    """
    lookup_tables = warehouse.airports.read(), warehouse.airlines.read()
    backfill_enrichment(
        warehouse.enriched, warehouse.raw.read(days), *lookup_tables, days
    )
