"""Build the staging table and marts from the raw history. Callers must hold the writer lock."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch import schemas
from tailwatch.operators.enrichment import enrich_flights
from tailwatch.operators.joins import first_per_key, filter_new_rows
from tailwatch.operators.loads import LOAD_KEY, load_order, mark_late, require_keys
from tailwatch.operators.metrics import activity_metrics
from tailwatch.operators.staging import stage_flights, with_aviation_units
from tailwatch.runtime import run_concurrently
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.locations import Location
from tailwatch.warehouse.tables import PartitionedTable


def _newest(table: PartitionedTable) -> tuple[str, int] | None:
    """Return the partition and ``batch_time`` of the latest row, without scanning or listing earlier partitions."""
    for day in reversed(table.partitions()):
        batch_time = table.read([day]).agg(F.max("batch_time")).first()[0]
        if batch_time is not None:
            return day, batch_time
    return None


def read_latest_snapshot(raw: PartitionedTable) -> DataFrame:
    """Read the rows with the latest ``batch_time``."""
    if (latest := _newest(raw)) is None:
        return raw.read([])
    day, batch_time = latest
    return raw.read([day]).filter(F.col("batch_time") == batch_time)


def read_recent_snapshots(raw: PartitionedTable, num_snapshots: int) -> DataFrame:
    """Read the latest ``num_snapshots`` snapshots, without scanning or listing earlier partitions."""
    days, batch_times = [], []
    for day in reversed(raw.partitions()):
        if len(batch_times) == num_snapshots:
            break
        sorted_times_df = (
            raw.read([day])
            .select("batch_time")
            .distinct()
            .orderBy(F.desc("batch_time"))
        )
        batch_times += [
            row.batch_time
            for row in sorted_times_df.take(num_snapshots - len(batch_times))
        ]
        days.append(day)
    return raw.read(days).filter(F.col("batch_time") >= min(batch_times, default=0))


def rebuild_current(warehouse: Warehouse, snapshot: DataFrame) -> None:
    """Overwrite the staging table and the current-flights mart with the aircraft in ``snapshot``."""
    warehouse.staging.replace(stage_flights(snapshot))
    warehouse.current.replace(
        enrich_flights(
            warehouse.staging.read(),
            warehouse.airports.read(),
            warehouse.airlines.read(),
        )
    )


def append_metrics(warehouse: Warehouse) -> None:
    """Append an immutable metrics row for each snapshot past the metrics table's high-water mark.

    Each row covers only the snapshot's first load, and late snapshots (loaded after a newer one) are skipped.
    Raw rows record their write sequence and load, so the result is the same whether this runs after
    every load, after several, or after a crash, regardless of the source of the loads.
    """
    days, is_pending = warehouse.raw.partitions(), F.lit(True)
    if high_water_mark := _newest(warehouse.metrics):
        last_day, last_time = high_water_mark
        days, is_pending = [day for day in days if day >= last_day], F.col(
            "batch_time"
        ) > last_time
    pending_df = warehouse.raw.read(days).filter(is_pending)
    if pending_df.isEmpty():
        return
    load_metrics = activity_metrics(with_aviation_units(pending_df), within=LOAD_KEY)
    first_loads = mark_late(first_per_key(load_metrics, ["batch_time"], [load_order()]))
    warehouse.metrics.append_in_order(first_loads.filter(~F.col("late")))


def backfill_metrics(
    metrics: PartitionedTable, history: DataFrame, snapshots: DataFrame | None = None
) -> None:
    """Backfill missing metrics from all rows of each snapshot in ``history``, optionally limited to ``snapshots``."""
    metrics_df = activity_metrics(stage_flights(require_keys(history, ["batch_time"])))
    if snapshots is not None:
        metrics_df = metrics_df.join(
            snapshots.select("batch_time").distinct(), "batch_time", "left_semi"
        )
    metrics.append_in_order(
        metrics_df
        if metrics.is_empty()
        else filter_new_rows(metrics_df, metrics.read(), ["batch_time"])
    )


def refresh_current(warehouse: Warehouse) -> None:
    """Rebuild staging and current flights, unless their input and output files are unchanged since the last build."""

    def compute_fingerprint() -> str:
        tables = (
            warehouse.airports,
            warehouse.airlines,
            warehouse.staging,
            warehouse.current,
        )
        paths = snapshot.inputFiles() + [
            name for table in tables for name in table.location().names()
        ]
        return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()

    snapshot = read_latest_snapshot(warehouse.raw)
    fingerprint_file = Location(warehouse.spark, f"{warehouse.root}/marts/_last_build")
    if (
        not fingerprint_file.exists()
        or fingerprint_file.read_text() != compute_fingerprint()
    ):
        rebuild_current(warehouse, snapshot)
        fingerprint_file.write_text(compute_fingerprint())


def refresh_marts(warehouse: Warehouse) -> None:
    """Refresh staging, current flights and metrics from the raw history."""
    run_concurrently(
        warehouse.spark,
        lambda: refresh_current(warehouse),
        lambda: append_metrics(warehouse),
    )


def backfill_enrichment(
    table: PartitionedTable,
    history: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    days: list[str] | None = None,
) -> None:
    """Overwrite ``table``, or only the given ``days``, with reports enriched with airline, emergency label and hub."""
    table.create(schemas.ENRICHED_HISTORY)
    days = table.partitions() if days is None else days
    table.publish(
        enrich_flights(table.gathered(history), airports, airlines),
        days,
        table.next_version(days),
    )
