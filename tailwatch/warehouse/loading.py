"""Load rows into the raw history with first-write-wins deduplication.

Callers must hold the warehouse's writer lock; see :mod:`tailwatch.warehouse.ingest` for the jobs that acquire it.
"""

import logging
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.geo import has_coordinates
from tailwatch.operators.joins import filter_new_rows
from tailwatch.operators.loads import (
    STAGED_ORDER,
    filter_accepted_rows,
    dedupe_states,
    drop_unpositioned,
    count_load_rows,
    rejected_loads,
    require_keys,
)
from tailwatch.runtime import run_concurrently, materialize, ensure_parallelism
from tailwatch.schemas import PAYLOADS_FROM_FILES, STATE, STATE_KEY
from tailwatch.sources.payloads import (
    QUARANTINE_STATUSES,
    classify_payloads,
    cast_records,
    explode_records,
)
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.tables import PartitionedTable, Table

log = logging.getLogger(__name__)

PAYLOAD_ORDER = ["load_id", "payload_id", "ord"]

# Input with more snapshots than this is deduplicated against entire daily partitions instead of an IN filter.
MAX_LISTED_SNAPSHOTS = 300


class _LoadStats(NamedTuple):
    """Row count, daily partitions and snapshot times of the input. ``times`` is None if there are too many to list."""

    rows: int
    days: list[str]
    times: list[int] | None


def append_states(
    raw: PartitionedTable, df: DataFrame, order: Sequence[str] = tuple(STAGED_ORDER)
) -> int:
    """Append the first row in ``order`` per new key with an ingestion timestamp; return the pre-dedupe row count.

    A null key raises before anything is written, and empty input writes no data. ``df`` is evaluated twice.
    """
    return _append_states(
        raw, df, order, _compute_load_stats(raw, _count_rows_per_snapshot(df))
    )


def import_history(
    raw: PartitionedTable, history: DataFrame, order: Sequence[Column | str] | None
) -> None:
    """Append the history rows that have coordinates and a new key, preserving ``ingested_at`` where present.

    Deduplication keeps the first row in ``order`` per key. If ``order`` is None, the caller guarantees that keys
    are unique, which avoids a shuffle. A null key raises, and nothing is written.
    """
    df = positioned_df = drop_unpositioned(history)
    state_cols = [name for name in STATE.names if name in history.columns]
    if order is not None:
        df = dedupe_states(positioned_df, [*order, *state_cols])
    df = df.select(
        *state_cols,
        F.coalesce("ingested_at", F.current_timestamp()).alias("ingested_at"),
    )
    if raw.partitions():
        _append_new_keys(
            raw, df, _compute_load_stats(raw, _count_rows_per_snapshot(positioned_df))
        )
    else:
        raw.append(raw.gathered(require_keys(df)), order=["batch_time"])


def _append_states(
    raw: PartitionedTable, df: DataFrame, order: Sequence[str], stats: _LoadStats
) -> int:
    audit_cols = {
        "ingested_at": F.current_timestamp(),
        "turn": F.lit(_next_write_sequence(raw)),
    }
    _append_new_keys(raw, dedupe_states(df, order).withColumns(audit_cols), stats)
    log.info("%d rows offered to %s", stats.rows, raw.folder.path)
    return stats.rows


def _next_write_sequence(raw: PartitionedTable) -> int:
    """Allocate an increasing sequence number, using the clock as a floor in case a crash empties the counter file."""
    counter_file = raw.folder / "_turn"
    last_sequence = int(counter_file.read_text() or 0) if counter_file.exists() else 0
    next_sequence = max(last_sequence + 1, time.time_ns() // 1000)
    counter_file.write_text(str(next_sequence))
    return next_sequence


def _count_rows_per_snapshot(df: DataFrame) -> DataFrame:
    return require_keys(df).groupBy("batch_time").agg(F.count("icao24").alias("rows"))


def _compute_load_stats(
    raw: PartitionedTable, rows_per_snapshot: DataFrame
) -> _LoadStats:
    snapshots = rows_per_snapshot.withColumn(
        "day", raw.partitioning.value().cast("string")
    )
    counts = snapshots.take(MAX_LISTED_SNAPSHOTS + 1)
    batch_times = [row.batch_time for row in counts]
    if len(counts) > MAX_LISTED_SNAPSHOTS:
        counts, batch_times = (
            snapshots.groupBy("day").agg(F.sum("rows").alias("rows")).collect(),
            None,
        )
    return _LoadStats(
        sum(row.rows for row in counts),
        sorted({row.day for row in counts}),
        batch_times,
    )


def _append_new_keys(raw: PartitionedTable, df: DataFrame, stats: _LoadStats) -> None:
    """Append rows with new keys, scanning only the affected snapshots or partitions rather than the full history."""
    if not stats.rows:
        return
    existing_df = raw.read(stats.days)
    if stats.times:
        existing_df = existing_df.filter(F.col("batch_time").isin(stats.times))
    raw.append(
        raw.gathered(filter_new_rows(df, existing_df, STATE_KEY)),
        stats.days,
        order=["batch_time"],
    )


def land_staged(warehouse: Warehouse, staged: DataFrame) -> int:
    """Write staged loads in ``load_id`` order and return the pre-dedupe row count of the accepted loads.

    If any row with coordinates has a null key, its entire load is skipped and recorded as rejected.
    """
    counts = materialize(
        count_load_rows(staged, "batch_time").filter(F.col("offered") > 0)
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("offered", "null_keys"))
    rejected = rejected_loads(counts.groupBy("load_id").agg(*sum_exprs))
    invalid = rejected_loads(counts)
    accepted = (
        filter_new_rows(counts, invalid, ["load_id"])
        .groupBy("batch_time")
        .agg(F.sum("offered").alias("rows"))
    )
    raw = warehouse.raw
    message_col = F.format_string(
        "load %d is rejected for %d null key(s)", "load_id", "null_keys"
    )
    row_count, _ = run_concurrently(
        warehouse.spark,
        lambda: _append_states(
            raw,
            filter_accepted_rows(staged, invalid),
            STAGED_ORDER,
            _compute_load_stats(raw, accepted),
        ),
        lambda: _record_rejections(
            warehouse.rejected_loads, rejected, ["load_id"], message_col
        ),
    )
    return row_count


def parse_for_landing(payloads: DataFrame) -> DataFrame:
    """Parse payloads into records with coordinates, plus one row per invalid payload. Does not require the lock."""
    is_invalid = F.col("status").isin(*QUARANTINE_STATUSES)
    classified_df = classify_payloads(
        ensure_parallelism(payloads.to(PAYLOADS_FROM_FILES))
    ).select(
        "payload_id",
        "run_id",
        "status",
        "batch_time",
        *(F.when(is_invalid, F.col(name)).alias(name) for name in ("body", "file")),
        F.when(F.col("status") == "ok", F.col("states")).alias("states"),
    )
    return cast_records(explode_records(classified_df)).filter(
        is_invalid | has_coordinates()
    )


def land_parsed(warehouse: Warehouse, parsed: DataFrame) -> int:
    """Write the output of :func:`parse_for_landing` as one load per run and return the pre-dedupe row count.

    Invalid payloads are quarantined and contribute no rows. ``parsed`` is evaluated several times.
    """
    records = parsed.filter(
        ~F.col("status").isin(*QUARANTINE_STATUSES)
    ).withColumnRenamed("run_id", "load_id")
    row_count, _ = run_concurrently(
        warehouse.spark,
        lambda: append_states(warehouse.raw, records, PAYLOAD_ORDER),
        lambda: quarantine(warehouse.quarantine, parsed),
    )
    return row_count


def quarantine(table: Table, classified_df: DataFrame) -> None:
    """Write each invalid payload to the quarantine table once, with its status, body and source file."""
    invalid_df = classified_df.filter(F.col("status").isin(*QUARANTINE_STATUSES))
    message_col = F.format_string(
        "payload %d of run %d is quarantined: %s", "payload_id", "run_id", "status"
    )
    _record_rejections(table, invalid_df, ["payload_id", "run_id"], message_col)


def _record_rejections(
    table: Table, rejections: DataFrame, keys: list[str], message_col: Column
) -> None:
    """Append new rejections and log ``message_col`` for each, fetching one partition at a time to the driver."""
    new_df = (
        rejections
        if table.is_empty()
        else filter_new_rows(rejections, table.read(), keys)
    )
    new_df = new_df.to(table.schema).dropDuplicates(keys)
    num_logged = 0
    for num_logged, (message,) in enumerate(
        new_df.sortWithinPartitions(keys).select(message_col).toLocalIterator(), 1
    ):
        log.warning("%s", message)
    if num_logged:
        table.append(new_df)
