"""Compaction of the small files left by appends into a few large files per daily partition."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.schemas import STATE_KEY
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.tables import PartitionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
DAYS_PER_STEP = 32

# Allow files as small as this fraction of the target size when cores would otherwise be idle.
MIN_SIZE_FRACTION = 1 / 8

# Marker file prefix for a compacted partition. The suffix is the number of files written.
_COMPACTED_MARKER_PREFIX = "_compacted-"


class CompactionError(RuntimeError):
    """Raised when the row count of a compacted partition differs from the original."""


def compact_warehouse(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the raw history and metrics tables, and return the raw partitions that were rewritten.

    The writer lock is released after each batch of partitions, so ingestion is not blocked for the whole job.
    Compacted partitions are no longer fragmented, so an interrupted job resumes where it left off.
    """

    def compact_table(table: PartitionedTable, sort_cols: Sequence[str]) -> list[str]:
        days = [
            day
            for day in table.current_versions()
            if _is_fragmented(table, day, file_bytes)
        ]
        for start in range(0, len(days), DAYS_PER_STEP):
            with warehouse.writing():
                rewrite_days(
                    table, days[start : start + DAYS_PER_STEP], sort_cols, file_bytes
                )
        return days

    compact_table(warehouse.metrics, ["batch_time"])
    return compact_table(warehouse.raw, STATE_KEY)


def _is_fragmented(table: PartitionedTable, day: str, file_bytes: int) -> bool:
    """Return whether a partition has over twice the files its size requires, unless compaction wrote that many."""
    folder = table.location(day, table.versions(day)[-1])
    num_files = len(folder.names())
    return (
        num_files > 2 * math.ceil(folder.size() / file_bytes)
        and not (folder / f"{_COMPACTED_MARKER_PREFIX}{num_files}").exists()
    )


def rewrite_days(
    table: PartitionedTable,
    days: Sequence[str],
    sort_cols: Sequence[str],
    file_bytes: int,
) -> None:
    """Rewrite daily partitions sorted by ``sort_cols``, publishing only after every row count is validated.

    Rows are range-partitioned on ``sort_cols``, so a large day or snapshot is written by many tasks.
    Superseded directories are kept for in-flight readers; :meth:`PartitionedTable.retired` lists them.
    """

    def count_rows_by_day(df: DataFrame) -> dict[str, int]:
        return dict(
            df.groupBy(F.col(table.partitioning.name).cast("string")).count().collect()
        )

    def validate_row_counts(written_df: DataFrame) -> None:
        if (actual := count_rows_by_day(written_df)) != expected:
            raise CompactionError(
                f"expected these rows per day: {expected}, but wrote {actual}"
            )

    source_df = table.read_partitioned(days)
    expected = count_rows_by_day(source_df)
    total_bytes = sum(
        table.location(*day_version).size()
        for day_version in table.current_versions(days).items()
    )
    cores = table.spark.sparkContext.defaultParallelism
    num_tasks = max(
        len(days),
        total_bytes / file_bytes,
        min(cores, total_bytes / (file_bytes * MIN_SIZE_FRACTION)),
    )
    repartitioned_df = source_df.repartitionByRange(math.ceil(num_tasks), *sort_cols)
    table.publish(
        repartitioned_df, days, table.next_version(days), sort_cols, validate_row_counts
    )
    for day_version in table.current_versions(days).items():
        folder = table.location(*day_version)
        (folder / f"{_COMPACTED_MARKER_PREFIX}{len(folder.names())}").write_text("")
    log.info(
        "compacted %d rows of %d day(s) in %s",
        sum(expected.values()),
        len(days),
        table.folder.path,
    )
