"""Continuous ingestion into a warehouse.

Rows are deduplicated against the raw table itself. There is no watermark, so late rows are never
dropped and deduplication keys never expire.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailwatch.sources.payloads import stream_payloads
from tailwatch.streaming.runner import DEFAULT_INTERVAL_S, start_stream
from tailwatch.warehouse.ingest import refresh
from tailwatch.warehouse.layers import Warehouse, init_warehouse


def stream_ingest(
    warehouse: Warehouse,
    payloads_df: DataFrame,
    interval_s: float | None = DEFAULT_INTERVAL_S,
) -> StreamingQuery:
    """Ingest a payload stream and refresh the marts; invalid payloads are quarantined without blocking the stream."""
    checkpoint_path = f"{warehouse.root}/_checkpoints/payloads"
    return start_stream(
        payloads_df,
        lambda batch_df, _: refresh(warehouse, payloads=batch_df),
        checkpoint_path,
        interval_s,
    )


def stream_loads(
    warehouse: Warehouse,
    staged_df: DataFrame,
    interval_s: float | None = DEFAULT_INTERVAL_S,
) -> StreamingQuery:
    """Ingest a stream of complete, typed loads and refresh the marts; rejected loads are recorded and skipped."""
    checkpoint_path = f"{warehouse.root}/_checkpoints/loads"
    return start_stream(
        staged_df,
        lambda batch_df, _: refresh(warehouse, staged=batch_df),
        checkpoint_path,
        interval_s,
    )


def start_ingest_loop(
    spark: SparkSession,
    root: str,
    payloads_df: DataFrame,
    lookup_files_df: DataFrame | None = None,
    interval_s: float | None = DEFAULT_INTERVAL_S,
) -> StreamingQuery:
    """Initialize the warehouse and start ingesting, resuming from the checkpoint if one exists."""
    return stream_ingest(
        init_warehouse(spark, root, lookup_files_df), payloads_df, interval_s
    )


def ingest_new_files(
    warehouse: Warehouse, input_dir: str, layout: str = "responses"
) -> int:
    """Ingest payload files in ``input_dir`` that no earlier call processed, and return the ``offered`` row count.

    Uses its own checkpoint, so it can run concurrently with the ingest loop.
    """
    checkpoint_path = f"{warehouse.root}/_checkpoints/once-{hashlib.sha256(f'{layout} {input_dir}'.encode()).hexdigest()[:16]}"
    row_counts = []

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        row_counts.append(refresh(warehouse, payloads=batch_df))

    start_stream(
        stream_payloads(warehouse.spark, input_dir, layout),
        ingest_batch,
        checkpoint_path,
        None,
    ).awaitTermination()
    return sum(row_counts) if row_counts else refresh(warehouse)
