"""Helpers for starting ``foreachBatch`` streaming queries and restarting them on failure."""

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

DEFAULT_INTERVAL_S = 300

# Split a large backlog into micro-batches of this size so that progress is checkpointed after each one.
BYTES_PER_MICRO_BATCH = str(256 * 2**30)


def start_stream(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    interval_s: float | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its ID, triggered every ``interval_s`` seconds.

    If ``interval_s`` is None, the query processes all available data and stops. After a failure, the
    uncommitted micro-batch is replayed with the same rows and ID, so ``batch_fn`` must be idempotent.
    """
    trigger = (
        {"availableNow": True}
        if interval_s is None
        else {"processingTime": f"{interval_s} seconds"}
    )
    return (
        stream_df.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def run_with_restarts(
    start_query: Callable[[], StreamingQuery], pause_s: float
) -> None:
    """Run a query until it is stopped, restarting it from its checkpoint after each failure."""
    while True:
        try:
            start_query().awaitTermination()
            return
        except StreamingQueryException:
            log.exception("the stream failed; it starts again in %g s", pause_s)
            time.sleep(pause_s)
