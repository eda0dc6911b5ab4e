"""Base class and helpers for incrementally updated tables with an unbounded key space.

Reports can arrive hours late and must still be counted, so a watermark cannot bound the state of a streaming
aggregation. State is persisted in tables instead: each micro-batch appends its changes to a log or rewrites
the affected day partitions, using its batch ID as the version. A micro-batch replayed after a crash
reads only earlier versions, so every row is counted exactly once.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tailwatch.runtime import materialize
from tailwatch.streaming.runner import DEFAULT_INTERVAL_S, start_stream
from tailwatch.warehouse.tables import AppendLog, PartitionedTable, Partitioning

# A micro-batch that touches more partitions than this reads them in full, without time filters.
MAX_TIME_FILTERS = 32


class LiveTable(ABC):
    """A table updated by a streaming query and stored under ``path`` along with the query's checkpoint."""

    # Columns read by update(). Spark does not push column pruning through foreachBatch to the source scan.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.checkpoint = f"{self.path}/_checkpoint"
        self._tables: list[PartitionedTable] = []

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply micro-batch ``batch_id``. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, interval_s=None).awaitTermination()
        return self.read()

    def start(
        self, stream_df: DataFrame, interval_s: float | None = DEFAULT_INTERVAL_S
    ) -> StreamingQuery:
        """Start consuming ``stream_df``, resuming from this table's checkpoint."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table in self._tables:
                table.drop_superseded(before=batch_id)
            self.update(batch_df, batch_id)

        return start_stream(
            stream_df.select(*self.inputs), process_batch, self.checkpoint, interval_s
        )

    def stored(
        self,
        name: str,
        schema: str | StructType,
        partitioning: Partitioning,
        append_only: bool = False,
    ) -> PartitionedTable:
        """Open a state table, creating it if it does not exist."""
        table = (AppendLog if append_only else PartitionedTable)(
            self.spark, f"{self.path}/{name}", partitioning
        )
        table.create(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        # List partitions to fail before any write if the existing state has an incompatible layout.
        table.partitions()
        self._tables.append(table)
        return table


def read_prior_rows_in_range(
    table: PartitionedTable,
    df: DataFrame,
    time_col: str,
    batch_id: int,
    margin_s: int = 0,
) -> DataFrame:
    """Read ``table`` as it was before ``batch_id``, returning at least the rows within ``margin_s`` of those in ``df``.

    The table must be partitioned on ``time_col`` into ranges no shorter than the margin. Out-of-range files
    are skipped using their statistics, so a micro-batch reads minutes of state rather than days.
    """
    offset_times = F.array(
        *(F.col(time_col) + offset for offset in {-margin_s, 0, margin_s})
    )
    time_ranges = (
        df.select(
            F.col(time_col).alias("own_time"), F.explode(offset_times).alias(time_col)
        )
        .groupBy(table.partitioning.value().cast("string"))
        .agg(F.min("own_time") - margin_s, F.max("own_time") + margin_s)
        .collect()
    )
    existing_df = table.read(
        [partition for partition, _, _ in time_ranges], before=batch_id
    )
    if not 0 < len(time_ranges) <= MAX_TIME_FILTERS:
        return existing_df
    return existing_df.filter(
        " OR ".join(
            f"{time_col} BETWEEN {start} AND {end}" for _, start, end in time_ranges
        )
    )


def merge_into(
    table: PartitionedTable,
    changes_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions affected by ``changes_df``, applying ``merge_fn`` to the union of old and new rows."""
    changes_df = materialize(changes_df)
    if partitions := table.partitions_of(changes_df):
        table.publish(
            merge_fn(table.read(partitions, before=batch_id).unionByName(changes_df)),
            partitions,
            batch_id,
        )
