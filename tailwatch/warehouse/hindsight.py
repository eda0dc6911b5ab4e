"""Point-in-time (as-of) queries based on the ingestion timestamp of each raw row."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.operators.enrichment import enrich_flights
from tailwatch.operators.joins import join_lookup
from tailwatch.operators.sequences import with_running_total
from tailwatch.operators.staging import stage_flights
from tailwatch.runtime import materialize
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.tables import PartitionedTable


def ingested_at_seconds() -> Column:
    """Return ``ingested_at`` in epoch seconds, rounded up."""
    return F.unix_seconds(F.col("ingested_at")) + (
        F.unix_micros("ingested_at") % 10**6 != 0
    ).cast("long")


def flights_as_of(
    warehouse: Warehouse, as_of_times: DataFrame | None = None
) -> DataFrame:
    """Return the current flights at each ``as_of`` epoch second in ``as_of_times``, defaulting to now.

    Each timestamp resolves to the latest snapshot with any rows ingested by then, and includes only those rows.
    ``age_s`` is the snapshot's age at that timestamp. Airlines and hubs come from the current lookup tables.
    """
    if as_of_times is None:
        as_of_times = warehouse.spark.range(1).select(
            F.lit(int(time.time()) + 1).alias("as_of")
        )
    as_of_times = materialize(
        as_of_times.select(F.col("as_of").cast("long")).dropna().distinct()
    )
    snapshots = materialize(
        _resolve_snapshots_as_of(
            _read_lookback_days(warehouse.raw, as_of_times), as_of_times
        )
    )
    raw_df = warehouse.raw.read(warehouse.raw.partitions_of(snapshots))
    visible_df = join_lookup(raw_df, snapshots, ["batch_time"]).filter(
        ingested_at_seconds() <= F.col("as_of")
    )
    flights = stage_flights(visible_df, "as_of").withColumn(
        "age_s", F.try_subtract("as_of", "batch_time")
    )
    return enrich_flights(flights, warehouse.airports.read(), warehouse.airlines.read())


def _read_lookback_days(raw: PartitionedTable, as_of_times: DataFrame) -> DataFrame:
    """Read the latest partitions, doubling the lookback until it includes a row ingested by the earliest ``as_of``."""
    earliest = as_of_times.agg(F.min("as_of")).first()[0]
    days = raw.partitions()
    lookback = 1
    while (
        lookback < len(days)
        and raw.read(days[-lookback:])
        .filter(ingested_at_seconds() <= F.lit(earliest))
        .isEmpty()
    ):
        lookback *= 2
    return raw.read(days[-lookback:])


def _resolve_snapshots_as_of(raw: DataFrame, as_of_times: DataFrame) -> DataFrame:
    """Map each ``as_of`` to the latest ``batch_time`` ingested by then, using a running max over ingestion time."""
    first_seen = raw.groupBy(F.col("batch_time").alias("snapshot")).agg(
        F.min(ingested_at_seconds()).alias("at")
    )
    timeline = (
        first_seen.unionByName(
            as_of_times.withColumn("at", F.col("as_of")), allowMissingColumns=True
        )
        .groupBy(F.col("at").alias("batch_time"))
        .agg(F.max("snapshot").alias("snapshot"), F.max("as_of").alias("as_of"))
    )
    latest_snapshots = with_running_total(
        materialize(timeline), [], "snapshot", "newest", F.max
    )
    return latest_snapshots.select(
        "as_of", F.col("newest").alias("batch_time")
    ).dropna()
