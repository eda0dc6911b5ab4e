"""Integrity checks that Parquet does not enforce: key constraints and consistency of marts with the raw history."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch import schemas
from tailwatch.functions.geo import has_coordinates
from tailwatch.operators.loads import get_first_deliveries, has_null_key
from tailwatch.operators.staging import latest_batch_time, stage_flights
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.marts import read_latest_snapshot


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run the integrity checks and return one row per ``invariant`` with ``checked`` and ``violations`` counts.

    Files are listed under the writer lock and scanned after it is released, so ingestion can continue.
    """
    with warehouse.writing():
        raw = warehouse.raw.read()
        metrics = warehouse.metrics.read()
        snapshot = read_latest_snapshot(warehouse.raw)
        staging = warehouse.staging.read()
        current = warehouse.current.read()
        airports = warehouse.airports.read()
    expected = stage_flights(snapshot)
    has_hubs = not airports.filter(has_coordinates()).isEmpty()
    results = [
        _check_raw_keys(raw),
        _check_metrics_rows(raw, metrics, latest_batch_time(snapshot)),
        _check_rows_match("staging is the newest snapshot", staging, expected),
        _check_rows_match(
            "current flights are the newest snapshot",
            current,
            expected.filter(F.lit(has_hubs)),
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def _count_violations(
    df: DataFrame, violation_conditions: dict[str, Column]
) -> DataFrame:
    """Count total and violating rows for each invariant in a single pass."""
    counts = [
        F.struct(
            F.lit(name).alias("invariant"),
            F.count("*").alias("checked"),
            F.count_if(cond).alias("violations"),
        )
        for name, cond in violation_conditions.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _check_raw_keys(raw: DataFrame) -> DataFrame:
    keys = raw.groupBy(schemas.STATE_KEY).agg(
        F.count("*").alias("copies"), F.every(has_coordinates()).alias("placed")
    )
    violation_conditions = {
        "raw keys are complete": has_null_key(),
        "raw keys are unique": F.col("copies") > 1,
        "raw rows are positioned": ~F.col("placed"),
    }
    return _count_violations(keys, violation_conditions)


def _check_metrics_rows(
    raw: DataFrame, metrics: DataFrame, max_time: Column
) -> DataFrame:
    raw_counts = get_first_deliveries(raw).withColumnRenamed("raw_rows", "stored")
    metric_counts = metrics.groupBy("batch_time").agg(
        F.count("*").alias("copies"), F.max("total_aircraft").alias("counted")
    )
    snapshots = raw_counts.join(metric_counts, "batch_time", "full").fillna(
        0, ["stored", "copies"]
    )
    violation_conditions = {
        "metrics rows are unique": F.col("copies") > 1,
        "metrics count only stored aircraft": F.col("counted") > F.col("stored"),
        "on-time snapshots have metrics": ~F.col("late") & (F.col("copies") == 0),
        "metrics reach the newest snapshot": F.col("is_newest")
        & (F.col("copies") == 0),
    }
    return _count_violations(
        snapshots.withColumn("is_newest", F.col("batch_time") == max_time),
        violation_conditions,
    )


def _check_rows_match(
    invariant: str, actual: DataFrame, expected: DataFrame
) -> DataFrame:
    columns = schemas.FLIGHTS.names
    signed_df = actual.select(*columns, F.lit(1).alias("sign")).union(
        expected.select(*columns, F.lit(-1))
    )
    return _count_violations(
        signed_df.groupBy(columns).agg(F.sum("sign").alias("surplus")),
        {invariant: F.col("surplus") != 0},
    )
