"""Approximate aggregations and sampling with bounded state, for histories too large to sort or plot."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.functions.labels import is_emergency
from tailwatch.functions.numbers import grid_index
from tailwatch.functions.times import HOUR_S
from tailwatch.operators.joins import top_k_per_key
from tailwatch.operators.traffic import with_hour
from tailwatch.schemas import STATE_KEY

SKETCH_MERGE_PARTITIONS = 64


def build_aircraft_sketches(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the exact report count and a HyperLogLog ``sketch`` of the aircraft per country and hour.

    At the default precision a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    # Addresses are hashed first, because the sketch would skip an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), precision)
    reports = with_hour(raw.filter(F.col("origin_country").isNotNull()))
    return reports.groupBy("origin_country", "hour_start").agg(
        F.count("*").alias("reports"), sketch.alias("sketch")
    )


def estimate_aircraft_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per country for each hour and for the rolling six-hour window ending with it."""
    six_hour_window = (
        Window.partitionBy("origin_country")
        .orderBy("hour_start")
        .rangeBetween(-5 * HOUR_S, 0)
    )
    return sketches.select(
        "origin_country",
        "hour_start",
        "reports",
        F.hll_sketch_estimate("sketch").alias("aircraft"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(six_hour_window)).alias(
            "aircraft_6h"
        ),
    )


def estimate_activity_percentiles(
    flights: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the hourly median, p95 and p99 of altitude, speed and vertical rate."""
    estimates = F.percentile_approx(
        "value", [0.5, 0.95, 0.99], math.ceil(1 / rank_error)
    )
    return (
        with_hour(flights)
        .unpivot(
            "hour_start",
            ["altitude_ft", "speed_kts", "vertical_rate_fpm"],
            "measure",
            "value",
        )
        .filter(F.col("value").isNotNull())
        .groupBy("hour_start", "measure")
        .agg(
            F.count("*").alias("n"),
            *(estimates[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])),
        )
    )


def find_frequent_cells(
    raw: DataFrame, min_share: float = 0.001, cell_degrees: float = 1 / 16
) -> DataFrame:
    """Find heavy-hitter grid cells: all with at least ``min_share`` of the reports, and none with under half of that.

    Each task keeps a frequent-items sketch whose count error is under a quarter of that share, so
    the history is scanned once and only sketches are shuffled, then merged in two stages.
    """
    max_items = math.ceil(16 / min_share)
    cell_y, cell_x = (
        grid_index(F.col(coord), cell_degrees).cast("long")
        for coord in ("latitude", "longitude")
    )
    # The sketch takes a single number, so both indices are packed into one.
    packed_cell = F.shiftleft(cell_y, 32) + (cell_x + 2**31)
    item = F.col("item")
    return (
        raw.select(
            packed_cell.alias("cell"),
            (F.spark_partition_id() % SKETCH_MERGE_PARTITIONS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(cell, {max_items})").alias("sketch"),
        )
        # Group by a constant: on empty input, a global aggregate would try to combine zero sketches and fail.
        .groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
        )
        .select(
            "rows",
            F.inline(
                F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
            ),
        )
        .filter(item.isNotNull() & (F.col("count") >= F.col("rows") * 0.75 * min_share))
        .select(
            F.shiftright(item, 32).cast("int").alias("cell_y"),
            (F.pmod(item, F.lit(2**32)) - 2**31).cast("int").alias("cell_x"),
            F.col("count").alias("reports"),
        )
    )


def sample_map_reports(
    raw: DataFrame, per_stratum: int = 20, cell_degrees: float = 10
) -> DataFrame:
    """Return all emergency reports plus a weighted sample of the rest, stratified by hour and grid cell.

    Rows are ranked by a hash of their key, so the sample does not depend on order or partitioning.
    """
    point_columns = [*STATE_KEY, "latitude", "longitude"]
    stratum = ["hour_start", "cell_y", "cell_x"]
    non_emergencies = with_hour(
        raw.filter(~is_emergency() | F.col("squawk").isNull())
    ).select(
        *point_columns,
        "hour_start",
        F.floor(F.col("latitude") / cell_degrees).alias("cell_y"),
        F.floor(F.col("longitude") / cell_degrees).alias("cell_x"),
    )
    weights = non_emergencies.groupBy(stratum).agg(
        F.greatest(F.count("*") / per_stratum, F.lit(1.0)).alias("weight")
    )
    sampled = top_k_per_key(
        non_emergencies, stratum, [F.xxhash64(*STATE_KEY), *STATE_KEY], per_stratum
    ).join(weights, stratum)
    emergencies = raw.filter(is_emergency()).select(
        *point_columns, F.lit(1.0).alias("weight")
    )
    return sampled.select(*point_columns, "weight").unionByName(emergencies)
