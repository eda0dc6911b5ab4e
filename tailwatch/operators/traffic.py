"""Traffic aggregations over the full history by airline, hub, country, hour and grid cell."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.functions.geo import has_coordinates_in_range
from tailwatch.functions.labels import is_emergency
from tailwatch.functions.numbers import grid_index, whole
from tailwatch.functions.times import HOUR_S, floor_epoch, utc_date
from tailwatch.operators.enrichment import with_airline, with_airline_or_other, with_hub
from tailwatch.operators.joins import repartition_by_row_count
from tailwatch.operators.quantiles import compute_percentiles
from tailwatch.operators.sequences import with_previous
from tailwatch.runtime import materialize

FINEST_CELL_DEGREES = 0.25
POSITIONS_PER_TASK = 250_000


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour_start``: ``batch_time`` truncated to the hour, in epoch seconds."""
    return df.withColumn("hour_start", floor_epoch(F.col("batch_time"), HOUR_S))


def build_airline_leaderboard(
    state_vectors: DataFrame, airlines: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` airlines by aircraft count in each snapshot.

    ``previous_place`` is the airline's rank in the previous snapshot, even if it was outside the top ``k``.
    """
    # Each window partition has one row per listed airline, regardless of the number of aircraft.
    rank = F.row_number().over(
        Window.partitionBy("batch_time").orderBy(F.desc("aircraft"), "airline")
    )
    counts = (
        with_airline_or_other(state_vectors, airlines)
        .groupBy("batch_time", "airline")
        .agg(F.count("*").alias("aircraft"))
    )
    rankings = materialize(counts.withColumn("place", rank))

    snapshots = with_previous(
        rankings.filter(F.col("place") == 1).select("batch_time"), []
    )
    previous_rankings = rankings.select("batch_time", "airline", "place").toDF(
        "previous_time", "airline", "previous_place"
    )
    return (
        rankings.filter(F.col("place") <= k)
        .join(
            snapshots.select(
                "batch_time", F.col("previous.batch_time").alias("previous_time")
            ),
            "batch_time",
        )
        .join(previous_rankings, ["previous_time", "airline"], "left")
        .select("batch_time", "place", "airline", "aircraft", "previous_place")
    )


def hub_traffic_hourly(state_vectors: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate reports, distinct aircraft, peak aircraft count and emergency aircraft by nearest hub and hour."""
    group_keys = ["hub", "hour_start"]
    is_aircraft_group = F.col("icao24").isNotNull()
    is_snapshot_group = F.col("batch_time").isNotNull()
    peak = F.min(
        F.when(
            is_snapshot_group, F.struct((-F.col("rows")).alias("negated"), "batch_time")
        )
    )
    return (
        with_hour(with_hub(state_vectors, airports))
        .filter(F.col("hub").isNotNull())
        .groupingSets(
            [[*group_keys, "icao24"], [*group_keys, "batch_time"]],
            *group_keys,
            "icao24",
            "batch_time",
        )
        .agg(
            F.count("*").alias("rows"), F.bool_or(is_emergency()).alias("in_emergency")
        )
        .groupBy(group_keys)
        .agg(
            F.sum(F.when(is_snapshot_group, F.col("rows"))).alias("reports"),
            F.count_if(is_aircraft_group).alias("aircraft"),
            (-peak["negated"]).alias("peak_aircraft"),
            peak["batch_time"].alias("peak_time"),
            F.count_if(is_aircraft_group & F.col("in_emergency")).alias(
                "emergency_aircraft"
            ),
        )
    )


def build_traffic_cube(state_vectors: DataFrame, airlines: DataFrame) -> DataFrame:
    """Build a cube of report counts and exact distinct aircraft counts by airline, country and hour.

    ``level`` is the grouping ID: bits 4, 2 and 1 mark subtotals over airline, country and hour. Reports are
    pre-aggregated by aircraft and dimension so that fewer rows are expanded into the eight grouping sets.
    """
    dimensions = ["airline", "origin_country", "hour_start"]
    count_exprs = {
        "reports": F.count("*"),
        "airborne_reports": F.count_if(~F.col("on_ground")),
        "emergency_reports": F.count_if(is_emergency()),
    }
    return (
        with_hour(with_airline_or_other(state_vectors, airlines))
        .groupBy(*dimensions, "icao24")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in count_exprs),
            F.count_distinct("icao24").alias("aircraft"),
        )
        .select("level", *dimensions, *count_exprs, "aircraft")
    )


def compute_airline_percentiles(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute the exact median and 95th percentile of airborne altitude and speed for each airline."""
    measures = ["altitude_ft", "speed_kts"]
    percentiles = {"p50": 50, "p95": 95}
    airborne = with_airline_or_other(flights.filter(~F.col("on_ground")), airlines)
    readings = airborne.unpivot("airline", measures, "measure", "reading")
    return (
        compute_percentiles(
            readings, ["airline", "measure"], F.col("reading"), percentiles
        )
        .groupBy("airline")
        .agg(
            F.max("count").alias("reports"),
            *(
                F.max(F.when(F.col("measure") == measure, F.col(name))).alias(
                    f"{name}_{measure}"
                )
                for measure in measures
                for name in percentiles
            ),
        )
    )


def build_density_grid(
    flights: DataFrame, zoom_factors: Sequence[int] = (16, 4, 1)
) -> DataFrame:
    """Aggregate reports, distinct aircraft and mean altitude by grid cell at each zoom level.

    Cell width is the zoom factor times 0.25 degrees. Positions are repartitioned by aircraft and spatial block,
    with blocks aligned to cell boundaries at every zoom level. Each task can therefore deduplicate aircraft
    locally, and the partial counts for a cell can be summed.
    """
    block_size = math.lcm(*zoom_factors)
    positions = flights.filter(has_coordinates_in_range()).select(
        grid_index(F.col("latitude"), FINEST_CELL_DEGREES).alias("y"),
        grid_index(F.col("longitude"), FINEST_CELL_DEGREES).alias("x"),
        "icao24",
        "altitude_ft",
    )
    positions = positions.withColumn(
        "block", F.hash(*(F.floor(F.col(axis) / block_size) for axis in "yx"))
    )
    cell_y, cell_x = (
        F.floor(F.col(axis) / F.col("factor")).cast("int").alias(f"cell_{axis}")
        for axis in "yx"
    )
    return (
        repartition_by_row_count(positions, ["block", "icao24"], POSITIONS_PER_TASK)
        .select("*", F.posexplode(F.lit(list(zoom_factors))).alias("zoom", "factor"))
        .groupBy("block", "icao24", "zoom", cell_y, cell_x)
        .agg(
            F.count("*").alias("reports"),
            F.sum(F.col("altitude_ft").cast("double")).alias("feet"),
            F.count("altitude_ft").alias("altitudes"),
        )
        .groupBy("zoom", "cell_y", "cell_x")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("icao24").alias("aircraft"),
            whole(F.try_divide(F.sum("feet"), F.sum("altitudes"))).alias(
                "avg_altitude_ft"
            ),
        )
    )


def snapshot_turnover(state_vectors: DataFrame) -> DataFrame:
    """Count the retained, new, returning and dropped aircraft in each snapshot relative to the previous one."""
    last_seen = F.col("previous.batch_time").alias("last_seen")
    counts_by_last_seen = (
        with_previous(state_vectors.select("icao24", "batch_time"), ["icao24"])
        .groupBy("batch_time", last_seen)
        .count()
    )
    snapshots = counts_by_last_seen.groupBy("batch_time").agg(
        F.sum("count").alias("aircraft"),
        F.sum(F.when(F.col("last_seen").isNull(), F.col("count")).otherwise(0)).alias(
            "first_seen"
        ),
        F.max("last_seen").alias("freshest_time"),
        F.max_by("count", "last_seen").alias("freshest_aircraft"),
    )
    retained_count = F.when(
        F.col("freshest_time") == F.col("previous.batch_time"),
        F.col("freshest_aircraft"),
    ).otherwise(0)
    return with_previous(materialize(snapshots), [], ["aircraft"]).select(
        "batch_time",
        "aircraft",
        retained_count.alias("continued"),
        "first_seen",
        (F.col("aircraft") - retained_count - F.col("first_seen")).alias("returned"),
        (F.coalesce("previous.aircraft", F.lit(0)) - retained_count).alias("vanished"),
    )


def build_aircraft_profiles(state_vectors: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per aircraft: when and how much it was seen, and its most frequent airline and country.

    Reports are first reduced to one row per aircraft, day, airline and country; only those are regrouped.
    """
    dimensions = ["day", "airline", "origin_country"]
    agg_funcs = {
        "first_time": F.min,
        "last_time": F.max,
        "reports": F.sum,
        "emergency_reports": F.sum,
    }

    def aggregate_over_days(name: str) -> Column:
        return agg_funcs[name](F.when(F.col("day").isNotNull(), F.col(name))).alias(
            name
        )

    def most_frequent(dimension: str) -> Column:
        return F.min(
            F.when(F.col(dimension).isNotNull(), F.struct(-F.col("reports"), dimension))
        )[dimension].alias(dimension)

    return (
        with_airline(state_vectors, airlines)
        .withColumn("day", utc_date(F.col("batch_time")))
        .groupBy("icao24", *dimensions)
        .agg(
            F.min("batch_time").alias("first_time"),
            F.max("batch_time").alias("last_time"),
            F.count("*").alias("reports"),
            F.count_if(is_emergency()).alias("emergency_reports"),
        )
        .groupingSets(
            [["icao24", dimension] for dimension in dimensions], "icao24", *dimensions
        )
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .groupBy("icao24")
        .agg(
            *map(aggregate_over_days, agg_funcs),
            F.count("day").alias("days"),
            most_frequent("airline"),
            most_frequent("origin_country"),
            F.count("origin_country").alias("countries"),
        )
    )
