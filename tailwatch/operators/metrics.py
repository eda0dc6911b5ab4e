"""Per-snapshot activity metrics, and the KPIs and trends derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tailwatch.functions.labels import is_emergency
from tailwatch.functions.numbers import whole
from tailwatch.functions.times import HOUR_S, snapshot_ts
from tailwatch.operators.quantiles import (
    percentile,
    compute_percentiles,
    with_cumulative_counts,
)
from tailwatch.operators.sequences import (
    sum_between,
    with_bounded_window,
    with_previous,
)
from tailwatch.runtime import materialize


def activity_metrics(flights: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute status, country and emergency counts, mean altitude and speed, and p95 altitude per snapshot.

    A single scan pre-aggregates each snapshot to an altitude histogram and its distinct countries, which
    bounds the data per task regardless of the number of aircraft. Columns in ``within`` are used as
    additional grouping keys.
    """
    keys = ["batch_time", *within]
    is_altitude_group = F.grouping("value") == 0
    partial_aggs = {
        "count": F.count("*"),
        "airborne": F.count_if(~F.col("on_ground")),
        "on_ground": F.count_if("on_ground"),
        "emergencies": F.count_if(is_emergency()),
        "knots": F.sum(F.col("speed_kts").cast("double")),
        "speeds": F.count("speed_kts"),
    }
    pre_aggregated = (
        flights.withColumnRenamed("altitude_ft", "value")
        .groupingSets(
            [[*keys, "value"], [*keys, "origin_country"]],
            *keys,
            "value",
            "origin_country"
        )
        .agg(
            *(
                F.when(is_altitude_group, agg).alias(name)
                for name, agg in partial_aggs.items()
            )
        )
    )
    metrics = _cast_to_ints(
        total_aircraft=F.sum("count"),
        airborne=F.sum("airborne"),
        on_ground=F.sum("on_ground"),
        countries=F.count("origin_country"),
        avg_altitude_ft=whole(
            F.sum(F.col("value").cast("double") * F.col("count")) / F.max("total")
        ),
        p95_altitude_ft=F.rint(percentile(95)),
        avg_speed_kts=whole(F.try_divide(F.sum("knots"), F.sum("speeds"))),
        emergencies=F.sum("emergencies"),
    )
    return (
        with_cumulative_counts(pre_aggregated, keys)
        .groupBy(keys)
        .agg(snapshot_ts(F.col("batch_time")).alias("snapshot_ts"), *metrics)
    )


def _cast_to_ints(**metrics: Column) -> list[Column]:
    return [metric.try_cast("int").alias(name) for name, metric in metrics.items()]


def _aggregate_per_snapshot(flights: DataFrame, **metrics: Column) -> DataFrame:
    return flights.groupBy("batch_time").agg(*_cast_to_ints(**metrics))


def count_by_status(flights: DataFrame) -> DataFrame:
    """Count total, airborne and on-ground aircraft per snapshot; a null status counts only toward the total."""
    airborne = F.count_if(~F.col("on_ground"))
    on_ground = F.count_if("on_ground")
    return _aggregate_per_snapshot(
        flights, total_aircraft=F.count("*"), airborne=airborne, on_ground=on_ground
    )


def count_countries(flights: DataFrame) -> DataFrame:
    """Count distinct countries of registration per snapshot."""
    return _aggregate_per_snapshot(
        flights, countries=F.count_distinct("origin_country")
    )


def compute_mean_altitude_speed(flights: DataFrame) -> DataFrame:
    """Compute mean altitude and speed per snapshot in whole feet and knots, including aircraft on the ground."""
    return _aggregate_per_snapshot(
        flights,
        avg_altitude_ft=whole(F.avg("altitude_ft")),
        avg_speed_kts=whole(F.avg("speed_kts")),
    )


def compute_p95_altitude(flights: DataFrame) -> DataFrame:
    """Compute the exact 95th-percentile altitude per snapshot, rounded half to even."""
    percentiles = compute_percentiles(
        flights, ["batch_time"], F.col("altitude_ft"), {"p95": 95}
    )
    return percentiles.select(
        "batch_time", *_cast_to_ints(p95_altitude_ft=F.rint("p95"))
    )


def count_emergencies(flights: DataFrame) -> DataFrame:
    """Count aircraft squawking an emergency code per snapshot."""
    return _aggregate_per_snapshot(flights, emergencies=F.count_if(is_emergency()))


def get_latest_kpis(metrics: DataFrame) -> DataFrame:
    """Return the six KPIs from the latest metrics row, filling null altitude and emergencies with 0."""
    kpi_columns = (
        "total_aircraft",
        "airborne",
        "on_ground",
        "countries",
        "avg_altitude_ft",
        "emergencies",
    )
    latest = metrics.orderBy(F.desc("batch_time")).limit(1)
    return latest.select("batch_time", *kpi_columns).fillna(
        0, ["avg_altitude_ft", "emergencies"]
    )


def get_metrics_trend(metrics: DataFrame) -> DataFrame:
    """Return the airborne count and mean altitude from the stored metrics, ordered by time."""
    return metrics.orderBy("batch_time").select(
        "snapshot_ts", "airborne", "avg_altitude_ft"
    )


def compute_activity_trend(flights: DataFrame) -> DataFrame:
    """Compute airborne count and mean altitude per snapshot, plus the count's change and one-hour rolling mean."""
    snapshots = flights.groupBy("batch_time").agg(
        F.count_if(~F.col("on_ground")).cast("int").alias("airborne"),
        whole(F.avg("altitude_ft")).try_cast("int").alias("avg_altitude_ft"),
    )

    def compute_rolling_mean(window: WindowSpec) -> dict[str, Column]:
        airborne, count = (
            sum_between(value, window, 1 - HOUR_S, 0)
            for value in (F.col("airborne"), F.lit(1))
        )
        return {"airborne_hour_mean": airborne / count}

    lagged = with_previous(materialize(snapshots), [], ["airborne"])
    return with_bounded_window(
        lagged, [], compute_rolling_mean, before_s=HOUR_S
    ).select(
        snapshot_ts(F.col("batch_time")).alias("snapshot_ts"),
        "airborne",
        "avg_altitude_ft",
        (F.col("airborne") - F.col("previous.airborne")).alias("airborne_change"),
        "airborne_hour_mean",
    )
