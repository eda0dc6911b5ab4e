"""Forecasts of the number of aircraft nearest to each hub."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.operators.enrichment import with_hub
from tailwatch.operators.sequences import with_running_total
from tailwatch.runtime import materialize

# Fraction of excess load that never decays, since a hub's baseline share drifts over the day.
EXCESS_PERSISTENCE = 0.25


def hub_loads(raw_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Count reports per hub and snapshot as ``load``.

    Zero loads are omitted. Reports without a named hub are grouped under a null hub.
    """
    return (
        with_hub(raw_df, airports_df)
        .groupBy("hub", "batch_time")
        .agg(F.count("*").alias("load"))
    )


def forecast_loads(loads_df: DataFrame, steps: int = 12) -> DataFrame:
    """Return each hub's ``forecast`` load for 1 to ``steps`` snapshots ``ahead``.

    Load is modeled as the hub's baseline share of total traffic plus a decaying excess. The decay at each
    lag is fitted across all hubs. ``loads_df`` is scanned multiple times.
    """
    loads_df = loads_df.filter(F.col("hub").isNotNull())
    shares_df = loads_df.groupBy("hub").agg(
        (F.sum("load") / loads_df.agg(F.sum("load")).scalar()).alias("share")
    )
    snapshots_df = materialize(
        loads_df.join(shares_df, "hub")
        .groupBy("batch_time")
        .agg(
            F.sum("load").cast("double").alias("total"),
            F.sum(F.col("load") * F.col("share")).alias("typical"),
        )
    )
    last_time, last_total = snapshots_df.agg(
        F.max("batch_time"), F.max_by("total", "batch_time")
    ).first()
    decay_factors = _fit_excess_decay(loads_df, shares_df, snapshots_df, steps)

    baseline = F.col("share") * F.lit(last_total)
    excess = F.coalesce("load", F.lit(0)) - baseline
    return (
        shares_df.join(
            loads_df.filter(F.col("batch_time") == F.lit(last_time)), "hub", "left"
        )
        .select(
            "*",
            F.posexplode(
                F.lit(
                    [
                        EXCESS_PERSISTENCE + (1 - EXCESS_PERSISTENCE) * factor
                        for factor in decay_factors
                    ]
                )
            ),
        )
        .select(
            "hub",
            (F.col("pos") + 1).alias("ahead"),
            (baseline + F.col("col") * excess).alias("forecast"),
        )
    )


def _fit_excess_decay(
    loads_df: DataFrame, shares_df: DataFrame, snapshots_df: DataFrame, steps: int
) -> list[float]:
    """Fit the least-squares slope of excess load on its lagged value, for lags of 1 to ``steps`` snapshots.

    With excess = load - share * total, sums over all hubs expand into sums over the stored loads,
    which avoids materializing the many zero loads.
    """
    snapshot = F.struct("batch_time", "total", "typical")
    indexed_df = materialize(
        with_running_total(
            snapshots_df.withColumn("one", F.lit(1).cast("long")), [], "one", "number"
        )
    )
    pairs_df = (
        indexed_df.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .select(
            (F.col("number") - F.col("lag")).alias("number"), "lag", snapshot.alias("b")
        )
        .join(indexed_df.select("number", snapshot.alias("a")), "number")
    )
    a, b = F.col("a"), F.col("b")
    sum_squared_shares = shares_df.agg(F.sum(F.col("share") * F.col("share"))).scalar()
    correction = (
        a["total"] * b["total"] * sum_squared_shares
        - a["total"] * b["typical"]
        - b["total"] * a["typical"]
    )
    products_df = (
        pairs_df.select(
            "lag",
            a["batch_time"].alias("batch_time"),
            b["batch_time"].alias("later_time"),
        )
        .join(loads_df, "batch_time")
        .join(loads_df.toDF("hub", "later_time", "later_load"), ["hub", "later_time"])
        .select(
            "lag", (F.col("load").cast("double") * F.col("later_load")).alias("term")
        )
    )
    covariances = dict(
        pairs_df.select("lag", correction.alias("term"), F.lit(1).alias("pairs"))
        .unionByName(products_df, allowMissingColumns=True)
        .groupBy("lag")
        .agg(F.sum("term") / F.sum("pairs"))
        .collect()
    )
    variance = covariances.get(0, 0.0)
    slopes = [
        covariances.get(lag, variance) / variance if variance > 0 else 1.0
        for lag in range(1, steps + 1)
    ]
    return [min(max(slope, 0.0), 1.0) for slope in slopes]


def forecast_hub_traffic(
    raw_df: DataFrame, airports_df: DataFrame, steps: int = 12
) -> DataFrame:
    """Backtest the forecast against the ``actual`` load of the latest ``steps`` snapshots, training on earlier ones."""
    loads_df = materialize(hub_loads(raw_df, airports_df))
    latest_snapshots = (
        loads_df.select("batch_time")
        .distinct()
        .orderBy(F.desc("batch_time"))
        .take(steps)
    )
    held_out_times = F.lit([row.batch_time for row in reversed(latest_snapshots)]).cast(
        "array<long>"
    )
    return (
        forecast_loads(
            loads_df.filter(F.col("batch_time") < F.array_min(held_out_times)), steps
        )
        .withColumn("batch_time", F.element_at(held_out_times, F.col("ahead")))
        .join(loads_df, ["hub", "batch_time"], "left")
        .select(
            "hub",
            "batch_time",
            F.coalesce("load", F.lit(0)).alias("actual"),
            "forecast",
        )
    )
