"""The three operations reports, each a set of named DataFrames built from the warehouse layers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tailwatch.operators import anomalies, metrics, overview, quality
from tailwatch.operators.loads import get_first_deliveries
from tailwatch.operators.staging import latest_batch_time
from tailwatch.runtime import run_concurrently, materialize
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.tables import Table

Report = dict[str, DataFrame]


def overview_report(warehouse: Warehouse, k: int = 10) -> Report:
    """Return the KPIs, metrics trend, top-``k`` rankings, active alerts and current flight listing."""
    current_df = warehouse.current.read()
    metrics_df = warehouse.metrics.read()
    return {
        "kpis": metrics.get_latest_kpis(metrics_df),
        "trend": metrics.get_metrics_trend(metrics_df),
        "rankings": overview.compute_rankings(current_df, k),
        "alerts": overview.active_alerts(current_df),
        "flights": overview.build_flight_listing(current_df),
    }


def anomaly_report(
    warehouse: Warehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Report:
    """Return anomaly counts per rule, the flagged aircraft and the map points."""
    current_df = warehouse.current.read()
    return {
        "counts": anomalies.count_anomalies(current_df, thresholds),
        "flagged": anomalies.build_anomaly_report(current_df, thresholds),
        "map": overview.build_map_points(current_df, thresholds),
    }


def quality_report(
    raw_df: DataFrame,
    as_of: Column | int | None = None,
    min_cov: float = quality.MIN_COVERAGE,
    max_age_min: float = quality.MAX_AGE_MIN,
) -> Report:
    """Return the latest snapshot's quality gate result, the trend and recent snapshots, scanning the history once."""
    batch_quality_df = materialize(quality.batch_quality(raw_df))
    return {
        "gate": quality.evaluate_quality_gate(
            batch_quality_df, as_of, min_cov, max_age_min
        ),
        "trend": quality.get_quality_trend(batch_quality_df),
        "recent": quality.recent_batches(batch_quality_df, min_cov=min_cov),
    }


def headline_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the latest KPIs along with the number of aircraft now in the current-flights mart."""
    current_aircraft = warehouse.current.read().agg(F.count("*")).scalar()
    return metrics.get_latest_kpis(warehouse.metrics.read()).withColumn(
        "current_aircraft", current_aircraft
    )


def snapshot_audit_report(warehouse: Warehouse) -> DataFrame:
    """Return each snapshot's first load, row count, late and current flags, and aircraft count recorded in metrics."""
    snapshots_df = materialize(get_first_deliveries(warehouse.raw.read()))
    metrics_df = warehouse.metrics.read().select(
        "batch_time", F.col("total_aircraft").alias("metrics_aircraft")
    )
    is_current = F.col("batch_time") == latest_batch_time(snapshots_df)
    return snapshots_df.join(metrics_df, "batch_time", "left").withColumn(
        "is_current", is_current
    )


def publish_report(spark: SparkSession, report: Report, output_dir: str) -> Report:
    """Write each report DataFrame to a table under ``output_dir``, replacing its contents, and read it back."""
    tables = {name: Table(spark, f"{output_dir}/{name}") for name in report}
    run_concurrently(
        spark, *(partial(tables[name].replace, df) for name, df in report.items())
    )
    return {name: table.read() for name, table in tables.items()}
