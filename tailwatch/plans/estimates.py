"""Approximation and sampling jobs with bounded state, for results too expensive to compute or plot in full."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.operators import sketches
from tailwatch.plans.inputs import read_all_flights
from tailwatch.runtime import new_scratch_path
from tailwatch.sources.datasets import read_history
from tailwatch.warehouse.tables import Table


def approx_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling distinct aircraft counts from stored hourly sketches, without rescanning the history.

    Returns one row per country and hour: the exact report count, and the estimated distinct aircraft for that
    hour and for the six-hour window ending with it.
    """
    sketch_table = Table(spark, new_scratch_path(spark, "aircraft-summaries"))
    sketch_table.replace(
        sketches.build_aircraft_sketches(read_history(spark, data_dir))
    )
    return sketches.estimate_aircraft_counts(sketch_table.read())


def approx_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of altitude, speed and vertical rate without sorting the history.

    Returns one row per hour and measure: the exact count, and the median, p95 and p99 within 0.05% rank error.
    """
    return sketches.estimate_activity_percentiles(read_all_flights(spark, data_dir))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-traffic grid cells from positions alone, in a single scan with bounded memory.

    Returns every 1/16-degree cell with at least 0.1% of all reports, and none with less than 0.05%, each with
    an estimated report count.
    """
    return sketches.find_frequent_cells(read_history(spark, data_dir))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small stratified sample for the replay map, weighted to preserve traffic totals.

    Keeps every emergency report and samples twenty of the others per hour and ten-degree cell. ``weight`` is
    the number of reports each sampled row represents.
    """
    return sketches.sample_map_reports(read_history(spark, data_dir))
