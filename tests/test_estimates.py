"""Tests that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tailwatch.operators import sketches
from tailwatch.plans import estimates as jobs
from tailwatch.plans.activity import STAGE_FLIGHTS_SQL
from tailwatch.sources.datasets import read_history
from tests.comparison import assert_same_rows, run_sql

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward"])


def exact_flights(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(STAGE_FLIGHTS_SQL, data_dir)
        .to_pandas()
        .eval("hour_start = batch_time // 3600 * 3600")
    )


@parametrize_datasets
def test_aircraft_counts_are_within_error_bounds(spark, folders, data):
    data_dir = folders[data]
    flights = exact_flights(folders[data])
    result = (
        jobs.approx_aircraft_counts(spark, data_dir)
        .toPandas()
        .set_index(["origin_country", "hour_start"])
    )
    assert (
        result.reports.to_dict()
        == flights.groupby(["origin_country", "hour_start"]).size().to_dict()
    )
    for country, rows in flights.groupby("origin_country"):
        for hour, estimates in result.loc[country].iterrows():
            for window_hours, estimate in (
                (1, estimates.aircraft),
                (6, estimates.aircraft_6h),
            ):
                exact = rows.icao24[
                    rows.hour_start.between(hour - (window_hours - 1) * 3600, hour)
                ].nunique()
                assert abs(estimate - exact) <= max(2, 0.05 * exact)


@parametrize_datasets
def test_activity_percentiles_are_within_error_bounds(spark, folders, data):
    data_dir = folders[data]
    flights = exact_flights(folders[data])
    result = (
        jobs.approx_activity_percentiles(spark, data_dir)
        .toPandas()
        .set_index(["hour_start", "measure"])
    )
    readings = flights.melt(
        "hour_start", ["altitude_ft", "speed_kts", "vertical_rate_fpm"], "measure"
    ).dropna()
    groups = readings.groupby(["hour_start", "measure"]).value
    assert result.n.to_dict() == groups.size().to_dict()
    for key, values in groups:
        sorted_values, n = np.sort(values), len(values)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            min_rank, max_rank = np.clip(
                [math.floor((q - 0.002) * n), math.ceil((q + 0.002) * n) + 1], 1, n
            )
            assert (
                sorted_values[min_rank - 1]
                <= result.loc[key, name]
                <= sorted_values[max_rank - 1]
            )


def assert_heavy_hitter_cells(result: pd.DataFrame, positions: pd.DataFrame) -> None:
    exact = (
        np.floor(positions[["latitude", "longitude"]] * 16).astype(int).value_counts()
    )
    estimates = result.set_index(
        ["cell_y", "cell_x"], verify_integrity=True
    ).reports.to_dict()
    total = len(positions)
    assert (
        set(exact[exact >= 0.001 * total].index)
        <= set(estimates)
        <= set(exact[exact >= 0.0005 * total].index)
    )
    assert all(
        abs(estimate - exact[cell]) <= 0.0005 * total
        for cell, estimate in estimates.items()
    )


@parametrize_datasets
def test_busy_cells_are_within_error_bounds(spark, folders, data):
    data_dir = folders[data]
    flights = exact_flights(folders[data])
    assert_heavy_hitter_cells(
        jobs.approx_busy_cells(spark, data_dir).toPandas(), flights
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    is_busy = F.col("id") % 10 == 0
    positions = spark.range(300_000, numPartitions=4).select(
        F.when(is_busy, F.floor(F.sqrt(F.col("id") % 9973)) - 50.0)
        .otherwise(F.rand(1) * 180 - 90)
        .alias("latitude"),
        F.when(is_busy, -0.01).otherwise(F.rand(2) * 360 - 180).alias("longitude"),
    )
    assert_heavy_hitter_cells(
        sketches.find_frequent_cells(positions).toPandas(), positions.toPandas()
    )


@parametrize_datasets
def test_map_sample_is_deterministic_stratified_and_keeps_emergencies(
    spark, folders, data
):
    data_dir = folders[data]
    flights = exact_flights(folders[data])
    sample = jobs.map_sample(spark, data_dir)
    assert_same_rows(
        sketches.sample_map_reports(read_history(spark, data_dir).repartition(5)),
        sample,
    )

    rows = flights.merge(sample.toPandas(), "left", validate="1:1")
    is_emergency = rows.squawk.isin(["7500", "7600", "7700"])
    assert (rows.weight[is_emergency] == 1).all()
    for _, weights in (
        rows[~is_emergency]
        .groupby(["hour_start", rows.latitude // 10, rows.longitude // 10])
        .weight
    ):
        sample_size = min(len(weights), 20)
        assert weights.dropna().tolist() == [len(weights) / sample_size] * sample_size


def test_map_sample_weights_preserve_proportions(spark, sample_dir):
    rows = exact_flights(sample_dir).merge(
        jobs.map_sample(spark, sample_dir).toPandas(), "left"
    )
    for mask in (rows.on_ground.eq(True), rows.batch_time % 3600 < 1800):
        assert rows.weight[mask].sum() / len(rows) == pytest.approx(
            mask.mean(), abs=0.05
        )
