"""Tests that the density grid has exact counts and bounded task memory as the history grows."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tailwatch.operators import traffic
from tests.builders import table, sorted_tuples
from tests.costs import costs_of


def test_task_memory_does_not_grow_with_history_size(spark, monkeypatch):
    monkeypatch.setattr(traffic, "POSITIONS_PER_TASK", 20_000)

    def measure_task_bytes(num_reports: int) -> float:
        flights = spark.range(num_reports, numPartitions=2).select(
            F.hex(F.col("id") % (num_reports // 20)).alias("icao24"),
            (F.rand(1) * 20).alias("latitude"),
            (F.rand(7) * 20).alias("longitude"),
            F.col("id").alias("altitude_ft"),
        )
        with costs_of(spark) as metrics:
            assert (
                sum(
                    cell.reports
                    for cell in traffic.build_density_grid(flights).collect()
                )
                == 3 * num_reports
            )
        return metrics.task_bytes

    assert measure_task_bytes(1_600_000) < 1.5 * measure_task_bytes(160_000)


def test_counts_distinct_aircraft_per_cell_with_non_nested_zoom_levels(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    zoom_factors = (6, 4, 1)
    rows = [
        (f"a{n % 7}" if n % 9 else None, *rng.uniform(-4, 4, 2), 100)
        for n in range(2000)
    ]
    points = pd.DataFrame(
        rows, columns=["icao24", "latitude", "longitude", "altitude_ft"]
    )
    expected = []
    for zoom, factor in enumerate(zoom_factors):
        cells = points.icao24.groupby(
            [points[axis] // (factor / 4) for axis in ("latitude", "longitude")]
        )
        expected += [
            (zoom, *cell, len(aircraft), aircraft.nunique(), 100)
            for cell, aircraft in cells
        ]
    monkeypatch.setattr(traffic, "POSITIONS_PER_TASK", 100)
    flights = table(
        spark,
        "icao24 string, latitude double, longitude double, altitude_ft long",
        rows,
    )
    assert sorted_tuples(traffic.build_density_grid(flights, zoom_factors)) == expected
