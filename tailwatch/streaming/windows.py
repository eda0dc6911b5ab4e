"""Incrementally maintained streaming aggregates per snapshot, map cell and time window."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.functions.numbers import to_feet, whole
from tailwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tailwatch.functions.times import floor_epoch
from tailwatch.operators.enrichment import with_airline_or_other
from tailwatch.operators.joins import filter_new_rows
from tailwatch.operators.quality import (
    MAP_CELL_KEY,
    MIN_COVERAGE,
    COUNT_COLUMNS,
    mark_low_coverage,
    compute_quality_counts,
    compute_region_percentages,
    compute_region_counts,
    compute_snapshot_percentages,
)
from tailwatch.operators.staging import with_aviation_units
from tailwatch.runtime import run_concurrently, materialize
from tailwatch.streaming.live_table import (
    LiveTable,
    read_prior_rows_in_range,
    merge_into,
)
from tailwatch.warehouse.tables import partition_by_day, single_partition


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class BatchQuality(LiveTable):
    """Coverage and freshness metrics per snapshot, including snapshots that span several micro-batches."""

    inputs = ("batch_time", "time_position", "baro_altitude", "callsign", "squawk")

    def __init__(self, spark: SparkSession, path: str, min_cov: float = MIN_COVERAGE):
        super().__init__(spark, path)
        self.min_cov = min_cov
        schema = ", ".join(f"{name} long" for name in ["batch_time", *COUNT_COLUMNS])
        self.tallies = self.stored("tallies", schema, partition_by_day("batch_time"))

    def update(self, batch: DataFrame, epoch: int) -> None:
        keys = ["batch_time"]
        merge_into(
            self.tallies,
            compute_quality_counts(batch, keys),
            epoch,
            lambda df: _sum_by_keys(df, keys),
        )

    def read(self) -> DataFrame:
        return mark_low_coverage(
            compute_snapshot_percentages(self.tallies.read()), self.min_cov
        )


class RegionCoverage(LiveTable):
    """Cumulative field coverage and position freshness per map cell, including out-of-range cells."""

    inputs = (*BatchQuality.inputs, "latitude", "longitude")

    def __init__(self, spark: SparkSession, path: str, cell_degrees: float = 10):
        super().__init__(spark, path)
        self.cell_degrees = cell_degrees
        schema = ", ".join(
            [
                *(f"{name} int" for name in MAP_CELL_KEY),
                *(f"{name} long" for name in COUNT_COLUMNS),
            ]
        )
        self.cells = self.stored("cells", schema, single_partition(), append_only=True)

    def update(self, batch: DataFrame, epoch: int) -> None:
        counts = materialize(compute_region_counts(batch, self.cell_degrees))
        self.cells.add(counts, epoch, lambda df: _sum_by_keys(df, MAP_CELL_KEY))

    def read(self) -> DataFrame:
        return compute_region_percentages(_sum_by_keys(self.cells.read(), MAP_CELL_KEY))


class WindowTotals(LiveTable):
    """Sums and exact distinct aircraft counts, grouped by ``window_start`` and ``group_col``.

    Distinct counts are not additive, so ``members`` tracks the aircraft seen in each window. An aircraft
    increments the count only in the first micro-batch in which it appears in that window.
    """

    def __init__(self, spark: SparkSession, path: str, group_col: str, sums_ddl: str):
        super().__init__(spark, path)
        self.keys = ["window_start", group_col]
        keys_ddl = f"window_start long, {group_col} string"
        by_day = partition_by_day("window_start", "window_date")
        self.members = self.stored(
            "members", f"{keys_ddl}, icao24 string", by_day, append_only=True
        )
        self.totals = self.stored(
            "totals", f"{keys_ddl}, {sums_ddl}, aircraft long", by_day
        )

    @abstractmethod
    def contributions(self, batch: DataFrame) -> DataFrame:
        """Return the values each report adds to each of its windows, with the grouping keys and ``icao24``."""

    def update(self, batch: DataFrame, epoch: int) -> None:
        def sum_by_window(df: DataFrame) -> DataFrame:
            return _sum_by_keys(df.drop("icao24"), self.keys)

        member_key = [*self.keys, "icao24"]
        aircraft_sums = materialize(_sum_by_keys(self.contributions(batch), member_key))
        existing_members = read_prior_rows_in_range(
            self.members, aircraft_sums, "window_start", epoch
        )
        new_members = materialize(
            filter_new_rows(
                aircraft_sums.select(member_key), existing_members, member_key
            )
        )
        deltas = aircraft_sums.unionByName(
            new_members.withColumn("aircraft", F.lit(1)), allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            lambda: self.members.add(new_members, epoch, order=["window_start"]),
            lambda: merge_into(
                self.totals, sum_by_window(deltas), epoch, sum_by_window
            ),
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class AnomalyWindows(WindowTotals):
    """Report and aircraft counts per violated rule, in sliding windows of ``steps * slide_s`` seconds."""

    inputs = ("batch_time", "icao24", "baro_altitude", "velocity", "vertical_rate")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        slide_s: int = 300,
        steps: int = 3,
    ):
        super().__init__(spark, path, "rule", "reports long")
        self.thresholds = thresholds
        self.slide_s = slide_s
        self.steps = steps

    def contributions(self, batch: DataFrame) -> DataFrame:
        latest_start = floor_epoch(F.col("batch_time"), self.slide_s)
        window_starts = F.array(
            *(latest_start - step * self.slide_s for step in range(self.steps))
        )
        return (
            with_aviation_units(batch)
            .withColumn(
                "rule", F.explode(self.thresholds.each_broken(lambda rule: rule.name))
            )
            .select(
                F.explode(window_starts).alias("window_start"),
                "rule",
                "icao24",
                F.lit(1).alias("reports"),
            )
        )


class AirlineActivity(WindowTotals):
    """Report counts, aircraft counts and mean altitude per airline, in tumbling windows of ``window_s`` seconds."""

    inputs = ("batch_time", "icao24", "callsign", "on_ground", "baro_altitude")

    def __init__(
        self, spark: SparkSession, path: str, airlines: DataFrame, window_s: int = 900
    ):
        super().__init__(
            spark,
            path,
            "airline",
            "reports long, airborne_reports long, feet double, altitudes long",
        )
        self.airlines, self.window_s = airlines, window_s

    def contributions(self, batch: DataFrame) -> DataFrame:
        altitude_ft = to_feet(F.col("baro_altitude"))
        return with_airline_or_other(batch, self.airlines).select(
            floor_epoch(F.col("batch_time"), self.window_s).alias("window_start"),
            "airline",
            "icao24",
            F.lit(1).alias("reports"),
            F.when(~F.col("on_ground"), 1).otherwise(0).alias("airborne_reports"),
            altitude_ft.cast("double").alias("feet"),
            altitude_ft.isNotNull().cast("int").alias("altitudes"),
        )

    def read(self) -> DataFrame:
        avg_altitude = whole(F.try_divide("feet", "altitudes"))
        return (
            super()
            .read()
            .withColumn("avg_altitude_ft", avg_altitude)
            .drop("feet", "altitudes")
        )
