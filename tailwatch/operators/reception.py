"""Feed quality checks for problems that field coverage cannot detect: missing aircraft and distribution drift."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailwatch.functions.numbers import bin_index, grid_index, percent
from tailwatch.functions.times import HOUR_S
from tailwatch.operators.sequences import (
    sum_between,
    with_bounded_window,
    with_previous,
    with_previous_within,
)
from tailwatch.operators.traffic import with_hour
from tailwatch.runtime import materialize

# A mean over fewer snapshots than this is too noisy to use as a baseline.
MIN_EARLIER_SNAPSHOTS = 3

# Histogram (lower bound, upper bound, bin width) for each measure checked for drift.
DRIFT_BINS = {
    "altitude_ft": (0, 50_000, 5000),
    "speed_kts": (0, 700, 50),
    "vertical_rate_fpm": (-4500, 4500, 1000),
}


def find_reception_gaps(
    raw: DataFrame, cell_degrees: float = 10, max_silence_s: int = HOUR_S
) -> DataFrame:
    """Count, per grid cell, how often an aircraft last seen there missed snapshots between two airborne reports.

    A gap counts only if a snapshot was taken during it, so a feed-wide outage is not attributed to any cell.
    """
    snapshots = with_previous(materialize(raw.select("batch_time").distinct()), [])
    polls = snapshots.select(
        "batch_time", F.col("previous.batch_time").alias("last_poll")
    )
    step_counts = (
        with_previous_within(
            raw, ["icao24"], ["latitude", "longitude", "on_ground"], max_silence_s
        )
        .filter(~F.col("on_ground") & ~F.col("previous.on_ground"))
        .groupBy(
            grid_index(F.col("previous.latitude"), cell_degrees).alias("cell_y"),
            grid_index(F.col("previous.longitude"), cell_degrees).alias("cell_x"),
            F.col("previous.batch_time").alias("last_heard"),
            "batch_time",
        )
        .count()
    )
    gap_count = F.when(
        F.col("last_heard") < F.col("last_poll"), F.col("count")
    ).otherwise(0)
    return (
        step_counts.join(polls, "batch_time")
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum("count").alias("steps"),
            F.sum(gap_count).alias("gaps"),
            F.sum(gap_count * (F.col("batch_time") - F.col("last_heard"))).alias(
                "silent_s"
            ),
        )
        .withColumn("gap_pct", percent(F.col("gaps"), F.col("steps")))
    )


def detect_volume_anomalies(raw: DataFrame, tolerance_pct: int = 15) -> DataFrame:
    """Return snapshots whose row count deviates from the preceding hour's mean by over ``tolerance_pct`` percent."""

    def trailing_hour_totals(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier_rows": sum_between(F.col("rows"), window, -HOUR_S, -1),
            "earlier_snapshots": sum_between(F.lit(1), window, -HOUR_S, -1),
        }

    volumes = raw.groupBy("batch_time").agg(F.count("*").alias("rows"))
    scaled_rows = F.col("rows") * F.col("earlier_snapshots")
    baseline_rows = F.col("earlier_rows")
    return (
        with_bounded_window(volumes, [], trailing_hour_totals, before_s=HOUR_S)
        .filter(F.col("earlier_snapshots") >= MIN_EARLIER_SNAPSHOTS)
        .filter(
            F.abs(scaled_rows - baseline_rows) * 100 > baseline_rows * tolerance_pct
        )
        .select(
            "batch_time",
            F.when(scaled_rows < baseline_rows, "drop")
            .otherwise("surge")
            .alias("kind"),
            "rows",
            (baseline_rows / F.col("earlier_snapshots")).alias("expected_rows"),
            percent(scaled_rows, baseline_rows).alias("pct_of_expected"),
        )
    )


def value_drift(flights: DataFrame, max_shift: float = 0.3) -> DataFrame:
    """Compute each measure's hourly ``shift``: the share of reports that must change bins to match the previous hour.

    This is the total variation distance between the two histograms, with nulls counted in a separate bin.
    """
    bins = {
        measure: bin_index(F.col(measure), *bin_spec)
        for measure, bin_spec in DRIFT_BINS.items()
    }
    histograms = (
        with_hour(flights)
        .withColumns(bins)
        .unpivot("hour_start", list(bins), "measure", "bin")
        .groupBy("hour_start", "measure", "bin")
        .count()
    )
    hour = F.col("hour_start")
    count = F.col("count")
    zero = F.lit(0).cast("long")
    comparison_rows = F.array(
        F.struct(hour, count.alias("now"), zero.alias("before")),
        F.struct(
            (hour + HOUR_S).alias("hour_start"),
            zero.alias("now"),
            count.alias("before"),
        ),
    )
    hour_window = Window.partitionBy("hour_start", "measure")
    current_share, previous_share = (
        F.try_divide(name, F.sum(name).over(hour_window)) for name in ("now", "before")
    )
    return (
        histograms.select("measure", "bin", F.inline(comparison_rows))
        .repartition("hour_start", "measure")
        .groupBy("hour_start", "measure", "bin")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("moved", F.abs(current_share - previous_share))
        .groupBy("hour_start", "measure")
        .agg(
            F.sum("now").alias("reports"), F.round(F.sum("moved") / 2, 9).alias("shift")
        )
        .filter(F.col("shift").isNotNull())
        .withColumn("drifted", F.col("shift") > max_shift)
    )
