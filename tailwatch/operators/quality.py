"""Coverage, freshness and timeliness of the raw history, and the gate that judges the newest snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.labels import age_text, health_issue_message
from tailwatch.functions.numbers import grid_index, percent
from tailwatch.functions.times import now_epoch, snapshot_ts
from tailwatch.operators.sequences import sessionize, with_least_later, with_previous
from tailwatch.runtime import materialize

MAX_LAG_S = 30
MIN_COVERAGE = 90
MAX_AGE_MIN = 15

COVERAGE_COLUMNS = ["altitude_cov", "callsign_cov", "squawk_cov"]
PERCENTAGE_COLUMNS = [*COVERAGE_COLUMNS, "fresh_pos_pct"]
COUNT_COLUMNS = ["rows", "with_altitude", "with_callsign", "with_squawk", "fresh"]
MAP_CELL_KEY = ["cell_y", "cell_x"]


def compute_quality_counts(
    raw: DataFrame, keys: Sequence[Column | str], max_lag_s: int = MAX_LAG_S
) -> DataFrame:
    """Count total rows and rows passing each check per key; counts are additive across deliveries.

    An empty callsign counts as missing, an empty squawk as present, and a future-dated position as fresh.
    """
    counts = [
        F.count("*"),
        F.count("baro_altitude"),
        F.count_if(F.col("callsign") != ""),
        F.count("squawk"),
        F.count_if(
            F.col("time_position") >= F.try_subtract("batch_time", F.lit(max_lag_s))
        ),
    ]
    return raw.groupBy(*keys).agg(
        *(count.alias(name) for name, count in zip(COUNT_COLUMNS, counts))
    )


def _percentage_columns() -> list[Column]:
    return [
        percent(F.col(count_col), F.col("rows")).alias(pct_col)
        for count_col, pct_col in zip(COUNT_COLUMNS[1:], PERCENTAGE_COLUMNS)
    ]


def compute_snapshot_percentages(counts: DataFrame) -> DataFrame:
    """Convert per-snapshot quality counts to percentages."""
    return counts.select(
        "batch_time",
        snapshot_ts(F.col("batch_time")).alias("snapshot_ts"),
        "rows",
        *_percentage_columns()
    )


def batch_quality(raw: DataFrame, max_lag_s: int = MAX_LAG_S) -> DataFrame:
    """Compute field coverage and position freshness per snapshot."""
    return compute_snapshot_percentages(
        compute_quality_counts(raw, ["batch_time"], max_lag_s)
    )


def compute_field_coverage(raw: DataFrame) -> DataFrame:
    """Compute altitude, callsign and squawk coverage percentages per snapshot."""
    return batch_quality(raw).select("batch_time", "rows", *COVERAGE_COLUMNS)


def compute_position_freshness(raw: DataFrame, max_lag_s: int = MAX_LAG_S) -> DataFrame:
    """Compute the percentage of rows per snapshot whose position is at most ``max_lag_s`` seconds old."""
    return batch_quality(raw, max_lag_s).select("batch_time", "fresh_pos_pct")


def compute_region_counts(raw: DataFrame, cell_degrees: float) -> DataFrame:
    """Compute quality counts per map cell; out-of-range coordinates are bucketed like any others."""
    column_pairs = zip(("latitude", "longitude"), MAP_CELL_KEY)
    return compute_quality_counts(
        raw,
        [
            grid_index(F.col(coord), cell_degrees).alias(name)
            for coord, name in column_pairs
        ],
    )


def compute_region_percentages(counts: DataFrame) -> DataFrame:
    """Convert quality counts per map cell to percentages."""
    return counts.select(*MAP_CELL_KEY, "rows", *_percentage_columns())


def compute_coverage_by_region(raw: DataFrame, cell_degrees: float = 10) -> DataFrame:
    """Compute field coverage and position freshness per map cell, to locate poor reception."""
    return compute_region_percentages(compute_region_counts(raw, cell_degrees))


def get_quality_trend(quality: DataFrame) -> DataFrame:
    """Return altitude coverage, position freshness and row count, ordered by time."""
    return quality.orderBy("batch_time").select(
        "snapshot_ts", "altitude_cov", "fresh_pos_pct", "rows"
    )


def mark_low_coverage(quality: DataFrame, min_cov: float = MIN_COVERAGE) -> DataFrame:
    """Add a ``below_threshold`` flag for altitude coverage under ``min_cov``."""
    return quality.withColumn("below_threshold", F.col("altitude_cov") < min_cov)


def recent_batches(
    quality: DataFrame, n: int = 20, min_cov: float = MIN_COVERAGE
) -> DataFrame:
    """Return quality metrics for the latest ``n`` snapshots, most recent first."""
    return mark_low_coverage(
        quality.orderBy(F.desc("batch_time")).limit(n), min_cov
    ).drop("batch_time")


def _age_s(batch_time: Column, as_of: Column | int | None) -> Column:
    return ((now_epoch() if as_of is None else F.lit(as_of)) - batch_time).alias(
        "age_s"
    )


def compute_batch_age(raw: DataFrame, as_of: Column | int | None = None) -> DataFrame:
    """Compute the latest snapshot's age in seconds at ``as_of`` (epoch seconds, defaults to now)."""
    return raw.agg(F.max("batch_time").alias("batch_time")).select(
        "*", _age_s(F.col("batch_time"), as_of)
    )


def get_latest_quality(
    quality: DataFrame, as_of: Column | int | None = None
) -> DataFrame:
    """Return the latest snapshot's age, row count, altitude coverage and position freshness."""
    latest = (
        quality.orderBy(F.desc("batch_time"))
        .limit(1)
        .select("*", _age_s(F.col("batch_time"), as_of))
    )
    age_label = age_text(F.col("age_s")).alias("age_text")
    return latest.select(
        "batch_time", "age_s", age_label, "rows", "altitude_cov", "fresh_pos_pct"
    )


def evaluate_quality_gate(
    quality: DataFrame,
    as_of: Column | int | None = None,
    min_cov: float = MIN_COVERAGE,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Check the latest snapshot for staleness and low coverage, adding a health flag and a message for any issues."""
    return (
        get_latest_quality(quality, as_of)
        .withColumns(
            {
                "stale": F.col("age_s") > max_age_min * 60,
                "low_coverage": F.col("altitude_cov") < min_cov,
            }
        )
        .withColumn("healthy", ~F.col("stale") & ~F.col("low_coverage"))
        .withColumn("message", health_issue_message(min_cov, max_age_min))
    )


def find_quality_incidents(
    quality: DataFrame, min_cov: float = MIN_COVERAGE, max_age_min: int = MAX_AGE_MIN
) -> DataFrame:
    """Find periods in which the quality gate would have failed due to a feed outage or low altitude coverage."""
    snapshots = materialize(quality.select("batch_time", "altitude_cov"))
    outages = (
        with_previous(snapshots, [])
        .select(
            F.lit("stale").alias("kind"),
            (F.col("previous.batch_time") + max_age_min * 60).alias("start_time"),
            F.col("batch_time").alias("end_time"),
            F.lit(0).alias("snapshots"),
        )
        .filter(F.col("start_time") < F.col("end_time"))
    )
    low_coverage_periods = (
        sessionize(
            snapshots,
            [],
            F.col("altitude_cov") < min_cov,
            measures={"worst_cov": (F.min, F.col("altitude_cov"))},
        )
        .filter("state")
        .select(
            F.lit("low_coverage").alias("kind"),
            "start_time",
            F.col("after.batch_time").alias("end_time"),
            F.col("reports").alias("snapshots"),
            "worst_cov",
        )
    )
    return low_coverage_periods.unionByName(outages, allowMissingColumns=True)


def summarize_late_arrivals(raw: DataFrame) -> DataFrame:
    """Summarize each snapshot's deliveries, ingestion delay and late rows (ingested after a newer snapshot's)."""
    deliveries = materialize(raw.groupBy("batch_time", "ingested_at").count())
    first_ingested = deliveries.groupBy("batch_time").agg(
        F.min("ingested_at").alias("first_stored")
    )
    late_cutoffs = with_least_later(first_ingested, [], "first_stored", "overtaken_at")
    delay_s = F.unix_seconds("ingested_at") - F.col("batch_time")
    return (
        deliveries.join(late_cutoffs, "batch_time")
        .groupBy("batch_time")
        .agg(
            F.sum("count").alias("reports"),
            F.count("*").alias("deliveries"),
            F.min(delay_s).alias("min_delay_s"),
            F.max(delay_s).alias("max_delay_s"),
            F.sum(
                F.when(
                    F.col("ingested_at") > F.col("overtaken_at"), F.col("count")
                ).otherwise(0)
            ).alias("late_reports"),
        )
    )
