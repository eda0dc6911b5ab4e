"""Checks for stored values that are implausible or have no match in the lookup tables."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tailwatch.functions.geo import (
    is_null_island,
    is_usable_position,
    distance_km_from,
    round_km,
)
from tailwatch.functions.labels import airline_prefix
from tailwatch.functions.numbers import whole
from tailwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tailwatch.functions.times import CONTACT_GAP_S
from tailwatch.operators.enrichment import build_airline_lookup
from tailwatch.operators.joins import compute_once, join_lookup
from tailwatch.operators.quality import MAX_LAG_S
from tailwatch.operators.sequences import sessionize, with_bounded_window, with_previous
from tailwatch.runtime import materialize

# Maximum speed of any aircraft in the feed, and the distance tolerance for a stale position fix.
MAX_KM_PER_S = 0.5
STALE_FIX_KM = 100

# A reading must differ from both adjacent readings by more than this to count as a spike.
SPIKE_THRESHOLDS = {"altitude_ft": 15_000, "speed_kts": 200, "vertical_rate_fpm": 6000}


def is_jump(distance_km: Column, elapsed_s: Column) -> Column:
    """Return whether the distance is too large for any aircraft to cover in the elapsed time."""
    return distance_km > STALE_FIX_KM + elapsed_s * MAX_KM_PER_S


def find_implausible_positions(raw: DataFrame) -> DataFrame:
    """Find positions that are out of range, at (0, 0), or too far from the aircraft's previous usable position."""
    points = raw.select("batch_time", "icao24", "latitude", "longitude")
    unusable = points.filter(~is_usable_position()).select(
        "batch_time",
        "icao24",
        F.when(is_null_island(), "zero_position")
        .otherwise("out_of_range")
        .alias("reason"),
    )
    jumps = (
        with_previous(
            points.filter(is_usable_position()), ["icao24"], ["latitude", "longitude"]
        )
        .transform(
            compute_once, distance_km=round_km(distance_km_from(F.col("previous")))
        )
        .withColumn("elapsed_s", F.col("batch_time") - F.col("previous.batch_time"))
        .filter(is_jump(F.col("distance_km"), F.col("elapsed_s")))
        .select(
            "batch_time",
            "icao24",
            F.lit("jump").alias("reason"),
            "distance_km",
            "elapsed_s",
        )
    )
    return jumps.unionByName(unusable, allowMissingColumns=True)


def sensor_spikes(
    flights: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_gap_s: int = CONTACT_GAP_S,
) -> DataFrame:
    """Detect readings far above or far below both the previous and the next reading.

    ``expected`` is interpolated from those two, and ``alerted`` is whether the reading violates an anomaly rule.
    """

    def get_adjacent_readings(window: WindowSpec) -> dict[str, Column]:
        readings = F.struct("batch_time", *SPIKE_THRESHOLDS)
        return {
            "before": F.lag(readings).over(window),
            "after": F.lead(readings).over(window),
        }

    def build_measure_struct(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(SPIKE_THRESHOLDS[measure]).alias("size"),
            F.col(measure).alias("reading"),
            F.col(f"before.{measure}").cast("double").alias("earlier"),
            F.col(f"after.{measure}").cast("double").alias("later"),
        )

    prev_gap_s = F.col("batch_time") - F.col("before.batch_time")
    next_gap_s = F.col("after.batch_time") - F.col("batch_time")
    prev_diff = F.col("reading") - F.col("earlier")
    next_diff = F.col("reading") - F.col("later")
    limit = F.col("size")
    expected = whole(
        (F.col("earlier") * next_gap_s + F.col("later") * prev_gap_s)
        / (prev_gap_s + next_gap_s)
    )
    alerted = F.greatest(
        *((F.col("measure") == rule.measure) & rule.broken for rule in thresholds.rules)
    )
    return (
        with_bounded_window(
            flights, ["icao24"], get_adjacent_readings, max_gap_s, max_gap_s
        )
        .filter((prev_gap_s <= max_gap_s) & (next_gap_s <= max_gap_s))
        .select("*", F.inline(F.array(*map(build_measure_struct, SPIKE_THRESHOLDS))))
        .filter(
            ((prev_diff > limit) & (next_diff > limit))
            | ((prev_diff < -limit) & (next_diff < -limit))
        )
        .select(
            "batch_time",
            "icao24",
            "measure",
            "reading",
            expected.alias("expected"),
            alerted.alias("alerted"),
        )
    )


def frozen_positions(raw: DataFrame, max_lag_s: int = MAX_LAG_S) -> DataFrame:
    """Detect periods in which an aircraft stayed in the feed but its position fix went stale.

    Nearly every fix is reported only once. These fixes share a null state so that sessionization produces
    a few long sessions instead of one per fix.
    """
    fix_time = F.col("time_position")

    def flag_possible_repeats(window: WindowSpec) -> dict[str, Column]:
        is_repeated = (fix_time == F.lag(fix_time).over(window)) | (
            fix_time == F.lead(fix_time).over(window)
        )
        return {"may_repeat": F.coalesce(is_repeated, F.lit(True))}

    fixes = with_bounded_window(
        raw.filter(fix_time.isNotNull()), ["icao24"], flag_possible_repeats
    )
    return (
        sessionize(fixes, ["icao24"], F.when(F.col("may_repeat"), fix_time))
        .select(
            "icao24",
            "start_time",
            "end_time",
            F.col("state").alias("time_position"),
            "reports",
            F.try_subtract("end_time", "state").alias("max_lag_s"),
        )
        .filter((F.col("reports") >= 2) & (F.col("max_lag_s") > max_lag_s))
    )


def find_callsign_conflicts(raw: DataFrame) -> DataFrame:
    """Find callsigns used by multiple aircraft in the same snapshot, ignoring case and padding."""
    join_keys = ["callsign", "batch_time"]
    callsigns = raw.select(
        F.upper(F.trim("callsign")).alias("callsign"), "batch_time", "icao24"
    ).filter("callsign != ''")
    conflicts = materialize(
        callsigns.groupBy(join_keys).count().filter(F.col("count") > 1)
    )
    return (
        join_lookup(callsigns, conflicts, join_keys)
        .groupBy("callsign")
        .agg(
            F.count_distinct("batch_time").alias("snapshots"),
            F.min("batch_time").alias("first_time"),
            F.max("batch_time").alias("last_time"),
            F.max("count").alias("max_aircraft"),
            F.count_distinct("icao24").alias("aircraft"),
        )
    )


def find_unmatched_prefixes(raw: DataFrame, airlines: DataFrame) -> DataFrame:
    """Find three-letter callsign prefixes missing from the airline lookup, with traffic counts and top country."""
    prefixes = raw.select(
        airline_prefix(F.col("callsign")).alias("prefix"), "icao24", "origin_country"
    )
    valid_prefixes = prefixes.filter(F.col("prefix").rlike(r"\A[A-Z]{3}\z"))
    country_sort_key = F.when(
        F.col("origin_country").isNotNull(),
        F.struct(-F.col("reports"), "origin_country"),
    )
    return (
        join_lookup(
            valid_prefixes, build_airline_lookup(airlines), ["prefix"], "left_anti"
        )
        .groupingSets(
            [["prefix", "icao24"], ["prefix", "origin_country"]],
            "prefix",
            "icao24",
            "origin_country",
        )
        .agg(F.count("*").alias("reports"))
        .groupBy("prefix")
        .agg(
            F.sum(F.when(F.col("icao24").isNotNull(), F.col("reports"))).alias(
                "reports"
            ),
            F.count("icao24").alias("aircraft"),
            F.min(country_sort_key)["origin_country"].alias("top_country"),
        )
    )
