"""Threshold-based anomaly detection for flights in aviation units: rule violations, rates and episodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.rules import DEFAULT_THRESHOLDS, Rule, Thresholds
from tailwatch.functions.times import CONTACT_GAP_S
from tailwatch.operators.enrichment import with_airline_or_other
from tailwatch.operators.sequences import sessionize, with_previous_within

REPORT_COLUMNS = [
    "anomaly",
    "icao24",
    "callsign",
    "airline",
    "origin_country",
    "altitude_ft",
    "speed_kts",
    "vertical_rate_fpm",
    "on_ground",
    "nearest_airport",
]


def filter_steep_descents(
    flights: DataFrame, descent: int = DEFAULT_THRESHOLDS.descent
) -> DataFrame:
    """Return flights descending at ``descent`` ft/min or faster."""
    return flights.filter(Thresholds(descent=descent).rule("Steep descent").broken)


def filter_steep_climbs(
    flights: DataFrame, climb: int = DEFAULT_THRESHOLDS.climb
) -> DataFrame:
    """Return flights climbing at ``climb`` ft/min or faster."""
    return flights.filter(Thresholds(climb=climb).rule("Steep climb").broken)


def filter_overspeed(
    flights: DataFrame, overspeed: int = DEFAULT_THRESHOLDS.overspeed
) -> DataFrame:
    """Return flights with a speed of at least ``overspeed`` knots."""
    return flights.filter(Thresholds(overspeed=overspeed).rule("Overspeed").broken)


def filter_extreme_altitude(
    flights: DataFrame, ceiling: int = DEFAULT_THRESHOLDS.ceiling
) -> DataFrame:
    """Return flights at or above ``ceiling`` feet."""
    return flights.filter(Thresholds(ceiling=ceiling).rule("Extreme altitude").broken)


def flag_anomalies(
    flights: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per flight and violated rule, with the rule's label in ``anomaly``, in a single scan."""
    return flights.select(
        F.explode(thresholds.each_broken(lambda rule: rule.label)).alias("anomaly"), "*"
    )


def build_anomaly_report(
    current_flights: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the report of flagged aircraft from enriched flights."""
    return flag_anomalies(current_flights, thresholds).select(REPORT_COLUMNS)


def count_anomalies(
    flights: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the flights that violate each rule, including rules with no violations."""
    counts = flights.agg(
        *(F.count_if(rule.broken).alias(rule.name) for rule in thresholds.rules)
    )
    return counts.unpivot([], None, "rule", "aircraft")


def compute_anomaly_rates(
    flights: DataFrame, airlines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute measured and flagged report counts, flagged aircraft and the flagged percentage per airline and rule."""
    rules = thresholds.rules
    per_aircraft = (
        with_airline_or_other(flights, airlines)
        .groupBy("airline", "icao24")
        .agg(
            *(F.count(rule.measure).alias(f"{rule.name} measured") for rule in rules),
            *(F.count_if(rule.broken).alias(f"{rule.name} flagged") for rule in rules),
        )
    )

    def aggregate_rule_counts(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.sum(f"{rule.name} measured").alias("measured"),
            F.sum(f"{rule.name} flagged").alias("flagged"),
            F.count_if(F.col(f"{rule.name} flagged") > 0).alias("aircraft"),
        )

    return (
        per_aircraft.groupBy("airline")
        .agg(F.array(*map(aggregate_rule_counts, rules)).alias("rules"))
        .select("airline", F.inline("rules"))
        .withColumn("flagged_pct", F.try_divide(F.col("flagged") * 100.0, "measured"))
    )


def sweep_thresholds(flights: DataFrame) -> DataFrame:
    """Count the reports, aircraft and snapshots that each selectable threshold of each rule would flag.

    A report that reaches one threshold also reaches all lower ones. Each aircraft and snapshot is therefore
    reduced to the highest threshold it reaches, and only the aggregated counts are joined to the thresholds.
    """
    min_thresholds = Thresholds(
        *(rule.choices.start for rule in DEFAULT_THRESHOLDS.rules)
    )

    def get_highest_threshold(rule: Rule) -> Column:
        start = rule.choices.start
        step = rule.choices.step
        highest = (
            start
            + F.floor((F.least(rule.severity, F.lit(rule.choices[-1])) - start) / step)
            * step
        )
        return F.struct(F.lit(rule.name).alias("rule"), highest.alias("highest"))

    violations = flights.select(
        "icao24",
        "batch_time",
        F.inline(min_thresholds.each_broken(get_highest_threshold)),
    )
    grouping_keys = {
        "reports": "level",
        "aircraft": "icao24",
        "snapshots": "batch_time",
    }
    weights = {"reports": F.count("*"), "aircraft": 1, "snapshots": 1}
    counts = (
        violations.withColumn("level", F.col("highest"))
        .groupingSets(
            [["rule", key] for key in grouping_keys.values()],
            "rule",
            *grouping_keys.values(),
        )
        .agg(
            F.max("highest").alias("highest"),
            *(
                F.when(F.grouping(key) == 0, weights[metric]).alias(metric)
                for metric, key in grouping_keys.items()
            ),
        )
        .groupBy(F.col("rule").alias("passed_rule"), "highest")
        .agg(*(F.sum(metric).alias(metric) for metric in grouping_keys))
    )
    choices = flights.sparkSession.range(1).select(
        F.explode(
            F.create_map(
                *(
                    F.lit(item)
                    for rule in min_thresholds.rules
                    for item in (rule.name, list(rule.choices))
                )
            )
        )
    )
    return (
        choices.select(
            F.col("key").alias("rule"), F.explode("value").alias("threshold")
        )
        .join(
            counts,
            (F.col("rule") == F.col("passed_rule"))
            & (F.col("threshold") <= F.col("highest")),
            "left",
        )
        .groupBy("rule", "threshold")
        .agg(
            *(
                F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
                for metric in grouping_keys
            )
        )
    )


def detect_anomaly_episodes(
    flights: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_gap_s: int = CONTACT_GAP_S,
) -> DataFrame:
    """Detect runs of at least two consecutive reports that violate the same rule, with their peak value.

    Each rule needs only its violating reports and the first non-violating report after each run, so the
    history is sorted once and all other reports are dropped before sessionization.
    """
    violated_rules = thresholds.each_broken(lambda rule: rule.name)
    flagged = flights.withColumn("hits", violated_rules)
    relevant_rules = F.array_union("hits", F.coalesce("previous.hits", "hits"))
    candidates = with_previous_within(
        flagged, ["icao24"], ["hits"], max_gap_s
    ).withColumn("rule", F.explode(relevant_rules))

    severity = F.coalesce(
        *(
            F.when(F.col("rule") == rule.name, rule.severity)
            for rule in thresholds.rules
        )
    )
    sign = F.coalesce(
        *(F.when(F.col("rule") == rule.name, rule.sign) for rule in thresholds.rules)
    )
    is_violation = F.array_contains("hits", F.col("rule"))
    return (
        sessionize(
            candidates,
            ["icao24", "rule"],
            is_violation,
            max_gap_s,
            {"worst": (F.max, severity)},
        )
        .filter(F.col("state") & (F.col("reports") >= 2))
        .select(
            "icao24",
            "rule",
            "start_time",
            "end_time",
            "reports",
            (F.col("worst") * sign).alias("peak"),
        )
    )
