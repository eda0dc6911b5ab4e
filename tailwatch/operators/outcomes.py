"""Outcome classification for aircraft that declared an emergency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.times import HOUR_S
from tailwatch.operators.joins import join_lookup
from tailwatch.operators.routes import match_ground_reports_to_airfields
from tailwatch.operators.sequences import with_least_later, with_previous_within
from tailwatch.operators.tracks import AIRCRAFT_KEY, detect_emergency_episodes
from tailwatch.runtime import store
from tailwatch.schemas import STATE_KEY


def classify_emergency_outcomes(
    flights: DataFrame, airfields: DataFrame, lookahead_s: int = HOUR_S
) -> DataFrame:
    """Classify each emergency episode's ``outcome``, looking up to ``lookahead_s`` seconds past its end.

    The outcome is the first match among ``on_ground`` (started on the ground), ``landed``, ``ongoing``,
    ``flew_on`` and ``lost``. For the first two, ``ground_time`` and ``ident`` give the time and airfield.
    """
    episodes = store(detect_emergency_episodes(flights))
    reports = flights.select(*STATE_KEY, "latitude", "longitude", "on_ground")
    emergency_tracks = store(
        join_lookup(
            reports, episodes.select(AIRCRAFT_KEY).distinct(), AIRCRAFT_KEY, "left_semi"
        )
    )

    follow_up_reports = (
        with_previous_within(emergency_tracks, AIRCRAFT_KEY, [], lookahead_s)
        .select(
            "icao24",
            F.col("previous.batch_time").alias("end_time"),
            F.lit(True).alias("heard_again"),
        )
        .dropna()
    )
    ground_reports = match_ground_reports_to_airfields(
        emergency_tracks, airfields
    ).withColumnRenamed("batch_time", "ground_time")
    ground_time = F.col("ground_time")
    within_lookahead = ground_time - F.col("end_time") <= lookahead_s
    outcome = (
        F.when(ground_time == F.col("start_time"), "on_ground")
        .when(within_lookahead, "landed")
        .when(F.col("ongoing"), "ongoing")
        .when(F.col("heard_again"), "flew_on")
        .otherwise("lost")
    )
    return (
        episodes.join(
            _find_next_ground_time(emergency_tracks), ["icao24", "start_time"]
        )
        .join(follow_up_reports, ["icao24", "end_time"], "left")
        .join(ground_reports, ["icao24", "ground_time"], "left")
        .select(
            "icao24",
            "start_time",
            "end_time",
            "alert",
            outcome.alias("outcome"),
            *(
                F.when(within_lookahead, F.col(name)).alias(name)
                for name in ("ground_time", "ident")
            ),
        )
    )


def _find_next_ground_time(reports: DataFrame) -> DataFrame:
    """Return each report's time as ``start_time``, with the aircraft's first ``ground_time`` at or after it."""
    with_grounded_at = reports.withColumn(
        "grounded_at", F.when(F.col("on_ground"), F.col("batch_time"))
    )
    return with_least_later(
        with_grounded_at, AIRCRAFT_KEY, "grounded_at", "later"
    ).select(
        "icao24",
        F.col("batch_time").alias("start_time"),
        F.coalesce("grounded_at", "later").alias("ground_time"),
    )
