"""Landing and destination prediction for airborne aircraft."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tailwatch.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    Vector,
    has_coordinates,
    position_vector,
)
from tailwatch.functions.numbers import bin_index
from tailwatch.models.trees import BinnedTree, is_held_out
from tailwatch.operators.enrichment import prepare_hub_sites, with_hub
from tailwatch.operators.joins import compute_once, join_lookup
from tailwatch.operators.nearest import with_nearest
from tailwatch.operators.sequences import (
    sum_between,
    with_least_later,
    with_bounded_window,
)
from tailwatch.operators.staging import latest_batch_time
from tailwatch.runtime import materialize
from tailwatch.schemas import STATE_KEY

# Distances along an aircraft's track at which to search for candidate destination hubs.
LOOK_AHEAD_KM = (0, 150, 400, 750, 1200, 1900)


def predict_landings(raw_df: DataFrame, horizon_s: int = 900) -> DataFrame:
    """Predict the probability that an aircraft is reported on the ground within ``horizon_s`` seconds.

    Scores held-out aircraft and the latest reports, whose ``landed`` label is not yet known.
    """

    def build_label(window: WindowSpec) -> dict[str, Column]:
        return {
            "landed": sum_between(F.col("on_ground").cast("int"), window, 1, horizon_s)
            > 0
        }

    airborne_df = (
        with_bounded_window(raw_df, ["icao24"], build_label, after_s=horizon_s)
        .filter(~F.col("on_ground"))
        .withColumn(
            "landed",
            F.when(
                latest_batch_time(raw_df) - F.col("batch_time") >= horizon_s,
                F.col("landed"),
            ),
        )
    )
    features = {
        "altitude": bin_index(F.col("baro_altitude"), 0, 12_000, 400),
        "speed": bin_index(F.col("velocity"), 0, 260, 20),
        "rate": bin_index(F.coalesce("vertical_rate", F.lit(0.0)), -12.5, 4.5, 1),
    }
    model = BinnedTree.fit(
        airborne_df.filter(~is_held_out()), features, F.col("landed")
    )
    scoring_df = airborne_df.filter(is_held_out() | F.col("landed").isNull())
    return model.predict(scoring_df).select(
        *STATE_KEY, "landed", F.col("prediction").alias("probability")
    )


def predict_destination(raw_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return the actual and ``predicted`` destination hub for held-out airborne reports.

    Candidates are the hubs nearest to several look-ahead points. A decision tree estimates each candidate's
    probability from its off-course angle, its distance, and the aircraft's speed and vertical rate.
    """
    airborne_df = materialize(_with_destination(raw_df, airports_df))
    hubs_df = prepare_hub_sites(airports_df).filter(
        F.col("code").isNotNull() & has_coordinates()
    )
    hub = Vector.named("hub.")
    position = Vector.named()
    heading = Vector.named("heading_")
    cosine = hub.dot(position)
    along_track = hub.dot(heading)
    cross_track = F.sqrt(F.abs(1 - cosine * cosine - along_track * along_track))
    features = {
        "look": F.col("look"),
        "off_course": bin_index(
            F.log2(1 + 2 * F.degrees(F.atan2(cross_track, along_track))), 0, 9, 0.5
        ),
        "distance": bin_index(
            F.log2(1 + F.sqrt(F.abs(2 - 2 * cosine)) * EARTH_RADIUS_KM / 25), 0, 9, 0.5
        ),
        "speed": bin_index(F.col("velocity"), 0, 200, 50),
        "rate": bin_index(F.coalesce("vertical_rate", F.lit(0.0)), -3, 1, 2),
    }
    train_df = _build_candidate_hubs(
        airborne_df.filter(~is_held_out() & F.col("destination").isNotNull()), hubs_df
    )
    model = BinnedTree.fit(
        train_df, features, F.col("code") == F.col("destination"), depth=7
    )

    most_likely_hub = F.min(F.struct(-F.col("prediction"), "look", "code"))["code"]
    return (
        model.predict(_build_candidate_hubs(airborne_df.filter(is_held_out()), hubs_df))
        .groupBy(*STATE_KEY, "destination")
        .agg(F.when(F.lit(model.tree is not None), most_likely_hub).alias("predicted"))
    )


def _with_destination(raw_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return airborne reports labeled with the hub of the aircraft's next on-ground report."""
    motion_cols = [
        *STATE_KEY,
        "latitude",
        "longitude",
        "true_track",
        "velocity",
        "vertical_rate",
    ]
    stops_df = with_hub(raw_df.filter("on_ground"), airports_df).select(
        *STATE_KEY, F.struct("batch_time", "hub").alias("stop")
    )
    events_df = (
        raw_df.filter(~F.col("on_ground"))
        .select(motion_cols)
        .unionByName(stops_df, allowMissingColumns=True)
    )
    next_stop_df = with_least_later(events_df, ["icao24"], "stop", "next_stop")
    return next_stop_df.filter(F.col("stop").isNull()).select(
        *motion_cols, F.col("next_stop.hub").alias("destination")
    )


def _build_candidate_hubs(airborne_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Find the nearest hub to each look-ahead point.

    Returns one row per report and look-ahead index ``look``, with the hub's ``code`` and unit vector ``hub``.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    north = Vector.at(lat + 90, lon)
    east = Vector.at(F.lit(0.0), lon + 90)
    track = F.radians("true_track")
    heading = (
        northward * F.cos(track) + eastward * F.sin(track)
        for northward, eastward in zip(north, east)
    )
    vectors_df = compute_once(
        airborne_df,
        **dict(zip(AXES, position_vector())),
        **{f"heading_{axis}": component for axis, component in zip(AXES, heading)},
    )

    angles = [km / EARTH_RADIUS_KM for km in LOOK_AHEAD_KM]
    cos_angle, sin_angle = (
        F.get(F.lit([trig_fn(angle) for angle in angles]), "look")
        for trig_fn in (math.cos, math.sin)
    )
    # If the track is null, every look-ahead point falls back to the current position.
    look_ahead_point = Vector(
        *(
            F.coalesce(pos * cos_angle + hdg * sin_angle, pos)
            for pos, hdg in zip(Vector.named(), Vector.named("heading_"))
        )
    )
    look_ahead_df = vectors_df.withColumn(
        "look", F.explode(F.lit(list(range(len(angles)))))
    )
    hub_positions_df = hubs_df.groupBy("code").agg(
        F.min(F.struct(*position_vector().aliased())).alias("hub")
    )
    return join_lookup(
        with_nearest(look_ahead_df, hubs_df, "code", "km", point=look_ahead_point),
        hub_positions_df,
        ["code"],
        "left",
    )
