"""Clustering of flight paths into corridors.

A corridor is a buffer around an axis (its centerline). A path follows a corridor if all its reports lie inside the
buffer and it has the same direction. It need not cover the full length, as reception often starts late or drops out.

Each path is resampled to evenly spaced waypoints. Paths are never compared pairwise; instead, similar paths are
aggregated into bundles. For each lane (a grid cube and a direction), the highest-traffic bundle passing through it
is selected as an axis. Each bundle is then matched against the axes of the lanes near its waypoints. Finally,
every report in a path is measured against the axis assigned to its bundle.

Positions are shuffled as degrees and converted to vectors afterwards. All candidate axes for a bundle are
evaluated in a single task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailwatch.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    Vector,
    cosine_to_arc,
    cosine_to_km,
    is_usable_position,
    position_vector,
    km_to_chord_bound,
)
from tailwatch.functions.times import CONTACT_GAP_S
from tailwatch.operators.joins import (
    compute_once,
    repartition_by_row_count,
    first_per_key,
    join_lookup,
    measure,
    salt_hot_keys,
)
from tailwatch.operators.plausibility import is_jump
from tailwatch.operators.proximity import cube_id, with_cubes_near
from tailwatch.operators.sequences import (
    sessionize,
    slice_start_times,
    with_bounded_window,
    with_previous,
    with_running_total,
)
from tailwatch.runtime import WorkingTables, store

LEG = ["icao24", "start_time"]
LANE = ["cube", "direction"]
FIX = ["batch_time", "latitude", "longitude"]

FIXES_PER_TASK = 250_000
BUNDLES_PER_TASK = 20_000

# Number of equal-length segments per path.
SEGMENTS = 12

# Headings are also unit vectors, and are bucketed into direction cells about 40 degrees wide.
DIRECTION_SIDE = 0.7
MIN_HEADING_COSINE = 0.7


def cluster_flight_paths(
    raw_df: DataFrame, width_km: int = 150, min_flights: int = 3
) -> DataFrame:
    """Return each airborne leg with its ``corridor``, the corridor's flight count and its deviation from the axis.

    ``deviation_km`` is the maximum over the leg's reports, and is at most ``width_km`` when the status is
    ``follows``. Membership is not transitive, so corridors cannot merge through chaining. A leg is an ``outlier``
    if its status is ``strays`` (it exceeds ``width_km`` between waypoints) or ``alone`` (its corridor has fewer
    than ``min_flights`` flights). Legs without two distinct valid positions are ``too_short`` to classify.
    """
    side = km_to_chord_bound(width_km)
    with WorkingTables() as tables:
        known_state_df = raw_df.filter(F.col("on_ground").isNotNull())
        legs_df = sessionize(
            known_state_df, ["icao24"], ~F.col("on_ground"), CONTACT_GAP_S
        ).filter("state")
        legs_df = tables.store(legs_df.select(*LEG, "end_time", "reports"))
        fixes_df = tables.store(_get_valid_fixes(raw_df, legs_df))
        paths_df = tables.store(_build_paths(fixes_df, legs_df, side, tables))
        bundles_df = tables.store(_aggregate_bundles(paths_df))
        repartitioned_df = repartition_by_row_count(
            bundles_df, ["bundle"], BUNDLES_PER_TASK
        )
        lane_corridors_df = _select_lane_corridors(repartitioned_df, side, tables)
        bundle_corridors_df = tables.store(
            _assign_corridors(
                repartitioned_df,
                lane_corridors_df,
                _lookup_axes(lane_corridors_df, bundles_df, tables),
                width_km,
            )
        )

        # A bundle with no matching corridor becomes its own axis.
        corridor = F.coalesce("corridor", "bundle").alias("corridor")
        leg_corridors_df = tables.store(
            join_lookup(
                paths_df.drop("waypoints"), bundle_corridors_df, ["bundle"], "left"
            ).select(*LEG, corridor)
        )
        deviations_df = tables.store(
            _compute_leg_deviations(
                fixes_df,
                legs_df,
                leg_corridors_df,
                _lookup_axes(leg_corridors_df, bundles_df, tables),
            )
        )
        is_in_corridor = F.col("deviation_km") <= width_km
        flight_counts_df = tables.store(
            deviations_df.groupBy("corridor").agg(
                F.count_if(is_in_corridor).alias("corridor_flights")
            )
        )
        status = (
            F.when(F.col("corridor").isNull(), "too_short")
            .when(F.col("corridor_flights") < min_flights, "alone")
            .when(is_in_corridor, "follows")
            .otherwise("strays")
        )
        classified_df = legs_df.join(
            join_lookup(deviations_df, flight_counts_df, ["corridor"]), LEG, "left"
        ).withColumn("status", status)

        def null_unless_status(name: str, *statuses: str) -> Column:
            return F.when(F.col("status").isin(*statuses), F.col(name)).alias(name)

        corridor_cols = null_unless_status("corridor", "follows"), null_unless_status(
            "corridor_flights", "follows"
        )
        is_outlier = F.col("status").isin("alone", "strays").alias("outlier")
        deviation = null_unless_status("deviation_km", "follows", "strays")
        return store(
            classified_df.select(
                *legs_df.columns, *corridor_cols, deviation, is_outlier, "status"
            )
        )


def _subtract(a: Vector, b: Vector) -> Vector:
    return Vector(*(a_i - b_i for a_i, b_i in zip(a, b)))


def _interpolate(start: Vector, end: Vector, share: Column) -> Vector:
    return Vector(
        *(start_i + (end_i - start_i) * share for start_i, end_i in zip(start, end))
    )


def _chord_length(a: Vector, b: Vector) -> Column:
    return F.sqrt(sum(F.pow(difference, 2) for difference in _subtract(a, b)))


def _with_position_vector(fixes_df: DataFrame) -> DataFrame:
    return fixes_df.select("*", *position_vector().aliased()).drop(
        "latitude", "longitude"
    )


def _get_valid_fixes(raw_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Return each leg's valid positions, dropping spikes (implausible jumps from two consistent neighbors).

    Marker rows without a position carry each leg's start time in ``began``, which avoids joining reports to legs.
    """

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        markers_last_window = window.orderBy("began", "batch_time")
        return {
            **{
                f"earlier_{name}": F.lag(name).over(markers_last_window) for name in FIX
            },
            **{f"later_{name}": F.lead(name).over(markers_last_window) for name in FIX},
            "start_time": F.max("began").over(window),
        }

    def build_point(prefix: str) -> Column:
        batch_time, latitude, longitude = (F.col(prefix + name) for name in FIX)
        return F.struct(
            batch_time.alias("batch_time"), *Vector.at(latitude, longitude).aliased()
        )

    def is_jump_between(a: Column, b: Column) -> Column:
        distance_km = (
            _chord_length(Vector.within(a), Vector.within(b)) * EARTH_RADIUS_KM
        )
        return is_jump(distance_km, b["batch_time"] - a["batch_time"])

    prev_fix = F.col("earlier")
    fix = F.col("fix")
    next_fix = F.col("later")
    batch_time = F.col("batch_time")
    in_contact = (
        F.greatest(
            batch_time - prev_fix["batch_time"], next_fix["batch_time"] - batch_time
        )
        <= CONTACT_GAP_S
    )
    is_spike = (
        in_contact
        & is_jump_between(prev_fix, fix)
        & is_jump_between(fix, next_fix)
        & ~is_jump_between(prev_fix, next_fix)
    )
    airborne_df = raw_df.filter(~F.col("on_ground") & is_usable_position()).select(
        "icao24", *FIX
    )
    slice_starts = F.explode(slice_start_times(F.col("start_time"), F.col("end_time")))
    markers_df = legs_df.select(
        "icao24", slice_starts.alias("batch_time"), F.col("start_time").alias("began")
    )
    combined_df = airborne_df.unionByName(markers_df, allowMissingColumns=True).dropna(
        subset="icao24"
    )
    return (
        with_bounded_window(
            combined_df, ["icao24"], build_window_cols, CONTACT_GAP_S, CONTACT_GAP_S
        )
        .filter(F.col("began").isNull())
        .transform(
            compute_once,
            earlier=build_point("earlier_"),
            fix=build_point(""),
            later=build_point("later_"),
        )
        .filter(~is_spike.eqNullSafe(True))
        .select(*LEG, *FIX)
    )


def _build_paths(
    fixes_df: DataFrame, legs_df: DataFrame, side: float, tables: WorkingTables
) -> DataFrame:
    """Return each moving leg with evenly spaced ``waypoints`` and a ``bundle`` key hashed from their grid cubes."""
    long_legs_df = legs_df.filter(F.col("reports") > FIXES_PER_TASK).select(LEG)
    if not (long_legs_bytes := measure(long_legs_df)):
        return _resample_waypoints(_compute_steps(fixes_df), side)
    short_leg_fixes_df, long_leg_fixes_df = (
        join_lookup(fixes_df, long_legs_df, LEG, how, long_legs_bytes)
        for how in ("left_anti", "left_semi")
    )
    return _resample_waypoints(_compute_steps(short_leg_fixes_df), side).union(
        _resample_waypoints(_compute_sliced_steps(long_leg_fixes_df, tables), side)
    )


def _filter_moving_steps(steps: DataFrame) -> DataFrame:
    return steps.withColumn(
        "length", _chord_length(Vector.named("previous."), Vector.named())
    ).filter(F.col("length") > 0)


def _compute_steps(fixes_df: DataFrame) -> DataFrame:
    """Compute the steps between consecutive fixes in a single shuffle.

    Each step has its ``previous`` fix, its ``length``, the cumulative distance ``flown`` and the leg's ``total``.
    """
    leg_window = Window.partitionBy(*LEG).orderBy("batch_time")
    points_df = _with_position_vector(
        repartition_by_row_count(fixes_df, LEG, FIXES_PER_TASK)
    )
    frame_ends = {"flown": Window.currentRow, "total": Window.unboundedFollowing}
    return _filter_moving_steps(
        points_df.withColumn("previous", F.lag(F.struct(*AXES)).over(leg_window))
    ).withColumns(
        {
            name: F.sum("length").over(
                leg_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )


def _compute_sliced_steps(fixes_df: DataFrame, tables: WorkingTables) -> DataFrame:
    """Compute the same result as :func:`_compute_steps` for legs too large for a single task."""
    steps_df = tables.store(
        _filter_moving_steps(with_previous(_with_position_vector(fixes_df), LEG, AXES))
    )
    totals_df = tables.store(steps_df.groupBy(LEG).agg(F.sum("length").alias("total")))
    return join_lookup(
        with_running_total(steps_df, LEG, "length", "flown"), totals_df, LEG
    )


def _resample_waypoints(steps: DataFrame, side: float) -> DataFrame:
    start = Vector.named("previous.")
    end = Vector.named()

    # Each step emits the waypoints that lie on it; the tolerance stops rounding errors from dropping an endpoint.
    spacing = F.col("total") / SEGMENTS
    start_offset = (F.col("flown") - F.col("length")) / spacing
    end_offset = F.col("flown") / spacing
    first_index = F.ceil(start_offset - 1e-6)
    last_index = F.floor(end_offset + 1e-6)
    fraction = F.least(
        F.greatest(
            F.try_divide(F.col("number") - start_offset, end_offset - start_offset),
            F.lit(0.0),
        ),
        F.lit(1.0),
    )
    cube_ids = F.transform(
        "waypoints", lambda waypoint: cube_id(Vector.within(waypoint), side)
    )
    return (
        steps.withColumn(
            "number",
            F.explode(
                F.when(first_index <= last_index, F.sequence(first_index, last_index))
            ),
        )
        .select(
            *LEG, "number", "batch_time", *_interpolate(start, end, fraction).aliased()
        )
        .groupBy(*LEG, "number")
        .agg(*Vector(*(F.min_by(axis, "batch_time") for axis in AXES)).aliased())
        .groupBy(LEG)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", *Vector.named().unit().aliased()))
            ).alias("waypoints")
        )
        .withColumn("bundle", F.hex(F.xxhash64(cube_ids)))
    )


def _aggregate_bundles(paths_df: DataFrame) -> DataFrame:
    """Aggregate paths by ``bundle`` into a ``flights`` count and mean ``waypoints``."""
    waypoint_sums = [
        F.struct(
            *Vector(*(F.sum(F.col("waypoints")[n][axis]) for axis in AXES)).aliased()
        )
        for n in range(SEGMENTS + 1)
    ]
    normalized_waypoints = F.transform(
        "sums", lambda total: F.struct(*Vector.within(total).unit().aliased())
    )
    sums_df = paths_df.groupBy("bundle").agg(
        F.count("*").alias("flights"), F.array(*waypoint_sums).alias("sums")
    )
    return sums_df.select("bundle", "flights", normalized_waypoints.alias("waypoints"))


def _sample_bundle_points(bundles_df: DataFrame, step: float) -> DataFrame:
    """Sample points and headings at most ``step`` apart along each bundle, with at least one per segment."""
    start = Vector.named("start.")
    end = Vector.named("end.")
    heading = Vector.named("heading_")
    return (
        bundles_df.select(
            "*", F.posexplode(F.slice("waypoints", 2, SEGMENTS)).alias("segment", "end")
        )
        .withColumn("start", F.get("waypoints", F.col("segment")))
        .withColumn(
            "steps", F.greatest(F.ceil(_chord_length(start, end) / step), F.lit(1))
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), "steps")))
        .select(
            "bundle",
            "flights",
            *_interpolate(start, end, (F.col("step") - 0.5) / F.col("steps")).aliased(),
            *_subtract(end, start).aliased("heading_"),
        )
        .select(
            "bundle",
            "flights",
            *Vector.named().unit().aliased(),
            *heading.unit().aliased("heading_"),
        )
    )


def _select_lane_corridors(
    bundles_df: DataFrame, side: float, tables: WorkingTables
) -> DataFrame:
    """Select each lane's ``corridor``: the bundle with the highest ``traffic``, summed over that bundle's lanes."""
    heading = Vector.named("heading_")
    lane_keys = cube_id(Vector.named(), side).alias("cube"), cube_id(
        heading, DIRECTION_SIDE
    ).alias("direction")
    bundle_lanes = _sample_bundle_points(bundles_df, side / 2).groupBy(
        "bundle", "flights", *lane_keys
    )
    bundle_lanes = bundle_lanes.agg(*Vector(*map(F.avg, heading)).aliased("way_"))
    lane_loads_df = tables.store(
        bundle_lanes.groupBy(LANE).agg(F.sum("flights").alias("load"))
    )
    traffic_df = join_lookup(bundle_lanes, lane_loads_df, LANE).withColumn(
        "traffic", F.sum("load").over(Window.partitionBy("bundle"))
    )
    top_bundles_df = first_per_key(traffic_df, LANE, [F.desc("traffic"), "bundle"])
    return tables.store(
        top_bundles_df.withColumnRenamed("bundle", "corridor").drop("flights", "load")
    )


def _lookup_axes(
    corridors_df: DataFrame, bundles_df: DataFrame, tables: WorkingTables
) -> DataFrame:
    """Look up the ``axis`` of each ``corridor`` in ``corridors_df``. These are a small subset of all bundles."""
    axes_df = bundles_df.select(
        F.col("bundle").alias("corridor"), F.col("waypoints").alias("axis")
    )
    corridor_ids_df = tables.store(corridors_df.select("corridor").distinct())
    return tables.store(
        join_lookup(axes_df, corridor_ids_df, ["corridor"], "left_semi")
    )


def _assign_corridors(
    bundles_df: DataFrame,
    lane_corridors_df: DataFrame,
    axes_df: DataFrame,
    width_km: int,
) -> DataFrame:
    """Assign each bundle to the highest-traffic nearby ``corridor`` it follows, dropping unmatched bundles."""
    side = km_to_chord_bound(width_km)
    heading = Vector.named("heading_")
    nearby_lanes_df = (
        _sample_bundle_points(bundles_df, step=2)
        .transform(with_cubes_near, "cube", Vector.named(), side, side / 3)
        .transform(
            with_cubes_near, "direction", heading, DIRECTION_SIDE, DIRECTION_SIDE / 8
        )
    )
    candidate_keys = ["bundle", "corridor", "traffic"]
    same_heading_df = join_lookup(nearby_lanes_df, lane_corridors_df, LANE).filter(
        heading.dot(Vector.named("way_")) >= MIN_HEADING_COSINE
    )
    candidates_df = (
        same_heading_df.select(candidate_keys)
        .distinct()
        .join(bundles_df.hint("shuffle_hash"), "bundle")
    )
    # Use inline_outer: inline would push a filter down to one side of the join above and prevent exchange reuse.
    waypoints_df = join_lookup(candidates_df, axes_df, ["corridor"]).select(
        *candidate_keys, "axis", F.inline_outer("waypoints")
    )
    matches_df = _compute_max_deviations(waypoints_df, candidate_keys).filter(
        F.col("deviation_km") <= width_km
    )
    return first_per_key(
        matches_df, ["bundle"], [F.desc("traffic"), "corridor"]
    ).select("bundle", "corridor")


def _compute_leg_deviations(
    fixes_df: DataFrame,
    legs_df: DataFrame,
    leg_corridors_df: DataFrame,
    axes_df: DataFrame,
) -> DataFrame:
    """Compute each leg's maximum ``deviation_km`` from its assigned ``corridor`` across all its fixes."""
    fixes_df, leg_corridors_df = salt_hot_keys(
        fixes_df,
        leg_corridors_df,
        LEG,
        FIXES_PER_TASK,
        legs_df.withColumnRenamed("reports", "count"),
    )
    assigned_df = fixes_df.join(
        leg_corridors_df.hint("shuffle_hash"), [*LEG, "_salt"]
    ).drop("_salt")
    return _compute_max_deviations(
        _with_position_vector(join_lookup(assigned_df, axes_df, ["corridor"])),
        [*LEG, "corridor"],
    )


def _compute_max_deviations(points_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``deviation_km`` per key: the maximum distance from any point to its ``axis``.

    Each point is measured against the two segments adjacent to its nearest waypoint. The dot products are
    unrolled because Spark's higher-order array functions are many times slower.
    """

    def get_waypoint(index: Column | int) -> Vector:
        return Vector.within(F.get("axis", index))

    nearest_index = F.col("nearest")
    adjacent_indices = {
        "span_before": nearest_index - 1,
        "span_after": nearest_index + 1,
    }
    cosines = F.array(
        *(Vector.named().dot(get_waypoint(index)) for index in range(SEGMENTS + 1))
    )
    spans = {
        name: get_waypoint(nearest_index).dot(get_waypoint(index))
        for name, index in adjacent_indices.items()
    }
    nearest_cosine = F.get("cosines", nearest_index)
    segment_cosines = [
        cosine_to_arc(nearest_cosine, F.get("cosines", index), F.col(name))
        for name, index in adjacent_indices.items()
    ]
    return (
        compute_once(points_df, cosines=cosines)
        .withColumn(
            "nearest",
            F.array_position("cosines", F.array_max("cosines")).cast("int") - 1,
        )
        .transform(compute_once, **spans)
        .withColumn("cosine", F.greatest(*segment_cosines))
        .groupBy(keys)
        .agg(cosine_to_km(F.min("cosine")).alias("deviation_km"))
    )
