"""Airfield visits, hops between airfields, and analysis of the resulting route network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.functions.geo import is_usable_position
from tailwatch.functions.numbers import grid_index, percent
from tailwatch.functions.times import CONTACT_GAP_S, HOUR_S
from tailwatch.operators.enrichment import prepare_airfield_sites
from tailwatch.operators.graphs import (
    connected_components,
    shortest_path_costs,
    page_rank,
)
from tailwatch.operators.joins import join_lookup, filter_new_rows
from tailwatch.operators.proximity import find_sites_within
from tailwatch.operators.quantiles import compute_percentiles
from tailwatch.operators.sequences import sessionize, with_running_total
from tailwatch.operators.traffic import with_hour
from tailwatch.runtime import materialize
from tailwatch.schemas import STATE_KEY

AIRFIELD_RADIUS_KM = 5
ROUTE_KEY = ["origin", "destination"]

# An aircraft above this speed is not taxiing, regardless of its on_ground flag.
MAX_TAXI_MPS = 20


def match_ground_reports_to_airfields(
    raw: DataFrame, airfields: DataFrame, km: int = AIRFIELD_RADIUS_KM
) -> DataFrame:
    """Return the key of each ground report within ``km`` of an airfield, with the nearest airfield's ``ident``."""
    nearby = find_sites_within(
        raw.filter("on_ground"), STATE_KEY, prepare_airfield_sites(airfields), km
    )
    return nearby.groupBy(STATE_KEY).agg(
        F.min(F.struct("distance_km", "code"))["code"].alias("ident")
    )


def find_unlisted_airfields(
    raw: DataFrame,
    airfields: DataFrame,
    cell_degrees: float = 0.125,
    min_reports: int = 3,
) -> DataFrame:
    """Find grid cells with repeated reports of parked or taxiing aircraft but no listed airfield nearby."""
    ground_reports = raw.filter(
        F.col("on_ground") & (F.col("velocity") <= MAX_TAXI_MPS) & is_usable_position()
    )
    matched = find_sites_within(
        ground_reports, STATE_KEY, prepare_airfield_sites(airfields), AIRFIELD_RADIUS_KM
    )
    return (
        filter_new_rows(ground_reports, matched, STATE_KEY)
        .groupBy(
            grid_index(F.col("latitude"), cell_degrees).alias("cell_y"),
            grid_index(F.col("longitude"), cell_degrees).alias("cell_x"),
        )
        .agg(
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            F.count("*").alias("reports"),
            F.count_distinct("icao24").alias("aircraft"),
        )
        .filter(F.col("reports") >= min_reports)
    )


def detect_airfield_visits(
    raw: DataFrame, airfields: DataFrame, max_gap_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Sessionize each aircraft's ground reports into airfield visits, flagging observed landings and take-offs."""
    reports = raw.filter(F.col("on_ground").isNotNull()).select(*STATE_KEY, "on_ground")
    grounded = reports.filter("on_ground").join(
        match_ground_reports_to_airfields(raw, airfields), STATE_KEY, "left"
    )
    aircraft_states = grounded.unionByName(
        reports.filter(~F.col("on_ground")), allowMissingColumns=True
    )

    def is_airborne(neighbour: str, gap_s: Column) -> Column:
        return F.coalesce(
            ~F.col(f"{neighbour}.state.on_ground") & (gap_s <= max_gap_s), F.lit(False)
        )

    return (
        sessionize(aircraft_states, ["icao24"], F.struct("on_ground", "ident"))
        .select(
            "icao24",
            "start_time",
            "end_time",
            "state.ident",
            "reports",
            is_airborne(
                "before", F.col("start_time") - F.col("before.batch_time")
            ).alias("landed"),
            is_airborne("after", F.col("after.batch_time") - F.col("end_time")).alias(
                "took_off"
            ),
        )
        .filter(F.col("ident").isNotNull())
    )


def compute_turnaround_times(visits: DataFrame) -> DataFrame:
    """Compute each airfield's median and p95 ground time between an observed landing and an observed take-off."""
    turnarounds = visits.filter(F.col("landed") & F.col("took_off"))
    ground_s = F.col("end_time") - F.col("start_time")
    summary = compute_percentiles(
        turnarounds, ["ident"], ground_s, {"p50_ground_s": 50, "p95_ground_s": 95}
    )
    return summary.withColumnRenamed("count", "turnarounds")


def count_airfield_movements(visits: DataFrame) -> DataFrame:
    """Count landings, take-offs and peak ground occupancy per airfield for each hour with an aircraft present.

    Visits are never exploded over time. Each emits a +1 and a -1 event, whose running total is the occupancy,
    and only the occupancy is forward-filled through hours without events.
    """
    start = F.struct(
        F.col("start_time").alias("batch_time"),
        F.lit(1).alias("change"),
        F.col("landed").alias("seen"),
    )
    end = F.struct(
        F.col("end_time").alias("batch_time"),
        F.lit(-1).alias("change"),
        F.col("took_off").alias("seen"),
    )
    is_departure = F.col("change") < 0
    event_counts = materialize(
        visits.select("ident", F.inline(F.array(start, end)))
        .groupBy("ident", "batch_time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(is_departure).alias("leaving"),
            F.count_if(~is_departure & F.col("seen")).alias("landings"),
            F.count_if(is_departure & F.col("seen")).alias("takeoffs"),
        )
    )
    hour = F.col("hour_start")
    next_event_hour = F.lead(hour).over(Window.partitionBy("ident").orderBy(hour))
    is_event_hour = F.col("later") == 0
    return (
        with_hour(with_running_total(event_counts, ["ident"], "change", "staying"))
        .groupBy("ident", "hour_start")
        .agg(
            F.sum("landings").alias("landings"),
            F.sum("takeoffs").alias("takeoffs"),
            F.max(F.col("staying") + F.col("leaving")).alias("peak"),
            F.max_by("staying", "batch_time").alias("staying"),
        )
        .withColumn(
            "until",
            F.when(F.col("staying") > 0, next_event_hour - HOUR_S).otherwise(hour),
        )
        .select(
            "*",
            F.posexplode(F.sequence(hour, "until", F.lit(HOUR_S))).alias(
                "later", "hour"
            ),
        )
        .select(
            "ident",
            F.col("hour").alias("hour_start"),
            *(
                F.when(is_event_hour, F.col(name)).otherwise(0).alias(name)
                for name in ("landings", "takeoffs")
            ),
            F.when(is_event_hour, F.col("peak"))
            .otherwise(F.col("staying"))
            .alias("peak_on_ground"),
        )
    )


def extract_hops(raw: DataFrame, airfields: DataFrame) -> DataFrame:
    """Return each aircraft's hops, timed from its last report at the origin to its first at the destination."""
    return (
        sessionize(
            match_ground_reports_to_airfields(raw, airfields),
            ["icao24"],
            F.col("ident"),
        )
        .filter(F.col("after").isNotNull())
        .select(
            "icao24",
            F.col("state").alias("origin"),
            F.col("after.state").alias("destination"),
            F.col("end_time").alias("departure_time"),
            F.col("after.batch_time").alias("arrival_time"),
        )
    )


def compute_route_traffic(hops: DataFrame) -> DataFrame:
    """Build the origin-destination matrix: hop count, distinct aircraft and exact median duration per route."""
    hops = materialize(hops)
    duration_s = F.col("arrival_time") - F.col("departure_time")
    aircraft_counts = hops.groupBy(ROUTE_KEY).agg(
        F.count_distinct("icao24").alias("aircraft")
    )
    return (
        compute_percentiles(hops, ROUTE_KEY, duration_s, {"median_duration_s": 50})
        .join(aircraft_counts, ROUTE_KEY)
        .select(
            *ROUTE_KEY, F.col("count").alias("hops"), "aircraft", "median_duration_s"
        )
    )


def infer_callsign_routes(hops: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each callsign's most frequent route, taking a hop's callsign from its arrival report."""
    callsign = F.upper(F.trim("callsign")).alias("callsign")
    arrivals = raw.filter("on_ground").select(
        "icao24", F.col("batch_time").alias("arrival_time"), callsign
    )
    top_route = F.min(F.struct(-F.col("count"), *ROUTE_KEY))
    return (
        hops.join(arrivals.filter(F.col("callsign") != ""), ["icao24", "arrival_time"])
        .groupBy("callsign", *ROUTE_KEY)
        .count()
        .groupBy("callsign")
        .agg(
            *(top_route[endpoint].alias(endpoint) for endpoint in ROUTE_KEY),
            F.sum("count").alias("hops"),
            F.count("*").alias("routes"),
            percent(F.max("count"), F.sum("count")).alias("on_route_pct"),
        )
    )


def _build_route_edges(hops: DataFrame) -> DataFrame:
    return materialize(hops.groupBy(ROUTE_KEY).agg(F.count("*").alias("weight")))


def _find_busiest_airfield(routes: DataFrame) -> DataFrame:
    departures = routes.groupBy(F.col("origin").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    return departures.orderBy(F.desc("departures"), "node").limit(1).select("node")


def find_route_components(hops: DataFrame) -> DataFrame:
    """Find the connected components of the route network, each labelled with its smallest airfield ident."""
    labels = materialize(connected_components(hops))
    components = labels.groupBy("component").agg(
        F.min("node").alias("name"), F.count("*").alias("airfields")
    )
    return join_lookup(labels, components, ["component"]).select(
        F.col("node").alias("ident"), F.col("name").alias("component"), "airfields"
    )


def rank_airfields(hops: DataFrame) -> DataFrame:
    """Compute each airfield's departures, arrivals and PageRank in the route network."""
    routes = _build_route_edges(hops)
    movements = (
        routes.unpivot("weight", ROUTE_KEY, "end", "node")
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("end") == "origin", F.col("weight")).otherwise(0)).alias(
                "departures"
            ),
            F.sum(
                F.when(F.col("end") == "destination", F.col("weight")).otherwise(0)
            ).alias("arrivals"),
        )
    )
    return movements.join(page_rank(routes), "node").withColumnRenamed("node", "ident")


def compute_fewest_hops(hops: DataFrame) -> DataFrame:
    """Compute minimum hop counts from the busiest airfield; ``via`` is the predecessor (smallest ident on ties)."""
    routes = _build_route_edges(hops)
    initial_cost = F.struct(
        F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
    )
    next_cost = F.struct(
        (F.col("cost.hops") + 1).alias("hops"), F.col("origin").alias("via")
    )
    costs = shortest_path_costs(
        _find_busiest_airfield(routes).withColumn("cost", initial_cost),
        routes.select(ROUTE_KEY),
        next_cost,
    )
    return costs.select(F.col("node").alias("ident"), "cost.*")


def compute_earliest_arrival(hops: DataFrame) -> DataFrame:
    """Compute the earliest arrival at each airfield reachable from the busiest one by connecting observed hops."""
    timetable = materialize(
        hops.groupBy(*ROUTE_KEY, "departure_time").agg(
            F.min("arrival_time").alias("arrival_time"), F.count("*").alias("weight")
        )
    )
    initial_cost = F.lit(-(2**63))
    next_cost = F.when(F.col("departure_time") >= F.col("cost"), F.col("arrival_time"))
    costs = shortest_path_costs(
        _find_busiest_airfield(timetable).withColumn("cost", initial_cost),
        timetable,
        next_cost,
    )
    return costs.filter(F.col("cost") > initial_cost).select(
        F.col("node").alias("ident"), F.col("cost").alias("arrival_time")
    )
