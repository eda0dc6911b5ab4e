"""Jobs that use the full airfields table: nearest-neighbour lookups, visits and route network analysis."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.operators import enrichment, outcomes, routes
from tailwatch.operators.nearest import DistanceTolerance
from tailwatch.plans.definitions import (
    AIRFIELDS,
    AIRCRAFT_WINDOW,
    IS_EMERGENCY,
    HAS_VALID_POSITION,
    floor_to,
    km_between,
    with_run_ids,
    percent,
    join_within_km,
)
from tailwatch.plans.inputs import read_all_flights
from tailwatch.plans.tracks import EMERGENCY_EPISODES_SQL
from tailwatch.runtime import ensure_parallelism
from tailwatch.sources.datasets import read_history, read_table, read_tables


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "state_vectors", "airfields")


def _load_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.extract_hops(*_read_inputs(spark, data_dir))


_PLACED = f"""(
    SELECT batch_time, icao24, first(ident ORDER BY {km_between("a", "b")}, ident) AS ident
    FROM {join_within_km("(SELECT * FROM state_vectors WHERE on_ground)", AIRFIELDS, 5)} GROUP BY ALL)"""

_NETWORK = f"""
hops AS MATERIALIZED (
    SELECT icao24, lag(ident) OVER ({AIRCRAFT_WINDOW}) AS origin, ident AS destination,
        lag(batch_time) OVER ({AIRCRAFT_WINDOW}) AS departure_time, batch_time AS arrival_time
    FROM {_PLACED} QUALIFY origin <> destination),
busiest AS (SELECT origin AS ident FROM hops GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)"""


def nearest_airfield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest airfield for each report, which gives a more precise location than the nearest hub.

    Returns one row per report, with the distance rounded to the nearest kilometre and ties broken by lowest ident.
    The search is exact at any distance, including at the poles and across the antimeridian.
    """
    state_vectors, airfields = _read_inputs(spark, data_dir)
    return enrichment.find_nearest_airfield(
        ensure_parallelism(state_vectors), airfields
    )


def approx_nearest_airfield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest airfield for each report, using a smaller index than the exact search.

    Returns one row per report with the actual distance to the matched airfield, which exceeds the distance to the
    nearest one by at most 10% plus 5 km.
    """
    state_vectors, airfields = _read_inputs(spark, data_dir)
    return enrichment.find_nearest_airfield(
        ensure_parallelism(state_vectors), airfields, DistanceTolerance(share=0.1, km=5)
    )


def diversion_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate diversion airfields for aircraft squawking an emergency.

    Returns up to three rows per emergency report: the nearest distinct airfields within 200 km, ranked in ``place``.
    """
    return enrichment.find_diversion_airfields(*_read_inputs(spark, data_dir))


DIVERSION_AIRFIELDS_SQL = f"""
SELECT batch_time, icao24,
    row_number() OVER (PARTITION BY batch_time, icao24 ORDER BY distance_km, ident)::INT AS place, ident, distance_km
FROM (
    SELECT batch_time, icao24, ident, min({km_between("a", "b")}) AS distance_km
    FROM {join_within_km(f"(SELECT * FROM state_vectors WHERE {IS_EMERGENCY})", AIRFIELDS, 200)} GROUP BY ALL)
QUALIFY place <= 3"""


def unlisted_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible unlisted airfields from low-speed ground reports with no listed airfield within 5 km.

    Returns one row per 0.125-degree grid cell with at least three such reports, including their mean position.
    """
    return routes.find_unlisted_airfields(*_read_inputs(spark, data_dir))


UNLISTED_AIRFIELDS_SQL = f"""
SELECT floor(s.latitude * 8)::INT AS cell_y, floor(s.longitude * 8)::INT AS cell_x, avg(s.latitude) AS latitude,
    avg(s.longitude) AS longitude, count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM state_vectors s ANTI JOIN {_PLACED} USING (batch_time, icao24)
WHERE on_ground AND velocity <= 20 AND {HAS_VALID_POSITION} GROUP BY cell_y, cell_x HAVING reports >= 3"""


def airfield_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ground reports into airfield visits, the input for turnaround times and movement counts.

    Returns one row per sequence of an aircraft's consecutive ground reports within 5 km of the same airfield.
    ``landed`` and ``took_off`` flag an airborne report within 15 minutes before and after the visit, respectively.
    """
    return routes.detect_airfield_visits(*_read_inputs(spark, data_dir))


AIRFIELD_VISITS_SQL = f"""
WITH known AS (
    SELECT batch_time, icao24, ident,
        coalesce(NOT lag(on_ground) OVER w AND batch_time - lag(batch_time) OVER w <= 900, false) AS landed,
        coalesce(NOT lead(on_ground) OVER w AND lead(batch_time) OVER w - batch_time <= 900, false) AS took_off
    FROM state_vectors LEFT JOIN {_PLACED} USING (batch_time, icao24)
    WHERE on_ground IS NOT NULL WINDOW w AS ({AIRCRAFT_WINDOW}))
SELECT icao24, min(batch_time) AS start_time, max(batch_time) AS end_time, ident, count(*) AS reports,
    bool_or(landed) AS landed, bool_or(took_off) AS took_off
FROM {with_run_ids("known", "ident")} WHERE ident IS NOT NULL GROUP BY icao24, run, ident"""


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aircraft turnaround times by airfield.

    Returns one row per airfield with the exact median and 95th-percentile ground time in seconds. Only visits with
    both an observed landing and take-off are included.
    """
    return routes.compute_turnaround_times(airfield_visits(spark, data_dir))


TURNAROUND_TIMES_SQL = f"""
SELECT ident, count(*) AS turnarounds, quantile_cont(end_time - start_time, 0.5) AS p50_ground_s,
    quantile_cont(end_time - start_time, 0.95) AS p95_ground_s
FROM ({AIRFIELD_VISITS_SQL}) WHERE landed AND took_off GROUP BY ident"""


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly runway movements and ground occupancy for each airfield.

    Returns one row per airfield and hour that overlaps a visit, with the observed landings and take-offs and the
    peak number of aircraft on the ground at the same time.
    """
    return routes.count_airfield_movements(airfield_visits(spark, data_dir))


AIRFIELD_MOVEMENTS_SQL = f"""
WITH visits AS MATERIALIZED ({AIRFIELD_VISITS_SQL}),
moments AS (
    SELECT ident, batch_time, count(*) AS present, count(*) FILTER (landed AND batch_time = start_time) AS landings,
        count(*) FILTER (took_off AND batch_time = end_time) AS takeoffs
    FROM (
        SELECT DISTINCT ident,
            unnest([start_time, end_time] || range(ceil(start_time / 3600)::BIGINT * 3600, end_time, 3600))
                AS batch_time
        FROM visits)
    JOIN visits USING (ident)
    WHERE batch_time BETWEEN start_time AND end_time GROUP BY ALL)
SELECT ident, {floor_to(3600)} AS hour_start, sum(landings)::BIGINT AS landings, sum(takeoffs)::BIGINT AS takeoffs,
    max(present) AS peak_on_ground
FROM moments GROUP BY ALL"""


def emergency_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each emergency episode to identify aircraft that stopped reporting.

    Returns one row per episode. The outcome is ``on_ground`` (began on the ground), ``landed`` (within an hour of
    its end, with the airfield in ``ident``), ``ongoing``, ``flew_on`` (flight continued) or ``lost`` (contact lost).
    """
    return outcomes.classify_emergency_outcomes(
        read_all_flights(spark, data_dir), read_table(spark, data_dir, "airfields")
    )


EMERGENCY_OUTCOMES_SQL = f"""
WITH followed AS (
    SELECT icao24, start_time, end_time, alert, ongoing, min(batch_time) FILTER (on_ground) AS ground_time,
        max(batch_time) AS last_heard
    FROM ({EMERGENCY_EPISODES_SQL}) JOIN state_vectors USING (icao24)
    WHERE batch_time BETWEEN start_time AND end_time + 3600 GROUP BY ALL)
SELECT f.icao24, start_time, end_time, alert,
    CASE WHEN ground_time = start_time THEN 'on_ground' WHEN ground_time IS NOT NULL THEN 'landed'
        WHEN ongoing THEN 'ongoing' WHEN last_heard > end_time THEN 'flew_on' ELSE 'lost' END AS outcome,
    ground_time, ident
FROM followed f LEFT JOIN {_PLACED} p ON p.icao24 = f.icao24 AND p.batch_time = ground_time"""


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the origin-destination matrix, which the feed does not report.

    A hop is recorded when an aircraft is seen on the ground at one airfield and next at another. Returns one row per
    directed route with the hop count, distinct aircraft and median duration.
    """
    return routes.compute_route_traffic(_load_hops(spark, data_dir))


ROUTE_TRAFFIC_SQL = f"""
WITH {_NETWORK}
SELECT origin, destination, count(*) AS hops, count(DISTINCT icao24) AS aircraft,
    quantile_cont(arrival_time - departure_time, 0.5) AS median_duration_s
FROM hops GROUP BY ALL"""


def callsign_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each callsign's usual route from the history, for predicting the destination of a current flight.

    Returns one row per trimmed, uppercased callsign with its most frequent route, hop count, distinct route count
    and the percentage of hops on the most frequent route.
    """
    return routes.infer_callsign_routes(
        _load_hops(spark, data_dir), read_history(spark, data_dir)
    )


CALLSIGN_ROUTES_SQL = f"""
WITH {_NETWORK},
flown AS (
    SELECT upper(trim(s.callsign, ' ')) AS plain, origin, destination, count(*) AS n
    FROM hops h JOIN state_vectors s ON s.icao24 = h.icao24 AND s.batch_time = h.arrival_time GROUP BY ALL)
SELECT plain AS callsign, first(origin ORDER BY n DESC, origin) AS origin,
    first(destination ORDER BY n DESC, origin, destination) AS destination, sum(n)::BIGINT AS hops,
    count(*) AS routes, {percent("max(n)", "sum(n)")} AS on_route_pct
FROM flown WHERE plain <> '' GROUP BY plain"""


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route network, treating hops as undirected edges.

    Returns one row per airfield with a hop. ``component`` is the lowest ident in the airfield's component, and
    ``airfields`` is the component size.
    """
    return routes.find_route_components(_load_hops(spark, data_dir))


ROUTE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_NETWORK},
links AS (SELECT origin AS ident, destination AS other FROM hops UNION SELECT destination, origin FROM hops),
reached AS (
    SELECT ident, ident AS start FROM links GROUP BY ident HAVING ident < min(other)
    UNION SELECT other, start FROM reached JOIN links USING (ident) WHERE start < other)
SELECT ident, min(start) AS component, count(*) OVER (PARTITION BY min(start)) AS airfields
FROM reached GROUP BY ident"""


def airfield_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airfields by PageRank over the route network to identify candidate hubs.

    Returns one row per airfield with a hop, including its departures, arrivals and score (damping factor 0.85).
    Scores sum to 1, and each is accurate to within 0.1%.
    """
    return routes.rank_airfields(_load_hops(spark, data_dir))


def fewest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure network connectivity as the minimum number of hops from the busiest airfield to every other airfield.

    Returns one row per reachable airfield. ``via`` is its predecessor on a shortest path, with ties broken by lowest
    ident. Departure and arrival times are ignored.
    """
    return routes.compute_fewest_hops(_load_hops(spark, data_dir))


FEWEST_HOPS_SQL = f"""
WITH RECURSIVE {_NETWORK},
reached(ident, hops, via) USING KEY (ident) AS (
    SELECT ident, 0, NULL::VARCHAR FROM busiest
    UNION ALL
    SELECT destination, min(r.hops) + 1, min(origin) FROM reached r JOIN hops h ON origin = r.ident
    WHERE destination NOT IN (SELECT ident FROM recurring.reached) GROUP BY destination)
SELECT * FROM reached"""


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival time at every other airfield when starting from the busiest one.

    Returns one row per airfield reachable by a time-respecting path, in which each observed hop departs no earlier
    than the previous hop arrives.
    """
    return routes.compute_earliest_arrival(_load_hops(spark, data_dir))


EARLIEST_ARRIVAL_SQL = f"""
WITH RECURSIVE {_NETWORK},
reached AS (
    SELECT destination AS ident, arrival_time FROM hops WHERE origin IN (SELECT ident FROM busiest)
    UNION SELECT destination, h.arrival_time
    FROM reached r JOIN hops h ON origin = r.ident AND departure_time >= r.arrival_time)
SELECT ident, min(arrival_time) AS arrival_time FROM reached ANTI JOIN busiest USING (ident) GROUP BY ident"""
