"""DuckDB SQL fragments shared by the reference queries that define each job's expected output."""

STATE_COLUMNS = (
    "batch_time, icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, "
    "baro_altitude, on_ground, velocity, true_track, vertical_rate, squawk"
)
IS_EMERGENCY = "squawk IN ('7500', '7600', '7700')"
ALERT_LABEL = (
    "CASE squawk WHEN '7500' THEN 'Hijack (7500)' WHEN '7600' THEN 'Radio failure (7600)' "
    "WHEN '7700' THEN 'General emergency (7700)' END"
)
COORDINATES_IN_RANGE = "abs(latitude) <= 90 AND abs(longitude) <= 180"
HAS_VALID_POSITION = f"{COORDINATES_IN_RANGE} AND (latitude <> 0 OR longitude <> 0)"
AIRCRAFT_WINDOW = "PARTITION BY icao24 ORDER BY batch_time"
SNAPSHOT_TS = "make_timestamp(batch_time * 1000000) AS snapshot_ts"
UTC_DATE = "make_timestamp(batch_time * 1000000)::DATE"
AIRFIELDS = "(SELECT * FROM airfields WHERE ident IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)"


def floor_to(step_s: int) -> str:
    """Round ``batch_time`` down to a multiple of ``step_s``."""
    return f"(floor(batch_time / {step_s}) * {step_s})::BIGINT"


def arc_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the unrounded haversine distance in kilometres; null if any coordinate is null."""
    return f"""(2 * 6371 * asin(sqrt(1 - abs(1 - abs(
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))))"""


def km_between(a: str, b: str) -> str:
    """Compute the distance between rows of relations ``a`` and ``b``, rounded to whole kilometres."""
    return f"round({arc_km(f'{a}.latitude', f'{a}.longitude', f'{b}.latitude', f'{b}.longitude')})::BIGINT"


def join_within_km(left: str, right: str, km: int) -> str:
    """Build a distance join of ``left`` (alias ``a``) to ``right`` (alias ``b``), prefiltered by latitude band."""
    band = f"floor(sin(radians(latitude)) * 6371 / {km + 1})::BIGINT"
    return f"""(SELECT *, unnest([{band} - 1, {band}, {band} + 1]) AS band FROM {left}) a
        JOIN (SELECT *, {band} AS band FROM {right}) b ON a.band = b.band AND {km_between("a", "b")} <= {km}"""


def select_latest_snapshot(raw: str = "state_vectors") -> str:
    """Select the rows of the latest snapshot."""
    return (
        f"(SELECT * FROM {raw} WHERE batch_time = (SELECT max(batch_time) FROM {raw}))"
    )


def select_staged_flights(raw: str = "state_vectors") -> str:
    """Convert raw rows to the staging schema."""
    return f"""(
    SELECT icao24, nullif(callsign, '') AS callsign, origin_country, longitude, latitude,
        baro_altitude, TRY_CAST(round(baro_altitude * 3.28084) AS BIGINT) AS altitude_ft, on_ground,
        velocity, TRY_CAST(round(velocity * 1.94384) AS BIGINT) AS speed_kts,
        vertical_rate, TRY_CAST(round(vertical_rate * 196.85) AS BIGINT) AS vertical_rate_fpm,
        nullif(squawk, '') AS squawk, batch_time
    FROM {raw})"""


def with_airline(relation: str, default: str = "'Other / GA'") -> str:
    """Add ``airline`` by callsign prefix, falling back to ``default`` when there is no match."""
    return f"""(
    SELECT r.*, coalesce(
        (SELECT min(name) FROM airlines WHERE icao = upper(left(nullif(r.callsign, ''), 3))), {default}) AS airline
    FROM {relation} r)"""


def with_hub(relation: str) -> str:
    """Add ``nearest_airport`` and ``nearest_airport_km``; the result is empty if no airport has coordinates."""
    return f"""(
    SELECT r.*, a.iata AS nearest_airport, {km_between("r", "a")} AS nearest_airport_km
    FROM {relation} r JOIN airports a ON a.latitude IS NOT NULL AND a.longitude IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.batch_time, r.icao24 ORDER BY nearest_airport_km, a.iata NULLS LAST) = 1)"""


def enriched(raw: str) -> str:
    """Stage raw rows and enrich them with airline, alert and nearest hub."""
    return with_hub(
        f"(SELECT *, {ALERT_LABEL} AS alert FROM {with_airline(select_staged_flights(raw), 'NULL')})"
    )


def with_rules(relation: str) -> str:
    """Explode staged rows by anomaly ``rule``, adding the ``anomaly`` label, ``reading`` and ``hit`` flag."""
    return f"""(
    SELECT *, unnest([
        {{'rule': 'Steep descent', 'anomaly': 'Steep descent (< -2500 fpm)',
          'reading': vertical_rate_fpm, 'hit': vertical_rate_fpm <= -2500}},
        {{'rule': 'Steep climb', 'anomaly': 'Steep climb (> 3000 fpm)',
          'reading': vertical_rate_fpm, 'hit': vertical_rate_fpm >= 3000}},
        {{'rule': 'Overspeed', 'anomaly': 'Overspeed (≥ 650 kts)', 'reading': speed_kts, 'hit': speed_kts >= 650}},
        {{'rule': 'Extreme altitude', 'anomaly': 'Extreme altitude (≥ 50000 ft)',
          'reading': altitude_ft, 'hit': altitude_ft >= 50000}}], recursive := true)
    FROM {relation})"""


def with_run_ids(
    relation: str,
    state: str,
    max_gap_s: int | None = None,
    window: str = AIRCRAFT_WINDOW,
) -> str:
    """Add a ``run`` ID that increments whenever ``state`` changes or the time gap exceeds ``max_gap_s``."""
    gap_clause = (
        f" OR batch_time - lag(batch_time) OVER ({window}) > {max_gap_s}"
        if max_gap_s
        else ""
    )
    return f"""(
    SELECT *, count(*) FILTER (opens) OVER ({window}) AS run
    FROM (SELECT *, ({state}) IS DISTINCT FROM lag({state}) OVER ({window}){gap_clause} AS opens FROM {relation}))"""


def metrics(raw: str = "state_vectors") -> str:
    """Aggregate activity metrics per snapshot."""
    return f"""(
    SELECT batch_time, {SNAPSHOT_TS}, count(*)::INT AS total_aircraft,
        count(*) FILTER (NOT f.on_ground)::INT AS airborne, count(*) FILTER (f.on_ground)::INT AS on_ground,
        count(DISTINCT origin_country)::INT AS countries, round(avg(altitude_ft))::INT AS avg_altitude_ft,
        round_even(round(quantile_cont(altitude_ft::DOUBLE, 0.95), 2), 0)::INT AS p95_altitude_ft,
        round(avg(speed_kts))::INT AS avg_speed_kts, count(*) FILTER ({IS_EMERGENCY})::INT AS emergencies
    FROM {select_staged_flights(raw)} f GROUP BY batch_time)"""


def percent(part: str, total: str) -> str:
    """Compute a percentage rounded to one decimal place."""
    return f"round(1000 * ({part}) / {total}) / 10"


def _percent_where(condition: str) -> str:
    return percent(f"count(*) FILTER ({condition})", "count(*)")


QUALITY_AGGREGATES = f"""count(*) AS "rows", {_percent_where("baro_altitude IS NOT NULL")} AS altitude_cov,
    {_percent_where("callsign <> ''")} AS callsign_cov, {_percent_where("squawk IS NOT NULL")} AS squawk_cov,
    {_percent_where("batch_time - time_position <= 30")} AS fresh_pos_pct"""

BATCH_QUALITY = f"(SELECT batch_time, {SNAPSHOT_TS}, {QUALITY_AGGREGATES} FROM state_vectors GROUP BY batch_time)"
LATEST_FLIGHTS = select_staged_flights(select_latest_snapshot())
CURRENT_FLIGHTS = enriched(select_latest_snapshot())

POSITIONED_STATES = (
    "(SELECT * FROM staged_states WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"
)

# Insert candidates carry their delivery-order sort keys: load_id, then turn, then ord.
HISTORY_CANDIDATES = f"(SELECT {STATE_COLUMNS}, NULL::BIGINT AS load_id, 0 AS turn, 0 AS ord FROM state_vectors)"
STAGED_CANDIDATES = f"""(
    SELECT {STATE_COLUMNS}, load_id, stage_id AS turn, 0 AS ord FROM {POSITIONED_STATES}
    QUALIFY NOT bool_or(icao24 IS NULL OR batch_time IS NULL) OVER (PARTITION BY load_id))"""


def stored(*candidates: str) -> str:
    """Build the expected raw table: union the candidates and deduplicate by key (first write wins)."""
    return f"""(
    SELECT {STATE_COLUMNS}, load_id FROM ({" UNION ALL ".join(candidates)})
    QUALIFY row_number() OVER (PARTITION BY batch_time, icao24 ORDER BY load_id NULLS FIRST, turn, ord) = 1)"""


def select_on_time_rows(raw: str) -> str:
    """Select the stored rows included in metrics: those whose snapshot is newer than any from earlier loads."""
    return f"""(
    SELECT * FROM {raw}
    QUALIFY coalesce(batch_time > max(batch_time) OVER (
        ORDER BY coalesce(load_id::HUGEINT, -1e30::HUGEINT)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""
