"""Jobs that parse, validate and monitor feed payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch import schemas
from tailwatch.plans.definitions import STATE_COLUMNS
from tailwatch.runtime import materialize, new_scratch_path, ensure_parallelism
from tailwatch.sources import payloads
from tailwatch.sources.datasets import read_table, table_path
from tailwatch.warehouse.loading import quarantine
from tailwatch.warehouse.tables import Table


def _read_pending_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "feed_payloads"))


_OPENED = """(
    SELECT payload_id, run_id, well_formed,
        CASE WHEN well_formed AND json_type(doc, '$.time') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.time' AS BIGINT) END AS batch_time,
        CASE WHEN batch_time IS NOT NULL THEN json_extract(doc, '$.states[*]') END AS states
    FROM (
        SELECT *, coalesce(json_type(doc) = 'OBJECT'
            AND coalesce(json_type(doc, '$.states'), 'NULL') IN ('NULL', 'ARRAY')
            AND list_has_all(['ARRAY'], json_type(doc, '$.states[*]')), false) AS well_formed
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM feed_payloads)))"""

_RECORDS = f"""(
    SELECT payload_id, run_id, batch_time, (generate_subscripts(states, 1) - 1)::INT AS ord, unnest(states) AS state
    FROM {_OPENED})"""


def _text_field_sql(index: int) -> str:
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"nullif(regexp_replace(state ->> {index}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def _numeric_field_sql(
    index: int, pattern: str, kind: str, rounding_fn: str = ""
) -> str:
    token = f"(state ->> {index})"
    return f"""CASE json_type(state -> {index})
        WHEN 'BOOLEAN' THEN {token}::BOOLEAN::{kind}
        WHEN 'DOUBLE' THEN CASE WHEN isfinite({token}::DOUBLE) THEN TRY_CAST({rounding_fn}({token}::DOUBLE) AS {kind}) END
        ELSE CASE WHEN regexp_full_match({token}, ' *[+-]?{pattern} *') AND isfinite(TRY_CAST({token} AS DOUBLE))
            THEN TRY_CAST({token} AS {kind}) END END"""


def _long_field_sql(index: int) -> str:
    return _numeric_field_sql(index, r"\d+", "BIGINT", "trunc")


def _double_field_sql(index: int) -> str:
    return _numeric_field_sql(index, r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")


_PARSED = f"""(
    SELECT * FROM (
        SELECT payload_id, run_id, ord, batch_time, {_text_field_sql(0)} AS icao24, {_text_field_sql(1)} AS callsign,
            {_text_field_sql(2)} AS origin_country, {_long_field_sql(3)} AS time_position, {_long_field_sql(4)} AS last_contact,
            {_double_field_sql(5)} AS longitude, {_double_field_sql(6)} AS latitude, {_double_field_sql(7)} AS baro_altitude,
            CASE WHEN json_type(state -> 8) <> 'NULL'
                THEN (state -> 8)::VARCHAR NOT IN ('false', '0', '0.0', '-0.0', '""', '[]', '{{}}') END AS on_ground,
            {_double_field_sql(9)} AS velocity, {_double_field_sql(10)} AS true_track, {_double_field_sql(11)} AS vertical_rate, {_text_field_sql(14)} AS squawk
        FROM {_RECORDS})
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

PAYLOAD_OFFERS = f"""(
    SELECT {STATE_COLUMNS}, run_id AS load_id, payload_id AS turn, ord FROM {_PARSED}
    QUALIFY NOT bool_or(icao24 IS NULL) OVER (PARTITION BY payload_id))"""


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the payload files into untyped records to inspect the raw feed before casting.

    Returns one row per record of each parseable payload, with its zero-based index in ``ord``, its tokens as
    strings in ``state``, and their JSON ``types``.
    """
    return payloads.read_snapshots(
        spark, table_path(data_dir, "feed_payloads"), "parquet", strict=False
    )


def parse_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's positional JSON records into typed rows, the first step of every ingest.

    Returns one row per record with both coordinates, keyed by ``payload_id`` and ``ord``. Values that cannot be
    cast become null instead of failing the job, and unparseable payloads produce no rows. Duplicates and null
    ``icao24`` values are left for the loader to handle.
    """
    return payloads.parse_states(_read_pending_payloads(spark, data_dir))


PARSE_STATES_SQL = f"SELECT * EXCLUDE (run_id) FROM {_PARSED}"


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payloads before loading and write rejected ones to a quarantine table for inspection.

    Returns one row per payload. ``status`` is ``malformed``, ``no_time``, ``empty``, ``null_key`` (a record with
    coordinates has a null ``icao24``) or ``ok``; the record counts are null for the first two.
    """
    classified = payloads.with_record_counts(
        payloads.classify_payloads(_read_pending_payloads(spark, data_dir))
    )
    results = materialize(
        classified.withColumn(
            "body",
            F.when(F.col("status").isin(*payloads.QUARANTINE_STATUSES), F.col("body")),
        )
    )
    quarantine_table = Table(spark, new_scratch_path(spark, "quarantine"))
    quarantine_table.create(schemas.QUARANTINED_PAYLOADS)
    quarantine(quarantine_table, results)
    return results.select("payload_id", "status", "batch_time", "records", "positioned")


VALIDATE_PAYLOADS_SQL = f"""
SELECT payload_id,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN batch_time IS NULL THEN 'no_time'
        WHEN len(states) = 0 THEN 'empty' WHEN keyless THEN 'null_key' ELSE 'ok' END AS status,
    batch_time, len(states) AS records, CASE WHEN batch_time IS NOT NULL THEN coalesce(kept, 0) END AS positioned
FROM {_OPENED}
LEFT JOIN (SELECT payload_id, count(*) AS kept, bool_or(icao24 IS NULL) AS keyless FROM {_PARSED} GROUP BY ALL)
    USING (payload_id)"""


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed for schema drift, which lenient casts would silently turn into nulls.

    Returns one row per field position and observed JSON type, with token and payload counts and the first and
    last snapshot in which it occurred. The type is ``absent`` when a record is too short to have the field.
    """
    return payloads.profile_schema_drift(_read_pending_payloads(spark, data_dir))


PAYLOAD_DRIFT_SQL = f"""
SELECT place::INT AS "position",
    CASE coalesce(json_type(state, '$[' || place || ']'), 'absent')
        WHEN 'absent' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS token_type,
    count(*) AS tokens, count(DISTINCT payload_id) AS payloads,
    min(batch_time) AS first_time, max(batch_time) AS last_time
FROM (SELECT *, unnest(range(greatest(17, json_array_length(state)::INT))) AS place FROM {_RECORDS})
GROUP BY ALL"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingest run to detect a failing or lagging fetcher before the marts go stale.

    Returns one row per ``run_id``: total, empty and quarantined payload counts, snapshot and row counts from
    valid payloads, the rows ``withheld`` because their payload had a null key, and the maximum lag between
    snapshot time and fetch time.
    """
    return payloads.summarize_runs(_read_pending_payloads(spark, data_dir))


RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS payloads, count(*) FILTER (status = 'empty') AS "empty",
    count(*) FILTER (status NOT IN ('ok', 'empty')) AS quarantined,
    count(DISTINCT batch_time) FILTER (status = 'ok') AS snapshots,
    coalesce(sum(positioned) FILTER (status = 'ok'), 0)::BIGINT AS offered,
    coalesce(sum(positioned) FILTER (status = 'null_key'), 0)::BIGINT AS withheld,
    max(floor(epoch_us(fetched_at) / 1e6)::BIGINT - batch_time) FILTER (status = 'ok') AS max_lag_s
FROM ({VALIDATE_PAYLOADS_SQL}) JOIN feed_payloads USING (payload_id) GROUP BY run_id"""
