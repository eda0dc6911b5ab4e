"""Read feed responses from files, validate them, and parse their records into typed rows.

A response is ``{"time": <epoch seconds>, "states": [[...], ...]}``, where each record is a mixed-type array.
Parsing runs row by row inside the JVM and processes each body once.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tailwatch import schemas
from tailwatch.functions import tokens
from tailwatch.operators.joins import compute_once
from tailwatch.operators.loads import drop_unpositioned

# Index of each stored column within a feed record.
FIELD_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "time_position": 3,
    "last_contact": 4,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "true_track": 10,
    "vertical_rate": 11,
    "squawk": 14,
}
FULL_RECORD_LENGTH = 17

LAYOUTS = ("responses", "json", "parquet")
QUARANTINE_STATUSES = ("malformed", "no_time", "null_key")

_CASTS = {
    schemas.STRING: tokens.clean_text,
    schemas.LONG: tokens.lenient_long,
    schemas.DOUBLE: tokens.lenient_double,
    schemas.BOOLEAN: tokens.truthy,
}

# tokens.mark_strings also marks JSON object keys, so the response's field names start with a space.
_ENVELOPE_SCHEMA = "items array<struct<` time` string, ` states` array<array<string>>, sentinel boolean>>, fault string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def read_payloads(
    spark: SparkSession, path: str, layout: str = "responses"
) -> DataFrame:
    """Read the payloads under ``path``, recording each one's source path in ``file``.

    In the ``responses`` layout, each file is one raw response, and files with the same
    modification time form a run. In ``json`` (JSON Lines) and ``parquet``, files contain multiple
    rows of ``payload_id``, ``run_id``, ``fetched_at`` and ``body``.
    """
    return _load_payloads(spark.read, path, layout)


def stream_payloads(
    spark: SparkSession, path: str, layout: str = "responses", **options: str
) -> DataFrame:
    """Streaming version of :func:`read_payloads`. All files of a run must arrive together."""
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return _load_payloads(
        spark.readStream.option("maxFileAge", "36500d").options(**options), path, layout
    )


def _load_payloads(
    reader: DataFrameReader | DataStreamReader, path: str, layout: str
) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {', '.join(LAYOUTS)}, not {layout!r}")
    reader = reader.option("recursiveFileLookup", "true")
    file_path = F.col("_metadata.file_path")
    if layout != "responses":
        return (
            reader.schema(schemas.PAYLOADS)
            .format(layout)
            .load(path)
            .withColumn("file", file_path)
        )
    modified_at = F.col("_metadata.file_modification_time")
    return reader.text(path, wholetext=True).select(
        F.xxhash64(file_path).alias("payload_id"),
        F.unix_millis(modified_at).alias("run_id"),
        modified_at.alias("fetched_at"),
        F.col("value").alias("body"),
        file_path.alias("file"),
    )


def _cast_field(record: Column, name: str) -> Column:
    return _CASTS[schemas.STATE[name].dataType](
        tokens.token_at(record, FIELD_INDEXES[name])
    )


@cache
def _typed_columns() -> dict[str, Column]:
    """Build cast expressions for all ``state`` fields. Cached because this takes thousands of JVM calls."""
    return {name: _cast_field(F.col("state"), name) for name in FIELD_INDEXES}


def _has_position(record: Column) -> Column:
    return (
        _cast_field(record, "longitude").isNotNull()
        & _cast_field(record, "latitude").isNotNull()
    )


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse each body, adding ``well_formed``, ``batch_time`` and ``states`` (the tokens of each record).

    The last two are null unless the payload is well formed and has an integer time. Spark's parser ignores
    trailing content after the first JSON value, so the body is wrapped in an array and followed by a sentinel.
    The body is exactly one value if the second item is the sentinel, whose unmarked key no body can contain.
    """
    envelope_json = F.concat(
        F.lit('{"items":['),
        tokens.mark_strings(F.col("body")),
        F.lit(',{"sentinel":true}]}'),
    )
    parsed_df = compute_once(
        payloads_df,
        _envelope=F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )

    response = F.get("_envelope.items", 0)
    next_item = F.get("_envelope.items", 1)
    time_token = response[" time"]
    states = response[" states"]
    is_well_formed = (
        F.col("_envelope.fault").isNull()
        & response.isNotNull()
        & next_item["sentinel"].isNotNull()
        & ~F.coalesce(F.exists(states, F.isnull), F.lit(False))
    )
    return (
        parsed_df.withColumn("well_formed", is_well_formed)
        .withColumn(
            "batch_time",
            F.when(F.col("well_formed"), tokens.parse_strict_long(time_token)),
        )
        .withColumn("states", F.when(F.col("batch_time").isNotNull(), states))
        .drop("_envelope")
    )


def classify_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse payloads and assign each a ``status``: malformed, no_time, empty, null_key or ok."""
    has_null_key = F.exists(
        "states",
        lambda record: _cast_field(record, "icao24").isNull() & _has_position(record),
    )
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.col("batch_time").isNull(), "no_time")
        .when(F.coalesce(F.array_size("states"), F.lit(0)) == 0, "empty")
        .when(has_null_key, "null_key")
        .otherwise("ok")
    )
    return parse_payloads(payloads_df).withColumn("status", status).drop("well_formed")


def with_record_counts(classified_df: DataFrame) -> DataFrame:
    """Replace ``states`` with ``records`` and ``positioned`` counts; both are null if ``batch_time`` is null."""
    sizes = {
        "records": F.array_size("states"),
        "positioned": F.array_size(F.filter("states", _has_position)),
    }
    has_time = F.col("batch_time").isNotNull()
    counts = {
        name: F.when(has_time, F.coalesce(size, F.lit(0)).cast("long"))
        for name, size in sizes.items()
    }
    return classified_df.withColumns(counts).drop("states")


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``states`` into ``state`` and its zero-based index ``ord``; both are null for a payload with no records."""
    return parsed_df.select(
        *parsed_df.drop("states").columns,
        F.posexplode_outer("states").alias("ord", "state"),
    )


def cast_records(records_df: DataFrame) -> DataFrame:
    """Replace the ``state`` array with typed columns; missing values and failed casts become null."""
    return compute_once(records_df, **_typed_columns()).drop("state")


def parse_states(payloads_df: DataFrame) -> DataFrame:
    """Return typed records with a position from all parseable payloads, keeping duplicates and null ``icao24``."""
    typed_df = cast_records(explode_records(parse_payloads(payloads_df)))
    return drop_unpositioned(typed_df).select("payload_id", "ord", *schemas.STATE.names)


def read_snapshots(
    spark: SparkSession, path: str, layout: str = "responses", strict: bool = True
) -> DataFrame:
    """Read raw records from payload files, with their tokens in ``state`` and their JSON types in ``types``.

    Strings are unquoted, numbers keep their original text, and arrays and objects are returned as JSON text.
    If ``strict`` is set, a body that is malformed or has no time fails the job.
    """
    parsed_df = parse_payloads(read_payloads(spark, path, layout))
    if strict:
        error = F.raise_error(
            F.format_string("payload %d is malformed or has no time", "payload_id")
        )
        parsed_df = parsed_df.withColumn(
            "states",
            F.when(F.col("batch_time").isNull(), error).otherwise(F.col("states")),
        )

    def extract_states(body: Column) -> Column:
        return F.when(
            F.col("states").isNotNull(),
            F.from_json(body, "states array<array<string>>")["states"],
        )

    def get_raw_token(json_type: Column, index: Column) -> Column:
        return F.when(json_type == "number", F.get("record.spelled", index)).otherwise(
            F.get("record.plain", index)
        )

    tokens_df = compute_once(
        parsed_df,
        plain=extract_states(F.col("body")),
        spelled=extract_states(tokens.quote_numbers(F.col("body"))),
    )
    records = F.posexplode(F.arrays_zip("states", "plain", "spelled")).alias(
        "ord", "record"
    )
    json_types = F.transform(
        "record.states",
        lambda token: F.get(F.lit(list(tokens.JSON_TYPES)), tokens.token_type(token)),
    )
    return (
        tokens_df.select("payload_id", "batch_time", records)
        .withColumn("types", json_types)
        .select(
            "payload_id",
            "batch_time",
            "ord",
            F.transform("types", get_raw_token).alias("state"),
            "types",
        )
    )


def profile_schema_drift(payloads_df: DataFrame) -> DataFrame:
    """Return token counts, payload counts and first and last times seen for each field position and JSON type.

    Each token's position and type are encoded as one integer. The codes are deduplicated within each
    payload, so counting payloads needs no distinct aggregation and only partial aggregates are shuffled.
    """
    type_names = [*tokens.JSON_TYPES, "absent"]

    def encode_tokens(record: Column) -> Column:
        padding = F.array_repeat(
            F.lit(type_names.index("absent")), FULL_RECORD_LENGTH - F.array_size(record)
        )
        type_ids = F.concat(F.transform(record, tokens.token_type), padding)
        return F.transform(
            type_ids, lambda type_id, index: index * len(type_names) + type_id
        )

    is_distinct_entry = F.col("index") < F.array_size("distinct")
    return (
        parse_payloads(payloads_df)
        .transform(
            compute_once, numbers=F.flatten(F.transform("states", encode_tokens))
        )
        .withColumn("distinct", F.array_distinct("numbers"))
        .select(
            "batch_time",
            "distinct",
            F.posexplode(F.concat("distinct", "numbers")).alias("index", "number"),
        )
        .groupBy("number")
        .agg(
            F.floor(F.col("number") / len(type_names)).cast("int").alias("position"),
            F.get(F.lit(type_names), F.col("number") % len(type_names)).alias(
                "token_type"
            ),
            F.count_if(~is_distinct_entry).alias("tokens"),
            F.count_if(is_distinct_entry).alias("payloads"),
            F.min("batch_time").alias("first_time"),
            F.max("batch_time").alias("last_time"),
        )
        .drop("number")
    )


def summarize_runs(payloads_df: DataFrame) -> DataFrame:
    """Summarize each ingest run: payload counts by status, row counts and maximum lag behind the feed."""
    is_ok = F.col("status") == "ok"
    snapshot_time = F.when(is_ok, F.col("batch_time"))
    return (
        with_record_counts(classify_payloads(payloads_df))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("payloads"),
            F.count_if(F.col("status") == "empty").alias("empty"),
            F.count_if(F.col("status").isin(*QUARANTINE_STATUSES)).alias("quarantined"),
            F.count_distinct(snapshot_time).alias("snapshots"),
            F.sum(F.when(is_ok, F.col("positioned")).otherwise(0)).alias("offered"),
            F.sum(
                F.when(F.col("status") == "null_key", F.col("positioned")).otherwise(0)
            ).alias("withheld"),
            F.max(F.try_subtract(F.unix_seconds("fetched_at"), snapshot_time)).alias(
                "max_lag_s"
            ),
        )
    )
