"""Explicit schemas for all input and stored tables; schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


STATE_KEY = ["batch_time", "icao24"]

STATE = columns(
    batch_time=LONG,
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    squawk=STRING,
)
HISTORY = columns(STATE, ingested_at=TIMESTAMP)
LEGACY_HISTORY = StructType([field for field in HISTORY if field.name != "squawk"])
# load_id is assigned per source; turn is the write sequence number across all sources.
RAW = columns(HISTORY, load_id=LONG, turn=LONG)
STAGED = columns(columns(stage_id=LONG, load_id=LONG), STATE)

PAYLOADS = columns(payload_id=LONG, run_id=LONG, fetched_at=TIMESTAMP, body=STRING)
PAYLOADS_FROM_FILES = columns(PAYLOADS, file=STRING)
QUARANTINED_PAYLOADS = columns(
    payload_id=LONG, run_id=LONG, status=STRING, body=STRING, file=STRING
)
REJECTED_LOADS = columns(load_id=LONG, offered=LONG, null_keys=LONG)

LOOKUP_FILES = columns(file_id=LONG, file_name=STRING, content=STRING)
AIRPORTS = columns(
    iata=STRING, name=STRING, country=STRING, latitude=DOUBLE, longitude=DOUBLE
)
AIRFIELDS = columns(
    ident=STRING, name=STRING, country=STRING, latitude=DOUBLE, longitude=DOUBLE
)
AIRLINES = columns(icao=STRING, name=STRING)

FLIGHTS = columns(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    altitude_ft=LONG,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    speed_kts=LONG,
    vertical_rate=DOUBLE,
    vertical_rate_fpm=LONG,
    squawk=STRING,
    batch_time=LONG,
)
ENRICHMENT = columns(
    airline=STRING, alert=STRING, nearest_airport=STRING, nearest_airport_km=LONG
)
CURRENT = columns(FLIGHTS, ENRICHMENT)
ENRICHED_HISTORY = columns(columns(batch_time=LONG, icao24=STRING), ENRICHMENT)

METRICS = columns(
    batch_time=LONG,
    snapshot_ts=TIMESTAMP,
    total_aircraft=INT,
    airborne=INT,
    on_ground=INT,
    countries=INT,
    avg_altitude_ft=INT,
    p95_altitude_ft=INT,
    avg_speed_kts=INT,
    emergencies=INT,
)
