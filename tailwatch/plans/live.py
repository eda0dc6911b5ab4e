"""Registry of live tables, with the streaming source and lookup tables each reads from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.sources.datasets import read_tables, stream_table
from tailwatch.streaming.aircraft import ContactSessions, LastKnown
from tailwatch.streaming.emergencies import EmergencyDescents, EmergencyLog
from tailwatch.streaming.live_table import LiveTable
from tailwatch.streaming.runner import BYTES_PER_MICRO_BATCH
from tailwatch.streaming.windows import (
    AirlineActivity,
    AnomalyWindows,
    BatchQuality,
    RegionCoverage,
)

# Table name -> (class, streaming source, static tables passed to the constructor).
LIVE_TABLES = {
    "batch_quality": (BatchQuality, "state_vectors", []),
    "region_coverage": (RegionCoverage, "state_vectors", []),
    "emergency_alerts": (EmergencyLog, "state_vectors", ["airports"]),
    "emergency_descents": (EmergencyDescents, "state_vectors", []),
    "anomaly_windows": (AnomalyWindows, "state_vectors", []),
    "airline_activity": (AirlineActivity, "state_vectors", ["airlines"]),
    "contact_sessions": (ContactSessions, "state_vectors", []),
    "last_known": (LastKnown, "staged_states", ["state_vectors"]),
}


def open_live_table(
    spark: SparkSession, name: str, data_dir: str, path: str
) -> tuple[LiveTable, DataFrame]:
    """Open or create the live table at ``path`` and return it with its source stream."""
    table_cls, source_name, static_names = LIVE_TABLES[name]
    table = table_cls(spark, path, *read_tables(spark, data_dir, *static_names))
    return table, stream_table(
        spark, data_dir, source_name, maxBytesPerTrigger=BYTES_PER_MICRO_BATCH
    )
