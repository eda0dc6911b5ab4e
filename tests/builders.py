"""Helpers for building small test tables and collecting results."""

import json
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailwatch import schemas
from tailwatch.sources.datasets import TABLES, table_path


def make_report(
    batch_time: int | None, icao24: str | None, **overrides: object
) -> dict:
    """Build an airborne report with a default position; other unspecified fields are null."""
    ingested_at = datetime.fromtimestamp(batch_time or 0, timezone.utc)
    defaults = {
        "latitude": 10.0,
        "longitude": 20.0,
        "on_ground": False,
        "ingested_at": ingested_at,
    }
    return {"batch_time": batch_time, "icao24": icao24, **defaults, **overrides}


def staged(load_id: int, *rows: dict) -> list[dict]:
    """Tag the rows with ``load_id`` and assign each a ``stage_id`` in delivery order."""
    return [
        {**row, "load_id": load_id, "stage_id": load_id * 1000 + i}
        for i, row in enumerate(rows)
    ]


def body(batch_time: object, *addresses: object, callsign: str = "ABC1") -> str:
    """Build a JSON feed response with one short record, including a position, per ICAO address."""
    records = [[address, callsign, "Aland", 1, 2, 20.0, 10.0] for address in addresses]
    return json.dumps({"time": batch_time, "states": records})


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def history(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.HISTORY, rows)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def payloads(spark: SparkSession, *bodies: str | None, run_id: int = 1) -> DataFrame:
    rows = (
        {"payload_id": i, "run_id": run_id, "body": text}
        for i, text in enumerate(bodies)
    )
    return make_df(spark, schemas.PAYLOADS, rows)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``output_dir`` and return its path. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(output_dir, name)
        )
    return str(output_dir)


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, table_name))


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def great_circle_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Compute great-circle distances in whole km using the spherical law of cosines, with NumPy broadcasting."""
    lat1, lon1, lat2, lon2 = (
        np.radians(np.asarray(angle, float)) for angle in (lat1, lon1, lat2, lon2)
    )
    cosine = np.sin(lat1) * np.sin(lat2) + np.cos(lat1) * np.cos(lat2) * np.cos(
        lon2 - lon1
    )
    return np.floor(6371 * np.arccos(np.clip(cosine, -1, 1)) + 0.5)
