"""Utilities for running NumPy and Arrow code inside Spark tasks on chunks of bounded size."""

import ctypes
import gc
import io
import platform
import threading
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailwatch.runtime import new_scratch_path
from tailwatch.warehouse.locations import Location

# Texts are passed to NumPy in chunks of about this size to keep temporary arrays small.
CHUNK_BYTES = 2**20

# Output of a batch function: columns by name, as lists, NumPy arrays or Arrow arrays.
Columns = Mapping[str, Sequence]

T = TypeVar("T")

_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()

# Python worker cache, reused across tasks: entries used by the current task, and those left by the previous one.
_active_cache: dict[tuple, object] = {}
_idle_cache: dict[tuple, object] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors via a zip archive in the shared scratch directory."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        package_name = __name__.partition(".")[0]
        with zipfile.ZipFile(buffer, "w") as archive:
            pending = [(package_name, resources.files(package_name))]
            while pending:
                path, entry = pending.pop()
                if entry.is_dir():
                    pending += [
                        (f"{path}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif path.endswith(".py"):
                    archive.writestr(path, entry.read_bytes())
        target = Location(spark, f"{new_scratch_path(spark, package_name)}.zip")
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.qualified())
        _shipped_contexts.add(spark.sparkContext)


def get_worker_cached(factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached in the Python worker for as long as consecutive tasks request it."""
    key = factory, *args
    if key not in _active_cache:
        _active_cache[key] = (
            _idle_cache.pop(key) if key in _idle_cache else factory(*args)
        )
    return _active_cache[key]


def _with_task_cleanup(results: Iterator[T]) -> Iterator[T]:
    """Yield ``results``, then evict idle cache entries and release unused memory, since workers are reused."""
    yield from results
    if _idle_cache:
        _idle_cache.clear()
        gc.collect()
    _idle_cache.update(_active_cache)
    _active_cache.clear()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    ship_package(df.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _with_task_cleanup(
            _to_record_batch(columns, fields) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded and keys are non-null.

    Unlike ``applyInArrow``, this transfers many small groups in one batch.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, keys):
            yield from (
                func(batch[start:end]) for start, end in zip(offsets, offsets[1:])
            )

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries, yielding each batch with its group offsets."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        columns = [batch[key].to_numpy() for key in keys]
        starts = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        )
        if len(starts):
            yield batch[: starts[-1]], np.append(0, starts)
        carryover = [batch[starts[-1] if len(starts) else 0 :]]
    for batch in carryover:
        yield batch, np.array([0, len(batch)])


def make_arrow_udf(
    func: Callable[..., Columns], schema: str, chunk_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create a UDF that returns a struct. ``func`` receives one Arrow array per argument, a chunk at a time.

    Each chunk holds about ``chunk_size`` bytes, or list elements, of the first argument.
    """
    ship_package(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = to_arrow_schema(return_type)

    def apply_in_chunks(args: list[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_slices(_value_lengths(args[0]), chunk_size):
            yield _to_record_batch(
                func(*(arg[chunk] for arg in args)), fields
            ).to_struct_array()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_task_cleanup(
            result for batch in batches for result in apply_in_chunks(batch.flatten())
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(run, return_type).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(_value_lengths(batch["text"]), CHUNK_BYTES)
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices of consecutive items, each exceeding ``limit`` by at most the size of its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def to_list_array(values: Sequence, offsets: Sequence[int]) -> pa.ListArray:
    """Build a list array whose element ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column, treating null lists as empty."""
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _value_lengths(column: pa.Array) -> np.ndarray:
    lengths = (
        column.value_lengths()
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return lengths.fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in fields], schema=fields
    )
