"""Skew-resistant joins and per-key operations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tailwatch.runtime import materialize

BROADCAST_BYTES = 128 * 2**20
KEY_ROWS_PER_TASK = 1_000_000

# A key with fewer rows than this is not worth salting, even if it exceeds the average row count per task.
LEAST_HOT_ROWS = 100

_WORD_BYTES = 8


def measure(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows`` in bytes from the actual values; 0 only if there are no rows."""
    return rows.agg(total_bytes(rows.schema)).first()[0]


def total_bytes(schema: StructType) -> Column:
    """Build the size aggregate used by :func:`measure`, which can also be observed as a metric during a write."""
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in schema
    )
    return F.coalesce(F.sum(row_bytes + _WORD_BYTES), F.lit(0))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _WORD_BYTES


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count so that task size does not grow with the input.

    Downstream aggregations and windows whose keys include these need no further shuffle. Triggers a count of ``rows``.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(rows.count() / rows_per_task), parallelism), *keys
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    rows_per_task: int | Column,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join key to both sides of a join, splitting each hot key of ``rows`` into buckets.

    The number of buckets scales with a hot key's row count, and only that key's ``lookup`` rows are
    replicated to each bucket. ``rows`` is read twice unless ``counts`` provides a precomputed row
    ``count`` per key.
    """
    # Name the helper columns after the join keys, so the query plan shows which join each step belongs to.
    hash_col, row_col = (
        f"_{prefix}_{'_'.join(on)}" for prefix in ("hash_of", "row_by")
    )
    key_hash = F.xxhash64(*on).alias(hash_col)
    counts = (
        rows.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    hot_keys = counts.select(
        hash_col, F.ceil(F.col("count") / rows_per_task).alias("_parts")
    ).filter(F.col("_parts") > 1)
    hot_keys = materialize(
        hot_keys.groupBy(hash_col).agg(F.max("_parts").alias("_parts"))
    )
    hot_key_bytes = measure(hot_keys)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        if not hot_key_bytes:
            return side.withColumn("_salt", F.lit(0))
        keyed = side.select(F.struct("*").alias(row_col), key_hash)
        if hot_key_bytes <= BROADCAST_BYTES:
            joined = keyed.join(F.broadcast(hot_keys), hash_col, "left")
        else:
            # The hot keys are too large to broadcast, so salt this join too; far fewer keys need it at this level.
            keyed, salted_hot_keys = salt_hot_keys(
                keyed, hot_keys, [hash_col], 64 * rows_per_task
            )
            joined = keyed.join(salted_hot_keys, [hash_col, "_salt"], "left")
        return joined.select(f"{row_col}.*", salt.alias("_salt"))

    num_buckets = F.coalesce("_parts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(row_col), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return add_salt(rows, row_salt), add_salt(lookup, all_salts)


def join_with_skew_counts(
    rows: DataFrame, aggregated: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their own materialized aggregate, using its per-key ``count`` to choose which keys to salt.

    A key is salted if it exceeds the average row count per shuffle partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = F.greatest(
        aggregated.agg(F.sum("count")).scalar() / num_partitions, F.lit(LEAST_HOT_ROWS)
    )
    rows, replicated = salt_hot_keys(
        rows,
        aggregated,
        on,
        F.least(skew_threshold, F.lit(KEY_ROWS_PER_TASK)),
        counts=aggregated,
    )
    return rows.join(replicated, [*on, "_salt"], how).drop("_salt")


def _salt_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    if (measure(lookup) if lookup_bytes is None else lookup_bytes) <= BROADCAST_BYTES:
        return rows, F.broadcast(lookup), list(on)
    return *salt_hot_keys(rows, lookup, on, KEY_ROWS_PER_TASK), [*on, "_salt"]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table without sending all rows of a hot key to one task.

    A small lookup is broadcast; a larger one is shuffled with hot keys salted. ``lookup`` is read twice unless
    ``lookup_bytes`` gives a size bound from :func:`measure`, so materialize it if it is expensive to compute.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    rows, lookup, join_keys = _salt_lookup_join(rows, lookup, on, lookup_bytes)
    return rows.join(lookup, join_keys, how).drop("_salt")


def semi_join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], condition: Column
) -> DataFrame:
    """Return rows that match a lookup row on the join keys and ``condition``, stopping at the first match."""
    rows, lookup, join_keys = _salt_lookup_join(rows, lookup, on)
    renamed_lookup = lookup.withColumnsRenamed(
        {key: f"_their_{key}" for key in join_keys}
    )
    key_conditions = [F.col(key) == F.col(f"_their_{key}") for key in join_keys]
    return rows.join(renamed_lookup, [*key_conditions, condition], "left_semi").drop(
        "_salt"
    )


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``; columns given by name sort ascending with nulls last."""
    sort_columns = [
        F.asc_nulls_last(col) if isinstance(col, str) else col for col in order
    ]
    return top_k_per_key(rows, keys, sort_columns, 1).drop("place")


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def compute_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown through a projection inlines the projected expression into the filter, but Spark
    does not push a filter below the generator that produces the column.
    """
    return rows.withColumns(values).select(
        *rows.columns, F.inline(F.array(F.struct(*values)))
    )
