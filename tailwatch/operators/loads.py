"""Validation and deduplication of staged rows loaded into the raw history, plus load audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.functions.geo import has_coordinates
from tailwatch.operators.joins import first_per_key, join_lookup, filter_new_rows
from tailwatch.operators.sequences import with_least_later
from tailwatch.runtime import materialize
from tailwatch.schemas import STATE, STATE_KEY

STAGED_ORDER = ["load_id", "stage_id"]

# Uniquely identifies a load in the stored history.
LOAD_KEY = ["turn", "load_id"]


def has_null_key() -> Column:
    """Return whether a row's aircraft address or snapshot time is null."""
    return F.col("icao24").isNull() | F.col("batch_time").isNull()


def drop_unpositioned(rows: DataFrame) -> DataFrame:
    """Drop rows with a missing coordinate; zero and out-of-range coordinates are kept."""
    return rows.filter(has_coordinates())


def require_keys(rows: DataFrame, keys: Sequence[str] = tuple(STATE_KEY)) -> DataFrame:
    """Add a lazy not-null check on ``keys`` that fails any job that reads a null key."""
    return rows.withColumns(
        {key: F.coalesce(key, F.raise_error(f"{key} must not be null")) for key in keys}
    )


def dedupe_states(
    rows: DataFrame, order: Sequence[Column | str] = tuple(STAGED_ORDER)
) -> DataFrame:
    """Deduplicate by aircraft and snapshot, keeping the first row in delivery ``order``."""
    return first_per_key(rows, STATE_KEY, order)


def count_load_rows(staged: DataFrame, *group_keys: str) -> DataFrame:
    """Count ``staged`` rows, those ``offered`` with coordinates, and ``null_keys`` among the latter, per load and group."""
    return staged.groupBy("load_id", *group_keys).agg(
        F.count("*").alias("staged"),
        F.count_if(has_coordinates()).alias("offered"),
        F.count_if(has_coordinates() & has_null_key()).alias("null_keys"),
    )


def rejected_loads(load_counts: DataFrame) -> DataFrame:
    """Return the counts for loads that are rejected entirely because a row with coordinates has a null key."""
    return load_counts.filter(F.col("null_keys") > 0)


def filter_accepted_rows(staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the staged rows that have coordinates, excluding ``rejected`` loads."""
    accepted = join_lookup(
        drop_unpositioned(staged), rejected.select("load_id"), ["load_id"], "left_anti"
    )
    return accepted.select(staged.columns)


def _filter_overlapping_snapshots(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Filter ``raw`` to the snapshots present in ``staged``, so the rest of the history is never shuffled."""
    return join_lookup(
        raw,
        materialize(staged.select("batch_time").distinct()),
        ["batch_time"],
        "left_semi",
    )


def find_rows_to_insert(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the staged rows that would be inserted into ``raw``, without writing anything."""
    deduplicated = dedupe_states(
        filter_accepted_rows(
            staged, materialize(rejected_loads(count_load_rows(staged)))
        )
    )
    return filter_new_rows(
        deduplicated,
        _filter_overlapping_snapshots(raw.select(STATE_KEY), staged),
        STATE_KEY,
    )


def audit_loads(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each load's row counts by outcome for a dry run against ``raw``."""
    load_counts = materialize(count_load_rows(staged))
    first_loads = (
        filter_accepted_rows(staged, rejected_loads(load_counts))
        .groupBy(STATE_KEY)
        .agg(F.min("load_id").alias("load_id"))
    )
    existing_keys = _filter_overlapping_snapshots(raw.select(STATE_KEY), staged)
    insert_counts = (
        filter_new_rows(first_loads, existing_keys, STATE_KEY)
        .groupBy("load_id")
        .count()
    )
    is_rejected = F.col("null_keys") > 0
    inserted = F.coalesce("count", F.lit(0))
    return load_counts.join(insert_counts, "load_id", "left").select(
        "load_id",
        "staged",
        (F.col("staged") - F.col("offered")).alias("unpositioned"),
        "offered",
        is_rejected.alias("rejected"),
        inserted.alias("inserted"),
        F.when(is_rejected, 0).otherwise(F.col("offered") - inserted).alias("skipped"),
    )


def find_redelivery_conflicts(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Find keys redelivered with conflicting values, which first-write-wins hides, and list the fields that differ.

    Most keys occur only once, so duplicates are found from the key columns first and only their values are compared.
    """
    incoming = (
        drop_unpositioned(staged)
        .filter(~has_null_key())
        .select(*STATE.names, F.lit(False).alias("stored"))
    )
    existing = _filter_overlapping_snapshots(
        raw.select(*STATE.names, F.lit(True).alias("stored")), staged
    )
    combined = incoming.unionByName(existing)
    duplicate_keys = materialize(
        combined.groupBy(STATE_KEY).count().filter(F.col("count") > 1).select(STATE_KEY)
    )
    value_columns = sorted(set(STATE.names) - set(STATE_KEY))

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return (
        join_lookup(combined, duplicate_keys, STATE_KEY, "left_semi")
        .groupBy(STATE.names)
        .agg(F.count("*").alias("copies"), F.bool_or("stored").alias("stored"))
        .groupBy(STATE_KEY)
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("versions"),
            F.bool_or("stored").alias("stored"),
            F.concat_ws(
                ",", *(F.when(has_conflict(name), name) for name in value_columns)
            ).alias("fields"),
        )
        .filter(F.col("versions") > 1)
    )


def load_order() -> Column:
    """Return the sort key that orders stored rows by load; imported rows have no ``turn`` or ``load_id`` and sort first."""
    return F.struct(
        *(F.coalesce(name, F.lit(-(2**63))).alias(name) for name in LOAD_KEY)
    )


def mark_late(snapshots: DataFrame) -> DataFrame:
    """Flag snapshots as ``late`` if a newer one arrived earlier, by the ``turn`` and ``load_id`` that first stored each."""
    return (
        materialize(snapshots.withColumn("arrival", load_order()))
        .transform(with_least_later, [], "arrival", "newer_arrival")
        .withColumn(
            "late", F.coalesce(F.col("newer_arrival") < F.col("arrival"), F.lit(False))
        )
        .drop("turn", "arrival", "newer_arrival")
    )


def get_first_deliveries(raw: DataFrame) -> DataFrame:
    """Return each stored snapshot's first load, row count and late-arrival flag."""
    first_load = (F.min_by(name, load_order()).alias(name) for name in LOAD_KEY)
    row_count = F.sum("count").alias("raw_rows")
    snapshots = (
        raw.groupBy("batch_time", *LOAD_KEY)
        .count()
        .groupBy("batch_time")
        .agg(*first_load, row_count)
    )
    return mark_late(snapshots).withColumnRenamed("load_id", "first_load_id")
