"""Jobs that dry-run the load rules on the staged rows, without writing to a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.operators import joins, loads
from tailwatch.plans.definitions import (
    HISTORY_CANDIDATES,
    POSITIONED_STATES,
    STAGED_CANDIDATES,
    STATE_COLUMNS,
    stored,
)
from tailwatch.schemas import STATE, STATE_KEY
from tailwatch.sources.datasets import read_history, read_table, read_tables

_KEYED = f"(SELECT * FROM {POSITIONED_STATES} WHERE icao24 IS NOT NULL AND batch_time IS NOT NULL)"


def drop_unpositioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first load rule: drop rows with a null latitude or longitude, which no mart can use.

    Zero and out-of-range coordinates are kept.
    """
    return loads.drop_unpositioned(read_table(spark, data_dir, "staged_states"))


DROP_UNPOSITIONED_SQL = f"SELECT * FROM {POSITIONED_STATES}"


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the second load rule: reject a load if any row with coordinates has a null key column.

    The key is ``batch_time`` and ``icao24``. Returns the rows with coordinates from the accepted loads.
    """
    staged = read_table(spark, data_dir, "staged_states")
    return loads.require_keys(
        loads.filter_accepted_rows(
            staged, loads.rejected_loads(loads.count_load_rows(staged))
        )
    )


REQUIRE_KEYS_SQL = (
    f"SELECT turn AS stage_id, load_id, {STATE_COLUMNS} FROM {STAGED_CANDIDATES}"
)


def dedupe_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the third load rule: deduplicate staged rows by key, keeping the first delivered row intact.

    Delivery order is ``load_id``, then ``stage_id``. Rows from rejected loads are excluded.
    """
    return loads.dedupe_states(require_keys(spark, data_dir))


DEDUPE_STATES_SQL = f"SELECT DISTINCT ON (batch_time, icao24) * FROM ({REQUIRE_KEYS_SQL}) ORDER BY load_id, stage_id"


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last load rule: keep only rows whose key is not already in the history.

    These are exactly the rows that ``load_states`` inserts.
    """
    return loads.find_rows_to_insert(
        *read_tables(spark, data_dir, "staged_states", "state_vectors")
    ).select(STATE.names)


NEW_ROWS_SQL = f"SELECT {STATE_COLUMNS} FROM ({DEDUPE_STATES_SQL}) ANTI JOIN state_vectors USING (batch_time, icao24)"


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest report for each aircraft.

    The result has one row per ``icao24``, with all state columns.
    """
    return joins.first_per_key(
        read_history(spark, data_dir).select(STATE.names),
        ["icao24"],
        [F.asc("batch_time")],
    )


FIRST_PER_KEY_SQL = f"SELECT DISTINCT ON (icao24) {STATE_COLUMNS} FROM state_vectors ORDER BY batch_time"


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and inserted row counts for each load.

    Returns one row per ``load_id``. Staged rows are ``unpositioned`` or ``offered``; the latter are ``inserted``
    or ``skipped`` as duplicates, unless the load is ``rejected`` for a null key. Nothing is written.
    """
    return loads.audit_loads(
        *read_tables(spark, data_dir, "staged_states", "state_vectors")
    )


LOAD_AUDIT_SQL = f"""
SELECT *, CASE WHEN rejected THEN 0 ELSE offered - inserted END AS skipped
FROM (
    SELECT load_id, count(*) AS staged, count(*) FILTER (NOT placed) AS unpositioned,
        count(*) FILTER (placed) AS offered, bool_or(placed AND (icao24 IS NULL OR batch_time IS NULL)) AS rejected,
        (SELECT count(*) FROM {stored(HISTORY_CANDIDATES, STAGED_CANDIDATES)} r WHERE r.load_id = s.load_id) AS inserted
    FROM (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS placed FROM staged_states) s
    GROUP BY load_id)"""


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting redeliveries that first-write-wins deduplication drops from the history.

    Returns one row per key with differing values across stored and staged rows: its delivery and version
    counts, whether it is already stored, and the names of the fields that differ.
    """
    return loads.find_redelivery_conflicts(
        *read_tables(spark, data_dir, "staged_states", "state_vectors")
    )


_VALUES = sorted(set(STATE.names) - set(STATE_KEY))
_NAMED_IF_DIFFERENT = [
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in _VALUES
]

REDELIVERY_CONFLICTS_SQL = f"""
SELECT batch_time, icao24, count(*) AS deliveries, count(DISTINCT ({", ".join(_VALUES)})) AS versions,
    bool_or(is_stored) AS "stored",
    concat_ws(',', {", ".join(_NAMED_IF_DIFFERENT)}) AS fields
FROM (
    SELECT {STATE_COLUMNS}, true AS is_stored FROM state_vectors
    UNION ALL SELECT {STATE_COLUMNS}, false FROM {_KEYED})
GROUP BY batch_time, icao24 HAVING versions > 1"""
