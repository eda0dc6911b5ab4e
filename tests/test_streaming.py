"""Tests that streaming results match batch results regardless of arrival order, crashes and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tailwatch import schemas
from tailwatch.plans import streams as jobs
from tailwatch.plans.inputs import create_warehouse
from tailwatch.plans.quality import COVERAGE_BY_REGION_SQL
from tailwatch.sources.datasets import TABLES, read_table, table_path
from tailwatch.sources.payloads import stream_payloads
from tailwatch.streaming.aircraft import ContactSessions, LastKnown
from tailwatch.streaming.emergencies import EmergencyDescents, EmergencyLog
from tailwatch.streaming.ingest import start_ingest_loop, stream_loads
from tailwatch.streaming.runner import run_with_restarts
from tailwatch.streaming.windows import (
    AirlineActivity,
    AnomalyWindows,
    BatchQuality,
    RegionCoverage,
)
from tailwatch.warehouse import ingest, tables
from tailwatch.warehouse.layers import Warehouse
from tailwatch.warehouse.reports import snapshot_audit_report
from tests.builders import (
    make_arrow_table,
    body,
    history,
    make_report,
    staged,
    sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql

LIVE_TABLES = [
    (BatchQuality, [], jobs.STREAM_BATCH_QUALITY_SQL),
    (RegionCoverage, [], COVERAGE_BY_REGION_SQL),
    (EmergencyLog, ["airports"], jobs.STREAM_EMERGENCY_ALERTS_SQL),
    (AnomalyWindows, [], jobs.STREAM_ANOMALY_WINDOWS_SQL),
    (AirlineActivity, ["airlines"], jobs.STREAM_AIRLINE_ACTIVITY_SQL),
    (LastKnown, ["state_vectors"], jobs.STREAM_LAST_KNOWN_SQL),
    (ContactSessions, [], jobs.STREAM_CONTACT_SESSIONS_SQL),
    (EmergencyDescents, [], jobs.STREAM_EMERGENCY_DESCENTS_SQL),
]


def write_to_inbox(inbox_dir: Path, arrow_table: pa.Table) -> None:
    inbox_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table, inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("kind", "lookups", "sql"),
    LIVE_TABLES,
    ids=[case[0].__name__ for case in LIVE_TABLES],
)
def test_out_of_order_rows_are_counted_exactly_once_after_crash(
    spark, awkward_dir, tmp_path, kind, lookups, sql
):
    class CrashingLiveTable(kind):
        def update(self, batch, epoch):
            super().update(batch, epoch)
            if epoch == 1:
                raise RuntimeError(
                    "crash after writing, before the progress is recorded"
                )

    source = "staged_states" if kind is LastKnown else "state_vectors"
    rows = pq.read_table(table_path(awkward_dir, source))
    for row_indexes in np.array_split(
        np.random.default_rng(1).permutation(len(rows)), 3
    ):
        write_to_inbox(tmp_path / "inbox", rows.take(row_indexes))
    stream_df = (
        spark.readStream.schema(TABLES[source])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    table_args = (
        spark,
        tmp_path / "live",
        *(read_table(spark, awkward_dir, name) for name in lookups),
    )

    with pytest.raises(StreamingQueryException, match="crash after writing"):
        CrashingLiveTable(*table_args).catch_up(stream_df)
    assert_same_rows(kind(*table_args).catch_up(stream_df), run_sql(sql, awkward_dir))


def test_compaction_bounds_log_versions_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOG_VERSIONS", 4)
    initial_df = history(
        spark,
        *(make_report(0, f"{n * 7919:x}", latitude=n / 997) for n in range(20_000)),
    )
    live_table = LastKnown(spark, tmp_path / "live", initial_df)
    for load_id in range(1, 13):
        rows = staged(
            load_id, make_report(load_id, "0"), make_report(load_id, f"new{load_id}")
        )
        write_to_inbox(tmp_path / "inbox", make_arrow_table(schemas.STAGED, rows))
    reader = spark.readStream.schema(schemas.STAGED).option("maxFilesPerTrigger", 1)
    last_known_df = live_table.catch_up(reader.parquet(str(tmp_path / "inbox")))

    assert last_known_df.count() == 20_012 and sorted_tuples(
        last_known_df.filter("icao24 = '0'"), "batch_time"
    ) == [(12,)]
    base, *deltas = (
        live_table.states.location("0", version)
        for version in live_table.states.versions("0")
    )
    assert (
        base.path.endswith("version=-1")
        and sum(delta.size() for delta in deltas) < base.size() / 10
    )
    assert len(deltas) <= 4


def test_micro_batch_replay_is_idempotent_across_log_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOG_VERSIONS", 2)
    for epoch in (0, 1, 2, 2, 3, 4, 4):
        live_table = RegionCoverage(spark, tmp_path)
        live_table.update(
            history(spark, make_report(epoch, "a", latitude=-95.0)), epoch
        )
    assert sorted_tuples(live_table.read(), "cell_y", "cell_x", "rows") == [(-10, 2, 5)]
    assert (
        live_table.cells.live_versions("0") == [4]
        and len(live_table.cells.retired()) == 4
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="state_vectors"):
        jobs.stream_batch_quality(spark, str(tmp_path))


def test_late_emergency_joins_stored_descents_across_date_partitions(spark, tmp_path):
    midnight = 86400
    live_table = EmergencyDescents(spark, tmp_path)
    descent_times = [midnight + offset for offset in (-1501, -1500, -1, 0, 300, 301)]
    live_table.update(
        history(
            spark,
            *(
                make_report(batch_time, "a", vertical_rate=-20.0)
                for batch_time in descent_times
            ),
        ),
        0,
    )
    live_table.update(
        history(spark, make_report(midnight - 600, "a", squawk="7700")), 1
    )
    assert sorted_tuples(live_table.read(), "descent_time") == [
        (batch_time,) for batch_time in descent_times[1:-1]
    ]


def test_window_counts_distinct_aircraft_without_rewriting_existing_members(
    spark, tmp_path
):
    live_table = AnomalyWindows(spark, tmp_path, steps=1)
    for epoch, report_keys in enumerate(
        [[(0, "a")], [(1, "a")], [], [(2, "a"), (2, "b")]]
    ):
        live_table.update(
            history(spark, *(make_report(*key, velocity=400.0) for key in report_keys)),
            epoch,
        )
    assert sorted_tuples(live_table.read()) == [(0, "Overspeed", 4, 2)]
    assert live_table.members.versions("1970-01-01") == [0, 3]


def test_late_report_merges_sessions_across_midnight_without_rewriting_older_partitions(
    spark, tmp_path
):
    day_s = 86400
    live_table = ContactSessions(spark, tmp_path)
    live_table.update(
        history(
            spark,
            make_report(0, "old"),
            make_report(5 * day_s - 900, "a"),
            make_report(5 * day_s + 900, "a"),
        ),
        0,
    )
    assert live_table.read().count() == 3
    live_table.update(history(spark, make_report(5 * day_s, "a")), 1)
    assert sorted_tuples(live_table.read(), "icao24", "reports", "lost_airborne") == [
        ("a", 3, False),
        ("old", 1, True),
    ]
    assert live_table.sessions.versions("1970-01-01") == [0]


def test_late_report_does_not_rewrite_later_session_partitions(spark, tmp_path):
    live_table = ContactSessions(spark, tmp_path)
    live_table.update(
        history(spark, *(make_report(day * 86400 + 5000, "a") for day in range(30))), 0
    )
    live_table.update(history(spark, make_report(86400 + 5300, "a")), 1)
    assert [
        day
        for day, version in live_table.sessions.current_versions().items()
        if version
    ] == ["1970-01-02"]
    assert live_table.read().count() == 30 and sorted_tuples(
        live_table.read().filter("reports = 2"), "end_time"
    ) == [(86400 + 5300,)]


def test_stream_deletes_only_superseded_versions_from_current_run(spark, tmp_path):
    def run_stream(batch_times: range) -> BatchQuality:
        for batch_time in batch_times:
            write_to_inbox(
                tmp_path / "inbox",
                make_arrow_table(schemas.HISTORY, [make_report(batch_time, "a")]),
            )
        live_table = BatchQuality(spark, tmp_path / "live")
        reader = spark.readStream.schema(schemas.HISTORY).option(
            "maxFilesPerTrigger", 1
        )
        assert (
            live_table.catch_up(reader.parquet(str(tmp_path / "inbox"))).count()
            == batch_times.stop
        )
        return live_table

    run_stream(range(1))
    assert run_stream(range(1, 5)).tallies.versions("1970-01-01") == [0, 3, 4]


def split_into_batches(
    data_dir: str, table_name: str, id_column: str
) -> list[pa.Table]:
    """Split a table into three batches of different sizes, keeping each run or load in a single batch."""
    bounds = [(1, 2), (3, 3), (4, 99)]
    path = table_path(data_dir, table_name)
    return [
        pq.read_table(
            path, filters=[(id_column, ">=", min_id), (id_column, "<=", max_id)]
        )
        for min_id, max_id in bounds
    ]


def test_incremental_runs_match_batch_metrics(spark, awkward_dir, tmp_path):
    warehouse = create_warehouse(spark, awkward_dir, seeds=True, history=True)
    for batch in split_into_batches(awkward_dir, "feed_payloads", "run_id"):
        write_to_inbox(tmp_path, batch)
        payloads_df = stream_payloads(spark, str(tmp_path), "parquet")
        start_ingest_loop(
            spark, warehouse.root, payloads_df, interval_s=None
        ).awaitTermination()
    assert_same_rows(
        warehouse.metrics.read(), run_sql(jobs.INGEST_LOOP_SQL, awkward_dir)
    )


def test_incremental_loads_match_batch_audit_report(spark, awkward_dir, tmp_path):
    warehouse = create_warehouse(spark, awkward_dir)
    for batch in split_into_batches(awkward_dir, "staged_states", "load_id"):
        write_to_inbox(tmp_path, batch)
        stream_loads(
            warehouse,
            spark.readStream.schema(schemas.STAGED).parquet(str(tmp_path)),
            None,
        ).awaitTermination()
    assert_same_rows(
        snapshot_audit_report(warehouse),
        run_sql(jobs.STREAM_LATE_BATCHES_SQL, awkward_dir),
    )


def test_ingest_loop_recovers_marts_after_crash_and_ignores_redelivery(
    spark, tmp_path, monkeypatch
):
    def write_payloads(run_id: int, *bodies: str) -> None:
        rows = [
            {"payload_id": run_id * 10 + n, "run_id": run_id, "body": text}
            for n, text in enumerate(bodies)
        ]
        write_to_inbox(tmp_path / "inbox", make_arrow_table(schemas.PAYLOADS, rows))

    def start_query():
        payloads_df = stream_payloads(spark, str(tmp_path / "inbox"), "parquet")
        return start_ingest_loop(spark, warehouse.root, payloads_df, interval_s=None)

    def crash_once(_) -> None:
        monkeypatch.undo()
        counts_at_crash.extend(
            [warehouse.raw.read().count(), warehouse.metrics.read().count()]
        )
        raise RuntimeError("crash between raw and the marts")

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    counts_at_crash = []
    # The second payload is intentionally truncated.
    write_payloads(1, body(200, "a"), '{"time": 2')
    write_payloads(2, body(200, "a", "b", callsign="REVISED"), body(100, "a"))
    monkeypatch.setattr(ingest, "refresh_marts", crash_once)
    run_with_restarts(start_query, pause_s=0)
    assert counts_at_crash == [3, 0]
    assert sorted_tuples(warehouse.metrics.read(), "batch_time", "total_aircraft") == [
        (200, 1)
    ]
    assert sorted_tuples(warehouse.staging.read(), "icao24", "callsign") == [
        ("a", "ABC1"),
        ("b", "REVISED"),
    ]

    before_redelivery = sorted_tuples(warehouse.raw.read()), sorted_tuples(
        warehouse.metrics.read()
    )
    write_payloads(3, body(200, "a", "b", callsign="AGAIN"), body(100, "a"))
    start_query().awaitTermination()
    assert (
        sorted_tuples(warehouse.raw.read()),
        sorted_tuples(warehouse.metrics.read()),
    ) == before_redelivery
