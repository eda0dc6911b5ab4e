"""Test warehouse guarantees: first-write-wins deduplication, write-once metrics, and lossless crash recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tailwatch import schemas
from tailwatch.operators.loads import find_rows_to_insert
from tailwatch.plans import warehouse as jobs
from tailwatch.warehouse import compaction, ingest, loading
from tailwatch.warehouse.hindsight import flights_as_of
from tailwatch.warehouse.ingest import (
    ImportRefused,
    import_external_tables,
    backfill,
    import_export,
    refresh,
)
from tailwatch.warehouse.integrity import check_warehouse
from tailwatch.warehouse.layers import Warehouse, init_warehouse
from tailwatch.warehouse.loading import append_states, land_staged
from tailwatch.warehouse.locations import Location, Owned
from tailwatch.warehouse.lock import exclusive
from tailwatch.warehouse.marts import backfill_enrichment
from tailwatch.warehouse.restating import restate
from tailwatch.warehouse.tables import PartitionedTable, Table, partition_by_day
from tests.builders import (
    body,
    make_df,
    history,
    payloads,
    make_report,
    staged,
    sorted_tuples,
)
from tests.comparison import run_sql

DAY = 86400
HUB = {"iata": "HUB", "latitude": 10.0, "longitude": 21.0}


def make_warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse seeded with one hub airport."""
    warehouse = init_warehouse(spark, tmp_path / "warehouse")
    warehouse.airports.append(make_df(spark, schemas.AIRPORTS, [HUB]))
    return warehouse


def make_staged_df(spark, *loads: list[dict]):
    return make_df(spark, schemas.STAGED, [row for load in loads for row in load])


def data_files(table: Table) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.folder.path).rglob("*.parquet")
    }


def test_append_keeps_first_write_and_returns_input_row_count(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    duplicates = make_report(1, "a", callsign="FIRST"), make_report(
        1, "a", callsign="SECOND", squawk="1200"
    )
    first = staged(1, *duplicates, make_report(1, "A"))
    second = staged(2, make_report(1, "a", callsign="THIRD"), make_report(DAY, "a"))
    assert append_states(warehouse.raw, make_staged_df(spark, first[::-1])) == 3
    files_before = data_files(warehouse.raw)
    assert append_states(warehouse.raw, make_staged_df(spark, second)) == 2

    expected = [(1, "A", None, None), (1, "a", "FIRST", None), (DAY, "a", None, None)]
    assert (
        sorted_tuples(
            warehouse.raw.read(), "batch_time", "icao24", "callsign", "squawk"
        )
        == expected
    )
    assert (
        warehouse.raw.read().where("ingested_at > now() - INTERVAL 1 HOUR").count() == 3
    )
    assert files_before.items() <= data_files(warehouse.raw).items()


def test_append_deduplicates_by_day_above_max_listed_snapshots(
    spark, tmp_path, monkeypatch
):
    warehouse = make_warehouse(spark, tmp_path)
    monkeypatch.setattr(loading, "MAX_LISTED_SNAPSHOTS", 2)
    append_states(warehouse.raw, make_staged_df(spark, staged(1, make_report(2, "a"))))
    assert (
        append_states(
            warehouse.raw,
            make_staged_df(
                spark,
                staged(
                    2, *(make_report(batch_time, "a") for batch_time in (1, 2, 3, DAY))
                ),
            ),
        )
        == 4
    )
    assert sorted_tuples(warehouse.raw.read(), "batch_time", "load_id") == [
        (1, 2),
        (2, 1),
        (3, 2),
        (DAY, 2),
    ]


def test_import_of_unsorted_history_writes_one_file_per_day(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    unsorted_df = history(
        spark, *(make_report(day * DAY, str(n)) for n in range(16) for day in range(10))
    ).repartition(4)
    loading.import_history(warehouse.raw, unsorted_df, order=None)
    assert (warehouse.raw.read().count(), len(data_files(warehouse.raw))) == (160, 10)


def test_import_file_layout_is_not_determined_by_leading_rows(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    sorted_df = history(
        spark, *(make_report(0, f"first{n}") for n in range(1500))
    ).coalesce(1)
    unsorted_df = history(
        spark, *(make_report(day * DAY, str(n)) for n in range(16) for day in range(10))
    ).repartition(4)
    loading.import_history(warehouse.raw, sorted_df.union(unsorted_df), order=None)
    assert len(data_files(warehouse.raw)) == 10


def test_import_deduplicates_keys_and_drops_rows_without_position(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    later_report = make_report(
        1, "a", callsign="AFTER", ingested_at=make_report(9, "a")["ingested_at"]
    )
    import_external_tables(
        warehouse,
        history(
            spark,
            later_report,
            make_report(1, "a", callsign="FIRST"),
            make_report(1, "b", latitude=None),
        ),
    )
    assert sorted_tuples(warehouse.raw.read(), "icao24", "callsign") == [("a", "FIRST")]
    assert sorted_tuples(warehouse.metrics.read(), "batch_time", "total_aircraft") == [
        (1, 1)
    ]


def test_failed_import_writes_no_metrics(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    with pytest.raises(Exception, match="must not be null"):
        import_external_tables(
            warehouse, history(spark, make_report(1, "a"), make_report(1, None))
        )
    assert warehouse.raw.is_empty() and warehouse.metrics.is_empty()
    import_external_tables(warehouse, history(spark, make_report(1, "a")))
    assert sorted_tuples(warehouse.metrics.read(), "batch_time", "total_aircraft") == [
        (1, 1)
    ]


def test_import_export_is_atomic_and_idempotent(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    tables = warehouse.declared_schemas()
    rows = [
        make_report(2, "a"),
        make_report(1, "a"),
        make_report(3, None, latitude=None),
    ]
    files_before = list(map(data_files, tables))
    with pytest.raises(ImportRefused, match="1 positioned row"):
        import_export(warehouse, history(spark, *rows, make_report(None, "b")))
    assert list(map(data_files, tables)) == files_before

    import_export(warehouse, history(spark, *rows))
    files_after_import = list(map(data_files, tables))
    import_export(warehouse, history(spark, *rows))
    assert list(map(data_files, tables)) == files_after_import
    assert sorted_tuples(warehouse.metrics.read(), "batch_time") == [(1,), (2,)]
    assert sorted_tuples(warehouse.current.read(), "batch_time") == [(2,)]


def test_restate_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    rows = (
        make_report(1, "a", callsign="ABC1"),
        make_report(1, "b"),
        make_report(DAY, "a"),
        make_report(2 * DAY, "a", longitude=30.0),
    )
    import_export(warehouse, history(spark, *rows))
    backfill(warehouse)
    # The last two versions of the airports file are intentionally malformed and empty, respectively.
    airport_versions = [
        "h\nOLD,,,0,0",
        "h\nHUB,Renamed,,10,21\nNEW,,,10,30",
        "h\nBAD,,,north,0",
        "h",
    ]
    lookup_files = [
        {"file_id": n, "file_name": "airports.csv", "content": text}
        for n, text in enumerate(airport_versions)
    ]
    lookup_files.append(
        {"file_id": 9, "file_name": "airlines.csv", "content": "h\nABC,A"}
    )
    lookup_files = make_df(spark, schemas.LOOKUP_FILES, lookup_files)
    files_before = data_files(warehouse.raw), data_files(warehouse.metrics)

    expected = [
        (1, "a", None, "A", "HUB", "HUB", 110, 110),
        (2 * DAY, "a", None, None, "HUB", "NEW", 986, 0),
    ]
    assert sorted_tuples(restate(warehouse, lookup_files)) == expected
    assert warehouse.enriched.current_versions() == {
        "1970-01-01": 1,
        "1970-01-02": 0,
        "1970-01-03": 1,
    }
    assert sorted_tuples(warehouse.current.read(), "nearest_airport") == [("NEW",)]
    assert (data_files(warehouse.raw), data_files(warehouse.metrics)) == files_before
    files_after_restate = list(map(data_files, warehouse.declared_schemas()))
    assert (
        sorted_tuples(restate(warehouse, lookup_files)) == []
        and list(map(data_files, warehouse.declared_schemas())) == files_after_restate
    )

    no_coordinates_df = make_df(
        spark,
        schemas.LOOKUP_FILES,
        [{"file_id": 1, "file_name": "airports.csv", "content": "h\nX,,,,"}],
    )
    assert sorted_tuples(restate(warehouse, no_coordinates_df))[0] == (
        1,
        "a",
        "A",
        None,
        "HUB",
        None,
        110,
        None,
    )
    assert warehouse.enriched.is_empty()


def test_as_of_query_excludes_rows_ingested_later(spark, tmp_path):
    def make_ingested_report(batch_time: int, icao24: str, ingested_at: float) -> dict:
        return make_report(
            batch_time,
            icao24,
            ingested_at=datetime.fromtimestamp(ingested_at, timezone.utc),
        )

    warehouse = make_warehouse(spark, tmp_path)
    late_ingest_time = 5 * DAY
    rows = [make_ingested_report(day * DAY, "a", day * DAY + 10) for day in range(5)]
    rows += [
        make_ingested_report(4 * DAY, "b", 4 * DAY + 20.000001),
        make_ingested_report(3 * DAY + 300, "late", late_ingest_time),
    ]
    warehouse.raw.append(history(spark, *rows))

    def query_as_of(*timestamps: int):
        return flights_as_of(
            warehouse,
            spark.createDataFrame(
                [(timestamp,) for timestamp in timestamps], "as_of long"
            ),
        )

    assert sorted_tuples(
        query_as_of(9, 10, 10, 4 * DAY + 20, late_ingest_time),
        "as_of",
        "icao24",
        "age_s",
    ) == [
        (10, "a", 10),
        (4 * DAY + 20, "a", 20),
        (late_ingest_time, "a", DAY),
        (late_ingest_time, "b", DAY),
    ]
    current_df = flights_as_of(warehouse)
    assert sorted_tuples(current_df, "icao24", "batch_time") == [
        ("a", 4 * DAY),
        ("b", 4 * DAY),
    ]
    assert all(
        "1970-01-05" in path
        for path in current_df.inputFiles()
        if "state_vectors" in path
    )


def test_refresh_recovers_metrics_after_ingest_loop_crash(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    loading.land_parsed(
        warehouse, loading.parse_for_landing(payloads(spark, body(100, "a"), run_id=40))
    )
    refresh(
        warehouse,
        staged=make_staged_df(
            spark, staged(1, make_report(200, "a"), make_report(100, "b"))
        ),
    )
    assert sorted_tuples(warehouse.metrics.read(), "batch_time", "total_aircraft") == [
        (100, 1),
        (200, 1),
    ]


def test_refresh_recovers_from_partial_metrics_commit(spark, tmp_path, monkeypatch):
    warehouse = make_warehouse(spark, tmp_path)
    move_to = Owned.move_to

    def fail_on_second_day(source: Owned, target: Location) -> Owned:
        if "activity_metrics/snapshot_date=1970-01-02" in target.path:
            raise OSError("stopped")
        return move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Owned, "move_to", fail_on_second_day)
        refresh(
            warehouse,
            staged=make_staged_df(
                spark, staged(1, *(make_report(day * DAY, "a") for day in range(3)))
            ),
        )
    assert sorted_tuples(warehouse.metrics.read(), "batch_time") == [(0,)]
    refresh(warehouse)
    assert sorted_tuples(warehouse.metrics.read(), "batch_time") == [
        (0,),
        (DAY,),
        (2 * DAY,),
    ]


def test_backlog_is_batched_by_whole_runs_and_parsed_outside_lock(
    spark, tmp_path, monkeypatch
):
    runs = {
        1: [body(200, "a"), body(200, "b")],
        2: [body(100, "a")],
        3: [body(200, "c")],
        4: [body(300, "a")],
    }
    bodies = [(run_id, text) for run_id, texts in runs.items() for text in texts]
    rows = [
        {"payload_id": n, "run_id": run_id, "body": text}
        for n, (run_id, text) in enumerate(bodies)
    ]
    warehouse = make_warehouse(spark, tmp_path)
    batch_run_ids = []

    def parse_spy(batch_df):
        assert not Location(spark, f"{warehouse.root}/_writer").names()
        batch_run_ids.append(
            [run_id for (run_id,) in sorted_tuples(batch_df, "run_id")]
        )
        return loading.parse_for_landing(batch_df)

    monkeypatch.setattr(ingest, "GROUP_BYTES", 2 * len(body(200, "a")))
    monkeypatch.setattr(ingest, "parse_for_landing", parse_spy)
    assert (
        refresh(warehouse, payloads=make_df(spark, schemas.PAYLOADS, rows[::-1])) == 5
    )
    assert batch_run_ids == [[1, 1], [2, 3], [4]]
    assert sorted_tuples(warehouse.metrics.read(), "batch_time", "total_aircraft") == [
        (200, 2),
        (300, 1),
    ]


def test_find_rows_to_insert_returns_new_keys_from_valid_loads(spark):
    existing_df = history(spark, make_report(200, "a"), make_report(7, "z"))
    expected = [(100, "a"), (200, "b"), (300, "a"), (DAY, "c"), (DAY, "d")]
    assert (
        sorted_tuples(
            find_rows_to_insert(make_staged_df(spark, *STAGED_LOADS), existing_df),
            "batch_time",
            "icao24",
        )
        == expected
    )


@pytest.mark.parametrize("keyless", [make_report(None, "b"), make_report(1, None)])
def test_null_key_fails_load_before_writing(spark, tmp_path, keyless):
    warehouse = make_warehouse(spark, tmp_path)
    with pytest.raises(PySparkException, match="must not be null"):
        append_states(
            warehouse.raw,
            make_staged_df(spark, staged(1, make_report(1, "a"), keyless)),
        )
    assert append_states(warehouse.raw, make_staged_df(spark)) == 0
    assert not data_files(warehouse.raw)


STAGED_LOADS = [
    staged(1, make_report(200, "a"), make_report(200, None, latitude=None)),
    staged(2, make_report(100, "a"), make_report(200, "b")),
    staged(3, make_report(900, "a"), make_report(900, None)),
    staged(4, make_report(300, "a"), make_report(DAY, "c")),
    staged(5, make_report(DAY, "d")),
]


@pytest.mark.parametrize("way", ["one by one", "together", "after a crash"])
def test_marts_are_independent_of_load_batching(spark, tmp_path, way):
    warehouse = make_warehouse(spark, tmp_path)
    if way == "after a crash":
        land_staged(warehouse, make_staged_df(spark, *STAGED_LOADS[:4]))
    for batch in (
        [[load] for load in STAGED_LOADS] if way == "one by one" else [STAGED_LOADS]
    ):
        refresh(warehouse, staged=make_staged_df(spark, *batch))

    assert warehouse.raw.read().count() == 6
    assert sorted_tuples(warehouse.metrics.read(), "batch_time", "total_aircraft") == [
        (200, 1),
        (300, 1),
        (DAY, 1),
    ]
    assert (
        sorted_tuples(warehouse.current.read(), "icao24")
        == sorted_tuples(warehouse.staging.read(), "icao24")
        == [("c",), ("d",)]
    )
    assert sorted_tuples(warehouse.rejected_loads.read()) == [(3, 2, 1)]


def test_invalid_payloads_are_quarantined_once_without_failing_refresh(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    # The second and third responses are corrupted on purpose.
    payloads_df = payloads(
        spark,
        body(5, "a", "b"),
        "<p>busy</p>",
        body(6, "c", " "),
        body(5, "a", callsign="LATER"),
    )
    assert refresh(warehouse, payloads=payloads_df) == 3
    tables = warehouse.declared_schemas()
    files_before = list(map(data_files, tables))
    assert refresh(warehouse, payloads=payloads_df) == 3

    assert list(map(data_files, tables)) == files_before
    assert sorted_tuples(warehouse.current.read(), "icao24", "callsign") == [
        ("a", "ABC1"),
        ("b", "ABC1"),
    ]
    expected_quarantined = [
        ("malformed", "<p>busy</p>"),
        ("null_key", body(6, "c", " ")),
    ]
    assert (
        sorted_tuples(warehouse.quarantine.read(), "status", "body")
        == expected_quarantined
    )


def test_every_rejected_load_is_logged_and_recorded(spark, tmp_path, caplog):
    warehouse = make_warehouse(spark, tmp_path)
    with caplog.at_level("INFO", "tailwatch"):
        land_staged(
            warehouse,
            make_staged_df(
                spark, *(staged(load_id, make_report(1, None)) for load_id in range(12))
            ),
        )
    warnings = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert sorted(warnings) == sorted(
        f"load {load_id} is rejected for 1 null key(s)" for load_id in range(12)
    )
    assert set(caplog.messages) - set(warnings) == {
        f"0 rows offered to {warehouse.raw.folder.path}"
    }
    assert warehouse.rejected_loads.read().count() == 12


def test_out_of_range_timestamps_are_stored(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    refresh(
        warehouse,
        payloads=payloads(
            spark, body(-(2**63), "a"), body(0, "b"), body(2**63 - 1, "c")
        ),
    )
    assert warehouse.raw.read().count() == warehouse.metrics.read().count() == 3
    assert sorted_tuples(warehouse.current.read(), "icao24") == [("c",)]


def test_tables_can_be_queried_in_sql(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    warehouse.register_views()
    codes_df = spark.sql(
        "SELECT iata FROM seed_airports UNION ALL SELECT icao24 FROM marts_flights_current"
    )
    assert sorted_tuples(codes_df) == [("HUB",)]


def test_open_raises_for_uninitialized_warehouse(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, tmp_path)
    assert not os.listdir(tmp_path)


def test_legacy_schema_is_upgraded_without_rewriting_data(spark, tmp_path):
    legacy = Warehouse(spark, tmp_path)
    legacy.raw.replace(make_df(spark, schemas.LEGACY_HISTORY, [make_report(1, "a")]))
    legacy.metrics.replace(
        make_df(spark, StructType(schemas.METRICS.fields[:-1]), [{"batch_time": 1}])
    )
    files_before = data_files(legacy.raw)

    init_warehouse(spark, tmp_path)
    upgraded = init_warehouse(spark, tmp_path)
    assert (upgraded.raw.schema, upgraded.metrics.schema) == (
        schemas.RAW,
        schemas.METRICS,
    )
    assert data_files(upgraded.raw) == files_before

    refresh(
        upgraded,
        staged=make_staged_df(
            spark,
            staged(
                1,
                make_report(1, "a", squawk="7700"),
                make_report(2, "a", squawk="7700"),
            ),
        ),
    )
    assert sorted_tuples(upgraded.raw.read(), "batch_time", "squawk") == [
        (1, None),
        (2, "7700"),
    ]
    assert sorted_tuples(upgraded.metrics.read(), "batch_time", "emergencies") == [
        (1, None),
        (2, 1),
    ]
    with pytest.raises(TypeError):
        upgraded.raw.evolve_schema(schemas.columns(squawk=schemas.LONG))


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Table(spark, tmp_path / "notes").replace(spark.range(1))
    assert (tmp_path / "notes" / "keep.txt").read_text() == "mine"


def test_replace_is_atomic_and_isolated_from_existing_readers(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    table.replace(spark.range(1))
    original_df = table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(3).where("assert_true(id < 2, 'stopped') IS NULL"))
    assert (original_df.count(), table.read().count()) == (1, 2)


def test_table_instance_deletes_only_versions_it_wrote(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(1))
    table = Table(spark, tmp_path)
    for _ in range(4):
        table.replace(spark.range(2))
    assert table.retired() == [f"{tmp_path}/version={version}" for version in (0, 3)]


def test_single_day_backfill_leaves_other_partitions_unchanged(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    warehouse.raw.append(history(spark, make_report(1, "a"), make_report(DAY, "a")))
    backfill(warehouse)
    warehouse.raw.append(history(spark, make_report(2, "a"), make_report(DAY + 1, "a")))
    backfill(warehouse, ["1970-01-02"])
    assert sorted_tuples(warehouse.enriched.read(), "batch_time") == [
        (1,),
        (DAY,),
        (DAY + 1,),
    ]


def test_integrity_check_detects_violations_from_direct_writes(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)

    def get_violations() -> dict[str, int]:
        return dict(
            sorted_tuples(
                check_warehouse(warehouse).where("violations > 0"),
                "invariant",
                "violations",
            )
        )

    assert get_violations() == {}
    refresh(warehouse, staged=make_staged_df(spark, *STAGED_LOADS))
    assert get_violations() == {}

    warehouse.raw.append(
        history(
            spark,
            make_report(100, "a"),
            make_report(100, None),
            make_report(2 * DAY, "e", latitude=None),
        )
    )
    warehouse.metrics.append(
        make_df(spark, schemas.METRICS, [{"batch_time": 200, "total_aircraft": 9}])
    )
    assert get_violations() == {
        "raw keys are complete": 1,
        "raw keys are unique": 1,
        "raw rows are positioned": 1,
        "metrics rows are unique": 1,
        "metrics count only stored aircraft": 1,
        "on-time snapshots have metrics": 2,
        "metrics reach the newest snapshot": 1,
        "staging is the newest snapshot": 3,
        "current flights are the newest snapshot": 3,
    }


def test_integrity_check_passes_on_edge_case_data(spark, awkward_dir):
    results = jobs.check_warehouse(spark, awkward_dir).toPandas().set_index("invariant")
    assert not results.violations.any()
    assert results.checked["raw keys are unique"] == len(
        run_sql(jobs.LOAD_STATES_SQL, awkward_dir)
    )


def test_backfill_rerun_overwrites_previous_rows(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    enriched = PartitionedTable(
        spark, tmp_path / "enriched", partition_by_day("batch_time")
    )
    for rows in ([make_report(1, "a"), make_report(DAY, "b")], [make_report(1, "a")]):
        backfill_enrichment(
            enriched,
            history(spark, *rows),
            warehouse.airports.read(),
            warehouse.airlines.read(),
        )
    assert sorted_tuples(enriched.read()) == [(1, "a", None, None, "HUB", 110)]


def make_fragmented_warehouse(spark, tmp_path) -> Warehouse:
    warehouse = make_warehouse(spark, tmp_path)
    rows = [
        make_report(day * DAY + second, "a", callsign="")
        for day in (0, 1)
        for second in range(12)
    ]
    warehouse.raw.append(history(spark, *rows).repartition(8))
    return warehouse


def test_compaction_preserves_rows_and_later_loads_still_deduplicate(spark, tmp_path):
    warehouse = make_fragmented_warehouse(spark, tmp_path)
    rows_before = sorted_tuples(warehouse.raw.read())
    files_before = data_files(warehouse.raw)
    assert compaction.compact_warehouse(warehouse) == ["1970-01-01", "1970-01-02"]
    assert compaction.compact_warehouse(warehouse) == []
    assert sorted_tuples(warehouse.raw.read()) == rows_before
    assert len(warehouse.raw.read().inputFiles()) == 2
    assert set(warehouse.raw.retired()) == {str(path.parent) for path in files_before}

    append_states(
        warehouse.raw,
        make_staged_df(spark, staged(1, make_report(0, "a"), make_report(0, "late"))),
    )
    assert warehouse.raw.read().count() == len(rows_before) + 1


def test_files_at_one_fifteenth_of_target_size_are_compacted_once(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    warehouse.raw.append(
        history(
            spark, *(make_report(second, "a") for second in range(300))
        ).repartition(30)
    )
    target_bytes = (
        15 * sum(path.stat().st_size for path in data_files(warehouse.raw)) // 30
    )
    assert compaction.compact_warehouse(warehouse, target_bytes) == ["1970-01-01"]
    assert compaction.compact_warehouse(warehouse, target_bytes) == []
    assert (
        warehouse.raw.read().count() == 300
        and len(warehouse.raw.read().inputFiles()) < 20
    )


def test_interrupted_compaction_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    warehouse = make_fragmented_warehouse(spark, tmp_path)
    rows_before = sorted_tuples(warehouse.raw.read())
    move_to = Owned.move_to

    def fail_on_second_day(source: Owned, target: Location) -> Owned:
        if "1970-01-02" in target.path:
            raise OSError("stopped")
        return move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Owned, "move_to", fail_on_second_day)
        compaction.compact_warehouse(warehouse)
    assert sorted_tuples(warehouse.raw.read()) == rows_before
    assert compaction.compact_warehouse(warehouse) == ["1970-01-02"]
    assert sorted_tuples(warehouse.raw.read()) == rows_before


def test_compaction_keeps_current_versions_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    warehouse = make_fragmented_warehouse(spark, tmp_path)
    publish = warehouse.raw.publish
    monkeypatch.setattr(
        warehouse.raw,
        "publish",
        lambda df, *args: publish(df.where("batch_time != 3"), *args),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_warehouse(warehouse)
    assert warehouse.raw.retired() == []
    assert warehouse.raw.read().count() == 24


def test_concurrent_refreshes_write_no_duplicate_keys(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)

    def run_refresh(load_id: int) -> None:
        rows = staged(load_id, make_report(1, "shared"), make_report(1, str(load_id)))
        refresh(
            Warehouse.open(spark, warehouse.root), staged=make_staged_df(spark, rows)
        )

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(run_refresh, [1, 2]))
    for table in (warehouse.raw, warehouse.current):
        assert sorted_tuples(table.read(), "icao24") == [("1",), ("2",), ("shared",)]
    assert warehouse.metrics.read().count() == 1


@pytest.mark.alone
def test_lock_stays_exclusive_when_held_longer_than_lease(spark, tmp_path):
    holders = []

    def hold_lock(seconds: float) -> int:
        with exclusive(Location(spark, tmp_path), lease_s=1.0):
            holders.append(seconds)
            time.sleep(seconds)
            holder_count = len(holders)
            holders.pop()
            return holder_count

    with ThreadPoolExecutor(6) as pool:
        assert set(pool.map(hold_lock, [1.8] + [0.01] * 20)) == {1}
    assert not os.listdir(tmp_path)


@pytest.mark.alone
def test_stale_lock_is_superseded_but_not_deleted(spark, tmp_path):
    (tmp_path / "1").touch()
    start_time = time.time()
    with exclusive(Location(spark, tmp_path), lease_s=0.5):
        assert time.time() - start_time > 0.4
    assert os.listdir(tmp_path) == ["1"]
