"""Tests for the physical plan properties that determine how jobs scale."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from tailwatch import runtime, schemas
from tailwatch.operators.enrichment import enrich_flights
from tailwatch.plans.catalog import discover_jobs
from tailwatch.sources.datasets import read_tables
from tailwatch.warehouse.layers import init_warehouse
from tailwatch.warehouse.marts import read_latest_snapshot
from tests.builders import make_df, history, make_report

# Run serially: plans are captured from stdout, which is shared by all threads.
pytestmark = pytest.mark.alone


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_flights", 0),
        ("batch_quality", 1),
        ("fill_missing_fields", 1),
        ("resample_tracks", 1),
        ("sensor_spikes", 1),
        ("winds_aloft", 2),
        ("activity_metrics", 2),
        ("value_drift", 2),
        ("holding_patterns", 2),
        ("flight_legs", 2),
        ("frozen_positions", 2),
        ("hub_traffic_hourly", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_dir, name, shuffles
):
    plan = get_query_plan(discover_jobs()[name](spark, sample_dir))
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (1, shuffles)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(discover_jobs()["frozen_positions"](spark, sample_dir))
    assert (
        "ReadSchema: struct<batch_time:bigint,icao24:string,time_position:bigint>"
        in plan
    )


def test_enrichment_shuffles_only_the_airline_lookup(spark, sample_dir):
    plan = get_query_plan(
        enrich_flights(
            *read_tables(spark, sample_dir, "state_vectors", "airports", "airlines")
        )
    )
    assert re.findall(r"hashpartitioning\((\w+)#", plan) == ["icao"]
    assert count(plan, "BroadcastHashJoin") == 3 and "explode" not in plan


def test_payload_body_is_parsed_once(spark, sample_dir):
    assert (
        get_query_plan(discover_jobs()["parse_states"](spark, sample_dir)).count(
            "from_json("
        )
        == 1
    )


def test_read_latest_snapshot_prunes_partitions_and_pushes_down_filter(spark, tmp_path):
    raw_table = init_warehouse(spark, tmp_path).raw
    raw_table.append(history(spark, make_report(1, "a"), make_report(86400, "a")))
    latest_df = read_latest_snapshot(raw_table)
    assert all("1970-01-02" in path for path in latest_df.inputFiles())
    assert "EqualTo(batch_time,86400)" in get_query_plan(latest_df)


@pytest.mark.parametrize(
    ("name", "days"),
    [
        ("latest_snapshot", 1),
        ("top_countries", 1),
        ("active_alerts", 1),
        ("recent_batches", 2),
    ],
)
def test_latest_snapshot_jobs_prune_warehouse_date_partitions(
    spark, tmp_path, name, days
):
    warehouse = init_warehouse(spark, tmp_path)
    warehouse.airports.append(
        make_df(
            spark,
            schemas.AIRPORTS,
            [{"iata": "HUB", "latitude": 1.0, "longitude": 1.0}],
        )
    )
    rows = [
        make_report(day * 86400 + second, "a", squawk="7700")
        for day in range(4)
        for second in range(12)
    ]
    warehouse.raw.append(history(spark, *rows))
    scanned_dates = set(
        re.findall(
            r"snapshot_date=([\d-]+)",
            " ".join(discover_jobs()[name](spark, str(tmp_path)).inputFiles()),
        )
    )
    assert scanned_dates == set(["1970-01-04", "1970-01-03"][:days])


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
