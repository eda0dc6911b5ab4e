"""End-to-end CLI tests, from ingesting API response files to generating reports."""

from collections.abc import Callable

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tailwatch import cli, schemas
from tailwatch.plans.catalog import discover_jobs
from tailwatch.warehouse.layers import Warehouse
from tests.builders import make_arrow_table, body, history, make_report, sorted_tuples


@pytest.fixture
def run(spark, monkeypatch, capsys) -> Callable[..., tuple[int, str]]:
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: (cli.main(list(map(str, args))), capsys.readouterr().out)


@pytest.fixture
def seeds(tmp_path):
    seeds_dir = tmp_path / "seeds"
    seeds_dir.mkdir()
    (seeds_dir / "airports.csv").write_text(
        "iata,name,country,latitude,longitude\nHUB,Central,Aland,10,21\n"
    )
    (seeds_dir / "airlines.csv").write_text("icao,name\nABC,Alpha Air\n")
    return seeds_dir


def test_ingest_report_and_analyse(spark, run, seeds, tmp_path):
    payload_dir, warehouse_dir, output_dir = (
        tmp_path / name for name in ("inbox", "warehouse", "output")
    )
    payload_dir.mkdir()
    (payload_dir / "1.json").write_text(body(1000, "a", "b"))

    assert run("once", warehouse_dir, "--payloads", payload_dir, "--seeds", seeds) == (
        0,
        "2 rows offered\n",
    )
    assert run("once", warehouse_dir, "--payloads", payload_dir) == (
        0,
        "0 rows offered\n",
    )
    (payload_dir / "2.json").write_text(body(1300, "a"))
    # Simulate a malformed response with a synthetic HTML error page.
    (payload_dir / "3.json").write_text("<p>busy</p>")
    assert run("loop", warehouse_dir, "--payloads", payload_dir, "--until-idle")[0] == 0
    assert (
        Warehouse.open(spark, warehouse_dir)
        .quarantine.read()
        .first()
        .file.endswith("/inbox/3.json")
    )
    assert (
        "3 rows offered" in run("refresh", warehouse_dir, "--payloads", payload_dir)[1]
    )
    assert "Alpha Air" in run("overview", warehouse_dir)[1]
    assert "Steep climb" in run("anomalies", warehouse_dir, "--climb", 1000)[1]
    assert run("quality", warehouse_dir, "--as-of", 1400, "--min-cov", 0)[0] == 0
    exit_code, stdout = run("quality", warehouse_dir, "--as-of", 1400, "--last-days", 1)
    assert exit_code == 1 and "altitude coverage 0.0% (< 90%)" in stdout
    assert run("compact", warehouse_dir)[0] == 0

    run("run", "snapshot_turnover", warehouse_dir, "--output", output_dir)
    turnover = pd.read_parquet(output_dir / "snapshot_turnover").sort_values(
        "batch_time"
    )
    assert turnover[["aircraft", "vanished"]].values.tolist() == [[2, 0], [1, 1]]


def test_import_history_backfill_and_check(spark, run, seeds, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    history_path = tmp_path / "old.parquet"
    pq.write_table(
        make_arrow_table(
            schemas.HISTORY,
            [make_report(1, "a", callsign="ABC1"), make_report(86400, "a")],
        ),
        history_path,
    )
    assert (
        run("init", warehouse_dir, "--seeds", seeds, "--history", history_path)[0] == 0
    )
    assert run("backfill", warehouse_dir, "--days", "1970-01-01")[0] == 0
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert sorted_tuples(warehouse.enriched.read()) == [
        (1, "a", "Alpha Air", None, "HUB", 110)
    ]
    (seeds / "airlines.csv").write_text("icao,name\nABC,Beta Air\n")
    assert "Beta Air" in run("restate", warehouse_dir, "--seeds", seeds)[1]
    assert "Beta Air" in run("rewind", warehouse_dir, "--as-of", 5)[1]

    assert run("check", warehouse_dir)[0] == 0
    warehouse.raw.append(history(spark, make_report(1, "a")))
    assert run("check", warehouse_dir)[0] == 1


def test_live_table_resumes_from_checkpoint(run, tmp_path):
    reports_dir = tmp_path / "state_vectors.parquet"
    reports_dir.mkdir()
    for ts in (0, 300):
        pq.write_table(
            make_arrow_table(schemas.HISTORY, [make_report(ts, "a")]),
            reports_dir / f"{ts}.parquet",
        )
        run(
            "follow",
            "contact_sessions",
            tmp_path,
            tmp_path / "live",
            "--until-idle",
            "--output",
            tmp_path / str(ts),
        )
    sessions = pd.read_parquet(tmp_path / "300" / "contact_sessions")
    assert sessions[["start_time", "end_time", "reports"]].values.tolist() == [
        [0, 300, 2]
    ]


def test_jobs_are_listed_and_described(run):
    assert [line.partition(":")[0] for line in run("jobs")[1].splitlines()] == list(
        discover_jobs()
    )
    assert "One row per aircraft" in run("jobs", "flights_current")[1]
