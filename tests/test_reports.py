"""Tests for the overview, quality and anomaly report metrics, using hand-written snapshots."""

import time

import pytest

from tailwatch import schemas
from tailwatch.functions.rules import Thresholds
from tailwatch.operators import anomalies, metrics, overview, quality
from tailwatch.operators.enrichment import flights_current
from tailwatch.operators.staging import stage_flights
from tailwatch.warehouse import reports
from tailwatch.warehouse.layers import init_warehouse
from tests.builders import make_df, history, make_report, sorted_tuples

HUB = {"iata": "HUB", "latitude": 10.0, "longitude": 21.0}


def current(spark, *rows, airports=(HUB,)):
    airlines_df = make_df(
        spark,
        schemas.AIRLINES,
        [{"icao": "ABC", "name": name} for name in ("Beta", "Alpha", None)],
    )
    return flights_current(
        history(spark, *rows), make_df(spark, schemas.AIRPORTS, airports), airlines_df
    )


def test_current_flights_include_only_latest_snapshot(spark):
    flights_df = current(
        spark,
        make_report(1, "gone"),
        make_report(2, "a", callsign="abc1"),
        make_report(2, "b", callsign="AB"),
    )
    assert sorted_tuples(flights_df, "icao24", "airline", "nearest_airport_km") == [
        ("a", "Alpha", 110),
        ("b", None, 110),
    ]


def test_current_flights_are_empty_when_no_airport_has_coordinates(spark):
    assert current(
        spark, make_report(1, "a"), airports=[{**HUB, "longitude": None}]
    ).isEmpty()


def test_alert_messages_fall_back_to_icao24_and_country(spark):
    flights_df = current(
        spark,
        make_report(1, "a", squawk="7500", callsign="ABC1"),
        make_report(1, "b", squawk="7600", callsign="", origin_country="Aland"),
        make_report(1, "c", squawk="7700", origin_country=""),
        make_report(1, "d", squawk="7700 "),
    )
    assert sorted_tuples(overview.active_alerts(flights_df), "message") == [
        ("General emergency (7700) — c (unknown), nearest hub HUB ~110 km",),
        ("Hijack (7500) — ABC1 (Alpha), nearest hub HUB ~110 km",),
        ("Radio failure (7600) — b (Aland), nearest hub HUB ~110 km",),
    ]


def test_rankings_include_unmatched_airlines_and_exclude_unknown_countries(spark):
    flights_df = current(
        spark,
        make_report(1, "a"),
        make_report(1, "b"),
        make_report(1, "c", callsign="ABC1", origin_country="Aland"),
    )
    assert sorted_tuples(overview.get_top_airlines(flights_df)) == [
        (1, "Other / GA", 2),
        (2, "Alpha", 1),
    ]
    assert sorted_tuples(overview.get_top_airlines(flights_df, k=1)) == [
        (1, "Other / GA", 2)
    ]
    assert sorted_tuples(overview.top_countries(flights_df)) == [(1, "Aland", 1)]


def test_metrics_round_mean_half_away_from_zero_and_percentile_half_even(spark):
    altitudes_ft_by_batch = {
        1: [2, 3],
        2: [0, 30],
        3: [0, 10],
        4: [-2, -3],
        5: [None, None, None],
    }
    rows = [
        make_report(
            batch_time,
            str(n),
            baro_altitude=altitude_ft and altitude_ft * 0.3048,
            on_ground=[True, False, None][n],
        )
        for batch_time, altitudes_ft in altitudes_ft_by_batch.items()
        for n, altitude_ft in enumerate(altitudes_ft)
    ]
    metrics_df = metrics.activity_metrics(stage_flights(history(spark, *rows)))
    expected = [(1, 3, 3), (2, 15, 28), (3, 5, 10), (4, -3, -2), (5, None, None)]
    assert (
        sorted_tuples(metrics_df, "batch_time", "avg_altitude_ft", "p95_altitude_ft")
        == expected
    )
    assert sorted_tuples(metrics.get_latest_kpis(metrics_df)) == [(5, 3, 1, 1, 0, 0, 0)]


def test_anomaly_thresholds_are_inclusive_and_flag_aircraft_once_per_rule(spark):
    flights_df = current(
        spark,
        make_report(
            1,
            "at",
            vertical_rate=15.24,
            velocity=334.2,
            baro_altitude=15240.0,
            on_ground=True,
        ),
        make_report(
            1, "under", vertical_rate=15.23, velocity=334.1, baro_altitude=15239.8
        ),
        make_report(1, "sinking", vertical_rate=-12.7),
        make_report(1, "unknown"),
    )
    assert sorted_tuples(
        anomalies.build_anomaly_report(flights_df), "anomaly", "icao24"
    ) == [
        ("Extreme altitude (≥ 50000 ft)", "at"),
        ("Overspeed (≥ 650 kts)", "at"),
        ("Steep climb (> 3000 fpm)", "at"),
        ("Steep descent (< -2500 fpm)", "sinking"),
    ]
    custom_thresholds = Thresholds(
        descent=2750, climb=2750, overspeed=660, ceiling=51000
    )
    assert (
        sorted_tuples(
            anomalies.build_anomaly_report(flights_df, custom_thresholds), "anomaly"
        )
        == [("Steep climb (> 2750 fpm)",)] * 2
    )
    counts = dict(
        sorted_tuples(anomalies.count_anomalies(flights_df, custom_thresholds))
    )
    assert counts == {
        "Steep descent": 0,
        "Steep climb": 2,
        "Overspeed": 0,
        "Extreme altitude": 0,
    }


def test_batch_quality_measures_field_coverage_and_position_freshness(spark):
    cases = zip("abcd", [70, 69, 102, None], ["", "  ", None, None])
    raw_df = history(
        spark,
        *(
            make_report(
                100, icao24, time_position=position_time, callsign=text, squawk=text
            )
            for icao24, position_time, text in cases
        )
    )
    assert sorted_tuples(
        quality.batch_quality(raw_df), "callsign_cov", "squawk_cov", "fresh_pos_pct"
    ) == [(25.0, 50.0, 50.0)]


@pytest.mark.parametrize(
    ("limits", "healthy", "message"),
    [
        ({"as_of": 1000}, True, ""),
        ({"as_of": 1001}, False, "latest batch is 15m old (> 15m)"),
        (
            {"as_of": 401, "min_cov": 91, "max_age_min": 5},
            False,
            "latest batch is 5m old (> 5m) · altitude coverage 90.0% (< 91%)",
        ),
    ],
)
def test_quality_gate_fails_only_beyond_age_or_coverage_threshold(
    spark, limits, healthy, message
):
    raw_df = history(
        spark,
        make_report(1, "old"),
        *(make_report(100, str(n), baro_altitude=1.0 if n else None) for n in range(10))
    )
    assert sorted_tuples(
        reports.quality_report(raw_df, **limits)["gate"], "healthy", "message"
    ) == [(healthy, message)]


def test_batch_age_uses_current_time_by_default(spark):
    assert (
        60
        <= quality.compute_batch_age(
            history(spark, make_report(int(time.time()) - 60, "a"))
        )
        .first()
        .age_s
        < 360
    )


def test_trends_are_sorted_by_batch_time(spark):
    raw_df = history(
        spark,
        *(
            make_report(batch_time, str(n))
            for batch_time in (3, 1, 2)
            for n in range(batch_time)
        )
    )
    assert [
        row.rows
        for row in quality.get_quality_trend(quality.batch_quality(raw_df)).collect()
    ] == [1, 2, 3]
    assert [
        row.rows
        for row in quality.recent_batches(quality.batch_quality(raw_df), n=2).collect()
    ] == [3, 2]
    trend_df = metrics.get_metrics_trend(
        metrics.activity_metrics(stage_flights(raw_df))
    )
    assert [row.airborne for row in trend_df.collect()] == [1, 2, 3]


def test_empty_warehouse_produces_empty_reports(spark, tmp_path):
    warehouse = init_warehouse(spark, tmp_path)
    report_dfs = [
        *reports.overview_report(warehouse).values(),
        *reports.quality_report(warehouse.raw.read()).values(),
    ]
    report_dfs += [
        reports.anomaly_report(warehouse)["flagged"],
        reports.headline_metrics(warehouse),
    ]
    assert all(df.isEmpty() for df in report_dfs)
