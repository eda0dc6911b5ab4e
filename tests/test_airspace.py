"""Tests for airspace and follow-up jobs, using synthetic tracks with known results."""

import numpy as np
import pytest

from tailwatch import schemas
from tailwatch.operators import airspace, outcomes, plausibility, reception, routes
from tailwatch.operators.staging import stage_flights
from tailwatch.plans import airspace as jobs
from tests.builders import make_df, history, load, make_report, sorted_tuples

HUB = {"iata": "HUB", "latitude": 10.0, "longitude": 20.0}
AIRFIELD = {"ident": "FLD", "latitude": 10.0, "longitude": 20.0}
KNOTS_PER_MPS = 1.94384


def make_track(
    icao24: str, places: list[tuple[float, float]], **overrides: object
) -> list[dict]:
    """Build one report per position, at five-minute intervals."""
    return [
        make_report(300 * n, icao24, latitude=lat, longitude=lon, **overrides)
        for n, (lat, lon) in enumerate(places)
    ]


def test_holding_patterns_exclude_hovering_stale_positions_and_straight_flights(spark):
    def make_flight(
        icao24: str,
        positions: list,
        tracks: list[float],
        velocity: float = 110.0,
        fix_interval_s: int = 300,
    ) -> list[dict]:
        reports = make_track(icao24, positions, velocity=velocity)
        return [
            {**row, "true_track": tracks[n], "time_position": fix_interval_s * n}
            for n, row in enumerate(reports)
        ]

    circling_path = [
        (10.0, 19.0),
        (10.0, 19.3),
        (10.02, 19.3),
        (10.0, 19.32),
        (10.01, 19.3),
        (10.0, 19.6),
    ]
    straight_path = [(10.0, 19.0 + 0.03 * n) for n in range(6)]
    turning = [90.0, 90.0, 200.0, 340.0, 80.0, 90.0]
    straight = [90.0] * 6
    rows = make_flight("jet", circling_path, turning) + make_flight(
        "helicopter", circling_path, turning, velocity=30.0
    )
    rows += make_flight("frozen", [(10.0, 19.0)] * 6, turning) + make_flight(
        "straight", straight_path, straight
    )
    rows += make_flight("lagging", straight_path, turning, fix_interval_s=30)
    result = airspace.holding_patterns(
        history(spark, *rows), make_df(spark, schemas.AIRPORTS, [HUB])
    )
    assert sorted_tuples(result) == [("jet", 600, 1200, 900, 350, None, "HUB", 77)]


def test_route_efficiency_counts_detours_and_ignores_position_jumps(spark):
    rows = make_track("bent", [(0.0, 1.0), (1.0, 2.0), (0.0, 3.0)]) + make_track(
        "jumpy", [(0.0, 1.0), (40.0, 2.0), (0.0, 3.0)]
    )
    rows += make_track("short", [(0.0, 1.0), (0.3, 1.1), (0.0, 1.2)])
    result = airspace.compute_route_efficiency(
        stage_flights(history(spark, *rows)), make_df(spark, schemas.AIRLINES, [])
    )
    assert sorted_tuples(result) == [("Other / GA", 1, 314, 222, 92, 41.4)]


def test_winds_aloft_recovers_known_wind_only_with_enough_varied_tracks(spark):
    def make_cruise_reports(
        icao24: str, latitude: float, tracks: list[float | None]
    ) -> list[dict]:
        speeds = [
            230
            + 30 * np.sin(np.radians(track or 0))
            - 10 * np.cos(np.radians(track or 0))
            for track in tracks
        ]
        level_flight = {
            "latitude": latitude,
            "baro_altitude": 10_000.0,
            "vertical_rate": 0.0,
        }
        return [
            make_report(n, icao24, true_track=track, velocity=speeds[n], **level_flight)
            for n, track in enumerate(tracks)
        ]

    rows = make_cruise_reports("varied", 10.0, [*map(float, range(0, 280, 7)), None])
    rows += make_cruise_reports("airway", 30.0, [90.0, 270.0] * 20)
    rows += make_cruise_reports("few", 50.0, [0.0, 120.0, 240.0])
    assert sorted_tuples(airspace.winds_aloft(history(spark, *rows))) == [
        (1, 2, 30_000, 40, 58, -19, 447, 0, True)
    ]


def test_wind_is_not_significant_for_mixed_fleet_in_still_air(spark):
    """The slower turboprops fly west more often, which biases the fit towards a strong westerly wind."""
    fleet = [(130.0, track) for track in (200.0, 250.0, 290.0, 330.0, 80.0)]
    fleet += [(250.0, track) for track in (20.0, 70.0, 110.0, 160.0, 270.0)]
    level_flight = {"baro_altitude": 7000.0, "vertical_rate": 0.0}
    rows = [
        make_report(ts, str(track), velocity=speed, true_track=track, **level_flight)
        for speed, track in fleet
        for ts in range(50)
    ]
    (wind,) = airspace.winds_aloft(history(spark, *rows)).collect()
    assert wind.eastward_kts > 50 and wind.error_kts > 50 and not wind.significant


def test_winds_aloft_matches_least_squares_fit_on_sample_data(spark, sample_dir):
    raw = load(sample_dir, "state_vectors").assign(
        feet=lambda pdf: (pdf.baro_altitude * 3.28084).round()
    )
    cruise = raw[raw.on_ground.eq(False)].query(
        "18000 <= feet <= 60000 and abs(vertical_rate) * 196.85 < 300.5 and 0 <= true_track <= 360"
        " and 50 <= velocity <= 400 and abs(latitude) <= 90 and abs(longitude) <= 180"
        " and (latitude != 0 or longitude != 0)"
    )
    expected = []
    for cell, rows in cruise.groupby(
        [cruise.latitude // 10, cruise.longitude // 10, cruise.feet // 10_000 * 10_000]
    ):
        angles = np.radians(rows.true_track)
        features = rows.assign(east=np.sin(angles), north=np.cos(angles), one=1.0)
        track_groups = features.groupby(["icao24", rows.true_track // 30])
        design_matrix = track_groups[["east", "north", "one"]].mean().values
        speeds = track_groups.velocity.mean().values
        if (
            len(rows) >= 30
            and len(design_matrix) >= 8
            and np.linalg.det(np.cov(design_matrix[:, :2].T, bias=True)) >= 0.02
        ):
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, speeds)
            std_error = np.sqrt(
                rss
                / (len(design_matrix) - 3)
                * np.linalg.inv(design_matrix.T @ design_matrix)[:2, :2].trace()
            )
            knots = np.round(np.append(coefficients, std_error) * KNOTS_PER_MPS)
            expected.append(
                (*cell, len(rows), *knots, np.hypot(*coefficients[:2]) > 3 * std_error)
            )
    assert expected and sorted_tuples(jobs.winds_aloft(spark, sample_dir)) == expected


def test_squawk_conflicts_require_discrete_code_near_same_hub(spark):
    assignments = [
        ("a", "4711", 10.0),
        ("b", "4711", 11.0),
        ("far", "4711", 20.0),
        ("c", "7000", 10.0),
        ("d", "7000", 10.0),
    ]
    raw = history(
        spark,
        *(
            make_report(1, icao24, squawk=code, latitude=latitude)
            for icao24, code, latitude in assignments
        ),
    )
    result = airspace.find_squawk_conflicts(
        raw, make_df(spark, schemas.AIRPORTS, [HUB])
    )
    assert sorted_tuples(result) == [("HUB", "4711", 1, 1, 1, 2)]


def test_classifies_all_emergency_outcomes(spark):
    rows = [
        make_report(0, icao24, squawk="7700", on_ground=icao24 == "parked")
        for icao24 in ("parked", "down", "on", "gone")
    ]
    rows += [
        make_report(3600, "down", on_ground=True),
        make_report(300, "on", squawk="1200"),
    ]
    rows += [
        make_report(3601, "gone", on_ground=True),
        make_report(9000, "now", squawk="7600"),
    ]
    result = outcomes.classify_emergency_outcomes(
        stage_flights(history(spark, *rows)),
        make_df(spark, schemas.AIRFIELDS, [AIRFIELD]),
    )
    assert sorted_tuples(result, "icao24", "outcome", "ground_time", "ident") == [
        ("down", "landed", 3600, "FLD"),
        ("gone", "lost", None, None),
        ("now", "ongoing", None, None),
        ("on", "flew_on", None, None),
        ("parked", "on_ground", 0, "FLD"),
    ]


def test_parked_aircraft_is_counted_in_every_hour_of_multi_day_visit(spark):
    day_s = 86400
    rows = [make_report(ts, "parked", on_ground=True) for ts in (0, 4 * day_s)] + [
        make_report(5 * day_s, "next", on_ground=True)
    ]
    rows += [
        make_report(2 * day_s + offset_s, "visitor", on_ground=offset_s == 300)
        for offset_s in (0, 300, 600)
    ]
    visits = routes.detect_airfield_visits(
        history(spark, *rows), make_df(spark, schemas.AIRFIELDS, [AIRFIELD])
    )
    expected = [
        ("FLD", hour, *((1, 1, 2) if hour == 2 * day_s else (0, 0, 1)))
        for hour in range(0, 4 * day_s + 1, 3600)
    ]
    expected.append(("FLD", 5 * day_s, 0, 0, 1))
    assert sorted_tuples(routes.count_airfield_movements(visits)) == expected


def test_unlisted_airfields_require_repeated_slow_ground_reports_far_from_known_airfields(
    spark,
):
    def make_ground_reports(
        icao24: str, latitude: float, num_reports: int, velocity: float = 3.0
    ) -> list[dict]:
        return make_track(
            icao24, [(latitude, 20.0)] * num_reports, on_ground=True, velocity=velocity
        )

    rows = (
        make_ground_reports("a", 11.0, 2)
        + make_ground_reports("b", 11.0, 1)
        + make_ground_reports("listed", 10.02, 5)
    )
    rows += make_ground_reports("once", 12.0, 2) + make_ground_reports(
        "wrong flag", 13.0, 5, velocity=200.0
    )
    result = routes.find_unlisted_airfields(
        history(spark, *rows), make_df(spark, schemas.AIRFIELDS, [AIRFIELD])
    )
    assert sorted_tuples(result) == [(88, 160, 11.0, 20.0, 3, 2)]


def test_detects_volume_drop_and_surge_relative_to_preceding_hour(spark):
    volumes = [20] * 9 + [10, 21, 40]
    rows = [
        make_report(300 * n, str(aircraft))
        for n, volume in enumerate(volumes)
        for aircraft in range(volume)
    ]
    result = reception.detect_volume_anomalies(
        history(spark, *rows, make_report(86400, "after an outage"))
    )
    assert sorted_tuples(result) == [
        (2700, "drop", 10, 20.0, 50.0),
        (3300, "surge", 40, 211 / 11, 208.5),
    ]


def test_reception_gaps_exclude_feed_outages(spark):
    rows = [make_report(ts, "steady") for ts in (0, 300, 600, 3000)] + [
        make_report(ts, "patchy") for ts in (0, 600)
    ]
    assert sorted_tuples(reception.find_reception_gaps(history(spark, *rows))) == [
        (1, 2, 4, 1, 600, 25.0)
    ]


@pytest.mark.parametrize(
    ("metres", "spikes"),
    [
        ([9000.0, 20_000.0, 9100.0], [(65_617, 29_692, True)]),
        ([9000.0, 20_000.0, 20_000.0], []),
        ([None, 20_000.0, 0.0], []),
    ],
    ids=["spike", "step", "unknown neighbour"],
)
def test_sensor_spike_must_deviate_from_both_neighbours(spark, metres, spikes):
    rows = [
        make_report(86400 + 300 * (n - 1), "a", baro_altitude=altitude)
        for n, altitude in enumerate(metres)
    ]
    result = plausibility.sensor_spikes(stage_flights(history(spark, *rows)))
    assert sorted_tuples(result, "reading", "expected", "alerted") == spikes


def test_value_drift_detects_unit_change_from_metres_to_feet(spark):
    def make_snapshot(batch_time: int, scale: float) -> list[dict]:
        return [
            make_report(
                batch_time, str(n), baro_altitude=n * 1000 * scale, velocity=200.0
            )
            for n in range(1, 11)
        ]

    raw = history(
        spark,
        *make_snapshot(0, 1.0),
        *make_snapshot(3600, 1.0),
        *make_snapshot(7200, 3.28084),
        *make_snapshot(14400, 1.0),
    )
    drift = reception.value_drift(stage_flights(raw))
    assert sorted_tuples(drift.filter("shift > 0")) == [
        (7200, "altitude_ft", 10, 0.7, True)
    ]
    assert drift.count() == 6
