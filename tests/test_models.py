"""Tests that models outperform their baselines on held-out aircraft and handle unusual or missing input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tailwatch import schemas
from tailwatch.models import arrivals, corridors, forecast, imputation, phases
from tailwatch.operators import joins
from tailwatch.plans import models as jobs
from tailwatch.plans.definitions import with_hub
from tailwatch.plans.tracks import FLIGHT_LEGS_SQL
from tailwatch.sources.datasets import read_history, read_table
from tests.builders import make_df, history, make_report, table, sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.costs import costs_of

KEY = ["batch_time", "icao24"]

# The "awkward" dataset is random, so it is only used to check rows and labels, not accuracy.
parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward"])


def reports(data_dir: str) -> pd.DataFrame:
    """Load the history in time order, with each report's nearest hub, holdout flag and ground state."""
    rows = run_sql(
        f"SELECT * FROM {with_hub('state_vectors')} ORDER BY batch_time, icao24",
        data_dir,
    ).to_pandas()
    is_held_out = rows.icao24.str.endswith(("0", "1", "2"))
    return rows.assign(
        held=is_held_out,
        airborne=rows.on_ground.eq(False),
        grounded=rows.on_ground.eq(True),
    )


def join_with_expected(result, expected: pd.DataFrame) -> pd.DataFrame:
    """Join the result to the expected rows, asserting that their keys match one-to-one."""
    actual = result.toPandas()
    joined = expected.merge(actual, on=KEY, validate="1:1", suffixes=("_expected", ""))
    assert len(actual) == len(expected) == len(joined)
    return joined


@parametrize_datasets
def test_ground_state_imputation(spark, folders, data):
    data_dir = folders[data]
    raw = reports(folders[data])
    rows = join_with_expected(
        jobs.learn_ground_state(spark, data_dir), raw[raw.held | raw.on_ground.isna()]
    )
    assert rows.probability.between(0, 1).all() and rows.held_out.equals(rows.held)
    assert rows.predicted_on_ground.equals(rows.probability >= 0.5)
    holdout = rows[rows.held & rows.on_ground.notna()]
    assert (
        data == "awkward"
        or (holdout.predicted_on_ground != holdout.grounded).sum()
        <= 0.25 * holdout.grounded.sum()
    )


@parametrize_datasets
def test_altitude_imputation(spark, folders, data):
    data_dir = folders[data]
    raw = reports(folders[data])
    expected = raw[raw.airborne & (raw.held | raw.baro_altitude.isna())]
    rows = join_with_expected(jobs.learn_missing_altitude(spark, data_dir), expected)
    assert np.isfinite(rows.predicted_altitude).all()
    baseline_mae = (
        (rows.baro_altitude - raw.baro_altitude[raw.airborne & ~raw.held].median())
        .abs()
        .mean()
    )
    assert (
        data == "awkward"
        or (rows.predicted_altitude - rows.baro_altitude).abs().mean()
        <= 0.2 * baseline_mae
    )


def test_altitude_imputation_does_not_leak_current_or_future_altitudes(spark):
    def predict_altitudes(target_altitude: float) -> list[tuple]:
        altitudes = {0: 1000.0, 300: target_altitude, 600: target_altitude}
        rows = [
            make_report(ts, "a0", baro_altitude=metres, vertical_rate=1.0)
            for ts, metres in altitudes.items()
        ]
        track = history(spark, *rows)
        return sorted_tuples(
            imputation.impute_missing_altitude(track),
            "batch_time",
            "predicted_altitude",
        )[:2]

    assert (
        predict_altitudes(5.0) == predict_altitudes(9000.0) == [(0, 0.0), (300, 1300.0)]
    )


@parametrize_datasets
def test_landing_prediction(spark, folders, data):
    data_dir = folders[data]
    raw = reports(folders[data])
    next_ground_time = raw.batch_time.where(raw.grounded).groupby(raw.icao24).bfill()
    has_label = raw.batch_time.max() - raw.batch_time >= 900
    raw["label"] = (
        (next_ground_time - raw.batch_time <= 900).astype(float).where(has_label)
    )
    rows = join_with_expected(
        jobs.predict_landings(spark, data_dir),
        raw[raw.airborne & (raw.held | ~has_label)],
    )
    assert (
        rows.landed.astype(float).equals(rows.label)
        and rows.probability.between(0, 1).all()
    )
    baseline_brier_score = (
        (rows.label - raw.label[raw.airborne & ~raw.held].mean()) ** 2
    ).mean()
    assert (
        data == "awkward"
        or ((rows.label - rows.probability) ** 2).mean() <= 0.7 * baseline_brier_score
    )


@parametrize_datasets
def test_destination_prediction(spark, folders, data):
    data_dir = folders[data]
    raw = reports(folders[data])
    raw["label"] = (
        raw.nearest_airport.fillna("")
        .astype("string")
        .where(raw.grounded)
        .groupby(raw.icao24)
        .bfill()
    )
    rows = join_with_expected(
        jobs.predict_destination(spark, data_dir), raw[raw.airborne & raw.held]
    )
    assert rows.destination.fillna("").tolist() == rows.label.fillna("").tolist()
    assert rows.predicted.notna().all()
    holdout = rows.dropna(subset="destination")
    baseline_errors = (holdout.nearest_airport != holdout.destination).sum()
    assert (
        data == "awkward"
        or (holdout.predicted != holdout.destination).sum() <= 0.7 * baseline_errors
    )


def test_no_destination_is_predicted_without_training_rows(spark):
    airports = make_df(
        spark, schemas.AIRPORTS, [{"iata": "HUB", "latitude": 1.0, "longitude": 1.0}]
    )
    track = history(spark, make_report(1, "a0"), make_report(2, "a0", on_ground=True))
    assert sorted_tuples(arrivals.predict_destination(track, airports)) == [
        (1, "a0", "HUB", None)
    ]


@parametrize_datasets
def test_hub_forecast(spark, folders, data):
    data_dir = folders[data]
    raw = reports(folders[data])
    loads = pd.crosstab(raw.batch_time, raw.nearest_airport).reindex(
        raw.batch_time.unique(), fill_value=0
    )
    loads = loads.loc[:, loads.iloc[:-12].any()]
    result = (
        jobs.forecast_hub_traffic(spark, data_dir)
        .toPandas()
        .pivot(index="batch_time", columns="hub")
    )
    assert result.actual.to_dict() == loads.iloc[-12:].to_dict()
    assert (result.forecast.values >= 0).all()
    predictions = result.forecast, loads.iloc[-13]
    rmse, baseline_rmse = (
        np.sqrt(((result.actual - prediction).values ** 2).mean())
        for prediction in predictions
    )
    assert data == "awkward" or rmse <= 0.95 * baseline_rmse


def test_forecast_is_identical_for_daily_and_five_minute_snapshots(spark):
    def run_forecast(interval_s: int):
        loads = [
            (hub, n * interval_s, 10 + 4 * (-1) ** (n + (hub == "B")))
            for n in range(20)
            for hub in "AB"
        ]
        return sorted_tuples(
            forecast.forecast_loads(
                table(spark, "hub string, batch_time long, load long", loads), steps=1
            )
        )

    assert run_forecast(86400) == run_forecast(300) == [("A", 1, 9.0), ("B", 1, 11.0)]


def test_forecast_does_not_leak_held_out_snapshots(spark, awkward_dir):
    raw = read_history(spark, awkward_dir)
    airports = read_table(spark, awkward_dir, "airports")
    filtered_df = raw.where(~F.col("icao24").startswith("d"))
    forecasts = [
        forecast.forecast_hub_traffic(df, airports).drop("actual")
        for df in (raw, filtered_df)
    ]
    assert_same_rows(*forecasts)


@parametrize_datasets
def test_anomaly_scores(spark, folders, data):
    data_dir = folders[data]
    raw = reports(folders[data])
    complete_rows = raw[raw.airborne].dropna(subset=phases.MEASURES)
    rows = join_with_expected(jobs.learn_anomaly_scores(spark, data_dir), complete_rows)
    assert (rows.band == rows.baro_altitude // 1500).all() and rows.outlier.equals(
        rows.score > 13.8
    )
    for _, band in rows.groupby("band"):
        features = band[["velocity", "vertical_rate"]]
        if (
            len(band) < 30
            or features.nunique().min() == 1
            or features.corr().iloc[0, 1] ** 2 >= 0.999
        ):
            assert band.score.isna().all()
        else:
            centred = (features - features.mean()).values
            assert band.score.values == pytest.approx(
                (centred @ np.linalg.inv(features.cov()) * centred).sum(axis=1)
            )


@parametrize_datasets
def test_flight_phase_clustering(spark, folders, data):
    data_dir = folders[data]
    raw = reports(folders[data])
    rows = join_with_expected(
        jobs.learn_flight_phases(spark, data_dir), raw.dropna(subset=phases.MEASURES)
    )
    points = (rows[phases.MEASURES] - rows[phases.MEASURES].mean()) / rows[
        phases.MEASURES
    ].std(ddof=0)
    centroids = points.groupby(rows.phase).mean()
    assert (
        centroids.index.tolist() == [0, 1, 2, 3, 4]
        and centroids.baro_altitude.is_monotonic_increasing
    )
    assert (
        ((points.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
        == rows.phase
    ).mean() >= 0.99

    def compute_inertia(labels) -> float:
        return ((points - points.groupby(labels).transform("mean")) ** 2).values.sum()

    assert compute_inertia(rows.phase) <= compute_inertia(
        np.digitize(rows.baro_altitude, phases.INITIAL_SPLITS_M)
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_phase_clustering_with_few_distinct_points_at_constant_altitude(
    spark, distinct
):
    level_flight = {"baro_altitude": 0.1, "vertical_rate": 0.0}
    raw = history(
        spark,
        *(
            make_report(n, icao24, velocity=n * 0.1, **level_flight)
            for n in range(distinct)
            for icao24 in "abc"
        ),
    )
    result = set(
        sorted_tuples(phases.cluster_flight_phases(raw), "batch_time", "phase")
    )
    assert sorted(phase for _, phase in result) == list(range(distinct))


def test_corridors_separate_directions_and_flag_detours_as_outliers(spark):
    def make_flight(
        icao24: str, lat_offset: float, eastbound: bool = True, detour_deg: float = 0.0
    ) -> list[dict]:
        longitudes = (
            np.linspace(175, 185, 11)[:: 1 if eastbound else -1] + 180
        ) % 360 - 180
        latitudes = 40 + lat_offset + detour_deg * np.sin(np.linspace(0, np.pi, 11))
        return [
            make_report(n * 300, icao24, latitude=latitudes[n], longitude=longitudes[n])
            for n in range(11)
        ]

    rows = make_flight("detour", 0, detour_deg=5) + make_flight("elsewhere", 20)
    for n in range(6):
        rows += make_flight(f"east{n}", n * 0.12) + make_flight(
            f"west{n}", n * 0.12, eastbound=False
        )
    result = corridors.cluster_flight_paths(history(spark, *rows)).toPandas()
    assert set(result.icao24[result.outlier]) == {"detour", "elsewhere"}
    inliers = result[~result.outlier]
    directions = inliers.groupby("corridor").icao24.agg(
        lambda ids: tuple(set(ids.str[:4]))
    )
    assert sorted(directions) == [("east",), ("west",)]
    assert (inliers.corridor_flights == 6).all() and (inliers.deviation_km < 100).all()


def test_partial_track_is_assigned_to_enclosing_corridor(spark):
    def make_flight(icao24: str, positions: list[tuple[float, float]]) -> list[dict]:
        return [
            make_report(n * 300, icao24, latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(positions)
        ]

    route = [(0.0, float(longitude)) for longitude in range(1, 80)]
    rows = make_flight("whole", route) + make_flight("start", route[:6])
    rows += make_flight("beside", [(1.0, lon) for _, lon in route[15:25]])
    rows += make_flight("crossing", [(latitude, 20.0) for latitude in (-0.5, 0.0, 0.5)])
    rows += make_flight("hovering", route[9:10] * 3)
    result = corridors.cluster_flight_paths(history(spark, *rows))
    assert sorted_tuples(result, "icao24", "corridor_flights", "deviation_km") == [
        ("beside", 3, 111),
        ("crossing", None, None),
        ("hovering", None, None),
        ("start", 3, 0),
        ("whole", 3, 0),
    ]


def test_corridor_assignment_uses_full_flight_path(spark):
    def make_flight(icao24: str, latitudes: np.ndarray) -> list[dict]:
        return [
            make_report(n * 600, icao24, latitude=lat, longitude=10.0 + n / 2)
            for n, lat in enumerate(latitudes)
        ]

    straight = np.zeros(97)
    rows = [row for icao24 in "abc" for row in make_flight(icao24, straight)]
    rows += make_flight("s-shaped", 5 * np.sin(np.linspace(0, 2 * np.pi, 97)))
    # "swerving" has a plausible deviation between two waypoints; "spiked" has a physically impossible jump.
    rows += make_flight("swerving", np.where(np.arange(90) == 3, 1.5, 0))
    rows += make_flight("spiked", np.where(np.arange(97) == 9, 30.0, 0))
    rows += make_flight("two", straight[:2]) + make_flight("one", straight[:1])
    result = corridors.cluster_flight_paths(history(spark, *rows))
    assert sorted_tuples(
        result, "icao24", "status", "outlier", "corridor_flights", "deviation_km"
    ) == [
        *((icao24, "follows", False, 5, 0) for icao24 in "abc"),
        ("one", "too_short", False, None, None),
        ("s-shaped", "alone", True, None, None),
        ("spiked", "follows", False, 5, 0),
        ("swerving", "strays", True, None, 167),
        ("two", "follows", False, 5, 0),
    ]


def make_eastbound_flights(num_flights: int, num_reports: int) -> list[dict]:
    """Build straight, roughly parallel flights that span midnight. Odd-numbered flights have one extra report."""
    rng = np.random.default_rng(2)
    return [
        make_report(
            86400 + (n - num_reports // 2) * 600,
            f"{flight:06x}",
            latitude=lat,
            longitude=lon,
        )
        for flight in range(num_flights)
        for n, (lat, lon) in enumerate(
            np.linspace(
                *rng.uniform([(40, 0), (40, 20)], [(46, 8), (46, 28)]),
                num_reports + flight % 2,
            ).round(4)
        )
    ]


def test_data_movement_is_bounded_with_many_candidate_corridors(spark):
    rows = make_eastbound_flights(2000, 12)
    with costs_of(spark) as metrics:
        assert (
            corridors.cluster_flight_paths(history(spark, *rows))
            .where("status = 'follows'")
            .count()
            > 1000
        )
    assert metrics.moved_bytes < 400 * len(rows)


def test_corridors_are_unchanged_with_oversized_legs_and_without_broadcasts(
    spark, monkeypatch
):
    raw = history(spark, *make_eastbound_flights(40, 12))
    expected = sorted_tuples(corridors.cluster_flight_paths(raw))
    monkeypatch.setattr(corridors, "FIXES_PER_TASK", 12)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 600)
    assert sorted_tuples(corridors.cluster_flight_paths(raw)) == expected


@parametrize_datasets
def test_corridor_clustering_returns_one_row_per_flight_leg(spark, folders, data):
    data_dir = folders[data]
    result = jobs.cluster_flight_paths(spark, data_dir).toPandas()
    leg_columns = ["icao24", "start_time", "end_time", "reports"]
    legs = run_sql(FLIGHT_LEGS_SQL, data_dir).to_pandas()
    assert sorted(result[leg_columns].values.tolist()) == sorted(
        legs[leg_columns].values.tolist()
    )
    inliers = result[result.status == "follows"]
    assert (
        len(inliers) == result.corridor.count() and (inliers.deviation_km <= 150).all()
    )
    assert (
        inliers.groupby("corridor").icao24.transform("size") == inliers.corridor_flights
    ).all()
