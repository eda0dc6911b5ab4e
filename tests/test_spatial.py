"""Tests comparing spatial searches with brute force on every code path selected by data size or skew."""

import numpy as np
import pandas as pd
import pytest

from tailwatch.operators import joins, nearest, proximity, separation, simplify
from tailwatch.plans import airfields as airfield_jobs
from tailwatch.plans import tracks as track_jobs
from tailwatch.plans.catalog import get_reference_sql
from tests.builders import (
    history,
    load,
    make_report,
    table,
    sorted_tuples,
    great_circle_km,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.costs import costs_of

SITES_SCHEMA = "code string, latitude double, longitude double"


def random_positions(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate global positions, including out-of-range values, a dense cluster, a pole and the antimeridian."""
    centres = np.array([(0, 0), (45, 7), (45, 7), (90, 0), (-20, 180)])
    spreads = np.array([(130, 360), (0.01, 0.01), (3, 3), (0.5, 180), (1, 1)])
    region_indexes = rng.integers(len(centres), size=count)
    return (
        centres[region_indexes]
        + rng.uniform(-1, 1, (count, 2)) * spreads[region_indexes]
    )


def distance_matrix(points_pdf: pd.DataFrame, sites_pdf: pd.DataFrame) -> np.ndarray:
    return great_circle_km(
        points_pdf[["latitude"]],
        points_pdf[["longitude"]],
        sites_pdf.latitude,
        sites_pdf.longitude,
    )


def search(spark, tolerance=None, seed=3) -> tuple[pd.DataFrame, pd.DataFrame]:
    rng = np.random.default_rng(seed)
    sites_df = table(
        spark,
        SITES_SCHEMA,
        [
            (f"S{n % 350}" if n % 9 else None, *position)
            for n, position in enumerate(random_positions(rng, 400))
        ],
    )
    boundary_points = [
        (lat, lon)
        for lat in (-90.0, -45.0, 0.0, 90.0)
        for lon in (-180.0, -173.0, 0.0, 180.0)
    ]
    points_df = table(
        spark,
        "latitude double, longitude double",
        [*map(tuple, random_positions(rng, 3000)), *boundary_points * 2],
    )
    result_pdf = nearest.with_nearest(
        points_df, sites_df.union(sites_df), "code", "km", tolerance
    ).toPandas()
    assert len(result_pdf) == points_df.count()
    return result_pdf, sites_df.toPandas().sort_values("code")


# Threshold overrides that force each strategy for indexing the sites.
JOIN_STRATEGIES = {
    "short list": [],
    "whole regions": [(nearest, "SHORT_LIST_SITES", 10)],
    "quartered regions without broadcast": [
        (nearest, "SHORT_LIST_SITES", 10),
        (nearest, "REGION_SITES", 300),
        (joins, "BROADCAST_BYTES", 0),
    ],
}


@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_nearest_site_matches_brute_force(spark, monkeypatch, way):
    for override in JOIN_STRATEGIES[way]:
        monkeypatch.setattr(*override)
    result_pdf, sites_pdf = search(spark, seed=len(way))
    distances_km = distance_matrix(result_pdf, sites_pdf)
    assert result_pdf.km.tolist() == distances_km.min(axis=1).tolist()
    assert (
        result_pdf.code.tolist()
        == sites_pdf.code.iloc[distances_km.argmin(axis=1)].tolist()
    )


def test_approximate_search_is_within_tolerance_and_consistent_across_strategies(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(nearest, "SLACK_CELL_SITES", 2)
    results = []
    for strategy_index, overrides in enumerate(JOIN_STRATEGIES.values()):
        for override in [
            *overrides,
            (nearest, "shared_folder", lambda _: f"{tmp_path}/{strategy_index}"),
        ]:
            monkeypatch.setattr(*override)
        result_pdf, sites_pdf = search(spark, nearest.DistanceTolerance(0.1, 5))
        results.append(
            result_pdf.sort_values(["latitude", "longitude"]).values.tolist()
        )
    min_km = distance_matrix(result_pdf, sites_pdf).min(axis=1)
    assert (result_pdf.km <= 1.1 * min_km + 5).all()
    assert (result_pdf.km > min_km).any()
    assert results[0] == results[1] == results[2]


def test_duplicate_site_does_not_change_results_and_large_index_is_reused(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    unique_sites = [
        (f"S{n}", *position)
        for n, position in enumerate(random_positions(rng, nearest.SHORT_LIST_SITES))
    ]
    points_df = table(
        spark,
        "latitude double, longitude double",
        map(tuple, random_positions(rng, 500)),
    )

    def find_nearest(sites: list[tuple]) -> list[tuple]:
        return sorted_tuples(
            nearest.with_nearest(
                points_df,
                table(spark, SITES_SCHEMA, sites),
                "code",
                "km",
                nearest.DistanceTolerance(0.1, 5),
            )
        )

    assert find_nearest(unique_sites + unique_sites[:1]) == find_nearest(unique_sites)
    monkeypatch.delattr(nearest, "_built_index")
    assert find_nearest(unique_sites[:1] + unique_sites) == find_nearest(unique_sites)


def test_rounded_distance_ties_are_broken_by_lowest_code(spark):
    point_df = table(spark, "latitude double, longitude double", [(0.0, 0.0)])
    sites = [
        (None, 0.0, 0.897),
        ("BBB", 0.0, 0.898),
        ("AAB", 0.0, 0.902),
        ("AAA", 0.0, 0.905),
        ("A", None, 0.0),
    ]
    assert sorted_tuples(
        nearest.with_nearest(point_df, table(spark, SITES_SCHEMA, sites), "code", "km"),
        "code",
        "km",
    ) == [("AAB", 100)]
    null_position_df = table(spark, SITES_SCHEMA, sites[-1:])
    assert sorted_tuples(
        nearest.with_nearest(point_df, null_position_df, "code", "km"), "code", "km"
    ) == [(None, None)]


def test_colocated_sites_are_pruned_to_top_k_codes(spark):
    point_df = table(
        spark, "id long, latitude double, longitude double", [(1, 0.0, 0.0)]
    )
    sites_df = table(
        spark,
        SITES_SCHEMA,
        [(f"S{n % 50:02}", 0.0, 0.1) for n in range(200)] + [("Z", 0.0, 0.0)],
    )
    assert proximity.find_sites_within(point_df, ["id"], sites_df, 20, k=3).count() == 4
    assert sorted_tuples(
        proximity.find_nearest_within(point_df, ["id"], sites_df, 200, 3),
        "place",
        "code",
    ) == [
        (1, "Z"),
        (2, "S00"),
        (3, "S01"),
    ]


def test_exact_and_approximate_nearest_airfield_on_sample_data(spark, sample_dir):
    raw_pdf = load(sample_dir, "state_vectors")
    airfields_pdf = (
        load(sample_dir, "airfields")
        .dropna(subset=["ident", "latitude", "longitude"])
        .sort_values("ident")
    )
    sampled_pdf = pd.concat(
        [
            raw_pdf.sample(250, random_state=1),
            raw_pdf.nlargest(20, "latitude"),
            raw_pdf.nsmallest(20, "longitude"),
        ]
    )
    distances_km = distance_matrix(sampled_pdf, airfields_pdf)

    exact_pdf = airfield_jobs.nearest_airfield(spark, sample_dir).toPandas()
    assert len(exact_pdf) == len(raw_pdf)
    assert (
        sampled_pdf.merge(exact_pdf, "left").ident.tolist()
        == airfields_pdf.ident.iloc[distances_km.argmin(axis=1)].tolist()
    )
    assert (
        sampled_pdf.merge(exact_pdf, "left").distance_km.tolist()
        == distances_km.min(axis=1).tolist()
    )

    approx_pdf = airfield_jobs.approx_nearest_airfield(spark, sample_dir).toPandas()
    joined_pdf = approx_pdf.merge(
        exact_pdf, on=["batch_time", "icao24"], suffixes=("", "_least"), validate="1:1"
    )
    assert (
        len(joined_pdf) == len(raw_pdf)
        and (joined_pdf.distance_km <= 1.1 * joined_pdf.distance_km_least + 5).all()
    )
    coords_pdf = approx_pdf.merge(raw_pdf).merge(airfields_pdf, on="ident")
    expected_km = great_circle_km(
        coords_pdf.latitude_x,
        coords_pdf.longitude_x,
        coords_pdf.latitude_y,
        coords_pdf.longitude_y,
    )
    assert (
        (expected_km == coords_pdf.distance_km)
        .groupby([coords_pdf.batch_time, coords_pdf.icao24])
        .any()
        .all()
    )


@pytest.mark.parametrize("name", ["close_encounters", "traffic_clusters"])
@pytest.mark.parametrize("rows_per_task", [5, 10**6], ids=["split", "whole"])
def test_splitting_skewed_cells_does_not_change_results(
    spark, tmp_path, monkeypatch, name, rows_per_task
):
    """Dense clusters are spaced about one neighbour radius apart, so only a few points connect them."""
    rng = np.random.default_rng(5)
    centres = rng.uniform(-0.3, 0.3, (70, 2)) + (0, 180)
    positions = np.vstack(
        [
            np.repeat(centres, 6, axis=0) + rng.uniform(-0.008, 0.008, (420, 2)),
            [(0, 180)] * 60,
        ]
    )
    rows = [
        make_report(
            1,
            f"{n:06x}",
            latitude=lat,
            longitude=lon,
            baro_altitude=9000.0 + 150 * (n % 5),
        )
        for n, (lat, lon) in enumerate(positions)
    ]
    data_dir = write_tables(tmp_path, state_vectors=rows)
    monkeypatch.setattr(proximity, "CELL_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(separation, "MAX_CHEAP_COMPARISONS", 12)
    job = getattr(track_jobs, name)
    assert_same_rows(job(spark, data_dir), run_sql(get_reference_sql(job), data_dir))


@pytest.mark.parametrize(
    "rows_per_tile", [25, 10**6], ids=["some crowded", "none crowded"]
)
def test_clusters_are_merged_across_tiles(spark, tmp_path, monkeypatch, rows_per_tile):
    rng = np.random.default_rng(6)
    clustered_points = np.repeat(
        rng.uniform(-0.3, 0.3, (70, 2)) + (0, 180), 6, axis=0
    ) + rng.uniform(-0.008, 0.008, (420, 2))
    polar_points = rng.uniform((89.7, -180), (90, 180), (80, 2))
    chain_points = [(0.2 + n * 0.045, 180) for n in range(60)]
    rows = [
        make_report(batch_time, f"{n:06x}", latitude=lat, longitude=lon)
        for batch_time in (1, 2)
        for n, (lat, lon) in enumerate(
            rng.permutation(
                np.vstack(
                    [clustered_points, polar_points, chain_points, [(0, 180)] * 40]
                )
            )[::batch_time]
        )
    ]
    data_dir = write_tables(tmp_path, state_vectors=rows)
    monkeypatch.setattr(separation, "TILE_SIDE", 4)
    monkeypatch.setattr(separation, "ROWS_PER_TILE", rows_per_tile)
    monkeypatch.setattr(separation, "MAX_CHEAP_COMPARISONS", 12)
    monkeypatch.setattr(proximity, "CELL_ROWS_PER_TASK", 5)
    assert_same_rows(
        track_jobs.traffic_clusters(spark, data_dir),
        run_sql(track_jobs.TRAFFIC_CLUSTERS_SQL, data_dir),
    )


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_dense_traffic_is_clustered_without_shuffling_pairs(spark):
    positions = [
        (45 + row * 0.02, 7 + column * 0.03)
        for row in range(70)
        for column in range(70)
    ]
    raw_df = history(
        spark,
        *(
            make_report(1, f"{n:06x}", latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(positions)
        ),
    )
    with costs_of(spark) as costs:
        actual = sorted_tuples(
            separation.traffic_clusters(raw_df), "cluster", "aircraft"
        )
    assert actual == [("000000", len(positions))] * len(positions)
    assert costs.shuffled_rows < 4 * len(positions)


def reference_simplified_points(
    time: np.ndarray, lat: np.ndarray, lon: np.ndarray
) -> set[int]:
    fraction = (time - time[0]) / max(time[-1] - time[0], 1)
    delta_lon = (lon[-1] - lon[0] + 180) % 360 - 180
    errors = great_circle_km(
        lat[0] + (lat[-1] - lat[0]) * fraction, lon[0] + delta_lon * fraction, lat, lon
    )
    if errors.max() <= 5:
        return {time[0], time[-1]}
    segments = slice(errors.argmax() + 1), slice(errors.argmax(), None)
    return set().union(
        *(
            reference_simplified_points(time[segment], lat[segment], lon[segment])
            for segment in segments
        )
    )


@pytest.fixture
def tiny_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def straight_dir(tmp_path) -> str:
    """Write a dataset with a long track that simplifies to its endpoints and one turning point."""
    rows = [
        make_report(n * 10, "a", latitude=abs(n - 150) * 0.01, longitude=n * 0.01)
        for n in range(400)
    ]
    return write_tables(tmp_path, state_vectors=[*rows, make_report(1, "single")])


@pytest.mark.usefixtures("tiny_arrow_batches")
@pytest.mark.parametrize(
    ("data", "rows_per_task"),
    [("sample_dir", 10**6), ("awkward_dir", 90), ("straight_dir", 90)],
)
def test_simplified_tracks_match_recursive_reference(
    request, spark, monkeypatch, data, rows_per_task
):
    data_dir = request.getfixturevalue(data)
    raw_pdf = (
        load(data_dir, "state_vectors")
        .query("abs(latitude) <= 90 and abs(longitude) <= 180")
        .sort_values("batch_time")
    )
    expected = [
        (icao24, batch_time)
        for icao24, track in raw_pdf.groupby("icao24")
        for batch_time in reference_simplified_points(
            track.batch_time.values, track.latitude.values, track.longitude.values
        )
    ]
    monkeypatch.setattr(simplify, "ROWS_PER_TASK", rows_per_task)
    assert sorted_tuples(
        track_jobs.simplify_tracks(spark, data_dir), "icao24", "batch_time"
    ) == sorted(expected)
