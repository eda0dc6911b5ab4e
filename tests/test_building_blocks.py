"""Tests for the generic operators against plain Python reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwatch.operators import graphs, joins, sequences
from tailwatch.operators.quantiles import compute_percentiles
from tailwatch.plans import airfields as jobs
from tailwatch.runtime import WorkingTables, store
from tailwatch.warehouse.locations import Location
from tests.builders import table, sorted_tuples
from tests.comparison import run_sql


@pytest.fixture
def series(spark, monkeypatch):
    """Build time series for two keys, with sessions that span time slices, skip some and end on slice boundaries."""
    monkeypatch.setattr(sequences, "SLICE_S", 10)
    rng, rows = random.Random(2), []
    for key in "ab":
        ts, state = -40, None
        for _ in range(300):
            ts += rng.choice([1, 1, 1, 2, 4, 5, 35])
            state = rng.choice([None, 1, 2]) if rng.random() < 0.25 else state
            rows.append((key, ts, state))
    return rows, table(
        spark, "key string, batch_time long, value long", rng.sample(rows, len(rows))
    )


def expected_lag_values(rows: list[tuple]) -> list[int | None]:
    return [
        previous[1] if previous[0] == row[0] else None
        for previous, row in zip([(None, None)] + rows, rows)
    ]


@pytest.mark.parametrize("max_gap_s", [None, 4])
def test_sessionize_merges_sessions_across_slices(series, max_gap_s):
    rows, df = series
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        sessions = []
        for _, ts, state in key_rows:
            if (
                sessions
                and sessions[-1][0] == state
                and ts - sessions[-1][1][-1] <= (max_gap_s or 99)
            ):
                sessions[-1][1].append(ts)
            else:
                sessions.append((state, [ts]))
        padding = [(None, [None])]
        for previous, (state, times), following in zip(
            padding + sessions, sessions, sessions[1:] + padding
        ):
            neighbours = previous[1][-1], following[1][0], following[0]
            expected.append(
                (key, times[0], times[-1], state, len(times), sum(times), *neighbours)
            )

    result = sequences.sessionize(
        df, ["key"], F.col("value"), max_gap_s, {"sum": (F.sum, F.col("batch_time"))}
    )
    neighbour_columns = "before.batch_time", "after.batch_time", "after.state"
    assert (
        sorted_tuples(
            result,
            "key",
            "start_time",
            "end_time",
            "state",
            "reports",
            "sum",
            *neighbour_columns,
        )
        == expected
    )


def test_previous_rows_are_found_across_slices(series):
    rows, df = series
    columns = "key", "batch_time", "previous.batch_time"
    expected = [
        (key, ts, prev_ts)
        for (key, ts, _), prev_ts in zip(rows, expected_lag_values(rows))
    ]
    assert sorted_tuples(sequences.with_previous(df, ["key"]), *columns) == expected
    expected_bounded = [
        (key, ts, None if prev_ts is None or ts - prev_ts > 4 else prev_ts)
        for key, ts, prev_ts in expected
    ]
    assert (
        sorted_tuples(sequences.with_previous_within(df, ["key"], [], 4), *columns)
        == expected_bounded
    )


def test_minimum_of_following_rows_is_found_across_slices(series):
    rows, df = series
    expected = [
        (
            key,
            ts,
            min(
                (t for k, t, value in rows if k == key and t > ts and value == 1),
                default=None,
            ),
        )
        for key, ts, _ in rows
    ]
    marked_df = df.withColumn("mark", F.when(F.col("value") == 1, F.col("batch_time")))
    assert (
        sorted_tuples(
            sequences.with_least_later(marked_df, ["key"], "mark", "next"),
            "key",
            "batch_time",
            "next",
        )
        == expected
    )


def test_running_totals_are_carried_across_slices(series):
    rows, df = series
    expected = [
        (key, ts, sum(value or 0 for k, t, value in rows if k == key and t <= ts))
        for key, ts, _ in rows
    ]
    totals = sequences.with_running_total(df.fillna(0), ["key"], "value", "total")
    assert sorted_tuples(totals, "key", "batch_time", "total") == expected


@pytest.mark.parametrize(("from_s", "to_s"), [(-6, 0), (-25, -1), (1, 4)])
def test_range_window_sums_span_slices(series, from_s, to_s):
    rows, df = series
    expected = [
        (
            key,
            ts,
            sum(
                value or 0
                for k, t, value in rows
                if k == key and from_s <= t - ts <= to_s
            ),
        )
        for key, ts, _ in rows
    ]

    def build_window_columns(window):
        return {"sum": sequences.sum_between(F.col("value"), window, from_s, to_s)}

    sums = sequences.with_bounded_window(
        df, ["key"], build_window_columns, max(-from_s, 0), max(to_s, 0)
    )
    assert sorted_tuples(sums, "key", "batch_time", "sum") == expected


def test_salts_only_hot_keys_in_proportion_to_row_count(spark):
    df = table(
        spark,
        "key string, n long",
        [("hot" if n < 400 else str(n), n) for n in range(450)],
    )
    salted_df, replicated_df = joins.salt_hot_keys(
        df, df.select("key").distinct(), ["key"], rows_per_task=100
    )
    assert sorted_tuples(replicated_df.groupBy("key").count().where("count > 1")) == [
        ("hot", 4)
    ]
    assert (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 130
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 1000])
def test_salts_every_hot_key_at_high_cardinality(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(37_000).select(
        F.least(F.floor(F.col("id") / 3), F.lit(12_000)).alias("key"), "id"
    )
    salted_df, replicated_df = joins.salt_hot_keys(
        df, df.select("key").distinct(), ["key"], rows_per_task=2
    )
    salt_counts = replicated_df.groupBy("key").agg(F.count("*").alias("parts"))
    assert sorted_tuples(salt_counts.groupBy("parts").count()) == [
        (2, 12_000),
        (500, 1),
    ]
    assert salted_df.join(replicated_df, ["key", "_salt"]).count() == 37_000


def test_working_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with WorkingTables() as working_tables:
        temp_df = working_tables.store(spark.range(3))
        stored_df, (temp_file, *_) = store(temp_df), temp_df.inputFiles()
    assert stored_df.count() == 3 and not Location(spark, temp_file).exists()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join_above_broadcast_threshold(
    spark, monkeypatch, how
):
    df = table(
        spark,
        "key string, n long",
        [(["hot", "hot", "cold", "absent", None][n % 5], n) for n in range(200)],
    )
    lookup_df = table(
        spark,
        "key string, name string",
        [("hot", "x"), ("hot", "y"), ("cold", None), (None, "z")],
    )
    assert 50 < joins.measure(lookup_df) <= joins.BROADCAST_BYTES
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50)
    monkeypatch.setattr(joins, "KEY_ROWS_PER_TASK", 30)
    assert sorted_tuples(
        joins.join_lookup(df, lookup_df, ["key"], how)
    ) == sorted_tuples(df.join(lookup_df, "key", how))


def test_percentiles_interpolate_like_numpy(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(-9, 40) for _ in range(size)]
        for size in (1, 2, 3, 20, 21, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    percentiles = {"least": 0, "median": 50, "high": 95, "greatest": 100}
    result = sorted_tuples(
        compute_percentiles(
            table(spark, "size long, n long", rows), ["size"], F.col("n"), percentiles
        )
    )
    assert result[0] == (0, 1, None, None, None, None)
    for size, count, *values in result[1:]:
        assert count == size + 1 and values == pytest.approx(
            np.percentile(groups[size], [0, 50, 95, 100])
        )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = table(
        spark,
        "origin long, destination long",
        chain + star + [(5000, 5001), (5001, 5000)],
    )
    components = (
        graphs.connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert sorted_tuples(components.drop("component")) == [
        (0, 300, 301),
        (1000, 1199, 200),
        (5000, 5001, 2),
    ]


def test_connected_components_handles_skewed_graph_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "KEY_ROWS_PER_TASK", 20)
    edges = table(
        spark,
        "origin long, destination long",
        [(0, n) for n in range(1, 200)] + [(300, 301)],
    )
    assert sorted_tuples(
        graphs.connected_components(edges).groupBy("component").count(), "count"
    ) == [(2,), (200,)]


def test_shortest_paths_have_no_depth_limit_and_prefer_cheaper_longer_paths(spark):
    chain = [(n, n + 1, 1) for n in range(14)]
    edges = table(
        spark,
        "origin long, destination long, price long",
        chain + [(0, 10, 50), (14, 0, 1), (99, 0, 1)],
    )
    costs = graphs.shortest_path_costs(
        table(spark, "node long, cost long", [(0, 0)]),
        edges,
        F.col("cost") + F.col("price"),
    )
    assert sorted_tuples(costs) == [(n, n) for n in range(15)]


def solve_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for origin, destination, weight in edges:
        adjacency[nodes.index(destination), nodes.index(origin)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def test_page_rank_handles_cycles_and_dangling_nodes(spark):
    edges = [(n, 0, 1) for n in range(10, 40)] + [(0, 1, 5), (1, 0, 1)]
    edges += [(2, 3, 1), (3, 4, 1), (4, 2, 1), (10, 2, 3), (11, 5, 1)]
    ranks = graphs.page_rank(
        table(spark, "origin long, destination long, weight long", edges)
    )
    assert dict(sorted_tuples(ranks)) == pytest.approx(solve_pagerank(edges), rel=1e-3)


def test_airfield_rank_matches_exact_page_rank_on_sample_data(spark, sample_dir):
    routes = run_sql(jobs.ROUTE_TRAFFIC_SQL, sample_dir).to_pandas()
    ranks = jobs.airfield_rank(spark, sample_dir).toPandas().set_index("ident")
    assert ranks.score.to_dict() == pytest.approx(
        solve_pagerank(routes.values[:, :3].tolist()), rel=1e-3
    )
    assert ranks.score.sum() == pytest.approx(1)
    for count_col, endpoint_col in (
        ("departures", "origin"),
        ("arrivals", "destination"),
    ):
        assert (
            ranks[count_col][ranks[count_col] > 0].to_dict()
            == routes.groupby(endpoint_col).hops.sum().to_dict()
        )
