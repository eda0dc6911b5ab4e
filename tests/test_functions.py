"""Edge-case tests for the scalar column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tailwatch.functions import geo, labels, numbers, times
from tests.builders import table


def evaluate(spark, function, schema: str, rows: list[tuple]) -> list:
    df = table(spark, schema, rows)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.whole,
            {
                2.5: 3,
                -2.5: -3,
                3.5: 4,
                0.49999999999999994: 0,
                -0.4: 0,
                1e30: None,
                None: None,
            },
        ),
        (numbers.to_feet, {10000.0: 32808, -30.0: -98, None: None}),
        (numbers.to_knots, {250.0: 486}),
        (numbers.to_fpm, {10.0: 1969, -10.0: -1969, 30.0: 5906}),
        (
            geo.wrap_degrees,
            {180.0: -180.0, -180.0: -180.0, 359.0: -1.0, -181.0: 179.0, 0.1: 0.1},
        ),
        (geo.clamp_unit, {1.0000001: 1.0, -2.0: -1.0, 0.5: 0.5}),
    ],
)
def test_unary_numeric_functions(spark, function, cases):
    assert evaluate(
        spark, function, "value double", [(value,) for value in cases]
    ) == list(cases.values())


def test_percent_rounds_half_up_exactly(spark):
    cases = [(23, 80), (1, 16), (0, 5), (5, 5), (10**14 - 1, 10**14)]
    assert evaluate(spark, numbers.percent, "part long, total long", cases) == [
        28.8,
        6.3,
        0.0,
        100.0,
        100.0,
    ]


def test_great_circle_distances(spark):
    cases = {
        (50.0, 8.0, 51.0, 8.0): 111,
        (0.0, 179.5, 0.0, -179.5): 111,
        (0.0, 0.0, 0.0, 180.0): 20015,
        (100.0, 0.0, 80.0, 180.0): 0,
        (None, 0.0, 0.0, 0.0): None,
    }
    result = evaluate(
        spark,
        geo.great_circle_km,
        "a double, b double, c double, d double",
        list(cases),
    )
    assert result == list(cases.values())


def test_age_text_rounds_minutes_down(spark):
    assert evaluate(spark, labels.age_text, "age long", [(0,), (901,), (-1,)]) == [
        "0m 0s",
        "15m 1s",
        "-1m 59s",
    ]


def test_airline_prefix_is_not_trimmed(spark):
    callsigns = [("abc12",), ("AB",), (" ABC",), ("",), (None,)]
    assert evaluate(spark, labels.airline_prefix, "callsign string", callsigns) == [
        "ABC",
        "AB",
        " AB",
        None,
        None,
    ]


def test_time_conversions_use_utc_and_handle_out_of_range_epochs(spark):
    epochs = [(86399,), (86400,), (-1,), (2**62,), (None,)]
    expected_dates = [
        date(1970, 1, 1),
        date(1970, 1, 2),
        date(1969, 12, 31),
        date(9999, 12, 31),
        None,
    ]
    assert evaluate(spark, times.utc_date, "epoch long", epochs) == expected_dates
    unix_seconds = evaluate(
        spark,
        lambda epoch: F.unix_seconds(times.snapshot_ts(epoch)),
        "epoch long",
        epochs,
    )
    assert unix_seconds == [86399, 86400, -1, None, None]
