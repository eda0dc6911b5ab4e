"""Tests for feed payload parsing. All payloads, including the corrupted ones, are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from tailwatch import schemas
from tailwatch.plans import feed
from tailwatch.sources.payloads import (
    FIELD_INDEXES,
    classify_payloads,
    parse_payloads,
    parse_states,
    profile_schema_drift,
    read_payloads,
    read_snapshots,
)
from tests.builders import body, load, payloads, sorted_tuples

SAMPLE_RECORD = [
    "7c01aa",
    "QXZ88   ",
    "Aland",
    990,
    995,
    151.2,
    -33.9,
    640.0,
    False,
    71.5,
    168.0,
    -3.9,
]
SAMPLE_RECORD += [None, 655.0, "0417", False, 0]


def parse(spark, *records: list) -> list[dict]:
    states_df = parse_states(
        payloads(spark, json.dumps({"time": 1000, "states": records}))
    )
    return [row.asDict() for row in states_df.orderBy("ord").collect()]


def test_full_record_populates_all_columns(spark):
    (row,) = parse(spark, SAMPLE_RECORD)
    expected = [
        1000,
        "7c01aa",
        "QXZ88",
        "Aland",
        990,
        995,
        151.2,
        -33.9,
        640.0,
        False,
        71.5,
        168.0,
        -3.9,
        "0417",
    ]
    assert [row[name] for name in schemas.STATE.names] == expected


def test_short_record_is_padded_with_nulls(spark):
    (row,) = parse(spark, SAMPLE_RECORD[:7])
    assert (row["latitude"], row["baro_altitude"], row["on_ground"], row["squawk"]) == (
        -33.9,
        None,
        None,
        None,
    )


def test_only_records_without_a_position_are_dropped(spark):
    positions = [(None, 1), (1, "x"), (0, 0), (400, -95), (True, "2.5")]
    rows = parse(
        spark, [], *(SAMPLE_RECORD[:5] + list(position) for position in positions)
    )
    assert [(row["ord"], row["longitude"], row["latitude"]) for row in rows] == [
        (3, 0, 0),
        (4, 400, -95),
        (5, 1, 2.5),
    ]


@pytest.mark.parametrize("ensure_ascii", [True, False])
def test_preserves_quotes_commas_and_brackets_in_strings(spark, ensure_ascii):
    texts = [
        'say "hi" now',
        '"',
        "back\\",
        '\\"',
        "a, b],[c",
        "Côte $1 d'Or",
        "null",
        "true",
    ]
    responses = [
        {"time": 1, "states": [[text, text, *SAMPLE_RECORD[2:]]]} for text in texts
    ]
    states_df = parse_states(
        payloads(
            spark,
            *(
                json.dumps(response, ensure_ascii=ensure_ascii)
                for response in responses
            ),
        )
    )
    assert sorted_tuples(states_df, "payload_id", "icao24", "callsign") == [
        (n, text, text) for n, text in enumerate(texts)
    ]


def test_schema_drift_distinguishes_json_types_with_similar_text(spark):
    record = '[1, "1", 1e999, null, "null", true, "true", [1, [2]], "[1]", {"a": 1}, "{}", ""]'
    drift_df = profile_schema_drift(
        payloads(spark, f'{{"time": 1, "states": [{record}, {record}]}}')
    )
    types = "number string number null string boolean string array string object string string".split()
    assert sorted_tuples(drift_df) == [
        (index, json_type, 2, 1, 1, 1)
        for index, json_type in enumerate(types + ["absent"] * 5)
    ]


CAST_CASES = {
    "squawk": {
        **{r'"\t A b\u00a0\u3000\n"': "A b", "7700": "7700", '"0123"': "0123"},
        **dict.fromkeys(['"   "', '""', "null"]),
    },
    "last_contact": {
        **{
            "1.9": 1,
            "-1.9": -1,
            "1e3": 1000,
            '" +12 "': 12,
            "true": 1,
            "false": 0,
            str(2**63 - 1): 2**63 - 1,
        },
        **dict.fromkeys(['"1.9"', '"1e3"', '"x"', '"true"', '""', "[1]", "{}"]),
        **dict.fromkeys([str(2**63), "1e30", "9.223372036854775808e18"]),
    },
    "velocity": {
        **{
            "3": 3.0,
            '" -2.5e1 "': -25.0,
            '".5"': 0.5,
            "true": 1.0,
            "0.30000000000000004": 0.1 + 0.2,
        },
        **dict.fromkeys(
            [
                '"NaN"',
                '"Infinity"',
                "1e999",
                '"1,5"',
                '"2f"',
                '"0x1p3"',
                '"true"',
                '""',
                "[1]",
                "null",
            ]
        ),
    },
    "on_ground": {
        **dict.fromkeys(["false", "0", "-0.0", "0e0", '""', "[]", "{ }"], False),
        **dict.fromkeys(
            ["true", "2", "0.5", '"false"', '"0"', '" "', '"[]"', "[0]", '{"a": null}'],
            True,
        ),
        "null": None,
    },
}


@pytest.mark.parametrize("column", CAST_CASES)
def test_tokens_are_cast_leniently(spark, column):
    template = json.dumps(
        [
            *SAMPLE_RECORD[: FIELD_INDEXES[column]],
            "?",
            *SAMPLE_RECORD[FIELD_INDEXES[column] + 1 :],
        ]
    )
    records = ", ".join(template.replace('"?"', token) for token in CAST_CASES[column])
    states_df = parse_states(payloads(spark, f'{{"time": 1, "states": [{records}]}}'))
    assert (
        dict(
            zip(
                CAST_CASES[column],
                (value for _, value in sorted_tuples(states_df, "ord", column)),
            )
        )
        == CAST_CASES[column]
    )


BODIES_BY_STATUS = {
    "malformed": [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "<p>busy</p>",
        "[]",
        '[{"time": 1}]',
    ]
    + ['{"time": 1', "{'time': 1}"]
    + [
        '{"time": 1} {"time": 2}',
        '{"time": 1}}',
        '{"time": 1},',
        '{"time": 1}, "more": 2',
        '{"time": 1, "x": NaN}',
    ]
    + [
        '{"time": 1}]}',
        '{}], "items": [{}, {"time": 1}',
        '{"time": 1},{"sentinel":true}',
        '{"time": 1, "x": "open}',
    ]
    + [
        f'{{"time": 1, "states": {states}}}'
        for states in ("3", '""', "{}", "false", "[null]", "[[], 3]", "[{}]")
    ]
    + ['{"time": 1, "states": ["[1]"]}'],
    "no_time": ["{}", '{"Time": 1}']
    + [
        f'{{"time": {time}, "states": []}}'
        for time in ("null", '"1"', "1.0", "1e3", "true", "[1]", 2**63)
    ],
    "empty": [
        '{"time": 1}',
        '{"time": -1, "states": null}',
        '\n{ "states": [],\n "time": 1, "x": {"a": 1, "a": 2} } ',
    ],
    "null_key": [body(1, "a", None), body(1, ""), body(1, " \t")],
    "ok": [
        body(1, "a", "a"),
        body(1, 17),
        '{"time": 1, "states": [[null]]}',
        '{"time": 1, "states": [[]]}',
    ],
}


def test_payloads_are_classified_by_first_matching_status(spark):
    expected = {
        text: status for status, texts in BODIES_BY_STATUS.items() for text in texts
    }
    assert (
        dict(
            sorted_tuples(
                classify_payloads(payloads(spark, *expected)), "body", "status"
            )
        )
        == expected
    )


def parse_strict_json(text: str) -> tuple[bool, int | None, int | None]:
    """Parse a payload body with the json module and return (well_formed, batch_time, record_count)."""
    try:
        response = json.loads(text, parse_constant=int)
    except ValueError:
        return False, None, None
    states = response.get("states") if isinstance(response, dict) else 0
    if states is not None and not (
        isinstance(states, list) and all(isinstance(record, list) for record in states)
    ):
        return False, None, None
    if type(response.get("time")) is not int:
        return True, None, None
    return True, response["time"], None if states is None else len(states)


def test_parser_matches_json_module_on_fuzzed_payloads(spark):
    rng, bodies = random.Random(6), []
    for _ in range(5000):
        records = [
            ["a", rng.choice(["b", 'q"', "\\", "é"]), 1.5, None, [2], {"k": True}],
            [],
        ]
        text = json.dumps(
            {"time": 17, "states": records[: rng.randrange(3)]},
            indent=rng.choice([None, 0]),
        )
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", "null", *'"\\[]{},: .-0e\t'])
                + text[offset + rng.randrange(2) :]
            )
        bodies.append(text)
    parsed_df = parse_payloads(payloads(spark, *bodies))
    actual = parsed_df.selectExpr(
        "body", "well_formed", "batch_time", "array_size(states)"
    ).collect()
    assert {row.body: row[1:] for row in actual} == {
        text: parse_strict_json(text) for text in bodies
    }


def test_reads_each_response_file_as_one_payload(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps({"time": 7, "states": [SAMPLE_RECORD, SAMPLE_RECORD[:3]]}, indent=2)
    )
    (tmp_path / "b.json").write_text('{"time": 8, "states": null}')
    assert sorted_tuples(read_snapshots(spark, str(tmp_path)), "batch_time", "ord") == [
        (7, 0),
        (7, 1),
    ]

    (tmp_path / "c.json").write_text('{"states": []}')
    with pytest.raises(PySparkException, match="malformed or has no time"):
        read_snapshots(spark, str(tmp_path)).count()
    assert read_snapshots(spark, str(tmp_path), strict=False).count() == 2


def as_value(token: str | None, kind: str) -> object:
    return token if kind in ("string", "null") else json.loads(token)


def test_read_snapshots_preserves_raw_tokens_and_types(spark, tmp_path):
    edge_case_record = r'[" a1958b", "7", 1.50, -2E+3, "say \"1\"", [1,"x"], {"k":2}]'
    (tmp_path / "a.json").write_text(
        f'{{"time": 7, "states": [{json.dumps(SAMPLE_RECORD)}, {edge_case_record}]}}'
    )
    sample_row, edge_case_row = sorted_tuples(
        read_snapshots(spark, str(tmp_path)), "ord", "state", "types"
    )
    assert list(map(as_value, *sample_row[1:])) == SAMPLE_RECORD
    assert edge_case_row[1] == [
        " a1958b",
        "7",
        "1.50",
        "-2E+3",
        'say "1"',
        '[1,"x"]',
        '{"k":2}',
    ]
    assert edge_case_row[2] == [
        "string",
        "string",
        "number",
        "number",
        "string",
        "array",
        "object",
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_read_snapshots_job_returns_all_records_from_valid_payloads(
    spark, folders, data
):
    bodies = (
        load(folders[data], "feed_payloads")
        .dropna(subset="body")
        .set_index("payload_id")
        .body
    )
    expected = {
        (payload_id, index): record
        for payload_id, text in bodies.items()
        if parse_strict_json(text)[2]
        for index, record in enumerate(json.loads(text)["states"])
    }
    actual = {
        (row.payload_id, row.ord): list(map(as_value, row.state, row.types))
        for row in feed.read_snapshots(spark, folders[data]).collect()
    }
    assert actual == expected


def test_rejects_unknown_layout(spark, tmp_path):
    with pytest.raises(ValueError, match="layout"):
        read_payloads(spark, str(tmp_path), "xml")
