"""Generate small, seeded, fully synthetic input tables in which nearly every row is an edge case."""

import json
import random
from datetime import datetime, timezone
from itertools import accumulate
from pathlib import Path

from tailwatch import schemas
from tests.builders import staged, write_tables

MIDNIGHT = 1_741_651_200
GAPS_S = [1, 22, 300, 300, 300, 300, 300, 307, 600, 899, 900, 901, 3600]

# A busy hub, both sides of the antimeridian, the poles, (0, 0) and out-of-range coordinates.
POSITIONS = [
    (45.0, 7.0),
    (45.3, 7.2),
    (-16.0, 179.99),
    (-16.0, -179.99),
    (89.99, 30.0),
    (-90.0, 0.0),
    (0.0, 0.0),
]
POSITIONS += [(135.0, 187.0), (20.0, 350.0), (-33.5, -70.25)]

FIELD_CHOICES = {
    "callsign": [
        None,
        "",
        "   ",
        "AB",
        "abc1",
        " ABC1 ",
        "ABC1",
        "ABC1",
        "DEF2",
        "GHI3",
        "NON4",
        "ÉÉÉ5",
        "XYZ9",
    ],
    "origin_country": [None, "", "Aland", "Aland", "ALAND", "Ödland"],
    "baro_altitude": [
        None,
        -30.0,
        0.0,
        9.144,
        *[5486.4, 9000.0, 9100.0, 9304.8, 15239.9, 15240.0, 38000.0] * 2,
    ],
    "on_ground": [None, True, True, False, False, False],
    "velocity": [None, 0.0, 250.0, 334.1, 334.2, 1800.0],
    "true_track": [None, 0.0, 271.5],
    "vertical_rate": [None, 0.0, -10.0, 10.0, -12.69, -12.7, 15.23, 15.24, -150.0],
    "squawk": [None, "", "0123", "1200", "7500", "7600", "7700", "7700", "7700A"],
}
EDGE_CASE_TOKENS = [
    None,
    "",
    " 12 ",
    "1.9",
    1.9,
    -1.9,
    "NaN",
    "1e3",
    "1,5",
    "2f",
    True,
    False,
    [],
    {},
    1e30,
]


def _generate_reports(rng: random.Random, batch_times: list[int]) -> list[dict]:
    """Generate state vectors. Aircraft ``000000`` is in every snapshot, and the last snapshot is skewed to one hub."""
    ingest_times = {
        time: [time + rng.choice([-2, 3, 3, 5000]) + rng.random() for _ in range(2)]
        for time in batch_times
    }
    rows = []

    def add_report(
        time: int, icao24: str, center: tuple[float, float], jitter: float, values: dict
    ) -> None:
        latitude, longitude = (
            round(angle + rng.uniform(-jitter, jitter), 4) for angle in center
        )
        ingested_at = datetime.fromtimestamp(
            rng.choice(ingest_times[time]), timezone.utc
        )
        position = {"latitude": latitude, "longitude": longitude}
        rows.append(
            dict(
                values,
                batch_time=time,
                icao24=icao24,
                ingested_at=ingested_at,
                **position,
            )
        )

    for icao24 in [
        "000000",
        "ABCDE1",
        "abcde1",
        " abcde1",
        "",
        *(f"c0ffe{n}" for n in range(7)),
    ]:
        values, center, is_present = {}, POSITIONS[0], True
        for time in batch_times:
            is_present = (
                icao24 == "000000"
                or time == batch_times[-1]
                or rng.random() < (0.8 if is_present else 0.1)
            )
            center = rng.choice(POSITIONS) if rng.random() < 0.3 else center
            for name, options in {
                **FIELD_CHOICES,
                "time_position": [None, time - 31, time - 30, time + 2],
            }.items():
                if name not in values or rng.random() < 0.45:
                    values[name] = rng.choice(options)
            if is_present:
                add_report(time, icao24, center, rng.choice([0, 0.03]), values)
    for i in range(len(rows) // 2):
        values = {name: rng.choice(options) for name, options in FIELD_CHOICES.items()}
        add_report(
            batch_times[-1],
            f"d{i:05x}",
            POSITIONS[0],
            rng.choice([0, 0.1, 0.4]),
            values,
        )
    return rows


def _generate_loads(
    rng: random.Random, stored_rows: list[dict], batch_times: list[int]
) -> list[list[dict]]:
    """Generate loads of new, late-arriving, replayed and already stored snapshots, with duplicate keys."""
    snapshots = [
        [batch_times[-1]],
        [600],
        [300],
        [600, 900],
        [1500],
        [1200, batch_times[3]],
        [1500],
        [90_000],
        [90_000],
    ]
    loads = []
    for candidate_times in snapshots:
        rows = [dict(rng.choice(stored_rows)) for _ in range(40)]
        for row in rows:
            time = rng.choice(candidate_times)
            row.update(
                batch_time=time if time in batch_times else batch_times[-1] + time,
                icao24=row["icao24"] or "e",
            )
            if rng.random() < 0.1:
                row.update(
                    {
                        rng.choice(["latitude", "longitude"]): None,
                        "icao24": rng.choice([None, "f"]),
                    }
                )
        loads.append(rows)
    loads[4][0].update(icao24=None, latitude=1.0, longitude=1.0)
    return loads


def _generate_payloads(rng: random.Random, loads: list[list[dict]]) -> list[dict]:
    def make_feed_record(row: dict) -> list:
        tokens = [row.get(name) for name in schemas.STATE.names[1:-1]] + [
            None,
            1.0,
            row["squawk"],
            False,
            0,
            [7],
        ]
        if rng.random() < 0.6:
            tokens[rng.randrange(3, 12)] = rng.choice(EDGE_CASE_TOKENS)
        if rng.random() < 0.2:
            tokens[1], tokens[14] = "\t\u2003DEF2\u00a0\n", 7700
        return tokens[: rng.choice([0, 6, 7, 12, 17, 17, 17, 18])]

    # Synthetic responses that are deliberately malformed.
    malformed = [
        None,
        "",
        "<html>busy</html>",
        "[[1]]",
        '{"time": 5, "states": [[',
        '{"time": 5} x',
        '{"states": []}',
    ]
    malformed += [
        '{"time": "5"}',
        '{"time": 5.0}',
        '{"time": 5, "states": 3}',
        '{"time": 5, "states": [null]}',
    ]
    bodies = [
        (1, text) for text in [*malformed, '{"time": 5}', '{"time": 5, "states": []}']
    ]
    for run_id, rows in enumerate(loads, 1):
        for start in range(0, len(rows), 8):
            response = {
                "states": list(map(make_feed_record, rows[start : start + 8])),
                "time": rows[start]["batch_time"],
            }
            bodies.append(
                (
                    run_id,
                    json.dumps(
                        {**response, "note": {"time": 1}}, indent=rng.choice([None, 1])
                    ),
                )
            )
    return [
        {"payload_id": 1000 - i, "run_id": run_id, "body": text}
        for i, (run_id, text) in enumerate(bodies)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    gaps = rng.choices(GAPS_S, k=150)
    gaps[90] = 3 * 86400 - 1200 - sum(gaps[:90])
    batch_times = list(accumulate(gaps, initial=MIDNIGHT - 6000))
    stored_rows = _generate_reports(rng, batch_times)
    loads = _generate_loads(rng, stored_rows, batch_times)
    staged_rows = [
        row for load_id, rows in enumerate(loads, 1) for row in staged(load_id, *rows)
    ]

    hubs = [
        ("HUB", 45.0, 7.0),
        ("HUB", 45.0, 7.0),
        ("AAA", 45.0, 7.004),
        ("HUB", -16.0, 179.0),
        (None, 88.0, 0.0),
    ]
    hubs += [
        (None, -33.0, -70.0),
        ("ZZZ", -33.0, -70.0),
        ("NOP", None, 3.0),
        ("OUT", 160.0, 170.0),
    ]
    carriers = [
        ("ABC", "Beta"),
        ("ABC", "Alpha"),
        ("DEF", "Alpha"),
        ("DEF", "Alpha"),
        ("NON", None),
        ("ghi", "Lower"),
    ]
    carriers += [
        (None, "Nameless"),
        ("", "Blank"),
        ("AB", "Short"),
        ("XYZ", ""),
        ("ÉÉÉ", "Other / GA"),
    ]
    airfields = [(None, 45.0, 7.0), ("NOWHERE", None, None)] + [
        (
            f"F{rng.randrange(60):02}",
            latitude + rng.uniform(-jitter, jitter),
            longitude + rng.uniform(-jitter, jitter),
        )
        for latitude, longitude in POSITIONS[:-1]
        for jitter in (0.02, 0.05, 0.05, 1.0, 2.0)
    ]
    return write_tables(
        output_dir,
        state_vectors=rng.sample(stored_rows, len(stored_rows)),
        legacy_states=[{**row, "velocity": 1.0} for row in stored_rows[:30]]
        + [{**stored_rows[0], "batch_time": -1}],
        staged_states=rng.sample(staged_rows, len(staged_rows)) + staged_rows[:20],
        feed_payloads=_generate_payloads(rng, loads),
        airports=[dict(zip(("iata", "latitude", "longitude"), hub)) for hub in hubs],
        airlines=[dict(zip(("icao", "name"), carrier)) for carrier in carriers],
        airfields=[
            dict(zip(("ident", "latitude", "longitude"), airfield))
            for airfield in airfields + airfields[2:5]
        ],
    )
