"""Synthetic edge-case dataset with deliberately malformed and skewed data.

Values have low cardinality, so keys collide, timestamps fall exactly on boundaries and one hot key has
a third of the rows. The log spans a night when one time zone skips an hour and another repeats one,
and one agency straddles the antimeridian.
"""

import random
from datetime import date, timedelta

from tests.builders import utc_datetime, ping_json

# 2024-03-10 00:00 UTC and 2024-03-11 14:00 UTC.
_NIGHT_EPOCH_S = 1_710_028_800
_LOG_END = 1_710_165_600

_AGENCY_NAMES = [
    ("007", "Eastmark", "America/New_York", "east", 40.0, -75.0),
    ("Île/Sud 100%", "Sud", "Africa/Casablanca", "sud", -17.0, 179.998),
    ("Idle", "Nowhere", "Asia/Kathmandu", "idle", 28.0, 84.0),
]
_NAMES = ["007", "007", "Île/Sud 100%", "Unregistered", ""]
_TRIPS = ["1", "1", "1", "01", "t é", "", "T", "t", "2", "3"]
_STOPS = ["a", "a", "A", "0072", "72", " b", "", "é", *(f"s{i}" for i in range(8))]
_ROUTES = ["5", "5", "05", "3X", "3x", "", "r6", "r7", None]
_VEHICLES = ["0000", "0000", "0000", "1", "01", "", "ü", None]
_SHAPES = ["p", "P", "dot", "gone", None]
_TIMES = [
    "02:30:00",
    "2:00:00",
    " 26:45:00 ",
    "00:00:00",
    "23:59:59",
    "100:10:00",
    "09:55:00",
    "7:00:00",
]
_TIMES += ["07:30:00", "08:15:30", "", " ", None, "7:60:00", "bad", "07:00:00\n"]
_BOUNDARY_DELAYS = [-61.0, -60.0, 120.0, 180.0, 300.0, 301.0]
_MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"[]",
    b"{}",
    b'{"id": "only"}',
    b'{"id": "not UTF-8 \xff"}',
    b'{"id": "e"} trailing',
    b'{"id": "e", "vehicle": {"stopId": "a", "timestamp": "17',
    b'{"id": "e", "vehicle": {"position": {"latitude": tru}, "stopId": "a"}}',
    b"{'id': 'single quotes'}",
    b'{"id": 7, "vehicle": {"trip": 5, "position": {"latitude": "1.5", "speed": [1]}, "timestamp": 12}}',
    b'{"id": "e", "vehicle": {"currentStopSequence": 3000000000, "timestamp": "1710028800000"}}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table except the feed snapshots."""
    rng = random.Random(seed)
    choice = rng.choice
    return {
        "agencies": _AGENCY_NAMES,
        "position_log": _generate_log_rows(rng),
        "offset_ledger": [
            ("east", "batch_job", 0, 150, utc_datetime(_NIGHT_EPOCH_S)),
            ("east", "batch_job", 1, 3, utc_datetime(_NIGHT_EPOCH_S)),
            ("east", "batch_job", 9, 5, utc_datetime(_NIGHT_EPOCH_S)),
            ("sud", "audit_job", 0, 200, utc_datetime(_NIGHT_EPOCH_S)),
            ("sandbox", "batch_job", 0, 10_000, utc_datetime(_NIGHT_EPOCH_S)),
        ],
        "delay_archive": _archive(rng),
        "stop_times": [
            (
                choice(_NAMES),
                choice([*_TRIPS, None]),
                *_random_stop_and_sequence(rng),
                choice(_TIMES),
            )
            for _ in range(330)
        ],
        "trips": [
            (
                choice(_NAMES),
                choice(_ROUTES),
                choice([*_TRIPS, None]),
                choice(['To "X", Y', "", None]),
                "0",
                shape,
            )
            for shape in _SHAPES * 9
        ],
        "routes": [
            (
                choice(_NAMES),
                choice(_ROUTES),
                choice([" 5 ", "", None]),
                "long",
                None,
                3,
                color,
            )
            for color in ["0A80FF", "##0a80ff", "red", "", None] * 6
        ],
        "stops": [
            (
                agency,
                choice([*_STOPS, None]),
                choice(['Quay, "North" ', "Ünter", "", None]),
                *_random_coordinates(rng, agency),
            )
            for agency in _NAMES * 16
        ],
        "shapes": [
            *(
                (
                    agency,
                    choice(["p", "P", None]),
                    choice([*range(12), 20_000, None]),
                    *_random_coordinates(rng, agency),
                )
                for agency in _NAMES * 14
            ),
            ("007", "dot", 1, 40.0, -75.0),
        ],
        "schedule_files": _generate_release_files(rng),
    }


def _random_stop_and_sequence(rng: random.Random) -> tuple:
    sequence = rng.randrange(len(_STOPS) - 6)
    if rng.random() < 0.25:
        return rng.choice([*_STOPS, None]), rng.choice([sequence, 40, None])
    return _STOPS[sequence], sequence


def _random_coordinates(rng: random.Random, agency: str) -> tuple:
    if rng.random() < 0.08:
        return rng.choice(
            [(0.0, 0.0), (91.0, 10.0), (None, 3.0), (40.0, None), (40.5, -75.0)]
        )
    lat, lon = _AGENCY_NAMES[0][4:] if agency == "007" else _AGENCY_NAMES[1][4:]
    lon += rng.uniform(0, 0.006)
    return lat + rng.uniform(0, 0.009), lon - 360 if lon > 180 else lon


def _generate_log_rows(rng: random.Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for topic, agency, num_partitions in [
        ("east", "007", 3),
        ("sud", "Île/Sud 100%", 1),
        ("sandbox", "", 1),
    ]:
        offsets, positions = [100] * num_partitions, {}
        for start in (
            _NIGHT_EPOCH_S + 5_400,
            _NIGHT_EPOCH_S + 16_800,
            _NIGHT_EPOCH_S + 24_000,
            _NIGHT_EPOCH_S + 93_000,
            _LOG_END - 2_100,
        ):
            for elapsed_s in range(0, 2_400, 10 if agency else 600):
                vehicle = choice(_VEHICLES)
                logged_at = start + elapsed_s // 20 * 20
                if vehicle not in positions or rng.random() < (
                    0.6 if elapsed_s < 1_500 or elapsed_s > 1_950 else 0.02
                ):
                    positions[vehicle] = _random_coordinates(rng, agency)
                clock_skew_s = choice(
                    [0] * 40 + [-1, -60, -120, -300, -600, -601, -14_400, 30]
                )
                stop, sequence = _random_stop_and_sequence(rng)
                value = ping_json(
                    choice([logged_at // 30 * 30 + clock_skew_s] * 60 + [0, None]),
                    vehicle,
                    *positions[vehicle],
                    trip=choice([*_TRIPS, "extra", None]),
                    route=choice(_ROUTES),
                    direction=choice([0, 1, None]),
                    stop=stop,
                    sequence=sequence,
                    status=choice([1, 1, "STOPPED_AT", "1", "stopped_at", 2, 10, None]),
                    speed=choice([0, 3.5, 4, -1.0, "fast", None]),
                    bearing=choice([0, 180.0, -270.5, None, None]),
                )
                partition = rng.randrange(num_partitions)
                offsets[partition] += choice([1] * 60 + [2, 9_900])
                value = choice(_MALFORMED_MESSAGES) if rng.random() < 0.04 else value
                rows.append(
                    (
                        topic,
                        partition,
                        offsets[partition],
                        utc_datetime(logged_at),
                        value,
                    )
                )
    rng.shuffle(rows)
    return rows


def _archive(rng: random.Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for _ in range(3_000):
        day = date(2024, 2, 24) + timedelta(
            choice([0, 1, 2, 3, 5, 6, 7, 8, 9, 10, 12, 13, 14, 15])
        )
        second_of_day = (
            choice([0, 0, 0, 21_600, 43_200, 84_000])
            + 60 * rng.randrange(45)
            + choice([0] * 5 + [1])
        )
        delay = choice(
            [*_BOUNDARY_DELAYS, None, *(rng.gauss(200, 300) for _ in range(9))]
        )
        rows.append(
            (
                choice(_NAMES),
                choice([day] * 40 + [None]),
                choice(_TRIPS),
                stop := choice(_STOPS),
                choice(_ROUTES),
                choice(["0", "0", "1", None]),
                rng.randrange(4),
                choice(_VEHICLES),
                choice(
                    [(day - date(1970, 1, 1)).days * 86_400 + second_of_day] * 40
                    + [None]
                ),
                choice(["2024-03-01 08:00:00", None]),
                choice(_TIMES),
                delay if delay is None or stop != "s7" else delay + 9_000,
            )
        )
    return rows + rows[:300] + [rows[1]] * 1_500


def _generate_release_files(rng: random.Random) -> list[tuple]:
    column_values_by_file = {
        "stop_times.txt": {
            "trip_id": _TRIPS[3:],
            "stop_id": _STOPS[:5],
            "stop_sequence": ["1", " 2 ", "03", "4", "-1", "1234567890", ""],
            "arrival_time": [time for time in _TIMES if time and "\n" not in time],
        },
        "trips.txt": {
            "trip_id": _TRIPS,
            "route_id": ["05"],
            "trip_headsign": ['Bay "D", west', '"', " "],
        },
        "routes.txt": {
            "route_id": ["05", "5"],
            "route_short_name": ["5", ""],
            "route_color": ["001E50"],
        },
        "stops.txt": {
            "stop_id": _STOPS,
            "stop_lat": [" 1.5 ", "NaN", "1d", "1e999"],
            "stop_lon": ["-.5"],
        },
        "shapes.txt": {
            "shape_id": ["p"],
            "shape_pt_sequence": ["10", "1.0"],
            "shape_pt_lat": ["inf", "2"],
        },
    }
    rows = []
    for release_id, agency in enumerate(_NAMES * 2):
        published_at = utc_datetime(_NIGHT_EPOCH_S + 3_600 * rng.randrange(2))
        for file_name, columns in column_values_by_file.items():
            header = rng.sample([*columns, "extra"], len(columns) + 1)
            lines = [
                [rng.choice(columns.get(name, ["x"])) for name in header]
                for _ in range(14)
            ]
            lines = [header, *lines, lines[0], lines[1][:1], [*lines[2], "surplus"], []]
            text = rng.choice(["\n", "\r\n"]).join(
                _format_csv_line(rng, fields) for fields in lines
            )
            content = rng.choice(
                [text] * 6 + ["﻿" + text] * 3 + [None, "", ",".join(header)]
            )
            rows.append(
                (len(rows), agency, release_id, published_at, file_name, content)
            )
    return rows


def _format_csv_line(rng: random.Random, fields: list[str]) -> str:
    def format_field(field: str) -> str:
        should_quote = '"' in field or "," in field or rng.random() < 0.3
        return '"' + field.replace('"', '""') + '"' if should_quote else field

    return ",".join(map(format_field, fields))
