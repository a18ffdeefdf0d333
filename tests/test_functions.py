"""Example-based tests for time, geometry and label expressions."""

import math
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import make_df
from timepoint.functions import clock, geo, labels

PHOENIX = "America/Phoenix"
NEW_YORK = "America/New_York"


def evaluate(spark, schema, rows, function):
    df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def compute_delays(spark, rows):
    def delay_expr(zone, observed_at, text):
        return clock.arrival_delay(
            observed_at,
            clock.local_date(observed_at, zone),
            clock.schedule_seconds(text),
            zone,
        )

    return evaluate(spark, "zone string, seen bigint, text string", rows, delay_expr)


def test_arrival_delay_uses_nearest_service_day(spark):
    cases = {
        "late": (PHOENIX, 1704898950, "08:00:00", 150),
        "early": (PHOENIX, 1704898740, "08:00:00", -60),
        "late across midnight": (PHOENIX, 1704956580, "23:58:00", 300),
        "early across midnight": (PHOENIX, 1704956340, "24:02:00", -180),
        "overnight hour": (PHOENIX, 1704960900, "25:10:00", 300),
        "a tie goes to the earlier day": (PHOENIX, 1704942000, "08:00:00", 43200),
        "13 hours late reads as 11 early": (PHOENIX, 1704945600, "08:00:00", -39600),
        "one-digit hour": (PHOENIX, 1704895560, "7:05:00", 60),
        "skipped hour": (NEW_YORK, 1710056100, "02:30:00", 300),
        "repeated hour": (NEW_YORK, 1730612100, "01:30:00", 300),
        "day with a clock change": (NEW_YORK, 1710129780, "23:58:00", 300),
        "malformed": (PHOENIX, 1704898950, "bad", None),
    }
    actual = compute_delays(spark, [case[:3] for case in cases.values()])
    assert dict(zip(cases, actual, strict=True)) == {
        name: case[3] for name, case in cases.items()
    }


known_delay_cases = st.tuples(
    st.sampled_from(
        [
            PHOENIX,
            NEW_YORK,
            "Africa/Casablanca",
            "Asia/Kathmandu",
            "Australia/Lord_Howe",
        ]
    ),
    st.dates(date(2024, 3, 8), date(2024, 4, 15)),
    st.integers(0, 30 * clock.HOUR),
    st.integers(-11 * clock.HOUR, 11 * clock.HOUR),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(known_delay_cases, min_size=30, max_size=60))
def test_arrival_delay_recovers_known_delay(spark, cases):
    rows = []
    for zone, day, scheduled, delay in cases:
        scheduled_at = datetime(
            day.year, day.month, day.day, tzinfo=ZoneInfo(zone)
        ) + timedelta(seconds=scheduled)
        text = f"{scheduled // 3600}:{scheduled // 60 % 60:02}:{scheduled % 60:02}"
        rows.append((zone, int(scheduled_at.timestamp()) + delay, text))
    assert compute_delays(spark, rows) == [case[3] for case in cases]


def test_schedule_times_are_classified_as_valid_blank_or_malformed(spark):
    texts = [
        " 100:00:01 ",
        "0:00:00",
        None,
        "  ",
        "7:60:00",
        "1000:00:00",
        "07:00",
        "07:00:00\n",
        "٧:00:00",
    ]
    assert (
        evaluate(spark, "t string", texts, clock.schedule_seconds)
        == [360_001, 0] + [None] * 7
    )
    assert (
        evaluate(spark, "t string", texts, clock.is_blank)
        == [False] * 2 + [True] * 2 + [False] * 5
    )
    assert (
        evaluate(spark, "t string", texts, clock.is_malformed)
        == [False] * 4 + [True] * 5
    )


def test_time_formatting_ignores_session_time_zone(spark):
    # 02:30 on this day does not exist in the session time zone (DST gap).
    seconds = [1710037800, 1710028800, 1710072240, None]
    clock_labels = evaluate(spark, "s bigint", seconds, clock.clock_label)
    assert clock_labels == ["2:30 AM", "12:00 AM", "12:04 PM", None]
    assert (
        evaluate(spark, "s bigint", seconds, clock.utc_text)[0]
        == "2024-03-10T02:30:00Z"
    )
    assert evaluate(spark, "s bigint", [90_600], clock.time_text) == ["01:10:00"]
    assert evaluate(spark, "d date", [date(2024, 3, 5)], clock.day_label) == ["05 Mar"]


def test_pre_epoch_timestamps_round_down(spark):
    assert evaluate(
        spark, "s bigint", [-1, 0, 299], lambda s: clock.floor_to(s, 300)
    ) == [-300, 0, 0]
    assert evaluate(spark, "s bigint", [-1], clock.date_of) == [date(1969, 12, 31)]


def test_epoch_seconds_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        clock.epoch_seconds(datetime(2024, 3, 1))


def test_spark_and_python_distances_match(spark):
    pairs = [
        (33.4, -112.0, 33.40899, -112.0),
        (0.0, 179.9995, 0.0, -179.9995),
        (10.0, 20.0, -10.0, -160.0),
    ]
    expected = pytest.approx([999.642, 111.195, math.pi * geo.EARTH_RADIUS_M], abs=0.2)
    *actual, null_distance = evaluate(
        spark,
        "a double, b double, c double, d double",
        [*pairs, (None, 1.0, 1.0, 1.0)],
        geo.distance_m,
    )
    assert actual == expected and null_distance is None
    assert [geo.metres_between(*pair) for pair in pairs] == expected
    assert geo.metres_between(0, 0, math.inf, 0) == math.inf


def test_flipped_bearings_are_never_negative(spark):
    assert evaluate(
        spark, "b double", [0.0, 180.0, -270.0, 725.0], geo.flip_bearing
    ) == [180, 0, 270, 185]


def test_hex_colors_convert_to_rgb_and_css(spark):
    colors = ["0A80FF", "##0a80ff", "red", "0A80F", "", None]
    assert (
        evaluate(spark, "c string", colors, labels.rgb_color)
        == [[10, 128, 255]] * 2 + [None] * 4
    )
    assert evaluate(spark, "c string", ["0A80FF", "", None], labels.css_color) == [
        "#0A80FF",
        None,
        None,
    ]
