"""Tests for lenient type parsing and hour arithmetic. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pulsemend.functions import clock
from pulsemend.functions import values as v
from pulsemend.session import temporary_settings
from tests.support import make_df, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Assert that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        df = make_df(
            spark, f"row_index bigint, x {data_type}", [{"x": x} for x in cases]
        )
        actual = values(df.withColumn("y", expression), "y", order="row_index")
        assert dict(zip(cases, actual)) == cases

    time_zone = "America/New_York"
    overrides = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": time_zone,
    }
    with temporary_settings(spark, overrides):
        yield assert_cases


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        "134.0": 134,
        " 71.5 ": 71.5,
        "1.2e2": 120,
        "+.5": 0.5,
        "5.": 5,
        "-1E-2": -0.01,
    }
    valid |= {"1.7976931348623157e308": 1.7976931348623157e308, "1e-999": 0.0}
    invalid = [
        None,
        "",
        " ",
        "NaN",
        '"NaN"',
        "Infinity",
        "inf",
        "1e999",
        "-1e999",
        "12,5",
        "1d",
    ]
    invalid += [
        "1f",
        "err",
        "0x1p3",
        "1 2",
        "--",
        ".",
        "e5",
        "1e",
        "1-2",
        "7\n",
        "\t7",
        "٣",
    ]
    invalid += ["9" * 400]
    check(v.parse_number("x"), "string", valid | dict.fromkeys(invalid))


def test_parse_count_truncates_toward_zero_and_rejects_int32_overflow(check):
    cases = {
        "134.0": 134,
        "134.9": 134,
        "-0.9": 0,
        "abc": None,
        "2147483647.9": 2**31 - 1,
    }
    cases |= {
        "2147483648": None,
        "-2147483648.9": -(2**31),
        "-2147483649": None,
        "1e30": None,
    }
    check(v.parse_count("x"), "string", cases)


def test_parse_digits_rejects_decimal_points_and_whitespace(check):
    cases = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    check(
        v.parse_digits("x"),
        "string",
        cases | dict.fromkeys(["7.0", " 7", "1e2", str(2**63)]),
    )


def test_parse_day_accepts_only_valid_iso_dates(check):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29T25:61", "2024-02-29 x\ny"], date(2024, 2, 29)
    )
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-291",
        " 2024-02-29",
        "0000-01-01",
        "2024",
    ]
    check(
        v.parse_day("x"),
        "string",
        valid | dict.fromkeys([*invalid, "2024-02-29\n", "2024-02-29t1"]),
    )


def test_missing_value_markers_match_exactly(check):
    unchanged = {text: text for text in ("nan", " ", "NaN ", "'NaN'")}
    check(
        v.without_gaps("x"), "string", unchanged | dict.fromkeys(["", "NaN", '"NaN"'])
    )


def test_clamp_preserves_null_and_ignores_null_bound(check):
    check(
        v.clamp("x", F.lit(None), 5.0), "double", {None: None, -99.0: -99.0, 6.0: 5.0}
    )


def test_reading_time_floors_hour_even_in_dst_gap(check):
    cases = {hour: datetime(2024, 3, 10, int(hour)) for hour in (0.0, 2.9, 23.9)}
    invalid = dict.fromkeys([24.0, -0.5, -1.0, 123.0, 1e300, math.inf, math.nan, None])
    check(
        clock.reading_time(F.lit("2024-03-10").cast("date"), "x"),
        "double",
        cases | invalid,
    )


def test_history_slot_truncates_hour(check):
    cases = {
        -0.5: datetime(2024, 3, 10),
        2.5: datetime(2024, 3, 10, 2),
        -1.0: None,
        math.nan: None,
    }
    check(clock.history_slot(F.lit("2024-03-10 07:00"), "x"), "double", cases)


def test_timestamp_arithmetic_ignores_dst(check):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    hour_starts = {
        in_dst_gap: datetime(2024, 3, 10, 2),
        pre_epoch: datetime(1969, 12, 31, 23),
    }
    check(clock.start_of_hour("x"), "timestamp_ntz", hour_starts)
    seconds_past_hour = clock.seconds_between(clock.start_of_hour("x"), "x")
    check(seconds_past_hour, "timestamp_ntz", {in_dst_gap: 1800.000001})
    round_trip = clock.to_utc_ntz(F.timestamp_micros(clock.epoch_microseconds("x")))
    check(round_trip, "timestamp_ntz", {time: time for time in hour_starts})
