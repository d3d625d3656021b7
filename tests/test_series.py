"""Test edge cases of the per-subject time series operators."""

import math

import pytest

from pulsemend.operators.series import interpolate_hourly, find_trailing_outliers
from tests.support import at, make_df, reading, values


def make_bpm_series(spark, points):
    return make_df(
        spark, "batch_readings", [reading(hour, bpm=bpm) for hour, bpm in points]
    )


def test_interpolates_gaps_of_up_to_six_hours(spark):
    interpolated_df = interpolate_hourly(
        make_bpm_series(spark, [(0, 50.0), (0.5, 70.0), (6, 66.0), (13, 90.0)])
    )
    expected_segment = [(at(hour), 60 + hour, 0 < hour < 6) for hour in range(7)]
    assert values(interpolated_df, "time", "bpm", "interpolated") == [
        *expected_segment,
        (at(13), 90, False),
    ]


@pytest.mark.parametrize(("hour", "is_flagged"), [(0, False), (72, True), (73, False)])
def test_baseline_window_includes_start_and_excludes_end(spark, hour, is_flagged):
    points = [(0, 60.0 + i % 2) for i in range(11)] + [(hour, 200.0)]
    assert find_trailing_outliers(make_bpm_series(spark, points)).count() == is_flagged


def test_stuck_sensor_baseline_has_zero_stddev(spark):
    stuck_points = [(hour, 171.3) for hour in range(40)] + [(40, 171.300002)]
    normal_points = [(hour, 60.7) for hour in range(200, 300)]
    outliers_df = find_trailing_outliers(
        make_bpm_series(spark, stuck_points + normal_points)
    )
    assert values(outliers_df, "time", "n_baseline", "baseline_stddev") == [
        (at(40), 40, 0)
    ]


def test_duplicates_are_counted_and_null_ids_share_a_baseline(spark, either_path):
    baseline_rows = [
        reading(hour, id=None, bpm=bpm) for hour in (0, 0.5, 1) for bpm in (59.0, 61.0)
    ] * 2
    invalid_rows = [reading(1, id=None, bpm=bpm) for bpm in (None, math.nan, math.inf)]
    outlier_rows = [reading(2, id=None, bpm=200.0, reading_id=99)] * 2
    other_rows = [
        reading(2, id=None, bpm=60.0),
        reading(id=None, time=None),
        reading(2, bpm=200.0),
    ]
    outliers_df = find_trailing_outliers(
        make_df(
            spark,
            "batch_readings",
            baseline_rows + invalid_rows + outlier_rows + other_rows,
        )
    )
    assert (
        values(outliers_df, "reading_id", "n_baseline", "baseline_mean")
        == [(99, 12, 60)] * 2
    )
