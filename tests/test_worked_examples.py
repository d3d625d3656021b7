"""Test named queries against hand-computed results on small inputs covering each rule's edge cases."""

import math
from datetime import timedelta

import pytest

from pulsemend.cli import get_named_queries
from tests.support import DAY, RECORD, at, message, reading, values, write_tables

NAN, INF = math.nan, math.inf


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given tables, leaving all other tables empty."""
    return lambda name, **tables: get_named_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_series(field, field_values, hours=7, **overrides):
    return [reading(hours, **{field: value}, **overrides) for value in field_values]


def day(offset):
    return DAY + timedelta(days=offset)


def test_cap_iqr_uses_rank_based_quartiles_and_inclusive_fences(run):
    # The quartiles (ranks 2 and 6 of 8) are 10 and 20, so the IQR fences are -20 and 50.
    rows = make_series("calories", [-21, 10, 11, 12, 13, 20, 50, 51, None, INF])
    rows += make_series("calories", [0, 0, 0, 9], time=None)
    actual = values(run("cap_iqr", batch_readings=rows), "calories", order="reading_id")
    assert actual == [-20, 10, 11, 12, 13, 20, 50, 50, None, None, 0, 0, 0, 0]


def test_cap_sigma_includes_outlier_in_statistics_and_requires_two_values(run):
    rows = make_series("bpm", [60] * 15 + [76, NAN]) + [
        reading(bpm=300, gender="female")
    ]
    rows += [reading(bpm=None, age=""), reading(bpm=None, age='"NaN"')]
    actual = [row[1:] for row in values(run("cap_sigma", batch_readings=rows))][14:]
    expected = [
        (60, 61, 4),
        (73, 61, 4),
        (None, 61, 4),
        (300, 300, None),
        *[(None,) * 3] * 2,
    ]
    assert actual == [pytest.approx(row) for row in expected]


def test_fill_mean_does_not_round_and_falls_back_to_zero(run):
    rows = make_series("steps", [1, 2, None], bpm=INF) + [reading(8, steps=900)]
    actual = values(
        run("fill_mean", batch_readings=rows), "reading_id", "steps", "bpm", "n_filled"
    )
    assert actual == [(0, 1, 0, 1), (1, 2, 0, 1), (2, 1.5, 0, 2), (3, 900, 70, 0)]


def test_fill_mode_breaks_ties_by_code_point_and_excludes_missing_values(run):
    rows = make_series("gender", ["male", "Other", "", "NaN", '"NaN"']) + [
        reading(30, gender=None)
    ]
    result_df = run("fill_mode", batch_readings=rows)
    assert values(result_df, "gender", order="reading_id") == [
        "male",
        *["Other"] * 4,
        "MALE",
    ]
    assert (
        values(result_df, "gender_filled", order="reading_id")
        == [False] * 2 + [True] * 4
    )


def test_quartile_fences_counts_only_values_strictly_outside_fences(run):
    rows = make_series("calories", [-3, 1, 2, 2, 5]) + [reading(30, calories=NAN)]
    assert values(
        run("quartile_fences", batch_readings=rows).filter("measure = 'calories'")
    ) == [
        ("2024-02-12", "calories", 5, 1, 2, -2, 5, 1, 0),
        ("2024-02-13", "calories", 0, None, None, None, None, 0, 0),
        ("all", "calories", 5, 1, 2, -2, 5, 1, 0),
    ]


def test_category_frequencies_ranks_null_last_among_ties(run):
    rows = make_series("bmi", ["", None, "b", "b", "B", "B", "a"]) + [
        reading(bmi="a", id="bob")
    ]
    result_df = run("category_frequencies", batch_readings=rows).filter("field = 'bmi'")
    actual = values(result_df, "freq_rank", "label", "n_subjects", "share")
    assert actual == [
        (1, "B", 1, 0.25),
        (2, "a", 2, 0.25),
        (3, "b", 1, 0.25),
        (4, None, 1, 0.25),
    ]


def test_arrival_lateness_uses_exclusive_one_hour_threshold(run):
    arrival_times = [at(8) + timedelta(seconds=lag) for lag in (-0.5, 0, 3600, 3600.5)]
    rows = make_series("received_at", arrival_times) + [reading(time=None, batch_id=1)]
    actual = values(run("arrival_lateness", batch_readings=rows))
    assert actual == [
        (0, 4, 1, 1, 1, 0, 3600.5, 3600.5),
        (1, 1, 0, 0, 0, None, None, None),
    ]


def test_ingest_funnel_checks_sparsity_before_missing_keys(run):
    records = [RECORD, RECORD | {"hour": "24"}, RECORD | {"id": ""}, {"bpm": 1}, None]
    messages = [message(payload) for payload in (records, [], None, "[{")]
    actual = values(run("ingest_funnel", topic_messages=messages))
    assert actual == [("vitals", DAY, 4, 2, 5, 2, 1, 2, 1)]


def test_missing_value_profile_matches_markers_without_trimming(run):
    raw_values = [
        None,
        "",
        "NaN",
        '"NaN"',
        " NaN",
        "2147483648",
        "2147483647.9",
        " 1e2 ",
    ]
    rows = [
        RECORD | {"steps": value, "age": value, "received_at": at(1)}
        for value in raw_values
    ]
    result_df = run("missing_value_profile", wire_readings=rows).filter(
        "field in ('age', 'steps')"
    )
    assert values(result_df) == [
        (DAY, "age", 1, 1, 1, 1, 0, 4),
        (DAY, "steps", 1, 1, 1, 1, 2, 2),
    ]


def test_missing_field_patterns_accepts_five_present_fields_regardless_of_text(run):
    five_fields = {"id": "", "date": "junk", "hour": 99.0, "bpm": INF, "age": "NaN"}
    rows = [
        five_fields,
        five_fields,
        five_fields | {"bpm": NAN},
        five_fields | {"id": None, "bmi": "x"},
    ]
    assert values(run("missing_field_patterns", history_rows=rows)) == [
        ("00110010101", 5, 1, 0.25, 0, False),
        ("10110000100", 4, 1, 0.25, 1, False),
        ("10110010100", 5, 2, 0.5, 1, True),
    ]


def test_hour_slot_coverage_truncates_toward_zero(run):
    subject_hours = [
        ("ann", -0.5),
        (None, 0.9),
        ("ann", 23.9),
        ("bob", 23.0),
        ("cy", 24.0),
        ("cy", -1.0),
    ]
    rows = [
        {"id": subject_id, "date": "2024-02-12T09", "hour": hour}
        for subject_id, hour in subject_hours
    ]
    actual = values(run("hour_slot_coverage", history_rows=rows))
    assert actual == [(at(0), 1, 2, 1, 1, 0), (at(23), 2, 2, 2, 1, 22)]


def test_offset_gaps_uses_duplicates_closest_in_time_to_gap(run):
    messages = [
        message(None, offset_no=offset, sent_at=at(i))
        for i, offset in enumerate([4, 5, 5, 8, 8])
    ]
    assert values(run("offset_gaps", topic_messages=messages)) == [
        ("vitals", 0, 6, 7, 2, at(2), at(3))
    ]


def test_consumer_backlog_uses_earliest_commit_for_offset_ranges_of_any_length(run):
    hours_by_offset = {-5: 0.25, 2**40 - 1: 0.5, 2**40: 0.75, 7: 3.5}
    messages = [
        message(None, offset_no=offset, sent_at=at(hours))
        for offset, hours in hours_by_offset.items()
    ]
    offset_ranges = [
        (-(2**63), 2**40, at(2)),
        (-5, -4, at(1)),
        (2**40, 2**63 - 1, None),
    ]
    fields = ("topic", "partition_no", "from_offset", "until_offset", "committed_at")
    consumed = [
        dict(zip(fields, ("vitals", 0, *offset_range)))
        for offset_range in offset_ranges
    ]
    assert values(
        run("consumer_backlog", topic_messages=messages, consumed_ranges=consumed)
    ) == [
        ("vitals", at(0), 3, 0, 3, at(0.25), None),
        ("vitals", at(1), 0, 1, 2, at(0.5), 2700),
        ("vitals", at(2), 0, 1, 1, at(0.75), 5400),
        ("vitals", at(3), 1, 1, 1, at(0.75), 0),
    ]


def test_fill_method_backtest_uses_leave_one_out(run):
    rows = [reading(1, bpm=60), reading(2, bpm=66), reading(2, bpm=72, id="bob")]
    assert values(
        run("fill_method_backtest", batch_readings=rows).filter("measure = 'bpm'")
    ) == [
        ("bpm", "batch", 3, 6, math.sqrt(54)),
        ("bpm", "subject", 2, 6, 6),
        ("bpm", "subject_hour", 0, None, None),
    ]


def test_distribution_drift_counts_ties_in_both_samples(run):
    rows = make_series("bpm", [1, 2]) + [reading(30, bpm=NAN)]
    stored_rows = make_series("bpm", [1, 2, 2, 3])
    result_df = run(
        "distribution_drift", batch_readings=rows, stored_readings=stored_rows
    )
    actual = values(result_df.filter("measure = 'bpm'"))
    assert actual == [(DAY, "bpm", 2, 4, 0.25), (day(1), "bpm", 0, 4, None)]


def test_measure_correlations_are_weakened_by_mean_imputation(run):
    pairs = [(60, 1), (62, 3), (None, 1), (None, 3)]
    rows = [reading(bpm=bpm, temperature=temperature) for bpm, temperature in pairs]
    actual = {
        row[:2]: row[2:]
        for row in values(run("measure_correlations", batch_readings=rows))
    }
    assert actual["bpm", "temperature"] == pytest.approx((2, 1, math.sqrt(0.5)))
    assert actual["calories", "temperature"] == (4, None, None) and len(actual) == 10


def test_repair_audit_log_ignores_changes_below_tolerance(run):
    rows = make_series("calories", [5] * 6 + [4, 5.0000005, 5.000002, NAN])
    assert values(run("repair_audit_log", batch_readings=rows)) == [
        (6, "calories", 0, "cap_low", 4, 5),
        (8, "calories", 0, "cap_high", 5.000002, 5),
        (9, "calories", 0, "fill", None, 5),
    ]


def test_repair_scope_comparison_averages_over_all_rows(run):
    rows = [reading(1, bpm=None), reading(2, bpm=60), reading(1, bpm=90, batch_id=1)]
    result_df = run("repair_scope_comparison", batch_readings=rows).filter(
        "measure < 'd'"
    )
    assert values(result_df) == [
        (DAY, "bpm", 3, 1, 10, 30),
        (DAY, "calories", 3, 0, 0, 0),
    ]


def test_baseline_caps_only_readings_in_matching_hour(run):
    stored_rows = make_series("calories", [10, 10, 20, 90])
    rows = make_series("calories", [51, None]) + make_series(
        "calories", [51, None], hours=8
    )
    result_df = run(
        "stream_repair_from_baseline", batch_readings=rows, stored_readings=stored_rows
    )
    assert values(result_df, "calories", order="reading_id") == [50, 22.5, 51, 0]


def test_messages_with_identical_payloads_are_each_stored_once_across_restart(run):
    messages = [message([RECORD, RECORD | {"bpm": ""}])] * 3 + [message("oops")]
    actual = values(run("stream_resume_after_stop", topic_messages=messages))
    assert actual == [
        (message_id, 2, -3, 161, 200, 140, 268) for message_id in range(3)
    ]
