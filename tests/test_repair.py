"""Test outlier capping and imputation on batches whose results can be computed by hand."""

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pulsemend.operators import labels
from pulsemend.operators.repair import cap_iqr, repair, repair_bounded_groups
from pulsemend.plans import repair as plans
from pulsemend.rules import BLANK_LABEL_RULES, STANDARD_RULES, CleaningRules
from pulsemend.schema import MEASURES
from pulsemend.session import LARGE_GROUP_ROWS_CONF, temporary_settings
from pulsemend.sources.tables import read_table
from tests.plain import (
    assert_repaired_with_close_quartiles,
    is_near_quantile,
    finite_values,
)
from tests.support import assert_same_table, make_df, reading, values


def repaired(spark, batches, rules=STANDARD_RULES):
    """Repair the named batches in one DataFrame and return each batch's rows in input order."""
    rows = [
        reading(**fields, id=name)
        for name, batch in batches.items()
        for fields in batch
    ]
    repaired_rows = repair(
        make_df(spark, "batch_readings", rows), ["id"], rules
    ).collect()
    return {
        name: sorted(row for row in repaired_rows if row.id == name) for name in batches
    }


def test_mean_imputation_uses_capped_values(spark, either_path):
    inliers = [
        {"calories": 10.0 * i, "steps": 90 + 10 * i, "distance": 5.0}
        for i in range(1, 11)
    ]
    outlier = {"calories": 1000.0, "steps": -900, "distance": 5.0, "bpm": 190.0}
    null_row = dict.fromkeys((*MEASURES, "bmi"))
    *unchanged, capped, imputed = repaired(
        spark, {"one": [*inliers, outlier, null_row]}
    )["one"]

    assert [{name: row[name] for name in inliers[0]} for row in unchanged] == inliers
    assert [capped[name] for name in MEASURES] == pytest.approx(
        [-1.5, 270, 5, 189.453175, -70]
    )
    means = [-1.5, 74.545455, 5, 80.85938, 125.454545]
    assert [imputed[name] for name in MEASURES] == pytest.approx(means)
    assert imputed.bmi == "21.0"


def test_degenerate_batches(spark, either_path):
    actual = repaired(
        spark,
        {
            "alone": [{"bpm": 250.0, "temperature": 36.0}],
            "no values": [{"bpm": None, "age": "", "gender": "NaN", "bmi": '"NaN"'}]
            * 4,
            "not finite": [
                {"bpm": bpm} for bpm in (60.0, math.nan, math.inf, -math.inf)
            ],
            "no spread": [{"steps": 0}] * 9 + [{"steps": 500, "temperature": 36.0}],
            "mostly gaps": [{"gender": None}] * 3 + [{"gender": "male"}],
            "tied": [{"gender": gender} for gender in ("🏃", "ﬁ", None, None)],
        },
    )
    assert [(row.bpm, row.temperature) for row in actual["alone"]] == [(250, 36)]
    defaults = {(row.bpm, row.age, row.gender, row.bmi) for row in actual["no values"]}
    assert defaults == {(0, "<30", "MALE", None)}
    assert {row.bpm for row in actual["not finite"]} == {60}
    assert (actual["no spread"][-1].steps, actual["no spread"][-1].temperature) == (
        0,
        36,
    )
    assert {row.gender for row in actual["mostly gaps"]} == {"male"}
    assert actual["tied"][-1].gender == "ﬁ"


def test_missing_labels_count_toward_mode_under_blank_label_rules(spark, either_path):
    ages = {
        "wins": ["", "", "", ">=30"],
        "ties": ["", None, "2", "2"],
        "nan": ["NaN"] * 3 + [""],
    }
    batches = {name: [{"age": age} for age in batch] for name, batch in ages.items()}
    actual = repaired(spark, batches, BLANK_LABEL_RULES)
    assert {name: [row.age for row in rows] for name, rows in actual.items()} == {
        "wins": ["less30"] * 3 + [">=30"],
        "ties": ["2"] * 4,
        "nan": ["NaN"] * 4,
    }


def test_window_quartiles_are_exact_for_all_group_sizes(spark):
    sizes = (
        spark.range(1, 41)
        .union(spark.range(120_001, 120_005))
        .withColumnRenamed("id", "n")
    )
    df = sizes.select("n", F.explode(F.sequence(F.lit(1), "n")).alias("steps"))
    quartile_cap_rules = replace(STANDARD_RULES, iqr_factor=0.0)
    capped_df = repair_bounded_groups(df, ["n"], quartile_cap_rules)
    for n, low, high in (
        capped_df.groupBy("n").agg(F.min("steps"), F.max("steps")).collect()
    ):
        assert (low, high) == (math.ceil(n / 4), math.ceil(3 * n / 4))


def test_random_label_is_uniform_over_distinct_values_and_deterministic_per_seed(spark):
    bands = F.explode(F.lit(["common"] * 8 + ["rare", "odd", None]))
    df = spark.range(3000).select("id", bands.alias("bmi"))

    def sample_labels(df, seed):
        imputed_df = labels.fill_with_random_label(
            df, ["id"], rules=replace(STANDARD_RULES, seed=seed)
        )
        return values(imputed_df.where("was_filled"), "bmi", order="id")

    baseline = sample_labels(df, 0)
    assert Counter(baseline) == pytest.approx(
        dict.fromkeys(["common", "rare", "odd"], 1000), abs=100
    )
    assert sample_labels(df.repartition(5), 0) == baseline
    assert sum(a == b for a, b in zip(baseline, sample_labels(df, 1))) == pytest.approx(
        1000, abs=100
    )


def test_extra_columns_pass_through_unless_names_collide_with_statistics(spark):
    df = make_df(
        spark, "bpm double, tide double, tide_low double", [{"tide": 1, "tide_low": 5}]
    )
    assert values(repair(df)) == [(0, 1, 5)]
    with pytest.raises(ValueError, match="bpm_low"):
        repair(df.withColumnRenamed("tide_low", "bpm_low"))


def test_invalid_rules_are_rejected():
    with pytest.raises(ValueError, match="not by both"):
        CleaningRules(sigma_measures=("steps",))
    with pytest.raises(ValueError, match="negative"):
        CleaningRules(iqr_factor=-1)


def test_whole_table_repair_uses_global_iqr_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    before = sorted(read_table(spark, data_dir, "batch_readings").collect())
    after = sorted(plans.repair_whole_table(spark, data_dir).collect())
    assert_repaired_with_close_quartiles(before, after)


def test_approximate_quartiles_are_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    batches = (
        read_table(spark, data_dir, "batch_readings").toPandas().groupby("batch_id")
    )
    estimates = plans.quartiles_approx(spark, data_dir).collect()
    assert len(estimates) == 3 * batches.ngroups
    for batch_id, measure, n, q1, q3 in estimates:
        sorted_values = sorted(finite_values(batches.get_group(batch_id)[measure]))
        assert n == len(sorted_values)
        assert is_near_quantile(q1, sorted_values, 0.25) and is_near_quantile(
            q3, sorted_values, 0.75
        )


@pytest.mark.parametrize("operator", [repair, cap_iqr])
@pytest.mark.parametrize("exact", [True, False])
def test_quartile_method_depends_on_rules_not_group_size(
    spark, data_root, operator, exact
):
    df = read_table(spark, f"{data_root}/sf0.01", "batch_readings").drop("temperature")
    rules = replace(STANDARD_RULES, exact_quartiles=exact)
    expected = operator(df, ["date"], rules).toArrow()
    with temporary_settings(spark, {LARGE_GROUP_ROWS_CONF: 100}):
        assert_same_table(operator(df, ["date"], rules), expected)
