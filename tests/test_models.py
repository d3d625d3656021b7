"""Test the models against NumPy reference implementations or held-out data."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsemend.models import bmi, rhythms
from pulsemend.models.calories import predict_calories
from pulsemend.models.chained import impute_jointly
from pulsemend.models.clipping import clip_until_stable
from pulsemend.models.effects import impute_from_effects
from pulsemend.models.mahalanobis import FEATURE_COLUMNS, MahalanobisModel
from pulsemend.plans import models
from pulsemend.plans.sql_parts import DOCUMENTS, READINGS
from pulsemend.schema import MEASURES
from pulsemend.sources.tables import read_table
from tests.support import make_df, reading, run_sql, values


def load_readings(data_dir) -> pd.DataFrame:
    return run_sql(f"FROM {READINGS} ORDER BY reading_id", data_dir).to_pandas()


def expected_clipped_row(samples):
    n_values, passes = len(samples), 0
    while len(samples) > 1:
        mean, stddev = statistics.fmean(samples), statistics.stdev(samples)
        inliers = [x for x in samples if abs(x - mean) <= 3 * stddev + 0.000001]
        if inliers == samples:
            return (
                n_values,
                passes,
                len(samples),
                mean,
                stddev,
                mean - 3 * stddev,
                mean + 3 * stddev,
            )
        samples, passes = inliers, passes + 1
    return 1, 0, 1, samples[0], None, None, None


def test_sigma_clipping_matches_reference_implementation(
    spark, any_data_dir, either_path
):
    batches = load_readings(any_data_dir).dropna(subset="bpm").groupby("batch_id").bpm
    actual = values(models.sigma_clip_until_stable(spark, any_data_dir))
    assert actual == [
        pytest.approx((batch_id, *expected_clipped_row(list(bpm))))
        for batch_id, bpm in batches
    ]


def test_clipping_iterates_until_no_outliers_remain(spark, either_path):
    bpm = [70.0] * 20 + [70 + 10.0**power for power in range(6)]
    df = make_df(spark, "batch_readings", [reading(bpm=x) for x in bpm])
    assert values(clip_until_stable(df, ["batch_id"])) == [
        (0, 26, 6, 20, 70, 0, 70, 70)
    ]


def ridge_fills(readings):
    valid = readings.dropna(subset="time")
    has_bpm = valid.bpm.notna().to_numpy()
    design = pd.get_dummies(valid[["id", "time"]].astype(str)).to_numpy(float)
    train_design = design[has_bpm]
    mean = valid.bpm.mean()
    regularized_gram = train_design.T @ train_design + np.eye(train_design.shape[1])
    effects = np.linalg.solve(
        regularized_gram, train_design.T @ (valid.bpm[has_bpm] - mean)
    )
    has_both_effects = design @ train_design.any(axis=0) == 2
    predictions = np.where(has_both_effects, mean + design @ effects, None)
    return dict(zip(valid.reading_id[~has_bpm], predictions[~has_bpm]))


def test_effects_match_closed_form_ridge_solution(spark, any_data_dir):
    readings = load_readings(any_data_dir)
    actual = values(
        models.subject_hour_effects(spark, any_data_dir), "reading_id", "bpm_fill"
    )
    assert dict(actual) == pytest.approx(
        ridge_fills(readings) if len(readings) else {}, abs=1e-8
    )


def test_effects_are_solved_iteratively_above_max_direct_slots(spark):
    bpm = {("a", 0): 60.0, ("a", 1): 64.0, ("b", 1): 90.0, ("b", 2): 250.0}
    bpm |= {("c", 2): 71.0, ("c", 3): 55.0}
    missing = dict.fromkeys([("a", 3), ("c", 0), ("stranger", 0), ("a", 9)])
    samples = [*bpm.items(), *missing.items(), (("a", 0), 61.0)]
    df = make_df(
        spark,
        "batch_readings",
        [reading(h, id=subject_id, bpm=x) for (subject_id, h), x in samples],
    )
    actual = values(
        impute_from_effects(df, max_direct_slots=2), "reading_id", "bpm_fill"
    )
    assert dict(actual) == pytest.approx(ridge_fills(df.toPandas()), abs=1e-7)


def test_iterative_solver_converges_with_many_slots(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "batch_readings")
    actual = values(
        impute_from_effects(df, max_direct_slots=2), "reading_id", "bpm_fill"
    )
    assert df.select("time").distinct().count() > 36
    assert dict(actual) == pytest.approx(
        ridge_fills(load_readings(awkward_dir)), abs=1e-6
    )


def test_chained_imputation_preserves_stddev_and_correlations(spark):
    rng = np.random.default_rng(0)
    latent_factor = rng.normal(size=(20_000, 1))
    noise = rng.normal(size=(20_000, 5)) * [20, 5, 2, 8, 2]
    ground_truth = pd.DataFrame(100 + 10 * latent_factor + noise, columns=MEASURES)
    masked = ground_truth.mask(rng.random(ground_truth.shape) < 0.4)
    df = spark.createDataFrame(masked.reset_index(names="reading_id"))
    imputed = impute_jointly(df).orderBy("reading_id").toPandas()[list(MEASURES)]

    assert np.allclose(imputed.std(), ground_truth.std(), rtol=0.02)
    assert np.allclose(imputed.corr(), ground_truth.corr(), atol=0.02)
    assert not np.allclose(
        masked.fillna(masked.mean()).corr(), ground_truth.corr(), atol=0.2
    )


def test_chained_imputation_fills_missing_and_preserves_observed_values(
    spark, any_data_dir
):
    original = load_readings(any_data_dir)[list(MEASURES)]
    actual = (
        models.chained_regression_fill(spark, any_data_dir)
        .orderBy("reading_id")
        .toPandas()
    )
    imputed = actual[list(MEASURES)].astype(float)
    assert np.isfinite(imputed).all(axis=None)
    assert imputed.mask(original.isna()).equals(original)
    assert list(actual.n_filled) == list(original.isna().sum(axis=1))


def test_calorie_model_beats_mean_baseline_on_held_out_dates(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    actual = (
        models.learned_calorie_fill(spark, data_dir).orderBy("reading_id").toPandas()
    )
    dates = load_readings(data_dir).date
    train, test = (actual[actual.role == role] for role in ("train", "test"))

    assert dates[test.index].nunique() == dates.nunique() // 4
    assert dates[train.index].max() < dates[test.index].min()
    assert actual.predicted.between(0, math.inf, inclusive="left").all()
    baseline_mae = (test.calories - train.calories.mean()).abs().mean()
    assert (test.calories - test.predicted).abs().mean() < 0.6 * baseline_mae


def test_held_out_calories_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    readings = read_table(spark, awkward_dir, "batch_readings")
    is_last_date = F.col("date") == readings.agg(F.max("date")).first()[0]
    altered_calories = F.when(is_last_date, 5.0).otherwise(F.col("calories"))
    altered_df = readings.withColumn("calories", altered_calories)
    first, second = (
        values(predict_calories(df, str(tmp_path / name)), "reading_id", "predicted")
        for name, df in {"first": readings, "second": altered_df.repartition(3)}.items()
    )
    assert first == second


def test_predicts_zero_when_all_calories_are_missing(spark, tmp_path):
    df = make_df(
        spark, "batch_readings", [reading(calories=None), reading(calories=math.nan)]
    )
    predictions = predict_calories(df, str(tmp_path / "model"))
    assert values(predictions, "role", "predicted") == [("fill", 0)] * 2


def test_bmi_model_beats_majority_class_baseline(spark, data_root):
    actual = models.learned_bmi_fill(spark, f"{data_root}/sf0.1").toPandas()
    labelled = actual.dropna(subset="known_bmi")
    assert set(actual.predicted_bmi) <= set(labelled.known_bmi)
    baseline_accuracy = labelled.known_bmi.value_counts(normalize=True).max()
    assert (
        labelled.known_bmi == labelled.predicted_bmi
    ).mean() > baseline_accuracy + 0.2


def test_subject_bmi_label_does_not_leak_into_own_prediction(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.01", "batch_readings")
    subject_id, _, predicted = bmi.predict_bmi_bands(readings).first()
    is_subject = F.col("id") == subject_id
    relabelled_df = readings.withColumn(
        "bmi", F.when(is_subject, "unique").otherwise(F.col("bmi"))
    )
    actual = bmi.predict_bmi_bands(relabelled_df).where(is_subject)
    assert values(actual) == [(subject_id, "unique", predicted)]


@pytest.mark.parametrize(
    ("bands", "predicted"),
    [([], []), (["<19", None], [None, "<19"]), (["<19", ">=30"], [">=30", "<19"])],
)
def test_bmi_model_handles_very_few_subjects(spark, bands, predicted):
    rows = [
        reading(id=str(i), bmi=band) for i, band in enumerate(bands) for _ in range(24)
    ]
    actual = bmi.predict_bmi_bands(
        make_df(spark, "batch_readings", rows + [reading(id="brief")] * 23)
    )
    assert values(actual, "predicted_bmi", order="id") == predicted


def lloyd_cost(points, rng):
    centroids = rng.choice(points, 4, replace=False)
    for _ in range(100):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = sq_distances.argmin(axis=1)
        centroids = np.array(
            [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
        )
    return sq_distances.min(axis=1).sum()


def test_each_kmeans_restart_is_scored_on_all_profiles(spark):
    points = np.random.default_rng(0).random((3000, rhythms.DAY_HOURS)) ** 4
    rows = [{"id": str(i), "profile": point} for i, point in enumerate(points.tolist())]
    profiles = make_df(spark, "id string, profile array<double>", rows)
    centroids, costs = rhythms.run_kmeans_restarts(
        profiles, rhythms.init_centroids(profiles, 3, seed=0)
    )
    sq_distances = ((points[:, None, None, :] - centroids) ** 2).sum(axis=3)
    assert len(set(costs)) > 20 and np.allclose(
        costs, sq_distances.min(axis=2).sum(axis=0)
    )


def test_evaluations_and_mean_profiles_are_written(
    spark, data_root, tmp_path, monkeypatch
):
    def read_output(*path_parts):
        return pd.read_parquet(tmp_path.joinpath(*path_parts))

    data_dir = f"{data_root}/sf0.01"
    monkeypatch.setattr(
        models, "new_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    subjects = models.daily_rhythm_clusters(spark, data_dir).toPandas()
    calories = models.learned_calorie_fill(spark, data_dir).toPandas()
    bands = models.learned_bmi_fill(spark, data_dir).toPandas()

    clusters = read_output("rhythms").set_index("cluster")
    assert dict(clusters.n_subjects) == dict(subjects.cluster.value_counts())
    assert {len(profile) for profile in clusters.mean_profile} == {24}
    test_set = calories[calories.role == "test"]
    metrics = read_output("calorie-model", "evaluation")
    assert metrics.n_test[0] == len(test_set)
    assert metrics.model_error[0] == pytest.approx(
        (test_set.calories - test_set.predicted).abs().mean()
    )
    labelled = bands.dropna(subset="known_bmi")
    accuracy = (labelled.known_bmi == labelled.predicted_bmi).mean()
    assert read_output("bmi-evaluation").accuracy[0] == pytest.approx(accuracy)


def test_clustering_cost_is_close_to_best_of_ten_restarts(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    valid = load_readings(data_dir).dropna(subset=["time", "steps"])
    profiles = (
        (valid.steps > 0)
        .groupby([valid.id, valid.time.dt.hour])
        .mean()
        .unstack()
        .dropna()
    )
    profiles_df = rhythms.build_activity_profiles(
        read_table(spark, data_dir, "batch_readings")
    )
    clustered_df = rhythms.cluster_profiles(profiles_df)
    actual = clustered_df.toPandas().set_index("id").sort_index()

    assert list(actual.index) == list(profiles.index) and set(actual.cluster) == {
        0,
        1,
        2,
        3,
    }
    residuals = profiles - profiles.groupby(actual.cluster).transform("mean")
    assert np.allclose(actual.sq_distance, (residuals**2).sum(axis=1))
    rng = np.random.default_rng(1)
    best_cost = min(lloyd_cost(profiles.to_numpy(), rng) for _ in range(10))
    assert actual.sq_distance.sum() <= 1.05 * best_cost


def test_identical_profiles_share_a_cluster(spark, empty_dir):
    rows = [
        reading(h, id=f"s{i}", steps=int(h % 2 == i % 2))
        for i in range(5)
        for h in range(24)
    ]
    profiles = rhythms.build_activity_profiles(make_df(spark, "batch_readings", rows))
    actual = rhythms.cluster_profiles(profiles)
    assert values(actual, "cluster", order="id") in ([0, 1, 0, 1, 0], [1, 0, 1, 0, 1])
    assert set(values(actual, "sq_distance")) == {0}
    assert models.daily_rhythm_clusters(spark, empty_dir).isEmpty()


def test_mahalanobis_scores(spark, awkward_dir):
    train = (
        run_sql(f"FROM {DOCUMENTS}", awkward_dir)
        .to_pandas()[list(FEATURE_COLUMNS)]
        .dropna()
    )
    deviations = (
        load_readings(awkward_dir)[list(FEATURE_COLUMNS)].dropna() - train.mean()
    )
    scores = (deviations.to_numpy() @ np.linalg.inv(train.cov()) * deviations).sum(
        axis=1
    )
    assert values(models.multivariate_outliers(spark, awkward_dir)) == [
        (i, pytest.approx(score), score > 18.467) for i, score in scores.items()
    ]


@pytest.mark.parametrize(
    ("distance", "n_rows", "is_defined"),
    [
        ("distance * 1e-9", 99, True),
        ("0.1D", 99, False),
        ("0.7 * steps", 99, False),
        ("distance", 4, False),
    ],
)
def test_singular_covariance_yields_null_scores(
    spark, tmp_path, distance, n_rows, is_defined
):
    noise = np.random.default_rng(0).normal(70, 9, (n_rows, len(FEATURE_COLUMNS)))
    df = spark.createDataFrame(pd.DataFrame(noise, columns=FEATURE_COLUMNS))
    df = df.withColumn("distance", F.expr(distance))
    MahalanobisModel.fit(df).save(spark, str(tmp_path / "model"))
    scored_df = MahalanobisModel.load(spark, str(tmp_path / "model")).score(df)
    assert {score is not None for score in values(scored_df, "score")} == {is_defined}
