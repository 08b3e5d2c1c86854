"""Compare fitted results with brute-force pandas implementations and evaluate predictions on held-out rows."""

import math
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import LARGE_SCALE_CONF
from tests.frames import read_valid_voyages, read_frame
from tests.records import create_dataset_df
from wakeline.catalog import get_area_queries
from wakeline.models import queries
from wakeline.models.clusters import SHIP_FEATURES, cluster_operating_profiles
from wakeline.session import run_concurrently, settings_applied
from wakeline.sources.datasets import dataset_path, read_dataset

# Maximum allowed model error as a fraction of the naive baseline's error.
ERROR_SHARE = 0.65


def run_all_models(spark, data_dir):
    """Return each model's result as a pandas DataFrame. The queries are small, so they run concurrently."""
    models = get_area_queries("models")
    actions = [
        lambda query=query: query(spark, data_dir).toArrow().to_pandas()
        for query in models.values()
    ]
    return dict(zip(models, run_concurrently(spark, *actions)))


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    @cache
    def get_results(data_dir):
        with settings_applied(
            spark, LARGE_SCALE_CONF if data_dir == awkward_dir else {}
        ):
            return run_all_models(spark, data_dir)

    return get_results


def index_by_src_seq(result):
    return result.set_index("src_seq").sort_index()


def rows_by_key(result, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in result.itertuples(index=False)
    }


def assert_all_positive(values):
    assert (np.isfinite(values) & (values > 0)).all()


def test_ship_and_route_effects(results, data_dir):
    voyages = read_valid_voyages(data_dir).dropna(subset=["ship_id", "route_id"])
    y = np.log(voyages.fuel_per_nm) - np.log(voyages.fuel_per_nm).mean()
    route_effect = 0
    for _ in range(10):
        ship_effect = (y - route_effect).groupby(voyages.ship_id).transform("mean")
        route_effect = (y - ship_effect).groupby(voyages.route_id).transform("mean")
    expected = {
        (factor, level): (len(group), pytest.approx(math.exp(group.iloc[0]), rel=1e-9))
        for factor, effect in (("ship", ship_effect), ("route", route_effect))
        for level, group in effect.groupby(voyages[f"{factor}_id"])
    }
    assert rows_by_key(results(data_dir)["ship_route_effects"], 2) == expected


def test_natural_breaks(results, data_dir):
    expected = {}
    for kpi, thresholds in (
        ("fuel_per_nm", [21.1, 34.2]),
        ("co2_per_nm", [58.6, 95.0]),
    ):
        values = read_valid_voyages(data_dir)[kpi]
        for _ in range(10):
            means = values.groupby(np.digitize(values, thresholds)).mean().values
            thresholds = (means[1:] + means[:-1]) / 2 if len(means) == 3 else thresholds
        for bin_index, (grade, upper_bound) in enumerate(
            zip("ABC", [*thresholds, math.inf])
        ):
            bin_values = values[np.digitize(values, thresholds) == bin_index]
            expected[kpi, grade] = pytest.approx(
                (upper_bound, len(bin_values), bin_values.mean()), rel=1e-9
            )
    assert (
        rows_by_key(
            results(data_dir)["natural_grade_breaks"].fillna({"upper_cut": math.inf}), 2
        )
        == expected
    )


def fit_huber_curve(distances, fuel):
    x = np.log(distances)
    y = np.log(fuel)
    weights = np.ones(len(fuel))
    for _ in range(500):
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weights))
        weights = 0.3 / np.maximum(abs(y - intercept - slope * x), 0.3)
    return math.exp(intercept), slope


def test_ship_profiles_have_low_within_cluster_variance(results, sample_dir):
    ships = (
        results(sample_dir)["ship_profile_clusters"].set_index("ship_id").sort_index()
    )
    voyages = read_valid_voyages(sample_dir).dropna(subset=["engine_efficiency"])
    means = voyages.groupby("ship_id").mean(numeric_only=True)[
        voyages.groupby("ship_id").size() >= 5
    ]
    rate_features = [
        means.fuel_consumption / means.distance,
        means.co2_emissions / means.distance,
    ]
    assert np.allclose(
        ships[list(SHIP_FEATURES)],
        np.column_stack([*rate_features, means.distance, means.engine_efficiency]),
    )

    scaled_features = ships[list(SHIP_FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = scaled_features.groupby(ships.cluster).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == ships.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(ships)), ships.cluster].sum()
        <= 0.6 * (scaled_features.values**2).sum()
    )


@pytest.mark.parametrize("places", [1, 2, 4])
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, places):
    defaults = {
        "fuel_consumption": 8.0,
        "co2_emissions": 16.0,
        "engine_efficiency": 80.0,
    }
    rows = [
        defaults | {"ship_id": f"S{i}", "distance": 2.0 ** min(i, places - 1)}
        for i in range(30)
    ] * 5
    clusters = {
        row.cluster
        for row in cluster_operating_profiles(
            create_dataset_df(spark, "voyages", rows)
        ).collect()
    }
    assert clusters == set(range(places))


def test_fuel_model_outperforms_median_rate_baseline(results, sample_dir):
    voyages = read_valid_voyages(sample_dir)
    predictions = index_by_src_seq(results(sample_dir)["fuel_consumption_model"])
    assert list(predictions.held_out) == list(voyages.index % 5 == 0)
    assert_all_positive(predictions.predicted_fuel)
    baseline = voyages.distance * voyages.fuel_per_nm[~predictions.held_out].median()
    actual = voyages.fuel_consumption[predictions.held_out]
    error, baseline_error = (
        abs(predicted / actual - 1).median()
        for predicted in (predictions.predicted_fuel, baseline)
    )
    assert error <= ERROR_SHARE * baseline_error


def test_grade_classifier_outperforms_majority_class_and_is_calibrated(
    results, sample_dir
):
    predictions = index_by_src_seq(results(sample_dir)["grade_classifier"])
    probabilities = predictions[["p_a", "p_b", "p_c"]].values
    assert list(predictions.index) == list(read_valid_voyages(sample_dir).index)
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert list(predictions.predicted_grade) == [
        "ABC"[class_index] for class_index in probabilities.argmax(axis=1)
    ]

    held_out = predictions[predictions.held_out]
    majority_class = predictions.co2_grade[~predictions.held_out].mode()[0]
    error = (held_out.predicted_grade != held_out.co2_grade).mean()
    assert error <= ERROR_SHARE * (held_out.co2_grade != majority_class).mean()
    assert 1 - probabilities[predictions.held_out].max(axis=1).mean() == pytest.approx(
        error, abs=0.04
    )


def test_anomaly_model_flags_top_one_percent_and_most_extreme_outliers(
    results, sample_dir
):
    voyages = read_valid_voyages(sample_dir)
    scored = index_by_src_seq(results(sample_dir)["fuel_anomaly_model"])
    assert np.allclose(
        scored.score, abs(np.log(voyages.fuel_consumption / scored.expected_fuel))
    )
    assert set(scored.index[scored.flagged]) == set(
        scored.score.nlargest(math.ceil(len(voyages) / 100)).index
    )
    assert (
        scored.score.median()
        <= ERROR_SHARE
        * abs(np.log(voyages.fuel_per_nm / voyages.fuel_per_nm.median())).median()
    )

    rates_by_ship = voyages.groupby("ship_id").fuel_per_nm
    is_extreme_outlier = (rates_by_ship.transform("size") >= 10) & ~(
        voyages.fuel_per_nm / rates_by_ship.transform("median")
    ).between(0.2, 5)
    assert scored.flagged[is_extreme_outlier].mean() >= 0.8


def test_arrival_model_outperforms_median_speed_baseline(results, sample_dir):
    logs = (
        read_frame(sample_dir, "passage_logs")
        .drop_duplicates()
        .query("distance > 0")
        .set_index("passage_id")
    )
    hours = ((logs.arrived_at - logs.sailed_at).dt.total_seconds() / 3600).where(
        lambda hours: hours > 0
    )
    baseline = (
        logs.distance * (hours / logs.distance)[logs.arrived_at < "2025-09-01"].median()
    )

    predictions = results(sample_dir)["arrival_time_model"].set_index("passage_id")
    assert sorted(predictions.index) == sorted(
        logs.index[logs.sailed_at >= "2025-09-01"]
    )
    assert np.allclose(
        predictions.actual_hours, hours[predictions.index], equal_nan=True
    )
    assert_all_positive(predictions.predicted_hours)
    predicted_duration = (
        predictions.predicted_arrival - logs.sailed_at[predictions.index]
    )
    assert (
        abs(predicted_duration - pd.to_timedelta(predictions.predicted_hours, "h"))
        < pd.Timedelta(seconds=1)
    ).all()
    error, baseline_error = (
        abs(predicted - predictions.actual_hours).median()
        for predicted in (predictions.predicted_hours, baseline)
    )
    assert error <= ERROR_SHARE * baseline_error


def test_edge_case_rows_get_valid_predictions(results, awkward_dir):
    model_results = results(awkward_dir)
    voyages = read_valid_voyages(awkward_dir)
    for name in ("fuel_consumption_model", "grade_classifier", "fuel_anomaly_model"):
        assert list(index_by_src_seq(model_results[name]).index) == list(voyages.index)
    anomalies = index_by_src_seq(model_results["fuel_anomaly_model"])
    assert set(anomalies.index[anomalies.flagged]) == set(
        anomalies.score.nlargest(math.ceil(len(voyages) / 100)).index
    )
    assert_all_positive(anomalies.expected_fuel)
    assert_all_positive(model_results["fuel_consumption_model"].predicted_fuel)
    assert_all_positive(model_results["arrival_time_model"].predicted_hours)
    assert np.allclose(model_results["grade_classifier"].eval("p_a + p_b + p_c"), 1)


def test_held_out_targets_do_not_leak_into_predictions(
    spark, results, awkward_dir, tmp_path
):
    multiplier = F.when(F.col("src_seq") % 5 == 0, 50).otherwise(1)
    scaled_targets = {
        name: F.col(name) * multiplier for name in ("fuel_consumption", "co2_emissions")
    }
    perturbed_df = read_dataset(spark, awkward_dir, "voyages").withColumns(
        scaled_targets
    )
    perturbed_df.write.parquet(dataset_path(str(tmp_path), "voyages"))

    fuel_predictions, grade_predictions = run_concurrently(
        spark,
        lambda: index_by_src_seq(
            queries.fuel_consumption_model(spark, str(tmp_path)).toPandas()
        ),
        lambda: index_by_src_seq(
            queries.grade_classifier(spark, str(tmp_path)).toPandas()
        ),
    )
    assert np.allclose(
        fuel_predictions.predicted_fuel,
        index_by_src_seq(results(awkward_dir)["fuel_consumption_model"]).predicted_fuel,
    )
    assert np.allclose(
        grade_predictions.p_b,
        index_by_src_seq(results(awkward_dir)["grade_classifier"]).p_b,
    )


def test_models_accept_empty_input(results, empty_dir):
    row_counts = {name: len(result) for name, result in results(empty_dir).items()}
    assert row_counts == dict.fromkeys(row_counts, 0) | {"natural_grade_breaks": 6}
