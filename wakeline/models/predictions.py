"""Fuel, grade and arrival time forecasts and anomaly detection, built on ``RateModel``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.dates import add_hours, seconds_between
from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.numeric import is_positive
from wakeline.functions.text import folded
from wakeline.models.effects import log_per_mile
from wakeline.models.rates import RateModel
from wakeline.operators.ordered import OrderedGroups
from wakeline.passages.logs import deduplicate_passages
from wakeline.sources.scratch import materialize

_VOYAGE_FEATURES = (
    "month_label",
    "fuel_label",
    "weather_label",
    "efficiency",
    "efficiency_known",
)
_PASSAGE_FEATURES = ("weather_label", "load", "load_known")
_MIN_SPREAD = 1e-6


def fit_voyage_model(
    train_df: DataFrame, target_col: str = "fuel_consumption"
) -> RateModel:
    """Fit a voyage fuel or CO2 model on ship, route, distance, month, fuel type, weather and engine efficiency."""
    return RateModel.fit(_with_voyage_features(train_df), target_col, _VOYAGE_FEATURES)


def predict_voyages(
    model: RateModel, voyages_df: DataFrame, prediction_col: str
) -> DataFrame:
    """Add a prediction for each voyage using a model from :func:`fit_voyage_model`."""
    return model.predict(_with_voyage_features(voyages_df), prediction_col).drop(
        *_VOYAGE_FEATURES
    )


def forecast_grades(
    train_df: DataFrame,
    voyages_df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add CO2 grade probabilities (``p_a``, ``p_b``, ``p_c``) and the most likely grade as ``predicted_grade``.

    Grades are bins of CO2 per mile, so a regression model predicts the underlying value. Probabilities
    assume a logistic error distribution around the log prediction, scaled to the training errors.
    """
    model = fit_voyage_model(train_df, "co2_emissions")
    fitted_df = predict_voyages(model, train_df, "expected_co2")
    median_error = fitted_df.agg(
        F.percentile_approx(_abs_log_error("co2_emissions", "expected_co2"), 0.5, 1000)
    ).first()[0]
    scale = max(median_error or 0.0, _MIN_SPREAD) / math.log(3)

    cdf_lower, cdf_upper = (
        1 / (1 + F.exp((log_per_mile("expected_co2") - math.log(bound)) / scale))
        for bound in thresholds.co2_per_nm
    )
    probabilities_df = predict_voyages(model, voyages_df, "expected_co2").withColumns(
        {"p_a": cdf_lower, "p_b": cdf_upper - cdf_lower, "p_c": 1 - cdf_upper}
    )
    predicted_grade = F.when(F.col("p_a") >= F.greatest("p_b", "p_c"), "A").when(
        F.col("p_b") >= F.col("p_c"), "B"
    )
    return probabilities_df.withColumn(
        "predicted_grade", predicted_grade.otherwise("C")
    ).drop("expected_co2")


def detect_fuel_anomalies(voyages_df: DataFrame, flag_one_in: int = 100) -> DataFrame:
    """Score voyages by the absolute log error of predicted fuel use, and flag the top ``1 / flag_one_in``."""
    predictions_df = predict_voyages(
        fit_voyage_model(voyages_df), voyages_df, "expected_fuel"
    )
    score = _abs_log_error("fuel_consumption", "expected_fuel")
    scored_df = materialize(
        predictions_df.select(
            "src_seq", "fuel_consumption", "expected_fuel", score.alias("score")
        )
    )

    # Finding the cutoff row sorts only one range of scores, whereas ranking would require a full sort.
    order_by = ["negated_score", "src_seq"]
    sortable_df = scored_df.withColumn("negated_score", -F.col("score"))
    is_cutoff = F.ceil(F.col("rows_total") / flag_one_in).between(
        F.col("rows_below") + 1, F.col("rows_through")
    )
    cutoff_df = (
        OrderedGroups.of(sortable_df, [], order_by)
        .distribution(is_cutoff)
        .filter(is_cutoff)
    )
    is_flagged = F.struct(*order_by) <= cutoff_df.select(F.struct(*order_by)).scalar()
    return sortable_df.select(*scored_df.columns, is_flagged.alias("flagged"))


def forecast_arrivals(passages_df: DataFrame, cut_off: str) -> DataFrame:
    """Predict arrivals of passages departing on or after ``cut_off``, training on those that arrived before it."""
    hours = seconds_between("sailed_at", "arrived_at") / 3600
    load_factor = F.try_divide("cargo_tonnes", "deadweight_tonnes")
    deduplicated_df = deduplicate_passages(
        passages_df.filter(is_positive("distance")).drop("co2_emissions")
    )
    features_df = materialize(
        deduplicated_df.withColumns(
            {
                "actual_hours": F.when(hours > 0, hours),
                "weather_label": folded("weather_conditions"),
            }
            | _build_bounded_feature("load", load_factor, 0, 1.5, step=0.25)
        )
    )
    cutoff_ts = F.lit(cut_off).cast("timestamp_ntz")
    train_df = features_df.filter(
        F.isnotnull("actual_hours") & (F.col("arrived_at") < cutoff_ts)
    )
    model = RateModel.fit(train_df, "actual_hours", _PASSAGE_FEATURES)
    predictions_df = model.predict(
        features_df.filter(F.col("sailed_at") >= cutoff_ts), "predicted_hours"
    )
    arrival = add_hours("sailed_at", "predicted_hours").alias("predicted_arrival")
    return predictions_df.select(
        "passage_id", "actual_hours", "predicted_hours", arrival
    )


def _with_voyage_features(voyages_df: DataFrame) -> DataFrame:
    categorical_cols = {
        "month_label": "month",
        "fuel_label": "fuel_type",
        "weather_label": "weather_conditions",
    }
    efficiency = _build_bounded_feature(
        "efficiency", F.col("engine_efficiency"), 1, 100, step=10
    )
    return voyages_df.withColumns(
        {name: folded(source) for name, source in categorical_cols.items()} | efficiency
    )


def _build_bounded_feature(
    name: str, value: Column, low: float, high: float, step: float
) -> dict[str, Column]:
    """Build a feature in units of ``step``, null outside ``[low, high]``, and a ``{name}_known`` indicator.

    The indicator lets the model treat missing or out-of-range values as typical.
    """
    scaled = F.when(value.between(low, high), value / step)
    return {name: scaled, f"{name}_known": scaled.isNotNull()}


def _abs_log_error(actual_col: str, prediction_col: str) -> Column:
    return F.abs(F.log(actual_col) - F.log(prediction_col))
