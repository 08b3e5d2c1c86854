from datetime import datetime

import pytest

from tests.compare import collect_sorted_rows
from tests.records import create_dataset_df
from wakeline.passages.intensity import compute_intensity_ratings
from wakeline.passages.queries import annual_carbon_intensity, carbon_intensity_rating


def rate_ship_years(spark, *ship_years):
    """Compute ratings from one passage per (ship_id, ship_type, year, tonnes, intensity) tuple."""
    passages = [
        {
            "passage_id": passage_id,
            "ship_id": ship_id,
            "ship_type": ship_type,
            "sailed_at": datetime(year, 6, 1),
            "distance": 1000.0,
            "deadweight_tonnes": tonnes,
            "co2_emissions": intensity * tonnes,
        }
        for passage_id, (ship_id, ship_type, year, tonnes, intensity) in enumerate(
            ship_years
        )
    ]
    return compute_intensity_ratings(create_dataset_df(spark, "passage_logs", passages))


def test_tankers_are_rated_against_imo_baseline(spark):
    required_intensity = 5247 * 50_000**-0.610 * 0.91
    ratios = [0.81, 0.83, 1.07, 1.09, 1.29]
    ratings_df = rate_ship_years(
        spark,
        *[
            (f"T{i}", "TANKER ", 2025, 50_000.0, required_intensity * ratio)
            for i, ratio in enumerate(ratios)
        ],
    )
    assert collect_sorted_rows(
        ratings_df,
        "rating",
        "basis",
        "required_intensity",
        "attained_ratio",
        "needs_corrective_plan",
    ) == [
        (
            rating,
            "imo",
            pytest.approx(required_intensity),
            pytest.approx(ratio),
            rating == "E",
        )
        for rating, ratio in zip("ABCDE", ratios)
    ]


def test_bulk_carrier_baseline_caps_deadweight(spark):
    ratings_df = rate_ship_years(
        spark,
        ("B1", "Bulk Carrier", 2019, 279_000.0, 2.0),
        ("B2", "Bulk Carrier", 2019, 400_000.0, 2.0),
    )
    assert (
        collect_sorted_rows(ratings_df, "required_intensity")
        == [(pytest.approx(4745 * 279_000**-0.622),)] * 2
    )


def test_d_rating_requires_corrective_plan_only_after_three_consecutive_years(spark):
    baseline = 5247 * 50_000**-0.610
    ratings_df = rate_ship_years(
        spark,
        *[
            ("T", "Tanker", year, 50_000.0, 1.1 * baseline)
            for year in (2021, 2023, 2024, 2025)
        ],
    )
    assert collect_sorted_rows(
        ratings_df, "sail_year", "rating", "needs_corrective_plan"
    ) == [
        (2021, "D", False),
        (2023, "D", False),
        (2024, "D", False),
        (2025, "D", True),
    ]


def test_types_without_imo_baseline_use_size_adjusted_fleet_baseline(spark):
    tugs = [
        (f"{tonnes}-{ratio}", "Tug", 2025, tonnes, ratio * 9000 * tonnes**-0.8)
        for tonnes in (200.0, 400.0, 800.0, 1600.0)
        for ratio in (0.5, 1.0, 2.0)
    ]
    expected = [
        (rating, "fleet", pytest.approx(ratio))
        for rating, ratio in zip("ACE", (0.5, 1.0, 2.0))
    ]
    actual = collect_sorted_rows(
        rate_ship_years(spark, *tugs), "rating", "basis", "attained_ratio"
    )
    assert actual == [row for row in expected for _ in range(4)]


def test_every_ship_year_with_non_null_intensity_is_rated(spark, data_dir):
    intensity_df = annual_carbon_intensity(spark, data_dir).dropna(subset=["intensity"])
    ratings_df = carbon_intensity_rating(spark, data_dir).dropna(
        subset=["rating", "attained_ratio"]
    )
    assert collect_sorted_rows(
        ratings_df, "ship_id", "sail_year"
    ) == collect_sorted_rows(intensity_df, "ship_id", "sail_year")
