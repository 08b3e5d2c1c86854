from datetime import datetime
from math import inf, nan, pi

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wakeline.functions.dates import add_hours, month_number, seconds_between
from wakeline.functions.geo import EARTH_RADIUS_NM, great_circle_nm
from wakeline.functions.kpis import Thresholds, grade
from wakeline.functions.numeric import clip, is_finite, ratio
from wakeline.functions.text import folded, stored_length


def evaluate(spark, function, *column_values):
    df = spark.createDataFrame(
        pa.table({f"c{i}": values for i, values in enumerate(column_values)})
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def test_ratio_never_raises_or_returns_nan(spark):
    numerators = [6.0, 1.0, -1.0, 1.0, 0.0, None, nan, 1.0, inf]
    denominators = [-3.0, 0.0, 0.0, -0.0, 0.0, 1.0, 1.0, None, inf]
    assert evaluate(spark, ratio, numerators, denominators) == [
        -2.0,
        inf,
        -inf,
        inf,
        None,
        None,
        None,
        None,
        None,
    ]


def test_boundary_and_missing_values_get_worse_grade(spark):
    values = [-inf, 21.099999, 21.1, 34.199999, 34.2, inf, nan, None]
    assert (
        "".join(evaluate(spark, lambda kpi: grade(kpi, 21.1, 34.2), values))
        == "AABBCCCC"
    )


def test_thresholds_must_be_ascending():
    with pytest.raises(ValueError, match="co2_per_nm"):
        Thresholds(co2_per_nm=(95.0, 58.6))


def test_month_number_requires_exact_english_name(spark):
    labels = ["January", "December", "jan", "MAY", "March ", "03", None]
    assert evaluate(spark, month_number, labels) == [
        1,
        12,
        None,
        None,
        None,
        None,
        None,
    ]


def test_is_finite_and_clip(spark):
    assert evaluate(spark, is_finite, [0.0, inf, -inf, nan, None]) == [
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(spark, lambda value: clip(value, 2.0), [-5.0, 1.0, 5.0, None]) == [
        -2.0,
        1.0,
        2.0,
        None,
    ]


def test_string_length_counts_code_points_excluding_trailing_spaces(spark):
    assert evaluate(spark, stored_length, [" a  ", "\U0001f6a2é", "a\t", None]) == [
        2,
        2,
        2,
        None,
    ]
    assert evaluate(spark, folded, [" ØRM ", "a\t"]) == ["ørm", "a\t"]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    legs = [(0.0, 179.5, 0.0, -179.5), (8.0, 0.0, -8.0, 180.0), (None, 0.0, 0.0, 0.0)]
    distances_nm = evaluate(spark, great_circle_nm, *zip(*legs))
    assert distances_nm == [
        pytest.approx(EARTH_RADIUS_NM * pi / 180),
        pytest.approx(EARTH_RADIUS_NM * pi),
        None,
    ]


def test_durations_ignore_dst_in_session_time_zone(spark_at_scale):
    start, end = (
        F.lit(text).cast("timestamp_ntz")
        for text in ("2025-03-09 01:30:00", "2025-03-09 02:30:00.25")
    )
    row = (
        spark_at_scale.range(1)
        .select(seconds_between(start, end), add_hours(start, F.lit(1.5)))
        .first()
    )
    assert tuple(row) == (3600.25, datetime(2025, 3, 9, 3))
