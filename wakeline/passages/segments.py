"""Split transponder tracks into stopped and under-way segments, and distinguish faulty fixes from log errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.dates import seconds_between
from wakeline.functions.geo import is_valid_position
from wakeline.functions.numeric import is_non_negative, is_positive
from wakeline.operators.dedup import keep_first
from wakeline.operators.joins import lookup
from wakeline.operators.ordered import OrderedGroups
from wakeline.passages.logs import deduplicate_passages
from wakeline.passages.tracks import (
    FIX_KEY,
    FIX_DEDUP_ORDER,
    MAX_KNOTS,
    kept_fixes,
    leg_columns,
)
from wakeline.sources.scratch import materialize
from wakeline.sources.table import Table

_STOPPED_BELOW_KNOTS = 0.5
_MAX_GAP_SECONDS = 6 * 3600
_MIN_COVERAGE = 0.5
_PLAUSIBLE_RATIOS = (0.8, 1.25)


def segment_tracks(fixes_df: DataFrame) -> DataFrame:
    """Sessionize each ship's fixes into ``stopped`` and ``under_way`` segments, splitting on gaps over six hours.

    Returns one row per segment with its first position and the ``distance`` sailed, excluding jumps.
    Fixes without a valid position or speed are ignored, and a ship's fixes with the same timestamp
    are deduplicated to the first received.
    """
    valid_df = fixes_df.filter(
        is_valid_position("latitude", "longitude") & is_non_negative("speed_knots")
    )
    state = F.when(F.col("speed_knots") < _STOPPED_BELOW_KNOTS, "stopped").otherwise(
        "under_way"
    )
    tracks_df = materialize(
        keep_first(valid_df, FIX_KEY, [*FIX_DEDUP_ORDER, "speed_knots"]).withColumn(
            "state", state
        )
    )
    ordered_legs = OrderedGroups.of(tracks_df, ["ship_id"], ["reported_at"]).look_back(
        1,
        lambda window: leg_columns(window)
        | {"state_before": F.lag("state").over(window)},
    )
    is_same_segment = F.col("state").eqNullSafe(F.col("state_before")) & (
        _leg_seconds() <= _MAX_GAP_SECONDS
    )
    numbered_df = ordered_legs.running_totals(
        {"segment": (~is_same_segment).cast("int")}
    ).rows
    segments_df = numbered_df.groupBy("ship_id", "segment").agg(
        F.min("reported_at").alias("started_at"),
        F.max("reported_at").alias("ended_at"),
        F.max("state").alias("state"),
        F.count("*").alias("fixes"),
        *[
            F.min_by(name, "reported_at").alias(name)
            for name in ("latitude", "longitude")
        ],
        F.sum(
            F.when(is_same_segment & ~_is_jump(), F.col("miles")).otherwise(0.0)
        ).alias("distance"),
    )
    return segments_df.drop("segment")


def diagnose_distances(
    passages_df: DataFrame, fixes_df: DataFrame, quarantine_table: Table
) -> DataFrame:
    """Report whether the track or the logged distance is suspect for each passage with at least two fixes.

    A fix is faulty if all its adjacent legs are jumps, and is appended to ``quarantine_table``. The
    remaining track is compared with the logged distance, prorated by time coverage. The ``verdict`` is
    ``suspect_log``, ``undecided`` (low coverage or remaining jumps), ``faulty_fixes`` or ``sound``.
    """
    valid_df = passages_df.filter(F.col("arrived_at") > F.col("sailed_at"))
    deduplicated_df = materialize(
        deduplicate_passages(valid_df, "ship_id", "sailed_at", "arrived_at", "distance")
    )
    legs_df = materialize(
        _build_passage_legs(_join_fixes_to_passages(deduplicated_df, fixes_df))
    )

    endpoint_time = F.explode(F.array("left_at", "reported_at")).alias("reported_at")
    endpoints_df = legs_df.filter(F.isnotnull("left_at")).select(
        "passage_id", endpoint_time, _is_jump().alias("jump")
    )
    fault_flags_df = endpoints_df.groupBy("passage_id", "reported_at").agg(
        F.bool_and("jump").alias("faulty")
    )
    flagged_fixes_df = materialize(
        legs_df.drop("left_at", "miles").join(
            fault_flags_df, ["passage_id", "reported_at"]
        )
    )
    quarantine_table.append_once(flagged_fixes_df.filter("faulty").drop("faulty"))

    fix_counts_df = flagged_fixes_df.groupBy("passage_id").agg(
        F.count("*").alias("fixes"), F.count_if("faulty").alias("faulty_fixes")
    )
    clean_legs_by_passage = _build_passage_legs(
        flagged_fixes_df.filter("NOT faulty")
    ).groupBy("passage_id")
    track_stats_df = clean_legs_by_passage.agg(
        F.sum("miles").alias("clean_distance"),
        F.min("reported_at").alias("heard_from"),
        F.max("reported_at").alias("heard_until"),
        F.bool_or(_is_jump()).alias("still_jumps"),
    )
    coverage = seconds_between("heard_from", "heard_until") / seconds_between(
        "sailed_at", "arrived_at"
    )
    comparison_df = (
        fix_counts_df.join(deduplicated_df, "passage_id")
        .join(track_stats_df, "passage_id", "left")
        .withColumn("coverage", coverage)
    )
    distance_ratio = F.try_divide(
        "clean_distance", F.col("coverage") * F.col("distance")
    )
    verdict = (
        F.when(F.isnull("distance") | ~is_positive("distance"), "suspect_log")
        .when((F.col("coverage") < _MIN_COVERAGE) | F.col("still_jumps"), "undecided")
        .when(~distance_ratio.between(*_PLAUSIBLE_RATIOS), "suspect_log")
        .when(F.col("faulty_fixes") > 0, "faulty_fixes")
        .otherwise("sound")
    )
    measures = ["clean_distance", "coverage"]
    return comparison_df.fillna(0.0, measures).select(
        *fix_counts_df.columns, *measures, verdict.alias("verdict")
    )


def _join_fixes_to_passages(passages_df: DataFrame, fixes_df: DataFrame) -> DataFrame:
    """Range join fixes to passages by time, using ship and day as join keys to limit the comparisons."""
    passage_days_df = passages_df.withColumn(
        "day", F.explode(F.sequence(F.to_date("sailed_at"), F.to_date("arrived_at")))
    )
    intervals = F.collect_list(F.struct("passage_id", "sailed_at", "arrived_at")).alias(
        "spans"
    )
    dated_fixes_df = materialize(
        kept_fixes(fixes_df.select(*FIX_KEY, *FIX_DEDUP_ORDER))
    ).withColumn("day", F.to_date("reported_at"))
    joined_df = lookup(
        dated_fixes_df,
        passage_days_df.groupBy("ship_id", "day").agg(intervals),
        ["ship_id", "day"],
        "inner",
    )
    matching_intervals = F.filter(
        "spans",
        lambda interval: F.col("reported_at").between(
            interval.sailed_at, interval.arrived_at
        ),
    )
    passage_id = F.explode(matching_intervals.passage_id).alias("passage_id")
    return materialize(joined_df.select(passage_id, *FIX_KEY, "latitude", "longitude"))


def _build_passage_legs(tracks_df: DataFrame) -> DataFrame:
    return (
        OrderedGroups.of(tracks_df, ["passage_id"], ["reported_at"])
        .look_back(1, leg_columns)
        .rows
    )


def _leg_seconds() -> Column:
    return seconds_between("left_at", "reported_at")


def _is_jump() -> Column:
    return F.col("miles") * 3600 > MAX_KNOTS * _leg_seconds()
