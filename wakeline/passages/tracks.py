"""Build transponder tracks and compare tracked distances with logged distances."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.dates import seconds_between
from wakeline.functions.geo import great_circle_nm, is_valid_position
from wakeline.functions.numeric import is_positive
from wakeline.operators.dedup import keep_first
from wakeline.operators.ordered import OrderedGroups
from wakeline.passages.logs import deduplicate_passages
from wakeline.sources.scratch import materialize

FIX_KEY = ("ship_id", "reported_at")
# Deduplication keeps the first fix per key when sorted by these columns.
FIX_DEDUP_ORDER = ("received_at", "latitude", "longitude")
# Legs with an implied speed above this limit are flagged as position jumps.
MAX_KNOTS = 50.0

# Tie-break order for events with the same timestamp. It makes both passage boundaries inclusive.
_SAILED, _FIX_REACHED, _FIX_LEFT, _ARRIVED = range(4)

# Use decimals so that subtracting large cumulative distances loses no precision.
_MILES_TYPE = "decimal(24,15)"


def kept_fixes(fixes: DataFrame, *derived_keys: str) -> DataFrame:
    """Return the valid position fixes, deduplicated by ship and timestamp.

    ``derived_keys`` are columns derived from the timestamp, such as its date. Adding them to the
    deduplication key enables predicate pushdown on those columns.
    """
    return keep_first(
        fixes.filter(is_valid_position("latitude", "longitude")),
        [*FIX_KEY, *derived_keys],
        FIX_DEDUP_ORDER,
    )


def leg_columns(window: WindowSpec) -> dict[str, Column]:
    """Return expressions for the previous fix's timestamp (``left_at``) and the distance from it (``miles``)."""
    prev_position = [F.lag(name).over(window) for name in ("latitude", "longitude")]
    miles = great_circle_nm(*prev_position, F.col("latitude"), F.col("longitude"))
    return {"left_at": F.lag("reported_at").over(window), "miles": miles}


def build_track_legs(fixes: DataFrame) -> DataFrame:
    """Return each valid, deduplicated fix with the leg from the ship's previous fix."""
    track = materialize(
        kept_fixes(fixes.select(*FIX_KEY, *FIX_DEDUP_ORDER)).drop("received_at")
    )
    return (
        OrderedGroups.of(track, ["ship_id"], ["reported_at"])
        .look_back(1, leg_columns)
        .rows
    )


def find_impossible_legs(fixes: DataFrame, max_knots: float = MAX_KNOTS) -> DataFrame:
    """Return legs whose implied speed exceeds ``max_knots``. These legs inflate tracked distances."""
    knots = F.try_divide(
        F.col("miles") * 3600, seconds_between("left_at", "reported_at")
    )
    legs = build_track_legs(fixes).select(
        "ship_id", "left_at", "reported_at", "miles", knots.alias("knots")
    )
    return legs.filter(F.col("knots") > max_knots)


def compute_tracked_distances(passages: DataFrame, fixes: DataFrame) -> DataFrame:
    """Compare tracked and logged distance for each passage with at least two fixes.

    To avoid a range join, passages and fixes are unioned into one event timeline per ship. Each
    passage's distance and fix count are the differences between the running totals at its start
    and end. The cost stays linear regardless of how many passages overlap.
    """
    valid_passages = passages.filter(
        F.isnotnull("ship_id") & (F.col("arrived_at") > F.col("sailed_at"))
    )
    passage_events = deduplicate_passages(
        valid_passages, "ship_id", "sailed_at", "arrived_at", "distance"
    ).select(
        "ship_id",
        "passage_id",
        "distance",
        _explode_events({_SAILED: "sailed_at", _ARRIVED: "arrived_at"}),
    )
    leg_events = build_track_legs(fixes).select(
        "ship_id",
        "miles",
        _explode_events({_FIX_LEFT: "left_at", _FIX_REACHED: "reported_at"}),
    )
    timeline = materialize(
        leg_events.filter(F.isnotnull("moment")).unionByName(
            passage_events, allowMissingColumns=True
        )
    )

    def when_event(event: int, value: Column | str | int) -> Column:
        return F.when(
            F.col("event") == event, F.col(value) if isinstance(value, str) else value
        )

    increments = {
        "fixes_seen": when_event(_FIX_REACHED, 1).otherwise(0),
        "miles_finished": F.coalesce(when_event(_FIX_REACHED, "miles"), F.lit(0)).cast(
            _MILES_TYPE
        ),
        "miles_begun": F.coalesce(when_event(_FIX_LEFT, "miles"), F.lit(0)).cast(
            _MILES_TYPE
        ),
    }
    cumulative = OrderedGroups.of(
        timeline, ["ship_id"], ["moment", "event", "passage_id"]
    ).running_totals(increments)
    by_passage = cumulative.rows.filter(F.isnotnull("passage_id")).groupBy("passage_id")
    # Subtract legs started before departure from legs finished by arrival to count only legs fully within the passage.
    miles = F.max(when_event(_ARRIVED, "miles_finished")) - F.max(
        when_event(_SAILED, "miles_begun")
    )
    distances = by_passage.agg(
        (F.max("fixes_seen") - F.min("fixes_seen")).alias("fixes"),
        miles.cast("double").alias("tracked_distance"),
        F.max("distance").alias("logged_distance"),
    )
    ratio = F.when(
        is_positive("logged_distance"),
        F.try_divide("tracked_distance", "logged_distance"),
    )
    return distances.filter(F.col("fixes") >= 2).withColumn("distance_ratio", ratio)


def _explode_events(timestamp_cols: dict[int, str]) -> Column:
    events = [
        F.struct(F.lit(event).alias("event"), F.col(name).alias("moment"))
        for event, name in timestamp_cols.items()
    ]
    return F.inline(F.array(*events))
