"""Detect skewed groups that are too large for one task and compute their slice boundaries.

Sampling only affects how work is distributed, never the results: operators built on this module
return the same rows for any set of boundaries, however unbalanced.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.sources.scratch import materialize_with_count

MIN_SLICE_ROWS_SETTING = "spark.wakeline.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000

# Approximate upper limit on the slice count, regardless of input size. This bounds the number of
# boundaries, the sample they are taken from, and every table with one row per slice.
MAX_SLICES = 32768
_MIN_SLICES = 128
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 40


def group_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes the group keys. Collisions are harmless: the groups just share boundaries."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


@dataclass(frozen=True)
class SkewedGroups:
    """The groups of a DataFrame that span at least two slices."""

    keys: Sequence[str]
    row_count: int
    # Estimated fraction of all rows that belong to skewed groups.
    share: float
    # Slice count per skewed group, keyed by group hash, largest first.
    slices: dict[int, int]
    # Distinct boundaries about one slice apart, ascending: the group hash, then each order column, as JSON.
    cuts: list[tuple[str, ...]]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def contains_row(self) -> Column:
        """Return whether the row belongs to a skewed group."""
        return F.expr(
            f"{group_hash_sql(self.keys)} IN ({', '.join(f'{group_hash}L' for group_hash in self.slices)})"
        )

    def slices_of_row(self) -> Column:
        """Return the slice count of the row's group."""
        map_entries = ", ".join(
            f"{group_hash}L, {num_slices}"
            for group_hash, num_slices in self.slices.items()
        )
        return F.when(
            self.contains_row(),
            F.expr(f"map({map_entries})[{group_hash_sql(self.keys)}]"),
        ).otherwise(1)


class Sample(NamedTuple):
    """A materialized random ``fraction`` of an input with approximately ``row_count`` rows."""

    rows: DataFrame
    fraction: float
    row_count: int


def draw_sample(df: DataFrame) -> Sample:
    """Sample a DataFrame of unknown size in one scan, at a rate high enough for the minimum slice size."""
    fraction = min(_SAMPLES_PER_SLICE / _compute_rows_per_slice(df, 0), 1.0)
    sampled_df, sample_size = materialize_with_count(df.sample(fraction, seed=1))
    return Sample(sampled_df, fraction, round(sample_size / fraction))


def find_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
    sample: Sample | None = None,
) -> SkewedGroups:
    """Find skewed groups and their slice boundaries by sampling the key and order columns.

    Takes one pass to count the rows, unless ``row_count`` is given, and one to sample them. Neither
    shuffles the input. Passing a ``sample`` of ``df``, or of a superset of it, skips both passes: it
    is downsampled to the required rate, and its estimated row count is used.
    """
    df, fraction, row_count = sample or (df, 1.0, row_count)
    row_count = df.count() if row_count is None else row_count
    rows_per_slice = _compute_rows_per_slice(df, row_count)
    if row_count < 2 * rows_per_slice:
        return SkewedGroups(keys, row_count, 0.0, {}, [])

    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sort_keys_df = df.select(F.expr(group_hash_sql(keys)).alias("_group"), *order_by)
    sampled_df = sort_keys_df.sample(step / rows_per_slice / fraction, seed=0)
    group_window = Window.partitionBy("_group").orderBy("_group", *order_by)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = sampled_df.withColumns(
        {
            "_nth": F.row_number().over(group_window),
            "_size": F.count("*").over(full_window),
        }
    )
    boundary_rows = sorted(
        numbered_df.filter((F.col("_size") >= 2 * step) & (F.col("_nth") % step == 0))
        .select("_group", "_nth", *[F.to_json(F.array(name)) for name in order_by])
        .collect()
    )
    slice_counts = dict(Counter(row["_group"] for row in boundary_rows).most_common())
    boundaries = [
        (str(group_hash), *[json_array[1:-1] for json_array in values])
        for group_hash, _, *values in boundary_rows
    ]
    return SkewedGroups(
        keys,
        row_count,
        len(boundary_rows) * rows_per_slice / row_count,
        slice_counts,
        list(dict.fromkeys(boundaries)),
    )


def _compute_rows_per_slice(df: DataFrame, row_count: int) -> int:
    conf = df.sparkSession.conf
    slices_for_parallelism = _SLICES_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    # The square root balances the cost of planning all slices against the cost of sorting a few.
    num_slices = min(
        max(slices_for_parallelism, math.isqrt(row_count), _MIN_SLICES), MAX_SLICES
    )
    return max(
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))),
        row_count // num_slices + 1,
    )
