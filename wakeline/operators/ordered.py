"""Skew-tolerant window operations that split large groups across tasks.

Spark evaluates a window partition in one task, so a ship with a third of all rows, or a global
ordering, would stall a job. This module splits skewed groups into slices of consecutive rows.
The window runs per slice, and the state needed from preceding slices (a sum, a count, a few rows)
is computed in a table with a few rows per slice. Other groups are not split, and chained window
operations share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.operators.hot_groups import (
    SkewedGroups,
    Sample,
    find_skewed_groups,
    group_hash_sql,
)
from wakeline.operators.joins import null_safe_join, lookup
from wakeline.sources.scratch import materialize

_GROUP, _SLICE = "_group", "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
# Each page covers 4,096 consecutive counter values.
_PAGE_BITS = 12


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (a single group if empty) and sorted ascending by ``order`` within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: SkewedGroups
    # Row count of ``sliced`` per ``slice_column`` value, if known. Only used when there are no keys.
    slice_sizes: Mapping[int, int] | None = None

    slice_column: ClassVar[str] = _SLICE

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        sample: Sample | None = None,
    ) -> OrderedGroups:
        """Plan the slices, using ``sample`` if given. ``df`` is scanned repeatedly, so materialize expensive input."""
        skewed_groups = find_skewed_groups(df, keys, order_by, row_count, sample)
        return cls(
            _with_slice(df, keys, order_by, skewed_groups.cuts),
            keys,
            order_by,
            skewed_groups,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the internal group and slice columns."""
        return self.sliced.drop(_GROUP, _SLICE)

    @property
    def row_count(self) -> int:
        return self.hot.row_count

    def numbered(self, output_column: str, after: int = 0) -> OrderedGroups:
        """Add consecutive row numbers per group from ``after + 1``. Known ``slice_sizes`` avoid a scan and a join."""
        if self.slice_sizes and not self.keys:
            sizes = [
                self.slice_sizes.get(slice_id, 0)
                for slice_id in range(max(self.slice_sizes))
            ]
            offsets_sql = _array_literal(
                [str(offset) for offset in accumulate(sizes, initial=after)], "bigint"
            )
            row_number = F.get(F.expr(offsets_sql), _SLICE) + F.row_number().over(
                self._in_slice()
            )
            return replace(
                self, sliced=self.sliced.withColumn(output_column, row_number)
            )
        numbered_groups = self.running_totals({output_column: F.lit(1)})
        return replace(
            self,
            sliced=numbered_groups.sliced.withColumn(
                output_column, F.col(output_column) + after
            ),
        )

    def running_totals(
        self, measures: Mapping[str, Column], group_totals: bool = False
    ) -> OrderedGroups:
        """Add the cumulative sum of each non-null measure, including the current row. ``order`` must not have ties.

        With ``group_totals``, also add the sum over the whole group as ``<name>_total``.
        """
        df = self.sliced.withColumns(dict(measures))
        window = self._in_slice()
        total_columns = (
            {f"{name}_total": name for name in measures} if group_totals else {}
        )
        summed_df = df.withColumns(
            {name: F.sum(name).over(window.rowsBetween(_START, 0)) for name in measures}
            | {
                total_name: F.sum(name).over(window.rowsBetween(_START, _END))
                for total_name, name in total_columns.items()
            }
        )
        if not self.hot:
            return replace(self, sliced=summed_df)

        cumulative_df = self._with_summary(
            summed_df, self._slice_summary(df, list(measures))
        ).withColumns(
            {
                name: F.col(name) + F.coalesce(f"_{name}_below", F.lit(0))
                for name in measures
            }
            | {
                total_name: F.coalesce(f"_{total_name}", total_name)
                for total_name in total_columns
            }
        )
        return replace(self, sliced=cumulative_df.select(*summed_df.columns))

    def look_back(
        self, max_lag: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> OrderedGroups:
        """Add window columns that read at most ``max_lag`` preceding rows. ``order`` must not have ties."""
        window_columns = dict(build_columns(self._in_slice()))
        if not self.hot:
            return replace(self, sliced=self.sliced.withColumns(window_columns))

        # Pad each slice with copies of its preceding rows, which all come from the tails of earlier slices.
        descending_window = Window.partitionBy(_SLICE, *self.keys).orderBy(
            *map(F.desc, self.order)
        )
        tails_df = (
            self.sliced.filter(self.hot.contains_row())
            .withColumn("_from_end", F.row_number().over(descending_window))
            .filter(F.col("_from_end") <= max_lag)
        )
        following_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, max_lag)
        )
        overlap_df = (
            tails_df.withColumn(
                "_borrowers", F.collect_set(_SLICE).over(following_window)
            )
            .withColumn(_SLICE, F.explode(F.array_remove("_borrowers", F.col(_SLICE))))
            .select(*self.sliced.columns, F.lit(False).alias("_own"))
        )
        padded_df = self.sliced.withColumn("_own", F.lit(True)).unionByName(overlap_df)
        return replace(
            self,
            sliced=padded_df.withColumns(window_columns).filter("_own").drop("_own"),
        )

    def ranks(self) -> DataFrame:
        """Add the number of rows in the group that sort before the current row (``rows_below``), the number
        before or tied with it (``rows_through``), and the group size (``rows_total``). ``order`` may have ties.
        """
        df = self.sliced.withColumn("rows", F.lit(1))
        if not self.hot:
            rank_columns = self._rank_columns(self._in_slice(), ["rows"])
        else:
            # Rows in a boundary slice are all tied and need no sorting, so even a large one can be split across tasks.
            df = self._with_summary(df, self._slice_summary(df, ["rows"]))
            df = df.withColumn(
                "_spread", F.when(_is_boundary_slice(), F.spark_partition_id())
            )
            rank_columns = self._rank_columns(self._in_slice("_spread"), ["rows"])
            rank_columns["rows_through"] = F.when(
                _is_boundary_slice(), F.col("_rows_through")
            ).otherwise(rank_columns["rows_through"])
        return df.withColumns(rank_columns).select(*self.rows.columns, *rank_columns)

    def distribution(
        self, slice_filter: Column, weights: Sequence[str] = ()
    ) -> DataFrame:
        """Return part of each group's cumulative distribution: its keys, ``order``, and the :meth:`ranks` columns.

        Each column in ``weights`` is summed the same way, into ``<name>_through`` and ``<name>_total``.
        Tied rows may appear once or several times.

        ``slice_filter`` is evaluated per slice of a skewed group, on the slice-level values of those
        columns and ``<name>_below``. Slices that don't match are pruned before the shuffle and sort.
        """
        measures = ["rows", *weights]
        df = self.sliced.withColumn("rows", F.lit(1))
        rank_columns = self._rank_columns(self._in_slice(), measures)
        output_columns = [*self.keys, *self.order, *rank_columns]
        if not self.hot:
            return df.withColumns(rank_columns).select(*output_columns)

        summary_df = materialize(
            self._slice_summary(df, measures, self.order).withColumn(
                "wanted", slice_filter
            )
        )
        # Rows in a boundary slice are all tied, so the summary row fully describes the slice.
        boundary_df = summary_df.filter(F.col("wanted") & _is_boundary_slice())
        non_boundary_df = self._with_summary(
            df.filter(~_is_boundary_slice()), summary_df.drop(*self.order)
        ).filter("_wanted IS NOT FALSE")
        return (
            non_boundary_df.withColumns(rank_columns)
            .select(*output_columns)
            .unionByName(boundary_df.select(*output_columns))
        )

    def _rank_columns(
        self, window: WindowSpec, measures: Sequence[str]
    ) -> dict[str, Column]:
        def get_summary_value(name: str, default: Column) -> Column:
            return F.coalesce(f"_{name}", default) if self.hot else default

        zero = F.lit(0).cast("long")
        columns = {
            "rows_below": get_summary_value("rows_below", zero)
            + F.rank().over(window)
            - 1
        }
        for name in measures:
            cumulative_window = window.rangeBetween(_START, 0)
            full_window = window.rowsBetween(_START, _END)
            columns[f"{name}_through"] = get_summary_value(
                f"{name}_below", zero
            ) + F.sum(name).over(cumulative_window)
            columns[f"{name}_total"] = get_summary_value(
                f"{name}_total", F.sum(name).over(full_window)
            )
        return columns

    def _in_slice(self, *extra_keys: str) -> WindowSpec:
        # Spark's sort resolves most comparisons on the first column, so put the highest-cardinality one first.
        leading_keys = (_GROUP, _SLICE) if self.hot.share < 0.5 else (_SLICE,)
        return Window.partitionBy(*leading_keys, *self.keys, *extra_keys).orderBy(
            *self.order
        )

    def _slice_summary(
        self, df: DataFrame, measures: Sequence[str], min_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate skewed groups to one row per slice.

        Each row has every measure's exclusive and inclusive cumulative sums and group total, and the
        minimum of each column in ``min_columns``.
        """
        aggregations = [F.sum(name).alias(name) for name in measures] + [
            F.min(name).alias(name) for name in min_columns
        ]
        per_slice_df = (
            df.filter(self.hot.contains_row())
            .groupBy(*self.keys, _SLICE)
            .agg(*aggregations)
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cumulative_sums = {
            f"{name}_{suffix}": F.coalesce(
                F.sum(name).over(group_window.rowsBetween(_START, frame_end)), F.lit(0)
            )
            for name in measures
            for suffix, frame_end in (("below", -1), ("through", 0), ("total", _END))
        }
        return per_slice_df.withColumns(cumulative_sums).drop(*measures)

    def _with_summary(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Join the slice summary to the rows of skewed groups, prefixing its columns with an underscore."""
        join_keys = [*self.keys, _SLICE]
        prefixed_df = summary_df.withColumnsRenamed(
            {name: f"_{name}" for name in summary_df.columns if name not in join_keys}
        )
        # Safe to broadcast: at most three rows per boundary, and MAX_SLICES caps the boundaries for any input size.
        return null_safe_join(df, F.broadcast(prefixed_df), join_keys, "left")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive global row numbers starting at ``after + 1``. ``order_by`` must not have ties."""
    return (
        OrderedGroups.of(df, [], order_by, row_count)
        .numbered(output_column, after)
        .rows
    )


def number_by_counter(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add row numbers like :func:`number_rows`, without sorting the rows.

    ``order_by`` must have no nulls and end in a counter with few gaps, such as a line number. A row's
    number is its position within a page of counter values plus the row count of all preceding pages.
    Only pages with gaps store their values, so the page table stays small.
    """
    *prefix_columns, counter_column = order_by
    page_keys = [*prefix_columns, "_page"]
    page_size = F.count("*")
    min_counter = F.min(counter_column)
    paged_df = df.withColumn("_page", F.shiftright(counter_column, _PAGE_BITS))
    sparse_values = F.when(
        F.max(counter_column) - min_counter >= page_size,
        F.sort_array(F.collect_list(counter_column)),
    )
    page_stats_df = materialize(
        paged_df.groupBy(*page_keys).agg(
            page_size.alias("_size"),
            min_counter.alias("_first"),
            sparse_values.alias("_values"),
        )
    )
    page_stats_df = (
        OrderedGroups.of(page_stats_df, [], page_keys)
        .running_totals({"_through": F.col("_size")})
        .rows
    )
    position_in_page = F.coalesce(
        F.array_position("_values", F.col(counter_column)),
        F.col(counter_column) - F.col("_first") + 1,
    )
    return lookup(paged_df, page_stats_df, page_keys).select(
        *df.columns,
        (F.col("_through") - F.col("_size") + position_in_page).alias(output_column),
    )


def _is_boundary_slice() -> Column:
    """Return whether the slice contains only rows equal to a boundary."""
    return F.col(_SLICE) % 2 == 1


def _with_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: Sequence[tuple[str, ...]],
) -> DataFrame:
    """Assign rows in the range just below boundary i to slice 2i, and rows equal to it to slice 2i + 1.

    The binary search uses one projection per level. This keeps it in generated code, where it is
    ten times as fast as in a higher-order function.
    """
    df = df.withColumns({_GROUP: F.expr(group_hash_sql(keys)), _SLICE: F.lit(0)})
    if not boundaries:
        return df
    dtypes = dict(df.dtypes)

    def build_comparison_sql(candidates: Sequence[tuple[str, ...]]) -> tuple[str, str]:
        """Return greater-than and equality predicates comparing the row with the candidate at its current index."""
        greater_sql, equal_sql = "false", "true"
        for name, values in reversed(list(zip((_GROUP, *order_by), zip(*candidates)))):
            boundary_sql = f"get({_array_literal(values, dtypes[name])}, {_SLICE})"
            greater_sql = f"`{name}` > {boundary_sql} OR (`{name}` = {boundary_sql} AND ({greater_sql}))"
            equal_sql = f"`{name}` = {boundary_sql} AND {equal_sql}"
        return greater_sql, equal_sql

    for level in reversed(range(len(boundaries).bit_length())):
        greater_sql, _ = build_comparison_sql(
            boundaries[2**level - 1 :: 2 ** (level + 1)]
        )
        df = df.withColumn(_SLICE, F.expr(f"2 * {_SLICE} + IF({greater_sql}, 1, 0)"))
    _, equal_sql = build_comparison_sql(boundaries)
    # The explode acts as an optimizer barrier; otherwise the levels would be inlined at exponential cost.
    return df.withColumn(
        _SLICE, F.expr(f"explode(array(2 * {_SLICE} + IF({equal_sql}, 1, 0)))")
    )


def _array_literal(json_values: Sequence[str], element_type: str) -> str:
    """Return SQL for an array literal. The values come from the data, so they are hex-encoded to avoid escaping."""
    json_array = f"[{','.join(json_values)}]".encode()
    return f"from_json(string(X'{json_array.hex()}'), 'array<{element_type}>')"
