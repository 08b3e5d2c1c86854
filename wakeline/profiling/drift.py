"""Distribution drift between stored and incoming data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.numeric import is_finite
from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.reshape import column_name_from_index, stack_columns, union_all
from wakeline.profiling.summary import compute_counts_and_means


def compute_distribution_drift(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare two datasets per column by count, mean and exact Kolmogorov-Smirnov distance (``max_gap``).

    Only finite values are included. The distance is null if either dataset has none.
    """
    stored_stats = compute_counts_and_means(stored, columns).toDF(
        "column_name", "stored_n", "stored_mean"
    )
    incoming_stats = compute_counts_and_means(incoming, columns).toDF(
        "column_name", "incoming_n", "incoming_mean"
    )
    drift = stored_stats.join(incoming_stats, "column_name").join(
        _compute_ks_distances(stored, incoming, columns), "column_name", "left"
    )
    return drift.select(
        "column_name",
        "stored_n",
        "incoming_n",
        "stored_mean",
        "incoming_mean",
        "max_gap",
    )


def _compute_ks_distances(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the maximum absolute difference between the two empirical CDFs for each column.

    Counts per range bucket give the CDF gap at each bucket boundary and an upper bound within the bucket.
    Only buckets whose upper bound reaches the largest boundary gap need to be sorted.
    """
    datasets = {"stored": stored, "incoming": incoming}
    values = union_all(
        stack_columns(
            df,
            columns,
            *[
                F.lit(int(indicator == source)).alias(indicator)
                for indicator in datasets
            ],
        )
        for source, df in datasets.items()
    )

    def cdf_difference(stored_suffix: str, incoming_suffix: str) -> Column:
        stored_cdf = F.try_divide(f"stored_{stored_suffix}", "stored_total")
        return stored_cdf - F.try_divide(
            f"incoming_{incoming_suffix}", "incoming_total"
        )

    cdf_gap = F.abs(cdf_difference("through", "through"))
    upper_bound = F.greatest(
        cdf_difference("through", "below"), -cdf_difference("below", "through")
    )
    ordered_values = OrderedGroups.of(
        values.filter(is_finite("value")), ["column_index"], ["value"]
    )
    cumulative_counts = ordered_values.distribution(
        upper_bound >= F.max(cdf_gap).over(Window.partitionBy("column_index")),
        weights=list(datasets),
    )
    return cumulative_counts.groupBy(
        column_name_from_index(columns).alias("column_name")
    ).agg(F.max(cdf_gap).alias("max_gap"))
