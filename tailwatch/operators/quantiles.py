"""Exact quantiles of integer measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return a histogram per key: each distinct ``value`` with its ``count``."""
    return df.groupBy(*keys, value.alias("value")).count()


def with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative (``up_to``) and ``total`` counts of non-null values per key to a histogram.

    Only distinct values are sorted, so the cost of a hot key is bounded by its value range. The sort
    can also spill to disk, unlike the aggregation buffer of the built-in ``percentile``.
    """
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), F.col("count")))
    window = Window.partitionBy(*keys).orderBy("value")
    return histogram.withColumns(
        {
            "up_to": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile(percent: int) -> Column:
    """Aggregate a cumulative histogram to the interpolated value at zero-based rank ``percent / 100 * (n - 1)``.

    The rank is scaled by 100 and kept as an integer, so results ending in .5 have no floating-point error.
    """
    scaled_rank = (F.col("total") - 1) * percent
    lower, upper = (
        F.min(
            F.when(
                (F.col("up_to") - offset) * 100 > scaled_rank,
                F.col("value").cast("double"),
            )
        )
        for offset in (0, 1)
    )
    return lower + (F.coalesce(upper, lower) - lower) * F.max(scaled_rank % 100) / 100


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the row ``count`` and the requested ``percentiles`` of the non-null values per key."""
    cumulative = with_cumulative_counts(value_counts(df, keys, value), keys)
    percentile_aggs = [
        percentile(percent).alias(name) for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("count"), *percentile_aggs
    )
