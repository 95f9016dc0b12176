"""Exact percentiles computed from histograms, to avoid holding a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, try_divide, when

from fleetpulse.functions.exact import zero_if_null, integer_divide
from fleetpulse.plans.running import Series, with_prior_sum


def ranked_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its `frequency`, the count `below` it and the group `size`.

    Null values get a row with frequency 0, so that `aggregates` still cover them. Intended for values with low
    cardinality even in the largest group, such as integer milliseconds. For high cardinality, use `banded_histogram`.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        rows.groupBy(*keys, value_col)
        .agg(count(value_col).alias("frequency"), *aggregates)
        .withColumns(
            {
                "below": zero_if_null(F.sum("frequency").over(preceding_window)),
                "size": F.sum("frequency").over(full_window),
            }
        )
    )


def banded_histogram(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Like `ranked_histogram`, but for high-cardinality values, which must be non-null and non-negative.

    Each group is ranked in logarithmic buckets about 3% wide, which distributes a large group across hundreds of tasks.
    """
    histogram = rows.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    group_sizes = rows.groupBy(*keys).agg(count("*").alias("size"))
    series = Series(keys, [value_col], chunk=floor(log1p(value_col) * 32))
    return with_prior_sum(histogram, "below", col("frequency"), series).join(
        group_sizes, list(keys)
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for a histogram's percentile at `percent` (0-100), using linear interpolation."""
    scaled_rank = (col("size") - 1) * percent
    rank = integer_divide(scaled_rank, 100)

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col(value_col))).cast("double")

    return (
        value_at(rank)
        + (value_at(rank + 1) - value_at(rank)) * F.max(scaled_rank % 100) / 100
    )


def histogram_mean(value_col: str) -> Column:
    """Return an aggregate for a histogram's frequency-weighted mean."""
    return try_divide(F.sum(col(value_col) * col("frequency")), F.sum("frequency"))
