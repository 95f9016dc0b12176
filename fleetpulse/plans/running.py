"""Skew-resistant running aggregates that avoid shuffling all of a key's rows to one task.

Each key's rows are split into ordered chunks. The running aggregate is computed within each chunk, then combined with
the partial aggregates of the preceding chunks. Only those partial aggregates, one row per chunk, go through a window
over the whole key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from fleetpulse.functions.exact import zero_if_null


class Series(NamedTuple):
    """Rows partitioned by the non-null `keys` and sorted by `order`. `chunk` must be non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    chunk: Column


def with_prior_max(
    rows: DataFrame, output_col: str, value: Column, series: Series
) -> DataFrame:
    """Add the maximum of `value` over the preceding rows of the series, or null if there are none."""
    return _with_prior(rows, output_col, value, series, F.max, greatest)


def with_prior_sum(
    rows: DataFrame, output_col: str, value: Column, series: Series
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of the series, or 0 if there are none."""
    return _with_prior(
        rows,
        output_col,
        value,
        series,
        F.sum,
        lambda prefix, local: zero_if_null(prefix) + zero_if_null(local),
    )


def _with_prior(
    rows: DataFrame,
    output_col: str,
    value: Column,
    series: Series,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    chunked = rows.withColumn("_chunk", series.chunk)
    chunk_keys = [*series.keys, "_chunk"]
    preceding_chunks = (
        Window.partitionBy(*series.keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*series.order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        chunked.groupBy(*chunk_keys)
        .agg(aggregate(value).alias("_summary"))
        .select(
            *chunk_keys,
            aggregate(col("_summary")).over(preceding_chunks).alias("_carried")
        )
    )
    return (
        chunked.withColumn("_local", aggregate(value).over(preceding_rows))
        .join(prefix_aggregates, chunk_keys)
        .select(
            *rows.columns, combine(col("_carried"), col("_local")).alias(output_col)
        )
    )
