"""Compute exact value counts over many overlapping time intervals.

Interior hours use pre-aggregated hourly counts shared by all intervals, and individual events are joined only for an
interval's two boundary hours. Both joins are on key and hour, which spreads a hot key across its hourly buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    struct,
)

from fleetpulse.functions.clock import SECONDS_PER_HOUR, period_index


def summarize_interval_values(
    intervals: DataFrame, events: DataFrame, key: str, facets: Sequence[str]
) -> DataFrame:
    """Return the non-null count (`values`), `distinct` count and mode (`commonest`) per interval `id` and `facet`.

    An interval covers the events with the same `key` whose `time` is between `first` and `last`, inclusive. Each facet
    is a column of `events`. The mode is returned as a string, with ties broken by the smallest string. An interval
    with no values for a facet has no row for it.
    """
    first_hour = period_index("first", SECONDS_PER_HOUR)
    last_hour = period_index("last", SECONDS_PER_HOUR)
    hour = col("hour")
    bounds = intervals.select("id", key, "first", "last")
    string_facets = (col(facet).cast("string") for facet in facets)
    facet_values = (
        events.select(
            key,
            "time",
            period_index("time", SECONDS_PER_HOUR).alias("hour"),
            *string_facets
        )
        .unpivot([key, "time", "hour"], list(facets), "facet", "value")
        .dropna(subset="value")
    )
    active_hours = events.select(
        key, period_index("time", SECONDS_PER_HOUR).alias("hour")
    ).distinct()
    interior_hours = bounds.join(active_hours, key).filter(
        (first_hour < hour) & (hour < last_hour)
    )
    interior_counts = (
        facet_values.groupBy(key, "hour", "facet", "value")
        .count()
        .join(interior_hours, [key, "hour"])
    )
    boundary_hours = bounds.withColumn(
        "hour", explode(array_distinct(array(first_hour, last_hour)))
    )
    boundary_values = facet_values.join(boundary_hours, [key, "hour"]).filter(
        col("time").between(col("first"), col("last"))
    )
    return (
        interior_counts.select("id", "facet", "value", "count")
        .union(boundary_values.select("id", "facet", "value", lit(1)))
        .groupBy("id", "facet", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("id", "facet")
        .agg(
            F.sum("count").alias("values"),
            count("*").alias("distinct"),
            F.min(struct(-col("count"), "value"))["value"].alias("commonest"),
        )
    )
