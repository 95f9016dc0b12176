"""Check host CPU, memory and disk usage against warning and critical thresholds."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from fleetpulse.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_end,
    period_index,
)
from fleetpulse.plans.runs import events_to_spans, combine_spans
from fleetpulse.settings import Thresholds

# Monitored resources, mapped to their issue type in the ledger.
ISSUE_TYPES = {"cpu": "High CPU", "memory": "High Memory", "disk": "High Disk"}
USAGES = [f"{resource}_usage" for resource in ISSUE_TYPES]

# Broadcast at most this many of the densest chunks. The rest produce the same readings but need a larger sort.
_MAX_CROWDED_CHUNKS = 10_000


def threshold_alerts(
    metrics: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one alert per sample and resource above its warning threshold, with the highest threshold exceeded."""
    return _find_breaches(metrics, thresholds).select(
        "id",
        "resource",
        "host_id",
        "metric_timestamp",
        "usage",
        _alert_level(col("usage")).alias("alert_level"),
        when(col("usage") > col("critical"), col("critical"))
        .otherwise(col("warning"))
        .alias("threshold"),
    )


def detect_resource_issues(
    metrics: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one finding per host, hour and resource above its warning threshold, ready to merge into the ledger."""
    hourly_breaches = (
        _find_breaches(metrics, thresholds)
        .withColumn("detected_at", period_end("metric_timestamp", SECONDS_PER_HOUR))
        .groupBy("host_id", "detected_at", "resource", "warning", "critical")
        .agg(count("*").alias("occurrence_count"), F.max("usage").alias("peak_usage"))
        .withColumn("component", format_string("host-%s", "host_id"))
    )
    description = format_string(
        "%s had %s usage above %s%% in %s samples, peaking at %s%%",
        "component",
        "resource",
        "warning",
        "occurrence_count",
        col("peak_usage").cast("string"),
    )
    return hourly_breaches.select(
        "host_id",
        "detected_at",
        _select_by_resource(
            {resource: lit(issue_type) for resource, issue_type in ISSUE_TYPES.items()}
        ).alias("issue_type"),
        when(col("peak_usage") > col("critical"), "CRITICAL")
        .otherwise("MEDIUM")
        .alias("severity"),
        description.alias("description"),
        "component",
        "occurrence_count",
        "peak_usage",
    )


def get_peak_readings(
    metrics: DataFrame, chunk_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Deduplicate samples to one reading per host and timestamp, keeping the maximum usage of each resource.

    The output is partitioned by host and time `chunk` and sorted, so a window over those keys needs no extra shuffle.
    """
    chunk = period_index("metric_timestamp", chunk_seconds).alias("chunk")
    samples = _preaggregate_dense_chunks(
        metrics.select("host_id", chunk, "metric_timestamp", *USAGES), chunk_seconds
    )
    keys = ["host_id", "chunk", "metric_timestamp"]
    dedup_window = Window.partitionBy(*keys).orderBy("metric_timestamp")
    peaks = (F.max(usage).over(dedup_window).alias(usage) for usage in USAGES)
    numbered = samples.repartition("host_id", "chunk").select(
        *keys, *peaks, row_number().over(dedup_window).alias("copy")
    )
    return numbered.filter(col("copy") == 1).drop("copy")


def _preaggregate_dense_chunks(samples: DataFrame, chunk_seconds: int) -> DataFrame:
    """Pre-aggregate chunks with more than one sample per second by timestamp, to reduce skew when repartitioning."""
    keys = ["host_id", "chunk"]
    dense_chunk_sizes = (
        samples.groupBy(*keys).count().filter(col("count") > chunk_seconds)
    )
    dense_chunks = broadcast(
        dense_chunk_sizes.orderBy(desc("count"), *keys).limit(_MAX_CROWDED_CHUNKS)
    )
    dense_groups = samples.join(dense_chunks, keys, "left_semi").groupBy(
        *keys, "metric_timestamp"
    )
    preaggregated = dense_groups.agg(*(F.max(usage).alias(usage) for usage in USAGES))
    return samples.join(dense_chunks, keys, "left_anti").unionByName(preaggregated)


def sustained_breaches(
    metrics: DataFrame,
    thresholds: Thresholds = Thresholds(),
    min_readings: int = 5,
    max_gap: int = 180,
) -> DataFrame:
    """Find episodes of consecutive readings above a warning threshold, at most `max_gap` seconds apart.

    Spikes shorter than `min_readings` are excluded. Spans are computed per host and time chunk (an hour, or `max_gap`
    if longer), and only those touching a chunk boundary are merged across chunks.
    """
    aggregates = [
        F.sum("readings").alias("readings"),
        F.sum("critical_readings").alias("critical_readings"),
        F.max("peak_usage").alias("peak_usage"),
    ]
    chunk_window = Window.partitionBy("host_id", "chunk").orderBy("metric_timestamp")
    exceeds_max_gap = (
        micros_between(lag("metric_timestamp").over(chunk_window), "metric_timestamp")
        > max_gap * MICROS_PER_SECOND
    )
    numbered = (
        get_peak_readings(metrics, max(SECONDS_PER_HOUR, max_gap))
        .withColumns(
            {
                "paused": exceeds_max_gap,
                "is_last": lead("metric_timestamp").over(chunk_window).isNull(),
            }
        )
        .withColumns(
            {
                "step": row_number().over(chunk_window),
                "pauses": count_if("paused").over(chunk_window),
            }
        )
    )
    # Gaps and islands: consecutive breaches share the same count of preceding non-breaching readings and time gaps.
    breach_number = row_number().over(
        Window.partitionBy("host_id", "chunk", "resource").orderBy("step")
    )
    breaches = events_to_spans(
        _find_breaches(numbered, thresholds), "metric_timestamp"
    ).withColumns(
        {
            "interruptions": col("step") - breach_number + col("pauses"),
            "readings": lit(1),
            "critical_readings": (col("usage") > col("critical")).cast("int"),
            "peak_usage": col("usage"),
        }
    )
    boundary_flags = [
        (F.min("step") == 1).alias("opens_chunk"),
        bool_or("is_last").alias("closes_chunk"),
    ]
    spans = combine_spans(
        breaches,
        ["host_id", "chunk", "resource", "interruptions"],
        [*aggregates, *boundary_flags],
    )
    episodes = combine_spans(
        _with_episode_start(spans, max_gap),
        ["host_id", "resource", "inner", "episode"],
        aggregates,
    )
    return episodes.filter(col("readings") >= min_readings).drop("inner", "episode")


def _with_episode_start(spans: DataFrame, max_gap: int) -> DataFrame:
    """Add `episode`, the start time shared by spans that are contiguous across chunk boundaries."""
    span_window = Window.partitionBy("host_id", "resource", "inner").orderBy(
        "started_at"
    )
    within_max_gap = (
        micros_between(lag("ended_at").over(span_window), "started_at")
        <= max_gap * MICROS_PER_SECOND
    )
    is_continuation = (
        col("opens_chunk")
        & lag("closes_chunk", 1, False).over(span_window)
        & within_max_gap
    )
    return (
        spans.withColumn(
            "inner", when(~col("opens_chunk") & ~col("closes_chunk"), col("chunk"))
        )
        .withColumn("episode", when(~is_continuation, col("started_at")))
        .withColumn("episode", F.max("episode").over(span_window))
    )


def alert_changes(
    metrics: DataFrame,
    thresholds: Thresholds = Thresholds(),
    starting_levels: DataFrame | None = None,
) -> DataFrame:
    """Return the readings where a resource's alert level differs from the host's previous reading.

    Each resource starts at `OK`, unless `starting_levels` provides an `alert_level` for it.
    """
    readings = _find_transition_candidates(
        get_peak_readings(metrics, SECONDS_PER_HOUR), thresholds
    )
    previous_usage = _select_by_resource(
        {resource: col(f"previous.{resource}_usage") for resource in ISSUE_TYPES}
    )
    levels = _unpivot_resources(readings, thresholds).select(
        "host_id",
        "resource",
        col("metric_timestamp").alias("changed_at"),
        when(col("previous").isNotNull(), _alert_level(previous_usage)).alias(
            "previous_level"
        ),
        _alert_level(col("usage")).alias("alert_level"),
        "usage",
    )
    level_changed = ~col("alert_level").eqNullSafe(col("previous_level"))
    if starting_levels is not None:
        initial_state = starting_levels.select(
            "host_id", "resource", col("alert_level").alias("start")
        )
        levels = levels.filter(level_changed).join(
            initial_state, ["host_id", "resource"], "left"
        )
        levels = levels.withColumn(
            "previous_level", coalesce("previous_level", "start")
        ).drop("start")
    return levels.fillna("OK", "previous_level").filter(level_changed)


def _find_transition_candidates(
    readings: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the readings where an alert level may change, each with its host's `previous` reading.

    Each host and hour is a separate window partition. Only its first and last readings are compared across hours.
    """
    previous = col("previous")
    is_last = col("is_last")
    threshold_crossings = (
        (col(f"{resource}_usage") > threshold)
        != (previous[f"{resource}_usage"] > threshold)
        for resource in ISSUE_TYPES
        for threshold in thresholds.levels(resource)
    )
    hour_window = Window.partitionBy("host_id", "hour").orderBy("metric_timestamp")
    lagged_reading = lag(struct(*USAGES)).over(hour_window)
    return (
        readings.withColumnRenamed("chunk", "hour")
        .withColumns(
            {
                "previous": lagged_reading,
                "is_last": lead("metric_timestamp").over(hour_window).isNull(),
            }
        )
        .filter(reduce(operator.or_, threshold_crossings, previous.isNull() | is_last))
        .withColumn("hour", when(previous.isNotNull() & ~is_last, col("hour")))
        .withColumn("previous", coalesce(previous, lagged_reading))
    )


def _unpivot_resources(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Unpivot each row into one row per resource, adding `resource`, `usage`, `warning` and `critical` columns."""
    resource_structs = [
        struct(
            lit(resource).alias("resource"),
            col(f"{resource}_usage").alias("usage"),
            lit(thresholds.levels(resource).warning).alias("warning"),
            lit(thresholds.levels(resource).critical).alias("critical"),
        )
        for resource in ISSUE_TYPES
    ]
    return metrics.select("*", inline(array(*resource_structs)))


def _find_breaches(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    return _unpivot_resources(metrics, thresholds).filter(col("usage") > col("warning"))


def _select_by_resource(values: dict[str, Column]) -> Column:
    return coalesce(
        *(
            when(col("resource") == resource, value)
            for resource, value in values.items()
        )
    )


def _alert_level(usage: Column) -> Column:
    return (
        when(usage > col("critical"), "CRITICAL")
        .when(usage > col("warning"), "WARNING")
        .otherwise("OK")
    )
