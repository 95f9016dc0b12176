"""Error analysis: patterns, rates, outliers and co-occurrence."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from fleetpulse.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    timestamp_literal,
    period_index,
    period_start,
    utc_date,
)
from fleetpulse.functions.exact import wide
from fleetpulse.functions.messages import (
    extract_error_code,
    is_error,
    is_warning,
    mask_numbers,
)
from fleetpulse.operators.analyses import LAST_DAY
from fleetpulse.plans.cooccurrence import count_cooccurrences
from fleetpulse.plans.slices import Timeline
from fleetpulse.session import materialize

_SKETCH_COUNTERS = 2**16


def error_patterns(
    entries: DataFrame, as_of: datetime, new_within: timedelta = LAST_DAY
) -> DataFrame:
    """Group errors by component and message pattern (numbers masked), and flag new patterns."""
    return (
        entries.filter(is_error())
        .groupBy("component", mask_numbers(col("message")).alias("pattern"))
        .agg(
            count("*").alias("entries"),
            count_distinct("message").alias("variants"),
            count_distinct("host_id").alias("hosts"),
            F.min("log_timestamp").alias("first_seen"),
            F.max("log_timestamp").alias("last_seen"),
            F.min("message").alias("example"),
        )
        .withColumn("is_new", col("first_seen") > timestamp_literal(as_of - new_within))
    )


def http_status_breakdown(entries: DataFrame) -> DataFrame:
    """Count HTTP 4xx and 5xx statuses per day and component, with their share of the component's daily entries.

    The stored `error_code` is not used because it matches any three digits in the message.
    """
    status = col("status")
    user_with_status = when(status.isNotNull(), col("user_id"))
    counts = (
        entries.withColumn("status", extract_error_code(col("message"), strict=True))
        .groupBy(utc_date("log_timestamp").alias("log_date"), "component", "status")
        .agg(
            count("*").alias("entries"), count_distinct(user_with_status).alias("users")
        )
    )
    daily_total = F.sum("entries").over(Window.partitionBy("log_date", "component"))
    return counts.withColumn("share", col("entries") / daily_total).filter(
        status.isNotNull()
    )


def error_rate_spikes(
    entries: DataFrame,
    baseline_hours: int = 24,
    factor: int = 2,
    error_threshold: int = 5,
) -> DataFrame:
    """Return the hours in which a component's error rate exceeds `factor` times its trailing baseline rate."""
    hourly_counts = entries.groupBy(
        "component", period_start("log_timestamp", SECONDS_PER_HOUR).alias("hour")
    ).agg(count("*").alias("entries"), count_if(is_error()).alias("errors"))
    baseline_window = (
        Window.partitionBy("component")
        .orderBy(period_index("hour", SECONDS_PER_HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    errors, total = col("errors"), col("entries")
    baseline_errors = col("baseline_errors")
    baseline_total = col("baseline_entries")
    return (
        hourly_counts.withColumns(
            {
                f"baseline_{name}": F.sum(name).over(baseline_window)
                for name in ("entries", "errors")
            }
        )
        .filter(
            (errors > error_threshold)
            & (wide(errors) * baseline_total > wide(baseline_errors) * total * factor)
        )
        .withColumns(
            {
                "error_rate": errors / total,
                "baseline_rate": baseline_errors / baseline_total,
            }
        )
    )


def host_error_outliers(
    entries: DataFrame, min_z_score: float = 3.0, error_threshold: int = 5
) -> DataFrame:
    """Find hosts whose daily error rate for a component is far above that of other hosts, suggesting a host problem.

    `z_score` comes from a two-proportion z-test, so a low-volume host needs a larger rate difference to be flagged.
    """
    group_cols = ["log_date", "component"]
    host_counts = entries.groupBy(
        utc_date("log_timestamp").alias("log_date"), "component", "host_id"
    ).agg(count("*").alias("entries"), count_if(is_error()).alias("errors"))
    host_counts = materialize(host_counts)
    fleet_counts = host_counts.groupBy(*group_cols).agg(
        F.sum("entries").alias("all_entries"), F.sum("errors").alias("all_errors")
    )
    errors, total = col("errors"), col("entries")
    peer_total = col("all_entries") - total
    pooled_rate = col("all_errors") / col("all_entries")
    peer_rate = try_divide(col("all_errors") - errors, peer_total)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / total + try_divide(lit(1), peer_total))
    )
    return (
        host_counts.filter(errors > error_threshold)
        .join(fleet_counts, group_cols)
        .withColumns(
            {
                "peer_error_rate": peer_rate,
                "z_score": try_divide(errors / total - peer_rate, std_error),
            }
        )
        .filter(col("z_score") > min_z_score)
        .drop("all_entries", "all_errors")
    )


def error_precursors(entries: DataFrame, horizon_seconds: int = 300) -> DataFrame:
    """Measure how often each warning pattern is followed by an error on the same host and component within `horizon_seconds`."""
    timeline = Timeline(
        ["host_id", "component"], "log_timestamp", ahead=horizon_seconds
    )
    pattern = when(is_warning(), mask_numbers(col("message"))).alias("pattern")
    event_counts = (
        entries.filter(is_error() | is_warning())
        .groupBy("host_id", "component", "log_timestamp", pattern)
        .count()
    )
    subsequent_errors = timeline.coming_sum(
        col("pattern").isNull().cast("int"), horizon_seconds
    )
    return (
        timeline.with_columns(
            event_counts,
            {"followed": when(subsequent_errors > 0, col("count")).otherwise(0)},
        )
        .dropna(subset="pattern")
        .groupBy("component", "pattern")
        .agg(
            F.sum("count").alias("warnings"),
            F.sum("followed").alias("followed_by_error"),
        )
        .withColumn("share", col("followed_by_error") / col("warnings"))
    )


def compute_error_cooccurrence(entries: DataFrame) -> DataFrame:
    """Return component pairs with errors in the same (host, minute) cell, and the Jaccard similarity of their cells.

    Errors are first deduplicated to one row per cell and component, so individual entries are never paired.
    """
    minute = period_index("log_timestamp", SECONDS_PER_MINUTE).alias("minute")
    error_cells = (
        entries.filter(is_error())
        .select("host_id", minute, col("component").alias("name"))
        .distinct()
    )
    error_cells = materialize(error_cells)
    pairs = count_cooccurrences(error_cells, ["host_id", "minute"]).toDF(
        "component_a", "component_b", "cells_together"
    )
    cell_counts = error_cells.groupBy("name").count()
    jaccard = col("cells_together") / (
        col("cells_a") + col("cells_b") - col("cells_together")
    )
    return (
        pairs.join(cell_counts.toDF("component_a", "cells_a"), "component_a")
        .join(cell_counts.toDF("component_b", "cells_b"), "component_b")
        .select(
            "component_a",
            "component_b",
            "cells_together",
            "cells_a",
            "cells_b",
            jaccard.alias("overlap"),
        )
    )


def find_frequent_errors(entries: DataFrame, one_in: int = 500) -> DataFrame:
    """Find heavy hitters, the messages making up at least 1/`one_in` of all errors, without shuffling the long tail.

    The first pass counts errors in a fixed number of hashed counters, like a single row of a count-min sketch. A
    frequent message must hash to a frequent counter, and at most `one_in` counters can be frequent. The second pass
    counts only the messages in those counters, so the returned counts are exact.
    """
    errors = entries.filter(is_error()).select(
        "component",
        "message",
        pmod(xxhash64("component", "message"), lit(_SKETCH_COUNTERS)).alias("counter"),
    )
    counters = materialize(errors.groupBy("counter").count())
    total = counters.agg(F.sum("count")).scalar()
    frequent_counters = counters.filter(col("count") * one_in >= total)
    return (
        errors.join(broadcast(frequent_counters), "counter", "left_semi")
        .groupBy("component", "message")
        .agg(count("*").alias("estimated_count"))
        .withColumn("total_errors", total)
        .filter(col("estimated_count") * one_in >= col("total_errors"))
    )
