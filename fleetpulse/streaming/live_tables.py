"""Incrementally updated event-time aggregates. A late-arriving row updates the window it belongs to."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.clock import (
    SECONDS_PER_HOUR,
    period_end,
    period_start,
    add_seconds,
)
from fleetpulse.functions.exact import percent
from fleetpulse.functions.messages import is_error
from fleetpulse.functions.scores import average_usage, report_score
from fleetpulse.jobs.incremental import (
    AffectedTimeRanges,
    upsert_partial_totals,
    register_unseen_rows,
)
from fleetpulse.jobs.ingest import SEEN_LINES
from fleetpulse.operators.detection import (
    RULE_COUNT_COLUMNS,
    merge_rule_counts,
    derive_findings,
    aggregate_rule_counts,
)
from fleetpulse.operators.health import (
    HEALTH_TOTAL_COLUMNS,
    aggregate_health_totals,
    union_observations,
)
from fleetpulse.operators.parsing import is_application_log, parse_logs
from fleetpulse.settings import DEFAULT_PREFIX, DetectionRules
from fleetpulse.sources.store import Store, Transaction
from fleetpulse.streaming.runner import start_stream
from fleetpulse.tables import LOG_ENTRIES, Field, Table, partition_by_day, fields

# Detection window length and allowed lateness: how long after a window ends an entry may be stored and still count.
WINDOW_SECONDS = 300
GRACE_PERIOD_SECONDS = 120

WINDOW_FINDINGS = Table(
    "window_findings",
    fields(
        "window_start timestamp, detected_at timestamp, issue_type string, severity string, description string, "
        "component string, occurrence_count bigint"
    ),
    partition_by_day("window_start"),
)
WINDOW_TALLIES = Table(
    "window_tallies",
    (
        *fields("window_start timestamp, component string"),
        *(Field(name, "bigint") for name in RULE_COUNT_COLUMNS),
    ),
    partition_by_day("window_start"),
)
LATE_ENTRIES = Table("late_entries", LOG_ENTRIES.fields)

HOURLY_ERROR_RATES = Table(
    "hourly_error_rates",
    fields(
        "hour timestamp, component string, total_logs bigint, errors bigint, error_rate_percent decimal(5,2)"
    ),
    partition_by_day("hour"),
)
COUNTED_LINES = replace(SEEN_LINES, name="counted_lines")

HEALTH_SCORES = Table(
    "health_scores",
    (
        Field("window_end", "timestamp"),
        *(Field(name, "bigint") for name in HEALTH_TOTAL_COLUMNS),
        *fields("avg_cpu double, avg_memory double, health_score double"),
    ),
    partition_by_day("window_end"),
)


def stream_windowed_findings(
    entries: DataFrame,
    store: Store,
    rules: DetectionRules = DetectionRules(),
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain `window_findings` by applying the four rules to event-time windows, independent of poll timing."""
    process_batch = partial(update_windowed_findings, rules=rules)
    return start_stream(
        entries, store, "windowed_findings", process_batch, poll_seconds
    )


def is_too_late() -> Column:
    """Return whether an entry was stored after its window's grace period expired.

    Lateness depends only on the entry itself. With a watermark, one host with a fast clock would cause other hosts'
    entries to be treated as late.
    """
    return coalesce(
        col("created_at")
        > add_seconds(
            period_end("log_timestamp", WINDOW_SECONDS), GRACE_PERIOD_SECONDS
        ),
        lit(False),
    )


def update_windowed_findings(
    txn: Transaction, entries: DataFrame, rules: DetectionRules = DetectionRules()
) -> None:
    """Recompute findings for windows with new entries. Entries past the grace period go to `late_entries` instead."""
    group_keys = ["window_start"]
    window_end = add_seconds("window_start", WINDOW_SECONDS)
    too_late = is_too_late()
    windowed = entries.withColumn(
        "window_start", period_start("log_timestamp", WINDOW_SECONDS)
    )
    new_counts = txn.cached(
        aggregate_rule_counts(windowed.filter(~too_late), group_keys, rules)
    )
    affected_ranges = AffectedTimeRanges(txn, new_counts, "window_start")
    merged_counts = merge_rule_counts(
        affected_ranges.read(WINDOW_TALLIES, "window_start").unionByName(new_counts),
        group_keys,
    )
    updated_findings = derive_findings(merged_counts, group_keys, rules).withColumn(
        "detected_at", window_end
    )
    txn.append(LATE_ENTRIES, windowed.filter(too_late))
    txn.append(WINDOW_TALLIES, new_counts)
    affected_ranges.replace(WINDOW_FINDINGS, "window_start", updated_findings)


def stream_hourly_error_rate(
    lines: DataFrame,
    store: Store,
    prefix: str = DEFAULT_PREFIX,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain `hourly_error_rates` per component directly from raw lines, deduplicating redelivered lines."""

    def merge_partials(partials: DataFrame) -> DataFrame:
        total = F.sum("total_logs")
        errors = F.sum("errors")
        return partials.groupBy("hour", "component").agg(
            total.alias("total_logs"),
            errors.alias("errors"),
            percent(errors, total).alias("error_rate_percent"),
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        entries = parse_logs(
            register_unseen_rows(txn, batch, COUNTED_LINES, "polled_at")
        )
        hour = period_start("log_timestamp", SECONDS_PER_HOUR).alias("hour")
        deduplicated = entries.select(
            "host_id", "file_name", "line_no", hour, "component", "log_level"
        ).distinct()
        counts = deduplicated.groupBy("hour", "component").agg(
            count("*").alias("total_logs"), count_if(is_error()).alias("errors")
        )
        upsert_partial_totals(txn, HOURLY_ERROR_RATES, "hour", counts, merge_partials)

    return start_stream(
        lines.filter(is_application_log(prefix)),
        store,
        "hourly_error_rate",
        process_batch,
        poll_seconds,
    )


def stream_health_score(
    entries: DataFrame,
    metrics: DataFrame,
    store: Store,
    step_seconds: int = 300,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain `health_scores`, the health report score over one-hour windows that slide by `step_seconds`.

    Rows are pre-aggregated per slide interval, so only those totals are replicated across the overlapping windows.
    """
    if SECONDS_PER_HOUR % step_seconds:
        raise ValueError("An hour must be a whole number of steps.")

    def merge_partials(partials: DataFrame) -> DataFrame:
        averages = {
            "avg_cpu": average_usage("cpu"),
            "avg_memory": average_usage("memory"),
        }
        window_totals = partials.groupBy("window_end").agg(
            *(F.sum(name).alias(name) for name in HEALTH_TOTAL_COLUMNS)
        )
        return window_totals.withColumns(
            {**averages, "health_score": report_score().unrounded()}
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        totals = (
            aggregate_health_totals(
                batch, [period_end("observed_at", step_seconds).alias("step_end")]
            )
            .withColumn(
                "shift",
                explode(
                    sequence(
                        lit(0), lit(SECONDS_PER_HOUR - step_seconds), lit(step_seconds)
                    )
                ),
            )
            .select(
                add_seconds("step_end", col("shift")).alias("window_end"),
                *HEALTH_TOTAL_COLUMNS
            )
        )
        upsert_partial_totals(txn, HEALTH_SCORES, "window_end", totals, merge_partials)

    observations = union_observations(entries, metrics).drop("host_id", "response_time")
    return start_stream(
        observations, store, "health_score", process_batch, poll_seconds
    )
