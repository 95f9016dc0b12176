"""Streams that report each incident once: alert changes, error bursts, silent hosts, and slow responses under load."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.clock import add_seconds, utc_date
from fleetpulse.functions.messages import is_error
from fleetpulse.jobs.incremental import AffectedTimeRanges, AffectedHostBuckets
from fleetpulse.operators import incidents
from fleetpulse.operators.resources import alert_changes
from fleetpulse.settings import DetectionRules, Thresholds
from fleetpulse.sources.store import Store, Transaction
from fleetpulse.streaming.runner import start_stream
from fleetpulse.tables import Table, partition_by_day, partition_by_day_and_host, fields

ALERT_CHANGES = Table(
    "alert_changes",
    fields(
        "host_id bigint, resource string, changed_at timestamp, previous_level string, alert_level string, "
        "usage decimal(5,2)"
    ),
    partition_by_day_and_host(partial(utc_date, "changed_at")),
)
ALERT_LEVELS = Table(
    "alert_levels", fields("host_id bigint, resource string, alert_level string")
)
ALERT_READINGS = Table(
    "alert_readings",
    fields(
        "host_id bigint, metric_timestamp timestamp, cpu_usage decimal(5,2), memory_usage decimal(5,2), "
        "disk_usage decimal(5,2)"
    ),
    partition_by_day_and_host(partial(utc_date, "metric_timestamp")),
)

_RUN_FIELDS = fields(
    "host_id bigint, component string, started_at timestamp, ended_at timestamp, errors bigint, max_response_ms int"
)
ERROR_RUNS = Table(
    "error_runs", _RUN_FIELDS, partition_by_day_and_host(partial(utc_date, "ended_at"))
)
ERROR_BURSTS = Table(
    "error_bursts",
    _RUN_FIELDS,
    partition_by_day_and_host(partial(utc_date, "ended_at")),
)

# Each row is a reporting interval and the gap that follows it. Rows are partitioned by the day the gap ended, or by
# `date.max` while it is still open, so samples from later days cannot affect them.
HOST_SILENCES = Table(
    "host_silences",
    fields(
        "host_id bigint, started_at timestamp, ended_at timestamp, resumed_at timestamp"
    ),
    partition_by_day_and_host(lambda: coalesce(utc_date("resumed_at"), lit(date.max))),
)

SLOW_ENTRIES = Table(
    "slow_entries",
    fields(
        "entry_id bigint, host_id bigint, component string, log_timestamp timestamp, response_time int"
    ),
    partition_by_day("log_timestamp"),
)
BUSY_SAMPLES = Table(
    "busy_samples",
    fields(
        "sample_id bigint, host_id bigint, metric_timestamp timestamp, cpu_usage decimal(5,2)"
    ),
    partition_by_day("metric_timestamp"),
)
SLOW_UNDER_LOAD = Table(
    "slow_under_load",
    fields(
        "entry_id bigint, sample_id bigint, host_id bigint, component string, log_timestamp timestamp, "
        "response_time int, metric_timestamp timestamp, cpu_usage decimal(5,2)"
    ),
    partition_by_day("log_timestamp"),
)


def stream_alert_changes(
    metrics: DataFrame,
    store: Store,
    thresholds: Thresholds = Thresholds(),
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain each host's alert level transitions in `alert_changes` and its current levels in `alert_levels`."""
    process_batch = partial(update_alert_changes, thresholds=thresholds)
    return start_stream(
        metrics.select(*ALERT_READINGS.columns),
        store,
        "alert_changes",
        process_batch,
        poll_seconds,
    )


def update_alert_changes(
    txn: Transaction, metrics: DataFrame, thresholds: Thresholds = Thresholds()
) -> None:
    """Process new samples, rolling back and recomputing each host's changes from its earliest new sample onward."""
    readings_df = ALERT_READINGS.shaped(metrics)
    levels_df = txn.read(ALERT_LEVELS)
    affected = AffectedHostBuckets(txn, readings_df, "metric_timestamp")
    if partitions := affected.partitions(ALERT_READINGS):
        start_times_df = txn.cached(
            readings_df.groupBy("host_id").agg(F.min("metric_timestamp").alias("start"))
        )
        stored_df = affected.read(ALERT_READINGS, "metric_timestamp").join(
            start_times_df, "host_id"
        )
        readings_df = readings_df.unionByName(
            ALERT_READINGS.shaped(stored_df.filter("metric_timestamp >= start"))
        )
        levels_df = _override_levels(
            levels_df, _roll_back_changes(txn, start_times_df, partitions)
        )
    changes_df = txn.cached(
        alert_changes(readings_df, thresholds, starting_levels=levels_df)
    )
    latest_levels_df = changes_df.groupBy("host_id", "resource").agg(
        max_by("alert_level", "changed_at").alias("level")
    )
    txn.append(ALERT_READINGS, metrics)
    txn.append(ALERT_CHANGES, changes_df)
    txn.replace(ALERT_LEVELS, _override_levels(levels_df, latest_levels_df))


def _roll_back_changes(
    txn: Transaction, start_times_df: DataFrame, partitions: set[str]
) -> DataFrame:
    """Delete each host's changes at or after its `start` and return the prior `level` of each affected resource."""
    stored_df = txn.read(ALERT_CHANGES, partitions).join(
        start_times_df, "host_id", "left"
    )
    is_rolled_back = coalesce(col("changed_at") >= col("start"), lit(False))
    txn.replace(ALERT_CHANGES, stored_df.filter(~is_rolled_back), partitions)
    prior_level = min_by("previous_level", "changed_at").alias("level")
    return (
        stored_df.filter(is_rolled_back).groupBy("host_id", "resource").agg(prior_level)
    )


def _override_levels(levels_df: DataFrame, overrides_df: DataFrame) -> DataFrame:
    joined_df = levels_df.join(overrides_df, ["host_id", "resource"], "full")
    return joined_df.select(
        "host_id", "resource", coalesce("level", "alert_level").alias("alert_level")
    )


def stream_error_bursts(
    entries: DataFrame, store: Store, poll_seconds: float | None = None
) -> StreamingQuery:
    """Maintain `error_bursts` per host and component, including ongoing bursts."""
    errors_df = entries.filter(is_error()).select(
        "host_id", "log_timestamp", "log_level", "component", "response_time"
    )
    return start_stream(
        errors_df, store, "error_bursts", update_error_bursts, poll_seconds
    )


def update_error_bursts(txn: Transaction, entries: DataFrame) -> None:
    """Process new entries, merging their errors with only the stored runs they can affect.

    Runs too short to count as a burst are also stored, since they may grow. There are nearly as many runs as errors,
    so an extended run is appended as a new row rather than rewritten.
    """
    spans_df = incidents.errors_to_spans(entries)
    key_cols = incidents.RUN_KEY
    affected = AffectedHostBuckets(
        txn, spans_df, "started_at", margin=incidents.BURST_GAP_SECONDS
    )
    partitions = affected.partitions(ERROR_RUNS)
    lookback_df = spans_df.groupBy(*key_cols).agg(
        add_seconds(F.min("started_at"), -incidents.BURST_GAP_SECONDS).alias("since")
    )
    is_affected = coalesce(col("ended_at") >= col("since"), lit(False))
    affected_runs_df = incidents.get_latest_runs(
        affected.read(ERROR_RUNS, "ended_at")
        .join(lookback_df, key_cols)
        .filter(is_affected)
    )
    runs_df = txn.cached(incidents.error_runs(affected_runs_df.unionByName(spans_df)))
    unchanged_df = ERROR_BURSTS.shaped(
        txn.read(ERROR_BURSTS, partitions)
        .join(lookback_df, key_cols, "left")
        .filter(~is_affected)
    )
    txn.append(ERROR_RUNS, runs_df)
    txn.replace(
        ERROR_BURSTS,
        unchanged_df.unionByName(incidents.filter_bursts(runs_df)),
        partitions,
    )


def stream_silent_hosts(
    metrics: DataFrame, store: Store, poll_seconds: float | None = None
) -> StreamingQuery:
    """Maintain `host_silences`. Query it with `incidents.find_reporting_gaps`, which also reports ongoing gaps."""
    sample_times_df = metrics.select("host_id", "metric_timestamp")
    return start_stream(
        sample_times_df, store, "silent_hosts", update_silent_hosts, poll_seconds
    )


def update_silent_hosts(txn: Transaction, metrics: DataFrame) -> None:
    """Merge new samples into the stored reporting intervals. A late sample may shorten a gap or split it in two."""
    new_spans_df = incidents.samples_to_spans(metrics)
    partitions = AffectedHostBuckets(txn, new_spans_df, "started_at").partitions(
        HOST_SILENCES
    )
    spans_df = (
        txn.read(HOST_SILENCES, partitions)
        .select(*new_spans_df.columns)
        .unionByName(new_spans_df)
    )
    txn.replace(
        HOST_SILENCES, incidents.merge_reporting_intervals(spans_df), partitions
    )


def stream_slow_under_load(
    entries: DataFrame,
    metrics: DataFrame,
    store: Store,
    rules: DetectionRules = DetectionRules(),
    thresholds: Thresholds = Thresholds(),
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain `slow_under_load`: slow responses joined to their host's high-CPU samples, in either arrival order."""
    event_time = coalesce("log_timestamp", "metric_timestamp")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        affected = AffectedTimeRanges(
            txn,
            txn.cached(batch_df),
            event_time,
            margin=incidents.MATCH_TOLERANCE_SECONDS,
        )
        new_slow_df = SLOW_ENTRIES.shaped(batch_df.dropna(subset="entry_id"))
        new_busy_df = BUSY_SAMPLES.shaped(batch_df.dropna(subset="sample_id"))
        stored_slow_df = affected.read(SLOW_ENTRIES, "log_timestamp")
        stored_busy_df = affected.read(BUSY_SAMPLES, "metric_timestamp")
        new_entry_matches_df = incidents.slow_under_load(
            new_slow_df, stored_busy_df.unionByName(new_busy_df)
        )
        txn.append(
            SLOW_UNDER_LOAD,
            new_entry_matches_df.unionByName(
                incidents.slow_under_load(stored_slow_df, new_busy_df)
            ),
        )
        txn.append(SLOW_ENTRIES, new_slow_df)
        txn.append(BUSY_SAMPLES, new_busy_df)

    slow_df = incidents.slow_entries(entries, rules)
    busy_df = incidents.busy_samples(metrics, thresholds)
    return start_stream(
        slow_df.unionByName(busy_df, allowMissingColumns=True),
        store,
        "slow_under_load",
        process_batch,
        poll_seconds,
    )
