"""Time-based incident detection: error bursts, host reporting gaps, and slow responses under load.

Each has a representation that can be merged with later data, so the streaming jobs can update it incrementally.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, pmod

from fleetpulse.functions.clock import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
    period_index,
    seconds_between,
)
from fleetpulse.functions.messages import is_error
from fleetpulse.operators.detection import is_slow
from fleetpulse.plans.runs import events_to_spans, merge_runs
from fleetpulse.plans.slices import explode_time_slices
from fleetpulse.settings import DetectionRules, Thresholds

# The maximum gap between errors in a burst, the maximum gap between samples before a host counts as silent, and the
# maximum time difference for matching a slow response to a high-CPU sample.
BURST_GAP_SECONDS = 60
SILENCE_GAP_SECONDS = 180
MATCH_TOLERANCE_SECONDS = 60

RUN_KEY = ["host_id", "component"]

_NUM_LANES = 16


def errors_to_spans(entries: DataFrame) -> DataFrame:
    """Convert each error to a zero-length span with an error count of 1."""
    return events_to_spans(entries.filter(is_error()), "log_timestamp").select(
        "host_id",
        "component",
        "started_at",
        "ended_at",
        lit(1).alias("errors"),
        col("response_time").alias("max_response_ms"),
    )


def error_runs(spans: DataFrame) -> DataFrame:
    """Sessionize error spans into runs per host and component. A late-arriving error may extend a run or merge two."""
    aggregates = [
        F.sum("errors").alias("errors"),
        F.max("max_response_ms").alias("max_response_ms"),
    ]
    return merge_runs(spans, RUN_KEY, BURST_GAP_SECONDS, aggregates)


def get_latest_runs(versions: DataFrame) -> DataFrame:
    """Return the latest version of each run. Runs only grow, so the latest version covers all earlier ones."""
    return merge_runs(
        versions,
        RUN_KEY,
        BURST_GAP_SECONDS,
        [F.max(name).alias(name) for name in ("errors", "max_response_ms")],
    )


def filter_bursts(runs: DataFrame, error_threshold: int = 5) -> DataFrame:
    """Keep runs with more than `error_threshold` errors, each of which is reported as one incident."""
    return runs.filter(col("errors") > error_threshold)


def samples_to_spans(metrics: DataFrame) -> DataFrame:
    """Convert each sample to a zero-length span."""
    return events_to_spans(metrics, "metric_timestamp").select(
        "host_id", "started_at", "ended_at"
    )


def merge_reporting_intervals(spans: DataFrame) -> DataFrame:
    """Merge sample spans into continuous reporting intervals per host. `resumed_at` is the start of the next interval."""
    next_start = lead("started_at").over(
        Window.partitionBy("host_id").orderBy("started_at")
    )
    return merge_runs(spans, ["host_id"], SILENCE_GAP_SECONDS).withColumn(
        "resumed_at", next_start
    )


def find_reporting_gaps(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Return the gaps that follow reporting intervals. A gap still open at `as_of` has a null `resumed_at`."""
    gap_end = coalesce("resumed_at", timestamp_literal(as_of))
    return intervals.filter(
        micros_between("ended_at", gap_end) > SILENCE_GAP_SECONDS * MICROS_PER_SECOND
    ).select(
        "host_id",
        col("ended_at").alias("last_sample_at"),
        "resumed_at",
        seconds_between("ended_at", gap_end).alias("silent_seconds"),
    )


def slow_entries(
    entries: DataFrame, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    return entries.filter(is_slow(rules)).select(
        col("id").alias("entry_id"),
        "host_id",
        "component",
        "log_timestamp",
        "response_time",
    )


def busy_samples(
    metrics: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    return metrics.filter(col("cpu_usage") > thresholds.cpu_warning).select(
        col("id").alias("sample_id"), "host_id", "metric_timestamp", "cpu_usage"
    )


def slow_under_load(slow_requests: DataFrame, high_cpu_samples: DataFrame) -> DataFrame:
    """Join each slow entry to every high-CPU sample from the same host within `MATCH_TOLERANCE_SECONDS`.

    The join key is host, time slice and a salt (`lane`). Samples are few, so they are replicated to every salt value
    to spread a skewed host's entries across tasks.
    """
    slice_seconds = 2 * MATCH_TOLERANCE_SECONDS
    sliced_samples = explode_time_slices(
        high_cpu_samples,
        "metric_timestamp",
        slice_seconds,
        back=MATCH_TOLERANCE_SECONDS,
        ahead=MATCH_TOLERANCE_SECONDS,
    )
    return (
        slow_requests.withColumn("slice", period_index("log_timestamp", slice_seconds))
        .withColumn("lane", pmod(F.hash("entry_id"), lit(_NUM_LANES)))
        .join(
            sliced_samples.withColumn("lane", explode(lit(list(range(_NUM_LANES))))),
            ["host_id", "slice", "lane"],
        )
        .filter(
            F.abs(micros_between("log_timestamp", "metric_timestamp"))
            <= MATCH_TOLERANCE_SECONDS * MICROS_PER_SECOND
        )
        .select(
            "entry_id",
            "sample_id",
            "host_id",
            "component",
            "log_timestamp",
            "response_time",
            "metric_timestamp",
            "cpu_usage",
        )
    )
