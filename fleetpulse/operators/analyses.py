"""The eight standard analyses for on-call triage.

Each is evaluated relative to `as_of` instead of the current time, so results are reproducible. Ties in sorting and
top-N limits are broken by the grouping key.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from fleetpulse.functions.clock import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    period_start,
    recent,
    seconds_between,
)
from fleetpulse.functions.exact import exact_decimal_mean, percent
from fleetpulse.functions.messages import is_error, has_response_time, is_warning
from fleetpulse.functions.scores import average_usage, capped_health_score
from fleetpulse.operators.health import aggregate_health_totals, union_observations
from fleetpulse.operators.ledger import filter_open_issues
from fleetpulse.plans.percentiles import histogram_mean, percentile, ranked_histogram
from fleetpulse.plans.positions import with_row_numbers

LAST_DAY = timedelta(hours=24)
LAST_HOUR = timedelta(hours=1)

# Severities in descending order of urgency. Any other value ranks last.
_SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")


def severity_rank() -> Column:
    ranks = (
        when(col("severity") == severity, rank)
        for rank, severity in enumerate(_SEVERITIES)
    )
    return coalesce(*ranks, lit(len(_SEVERITIES)))


def compute_recent_totals(
    entries: DataFrame, metrics: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return a single row of the totals used by the health scores, even if the lookback window is empty."""
    recent_entries = recent(entries, "log_timestamp", as_of, lookback)
    return aggregate_health_totals(
        union_observations(
            recent_entries, recent(metrics, "metric_timestamp", as_of, lookback)
        )
    )


def error_summary(
    entries: DataFrame, as_of: datetime, lookback: timedelta = LAST_DAY
) -> DataFrame:
    """Return the error count, distinct message count and latest error time per component, most errors first."""
    return (
        recent(entries, "log_timestamp", as_of, lookback)
        .filter(is_error())
        .groupBy("component")
        .agg(
            count("*").alias("error_count"),
            count_distinct("message").alias("unique_errors"),
            F.max("log_timestamp").alias("last_error"),
        )
        .orderBy(desc("error_count"), "component")
    )


def component_latency(
    entries: DataFrame, as_of: datetime, lookback: timedelta = LAST_DAY
) -> DataFrame:
    """Return the mean, maximum and exact 95th percentile response time per component, slowest first."""
    timed_entries = recent(entries, "log_timestamp", as_of, lookback).filter(
        has_response_time()
    )
    return (
        ranked_histogram(timed_entries, ["component"], "response_time")
        .groupBy("component")
        .agg(
            F.sum("frequency").alias("request_count"),
            histogram_mean("response_time").alias("avg_response_ms"),
            F.max("response_time").alias("max_response_ms"),
            percentile("response_time", 95).alias("p95_response_ms"),
        )
        .orderBy(desc("avg_response_ms"), "component")
    )


def hourly_error_rate(
    entries: DataFrame, as_of: datetime, lookback: timedelta = LAST_DAY
) -> DataFrame:
    """Return the error rate per clock hour, newest first. Hours with no entries are omitted."""
    return (
        recent(entries, "log_timestamp", as_of, lookback)
        .groupBy(period_start("log_timestamp", SECONDS_PER_HOUR).alias("hour"))
        .agg(count("*").alias("total_logs"), count_if(is_error()).alias("errors"))
        .withColumn("error_rate_percent", percent(col("errors"), col("total_logs")))
        .orderBy(desc("hour"))
    )


def problem_users(
    entries: DataFrame,
    as_of: datetime,
    lookback: timedelta = LAST_DAY,
    error_threshold: int = 5,
    limit: int = 10,
) -> DataFrame:
    """Return the top users by error count, among those with more than `error_threshold` errors."""
    return (
        recent(entries, "log_timestamp", as_of, lookback)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("total_actions"), count_if(is_error()).alias("errors"))
        .filter(col("errors") > error_threshold)
        .withColumn("error_rate_percent", percent(col("errors"), col("total_actions")))
        .orderBy(desc("errors"), "user_id")
        .limit(limit)
    )


def hourly_resources(
    metrics: DataFrame, as_of: datetime, lookback: timedelta = LAST_DAY
) -> DataFrame:
    """Return fleet-wide CPU, memory and disk usage per clock hour, newest first. Samples are weighted equally."""
    return (
        recent(metrics, "metric_timestamp", as_of, lookback)
        .groupBy(period_start("metric_timestamp", SECONDS_PER_HOUR).alias("hour"))
        .agg(
            exact_decimal_mean("cpu_usage").unrounded().alias("avg_cpu"),
            F.max("cpu_usage").alias("max_cpu"),
            exact_decimal_mean("memory_usage").unrounded().alias("avg_memory"),
            F.max("memory_usage").alias("max_memory"),
            exact_decimal_mean("disk_usage").unrounded().alias("avg_disk"),
        )
        .orderBy(desc("hour"))
    )


def active_issues(issues: DataFrame, as_of: datetime) -> DataFrame:
    """Return open issues, numbered by severity and then newest first, with the seconds since each last occurred."""
    open_issues = filter_open_issues(issues).select(
        "id",
        "issue_type",
        "severity",
        "component",
        "occurrence_count",
        "first_seen",
        "last_seen",
        seconds_between("last_seen", timestamp_literal(as_of)).alias(
            "time_since_last_occurrence"
        ),
    )
    return with_row_numbers(open_issues, severity_rank(), desc("last_seen"), "id")


def component_problems(
    entries: DataFrame,
    as_of: datetime,
    lookback: timedelta = LAST_DAY,
    component: str = "Database",
    limit: int = 20,
) -> DataFrame:
    """Return a component's most frequent error and warning messages, with response times where available."""
    return (
        recent(entries, "log_timestamp", as_of, lookback)
        .filter((col("component") == component) & (is_error() | is_warning()))
        .groupBy("component", "message")
        .agg(
            count("*").alias("occurrence_count"),
            avg("response_time").alias("avg_time_ms"),
            F.max("response_time").alias("max_time_ms"),
        )
        .orderBy(desc("occurrence_count"), "message")
        .limit(limit)
    )


def health_score(
    entries: DataFrame,
    metrics: DataFrame,
    as_of: datetime,
    lookback: timedelta = LAST_HOUR,
) -> DataFrame:
    """Return a single row with the unrounded, capped health score and its underlying usage and error metrics."""
    return compute_recent_totals(entries, metrics, as_of, lookback).select(
        capped_health_score().unrounded().alias("health_score"),
        average_usage("cpu").alias("avg_cpu"),
        average_usage("memory").alias("avg_memory"),
        average_usage("disk").alias("avg_disk"),
        col("errors").alias("error_count"),
        percent(col("errors"), col("entries")).alias("error_rate_percent"),
    )
