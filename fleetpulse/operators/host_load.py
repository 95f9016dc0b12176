"""Correlate errors and response times with the load on the host that logged them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fleetpulse.functions.clock import period_index, utc_date
from fleetpulse.functions.messages import is_error, has_response_time
from fleetpulse.functions.scores import average_usage
from fleetpulse.functions.statistics import correlation, fit_least_squares
from fleetpulse.operators.health import aggregate_health_totals, union_observations
from fleetpulse.operators.resources import USAGES
from fleetpulse.plans.as_of import AsOfJoin

# Samples are expected every minute, so this allows one missed sample before a host's state is treated as unknown.
MAX_SAMPLE_AGE_SECONDS = 120


def join_errors_with_host_load(
    entries: DataFrame, metrics: DataFrame, max_age: int = MAX_SAMPLE_AGE_SECONDS
) -> DataFrame:
    """As-of join each error to its host's latest sample, with nulls if that is more than `max_age` seconds old."""
    errors = entries.filter(is_error()).select(
        "id", "host_id", "log_timestamp", "component"
    )
    metric_cols = [*USAGES, "load_average"]
    return _join_latest_sample(errors, metrics, metric_cols, max_age).select(
        *errors.columns,
        col("state.id").alias("sample_id"),
        *(f"state.{column}" for column in ("metric_timestamp", *metric_cols)),
    )


def fit_latency_load_model(
    entries: DataFrame, metrics: DataFrame, max_age: int = MAX_SAMPLE_AGE_SECONDS
) -> DataFrame:
    """Fit a least-squares regression per component of response time on the host's CPU usage at request time."""
    timed_entries = entries.filter(has_response_time()).select(
        "host_id", "log_timestamp", "component", "response_time"
    )
    cpu = col("state.cpu_usage").cast("double")
    response_ms = col("response_time").cast("double")
    regression = fit_least_squares(cpu, response_ms)
    return (
        _join_latest_sample(timed_entries, metrics, ["cpu_usage"], max_age)
        .filter(col("state").isNotNull())
        .groupBy("component")
        .agg(
            count("*").alias("requests"),
            regression.intercept.alias("base_ms"),
            regression.slope.alias("ms_per_cpu_point"),
            (correlation(cpu, response_ms) ** 2).alias("r_squared"),
        )
    )


def error_resource_correlation(
    entries: DataFrame, metrics: DataFrame, window_seconds: int = 600
) -> DataFrame:
    """Correlate each host's error rate with its mean CPU and memory usage, over windows with both entries and samples."""
    window = period_index("observed_at", window_seconds).alias("window")
    window_totals = aggregate_health_totals(
        union_observations(entries, metrics), ["host_id", window]
    )

    def error_rate_correlation(resource: str) -> Column:
        return correlation(
            col("errors") / col("entries"), average_usage(resource)
        ).alias(f"{resource}_correlation")

    return (
        window_totals.filter((col("entries") > 0) & (col("samples") > 0))
        .groupBy("host_id")
        .agg(
            count("*").alias("windows"),
            error_rate_correlation("cpu"),
            error_rate_correlation("memory"),
        )
    )


def sampling_coverage(
    entries: DataFrame, metrics: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Count windows with log entries per host and day, how many of them have no samples, and the errors in those.

    The host's load is unknown in windows without samples, which are reported as `blind_windows`.
    """
    log_date = utc_date("observed_at").alias("log_date")
    window = period_index("observed_at", window_seconds)
    has_no_samples = col("samples") == 0
    return (
        aggregate_health_totals(
            union_observations(entries, metrics), ["host_id", log_date, window]
        )
        .filter(col("entries") > 0)
        .groupBy("host_id", "log_date")
        .agg(
            count("*").alias("active_windows"),
            count_if(has_no_samples).alias("blind_windows"),
            F.sum(when(has_no_samples, col("errors")).otherwise(0)).alias(
                "blind_errors"
            ),
        )
    )


def _join_latest_sample(
    events: DataFrame, metrics: DataFrame, metric_cols: list[str], max_age: int
) -> DataFrame:
    samples = metrics.select("host_id", "metric_timestamp", "id", *metric_cols)
    return AsOfJoin(
        "host_id", "log_timestamp", "metric_timestamp", tie_break="id", max_age=max_age
    ).join(events, samples)
