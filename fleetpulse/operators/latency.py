"""Latency analysis: endpoints, SQL statements, regressions and long-term percentiles."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    try_divide,
    when,
)

from fleetpulse.functions.clock import timestamp_literal, recent, utc_date
from fleetpulse.functions.exact import zero_if_null
from fleetpulse.functions.messages import (
    endpoint,
    is_error,
    has_response_time,
    is_warning,
    statement_shape,
)
from fleetpulse.operators.analyses import LAST_DAY
from fleetpulse.operators.detection import is_slow
from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.plans.percentiles import histogram_mean, percentile, ranked_histogram
from fleetpulse.settings import DetectionRules


def summarize_endpoint_latency(
    entries: DataFrame, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Summarize requests, errors and response times per API endpoint, with path IDs normalized to `#`."""
    requests = (
        entries.filter(col("component") == "API")
        .withColumn("endpoint", pushdown_barrier(endpoint(col("message"))))
        .dropna(subset="endpoint")
    )
    count_aggs = [count("*").alias("requests"), count_if(is_error()).alias("errors")]
    return (
        ranked_histogram(requests, ["endpoint"], "response_time", *count_aggs)
        .groupBy("endpoint")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.sum("frequency").alias("timed_requests"),
            zero_if_null(F.sum(when(is_slow(rules), col("frequency")))).alias(
                "slow_requests"
            ),
            histogram_mean("response_time").alias("avg_ms"),
            percentile("response_time", 95).alias("p95_ms"),
        )
    )


def summarize_slow_statements(entries: DataFrame) -> DataFrame:
    """Summarize execution time of the SQL statements in database warnings and errors, with literals normalized."""
    db_problem_entries = entries.filter(
        (col("component") == "Database")
        & (is_error() | is_warning())
        & has_response_time()
    )
    return (
        db_problem_entries.filter(col("message").contains(": "))
        .groupBy(statement_shape(col("message")).alias("shape"))
        .agg(
            count("*").alias("executions"),
            count_if(is_error()).alias("errors"),
            F.sum("response_time").alias("total_ms"),
            avg("response_time").alias("avg_ms"),
            F.max("response_time").alias("max_ms"),
        )
    )


def latency_regressions(
    entries: DataFrame,
    as_of: datetime,
    lookback: timedelta = LAST_DAY,
    baseline: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compare each recently active component's exact p95 response time with that of the preceding baseline period."""
    timed_entries = (
        recent(entries, "log_timestamp", as_of, lookback + baseline)
        .filter(has_response_time())
        .withColumn(
            "is_recent", col("log_timestamp") > timestamp_literal(as_of - lookback)
        )
    )
    period_stats = (
        ranked_histogram(timed_entries, ["component", "is_recent"], "response_time")
        .groupBy("component", "is_recent")
        .agg(
            F.sum("frequency").alias("requests"),
            percentile("response_time", 95).alias("p95_ms"),
        )
    )

    def period_value(column: str, is_recent: bool) -> Column:
        return F.max(when(col("is_recent") == is_recent, col(column)))

    return (
        period_stats.groupBy("component")
        .agg(
            period_value("requests", True).alias("recent_requests"),
            zero_if_null(period_value("requests", False)).alias("baseline_requests"),
            period_value("p95_ms", True).alias("recent_p95_ms"),
            period_value("p95_ms", False).alias("baseline_p95_ms"),
        )
        .dropna(subset="recent_requests")
        .withColumn("p95_ratio", try_divide("recent_p95_ms", "baseline_p95_ms"))
    )


def approx_latency_percentiles(entries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p99 latency per day and component, using mergeable sketches with rank error 1/`accuracy`."""
    estimates = percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (
        entries.filter(has_response_time())
        .groupBy(utc_date("log_timestamp").alias("log_date"), "component")
        .agg(
            count("*").alias("requests"),
            F.max("response_time").alias("max_ms"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )
