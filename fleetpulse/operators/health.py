"""Health scores per hour and per host, and the daily management summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number

from fleetpulse.functions.clock import SECONDS_PER_HOUR, period_start, utc_date
from fleetpulse.functions.exact import (
    exact_decimal_mean,
    exact_integer_mean,
    sum_hundredths,
)
from fleetpulse.functions.messages import is_error, is_warning
from fleetpulse.functions.scores import capped_health_score, report_score
from fleetpulse.operators.detection import detect_issues
from fleetpulse.operators.resources import USAGES
from fleetpulse.settings import DetectionRules
from fleetpulse.tables import HEALTH_REPORTS

HEALTH_TOTAL_COLUMNS = (
    "entries",
    "errors",
    "samples",
    "cpu_sum",
    "memory_sum",
    "disk_sum",
)


def union_observations(entries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Union log entries and metric samples, batch or streaming, with a shared `observed_at` timestamp.

    This lets a single aggregation cover both inputs and retain periods in which only one of them has rows.
    """
    entry_rows = entries.select(
        "host_id",
        col("log_timestamp").alias("observed_at"),
        "log_level",
        "response_time",
    )
    metric_rows = metrics.select(
        "host_id", col("metric_timestamp").alias("observed_at"), *USAGES
    )
    return entry_rows.unionByName(metric_rows, allowMissingColumns=True)


def aggregate_health_totals(
    observations: DataFrame, group_by: Sequence[Column | str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate the output of `union_observations` into the additive totals used by the health scores."""
    return observations.groupBy(*group_by).agg(
        count("log_level").alias("entries"),
        count_if(is_error()).alias("errors"),
        count("cpu_usage").alias("samples"),
        sum_hundredths("cpu_usage").alias("cpu_sum"),
        sum_hundredths("memory_usage").alias("memory_sum"),
        sum_hundredths("disk_usage").alias("disk_sum"),
        *extra_aggs,
    )


def hourly_health_scores(entries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute both health scores for every hour with an entry or a sample, to show when health degraded."""
    hourly_totals = aggregate_health_totals(
        union_observations(entries, metrics),
        [period_start("observed_at", SECONDS_PER_HOUR).alias("hour")],
    )
    return hourly_totals.select(
        "hour",
        "entries",
        "errors",
        "samples",
        capped_health_score().unrounded().alias("health_score"),
        report_score().unrounded().alias("report_score"),
    )


def worst_hosts(entries: DataFrame, metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` lowest-scoring hosts per day, among those that sent samples that day."""
    daily_host_totals = aggregate_health_totals(
        union_observations(entries, metrics),
        [utc_date("observed_at").alias("report_date"), "host_id"],
    )
    # Spark also applies the rank limit before the shuffle, so each day's task receives only a few rows per partition.
    position = row_number().over(
        Window.partitionBy("report_date").orderBy("health_score", "host_id")
    )
    return (
        daily_host_totals.filter(col("samples") > 0)
        .withColumn("health_score", capped_health_score().rounded(4).cast("double"))
        .select(
            "report_date",
            position.alias("position"),
            "host_id",
            "health_score",
            "samples",
            "entries",
            "errors",
        )
        .filter(col("position") <= limit)
    )


def summarize_daily_health(
    entries: DataFrame, metrics: DataFrame, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Return one summary row per date with entries or samples. Issue counts come from detection over the whole day."""
    daily_totals = aggregate_health_totals(
        union_observations(entries, metrics),
        [utc_date("observed_at").alias("report_date")],
        count_if(is_warning()).alias("total_warnings"),
        exact_decimal_mean("cpu_usage")
        .rounded(2)
        .cast("decimal(5,2)")
        .alias("avg_cpu_usage"),
        F.max("cpu_usage").alias("max_cpu_usage"),
        exact_decimal_mean("memory_usage")
        .rounded(2)
        .cast("decimal(5,2)")
        .alias("avg_memory_usage"),
        F.max("memory_usage").alias("max_memory_usage"),
        exact_integer_mean("response_time")
        .rounded()
        .cast("int")
        .alias("avg_response_time"),
        F.max("response_time").alias("max_response_time"),
    )
    findings = detect_issues(
        entries.withColumn("report_date", utc_date("log_timestamp")),
        ["report_date"],
        rules,
    )
    issue_counts = findings.groupBy("report_date").agg(
        count_if(col("severity") == "CRITICAL").alias("critical_issues_count"),
        count_if(col("severity") == "HIGH").alias("high_issues_count"),
    )
    return (
        daily_totals.withColumn(
            "system_health_score", report_score().rounded(half_even=True).cast("int")
        )
        .withColumnsRenamed({"entries": "total_log_entries", "errors": "total_errors"})
        .join(issue_counts, "report_date", "left")
        .fillna(0, ["critical_issues_count", "high_issues_count"])
        .select(
            *(column for column in HEALTH_REPORTS.columns if column != "generated_at")
        )
    )
