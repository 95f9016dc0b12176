"""The eight standard analyses, available individually and as a published suite."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs.reports import publish_analyses
from fleetpulse.operators import analyses
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import (
    AS_OF,
    create_empty_store,
    read,
    open_table_source,
)
from fleetpulse.tables import ISSUES, LOG_ENTRIES, SYSTEM_METRICS


def error_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize errors per component over the last 24 hours."""
    return analyses.error_summary(read(spark, data_dir, LOG_ENTRIES), as_of)


ERROR_SUMMARY_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT component, count(*) AS error_count, count(DISTINCT message) AS unique_errors, max(log_timestamp) AS last_error
FROM entry WHERE log_timestamp > {sql.DAY_AGO} AND log_level = 'ERROR'
GROUP BY ALL ORDER BY error_count DESC, component
"""


def component_latency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return mean, max and p95 response time per component over the last 24 hours, slowest first."""
    return analyses.component_latency(read(spark, data_dir, LOG_ENTRIES), as_of)


COMPONENT_LATENCY_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT component, count(response_time) AS request_count, avg(response_time) AS avg_response_ms,
    max(response_time) AS max_response_ms, quantile_cont(response_time::DOUBLE, 0.95) AS p95_response_ms
FROM entry WHERE log_timestamp > {sql.DAY_AGO}
GROUP BY ALL HAVING request_count > 0 ORDER BY avg_response_ms DESC, component
"""


def hourly_error_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the hourly error rate over the last 24 hours."""
    return analyses.hourly_error_rate(read(spark, data_dir, LOG_ENTRIES), as_of)


HOURLY_ERROR_RATE_SQL = f"""
WITH {sql.ENTRIES_CTE},
hours AS (
    SELECT date_trunc('hour', log_timestamp) AS hour, count(*) AS total_logs, {sql.ERROR_COUNT} AS errors
    FROM entry WHERE log_timestamp > {sql.DAY_AGO} GROUP BY ALL
)
SELECT *, {sql.percent("errors", "total_logs")} AS error_rate_percent FROM hours ORDER BY hour DESC
"""


def problem_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten users by error count over the last 24 hours."""
    return analyses.problem_users(read(spark, data_dir, LOG_ENTRIES), as_of)


PROBLEM_USERS_SQL = f"""
WITH {sql.ENTRIES_CTE},
users AS (
    SELECT user_id, count(*) AS total_actions, {sql.ERROR_COUNT} AS errors
    FROM entry WHERE log_timestamp > {sql.DAY_AGO} AND user_id IS NOT NULL GROUP BY ALL
)
SELECT *, {sql.percent("errors", "total_actions")} AS error_rate_percent
FROM users WHERE errors > 5 ORDER BY errors DESC, user_id LIMIT 10
"""


def hourly_resources(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly CPU, memory and disk usage over the last 24 hours."""
    return analyses.hourly_resources(read(spark, data_dir, SYSTEM_METRICS), as_of)


HOURLY_RESOURCES_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT date_trunc('hour', metric_timestamp) AS hour, avg(cpu_usage)::DOUBLE AS avg_cpu, max(cpu_usage) AS max_cpu,
    avg(memory_usage)::DOUBLE AS avg_memory, max(memory_usage) AS max_memory, avg(disk_usage)::DOUBLE AS avg_disk
FROM metric WHERE metric_timestamp > {sql.DAY_AGO} GROUP BY ALL ORDER BY hour DESC
"""


def active_issues(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return open issues ordered by severity, with the time since each last occurred."""
    return analyses.active_issues(read(spark, data_dir, ISSUES), as_of)


ACTIVE_ISSUES_SQL = f"""
WITH {sql.LEDGER_CTE}
SELECT id, issue_type, severity, component, occurrence_count, first_seen, last_seen,
    (epoch_us({sql.AS_OF_SQL}) - epoch_us(last_seen)) // 1000000 AS time_since_last_occurrence,
    row_number() OVER (ORDER BY {sql.SEVERITY_RANK}, last_seen DESC, id) AS position
FROM issue WHERE NOT resolved ORDER BY position
"""


def component_problems(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the twenty most frequent Database errors and warnings in the last 24 hours, with response times."""
    return analyses.component_problems(read(spark, data_dir, LOG_ENTRIES), as_of)


COMPONENT_PROBLEMS_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT component, message, count(*) AS occurrence_count, avg(response_time) AS avg_time_ms,
    max(response_time) AS max_time_ms
FROM entry WHERE log_timestamp > {sql.DAY_AGO} AND component = 'Database' AND log_level IN ('ERROR', 'WARN')
GROUP BY ALL ORDER BY occurrence_count DESC, message LIMIT 20
"""


def health_score(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a health score for the last hour, with the resource usage and error rate it is computed from."""
    return analyses.health_score(
        read(spark, data_dir, LOG_ENTRIES), read(spark, data_dir, SYSTEM_METRICS), as_of
    )


HEALTH_SCORE_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE}, {sql.OBSERVATIONS_CTE},
totals AS (SELECT {sql.HEALTH_TOTALS} FROM observed WHERE time > {sql.HOUR_AGO})
SELECT {sql.CAPPED_SCORE} AS health_score, cpu AS avg_cpu, memory AS avg_memory, disk AS avg_disk,
    errors AS error_count, {sql.percent("errors", "entries")} AS error_rate_percent
FROM totals
"""


def analysis_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish all eight analyses with the same `as_of` and return a summary of the output tables."""
    return publish_analyses(
        open_table_source(spark, data_dir), as_of, create_empty_store(spark)
    )


ANALYSIS_SUITE_SQL = f"""
SELECT 1 AS analysis_no, 'error_summary' AS analysis, count(*) AS row_count, max(error_count)::DOUBLE AS headline
    FROM ({ERROR_SUMMARY_SQL})
UNION ALL SELECT 2, 'component_latency', count(*), max(p95_response_ms) FROM ({COMPONENT_LATENCY_SQL})
UNION ALL SELECT 3, 'hourly_error_rate', count(*), max(error_rate_percent) FROM ({HOURLY_ERROR_RATE_SQL})
UNION ALL SELECT 4, 'problem_users', count(*), max(errors) FROM ({PROBLEM_USERS_SQL})
UNION ALL SELECT 5, 'hourly_resources', count(*), max(avg_cpu) FROM ({HOURLY_RESOURCES_SQL})
UNION ALL SELECT 6, 'active_issues', count(*), max(occurrence_count) FROM ({ACTIVE_ISSUES_SQL})
UNION ALL SELECT 7, 'component_problems', count(*), max(occurrence_count) FROM ({COMPONENT_PROBLEMS_SQL})
UNION ALL SELECT 8, 'health_score', count(*), max(health_score) FROM ({HEALTH_SCORE_SQL})
"""
