"""Queries for the health report, its individual sections, and health scores by hour, host and day."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs.reports import publish_health_report, upsert_daily_reports
from fleetpulse.operators import health, report
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import (
    AS_OF,
    create_empty_store,
    read,
    create_seeded_store,
    stored,
    stream,
    open_table_source,
)
from fleetpulse.session import scratch_path
from fleetpulse.settings import DetectionRules
from fleetpulse.streaming.ingest import ingest_and_refresh_daily_health
from fleetpulse.tables import (
    HEALTH_REPORTS,
    HOST_SAMPLES,
    ISSUES,
    LOG_ENTRIES,
    LOG_LINES,
    SYSTEM_METRICS,
)


def resource_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return mean and peak CPU, memory and disk usage over the last 24 hours."""
    return report.resource_summary(read(spark, data_dir, SYSTEM_METRICS), as_of)


_MEANS_AND_PEAKS = ", ".join(
    f"{sql.divide_half_up(f'100 * sum({resource}_usage)', '100 * count(*)', 1)}::DECIMAL(5, 1) AS avg_{resource}, "
    f"round(max({resource}_usage), 1)::DECIMAL(5, 1) AS max_{resource}"
    for resource in ("cpu", "memory", "disk")
)
RESOURCE_SUMMARY_SQL = f"""
WITH {sql.METRICS_CTE} SELECT {_MEANS_AND_PEAKS} FROM metric WHERE metric_timestamp > {sql.DAY_AGO}
"""


def log_statistics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count entries, errors and warnings over the last 24 hours, with error and warning percentages."""
    return report.log_statistics(read(spark, data_dir, LOG_ENTRIES), as_of)


LOG_STATISTICS_SQL = f"""
WITH {sql.ENTRIES_CTE},
totals AS (
    SELECT count(*) AS total_logs, if(count(*) > 0, {sql.ERROR_COUNT}, NULL) AS errors,
        if(count(*) > 0, {sql.WARNING_COUNT}, NULL) AS warnings
    FROM entry WHERE log_timestamp > {sql.DAY_AGO}
)
SELECT total_logs, errors, {sql.percent("errors", "total_logs", 1)} AS error_percent,
    warnings, {sql.percent("warnings", "total_logs", 1)} AS warning_percent
FROM totals
"""


def open_issue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of open issues."""
    return report.open_issue_count(read(spark, data_dir, ISSUES))


OPEN_ISSUE_COUNT_SQL = (
    "SELECT count(*) FILTER (NOT resolved) AS issue_count FROM issues"
)


def open_issue_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open issues in the report's summary format, most severe first."""
    return report.open_issue_digest(read(spark, data_dir, ISSUES))


OPEN_ISSUE_DIGEST_SQL = f"""
WITH {sql.LEDGER_CTE}
SELECT id, printf('[%s] %s', severity, issue_type) AS issue, component, occurrence_count AS count,
    strftime(last_seen, '%H:%M') AS last_seen
FROM issue WHERE NOT resolved ORDER BY {sql.SEVERITY_RANK}, id
"""


def top_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the five most frequent errors in the last 24 hours."""
    return report.top_errors(read(spark, data_dir, LOG_ENTRIES), as_of)


_RANKED_ERRORS = f"""
WITH {sql.ENTRIES_CTE}
SELECT component, message[:60] AS error_message, count(*) AS count,
    row_number() OVER (ORDER BY count(*) DESC, component, message) AS place
FROM entry WHERE log_timestamp > {sql.DAY_AGO} AND log_level = 'ERROR' GROUP BY component, message QUALIFY place <= 5
"""
TOP_ERRORS_SQL = f"SELECT * EXCLUDE (place) FROM ({_RANKED_ERRORS}) ORDER BY place"


def performance_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the request count and mean and maximum response time per component over the last 24 hours."""
    return report.performance_summary(read(spark, data_dir, LOG_ENTRIES), as_of)


PERFORMANCE_SUMMARY_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT component, count(response_time) AS requests,
    {sql.divide_half_up("sum(response_time)", "count(response_time)")}::INT AS avg_ms, max(response_time) AS max_ms
FROM entry WHERE log_timestamp > {sql.DAY_AGO} GROUP BY ALL HAVING requests > 0 ORDER BY avg_ms DESC, component
"""


def report_health_score(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the report's overall health score for the last hour."""
    return report.report_health_score(
        read(spark, data_dir, LOG_ENTRIES), read(spark, data_dir, SYSTEM_METRICS), as_of
    )


REPORT_HEALTH_SCORE_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE}, {sql.OBSERVATIONS_CTE}
SELECT {sql.ROUNDED_REPORT_SCORE} AS health_score
FROM (SELECT {sql.HEALTH_TOTALS} FROM observed WHERE time > {sql.HOUR_AGO})
"""


def health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the six-section health report as text and return its lines."""
    output_dir = scratch_path(spark, "reports")
    return publish_health_report(
        open_table_source(spark, data_dir),
        as_of,
        output_dir,
        datetime.now(timezone.utc),
    ).lines


_TEXT = "concat_ws(' | ', UNPACK(coalesce(COLUMNS(lambda c: c NOT IN ('place', 'severity'))::TEXT, '')))"
HEALTH_REPORT_SQL = f"""
SELECT 1 AS section_no, 'SYSTEM METRICS' AS section, 1::BIGINT AS line_no, {_TEXT} AS text FROM ({RESOURCE_SUMMARY_SQL})
UNION ALL SELECT 2, 'LOG STATISTICS', 1, {_TEXT} FROM ({LOG_STATISTICS_SQL})
UNION ALL SELECT 3, 'ACTIVE ISSUES', 1, 'No active issues' FROM ({OPEN_ISSUE_COUNT_SQL}) WHERE issue_count = 0
UNION ALL SELECT 3, 'ACTIVE ISSUES', row_number() OVER (ORDER BY {sql.SEVERITY_RANK}, id), {_TEXT}
    FROM ({OPEN_ISSUE_DIGEST_SQL}) JOIN (SELECT id, severity FROM issues) USING (id)
UNION ALL SELECT 4, 'TOP 5 ERRORS', place, {_TEXT} FROM ({_RANKED_ERRORS})
UNION ALL SELECT 5, 'PERFORMANCE SUMMARY', row_number() OVER (ORDER BY avg_ms DESC, component), {_TEXT}
    FROM ({PERFORMANCE_SUMMARY_SQL})
UNION ALL SELECT 6, 'OVERALL HEALTH SCORE', 1, {_TEXT} FROM ({REPORT_HEALTH_SCORE_SQL})
"""


def hourly_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capped health score and the report score for each hour in the data."""
    return health.hourly_health_scores(
        read(spark, data_dir, LOG_ENTRIES), read(spark, data_dir, SYSTEM_METRICS)
    )


HOURLY_HEALTH_SCORES_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE}, {sql.OBSERVATIONS_CTE}
SELECT hour, entries, errors, samples, {sql.CAPPED_SCORE} AS health_score, {sql.REPORT_SCORE} AS report_score
FROM (SELECT date_trunc('hour', time) AS hour, {sql.HEALTH_TOTALS} FROM observed GROUP BY ALL)
"""


def worst_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hosts with the lowest health scores for each day."""
    return health.worst_hosts(
        read(spark, data_dir, LOG_ENTRIES), read(spark, data_dir, SYSTEM_METRICS)
    )


WORST_HOSTS_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE}, {sql.OBSERVATIONS_CTE},
scored AS (
    SELECT *, round({sql.CAPPED_SCORE}::DECIMAL(18, 11), 4)::DOUBLE AS health_score
    FROM (SELECT time::DATE AS report_date, host_id, {sql.HEALTH_TOTALS} FROM observed GROUP BY ALL) WHERE samples > 0
)
SELECT report_date, (row_number() OVER (PARTITION BY report_date ORDER BY health_score, host_id))::INT AS position,
    host_id, health_score, samples, entries, errors
FROM scored QUALIFY position <= 10
"""


def daily_health_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Upsert daily health summaries into the report table and return the full table."""
    store = create_seeded_store(spark, data_dir, HEALTH_REPORTS)
    entries = read(spark, data_dir, LOG_ENTRIES)
    metrics = read(spark, data_dir, SYSTEM_METRICS)
    store.commit(lambda txn: upsert_daily_reports(txn, entries, metrics, as_of, rules))
    return stored(store, HEALTH_REPORTS)


_DAYS = f"""{sql.OBSERVATIONS_CTE}, {sql.findings("log_timestamp::DATE AS day")},
totals AS (
    SELECT time::DATE AS report_date, {sql.HEALTH_TOTALS}, {sql.WARNING_COUNT} AS total_warnings,
        {sql.divide_half_up("100 * sum(cpu_usage)", "100 * count(cpu_usage)", 2)}::DECIMAL(5, 2) AS avg_cpu_usage,
        {sql.divide_half_up("100 * sum(memory_usage)", "100 * count(memory_usage)", 2)}::DECIMAL(5, 2) AS avg_memory_usage,
        {sql.divide_half_up("sum(response_time)", "count(response_time)")}::INT AS avg_response_time,
        max(cpu_usage) AS max_cpu_usage, max(memory_usage) AS max_memory_usage, max(response_time) AS max_response_time
    FROM observed GROUP BY ALL
),
days AS (
    SELECT report_date, entries AS total_log_entries, errors AS total_errors, total_warnings, avg_cpu_usage,
        max_cpu_usage, avg_memory_usage, max_memory_usage, avg_response_time, max_response_time,
        (SELECT count(*) FROM finding WHERE day = report_date AND severity = 'CRITICAL') AS critical_issues_count,
        (SELECT count(*) FROM finding WHERE day = report_date AND severity = 'HIGH') AS high_issues_count,
        {sql.ROUNDED_REPORT_SCORE} AS system_health_score
    FROM totals
)"""

DAILY_HEALTH_REPORTS_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE}, {sql.REPORTS_CTE}, {_DAYS}
SELECT *, {sql.AS_OF_SQL} AS generated_at FROM days
UNION ALL BY NAME SELECT * FROM report ANTI JOIN days USING (report_date)
"""


def raw_feeds_to_daily_health(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Ingest raw log lines and host samples into stored tables and build daily health summaries in a single run."""
    store = create_empty_store(spark)
    lines = stream(spark, data_dir, LOG_LINES)
    samples = stream(spark, data_dir, HOST_SAMPLES)
    ingest_and_refresh_daily_health(
        lines, samples, store, datetime.now(timezone.utc), rules=rules
    )
    return stored(store, HEALTH_REPORTS).drop("generated_at")


RAW_FEEDS_TO_DAILY_HEALTH_SQL = f"""
WITH {sql.PARSED_ENTRIES_CTE}, {sql.VALIDATED_SAMPLES_CTE}, metric AS (FROM checked_sample WHERE reject_reason IS NULL), {_DAYS}
SELECT * FROM days
"""
