"""Detection rules applied to stored entries and samples. A finding's `detected_at` is the end of its time window."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_end
from fleetpulse.operators import detection, resources
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import read
from fleetpulse.settings import DetectionRules, Thresholds
from fleetpulse.tables import LOG_ENTRIES, SYSTEM_METRICS

_HOST_HOUR = ["host_id", "detected_at"]


def _read_entries_by_period(
    spark: SparkSession, data_dir: str, seconds: int
) -> DataFrame:
    return read(spark, data_dir, LOG_ENTRIES).withColumn(
        "detected_at", period_end("log_timestamp", seconds)
    )


def detect_issues(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Apply all four detection rules to each day's log entries across all hosts."""
    return detection.detect_issues(
        _read_entries_by_period(spark, data_dir, SECONDS_PER_DAY),
        ["detected_at"],
        rules,
    )


DETECT_ISSUES_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.findings("(log_timestamp::DATE + 1)::TIMESTAMP AS detected_at")}
SELECT detected_at, issue_type, severity, description, component, occurrence_count FROM finding
"""

_HOST_HOUR_FINDINGS = f"""
WITH {sql.ENTRIES_CTE}, {sql.findings("host_id, date_trunc('hour', log_timestamp) + INTERVAL 1 HOUR AS detected_at")}
SELECT host_id, detected_at, issue_type, severity, description, component, occurrence_count FROM finding
"""


def detect_error_rate(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Detect components whose error rate exceeds the threshold, per host and hour."""
    return detection.detect_error_rate(
        _read_entries_by_period(spark, data_dir, SECONDS_PER_HOUR), _HOST_HOUR, rules
    )


DETECT_ERROR_RATE_SQL = f"{_HOST_HOUR_FINDINGS} WHERE issue_type = 'High Error Rate'"


def detect_db_timeouts(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Detect database timeouts per host and hour, marking high counts as critical."""
    return detection.detect_db_timeouts(
        _read_entries_by_period(spark, data_dir, SECONDS_PER_HOUR), _HOST_HOUR, rules
    )


DETECT_DB_TIMEOUTS_SQL = f"{_HOST_HOUR_FINDINGS} WHERE issue_type = 'Database Timeout'"


def detect_slow_responses(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Detect responses slower than three seconds per host and hour."""
    return detection.detect_slow_responses(
        _read_entries_by_period(spark, data_dir, SECONDS_PER_HOUR), _HOST_HOUR, rules
    )


DETECT_SLOW_RESPONSES_SQL = (
    f"{_HOST_HOUR_FINDINGS} WHERE issue_type = 'Slow Response Time'"
)


def detect_auth_failures(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Detect repeated authentication failures per host and hour."""
    return detection.detect_auth_failures(
        _read_entries_by_period(spark, data_dir, SECONDS_PER_HOUR), _HOST_HOUR, rules
    )


DETECT_AUTH_FAILURES_SQL = (
    f"{_HOST_HOUR_FINDINGS} WHERE issue_type = 'Authentication Failures'"
)


def detect_resource_issues(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect resource threshold breaches per host and hour, as findings that can be merged into the issue ledger."""
    return resources.detect_resource_issues(
        read(spark, data_dir, SYSTEM_METRICS), thresholds
    )


DETECT_RESOURCE_ISSUES_SQL = f"""
WITH {sql.METRICS_CTE}, {sql.RESOURCE_USAGE_CTE}
SELECT host_id, date_trunc('hour', metric_timestamp) + INTERVAL 1 HOUR AS detected_at,
    CASE resource WHEN 'cpu' THEN 'High CPU' WHEN 'memory' THEN 'High Memory' ELSE 'High Disk' END AS issue_type,
    if(max(usage) > critical, 'CRITICAL', 'MEDIUM') AS severity,
    concat('host-', host_id, ' had ', resource, ' usage above ', warning, '% in ', count(*), ' samples, peaking at ',
        max(usage), '%') AS description,
    concat('host-', host_id) AS component, count(*) AS occurrence_count, max(usage) AS peak_usage
FROM usage WHERE usage > warning GROUP BY host_id, detected_at, resource, warning, critical
"""
