"""Queries that update or analyze the issue ledger."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs.ledger import (
    apply_resolutions,
    merge_findings,
    raise_resource_issues,
    replay_history,
)
from fleetpulse.operators import fixes, ledger_insights
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import (
    AS_OF,
    ledger_with_prior_ids,
    read,
    create_seeded_store,
    stored,
)
from fleetpulse.queries.detection import DETECT_RESOURCE_ISSUES_SQL
from fleetpulse.settings import DetectionRules, Thresholds
from fleetpulse.tables import (
    FINDINGS,
    ISSUE_RESOLUTIONS,
    ISSUES,
    LOG_ENTRIES,
    SYSTEM_METRICS,
)


def merge_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending findings into the stored ledger and return the full ledger."""
    store = create_seeded_store(spark, data_dir, ISSUES)
    merge_findings(store, read(spark, data_dir, FINDINGS))
    return ledger_with_prior_ids(store, data_dir)


MERGE_ISSUES_SQL = f"WITH {sql.LEDGER_CTE}, {sql.DISTINCT_FINDINGS_CTE} {sql.merged_ledger_sql('sent', 'detected_at, finding_id')}"


def resource_issue_ledger(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Upsert resource threshold breaches from completed hours into the stored ledger and return the full ledger."""
    store = create_seeded_store(spark, data_dir, ISSUES)
    raise_resource_issues(
        store, read(spark, data_dir, SYSTEM_METRICS), as_of, thresholds
    )
    return ledger_with_prior_ids(store, data_dir)


RESOURCE_ISSUE_LEDGER_SQL = f"""
WITH {sql.LEDGER_CTE}, breach AS (FROM ({DETECT_RESOURCE_ISSUES_SQL}) WHERE detected_at <= {sql.AS_OF_SQL})
{sql.merged_ledger_sql("breach", "detected_at")}
"""


def resolve_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply resolution requests to open issues and return the full ledger."""
    store = create_seeded_store(spark, data_dir, ISSUES)
    apply_resolutions(store, read(spark, data_dir, ISSUE_RESOLUTIONS))
    return stored(store, ISSUES)


_AFTER_REQUESTS = f"""{sql.LEDGER_CTE}, {sql.CLOSING_REQUESTS_CTE},
after_requests AS (
    SELECT * FROM issue ANTI JOIN closing ON issue_id = id
    UNION ALL
    SELECT i.* REPLACE (true AS resolved, c.resolved_at AS resolved_at, c.resolved_by AS resolved_by, c.notes AS notes)
    FROM issue i JOIN closing c ON issue_id = id
)"""

RESOLVE_ISSUES_SQL = f"WITH {_AFTER_REQUESTS} SELECT * FROM after_requests"


def issue_lifecycle_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay findings and resolutions together in event-time order and return the resulting ledger."""
    store = create_seeded_store(spark, data_dir, ISSUES)
    replay_history(
        store, read(spark, data_dir, FINDINGS), read(spark, data_dir, ISSUE_RESOLUTIONS)
    )
    return ledger_with_prior_ids(store, data_dir)


ISSUE_LIFECYCLE_REPLAY_SQL = f"""
WITH {_AFTER_REQUESTS}, {sql.DISTINCT_FINDINGS_CTE},
candidate AS (
    SELECT id, issue_type, component, last_seen, coalesce(c.resolved_at, 'infinity') AS open_until
    FROM issue LEFT JOIN closing c ON issue_id = id WHERE NOT resolved
),
routed AS (
    SELECT f.*, id FROM sent f
    LEFT JOIN candidate c ON c.issue_type = f.issue_type AND c.component = f.component AND detected_at <= open_until
    QUALIFY row_number() OVER (PARTITION BY finding_id ORDER BY last_seen DESC, id) = 1
),
news AS (
    SELECT id, issue_type, component, last(severity ORDER BY detected_at, finding_id) AS severity,
        last(description ORDER BY detected_at, finding_id) AS description, min(detected_at) AS first_seen,
        max(detected_at) AS last_seen, sum(occurrence_count)::BIGINT AS occurrence_count
    FROM routed GROUP BY ALL
)
SELECT * RENAME (id AS prior_id) FROM (
    SELECT i.* REPLACE (
        coalesce(n.severity, i.severity) AS severity, coalesce(n.description, i.description) AS description,
        greatest(n.last_seen, i.last_seen) AS last_seen,
        coalesce(n.occurrence_count + coalesce(i.occurrence_count, 1), i.occurrence_count) AS occurrence_count)
    FROM after_requests i LEFT JOIN news n ON n.id = i.id
    UNION ALL BY NAME SELECT *, false AS resolved FROM news WHERE id IS NULL
)
"""


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows that violate an invariant the merge and reports rely on."""
    return ledger_insights.ledger_audit(read(spark, data_dir, ISSUES))


LEDGER_AUDIT_SQL = f"""
WITH {sql.LEDGER_CTE},
checked AS (
    SELECT id, issue_type, component,
        NOT resolved AND component IS NOT NULL
            AND row_number() OVER (PARTITION BY issue_type, component, resolved ORDER BY last_seen DESC, id) > 1
            AS shadowed,
        resolved IS NULL AS unknown_state, occurrence_count IS NULL AS missing_count,
        resolved AND resolved_at IS NULL AS closed_without_time,
        NOT resolved AND resolved_at IS NOT NULL AS open_with_time,
        last_seen < first_seen OR resolved_at < first_seen AS time_order
    FROM issue
)
SELECT id, problem, issue_type, component
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (id, issue_type, component)) INTO NAME problem VALUE broken) WHERE broken
"""


def issue_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error, host and user counts and the most frequent error message for each open issue."""
    return ledger_insights.collect_issue_evidence(
        read(spark, data_dir, ISSUES), read(spark, data_dir, LOG_ENTRIES)
    )


ISSUE_EVIDENCE_SQL = f"""
WITH {sql.LEDGER_CTE}, {sql.ENTRIES_CTE},
evidence AS (
    SELECT i.id, issue_type, i.component, host_id, user_id, message,
        count(*) OVER (PARTITION BY i.id, message) AS repeats
    FROM issue i
    LEFT JOIN entry e
        ON e.component = i.component AND log_level = 'ERROR' AND log_timestamp BETWEEN first_seen AND last_seen
    WHERE NOT resolved
)
SELECT id, issue_type, component, count(message) AS errors, count(DISTINCT host_id) AS hosts,
    count(DISTINCT user_id) AS users, first(message ORDER BY repeats DESC, message) AS top_message
FROM evidence GROUP BY ALL
"""


def fix_verification(
    spark: SparkSession,
    data_dir: str,
    rules: DetectionRules = DetectionRules(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Check whether each resolved issue's detection rule stopped firing in the 24 hours after resolution."""
    input_dfs = (
        read(spark, data_dir, table) for table in (ISSUES, LOG_ENTRIES, SYSTEM_METRICS)
    )
    return fixes.verify_fixes(*input_dfs, rules, thresholds)


FIX_VERIFICATION_SQL = f"""
WITH {sql.LEDGER_CTE}, {sql.ENTRIES_CTE}, {sql.METRICS_CTE},
observation (issue_type, subject, time, hit) AS (
    SELECT 'High Error Rate', component, log_timestamp, log_level = 'ERROR' FROM entry
    UNION ALL SELECT 'Database Timeout', component, log_timestamp,
        component = 'Database' AND log_level = 'ERROR' AND contains({sql.ascii_lower("message")}, 'timeout') FROM entry
    UNION ALL SELECT 'Authentication Failures', component, log_timestamp, {sql.IS_AUTH_FAILURE} FROM entry
    UNION ALL SELECT 'Slow Response Time', '', log_timestamp, response_time > 3000 FROM entry
    UNION ALL SELECT unnest(['High CPU', 'High Memory', 'High Disk']), 'host-' || host_id, metric_timestamp,
        unnest([cpu_usage > 70, memory_usage > 75, disk_usage > 80]) FROM metric
)
SELECT id, i.issue_type, component, resolved_at,
    count(*) FILTER (time <= resolved_at) AS rows_before, count(*) FILTER (time <= resolved_at AND hit) AS hits_before,
    count(*) FILTER (time > resolved_at) AS rows_after, count(*) FILTER (time > resolved_at AND hit) AS hits_after,
    CASE WHEN rows_after = 0 THEN 'unknown'
        WHEN 10 * hits_after
            > CASE i.issue_type WHEN 'High Error Rate' THEN rows_after WHEN 'Authentication Failures' THEN 50 ELSE 0 END
            THEN 'persists'
        ELSE 'cleared' END AS verdict
FROM issue i
LEFT JOIN observation o ON o.issue_type = i.issue_type
    AND subject = if(i.issue_type = 'Slow Response Time', '', component)
    AND time > resolved_at - INTERVAL 24 HOUR AND time <= resolved_at + INTERVAL 24 HOUR
WHERE resolved AND resolved_at IS NOT NULL AND component IS NOT NULL AND i.issue_type IN (
    'High Error Rate', 'Database Timeout', 'Authentication Failures', 'Slow Response Time',
    'High CPU', 'High Memory', 'High Disk')
GROUP BY id, i.issue_type, component, resolved_at
"""


def issue_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-to-resolution and recurrence statistics by issue type and severity."""
    return ledger_insights.issue_resolution_stats(read(spark, data_dir, ISSUES))


ISSUE_RESOLUTION_STATS_SQL = f"""
WITH {sql.LEDGER_CTE},
timed AS (
    SELECT *,
        CASE WHEN resolved AND resolved_at >= first_seen THEN (epoch_us(resolved_at) - epoch_us(first_seen)) / 1e6 END
            AS seconds,
        EXISTS (
            FROM issue o WHERE o.issue_type = i.issue_type AND o.component = i.component
                AND o.first_seen > i.resolved_at AND o.first_seen <= i.resolved_at + INTERVAL 24 HOUR
        ) AS came_back
    FROM issue i
)
SELECT issue_type, severity, count(*) AS issue_count, count(*) FILTER (NOT resolved) AS open_count,
    count(seconds) AS fixed_count, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds,
    count(seconds) FILTER (came_back) AS recurred_count
FROM timed GROUP BY ALL
"""


def open_issue_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count opened, closed and still-open issues by severity for each day before `as_of`."""
    return ledger_insights.open_issue_backlog(
        read(spark, data_dir, ISSUES), as_of.date() - timedelta(days=1)
    )


OPEN_ISSUE_BACKLOG_SQL = f"""
WITH {sql.LEDGER_CTE},
life AS (
    SELECT severity, first_seen::DATE AS opens,
        CASE WHEN resolved THEN greatest(coalesce(resolved_at, last_seen), first_seen)::DATE END AS closes
    FROM issue WHERE resolved IS NOT NULL
),
calendar AS (SELECT unnest(range(min(opens), {sql.AS_OF_SQL}, INTERVAL 1 DAY))::DATE AS report_date FROM life)
SELECT report_date, severity, count(*) FILTER (opens = report_date) AS opened,
    count(*) FILTER (closes = report_date) AS closed,
    count(*) FILTER (opens <= report_date AND coalesce(closes > report_date, true)) AS backlog
FROM calendar, life GROUP BY ALL
"""
