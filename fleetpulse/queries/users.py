"""Queries for user activity, transactions and account security."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import activity, security
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import read
from fleetpulse.settings import DetectionRules
from fleetpulse.tables import LOG_ENTRIES


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user activity, reporting each session's error count and whether it ended in an error."""
    return activity.user_sessions(read(spark, data_dir, LOG_ENTRIES))


USER_SESSIONS_SQL = f"""
WITH {sql.ENTRIES_CTE},
marked AS (
    SELECT *,
        log_timestamp > lag(log_timestamp) OVER (PARTITION BY user_id ORDER BY log_timestamp, id) + INTERVAL 1800 SECOND
        AS after_pause
    FROM entry WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY log_timestamp, id) AS session
    FROM marked
)
SELECT user_id, min(log_timestamp) AS session_start, max(log_timestamp) AS session_end, count(*) AS actions,
    {sql.ERROR_COUNT} AS errors, count(DISTINCT component) AS components,
    last(log_level ORDER BY log_timestamp, id) = 'ERROR' AS ended_in_error
FROM numbered GROUP BY user_id, session
"""


def transaction_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transaction across components and hosts, including its retries and final log level."""
    return activity.transaction_traces(read(spark, data_dir, LOG_ENTRIES))


TRANSACTION_TRACES_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT regexp_extract(message, 'transaction_id=([A-Za-z0-9]+)', 1) AS transaction_id, min(log_timestamp) AS started_at,
    max(log_timestamp) AS ended_at, count(*) AS entries, {sql.WARNING_COUNT} AS warnings, count(DISTINCT host_id) AS hosts,
    string_agg(component, '>' ORDER BY log_timestamp, id) AS route,
    last(log_level ORDER BY log_timestamp, id) AS last_level,
    any_value(user_id ORDER BY log_timestamp, id) AS user_id
FROM entry WHERE transaction_id <> '' GROUP BY transaction_id
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, error-affected and trailing-week distinct user counts per component."""
    return activity.approx_active_users(read(spark, data_dir, LOG_ENTRIES))


def repeated_login_failures(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Find accounts targeted by brute-force login attempts, and the next successful login, if any."""
    return security.repeated_login_failures(
        read(spark, data_dir, LOG_ENTRIES), rules=rules
    )


REPEATED_LOGIN_FAILURES_SQL = f"""
WITH {sql.ENTRIES_CTE},
failure AS (
    SELECT user_id, log_timestamp,
        count(*) OVER (PARTITION BY user_id ORDER BY log_timestamp RANGE INTERVAL 300 SECOND PRECEDING) AS recent
    FROM entry WHERE user_id IS NOT NULL AND {sql.IS_AUTH_FAILURE}
),
flagged AS (
    SELECT user_id, min(log_timestamp) FILTER (recent > 5) AS flagged_at, max(recent) AS peak_failures,
        count(*) AS total_failures
    FROM failure GROUP BY ALL HAVING max(recent) > 5
)
SELECT *, (
    SELECT min(log_timestamp) FROM entry e
    WHERE e.user_id = f.user_id AND component = 'Auth' AND log_level = 'INFO' AND log_timestamp > flagged_at
) AS next_success_at
FROM flagged f
"""


def auth_attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts whose failed logins share source addresses, to detect coordinated attacks."""
    return security.auth_attack_clusters(read(spark, data_dir, LOG_ENTRIES))
