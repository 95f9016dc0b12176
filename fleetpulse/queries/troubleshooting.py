"""Queries for troubleshooting errors and latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import dependencies, errors, latency
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import AS_OF, read
from fleetpulse.settings import DetectionRules
from fleetpulse.tables import ISSUES, LOG_ENTRIES


def error_patterns(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group errors by message with numbers masked, flagging patterns first seen in the last 24 hours as new."""
    return errors.error_patterns(read(spark, data_dir, LOG_ENTRIES), as_of)


ERROR_PATTERNS_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT component, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS entries,
    count(DISTINCT message) AS variants, count(DISTINCT host_id) AS hosts, min(log_timestamp) AS first_seen,
    max(log_timestamp) AS last_seen, min(message) AS example, min(log_timestamp) > {sql.DAY_AGO} AS is_new
FROM entry WHERE log_level = 'ERROR' GROUP BY ALL
"""


def http_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the HTTP 4xx and 5xx status codes that start a message, per day and component."""
    return errors.http_status_breakdown(read(spark, data_dir, LOG_ENTRIES))


HTTP_STATUS_BREAKDOWN_SQL = rf"""
WITH {sql.ENTRIES_CTE},
coded AS (
    SELECT log_timestamp::DATE AS log_date, component, user_id, regexp_extract(message, '^[45]\d\d\b') AS status,
        count(*) OVER (PARTITION BY log_date, component) AS total
    FROM entry
)
SELECT log_date, component, status, count(*) AS entries, count(DISTINCT user_id) AS users,
    count(*) / max(total) AS share
FROM coded WHERE status <> '' GROUP BY ALL
"""


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a component's error rate was more than double its trailing 24-hour baseline."""
    return errors.error_rate_spikes(read(spark, data_dir, LOG_ENTRIES))


ERROR_RATE_SPIKES_SQL = f"""
WITH {sql.ENTRIES_CTE},
hours AS (
    SELECT component, date_trunc('hour', log_timestamp) AS hour, count(*) AS entries, {sql.ERROR_COUNT} AS errors
    FROM entry GROUP BY ALL
),
compared AS (
    SELECT h.*, sum(b.entries)::BIGINT AS baseline_entries, sum(b.errors)::BIGINT AS baseline_errors
    FROM hours h JOIN hours b ON b.component = h.component AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 24 HOUR
    WHERE h.errors > 5 GROUP BY ALL
)
SELECT *, errors / entries AS error_rate, baseline_errors / baseline_entries AS baseline_rate
FROM compared WHERE errors * baseline_entries > 2 * baseline_errors * entries
"""


def host_error_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts where a component's daily error rate is significantly higher than on the rest of the fleet."""
    return errors.host_error_outliers(read(spark, data_dir, LOG_ENTRIES))


HOST_ERROR_OUTLIERS_SQL = f"""
WITH {sql.ENTRIES_CTE},
host AS (
    SELECT log_timestamp::DATE AS log_date, component, host_id, count(*) AS entries, {sql.ERROR_COUNT} AS errors
    FROM entry GROUP BY ALL
),
compared AS (
    SELECT h.*, sum(p.errors) / sum(p.entries) AS peer_error_rate, sum(p.entries) AS peer_entries,
        (h.errors + sum(p.errors)) / (h.entries + sum(p.entries)) AS pooled
    FROM host h JOIN host p ON (p.log_date, p.component) = (h.log_date, h.component) AND p.host_id <> h.host_id
    WHERE h.errors > 5 GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (peer_entries, pooled),
    (errors / entries - peer_error_rate) / sqrt(pooled * (1 - pooled) * (1 / entries + 1 / peer_entries)) AS z_score
FROM compared WHERE pooled < 1 AND z_score > 3
"""


def error_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each warning pattern precedes an error on the same host and component within five minutes."""
    return errors.error_precursors(read(spark, data_dir, LOG_ENTRIES))


ERROR_PRECURSORS_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT w.component, regexp_replace(w.message, '[0-9]+', '#', 'g') AS pattern, count(*) AS warnings,
    count(*) FILTER (e.log_timestamp <= w.log_timestamp + INTERVAL 300 SECOND) AS followed_by_error,
    followed_by_error / warnings AS share
FROM (FROM entry WHERE log_level = 'WARN') w
ASOF LEFT JOIN (FROM entry WHERE log_level = 'ERROR') e
    ON e.host_id = w.host_id AND e.component = w.component AND e.log_timestamp > w.log_timestamp
GROUP BY 1, 2
"""


def components_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of components whose errors co-occur on the same host in the same minute."""
    return errors.compute_error_cooccurrence(read(spark, data_dir, LOG_ENTRIES))


COMPONENTS_FAILING_TOGETHER_SQL = f"""
WITH {sql.ENTRIES_CTE},
failure AS (
    SELECT *, count(*) OVER (PARTITION BY component) AS cells
    FROM (
        SELECT DISTINCT host_id, date_trunc('minute', log_timestamp) AS minute, component
        FROM entry WHERE log_level = 'ERROR'
    )
)
SELECT a.component AS component_a, b.component AS component_b, count(*) AS cells_together, a.cells AS cells_a,
    b.cells AS cells_b, count(*) / (a.cells + b.cells - count(*)) AS overlap
FROM failure a JOIN failure b USING (host_id, minute)
WHERE a.component < b.component GROUP BY a.component, b.component, a.cells, b.cells
"""


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that account for at least 0.2% of all errors, using a sketch to select the candidates to count."""
    return errors.find_frequent_errors(read(spark, data_dir, LOG_ENTRIES))


APPROX_FREQUENT_ERRORS_SQL = """
SELECT component, message, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_errors
FROM log_entries WHERE log_level = 'ERROR' GROUP BY component, message QUALIFY 500 * estimated_count >= total_errors
"""


def endpoint_latency(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Summarize latency and error counts per API endpoint."""
    return latency.summarize_endpoint_latency(read(spark, data_dir, LOG_ENTRIES), rules)


ENDPOINT_LATENCY_SQL = f"""
WITH request AS (
    SELECT *, list_filter(string_split(message, ' '), lambda word: word[1] = '/')[1] AS path
    FROM log_entries WHERE component = 'API'
)
SELECT array_to_string(
        [if(segment SIMILAR TO '[0-9]+', '#', segment) FOR segment IN string_split(split_part(path, '?', 1), '/')], '/'
    ) AS endpoint,
    count(*) AS requests, {sql.ERROR_COUNT} AS errors, count(response_time) AS timed_requests,
    count(*) FILTER (response_time > 3000) AS slow_requests, avg(response_time) AS avg_ms,
    quantile_cont(response_time::DOUBLE, 0.95) AS p95_ms
FROM request WHERE path IS NOT NULL GROUP BY endpoint
"""


def slow_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the total time of slow or timed-out database statements, grouped by text with literals masked."""
    return latency.summarize_slow_statements(read(spark, data_dir, LOG_ENTRIES))


SLOW_STATEMENT_SHAPES_SQL = f"""
WITH masked AS (
    SELECT *,
        regexp_replace(regexp_replace(message[instr(message, ': ') + 2:], '''[^'']*''', '?', 'g'), '[0-9]+', '?', 'g')
        AS text
    FROM log_entries
    WHERE component = 'Database' AND log_level IN ('ERROR', 'WARN') AND response_time IS NOT NULL
        AND contains(message, ': ')
)
SELECT trim(regexp_replace({sql.ascii_lower("text")}, ' +', ' ', 'g'), ' ') AS shape, count(*) AS executions,
    {sql.ERROR_COUNT} AS errors, sum(response_time)::BIGINT AS total_ms, avg(response_time) AS avg_ms,
    max(response_time) AS max_ms
FROM masked GROUP BY ALL
"""


def latency_regressions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each component's p95 response time over the last 24 hours with the preceding seven days."""
    return latency.latency_regressions(read(spark, data_dir, LOG_ENTRIES), as_of)


LATENCY_REGRESSIONS_SQL = f"""
WITH {sql.ENTRIES_CTE},
timed AS (
    SELECT component, response_time::DOUBLE AS millis, log_timestamp > {sql.DAY_AGO} AS recent
    FROM entry WHERE response_time IS NOT NULL AND log_timestamp > {sql.DAY_AGO} - INTERVAL 7 DAY
),
periods AS (
    SELECT component, count(*) FILTER (recent) AS recent_requests, count(*) FILTER (NOT recent) AS baseline_requests,
        quantile_cont(millis, 0.95) FILTER (recent) AS recent_p95_ms,
        quantile_cont(millis, 0.95) FILTER (NOT recent) AS baseline_p95_ms
    FROM timed GROUP BY ALL
)
SELECT *, recent_p95_ms / nullif(baseline_p95_ms, 0) AS p95_ratio FROM periods WHERE recent_requests > 0
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per component and day over the full history."""
    return latency.approx_latency_percentiles(read(spark, data_dir, LOG_ENTRIES))


def failure_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the components transitively affected by each component with an open CRITICAL or HIGH issue."""
    return dependencies.compute_blast_radius(
        read(spark, data_dir, LOG_ENTRIES), read(spark, data_dir, ISSUES)
    )


FAILURE_BLAST_RADIUS_SQL = """
WITH RECURSIVE
failed AS (
    SELECT DISTINCT component AS caller, regexp_extract(message, 'upstream=([^ ]+)', 1) AS callee
    FROM log_entries WHERE log_level = 'ERROR' AND callee NOT IN ('', caller)
),
reached (source, affected, hops) AS (
    SELECT component, component, 0 FROM issues WHERE NOT resolved AND severity IN ('CRITICAL', 'HIGH')
    UNION
    SELECT source, caller, hops + 1 FROM reached JOIN failed ON callee = affected
    WHERE hops < (SELECT count(DISTINCT caller) FROM failed)
)
SELECT source, affected, min(hops) AS hops FROM reached WHERE source <> affected GROUP BY ALL
"""


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank components as likely root causes by propagating scores through the graph of failed calls."""
    return dependencies.rank_root_causes(read(spark, data_dir, LOG_ENTRIES))
