"""Shared CTEs and SQL expressions for the DuckDB query definitions."""

from fleetpulse.queries.context import AS_OF

AS_OF_SQL = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"
DAY_AGO = f"{AS_OF_SQL} - INTERVAL 24 HOUR"
HOUR_AGO = f"{AS_OF_SQL} - INTERVAL 1 HOUR"


def _utc_cte(cte_name: str, table: str, *timestamp_cols: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in timestamp_cols
    )
    return f"{cte_name} AS (SELECT * REPLACE ({replacements}) FROM {table})"


ENTRIES_CTE = _utc_cte("entry", "log_entries", "log_timestamp", "created_at")
METRICS_CTE = _utc_cte("metric", "system_metrics", "metric_timestamp", "created_at")
LEDGER_CTE = _utc_cte("issue", "issues", "first_seen", "last_seen", "resolved_at")
REPORTS_CTE = _utc_cte("report", "health_reports", "generated_at")
SAMPLES_CTE = _utc_cte("raw_sample", "host_samples", "metric_timestamp")
LINES_CTE = _utc_cte("raw_line", "(SELECT DISTINCT * FROM log_lines)", "polled_at")
DISTINCT_FINDINGS_CTE = _utc_cte(
    "sent", "(SELECT DISTINCT * FROM findings)", "detected_at"
)
REQUESTS_CTE = _utc_cte(
    "request", "(SELECT DISTINCT * FROM issue_resolutions)", "resolved_at"
)

# Defines `closing`: the earliest valid resolution request for each open `issue`.
CLOSING_REQUESTS_CTE = f"""{REQUESTS_CTE},
    closing AS (
        SELECT * FROM request
        WHERE resolved_at IS NOT NULL AND coalesce(length(resolved_by), 0) <= 50
            AND issue_id IN (SELECT id FROM issue WHERE NOT resolved)
        QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY resolved_at, resolution_id) = 1
    )"""

ERROR_COUNT = "count(*) FILTER (log_level = 'ERROR')"
WARNING_COUNT = "count(*) FILTER (log_level = 'WARN')"
SEVERITY_RANK = "coalesce(list_position(['CRITICAL', 'HIGH', 'MEDIUM'], severity), 4)"
IS_APPLICATION_LOG = "starts_with(file_name, 'app') AND ends_with(file_name, '.log')"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


IS_AUTH_FAILURE = f"component = 'Auth' AND log_level = 'ERROR' AND regexp_matches({ascii_lower('message')}, 'failed|invalid')"


def divide_half_up(numerator: str, denominator: str, scale: int = 0) -> str:
    """Build SQL that divides two integers and rounds to `scale` decimal places, with ties away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    unscaled_value = f"sign({dividend}) * ((2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor}))"
    return f"(({unscaled_value})::DECIMAL(18, 0) * {10**-scale:.{scale}f})"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides two non-negative integers and rounds to the nearest integer, with ties to even."""
    dividend = f"(2 * ({numerator})::HUGEINT + ({denominator}))"
    divisor = f"(2 * ({denominator})::HUGEINT)"
    return (
        f"({dividend} // {divisor} - ({dividend} % (2 * {divisor}) = {divisor})::INT)"
    )


def percent(numerator: str, denominator: str, scale: int = 2) -> str:
    return f"{divide_half_up(f'100 * {numerator}', denominator, scale)}::DECIMAL(5, {scale})"


# Defines `observed`: the union of `entry` and `metric` with a shared `time` column.
# The health scores are computed from the `HEALTH_TOTALS` aggregates over it.
OBSERVATIONS_CTE = """
    observed AS (
        SELECT host_id, log_timestamp AS time, log_level, response_time FROM entry
        UNION ALL BY NAME SELECT host_id, metric_timestamp AS time, cpu_usage, memory_usage, disk_usage FROM metric
    )"""
HEALTH_TOTALS = f"""count(log_level) AS entries, {ERROR_COUNT} AS errors, count(cpu_usage) AS samples,
    avg(cpu_usage)::DOUBLE AS cpu, avg(memory_usage)::DOUBLE AS memory, avg(disk_usage)::DOUBLE AS disk,
    (100 * sum(cpu_usage + memory_usage))::HUGEINT AS hundredths"""
CAPPED_SCORE = """if(samples = 0, 0, greatest(0,
    100 - least(cpu / 4, 20) - least(memory / 4, 20) - least(disk / 3, 30) - 100 * errors / greatest(entries, 1)))"""
REPORT_SCORE = "if(samples = 0, 0, greatest(0, 100 - (cpu + memory) / 2 - 50 * errors / greatest(entries, 1)))"
_REPORT_SCORE_NUMERATOR = "greatest(0, (20000 * samples - hundredths) * greatest(entries, 1) - 10000 * samples * errors)"
ROUNDED_REPORT_SCORE = f"if(samples = 0, 0, {divide_half_even(_REPORT_SCORE_NUMERATOR, '200 * samples * greatest(entries, 1)')})::INT"

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def classified_lines_cte(source: str) -> str:
    """Build the `classified` CTE: each line in `source` with its parsed entry columns and `reject_reason`."""
    line_pattern = rf"(?s)^(\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d){WHITESPACE_PATTERN}+([\pL\pN_]+){WHITESPACE_PATTERN}+\[([^\]]+)\]{WHITESPACE_PATTERN}+(.+)$"
    return rf"""
    split AS (
        SELECT *, regexp_extract({strip_whitespace("line")}, '{line_pattern}', ['time', 'level', 'component', 'message']) AS part
        FROM {source}
    ),
    extracted AS (
        SELECT *,
            CASE WHEN part.time >= '0001' AND part.time[12:13] < '24' AND part.time[18:19] < '60'
                THEN try_cast(part.time AS TIMESTAMP) END AS log_timestamp,
            part.level AS log_level, {strip_whitespace("part.component")} AS component, part.message AS message,
            nullif(regexp_extract(part.message, '(\d+)ms', 1), '') AS millis,
            nullif(regexp_extract(part.message, 'user_id[=:](\d+)', 1), '') AS account,
            nullif(regexp_extract(part.message, '\d\d\d'), '') AS error_code
        FROM split
    ),
    classified AS (
        SELECT *, try_cast(millis AS INT) AS response_time, try_cast(account AS INT)::BIGINT AS user_id,
            CASE
                WHEN message = '' THEN 'no_match'
                WHEN log_timestamp IS NULL THEN 'bad_timestamp'
                WHEN (millis IS NULL) <> (response_time IS NULL) OR (account IS NULL) <> (user_id IS NULL)
                    THEN 'out_of_range'
                WHEN length(log_level) > 10 OR length(component) > 50 THEN 'too_long'
            END AS reject_reason
        FROM extracted
    )"""


# Defines `entry` by parsing the log line feed, for jobs that start from raw lines.
PARSED_ENTRIES_CTE = f"""{LINES_CTE}, {classified_lines_cte("raw_line")},
    entry AS (SELECT * FROM classified WHERE reject_reason IS NULL AND {IS_APPLICATION_LOG})"""

# Defines `checked_sample`: each raw sample with its derived metric columns and `reject_reason`.
VALIDATED_SAMPLES_CTE = rf"""{SAMPLES_CTE},
    derived AS (
        SELECT *,
            regexp_replace(split_part(nullif(trim(load_averages, ' '), ''), ' ', 1), ',$', '') AS first_load,
            coalesce(trim(load_averages, ' ') <> '', false) AS has_load,
            try_cast(100 - cpu_idle AS DECIMAL(5, 2)) AS cpu_usage,
            try_cast(100 * memory_used_mb::BIGINT // nullif(memory_total_mb, 0) AS DECIMAL(5, 2)) AS memory_usage,
            try_cast(trim(disk_percent, ' %') AS DECIMAL(5, 2)) AS disk_usage,
            try_cast(trim(disk_total, ' G') AS INT) AS disk_total_gb,
            try_cast(trim(disk_used, ' G') AS INT) AS disk_used_gb,
            try_cast(first_load AS DECIMAL(4, 2)) AS load_average
        FROM raw_sample
    ),
    checked_sample AS (
        SELECT *,
            CASE
                WHEN cpu_idle IS NULL OR memory_total_mb IS NULL OR memory_used_mb IS NULL OR active_processes IS NULL
                    OR (disk_total || disk_used || disk_percent) IS NULL THEN 'missing_value'
                WHEN NOT (disk_total SIMILAR TO ' *\d+G? *' AND disk_used SIMILAR TO ' *\d+G? *'
                        AND disk_percent SIMILAR TO ' *\d+%? *')
                    OR (has_load AND first_load NOT SIMILAR TO '\d+(\.\d\d?)?') THEN 'bad_format'
                WHEN memory_total_mb = 0 THEN 'zero_memory'
                WHEN cpu_usage IS NULL OR memory_usage IS NULL OR disk_usage IS NULL OR disk_total_gb IS NULL
                    OR disk_used_gb IS NULL OR (has_load AND load_average IS NULL) THEN 'out_of_range'
            END AS reject_reason
        FROM derived
    )"""

# Defines `usage`: `metric` unpivoted to one row per sample and resource, with warning and critical thresholds.
RESOURCE_USAGE_CTE = """
    usage AS (
        SELECT id, host_id, metric_timestamp, unnest(['cpu', 'memory', 'disk']) AS resource,
            unnest([cpu_usage, memory_usage, disk_usage]) AS usage,
            unnest([70, 75, 80]) AS warning, unnest([90, 90, 95]) AS critical
        FROM metric
    )"""


def findings(group_cols: str) -> str:
    """Build the `finding` CTE: the four detection rules applied to `entry`, grouped by the select list `group_cols`."""
    return f"""
    finding AS (
        SELECT * EXCLUDE (n, total, tenths), 'High Error Rate' AS issue_type,
            CASE WHEN 5 * n > total THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
            concat(component, ' has ', tenths // 10, '.', tenths % 10, '% error rate (', n, '/', total, ' entries)')
                AS description,
            n AS occurrence_count
        FROM (
            SELECT *, {divide_half_even("1000 * n", "total")} AS tenths
            FROM (SELECT {group_cols}, component, {ERROR_COUNT} AS n, count(*) AS total FROM entry GROUP BY ALL)
        )
        WHERE 10 * n > total
        UNION ALL BY NAME
        SELECT {group_cols}, component, 'Database Timeout' AS issue_type,
            CASE WHEN count(*) > 5 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
            concat('Database timeouts detected: ', count(*), ' occurrences') AS description,
            count(*) AS occurrence_count
        FROM entry
        WHERE component = 'Database' AND log_level = 'ERROR' AND contains({ascii_lower("message")}, 'timeout')
        GROUP BY ALL
        UNION ALL BY NAME
        SELECT {group_cols}, 'API' AS component, 'Slow Response Time' AS issue_type, 'MEDIUM' AS severity,
            concat('Slow responses detected: ', count(*), ' requests averaging ',
                {divide_half_even("sum(response_time)", "count(*)")}, 'ms') AS description,
            count(*) AS occurrence_count
        FROM entry WHERE response_time > 3000 GROUP BY ALL
        UNION ALL BY NAME
        SELECT {group_cols}, component, 'Authentication Failures' AS issue_type, 'HIGH' AS severity,
            concat('Multiple failed authentication attempts: ', count(*), ' occurrences') AS description,
            count(*) AS occurrence_count
        FROM entry WHERE {IS_AUTH_FAILURE} GROUP BY ALL HAVING count(*) > 5
    )"""


def merged_ledger_sql(source: str, order_by: str) -> str:
    """Build a query for `issue` with the findings in `source` upserted; `order_by` sorts findings oldest to latest."""
    return f"""
    SELECT id AS prior_id, coalesce(i.issue_type, f.issue_type) AS issue_type,
        coalesce(f.severity, i.severity) AS severity, coalesce(f.description, i.description) AS description,
        coalesce(i.component, f.component) AS component, coalesce(first_seen, earliest) AS first_seen,
        greatest(last_seen, latest) AS last_seen,
        CASE WHEN id IS NULL THEN total WHEN total IS NULL THEN occurrence_count
            ELSE coalesce(occurrence_count, 1) + total END AS occurrence_count,
        CASE WHEN id IS NULL THEN false ELSE resolved END AS resolved, resolved_at, resolved_by, notes
    FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_type, component, resolved ORDER BY last_seen DESC, id) AS place,
            CASE WHEN NOT resolved AND place = 1 THEN component END AS target_of
        FROM issue
    ) i
    FULL JOIN (
        SELECT issue_type, component, last(severity ORDER BY {order_by}) AS severity,
            last(description ORDER BY {order_by}) AS description, min(detected_at) AS earliest,
            max(detected_at) AS latest, sum(occurrence_count)::BIGINT AS total
        FROM {source} GROUP BY ALL
    ) f ON f.issue_type = i.issue_type AND f.component = i.target_of
    """
