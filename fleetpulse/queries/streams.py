"""Streaming queries, each run against a dataset's tables until all available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.clock import add_seconds
from fleetpulse.operators.incidents import find_reporting_gaps
from fleetpulse.operators.samples import METRIC_COLUMNS
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import (
    AS_OF,
    create_empty_store,
    ledger_with_prior_ids,
    create_seeded_store,
    stored,
    stream,
    with_prior_ids,
)
from fleetpulse.queries.hosts import DERIVE_METRICS_SQL
from fleetpulse.settings import DetectionRules, Thresholds
from fleetpulse.streaming import event_time_monitor, incidents, ingest, live_tables
from fleetpulse.streaming.log_monitor import LEDGER_CHANGES, monitor_lines
from fleetpulse.streaming.runner import drain_streams
from fleetpulse.tables import (
    HOST_SAMPLES,
    ISSUES,
    LOG_ENTRIES,
    LOG_LINES,
    SYSTEM_METRICS,
)


def log_monitor_stream(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Run the log monitor end to end: store entries, evaluate each poll, and return the resulting issue ledger."""
    store = create_seeded_store(spark, data_dir, ISSUES)
    drain_streams(monitor_lines(stream(spark, data_dir, LOG_LINES), store, rules=rules))
    return ledger_with_prior_ids(store, data_dir)


LOG_MONITOR_STREAM_SQL = f"""
WITH {sql.PARSED_ENTRIES_CTE}, {sql.LEDGER_CTE}, {sql.findings("polled_at AS detected_at")}
{sql.merged_ledger_sql("finding", "detected_at")}
"""


def ledger_changes(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Return the ledger's change log: the issues each poll opened or extended, and their resulting state."""
    store = create_seeded_store(spark, data_dir, ISSUES)
    drain_streams(monitor_lines(stream(spark, data_dir, LOG_LINES), store, rules=rules))
    changes = with_prior_ids(store.read(LEDGER_CHANGES), "issue_id", data_dir)
    return changes.withColumnRenamed("detected_at", "polled_at").select(
        *("polled_at", "issue_type", "component", "change", "prior_id", "added_count"),
        *(
            "previous_severity",
            "severity",
            "description",
            "occurrence_count",
            "last_seen",
        ),
    )


# Defines the `target` CTE: the latest open issue per (issue_type, component), into which findings are merged.
_TARGETS = f"""{sql.LEDGER_CTE},
target AS (
    FROM issue WHERE NOT resolved
    QUALIFY row_number() OVER (PARTITION BY issue_type, component ORDER BY last_seen DESC, id) = 1
)"""

LEDGER_CHANGES_SQL = f"""
WITH {sql.PARSED_ENTRIES_CTE}, {_TARGETS}, {sql.findings("polled_at")}
SELECT polled_at, issue_type, component,
    if(id IS NULL AND row_number() OVER polls = 1, 'opened', 'extended') AS change, id AS prior_id,
    f.occurrence_count AS added_count, coalesce(lag(f.severity) OVER polls, t.severity) AS previous_severity,
    f.severity, f.description,
    (if(id IS NULL, 0, coalesce(t.occurrence_count, 1)) + sum(f.occurrence_count) OVER polls)::BIGINT
        AS occurrence_count,
    greatest(last_seen, polled_at) AS last_seen
FROM finding f LEFT JOIN target t USING (issue_type, component)
WINDOW polls AS (PARTITION BY issue_type, component ORDER BY polled_at)
"""


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the host sample stream end to end and return the stored metrics."""
    store = create_empty_store(spark)
    drain_streams(ingest.stream_metrics(stream(spark, data_dir, HOST_SAMPLES), store))
    return store.read(SYSTEM_METRICS).select(*METRIC_COLUMNS)


STREAM_METRICS_SQL = DERIVE_METRICS_SQL


def stream_windowed_findings(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Return the findings for each five-minute event-time window, excluding entries past the allowed lateness."""
    store = create_empty_store(spark)
    drain_streams(
        live_tables.stream_windowed_findings(
            stream(spark, data_dir, LOG_ENTRIES), store, rules
        )
    )
    return stored(store, live_tables.WINDOW_FINDINGS)


STREAM_WINDOWED_FINDINGS_SQL = f"""
WITH entry AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(log_timestamp))) AS window_start FROM log_entries
    WHERE created_at IS NULL OR make_timestamp(epoch_us(created_at)) <= window_start + INTERVAL 7 MINUTE
), {sql.findings("window_start")}
SELECT window_start, window_start + INTERVAL 5 MINUTE AS detected_at, issue_type, severity, description, component,
    occurrence_count
FROM finding
"""


def stream_final_findings(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Return each five-minute window's findings as merged into the ledger, with the ID of any pre-existing issue."""
    store = create_seeded_store(spark, data_dir, ISSUES)
    drain_streams(
        event_time_monitor.stream_final_findings(
            stream(spark, data_dir, LOG_ENTRIES), store, rules
        )
    )
    merged = with_prior_ids(
        store.read(event_time_monitor.FINAL_FINDINGS), "issue_id", data_dir
    )
    start = add_seconds("detected_at", -live_tables.WINDOW_SECONDS).alias(
        "window_start"
    )
    count = merged["added_count"].alias("occurrence_count")
    return merged.select(
        start,
        "detected_at",
        "issue_type",
        "severity",
        "description",
        "component",
        count,
        "prior_id",
    )


STREAM_FINAL_FINDINGS_SQL = f"""
WITH {_TARGETS}
SELECT f.*, id AS prior_id FROM ({STREAM_WINDOWED_FINDINGS_SQL}) f LEFT JOIN target USING (issue_type, component)
"""


def stream_hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of hourly error rates per component, computed directly from raw log lines."""
    store = create_empty_store(spark)
    drain_streams(
        live_tables.stream_hourly_error_rate(stream(spark, data_dir, LOG_LINES), store)
    )
    return stored(store, live_tables.HOURLY_ERROR_RATES)


STREAM_HOURLY_ERROR_RATE_SQL = f"""
WITH {sql.PARSED_ENTRIES_CTE}
SELECT date_trunc('hour', log_timestamp) AS hour, component, count(*) AS total_logs, {sql.ERROR_COUNT} AS errors,
    {sql.percent(sql.ERROR_COUNT, "count(*)")} AS error_rate_percent
FROM entry GROUP BY ALL
"""


def stream_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health score from the entry and metric streams, over a one-hour window sliding every five minutes."""
    store = create_empty_store(spark)
    entries = stream(spark, data_dir, LOG_ENTRIES)
    metrics = stream(spark, data_dir, SYSTEM_METRICS)
    drain_streams(live_tables.stream_health_score(entries, metrics, store))
    return stored(store, live_tables.HEALTH_SCORES).drop(
        "cpu_sum", "memory_sum", "disk_sum"
    )


STREAM_HEALTH_SCORE_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE}, {sql.OBSERVATIONS_CTE},
copies AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, time) + to_minutes(unnest(range(5, 65, 5))) AS window_end FROM observed
)
SELECT window_end, entries, errors, samples, cpu AS avg_cpu, memory AS avg_memory, {sql.REPORT_SCORE} AS health_score
FROM (SELECT window_end, {sql.HEALTH_TOTALS} FROM copies GROUP BY ALL)
"""


def stream_alert_changes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one notification per change in a host's CPU, memory or disk alert level, rather than one per sample."""
    store = create_empty_store(spark)
    drain_streams(
        incidents.stream_alert_changes(
            stream(spark, data_dir, SYSTEM_METRICS), store, thresholds
        )
    )
    return stored(store, incidents.ALERT_CHANGES)


STREAM_ALERT_CHANGES_SQL = f"""
WITH {sql.METRICS_CTE}, {sql.RESOURCE_USAGE_CTE},
reading AS (
    SELECT host_id, resource, metric_timestamp AS changed_at, max(usage) AS peak,
        CASE WHEN bool_or(usage > critical) THEN 'CRITICAL' WHEN bool_or(usage > warning) THEN 'WARNING' ELSE 'OK' END
            AS alert_level
    FROM usage GROUP BY ALL
)
SELECT host_id, resource, changed_at,
    lag(alert_level, 1, 'OK') OVER (PARTITION BY host_id, resource ORDER BY changed_at) AS previous_level,
    alert_level, peak AS usage
FROM reading QUALIFY alert_level <> previous_level
"""


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize errors into bursts per host and component, so that each incident is reported once."""
    store = create_empty_store(spark)
    drain_streams(
        incidents.stream_error_bursts(stream(spark, data_dir, LOG_ENTRIES), store)
    )
    return stored(store, incidents.ERROR_BURSTS)


STREAM_ERROR_BURSTS_SQL = f"""
WITH {sql.ENTRIES_CTE},
marked AS (
    SELECT *, log_timestamp - lag(log_timestamp) OVER (PARTITION BY host_id, component ORDER BY log_timestamp) AS pause
    FROM entry WHERE log_level = 'ERROR'
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND)
        OVER (PARTITION BY host_id, component ORDER BY log_timestamp) AS run
    FROM marked
)
SELECT host_id, component, min(log_timestamp) AS started_at, max(log_timestamp) AS ended_at, count(*) AS errors,
    max(response_time) AS max_response_ms
FROM numbered GROUP BY host_id, component, run HAVING count(*) > 5
"""


def stream_silent_hosts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each host's reporting gaps: when its samples stopped and, if applicable, when they resumed."""
    store = create_empty_store(spark)
    drain_streams(
        incidents.stream_silent_hosts(stream(spark, data_dir, SYSTEM_METRICS), store)
    )
    return find_reporting_gaps(store.read(incidents.HOST_SILENCES), as_of)


STREAM_SILENT_HOSTS_SQL = f"""
WITH {sql.METRICS_CTE},
pause AS (
    SELECT host_id, time AS last_sample_at, lead(time) OVER (PARTITION BY host_id ORDER BY time) AS resumed_at,
        epoch_us(coalesce(resumed_at, {sql.AS_OF_SQL})) - epoch_us(time) AS micros
    FROM (SELECT DISTINCT host_id, metric_timestamp AS time FROM metric)
)
SELECT host_id, last_sample_at, resumed_at, micros // 1000000 AS silent_seconds FROM pause WHERE micros > 180000000
"""


def stream_slow_under_load(
    spark: SparkSession,
    data_dir: str,
    rules: DetectionRules = DetectionRules(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Join the stream of slow responses to high-CPU samples from the same host."""
    store = create_empty_store(spark)
    entries = stream(spark, data_dir, LOG_ENTRIES)
    metrics = stream(spark, data_dir, SYSTEM_METRICS)
    drain_streams(
        incidents.stream_slow_under_load(entries, metrics, store, rules, thresholds)
    )
    return stored(store, incidents.SLOW_UNDER_LOAD)


STREAM_SLOW_UNDER_LOAD_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE}
SELECT e.id AS entry_id, m.id AS sample_id, host_id, component, log_timestamp, response_time,
    metric_timestamp, cpu_usage
FROM entry e JOIN metric m USING (host_id)
WHERE response_time > 3000 AND cpu_usage > 70 AND abs(epoch_us(log_timestamp) - epoch_us(metric_timestamp)) <= 60000000
"""
