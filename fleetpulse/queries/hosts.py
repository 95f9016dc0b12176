"""Queries on host samples and resource usage."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs.ingest import backfill_samples
from fleetpulse.operators import host_load, resources, samples
from fleetpulse.operators.totals import aggregate_sample_totals
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import (
    create_empty_store,
    read,
    create_seeded_store,
    stored,
)
from fleetpulse.settings import Thresholds
from fleetpulse.tables import (
    HOST_SAMPLES,
    LOG_ENTRIES,
    REJECTED_SAMPLES,
    SYSTEM_METRICS,
)


def derive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive typed CPU, memory, disk, process and load metrics from each valid raw sample."""
    return samples.derive_metrics(read(spark, data_dir, HOST_SAMPLES))


DERIVE_METRICS_SQL = f"""
WITH {sql.VALIDATED_SAMPLES_CTE}
SELECT host_id, metric_timestamp, cpu_usage, memory_usage, memory_total_mb, memory_used_mb, disk_usage, disk_total_gb,
    disk_used_gb, active_processes, load_average
FROM checked_sample WHERE reject_reason IS NULL
"""


def rejected_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw samples that fail validation for the metrics table, and return them with their reject reasons."""
    store = create_empty_store(spark)
    rejected_df = samples.rejected_samples(read(spark, data_dir, HOST_SAMPLES))
    store.commit(lambda txn: txn.append(REJECTED_SAMPLES, rejected_df))
    return stored(store, REJECTED_SAMPLES)


REJECTED_SAMPLES_SQL = f"""
WITH {sql.VALIDATED_SAMPLES_CTE}
SELECT host_id, metric_timestamp, cpu_idle, memory_total_mb, memory_used_mb, disk_total, disk_used, disk_percent,
    active_processes, load_averages, reject_reason
FROM checked_sample WHERE reject_reason IS NOT NULL
"""


def metrics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw samples into the existing metrics table, and summarize that table per host and day."""
    store = create_seeded_store(spark, data_dir, SYSTEM_METRICS)
    backfill_samples(
        store, read(spark, data_dir, HOST_SAMPLES), datetime.now(timezone.utc)
    )
    return aggregate_sample_totals(stored(store, SYSTEM_METRICS))


METRICS_STORE_SQL = f"""
WITH {sql.METRICS_CTE}
SELECT host_id, metric_timestamp::DATE AS metric_date, count(*) AS samples, count(load_average) AS load_samples,
    min(metric_timestamp) AS first_sample, max(metric_timestamp) AS last_sample, avg(cpu_usage)::DOUBLE AS avg_cpu,
    max(memory_usage) AS max_memory, max(disk_usage) AS max_disk
FROM (FROM metric UNION ALL BY NAME FROM ({DERIVE_METRICS_SQL})) GROUP BY ALL
"""


def threshold_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return a warning or critical alert for each sample and resource that exceeds its threshold."""
    return resources.threshold_alerts(read(spark, data_dir, SYSTEM_METRICS), thresholds)


THRESHOLD_ALERTS_SQL = f"""
WITH {sql.METRICS_CTE}, {sql.RESOURCE_USAGE_CTE}
SELECT id, resource, host_id, metric_timestamp, usage, if(usage > critical, 'CRITICAL', 'WARNING') AS alert_level,
    if(usage > critical, critical, warning) AS threshold
FROM usage WHERE usage > warning
"""


def sustained_breaches(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the intervals in which a host exceeded a warning threshold for at least five consecutive readings."""
    return resources.sustained_breaches(
        read(spark, data_dir, SYSTEM_METRICS), thresholds
    )


SUSTAINED_BREACHES_SQL = f"""
WITH {sql.METRICS_CTE}, {sql.RESOURCE_USAGE_CTE},
reading AS (
    SELECT host_id, resource, metric_timestamp AS time, warning, critical, max(usage) AS peak FROM usage GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(lag(peak) OVER w <= warning OR time > lag(time) OVER w + INTERVAL 180 SECOND, true) AS opens
    FROM reading WINDOW w AS (PARTITION BY host_id, resource ORDER BY time)
),
breach AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host_id, resource ORDER BY time) AS episode
    FROM marked WHERE peak > warning
)
SELECT host_id, resource, min(time) AS started_at, max(time) AS ended_at, count(*) AS readings,
    count(*) FILTER (peak > critical) AS critical_readings, max(peak) AS peak_usage
FROM breach GROUP BY host_id, resource, episode HAVING count(*) >= 5
"""


def errors_with_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error to its host's latest metrics as of the error's timestamp."""
    return host_load.join_errors_with_host_load(
        read(spark, data_dir, LOG_ENTRIES), read(spark, data_dir, SYSTEM_METRICS)
    )


_ENTRIES_WITH_SAMPLES = f"""{sql.ENTRIES_CTE}, {sql.METRICS_CTE},
sampled AS (
    SELECT e.*, m.id AS sample_id, metric_timestamp, cpu_usage, memory_usage, disk_usage, load_average
    FROM entry e LEFT JOIN metric m
        ON m.host_id = e.host_id AND metric_timestamp BETWEEN log_timestamp - INTERVAL 120 SECOND AND log_timestamp
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY metric_timestamp DESC, m.id DESC) = 1
)"""

ERRORS_WITH_HOST_LOAD_SQL = f"""
WITH {_ENTRIES_WITH_SAMPLES}
SELECT id, host_id, log_timestamp, component, sample_id, metric_timestamp, cpu_usage, memory_usage, disk_usage,
    load_average
FROM sampled WHERE log_level = 'ERROR'
"""


def latency_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of response time on host CPU usage for each component."""
    return host_load.fit_latency_load_model(
        read(spark, data_dir, LOG_ENTRIES), read(spark, data_dir, SYSTEM_METRICS)
    )


LATENCY_LOAD_MODEL_SQL = f"""
WITH {_ENTRIES_WITH_SAMPLES}
SELECT component, count(*) AS requests,
    CASE WHEN count(DISTINCT cpu_usage) > 1 THEN regr_intercept(response_time, cpu_usage) END AS base_ms,
    CASE WHEN count(DISTINCT cpu_usage) > 1 THEN regr_slope(response_time, cpu_usage) END AS ms_per_cpu_point,
    CASE WHEN count(DISTINCT cpu_usage) > 1 AND count(DISTINCT response_time) > 1
        THEN regr_r2(response_time, cpu_usage) END AS r_squared
FROM sampled WHERE response_time IS NOT NULL AND sample_id IS NOT NULL GROUP BY ALL
"""


def error_resource_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each host's error rate with its CPU and memory usage."""
    entries = read(spark, data_dir, LOG_ENTRIES)
    metrics = read(spark, data_dir, SYSTEM_METRICS)
    return host_load.error_resource_correlation(entries, metrics)


ERROR_RESOURCE_CORRELATION_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE},
rates AS (
    SELECT host_id, time_bucket(INTERVAL 10 MINUTE, log_timestamp) AS period, {sql.ERROR_COUNT} / count(*) AS rate
    FROM entry GROUP BY ALL
),
means AS (
    SELECT host_id, time_bucket(INTERVAL 10 MINUTE, metric_timestamp) AS period,
        (100 * sum(cpu_usage))::BIGINT / count(*) AS cpu, (100 * sum(memory_usage))::BIGINT / count(*) AS memory
    FROM metric GROUP BY ALL
)
SELECT host_id, count(*) AS windows,
    CASE WHEN min(rate) < max(rate) AND min(cpu) < max(cpu) THEN corr(rate, cpu) END AS cpu_correlation,
    CASE WHEN min(rate) < max(rate) AND min(memory) < max(memory) THEN corr(rate, memory) END AS memory_correlation
FROM rates JOIN means USING (host_id, period) GROUP BY ALL
"""


def sampling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the five-minute windows that have log entries but no metric samples, per host and day."""
    return host_load.sampling_coverage(
        read(spark, data_dir, LOG_ENTRIES), read(spark, data_dir, SYSTEM_METRICS)
    )


SAMPLING_COVERAGE_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.METRICS_CTE},
sampled AS (SELECT DISTINCT host_id, time_bucket(INTERVAL 5 MINUTE, metric_timestamp) AS slot, 1 AS seen FROM metric)
SELECT host_id, log_timestamp::DATE AS log_date, count(DISTINCT slot) AS active_windows,
    count(DISTINCT slot) FILTER (seen IS NULL) AS blind_windows,
    count(*) FILTER (seen IS NULL AND log_level = 'ERROR') AS blind_errors
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, log_timestamp) AS slot FROM entry)
LEFT JOIN sampled USING (host_id, slot) GROUP BY ALL
"""
