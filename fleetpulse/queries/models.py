"""Statistical and machine learning queries. Predictive models are trained on earlier rows and applied to later ones."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import host_models, log_models, sequences, templates
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import AS_OF, read
from fleetpulse.settings import DetectionRules, Thresholds
from fleetpulse.tables import LOG_ENTRIES, SYSTEM_METRICS


def smoothed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each host's CPU and memory usage with an exponential moving average to separate trends from noise."""
    return host_models.compute_usage_ema(read(spark, data_dir, SYSTEM_METRICS))


def disk_full_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Fit a linear trend to each host's disk usage and forecast when it will reach the critical threshold."""
    return host_models.disk_full_forecast(
        read(spark, data_dir, SYSTEM_METRICS), as_of, thresholds
    )


DISK_FULL_FORECAST_SQL = f"""
WITH {sql.METRICS_CTE},
fitted AS (
    SELECT host_id, count(*) AS samples,
        CASE WHEN count(DISTINCT days) > 1 THEN regr_slope(disk_usage, days) END AS growth_per_day,
        CASE WHEN count(DISTINCT days) > 1 THEN regr_intercept(disk_usage, days) END AS usage_at_as_of
    FROM (SELECT *, (epoch_us(metric_timestamp) - epoch_us({sql.AS_OF_SQL})) / 86400e6 AS days FROM metric) GROUP BY ALL
)
SELECT *, CASE WHEN usage_at_as_of >= 95 THEN 0 WHEN growth_per_day > 0 THEN (95 - usage_at_as_of) / growth_per_day END
    AS days_to_critical
FROM fitted
"""


def metric_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample by its deviation from the host's joint baseline of CPU, memory and process count."""
    return host_models.score_metric_anomalies(read(spark, data_dir, SYSTEM_METRICS))


def host_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster host-hours into four load profiles."""
    return host_models.cluster_host_load(read(spark, data_dir, SYSTEM_METRICS))


def cpu_breach_prediction(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Predict the risk of a critical CPU breach within ten minutes for each sample from the last three days."""
    metrics = read(spark, data_dir, SYSTEM_METRICS)
    return host_models.predict_cpu_breaches(
        metrics, as_of - timedelta(days=3), thresholds=thresholds
    )


def log_level_classifier(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the log level from the message text for each entry from the last 24 hours."""
    return log_models.classify_levels(
        read(spark, data_dir, LOG_ENTRIES), as_of - timedelta(days=1)
    )


def log_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return forecast and actual hourly log volume per component for the last day, training on the preceding days."""
    return log_models.forecast_volume(
        read(spark, data_dir, LOG_ENTRIES), as_of - timedelta(days=1)
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates and return the template assigned to each entry."""
    return templates.assign_templates(read(spark, data_dir, LOG_ENTRIES)).select(
        "id", "template_id", "template"
    )


def log_sequence_anomalies(
    spark: SparkSession, data_dir: str, rules: DetectionRules = DetectionRules()
) -> DataFrame:
    """Return ten-minute windows per host, flagged when the message distribution or order is anomalous and no rule fires."""
    return sequences.detect_sequence_anomalies(
        read(spark, data_dir, LOG_ENTRIES), rules=rules
    )
