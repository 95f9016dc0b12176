"""Daily control totals of the stored entries and samples, used to reconcile a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from fleetpulse.functions.clock import utc_date
from fleetpulse.functions.exact import exact_decimal_mean, zero_if_null


def aggregate_entry_totals(entries: DataFrame) -> DataFrame:
    """Aggregate row counts, non-null field counts, response time and message length by date, level and component."""
    return entries.groupBy(
        utc_date("log_timestamp").alias("log_date"), "log_level", "component"
    ).agg(
        count("*").alias("entries"),
        count("response_time").alias("timed_entries"),
        count("error_code").alias("coded_entries"),
        count("user_id").alias("user_entries"),
        zero_if_null(F.sum("response_time")).alias("total_response_ms"),
        F.sum(length("message")).alias("message_chars"),
    )


def aggregate_sample_totals(metrics: DataFrame) -> DataFrame:
    """Aggregate sample counts, time range, mean CPU usage and peak memory and disk usage by host and date."""
    return metrics.groupBy(
        "host_id", utc_date("metric_timestamp").alias("metric_date")
    ).agg(
        count("*").alias("samples"),
        count("load_average").alias("load_samples"),
        F.min("metric_timestamp").alias("first_sample"),
        F.max("metric_timestamp").alias("last_sample"),
        exact_decimal_mean("cpu_usage").unrounded().alias("avg_cpu"),
        F.max("memory_usage").alias("max_memory"),
        F.max("disk_usage").alias("max_disk"),
    )
