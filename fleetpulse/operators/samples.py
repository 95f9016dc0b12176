"""Parse raw host probe samples into typed metrics. Supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, trim, when

from fleetpulse.functions.exact import integer_divide
from fleetpulse.functions.messages import extract_first_match
from fleetpulse.operators.validation import filter_accepted, rejected
from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.tables import HOST_SAMPLES, SYSTEM_METRICS

METRIC_COLUMNS = [
    column for column in SYSTEM_METRICS.columns if column not in ("id", "created_at")
]

# Probe output formats, such as `500G`, `42%` and `0.52, 0.40, 0.31`. Group 1 captures the number.
_GIGABYTES_PATTERN = r"^([0-9]++)G?\z"
_PERCENT_PATTERN = r"^([0-9]++)%?\z"
_FIRST_LOAD_AVG_PATTERN = r"^([0-9]++(?:\.[0-9]{1,2})?),?(?: |\z)"


def classify_samples(samples: DataFrame) -> DataFrame:
    """Add the metric columns and `reject_reason`, which is null for samples that conform to the metrics schema.

    The reason is the first that applies of `missing_value`, `bad_format`, `zero_memory` and `out_of_range`. Only the
    load average is optional. Memory usage is truncated to a whole percent.
    """
    extracted_columns = {
        "_percent": extract_first_match(trim("disk_percent"), _PERCENT_PATTERN),
        "_total": extract_first_match(trim("disk_total"), _GIGABYTES_PATTERN),
        "_used": extract_first_match(trim("disk_used"), _GIGABYTES_PATTERN),
        "_load": extract_first_match(trim("load_averages"), _FIRST_LOAD_AVG_PATTERN),
    }
    memory_percent = integer_divide(
        col("memory_used_mb").cast("bigint") * 100, nullif("memory_total_mb", lit(0))
    )
    required_metrics = {
        "cpu_usage": (100 - col("cpu_idle")).try_cast("decimal(5,2)"),
        "memory_usage": memory_percent.try_cast("decimal(5,2)"),
        "disk_usage": col("_percent").try_cast("decimal(5,2)"),
        "disk_total_gb": col("_total").try_cast("int"),
        "disk_used_gb": col("_used").try_cast("int"),
    }
    has_load = trim("load_averages") != ""
    reject_reason = (
        when(
            _any_null(
                *(
                    column
                    for column in HOST_SAMPLES.columns
                    if column != "load_averages"
                )
            ),
            "missing_value",
        )
        .when(
            _any_null("_percent", "_total", "_used") | (has_load & _any_null("_load")),
            "bad_format",
        )
        .when(col("memory_total_mb") == 0, "zero_memory")
        .when(
            _any_null(*required_metrics) | (has_load & _any_null("load_average")),
            "out_of_range",
        )
    )
    return (
        samples.withColumns(extracted_columns)
        .withColumns(
            {**required_metrics, "load_average": col("_load").try_cast("decimal(4,2)")}
        )
        .withColumn("reject_reason", pushdown_barrier(reject_reason))
        .drop(*extracted_columns)
    )


def derive_metrics(samples: DataFrame) -> DataFrame:
    """Return one row of metrics per valid sample, without deduplicating."""
    return filter_accepted(classify_samples(samples)).select(*METRIC_COLUMNS)


def rejected_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that `derive_metrics` rejects, with their original columns and `reject_reason`."""
    return rejected(classify_samples(samples)).select(*samples.columns, "reject_reason")


def _any_null(first_col: str, *other_cols: str) -> Column:
    return (
        col(first_col).isNull() | _any_null(*other_cols)
        if other_cols
        else col(first_col).isNull()
    )
