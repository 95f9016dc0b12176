"""Schemas for the four monitoring tables, their input feeds, and their quarantine tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, pmod

from fleetpulse.functions.clock import date_partition_column, utc_date
from fleetpulse.sources.log_layout import DEFAULT_HOST_ID

# Sentinel default for columns that record when a row was loaded.
LOAD_TIME = object()

INT32_RANGE = (-(2**31), 2**31 - 1)

NUM_HOST_BUCKETS = 8


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `default` applies only if the input lacks the column; it never replaces a null."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    default: object = None


@dataclass(frozen=True)
class Partitioning:
    """A derived column used to partition a stored table.

    `is_fine` marks a high-cardinality column. Rows are repartitioned by it before writing, since otherwise every task
    would write a file to every partition.
    """

    name: str
    type: str
    value: Callable[[], Column]
    is_fine: bool = False


@dataclass(frozen=True)
class Table:
    """A table's name and schema. If set, `unique` names a column with a uniqueness constraint."""

    name: str
    fields: tuple[Field, ...]
    partitioning: Partitioning | None = None
    unique: str | None = None

    @classmethod
    def like(cls, name: str, rows: DataFrame) -> "Table":
        """Create a table definition from a DataFrame's schema."""
        return cls(name, tuple(Field(*column) for column in rows.dtypes))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def shaped(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast columns to match this table's schema, followed by any `extra_columns`."""
        casts = (
            f"cast(`{field.name}` as {field.type}) as `{field.name}`"
            for field in self.fields
        )
        return rows.selectExpr(*casts, *extra_columns)


def fields(ddl: str) -> tuple[Field, ...]:
    """Fields without limits, from text such as `host_id bigint, usage decimal(5,2)`."""
    return tuple(Field(*column.split()) for column in ddl.split(", "))


def partition_by_day(timestamp_column: str) -> Partitioning:
    return Partitioning(
        date_partition_column(timestamp_column),
        "date",
        lambda: utc_date(timestamp_column),
    )


def host_bucket() -> Column:
    return pmod("host_id", lit(NUM_HOST_BUCKETS)).cast("string")


def partition_by_day_and_host(day_expr: Callable[[], Column]) -> Partitioning:
    """Partition by day and host bucket (e.g. `2024-01-30_5`), so a late row leaves most other hosts' data untouched."""
    return Partitioning(
        "day_and_hosts",
        "string",
        lambda: concat_ws("_", day_expr(), host_bucket()),
        is_fine=True,
    )


def is_open() -> Column:
    """Return whether an issue is open. An issue with a null `resolved` is not considered open."""
    return col("resolved").eqNullSafe(False)


LOG_ENTRIES = Table(
    "log_entries",
    (
        Field("id", "bigint", required=True),
        Field("host_id", "bigint", required=True, default=DEFAULT_HOST_ID),
        Field("log_timestamp", "timestamp", required=True),
        Field("log_level", "string", required=True, max_length=10),
        Field("component", "string", required=True, max_length=50),
        Field("message", "string", required=True),
        Field("response_time", "int"),
        Field("error_code", "string", max_length=20),
        Field("user_id", "bigint", bounds=INT32_RANGE),
        Field("created_at", "timestamp", default=LOAD_TIME),
    ),
    partition_by_day("log_timestamp"),
)

SYSTEM_METRICS = Table(
    "system_metrics",
    (
        Field("id", "bigint", required=True),
        Field("host_id", "bigint", required=True, default=DEFAULT_HOST_ID),
        Field("metric_timestamp", "timestamp", required=True),
        Field("cpu_usage", "decimal(5,2)", required=True),
        Field("memory_usage", "decimal(5,2)", required=True),
        Field("memory_total_mb", "int", required=True),
        Field("memory_used_mb", "int", required=True),
        Field("disk_usage", "decimal(5,2)", required=True),
        Field("disk_total_gb", "int", required=True),
        Field("disk_used_gb", "int", required=True),
        Field("active_processes", "int", required=True),
        Field("load_average", "decimal(4,2)"),
        Field("created_at", "timestamp", default=LOAD_TIME),
    ),
    partition_by_day("metric_timestamp"),
)

# Only open issues are ever updated, so they are partitioned separately from the much larger history of closed issues.
ISSUES = Table(
    "issues",
    (
        Field("id", "bigint", required=True),
        Field("issue_type", "string", required=True, max_length=50),
        Field("severity", "string", required=True, max_length=20),
        Field("description", "string", required=True),
        Field("component", "string", max_length=50),
        Field("first_seen", "timestamp", required=True),
        Field("last_seen", "timestamp", required=True),
        Field("occurrence_count", "bigint", default=1),
        Field("resolved", "boolean", default=False),
        Field("resolved_at", "timestamp"),
        Field("resolved_by", "string", max_length=50),
        Field("notes", "string"),
    ),
    Partitioning("is_open", "boolean", is_open),
)

HEALTH_REPORTS = Table(
    "health_reports",
    (
        Field("report_date", "date", required=True),
        *fields(
            "total_log_entries bigint, total_errors bigint, total_warnings bigint, "
            "avg_cpu_usage decimal(5,2), max_cpu_usage decimal(5,2), "
            "avg_memory_usage decimal(5,2), max_memory_usage decimal(5,2), "
            "avg_response_time int, max_response_time int, "
            "critical_issues_count bigint, high_issues_count bigint, system_health_score int"
        ),
        Field("generated_at", "timestamp", default=LOAD_TIME),
    ),
    unique="report_date",
)

MONITORING_TABLES = (LOG_ENTRIES, SYSTEM_METRICS, ISSUES, HEALTH_REPORTS)

LOG_LINES = Table(
    "log_lines",
    fields(
        "host_id bigint, file_name string, line_no bigint, polled_at timestamp, line string"
    ),
)

HOST_SAMPLES = Table(
    "host_samples",
    fields(
        "host_id bigint, metric_timestamp timestamp, cpu_idle decimal(5,2), memory_total_mb int, memory_used_mb int, "
        "disk_total string, disk_used string, disk_percent string, active_processes int, load_averages string"
    ),
)

FINDINGS = Table(
    "findings",
    fields(
        "finding_id bigint, issue_type string, severity string, description string, component string, "
        "occurrence_count bigint, detected_at timestamp"
    ),
)

ISSUE_RESOLUTIONS = Table(
    "issue_resolutions",
    fields(
        "resolution_id bigint, issue_id bigint, resolved_at timestamp, resolved_by string, notes string"
    ),
)

REJECTED_LINES = Table(
    "rejected_lines",
    fields(
        "host_id bigint, file_name string, line_no bigint, line string, reject_reason string"
    ),
)
REJECTED_SAMPLES = Table(
    "rejected_samples", (*HOST_SAMPLES.fields, Field("reject_reason", "string"))
)
REJECTED_RESOLUTIONS = Table(
    "rejected_resolutions",
    (*ISSUE_RESOLUTIONS.fields, Field("reject_reason", "string")),
)
REFUSED_ROWS = Table(
    "refused_rows", fields("table_name string, record string, reject_reason string")
)


def max_length(table: Table, column: str) -> int:
    """Return the column's maximum length in characters."""
    return next(field.max_length for field in table.fields if field.name == column)
