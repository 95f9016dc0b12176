"""Builders for synthetic test rows and tables. Row builders supply defaults, so tests set only the relevant fields."""

import os
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetpulse import tables
from fleetpulse.queries.context import AS_OF
from fleetpulse.tables import Table

INPUT_TABLES = (
    *tables.MONITORING_TABLES,
    tables.LOG_LINES,
    tables.HOST_SAMPLES,
    tables.FINDINGS,
    tables.ISSUE_RESOLUTIONS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}
_sequence_counter = count(1000)


def at(seconds: float = 0, **more: float) -> datetime:
    """Return a timestamp at the given offset from `AS_OF`."""
    return AS_OF + timedelta(seconds=seconds, **more)


def entry(
    level: str = "INFO",
    component: str = "API",
    message: str = "Done",
    time: datetime = at(-60),
    **more,
) -> dict:
    log_fields = {
        "log_timestamp": time,
        "log_level": level,
        "component": component,
        "message": message,
    }
    return {
        "id": next(_sequence_counter),
        "host_id": 1,
        "created_at": time,
        **log_fields,
        **more,
    }


def metric(
    cpu: object = 10,
    memory: object = 10,
    disk: object = 10,
    time: datetime = at(-60),
    **more,
) -> dict:
    sizes = {
        "memory_total_mb": 1000,
        "memory_used_mb": 100,
        "disk_total_gb": 100,
        "disk_used_gb": 10,
    }
    metric_fields = {
        "metric_timestamp": time,
        "cpu_usage": cpu,
        "memory_usage": memory,
        "disk_usage": disk,
    }
    return {
        "id": next(_sequence_counter),
        "host_id": 1,
        "active_processes": 100,
        **sizes,
        **metric_fields,
        **more,
    }


def sample(**overrides) -> dict:
    return {
        "host_id": 1,
        "metric_timestamp": at(),
        "cpu_idle": "87.50",
        "memory_total_mb": 3,
        "memory_used_mb": 2,
        "disk_total": "500G",
        "disk_used": "210G",
        "disk_percent": "42%",
        "active_processes": 120,
        "load_averages": "0.52, 0.40, 0.31",
        **overrides,
    }


def line(text: str, line_no: int, polled_at: datetime = at(), **more) -> dict:
    return {
        "host_id": 1,
        "file_name": "app_1.log",
        "line_no": line_no,
        "polled_at": polled_at,
        "line": text,
        **more,
    }


def format_log_line(
    level: str = "INFO",
    component: str = "API",
    message: str = "Done",
    time: datetime = at(),
) -> str:
    return f"{time:%Y-%m-%d %H:%M:%S} {level:5} [{component:10}] {message}"


def issue(id: int, last_seen: datetime = at(hours=-1), **more) -> dict:
    key = {"issue_type": "High Error Rate", "component": "API"}
    state = {
        "severity": "CRITICAL",
        "description": "old",
        "occurrence_count": 6,
        "resolved": False,
    }
    return {
        "id": id,
        "first_seen": at(days=-2),
        "last_seen": last_seen,
        **key,
        **state,
        **more,
    }


def finding(finding_id: int, detected_at: datetime = at(), **more) -> dict:
    key = {"issue_type": "High Error Rate", "component": "API"}
    details = {
        "severity": "HIGH",
        "description": f"finding {finding_id}",
        "occurrence_count": 1,
    }
    return {
        "finding_id": finding_id,
        "detected_at": detected_at,
        **key,
        **details,
        **more,
    }


def request(
    resolution_id: int, issue_id: int, resolved_at: datetime | None = at(), **more
) -> dict:
    return {
        "resolution_id": resolution_id,
        "issue_id": issue_id,
        "resolved_at": resolved_at,
        **more,
    }


def build_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    def build_array(name: str, type_name: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if type_name.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[type_name])

    return pa.table(
        {field.name: build_array(field.name, field.type) for field in table.fields}
    )


def frame(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table, rows))


def append_table_file(data_dir: Path, table: Table, rows: list[dict]) -> None:
    """Append a Parquet file to a table, with a later modification time than any previously appended file."""
    sequence_number = next(_sequence_counter)
    path = data_dir / f"{table.name}.parquet" / f"part-{sequence_number}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table, rows), path)
    os.utime(path, (sequence_number, sequence_number))
