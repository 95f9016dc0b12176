"""Validate rows against a table's schema and constraints. Invalid rows are quarantined without affecting valid ones."""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.tables import LOAD_TIME, REFUSED_ROWS, Field, Table

_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Checked(NamedTuple):
    valid: DataFrame
    refused: DataFrame


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the rows whose `reject_reason` is null, and drop that column."""
    return rows.filter(col("reject_reason").isNull()).drop("reject_reason")


def rejected(rows: DataFrame) -> DataFrame:
    return rows.filter(col("reject_reason").isNotNull())


def conform_to_schema(rows: DataFrame, table: Table, as_of: datetime) -> Checked:
    """Split rows into valid rows, cast to the table's schema, and rejected rows, as JSON with their first violation.

    Missing columns take their default, with `as_of` as the load time. Values are never trimmed or truncated to fit.
    """
    validated = with_rejection_columns(rows, table, as_of)
    return Checked(
        filter_accepted(validated).select(table.columns),
        rejected(validated).select(REFUSED_ROWS.columns),
    )


def with_rejection_columns(rows: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Cast all rows to the table's schema and append the `refused_rows` columns, which are null for valid rows."""
    rejection_columns = {
        "table_name": lit(table.name),
        "record": to_json("record", _RECORD_JSON_OPTIONS),
    }
    is_rejected = col("reject_reason").isNotNull()
    return _validate_rows(rows, table, as_of).withColumns(
        {name: when(is_rejected, value) for name, value in rejection_columns.items()}
    )


def count_validation_results(
    rows: DataFrame, table: Table, as_of: datetime
) -> DataFrame:
    """Count rows by `verdict`: `fits` if `conform_to_schema` would accept them, otherwise the reject reason."""
    verdict = coalesce("reject_reason", lit("fits")).alias("verdict")
    by_verdict = _validate_rows(rows, table, as_of).groupBy(
        lit(table.name).alias("table_name"), verdict
    )
    return by_verdict.agg(count("*").alias("row_count"))


def _validate_rows(rows: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Cast rows to the table's schema, adding the original row as `record` and a `reject_reason`."""
    defaults = {
        field.name: _default_value(field, as_of)
        for field in table.fields
        if field.name not in rows.columns
    }
    with_defaults = rows.withColumns({"_record": struct("*"), **defaults})
    type_mismatches = {(field.name, field.type) for field in table.fields}.difference(
        with_defaults.dtypes
    )
    casts = {name: col(name).try_cast(type_name) for name, type_name in type_mismatches}
    reject_reasons = (
        when(is_violated, f"{violation}: {field.name}")
        for field in table.fields
        for violation, is_violated in _constraint_violations(
            field, casts.get(field.name)
        )
    )
    validated = with_defaults.select(
        *(casts.get(name, col(name)).alias(name) for name in table.columns),
        col("_record").alias("record"),
        coalesce(*reject_reasons, lit(None).cast("string")).alias("reject_reason"),
    )
    return _reject_duplicates(validated, table) if table.unique else validated


def _default_value(field: Field, as_of: datetime) -> Column:
    return (
        timestamp_literal(as_of) if field.default is LOAD_TIME else lit(field.default)
    )


def _constraint_violations(
    field: Field, cast_value: Column | None
) -> Iterator[tuple[str, Column]]:
    """Yield a (violation, condition) pair for each constraint on the field. `cast_value` is None if no cast is needed."""
    raw_value = col(field.name)
    value = raw_value if cast_value is None else cast_value
    if cast_value is not None:
        yield "bad_type", raw_value.isNotNull() & cast_value.isNull()
    if field.required:
        yield "missing_value", raw_value.isNull()
    if field.max_length:
        yield "too_long", length(value) > field.max_length
    if field.bounds:
        yield "out_of_range", ~value.between(*field.bounds)


def _reject_duplicates(validated: DataFrame, table: Table) -> DataFrame:
    """Keep the most recently loaded valid row for each unique key and mark the other valid rows as duplicates."""
    load_time_columns = [
        field.name for field in table.fields if field.default is LOAD_TIME
    ]
    dedup_window = Window.partitionBy(table.unique).orderBy(
        col("reject_reason").isNotNull(),
        *(desc(name) for name in (*load_time_columns, *table.columns)),
    )
    duplicate_reason = when(
        row_number().over(dedup_window) > 1, f"duplicate: {table.unique}"
    )
    return validated.withColumn(
        "reject_reason", coalesce("reject_reason", duplicate_reason)
    )
