"""Extract `name=value` fields from log messages into a table for querying and profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substr,
    substring_index,
    transform,
)

from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.tables import Table, partition_by_day, fields

MESSAGE_FIELDS = Table(
    "message_fields",
    fields(
        "entry_id bigint, log_timestamp timestamp, component string, field_name string, value string, is_first boolean"
    ),
    partition_by_day("log_timestamp"),
)

# Matches a full space-delimited token: an ASCII name, an equals sign and a non-empty value.
_FIELD_PATTERN = r"(?<![^ ])[A-Za-z]\w*+=[^ ]+"


def extract_fields(entries: DataFrame) -> DataFrame:
    """Return one row per message field. `is_first` flags the first occurrence of a field name within an entry."""
    field_name = substring_index("field", "=", 1)
    return (
        entries.filter(col("message").contains("="))
        .withColumn(
            "found",
            pushdown_barrier(regexp_extract_all("message", lit(_FIELD_PATTERN), 0)),
        )
        .withColumn(
            "names", transform("found", lambda field: substring_index(field, "=", 1))
        )
        .select(
            "id",
            "log_timestamp",
            "component",
            "names",
            posexplode("found").alias("place", "field"),
        )
        .select(
            col("id").alias("entry_id"),
            "log_timestamp",
            "component",
            field_name.alias("field_name"),
            substr("field", length(field_name) + 2).alias("value"),
            (array_position("names", field_name) == col("place") + 1).alias("is_first"),
        )
    )


def profile_fields(message_fields: DataFrame, entries: DataFrame) -> DataFrame:
    """Return occurrence count, entry coverage, cardinality and most frequent value per component and field."""
    entry_counts = entries.groupBy("component").agg(count("*").alias("all_entries"))
    return (
        message_fields.groupBy("component", "field_name", "value")
        .agg(count("*").alias("occurrences"), count_if("is_first").alias("entries"))
        .groupBy("component", "field_name")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("entries").alias("entries"),
            count("*").alias("distinct_values"),
            F.min(struct((-col("occurrences")).alias("rank"), "value")).alias("top"),
        )
        .join(entry_counts, "component")
        .select(
            "component",
            "field_name",
            "occurrences",
            "entries",
            (col("entries") / col("all_entries")).alias("coverage"),
            "distinct_values",
            col("top.value").alias("top_value"),
            (-col("top.rank")).alias("top_count"),
        )
    )
