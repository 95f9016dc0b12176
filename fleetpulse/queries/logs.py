"""Queries for raw log processing and log entry table maintenance."""

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetpulse.functions import messages
from fleetpulse.jobs.ingest import backfill_lines
from fleetpulse.jobs.rollup import HOURLY_ROLLUP, refresh_hourly_rollup
from fleetpulse.jobs.upkeep import copy_retained_entries
from fleetpulse.operators import feed_quality, parsing
from fleetpulse.operators.message_fields import (
    MESSAGE_FIELDS,
    extract_fields,
    profile_fields,
)
from fleetpulse.queries import sql_parts as sql
from fleetpulse.queries.context import (
    AS_OF,
    create_empty_store,
    read,
    stored,
    is_stored_before,
    open_table_source,
)
from fleetpulse.sources.store import Transaction
from fleetpulse.tables import LOG_ENTRIES, LOG_LINES, REJECTED_LINES


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered log lines and parse each valid line into a typed entry."""
    return parsing.parse_logs(
        read(spark, data_dir, LOG_LINES).drop("polled_at").distinct()
    )


PARSE_LOGS_SQL = f"""
WITH {sql.LINES_CTE}, {sql.classified_lines_cte("raw_line")}
SELECT host_id, file_name, line_no, log_timestamp, log_level, component, message, response_time, error_code, user_id
FROM classified WHERE reject_reason IS NULL
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail parsing or validation and return them with their reject reasons."""
    store = create_empty_store(spark)
    rejected_df = parsing.rejected_lines(
        read(spark, data_dir, LOG_LINES).drop("polled_at")
    ).distinct()
    store.commit(lambda txn: txn.append(REJECTED_LINES, rejected_df))
    return stored(store, REJECTED_LINES)


REJECTED_LINES_SQL = f"""
WITH {sql.LINES_CTE}, {sql.classified_lines_cte("raw_line")}
SELECT host_id, file_name, line_no, line, reject_reason FROM classified WHERE reject_reason IS NOT NULL
"""


def log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid application log lines into a new entry table in one batch and return the stored entries."""
    store = create_empty_store(spark)
    backfill_lines(store, read(spark, data_dir, LOG_LINES), datetime.now(timezone.utc))
    return stored(store, LOG_ENTRIES).drop("id", "created_at")


LOG_STORE_SQL = f"""
WITH {sql.PARSED_ENTRIES_CTE}
SELECT host_id, log_timestamp, log_level, component, message, response_time, error_code, user_id FROM entry
"""


def extract_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract the response time from each stored entry's message to backfill or validate that column."""
    response_time = messages.extract_response_time(col("message"))
    return read(spark, data_dir, LOG_ENTRIES).select(
        "id", response_time.alias("response_time")
    )


EXTRACT_RESPONSE_TIME_SQL = """
SELECT id, try_cast(regexp_extract(message, '([0-9]+)ms', 1) AS INT) AS response_time FROM log_entries
"""


def extract_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract the user ID from each stored entry's message to backfill or validate that column."""
    return read(spark, data_dir, LOG_ENTRIES).select(
        "id", messages.extract_user_id(col("message")).alias("user_id")
    )


EXTRACT_USER_ID_SQL = """
SELECT id, try_cast(regexp_extract(message, 'user_id[=:]([0-9]+)', 1) AS INT)::BIGINT AS user_id FROM log_entries
"""


def extract_error_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored entry's error code (any three consecutive digits) and its HTTP error status, if present."""
    return read(spark, data_dir, LOG_ENTRIES).select(
        "id",
        messages.extract_error_code(col("message")).alias("error_code"),
        messages.extract_error_code(col("message"), strict=True).alias("http_status"),
    )


EXTRACT_ERROR_CODE_SQL = r"""
SELECT id, nullif(regexp_extract(message, '[0-9]{3}'), '') AS error_code,
    nullif(regexp_extract(message, '^[45][0-9]{2}\b'), '') AS http_status
FROM log_entries
"""


def multiline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries that have a stack trace, with the trace reassembled from its continuation lines."""
    return feed_quality.assemble_multiline_events(read(spark, data_dir, LOG_LINES))


MULTILINE_EVENTS_SQL = f"""
WITH {sql.LINES_CTE}, {sql.classified_lines_cte("raw_line")},
marked AS (
    SELECT *, {sql.strip_whitespace("line")} AS frame,
        line[1] IN (' ', chr(9)) AND frame <> '' AND reject_reason IS NOT DISTINCT FROM 'no_match' AS continues
    FROM classified
),
frames AS (
    SELECT *, max(line_no) FILTER (NOT continues) OVER (PARTITION BY host_id, file_name ORDER BY line_no) AS head
    FROM marked QUALIFY continues
)
SELECT h.host_id, h.file_name, h.line_no, h.log_timestamp, h.log_level, h.component, h.message,
    count(*) AS trace_lines, string_agg(f.frame, chr(10) ORDER BY f.line_no) AS trace
FROM classified h JOIN frames f ON (f.host_id, f.file_name, f.head) = (h.host_id, h.file_name, h.line_no)
WHERE h.reject_reason IS NULL GROUP BY ALL
"""


def line_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invalid, out-of-order and late lines per log file to assess feed quality and tune watermark delays."""
    return feed_quality.summarize_line_lateness(read(spark, data_dir, LOG_LINES))


LINE_LATENESS_SQL = f"""
WITH {sql.LINES_CTE}, {sql.classified_lines_cte("raw_line")},
timed AS (SELECT *, CASE WHEN reject_reason IS NULL THEN epoch_us(log_timestamp) END AS micros FROM classified),
lags AS (
    SELECT *, (max(micros) OVER (PARTITION BY host_id, file_name ORDER BY line_no) - micros) // 1000000 AS disorder,
        (epoch_us(polled_at) - micros) // 1000000 AS delay
    FROM timed
)
SELECT host_id, file_name, count(*) AS total_lines, count(micros) AS valid_lines,
    count(*) FILTER (disorder > 0) AS out_of_order_lines, max(disorder) AS max_disorder_seconds,
    count(*) FILTER (delay > 120) AS late_lines, max(delay) AS max_delay_seconds
FROM lags GROUP BY ALL
"""


def replayed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate entries re-ingested after a restart, each paired with its original."""
    return feed_quality.replayed_entries(read(spark, data_dir, LOG_ENTRIES))


REPLAYED_ENTRIES_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT id, host_id, log_timestamp, created_at,
    first_value(id) OVER alike AS original_id, first_value(created_at) OVER alike AS original_created_at
FROM entry WHERE created_at IS NOT NULL
WINDOW alike AS (PARTITION BY host_id, log_timestamp, log_level, component, message ORDER BY created_at, id)
QUALIFY created_at > original_created_at
"""


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract `name=value` fields from all messages into a table and profile them by component."""
    store = create_empty_store(spark)
    entries = read(spark, data_dir, LOG_ENTRIES)
    store.commit(lambda txn: txn.append(MESSAGE_FIELDS, extract_fields(entries)))
    return profile_fields(store.read(MESSAGE_FIELDS), entries)


MESSAGE_FIELDS_SQL = """
WITH field AS (
    SELECT id, component, split_part(word, '=', 1) AS field_name, word[strpos(word, '=') + 1:] AS value,
        count(*) OVER (PARTITION BY component, word) AS repeats
    FROM (SELECT id, component, unnest(string_split(message, ' ')) AS word FROM log_entries)
    WHERE regexp_full_match(word, '(?s)[A-Za-z][A-Za-z0-9_]*=.+')
)
SELECT component, field_name, count(*) AS occurrences, count(DISTINCT id) AS entries,
    entries / (SELECT count(*) FROM log_entries e WHERE e.component = field.component) AS coverage,
    count(DISTINCT value) AS distinct_values, first(value ORDER BY repeats DESC, value) AS top_value,
    max(repeats) AS top_count
FROM field GROUP BY component, field_name
"""


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Copy entries within the seven-day retention period to a new entry table and return it."""
    store = create_empty_store(spark)
    copy_retained_entries(open_table_source(spark, data_dir), store, as_of)
    return stored(store, LOG_ENTRIES)


APPLY_RETENTION_SQL = f"WITH {sql.ENTRIES_CTE} SELECT * FROM entry WHERE log_timestamp::DATE >= {sql.AS_OF_SQL}::DATE - 7"


def hourly_rollup_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stored hourly rollup after two incremental refreshes: yesterday's, then today's with pending loads."""
    store = create_empty_store(spark)
    entries = read(spark, data_dir, LOG_ENTRIES)
    is_initial_load = is_stored_before(as_of - timedelta(days=1))
    for batch_df in (entries.filter(is_initial_load), entries.filter(~is_initial_load)):
        store.commit(partial(Transaction.append, table=LOG_ENTRIES, rows=batch_df))
        refresh_hourly_rollup(store)
    return stored(store, HOURLY_ROLLUP).drop("load_dates")


HOURLY_ROLLUP_REFRESH_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT date_trunc('hour', log_timestamp) AS hour, component, count(*) AS entries, {sql.ERROR_COUNT} AS errors,
    {sql.WARNING_COUNT} AS warnings, count(response_time) AS timed_entries,
    coalesce(sum(response_time), 0)::BIGINT AS total_response_ms, max(response_time) AS max_response_ms,
    count(DISTINCT coalesce(created_at::DATE::TEXT, 'undated')) AS loads
FROM entry GROUP BY ALL
"""
