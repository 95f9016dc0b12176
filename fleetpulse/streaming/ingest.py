"""Streaming ingestion of log lines and host samples."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.jobs.ingest import (
    FILE_POSITIONS,
    append_new_lines,
    append_samples,
    consume_file_lines,
)
from fleetpulse.jobs.reports import refresh_daily_reports
from fleetpulse.operators.parsing import is_application_log
from fleetpulse.settings import DEFAULT_PREFIX, DetectionRules
from fleetpulse.sources.log_tail import GrowingLogs
from fleetpulse.sources.store import Store, Transaction
from fleetpulse.streaming.runner import Step, drain_streams, start_polling, start_stream
from fleetpulse.tables import Table, partition_by_day, fields

TAILED_LINES = Table(
    "tailed_lines",
    fields(
        "host_id bigint, file_name string, byte_offset bigint, polled_at timestamp, line string"
    ),
    partition_by_day("polled_at"),
)
TAIL_POSITIONS = replace(FILE_POSITIONS, name="tail_positions")
UNREAD_RANGES = Table(
    "unread_ranges",
    fields("host_id bigint, file_name string, byte_offset bigint, unread_bytes bigint"),
)


def stream_entries(
    lines_df: DataFrame,
    store: Store,
    prefix: str = DEFAULT_PREFIX,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Parse a collector's log lines into the entry table without evaluating detection rules."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        append_new_lines(txn, batch_df, datetime.now(timezone.utc))

    return start_stream(
        lines_df.filter(is_application_log(prefix)),
        store,
        "entries",
        process_batch,
        poll_seconds,
    )


def stream_metrics(
    samples: DataFrame,
    store: Store,
    poll_seconds: float | None = None,
    followers: Sequence[Step] = (),
) -> StreamingQuery:
    """Derive metrics from raw host samples and append them to the metric table. Samples are not deduplicated.

    Each callback in `followers`, such as `update_alert_changes`, processes the new metrics in the same transaction.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        metrics_df = append_samples(txn, batch_df, datetime.now(timezone.utc))
        for callback in followers:
            callback(txn, metrics_df)

    return start_stream(samples, store, "metrics", process_batch, poll_seconds)


def stream_log_tail(
    root: str,
    store: Store,
    prefix: str = DEFAULT_PREFIX,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Tail the log files under `root` and append every complete line, unparsed, to `tailed_lines`.

    Byte ranges that become unavailable between listing and reading are recorded in `unread_ranges`.
    """
    tailer = GrowingLogs(store.spark, root, prefix)

    def poll(txn: Transaction) -> None:
        lines_df, _ = consume_file_lines(txn, tailer, tailer.listing(), TAIL_POSITIONS)
        if lines_df is not None:
            polled_df = lines_df.drop("place").withColumn(
                "polled_at", timestamp_literal(datetime.now(timezone.utc))
            )
            txn.append_now(
                TAILED_LINES,
                polled_df,
                where=polled_df["line"].isNotNull(),
                otherwise=UNREAD_RANGES,
            )

    return start_polling(store, "log_tail", poll, poll_seconds)


def ingest_and_refresh_daily_health(
    lines_df: DataFrame,
    samples: DataFrame,
    store: Store,
    as_of: datetime,
    prefix: str = DEFAULT_PREFIX,
    rules: DetectionRules = DetectionRules(),
) -> None:
    """Ingest new data from both raw feeds, then refresh the daily reports. Intended for scheduled runs."""
    drain_streams(
        stream_entries(lines_df, store, prefix), stream_metrics(samples, store)
    )
    refresh_daily_reports(store, as_of, rules=rules)
