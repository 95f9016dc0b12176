"""End-to-end log monitoring: ingest new lines, evaluate each poll, and update the issue ledger.

A poll is the set of lines with the same `polled_at`. It may span several micro-batches, so the monitor persists
each poll's rule counts and recomputes its findings. `ledger_changes` records which issues each poll opened or extended.

Both monitors accept `followers`: callbacks such as `update_error_bursts` that process the new entries in the same
transaction.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.jobs.ingest import append_file_lines, append_new_lines
from fleetpulse.jobs.ledger import changes_table, evaluate_scopes, tallies_table
from fleetpulse.operators.parsing import is_application_log
from fleetpulse.settings import DEFAULT_PREFIX, DetectionRules
from fleetpulse.sources.log_tail import GrowingLogs
from fleetpulse.sources.store import Store, Transaction
from fleetpulse.streaming.runner import Step, start_polling, start_stream

POLL_TALLIES = tallies_table("poll_tallies")
LEDGER_CHANGES = changes_table("ledger_changes")


def monitor_lines(
    lines: DataFrame,
    store: Store,
    prefix: str = DEFAULT_PREFIX,
    rules: DetectionRules = DetectionRules(),
    poll_seconds: float | None = None,
    followers: Sequence[Step] = (),
) -> StreamingQuery:
    """Monitor a collector's stream of log lines, deduplicating redelivered lines."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        _evaluate_batch(
            txn,
            append_new_lines(txn, batch, datetime.now(timezone.utc)),
            rules,
            followers,
        )

    return start_stream(
        lines.filter(is_application_log(prefix)),
        store,
        "line_monitor",
        process_batch,
        poll_seconds,
    )


def monitor_files(
    root: str,
    store: Store,
    prefix: str = DEFAULT_PREFIX,
    rules: DetectionRules = DetectionRules(),
    poll_seconds: float | None = None,
    followers: Sequence[Step] = (),
) -> StreamingQuery:
    """Tail and monitor the log files under `root`, resuming each from the offset where any batch load ended."""
    tailer = GrowingLogs(store.spark, root, prefix)

    def poll(txn: Transaction) -> None:
        if (
            entries := append_file_lines(
                txn, tailer, tailer.listing(), datetime.now(timezone.utc)
            )
        ) is not None:
            _evaluate_batch(
                txn,
                entries.withColumn("polled_at", entries["created_at"]),
                rules,
                followers,
            )

    return start_polling(store, "file_monitor", poll, poll_seconds)


def _evaluate_batch(
    txn: Transaction,
    entries: DataFrame,
    rules: DetectionRules,
    followers: Sequence[Step],
) -> None:
    evaluate_scopes(
        txn,
        entries.withColumnRenamed("polled_at", "detected_at"),
        POLL_TALLIES,
        LEDGER_CHANGES,
        rules,
    )
    for callback in followers:
        callback(txn, entries)
