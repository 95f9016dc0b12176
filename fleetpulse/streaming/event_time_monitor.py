"""Maintain the issue ledger using event-time windows instead of polling."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.clock import period_end
from fleetpulse.jobs.ledger import changes_table, evaluate_scopes, tallies_table
from fleetpulse.settings import DetectionRules
from fleetpulse.sources.store import Store, Transaction
from fleetpulse.streaming.live_tables import LATE_ENTRIES, WINDOW_SECONDS, is_too_late
from fleetpulse.streaming.runner import start_stream

FINAL_TALLIES = tallies_table("final_tallies")
FINAL_FINDINGS = changes_table("final_findings")


def stream_final_findings(
    entries: DataFrame,
    store: Store,
    rules: DetectionRules = DetectionRules(),
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Record each window's findings in the ledger and write them, with their issues, to `final_findings`.

    A finding is recorded immediately and updated as more entries arrive for its window. It becomes final when the
    window's grace period ends; entries stored after that go to `late_entries`. Lateness depends only on the entry
    itself, so one host's clock cannot close another's windows, and the last windows are emitted without waiting for
    a later entry.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        on_time_df = batch_df.filter(~is_too_late()).withColumn(
            "detected_at", period_end("log_timestamp", WINDOW_SECONDS)
        )
        txn.append(LATE_ENTRIES, batch_df.filter(is_too_late()))
        evaluate_scopes(txn, on_time_df, FINAL_TALLIES, FINAL_FINDINGS, rules)

    return start_stream(entries, store, "final_findings", process_batch, poll_seconds)
