"""Ingest raw log lines and host samples into the store. Invalid records are quarantined with a reject reason.

Ids are assigned by position before the rows are parsed and written in a single pass, so they are not contiguous.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.functions.exact import wide
from fleetpulse.jobs.incremental import register_unseen_rows
from fleetpulse.jobs.ledger import read_open_issues, save_open_issues
from fleetpulse.operators.detection import derive_findings, aggregate_rule_counts
from fleetpulse.operators.ledger import merge_issues
from fleetpulse.operators.parsing import classify_lines, is_application_log
from fleetpulse.operators.samples import classify_samples
from fleetpulse.settings import DEFAULT_PREFIX, DetectionRules
from fleetpulse.sources.log_tail import GrowingLogs
from fleetpulse.sources.manifest import Load
from fleetpulse.sources.store import Store, Transaction
from fleetpulse.tables import (
    HOST_SAMPLES,
    LOG_ENTRIES,
    REJECTED_LINES,
    REJECTED_SAMPLES,
    SYSTEM_METRICS,
    Table,
    partition_by_day,
    fields,
)

SEEN_LINES = Table(
    "seen_lines",
    fields("host_id bigint, file_name string, line_no bigint, polled_at timestamp"),
    partition_by_day("polled_at"),
)
FILE_POSITIONS = Table(
    "file_positions",
    fields(
        "host_id bigint, path string, size bigint, modified bigint, offset bigint, fingerprint string"
    ),
)
BACKLOG_FINDINGS = Table(
    "backlog_findings",
    fields(
        "host_id bigint, issue_type string, severity string, description string, component string, "
        "occurrence_count bigint, detected_at timestamp, batch_entries bigint"
    ),
)


def append_new_lines(
    txn: Transaction, batch: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Deduplicate collector lines within and across batches, append the new ones and return their parsed entries."""
    unseen_df = register_unseen_rows(
        txn, txn.with_new_ids(LOG_ENTRIES, batch), SEEN_LINES, "polled_at"
    )
    deduplicated_df = unseen_df.groupBy(*batch.columns).agg(F.min("id").alias("id"))
    return _append_lines(txn, classify_lines(deduplicated_df), loaded_at)


def consume_file_lines(
    txn: Transaction, tailer: GrowingLogs, listing: DataFrame, offsets_table: Table
) -> tuple[DataFrame | None, int]:
    """Return the complete lines after each listed file's stored offset (None if there are none) and their byte count.

    `offsets_table` is updated in the same transaction. Offsets of unlisted files are kept in case the files reappear.
    """
    offsets_df = offsets_table.shaped(txn.read(offsets_table))
    updated_df = tailer.advance(listing, offsets_df)
    file_count, new_bytes = updated_df.agg(
        count("*"), F.sum(col("offset") - col("start"))
    ).first()
    if file_count:
        txn.replace(
            offsets_table,
            offsets_df.join(updated_df, "path", "left_anti").unionByName(
                offsets_table.shaped(updated_df)
            ),
        )
    return (tailer.lines(updated_df, new_bytes), new_bytes) if new_bytes else (None, 0)


def append_file_lines(
    txn: Transaction, tailer: GrowingLogs, listing: DataFrame, loaded_at: datetime
) -> DataFrame | None:
    """Append the listed files' complete lines that no loader or monitor has ingested, and return their parsed entries.

    LF, CRLF and a lone CR all end a line. Bytes lost before they could be read are reported in the quarantine table.
    """
    lines_df, new_bytes = consume_file_lines(txn, tailer, listing, FILE_POSITIONS)
    if lines_df is None:
        return None
    text = col("text")
    parts = when(
        text.contains("\r"), split(regexp_replace(text, r"\r\z", ""), "\r")
    ).otherwise(array(text))
    numbered_df = (
        lines_df.withColumnRenamed("line", "text")
        .select(
            "host_id",
            "file_name",
            "place",
            "unread_bytes",
            posexplode(parts).alias("part", "line"),
        )
        .withColumn(
            "id", col("place") + col("part") + txn.reserve_ids(LOG_ENTRIES, new_bytes)
        )
        .withColumn("line_no", lit(None).cast("bigint"))
    )
    reject_reason = coalesce(
        concat(lit("unread_bytes: "), col("unread_bytes").cast("string")),
        "reject_reason",
    )
    classified_df = (
        classify_lines(numbered_df)
        .withColumn("reject_reason", reject_reason)
        .drop("place", "part", "unread_bytes")
    )
    return _append_lines(txn, classified_df, loaded_at)


def append_samples(
    txn: Transaction, samples: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Append valid samples to the metrics table, quarantine the rest, and return the appended metrics."""
    raw_cols = [
        name for name in HOST_SAMPLES.columns if name not in SYSTEM_METRICS.columns
    ]
    classified_df = _nullify_raw_unless_rejected(
        classify_samples(txn.with_new_ids(SYSTEM_METRICS, samples)), raw_cols
    )
    return _append_or_quarantine(
        txn, classified_df, SYSTEM_METRICS, REJECTED_SAMPLES, loaded_at
    )


def ingest_log_files(
    store: Store, root: str, loaded_at: datetime, prefix: str = DEFAULT_PREFIX
) -> None:
    """Ingest the log files under `root` from their stored offsets. Incomplete lines are deferred to the next run."""
    tailer = GrowingLogs(store.spark, root, prefix)
    store.commit(
        lambda txn: append_file_lines(txn, tailer, tailer.listing(), loaded_at)
    )


def catch_up(
    store: Store,
    root: str,
    started_at: datetime,
    prefix: str = DEFAULT_PREFIX,
    rules: DetectionRules = DetectionRules(),
) -> None:
    """Bootstrap monitoring: ingest each host's latest file, run detection on it as one batch, and update the ledger.

    Findings are written to `backlog_findings`. Previously ingested lines are neither stored nor evaluated again.
    """
    tailer = GrowingLogs(store.spark, root, prefix)

    def process_backlog(txn: Transaction) -> None:
        if (
            entries := append_file_lines(txn, tailer, tailer.newest(), started_at)
        ) is not None:
            findings_df = txn.cached(
                _detect_host_findings(entries, rules).withColumn(
                    "detected_at", timestamp_literal(started_at)
                )
            )
            txn.append(BACKLOG_FINDINGS, findings_df)
            save_open_issues(
                txn, merge_issues(read_open_issues(txn), findings_df, col("host_id"))
            )

    store.commit(process_backlog)


def backfill_lines(
    store: Store, lines_df: DataFrame, loaded_at: datetime, prefix: str = DEFAULT_PREFIX
) -> None:
    """Ingest a batch of collector lines, skipping those already ingested by a backfill or a stream."""
    store.commit(
        lambda txn: append_new_lines(
            txn, lines_df.filter(is_application_log(prefix)), loaded_at
        )
    )


def backfill_samples(store: Store, samples: DataFrame, loaded_at: datetime) -> None:
    """Ingest a batch of raw samples. Samples have no key, so a content checksum is the batch's idempotency key."""
    samples = HOST_SAMPLES.shaped(samples)
    row_hash = xxhash64(
        *(
            expr
            for name in HOST_SAMPLES.columns
            for expr in (col(name), col(name).isNull())
        )
    )
    row_count, checksum = samples.agg(count("*"), F.sum(wide(row_hash))).first()
    if row_count:
        store.commit(
            lambda txn: append_samples(txn, samples, loaded_at),
            Load(f"samples:{row_count}:{checksum}"),
        )


def _append_lines(
    txn: Transaction, classified_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    return _append_or_quarantine(
        txn,
        _nullify_raw_unless_rejected(classified_df, ["line"]),
        LOG_ENTRIES,
        REJECTED_LINES,
        loaded_at,
    )


def _nullify_raw_unless_rejected(
    classified_df: DataFrame, raw_cols: list[str]
) -> DataFrame:
    return classified_df.withColumns(
        {name: when(col("reject_reason").isNotNull(), col(name)) for name in raw_cols}
    )


def _append_or_quarantine(
    txn: Transaction,
    classified_df: DataFrame,
    table: Table,
    quarantine_table: Table,
    loaded_at: datetime,
) -> DataFrame:
    timestamped_df = classified_df.withColumn(
        "created_at", timestamp_literal(loaded_at)
    )
    return txn.append_now(
        table,
        timestamped_df,
        where=col("reject_reason").isNull(),
        otherwise=quarantine_table,
    )


def _detect_host_findings(entries: DataFrame, rules: DetectionRules) -> DataFrame:
    """Evaluate the rules per host and return the findings, with each host's entry count as `batch_entries`."""
    batch_entries = F.sum("entries").over(Window.partitionBy("host_id"))
    rule_counts_df = aggregate_rule_counts(entries, ["host_id"], rules).withColumn(
        "batch_entries", batch_entries
    )
    return derive_findings(rule_counts_df, ["host_id", "batch_entries"], rules)
