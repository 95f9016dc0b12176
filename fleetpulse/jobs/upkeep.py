"""Table maintenance jobs: retention, compaction and refreshing the searchable message fields table."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from fleetpulse.functions.clock import to_utc, timestamp_literal, filter_time_range
from fleetpulse.operators.message_fields import MESSAGE_FIELDS, extract_fields
from fleetpulse.settings import DEFAULT_RETENTION_DAYS
from fleetpulse.sources.dataset import TableSource
from fleetpulse.sources.manifest import Load
from fleetpulse.sources.store import Snapshot, Store, Transaction
from fleetpulse.tables import LOG_ENTRIES, Table

_EXPIRY_KEY = "expiry"


def apply_retention(
    entries: DataFrame, as_of: datetime, days: int = DEFAULT_RETENTION_DAYS
) -> DataFrame:
    """Return the entries dated at most `days` days before the date of `as_of`, by event time, not ingestion time."""
    return filter_time_range(
        entries,
        "log_timestamp",
        timestamp_literal(datetime.combine(_retention_start_date(as_of, days), time())),
    )


def copy_retained_entries(
    source: TableSource,
    store: Store,
    as_of: datetime,
    days: int = DEFAULT_RETENTION_DAYS,
) -> None:
    """Overwrite the store's log entry table with the source's retained entries. The source is not modified."""
    store.commit(
        lambda txn: txn.replace(
            LOG_ENTRIES, apply_retention(source.read(LOG_ENTRIES), as_of, days)
        )
    )


def expire_entries(
    store: Store, as_of: datetime, days: int = DEFAULT_RETENTION_DAYS
) -> None:
    """Apply retention in place, once per day. Whole partitions are dropped, so no entries are read or rewritten."""
    cutoff_date = _retention_start_date(as_of, days)

    def drop_expired_partitions(txn: Transaction) -> None:
        txn.replace(
            LOG_ENTRIES,
            None,
            {
                day
                for day in txn.partitions(LOG_ENTRIES)
                if day < cutoff_date.isoformat()
            },
        )

    store.commit(drop_expired_partitions, Load(_EXPIRY_KEY, cutoff_date.toordinal()))


def get_first_unexpired_date(snapshot: Snapshot) -> date:
    """Return the latest applied retention cutoff. No entries on or after this date have been expired."""
    return date.fromordinal(snapshot.last_load(_EXPIRY_KEY) or 1)


def compact(
    store: Store, *tables: Table, tolerated_folders: int = 4, only_new: bool = False
) -> None:
    """Compact the small loads of the given tables (default: all) into a few large files. Concurrent appends are safe.

    Use `only_new` for frequent runs: it never rewrites a row twice.
    """

    def compact_tables(txn: Transaction) -> None:
        for table in tables or map(txn.table, txn.table_names()):
            txn.compact(table, tolerated_folders, only_new)

    store.commit(compact_tables)


def refresh_message_fields(store: Store) -> None:
    """Append the message fields of the entries added since the last refresh.

    Partitions that were rewritten in the log entry table are recomputed, and expired ones are dropped.
    """

    def update_message_fields(txn: Transaction) -> None:
        last_processed_version = txn.last_load(MESSAGE_FIELDS.name) or 0
        days = set(txn.partitions(LOG_ENTRIES))
        rewritten_days = txn.rewritten(LOG_ENTRIES, last_processed_version)
        entries = txn.stored.read(LOG_ENTRIES, rewritten_days).union(
            txn.stored.read(LOG_ENTRIES, days - rewritten_days, last_processed_version)
        )
        txn.replace(
            MESSAGE_FIELDS,
            extract_fields(entries),
            rewritten_days | (set(txn.partitions(MESSAGE_FIELDS)) - days),
        )
        txn.record(Load(MESSAGE_FIELDS.name, txn.version))

    store.commit(update_message_fields)


def _retention_start_date(as_of: datetime, days: int) -> date:
    return to_utc(as_of).date() - timedelta(days=days)
