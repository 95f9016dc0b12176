"""An incrementally maintained hourly rollup of log entries, so that trend queries need not rescan the raw table.

Late-arriving entries update the hours they belong to. The `loads` column counts the distinct ingestion dates of a
row's entries; a null `created_at` counts as one additional date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    size,
)

from fleetpulse.functions.clock import SECONDS_PER_HOUR, period_start, utc_date
from fleetpulse.functions.exact import zero_if_null
from fleetpulse.functions.messages import is_error, is_warning
from fleetpulse.jobs.upkeep import get_first_unexpired_date
from fleetpulse.sources.manifest import Load
from fleetpulse.sources.store import Store, Transaction
from fleetpulse.tables import LOG_ENTRIES, Table, partition_by_day, fields

HOURLY_ROLLUP = Table(
    "hourly_rollup",
    fields(
        "hour timestamp, component string, entries bigint, errors bigint, warnings bigint, timed_entries bigint, "
        "total_response_ms bigint, max_response_ms int, loads bigint, load_dates array<string>"
    ),
    partition_by_day("hour"),
)


def refresh_hourly_rollup(store: Store) -> None:
    """Merge the entries added since the last refresh into the rollup, regardless of their event time.

    The rollup and its last processed version are committed atomically, so a repeated or interrupted refresh never
    double-counts. A partition compacted since the last refresh is recomputed, unless its earlier entries have expired.
    """

    def update_rollup(txn: Transaction) -> None:
        last_processed_version = txn.last_load(HOURLY_ROLLUP.name) or 0
        if days := set(txn.partitions(LOG_ENTRIES, after=last_processed_version)):
            rewritten_days = {
                day
                for day in txn.rewritten(LOG_ENTRIES, last_processed_version)
                if day >= get_first_unexpired_date(txn).isoformat()
            }
            entries = txn.stored.read(LOG_ENTRIES, rewritten_days).union(
                txn.stored.read(
                    LOG_ENTRIES, days - rewritten_days, last_processed_version
                )
            )
            new_rollup = _aggregate_by_load_date(entries)
            existing_rollup = txn.read(HOURLY_ROLLUP, days - rewritten_days).select(
                *new_rollup.columns
            )
            txn.replace(
                HOURLY_ROLLUP,
                _merge_partial_rollups(existing_rollup.union(new_rollup)),
                days,
            )
            txn.record(Load(HOURLY_ROLLUP.name, txn.version))

    store.commit(update_rollup)


def _aggregate_by_load_date(entries: DataFrame) -> DataFrame:
    load_dates = array(
        coalesce(utc_date("created_at").cast("string"), lit("undated"))
    ).alias("load_dates")
    return entries.groupBy(
        period_start("log_timestamp", SECONDS_PER_HOUR).alias("hour"),
        "component",
        load_dates,
    ).agg(
        count("*").alias("entries"),
        count_if(is_error()).alias("errors"),
        count_if(is_warning()).alias("warnings"),
        count("response_time").alias("timed_entries"),
        zero_if_null(F.sum("response_time")).alias("total_response_ms"),
        F.max("response_time").alias("max_response_ms"),
    )


def _merge_partial_rollups(partials: DataFrame) -> DataFrame:
    totals = partials.groupBy("hour", "component").agg(
        *(
            F.sum(name).alias(name)
            for name in (
                "entries",
                "errors",
                "warnings",
                "timed_entries",
                "total_response_ms",
            )
        ),
        F.max("max_response_ms").alias("max_response_ms"),
        array_distinct(flatten(collect_list("load_dates"))).alias("load_dates"),
    )
    return totals.withColumn("loads", size("load_dates"))
