"""Incremental table updates whose cost scales with the batch rather than with the table's history."""

from collections.abc import Callable
from functools import cached_property, reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_micros, unix_micros

from fleetpulse.functions.clock import (
    SECONDS_PER_HOUR,
    period_index,
    add_seconds,
    utc_date,
)
from fleetpulse.sources.manifest import Partitions
from fleetpulse.sources.store import Transaction
from fleetpulse.tables import Table, host_bucket

# Limit the number of time ranges so that the predicate stays small enough for Parquet data skipping.
_MAX_RANGES = 16


class AffectedTimeRanges:
    """The time ranges in which a batch may change stored rows: its min to max timestamp within each clock hour.

    Each range is padded by `margin` seconds. One row per hour is collected to the driver regardless of batch size,
    and only when there are stored rows to filter.
    """

    def __init__(
        self, txn: Transaction, batch: DataFrame, time: Column | str, margin: int = 0
    ):
        self._txn = txn
        self._batch = batch
        self._time = time
        self._margin = margin

    def days(self, table: Table) -> Partitions:
        """Return the affected date partitions, or None (the whole table) if the table is empty."""
        return self._days if self._txn.partitions(table) else None

    def days_onward(self, table: Table) -> set[str]:
        """Return the table's partitions on or after the earliest affected date."""
        return {
            day
            for day in set(self._txn.partitions(table))
            if self._days and day >= min(self._days)
        }

    def read(self, table: Table, time: str) -> DataFrame:
        """Read the stored rows in the affected ranges, using partition pruning and data skipping."""
        days = self.days(table)
        stored_df = table.shaped(self._txn.read(table, days))
        return stored_df.filter(self.covers(time)) if days else stored_df

    def read_onward(self, table: Table, time: str) -> DataFrame:
        """Read the stored rows at or after the earliest affected timestamp."""
        days = self.days_onward(table)
        stored_df = table.shaped(self._txn.read(table, days))
        return (
            stored_df.filter(
                col(time) >= _timestamp_from_micros(self._stretches[0].start)
            )
            if days
            else stored_df
        )

    def replace(self, table: Table, time: str, rows: DataFrame) -> None:
        """Overwrite the affected ranges with `rows`. Other date partitions are not rewritten."""
        days = self.days(table)
        if days:
            rows = table.shaped(
                self._txn.read(table, days).filter(~self.covers(time))
            ).unionByName(rows)
        self._txn.replace(table, rows, days)

    def covers(self, time: str) -> Column:
        """Return whether `time` is in an affected range. Beyond `_MAX_RANGES`, the closest ranges are merged."""
        ranges = self._stretches
        if not ranges:
            return lit(False)
        gaps = {
            index: current.start - previous.end
            for index, (previous, current) in enumerate(pairwise(ranges), 1)
        }
        split_indices = sorted(
            {0, len(ranges), *nlargest(_MAX_RANGES - 1, gaps, key=gaps.get)}
        )
        predicates = (
            (col(time) >= _timestamp_from_micros(ranges[first].start))
            & (col(time) < _timestamp_from_micros(ranges[stop - 1].end))
            for first, stop in pairwise(split_indices)
        )
        return reduce(or_, predicates) & utc_date(time).isin(
            [lit(day).cast("date") for day in self._days]
        )

    @cached_property
    def _days(self) -> set[str]:
        return {day for time_range in self._stretches for day in time_range.days}

    @cached_property
    def _stretches(self) -> list[Row]:
        """The sorted ranges, each with `start` and exclusive `end` in epoch microseconds, and its first and last date."""
        min_time = F.min(self._time)
        max_time = F.max(self._time)
        start = add_seconds(min_time, -self._margin)
        end = unix_micros(add_seconds(max_time, self._margin)) + 1
        days = array(utc_date(start), utc_date(timestamp_micros(end - 1))).cast(
            "array<string>"
        )
        by_hour = self._batch.groupBy(period_index(self._time, SECONDS_PER_HOUR))
        return sorted(
            by_hour.agg(
                unix_micros(start).alias("start"), end.alias("end"), days.alias("days")
            ).collect()
        )


class AffectedHostBuckets:
    """The data that a batch may change in a table partitioned by date and host bucket.

    Each bucket is affected from `margin` seconds before its earliest timestamp in the batch. Buckets with no new rows
    are neither read nor rewritten.
    """

    def __init__(self, txn: Transaction, batch: DataFrame, time: str, margin: int = 0):
        self._txn = txn
        self._batch = batch
        self._first = add_seconds(F.min(time), -margin)

    def partitions(self, table: Table) -> set[str]:
        partition_keys = (
            partition.split("_") for partition in set(self._txn.partitions(table))
        )
        return {
            f"{day}_{bucket}"
            for day, bucket in partition_keys
            if bucket in self._starts and day >= self._starts[bucket].day
        }

    def read(self, table: Table, time: str) -> DataFrame:
        partitions = self.partitions(table)
        stored_df = table.shaped(self._txn.read(table, partitions))
        return (
            stored_df.filter(
                col(time) >= _timestamp_from_micros(min(self._starts.values()).start)
            )
            if partitions
            else stored_df
        )

    @cached_property
    def _starts(self) -> dict[str, Row]:
        start = unix_micros(self._first).alias("start")
        day = utc_date(self._first).cast("string").alias("day")
        buckets_df = (
            self._batch.groupBy(host_bucket().alias("hosts"))
            .agg(start, day)
            .select("start", "day", "hosts")
        )
        return {row.hosts: row for row in buckets_df.collect()}


def _timestamp_from_micros(micros: int) -> Column:
    return timestamp_micros(lit(micros))


def register_unseen_rows(
    txn: Transaction, rows: DataFrame, seen_table: Table, time: str
) -> DataFrame:
    """Return the rows not seen in any earlier batch. The caller must deduplicate within the batch.

    `seen_table` stores the key and `time` of every ingested row, and this batch is appended to it. A redelivered row
    keeps its original timestamp, so only the batch's time ranges are scanned, however late the redelivery is.
    """
    txn.append(seen_table, rows)
    return rows.join(
        AffectedTimeRanges(txn, rows, time).read(seen_table, time).distinct(),
        seen_table.columns,
        "left_anti",
    )


def upsert_partial_totals(
    txn: Transaction,
    table: Table,
    time: str,
    partial_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert partial aggregates into a summary table partitioned by the date of `time`."""
    days = (
        AffectedTimeRanges(txn, txn.cached(partial_df), time).days(table)
        if txn.partitions(table)
        else None
    )
    txn.replace(
        table,
        combine(
            txn.read(table, days).select(*partial_df.columns).unionByName(partial_df)
        ),
        days,
    )
