"""UTC timestamp helpers. All use epoch arithmetic, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from fleetpulse.functions.exact import integer_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit((to_utc(dt) - _EPOCH) // timedelta(microseconds=1)))


def parse_utc(text: Column) -> Column:
    """Parse a string such as `2024-01-31 09:15:02` as a UTC timestamp, returning null if it is invalid."""
    # The comparison rejects year 0, which Spark would accept.
    timestamp_ntz = when(text >= "0001", text.try_cast("timestamp_ntz"))
    return timestamp_seconds(
        (timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
    )


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return integer_divide(micros_between(start, end), MICROS_PER_SECOND)


def _floor_micros(time: Column | str, seconds: int) -> Column:
    micros = unix_micros(time)
    return micros - pmod(micros, lit(seconds * MICROS_PER_SECOND))


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window of length `seconds` that contains `time`."""
    return integer_divide(_floor_micros(time, seconds), seconds * MICROS_PER_SECOND)


def period_start(time: Column | str, seconds: int) -> Column:
    return timestamp_micros(_floor_micros(time, seconds))


def period_end(time: Column | str, seconds: int) -> Column:
    return timestamp_micros(_floor_micros(time, seconds) + seconds * MICROS_PER_SECOND)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_index(time, SECONDS_PER_DAY).cast("int"))


def format_time_of_day(time: Column | str) -> Column:
    """Format a timestamp as `HH:mm` in UTC, such as `09:05`."""
    minute_of_day = pmod(
        period_index(time, SECONDS_PER_MINUTE),
        lit(SECONDS_PER_DAY // SECONDS_PER_MINUTE),
    )
    return format_string(
        "%02d:%02d", integer_divide(minute_of_day, 60), minute_of_day % 60
    )


def date_partition_column(time: str) -> str:
    """Return the name of the date partition column derived from the timestamp column `time`."""
    return f"{time}_day"


def filter_time_range(
    rows: DataFrame, time: str, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Filter rows to `first` through `last` inclusive, pruning partitions if partitioned by the date of `time`."""
    partition_col = date_partition_column(time)
    for bound, compare in ((first, lambda a, b: a >= b), (last, lambda a, b: a <= b)):
        if bound is not None:
            rows = rows.filter(compare(col(time), bound))
            if partition_col in rows.columns:
                rows = rows.filter(compare(col(partition_col), utc_date(bound)))
    return rows


def recent(
    rows: DataFrame, time: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return rows strictly after `as_of - lookback`. There is no upper bound because host clocks may run ahead."""
    return filter_time_range(
        rows,
        time,
        first=timestamp_literal(to_utc(as_of) - lookback + timedelta(microseconds=1)),
    )
