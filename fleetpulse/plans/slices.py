"""Time-range windows with bounded lookback and lookahead, partitioned by key and time slice.

Slices are clock-aligned. Rows near a slice boundary are replicated into the adjacent slice, so each slice contains the
full window frame for its own rows and a hot key is distributed across as many tasks as it has slices. Rows with the
same timestamp cannot be split this way, so pre-aggregate them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, unix_micros

from fleetpulse.functions.clock import MICROS_PER_SECOND, period_index, add_seconds
from fleetpulse.functions.exact import zero_if_null

# Slice width as a multiple of the lookback or lookahead, so about one row in ten is a replica.
SLICE_FACTOR = 10


def explode_time_slices(
    rows: DataFrame, time: str, slice_seconds: int, *, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Add `slice`, replicating each row into every slice whose `back` or `ahead` range, in seconds, includes it."""
    first_slice = period_index(add_seconds(time, -ahead), slice_seconds)
    last_slice = period_index(add_seconds(time, back), slice_seconds)
    return rows.withColumn("slice", explode(sequence(first_slice, last_slice)))


class Timeline:
    """Builds per-key window expressions limited to `back` seconds of lookback and `ahead` seconds of lookahead."""

    def __init__(
        self, keys: Sequence[str], time: str, *, back: int = 0, ahead: int = 0
    ):
        self._time = time
        self._back = back
        self._ahead = ahead
        self._width = SLICE_FACTOR * max(back, ahead)
        self._slice = Window.partitionBy(*keys, "slice")

    def trailing_sum(self, value: Column, seconds: int) -> Column:
        """Sum `value` over [t - `seconds`, t], where t is the current row's timestamp."""
        # Subtracting two cumulative sums takes linear time; Spark would recompute a sliding frame for every row.
        window = self._slice.orderBy(unix_micros(self._time))
        return _cumulative_sum(value, window, 0) - _cumulative_sum(
            value, window, -seconds * MICROS_PER_SECOND - 1
        )

    def coming_sum(self, value: Column, seconds: int) -> Column:
        """Sum `value` over (t, t + `seconds`], where t is the current row's timestamp."""
        window = self._slice.orderBy(unix_micros(self._time))
        return _cumulative_sum(
            value, window, seconds * MICROS_PER_SECOND
        ) - _cumulative_sum(value, window, 0)

    def with_columns(self, rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add columns built from this timeline's window expressions."""
        return (
            explode_time_slices(
                rows, self._time, self._width, back=self._back, ahead=self._ahead
            )
            .withColumns(columns)
            .filter(col("slice") == period_index(self._time, self._width))
            .drop("slice")
        )


def _cumulative_sum(value: Column, window: WindowSpec, offset_micros: int) -> Column:
    return zero_if_null(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset_micros))
    )
