"""As-of join: match each event to the state in effect at its timestamp.

Events and states are unioned and sorted per key and time slice, so no event is ever paired with more than one state.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, max_by, struct, when

from fleetpulse.functions.clock import MICROS_PER_SECOND, micros_between, period_index
from fleetpulse.plans.slices import SLICE_FACTOR, explode_time_slices


class AsOfJoin(NamedTuple):
    """Match each event to the latest state for its key, provided that state is at most `max_age` seconds old.

    If several states share a timestamp, the one with the greatest `tie_break` is used.
    """

    key: str
    event_time: str
    state_time: str
    tie_break: str
    max_age: int

    def join(self, events: DataFrame, states: DataFrame) -> DataFrame:
        """Return the events with the matching state's columns in a `state` struct, which is null if there is no match.

        Only distinct (key, timestamp) pairs are sorted and then joined back to the events, so duplicates cannot skew
        a slice.
        """
        event_keys = [self.key, self.event_time]
        state_keys = [self.key, self.state_time]
        dedup_aggs = (
            max_by(name, self.tie_break).alias(name)
            for name in states.columns
            if name not in state_keys
        )
        matched_states = self._fill(
            events.select(*event_keys).distinct(),
            states.groupBy(*state_keys).agg(*dedup_aggs),
        )
        return events.join(matched_states, event_keys, "left")

    @property
    def _width(self) -> int:
        return SLICE_FACTOR * self.max_age

    def _fill(self, events: DataFrame, states: DataFrame) -> DataFrame:
        state_struct = struct(
            *(name for name in states.columns if name != self.key)
        ).alias("_offer")
        sliced_states = explode_time_slices(
            states, self.state_time, self._width, back=self.max_age
        ).select(
            self.key, "slice", col(self.state_time).alias(self.event_time), state_struct
        )
        forward_fill_window = (
            Window.partitionBy(self.key, "slice")
            .orderBy(self.event_time, col("_offer")[self.tie_break].asc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        is_fresh = (
            micros_between(f"state.{self.state_time}", self.event_time)
            <= self.max_age * MICROS_PER_SECOND
        )
        return (
            events.withColumn("slice", period_index(self.event_time, self._width))
            .unionByName(sliced_states, allowMissingColumns=True)
            .withColumn(
                "state", last("_offer", ignorenulls=True).over(forward_fill_window)
            )
            .filter(col("_offer").isNull())
            .select(*events.columns, when(is_fresh, col("state")).alias("state"))
        )
