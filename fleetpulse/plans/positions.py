"""Consecutive row numbers without a single-partition window.

Each partition numbers its own rows, offset by the total row count of the preceding partitions. Only one count per
partition is collected to the driver.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    when,
)

from fleetpulse.session import checkpoint

# `monotonically_increasing_id` stores the row's index within its partition in this many low bits.
_INDEX_BITS = 33


class RowNumbers:
    """Assigns consecutive row numbers. Partitioning must be stable across reads, or evaluation raises an error."""

    def __init__(self, rows: DataFrame, monotonic_id: Column | None = None):
        self._rows = rows.withColumn(
            "_slot",
            monotonically_increasing_id() if monotonic_id is None else monotonic_id,
        )
        partition_sizes = dict(
            self._rows.groupBy(shiftright("_slot", _INDEX_BITS)).count().collect()
        )
        self._before = list(
            accumulate(
                (
                    partition_sizes.get(i, 0)
                    for i in range(max(partition_sizes, default=0) + 1)
                ),
                initial=0,
            )
        )
        self.count = sum(partition_sizes.values())

    def assign(self, output_col: str, start: int = 1) -> DataFrame:
        """Return the rows numbered consecutively from `start` in `output_col`."""
        offsets = from_json(lit(str(self._before)), "array<bigint>")
        partition_id = shiftright("_slot", _INDEX_BITS).cast("int")
        row_index = get(offsets, partition_id) + col("_slot").bitwiseAND(
            2**_INDEX_BITS - 1
        )
        partition_error = raise_error(
            "The rows changed partitions after they were counted. Write or checkpoint them first."
        )
        row_number = when(
            row_index < get(offsets, partition_id + 1), row_index + start
        ).otherwise(partition_error)
        return self._rows.withColumn(output_col, row_number).drop("_slot")


def with_row_numbers(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the rows and add a 1-based `position`. The sort runs eagerly and is checkpointed to the shared directory."""
    sorted_df = checkpoint(
        rows.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    return RowNumbers(sorted_df, col("_slot")).assign("position")
