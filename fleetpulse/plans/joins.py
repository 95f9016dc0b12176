"""Join rows to their per-group aggregates when the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `summary` on `keys`, letting adaptive execution broadcast or split skewed partitions as needed.

    An aggregate is already partitioned by its keys, so Spark would join it without another shuffle. It could then
    neither measure the aggregate's actual size nor split a hot key's rows across tasks. An extra shuffle of `summary`,
    the small side, enables both.
    """
    return rows.join(summary.repartition(xxhash64(*keys)), list(keys), how)
