"""Repartition narrow rows without AQE coalescing them into oversized sort tasks."""

from pyspark.sql import Column, DataFrame


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by `keys`, using the session's initial shuffle partition count.

    Adaptive query execution (AQE) coalesces partitions by compressed size, so highly compressible data leaves each task
    with more rows to sort. An explicit partition count prevents that coalescing.
    """
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return rows.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )
