"""Count pairwise co-occurrences of names within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetpulse.plans.joins import join_aggregate

_NAMES_PER_BLOCK = 64


def count_cooccurrences(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count the groups that contain each pair of names `a` < `b`, as `together`. `name` must be unique within a group.

    Groups are never collected into a single row. Each group's names are hashed into blocks of about 64, and each block
    is joined to the group's names independently, which spreads the pairs of a large group across many tasks.
    """
    block_counts = members.groupBy(*group_keys).agg(
        ceil(count("*") / _NAMES_PER_BLOCK).alias("blocks")
    )
    with_block_count = join_aggregate(members, block_counts, group_keys)
    join_keys = [*group_keys, "block"]
    salted = with_block_count.select(
        *group_keys,
        pmod(xxhash64("name"), "blocks").alias("block"),
        col("name").alias("a")
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    replicated = with_block_count.select(
        *group_keys, all_blocks, col("name").alias("b")
    )
    # Blocks are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing them.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated, join_keys)
        .filter(col("a") < col("b"))
    )
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))
