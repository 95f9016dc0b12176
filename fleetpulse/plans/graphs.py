"""Graph algorithms over a `src`/`dst` edge table, implemented with joins and aggregations.

Iterations are checkpointed to shared storage, so losing an executor costs at most the iteration in progress. Edges of
high-degree nodes are partially aggregated before the shuffle, and adaptive execution splits their skewed join
partitions.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    try_divide,
    when,
    xxhash64,
)

from fleetpulse.plans.joins import join_aggregate
from fleetpulse.session import materialize, scratch_path

_STEPS_PER_CHECKPOINT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and its component `label` for every node that has an edge to another node.

    Each iteration contracts every node into the minimum of itself and its neighbours, until no edges remain. The
    ordering alternates between node value and a reseeded hash. Ordering by value collapses a star centred on its
    smallest node in one iteration. Ordering by hash removes a constant fraction of the nodes regardless of topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges = materialize(_normalize_edges(edges))
    label_maps = []
    while not remaining_edges.isEmpty():
        candidates = remaining_edges.select(
            explode(array("src", "dst")).alias("node"),
            array("src", "dst").alias("ends"),
        )
        candidates = candidates.select("node", explode("ends").alias("label"))
        min_label = (
            min_by("label", xxhash64("label", lit(len(label_maps))))
            if len(label_maps) % 2
            else F.min("label")
        )
        label_map = materialize(
            candidates.groupBy("node").agg(min_label.alias("label"))
        )
        label_maps.append(label_map)
        relabelled = remaining_edges.join(label_map.toDF("src", "a"), "src").join(
            label_map.toDF("dst", "b"), "dst"
        )
        remaining_edges = materialize(
            _normalize_edges(
                relabelled.select(col("a").alias("src"), col("b").alias("dst"))
            )
        )
    return (
        reduce(_compose_labels, reversed(label_maps))
        if label_maps
        else remaining_edges.toDF("node", "label")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("src") != col("dst"))
    return non_loop_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("label", "final"), "label", "left")
    return joined.select("node", coalesce("final", "label").alias("label"))


def shortest_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `source`, `node` and `hops` for every other node reachable from a source, using breadth-first search.

    All searches advance together, with one join per hop. Sort-merge joins are forced because the pairs repeat few
    distinct names and compress well, so their files look small enough to broadcast even when the rows would take
    hundreds of megabytes. Each hop appends a partition to a single table, which keeps the plan size constant
    regardless of search depth.
    """
    edges = materialize(edges.select("src", "dst")).hint("merge")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        neighbours = frontier.join(edges, col("node") == col("src")).filter(
            col("dst") != col("source")
        )
        return neighbours.select("source", col("dst").alias("node")).distinct()

    discovered = expand_frontier(sources.withColumn("node", col("source")))
    path = scratch_path(edges.sparkSession, "hops")
    schema = discovered.withColumn("hops", lit(1)).schema
    for hops in count(1):
        discovered.write.parquet(f"{path}/hops={hops}")
        visited = edges.sparkSession.read.schema(schema).parquet(path)
        frontier = visited.filter(col("hops") == hops)
        if frontier.isEmpty():
            return visited
        discovered = expand_frontier(frontier).join(
            visited.hint("merge"), ["source", "node"], "left_anti"
        )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return `node` and `rank`, the PageRank over edges with a `weight`. At most `tolerance` of the rank is misallocated.

    Dangling nodes distribute their rank uniformly, which only rescales the solution. Each node therefore starts with
    one unit of flow, which propagates along the edges with damping, and the cumulative flow per node is normalised at
    the end. The flow quickly converges to a uniform decay ratio, so the remainder is extrapolated as a geometric
    series. The residual from that ratio bounds the error.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    damped_weight = (damping * col("weight") / col("outgoing")).alias("share")
    nodes = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    # Self-loops with a null share carry each node's total forward, so an iteration reads the previous state only once.
    self_loops = nodes.select(
        "src", col("src").alias("dst"), lit(None).cast("double").alias("share")
    )
    transitions = materialize(
        join_aggregate(edges, out_weights, ["src"])
        .select("src", "dst", damped_weight)
        .unionByName(self_loops)
    )
    is_self_loop = col("share").isNull()
    state = transitions.filter(is_self_loop).select(
        "src", lit(1.0).alias("passed"), lit(1.0).alias("flowing")
    )
    inflow = coalesce(F.sum(col("flowing") * col("share")), lit(0.0))
    cumulative_flow, previous_flow = (
        F.sum(when(is_self_loop, col(name))) for name in ("passed", "flowing")
    )
    state_aggs = (
        (cumulative_flow + inflow).alias("passed"),
        inflow.alias("flowing"),
        previous_flow.alias("earlier"),
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = (
                transitions.join(state, "src")
                .groupBy(col("dst").alias("src"))
                .agg(*state_aggs)
            )
        state = materialize(state)
        decay_ratio = (
            state.agg(try_divide(F.sum("flowing"), F.sum("earlier"))).first()[0] or 0.0
        )
        raw_rank = col("passed") + col("flowing") * decay_ratio / (1 - decay_ratio)
        total_rank, residual = state.agg(
            F.sum(raw_rank), F.sum(F.abs(col("flowing") - decay_ratio * col("earlier")))
        ).first()
        if (
            not residual
            or residual * damping / (1 - damping) / (1 - decay_ratio)
            <= tolerance * total_rank
        ):
            return state.select(
                col("src").alias("node"), (raw_rank / total_rank).alias("rank")
            )
