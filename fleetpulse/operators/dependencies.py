"""Failure propagation between components, inferred from error messages that name an upstream component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack

from fleetpulse.functions.messages import callee, is_error
from fleetpulse.operators.ledger import filter_open_issues
from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.plans.graphs import pagerank, shortest_hops
from fleetpulse.session import materialize


def count_failed_calls(entries: DataFrame) -> DataFrame:
    """Count failed `calls` per (`caller`, `callee`) pair, excluding self-calls."""
    errors = entries.filter(is_error() & col("message").contains("upstream="))
    calls = errors.select(
        col("component").alias("caller"),
        pushdown_barrier(callee(col("message"))).alias("callee"),
    )
    return (
        calls.filter(col("caller") != col("callee"))
        .groupBy("caller", "callee")
        .agg(count("*").alias("calls"))
    )


def compute_blast_radius(entries: DataFrame, issues: DataFrame) -> DataFrame:
    """For each component with an open CRITICAL or HIGH issue, return its transitive dependents and minimum hop counts."""
    propagation_edges = count_failed_calls(entries).select(
        col("callee").alias("src"), col("caller").alias("dst")
    )
    severe_issues = filter_open_issues(issues).filter(
        col("severity").isin("CRITICAL", "HIGH") & col("component").isNotNull()
    )
    sources = severe_issues.select(col("component").alias("source")).distinct()
    return shortest_hops(propagation_edges, sources).withColumnRenamed(
        "node", "affected"
    )


def rank_root_causes(entries: DataFrame) -> DataFrame:
    """Compute each component's `blame` score as its PageRank in the caller-to-callee graph, weighted by failed calls."""
    calls = materialize(count_failed_calls(entries))
    unpivoted_counts = stack(
        lit(2),
        "caller",
        "calls",
        lit(0).cast("bigint"),
        "callee",
        lit(0).cast("bigint"),
        "calls",
    )
    totals = (
        calls.select(unpivoted_counts.alias("component", "made", "received"))
        .groupBy("component")
        .agg(
            F.sum("made").alias("failed_calls_made"),
            F.sum("received").alias("failed_calls_received"),
        )
    )
    return totals.join(
        pagerank(calls.toDF("src", "dst", "weight")).toDF("component", "blame"),
        "component",
    )
