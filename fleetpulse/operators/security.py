"""Detect login attacks in the authentication log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from fleetpulse.functions.messages import is_auth_failure, extract_source_ip
from fleetpulse.plans.graphs import connected_components
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.plans.slices import Timeline
from fleetpulse.session import materialize
from fleetpulse.settings import DetectionRules


def repeated_login_failures(
    entries: DataFrame,
    window_seconds: int = 300,
    rules: DetectionRules = DetectionRules(),
) -> DataFrame:
    """Flag users with too many failed logins within `window_seconds`, across all hosts.

    Each row includes the time of the user's first successful login after being flagged, if any.
    """
    failure_counts = (
        _filter_user_auth_failures(entries).groupBy("user_id", "log_timestamp").count()
    )
    timeline = Timeline(["user_id"], "log_timestamp", back=window_seconds)
    flagged_users = materialize(
        timeline.with_columns(
            failure_counts,
            {"recent": timeline.trailing_sum(col("count"), window_seconds)},
        )
        .groupBy("user_id")
        .agg(
            F.min(
                when(col("recent") > rules.auth_failures, col("log_timestamp"))
            ).alias("flagged_at"),
            F.max("recent").alias("peak_failures"),
            F.sum("count").alias("total_failures"),
        )
        .dropna(subset="flagged_at")
    )
    successes = entries.filter(
        (col("component") == "Auth") & (col("log_level") == "INFO")
    ).select(col("user_id").alias("signed_in"), "log_timestamp")
    join_condition = (col("signed_in") == col("user_id")) & (
        col("log_timestamp") > col("flagged_at")
    )
    next_successes = (
        successes.join(flagged_users, join_condition)
        .groupBy("user_id")
        .agg(F.min("log_timestamp").alias("next_success_at"))
    )
    return flagged_users.join(next_successes, "user_id", "left")


def auth_attack_clusters(entries: DataFrame) -> DataFrame:
    """Cluster users whose failed logins are connected by shared source IPs, and report the size of each cluster.

    Each user is linked only to the address's anchor (its minimum `user_id`), so the number of edges for a shared
    gateway is linear in its number of users.
    """
    attempts = materialize(
        _filter_user_auth_failures(entries)
        .groupBy("user_id", extract_source_ip(col("message")).alias("address"))
        .agg(count("*").alias("failures"))
        .dropna(subset="address")
    )
    with_anchor = join_aggregate(
        attempts,
        attempts.groupBy("address").agg(F.min("user_id").alias("anchor")),
        ["address"],
    )
    components = connected_components(
        with_anchor.select(col("user_id").alias("src"), col("anchor").alias("dst"))
    )
    # Count each address only for its anchor user, so that it is counted once per cluster.
    users = materialize(
        with_anchor.groupBy("user_id")
        .agg(
            F.sum("failures").alias("failures"),
            count_if(col("user_id") == col("anchor")).alias("addresses"),
        )
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("label", coalesce("label", "user_id"))
    )
    clusters = users.groupBy("label").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("cluster_users"),
        F.sum("addresses").alias("cluster_addresses"),
        F.sum("failures").alias("cluster_failures"),
    )
    return join_aggregate(users.select("user_id", "label"), clusters, ["label"]).drop(
        "label"
    )


def _filter_user_auth_failures(entries: DataFrame) -> DataFrame:
    return entries.filter(col("user_id").isNotNull() & is_auth_failure())
