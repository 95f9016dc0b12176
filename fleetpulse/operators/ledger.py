"""Upsert findings into the issue ledger and resolve issues.

Issues are keyed by type and component. Findings merge into the most recently seen open issue for their key, or
create a new one. Updates return the full ledger; a new issue has a null `id` until a job persists it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    greatest,
    length,
    lit,
    max_by,
    struct,
    when,
)

from fleetpulse.functions.clock import SECONDS_PER_HOUR, timestamp_literal, period_index
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.plans.running import Series, with_prior_max
from fleetpulse.session import materialize
from fleetpulse.tables import ISSUE_RESOLUTIONS, ISSUES, is_open, max_length

ISSUE_KEY = ["issue_type", "component"]

_RESOLUTION_COLUMNS = ["resolved_at", "resolved_by", "notes"]


def filter_open_issues(issues: DataFrame) -> DataFrame:
    """Return the open issues, using partition pruning when the partition column is present."""
    partition_col = ISSUES.partitioning.name
    return issues.filter(
        col(partition_col) if partition_col in issues.columns else ~col("resolved")
    )


def issue_precedence() -> Column:
    """Return the sort key whose maximum is the merge target: latest `last_seen`, then lowest `id`."""
    return struct("last_seen", bitwise_not("id").alias("older_id"), "id")


def summarize_findings(
    findings: DataFrame, tie_breaker: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate findings into one issue summary per key.

    Severity and description come from the latest finding; `tie_breaker` orders findings with the same `detected_at`.
    """
    order_cols = (
        ["detected_at"] if tie_breaker is None else ["detected_at", tie_breaker]
    )
    totals = findings.groupBy(*by, *ISSUE_KEY).agg(
        F.max(struct(*order_cols, "severity", "description")).alias("latest"),
        F.min("detected_at").alias("first_seen"),
        F.sum("occurrence_count").alias("occurrence_count"),
    )
    last_seen = col("latest.detected_at").alias("last_seen")
    return totals.select(
        *by,
        *ISSUE_KEY,
        "latest.severity",
        "latest.description",
        "first_seen",
        last_seen,
        "occurrence_count",
    )


def combine_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine summaries of non-overlapping periods into one summary per key."""
    return summaries.groupBy(*by, *ISSUE_KEY).agg(
        max_by("severity", "last_seen").alias("severity"),
        max_by("description", "last_seen").alias("description"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("occurrence_count").alias("occurrence_count"),
    )


def get_merge_targets(issues: DataFrame) -> DataFrame:
    """Return, for each key, the `id` of the open issue that findings merge into."""
    return (
        filter_open_issues(issues)
        .groupBy(*ISSUE_KEY)
        .agg(F.max(issue_precedence())["id"].alias("id"))
    )


def merge_issues(
    issues: DataFrame, findings: DataFrame, tie_breaker: Column | None = None
) -> DataFrame:
    """Upsert findings into the ledger.

    A matched issue accumulates the counts and takes the latest finding's description and severity, even if lower.
    Findings are pre-aggregated to one row per key before any join, so hot keys do not cause skew.
    """
    return _upsert_summaries(
        issues,
        summarize_findings(findings, tie_breaker).join(
            get_merge_targets(issues), ISSUE_KEY, "left"
        ),
    )


def resolve_issues(issues: DataFrame, requests: DataFrame) -> DataFrame:
    """Close each open issue with its earliest valid resolution request. This operation is idempotent."""
    ledger = issues.select(*ISSUES.columns).join(
        _get_earliest_requests(requests), "id", "left"
    )
    return _close_requested_issues(ledger)


def find_unapplied_requests(issues: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests that `resolve_issues` does not apply, each with its `reject_reason`."""
    issue_states = issues.select("id", "resolved").join(
        _get_earliest_requests(requests), "id"
    )
    reason = (
        when(_request_reject_reason().isNotNull(), _request_reject_reason())
        .when(col("id").isNull(), "unknown_issue")
        .when(~is_open(), "not_open")
        .when(col("resolution_id") != col("request.resolution_id"), "superseded")
    )
    joined = join_aggregate(
        requests.distinct(),
        issue_states.withColumn("issue_id", col("id")),
        ["issue_id"],
        "left",
    )
    return joined.select(
        *ISSUE_RESOLUTIONS.columns, reason.alias("reject_reason")
    ).dropna(subset="reject_reason")


def replay_lifecycle(
    issues: DataFrame, findings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ledger as if findings and requests were applied sequentially in time order, findings first on ties.

    No iteration is needed: merging findings can only raise an issue's precedence, and its resolution time depends
    only on the requests. Each finding therefore merges into the highest-precedence issue for its key that is not
    resolved before the finding is detected, or into a new issue if there is none.
    """
    ledger = issues.select(*ISSUES.columns).join(
        _get_earliest_requests(requests), "id", "left"
    )
    open_until = coalesce("request.resolved_at", timestamp_literal(datetime.max)).alias(
        "detected_at"
    )
    candidates = (
        filter_open_issues(ledger)
        .groupBy(*ISSUE_KEY, open_until)
        .agg(F.max(issue_precedence()).alias("candidate"))
    )
    summaries = summarize_findings(findings, col("finding_id"), by=["detected_at"])
    events = summaries.unionByName(
        candidates.dropna(subset="component"), allowMissingColumns=True
    )
    is_finding = col("candidate").isNull()
    latest_first = Series(
        ISSUE_KEY,
        [desc("detected_at"), is_finding],
        chunk=-period_index("detected_at", SECONDS_PER_HOUR),
    )
    routed = with_prior_max(
        materialize(events), "target", col("candidate"), latest_first
    ).filter(is_finding)
    return _close_requested_issues(
        _upsert_summaries(
            ledger,
            combine_summaries(routed.withColumn("id", col("target.id")), by=["id"]),
        )
    )


def _upsert_summaries(issues: DataFrame, summaries: DataFrame) -> DataFrame:
    """Merge each summary into the issue with the same `id`; insert summaries with a null `id` as new issues."""
    incoming = col("news")
    is_new = col("id").isNull()
    summary_struct = struct(
        "severity", "description", "first_seen", "last_seen", "occurrence_count"
    ).alias("news")
    existing_count = when(is_new, 0).otherwise(coalesce("occurrence_count", lit(1)))
    updates = {
        "severity": coalesce(incoming["severity"], "severity"),
        "description": coalesce(incoming["description"], "description"),
        "first_seen": coalesce("first_seen", incoming["first_seen"]),
        "last_seen": greatest("last_seen", incoming["last_seen"]),
        "occurrence_count": coalesce(
            existing_count + incoming["occurrence_count"], "occurrence_count"
        ),
        "resolved": when(is_new, False).otherwise(col("resolved")),
    }
    # Joining on id alone would match the same rows, but would shuffle all new issues (null id) to one partition.
    joined = issues.join(
        summaries.select("id", *ISSUE_KEY, summary_struct), ["id", *ISSUE_KEY], "full"
    )
    return joined.withColumns(updates).select(
        *issues.drop(ISSUES.partitioning.name).columns
    )


def _request_reject_reason() -> Column:
    too_long = length("resolved_by") > max_length(ISSUES, "resolved_by")
    return when(col("resolved_at").isNull(), "missing_time").when(too_long, "too_long")


def _get_earliest_requests(requests: DataFrame) -> DataFrame:
    valid_requests = requests.filter(_request_reject_reason().isNull())
    earliest = F.min(struct("resolved_at", "resolution_id", "resolved_by", "notes"))
    return valid_requests.groupBy(col("issue_id").alias("id")).agg(
        earliest.alias("request")
    )


def _close_requested_issues(ledger: DataFrame) -> DataFrame:
    """Close the open issues that have a non-null `request`."""
    should_close = is_open() & col("request").isNotNull()
    updates = {
        "resolved": lit(True),
        **{column: col(f"request.{column}") for column in _RESOLUTION_COLUMNS},
    }
    updated = ledger.withColumns(
        {
            name: when(should_close, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
    return updated.drop("request")
