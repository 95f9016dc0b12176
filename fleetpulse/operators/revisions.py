"""Record findings in the issue ledger in a way that supports later revisions.

The rows of a scope, such as a poll, may arrive in several batches, and late rows can change or retract a finding: one
error in five is an issue, one in twenty is not. Every finding is therefore recorded as a change, with the issue's
state before and after. A revision replays a key's changes from the first one that differs and applies only the delta
to the issue, which preserves any updates that other jobs have made in the meantime.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    first,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fleetpulse.functions.exact import zero_if_null
from fleetpulse.operators.ledger import ISSUE_KEY
from fleetpulse.tables import ISSUES

_STATE_COLUMNS = ["severity", "description", "occurrence_count", "last_seen"]
_ISSUE_PARTITION_KEYS = [*ISSUE_KEY, "issue_id"]


def find_steps_to_replay(
    recorded_changes: DataFrame, findings: DataFrame, is_evaluated: Column
) -> DataFrame:
    """Return one step per key and `detected_at`, starting where `findings` first differ from `recorded_changes`.

    A recorded finding is retracted if its scope `is_evaluated` and no longer produces it. Each step holds the current
    finding in `finding` and the previously recorded one in `was`; either may be null. Its `issue_id` comes from its
    own or the next recorded change, and is null if there is none.
    """
    recorded_steps = recorded_changes.select(
        *_ISSUE_PARTITION_KEYS,
        "detected_at",
        struct("severity", "description", "added_count").alias("was"),
        struct(*(col(f"previous_{name}").alias(name) for name in _STATE_COLUMNS)).alias(
            "before"
        ),
        struct(*_STATE_COLUMNS).alias("after"),
    )
    finding = struct(
        "severity", "description", col("occurrence_count").alias("added_count")
    ).alias("finding")
    key_window = Window.partitionBy(*ISSUE_KEY)
    return (
        recorded_steps.join(
            findings.select(*ISSUE_KEY, "detected_at", finding),
            [*ISSUE_KEY, "detected_at"],
            "full",
        )
        .withColumn("finding", coalesce("finding", when(~is_evaluated, col("was"))))
        .withColumn(
            "is_due",
            bool_or(~col("was").eqNullSafe(col("finding"))).over(
                key_window.orderBy("detected_at")
            ),
        )
        .filter("is_due")
        .withColumn(
            "issue_id",
            last("issue_id", ignorenulls=True).over(
                key_window.orderBy(desc("detected_at"))
            ),
        )
    )


def recompute_changes(steps: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute the change records for the replayed steps.

    Every step must have an `issue_id`, and an issue has at most one step per scope.
    """
    issue_window = Window.partitionBy(*_ISSUE_PARTITION_KEYS).orderBy("detected_at")
    unbounded_window = issue_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recorded_count = coalesce(
        last("after.occurrence_count", ignorenulls=True).over(issue_window),
        _occurrence_count("base"),
    )
    last_seen = greatest("base.last_seen", "detected_at").alias("last_seen")
    return (
        steps.join(
            issues.select(
                col("id").alias("issue_id"), struct(*_STATE_COLUMNS).alias("current")
            ),
            "issue_id",
            "left",
        )
        .withColumn(
            "base",
            coalesce(
                first("before", ignorenulls=True).over(unbounded_window), "current"
            ),
        )
        .withColumn(
            "occurrence_count",
            recorded_count + F.sum(_occurrence_delta()).over(issue_window),
        )
        .filter(col("finding").isNotNull())
        .withColumn(
            "state",
            struct(
                "finding.severity", "finding.description", "occurrence_count", last_seen
            ),
        )
        .withColumn("previous", coalesce(lag("state").over(issue_window), "base"))
        .select(
            "detected_at",
            *_ISSUE_PARTITION_KEYS,
            when(col("previous.severity").isNull(), "opened")
            .otherwise("extended")
            .alias("change"),
            "finding.added_count",
            "state.*",
            *(
                col(f"previous.{name}").alias(f"previous_{name}")
                for name in _STATE_COLUMNS
            ),
        )
    )


def apply_ledger_revisions(steps: DataFrame, issues: DataFrame) -> DataFrame:
    """Apply the replayed steps to the issues, dropping any issue that was opened only by now-retracted findings."""
    old_time, new_time = (
        when(col(name).isNotNull(), col("detected_at")) for name in ("was", "finding")
    )
    revision_summary = steps.groupBy(col("issue_id").alias("id"), *ISSUE_KEY).agg(
        F.sum(_occurrence_delta()).alias("gain"),
        min_by("before", old_time).alias("before"),
        max_by("after", old_time).alias("after"),
        max_by("finding", new_time).alias("news"),
        F.min(new_time).alias("first_new"),
        F.max(new_time).alias("last_new"),
        F.max(old_time).alias("last_old"),
    )
    current = col("current")
    before = col("before")
    latest_finding = col("news")
    # Roll an issue back to its state before the steps, unless another job has extended it since.
    can_roll_back = current.eqNullSafe(col("after"))
    base_state = when(can_roll_back, before).otherwise(current)
    is_latest = can_roll_back | coalesce(col("last_new") > col("last_old"), lit(True))
    restored_count = when(
        can_roll_back & latest_finding.isNull(), before["occurrence_count"]
    )
    opened_at = when(base_state["severity"].isNull(), col("first_new"))
    updates = {
        **{
            name: coalesce(when(is_latest, latest_finding[name]), base_state[name])
            for name in ("severity", "description")
        },
        "first_seen": coalesce(opened_at, "first_seen"),
        "last_seen": greatest(base_state["last_seen"], "last_new"),
        "occurrence_count": restored_count.otherwise(
            coalesce(_occurrence_count("current") + col("gain"), "occurrence_count")
        ),
        "resolved": when(current["severity"].isNull(), False).otherwise(
            col("resolved")
        ),
    }
    joined = issues.join(revision_summary, ["id", *ISSUE_KEY], "full").withColumn(
        "current", struct(*_STATE_COLUMNS)
    )
    return (
        joined.withColumns(updates)
        .filter("gain is null or severity is not null")
        .select(*ISSUES.columns)
    )


def _occurrence_delta() -> Column:
    return zero_if_null("finding.added_count") - zero_if_null("was.added_count")


def _occurrence_count(state_col: str) -> Column:
    """Return the state's occurrence count: 0 if the issue does not exist yet, or 1 if its count is null."""
    return when(col(f"{state_col}.severity").isNull(), 0).otherwise(
        coalesce(f"{state_col}.occurrence_count", lit(1))
    )
